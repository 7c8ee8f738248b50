"""Forecasts and other fitted models."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import anomalies, factors, regimes, regression, volatility
from quotemill.operators.daily import compute_daily_prices, compute_daily_returns
from quotemill.sources.datasets import read_dataset, read_datasets


def _read_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_returns(
        compute_daily_prices(read_dataset(spark, data_dir, "ticks"))
    )


def next_day_move_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pair's daily return magnitude from 2020 onward using its recent returns."""
    return regression.move_forecast(_read_daily_returns(spark, data_dir))


def next_day_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pair's probability of a daily gain from 2020 on, given its last 3 returns."""
    return regression.direction_forecast(_read_daily_returns(spark, data_dir))


def expected_spread_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the spread per pair and hour, training on pre-2020 data and testing on the rest."""
    return regression.fit_spread_model(read_dataset(spark, data_dir, "ticks"))


def market_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trading days into four market regimes, from calm to stressed."""
    return regimes.cluster_days(
        regimes.build_daily_features(read_dataset(spark, data_dir, "ticks"))
    )


def currency_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract three common factors from the daily returns of all pairs."""
    return factors.fit_return_factors(_read_daily_returns(spark, data_dir))


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per pair and forecast next-day volatility."""
    return volatility.fit_garch(_read_daily_returns(spark, data_dir))


def price_regime_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each pair's history at its volatility change points."""
    return volatility.volatility_segments(_read_daily_returns(spark, data_dir))


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each tick to identify likely feed errors."""
    return anomalies.score_ticks(
        *read_datasets(spark, data_dir, "ticks", "world_events")
    )
