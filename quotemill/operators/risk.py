"""Risk metrics computed from each pair's daily prices and returns."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.cluster import repartition_across_cores
from quotemill.functions import prices
from quotemill.operators.daily import by_date


def compute_rolling_stats(daily: DataFrame, days: int = 30) -> DataFrame:
    """Compute price statistics over a trailing window of `days` calendar days for each row."""
    rolling_window = Window.partitionBy("pair").orderBy("day").rangeBetween(1 - days, 0)
    percent_change = prices.percent_growth(
        F.first("price").over(rolling_window), F.col("price")
    )
    return daily.withColumn("day", F.unix_date("date")).select(
        "pair",
        "date",
        "price",
        F.count("*").over(rolling_window).alias("days"),
        F.avg("price").over(rolling_window).alias("mean_price"),
        F.min("price").over(rolling_window).alias("low_price"),
        F.max("price").over(rolling_window).alias("high_price"),
        F.stddev_samp("price").over(rolling_window).alias("stddev_price"),
        percent_change.alias("percent_change"),
    )


def compute_max_drawdown(daily: DataFrame) -> DataFrame:
    """Compute each pair's maximum drawdown in percent, with its peak, trough and recovery dates.

    Ties resolve to the earliest date. A pair that never declined has drawdown 0 and null dates.
    """
    price = F.col("price")
    drawdown_window = Window.partitionBy("pair").orderBy(F.desc("fall"), "date")
    max_drawdown = F.first(F.struct("fall", "peak", "date")).over(drawdown_window)
    has_drawdown = F.col("worst.fall") > 0
    is_at_peak = has_drawdown & (price >= F.col("worst.peak"))
    is_recovered = is_at_peak & (F.col("date") > F.col("worst.date"))
    return (
        daily.withColumn("peak", F.max(price).over(by_date()))
        .withColumn("fall", 100 * (1 - price / F.col("peak")))
        .withColumn("worst", max_drawdown)
        .groupBy("pair")
        .agg(
            F.max("fall").alias("drawdown"),
            F.min(F.when(is_at_peak, F.col("date"))).alias("peak_date"),
            F.min(F.when(has_drawdown, F.col("worst.date"))).alias("trough_date"),
            F.min(F.when(is_recovered, F.col("date"))).alias("recovery_date"),
        )
    )


def compute_tail_risk(
    returns: DataFrame, lookback: int = 250, min_periods: int = 20
) -> DataFrame:
    """Compute historical 95% value at risk and expected shortfall from returns before each date."""
    prior_returns = F.collect_list("log_return").over(
        by_date().rowsBetween(-lookback, -1)
    )
    tail_size = F.ceil(F.size("earlier") / 20).cast("int")
    value_at_risk = F.element_at("tail", -1)
    tail_sum = F.aggregate("tail", F.lit(0.0), lambda acc, x: acc + x)
    return (
        returns.withColumn("earlier", prior_returns)
        .where(F.size("earlier") >= min_periods)
        .withColumn("tail", F.slice(F.sort_array("earlier"), 1, tail_size))
        .select(
            "pair",
            "date",
            "log_return",
            F.size("earlier").alias("history_days"),
            value_at_risk.alias("var_95"),
            (tail_sum / F.size("tail")).alias("shortfall_95"),
            (F.col("log_return") < value_at_risk).alias("breach"),
        )
    )


def compute_ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute EWMA `volatility` and `surprise`, the return divided by the previous volatility."""

    def compute_pair_ewma(pair_pdf: pd.DataFrame) -> pd.DataFrame:
        pair_pdf = pair_pdf.sort_values("date")
        variance = (
            (pair_pdf["log_return"] ** 2).ewm(alpha=1 - decay, adjust=False).mean()
        )
        forecast = np.sqrt(variance).shift()
        return pair_pdf.assign(
            volatility=np.sqrt(variance),
            surprise=pair_pdf["log_return"] / forecast[forecast > 0],
        )

    return (
        repartition_across_cores(returns.select("pair", "date", "log_return"), "pair")
        .groupBy("pair")
        .applyInPandas(
            compute_pair_ewma,
            "pair STRING, date DATE, log_return DOUBLE, volatility DOUBLE, surprise DOUBLE",
        )
    )


def compute_yearly_correlations(returns: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute yearly Pearson correlations between currency pairs' returns on their common dates.

    Each year is pivoted to a matrix with at most 366 rows and one column per pair. Matrix
    multiplication avoids a self-join that would shuffle a row per combination of pairs and date.
    """

    def correlate_year(year_pdf: pd.DataFrame) -> pd.DataFrame:
        matrix = year_pdf.pivot(index="date", columns="pair", values="log_return")
        has_return = matrix.notna().to_numpy(dtype="int64")
        common_days = has_return.T @ has_return
        idx_a, idx_b = np.nonzero(np.triu(common_days >= min_days, k=1))
        return pd.DataFrame(
            {
                "year": year_pdf["year"].iloc[0],
                "pair_a": matrix.columns[idx_a],
                "pair_b": matrix.columns[idx_b],
                "days": common_days[idx_a, idx_b],
                "correlation": matrix.corr().to_numpy()[idx_a, idx_b],
            }
        )

    return (
        returns.withColumn("year", F.year("date"))
        .groupBy("year")
        .applyInPandas(
            correlate_year,
            "year INT, pair_a STRING, pair_b STRING, days BIGINT, correlation DOUBLE",
        )
    )
