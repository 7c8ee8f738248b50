"""Cross-pair factor models: currency strength indexes, fitted currency values and PCA."""

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.cluster import collect_bounded, materialize, repartition_across_cores
from quotemill.functions.pairs import explode_pair_sides, has_distinct_currencies
from quotemill.operators.currencies import distinct_pairs, with_currencies

# Caps the covariance matrix at 200 MB. Real markets quote only a few hundred pairs.
_MAX_PAIRS = 5_000
_EPSILON = 1e-12
_FACTORS_SCHEMA = "factor INT, pair STRING, loading DOUBLE, variance_share DOUBLE"


def strength_index(returns: DataFrame) -> DataFrame:
    """Compound each currency's mean daily return across its pairs into a base-100 index."""
    log_return = F.col("log_return")
    signed_return = F.when(F.col("side") == "base", log_return).otherwise(-log_return)
    cumulative_return = F.sum("mean_return").over(
        Window.partitionBy("currency").orderBy("date")
    )
    return (
        returns.select("*", explode_pair_sides(F.col("pair")))
        .groupBy("currency", "date")
        .agg(
            F.count("*").alias("pair_count"), F.avg(signed_return).alias("mean_return")
        )
        .withColumn("strength_index", 100 * F.exp(cumulative_return))
    )


def _solve_currency_values(quotes: pd.DataFrame) -> pd.DataFrame:
    """Solve the normal equations for every day in a month as one batch of small matrices."""
    date_idx, dates = pd.factorize(quotes["date"])
    encoded_currencies, currencies = pd.factorize(
        pd.concat([quotes["base_currency"], quotes["quote_currency"]]), sort=True
    )
    base_idx, quote_idx = encoded_currencies.reshape(2, -1)
    identity = np.eye(len(currencies))

    adjacency = np.zeros((len(dates), *identity.shape))
    log_prices = np.zeros_like(adjacency)
    adjacency[date_idx, base_idx, quote_idx] = 1
    log_prices[date_idx, base_idx, quote_idx] = np.log(quotes["price"])
    adjacency = adjacency + adjacency.mT
    degree = adjacency.sum(axis=2)

    reachability = adjacency + identity
    for _ in range(len(currencies).bit_length()):
        reachability = np.sign(reachability @ reachability)

    # The Laplacian is singular; adding `reachability` makes each connected component sum to zero.
    system = degree[..., None] * identity - adjacency + reachability
    log_values = np.linalg.solve(
        system, (log_prices - log_prices.mT).sum(axis=2, keepdims=True)
    )
    date_idx, currency_idx = np.nonzero(degree)
    return pd.DataFrame(
        {
            "date": dates[date_idx],
            "currency": currencies[currency_idx],
            "group_currency": currencies[
                reachability.argmax(axis=2)[date_idx, currency_idx]
            ],
            "fitted_value": np.exp(log_values[date_idx, currency_idx, 0]),
        }
    )


def fit_currency_values(daily: DataFrame) -> DataFrame:
    """Estimate a `fitted_value` per currency and date whose ratios best match that day's prices.

    Uses least squares on log prices. Values are comparable only within a connected component.
    Each component is labelled by its first currency and normalized to a geometric mean of 1.
    """
    quotes = with_currencies(daily).where(has_distinct_currencies(F.col("pair")))
    return (
        repartition_across_cores(
            quotes.withColumn("month", F.trunc("date", "month")), "month"
        )
        .groupBy("month")
        .applyInPandas(
            _solve_currency_values,
            "date DATE, currency STRING, group_currency STRING, fitted_value DOUBLE",
        )
    )


def _normalize_sign(loadings: np.ndarray) -> np.ndarray:
    magnitude = np.abs(loadings)
    return loadings * np.sign(
        loadings[np.argmax(magnitude >= magnitude.max() - _EPSILON)]
    )


def fit_return_factors(returns: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute the leading principal components of daily returns, filling missing returns with 0.

    Signs are normalized so that each factor's largest `loading` is positive. Factors with no
    explained variance are omitted.
    """
    returns = materialize(returns)
    pair_rows = collect_bounded(distinct_pairs(returns), _MAX_PAIRS, "pairs")
    pairs = sorted(row["pair"] for row in pair_rows)
    by_pair = F.map_from_entries(F.collect_list(F.struct("pair", "log_return")))
    vector = F.transform(
        F.lit(pairs), lambda pair: F.coalesce(F.col("by_pair")[pair], F.lit(0.0))
    )
    returns_by_date = materialize(returns.groupBy("date").agg(by_pair.alias("by_pair")))
    if returns_by_date.count() < 2:
        return schemas.create_empty_df(returns.sparkSession, _FACTORS_SCHEMA)

    pca = PCA(k=min(num_factors, len(pairs)), inputCol="returns")
    model = pca.fit(returns_by_date.select(array_to_vector(vector).alias("returns")))
    components = zip(model.pc.toArray().T, model.explainedVariance.toArray())
    rows = [
        (factor, pair, float(loading), float(variance_share))
        for factor, (loadings, variance_share) in enumerate(components, start=1)
        if variance_share > _EPSILON
        for pair, loading in zip(pairs, _normalize_sign(loadings))
    ]
    return returns.sparkSession.createDataFrame(rows, _FACTORS_SCHEMA)
