"""Liquidity metrics: spreads and quote activity per pair, computed from clean ticks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.cluster import broadcast_if_small, materialize
from quotemill.functions import clock
from quotemill.operators.ordered import with_bin_offsets
from quotemill.operators.ticks import clean_ticks

# Histogram bins for the exact median are about 1.6% wide; all possible spreads fit in 634 of them.
_BINS_PER_LOG_UNIT = 64


def _year() -> Column:
    return F.year(clock.millis_to_date(F.col("millis"))).alias("year")


def compute_spread_profile(ticks: DataFrame) -> DataFrame:
    """Compute tick counts and spread statistics per pair, `weekday` (1 is Monday) and `hour`.

    The median is exact. Spark's built-in exact median holds all of a group's values in memory, so
    this uses two scans: the first builds a small histogram to locate the bins containing the
    median, and the second ranks only the values in those bins.
    """
    keys = ["pair", "weekday", "hour"]
    millis, size = F.col("millis"), F.col("size")
    spreads = clean_ticks(ticks).select(
        "pair",
        (F.weekday(clock.millis_to_date(millis)) + 1).alias("weekday"),
        clock.millis_to_hour(millis).alias("hour"),
        "spread",
        F.floor(F.log1p("spread") * _BINS_PER_LOG_UNIT).alias("bin"),
    )
    histogram = materialize(
        spreads.groupBy(*keys, "bin").agg(
            F.count("*").alias("size"),
            F.sum("spread").alias("sum"),
            F.max("spread").alias("max"),
        )
    )

    contains_median = (F.col("total") / 2).between(
        F.col("before"), F.col("before") + size
    )
    median_bins = materialize(
        with_bin_offsets(histogram, keys, "bin", "size")
        .filter(contains_median)
        .select(*keys, "bin", "before", "total")
    )
    offset_in_bin = (
        F.sum(size).over(Window.partitionBy(*keys, "bin").orderBy("spread")) - size
    )
    medians = (
        spreads.join(broadcast_if_small(median_bins), [*keys, "bin"])
        .groupBy(*median_bins.columns, "spread")
        .agg(F.count("*").alias("size"))
        .withColumn("before", F.col("before") + offset_in_bin)
        .filter(contains_median)
        .groupBy(*keys)
        .agg(F.avg("spread").alias("median_spread"))
    )
    return (
        histogram.groupBy(*keys)
        .agg(
            F.sum(size).alias("ticks"),
            (F.sum("sum") / F.sum(size)).alias("mean_spread"),
            F.max("max").alias("max_spread"),
        )
        .join(medians, keys)
        .withColumn(
            "tick_share",
            F.col("ticks") / F.sum("ticks").over(Window.partitionBy("pair")),
        )
        .select(
            *keys, "ticks", "mean_spread", "median_spread", "max_spread", "tick_share"
        )
    )


def estimate_spread_quantiles(
    ticks: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the p50, p95 and p99 spread per pair and year using a mergeable sketch."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = F.percentile_approx(
        "spread", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        clean_ticks(ticks)
        .groupBy("pair", _year())
        .agg(
            F.count("*").alias("ticks"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def estimate_distinct_levels(ticks: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct bids and active seconds per pair, by year and overall (null year).

    The overall row merges the yearly HyperLogLog sketches, so ticks are read once. The default
    precision has a standard error of 0.8%.
    """
    sketch_inputs = {
        "bid_levels": F.xxhash64("bid"),
        "active_seconds": clock.time_bucket(F.col("millis"), clock.SECOND),
    }
    return (
        clean_ticks(ticks)
        .groupBy("pair", _year())
        .agg(
            F.count("*").alias("ticks"),
            *(
                F.hll_sketch_agg(expr, precision_bits).alias(name)
                for name, expr in sketch_inputs.items()
            ),
        )
        .withColumn("year", F.explode(F.array("year", F.lit(None))))
        .groupBy("pair", "year")
        .agg(
            F.sum("ticks").alias("ticks"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def estimate_frequent_levels(
    ticks: DataFrame, inverse_support: int = 1_000
) -> DataFrame:
    """Estimate which bids account for at least 1 / `inverse_support` of a pair's ticks.

    Uses a fixed-size sketch that never underestimates, and overestimates by at most 35% of that
    threshold. There are no false negatives, and any false positive is close to the threshold.
    """
    top_bids = F.call_function(
        "approx_top_k",
        F.col("bid"),
        F.lit(2 * inverse_support),
        F.lit(10 * inverse_support),
    )
    return (
        clean_ticks(ticks)
        .groupBy("pair")
        .agg(top_bids.alias("top"), F.count("*").alias("pair_ticks"))
        .select("pair", F.inline("top").alias("bid", "estimated_ticks"), "pair_ticks")
        .filter(F.col("estimated_ticks") * inverse_support >= F.col("pair_ticks"))
    )
