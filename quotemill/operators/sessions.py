"""Tick sessionization into (pair, first, last, ticks, min_bid, max_ask), with times as `millis`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions import clock
from quotemill.operators.ticks import clean_ticks


def build_partial_sessions(ticks: DataFrame, max_gap_ms: int) -> DataFrame:
    """Pre-aggregate clean ticks by pair, `day` and time bucket of `max_gap_ms`.

    Ticks in the same bucket always belong to the same session.
    """
    day, bucket = (
        clock.time_bucket(F.col("millis"), length) for length in (clock.DAY, max_gap_ms)
    )
    return (
        clean_ticks(ticks)
        .groupBy("pair", day.alias("day"), bucket.alias("slot"))
        .agg(
            F.min("millis").alias("first"),
            F.max("millis").alias("last"),
            F.count("*").alias("ticks"),
            F.min("bid").alias("min_bid"),
            F.max("ask").alias("max_ask"),
        )
        .drop("slot")
    )


def merge_sessions_within_days(
    partial_sessions: DataFrame, max_gap_ms: int
) -> DataFrame:
    """Merge partial sessions per pair and `day` that overlap or are at most `max_gap_ms` apart."""
    day_window = Window.partitionBy("day", "pair").orderBy("first")
    max_prior_end = F.max("last").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_funcs = {
        "first": F.min,
        "last": F.max,
        "ticks": F.sum,
        "min_bid": F.min,
        "max_ask": F.max,
    }
    return (
        partial_sessions.withColumn(
            "starts", F.col("first") - max_prior_end > max_gap_ms
        )
        .withColumn("session_no", F.count_if("starts").over(day_window))
        .groupBy("day", "pair", "session_no")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .drop("session_no")
    )


def merge_sessions_across_midnight(
    daily_sessions: DataFrame, max_gap_ms: int
) -> DataFrame:
    """Merge the output of `merge_sessions_within_days` across day boundaries.

    Only sessions near midnight (at most two per day) are merged over the pair's full history.
    """
    start = F.col("first")
    end = F.col("last")
    midnight = F.col("day") * clock.DAY
    is_complete = (start - midnight > max_gap_ms) & (
        midnight + clock.DAY - end > max_gap_ms
    )
    rekeyed_sessions = daily_sessions.withColumn(
        "day", F.when(is_complete, F.col("day"))
    )
    return merge_sessions_within_days(rekeyed_sessions, max_gap_ms).drop("day")
