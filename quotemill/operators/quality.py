"""Data quality checks for the feed: defects, out-of-order lines, gaps, stale quotes and spikes.

Checks that need ordered ticks sort slices of bounded size and then merge a few rows per slice.
This spreads the work across the cluster even when the data is skewed towards one pair or hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.cluster import broadcast_if_small, materialize
from quotemill.functions import clock, file_names, lines, prices, statistics
from quotemill.operators.slices import ROWS_PER_SLICE, Slices, sample_for_slicing
from quotemill.operators.ticks import (
    QUOTE_ORDER,
    defect,
    slice_window,
    assign_quote_slices,
    with_millis,
    with_tick_fields,
    deduplicate_within_slices,
)


def count_defects(ticks: DataFrame) -> DataFrame:
    """Count ticks per monthly file, in total and by defect. A tick can have several defects."""
    tick_time, date, bid, ask = map(F.col, ("tick_time", "date", "bid", "ask"))
    defects = {
        "bad_date": date.isNull(),
        "bad_time": F.isnull("millis"),
        "other_month": date.isNotNull() & (F.substring(tick_time, 1, 6) != F.col("ym")),
        "null_price": bid.isNull() | ask.isNull(),
        "bad_price": ~prices.is_valid_price(bid) | ~prices.is_valid_price(ask),
        "crossed": (bid > ask)
        & prices.is_valid_price(bid)
        & prices.is_valid_price(ask),
    }
    copies = F.col("copies")
    counts = [
        F.sum(F.when(condition, copies).otherwise(0)).alias(name)
        for name, condition in defects.items()
    ]
    distinct_ticks = ticks.groupBy("pair", "ym", tick_time, bid, ask).agg(
        F.count("*").alias("copies")
    )
    return (
        with_millis(distinct_ticks.withColumn("date", clock.tick_date(tick_time)))
        .groupBy("pair", "ym")
        .agg(F.sum(copies).alias("ticks"), *counts, F.sum(copies - 1).alias("repeats"))
    )


def classify_lines(tick_lines: DataFrame) -> DataFrame:
    """Parse each line (file_name, line_text) and add the first `reason` to reject it, or null."""
    file_name = F.col("file_name")
    line_text = F.col("line_text")
    reason = (
        F.when(~file_names.is_tick_file_name(file_name), "bad_file_name")
        .when(lines.is_blank(line_text), "blank")
        .when(~lines.has_min_fields(line_text, 3), "too_few_fields")
        .otherwise(defect())
    )
    ticks = with_millis(with_tick_fields(tick_lines))
    return ticks.withColumns(
        {**file_names.parse_tick_file_name(file_name), "reason": reason}
    )


def assign_line_blocks(tick_lines: DataFrame, block_size: int) -> DataFrame:
    """Assign each line a per-file `slice` of up to about `block_size` lines, for any id spacing."""
    sample = sample_for_slicing(tick_lines, block_size)
    return Slices.fit(sample, ["file_name"], "line_id", None, block_size).assign(
        tick_lines
    )


def find_out_of_order_lines(
    tick_lines: DataFrame, block_size: int = ROWS_PER_SLICE
) -> DataFrame:
    """Find lines timestamped before a preceding line in the same file, and how late they are.

    Files are sorted in blocks from `assign_line_blocks`. The maximum timestamp of the preceding
    blocks is carried forward into each block.
    """
    first_field = lines.first_field(F.col("line_text"))
    blocks = assign_line_blocks(tick_lines, block_size).withColumn(
        "tick_time", first_field
    )
    timestamped_lines = with_millis(blocks).filter(F.isnotnull("millis"))
    block_keys = ["slice", "file_name"]
    preceding_blocks_window = (
        Window.partitionBy("file_name")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max_times = materialize(
        timestamped_lines.groupBy(*block_keys)
        .agg(F.max("millis").alias("latest"))
        .select(
            *block_keys, F.max("latest").over(preceding_blocks_window).alias("carried")
        )
    )
    running_max = F.max("millis").over(
        Window.partitionBy(*block_keys).orderBy("line_id")
    )
    return (
        timestamped_lines.join(broadcast_if_small(preceding_max_times), block_keys)
        .select(
            "line_id",
            "file_name",
            clock.millis_to_timestamp(F.col("millis")).alias("quoted_at"),
            (F.greatest("carried", running_max) - F.col("millis")).alias("late_ms"),
        )
        .filter(F.col("late_ms") > 0)
    )


def find_feed_gaps(ticks: DataFrame, threshold_ms: int = clock.HOUR) -> DataFrame:
    """Find gaps between a pair's ticks that exceed `threshold_ms` of market-open time.

    Such a gap cannot fit inside a slot of that length, so only each slot's first and last
    timestamps are shuffled. Prices are ignored.
    """
    millis = F.col("millis")
    start, end = F.col("previous"), F.col("first")
    return (
        with_millis(ticks)
        .filter(millis.isNotNull())
        .groupBy("pair", clock.time_bucket(millis, threshold_ms))
        .agg(F.min(millis).alias("first"), F.max(millis).alias("last"))
        .withColumn(
            "previous", F.lag("last").over(Window.partitionBy("pair").orderBy("first"))
        )
        .select(
            "pair",
            clock.millis_to_timestamp(start).alias("gap_start"),
            clock.millis_to_timestamp(end).alias("gap_end"),
            (clock.to_market_millis(end) - clock.to_market_millis(start)).alias(
                "open_ms"
            ),
        )
        .filter(F.col("open_ms") > threshold_ms)
    )


def stale_runs(
    ticks: DataFrame,
    min_ticks: int = 3,
    min_duration_ms: int = clock.MINUTE,
    slice_size: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Find runs of an unchanged quote over at least `min_ticks` ticks and `min_duration_ms`.

    Ticks are deduplicated and runs are detected per slice. Only a slice's first and last runs can
    cross its boundaries, so only those are merged across the pair's history.
    """
    millis, run_no = F.col("millis"), F.col("run_no")
    is_stale = (F.col("ticks") >= min_ticks) & (
        F.col("last") - F.col("first") >= min_duration_ms
    )
    at_boundary = (run_no == 0) | F.col("ends_slice")
    quote = F.struct("bid", "ask")

    partial_runs = (
        deduplicate_within_slices(assign_quote_slices(ticks, slice_size))
        .withColumns(
            {
                "starts": quote != F.lag(quote).over(slice_window()),
                "ends_slice": F.lead(millis).over(slice_window()).isNull(),
            }
        )
        .withColumn("run_no", F.count_if("starts").over(slice_window()))
        .groupBy("slice", "pair", "run_no", "bid", "ask")
        .agg(
            F.min(millis).alias("first"),
            F.max(millis).alias("last"),
            F.count("*").alias("ticks"),
            F.bool_or("ends_slice").alias("ends_slice"),
        )
        .filter(is_stale | at_boundary)
        .withColumn("inside", F.when(~at_boundary, F.col("slice")))
    )

    pair_window = Window.partitionBy("pair", "inside").orderBy("slice", "run_no")
    return (
        partial_runs.withColumn(
            "starts", (run_no > 0) | (quote != F.lag(quote).over(pair_window))
        )
        .withColumn("whole_run_no", F.count_if("starts").over(pair_window))
        .groupBy("pair", "inside", "whole_run_no", "bid", "ask")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("ticks").alias("ticks"),
        )
        .filter(is_stale)
        .select(
            "pair",
            clock.millis_to_timestamp(F.col("first")).alias("run_start"),
            clock.millis_to_timestamp(F.col("last")).alias("run_end"),
            "ticks",
            "bid",
            "ask",
        )
    )


def spikes(
    ticks: DataFrame,
    radius: int = 5,
    tolerance: float = 0.005,
    slice_size: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Find distinct ticks whose mid deviates from the rolling median by more than `tolerance`.

    The window covers the tick itself and up to `radius` ticks on either side, on the same day.
    Sorting each slice resolves all ticks except those near its boundaries. Only these, and the
    spikes found so far, are shuffled again, and each day's boundary ticks are then sorted together.
    """
    millis = F.col("millis")
    window_mids = F.col("nearby")
    at_boundary = F.col("at_edge")
    median = statistics.sorted_array_median(window_mids)
    deviation = F.col("mid") / median - 1
    is_spike = (F.size(window_mids) >= 3) & (F.abs(deviation) > tolerance)

    def collect_window_mids(*keys: Column | str) -> Column:
        rolling_window = (
            Window.partitionBy(*keys).orderBy(*QUOTE_ORDER).rowsBetween(-radius, radius)
        )
        return F.sort_array(F.collect_list("mid").over(rolling_window))

    lag_millis, lead_millis = (
        shift(millis, 2 * radius).over(slice_window()) for shift in (F.lag, F.lead)
    )
    boundary_condition = lag_millis.isNull() | lead_millis.isNull()
    full_window_mids = F.when(F.size(window_mids) == 2 * radius + 1, window_mids)
    day = clock.time_bucket(millis, clock.DAY)
    interior_slice = F.when(~at_boundary, F.col("slice"))
    return (
        deduplicate_within_slices(assign_quote_slices(ticks, slice_size))
        .withColumn("mid", prices.mid(F.col("bid"), F.col("ask")))
        .withColumns(
            {
                "nearby": collect_window_mids("slice", "pair"),
                "at_edge": boundary_condition,
            }
        )
        .filter(at_boundary | is_spike)
        .withColumn(
            "nearby",
            F.coalesce(
                full_window_mids, collect_window_mids(day, "pair", interior_slice)
            ),
        )
        .filter(is_spike)
        .select(
            "pair",
            clock.millis_to_timestamp(millis).alias("quoted_at"),
            "bid",
            "ask",
            median.alias("median_mid"),
            deviation.alias("deviation"),
        )
    )
