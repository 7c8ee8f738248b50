"""Reconciliation of two data sources for the same market: tick files and a feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions import clock, prices
from quotemill.operators.ordered import explode_copies
from quotemill.operators.ticks import QUOTE_ORDER, clean_ticks

# Block length as a multiple of the match window, large enough that few quotes land in two blocks.
_MATCH_WINDOWS_PER_BLOCK = 10


def _assign_feed_blocks(feed: DataFrame, window_ms: int, block_ms: int) -> DataFrame:
    """Keep one `quote` per pair and millisecond, replicated to every block within `window_ms`.

    `feed_ticks` is set only in the quote's own block, to avoid double counting.
    """
    millis = F.col("millis")
    candidate_blocks = F.sequence(
        *(
            clock.time_bucket(millis + offset, block_ms)
            for offset in (-window_ms, window_ms)
        )
    )
    is_own_block = F.col("block") == clock.time_bucket(millis, block_ms)
    return (
        clean_ticks(feed)
        .groupBy("millis", "pair")
        .agg(
            F.max(F.struct(*QUOTE_ORDER)).alias("quote"),
            F.count("*").alias("feed_ticks"),
        )
        .withColumn("block", F.explode(candidate_blocks))
        .withColumn("feed_ticks", F.when(is_own_block, F.col("feed_ticks")))
    )


def _with_matches(file_ticks: DataFrame, feed: DataFrame, window_ms: int) -> DataFrame:
    """Union both sources' deduplicated ticks and add each file tick's nearest `match`, if any."""
    millis = F.col("millis")
    block_ms = _MATCH_WINDOWS_PER_BLOCK * max(window_ms, 1)
    distinct_file_ticks = (
        clean_ticks(file_ticks)
        .groupBy("file_name", "pair", *QUOTE_ORDER)
        .agg(F.count("*").alias("file_ticks"))
        .withColumn("block", clock.time_bucket(millis, block_ms))
    )
    is_file_tick = F.isnull("quote")
    block_window = Window.partitionBy("block", "pair").orderBy(millis, is_file_tick)
    neighbours = {
        "earlier": F.expr("lag(quote) IGNORE NULLS").over(block_window),
        "later": F.expr("lead(quote) IGNORE NULLS").over(block_window),
    }
    ms_since_previous = millis - F.col("earlier.millis")
    ms_until_next = F.col("later.millis") - millis
    nearest_quote = F.coalesce(
        F.when(
            ms_since_previous <= F.least(ms_until_next, F.lit(window_ms)),
            F.col("earlier"),
        ),
        F.when(ms_until_next <= window_ms, F.col("later")),
    )
    return (
        distinct_file_ticks.unionByName(
            _assign_feed_blocks(feed, window_ms, block_ms), allowMissingColumns=True
        )
        .withColumns(neighbours)
        .withColumn("match", F.when(is_file_tick, nearest_quote))
    )


def compare_deliveries(
    file_ticks: DataFrame,
    feed: DataFrame,
    window_ms: int = clock.MINUTE,
    tolerance_bps: float = 50.0,
) -> DataFrame:
    """Match each clean file tick to its pair's nearest clean feed tick within +/- `window_ms`.

    Ties go to the earlier tick, then to the highest bid and ask. A tick is in `dispute` if the two
    mids differ by more than `tolerance_bps` basis points. The result has one row per disputed quote
    and one per pair and day for the remaining ticks; pass it to `summarize_daily_agreement` or
    `disputed_ticks`.

    Each source is scanned once. Ticks are deduplicated, and the feed is reduced to one quote per
    millisecond, before sorting in blocks of a few minutes, so a feed burst cannot overload a task.
    """
    match = F.col("match")
    gap_bps = 10_000 * F.abs(
        prices.mid(F.col("bid"), F.col("ask")) / prices.mid_price(match) - 1
    )
    dispute = F.when(
        gap_bps > tolerance_bps, F.struct("file_name", *QUOTE_ORDER, match)
    )
    return (
        _with_matches(file_ticks, feed, window_ms)
        .groupBy(
            "pair",
            clock.millis_to_date(F.col("millis")).alias("date"),
            dispute.alias("dispute"),
        )
        .agg(
            F.sum("feed_ticks").alias("feed_ticks"),
            F.sum("file_ticks").alias("file_ticks"),
            F.sum(F.when(match.isNotNull(), F.col("file_ticks"))).alias("matched"),
            F.max(gap_bps).alias("gap"),
        )
    )


def summarize_daily_agreement(comparison: DataFrame) -> DataFrame:
    """Return tick, match and dispute counts and `max_gap` per pair and date in either source."""
    count_cols = ["feed_ticks", "file_ticks", "matched", "disputed"]
    return (
        comparison.withColumn(
            "disputed", F.when(F.isnotnull("dispute"), F.col("file_ticks"))
        )
        .groupBy("pair", "date")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.max("gap").alias("max_gap"),
        )
        .fillna(0, count_cols)
    )


def disputed_ticks(comparison: DataFrame) -> DataFrame:
    """Return every disputed file tick, including duplicates, with its feed match and `gap`."""
    dispute = F.col("dispute")
    match = dispute["match"]
    disputes_with_counts = comparison.filter(dispute.isNotNull()).select(
        "dispute.file_name",
        "pair",
        clock.millis_to_timestamp(dispute["millis"]).alias("quoted_at"),
        "dispute.bid",
        "dispute.ask",
        clock.millis_to_timestamp(match["millis"]).alias("feed_quoted_at"),
        match["bid"].alias("feed_bid"),
        match["ask"].alias("feed_ask"),
        "gap",
        F.col("file_ticks").alias("copies"),
    )
    return explode_copies(disputes_with_counts).drop("copy_no")
