"""Parsing of raw ticks into typed quotes, and aggregations shared by most intraday operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.functions import clock, prices
from quotemill.functions.lines import parse_fields
from quotemill.operators.slices import Slices, sample_for_slicing

# Ticks have no id and can share a millisecond, so prices break ties in every ordering.
QUOTE_ORDER = ("millis", "bid", "ask")


def with_tick_fields(lines: DataFrame) -> DataFrame:
    """Parse each CSV `line_text` into the columns of `schemas.TICK_FILE`."""
    return parse_fields(lines, schemas.TICK_FILE)


def with_millis(df: DataFrame) -> DataFrame:
    """Strictly parse `tick_time` into `millis`, without trimming. Invalid times become null."""
    # Predicate pushdown would duplicate the parse expression in every filter and join condition.
    # The explode acts as a pushdown barrier, so each timestamp is parsed only once.
    return (
        df.withColumn("millis", clock.parse_time_digits(F.col("tick_time")))
        .withColumn("millis", clock.digits_to_millis(F.col("millis")))
        .withColumn("millis", F.explode(F.array("millis")))
    )


def defect() -> Column:
    """Return a tick's rejection reason: 'bad_time', 'bad_price', 'crossed', or null if valid.

    Requires the `millis` column added by `with_millis`.
    """
    bid, ask = F.col("bid"), F.col("ask")
    return (
        F.when(F.isnull("millis"), "bad_time")
        .when(
            ~(prices.is_valid_price(bid) & prices.is_valid_price(ask)).eqNullSafe(True),
            "bad_price",
        )
        .when(bid > ask, "crossed")
    )


def get_invalid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks that `clean_ticks` filters out, with `millis` and a rejection `reason`."""
    return (
        with_millis(ticks).withColumn("reason", defect()).filter(F.isnotnull("reason"))
    )


def parse_tick_dates(ticks: DataFrame) -> DataFrame:
    """Replace each tick's timestamp with its `date`, which is null if it cannot be parsed."""
    date = clock.tick_date(F.col("tick_time"))
    return ticks.select("pair", "ym", date.alias("date"), "bid", "ask")


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a valid timestamp and finite prices satisfying 0 < bid <= ask.

    Adds `millis`, `mid` and `spread`. Duplicates are retained.
    """
    bid, ask = F.col("bid"), F.col("ask")
    return (
        with_millis(ticks.filter(prices.is_valid_quote(bid, ask)))
        .filter(F.isnotnull("millis"))
        .withColumns({"mid": prices.mid(bid, ask), "spread": prices.spread(bid, ask)})
    )


def deduplicate_quotes(ticks: DataFrame) -> DataFrame:
    """Deduplicate clean ticks, recording each tick's occurrence count in `copies`.

    Partial aggregation collapses duplicates before the shuffle, so a heavily duplicated tick does
    not become a hot key in downstream sorts.
    """
    return (
        clean_ticks(ticks)
        .groupBy("pair", *QUOTE_ORDER)
        .agg(F.count("*").alias("copies"))
    )


def assign_quote_slices(
    ticks: DataFrame,
    max_rows: int,
    keys: Sequence[str] = ("pair",),
    length: int = clock.HOUR,
) -> DataFrame:
    """Assign each clean tick a `slice`: a time bucket of `length` ms, split further if oversized.

    A slice has up to about `max_rows` rows per `keys` group. Single-millisecond slices cannot be
    split further, so only those are deduplicated, with occurrence counts in `copies`.
    """
    slices = Slices.fit(
        clean_ticks(sample_for_slicing(ticks, max_rows)),
        keys,
        "millis",
        length,
        max_rows,
    )
    quotes = slices.assign(clean_ticks(ticks).select("pair", *QUOTE_ORDER))
    columns = ["slice", "pair", *QUOTE_ORDER]
    range_quotes = quotes.filter(~F.col("is_point")).select(
        *columns, F.lit(1).alias("copies")
    )
    point_quotes = (
        quotes.filter("is_point").groupBy(*columns).agg(F.count("*").alias("copies"))
    )
    return range_quotes.unionByName(point_quotes)


def slice_window() -> WindowSpec:
    """Return an ordered window per slice and pair for the output of `assign_quote_slices`."""
    return Window.partitionBy("slice", "pair").orderBy(*QUOTE_ORDER)


def deduplicate_within_slices(quotes: DataFrame) -> DataFrame:
    """Deduplicate `assign_quote_slices` output, sharing a sort with later `slice_window` steps."""
    quote = F.struct(*QUOTE_ORDER)
    is_new = ~quote.eqNullSafe(F.lag(quote).over(slice_window()))
    return quotes.withColumn("is_new", is_new).filter("is_new").drop("is_new", "copies")


def slot_closes(ticks: DataFrame, length: int) -> DataFrame:
    """Return the last quote (`close` struct) and tick count per pair and `slot` of `length` ms."""
    # Group by slot first: this is a sort-based aggregation, and numbers sort faster than strings.
    return (
        clean_ticks(ticks)
        .groupBy(clock.time_bucket(F.col("millis"), length).alias("slot"), "pair")
        .agg(F.max(F.struct(*QUOTE_ORDER)).alias("close"), F.count("*").alias("ticks"))
    )


def slot_returns(ticks: DataFrame, length: int) -> DataFrame:
    """Compute each slot's `log_return` from the pair's previous non-empty slot that day, if any."""
    close = F.col("close")
    previous_close = F.lag(close).over(
        Window.partitionBy("date", "pair").orderBy("slot")
    )
    return (
        slot_closes(ticks, length)
        .withColumns(
            {
                "date": clock.millis_to_date(F.col("slot") * length),
                "close": prices.mid_price(close),
            }
        )
        .select(
            "pair",
            "date",
            "slot",
            "ticks",
            F.ln(close / previous_close).alias("log_return"),
        )
    )
