"""Event studies: price responses to a calendar of world events.

Events have the schema (event_id, event_time, country). Rows that share an `event_id` are
duplicates and are counted once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.cluster import broadcast_if_small, materialize
from quotemill.functions import clock, prices
from quotemill.operators.currencies import distinct_pairs
from quotemill.operators.daily import by_date, compute_daily_prices_with_nulls
from quotemill.operators.ordered import aggregate_ranges
from quotemill.operators.strength import counterpart_gain, per_anchor
from quotemill.operators.ticks import clean_ticks


def _get_timestamped_events(events: DataFrame, *columns: Column) -> DataFrame:
    return (
        events.filter(F.col("event_time").isNotNull())
        .select("event_id", *columns)
        .distinct()
    )


def compute_counterpart_responses(
    events: DataFrame, ticks: DataFrame, currencies: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute each counterpart's percent change against the currency of the event's country.

    Compares the nearest daily prices within `window_days` before and after the event date.
    """
    daily = materialize(compute_daily_prices_with_nulls(ticks))
    counterparts = per_anchor(distinct_pairs(daily), currencies)
    offsets = [days for days in range(-window_days, window_days + 1) if days]
    offset = F.col("offset")
    has_price = F.isnotnull("price")
    growth = prices.percent_growth(F.col("price_before"), F.col("price_after"))
    return (
        _get_timestamped_events(
            events,
            F.col("country").alias("anchor"),
            F.col("event_time").cast("date").alias("day"),
        )
        .join(counterparts, "anchor")
        .withColumn("offset", F.explode(F.lit(offsets)))
        .withColumn("date", F.date_add("day", offset))
        .join(daily, ["pair", "date"], "left")
        .groupBy("event_id", "pair", F.col("country").alias("counterpart"), "side")
        .agg(
            F.max_by("price", F.when(has_price & (offset < 0), offset)).alias(
                "price_before"
            ),
            F.min_by("price", F.when(has_price & (offset > 0), offset)).alias(
                "price_after"
            ),
        )
        .withColumn("percent_change", counterpart_gain(growth))
        .drop("side")
    )


def find_largest_moves(
    daily: DataFrame, events: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each pair's `top_n` largest daily moves, with the event count for the days spanned."""
    change = prices.percent_growth(F.lag("price").over(by_date()), F.col("price"))
    rank_window = Window.partitionBy("pair").orderBy(
        F.abs("percent_change").desc(), "date"
    )
    events_per_day = (
        _get_timestamped_events(events, F.col("event_time").cast("date").alias("day"))
        .groupBy("day")
        .count()
    )
    return (
        daily.withColumn("previous_date", F.lag("date").over(by_date()))
        .withColumn("percent_change", change)
        .dropna(subset="previous_date")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumn("day", F.explode(F.sequence("previous_date", "date")))
        .join(events_per_day, "day", "left")
        .groupBy("pair", "place", "date", "previous_date", "percent_change")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("event_count"))
    )


def compute_event_window_activity(
    events: DataFrame, ticks: DataFrame, window_ms: int = clock.HOUR
) -> DataFrame:
    """Compute each pair's tick count, mean mid and mean spread before and after each event.

    Both windows are `window_ms` long. Ticks far from every event are dropped before the shuffle.
    The rest are never joined to events: each window is computed from running totals, so the cost
    per tick does not grow with the number of events.
    """
    event_times = _get_timestamped_events(
        events, clock.ceil_millis(F.col("event_time")).alias("moment")
    )
    window_starts = F.create_map(
        F.lit("before"), F.col("moment") - window_ms, F.lit("after"), F.col("moment")
    )
    windows = event_times.select(
        "event_id", F.explode(window_starts).alias("side", "first")
    )

    def block_of(millis: Column) -> Column:
        return clock.time_bucket(millis, window_ms)

    first_block = block_of(F.col("first"))
    window_blocks = (
        windows.select("first")
        .distinct()
        .withColumn("block", F.explode(F.array(first_block, first_block + 1)))
    )
    nearby_ticks = materialize(
        clean_ticks(ticks)
        .withColumn("block", block_of(F.col("millis")))
        .groupBy("pair", "block", F.col("millis").alias("at"))
        .agg(
            F.count("*").alias("ticks"),
            *(F.sum(name).alias(name) for name in ("mid", "spread")),
        )
        .join(
            broadcast_if_small(window_blocks.select("block").distinct()),
            "block",
            "left_semi",
        )
    )
    ranges = (
        nearby_ticks.select("pair", "block")
        .distinct()
        .join(window_blocks, "block")
        .withColumn("last", F.col("first") + window_ms - 1)
    )
    totals = aggregate_ranges(
        nearby_ticks,
        ranges,
        ["pair"],
        block_of,
        {"ticks": F.sum, "mid": F.sum, "spread": F.sum},
    ).filter(F.col("ticks") > 0)

    metrics = {
        "ticks": F.col("ticks"),
        "mid": F.col("mid") / F.col("ticks"),
        "spread": F.col("spread") / F.col("ticks"),
    }
    return (
        windows.join(totals, "first")
        .groupBy("event_id", "pair")
        .agg(
            *(
                F.max(F.when(F.col("side") == side, metric)).alias(f"{name}_{side}")
                for name, metric in metrics.items()
                for side in ("before", "after")
            )
        )
        .fillna(0, ["ticks_before", "ticks_after"])
    )
