"""Order-dependent intraday metrics computed from clean ticks.

No window here spans a pair's full tick history. Ticks are either aggregated into time slots before
the shuffle, or sorted within short time slices whose partial results are then merged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.cluster import materialize
from quotemill.functions import clock, prices, statistics
from quotemill.operators.slices import ROWS_PER_SLICE
from quotemill.operators.ticks import (
    QUOTE_ORDER,
    clean_ticks,
    slice_window,
    assign_quote_slices,
    slot_returns,
)


def build_ohlc_bars(ticks: DataFrame, slot_ms: int = clock.MINUTE) -> DataFrame:
    """Build mid-price OHLC bars per pair and slot of `slot_ms`. Empty slots produce no row."""
    quote = F.struct(*QUOTE_ORDER)
    metrics = {
        "open_mid": prices.mid_price(F.min(quote)),
        "high_mid": F.max("mid"),
        "low_mid": F.min("mid"),
        "close_mid": prices.mid_price(F.max(quote)),
        "ticks": F.count("*"),
    }
    return (
        clean_ticks(ticks)
        .groupBy(clock.time_bucket(F.col("millis"), slot_ms).alias("slot"), "pair")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            "pair",
            clock.millis_to_timestamp(F.col("slot") * slot_ms).alias("bar_start"),
            *metrics,
        )
    )


def time_weighted_quotes(
    ticks: DataFrame, slice_size: int = ROWS_PER_SLICE
) -> DataFrame:
    """Compute the daily time-weighted mean bid and ask.

    Each quote is weighted by the time until the next quote, or until midnight for the day's last.
    Slices are aggregated independently. The last quote in a slice is weighted afterwards, using
    the first timestamp in that day's next non-empty slice.
    """
    millis, duration = F.col("millis"), F.col("stood")
    side_prices = {side: F.col(side).cast("double") for side in ("bid", "ask")}
    slice_summaries = (
        assign_quote_slices(ticks, slice_size)
        .withColumn("stood", F.lead(millis).over(slice_window()) - millis)
        .groupBy("slice", "pair")
        .agg(
            F.min(millis).alias("first"),
            F.max(millis).alias("last"),
            *(
                F.sum(price * F.zeroifnull(duration)).alias(side)
                for side, price in side_prices.items()
            ),
            *(
                F.max(F.when(duration.isNull(), price)).alias(f"last_{side}")
                for side, price in side_prices.items()
            ),
        )
        .withColumn("date", clock.millis_to_date(F.col("first")))
    )
    midnight = (clock.time_bucket(F.col("first"), clock.DAY) + 1) * clock.DAY
    next_quote_time = F.lead("first").over(
        Window.partitionBy("date", "pair").orderBy("slice")
    )
    last_duration = F.col("until") - F.col("last")
    covered_ms = F.sum(F.col("until") - F.col("first"))
    totals = {
        side: F.sum(F.col(side) + F.col(f"last_{side}") * last_duration)
        for side in side_prices
    }
    means = [
        (total / covered_ms).alias(f"weighted_{side}") for side, total in totals.items()
    ]
    return (
        slice_summaries.withColumn("until", F.coalesce(next_quote_time, midnight))
        .groupBy("pair", "date")
        .agg(covered_ms.alias("covered_ms"), *means)
    )


def compute_realized_volatility(
    ticks: DataFrame, slot_ms: int = 5 * clock.MINUTE
) -> DataFrame:
    """Compute daily realized volatility: sqrt(sum of squared slot returns), not annualised."""
    log_return = F.col("log_return")
    return (
        slot_returns(ticks, slot_ms)
        .dropna(subset="log_return")
        .groupBy("pair", "date")
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("max_abs_return"),
        )
    )


def compute_lead_lag(
    ticks: DataFrame,
    slot_ms: int = 10 * clock.SECOND,
    max_lag: int = 3,
    min_matches: int = 3,
) -> DataFrame:
    """Correlate the most active pair's slot returns with each other pair's, `lag_slots` later."""
    slots = materialize(slot_returns(ticks, slot_ms).drop("date"))
    most_active = (
        slots.groupBy("pair")
        .agg(F.sum("ticks").alias("ticks"))
        .orderBy(F.desc("ticks"), "pair")
    ).first()
    leader = F.lit(most_active["pair"] if most_active else None).cast("string")

    returns = slots.dropna(subset="log_return")
    leader_returns = (
        returns.filter(F.col("pair") == leader)
        .withColumn("lag_slots", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))))
        .select(
            (F.col("slot") + F.col("lag_slots")).alias("slot"),
            "lag_slots",
            F.col("log_return").alias("leading"),
        )
    )
    correlation = statistics.correlation(F.col("leading"), F.col("log_return"))
    return (
        returns.filter(F.col("pair") != leader)
        .join(leader_returns, "slot")
        .groupBy("pair", "lag_slots")
        .agg(
            leader.alias("leader"),
            F.count("*").alias("matches"),
            correlation.alias("correlation"),
        )
        .filter(F.col("matches") >= min_matches)
    )
