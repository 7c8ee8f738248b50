"""Ticks reduced to days, and days to longer periods.

This is where the volume ends: each task folds its ticks into a few rows per day before anything is
shuffled. A pair then has at most one row per calendar day, however many ticks there were, which is
why operators on daily rows may window over a whole pair.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions import clock, prices
from quotemill.operators.ticks import clean_ticks

SIDES = ("bid", "ask")

# Totals can be combined across files, batches and periods, which means cannot.
TOTALS_SCHEMA = (
    "ticks BIGINT, "
    "min_bid FLOAT, max_bid FLOAT, sum_bid DOUBLE, count_bid BIGINT, "
    "min_ask FLOAT, max_ask FLOAT, sum_ask DOUBLE, count_ask BIGINT"
)


def by_date() -> WindowSpec:
    """The daily rows of each pair, oldest first."""
    return Window.partitionBy("pair").orderBy("date")


def tick_total_aggs() -> list[Column]:
    """Aggregates from ticks to the columns of `TOTALS_SCHEMA`."""
    folds = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.count}
    return [F.count("*").alias("ticks")] + [
        fold(side).alias(f"{name}_{side}")
        for side in SIDES
        for name, fold in folds.items()
    ]


def combined_total_aggs() -> list[Column]:
    """Aggregates from several rows of totals to one."""
    folds = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.sum}
    return [F.sum("ticks").alias("ticks")] + [
        fold(f"{name}_{side}").alias(f"{name}_{side}")
        for side in SIDES
        for name, fold in folds.items()
    ]


def quote_stats() -> list[Column]:
    """The low, high and per-tick mean of each side, from a row of totals."""
    return [
        column
        for side in SIDES
        for column in (
            F.col(f"min_{side}"),
            F.col(f"max_{side}"),
            F.try_divide(f"sum_{side}", f"count_{side}").alias(f"avg_{side}"),
        )
    ]


def _aggregate_days(
    ticks: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group on the day as written and parse it afterwards, once per day instead of per tick.

    Each valid `date` comes once per key; a null one comes once for each way of being unreadable.
    """
    written = F.col("written_day")
    # Tying the date to an aggregate stops later filters on it from moving back down to the ticks.
    parsed = F.when(F.count("*") > 0, clock.tick_date(written))
    return (
        ticks.withColumn("written_day", F.substring("tick_time", 1, 8))
        .groupBy(*keys, written)
        .agg(parsed.alias("date"), *aggregates)
        .drop("written_day")
    )


def aggregate_daily_totals(
    ticks: DataFrame, keys: Sequence[str] = ("pair",)
) -> DataFrame:
    """Totals per key and date, leaving out ticks without a readable date."""
    return _aggregate_days(ticks, keys, *tick_total_aggs()).filter(
        F.col("date").isNotNull()
    )


def compute_daily_totals(
    ticks: DataFrame, keys: Sequence[str] = ("pair",)
) -> DataFrame:
    """Totals per key and date, with one null-date row for a key's undated ticks."""
    days = _aggregate_days(ticks, keys, *tick_total_aggs())
    return days.groupBy(*keys, "date").agg(*combined_total_aggs())


def compute_daily_stats(ticks: DataFrame, keys: Sequence[str] = ("pair",)) -> DataFrame:
    """The core fact table: low, high and mean bid and ask per key and date.

    Nothing is filtered. Repeated and implausible quotes count, a null bid leaves its tick's ask in,
    and undated ticks form one row with a null date.
    """
    return compute_daily_totals(ticks, keys).select(*keys, "date", *quote_stats())


def compute_stats_for_days(ticks: DataFrame, days: Sequence[date | None]) -> DataFrame:
    """The `daily_stats` of just some days, and a row without values for every pair.

    The days are matched as text, which reaches the scan; the pairs come from their column alone.
    """
    prefixes = [day.isoformat().replace("-", "") for day in days if day]
    wanted = reduce(or_, map(F.col("tick_time").startswith, prefixes), F.lit(False))
    pairs = ticks.select("pair").distinct()
    return compute_dated_stats(ticks.filter(wanted)).unionByName(
        pairs, allowMissingColumns=True
    )


def compute_dated_stats(ticks: DataFrame) -> DataFrame:
    """`daily_stats` without the null-date rows, for one shuffle less."""
    return aggregate_daily_totals(ticks).select("pair", "date", *quote_stats())


def compute_daily_prices_with_nulls(ticks: DataFrame) -> DataFrame:
    """`daily_prices` plus rows with a null date or price, so that every pair with a tick shows."""
    ask = F.col("ask")
    return _aggregate_days(
        ticks, ["pair"], F.avg(F.when(prices.is_valid_price(ask), ask)).alias("price")
    )


def compute_daily_prices(ticks: DataFrame) -> DataFrame:
    """The `price` that analyses use: the mean finite, positive ask per pair and date."""
    return compute_daily_prices_with_nulls(ticks).dropna(subset=["date", "price"])


def compute_daily_quotes(ticks: DataFrame) -> DataFrame:
    """What could be traded at: the mean `bid` and `ask` of the clean ticks per pair and date."""
    days = clean_ticks(ticks).groupBy(
        "pair", clock.millis_to_date(F.col("millis")).alias("date")
    )
    return days.agg(*(F.avg(side).alias(side) for side in SIDES))


def compute_daily_returns(daily: DataFrame) -> DataFrame:
    """The `log_return` of each daily price since the pair's previous priced date."""
    log_return = F.ln(F.col("price") / F.lag("price").over(by_date()))
    return daily.select("pair", "date", log_return.alias("log_return")).dropna(
        subset="log_return"
    )


def compute_monthly_changes(daily: DataFrame) -> DataFrame:
    """Percent `price_change` between the closing daily prices of a `month` and the one before."""
    by_month = Window.partitionBy("pair").orderBy("month")
    follows_on = F.lag("month").over(by_month) == F.add_months("month", -1)
    change = prices.percent_growth(F.lag("close").over(by_month), F.col("close"))
    return (
        daily.repartition("pair")
        .groupBy("pair", F.trunc("date", "month").alias("month"))
        .agg(F.max_by("price", "date").alias("close"))
        .select("pair", "month", F.when(follows_on, change).alias("price_change"))
        .dropna(subset="price_change")
    )


def roll_up_by_period(totals: DataFrame) -> DataFrame:
    """Dated totals rolled up per pair by month, quarter, year and all time; means weigh ticks."""
    starts = {grain: F.trunc("date", grain) for grain in ("month", "quarter", "year")}
    starts["all"] = F.lit(None).cast("date")
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    keys = ("pair", "grain", "period_start")
    return (
        totals.select("*", F.inline(F.array(*periods)))
        .groupBy(*keys)
        .agg(F.count("*").alias("days"), *combined_total_aggs())
        .select(*keys, "ticks", "days", *quote_stats())
    )


def forward_fill_prices(daily: DataFrame) -> DataFrame:
    """A price for every day from a pair's first priced date to its last, carried forward."""
    stands_until = F.coalesce(F.date_sub(F.lead("date").over(by_date()), 1), "date")
    return (
        daily.select(
            "pair",
            "price",
            F.col("date").alias("source_date"),
            stands_until.alias("until"),
        )
        .withColumn("date", F.explode(F.sequence("source_date", "until")))
        .select(
            "pair",
            "date",
            "price",
            "source_date",
            F.datediff("date", "source_date").alias("days_stale"),
        )
    )
