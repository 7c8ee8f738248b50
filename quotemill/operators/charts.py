"""Data preparation for the price and interest-rate charts."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.cluster import materialize, repartition_across_cores
from quotemill.functions import clock, prices
from quotemill.functions.pairs import explode_pair_sides
from quotemill.operators.ordered import aggregate_ranges

# Lookback in months for each chart range preset. 'All' covers every four-digit year.
PRESET_MONTHS = {"6M": 6, "1Y": 12, "3Y": 36, "5Y": 60, "10Y": 120, "All": 12 * 10_000}


def _preset_months(preset: Column) -> Column:
    months_by_preset = F.create_map(
        *map(F.lit, chain.from_iterable(PRESET_MONTHS.items()))
    )
    return F.coalesce(months_by_preset[preset], F.lit(PRESET_MONTHS["All"]))


def get_requested_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct pairs referenced by chart requests."""
    return requests.select(F.explode("pairs").alias("pair")).dropna().distinct()


def price_series(daily: DataFrame, pairs: DataFrame | Sequence[str]) -> DataFrame:
    """Return daily mean bid and ask for `pairs`. Passing a list enables predicate pushdown."""
    if isinstance(pairs, DataFrame):
        filtered_df = daily.join(pairs, "pair", "left_semi")
    else:
        filtered_df = daily.where(F.col("pair").isin(list(pairs)))
    return filtered_df.where(F.col("date").isNotNull()).select(
        "pair", "date", "avg_bid", "avg_ask"
    )


def price_lines(series: DataFrame) -> DataFrame:
    """Unpivot a price series into '<pair> Bid' and '<pair> Ask' chart lines."""
    sides = [F.col("avg_bid").alias("Bid"), F.col("avg_ask").alias("Ask")]
    return series.unpivot(["pair", "date"], sides, "side", "price").select(
        "pair", F.concat_ws(" ", "pair", "side").alias("series"), "date", "price"
    )


def rate_lines(pairs: DataFrame, rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return the full rate history, as published, for each pair's base and quote countries."""
    locations = currencies.select("currency", F.col("country").alias("location"))
    return (
        pairs.select("pair", explode_pair_sides(F.col("pair")))
        .join(locations, "currency")
        .join(rates, "location")
        .select("pair", "side", "location", "date", "value")
    )


def date_extent(series: DataFrame, label: str) -> DataFrame:
    """Return one row with the minimum and maximum date of a series, for the chart axis."""
    return series.agg(
        F.lit(label).alias("series"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def last_date(series: DataFrame) -> Column:
    """Return the latest date in a series as a scalar subquery."""
    return series.agg(F.max("date")).scalar()


def trailing_ranges(
    series: DataFrame,
    presets: Sequence[str] = tuple(PRESET_MONTHS),
    end: Column | None = None,
) -> DataFrame:
    """Return the dated rows for each `preset`, looking back from `end` (default: `last_date`)."""
    if unknown := set(presets) - set(PRESET_MONTHS):
        raise ValueError(
            f"Unknown presets {sorted(unknown)}; choose from {list(PRESET_MONTHS)}."
        )
    if end is None:
        series = materialize(series)
        end = last_date(series)
    return series.select(F.explode(F.lit(list(presets))).alias("preset"), "*").where(
        F.col("date") >= F.add_months(end, -_preset_months(F.col("preset")))
    )


def summarize_requests(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute the count, min, max and percent change of the daily mean ask per request and pair.

    Each date range ends on the request date; an unknown preset defaults to the full history. Each
    distinct pair and range is aggregated once, even if several requests share it.
    """
    months = _preset_months(F.col("preset"))
    end = F.col("requested_at").cast("date")
    request_ranges = materialize(
        requests.select(
            "request_id",
            F.explode("pairs").alias("pair"),
            months.alias("months"),
            F.unix_date(F.add_months(end, -months)).alias("first"),
            F.unix_date(end).alias("last"),
        )
        .dropna(subset="pair")
        .distinct()
    )
    dated_ask = F.struct("date", "avg_ask")
    points = daily.where(
        F.col("date").isNotNull() & F.col("avg_ask").isNotNull()
    ).select(
        "pair",
        F.explode(F.lit(list(PRESET_MONTHS.values()))).alias("months"),
        F.unix_date("date").alias("at"),
        F.lit(1).alias("points"),
        F.col("avg_ask").alias("low_ask"),
        F.col("avg_ask").alias("high_ask"),
        dated_ask.alias("earliest"),
        dated_ask.alias("latest"),
    )
    range_stats = aggregate_ranges(
        points,
        request_ranges,
        keys=["pair", "months"],
        block_of=lambda day: F.floor(
            clock.month_index(F.date_from_unix_date(day)) / F.col("months")
        ),
        folds=dict(
            points=F.sum, low_ask=F.min, high_ask=F.max, earliest=F.min, latest=F.max
        ),
    )
    change = prices.percent_change(F.col("earliest.avg_ask"), F.col("latest.avg_ask"))
    return request_ranges.join(
        range_stats, ["pair", "months", "first", "last"], "left"
    ).select(
        "request_id",
        "pair",
        F.coalesce("points", F.lit(0)).alias("points"),
        "low_ask",
        "high_ask",
        change.alias("percent_change"),
    )


def select_line_vertices(
    days: np.ndarray, price: np.ndarray, tolerance: float
) -> list[int]:
    """Return vertex indices whose linear interpolation fits all prices within relative `tolerance`.

    Each segment extends greedily to the farthest feasible point, so no vertex is redundant.
    """
    vertices = [0]
    while (start := vertices[-1]) < len(days) - 1:
        day_offsets = days[start + 1 :] - days[start]
        next_prices = price[start + 1 :]
        slope = (next_prices - price[start]) / day_offsets
        min_slope = np.maximum.accumulate(slope - tolerance * next_prices / day_offsets)
        max_slope = np.minimum.accumulate(slope + tolerance * next_prices / day_offsets)
        vertices.append(
            start + 1 + np.flatnonzero((min_slope <= slope) & (slope <= max_slope))[-1]
        )
    return vertices


def simplify_lines(daily: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Downsample each pair's daily prices, keeping the relative error within `tolerance`."""

    def downsample(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        vertices = select_line_vertices(
            pdf["day"].to_numpy(), pdf["price"].to_numpy(), tolerance
        )
        return pdf.iloc[vertices]

    return (
        repartition_across_cores(
            daily.select("pair", F.unix_date("date").alias("day"), "price"), "pair"
        )
        .groupBy("pair")
        .applyInPandas(downsample, "pair STRING, day INT, price DOUBLE")
        .select("pair", F.date_from_unix_date("day").alias("date"), "price")
    )
