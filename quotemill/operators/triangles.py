"""Triangular consistency checks: the price of AC should match the cross rate AB * BC."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.cluster import collect_bounded, materialize
from quotemill.functions import clock
from quotemill.operators.currencies import with_currencies
from quotemill.operators.ordered import lookup_as_of
from quotemill.operators.slices import ROWS_PER_SLICE
from quotemill.operators.ticks import QUOTE_ORDER, assign_quote_slices

# Enough for a hundred currencies that are all quoted against each other.
_TRIANGLE_LIMIT = 200_000
_MAX_BUNDLE_DURATION = 52 * clock.WEEK
_PARTIAL_SCHEMA = (
    "pair STRING, via STRING, day INT, checks BIGINT, total DOUBLE, worst DOUBLE"
)


def find_triangles(pairs: DataFrame) -> DataFrame:
    """Find each `pair` AC and currency B (`via`) where `first_leg` AB and `second_leg` BC exist."""
    edges = with_currencies(pairs.select("pair").where(F.length("pair") == 6)).where(
        F.col("base_currency") != F.col("quote_currency")
    )
    return (
        edges.toDF("first_leg", "a", "via")
        .join(edges.toDF("second_leg", "via", "c"), "via")
        .join(edges.toDF("pair", "a", "c"), ["a", "c"])
        .select("pair", "via", "first_leg", "second_leg")
    )


def _compute_triangle_mismatch(
    direct_quotes: pd.DataFrame,
    first_leg: pd.DataFrame,
    second_leg: pd.DataFrame,
    max_age_ms: int,
) -> pd.DataFrame:
    """Compute one triangle's daily mismatch count (`checks`), sum (`total`) and max (`worst`)."""
    ticks = direct_quotes[direct_quotes["copies"] > 0]
    for name, leg in (("first_leg", first_leg), ("second_leg", second_leg)):
        leg_mids = leg[["millis", "mid"]].rename(columns={"mid": name})
        ticks = pd.merge_asof(
            ticks, leg_mids, on="millis", tolerance=max_age_ms
        ).dropna()
    mismatch_bps = (
        10_000 * (ticks["first_leg"] * ticks["second_leg"] / ticks["mid"] - 1).abs()
    )
    return (
        ticks.assign(worst=mismatch_bps, total=mismatch_bps * ticks["copies"])
        .assign(day=ticks["millis"] // clock.DAY)
        .groupby("day", as_index=False)
        .agg(checks=("copies", "sum"), total=("total", "sum"), worst=("worst", "max"))
    )


def triangle_mismatches(
    ticks: DataFrame,
    max_age_ms: int = 5 * clock.SECOND,
    ticks_per_bundle: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Compute the daily deviation of each pair AC from the cross rate AB * BC, in basis points.

    Every clean tick of AC is as-of joined to the latest quotes of both legs, with a tolerance of
    `max_age_ms`. A bundle is a time slice with up to about `ticks_per_bundle` ticks across all
    pairs, plus each pair's last quote before the slice. All triangles share the same bundles.
    A window would duplicate each quote for every triangle it belongs to, and is four times slower.
    """
    quotes = assign_quote_slices(
        ticks, ticks_per_bundle, keys=(), length=_MAX_BUNDLE_DURATION
    )
    last_quote = F.max(F.struct(*QUOTE_ORDER)).alias("value")
    closes = materialize(quotes.groupBy("slice", "pair").agg(last_quote))
    triangles_df = find_triangles(closes.select("pair").distinct())
    triangles = list(
        map(tuple, collect_bounded(triangles_df, _TRIANGLE_LIMIT, "triangles"))
    )

    def check_bundle(bundle_pdf: pd.DataFrame) -> pd.DataFrame:
        bundle_pdf = bundle_pdf.sort_values(list(QUOTE_ORDER))
        bundle_pdf["mid"] = (bundle_pdf["bid"].astype(float) + bundle_pdf["ask"]) / 2
        quotes_by_pair = dict(
            iter(bundle_pdf.groupby("pair")[["millis", "mid", "copies"]])
        )
        results = [
            _compute_triangle_mismatch(
                *(quotes_by_pair[code] for code in (pair, *legs)), max_age_ms
            ).assign(pair=pair, via=via)
            for pair, via, *legs in triangles
            if quotes_by_pair.keys() >= {pair, *legs}
        ]
        return pd.concat(results) if results else pd.DataFrame()

    triangle_pairs = sorted(
        {code for pair, _, *legs in triangles for code in (pair, *legs)}
    )
    exploded_pairs = F.explode(F.lit(triangle_pairs).cast("array<string>"))
    slice_starts = closes.select("slice").distinct().withColumn("pair", exploded_pairs)
    prior_closes = closes.withColumn("slice", F.col("slice") + 1)
    opening_quotes = lookup_as_of(slice_starts, prior_closes, ["pair"], "slice").dropna(
        subset="value"
    )
    return (
        quotes.where(F.col("pair").isin(triangle_pairs))
        .unionByName(
            opening_quotes.select("slice", "pair", "value.*", F.lit(0).alias("copies"))
        )
        .groupBy("slice")
        .applyInPandas(check_bundle, _PARTIAL_SCHEMA)
        .groupBy("pair", "via", F.date_from_unix_date("day").alias("date"))
        .agg(
            F.sum("checks").alias("checks"),
            (F.sum("total") / F.sum("checks")).alias("mean_mismatch"),
            F.max("worst").alias("max_mismatch"),
        )
    )
