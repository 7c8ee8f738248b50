"""Bulk lookups for probes: (probe_id, pair, location, probe_time, amount).

Rows that share a `probe_id` are duplicates and produce one result. Unmatched probes are retained.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.cluster import broadcast_if_small, materialize
from quotemill.functions import clock
from quotemill.operators.ordered import lookup_as_of, aggregate_ranges
from quotemill.operators.rates import compute_monthly_rates
from quotemill.operators.slices import ROWS_PER_SLICE, Slices, sample_for_slicing
from quotemill.operators.ticks import QUOTE_ORDER, clean_ticks

_OFFER_AGGREGATIONS = {"quotes": F.sum, "best_bid": F.max, "best_ask": F.min}


def lookup_daily_ask(probes: DataFrame, daily: DataFrame) -> DataFrame:
    """Look up the mean ask for each probe by exact match on pair and date."""
    asks = materialize(
        daily.groupBy("pair", "date").agg(F.max("avg_ask").alias("avg_ask"))
    )
    return (
        probes.select(
            "probe_id", "pair", F.col("probe_time").cast("date").alias("date")
        )
        .distinct()
        .join(broadcast_if_small(asks), ["pair", "date"], "left")
        .select("probe_id", "pair", "date", "avg_ask")
    )


def lookup_monthly_rate(probes: DataFrame, rates: DataFrame) -> DataFrame:
    """Look up the interest rate for each probe by exact match on location and month."""
    month = F.trunc(F.col("probe_time").cast("date"), "month")
    return (
        probes.select("probe_id", "location", month.alias("month"))
        .distinct()
        .join(compute_monthly_rates(rates), ["location", "month"], "left")
        .select("probe_id", "location", "month", F.col("rate").alias("interest_rate"))
    )


def _lookup_quotes_as_of(
    lookup_times: DataFrame, ticks: DataFrame, slice_size: int
) -> DataFrame:
    """Return the latest quote as of each distinct (pair, millis), in the struct column `value`.

    One pass reduces the ticks to one quote per millisecond in slices that contain a lookup, and to
    the closing quote in all others. Each slice is then sorted independently, seeded with the quote
    in effect at its start.
    """
    sampled_ticks = clean_ticks(sample_for_slicing(ticks, slice_size)).select(
        lookup_times.columns
    )
    sample = sampled_ticks.union(sample_for_slicing(lookup_times, slice_size))
    slices = Slices.fit(sample, ["pair"], "millis", clock.HOUR, slice_size)
    keys = ["slice", "pair"]
    latest_quote = F.max("value").alias("value")
    requests = slices.assign(lookup_times).drop("is_point")
    requested_slices = materialize(requests.select(*keys).distinct())

    aggregated_quotes = materialize(
        slices.assign(clean_ticks(ticks).select("pair", *QUOTE_ORDER))
        .join(
            broadcast_if_small(requested_slices.withColumn("is_asked", F.lit(True))),
            keys,
            "left",
        )
        .withColumn("value", F.struct(*QUOTE_ORDER))
        .groupBy(*keys, F.when(F.col("is_asked"), F.col("millis")).alias("millis"))
        .agg(latest_quote)
    )
    closing_quotes = (
        aggregated_quotes.groupBy(*keys)
        .agg(latest_quote)
        .withColumn("slice", F.col("slice") + 1)
    )
    opening_quotes = lookup_as_of(
        requested_slices, closing_quotes, ["pair"], "slice"
    ).withColumn("millis", F.col("slice"))
    quotes = opening_quotes.unionByName(aggregated_quotes.dropna(subset="millis"))
    return lookup_as_of(requests, quotes, keys, "millis").drop("slice")


def value_at_quote(
    probes: DataFrame,
    ticks: DataFrame,
    max_age_ms: int = 72 * clock.HOUR,
    slice_size: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Value each amount at its pair's latest clean quote, if that is at most `max_age_ms` old.

    A positive amount buys the base currency at the ask; any other sells it at the bid.
    """
    probe_time = F.col("probe_time")
    distinct_probes = materialize(
        probes.select(
            "probe_id",
            "pair",
            "amount",
            clock.floor_millis(probe_time).alias("millis"),
            (clock.ceil_millis(probe_time) - max_age_ms).alias("oldest"),
        ).distinct()
    )
    lookup_times = distinct_probes.select("pair", "millis").dropna().distinct()
    latest_quotes = _lookup_quotes_as_of(lookup_times, ticks, slice_size)
    quote = F.when(F.col("value.millis") >= F.col("oldest"), F.col("value"))
    price = F.when(F.col("amount") > 0, quote["ask"]).otherwise(quote["bid"])
    return distinct_probes.join(latest_quotes, ["pair", "millis"], "left").select(
        "probe_id",
        clock.millis_to_timestamp(quote["millis"]).alias("quoted_at"),
        quote["bid"].alias("bid"),
        quote["ask"].alias("ask"),
        (F.col("amount") * price).alias("quote_amount"),
    )


def build_offers(ticks: DataFrame) -> DataFrame:
    """Project clean ticks to (pair, at, quotes, best_bid, best_ask) for `find_best_offers`."""
    return clean_ticks(ticks).select(
        "pair",
        F.col("millis").alias("at"),
        F.lit(1).cast("long").alias("quotes"),
        F.col("bid").alias("best_bid"),
        F.col("ask").alias("best_ask"),
    )


def build_offer_requests(probes: DataFrame) -> DataFrame:
    """Project probes to (probe_id, pair, first); `first` is the earliest millisecond to match."""
    return probes.select(
        "probe_id", "pair", clock.ceil_millis(F.col("probe_time")).alias("first")
    )


def find_best_offers(
    requests: DataFrame, offers: DataFrame, horizon_ms: int = clock.MINUTE
) -> DataFrame:
    """Add the quote count, highest bid and lowest ask over each request's next `horizon_ms`."""
    ranges = requests.select(
        "pair", "first", (F.col("first") + horizon_ms - 1).alias("last")
    ).dropna()
    offers_per_ms = offers.groupBy("pair", "at").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _OFFER_AGGREGATIONS.items())
    )
    totals = aggregate_ranges(
        offers_per_ms,
        ranges,
        ["pair"],
        lambda millis: clock.time_bucket(millis, horizon_ms),
        _OFFER_AGGREGATIONS,
    )
    return (
        requests.join(totals, ["pair", "first"], "left")
        .select(*requests.columns, *_OFFER_AGGREGATIONS)
        .fillna({"quotes": 0})
    )
