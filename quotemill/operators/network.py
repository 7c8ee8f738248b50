"""The currency graph, with currencies as nodes and quoted pairs as edges.

Ticks are first reduced to one edge per pair and day or month, so the joins here scale with the
date range and the number of currencies, not with tick volume.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.cluster import materialize, repartition_across_cores
from quotemill.functions import clock
from quotemill.functions.pairs import explode_pair_sides, has_distinct_currencies
from quotemill.operators.ticks import clean_ticks

_EDGE_KEYS = ["from_currency", "to_currency"]


def _build_directed_edges(pairs: DataFrame) -> DataFrame:
    """Emit both directed edges per row with a valid pair; `side` refers to `from_currency`."""
    return (
        pairs.select("*", explode_pair_sides(F.col("pair")))
        .filter(has_distinct_currencies(F.col("pair")))
        .withColumnsRenamed({"currency": "from_currency", "other": "to_currency"})
    )


def _is_forward() -> Column:
    return F.col("side") == "base"


def compute_cross_rates(daily: DataFrame) -> DataFrame:
    """Compute daily cross rates for currencies with no direct quote, via one common currency.

    `bridges` counts the intermediate currencies available on that date, and `via` is the
    alphabetically first of them.
    """
    price = F.col("price")
    direct_rate = F.max(F.when(_is_forward(), price))
    inverse_rate = 1 / F.max(F.when(~_is_forward(), price))
    legs = (
        repartition_across_cores(_build_directed_edges(materialize(daily)), "date")
        .groupBy("date", *_EDGE_KEYS)
        .agg(F.coalesce(direct_rate, inverse_rate).alias("rate"))
    )
    keys = ["date", "base_currency", "quote_currency"]
    bridge = F.struct("via", (F.col("first_leg") * F.col("second_leg")).alias("price"))
    return (
        legs.toDF("date", "base_currency", "via", "first_leg")
        .join(legs.toDF("date", "via", "quote_currency", "second_leg"), ["date", "via"])
        .filter(F.col("base_currency") < F.col("quote_currency"))
        .groupBy(*keys)
        .agg(F.count("*").alias("bridges"), F.min(bridge).alias("bridge"))
        .join(legs.toDF(*keys, "rate"), keys, "left_anti")
        .select(*keys, "bridges", "bridge.via", "bridge.price")
    )


def compute_route_hops(ticks: DataFrame) -> DataFrame:
    """Compute the shortest path length between every two connected currencies, per file month.

    Runs a breadth-first search from all currencies in all months at once, with one join per hop.
    `group_currency` identifies a connected component by its alphabetically first currency.
    """
    keys = ["ym", *_EDGE_KEYS]
    edges = _build_directed_edges(
        materialize(ticks.select("ym", "pair").distinct())
    ).select(*keys)
    outgoing_edges = edges.withColumnRenamed("from_currency", "via")
    sources = edges.withColumn("to_currency", F.col("from_currency"))
    frontiers = [sources, materialize(edges.distinct())]
    while not frontiers[-1].isEmpty():
        # Edges are bidirectional, so a hop can only revisit nodes in the last two frontiers.
        next_frontier = (
            frontiers[-1]
            .withColumnRenamed("to_currency", "via")
            .join(outgoing_edges, ["ym", "via"])
            .select(*keys)
            .subtract(frontiers[-1].unionByName(frontiers[-2]))
        )
        frontiers.append(materialize(next_frontier))

    routes = reduce(
        DataFrame.unionByName,
        (
            frontier.withColumn("hops", F.lit(hops))
            for hops, frontier in enumerate(frontiers)
            if hops
        ),
    )
    min_reachable = F.min("to_currency").over(Window.partitionBy("ym", "from_currency"))
    return routes.withColumn("group_currency", F.least("from_currency", min_reachable))


def _join_legs(first_legs: DataFrame, second_legs: DataFrame) -> DataFrame:
    """Join consecutive legs into routes, dropping any route that visits a currency twice.

    Legs have the schema (date, from_currency, stop, to_currency, rate), where `stop` is the
    intermediate currency, or null for a direct conversion.
    """
    later_currencies = [F.col("last_stop"), F.col("to_currency")]
    has_cycle = F.col("from_currency").isin(later_currencies) | F.col(
        "first_stop"
    ).isin(later_currencies)
    return (
        first_legs.toDF("date", "from_currency", "first_stop", "stop", "head_rate")
        .join(
            second_legs.toDF("date", "stop", "last_stop", "to_currency", "tail_rate"),
            ["date", "stop"],
        )
        .filter(~has_cycle.eqNullSafe(True))
        .withColumn("rate", F.col("head_rate") * F.col("tail_rate"))
        .drop("head_rate", "tail_rate")
    )


def find_best_conversions(ticks: DataFrame) -> DataFrame:
    """Find the best daily rate from one currency to another in up to four conversions.

    A pair's base currency is sold at the day's mean clean bid and bought at the mean clean ask.

    Longer routes are built from two-hop legs. Only the top three such legs between two currencies
    can be part of a best route: a leg is excluded only if its intermediate currency is one of the
    two other currencies on the route, so at least one of any three is usable.
    """
    quotes = materialize(
        clean_ticks(ticks)
        .groupBy("pair", clock.millis_to_date(F.col("millis")).alias("date"))
        .agg(F.avg("bid").alias("bid"), F.avg("ask").alias("ask"))
    )
    keys = ["date", *_EDGE_KEYS]
    leg_cols = ["date", "from_currency", "stop", "to_currency", "rate"]
    rate = F.when(_is_forward(), F.col("bid")).otherwise(1 / F.col("ask"))
    direct_legs = (
        repartition_across_cores(_build_directed_edges(quotes), "date")
        .groupBy(*keys)
        .agg(F.max(rate).alias("rate"), F.lit(None).cast("string").alias("stop"))
        .select(*leg_cols)
    )
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("rate"), "stop")
    )
    two_hop_legs = materialize(
        _join_legs(direct_legs, direct_legs)
        .withColumn("place", rank)
        .filter(F.col("place") <= 3)
        .select(*leg_cols)
    )
    all_legs = direct_legs.unionByName(two_hop_legs)
    stop_cols = ["first_stop", "stop", "last_stop"]
    route = F.array_compact(
        F.array("from_currency", *(f"best.{s}" for s in stop_cols), "to_currency")
    )
    return (
        all_legs.unionByName(
            _join_legs(two_hop_legs, all_legs), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(
            F.max(F.struct("rate", *stop_cols)).alias("best"),
            F.max(F.when(F.isnull("stop"), F.col("rate"))).alias("direct_rate"),
        )
        .select(
            *keys,
            F.col("best.rate").alias("best_rate"),
            "direct_rate",
            route.alias("route"),
        )
    )
