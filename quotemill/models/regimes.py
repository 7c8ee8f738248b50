"""Market regimes: trading days clustered by activity, spread and price range.

MLlib's k-means initialization depends on partitioning, so repartitioning changes its clusters.
This implementation stays deterministic by sampling initial centroids with a hash of the features
and summing in fixed point. All restarts run together, with one Spark aggregation per iteration.
"""

import math
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.cluster import materialize
from quotemill.functions import clock
from quotemill.operators.ticks import clean_ticks

FEATURES = ("activity_z", "spread_z", "range_z")

Centroids = list[tuple[float, ...]]

_NUM_RESTARTS = 16
# A restart converges once an iteration reduces its cost by less than this fraction.
_TOLERANCE = 1e-3
# Fixed-point resolution for summing coordinates and squared distances.
_FIXED_POINT_UNIT = 2.0**-30
# Differences below this threshold are treated as floating-point summation error.
_EPSILON = 1e-12


def build_daily_features(ticks: DataFrame) -> DataFrame:
    """Compute `FEATURES` as per-pair z-scores for each day with at least two clean ticks."""
    window = Window.partitionBy("pair")

    def standardize(name: str) -> Column:
        stddev = F.stddev_pop(name).over(window)
        z_score = F.when(
            stddev > _EPSILON, (F.col(name) - F.avg(name).over(window)) / stddev
        )
        return z_score.otherwise(0.0).alias(name)

    return (
        clean_ticks(ticks)
        .groupBy("pair", clock.millis_to_date(F.col("millis")).alias("date"))
        .agg(
            F.count("*").alias("ticks"),
            F.ln(F.count("*")).alias("activity_z"),
            F.log1p(F.avg("spread")).alias("spread_z"),
            F.log1p(10_000 * (F.max("mid") / F.min("mid") - 1)).alias("range_z"),
        )
        .filter(F.col("ticks") >= 2)
        .select("pair", "date", *map(standardize, FEATURES))
    )


def _to_fixed_point(value: Column) -> Column:
    return F.floor(value / _FIXED_POINT_UNIT + 0.5)


def _assign_nearest_cluster(df: DataFrame, restarts: list[Centroids]) -> DataFrame:
    """Return each row's nearest `cluster` and squared `distance`, once per restart (`start`)."""
    literals = (
        ", ".join(f"{x!r}D" for point in centroids for x in point)
        for centroids in restarts
    )
    exploded_restarts = F.posexplode(
        F.array(*(F.expr(f"array({coords})") for coords in literals))
    )

    def distance_to(cluster: int) -> Column:
        indexed_features = enumerate(FEATURES, start=cluster * len(FEATURES))
        distance_sql = " + ".join(
            f"pow({name} - centres[{i}], 2)" for i, name in indexed_features
        )
        return F.expr(f"struct({distance_sql} AS distance, {cluster} AS cluster)")

    nearest = F.array_min(F.array(*map(distance_to, range(len(restarts[0])))))
    return (
        df.select("*", exploded_restarts.alias("start", "centres"))
        .withColumn("nearest", nearest)
        .select(*df.columns, "start", "nearest.*")
    )


def _init_centroids(df: DataFrame, k: int, seed: int) -> list[Centroids]:
    """Initialize centroids with k-means++, sampling rows in proportion to squared distance."""
    restarts = [[] for _ in range(_NUM_RESTARTS)]
    restart_ids = F.explode(F.sequence(F.lit(0), F.lit(_NUM_RESTARTS - 1))).alias(
        "start"
    )
    candidates = df.select("*", restart_ids, F.lit(1.0).alias("distance"))
    for step in range(k):
        row_hash = F.xxhash64(
            F.lit(seed), F.lit(step), "start", *(F.round(x, 6) for x in FEATURES)
        )
        # Weighted sampling: an exponential draw is smallest with probability proportional to rate.
        sample_key = -F.ln((F.pmod(row_hash, F.lit(2**50)) + 1) / 2**50) / F.col(
            "distance"
        )
        sample_agg = F.min(F.struct(sample_key, *FEATURES))
        samples = (
            candidates.filter("distance > 0").groupBy("start").agg(sample_agg).collect()
        )
        if len(samples) < _NUM_RESTARTS:
            break
        for restart_id, (_, *point) in samples:
            restarts[restart_id].append(tuple(point))
        candidates = _assign_nearest_cluster(df, restarts)
    return restarts


def _fit_centroids(df: DataFrame, restarts: list[Centroids]) -> Centroids:
    """Find the lowest-cost centroids with Lloyd's algorithm; an empty cluster stops a restart."""
    best = (math.inf, restarts[0])
    costs = [math.inf] * len(restarts)
    sums = [
        F.sum(_to_fixed_point(F.col(name))).alias(name)
        for name in ("distance", *FEATURES)
    ]
    while restarts:
        groups = _assign_nearest_cluster(df, restarts).groupBy("start", "cluster")
        totals = sorted(groups.agg(F.count("*").alias("days"), *sums).collect())
        next_restarts, next_costs = [], []
        for restart_id, rows in groupby(totals, itemgetter("start")):
            clusters = list(rows)
            if len(clusters) < len(restarts[restart_id]):
                continue
            cost = sum(row["distance"] for row in clusters)
            best = min(best, (cost, restarts[restart_id]))
            if cost < costs[restart_id] * (1 - _TOLERANCE):
                means = [
                    tuple(_FIXED_POINT_UNIT * row[x] / row["days"] for x in FEATURES)
                    for row in clusters
                ]
                next_restarts.append(means)
                next_costs.append(cost)
        restarts, costs = next_restarts, next_costs
    return best[1]


def cluster_days(df: DataFrame, num_regimes: int = 4, seed: int = 42) -> DataFrame:
    """Assign each day a `regime`, numbered from 0 in ascending order of mean price range."""
    df = materialize(df)
    if df.isEmpty():
        return df.withColumn("regime", F.lit(0))

    assigned = _assign_nearest_cluster(
        df, [_fit_centroids(df, _init_centroids(df, num_regimes, seed))]
    )
    mean_ranges = assigned.groupBy("cluster").agg(F.avg("range_z")).collect()
    clusters_by_range = [
        cluster for cluster, _ in sorted(mean_ranges, key=lambda row: row[::-1])
    ]
    regime = F.array_position(F.lit(clusters_by_range), F.col("cluster")) - 1
    return assigned.select(*df.columns, regime.cast("int").alias("regime"))
