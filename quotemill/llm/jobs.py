"""Shared Spark utilities for operators: materialization, skew handling and per-worker caching."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.cluster import new_work_dir
from quotemill.llm.arrays import Batches
from quotemill.session import session_settings
from quotemill.sources.storage import StoragePath

# Any key outside the top 100,000 accounts for less than 1/100,000 of the rows.
_MAX_SALTED_KEYS = 100_000
_ROWS_PER_SALT = 200

# Shuffle files are never read again once a DataFrame is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _write_work_table(
    df: DataFrame, partition_by: Sequence[str]
) -> tuple[DataFrame, StoragePath]:
    spark = df.sparkSession
    path = new_work_dir(spark, "step")
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return spark.read.schema(df.schema).parquet(path), StoragePath(spark, path)


def materialize_to_parquet(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to shared storage and read it back. The files are deleted on application exit.

    Like a checkpoint, this survives executor loss, but it is smaller and supports column pruning.
    """
    table, work_dir = _write_work_table(df, partition_by)
    work_dir.remove_on_exit()
    return table


@contextmanager
def temporary(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize_to_parquet`, for large intermediates that are deleted after the block."""
    table, work_dir = _write_work_table(df, ())
    try:
        yield table
    finally:
        work_dir.remove()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def most_frequent_filter(df: DataFrame, limit: int, is_eligible: Column) -> Column:
    """Build a predicate that matches at most `limit` eligible rows with the highest `uses`."""
    # Four buckets per power of two limit the histogram to 256 rows.
    bucket = F.floor(4 * F.log2("uses"))
    predicate = F.lit(False)
    for min_bucket, row_count in sorted(
        df.filter(is_eligible).groupBy(bucket).count().collect()
    )[::-1]:
        limit -= row_count
        if limit >= 0:
            predicate = is_eligible & (bucket >= min_bucket)
    return predicate


def salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], salt_by: str
) -> DataFrame:
    """Inner join to a materialized `lookup` whose `uses` column is each key's row count in `df`.

    Hot keys are salted using the `salt_by` column to spread their rows across tasks. The broadcast
    of hot keys is bounded only by row count, so the keys must be fixed-width.
    """
    is_hot = most_frequent_filter(
        lookup, _MAX_SALTED_KEYS, F.col("uses") > _ROWS_PER_SALT
    )
    max_salts = F.lit(4 * get_shuffle_partitions(df.sparkSession))
    num_salts = F.when(
        is_hot, F.least(F.ceil(F.col("uses") / _ROWS_PER_SALT), max_salts)
    ).otherwise(1)
    hot_keys = lookup.filter(is_hot).select(*join_keys, num_salts.alias("salts"))
    salt = F.pmod(
        F.xxhash64(salt_by, F.spark_partition_id()), F.coalesce("salts", F.lit(1))
    )
    salted_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("uses")
    return (
        df.join(F.broadcast(hot_keys), join_keys, "left")
        .withColumn("salt", salt)
        .join(salted_lookup, [*join_keys, "salt"])
        .drop("salts", "salt")
    )


def sum_partition_vectors(
    df: DataFrame, compute_vector: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Compute a vector of length `size` per partition and sum them with a Spark aggregation."""

    def compute_partial_sums(batches: Batches) -> Batches:
        yield pa.record_batch(
            {"index": np.arange(size), "value": compute_vector(batches).astype(float)}
        )

    partial_sums = df.mapInArrow(compute_partial_sums, "index long, value double")
    sums = partial_sums.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["index"].to_numpy()] = sums["value"].to_numpy()
    return total


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *inputs
) -> Callable[[], T]:
    """Broadcast `inputs` and return a getter for tasks that caches `factory(*inputs)` per worker."""
    broadcast = spark.sparkContext.broadcast({"inputs": inputs})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["inputs"])
        return cache["built"]

    return get_or_create
