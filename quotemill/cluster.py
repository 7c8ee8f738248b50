"""Cluster-safe helpers for checkpointing, broadcasts, skewed joins and bounded collects."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Lookup tables here hold short codes and numbers, so this limit amounts to tens of megabytes.
BROADCAST_ROW_LIMIT = 500_000


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="quotemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/quotemill/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, so the result survives executor loss.

    Used for aggregates that a plan reads several times, so the ticks are scanned only once.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add a broadcast hint to a lookup table if it has at most `max_rows` rows.

    Counting the rows evaluates the DataFrame, so `materialize` an expensive one first.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    applies: Column,
    rows_per_part: int = 100_000,
) -> DataFrame:
    """Left join `df` to `lookup_df`, whose `matches` column counts the matching rows per key.

    Hot keys are salted by source partition id. Adaptive query execution detects skew by byte size
    and would miss duplicate rows, which compress to almost nothing. Rows where `applies` is false
    never match and stay distributed across partitions regardless of their key.
    """
    num_salts = F.ceil(F.col("matches") / rows_per_part)
    partition_id = F.spark_partition_id()
    hot_keys_df = lookup_df.filter(num_salts > 1).select(
        *join_keys, num_salts.alias("parts")
    )
    salted_lookup_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("matches")
    salt = F.when(applies, partition_id % F.coalesce("parts", F.lit(1))).otherwise(
        -1 - partition_id
    )
    return (
        df.join(broadcast_if_small(hot_keys_df), join_keys, "left")
        .withColumn("salt", salt)
        .join(broadcast_if_small(salted_lookup_df), [*join_keys, "salt"], "left")
        .drop("parts", "salt")
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise rather than truncate if they exceed `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows:,} {description}, but there are more."
        )
    return rows


def repartition_across_cores(
    df: DataFrame, *keys: str | Column, tasks_per_core: int = 1
) -> DataFrame:
    """Repartition small, compute-heavy data by `keys`, so Spark does not run it as one task."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores * tasks_per_core, *keys)
