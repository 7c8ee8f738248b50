"""Helpers for Hadoop-compatible file systems, partition discovery and partitioned writes."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from quotemill.session import session_settings

# Spark's partition directory conventions: the characters it escapes and its placeholder for null.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoragePath:
    """A Hadoop path wrapper for file operations that Spark's readers and writers do not offer."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def touch(self) -> None:
        self._files.create(self._path).close()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def format_partition_folder(column: str, value: str | None) -> str:
    """Return the directory name that Spark uses for a partition value."""
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or ""
    )
    return f"{column}={escaped or _HIVE_DEFAULT_PARTITION}"


@contextmanager
def listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune partition discovery for a directory with thousands of small partitions.

    By default Spark starts a job per pair and a task per month to list them, which takes twenty
    times as long as a single job. Partition type inference is disabled so yyyyMM stays a string.
    """
    discovery_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    settings = {
        f"{discovery_prefix}.threshold": 8,
        f"{discovery_prefix}.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@contextmanager
def balanced_writer(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> Iterator[DataFrameWriter]:
    """Yield a writer that emits one file per small partition and splits large ones across tasks."""
    # Rebalancing requires AQE, which stateful streaming queries disable for their micro-batches.
    settings = {"spark.sql.adaptive.enabled": "true"}
    if partition_by:
        # Opening a small file costs more than writing it, so use all cores even for small outputs.
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "1k"
    with session_settings(df.sparkSession, settings):
        rebalanced = df.hint("rebalance", *partition_by)
        if sort_by:
            rebalanced = rebalanced.sortWithinPartitions(*partition_by, *sort_by)
        yield rebalanced.write.partitionBy(*partition_by)


def configure_overwrite(
    writer: DataFrameWriter, whole: bool = False
) -> DataFrameWriter:
    """Configure dynamic partition overwrite, or overwrite the entire directory if `whole`."""
    return writer.mode("overwrite").option(
        "partitionOverwriteMode", "static" if whole else "dynamic"
    )
