"""Shared streaming utilities: the file source, the checkpointed sink and time partitioning."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotemill.sources.tables import Warehouse

# A batch rewrites or rereads each partition it touches, so use shorter periods at higher volumes.
Period = Literal["day", "week", "month", "year"]


def read_inbox(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from `path` and its subdirectories using a fixed schema."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .parquet(path)
    )


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int, Warehouse], None],
) -> DataStreamWriter:
    """Call `process_batch` with each batch's new or updated rows, its ID, and the warehouse."""

    def process_in_batch_session(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            batch_df, batch_id, Warehouse(batch_df.sparkSession, warehouse.root)
        )

    return (
        stream.writeStream.outputMode("update")
        .option(
            "checkpointLocation", warehouse.folder(f"checkpoints/{checkpoint_name}")
        )
        .foreachBatch(process_in_batch_session)
    )


def run_available_now(job: DataStreamWriter) -> None:
    """Process all data that has arrived since the job's last run, then stop."""
    job.trigger(availableNow=True).start().awaitTermination()


def period_start(date: Column, period: Period) -> Column:
    return date if period == "day" else F.trunc(date, period)
