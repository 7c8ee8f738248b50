"""Exactly-once ingestion of ticks and archives, even when they are redelivered.

Each batch writes to its own `batch` partition and deduplicates only against earlier batches.
Replays are therefore idempotent: a batch produces the same rows and overwrites its own output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotemill.cluster import broadcast_if_small, materialize
from quotemill.functions import clock
from quotemill.operators import deliveries
from quotemill.operators.ticks import clean_ticks
from quotemill.schemas import create_empty_df
from quotemill.sources.archives import inspect_archives, unpack_members
from quotemill.sources.csv_files import count_lines_per_month, write_tick_blocks
from quotemill.sources.storage import StoragePath
from quotemill.sources.tables import Table, Warehouse
from quotemill.streaming.runtime import Period, for_each_batch, period_start

_TICK_KEY = ["pair", "quoted_at", "bid", "ask"]


def _unique_ticks_table(warehouse: Warehouse) -> Table:
    schema = "pair STRING, quoted_at TIMESTAMP_NTZ, bid FLOAT, ask FLOAT, period DATE, batch BIGINT"
    return warehouse.table(
        "unique_ticks", schema, ["period", "batch"], sort_by=["quoted_at"]
    )


def _read_overlapping_ticks(
    incoming: DataFrame, table: Table, period: Period
) -> DataFrame:
    """Read the stored ticks within the time range of `incoming` for each pair and day."""
    quoted_at = F.col("quoted_at")
    time_ranges = materialize(
        incoming.groupBy(
            F.col("pair").alias("of_pair"), quoted_at.cast("date").alias("day")
        ).agg(F.min(quoted_at).alias("first"), F.max(quoted_at).alias("last"))
    )
    existing = table.read_partitions_of(
        time_ranges.select(period_start(F.col("day"), period).alias("period"))
    )
    join_condition = [
        F.col("pair") == F.col("of_pair"),
        quoted_at.cast("date") == F.col("day"),
        quoted_at.between(F.col("first"), F.col("last")),
    ]
    return existing.join(broadcast_if_small(time_ranges), join_condition, "left_semi")


def unique_ticks_job(
    ticks: DataFrame, warehouse: Warehouse, period: Period = "day"
) -> DataStreamWriter:
    """Clean and deduplicate ticks, appending only those not already stored.

    `dropDuplicates` would keep every tick in the state store indefinitely. The table already holds
    them, so each batch is checked against the stored ticks for its pairs and days. A single
    aggregation removes both duplicates within the batch and previously stored ticks.
    """

    def process_batch(batch_df: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
        table = _unique_ticks_table(warehouse)
        quoted_at = clock.millis_to_timestamp(F.col("millis"))
        incoming = (
            clean_ticks(batch_df).withColumn("quoted_at", quoted_at).select(*_TICK_KEY)
        )
        flagged = incoming.withColumn("is_new", F.lit(True))
        if batch_id > 0:
            existing = _read_overlapping_ticks(incoming, table, period).filter(
                F.col("batch") < batch_id
            )
            flagged = flagged.union(existing.select(*_TICK_KEY, F.lit(False)))
        new_ticks = (
            flagged.groupBy(*_TICK_KEY)
            .agg(F.every("is_new").alias("is_new"))
            .filter("is_new")
            .withColumn("period", period_start(F.col("quoted_at").cast("date"), period))
        )
        table.replace_partitions(new_ticks.withColumn("batch", F.lit(batch_id)))

    return for_each_batch(ticks, warehouse, "unique_ticks", process_batch)


def read_unique_ticks(warehouse: Warehouse) -> DataFrame:
    return _unique_ticks_table(warehouse).read(missing_ok=True).select(*_TICK_KEY)


def _landed_members_table(warehouse: Warehouse) -> Table:
    schema = "digest STRING, pair STRING, line_count BIGINT, ym STRING, batch BIGINT"
    return warehouse.table("landed_members", schema, partition_by=["ym", "batch"])


def _report_unreadable(
    inspected: DataFrame, batch_id: int, warehouse: Warehouse
) -> None:
    """Add a batch's unreadable archives to the report. The first batch creates it even if empty."""
    unreadable = deliveries.unreadable(inspected)
    if batch_id == 0 or not unreadable.isEmpty():
        schema = f"{unreadable.schema.toNullable().toDDL()}, batch BIGINT"
        error_log = warehouse.table("broken_archives", schema, partition_by=["batch"])
        error_log.replace_partitions(unreadable.withColumn("batch", F.lit(batch_id)))
        warehouse.report(
            "unreadable_archives", error_log.read(missing_ok=True).drop("batch")
        )


def landing_folder(warehouse: Warehouse) -> str:
    """Return the landing path for streamed archives.

    It holds CSV partitioned by pair, month and batch, which load jobs can read directly.
    """
    return warehouse.folder("stream_landing")


def archive_intake_job(archives: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate readable archives by content and extract their tick files to the landing folder.

    Duplicate archives contain the same files, so each batch is checked only against the files
    landed for its own months. The `unreadable_archives` report is cumulative across batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
        inspected = materialize(inspect_archives(batch_df))
        landed_table = _landed_members_table(warehouse)
        _report_unreadable(inspected, batch_id, warehouse)
        members = deliveries.tick_members(inspected)
        existing = landed_table.read_partitions_of(members).filter(
            F.col("batch") < batch_id
        )
        new_members = materialize(
            deliveries.originals(members).join(existing, "digest", "left_anti")
        )
        landed_table.replace_partitions(
            new_members.withColumn("batch", F.lit(batch_id))
        )

        blocks = unpack_members(batch_df, new_members).withColumn(
            "batch", F.lit(batch_id)
        )
        write_tick_blocks(blocks, landing_folder(warehouse), "batch")

    return for_each_batch(archives, warehouse, "archive_intake", process_batch)


def read_intake_summary(warehouse: Warehouse) -> DataFrame:
    """Return the number of landed lines and distinct source archives per pair and month."""
    spark = warehouse.spark
    landing_path = landing_folder(warehouse)
    if not StoragePath(spark, landing_path).exists():
        return create_empty_df(
            spark, "pair STRING, ym STRING, archives BIGINT, line_count BIGINT"
        )
    archive_counts = (
        _landed_members_table(warehouse)
        .read(missing_ok=True)
        .filter(F.col("line_count") > 0)
        .groupBy("pair", "ym")
        .agg(F.count_distinct("digest").alias("archives"))
    )
    line_counts = count_lines_per_month(spark, landing_path)
    return archive_counts.join(line_counts, ["pair", "ym"])
