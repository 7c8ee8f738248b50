"""A resumable backfill that can be interrupted at any point.

Files are loaded in batches. Each batch commits with a single merge into the serving table, which
both publishes its daily rows and marks its files as loaded. Uncommitted writes from an interrupted
batch are not visible to readers, and the next run rewrites them.
"""

from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.cluster import materialize
from quotemill.functions import file_names
from quotemill.plans import serving
from quotemill.plans.backfill import load_ticks
from quotemill.sources.csv_files import list_tick_files, read_tick_files
from quotemill.sources.tables import Warehouse

_PAIR_MONTH = ["pair", "ym"]


def list_pending_files(tick_dir: str, warehouse: Warehouse) -> DataFrame:
    """List the validly named tick files in `tick_dir` that have not been loaded yet."""
    file_name = F.col("file_name")
    return (
        list_tick_files(warehouse.spark, tick_dir)
        .filter(file_names.is_tick_file_name(file_name))
        .withColumns(file_names.parse_tick_file_name(file_name))
        .join(serving.loaded_files(warehouse), _PAIR_MONTH, "left_anti")
    )


def resume_backfill(
    tick_dir: str,
    warehouse: Warehouse,
    batch_size: int = 1_000,
    max_batches: int | None = None,
) -> int:
    """Load pending files in batches, oldest first, and return the run number.

    If `max_batches` is set, stop after that many batches and leave the rest for a later run.
    """
    run_no = (serving.loaded_files(warehouse).agg(F.max("load_no")).first()[0] or 0) + 1
    remaining = pending = materialize(list_pending_files(tick_dir, warehouse))
    ticks = read_tick_files(warehouse.spark, tick_dir)
    for _ in islice(count(), max_batches):
        if not (batch := remaining.orderBy("ym", "pair").take(batch_size)):
            break
        in_batch = F.col("file_name").isin([row["file_name"] for row in batch])
        load_ticks(
            ticks.filter(in_batch), warehouse, run_no, files=pending.filter(in_batch)
        )
        remaining = pending.filter(
            F.concat("ym", "pair") > batch[-1]["ym"] + batch[-1]["pair"]
        )
    return run_no


def read_load_progress(warehouse: Warehouse) -> DataFrame:
    """Return the tick count, daily table row count and run number for each loaded file."""
    row_counts = warehouse.daily.read(missing_ok=True).groupBy(*_PAIR_MONTH).count()
    daily_rows = F.zeroifnull("count").alias("daily_rows")
    return (
        serving.loaded_files(warehouse)
        .join(row_counts, _PAIR_MONTH, "left")
        .select(*_PAIR_MONTH, "ticks", daily_rows, F.col("load_no").alias("run_no"))
    )
