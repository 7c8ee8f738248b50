"""Ingestion: extract CSV tick files from downloaded zip archives into the landing directory.

Lines are written unmodified. Use only one of the two jobs per warehouse: `ingest_archives` appends
multiple downloads of a month, while `ingest_latest` overwrites older downloads with the latest.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.cluster import materialize
from quotemill.operators import deliveries
from quotemill.sources.archives import inspect_archives, unpack_members
from quotemill.sources.csv_files import (
    count_lines_per_month,
    list_tick_parts,
    write_tick_blocks,
)
from quotemill.sources.storage import configure_overwrite
from quotemill.sources.tables import Table, Warehouse

_PAIR_MONTH = ["pair", "ym"]


def _inspect_and_report(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    inspected = materialize(inspect_archives(archives))
    warehouse.report("unreadable_archives", deliveries.unreadable(inspected))
    return inspected


def _bundle_log_table(warehouse: Warehouse) -> Table:
    """Return the write-ahead log mapping each run's archives to its subdirectory name, `bundle`."""
    return warehouse.table(
        "bundles", "pair STRING, ym STRING, bundle STRING, digest STRING"
    )


def _read_landed_digests(warehouse: Warehouse) -> DataFrame:
    """Return the `digest` of every archive in the landing directory, per pair and month.

    A logged archive counts only where its subdirectory exists, so a later run can ingest what an
    interrupted run missed. An unlogged subdirectory holds one archive and is named by its digest.
    """
    landed_parts = list_tick_parts(warehouse.spark, warehouse.landing, "digest")
    return (
        landed_parts.withColumnRenamed("digest", "bundle")
        .join(
            _bundle_log_table(warehouse).read(missing_ok=True),
            [*_PAIR_MONTH, "bundle"],
            "left",
        )
        .select(*_PAIR_MONTH, F.coalesce("digest", "bundle").alias("digest"))
    )


def ingest_archives(
    archives: DataFrame, warehouse: Warehouse, manifest: DataFrame | None = None
) -> None:
    """Extract tick files from all readable archives, optionally filtered by a `manifest`.

    Byte-identical archives are deduplicated and distinct archives for a pair and month are
    appended, within and across runs. Each run bundles its new archives into one subdirectory per
    pair and month to avoid small-file overhead. Not safe to run concurrently. Reports
    `unreadable_archives`.
    """
    unique_archives = deliveries.originals(_inspect_and_report(archives, warehouse))
    if manifest is None:
        selected_members = deliveries.tick_members(unique_archives)
    else:
        is_expected = F.col("file_name") == manifest["csv_name"]
        selected_members = deliveries.members(unique_archives).join(
            manifest, is_expected, "left_semi"
        )
    new_members = materialize(
        selected_members.join(
            _read_landed_digests(warehouse), [*_PAIR_MONTH, "digest"], "left_anti"
        )
    )
    bundle_id = F.lit(uuid.uuid4().hex)
    if not new_members.isEmpty():
        _bundle_log_table(warehouse).append(new_members.withColumn("bundle", bundle_id))
    blocks = unpack_members(archives, new_members).withColumn("digest", bundle_id)
    write_tick_blocks(blocks, warehouse.landing, "digest")


def _delivery_log_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "deliveries",
        "pair STRING, ym STRING, archive_id BIGINT, fetched_at TIMESTAMP_NTZ",
    )


def ingest_latest(archives: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite each pair-month landing partition with its latest readable download.

    Every delivery is logged, so archives may arrive out of order and across multiple runs: an
    older or corrupt download never replaces a newer one. Reports `unreadable_archives`.
    """
    incoming_members = deliveries.tick_members(_inspect_and_report(archives, warehouse))
    join_keys = [*_PAIR_MONTH, "archive_id"]
    log_table = _delivery_log_table(warehouse)
    log_entries = log_table.read(missing_ok=True)
    log_table.append(
        incoming_members.select(*log_entries.columns)
        .distinct()
        .join(log_entries, join_keys, "left_anti")
    )
    latest_members = incoming_members.join(
        deliveries.latest_deliveries(log_table.read()), join_keys, "left_semi"
    )
    # Each pair-month has one latest delivery, so tasks can write their output without a shuffle.
    blocks = unpack_members(archives, latest_members).select(*_PAIR_MONTH, "text")
    configure_overwrite(blocks.write.partitionBy(*_PAIR_MONTH)).text(warehouse.landing)


def read_landed_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return each pair-month's latest delivery and landed line count after `ingest_latest`."""
    line_counts = count_lines_per_month(warehouse.spark, warehouse.landing)
    latest_deliveries = deliveries.latest_deliveries(
        _delivery_log_table(warehouse).read()
    )
    return latest_deliveries.join(line_counts, _PAIR_MONTH, "left").fillna(
        {"line_count": 0}
    )
