"""Curated, typed tick tables. Rejected records are stored separately with a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.cluster import materialize
from quotemill.functions import clock
from quotemill.functions.file_names import is_tick_file_name
from quotemill.operators import reconciliation
from quotemill.operators.quality import classify_lines
from quotemill.operators.ticks import get_invalid_ticks, deduplicate_quotes
from quotemill.sources.tables import Table, Warehouse

_QUOTE_SCHEMA = "quoted_at TIMESTAMP_NTZ, bid FLOAT, ask FLOAT"


def accepted_ticks(warehouse: Warehouse) -> Table:
    schema = f"pair STRING, ym STRING, line_id BIGINT, {_QUOTE_SCHEMA}"
    return warehouse.table(
        "accepted_ticks", schema, ["pair", "ym"], sort_by=["quoted_at"]
    )


def quarantine(warehouse: Warehouse) -> Table:
    schema = "line_id BIGINT, file_name STRING, line_text STRING, reason STRING"
    return warehouse.table("quarantine", schema)


def validate_lines(tick_lines: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild `accepted_ticks` and `quarantine` from raw lines; raise on a row count mismatch."""
    classified = classify_lines(tick_lines)
    is_valid = F.col("reason").isNull()
    quoted_at = clock.millis_to_timestamp(F.col("millis"))
    accepted = accepted_ticks(warehouse)
    rejected = quarantine(warehouse)
    accepted.overwrite(classified.filter(is_valid).withColumn("quoted_at", quoted_at))
    rejected.overwrite(classified.filter(~is_valid))

    input_count = tick_lines.count()
    output_count = accepted.read().count() + rejected.read().count()
    if input_count != output_count:
        raise RuntimeError(
            f"{input_count} lines came in, but {output_count} were accepted or rejected."
        )


def tick_store(warehouse: Warehouse) -> Table:
    schema = f"pair STRING, month DATE, {_QUOTE_SCHEMA}, copies BIGINT"
    return warehouse.table(
        "tick_store", schema, ["pair", "month"], sort_by=["quoted_at"]
    )


def set_aside_ticks(warehouse: Warehouse) -> Table:
    return warehouse.table("set_aside_ticks", f"{schemas.TICKS}, reason STRING")


def compact_ticks(ticks: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild `tick_store` from deduplicated clean ticks, partitioned by pair and event month."""
    millis = F.col("millis")
    tick_store(warehouse).overwrite(
        deduplicate_quotes(ticks).withColumns(
            {
                "month": F.trunc(clock.millis_to_date(millis), "month"),
                "quoted_at": clock.millis_to_timestamp(millis),
            }
        )
    )
    set_aside_ticks(warehouse).overwrite(get_invalid_ticks(ticks))


def reconcile(
    file_ticks: DataFrame, feed: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Reconcile ticks from validly named files against a second feed and return a daily summary.

    File ticks that conflict with the feed are reported as `disputed_ticks`, with their feed match.
    """
    valid_file_ticks = file_ticks.filter(is_tick_file_name(F.col("file_name")))
    comparison = materialize(reconciliation.compare_deliveries(valid_file_ticks, feed))
    warehouse.report("disputed_ticks", reconciliation.disputed_ticks(comparison))
    return reconciliation.summarize_daily_agreement(comparison)
