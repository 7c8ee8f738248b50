"""Incremental table updates: new months, late-arriving ticks and new interest rate releases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.file_names import is_tick_file_name, parse_tick_file_name
from quotemill.operators import daily
from quotemill.operators.rates import compute_monthly_rates, normalize_rates
from quotemill.plans import serving
from quotemill.plans.backfill import load_ticks
from quotemill.sources.csv_files import list_tick_files, read_tick_files
from quotemill.sources.tables import Table, Warehouse


def load_months(
    ticks: DataFrame,
    warehouse: Warehouse,
    first_month: str,
    last_month: str,
    load_no: int,
) -> None:
    """Load an inclusive range of months (yyyyMM). No other pair-month is read or rewritten."""
    load_ticks(
        ticks.filter(F.col("ym").between(first_month, last_month)), warehouse, load_no
    )


def reload_month(tick_dir: str, warehouse: Warehouse, month: str, load_no: int) -> None:
    """Reload the validly named files for a month (yyyyMM), replacing their previously loaded rows.

    A file that is now empty contributes no rows. Streamed and merged ticks are preserved.
    """
    spark, name = warehouse.spark, F.col("file_name")
    in_month = is_tick_file_name(name) & (F.col("ym") == month)
    files = (
        list_tick_files(spark, tick_dir)
        .withColumns(parse_tick_file_name(name))
        .filter(in_month)
    )
    load_ticks(
        read_tick_files(spark, tick_dir).filter(in_month), warehouse, load_no, files
    )


def is_late() -> Column:
    """Return a predicate for dated ticks whose event month differs from their file's month."""
    return F.substring("tick_time", 1, 6) != F.col("ym")


def merge_ticks(ticks: DataFrame, warehouse: Warehouse, batch_id: str) -> None:
    """Merge a batch of ticks into the daily totals by event date, regardless of source file.

    Totals are stored as sums and counts, so the result matches a full recomputation without
    rereading earlier ticks. The merge is idempotent per `batch_id`. Undated ticks are ignored.
    """
    totals = daily.aggregate_daily_totals(ticks, keys=("pair", "ym"))
    serving.add_totals(totals, warehouse, serving.MERGES, batch_id)


def read_merged_days(warehouse: Warehouse) -> DataFrame:
    """Return served daily stats with the effect of late ticks: 'updated', 'inserted' or 'kept'."""
    n_late = F.when(
        F.date_format("date", "yyyyMM") != F.col("ym"), F.col("ticks")
    ).otherwise(0)
    late_ticks = F.col("late_ticks")
    action = (
        F.when(late_ticks == 0, "kept")
        .when(late_ticks == F.col("ticks"), "inserted")
        .otherwise("updated")
    )
    return (
        serving.serving_copy(warehouse)
        .read_merged()
        .dropna(subset="date")
        .groupBy("pair", "date")
        .agg(*daily.combined_total_aggs(), F.sum(n_late).alias("late_ticks"))
        .select(
            "pair",
            "date",
            "ticks",
            late_ticks,
            *daily.quote_stats(),
            action.alias("action")
        )
    )


def rate_history(warehouse: Warehouse) -> Table:
    """Return the table of rates by location and month, with the latest release's merge action."""
    return warehouse.table(
        "rate_history",
        "location STRING, date DATE, old_value FLOAT, value FLOAT, action STRING",
    )


def merge_rate_release(
    raw_rates: DataFrame, warehouse: Warehouse, release_id: str
) -> None:
    """Upsert a release into `rate_history`. Months missing from it are marked 'retained'."""
    release = (
        compute_monthly_rates(normalize_rates(raw_rates))
        .filter(F.col("location") != "")
        .toDF("location", "date", "released")
    )
    old_value = F.col("old_value")
    new_value = F.col("released")
    action = (
        F.when(old_value.isNull(), "inserted")
        .when(new_value.isNull(), "retained")
        .when(old_value != new_value, "updated")
        .otherwise("unchanged")
    )

    def upsert_rates(target: DataFrame, source: DataFrame) -> DataFrame:
        return (
            target.select("location", "date", F.col("value").alias("old_value"))
            .join(source, ["location", "date"], "full")
            .withColumns({"value": F.coalesce(new_value, old_value), "action": action})
        )

    rate_history(warehouse).merge(release_id, release, upsert_rates)
