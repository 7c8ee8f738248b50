"""The main batch load: monthly tick files to the daily table, and the rate file to the rate table.

Each load reads all its files in a single scan and aggregation. Daily aggregates are partitioned
by pair and month, then published to the serving layer, which handles all queries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.cluster import materialize
from quotemill.functions.file_names import tick_file_name
from quotemill.operators.daily import compute_daily_totals, quote_stats
from quotemill.operators.deliveries import (
    FIRST_MONTH,
    LAST_MONTH,
    expected_files,
    month_codes,
)
from quotemill.operators.rates import normalize_rates
from quotemill.operators.strength import strength_map
from quotemill.plans import serving
from quotemill.plans.ingest import ingest_archives
from quotemill.sources.csv_files import list_tick_files, read_rate_file, read_tick_files
from quotemill.sources.tables import Warehouse

_PAIR_MONTH = ["pair", "ym"]


def load_ticks(
    ticks: DataFrame,
    warehouse: Warehouse,
    load_no: int = 1,
    files: DataFrame | None = None,
) -> None:
    """Write daily aggregates of complete monthly files to the daily table and serving layer.

    Only the affected pair-month partitions are overwritten. A tick dated outside its file's month
    stays in that file's partition, so each partition depends on one file. Partitions listed in
    `files` that have no ticks are emptied.
    """
    totals = materialize(compute_daily_totals(ticks, _PAIR_MONTH))
    if files is not None:
        empty_partitions = files.select(*_PAIR_MONTH).join(
            totals, _PAIR_MONTH, "left_anti"
        )
        totals = totals.unionByName(
            empty_partitions.withColumn("ticks", F.lit(0)), allowMissingColumns=True
        )
    load_no_col = F.when(F.col("ticks") > 0, load_no).alias("load_no")
    warehouse.daily.replace_partitions(
        totals.select(*_PAIR_MONTH, "date", *quote_stats(), load_no_col)
    )
    serving.replace_files(totals, warehouse, load_no)


def load_tick_files(
    catalog: DataFrame,
    tick_dir: str,
    warehouse: Warehouse,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    load_no: int = 1,
) -> None:
    """Load the catalog's tick files for a range of months.

    Missing files are reported as `missing_files`. Files for other pairs or months are never opened
    and are reported as `unexpected_files`. Any other problem fails the load.
    """
    spark = warehouse.spark
    file_name = F.col("file_name")
    pair = F.col("pair")
    ym = F.col("ym")
    manifest = expected_files(catalog, first_month, last_month)
    existing_files = list_tick_files(spark, tick_dir)
    joined_files = materialize(
        manifest.join(existing_files, F.col("csv_name") == file_name, "full")
    )
    warehouse.report(
        "missing_files",
        joined_files.filter(file_name.isNull()).select(*manifest.columns),
    )
    warehouse.report(
        "unexpected_files", joined_files.filter(F.isnull("csv_name")).select(file_name)
    )

    matched_files = joined_files.filter(F.col("csv_name") == file_name)
    is_expected = (
        pair.isin(matched_files.agg(F.collect_set(pair)).first()[0])
        & ym.isin(month_codes(first_month, last_month))
        & (file_name == tick_file_name(pair, ym))
    )
    load_ticks(
        read_tick_files(spark, tick_dir).filter(is_expected),
        warehouse,
        load_no,
        matched_files,
    )


def load_rates(raw_rates: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the rate table without filtering or deduplicating."""
    warehouse.rates.overwrite(normalize_rates(raw_rates))


def refresh_rates(rate_file: str, warehouse: Warehouse) -> None:
    """Overwrite the rate table from the rate file."""
    load_rates(read_rate_file(warehouse.spark, rate_file), warehouse)


def backfill(
    catalog: DataFrame,
    tick_dir: str,
    rate_file: str,
    warehouse: Warehouse,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    load_no: int = 1,
) -> None:
    """Load the catalog's tick files for a range of months, then refresh the rates. Idempotent."""
    load_tick_files(catalog, tick_dir, warehouse, first_month, last_month, load_no)
    refresh_rates(rate_file, warehouse)


def backfill_from_archives(
    catalog: DataFrame,
    archives: DataFrame,
    warehouse: Warehouse,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> None:
    """Extract zip archives to the landing directory, then load the files into the daily table."""
    ingest_archives(
        archives, warehouse, expected_files(catalog, first_month, last_month)
    )
    load_tick_files(catalog, warehouse.landing, warehouse, first_month, last_month)


def run_strength_map_pipeline(
    catalog: DataFrame,
    currencies: DataFrame,
    tick_dir: str,
    rate_file: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Run a full `backfill`, then compute the strength map for every anchor currency.

    The map uses the files as delivered: if two files cover the same day, the larger mean is used.
    """
    backfill(catalog, tick_dir, rate_file, warehouse)
    return strength_map(warehouse.daily.read(), warehouse.rates.read(), currencies)
