"""Batch jobs over a data directory. Each populates a scratch warehouse and returns the stored data.

The warehouses are created under `spark.checkpoint.dir`. To keep the tables, call the job in `plans`
with your own warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.cluster import materialize, new_work_dir
from quotemill.functions.file_names import parse_tick_file_name
from quotemill.operators import deliveries
from quotemill.operators.daily import compute_daily_stats, compute_daily_totals
from quotemill.operators.ticks import parse_tick_dates, with_tick_fields
from quotemill.plans import backfill, curation, ingest, serving, updates
from quotemill.queries.sql import COMMON_CTES, STATS_EXPRS
from quotemill.sources import archives, csv_files
from quotemill.sources.datasets import read_dataset, read_datasets
from quotemill.sources.tables import Warehouse


def tick_archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ticks from every readable archive without writing them to the landing zone."""
    downloads = read_dataset(spark, data_dir, "tick_archives")
    members = deliveries.tick_members(materialize(archives.inspect_archives(downloads)))
    return archives.parse_tick_blocks(archives.unpack_members(downloads, members))


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ticks from the downloaded archives into the landing zone by pair and month."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_archives(read_dataset(spark, data_dir, "tick_archives"), warehouse)
    return csv_files.read_tick_files(spark, warehouse.landing).drop("file_name")


def archive_redelivery_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the latest intact download of each monthly file."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_latest(read_dataset(spark, data_dir, "tick_archives"), warehouse)
    return ingest.read_landed_deliveries(warehouse)


def archives_to_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily table from the zip archives for the pairs in the catalog."""
    warehouse = Warehouse.scratch(spark)
    catalog, downloads = read_datasets(spark, data_dir, "pair_catalog", "tick_archives")
    backfill.backfill_from_archives(catalog, downloads, warehouse)
    return warehouse.daily.read().drop("load_no")


def tick_landing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ticks to monthly CSV files, then read them back with pair, month and date columns."""
    landing_dir = new_work_dir(spark, "landing")
    csv_files.write_tick_files(read_dataset(spark, data_dir, "ticks"), landing_dir)
    return parse_tick_dates(csv_files.read_tick_files(spark, landing_dir))


TICK_LANDING_EXPORT_SQL = f"""{COMMON_CTES}
SELECT pair, ym, date, bid, ask FROM parsed
WHERE regexp_full_match(pair, '[A-Z]{{6}}') AND regexp_full_match(ym, '[0-9]{{6}}')"""


def monthly_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, then incrementally load the latest month and overwrite the previous one."""
    warehouse = Warehouse.scratch(spark)
    ticks = read_dataset(spark, data_dir, "ticks")
    last_two_months = ticks.select("ym").distinct().orderBy(F.desc("ym")).limit(2)
    previous_month, latest_month = last_two_months.agg(F.min("ym"), F.max("ym")).first()
    backfill.load_ticks(ticks.filter(F.col("ym") < latest_month), warehouse, load_no=1)
    updates.load_months(ticks, warehouse, previous_month, latest_month, load_no=2)
    return warehouse.daily.read()


MONTHLY_INCREMENTAL_LOAD_SQL = f"""{COMMON_CTES}
SELECT pair, ym, date, {STATS_EXPRS},
       CASE WHEN dense_rank() OVER (ORDER BY ym DESC) <= 2 THEN 2 ELSE 1 END AS load_no
FROM parsed GROUP BY pair, ym, date"""


def daily_late_tick_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily totals for on-time ticks, then merge in late ticks from other months' files."""
    warehouse = Warehouse.scratch(spark)
    ticks = read_dataset(spark, data_dir, "ticks")
    updates.merge_ticks(ticks.filter(~updates.is_late()), warehouse, batch_id="on-time")
    updates.merge_ticks(ticks.filter(updates.is_late()), warehouse, batch_id="late")
    return updates.read_merged_days(warehouse)


DAILY_LATE_TICK_MERGE_SQL = f"""{COMMON_CTES}
SELECT pair, date, count(*) AS ticks,
       count(*) FILTER (strftime(date, '%Y%m') <> ym) AS late_ticks, {STATS_EXPRS},
       CASE late_ticks WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS action
FROM parsed WHERE date IS NOT NULL GROUP BY pair, date"""


def tick_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid raw tick lines and return the quarantined ones with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    curation.validate_lines(read_dataset(spark, data_dir, "tick_lines"), warehouse)
    return curation.quarantine(warehouse).read().drop("line_text")


TICK_LINE_VALIDATION_SQL = f"""{COMMON_CTES}
SELECT line_id, file_name,
       CASE WHEN NOT well_named THEN 'bad_file_name'
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN len(fields) < 3 THEN 'too_few_fields'
            WHEN quoted_at IS NULL THEN 'bad_time'
            WHEN (isfinite(bid) AND isfinite(ask) AND bid > 0 AND ask > 0) IS NOT TRUE
                THEN 'bad_price'
            WHEN bid > ask THEN 'crossed' END AS reason
FROM parsed_lines WHERE reason IS NOT NULL"""


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile tick files with the feed to find days missing from either and quote mismatches."""
    lines, feed_ticks = read_datasets(spark, data_dir, "tick_lines", "ticks")
    file_ticks = with_tick_fields(lines).withColumns(
        parse_tick_file_name(F.col("file_name"))
    )
    return curation.reconcile(file_ticks, feed_ticks, Warehouse.scratch(spark))


DELIVERY_RECONCILIATION_SQL = f"""{COMMON_CTES},
filed AS (
    SELECT line_id, file_name[11:16] AS pair, date, quoted_at, (bid::DOUBLE + ask) / 2 AS mid
    FROM parsed_lines
    WHERE well_named AND quoted_at IS NOT NULL AND isfinite(ask) AND 0 < bid AND bid <= ask),
gaps AS (
    SELECT f.pair, f.date, true AS in_file, 10000 * abs(f.mid / c.mid - 1) AS gap
    FROM filed f LEFT JOIN clean c
      ON c.pair = f.pair
     AND c.quoted_at BETWEEN f.quoted_at - INTERVAL 1 MINUTE AND f.quoted_at + INTERVAL 1 MINUTE
    QUALIFY 1 = row_number() OVER (PARTITION BY line_id ORDER BY
        abs(epoch_ms(c.quoted_at) - epoch_ms(f.quoted_at)), c.quoted_at, c.bid DESC, c.ask DESC))
SELECT pair, date, count(*) FILTER (NOT in_file) AS feed_ticks,
       count(*) FILTER (in_file) AS file_ticks, count(gap) AS matched,
       count(*) FILTER (gap > 50) AS disputed, max(gap) AS max_gap
FROM (FROM gaps UNION ALL SELECT pair, date, false, NULL FROM clean) GROUP BY ALL"""


def tick_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed tick store, deduplicated and partitioned by event month."""
    warehouse = Warehouse.scratch(spark)
    curation.compact_ticks(read_dataset(spark, data_dir, "ticks"), warehouse)
    return curation.tick_store(warehouse).read()


TICK_STORE_COMPACTION_SQL = f"""{COMMON_CTES}
SELECT pair, date_trunc('month', date)::DATE AS month, quoted_at, bid, ask, count(*) AS copies
FROM clean GROUP BY ALL"""


def pair_partitioned_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily serving table and read the default pair's history from it."""
    warehouse = Warehouse.scratch(spark)
    totals = materialize(
        compute_daily_totals(read_dataset(spark, data_dir, "ticks"), ("pair", "ym"))
    )
    serving.serving_copy(warehouse).overwrite(
        serving.from_source(totals, serving.FILES, 1)
    )
    (default_pair,) = totals.agg(F.min("pair")).first()
    return serving.pair_history(warehouse, default_pair)


PAIR_PARTITIONED_LOOKUP_SQL = f"""{COMMON_CTES}
SELECT * FROM daily WHERE pair = (SELECT min(pair) FROM ticks)"""


def daily_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily table sorted by pair and date, the order in which a dashboard loads it."""
    export_dir = new_work_dir(spark, "export")
    serving.export_sorted(
        compute_daily_stats(read_dataset(spark, data_dir, "ticks")), export_dir
    )
    return spark.read.parquet(export_dir).orderBy("row_no")


DAILY_SORTED_EXPORT_SQL = f"""{COMMON_CTES}
SELECT row_number() OVER (ORDER BY pair, date NULLS LAST) AS row_no, * FROM daily"""
