"""Data quality checks for the tick feed and its file deliveries."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.cluster import materialize
from quotemill.operators import deliveries, quality
from quotemill.operators.sampling import sample_ticks_per_file
from quotemill.queries.sql import COMMON_CTES
from quotemill.sources.archives import inspect_archives
from quotemill.sources.datasets import read_dataset, read_datasets


def manifest_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected files for each pair and month, and flag those that have arrived."""
    catalog, lines, archives = read_datasets(
        spark, data_dir, "pair_catalog", "tick_lines", "tick_archives"
    )
    return deliveries.availability(deliveries.expected_files(catalog), lines, archives)


MANIFEST_AVAILABILITY_SQL = f"""{COMMON_CTES}
SELECT *, csv_name IN (SELECT file_name FROM tick_lines) AS available,
       zip_name IN (SELECT archive_name FROM tick_archives) AS downloaded
FROM manifest"""


def archive_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive's integrity status to identify downloads that must be retried."""
    archives = read_dataset(spark, data_dir, "tick_archives")
    return deliveries.audit_archives(materialize(inspect_archives(archives)))


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defects by type for each monthly tick file."""
    return quality.count_defects(read_dataset(spark, data_dir, "ticks"))


TICK_QUALITY_REPORT_SQL = f"""{COMMON_CTES}
SELECT pair, ym, count(*) AS ticks,
       count(*) FILTER (date IS NULL) AS bad_date,
       count(*) FILTER (quoted_at IS NULL) AS bad_time,
       count(*) FILTER (strftime(date, '%Y%m') <> ym) AS other_month,
       count(*) FILTER (bid IS NULL OR ask IS NULL) AS null_price,
       count(*) FILTER (bid <= 0 OR ask <= 0 OR NOT isfinite(bid) OR NOT isfinite(ask))
           AS bad_price,
       count(*) FILTER (isfinite(bid) AND bid > ask AND ask > 0) AS crossed,
       count(*) - count(DISTINCT (tick_time, bid, ask)) AS repeats
FROM parsed GROUP BY ALL"""


def late_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order ticks within each file and report their lateness."""
    return quality.find_out_of_order_lines(read_dataset(spark, data_dir, "tick_lines"))


LATE_LINE_AUDIT_SQL = f"""{COMMON_CTES}
SELECT line_id, file_name, quoted_at,
       epoch_ms(max(quoted_at) OVER (PARTITION BY file_name ORDER BY line_id)) - epoch_ms(quoted_at)
           AS late_ms
FROM parsed_lines QUALIFY late_ms > 0"""


def feed_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each pair's feed that span more than one hour of trading time."""
    return quality.find_feed_gaps(read_dataset(spark, data_dir, "ticks"))


FEED_GAP_REPORT_SQL = f"""{COMMON_CTES},
gaps AS (
    SELECT pair, lag(quoted_at) OVER (PARTITION BY pair ORDER BY quoted_at) AS gap_start,
           quoted_at AS gap_end
    FROM (SELECT DISTINCT pair, quoted_at FROM parsed WHERE quoted_at IS NOT NULL)),
weekends AS (
    SELECT *, unnest(generate_series(date_trunc('week', gap_start), gap_end, INTERVAL 7 DAY))
              + INTERVAL '4 days 17 hours' AS closed_from
    FROM gaps)
SELECT pair, gap_start, gap_end,
       (epoch_ms(gap_end) - epoch_ms(gap_start) - sum(greatest(0,
            epoch_ms(least(gap_end, closed_from + INTERVAL 2 DAY))
            - epoch_ms(greatest(gap_start, closed_from)))))::BIGINT AS open_ms
FROM weekends GROUP BY pair, gap_start, gap_end HAVING open_ms > 3600000"""


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive identical quotes in each pair's feed."""
    return quality.stale_runs(read_dataset(spark, data_dir, "ticks"))


STALE_QUOTE_RUNS_SQL = f"""{COMMON_CTES},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY pair ORDER BY quoted_at, bid, ask)
              - row_number() OVER (PARTITION BY pair, bid, ask ORDER BY quoted_at) AS island
    FROM quotes)
SELECT pair, min(quoted_at) AS run_start, max(quoted_at) AS run_end, count(*) AS ticks, bid, ask
FROM islands GROUP BY pair, bid, ask, island
HAVING count(*) >= 3 AND run_end >= run_start + INTERVAL 60 SECOND"""


def tick_spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier ticks that deviate from the rolling median and distort daily lows and highs."""
    return quality.spikes(read_dataset(spark, data_dir, "ticks"))


TICK_SPIKE_FLAGS_SQL = f"""{COMMON_CTES}
SELECT pair, quoted_at, bid, ask, median(mid) OVER nearby AS median_mid,
       mid / median_mid - 1 AS deviation
FROM quotes
WINDOW nearby AS (
    PARTITION BY pair, date ORDER BY quoted_at, bid, ask ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER nearby >= 3 AND abs(deviation) > 0.005"""


def stratified_tick_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of each monthly tick file."""
    return sample_ticks_per_file(read_dataset(spark, data_dir, "ticks"))
