"""Queries for the daily fact table and the datasets derived directly from it."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import daily, ticks
from quotemill.queries.sql import COMMON_CTES, STATS_EXPRS
from quotemill.sources.datasets import read_dataset


def tick_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each tick's timestamp string with its parsed date."""
    return ticks.parse_tick_dates(read_dataset(spark, data_dir, "ticks"))


TICK_NORMALIZE_SQL = f"{COMMON_CTES} SELECT pair, ym, date, bid, ask FROM parsed"


def daily_quote_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily min, max and mean bid and ask for each pair."""
    return daily.compute_daily_stats(read_dataset(spark, data_dir, "ticks"))


DAILY_QUOTE_STATS_SQL = f"{COMMON_CTES} SELECT * FROM daily"


def period_quote_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up quote statistics per pair by month, quarter, year and all time."""
    return daily.roll_up_by_period(
        daily.aggregate_daily_totals(read_dataset(spark, data_dir, "ticks"))
    )


PERIOD_QUOTE_ROLLUP_SQL = f"""{COMMON_CTES}
SELECT pair, grain, date_trunc(nullif(grain, 'all'), date)::DATE AS period_start,
       count(*) AS ticks, count(DISTINCT date) AS days, {STATS_EXPRS}
FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain FROM parsed)
WHERE date IS NOT NULL GROUP BY ALL"""


def daily_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each pair's price to every calendar day so that weekend lookups succeed."""
    return daily.forward_fill_prices(
        daily.compute_daily_prices(read_dataset(spark, data_dir, "ticks"))
    )


DAILY_CALENDAR_FILL_SQL = f"""{COMMON_CTES},
calendar AS (
    SELECT pair, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM prices GROUP BY pair)
SELECT c.pair, c.date, p.price, p.date AS source_date, (c.date - p.date)::INT AS days_stale
FROM calendar c ASOF JOIN prices p ON c.pair = p.pair AND c.date >= p.date"""
