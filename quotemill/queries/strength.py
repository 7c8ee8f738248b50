"""Queries for the currency strength map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators import strength
from quotemill.operators.daily import (
    compute_daily_prices,
    compute_daily_stats,
    compute_stats_for_days,
)
from quotemill.operators.rates import normalize_rates
from quotemill.queries.currencies import DEFAULT_ANCHOR
from quotemill.queries.sql import COMMON_CTES
from quotemill.sources.datasets import read_dataset, read_datasets


def pair_percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's percent change in mean ask over the window derived from the rate table."""
    ticks, rates = read_datasets(spark, data_dir, "ticks", "raw_rates")
    start, end = strength.comparison_window(normalize_rates(rates))
    return strength.pair_changes(
        compute_stats_for_days(ticks, [start, end]), start, end
    )


_CHANGES_CTES = f"""{COMMON_CTES},
rate_months AS (SELECT list(DISTINCT date ORDER BY date DESC) FROM rates WHERE date IS NOT NULL),
windows AS (
    SELECT pair, (FROM rate_months)[30] AS start_date, (FROM rate_months)[2] AS end_date
    FROM quoted_pairs),
changes AS (
    SELECT w.*, s.avg_ask AS start_ask, e.avg_ask AS end_ask,
           100 * (end_ask - start_ask) / nullif(start_ask, 0) AS percent_change
    FROM windows w
    LEFT JOIN daily s ON s.pair = w.pair AND s.date = start_date
    LEFT JOIN daily e ON e.pair = w.pair AND e.date = end_date)"""

PAIR_PERCENT_CHANGE_SQL = f"{_CHANGES_CTES} SELECT * FROM changes"


def anchor_oriented_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counterpart's percent gain for each pair, once with each country as anchor."""
    currencies = read_dataset(spark, data_dir, "currencies")
    gain = strength.counterpart_gain(F.col("percent_change"))
    return strength.per_anchor(pair_percent_change(spark, data_dir), currencies).select(
        "anchor", "pair", "country", gain.alias("percent_change")
    )


ANCHOR_ORIENTED_CHANGE_SQL = f"""{_CHANGES_CTES}
SELECT anchor, pair, country, direction * percent_change + 0 AS percent_change
FROM counterparts JOIN changes USING (pair)"""


def anchor_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counterpart's change against each anchor, with its map code and interest rate."""
    ticks, rates, currencies = read_datasets(
        spark, data_dir, "ticks", "raw_rates", "currencies"
    )
    rates = normalize_rates(rates)
    window = strength.comparison_window(rates)
    return strength.strength_map(
        compute_stats_for_days(ticks, window), rates, currencies, window
    )


_ENTRIES_CTE = """
entries AS (
    SELECT *, code AS location FROM counterparts
    UNION ALL SELECT country, NULL, country, code, NULL, country FROM currencies)"""

ANCHOR_STRENGTH_SQL = f"""{_CHANGES_CTES}, {_ENTRIES_CTE}
SELECT anchor, pair, country,
       CASE WHEN pair IS NULL THEN 0 ELSE direction * percent_change + 0 END AS percent_change,
       code, rate AS interest_rate
FROM entries
LEFT JOIN changes USING (pair)
LEFT JOIN (FROM month_rates WHERE month = (FROM rate_months)[2]) USING (location)"""


def default_anchor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's initial strength map: the default anchor and its counterparts."""
    return (
        anchor_strength(spark, data_dir)
        .filter(F.col("anchor") == DEFAULT_ANCHOR)
        .drop("anchor")
    )


DEFAULT_ANCHOR_MAP_SQL = f"""
SELECT * EXCLUDE (anchor) FROM ({ANCHOR_STRENGTH_SQL}) WHERE anchor = '{DEFAULT_ANCHOR}'"""


def map_request_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strength map for every logged request, using its anchor and date range."""
    requests, ticks, rates, currencies = read_datasets(
        spark, data_dir, "map_requests", "ticks", "raw_rates", "currencies"
    )
    return strength.requested_maps(
        requests, compute_daily_stats(ticks), normalize_rates(rates), currencies
    )


MAP_REQUEST_STRENGTH_SQL = f"""{COMMON_CTES}, {_ENTRIES_CTE}
SELECT request_id, entries.pair, country,
       CASE WHEN entries.pair IS NULL THEN 0
            ELSE direction * 100 * (e.avg_ask - s.avg_ask) / nullif(s.avg_ask, 0) + 0
       END AS percent_change,
       code, rate AS interest_rate
FROM (SELECT DISTINCT * FROM map_requests) JOIN entries USING (anchor)
LEFT JOIN daily s ON s.pair = entries.pair AND s.date = start_date
LEFT JOIN daily e ON e.pair = entries.pair AND e.date = end_date
LEFT JOIN month_rates r ON r.location = entries.location AND month = date_trunc('month', end_date)
"""


def anchor_strength_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counterparts by month-over-month change for every anchor and month."""
    ticks, currencies = read_datasets(spark, data_dir, "ticks", "currencies")
    return strength.monthly_strength(compute_daily_prices(ticks), currencies)


ANCHOR_STRENGTH_MONTHLY_SQL = f"""{COMMON_CTES}
SELECT anchor, month, pair, country, direction * price_change + 0 AS percent_change,
       row_number() OVER (PARTITION BY anchor, month ORDER BY percent_change DESC, pair)::INT
           AS place
FROM counterparts JOIN month_changes USING (pair)"""
