"""Queries for the price and interest rate charts."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import charts
from quotemill.operators.daily import compute_daily_prices, compute_dated_stats
from quotemill.operators.rates import normalize_rates
from quotemill.queries.sql import COMMON_CTES
from quotemill.sources.datasets import read_dataset, read_datasets

_REQUESTED_PAIRS_SUBQUERY = (
    "(SELECT DISTINCT unnest(pairs) AS pair FROM chart_requests)"
)
_PRESETS_CTE = """
presets(preset, months) AS (
    VALUES ('6M', 6), ('1Y', 12), ('3Y', 36), ('5Y', 60), ('10Y', 120), ('All', NULL))"""


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean bid and ask for each pair in the chart requests."""
    ticks, requests = read_datasets(spark, data_dir, "ticks", "chart_requests")
    return charts.price_series(
        compute_dated_stats(ticks), charts.get_requested_pairs(requests)
    )


PRICE_SERIES_SQL = f"""{COMMON_CTES}
SELECT pair, date, avg_bid, avg_ask FROM daily JOIN {_REQUESTED_PAIRS_SUBQUERY} USING (pair) WHERE date IS NOT NULL"""


def price_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled bid and ask series for each requested pair."""
    return charts.price_lines(price_series(spark, data_dir))


PRICE_CHART_SERIES_SQL = f"""
SELECT pair, pair || unnest([' Bid', ' Ask']) AS series, date, unnest([avg_bid, avg_ask]) AS price
FROM ({PRICE_SERIES_SQL})"""


def rate_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full interest rate history for each requested pair's base and quote countries."""
    requests, rates, currencies = read_datasets(
        spark, data_dir, "chart_requests", "raw_rates", "currencies"
    )
    return charts.rate_lines(
        charts.get_requested_pairs(requests), normalize_rates(rates), currencies
    )


RATE_CHART_SERIES_SQL = f"""{COMMON_CTES},
sides AS (
    SELECT pair, unnest(['base', 'quote']) AS side,
           unnest([left(pair, 3), right(pair, 3)]) AS currency
    FROM {_REQUESTED_PAIRS_SUBQUERY})
SELECT pair, side, location, date, value
FROM sides JOIN currencies USING (currency) JOIN rates ON location = country"""


def trailing_range_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price series for each date range preset."""
    daily = compute_dated_stats(read_dataset(spark, data_dir, "ticks"))
    return charts.trailing_ranges(daily.select("pair", "date", "avg_bid", "avg_ask"))


TRAILING_RANGE_PRICES_SQL = f"""{COMMON_CTES}, {_PRESETS_CTE}
SELECT preset, pair, date, avg_bid, avg_ask
FROM daily JOIN presets
  ON months IS NULL OR date >= (SELECT max(date) FROM daily) - to_months(months)
WHERE date IS NOT NULL"""


def trailing_range_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly interest rate series for each date range preset."""
    rates = normalize_rates(read_dataset(spark, data_dir, "raw_rates"))
    return charts.trailing_ranges(rates.select("location", "date", "value"))


TRAILING_RANGE_RATES_SQL = f"""{COMMON_CTES}, {_PRESETS_CTE}
SELECT preset, location, date, value
FROM rates JOIN presets
  ON months IS NULL OR date >= (SELECT max(date) FROM rates) - to_months(months)
WHERE date IS NOT NULL"""


def series_date_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max dates for prices and for rates, used as chart axis bounds."""
    ticks, rates = read_datasets(spark, data_dir, "ticks", "raw_rates")
    return charts.date_extent(compute_dated_stats(ticks), "price").unionByName(
        charts.date_extent(normalize_rates(rates), "rate")
    )


SERIES_DATE_EXTENT_SQL = f"""{COMMON_CTES}
SELECT 'price' AS series, min(date) AS min_date, max(date) AS max_date FROM parsed
UNION ALL SELECT 'rate', min(date), max(date) FROM rates"""


def chart_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's price range and percent change for all logged chart requests."""
    requests, ticks = read_datasets(spark, data_dir, "chart_requests", "ticks")
    return charts.summarize_requests(requests, compute_dated_stats(ticks))


CHART_REQUEST_SUMMARY_SQL = f"""{COMMON_CTES}, {_PRESETS_CTE},
asked AS (
    SELECT DISTINCT request_id, unnest(pairs) AS pair, requested_at::DATE AS last_day, months
    FROM chart_requests LEFT JOIN presets USING (preset))
SELECT request_id, asked.pair, count(avg_ask) AS points,
       min(avg_ask) AS low_ask, max(avg_ask) AS high_ask,
       100 * (arg_max(avg_ask, date) - arg_min(avg_ask, date)) / nullif(arg_min(avg_ask, date), 0)
           AS percent_change
FROM asked LEFT JOIN daily
  ON daily.pair = asked.pair
 AND date BETWEEN coalesce(last_day - to_months(months), DATE '0001-01-01') AND last_day
WHERE asked.pair IS NOT NULL GROUP BY ALL"""


def chart_series_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each pair's daily price series for plotting, with a 0.5% tolerance."""
    return charts.simplify_lines(
        compute_daily_prices(read_dataset(spark, data_dir, "ticks"))
    )
