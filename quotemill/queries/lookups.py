"""Batch price and interest rate lookups."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import lookups
from quotemill.operators.daily import compute_dated_stats
from quotemill.operators.rates import normalize_rates
from quotemill.queries.sql import COMMON_CTES
from quotemill.sources.datasets import read_datasets


def price_at_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the daily mean ask for each probe's pair and date."""
    probes, ticks = read_datasets(spark, data_dir, "price_probes", "ticks")
    return lookups.lookup_daily_ask(probes, compute_dated_stats(ticks))


PRICE_AT_DATE_SQL = f"""{COMMON_CTES}
SELECT probe_id, pair, date, avg_ask
FROM (SELECT DISTINCT probe_id, pair, probe_time::DATE AS date FROM price_probes)
LEFT JOIN daily USING (pair, date)"""


def rate_at_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the interest rate for each probe's location and month."""
    probes, rates = read_datasets(spark, data_dir, "price_probes", "raw_rates")
    return lookups.lookup_monthly_rate(probes, normalize_rates(rates))


RATE_AT_MONTH_SQL = f"""{COMMON_CTES}
SELECT probe_id, location, month, rate AS interest_rate
FROM (SELECT DISTINCT probe_id, location, date_trunc('month', probe_time)::DATE AS month
      FROM price_probes)
LEFT JOIN month_rates USING (location, month)"""


def quote_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each foreign-currency amount using the latest quote as of its timestamp."""
    return lookups.value_at_quote(
        *read_datasets(spark, data_dir, "price_probes", "ticks")
    )


QUOTE_AS_OF_SQL = f"""{COMMON_CTES}
SELECT probe_id, quoted_at, bid, ask,
       amount * CASE WHEN amount > 0 THEN ask ELSE bid END AS quote_amount
FROM price_probes p LEFT JOIN quotes q
  ON q.pair = p.pair AND quoted_at BETWEEN probe_time - INTERVAL 72 HOUR AND probe_time
QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY quoted_at DESC, bid DESC, ask DESC) = 1"""
