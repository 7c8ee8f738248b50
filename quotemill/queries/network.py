"""Queries that compare currencies using the graph of quoted pairs."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import factors
from quotemill.operators import network
from quotemill.operators.daily import compute_daily_prices, compute_daily_returns
from quotemill.queries.sql import COMMON_CTES
from quotemill.sources.datasets import read_dataset

_VALID_PAIR_PREDICATE = (
    "regexp_full_match(pair, '[A-Z]{6}') AND left(pair, 3) <> right(pair, 3)"
)


def currency_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily strength index for each currency across all pairs that include it."""
    prices = compute_daily_prices(read_dataset(spark, data_dir, "ticks"))
    return factors.strength_index(compute_daily_returns(prices))


CURRENCY_STRENGTH_INDEX_SQL = f"""{COMMON_CTES},
sides AS (
    SELECT left(pair, 3) AS currency, date, log_return FROM log_returns
    UNION ALL SELECT right(pair, 3), date, -log_return FROM log_returns)
SELECT currency, date, count(*) AS pair_count, avg(log_return) AS mean_return,
       100 * exp(sum(mean_return) OVER (PARTITION BY currency ORDER BY date)) AS strength_index
FROM sides GROUP BY currency, date"""


def bridged_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cross rates via an intermediate currency where no direct quote exists."""
    return network.compute_cross_rates(
        compute_daily_prices(read_dataset(spark, data_dir, "ticks"))
    )


BRIDGED_CROSS_RATES_SQL = f"""{COMMON_CTES},
legs AS (
    SELECT date, source, target, arg_min(rate, preference) AS rate
    FROM (SELECT date, unnest([left(pair, 3), right(pair, 3)]) AS source,
                 unnest([right(pair, 3), left(pair, 3)]) AS target,
                 unnest([price, 1 / price]) AS rate, unnest([1, 2]) AS preference
          FROM prices WHERE {_VALID_PAIR_PREDICATE})
    GROUP BY ALL)
SELECT a.date, a.source AS base_currency, b.target AS quote_currency, count(*) AS bridges,
       min(a.target) AS via, arg_min(a.rate * b.rate, a.target) AS price
FROM legs a JOIN legs b ON b.date = a.date AND b.source = a.target AND a.source < b.target
ANTI JOIN legs c ON c.date = a.date AND c.source = a.source AND c.target = b.target
GROUP BY ALL"""


def currency_route_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected currencies and the minimum number of conversions between them, per month."""
    return network.compute_route_hops(read_dataset(spark, data_dir, "ticks"))


CURRENCY_ROUTE_HOPS_SQL = f"""{COMMON_CTES},
links AS (
    SELECT DISTINCT ym, unnest([left(pair, 3), right(pair, 3)]) AS source,
           unnest([right(pair, 3), left(pair, 3)]) AS target
    FROM ticks WHERE {_VALID_PAIR_PREDICATE}),
walks AS (
    SELECT *, 1 AS hops FROM links
    UNION
    SELECT w.ym, w.source, l.target, hops + 1
    FROM walks w JOIN links l ON l.ym = w.ym AND l.source = w.target
    WHERE hops < (SELECT count(DISTINCT source) FROM links))
SELECT ym, source AS from_currency, target AS to_currency, min(hops) AS hops,
       min(target) OVER (PARTITION BY ym, source) AS group_currency
FROM walks GROUP BY ym, source, target QUALIFY source <> target"""


def best_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best daily rate between currencies, direct or multi-hop, net of spreads."""
    return network.find_best_conversions(read_dataset(spark, data_dir, "ticks"))


def currency_value_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one consistent daily value per currency so that any two can be compared."""
    return factors.fit_currency_values(
        compute_daily_prices(read_dataset(spark, data_dir, "ticks"))
    )
