"""Risk measures from daily prices."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import risk
from quotemill.operators.daily import compute_daily_prices, compute_daily_returns
from quotemill.queries.sql import COMMON_CTES
from quotemill.sources.datasets import read_dataset


def _read_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_prices(read_dataset(spark, data_dir, "ticks"))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's rolling 30-day mean, standard deviation, low, high and percent change."""
    return risk.compute_rolling_stats(_read_daily_prices(spark, data_dir))


ROLLING_PRICE_STATS_SQL = f"""{COMMON_CTES}
SELECT now.*, count(*) AS days, avg(was.price) AS mean_price, min(was.price) AS low_price,
       max(was.price) AS high_price, stddev_samp(was.price) AS stddev_price,
       100 * (now.price / arg_min(was.price, was.date) - 1) AS percent_change
FROM prices now JOIN prices was
  ON was.pair = now.pair AND was.date BETWEEN now.date - 29 AND now.date
GROUP BY now.pair, now.date, now.price"""


def pair_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's maximum drawdown with its peak, trough and recovery dates."""
    return risk.compute_max_drawdown(_read_daily_prices(spark, data_dir))


PAIR_MAX_DRAWDOWN_SQL = f"""{COMMON_CTES},
falls AS (
    SELECT pair, date, max(price) OVER (PARTITION BY pair ORDER BY date) AS peak,
           100 * (1 - price / peak) AS drawdown
    FROM prices),
worst AS (
    SELECT pair, drawdown, peak, CASE WHEN drawdown > 0 THEN date END AS trough_date
    FROM falls QUALIFY row_number() OVER (PARTITION BY pair ORDER BY drawdown DESC, date) = 1)
SELECT pair, drawdown,
       min(date) FILTER (date < trough_date AND price = peak) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND price >= peak) AS recovery_date
FROM worst JOIN prices USING (pair) GROUP BY ALL"""


def pair_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations of daily returns between all currency pairs, per year."""
    return risk.compute_yearly_correlations(
        compute_daily_returns(_read_daily_prices(spark, data_dir))
    )


PAIR_RETURN_CORRELATION_SQL = f"""{COMMON_CTES}
SELECT year(a.date)::INT AS year, a.pair AS pair_a, b.pair AS pair_b, count(*) AS days,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM log_returns a JOIN log_returns b ON a.date = b.date AND a.pair < b.pair
GROUP BY ALL HAVING count(*) >= 10"""


def return_tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling value at risk and expected shortfall per pair, and flag VaR breaches."""
    return risk.compute_tail_risk(
        compute_daily_returns(_read_daily_prices(spark, data_dir))
    )


RETURN_TAIL_RISK_SQL = f"""{COMMON_CTES},
histories AS (
    SELECT *, list_sort(list(log_return) OVER (
               PARTITION BY pair ORDER BY date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)) AS past,
           ceil(len(past) / 20)::INT AS k
    FROM log_returns)
SELECT pair, date, log_return, len(past)::INT AS history_days, past[k] AS var_95,
       list_avg(past[1:k]) AS shortfall_95, log_return < var_95 AS breach
FROM histories WHERE len(past) >= 20"""


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily EWMA volatility per pair and standardize each return by the prior estimate."""
    return risk.compute_ewma_volatility(
        compute_daily_returns(_read_daily_prices(spark, data_dir))
    )


EWMA_VOLATILITY_SQL = f"""{COMMON_CTES},
steps AS (SELECT *, row_number() OVER (PARTITION BY pair ORDER BY date) AS step FROM log_returns),
smoothed AS (
    SELECT now.pair, now.date, now.log_return,
           sqrt(sum(was.log_return ** 2 * 0.94 ** (now.step - was.step)
                    * CASE WHEN was.step = 1 THEN 1 ELSE 0.06 END)) AS volatility
    FROM steps now JOIN steps was ON was.pair = now.pair AND was.step <= now.step GROUP BY ALL)
SELECT *, log_return / nullif(lag(volatility) OVER (PARTITION BY pair ORDER BY date), 0) AS surprise
FROM smoothed"""
