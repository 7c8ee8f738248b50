"""Queries that analyze prices against interest rates and world events."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models.regression import fit_differential_regression
from quotemill.operators import carry, events, strategies
from quotemill.operators.daily import compute_daily_prices, compute_daily_quotes
from quotemill.operators.rates import normalize_rates
from quotemill.queries.sql import COMMON_CTES
from quotemill.sources.datasets import read_dataset, read_datasets


def _read_prices_rates_currencies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    ticks, rates, currencies = read_datasets(
        spark, data_dir, "ticks", "raw_rates", "currencies"
    )
    return compute_daily_prices(ticks), normalize_rates(rates), currencies


def price_with_rate_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join daily prices to the interest rates of the base and quote currencies."""
    return carry.prices_with_rates(*_read_prices_rates_currencies(spark, data_dir))


PRICE_WITH_RATE_DIFFERENTIAL_SQL = f"""{COMMON_CTES}
SELECT pair, date, price, b.rate AS base_rate, q.rate AS quote_rate,
       b.rate::DOUBLE - q.rate AS differential
FROM prices
ASOF LEFT JOIN currency_rates b ON b.currency = left(pair, 3) AND date >= b.month
ASOF LEFT JOIN currency_rates q ON q.currency = right(pair, 3) AND date >= q.month"""


def carry_adjusted_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly price changes with the carry from a long position in the base currency."""
    return carry.compute_carry_returns(*_read_prices_rates_currencies(spark, data_dir))


_DIFFERENTIALS_CTES = f"""{COMMON_CTES},
differentials AS (
    SELECT pair, c.month, price_change, b.rate::DOUBLE - q.rate AS differential
    FROM month_changes c
    LEFT JOIN currency_rates b ON b.currency = left(pair, 3) AND b.month = previous_month
    LEFT JOIN currency_rates q ON q.currency = right(pair, 3) AND q.month = previous_month)"""

CARRY_ADJUSTED_CHANGE_SQL = f"""{_DIFFERENTIALS_CTES}
SELECT pair, month, price_change, differential / 12 AS carry, price_change + carry AS total_change
FROM differentials"""


def rate_differential_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each pair's monthly price change on the previous month's rate differential."""
    inputs = _read_prices_rates_currencies(spark, data_dir)
    return fit_differential_regression(carry.changes_with_differential(*inputs))


RATE_DIFFERENTIAL_REGRESSION_SQL = f"""{_DIFFERENTIALS_CTES}
SELECT pair, count(*) AS months,
       regr_slope(price_change, differential) AS slope,
       regr_intercept(price_change, differential) AS intercept,
       CASE WHEN min(price_change) < max(price_change)
            THEN regr_r2(price_change, differential) END AS r_squared
FROM differentials WHERE differential IS NOT NULL
GROUP BY pair HAVING count(*) >= 12 AND min(differential) < max(differential)"""


def rate_move_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's price change around months with a large interest rate change."""
    return carry.compute_rate_move_responses(
        *_read_prices_rates_currencies(spark, data_dir)
    )


RATE_MOVE_RESPONSE_SQL = f"""{COMMON_CTES},
moves AS (
    SELECT now.*, now.rate::DOUBLE - was.rate AS rate_change
    FROM currency_rates now JOIN currency_rates was
      ON was.currency = now.currency AND was.month = now.month - INTERVAL 1 MONTH
    WHERE abs(rate_change) >= 0.25),
means AS (
    SELECT pair, date_trunc('month', date) AS month, avg(price) AS price FROM prices GROUP BY ALL)
SELECT country, m.month, p.pair, rate_change, b.price AS price_before, a.price AS price_after,
       CASE WHEN currency = base THEN 100 ELSE -100 END * (a.price / b.price - 1) + 0
           AS currency_change
FROM moves m JOIN quoted_pairs p ON currency IN (base, quote)
JOIN means b ON b.pair = p.pair AND b.month = m.month - INTERVAL 1 MONTH
JOIN means a ON a.pair = p.pair AND a.month = m.month + INTERVAL 1 MONTH"""


def _read_quotes_rates_currencies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    ticks, rates, currencies = read_datasets(
        spark, data_dir, "ticks", "raw_rates", "currencies"
    )
    return compute_daily_quotes(ticks), normalize_rates(rates), currencies


def forward_hedge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gain or loss from hedging each FX exposure with a three-month forward."""
    probes = read_dataset(spark, data_dir, "price_probes")
    return strategies.evaluate_forward_hedges(
        probes, *_read_quotes_rates_currencies(spark, data_dir)
    )


_DAY_QUOTES_CTES = f"""{COMMON_CTES},
day_quotes AS (
    SELECT pair, date, avg(bid::DOUBLE) AS bid, avg(ask::DOUBLE) AS ask FROM clean GROUP BY ALL)"""

FORWARD_HEDGE_OUTCOMES_SQL = f"""{_DAY_QUOTES_CTES},
deals AS (
    SELECT DISTINCT probe_id, pair, amount, amount > 0 AND NOT isnan(amount) AS buys,
           probe_time::DATE AS spot_date, (spot_date + INTERVAL 3 MONTH)::DATE AS due_date,
           date_trunc('month', spot_date) - INTERVAL 1 MONTH AS rate_month
    FROM price_probes),
priced AS (
    SELECT d.*,
           arg_max(if(buys, ask, bid), date) FILTER (spot_date - date BETWEEN 0 AND 7)
               AS spot_price,
           arg_max(if(buys, ask, bid), date) FILTER (due_date - date BETWEEN 0 AND 7) AS due_price
    FROM deals d LEFT JOIN day_quotes q ON q.pair = d.pair GROUP BY ALL)
SELECT probe_id, due_date, spot_price,
       spot_price * (1 + q.rate::DOUBLE / 400) / nullif(1 + b.rate::DOUBLE / 400, 0)
           AS forward_price,
       due_price, amount * (due_price - forward_price) AS hedge_gain
FROM priced
LEFT JOIN currency_rates b ON b.currency = left(pair, 3) AND b.month = rate_month
LEFT JOIN currency_rates q ON q.currency = right(pair, 3) AND q.month = rate_month"""


def carry_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding the five pairs with the widest rate differentials monthly, net of spreads."""
    positions = strategies.build_carry_positions(
        *_read_quotes_rates_currencies(spark, data_dir)
    )
    return strategies.backtest(positions, sizes=[5]).drop("size")


CARRY_STRATEGY_BACKTEST_SQL = f"""{_DAY_QUOTES_CTES},
month_quotes AS (
    SELECT pair, date_trunc('month', date)::DATE AS month,
           arg_max(bid, date) AS bid, arg_max(ask, date) AS ask
    FROM day_quotes GROUP BY ALL),
holdings AS (
    SELECT was.pair, (was.month + INTERVAL 1 MONTH)::DATE AS held, b.rate::DOUBLE - q.rate AS gap,
           abs(gap) / 12
               + coalesce(100 * if(gap > 0, now.bid / was.ask - 1, 1 - now.ask / was.bid), 0)
               AS earning
    FROM month_quotes was
    JOIN currency_rates b ON b.currency = left(was.pair, 3) AND b.month = was.month
    JOIN currency_rates q ON q.currency = right(was.pair, 3) AND q.month = was.month
    LEFT JOIN month_quotes now ON now.pair = was.pair AND now.month = was.month + INTERVAL 1 MONTH
    WHERE gap <> 0 AND held <= (SELECT max(month) FROM month_quotes)
    QUALIFY row_number() OVER (PARTITION BY held ORDER BY abs(gap) DESC, was.pair) <= 5),
portfolio AS (
    SELECT held AS month, list(pair ORDER BY abs(gap) DESC, pair) AS pairs,
           avg(earning) AS percent_return
    FROM holdings GROUP BY held)
SELECT *, 100 * product(1 + percent_return / 100) OVER (ORDER BY month) AS equity FROM portfolio"""


def event_anchor_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, return every counterpart's change against the event country's currency."""
    inputs = read_datasets(spark, data_dir, "world_events", "ticks", "currencies")
    return events.compute_counterpart_responses(*inputs)


EVENT_ANCHOR_RESPONSE_SQL = f"""{COMMON_CTES}
SELECT event_id, c.pair, c.country AS counterpart,
       arg_max(price, date) FILTER (date < event_time::DATE) AS price_before,
       arg_min(price, date) FILTER (date > event_time::DATE) AS price_after,
       direction * 100 * (price_after / price_before - 1) + 0 AS percent_change
FROM world_events e JOIN counterparts c ON anchor = e.country
LEFT JOIN prices p ON p.pair = c.pair AND date BETWEEN event_time::DATE - 7 AND event_time::DATE + 7
WHERE event_time IS NOT NULL GROUP BY event_id, c.pair, c.country, direction"""


def event_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tick count, mean mid and mean spread per pair in the hour before and after events."""
    return events.compute_event_window_activity(
        *read_datasets(spark, data_dir, "world_events", "ticks")
    )


EVENT_WINDOW_ACTIVITY_SQL = f"""{COMMON_CTES},
nearby AS (
    SELECT event_id, pair, mid, spread, quoted_at < event_time AS early
    FROM (SELECT DISTINCT event_id, event_time FROM world_events) JOIN clean
      ON quoted_at >= event_time - INTERVAL 1 HOUR AND quoted_at < event_time + INTERVAL 1 HOUR)
SELECT event_id, pair,
       count(*) FILTER (early) AS ticks_before, count(*) FILTER (NOT early) AS ticks_after,
       avg(mid) FILTER (early) AS mid_before, avg(mid) FILTER (NOT early) AS mid_after,
       avg(spread) FILTER (early) AS spread_before, avg(spread) FILTER (NOT early) AS spread_after
FROM nearby GROUP BY ALL"""


def top_daily_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's ten largest daily moves, with the event count for each move's dates."""
    ticks, world_events = read_datasets(spark, data_dir, "ticks", "world_events")
    return events.find_largest_moves(compute_daily_prices(ticks), world_events)


TOP_DAILY_MOVES_SQL = f"""{COMMON_CTES},
moves AS (
    SELECT pair, date, lag(date) OVER by_date AS previous_date,
           100 * (price / lag(price) OVER by_date - 1) AS percent_change
    FROM prices WINDOW by_date AS (PARTITION BY pair ORDER BY date))
SELECT pair,
       row_number() OVER (PARTITION BY pair ORDER BY abs(percent_change) DESC, date)::INT AS place,
       date, previous_date, percent_change,
       (SELECT count(DISTINCT event_id) FROM world_events
        WHERE event_time::DATE BETWEEN previous_date AND date) AS event_count
FROM moves WHERE previous_date IS NOT NULL QUALIFY place <= 10"""
