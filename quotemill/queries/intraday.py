"""Intraday price, spread and liquidity queries."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import intraday, liquidity
from quotemill.operators.swings import find_swing_points
from quotemill.operators.triangles import triangle_mismatches
from quotemill.queries.sql import COMMON_CTES
from quotemill.sources.datasets import read_dataset

_SLOT_RETURNS_CTES = """
slot_closes AS (
    SELECT pair, date, floor(epoch_ms(quoted_at) / {length})::BIGINT AS slot,
           last(mid ORDER BY quoted_at, bid, ask) AS close
    FROM clean GROUP BY ALL),
slot_returns AS (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY pair, date ORDER BY slot)) AS r
    FROM slot_closes QUALIFY r IS NOT NULL)"""


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ticks to one-minute OHLC bars."""
    return intraday.build_ohlc_bars(read_dataset(spark, data_dir, "ticks"))


MINUTE_BARS_SQL = f"""{COMMON_CTES}
SELECT pair, date_trunc('minute', quoted_at) AS bar_start,
       first(mid ORDER BY quoted_at, bid, ask) AS open_mid, max(mid) AS high_mid,
       min(mid) AS low_mid, last(mid ORDER BY quoted_at, bid, ask) AS close_mid, count(*) AS ticks
FROM clean GROUP BY ALL"""


def time_weighted_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted daily mean bid and ask, so tick bursts do not dominate."""
    return intraday.time_weighted_quotes(read_dataset(spark, data_dir, "ticks"))


TIME_WEIGHTED_DAILY_QUOTES_SQL = f"""{COMMON_CTES},
weighted AS (
    SELECT *, epoch_ms(lead(quoted_at, 1, date + INTERVAL 1 DAY) OVER (
                  PARTITION BY pair, date ORDER BY quoted_at, bid, ask)) - epoch_ms(quoted_at) AS ms
    FROM clean)
SELECT pair, date, sum(ms)::BIGINT AS covered_ms, sum(bid::DOUBLE * ms) / sum(ms) AS weighted_bid,
       sum(ask::DOUBLE * ms) / sum(ms) AS weighted_ask
FROM weighted GROUP BY ALL"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's daily realized volatility from five-minute returns."""
    return intraday.compute_realized_volatility(read_dataset(spark, data_dir, "ticks"))


REALIZED_VOLATILITY_SQL = f"""{COMMON_CTES}, {_SLOT_RETURNS_CTES.format(length=300_000)}
SELECT pair, date, count(*) AS return_count, sqrt(sum(r * r)) AS volatility,
       max(abs(r)) AS max_abs_return
FROM slot_returns GROUP BY ALL"""


def pair_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag return correlations between the most active pair and all other pairs."""
    return intraday.compute_lead_lag(read_dataset(spark, data_dir, "ticks"))


PAIR_LEAD_LAG_SQL = f"""{COMMON_CTES}, {_SLOT_RETURNS_CTES.format(length=10_000)},
leads AS (
    SELECT *, unnest(range(-3, 4))::INT AS lag_slots FROM slot_returns
    WHERE pair = (SELECT pair FROM clean GROUP BY pair ORDER BY count(*) DESC, pair LIMIT 1))
SELECT o.pair, lag_slots, l.pair AS leader, count(*) AS matches,
       CASE WHEN min(l.r) < max(l.r) AND min(o.r) < max(o.r) THEN corr(l.r, o.r) END AS correlation
FROM leads l JOIN slot_returns o ON o.slot = l.slot + lag_slots AND o.pair <> l.pair
GROUP BY ALL HAVING count(*) >= 3"""


def triangular_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair's ticks with the cross rate implied by two other pairs at that time."""
    return triangle_mismatches(read_dataset(spark, data_dir, "ticks"))


TRIANGULAR_MISMATCH_SQL = f"""{COMMON_CTES},
links AS (FROM quoted_pairs WHERE length(pair) = 6 AND base <> quote),
triangles AS (
    SELECT ac.pair, ab.quote AS via, ab.pair AS first_leg, bc.pair AS second_leg
    FROM links ab JOIN links bc ON bc.base = ab.quote
    JOIN links ac ON ac.base = ab.base AND ac.quote = bc.quote),
standing AS (SELECT pair, quoted_at, last(mid ORDER BY bid, ask) AS mid FROM clean GROUP BY ALL),
checked AS (
    SELECT t.pair, via, date, 10000 * abs(ab.mid * bc.mid / t.mid - 1) AS mismatch
    FROM (FROM clean JOIN triangles USING (pair)) t
    ASOF JOIN standing ab ON ab.pair = first_leg AND t.quoted_at >= ab.quoted_at
    ASOF JOIN standing bc ON bc.pair = second_leg AND t.quoted_at >= bc.quoted_at
    WHERE least(ab.quoted_at, bc.quoted_at) >= t.quoted_at - INTERVAL 5 SECOND)
SELECT pair, via, date, count(*) AS checks, avg(mismatch) AS mean_mismatch,
       max(mismatch) AS max_mismatch
FROM checked GROUP BY ALL"""


def price_swing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the swing highs and lows in each pair's tick history for moves of at least 1%."""
    return find_swing_points(read_dataset(spark, data_dir, "ticks"))


def spread_profile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tick volume and spread statistics by pair, weekday and hour."""
    return liquidity.compute_spread_profile(read_dataset(spark, data_dir, "ticks"))


SPREAD_PROFILE_BY_HOUR_SQL = f"""{COMMON_CTES}
SELECT pair, isodow(date)::INT AS weekday, hour(quoted_at)::INT AS hour, count(*) AS ticks,
       avg(spread) AS mean_spread, median(spread) AS median_spread, max(spread) AS max_spread,
       count(*) / sum(count(*)) OVER (PARTITION BY pair) AS tick_share
FROM clean GROUP BY 1, 2, 3"""


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spread quantiles per pair and year."""
    return liquidity.estimate_spread_quantiles(read_dataset(spark, data_dir, "ticks"))


def approx_distinct_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of prices and active seconds for each pair, per year and overall."""
    return liquidity.estimate_distinct_levels(read_dataset(spark, data_dir, "ticks"))


def approx_frequent_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's most frequent prices, to detect currency pegs and stale feeds."""
    return liquidity.estimate_frequent_levels(read_dataset(spark, data_dir, "ticks"))
