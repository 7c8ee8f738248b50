"""Shared DuckDB SQL expressions and CTEs. Every query's SQL starts with `COMMON_CTES`."""

STATS_EXPRS = """
    min(bid) AS min_bid, max(bid) AS max_bid, avg(bid::DOUBLE) AS avg_bid,
    min(ask) AS min_ask, max(ask) AS max_ask, avg(ask::DOUBLE) AS avg_ask"""

TICK_DATE_EXPR = """
    CASE WHEN regexp_matches(tick_time, '^[0-9]{8}') AND left(tick_time, 4) <> '0000'
         THEN try_strptime(left(tick_time, 8), '%Y%m%d')::DATE END"""

TICK_TIMESTAMP_EXPR = """
    CASE WHEN regexp_full_match(tick_time, '[0-9]{8} [0-9]{9}') AND left(tick_time, 4) <> '0000'
         THEN try_strptime(tick_time, '%Y%m%d %H%M%S%g') END"""

RATE_MONTH_EXPR = """
    CASE WHEN regexp_full_match(time_period, '[0-9]{4}-[0-9]{2}') AND left(time_period, 4) <> '0000'
         THEN try_strptime(time_period, '%Y-%m')::DATE END"""

# Split `line_text` into a list of unquoted CSV fields. Empty fields become null.
CSV_FIELDS_EXPR = """
    list_transform(regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1),
                   lambda field: nullif(trim(field, '"'), ''))"""

COMMON_CTES = f"""
WITH RECURSIVE
parsed AS (SELECT *, {TICK_DATE_EXPR} AS date, {TICK_TIMESTAMP_EXPR} AS quoted_at FROM ticks),
clean AS (
    SELECT *, (bid::DOUBLE + ask) / 2 AS mid, 10000 * (ask::DOUBLE - bid) / mid AS spread
    FROM parsed WHERE quoted_at IS NOT NULL AND isfinite(ask) AND 0 < bid AND bid <= ask),
quotes AS (SELECT DISTINCT pair, date, quoted_at, bid, ask, mid FROM clean),
daily AS (SELECT pair, date, {STATS_EXPRS} FROM parsed GROUP BY ALL),
prices AS (
    SELECT pair, date, avg(ask::DOUBLE) AS price
    FROM parsed WHERE date IS NOT NULL AND isfinite(ask) AND ask > 0 GROUP BY ALL),
log_returns AS (
    SELECT pair, date, ln(price / lag(price) OVER (PARTITION BY pair ORDER BY date)) AS log_return
    FROM prices QUALIFY log_return IS NOT NULL),
closes AS (
    SELECT pair, date_trunc('month', date)::DATE AS month, arg_max(price, date) AS close
    FROM prices GROUP BY ALL),
month_changes AS (
    SELECT now.pair, now.month, was.month AS previous_month,
           100 * (now.close / was.close - 1) AS price_change
    FROM closes now JOIN closes was
      ON was.pair = now.pair AND was.month = now.month - INTERVAL 1 MONTH),
rates AS (SELECT location, value, {RATE_MONTH_EXPR} AS date FROM raw_rates),
month_rates AS (
    SELECT location, date AS month, max(value) AS rate
    FROM rates WHERE date IS NOT NULL AND isfinite(value) GROUP BY ALL),
currency_rates AS (
    SELECT currency, country, month, rate FROM currencies JOIN month_rates ON location = country),
quoted_pairs AS (SELECT DISTINCT pair, left(pair, 3) AS base, right(pair, 3) AS quote FROM ticks),
counterparts AS (
    SELECT own.country AS anchor, pair, other.country, other.code,
           CASE WHEN own.currency = quote THEN 1 ELSE -1 END AS direction
    FROM quoted_pairs
    JOIN currencies own ON own.currency IN (base, quote)
    JOIN currencies other ON other.currency IN (base, quote) AND other.currency <> own.currency),
split_lines AS (
    SELECT *, {CSV_FIELDS_EXPR} AS fields, fields[1] AS tick_time,
           try_cast(trim(fields[2]) AS FLOAT) AS bid, try_cast(trim(fields[3]) AS FLOAT) AS ask,
           regexp_full_match(file_name, 'DAT_ASCII_[A-Z]{{6}}_T_[0-9]{{6}}[.]csv') AS well_named
    FROM tick_lines),
parsed_lines AS (SELECT *, {TICK_DATE_EXPR} AS date, {TICK_TIMESTAMP_EXPR} AS quoted_at FROM split_lines),
manifest AS (
    SELECT DISTINCT pair, strftime(month, '%Y%m') AS ym,
           'DAT_ASCII_' || pair || '_T_' || ym || '.csv' AS csv_name,
           'FEED_ASCII_' || pair || '_T_T' || ym || '.zip' AS zip_name
    FROM (SELECT pair,
                 unnest(generate_series(DATE '2010-01-01', DATE '2020-12-01', INTERVAL 1 MONTH))
                     AS month
          FROM pair_catalog WHERE pair IS NOT NULL))"""
