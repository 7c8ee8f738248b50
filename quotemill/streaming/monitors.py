"""Streaming tick aggregations: daily statistics, a quote board, alerts and sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotemill.cluster import materialize
from quotemill.functions import clock, prices
from quotemill.operators.currencies import with_countries
from quotemill.operators.daily import compute_daily_totals
from quotemill.operators.sessions import (
    merge_sessions_across_midnight,
    merge_sessions_within_days,
    build_partial_sessions,
)
from quotemill.operators.ticks import clean_ticks, slot_closes
from quotemill.plans import serving
from quotemill.sources.tables import Table, Warehouse
from quotemill.streaming.runtime import Period, for_each_batch, period_start


def daily_stats_job(ticks: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Add each batch's daily totals to the serving layer, on top of totals loaded from files."""

    def process_batch(batch_df: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
        serving.add_totals(
            compute_daily_totals(batch_df, ("pair", "ym")),
            warehouse,
            serving.STREAM,
            batch_id,
        )

    return for_each_batch(ticks, warehouse, "daily", process_batch)


def read_daily_stats(warehouse: Warehouse) -> DataFrame:
    return serving.served_daily(warehouse, missing_ok=True)


def _quote_board_table(warehouse: Warehouse) -> Table:
    quote_type = "STRUCT<millis BIGINT, bid FLOAT, ask FLOAT>"
    country_fields = "base_country STRING, quote_country STRING"
    return warehouse.table(
        "board",
        f"pair STRING, {country_fields}, latest {quote_type}, previous {quote_type}",
    )


def quote_board_job(
    ticks: DataFrame, currencies: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain each pair's latest quote and previous close. The board table is the only state."""

    def merge_latest_quotes(board: DataFrame, closes: DataFrame) -> DataFrame:
        existing_closes = board.select(
            "pair", F.explode(F.array("latest", "previous")).alias("close")
        )
        newest_first = Window.partitionBy("pair").orderBy(F.desc("latest"))
        quotes = (
            existing_closes.dropna(subset="close")
            .unionByName(closes)
            .repartition("pair")
            .groupBy("pair", clock.millis_to_date(F.col("close.millis")))
            .agg(F.max("close").alias("latest"))
            .withColumn("previous", F.lead("latest").over(newest_first))
            .withColumn("age", F.row_number().over(newest_first))
            .filter(F.col("age") == 1)
            .select("pair", "latest", "previous")
        )
        return with_countries(quotes, currencies)

    def process_batch(batch_df: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
        closes = slot_closes(batch_df, clock.DAY).select("pair", "close")
        _quote_board_table(warehouse).merge(batch_id, closes, merge_latest_quotes)

    return for_each_batch(ticks, warehouse, "board", process_batch)


def read_quote_board(warehouse: Warehouse) -> DataFrame:
    """Return each pair's latest quote and `percent_change` since the prior trading day's close."""
    latest = F.col("latest")
    previous_close = prices.mid_price(F.col("previous"))
    board = _quote_board_table(warehouse).read(missing_ok=True)
    return board.select(
        "pair",
        "base_country",
        "quote_country",
        clock.millis_to_timestamp(latest["millis"]).alias("quoted_at"),
        "latest.bid",
        "latest.ask",
        previous_close.alias("previous_close"),
        prices.percent_growth(previous_close, prices.mid_price(latest)).alias(
            "percent_change"
        ),
    )


def _windows_table(warehouse: Warehouse, name: str) -> Table:
    schema = (
        "pair STRING, window_start TIMESTAMP_NTZ, ticks BIGINT, low_mid DOUBLE, high_mid DOUBLE, "
        "move_percent DOUBLE, period DATE"
    )
    return warehouse.table(
        name, schema, partition_by=["period"], sort_by=["window_start"]
    )


def _merge_window_ranges(existing: DataFrame, new: DataFrame) -> DataFrame:
    return (
        existing.drop("move_percent")
        .unionByName(new)
        .groupBy("pair", "window_start", "period")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.min("low_mid").alias("low_mid"),
            F.max("high_mid").alias("high_mid"),
        )
        .withColumn(
            "move_percent", prices.percent_growth(F.col("low_mid"), F.col("high_mid"))
        )
    )


def move_alerts_job(
    ticks: DataFrame,
    warehouse: Warehouse,
    at_least_percent: float = 0.5,
    length: str = "15 minutes",
    every: str = "5 minutes",
    period: Period = "month",
) -> DataStreamWriter:
    """Upsert an alert for each sliding window where a pair's mid-price range meets the threshold.

    Additional ticks can only widen a window's range, so alerts are updated but never retracted.
    Windows never close, so ranges are kept in a table rather than the state store. A batch reads
    only its own period partitions, which hold one row per pair and window at any tick volume.
    """

    def process_batch(batch_df: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
        batch_ranges = materialize(
            clean_ticks(batch_df)
            .withColumn("quoted_at", clock.millis_to_timestamp(F.col("millis")))
            .groupBy(
                "pair",
                F.window("quoted_at", length, every)["start"].alias("window_start"),
            )
            .agg(
                F.count("*").alias("ticks"),
                F.min("mid").alias("low_mid"),
                F.max("mid").alias("high_mid"),
            )
            .withColumn(
                "period", period_start(F.col("window_start").cast("date"), period)
            )
        )
        ranges_table = _windows_table(warehouse, "window_ranges")
        ranges_table.merge(batch_id, batch_ranges, _merge_window_ranges)
        alerts = ranges_table.read_partitions_of(batch_ranges).filter(
            F.col("move_percent") >= at_least_percent
        )
        _windows_table(warehouse, "alerts").upsert(
            batch_id, alerts, key=["pair", "window_start"]
        )

    return for_each_batch(ticks, warehouse, "alerts", process_batch)


def read_move_alerts(warehouse: Warehouse) -> DataFrame:
    return (
        _windows_table(warehouse, "alerts").read_merged(missing_ok=True).drop("period")
    )


def _sessions_table(warehouse: Warehouse) -> Table:
    schema = (
        "pair STRING, first BIGINT, last BIGINT, ticks BIGINT, min_bid FLOAT, max_ask FLOAT, "
        "max_pause BIGINT, day BIGINT"
    )
    return warehouse.table(
        "sessions", schema, partition_by=["day"], sort_by=["pair", "first"]
    )


def sessions_job(
    ticks: DataFrame, warehouse: Warehouse, max_pause: int = 5 * clock.MINUTE
) -> DataStreamWriter:
    """Sessionize each pair's ticks, starting a new session after a gap over `max_pause` ms.

    Spark's session windows would either need a watermark or emit every session in every batch.
    Merging into stored sessions lets an arbitrarily late tick combine two of them. Sessions are
    partitioned by day and merged across midnight on read, so a batch touches only its own days.
    """

    def merge_sessions(existing: DataFrame, new: DataFrame) -> DataFrame:
        merged = merge_sessions_within_days(
            existing.drop("max_pause").unionByName(new), max_pause
        )
        return merged.withColumn("max_pause", F.lit(max_pause))

    def process_batch(batch_df: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
        _sessions_table(warehouse).merge(
            batch_id, build_partial_sessions(batch_df, max_pause), merge_sessions
        )

    return for_each_batch(ticks, warehouse, "sessions", process_batch)


def read_sessions(warehouse: Warehouse) -> DataFrame:
    sessions = _sessions_table(warehouse).read_merged(missing_ok=True)
    (max_pause,) = sessions.select("max_pause").first() or [0]
    return merge_sessions_across_midnight(sessions, max_pause).select(
        "pair",
        clock.millis_to_timestamp(F.col("first")).alias("session_start"),
        clock.millis_to_timestamp(F.col("last")).alias("session_end"),
        "ticks",
        "min_bid",
        "max_ask",
    )
