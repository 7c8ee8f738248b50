"""Match a stream of price probes against the tick stream to find the next minute's best prices.

Without a watermark, a stream-stream join would hold every tick in the state store, keyed by only
a few pairs. Ticks are written to a table instead. Each batch computes results for its new probes
and for stored probes its ticks can affect, using only the stored ticks for those minutes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotemill.cluster import broadcast_if_small, materialize
from quotemill.functions import clock
from quotemill.operators.lookups import (
    find_best_offers,
    build_offer_requests,
    build_offers,
)
from quotemill.sources.tables import Table, Warehouse
from quotemill.streaming.runtime import Period, for_each_batch, period_start

_BEST_OFFER_SCHEMA = "quotes BIGINT, best_bid FLOAT, best_ask FLOAT"
_REQUEST_KEYS = ["probe_id", "pair", "first"]


def _offer_log_table(warehouse: Warehouse) -> Table:
    schema = f"pair STRING, at BIGINT, {_BEST_OFFER_SCHEMA}, period DATE, batch BIGINT"
    return warehouse.table("offer_log", schema, partition_by=["period", "batch"])


def _matches_table(warehouse: Warehouse) -> Table:
    schema = (
        f"probe_id BIGINT, pair STRING, first BIGINT, {_BEST_OFFER_SCHEMA}, period DATE"
    )
    return warehouse.table("probe_matches", schema, partition_by=["period"])


def probe_matching_job(
    probes: DataFrame,
    ticks: DataFrame,
    warehouse: Warehouse,
    horizon_ms: int = clock.MINUTE,
    period: Period = "day",
) -> DataStreamWriter:
    """Maintain the tick count and best prices for each probe's pair within `horizon_ms`."""

    def to_period(millis: Column) -> Column:
        return period_start(clock.millis_to_date(millis), period)

    def to_bucket(time_col: str) -> Column:
        return clock.time_bucket(F.col(time_col), horizon_ms)

    def read_overlapping_buckets(
        table: Table, time_col: str, df: DataFrame, start: Column
    ) -> DataFrame:
        """Read the table's time buckets that overlap the `horizon_ms` from each row's `start`."""
        endpoints = df.select(
            "pair", F.explode(F.array(start, start + horizon_ms - 1)).alias("end")
        )
        buckets = materialize(
            endpoints.dropna()
            .select(
                "pair",
                to_bucket("end").alias("slot"),
                to_period(F.col("end")).alias("period"),
            )
            .distinct()
        )
        existing = table.read_partitions_of(buckets).withColumn(
            "slot", to_bucket(time_col)
        )
        return existing.join(broadcast_if_small(buckets), ["pair", "slot"], "left_semi")

    def process_batch(batch_df: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
        offer_log = _offer_log_table(warehouse)
        matches = _matches_table(warehouse)
        batch_df = materialize(batch_df)
        is_probe = F.col("probe_id").isNotNull()
        new_offers = batch_df.filter(~is_probe)
        offer_log.replace_partitions(
            new_offers.withColumns(
                {"period": to_period(F.col("at")), "batch": F.lit(batch_id)}
            )
        )

        affected_probes = read_overlapping_buckets(
            matches, "first", new_offers, F.col("at") - horizon_ms + 1
        )
        requests = materialize(
            batch_df.filter(is_probe)
            .select(*_REQUEST_KEYS)
            .union(affected_probes.select(*_REQUEST_KEYS))
            .distinct()
        )
        best_offers = find_best_offers(
            requests,
            read_overlapping_buckets(offer_log, "at", requests, F.col("first")),
            horizon_ms,
        )
        matches.upsert(
            batch_id,
            best_offers.withColumn("period", to_period(F.col("first"))),
            key=["probe_id"],
        )

    if horizon_ms > clock.DAY:
        raise ValueError("The horizon must not be longer than a day.")
    combined_stream = build_offer_requests(probes).unionByName(
        build_offers(ticks), allowMissingColumns=True
    )
    return for_each_batch(combined_stream, warehouse, "probe_matches", process_batch)


def read_probe_matches(warehouse: Warehouse) -> DataFrame:
    matches = _matches_table(warehouse).read(missing_ok=True)
    return matches.select("probe_id", "quotes", "best_bid", "best_ask")
