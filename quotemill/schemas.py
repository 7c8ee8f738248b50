"""Explicit schemas, so that no input has to be scanned for schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Source file schemas. Fields are matched by position.
TICK_FILE = "tick_time STRING, bid FLOAT, ask FLOAT"
RATE_FILE = (
    "location STRING, indicator STRING, subject STRING, measure STRING, frequency STRING, "
    "time_period STRING, value FLOAT, flag_codes STRING"
)
PAIR_CATALOG = "pair STRING"
CURRENCIES = "currency STRING, country STRING, code STRING"

# `ym` is the month (yyyyMM) of the source file, which may differ from the month of `tick_time`.
TICKS = f"pair STRING, ym STRING, {TICK_FILE}"
ARCHIVES = (
    "archive_id BIGINT, archive_name STRING, fetched_at TIMESTAMP_NTZ, content BINARY"
)
PROBES = "probe_id BIGINT, pair STRING, location STRING, probe_time TIMESTAMP_NTZ, amount DOUBLE"

QUOTE_STATS = "min_bid FLOAT, max_bid FLOAT, avg_bid DOUBLE, min_ask FLOAT, max_ask FLOAT, avg_ask DOUBLE"
DAILY = f"pair STRING, date DATE, {QUOTE_STATS}"
RATES = "location STRING, value FLOAT, date DATE"

# Schemas of the Parquet datasets in a data directory, keyed by dataset name.
DATASETS = {
    "ticks": TICKS,
    "tick_lines": "line_id BIGINT, file_name STRING, line_text STRING",
    "tick_archives": ARCHIVES,
    "raw_rates": RATE_FILE,
    "rate_lines": "line_no BIGINT, line_text STRING",
    "pair_catalog": PAIR_CATALOG,
    "currencies": CURRENCIES,
    "world_events": (
        "event_id BIGINT, event_time TIMESTAMP_NTZ, country STRING, kind STRING, headline STRING"
    ),
    "price_probes": PROBES,
    "chart_requests": (
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, pairs ARRAY<STRING>, preset STRING"
    ),
    "map_requests": "request_id BIGINT, anchor STRING, start_date DATE, end_date DATE",
}


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns by name and cast them to its types. Fail if any is missing."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(
        *(f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in fields)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    return spark.range(1).limit(0).to(StructType.fromDDL(schema))
