"""Builders for small test inputs. All codes, prices and texts are synthetic."""

import io
import zipfile
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "FLOAT": pa.float32(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "BINARY": pa.binary(),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(", "))
    ]
    names = [name for name, _ in fields]
    records = [dict(zip(names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def f32(value: float) -> float:
    return float(np.float32(value))


def tick_time(moment: datetime) -> str:
    return f"{moment:%Y%m%d %H%M%S}{moment.microsecond // 1000:03d}"


def tick(
    pair: str, moment: datetime | str, bid: float | None, ask: float | None
) -> tuple:
    """Build a `schemas.TICKS` row whose source file month matches its timestamp."""
    moment = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return pair, f"{moment:%Y%m}", tick_time(moment), bid, ask


def make_ticks_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, schemas.TICKS, rows)


def csv_name(pair: str, year_month: str) -> str:
    return f"DAT_ASCII_{pair}_T_{year_month}.csv"


def zip_name(pair: str, year_month: str) -> str:
    return f"FEED_ASCII_{pair}_T_T{year_month}.zip"


def make_zip(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(zipfile.ZipInfo(name), text, compression)
    return buffer.getvalue()


def make_zip_with_bad_checksum(members: Mapping[str, str]) -> bytes:
    """Build a ZIP with the given members intact, plus one extra member that fails its CRC check."""
    content = make_zip({**members, "notes.txt": "original"}, zipfile.ZIP_STORED)
    return content.replace(b"original", b"tampered")
