"""Source CSV files: monthly ticks, interest rates and two manually maintained reference lists.

Malformed fields become null and extra fields are ignored. Only blank lines are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.functions import file_names
from quotemill.functions.lines import CSV_DIALECT, is_blank, parse_fields
from quotemill.functions.pairs import is_pair_code
from quotemill.operators.ticks import with_tick_fields
from quotemill.sources.storage import (
    StoragePath,
    balanced_writer,
    listing,
    configure_overwrite,
)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    """Add `file_name`, `pair` and `ym` from partition columns or file metadata, as available."""
    if "pair" in df.columns:
        return df.withColumn(
            "file_name", file_names.tick_file_name(F.col("pair"), F.col("ym"))
        )
    if "file_name" not in df.columns:
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
    return df.withColumns(file_names.parse_tick_file_name(F.col("file_name")))


def read_tick_files(
    spark: SparkSession, path: str, as_stream: bool = False
) -> DataFrame:
    """Read a directory of ticks with the fixed tick schema, adding `file_name`, `pair` and `ym`.

    The directory contains either the monthly files themselves, or part files under `pair=/ym=` or
    `file_name=` partitions. Filtering on any of these three columns prunes entire files.
    """
    reader = spark.readStream if as_stream else spark.read
    strict_reader = reader.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    with listing(spark):
        raw_lines = _with_file_metadata(strict_reader.text(path, lineSep="\n"))
    lines = raw_lines.withColumn("line_text", F.rtrim("value", F.lit("\r")))
    ticks = with_tick_fields(lines.filter(~is_blank(F.col("line_text"))))
    return ticks.select("file_name", "pair", "ym", "tick_time", "bid", "ask")


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    with listing(spark):
        return spark.read.format("binaryFile").load(path)


def list_tick_files(spark: SparkSession, path: str) -> DataFrame:
    """List the distinct `file_name` values in a tick directory without opening any files."""
    return _with_file_metadata(_list_files(spark, path)).select("file_name").distinct()


def list_tick_parts(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """List any `pair=/ym=/<partition_col>=` partitions that contain files, without reading them."""
    if (
        StoragePath(spark, path).exists()
        and partition_col in (files := _list_files(spark, path)).columns
    ):
        return files.select("pair", "ym", partition_col).distinct()
    return schemas.create_empty_df(
        spark, f"pair STRING, ym STRING, {partition_col} STRING"
    )


def count_lines_per_month(spark: SparkSession, path: str) -> DataFrame:
    """Count the non-blank lines per pair and month in a tick directory as `line_count`."""
    ticks = read_tick_files(spark, path)
    return ticks.groupBy("pair", "ym").agg(F.count("*").alias("line_count"))


def write_tick_files(ticks: DataFrame, path: str) -> None:
    """Write ticks as headerless CSV, overwriting the affected `pair=/ym=` partitions.

    Ticks whose pair or month is not valid in a tick file name are dropped.
    """
    # Replace line breaks in malformed timestamps so that each tick stays on one line.
    sanitized_time = F.regexp_replace("tick_time", r"[\r\n]", " ").alias("tick_time")
    valid_ticks = ticks.filter(
        is_pair_code(F.col("pair")) & file_names.is_month_code(F.col("ym"))
    )
    output = valid_ticks.select("pair", "ym", sanitized_time, "bid", "ask")
    with balanced_writer(output, ["pair", "ym"]) as writer:
        configure_overwrite(writer).options(**CSV_DIALECT).csv(path)


def write_tick_blocks(blocks: DataFrame, path: str, partition_col: str) -> None:
    """Write extracted blocks, overwriting the affected `pair=/ym=/<partition_col>=` partitions.

    Members in the same partition share output files. The file count depends only on data size.
    """
    # Strip each member's BOM: it may end up mid-file, and readers only skip a leading one.
    text = F.col("text")
    partition_by = ["pair", "ym", partition_col]
    has_bom = (F.col("block_no") == 0) & text.startswith("\ufeff")
    text_without_bom = (
        F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text).alias("text")
    )
    with balanced_writer(
        blocks.select(*partition_by, text_without_bom), partition_by
    ) as writer:
        configure_overwrite(writer).text(path)


def _read_with_header(spark: SparkSession, path: str, schema: str) -> DataFrame:
    # Spark's CSV reader fails on lines with too many fields, so use it only to skip file headers.
    raw_line_options = {
        **CSV_DIALECT,
        "sep": "\x1f\x1e\x1d",
        "quote": "",
        "header": True,
    }
    lines = spark.read.schema("line_text STRING").options(**raw_line_options).csv(path)
    return parse_fields(lines, schema).drop("line_text")


def read_rate_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the eight-column rate file, matching columns by position rather than header name."""
    return _read_with_header(spark, path, schemas.RATE_FILE)


def read_pair_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct pairs to load, with each pair's occurrence count as `times_listed`."""
    pairs = _read_with_header(spark, path, schemas.PAIR_CATALOG).filter(
        F.col("pair") != ""
    )
    return pairs.groupBy("pair").agg(F.count("*").alias("times_listed"))


def read_currencies(spark: SparkSession, path: str) -> DataFrame:
    """Read the currency list. Fail on a duplicate currency or country, as both are join keys."""
    currencies = _read_with_header(spark, path, schemas.CURRENCIES)
    keys = currencies.unpivot([], ["currency", "country"], "column", "value").dropna()
    if duplicate := keys.groupBy("column", "value").count().filter("count > 1").first():
        raise ValueError(
            f"{path} lists the {duplicate['column']} {duplicate['value']!r} twice."
        )
    return currencies
