"""Readers for a data directory with one Parquet dataset per input, named `<dataset>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `schemas.DATASETS` from a single file or a directory of part files."""
    return spark.read.schema(schemas.DATASETS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_dataset(spark, data_dir, name) for name in names]
