import string
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quotemill.session import session_settings
from quotemill.sources.storage import StoragePath
from quotemill.sources.tables import Table
from tests.builders import make_df, collect_row_counts
from tests.failures import Interrupted, interrupted_after

SCHEMA = "year INT, key STRING, total BIGINT"


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("totals", SCHEMA, partition_by=["year"])
    table.overwrite(
        make_df(spark, SCHEMA, [(2019, "a", 1), (2020, "a", 2), (None, None, 3)])
    )
    return table


def add_up(existing_df, changes_df):
    return (
        existing_df.union(changes_df)
        .groupBy("year", "key")
        .agg(F.sum("total").alias("total"))
    )


def test_read_missing_table_raises_unless_missing_ok(warehouse):
    assert warehouse.daily.read(missing_ok=True).isEmpty()
    with pytest.raises(AnalysisException):
        warehouse.daily.read()


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(spark, table):
    unaffected_files = set(Path(table.path, "year=2019").iterdir())
    table.upsert(
        "first",
        make_df(spark, SCHEMA, [(None, None, 30), (2020, "b", 4)]),
        ["year", "key"],
    )
    assert collect_row_counts(table.read()) == Counter(
        [(2019, "a", 1), (2020, "a", 2), (2020, "b", 4), (None, None, 30)]
    )
    assert set(Path(table.path, "year=2019").iterdir()) == unaffected_files


def test_merge_is_idempotent_after_later_merges(spark, table):
    for change_id in ("a/1", "a/2", "a/1"):
        table.merge(change_id, make_df(spark, SCHEMA, [(2020, "a", 10)]), add_up)
    assert table.read().filter("year = 2020").first()["total"] == 22


@pytest.mark.parametrize(
    "last_step",
    [
        (DataFrameWriter, "parquet"),
        (StoragePath, "touch"),
        (Table, "replace_partitions"),
    ],
)
def test_interrupted_merge_completes_on_retry_without_double_counting(
    spark, table, last_step
):
    changes_df = make_df(spark, SCHEMA, [(2020, "a", 10)])
    with interrupted_after(*last_step), pytest.raises(Interrupted):
        table.merge("only", changes_df, add_up)
    table.merge("only", changes_df, add_up)
    assert collect_row_counts(table.read()) == Counter(
        [(2019, "a", 1), (2020, "a", 12), (None, None, 3)]
    )


def test_next_merge_recovers_interrupted_merge_first(spark, table):
    first_df, second_df = (
        make_df(spark, SCHEMA, [(2020, "a", total)]) for total in (10, 100)
    )
    with interrupted_after(StoragePath, "touch"), pytest.raises(Interrupted):
        table.merge("first", first_df, add_up)
    assert collect_row_counts(table.read_merged().select("total")) == Counter(
        [(1,), (12,), (3,)]
    )
    table.merge("second", second_df, add_up)
    table.merge("first", first_df, add_up)
    assert table.read().filter("year = 2020").first()["total"] == 112


def test_read_partitions_handles_special_characters_in_values(spark, warehouse):
    keys = ["", "é", *(f"a{character}b" for character in string.punctuation + " \t")]
    df = make_df(spark, SCHEMA, [(2020, key, 1) for key in keys])
    table = warehouse.table("by_key", SCHEMA, partition_by=["key"])
    table.overwrite(df.union(make_df(spark, SCHEMA, [(2020, "not asked for", 1)])))
    assert collect_row_counts(table.read_partitions_of(df)) == collect_row_counts(df)


def test_read_partitions_handles_large_partition_count(spark, table):
    df = make_df(spark, SCHEMA, [(year, "a", 0) for year in [None, *range(1900, 2020)]])
    assert collect_row_counts(table.read_partitions_of(df)) == Counter(
        [(2019, "a", 1), (None, None, 3)]
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "IF(id < 10, 2019, 2020) AS year", "string(id) AS key", "id AS total"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        table.overwrite(skewed_df)
    assert len(list(Path(table.path).glob("year=2020/*.parquet"))) > 2
    assert table.read().count() == 200_000
