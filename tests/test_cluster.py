from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quotemill.cluster import (
    broadcast_if_small,
    collect_bounded,
    materialize,
    salted_left_join,
    get_shared_dir,
)
from quotemill.session import session_settings
from tests.builders import make_df, collect_row_counts
from tests.comparison import get_physical_plan


def test_materialize_uses_configured_checkpoint_dir(spark):
    assert materialize(spark.range(5)).count() == 5
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=stub_context, conf={}))


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_only_small_lookups_are_broadcast(spark, limit, is_broadcast):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(10), limit), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 10


def test_salted_join_on_skewed_key_does_not_drop_or_duplicate_rows(spark):
    skewed_df = spark.range(0, 100, numPartitions=7).withColumn(
        "key", F.least("id", F.lit(2))
    )
    lookup_df = make_df(
        spark, "key BIGINT, matches BIGINT, name STRING", [(1, 1, "a"), (2, 88, "hot")]
    )
    joined_df = salted_left_join(
        skewed_df, lookup_df, ["key"], F.col("id") < 90, rows_per_part=20
    )
    expected_names = [None, "a", *["hot"] * 88, *[None] * 10]
    assert collect_row_counts(joined_df.select("id", "name")) == Counter(
        enumerate(expected_names)
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_session_settings_are_restored_after_exception(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(KeyError), session_settings(spark, {key: 77}):
        raise KeyError
    assert spark.conf.get(key) == original_value
