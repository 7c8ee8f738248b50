import random
from collections import Counter

from pyspark.sql import functions as F

from quotemill.operators.ordered import (
    explode_copies,
    add_global_row_number,
    aggregate_ranges,
)
from quotemill.session import session_settings
from tests.builders import make_df, collect_row_counts


def test_rows_are_numbered_across_partitions(spark):
    shuffled_df = spark.range(1_000).select((F.col("id") * 37 % 1_000).alias("value"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_global_row_number(shuffled_df, ["value"], "row_no")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in numbered_df.collect()] == [
        (n + 1, n) for n in range(1_000)
    ]


def test_explode_copies_distributes_skewed_row_across_tasks(spark):
    counts = {"once": 1, "full": 10, "hot": 95}
    counts_df = make_df(spark, "name STRING, copies BIGINT", counts.items())
    exploded_df = explode_copies(counts_df, per_task=10)
    assert collect_row_counts(exploded_df) == Counter(
        (name, i + 1) for name, copies in counts.items() for i in range(copies)
    )
    assert (
        exploded_df.filter("name = 'hot'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_aggregate_ranges_matches_range_join(spark):
    rng = random.Random(1)
    points = [
        (rng.choice("ab"), rng.randrange(-40, 40), 1, rng.random()) for _ in range(60)
    ]
    ranges = [(key, first, first + 6) for key in "abc" for first in range(-50, 50)]

    expected = Counter()
    for key, first, last in ranges:
        values_in_range = [
            value for k, pos, _, value in points if k == key and first <= pos <= last
        ]
        expected[
            key,
            first,
            last,
            len(values_in_range) or None,
            max(values_in_range, default=None),
        ] = 1

    result = aggregate_ranges(
        make_df(spark, "key STRING, at BIGINT, points BIGINT, high DOUBLE", points),
        make_df(spark, "key STRING, first BIGINT, last BIGINT", ranges * 2),
        keys=["key"],
        block_of=lambda pos: F.floor(pos / 7),
        folds={"points": F.sum, "high": F.max},
    )
    assert collect_row_counts(result) == expected
