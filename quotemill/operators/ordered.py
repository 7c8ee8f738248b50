"""Order-dependent operations that stay distributed under key skew."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.cluster import materialize

AggregateFn = Callable[[str], Column]

_COPIES_PER_TASK = 100_000


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort a DataFrame and number its rows from 1, without moving them into one partition.

    Rows are numbered within each range partition, then offset by the row counts of the preceding
    partitions. Only one summary row per partition is collected. The result keeps the sorted layout.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("part").agg(F.count("*"), F.min("serial")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    next_row_number = 1
    for partition_id, row_count, first_row_id in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    row_number = F.col("serial") + F.lit(offsets)[F.col("part")]
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def with_bin_offsets(
    bins: DataFrame, keys: Sequence[str], order_col: str, size_col: str
) -> DataFrame:
    """Add the row count of the group's preceding bins (`before`) and of the whole group (`total`).

    A row's rank in its group is `before` plus its rank in its bin, so no group needs a full sort.
    """
    group_window = Window.partitionBy(*keys)
    return bins.withColumns(
        {
            "before": F.sum(size_col).over(group_window.orderBy(order_col))
            - F.col(size_col),
            "total": F.sum(size_col).over(group_window),
        }
    )


def explode_copies(df: DataFrame, per_task: int = _COPIES_PER_TASK) -> DataFrame:
    """Repeat each row `copies` times, numbered by `copy_no` from 1.

    Rows with more than `per_task` copies are first split into chunks and repartitioned across
    tasks. `df` is read twice.
    """
    copies = F.col("copies")
    first_copy = F.col("first_copy")
    unsplit_rows = df.filter(copies <= per_task).withColumn("first_copy", F.lit(1))
    split_rows = (
        df.filter(copies > per_task)
        .withColumn(
            "first_copy", F.explode(F.sequence(F.lit(1), copies, F.lit(per_task)))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    return (
        unsplit_rows.unionByName(split_rows)
        .withColumn(
            "copy_no",
            F.explode(
                F.sequence(first_copy, F.least(first_copy + per_task - 1, copies))
            ),
        )
        .drop("copies", "first_copy")
    )


def lookup_as_of(
    requests: DataFrame, values: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """As-of join each request to the latest `value` for its keys at or before `time_col`.

    Uses a single sort. `value` is a struct whose first field is its time, so the maximum is the
    latest. Each group is sorted by one task, so `keys` must bound the group size.
    """
    running_window = Window.partitionBy(*keys).orderBy(time_col)
    return (
        requests.withColumn("is_mark", F.lit(True))
        .unionByName(values.select(*keys, time_col, "value"), allowMissingColumns=True)
        .withColumn("value", F.max("value").over(running_window))
        .filter("is_mark")
        .drop("is_mark")
    )


def aggregate_ranges(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    block_of: Callable[[Column], Column],
    folds: Mapping[str, AggregateFn],
) -> DataFrame:
    """Aggregate the points (keys, `at`, values) in each distinct range (keys, `first`, `last`).

    A range join would pair every range with every point in it. Instead, `block_of` buckets the axis
    into blocks as long as a range, so a range is a suffix of one block plus a prefix of the next.
    Both come from running aggregates, so the work is linear however much the ranges overlap.

    `folds` maps each value column to `sum`, `min` or `max`. A range without points gets nulls.
    """
    first, last = F.col("first"), F.col("last")
    endpoints = [("tail", block_of(first), first), ("head", block_of(first) + 1, last)]
    endpoint_structs = [
        F.struct(F.lit(half).alias("half"), block.alias("block"), position.alias("at"))
        for half, block, position in endpoints
    ]
    range_keys = (*keys, "first", "last")
    endpoint_rows = (
        ranges.select(*range_keys)
        .distinct()
        .select("*", F.inline(F.array(*endpoint_structs)))
    )
    values = points.select(*keys, "at", *folds, block_of(F.col("at")).alias("block"))

    block_window = Window.partitionBy("block", *keys)
    running_aggs = {
        name: F.when(
            F.col("half") == "head", agg_fn(name).over(block_window.orderBy("at"))
        ).otherwise(agg_fn(name).over(block_window.orderBy(F.desc("at"))))
        for name, agg_fn in folds.items()
    }
    return (
        endpoint_rows.unionByName(values, allowMissingColumns=True)
        .withColumns(running_aggs)
        .filter(F.col("half").isNotNull())
        .groupBy(*range_keys)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in folds.items()))
    )
