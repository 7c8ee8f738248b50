"""Test the built-in queries for parity with reference SQL, physical plans and empty input."""

import inspect
import re

import pytest

from quotemill.queries import get_all_queries
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES = get_all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan at each checkpoint, since checkpointing truncates lineage."""
    df_class = type(spark.range(0))
    captured_plans = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        captured_plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return captured_plans


def assert_distributable(*plans):
    for plan in plans:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_result_matches_sql_with_a_distributable_plan(spark, data_dir, plans, name):
    result = QUERIES[name](spark, data_dir)
    assert_distributable(*plans, get_physical_plan(result))
    assert_matches_sql(result, data_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_input_with_a_distributable_plan(spark, empty_dir, plans, name):
    result = QUERIES[name](spark, empty_dir)
    assert_distributable(*plans, get_physical_plan(result))
    assert result.count() == (2 if name == "series_date_extent" else 0)


@pytest.mark.parametrize(
    "name",
    [
        "daily_quote_stats",
        "anchor_strength",
        "feed_gap_report",
        "stale_quote_runs",
        "minute_bars",
    ],
)
def test_ticks_are_scanned_once_with_column_pruning(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    (scan,) = re.findall(r"FileScan parquet \[(pair#[^]]*tick_time[^]]*)]", plan)
    assert "ym#" not in scan
    assert "rangepartitioning" not in plan


def test_daily_prices_parse_dates_after_aggregating_ticks(spark, sample_dir):
    plan = get_physical_plan(QUERIES["rolling_price_stats"](spark, sample_dir))
    assert "RLIKE" not in plan[plan.index("partial_avg") :]


def test_pair_lookup_prunes_partitions(spark, sample_dir):
    plan = get_physical_plan(QUERIES["pair_partitioned_lookup"](spark, sample_dir))
    assert re.search(r"PartitionFilters: \[[^]]*pair#", plan)


def test_anchor_strength_pushes_down_date_filters(spark, sample_dir):
    plan = get_physical_plan(QUERIES["anchor_strength"](spark, sample_dir))
    assert "StringStartsWith(tick_time" in plan
