"""Test order-dependent operators on skewed synthetic ticks: 1/3 in one hour, 1/3 duplicates."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quotemill.operators import intraday, lookups, quality, swings, triangles
from quotemill.operators.ticks import assign_quote_slices
from quotemill.queries.intraday import (
    TIME_WEIGHTED_DAILY_QUOTES_SQL,
    TRIANGULAR_MISMATCH_SQL,
)
from quotemill.queries.lookups import QUOTE_AS_OF_SQL
from quotemill.queries.quality import (
    LATE_LINE_AUDIT_SQL,
    STALE_QUOTE_RUNS_SQL,
    TICK_SPIKE_FLAGS_SQL,
)
from quotemill.sources.datasets import read_dataset, read_datasets
from tests import odd_market
from tests.builders import collect_row_counts, tick, tick_time
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.test_swings import compute_expected_swings

BURST_START = datetime(2020, 1, 2, 10)
SIZE = 500


@pytest.fixture(scope="module")
def burst_dir(tmp_path_factory):
    rng, bid, ticks = random.Random(5), 1.0, []
    pairs = ["AAACCC", "AAABBB", "BBBCCC"]
    tick_offsets = [("AAACCC", rng.expovariate(1 / 100)) for _ in range(6_000)]
    tick_offsets += [
        (rng.choice(pairs), rng.gauss(0, rng.choice([200, 9e4]))) for _ in range(6_000)
    ]
    for pair, offset in sorted(tick_offsets):
        bid = rng.choices([bid, 1.0, 1.002, 1.02], [30, 1, 1, 1])[0]
        ticks.append(
            tick(pair, BURST_START + timedelta(seconds=offset), bid, bid + 0.001)
        )
    ticks += [tick("AAACCC", BURST_START + timedelta(seconds=30), 1.0, 1.001)] * 6_000
    probes = [
        (
            probe_id,
            pair,
            None,
            BURST_START + timedelta(seconds=offset + rng.choice([0, 1])),
            1.0,
        )
        for probe_id, (pair, offset) in enumerate(tick_offsets[::20])
    ]
    lines = [
        (
            int(i**2.5) * 70_000,
            "large" if i % 10 else f"small {i % 70}",
            tick_time(BURST_START + timedelta(seconds=i + rng.choice([0, 0, 0, -900]))),
        )
        for i in range(10_000)
    ]
    datasets = {"ticks": ticks, "price_probes": probes, "tick_lines": lines}
    return odd_market.write(tmp_path_factory.mktemp("burst"), datasets)


def test_skewed_hour_is_split_into_bounded_slices_and_duplicates_are_aggregated(
    spark, burst_dir
):
    quotes_df = assign_quote_slices(read_dataset(spark, burst_dir, "ticks"), SIZE)
    slice_counts = (
        quotes_df.groupBy("slice", "pair").agg(F.count("*"), F.sum("copies")).collect()
    )
    assert max(row[2] for row in slice_counts) <= 1.2 * SIZE
    assert sum(row[3] for row in slice_counts) == 18_000


def test_feed_without_skew_is_shuffled_once(spark, sample_dir):
    plan = get_physical_plan(
        quality.stale_runs(read_dataset(spark, sample_dir, "ticks"))
    )
    assert "Exchange" not in plan.partition("Exchange hashpartitioning(slice")[2]
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize(
    ("operator", "size", "sql"),
    [
        (quality.stale_runs, "slice_size", STALE_QUOTE_RUNS_SQL),
        (quality.spikes, "slice_size", TICK_SPIKE_FLAGS_SQL),
        (intraday.time_weighted_quotes, "slice_size", TIME_WEIGHTED_DAILY_QUOTES_SQL),
        (triangles.triangle_mismatches, "ticks_per_bundle", TRIANGULAR_MISMATCH_SQL),
    ],
    ids=["stale runs", "spikes", "time weights", "triangles"],
)
def test_slice_boundaries_do_not_affect_results(spark, burst_dir, operator, size, sql):
    result = operator(read_dataset(spark, burst_dir, "ticks"), **{size: SIZE})
    assert_matches_sql(result, burst_dir, sql)


def test_as_of_join_finds_quotes_across_slice_boundaries(spark, burst_dir):
    input_dfs = read_datasets(spark, burst_dir, "price_probes", "ticks")
    assert_matches_sql(
        lookups.value_at_quote(*input_dfs, slice_size=SIZE), burst_dir, QUOTE_AS_OF_SQL
    )


def test_swings_are_detected_across_slice_boundaries(spark, burst_dir):
    result = swings.find_swing_points(
        read_dataset(spark, burst_dir, "ticks"), slice_size=SIZE
    )
    assert collect_row_counts(result) == compute_expected_swings(burst_dir)


def test_skewed_file_with_sparse_line_ids_is_sorted_in_few_bounded_blocks(
    spark, burst_dir
):
    lines_df = read_dataset(spark, burst_dir, "tick_lines")
    block_sizes = collect_row_counts(
        quality.assign_line_blocks(lines_df, SIZE).select("file_name", "slice")
    ).values()
    assert max(block_sizes) <= 1.2 * SIZE
    assert len(block_sizes) <= 3 * 10_000 / SIZE
    assert_matches_sql(
        quality.find_out_of_order_lines(lines_df, SIZE), burst_dir, LATE_LINE_AUDIT_SQL
    )
