"""Test time-bucketed operators on synthetic ticks clustered around bucket boundaries."""

import random
from datetime import datetime, timedelta
from itertools import permutations

import pytest

from quotemill.operators.quality import find_out_of_order_lines
from quotemill.operators.triangles import triangle_mismatches
from quotemill.queries import intraday, quality
from quotemill.sources.datasets import read_dataset
from tests import odd_market
from tests.builders import tick
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    """Write 0-60 ticks around each hour boundary for every ordered pair of four currencies."""
    rng, ticks = random.Random(11), []
    for base, quote in permutations(["AAA", "BBB", "CCC", "DDD"], 2):
        bid = 1.0
        for hour in range(60):
            offsets = [
                rng.randint(-15, 15)
                for _ in range(rng.choice([0, 1, 3, 9, 11, 21, 60]))
            ]
            for offset in sorted(offsets):
                bid = rng.choices([bid, 1.0, 1.002, 1.02], [12, 1, 1, 1])[0]
                timestamp = datetime(2020, 1, 1) + timedelta(hours=hour, seconds=offset)
                ticks.append(tick(base + quote, timestamp, bid, bid + 0.001))
    return odd_market.write(tmp_path_factory.mktemp("dense"), {"ticks": ticks})


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (quality.stale_quote_runs, quality.STALE_QUOTE_RUNS_SQL),
        (quality.tick_spike_flags, quality.TICK_SPIKE_FLAGS_SQL),
        (quality.feed_gap_report, quality.FEED_GAP_REPORT_SQL),
        (intraday.time_weighted_daily_quotes, intraday.TIME_WEIGHTED_DAILY_QUOTES_SQL),
        (intraday.pair_lead_lag, intraday.PAIR_LEAD_LAG_SQL),
    ],
    ids=["stale runs", "spikes", "gaps", "time weights", "lead and lag"],
)
def test_time_bucketing_does_not_affect_results(spark, dense_dir, query, sql):
    result_df = query(spark, dense_dir)
    assert result_df.count() > 20
    assert_matches_sql(result_df, dense_dir, sql)


def test_detects_triangle_mismatches_across_bucket_and_bundle_boundaries(
    spark, dense_dir
):
    result_df = triangle_mismatches(
        read_dataset(spark, dense_dir, "ticks"), ticks_per_bundle=500
    )
    assert result_df.count() > 20
    assert_matches_sql(result_df, dense_dir, intraday.TRIANGULAR_MISMATCH_SQL)


@pytest.mark.parametrize("block_size", [1, 10**9])
def test_out_of_order_detection_is_independent_of_block_size(
    spark, odd_dir, block_size
):
    result_df = find_out_of_order_lines(
        read_dataset(spark, odd_dir, "tick_lines"), block_size
    )
    assert_matches_sql(result_df, odd_dir, quality.LATE_LINE_AUDIT_SQL)
