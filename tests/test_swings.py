from collections import Counter
from datetime import datetime, timedelta
from itertools import batched, compress

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.operators.swings import (
    PEAK,
    TICK,
    flag_new_extremes,
    find_swing_candidates,
    reduce_segment,
)
from quotemill.queries.intraday import price_swing_points
from tests.builders import collect_row_counts, tick, make_ticks_df
from tests.comparison import by_pair


def detect_swings_sequentially(ticks):
    """Scan a pair's (time, mid) ticks once, yielding (kind, time, mid, confirmation time) per swing."""
    candidate_kinds = {"peak", "trough"}
    high = ticks[0]
    low = ticks[0]
    for time, mid in ticks:
        high = (time, mid) if mid > high[1] else high
        low = (time, mid) if mid < low[1] else low
        if "peak" in candidate_kinds and mid <= 0.99 * high[1]:
            yield "peak", *high, time
            candidate_kinds, low = {"trough"}, (time, mid)
        elif "trough" in candidate_kinds and mid >= 1.01 * low[1]:
            yield "trough", *low, time
            candidate_kinds, high = {"peak"}, (time, mid)


def compute_expected_swings(data_dir):
    return Counter(
        (pair, swing_number, *swing)
        for pair, ticks in by_pair(
            data_dir, "clean", "quoted_at, bid, ask, mid"
        ).items()
        for swing_number, swing in enumerate(
            detect_swings_sequentially([(t[0], t[3]) for t in ticks]), start=1
        )
    )


def test_swings_match_sequential_reference(spark, data_dir):
    assert collect_row_counts(
        price_swing_points(spark, data_dir)
    ) == compute_expected_swings(data_dir)


def test_candidate_filter_drops_most_ticks_in_dense_feed(spark):
    mids = np.exp(np.random.default_rng(0).normal(0, 2e-5, 20_000).cumsum())
    times = (
        datetime(2020, 1, 2) + timedelta(seconds=step) for step in range(len(mids))
    )
    ticks_df = make_ticks_df(
        spark, [tick("AAABBB", time, mid, mid) for time, mid in zip(times, mids)]
    )
    assert find_swing_candidates(ticks_df, 0.01).count() < 0.06 * len(mids)


# A rise from 100 to between 101 and 101.01 meets the 1% threshold, but the fall back to 100 does not.
PRICE_LEVELS = st.sampled_from(
    [
        98,
        98.999,
        99,
        99.995,
        99.999,
        100,
        100.004,
        100.5,
        101,
        101.004,
        101.009,
        101.02,
        102.01,
    ]
)


@settings(max_examples=3_000, deadline=None, database=None)
@given(
    st.lists(PRICE_LEVELS, min_size=1, max_size=60),
    st.integers(1, 9),
    st.integers(1, 4),
)
def test_segment_reduction_preserves_swings(mids, segment_size, fan_in):
    rows = [(TICK, 0, mid, time) for time, mid in enumerate(mids)]
    initial_segments = batched(rows, segment_size)

    def reduce_and_merge(segments):
        reduced_rows = [
            row
            for segment in segments
            for row in reduce_segment(segment, 0.01, from_start=False)
        ]
        return sorted(reduced_rows, key=lambda row: (row[3], row[0]))

    rows = reduce_and_merge(map(reduce_and_merge, batched(initial_segments, fan_in)))
    swing_points = sorted(
        reduce_segment(rows, 0.01, from_start=True), key=lambda row: row[3]
    )
    assert [
        ("peak" if role == PEAK else "trough", time, mid, confirmed_at)
        for role, confirmed_at, mid, time in swing_points
    ] == list(detect_swings_sequentially(list(enumerate(mids))))


def test_long_segment_reduces_to_initial_extremes_and_single_state():
    mids = [100, 100.2, 100.1, 100.3] * 500 + [98, 102] * 500
    reduced_rows = reduce_segment(
        [(TICK, 0, mid, time) for time, mid in enumerate(mids)], 0.01, from_start=False
    )
    assert [mid for role, _, mid, _ in reduced_rows if role < PEAK] == [
        100,
        100.2,
        100.3,
        98,
        102,
    ]


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(PRICE_LEVELS, min_size=1, max_size=60), st.integers(0, 9))
def test_filtering_suffix_to_new_extremes_preserves_swings(mids, start):
    ticks = list(enumerate(mids))
    filtered_ticks = [
        *ticks[:start],
        *compress(ticks[start:], flag_new_extremes(np.array(mids[start:]), 0.01)),
    ]
    assert list(detect_swings_sequentially(filtered_ticks)) == list(
        detect_swings_sequentially(ticks)
    )
