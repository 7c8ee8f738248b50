import random
from collections import Counter

import pytest

from quotemill.functions.clock import DAY, HOUR
from quotemill.operators.sessions import (
    merge_sessions_across_midnight,
    merge_sessions_within_days,
)
from tests.builders import make_df, collect_row_counts

PARTIAL_SESSIONS_SCHEMA = (
    "pair STRING, first BIGINT, last BIGINT, ticks BIGINT, min_bid FLOAT, max_ask FLOAT"
)


def merge_sessions_sequentially(partial_sessions, max_pause):
    sessions = []
    for pair, first, last, ticks, bid, ask in sorted(partial_sessions):
        if (
            sessions
            and sessions[-1][0] == pair
            and first - sessions[-1][2] <= max_pause
        ):
            _, first, prev_last, prev_ticks, min_bid, max_ask = sessions.pop()
            last = max(last, prev_last)
            ticks = ticks + prev_ticks
            bid, ask = min(bid, min_bid), max(ask, max_ask)
        sessions.append((pair, first, last, ticks, bid, ask))
    return Counter(sessions)


def split_sessions_by_day(partial_sessions):
    for pair, first, last, ticks, *prices in partial_sessions:
        for day in range(first // DAY, last // DAY + 1):
            start = max(first, day * DAY)
            end = min(last, (day + 1) * DAY - 1)
            yield pair, start, end, ticks * (start == first), *prices, day


@pytest.mark.parametrize("max_pause", [1, HOUR, 5 * HOUR, 30 * HOUR])
def test_merges_cross_midnight_and_nested_sessions(spark, max_pause):
    rng, partial_sessions = random.Random(4), []
    for _ in range(600):
        first = rng.randrange(-500, 2_000) * HOUR + rng.choice([-1, 0, 0, 1])
        last = first + rng.choices([0, 1, 24, 100], [30, 10, 2, 1])[0] * HOUR
        partial_sessions.append(
            (rng.choice("AB"), first, last, 1, rng.randrange(9), rng.randrange(9))
        )
    daily_df = make_df(
        spark,
        f"{PARTIAL_SESSIONS_SCHEMA}, day BIGINT",
        split_sessions_by_day(partial_sessions),
    )
    sessions_df = merge_sessions_across_midnight(
        merge_sessions_within_days(daily_df, max_pause), max_pause
    )
    assert collect_row_counts(sessions_df) == merge_sessions_sequentially(
        partial_sessions, max_pause
    )
