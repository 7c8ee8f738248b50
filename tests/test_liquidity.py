"""Compare sketch estimates with exact results at cardinalities that force approximation."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from quotemill.queries import intraday
from tests import odd_market
from tests.builders import tick
from tests.comparison import by_pair


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    rng = np.random.default_rng(5)
    repeated_bids = np.repeat(1 + np.arange(30) / 32, np.arange(30) * 8)
    bids = rng.permutation(np.concatenate([rng.uniform(1, 2, 100_000), repeated_bids]))
    start = datetime(2019, 12, 20)
    ticks = [
        tick(
            "AAABBB",
            start + timedelta(seconds=index * 17),
            bid,
            bid + rng.exponential(0.001),
        )
        for index, bid in enumerate(bids.tolist())
    ]
    return odd_market.write(tmp_path_factory.mktemp("busy"), {"ticks": ticks})


@pytest.fixture(params=["odd_dir", "busy_dir"])
def market(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, by_pair(data_dir, "clean", "quoted_at, bid, spread")


def test_spread_quantiles_are_within_rank_error_bound(spark, market):
    data_dir, ticks_by_pair = market
    rows = intraday.approx_spread_quantiles(spark, data_dir).collect()
    assert sum(row["ticks"] for row in rows) == sum(map(len, ticks_by_pair.values()))
    for pair, year, count, *estimates in rows:
        spreads = sorted(
            spread for ts, _, spread in ticks_by_pair[pair] if ts.year == year
        )
        assert count == len(spreads)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in spreads
            assert bisect_right(spreads, estimate) >= math.floor(
                (quantile - 0.002) * count
            )
            assert bisect_left(spreads, estimate) <= math.ceil(
                (quantile + 0.002) * count
            )


def test_distinct_counts_are_within_five_percent(spark, market):
    data_dir, ticks_by_pair = market
    rows = intraday.approx_distinct_price_levels(spark, data_dir).collect()
    assert sum(row["ticks"] for row in rows) == 2 * sum(
        map(len, ticks_by_pair.values())
    )
    for pair, year, count, bid_levels, active_seconds in rows:
        group = [
            (ts, bid) for ts, bid, _ in ticks_by_pair[pair] if year in (None, ts.year)
        ]
        distinct_seconds = {ts.replace(microsecond=0) for ts, _ in group}
        assert count == len(group)
        assert bid_levels == pytest.approx(
            len({bid for _, bid in group}), rel=0.05, abs=2
        )
        assert active_seconds == pytest.approx(len(distinct_seconds), rel=0.05, abs=2)


def test_frequent_price_levels_include_heavy_hitters_and_exclude_rare_bids(
    spark, market
):
    data_dir, ticks_by_pair = market
    rows = intraday.approx_frequent_price_levels(spark, data_dir).collect()
    for pair, quotes in ticks_by_pair.items():
        total, exact_counts = len(quotes), Counter(bid for _, bid, _ in quotes)
        rows_by_bid = {row["bid"]: row for row in rows if row["pair"] == pair}
        assert {
            bid for bid, count in exact_counts.items() if count * 1_000 >= total
        } <= set(rows_by_bid)
        for bid, row in rows_by_bid.items():
            assert row["pair_ticks"] == total
            assert (
                abs(row["estimated_ticks"] - exact_counts[bid])
                <= 0.0005 * total
                <= exact_counts[bid]
            )
