import math
from collections import defaultdict
from itertools import pairwise, permutations

import numpy as np
import pytest

from quotemill.queries import network
from quotemill.queries.sql import COMMON_CTES
from tests import odd_market
from tests.builders import tick
from tests.comparison import run_duckdb_query

VALID_PAIR_PREDICATE = "regexp_full_match(pair, '[A-Z]{6}') AND pair[:3] <> pair[4:]"


@pytest.fixture(scope="module")
def arbitrage_dir(tmp_path_factory):
    """Write random quotes for all pairs of seven currencies, so multi-hop routes are profitable."""
    rng = np.random.default_rng(3)
    ticks = [
        tick(base * 3 + quote * 3, f"2020-01-{day:02d} 10:00", price, price * 1.001)
        for day in range(1, 13)
        for base, quote in permutations("ABCDEFG", 2)
        for price in [rng.lognormal()]
    ]
    return odd_market.write(tmp_path_factory.mktemp("arbitrage"), {"ticks": ticks})


@pytest.fixture(params=["sample_dir", "odd_dir", "arbitrage_dir"])
def market_dir(request):
    return request.getfixturevalue(request.param)


def enumerate_routes(edges, route):
    for source, target in edges:
        if source == route[-1] and target not in route:
            yield [*route, target]
            if len(route) < 4:
                yield from enumerate_routes(edges, [*route, target])


def test_best_conversion_rates_match_brute_force_search(spark, market_dir):
    rates_by_day = defaultdict(dict)
    avg_quotes_sql = f"{COMMON_CTES} SELECT date, pair, avg(bid), avg(ask) FROM clean WHERE {VALID_PAIR_PREDICATE} GROUP BY ALL"
    for day, pair, bid, ask in run_duckdb_query(market_dir, avg_quotes_sql).fetchall():
        for edge, rate in (
            ((pair[:3], pair[3:]), bid),
            ((pair[3:], pair[:3]), 1 / ask),
        ):
            rates_by_day[day][edge] = max(rate, rates_by_day[day].get(edge, 0))

    def compute_rate(day, route):
        return math.prod(rates_by_day[day][edge] for edge in pairwise(route))

    best_rates = defaultdict(float)
    for day, edges in rates_by_day.items():
        for start in {source for source, _ in edges}:
            for route in enumerate_routes(edges, [start]):
                best_rates[day, start, route[-1]] = max(
                    best_rates[day, start, route[-1]], compute_rate(day, route)
                )

    rows = network.best_conversion_rates(spark, market_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(best_rates)
    for day, source, target, rate, direct_rate, route in rows:
        assert math.isclose(rate, best_rates[day, source, target], rel_tol=1e-12)
        assert math.isclose(rate, compute_rate(day, route), rel_tol=1e-12)
        assert direct_rate == pytest.approx(rates_by_day[day].get((source, target)))
        assert (route[0], route[-1]) == (source, target)
        assert len(set(route)) == len(route) <= 5


def test_currency_values_match_daily_least_squares_solution(spark, market_dir):
    prices_by_day = defaultdict(dict)
    for pair, day, price in run_duckdb_query(
        market_dir, f"{COMMON_CTES} FROM prices WHERE {VALID_PAIR_PREDICATE}"
    ).fetchall():
        prices_by_day[day][pair[:3], pair[3:]] = price

    expected = {}
    for day, prices in prices_by_day.items():
        component = {currency: currency for edge in prices for currency in edge}
        for _ in component:
            for base, quote in prices:
                component[base] = component[quote] = min(
                    component[base], component[quote]
                )
        design = [
            [(c == base) - (c == quote) for c in component] for base, quote in prices
        ]
        # lstsq returns the minimum-norm solution, which sums to zero in each connected component.
        log_values = np.linalg.lstsq(
            design, np.log(list(prices.values())), rcond=1e-10
        )[0]
        expected |= {
            (day, c, component[c]): math.exp(value)
            for c, value in zip(component, log_values)
        }

    rows = network.currency_value_fit(spark, market_dir).collect()
    assert len(rows) == len(expected)
    assert {row[:3]: row[3] for row in rows} == pytest.approx(expected, rel=1e-9)


def test_route_hops_have_no_depth_limit(spark, tmp_path):
    chain = [letter * 3 for letter in "LKJIHGFEDCBA"]
    ticks = [
        (base + quote, "202001", None, None, None) for base, quote in pairwise(chain)
    ]
    data_dir = odd_market.write(tmp_path, {"ticks": ticks})
    rows = network.currency_route_hops(spark, data_dir).collect()
    assert sorted(map(tuple, rows)) == sorted(
        ("202001", chain[a], chain[b], abs(a - b), "AAA")
        for a, b in permutations(range(12), 2)
    )
