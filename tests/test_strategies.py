"""Test forward hedges and the carry portfolio on synthetic data with hand-computed results."""

from collections import Counter
from datetime import date, datetime

import pytest

from quotemill import schemas
from quotemill.operators import strategies
from tests.builders import make_df, collect_row_counts

QUOTES_SCHEMA = "pair STRING, date DATE, bid DOUBLE, ask DOUBLE"


@pytest.fixture
def currencies(spark):
    return make_df(
        spark, schemas.CURRENCIES, [(3 * x, f"{2 * x}L", "X") for x in "ABC"]
    )


def test_forward_uses_previous_month_rates_and_prices_up_to_a_week_old(
    spark, currencies
):
    quotes = [("AAABBB", date(2019, 11, 23), 2, 4), ("AAABBB", date(2020, 2, 29), 5, 7)]
    quotes += [
        ("CCCBBB", date(2019, 11, 30), 1, 1),
        ("CCCBBB", date(2020, 2, 21), 1, 1),
    ]
    october = date(2019, 10, 1)
    trade_time = datetime(2019, 11, 30, 12)
    maturity = date(2020, 2, 29)
    rates = [("AAL", 0, october), ("BBL", 100, october), ("CCL", -400, october)]
    trades = [
        (1, "AAABBB", 10),
        (1, "AAABBB", 10),
        (2, "AAABBB", -10),
        (3, "CCCBBB", None),
    ]
    probes = [
        (probe_id, pair, None, trade_time, amount) for probe_id, pair, amount in trades
    ]
    result = strategies.evaluate_forward_hedges(
        make_df(spark, schemas.PROBES, [*probes, (4, None, None, None, None)]),
        make_df(spark, QUOTES_SCHEMA, quotes),
        make_df(spark, schemas.RATES, rates),
        currencies,
    )
    assert collect_row_counts(result) == Counter(
        [
            (1, maturity, 4, 5, 7, 20),
            (2, maturity, 2, 2.5, 5, -25),
            (3, maturity, 1, None, None, None),
            (4, None, None, None, None, None),
        ]
    )


def test_portfolios_pay_the_spread_and_earn_interest_in_months_without_quotes(
    spark, currencies
):
    january, february, march = (date(2020, month, 1) for month in (1, 2, 3))
    quotes = [
        ("AAABBB", date(2020, 1, 2), 9, 9),
        ("AAABBB", date(2020, 1, 31), 1, 2),
        ("AAABBB", february, 3, 4),
        ("BBBCCC", january, 4, 5),
        ("BBBCCC", february, 4, 5),
        ("BBBCCC", march, 4, 5),
    ]
    rates = [("AAL", 24, january), ("BBL", 0, january), ("CCL", 12, january)]
    rates += [("AAL", 300, february), ("BBL", 0, february), ("CCL", 0, february)]
    rates += [("BBL", 0, march), ("CCL", 12, march)]
    positions_df = strategies.build_carry_positions(
        make_df(spark, QUOTES_SCHEMA, quotes),
        make_df(spark, schemas.RATES, rates),
        currencies,
    )
    assert sorted(
        map(tuple, strategies.backtest(positions_df, sizes=[1, 2]).collect())
    ) == [
        (1, february, ["AAABBB"], 52, pytest.approx(152)),
        (1, march, ["AAABBB"], 25, pytest.approx(190)),
        (2, february, ["AAABBB", "BBBCCC"], 14, pytest.approx(114)),
        (2, march, ["AAABBB"], 25, pytest.approx(142.5)),
    ]
