"""Test carry, event and risk metrics on synthetic data with hand-computed results."""

from collections import Counter
from datetime import date, datetime

from quotemill import schemas
from quotemill.operators import carry, events, risk
from tests.builders import make_df, collect_row_counts, tick, make_ticks_df

PRICES_SCHEMA = "pair STRING, date DATE, price DOUBLE"


def test_carry_is_one_twelfth_of_previous_month_rate_differential(spark):
    closes = {
        date(2020, 1, 2): 9,
        date(2020, 1, 31): 2,
        date(2020, 2, 28): 3,
        date(2020, 3, 2): 3,
    }
    prices_df = make_df(
        spark, PRICES_SCHEMA, [("AAABBB", *close) for close in closes.items()]
    )
    january = date(2020, 1, 1)
    february = date(2020, 2, 1)
    rates = [("AAL", 7, january), ("BBL", 1, january), ("AAL", 5, february)]
    currencies_df = make_df(
        spark, schemas.CURRENCIES, [("AAA", "AAL", "X"), ("BBB", "BBL", "Y")]
    )
    result = carry.compute_carry_returns(
        prices_df, make_df(spark, schemas.RATES, rates), currencies_df
    )
    assert collect_row_counts(result) == Counter(
        [
            ("AAABBB", date(2020, 2, 1), 50, 0.5, 50.5),
            ("AAABBB", date(2020, 3, 1), 0, None, None),
        ]
    )


def test_tick_at_event_time_falls_in_post_event_window(spark):
    quotes = {"08:59:59.999": 9, "09:00": 1, "09:59:59.999": 3, "10:00": 5, "11:00": 9}
    ticks = [
        tick("AAABBB", f"2020-01-02 {time}", mid, mid) for time, mid in quotes.items()
    ]
    event = (7, datetime(2020, 1, 2, 10), None, None, None)
    events_df = make_df(spark, schemas.DATASETS["world_events"], [event, event])
    (row,) = events.compute_event_window_activity(
        events_df, make_ticks_df(spark, ticks)
    ).collect()
    assert (row.ticks_before, row.mid_before, row.ticks_after, row.mid_after) == (
        2,
        2,
        1,
        5,
    )


def test_max_drawdown_is_measured_from_earliest_peak_date(spark):
    prices = enumerate([2, 4, 3, 4, 1, 3, 4, 5], start=1)
    prices_df = make_df(
        spark,
        PRICES_SCHEMA,
        [("AAABBB", date(2020, 1, day), price) for day, price in prices],
    )
    assert collect_row_counts(risk.compute_max_drawdown(prices_df)) == {
        ("AAABBB", 75, date(2020, 1, 2), date(2020, 1, 5), date(2020, 1, 7)): 1
    }


def test_tail_risk_uses_worst_five_percent_of_returns_rounded_up(spark):
    returns = enumerate([-0.25, *[0.125] * 19, -0.75, -0.25], start=1)
    rows = [("AAABBB", date(2020, 1, day), value) for day, value in returns]
    result = risk.compute_tail_risk(
        make_df(spark, "pair STRING, date DATE, log_return DOUBLE", rows)
    )
    assert collect_row_counts(
        result.select("history_days", "var_95", "shortfall_95", "breach")
    ) == Counter([(20, -0.25, -0.25, True), (21, -0.25, -0.5, False)])
