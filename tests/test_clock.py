from datetime import date, datetime, timedelta
from itertools import product

from pyspark.sql import functions as F

from quotemill.functions import clock
from tests.builders import make_df


def evaluate_expression(spark, data_type, values, expr_fn):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", expr_fn(F.col("value"))).collect())


def parse(text):
    return clock.millis_to_timestamp(
        clock.digits_to_millis(clock.parse_time_digits(text))
    )


def test_tick_date_parses_only_valid_calendar_dates(spark):
    expected = dict.fromkeys(
        ["", "2020010", "2020010 ", " 2020010", "+2020010", "2020-1-1", None]
    )
    years = [0, 1, 4, 100, 400, 1582, 1900, 1969, 2000, *range(2009, 2022), 2100, 9999]
    for year, month, day in product(years, range(14), range(33)):
        try:
            expected_date = date(year, month, day)
        except ValueError:
            expected_date = None
        expected[f"{year:04d}{month:02d}{day:02d} trailing text"] = expected_date
    assert evaluate_expression(spark, "STRING", expected, clock.tick_date) == expected


def test_timestamp_parsing_is_strict(spark):
    expected = {
        "20200229 235959999": True,
        "20200229 000000000": True,
        "20200229 240000000": False,
        "20200229 236000000": False,
        "20200229 235960000": False,
        "20200229 23595999": False,
        "20200229 235959999 ": False,
        "20200229 235959999\n": False,
        " 20200229 235959999": False,
        "20200229T235959999": False,
        "20190229 120000000": False,
        "20200229 23595999 ": False,
        "20200229 23595999\t": False,
        "20200229  23595999": False,
        "20200229 +23595999": False,
        "20200229 2359599.9": False,
        "+2020229 235959999": False,
        "-0200229 235959999": False,
        "\t0200229 235959999": False,
        "2020022 9235959999": False,
        None: False,
    }
    assert (
        evaluate_expression(
            spark, "STRING", expected, lambda text: parse(text).isNotNull()
        )
        == expected
    )


def test_timestamp_parsing_ignores_session_timezone_dst(spark):
    expected = {
        "20200308 023000001": datetime(2020, 3, 8, 2, 30, 0, 1_000),
        "20201101 013059999": datetime(2020, 11, 1, 1, 30, 59, 999_000),
        "19691231 235959999": datetime(1969, 12, 31, 23, 59, 59, 999_000),
    }
    assert evaluate_expression(spark, "STRING", expected, parse) == expected


def test_floor_and_ceil_millis_round_to_whole_milliseconds(spark):
    epoch = datetime(1970, 1, 1)
    expected = {
        epoch + timedelta(microseconds=1): [0, 1],
        epoch - timedelta(microseconds=1): [-1, 0],
        datetime(2020, 3, 8, 2, 30): [1_583_634_600_000] * 2,
    }

    def get_millis_bounds(timestamp):
        return F.array(clock.floor_millis(timestamp), clock.ceil_millis(timestamp))

    assert (
        evaluate_expression(spark, "TIMESTAMP_NTZ", expected, get_millis_bounds)
        == expected
    )


def test_period_month_parses_only_monthly_periods(spark):
    invalid_periods = [
        "2020-Q3",
        "2020",
        "2020-9",
        "2020-13",
        "2020-09-01",
        " 2020-09",
        "2020/09",
        None,
    ]
    expected = {"2020-09": date(2020, 9, 1)} | dict.fromkeys(invalid_periods)
    assert (
        evaluate_expression(spark, "STRING", expected, clock.period_month) == expected
    )


def test_market_millis_excludes_weekend_closure(spark):
    timestamps = [
        datetime(2020, 1, day, hour)
        for day, hour in [(3, 16), (3, 17), (4, 9), (5, 18)]
    ]
    market_millis = evaluate_expression(
        spark,
        "TIMESTAMP_NTZ",
        timestamps,
        lambda ts: clock.to_market_millis(clock.floor_millis(ts)),
    )
    assert [
        (market_millis[ts] - market_millis[timestamps[0]]) / clock.HOUR
        for ts in timestamps
    ] == [0, 1, 1, 2]
