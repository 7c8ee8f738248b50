from datetime import date

import pytest

from quotemill.operators import charts
from quotemill.queries.charts import chart_series_simplify
from tests.builders import make_df, collect_row_counts
from tests.comparison import by_pair

SERIES_SCHEMA = "pair STRING, date DATE, avg_bid DOUBLE, avg_ask DOUBLE"


@pytest.fixture(scope="module")
def series(spark):
    dates_by_pair = {
        "OLD": [date(2020, 2, 28), date(2020, 2, 29)],
        "NEW": [date(2020, 8, 31), None],
    }
    return make_df(
        spark,
        SERIES_SCHEMA,
        [
            (pair, day, 1.0, None)
            for pair in dates_by_pair
            for day in dates_by_pair[pair]
        ],
    )


def test_trailing_range_start_is_clamped_to_end_of_shorter_month(series):
    in_range_df = charts.trailing_ranges(series, ["6M"]).select("pair", "date")
    assert dict(in_range_df.collect()) == {
        "OLD": date(2020, 2, 29),
        "NEW": date(2020, 8, 31),
    }
    assert in_range_df.count() == 2


def test_trailing_ranges_rejects_unknown_preset(series):
    with pytest.raises(ValueError, match="2W"):
        charts.trailing_ranges(series, ["2W"])


def test_price_series_handles_empty_and_duplicate_pair_selections(series):
    assert charts.price_lines(charts.price_series(series, [])).isEmpty()
    lines_df = charts.price_lines(charts.price_series(series, ["NEW", "NEW"]))
    assert collect_row_counts(lines_df.select("series", "price")) == {
        ("NEW Ask", None): 1,
        ("NEW Bid", 1.0): 1,
    }


def is_linear_within_tolerance(points):
    (first_day, first_price), (last_day, last_price) = points[0], points[-1]
    slope = (last_price - first_price) / (last_day - first_day).days
    return all(
        abs(first_price + slope * (day - first_day).days - price) <= 0.005 * price
        for day, price in points[1:-1]
    )


def test_simplified_series_is_within_tolerance_without_redundant_points(
    spark, data_dir
):
    simplified_points = {
        tuple(row) for row in chart_series_simplify(spark, data_dir).collect()
    }
    for pair, points in by_pair(data_dir, "prices", "date, price").items():
        vertex_indices = [
            index
            for index, point in enumerate(points)
            if (pair, *point) in simplified_points
        ]
        simplified_points -= {(pair, *point) for point in points}
        assert (vertex_indices[0], vertex_indices[-1]) == (0, len(points) - 1)
        assert all(
            is_linear_within_tolerance(points[a : b + 1])
            for a, b in zip(vertex_indices, vertex_indices[1:])
        )
        assert not any(
            is_linear_within_tolerance(points[a : b + 1])
            for a, b in zip(vertex_indices, vertex_indices[2:])
        )
    assert not simplified_points
