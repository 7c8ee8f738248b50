"""Test reconciliation of tick files against a feed, using synthetic ticks."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import functions as F

from quotemill.operators import reconciliation
from quotemill.plans import curation
from tests.builders import csv_name, collect_row_counts, tick, make_ticks_df

at = datetime.fromisoformat
quote = partial(tick, "AAABBB")
TICK_FILE_NAME = csv_name("AAABBB", "202001")


def in_file(spark, rows):
    return make_ticks_df(spark, rows).withColumn("file_name", F.lit(TICK_FILE_NAME))


def test_reconcile_matches_across_midnight_and_reports_disputed_duplicates(
    spark, warehouse
):
    feed_ticks = [
        quote("2020-01-01 23:59:30", 1, 1),
        quote("2020-01-01 23:59:30", 2, 2),
    ]
    disputed = quote("2020-01-02 00:00:30", 3, 3)
    too_late = quote("2020-01-02 00:00:30.001", 3, 3)
    file_ticks = [disputed, disputed, too_late, quote("2020-01-02 00:00", 2, 2)]
    daily_summary_df = curation.reconcile(
        in_file(spark, file_ticks), make_ticks_df(spark, feed_ticks), warehouse
    )
    assert collect_row_counts(daily_summary_df) == Counter(
        [
            ("AAABBB", date(2020, 1, 1), 2, 0, 0, 0, None),
            ("AAABBB", date(2020, 1, 2), 0, 4, 3, 2, 5000),
        ]
    )
    assert collect_row_counts(warehouse.read_report("disputed_ticks")) == {
        (
            TICK_FILE_NAME,
            "AAABBB",
            at("2020-01-02 00:00:30"),
            3,
            3,
            at("2020-01-01 23:59:30"),
            2,
            2,
            5000,
        ): 2
    }


def test_matches_equal_brute_force_nearest_tick_search(spark):
    random_choice = random.Random(1).choice
    times = [
        at("2020-01-01 22:00") + timedelta(seconds=15 * step) for step in range(900)
    ]
    feed_ticks = [
        (random_choice(times), random_choice([1, 2]), random_choice([3, 4]))
        for _ in range(200)
    ]
    expected = Counter()
    for time in times:
        nearest = min(
            feed_ticks, key=lambda row: (abs(row[0] - time), row[0], -row[1], -row[2])
        )
        if abs(nearest[0] - time) <= timedelta(minutes=1):
            expected[time, *nearest] += 1
    comparison = reconciliation.compare_deliveries(
        in_file(spark, [quote(time, 9, 9) for time in times]),
        make_ticks_df(spark, [quote(*row) for row in feed_ticks]),
    )
    disputed_df = reconciliation.disputed_ticks(comparison)
    assert (
        collect_row_counts(
            disputed_df.select("quoted_at", "feed_quoted_at", "feed_bid", "feed_ask")
        )
        == expected
    )
