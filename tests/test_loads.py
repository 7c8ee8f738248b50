"""Test the batch jobs end to end, from synthetic source files to warehouse tables."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from quotemill import schemas
from quotemill.plans import backfill, curation, updates
from quotemill.queries.daily import daily_quote_stats
from quotemill.sources.datasets import read_dataset
from quotemill.sources.tables import Table
from tests.builders import csv_name, make_df, collect_row_counts, tick, make_ticks_df

MONTHS = ["202001", "202002", "202003"]


@pytest.fixture
def tick_folder(tmp_path):
    tick_dir = tmp_path / "ticks"
    tick_dir.mkdir()
    for ym in MONTHS:
        (tick_dir / csv_name("AAABBB", ym)).write_text(
            f"{ym}02 1,1,2,0\n{ym}03 1,3,4,0\n\njunk\n"
        )
    (tick_dir / csv_name("CCCDDD", "202001")).write_text(" \n")
    (tick_dir / csv_name("AAABBB", "20201")).write_text("20200102 1,9,9,0\n")
    return tick_dir


@pytest.fixture
def rate_file(tmp_path):
    (tmp_path / "rates.csv").write_text("header\nAAL,,,,M,2020-01,1.5,\n")
    return tmp_path / "rates.csv"


@pytest.fixture
def catalog(spark):
    return make_df(spark, schemas.PAIR_CATALOG, [("AAABBB",), ("AAABBB",), (None,)])


def test_backfill_loads_expected_files_and_reports_missing_files(
    catalog, tick_folder, rate_file, warehouse
):
    for _ in range(2):
        backfill.backfill(
            catalog, str(tick_folder), str(rate_file), warehouse, "202002", "202004"
        )
        assert collect_row_counts(
            warehouse.daily.read().select("ym", "avg_ask")
        ) == Counter((ym, ask) for ym in MONTHS[1:] for ask in (2, 4, None))
        assert collect_row_counts(warehouse.rates.read()) == {
            ("AAL", 1.5, date(2020, 1, 1)): 1
        }
        assert collect_row_counts(
            warehouse.read_report("missing_files").select("ym")
        ) == {("202004",): 1}
        unexpected_files = collect_row_counts(warehouse.read_report("unexpected_files"))
        assert (
            len(unexpected_files) == 3
            and (csv_name("AAABBB", "202001"),) in unexpected_files
        )


def test_reload_overwrites_only_requested_month_partitions(
    catalog, tick_folder, rate_file, warehouse
):
    backfill.backfill(catalog, str(tick_folder), str(rate_file), warehouse)
    january_files = set(Path(warehouse.daily.path).glob("*/ym=202001/*"))
    (tick_folder / csv_name("AAABBB", "202002")).write_text("20200210 1,5,6,0\n")
    backfill.backfill(
        catalog, str(tick_folder), str(rate_file), warehouse, "202002", "202002", 2
    )
    february_df = warehouse.daily.read().filter("ym = '202002'")
    assert collect_row_counts(february_df.select("date", "load_no")) == {
        (date(2020, 2, 10), 2): 1
    }
    assert (
        january_files
        and set(Path(warehouse.daily.path).glob("*/ym=202001/*")) == january_files
    )


def test_backfill_raises_on_missing_rate_file(catalog, tick_folder, warehouse):
    with pytest.raises(AnalysisException):
        backfill.backfill(
            catalog, str(tick_folder), str(tick_folder / "no-rates.csv"), warehouse
        )


def test_late_tick_merge_is_idempotent_and_weights_ticks_equally(spark, warehouse):
    on_time_ticks = [
        tick("AAABBB", f"2020-01-{day} 10:00", 1, 2) for day in (30, 31, 31, 31)
    ]
    late_ticks = [
        ("AAABBB", "202002", tick_time, 5, None)
        for tick_time in ("20200131 1", "20191231 1", "junk")
    ]
    updates.merge_ticks(make_ticks_df(spark, on_time_ticks), warehouse, "january")
    for _ in range(2):
        updates.merge_ticks(make_ticks_df(spark, late_ticks), warehouse, "february")
    daily_df = updates.read_merged_days(warehouse).select(
        "date", "ticks", "avg_bid", "avg_ask", "action"
    )
    assert collect_row_counts(daily_df) == Counter(
        [
            (date(2019, 12, 31), 1, 5, None, "inserted"),
            (date(2020, 1, 30), 1, 1, 2, "kept"),
            (date(2020, 1, 31), 4, 2, 2, "updated"),
        ]
    )


def test_rate_release_is_upserted_into_rate_history(spark, warehouse):
    def merge_release(release_id, *rates):
        rows = [
            (location, None, None, None, "M", "2020-01", value, None)
            for location, value in rates
        ]
        updates.merge_rate_release(
            make_df(spark, schemas.RATE_FILE, rows), warehouse, release_id
        )
        return collect_row_counts(updates.rate_history(warehouse).read().drop("date"))

    merge_release("first", ("A", 1), ("B", 1), ("C", 1))
    revised_rates = [
        ("A", 1),
        ("B", 0.5),
        ("B", 2),
        ("C", None),
        ("D", 3),
        ("", 4),
        (None, 5),
    ]
    assert merge_release("second", *revised_rates) == Counter(
        [
            ("A", 1, 1, "unchanged"),
            ("B", 1, 2, "updated"),
            ("C", 1, 1, "retained"),
            ("D", None, 3, "inserted"),
        ]
    )
    assert all(
        old == new for _, old, new, _ in merge_release("second again", *revised_rates)
    )


def test_every_line_is_accepted_or_quarantined_with_raw_text(spark, odd_dir, warehouse):
    lines_df = read_dataset(spark, odd_dir, "tick_lines")
    curation.validate_lines(lines_df, warehouse)
    accepted_df = curation.accepted_ticks(warehouse).read()
    rejected_df = lines_df.join(accepted_df, "line_id", "left_anti")
    assert collect_row_counts(
        curation.quarantine(warehouse).read().drop("reason")
    ) == collect_row_counts(rejected_df)
    assert (
        accepted_df.filter("quoted_at IS NOT NULL AND bid <= ask").count()
        == accepted_df.count()
        > 0
    )


def test_compaction_partitions_by_event_month_and_quarantines_invalid_ticks(
    spark, warehouse
):
    month_bids = [("202001", 1), ("202002", 1), ("202001", 3)]
    ticks = [("AAABBB", ym, "20200131 235959999", bid, 2) for ym, bid in month_bids]
    for _ in range(2):
        curation.compact_ticks(make_ticks_df(spark, ticks), warehouse)
        stored_df = curation.tick_store(warehouse).read().select("month", "copies")
        assert collect_row_counts(stored_df) == {(date(2020, 1, 1), 2): 1}
        assert collect_row_counts(curation.set_aside_ticks(warehouse).read()) == {
            (*ticks[2], "crossed"): 1
        }
