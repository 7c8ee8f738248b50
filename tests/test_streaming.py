"""Test the streaming jobs with a restart per input batch and one injected mid-batch failure."""

from collections import Counter
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemill import schemas
from quotemill.cluster import materialize
from quotemill.sources.csv_files import count_lines_per_month
from quotemill.sources.tables import Table
from quotemill.streaming import intake, matching, monitors
from quotemill.streaming.runtime import run_available_now, read_inbox
from tests.builders import (
    make_arrow_table,
    csv_name,
    make_df,
    collect_row_counts,
    tick,
    make_zip,
)
from tests.failures import interrupted_after

at = datetime.fromisoformat
quote = partial(tick, "AAABBB")
MALFORMED_TICK = ("AAABBB", "202001", "n/a", None, 8.0)


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Run a job once per batch. The last batch fails after its first write and is replayed."""

    def run_job(job, **batches_by_source):
        def run_query():
            streams = [
                read_inbox(spark, str(tmp_path / name), schemas.DATASETS[name])
                for name in batches_by_source
            ]
            run_available_now(job(*streams, warehouse=warehouse))

        batches = list(zip(*batches_by_source.values(), strict=True))
        for batch_number, batch in enumerate(batches, start=1):
            for name, rows in zip(batches_by_source, batch):
                (tmp_path / name).mkdir(exist_ok=True)
                table = make_arrow_table(schemas.DATASETS[name], rows)
                pq.write_table(table, tmp_path / name / f"{batch_number}.parquet")
            if batch_number == len(batches):
                with interrupted_after(Table, "replace_partitions"):
                    with pytest.raises(StreamingQueryException, match="Interrupted"):
                        run_query()
            run_query()

    return run_job


def test_late_tick_updates_daily_stats(run, warehouse):
    run(
        monitors.daily_stats_job,
        ticks=[
            [
                quote("2019-12-31 10:00", 1, 2),
                quote("2020-06-01 10:00", 5, 6),
                MALFORMED_TICK,
            ],
            [quote("2019-12-31 09:00", 3, None), MALFORMED_TICK],
        ],
    )
    assert collect_row_counts(monitors.read_daily_stats(warehouse)) == Counter(
        [
            ("AAABBB", date(2019, 12, 31), 2, 1, 3, 2, 2, 2, 2),
            ("AAABBB", date(2020, 6, 1), 1, 5, 5, 5, 6, 6, 6),
            ("AAABBB", None, 2, None, None, None, 8, 8, 8),
        ]
    )


def test_late_tick_updates_previous_close_but_not_latest_quote(spark, run, warehouse):
    currencies_df = make_df(spark, schemas.CURRENCIES, [("AAA", "AAL", "AAM")])
    run(
        partial(monitors.quote_board_job, currencies=currencies_df),
        ticks=[
            [quote("2020-01-06 10:00", 2, 4), quote("2020-01-01 10:00", 9, 9)],
            [
                quote("2020-01-06 09:00", 7, 7),
                tick("CCCAAA", "2020-01-01 10:00", 1, 1),
                MALFORMED_TICK,
            ],
            [quote("2020-01-03 16:00", 1, 3)],
        ],
    )
    assert collect_row_counts(monitors.read_quote_board(warehouse)) == Counter(
        [
            ("AAABBB", "AAL", None, at("2020-01-06 10:00"), 2, 4, 2, 50),
            ("CCCAAA", None, "AAL", at("2020-01-01 10:00"), 1, 1, None, None),
        ]
    )


def test_alert_combines_ticks_across_batches(run, warehouse):
    run(
        monitors.move_alerts_job,
        ticks=[
            [quote("2020-03-08 02:04:59.999", 1, 1), quote("2020-09-01 10:00", 1, 1)],
            [quote("2020-03-08 02:10", 2, 2)],
            [quote("2020-03-08 02:00", 1, 1)],
        ],
    )
    assert collect_row_counts(monitors.read_move_alerts(warehouse)) == {
        ("AAABBB", at("2020-03-08 02:00"), 3, 1, 2, 100): 1
    }


def test_alert_window_can_span_year_boundary(run, warehouse):
    run(
        monitors.move_alerts_job,
        ticks=[
            [quote("2020-01-01 00:04", 2, 2), MALFORMED_TICK],
            [quote("2019-12-31 23:50", 1, 1)],
        ],
    )
    assert collect_row_counts(monitors.read_move_alerts(warehouse)) == {
        ("AAABBB", at("2019-12-31 23:50"), 2, 1, 2, 100): 1
    }
    assert not Path(warehouse.folder("checkpoints/alerts/state")).exists()


def test_late_tick_merges_two_sessions(run, warehouse):
    times = ["2019-12-31 23:56", "2020-01-01 00:06", "2020-01-01 00:11:00.001"]
    run(
        monitors.sessions_job,
        ticks=[
            [quote(time, 2, 3) for time in times],
            [quote("2020-01-01 00:01", 1, 4), MALFORMED_TICK],
        ],
    )
    assert collect_row_counts(monitors.read_sessions(warehouse)) == Counter(
        [
            ("AAABBB", at(times[0]), at(times[1]), 3, 1, 4),
            ("AAABBB", at(times[2]), at(times[2]), 1, 2, 3),
        ]
    )


def test_ticks_are_deduplicated_across_batches_and_files(run, warehouse):
    first = quote("2020-01-31 10:00", 1, 2)
    other = quote("2020-01-31 10:00", 1, 3)
    duplicate = ("AAABBB", "202002", *first[2:])
    run(
        intake.unique_ticks_job,
        ticks=[[first, first], [MALFORMED_TICK], [duplicate, other]],
    )
    assert collect_row_counts(intake.read_unique_ticks(warehouse)) == Counter(
        ("AAABBB", at("2020-01-31 10:00"), 1, ask) for ask in (2, 3)
    )


def test_archives_are_ingested_once_and_corrupt_archives_are_reported(run, warehouse):
    name = csv_name("AAABBB", "202001")
    fetched_at = at("2020-02-01")
    first = make_zip({name: "a,1,2\r\n \r\na,1,2"})
    second = make_zip({name: "b,1,2"})
    batches = [
        {1: first, 2: first},
        {3: first[:40], 4: make_zip({name: ""})},
        {5: first, 6: second},
    ]
    run(
        intake.archive_intake_job,
        tick_archives=[
            [(n, "x.zip", fetched_at, batch[n]) for n in batch] for batch in batches
        ],
    )
    assert collect_row_counts(intake.read_intake_summary(warehouse)) == {
        ("AAABBB", "202001", 2, 3): 1
    }
    assert collect_row_counts(
        warehouse.read_report("unreadable_archives").select("archive_id")
    ) == {(3,): 1}


def test_probes_match_ticks_regardless_of_arrival_order(run, warehouse):
    def make_probe(probe_id, time, pair="AAABBB"):
        return probe_id, pair, None, time and at(time), None

    before_midnight = make_probe(1, "2020-01-01 23:59:30")
    run(
        matching.probe_matching_job,
        price_probes=[
            [before_midnight, make_probe(3, None)],
            [
                before_midnight,
                make_probe(2, "2020-01-01 23:59:30.000001"),
                make_probe(3, None),
            ],
            [make_probe(4, "2020-01-01 23:59:30", pair=None)],
        ],
        ticks=[
            [
                quote("2020-01-01 23:59:29.999", 9, 9),
                quote("2020-01-01 23:59:30", 1, 2),
            ],
            [quote("2020-01-02 00:00:10", 3, 4), MALFORMED_TICK],
            [quote("2020-01-02 00:00:10", 3, 4), quote("2020-01-02 00:00:30", 5, 6)],
        ],
    )
    assert collect_row_counts(matching.read_probe_matches(warehouse)) == Counter(
        [(1, 3, 3, 2), (2, 3, 5, 4), (3, 0, None, None), (4, 0, None, None)]
    )


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        (
            partial(monitors.move_alerts_job, at_least_percent=0, period="day"),
            ["ticks"],
        ),
        (monitors.sessions_job, ["ticks"]),
        (intake.unique_ticks_job, ["ticks"]),
        (matching.probe_matching_job, ["price_probes", "ticks"]),
    ],
)
def test_single_tick_batch_does_not_read_other_days(
    spark, warehouse, tmp_path, job, inputs
):
    def run_batch(*times):
        probes = [
            (probe_id, "AAABBB", None, at(time), None)
            for probe_id, time in enumerate(times)
        ]
        ticks = [quote(time, 1, 2) for time in times]
        for name, rows in {"ticks": ticks, "price_probes": probes}.items():
            pq.write_to_dataset(
                make_arrow_table(schemas.DATASETS[name], rows), tmp_path / name
            )
        streams = [
            read_inbox(spark, str(tmp_path / x), schemas.DATASETS[x]) for x in inputs
        ]
        run_available_now(job(*streams, warehouse=warehouse))
        return set(Path(warehouse.root).rglob("*.parquet"))

    existing_files = run_batch(
        "2012-06-10 10:00", "2020-06-08 10:00", "2020-06-12 10:00"
    )
    for file in existing_files:
        file.write_text("corrupted on purpose, so that reading it fails")
    assert run_batch("2020-06-10 10:00") > existing_files


def test_archive_batch_does_not_read_other_months(spark, warehouse, tmp_path):
    schema = schemas.DATASETS["tick_archives"]
    inbox = tmp_path / "inbox"

    def ingest_archive(archive_id, ym):
        row = (
            archive_id,
            "x.zip",
            at("2020-03-01"),
            make_zip({csv_name("AAABBB", ym): "a,1,2"}),
        )
        pq.write_to_dataset(make_arrow_table(schema, [row]), inbox)
        run_available_now(
            intake.archive_intake_job(read_inbox(spark, str(inbox), schema), warehouse)
        )

    ingest_archive(1, "202001")
    assert warehouse.read_report("unreadable_archives").isEmpty()
    for file in Path(warehouse.root).rglob("*.parquet"):
        file.write_text("corrupted on purpose, so that reading it fails")
    ingest_archive(2, "202002")
    ingest_archive(3, "202002")
    assert collect_row_counts(
        count_lines_per_month(spark, intake.landing_folder(warehouse))
    ) == Counter(("AAABBB", ym, 1) for ym in ("202001", "202002"))


def test_batch_of_small_archives_writes_one_file_per_month(spark, warehouse, tmp_path):
    schema = schemas.DATASETS["tick_archives"]
    inbox = tmp_path / "inbox"
    name = csv_name("AAABBB", "202001")
    rows = [
        (n, "x.zip", at("2020-03-01"), make_zip({name: f"{n},1,2"})) for n in range(20)
    ]
    pq.write_to_dataset(make_arrow_table(schema, rows), inbox)
    run_available_now(
        intake.archive_intake_job(read_inbox(spark, str(inbox), schema), warehouse)
    )
    assert collect_row_counts(intake.read_intake_summary(warehouse)) == {
        ("AAABBB", "202001", 20, 20): 1
    }
    assert len(list(Path(intake.landing_folder(warehouse)).rglob("part-*"))) == 1


@pytest.mark.parametrize("period", ["day", "month"])
def test_deduplication_materializes_one_row_per_pair_and_day(
    run, warehouse, monkeypatch, period
):
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(intake, "materialize", materialize_spy)
    times = [f"2020-03-08 {hour:02d}:30" for hour in range(24)]
    ticks = [quote(time, 1, 2) for time in times]
    run(
        partial(intake.unique_ticks_job, period=period),
        ticks=[ticks[:8] + ticks[-8:], ticks * 2],
    )
    assert collect_row_counts(intake.read_unique_ticks(warehouse)) == Counter(
        ("AAABBB", at(time), 1, 2) for time in times
    )
    assert max(row_counts) == 1
