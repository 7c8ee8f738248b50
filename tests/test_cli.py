"""Test the CLI commands end to end in README order, from synthetic archives to map output."""

import uuid
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from quotemill import schemas
from quotemill.cli import main
from quotemill.plans.backfill import refresh_rates
from quotemill.plans.resumable import read_load_progress
from quotemill.sources.tables import Warehouse
from quotemill.streaming.intake import read_intake_summary
from quotemill.streaming.monitors import read_daily_stats, read_sessions
from tests.builders import (
    make_arrow_table,
    csv_name,
    collect_row_counts,
    tick,
    zip_name,
    make_zip,
)


def run(home, command):
    main([*command.format(home=home).split(), "--warehouse", f"{home}/warehouse"])


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    home = tmp_path_factory.mktemp("home")
    (home / "downloads").mkdir()
    for ym, ask in (("201901", 2), ("202001", 3)):
        content = make_zip({csv_name("AAABBB", ym): f"{ym}01 100000000,1,{ask},0"})
        (home / "downloads" / zip_name("AAABBB", ym)).write_bytes(content)
    (home / "downloads" / "error page.zip").write_text("<html>")
    (home / "pairs.csv").write_text("Pairs\nAAABBB\n")
    (home / "currencies.csv").write_text(
        "currency,country,code\nAAA,AAL,AAL\nBBB,BBL,BBL\n"
    )
    (home / "rates.csv").write_text(
        "header\nAAL,,,,M,2010-01,4,\nAAL,,,,M,2020-01,1.5,\n"
    )
    run(home, "ingest --archives {home}/downloads")
    run(home, "backfill --catalog {home}/pairs.csv --rates {home}/rates.csv")
    return home


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            "map --currencies {home}/currencies.csv --anchor BBL --between 2019-01-01 2020-01-01",
            [
                ("BBL", None, "BBL", 0, "BBL", None),
                ("BBL", "AAABBB", "AAL", 50, "AAL", 1.5),
            ],
        ),
        (
            "prices --pairs AAABBB CCCDDD --preset 6M",
            [
                ("6M", "AAABBB", "AAABBB Bid", date(2020, 1, 1), 1),
                ("6M", "AAABBB", "AAABBB Ask", date(2020, 1, 1), 3),
            ],
        ),
        (
            "rates --currencies {home}/currencies.csv --pairs AAABBB --preset 5Y",
            [("5Y", "AAABBB", "base", "AAL", date(2020, 1, 1), 1.5)],
        ),
    ],
)
def test_query_commands_read_from_warehouse(spark, home, tmp_path, command, expected):
    run(home, f"{command} --output {tmp_path}/answer")
    assert collect_row_counts(spark.read.parquet(f"{tmp_path}/answer")) == Counter(
        expected
    )


def test_charts_map_and_database_include_batch_late_and_streamed_ticks(
    spark, home, tmp_path
):
    def run_query(*args):
        output_path = f"{tmp_path}/{uuid.uuid4().hex}"
        main([*" ".join(args).split(), "--output", output_path])
        return collect_row_counts(spark.read.parquet(output_path))

    files = {
        ("ticks", "202101"): "20210101 1,1,2\n20210131 1,1,2\n20210131 2,1,2",
        ("ticks", "202102"): "20210131 3,1,2",
        ("inbox", "202103"): "20210131 4,1,6",
    }
    for (subdir, ym), text in files.items():
        (tmp_path / subdir).mkdir(exist_ok=True)
        (tmp_path / subdir / csv_name("AAABBB", ym)).write_text(text)
    refresh_rates(f"{home}/rates.csv", Warehouse(spark, f"{tmp_path}/warehouse"))
    jdbc_args = f"--url jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    run(tmp_path, "resume --ticks {home}/ticks")
    run(tmp_path, "stream daily --inbox {home}/inbox")
    run(tmp_path, f"publish {jdbc_args}")

    map_args = f"--currencies {home}/currencies.csv --between 2021-01-01 2021-01-31"
    for source_args in (f"--warehouse {tmp_path}/warehouse", jdbc_args):
        assert run_query("prices --pairs AAABBB", source_args) == Counter(
            ("All", "AAABBB", f"AAABBB {side}", date(2021, 1, day), price)
            for side, day, price in [
                ("Bid", 1, 1),
                ("Ask", 1, 2),
                ("Bid", 31, 1),
                ("Ask", 31, 3),
            ]
        )
        assert ("BBL", "AAABBB", "AAL", 50, "AAL", None) in run_query(
            "map", map_args, source_args
        )


def test_resume_loads_landed_files(spark, home):
    run(home, "resume")
    assert read_load_progress(Warehouse(spark, f"{home}/warehouse")).count() == 2


def test_stream_sessions_processes_available_input(spark, home, tmp_path):
    ticks_table = make_arrow_table(
        schemas.TICKS, [tick("AAABBB", "2020-01-01 10:00", 1, 2)]
    )
    pq.write_table(ticks_table, tmp_path / "ticks.parquet")
    run(home, f"stream sessions --inbox {tmp_path} --parquet")
    assert read_sessions(Warehouse(spark, f"{home}/warehouse")).count() == 1


def test_stream_daily_processes_each_file_exactly_once(spark, home, tmp_path):
    for ym in ("202001", "202002"):
        (tmp_path / csv_name("AAABBB", ym)).write_text("20200131 100000000,1,2,0\r\n")
        run(home, f"stream daily --inbox {tmp_path}")
    daily_df = read_daily_stats(Warehouse(spark, f"{home}/warehouse")).filter(
        "date = '2020-01-31'"
    )
    assert collect_row_counts(daily_df.select("pair", "ticks", "avg_ask")) == {
        ("AAABBB", 2, 2): 1
    }


def test_stream_archives_ingests_downloads_directory(spark, home):
    run(home, "stream archives --inbox {home}/downloads")
    assert collect_row_counts(
        read_intake_summary(Warehouse(spark, f"{home}/warehouse"))
    ) == Counter(("AAABBB", ym, 1, 1) for ym in ("201901", "202001"))
