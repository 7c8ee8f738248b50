"""Compare the archive ingestion jobs with a single-machine reference implementation."""

import io
import re
import zipfile
from collections import Counter, defaultdict
from datetime import datetime
from hashlib import sha256
from itertools import permutations
from pathlib import Path

import pytest

from quotemill import schemas
from quotemill.plans import backfill, ingest
from quotemill.queries import loads
from quotemill.queries.quality import archive_integrity_audit
from quotemill.queries.sql import COMMON_CTES, STATS_EXPRS
from quotemill.sources.csv_files import read_tick_files
from quotemill.sources.tables import Table
from tests import odd_market
from tests.builders import (
    csv_name,
    make_df,
    collect_row_counts,
    make_zip_with_bad_checksum,
    zip_name,
    make_zip,
)
from tests.comparison import assert_matches_sql, run_duckdb_query
from tests.failures import Interrupted, interrupted_after

TICK_MEMBER_PATTERN = re.compile(r"DAT_ASCII_([A-Z]{6})_T_([0-9]{6})\.csv")
JANUARY_FILE_NAME = csv_name("AAABBB", "202001")


def read_archive_members(content):
    """Return the non-blank lines of each member, or None if the archive is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            texts = {name: archive.read(name).decode() for name in archive.namelist()}
    except zipfile.BadZipFile:
        return None
    return {
        name: [line for line in re.split("\r?\n", text) if line.strip(" ")]
        for name, text in texts.items()
    }


def extract_tick_files(content):
    """Return the lines of each tick file in an archive, keyed by (pair, month)."""
    members = (read_archive_members(content) or {}).items()
    return {
        m.groups(): lines
        for name, lines in members
        if (m := TICK_MEMBER_PATTERN.fullmatch(name))
    }


def downloads(data_dir):
    columns = "archive_id, archive_name, fetched_at, content"
    return run_duckdb_query(
        data_dir, f"SELECT {columns} FROM tick_archives ORDER BY archive_id"
    ).fetchall()


def create_tick_lines_data_dir(data_dir, output_dir, contents):
    """Create a data directory whose `tick_lines` dataset holds the given archives' lines."""
    members = (
        member
        for content in contents
        for member in (read_archive_members(content) or {}).items()
    )
    return odd_market.write(
        output_dir,
        {
            "tick_lines": [
                (0, name, line) for name, lines in members for line in lines
            ],
            "pair_catalog": run_duckdb_query(data_dir, "FROM pair_catalog").fetchall(),
        },
    )


PARSE_TICK_LINES_SQL = f"""{COMMON_CTES}
SELECT file_name[11:16] AS pair, file_name[20:25] AS ym, tick_time, bid, ask
FROM split_lines WHERE well_named"""


def test_extract_returns_ticks_from_all_readable_archives(spark, data_dir, tmp_path):
    lines_dir = create_tick_lines_data_dir(
        data_dir, tmp_path, [row[3] for row in downloads(data_dir)]
    )
    extracted_df = loads.tick_archive_extract(spark, data_dir).drop("archive_id")
    assert_matches_sql(extracted_df, lines_dir, PARSE_TICK_LINES_SQL)


def test_ingest_deduplicates_archives_by_content(spark, data_dir, tmp_path):
    lines_dir = create_tick_lines_data_dir(
        data_dir, tmp_path, {row[3] for row in downloads(data_dir)}
    )
    assert_matches_sql(
        loads.archive_ingest(spark, data_dir), lines_dir, PARSE_TICK_LINES_SQL
    )


def test_archives_to_daily_table_matches_reference_sql(spark, data_dir, tmp_path):
    lines_dir = create_tick_lines_data_dir(
        data_dir, tmp_path, {row[3] for row in downloads(data_dir)}
    )
    daily_sql = f"""{COMMON_CTES} SELECT pair, ym, date, {STATS_EXPRS}
                FROM manifest JOIN parsed_lines ON file_name = csv_name GROUP BY ALL"""
    assert_matches_sql(
        loads.archives_to_daily_table(spark, data_dir), lines_dir, daily_sql
    )


def test_integrity_audit_classifies_every_archive(spark, data_dir):
    expected, first_seen = Counter(), {}
    for archive_id, name, _, content in downloads(data_dir):
        tick_files = extract_tick_files(content)
        line_count = sum(map(len, tick_files.values()))
        if read_archive_members(content) is None:
            status, line_count = "unreadable", None
        elif not tick_files:
            status = "no_tick_member"
        elif any(name != zip_name(*pair_month) for pair_month in tick_files):
            status = "name_mismatch"
        else:
            status = "ok" if line_count else "empty"
        expected[
            archive_id, status, len(content), line_count, first_seen.get(content)
        ] = 1
        first_seen.setdefault(content, archive_id)
    assert collect_row_counts(archive_integrity_audit(spark, data_dir)) == expected


def test_redelivery_keeps_only_latest_delivery(spark, data_dir):
    deliveries = defaultdict(list)
    for archive_id, _, fetched_at, content in downloads(data_dir):
        for pair_month, lines in extract_tick_files(content).items():
            deliveries[pair_month].append((fetched_at, archive_id, len(lines)))
    assert collect_row_counts(
        loads.archive_redelivery_replace(spark, data_dir)
    ) == Counter(
        (*pair_month, archive_id, fetched_at, len(versions), line_count)
        for pair_month, versions in deliveries.items()
        for fetched_at, archive_id, line_count in [max(versions)]
    )


def archives(spark, *contents, first_id=1):
    rows = [
        (archive_id, "download.zip", datetime(2020, 2, archive_id), content)
        for archive_id, content in enumerate(contents, start=first_id)
    ]
    return make_df(spark, schemas.ARCHIVES, rows)


def read_landed_tick_times(warehouse):
    return collect_row_counts(
        read_tick_files(warehouse.spark, warehouse.landing).select("tick_time")
    )


def test_ingest_is_idempotent_and_reports_unreadable_archives(spark, warehouse):
    valid_zip = make_zip({JANUARY_FILE_NAME: "a,1,2\na,1,2"})
    corrupt_zip = make_zip_with_bad_checksum({JANUARY_FILE_NAME: "b,1,2"})
    for _ in range(2):
        ingest.ingest_archives(
            archives(spark, valid_zip, corrupt_zip, valid_zip, valid_zip[:-5]),
            warehouse,
        )
        assert read_landed_tick_times(warehouse) == {("a",): 2}
        unreadable_df = warehouse.read_report("unreadable_archives").select(
            "archive_id"
        )
        assert collect_row_counts(unreadable_df) == {(2,): 1, (4,): 1}


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_keeps_latest_valid_archive_regardless_of_arrival_order(
    spark, warehouse, order
):
    contents = [
        make_zip({JANUARY_FILE_NAME: "old,1,2"}),
        make_zip({JANUARY_FILE_NAME: "new,1,2"}),
        make_zip_with_bad_checksum({JANUARY_FILE_NAME: "broken,1,2"}),
    ]
    for index in order:
        ingest.ingest_latest(
            archives(spark, contents[index], first_id=index + 1), warehouse
        )
    assert read_landed_tick_times(warehouse) == {("new",): 1}
    assert ingest.read_landed_deliveries(warehouse).first()["deliveries"] == 2


def test_empty_redelivery_clears_month_and_is_logged_once(spark, warehouse):
    ingest.ingest_latest(
        archives(spark, make_zip({JANUARY_FILE_NAME: "old,1,2"})), warehouse
    )
    for _ in range(2):
        ingest.ingest_latest(
            archives(spark, make_zip({JANUARY_FILE_NAME: ""}), first_id=2), warehouse
        )
    assert collect_row_counts(ingest.read_landed_deliveries(warehouse)) == {
        ("AAABBB", "202001", 2, datetime(2020, 2, 2), 2, 0): 1
    }


def test_ingest_preserves_all_lines_of_multi_block_member(spark, warehouse):
    text = "".join(f"{number} é,1.5,2.5,0\r\n" for number in range(200_000))
    ingest.ingest_archives(
        archives(spark, make_zip({JANUARY_FILE_NAME: text})), warehouse
    )
    ticks_df = read_tick_files(spark, warehouse.landing)
    totals = ticks_df.selectExpr(
        "count(*)", "count(DISTINCT tick_time)", "sum(ask - bid)"
    ).first()
    assert tuple(totals) == (200_000,) * 3


def test_distinct_archives_for_same_month_are_appended_across_runs(spark, warehouse):
    for text in ("a,1,2", "b,1,2", "a,1,2"):
        ingest.ingest_archives(
            archives(spark, make_zip({JANUARY_FILE_NAME: text})), warehouse
        )
    assert read_landed_tick_times(warehouse) == {("a",): 1, ("b",): 1}


def make_archives_df(spark, texts):
    """Build a DataFrame with one synthetic archive per text, all for the same month."""
    rows = [
        (
            archive_id,
            "download.zip",
            datetime(2020, 2, 1),
            make_zip({JANUARY_FILE_NAME: text}),
        )
        for archive_id, text in enumerate(texts)
    ]
    return make_df(spark, schemas.ARCHIVES, rows)


def list_landed_files(warehouse):
    return set(Path(warehouse.landing).rglob("part-*"))


def test_backfill_compacts_small_archives_into_one_file_per_month(spark, warehouse):
    catalog_df = make_df(spark, schemas.PAIR_CATALOG, [("AAABBB",)])
    texts = [f"20200102 100000000,{bid},50" for bid in range(41)]
    for _ in range(2):
        backfill.backfill_from_archives(
            catalog_df, make_archives_df(spark, texts), warehouse
        )
        daily_df = warehouse.daily.read().select("min_bid", "max_bid", "avg_bid")
        assert collect_row_counts(daily_df) == {(0, 40, 20): 1}
        assert len(list_landed_files(warehouse)) == 1


def test_interrupted_ingest_recovers_without_data_loss_or_duplicates(spark, warehouse):
    first_zip = make_zip({JANUARY_FILE_NAME: "a,1,2"})
    second_zip = make_zip({JANUARY_FILE_NAME: "b,1,2"})
    with interrupted_after(Table, "append"), pytest.raises(Interrupted):
        ingest.ingest_archives(archives(spark, first_zip, second_zip), warehouse)
    ingest.ingest_archives(archives(spark, second_zip), warehouse)
    ingest.ingest_archives(archives(spark, first_zip, second_zip), warehouse)
    assert read_landed_tick_times(warehouse) == {("a",): 1, ("b",): 1}


def test_ingest_skips_archive_with_existing_digest_partition(spark, warehouse):
    first_zip = make_zip({JANUARY_FILE_NAME: "a,1,2"})
    second_zip = make_zip({JANUARY_FILE_NAME: "b,1,2"})
    partition_dir = Path(
        warehouse.landing,
        f"pair=AAABBB/ym=202001/digest={sha256(first_zip).hexdigest()}",
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.txt").write_text("a,1,2\n")
    ingest.ingest_archives(archives(spark, first_zip, second_zip), warehouse)
    assert read_landed_tick_times(warehouse) == {("a",): 1, ("b",): 1}


def test_members_excluded_by_manifest_can_be_ingested_later(spark, warehouse):
    archives_df = archives(
        spark,
        make_zip({JANUARY_FILE_NAME: "a,1,2", csv_name("AAABBB", "202002"): "b,1,2"}),
    )
    ingest.ingest_archives(
        archives_df,
        warehouse,
        make_df(spark, "csv_name STRING", [(JANUARY_FILE_NAME,)]),
    )
    ingest.ingest_archives(archives_df, warehouse)
    assert read_landed_tick_times(warehouse) == {("a",): 1, ("b",): 1}


def test_ingest_strips_only_leading_bom_from_each_member(spark, warehouse):
    texts = ["\ufeffa,1,2", "\ufeffb,1,2\n\ufeffc,1,2"]
    ingest.ingest_archives(make_archives_df(spark, texts), warehouse)
    assert read_landed_tick_times(warehouse) == {("a",): 1, ("b",): 1, ("\ufeffc",): 1}


def test_overlapping_batches_append_one_file_for_new_archives(spark, warehouse):
    texts = [f"{number},1,2" for number in range(30)]
    files_after_run = []
    for batch in (texts[:20], texts[10:], texts):
        ingest.ingest_archives(make_archives_df(spark, batch), warehouse)
        files_after_run.append(list_landed_files(warehouse))
    assert list(map(len, files_after_run)) == [1, 2, 2]
    assert files_after_run[0] < files_after_run[1] == files_after_run[2]
    assert read_landed_tick_times(warehouse) == {
        (str(number),): 1 for number in range(30)
    }
