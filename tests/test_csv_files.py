"""Test reading and writing source CSV files. All data, including malformed lines, is synthetic."""

from collections import Counter
from datetime import date

import pytest

from quotemill.operators.daily import compute_daily_stats
from quotemill.operators.rates import normalize_rates
from quotemill.sources import csv_files
from tests.builders import csv_name, f32, collect_row_counts, make_ticks_df

TICK_CSV = """\
20200102 170000123,1.25,1.5,0
"20200102 235959999","1.75","2.0"

20200103 000000000, 1.5 ,1.625,0,extra
20200103 000001000,oops,1.875,0
junk,1.0,1.125,0
"""

RATE_CSV = """\
\ufeff"LOCATION","INDICATOR","SUBJECT","MEASURE","FREQUENCY","TIME","Value","Flag Codes"
"USA","RATE","ALL","PCT","M","2020-09",0.25,
"EA19","RATE","ALL","PCT","M","2020-09",-0.5,"B,E","extra"
"JPN ","RATE","ALL","PCT","M","2020-09",..,
"USA","RATE","ALL","PCT","Q","2020-Q3",0.5,
"CAN","RATE"
"""


def write_file(directory, name, text):
    (directory / name).write_bytes(text.encode())
    return str(directory / name)


def test_computes_daily_stats_from_tick_file(spark, tmp_path):
    write_file(tmp_path, csv_name("EURUSD", "202001"), TICK_CSV)
    assert collect_row_counts(
        compute_daily_stats(csv_files.read_tick_files(spark, str(tmp_path)))
    ) == Counter(
        [
            ("EURUSD", date(2020, 1, 2), 1.25, 1.75, 1.5, 1.5, 2.0, 1.75),
            ("EURUSD", date(2020, 1, 3), 1.5, 1.5, 1.5, 1.625, 1.875, 1.75),
            ("EURUSD", None, 1.0, 1.0, 1.0, 1.125, 1.125, 1.125),
        ]
    )


def test_tick_reader_keeps_malformed_lines_and_skips_empty_or_space_only_lines(
    spark, tmp_path
):
    concatenated_records = "20200102 170000123,1.25,1.5,0" * 10_000
    write_file(
        tmp_path,
        csv_name("EURUSD", "202001"),
        f"{concatenated_records}\r\n\t\r\n  \r\n\r\na\rb,1,2\r\n,,\r\n",
    )
    ticks_df = csv_files.read_tick_files(spark, str(tmp_path))
    assert collect_row_counts(ticks_df.select("tick_time", "bid", "ask")) == Counter(
        [
            ("20200102 170000123", 1.25, 1.5),
            ("\t", None, None),
            ("a\rb", 1, 2),
            (None, None, None),
        ]
    )


def test_quoted_and_unquoted_prices_parse_identically(spark, tmp_path):
    prices = {"1.5": 1.5, " +.5e1 ": 5, "2.": 2, "-inf": -float("inf")}
    prices |= dict.fromkeys(["1.5f", "2d", "0x1p1", "1 5", "1e", ""])
    templates = ["{0},{0},1", '"{0}",{0},1', '{0},"{0}","1"' + ',"extra"' * 30_000]
    lines = [template.format(text) for text in prices for template in templates]
    write_file(tmp_path, csv_name("EURUSD", "202001"), "\n".join(lines))
    ticks_df = csv_files.read_tick_files(spark, str(tmp_path)).select(
        "tick_time", "bid", "ask"
    )
    assert collect_row_counts(ticks_df) == {
        (text or None, bid, 1): 3 for text, bid in prices.items()
    }


def test_rate_reader_tolerates_malformed_lines(spark, tmp_path):
    text = 'header\n"A,""B",,,,M,2020-09,1.5f' + ',"extra"' * 30_000
    rates_df = normalize_rates(
        csv_files.read_rate_file(spark, write_file(tmp_path, "rates.csv", text))
    )
    assert collect_row_counts(rates_df) == {('A,"B', None, date(2020, 9, 1)): 1}


def test_filter_prunes_non_matching_files(spark, tmp_path):
    write_file(tmp_path, csv_name("EURUSD", "202001"), TICK_CSV)
    write_file(
        tmp_path, csv_name("EURUSD", "202002") + ".gz", "not gzip, so opening it fails"
    )
    ticks_df = csv_files.read_tick_files(spark, str(tmp_path))
    assert ticks_df.filter("ym = '202001'").count() == 5


def test_ticks_round_trip_and_rerun_overwrites_matching_partitions(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    other_month_tick = ("AAABBB", "000102", "kept", 1.0, 2.0)
    invalid_pair_tick = ("aaabbb", "202001", "left out", 1.0, 2.0)
    ticks = [
        ("AAABBB", "202001", None, None, None),
        ("AAABBB", "202001", ' odd, "time" \\', f32(1e-30), float("inf")),
        *[("AAABBB", "202001", "20200102 170000123", f32(1.10001), f32(-143.731))] * 2,
    ]
    csv_files.write_tick_files(
        make_ticks_df(spark, [*ticks, other_month_tick]), landing_dir
    )
    csv_files.write_tick_files(
        make_ticks_df(spark, [*ticks, invalid_pair_tick]), landing_dir
    )
    stored_df = csv_files.read_tick_files(spark, landing_dir)
    assert collect_row_counts(stored_df.drop("file_name")) == Counter(
        [*ticks, other_month_tick]
    )
    assert collect_row_counts(csv_files.list_tick_files(spark, landing_dir)) == Counter(
        (csv_name("AAABBB", ym),) for ym in ("202001", "000102")
    )


def test_newline_in_tick_time_does_not_split_record(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    csv_files.write_tick_files(
        make_ticks_df(spark, [("AAABBB", "202001", "a\r\nb", 1, 2)]), landing_dir
    )
    assert collect_row_counts(
        csv_files.read_tick_files(spark, landing_dir).select("bid", "ask")
    ) == {(1, 2): 1}


def test_rate_reader_maps_columns_by_position_and_keeps_all_rows(spark, tmp_path):
    raw_rates_df = csv_files.read_rate_file(
        spark, write_file(tmp_path, "rates.csv", RATE_CSV)
    )
    assert collect_row_counts(normalize_rates(raw_rates_df)) == Counter(
        [
            ("USA", 0.25, date(2020, 9, 1)),
            ("EA19", -0.5, date(2020, 9, 1)),
            ("JPN ", None, date(2020, 9, 1)),
            ("USA", 0.5, None),
            ("CAN", None, None),
        ]
    )


def test_pair_catalog_deduplicates_pairs(spark, tmp_path):
    path = write_file(
        tmp_path, "pairs.csv", "\ufeffPairs\r\nEURUSD\r\nEURJPY\r\n\r\nEURUSD\r\n"
    )
    assert dict(csv_files.read_pair_catalog(spark, path).collect()) == {
        "EURUSD": 2,
        "EURJPY": 1,
    }


@pytest.mark.parametrize(
    ("line", "complaint"),
    [("USD,PAN,PAN", "currency 'USD'"), ("USN,USA,USA", "country 'USA'")],
)
def test_currency_reader_rejects_duplicate_currency_or_country(
    spark, tmp_path, line, complaint
):
    path = write_file(
        tmp_path, "list.csv", f"\ufeffcurrency,country,code\r\nUSD,USA,USA\r\n{line}"
    )
    with pytest.raises(ValueError, match=complaint):
        csv_files.read_currencies(spark, path)
