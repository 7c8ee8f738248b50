"""Generate a small synthetic market dataset with edge cases that break naive queries.

Ticks cluster around minute, hour, day, weekend and daylight-saving boundaries, and include
identical timestamps and duplicate rows. Prices have low cardinality, so ties are common.
Timestamps, prices, codes, CSV lines and archives are deliberately corrupted.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from quotemill import schemas
from tests.builders import (
    make_arrow_table,
    csv_name,
    tick,
    make_zip_with_bad_checksum,
    zip_name,
    make_zip,
)

CURRENCIES = [
    ("AAA", "AAL", "AAL"),
    ("BBB", "UNI", "BBL"),
    ("CCC", "CCL", "CCL"),
    ("DDD", "DDL", "DDL"),
    ("VEL", "VLD", "VLD"),
    ("NIX", "NXL", "NXL"),
]
BUSY_PAIRS = ["AAABBB", "BBBVEL", "AAAVEL", "VELAAA", "VELCCC"]
MALFORMED_PAIRS = ["VELVEL", "aaavel", "A/B VEL"]
PAIRS = [
    *BUSY_PAIRS,
    "CCCDDD",
    "DDDEEE",
    "EEEFFF",
    "BBBCCC",
    "XXXYYY",
    *MALFORMED_PAIRS,
]

_BOUNDARY_TIMES = [
    datetime(2019, 12, 31, 23, 59, 50),
    datetime(2020, 2, 29, 11, 59, 57),
    datetime(2020, 3, 6, 16, 59, 30),
    datetime(2020, 3, 8, 1, 59, 40),
    datetime(2020, 3, 8, 2, 58),
    datetime(2020, 3, 8, 16, 58),
]
_BAD_TIMES = [
    None,
    "",
    "n/a",
    "202003",
    "20200230 100000000",
    "20190229 100000000",
    "00000101 100000000",
    "20200302",
    "20200302 240000000",
    "20200302 106000000",
    "20200302 100060000",
    "20200302 1000000001",
    " 20200302 100000000",
    '20200302 100000000, "resync" \\',
    "+2020030 100000000",
    "2020-03-02 10:00:00",
    "２0200302 100000000",
]
_BAD_PRICES = [None, 0.0, -1.0, math.inf, -math.inf, math.nan]
_MALFORMED_LINES = [
    "",
    "   ",
    ",,",
    "stamp,bid,ask,size",
    "20200302 100000000",
    "20200302 100000000,1.5",
    "20200302 100000000,1.5,",
    '"20200302 100000000,1.5",1.75',
    '"20200302 090000000","1.5","1.75","0"',
    "20200302 100000000, 1.5 , 1.75 ,0,extra,fields",
    " 20200302 100000000,1.5,1.75,0",
    "20200302 100000000;1.5;1.75;0",
    "20200302 100000000,#void,1.75,0",
    "20200302 100000000,2,1.75,0",
    "20200302 100000000,0,1.75,0",
    "20180501 100000000,1.5,9.5,0",
    "# feed reset: zøné",
]


def _generate_tick_history(rng: random.Random) -> list[tuple]:
    rows = []
    for pair in PAIRS:
        level = rng.randrange(1024, 4096)
        day = datetime(2018, 4, 25)
        while (day := day + timedelta(days=1)) < datetime(2020, 10, 20):
            if pair != "XXXYYY":
                level += round(rng.gauss(0, 24 if day.year == 2019 else 6))
                level = max(level, 256)
            skip_month = (day.month + len(pair) + ord(pair[0])) % 11 == 0
            if rng.random() < (0.9 if day.day == 1 else 0.2) and not skip_month:
                for _ in range(rng.randint(1, 3)):
                    timestamp = day + timedelta(
                        hours=rng.randrange(24), minutes=rng.randrange(3)
                    )
                    spread = 1 if pair == "XXXYYY" else rng.randrange(4)
                    rows.append(
                        tick(pair, timestamp, level / 1024, (level + spread) / 1024)
                    )
    return rows


def _generate_tick_bursts(rng: random.Random) -> list[tuple]:
    rows = []
    for pair in BUSY_PAIRS:
        level, spread = 2048, 1
        for timestamp in _BOUNDARY_TIMES:
            for _ in range(70):
                gap_ms = rng.choices(
                    [0, 1, 1000, 5000, 60_000, 300_000], [4, 1, 6, 6, 3, 1]
                )[0]
                timestamp += timedelta(milliseconds=gap_ms)
                if rng.random() < 0.4:
                    level = level + rng.randint(-6, 6)
                    spread = rng.randrange(3)
                bid = level + (rng.choice([-40, 40]) if rng.random() < 0.05 else 0)
                rows.append(tick(pair, timestamp, bid / 1024, (bid + spread) / 1024))
    return rows


def _generate_ticks(rng: random.Random) -> list[tuple]:
    rows = _generate_tick_history(rng) + _generate_tick_bursts(rng)
    for pair, ym, time, bid, ask in rng.sample(rows, 120):
        rows += [
            (pair, ym, time, bid, ask),
            (pair, "202010", time, bid, ask),
            (pair, ym, rng.choice(_BAD_TIMES), bid, ask),
            rng.choice(
                [
                    (pair, ym, time, rng.choice(_BAD_PRICES), ask),
                    (pair, ym, time, bid, rng.choice(_BAD_PRICES)),
                    (pair, ym, time, ask + 0.25, bid),
                ]
            ),
        ]
    rows += [tick("AAAVEL", _BOUNDARY_TIMES[1], 2.0, 2.0)] * 2_000
    rows += [
        ("VELDDD", "202003", None, None, None),
        ("VELDDD", "201805", "20180501 100000000", 0.0, 0.0),
        ("VELDDD", "202009", "20200901 100000000", 1.0, None),
        ("VEL", "20203", "20200302 100000000", 1.0, 1.5),
        ("", "", "20200302 100000000", 1.0, 1.5),
        tick("OLDVEL", "1969-12-31 23:59:59.999", 1.0, 1.5),
        tick("OLDVEL", "1970-01-01 00:00:00.001", 1.25, 1.5),
    ]
    rng.shuffle(rows)
    return rows


def _generate_tick_files(
    rng: random.Random, ticks: list[tuple]
) -> dict[str, list[str]]:
    files = {}
    for pair, ym, time, bid, ask in sorted(set(ticks), key=str):
        has_finite_prices = all(
            price is not None and math.isfinite(price) for price in (bid, ask)
        )
        if (
            ym in ("201805", "202003", "202009")
            and pair.isalpha()
            and has_finite_prices
        ):
            if '"' not in (time or ""):
                files.setdefault(csv_name(pair, ym), []).append(
                    f"{time or ''},{bid},{ask},0"
                )
    for lines in files.values():
        for line in rng.sample(_MALFORMED_LINES, 6) + rng.choices(lines, k=3):
            lines.insert(rng.randrange(len(lines) + 1), line)
    malformed_files = [
        csv_name("AAAVEL", "20203"),
        csv_name("AAAVEL", "200912"),
        "copy of ticks.csv",
    ]
    return (
        files
        | dict.fromkeys(malformed_files, _MALFORMED_LINES)
        | {csv_name("AAAVEL", "201001"): ["", " "]}
    )


def _generate_archives(rng: random.Random, files: dict[str, list[str]]) -> list[tuple]:
    downloads = []
    for name, lines in files.items():
        archive_name = zip_name(name[10:16], name[19:25])
        complete_archive = make_zip(
            {name: "\r\n".join(lines) + "\r\n", "readme.csv": "no,ticks,here"}
        )
        downloads += [(archive_name, complete_archive)] * rng.randint(1, 2)
        edge_case_archive = rng.choice(
            [
                make_zip({name: "\n".join(lines[::2])}),
                make_zip({name: "", "notes.txt": "empty month"}),
                make_zip(
                    {name: lines[0], csv_name("VELCCC", "201101"): "20110103 1,2,3"}
                ),
                make_zip({f"nested/{name}": "\n".join(lines)}),
                make_zip_with_bad_checksum({name: "\n".join(lines)}),
                complete_archive[:-30],
                b"<html>Too many requests</html>",
                b"",
            ]
        )
        downloads.append(
            (rng.choice([archive_name, archive_name, "retry.zip"]), edge_case_archive)
        )
    rng.shuffle(downloads)
    return [
        (download_id, name, datetime(2020, 11, rng.randint(1, 2)), content)
        for download_id, (name, content) in enumerate(downloads)
    ]


def _generate_rates(rng: random.Random, locations: list[str | None]) -> list[tuple]:
    months = [
        f"{year}-{month:02d}" for year in range(2017, 2021) for month in range(1, 13)
    ]
    periods = [
        *months[:-2],
        "2020-Q3",
        "2020",
        "2020-13",
        "2020-9",
        "2021-01-01",
        " 2021-01",
        None,
    ]
    values = [None, math.nan, math.inf, *(eighths / 8 for eighths in range(-4, 24))]
    return [
        (location, "RATE", "ALL", "PCT", "M", period, rng.choice(values), "B,E")
        for location in locations
        for period in (periods[20:30] if location == "DDL" else periods)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    ]


def _format_rate_line(row: tuple) -> str:
    fields = (f'"{field}"' if isinstance(field, str) else field for field in row)
    return ",".join("" if field is None else str(field) for field in fields)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return rows_with_ids + rng.choices(rows_with_ids, k=len(rows) // 5)


def generate_datasets(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows for every dataset, keyed by dataset name."""
    rng = random.Random(seed)
    ticks = _generate_ticks(rng)
    files = _generate_tick_files(rng, ticks)
    countries = [*(country for _, country, _ in CURRENCIES), "vld", None]
    pairs = [*BUSY_PAIRS, *PAIRS, "VELDDD", "NIXVEL", "AAAVEL ", "VEL", "", None]

    def sample_date() -> date:
        return date(2018, 4, 1) + timedelta(days=rng.randrange(950))

    def sample_timestamp() -> datetime | None:
        near_boundary = rng.choice(_BOUNDARY_TIMES) + timedelta(
            hours=rng.choice([0, 0, 0, -1, 1, 72]),
            seconds=rng.randrange(-60, 240, 5),
            microseconds=rng.choice([0, 0, 0, 1, 999]),
        )
        random_midnight = datetime.combine(sample_date(), datetime.min.time())
        return rng.choices([near_boundary, random_midnight, None], [12, 6, 1])[0]

    release_rows = _generate_rates(
        rng, ["AAL", "UNI", "BBL", "VLD", "NEW", "VLD ", None]
    )
    rate_lines = [
        '\ufeff"AREA","SERIES","TOPIC","UNIT","FREQ","PERIOD","Obs","Flags"',
        *(
            _format_rate_line(row).replace("nan", "..").replace("inf", "n/a")
            for row in release_rows
        ),
        "",
        "  ",
        '"VLD","RATE"',
        '"VLD","RATE","ALL","PCT","M","2016-01",1.5,,"a long, extra field"',
    ]
    probes = [
        (
            rng.choice(pairs),
            rng.choice(countries),
            sample_timestamp(),
            rng.choice([2.5, -4, 0, None]),
        )
        for _ in range(600)
    ]
    chart_requests = [
        (
            sample_timestamp() or datetime(2020, 8, 31),
            rng.choice([None, *(rng.choices(pairs, k=size) for size in (0, 1, 2, 30))]),
            rng.choice(["6M", "1Y", "3Y", "5Y", "10Y", "All", "1y", None]),
        )
        for _ in range(80)
    ]
    map_requests = [
        (
            rng.choice(countries),
            *rng.choices([sample_date().replace(day=1), sample_date(), None], k=2),
        )
        for _ in range(150)
    ]
    events = [
        (sample_timestamp(), rng.choice(countries), "vote", "made up")
        for _ in range(80)
    ]
    return {
        "ticks": ticks,
        "tick_lines": [
            (index * 9_000, name, line)
            for index, (name, line) in enumerate(
                (name, line) for name, lines in files.items() for line in lines
            )
        ],
        "tick_archives": _generate_archives(rng, files),
        "raw_rates": _generate_rates(
            rng, ["AAL", "UNI", "BBL", "CCL", "DDL", "VLD", "vld", "", None]
        ),
        "rate_lines": list(enumerate(rate_lines, start=5)),
        "pair_catalog": [
            (pair,) for pair in [*BUSY_PAIRS, "AAAVEL", "aaavel", "NIXVEL", "", None]
        ],
        "currencies": CURRENCIES,
        "world_events": _add_duplicates(rng, events),
        "price_probes": _add_duplicates(rng, probes),
        "chart_requests": _add_duplicates(rng, chart_requests),
        "map_requests": _add_duplicates(rng, map_requests),
    }


def write(data_dir: Path, datasets: dict[str, list[tuple]]) -> str:
    """Write each dataset to `data_dir` as Parquet; missing datasets become empty tables."""
    for name, schema in schemas.DATASETS.items():
        pq.write_table(
            make_arrow_table(schema, datasets.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
