"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotemill.llm.queries import tokenizer_path
from tests.builders import make_df

SYLLABLES = (
    "ba be bo da de di fa fe ka ke ko la le li na ne no pa pe ra re ri va ve vé".split()
)
LARGEST_ID = 2**63 - 1

# Column names that the operators also use, included to test for collisions.
CONFLICTING_COLUMNS = (
    "text_hash row uses salt ids word start spans score kept label n_words fingerprint host "
    "other_id others round"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, duplicates, and extreme or reused IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "One"),
        (9005, " ÉCOLE e\u0301cole ΟΔΟΣ İ it's 12,5 a\u00a0b\u2003c\x1cd\x00"),
        (9014, "😀 漢字<|endoftext|>x\n"),
        (9006, generate_text(9006, 12_000)),
        (9007, "long" * 3_000),
        (9008, "again " * 700),
        *[(9009, generate_text(9009, 70))] * 3,
        (9010, generate_text(9010, 60)),
        (9010, generate_text(9011, 60)),
        (None, generate_text(9012, 60)),
        (None, generate_text(9010, 60)),
        (None, None),
        (LARGEST_ID, generate_text(9013, 55)),
        (-LARGEST_ID - 1, generate_text(9013, 55)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a `(doc_id, text)` DataFrame with extra columns to expose column name collisions."""
    extra_cols = [
        F.lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    ]
    docs = make_df(spark, "doc_id BIGINT, text STRING", rows).repartition(
        num_partitions
    )
    return docs.select("*", *extra_cols)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


def encode_token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def run_reference_sql(data_dir: str, table: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(sql).to_arrow_table()
