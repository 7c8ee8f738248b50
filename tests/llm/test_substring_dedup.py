import random
from collections import Counter

import pyarrow as pa
import pytest

from quotemill.llm import queries
from quotemill.llm.substring_dedup import find_long_factors, remove_repeated_passages
from tests.comparison import assert_same_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    run_reference_sql,
    words_of,
)


def brute_force_dedup(rows, width):
    """Yield `(doc_id, n_words, n_removed, *remaining_words)` for each row."""

    def iter_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window in iter_windows(words_of(text)):
            min_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words, removed_indices = words_of(text), set()
        for start, window in iter_windows(words):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed_indices.update(range(start, start + width))
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), *remaining_words


def make_overlapping_texts(width):
    """Generate texts with shared passages, including lengths just below and above `width`."""
    rng = random.Random(width)
    texts = [generate_text(9006, 1_500).split()]
    for seed in range(60):
        words = []
        for _ in range(rng.randint(1, 8)):
            source = rng.choice(texts)
            length = rng.choice([width - 1, width, width + 1, 3 * width, 700])
            words += source[rng.randrange(len(source)) :][:length]
            words += generate_text(seed, rng.choice([0, 0, 1])).split()
        texts.append(words or ["empty"])
    return [*zip(rng.sample(range(1000), len(texts)), map(" ".join, texts))]


@pytest.mark.parametrize("width", [3, 50])
def test_substring_dedup_matches_brute_force(spark, width):
    hot_key_rows = [
        (
            2000 + n,
            f"{generate_text(n, 5)} {generate_text(77, 60)} {generate_text(-n, 5)}",
        )
        for n in range(250)
    ]
    rows = (
        make_edge_case_rows()
        + make_overlapping_texts(width)
        + hot_key_rows
        + [(9500, "again " * 60)]
    )
    actual = remove_repeated_passages(documents(spark, rows), width).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, *words_of(row.text)) for row in actual
    ) == Counter(brute_force_dedup(rows, width))
    assert {(row.doc_id, row.text) for row in actual if not row.n_removed} <= set(rows)
    assert {(row["spans"], row["row"], row["dotted.name"]) for row in actual} == {
        ("extra",) * 3
    }


def test_preserves_whitespace_between_remaining_words(spark):
    rows = [(1, "a b c"), (2, " x\n\ny a\tb  c z\tz\na b c\n"), (3, "A b c")]
    actual = (
        remove_repeated_passages(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == ["a b c", " x\n\ny z\tz", "A b c"]
    assert actual[1].removed_spans == [(2, 5), (7, 10)]


def test_finds_match_across_factor_boundary():
    targets = pa.array(["a b c d e x", "a b c d e x"])
    references = pa.array([["a b c", "q a b c d", "c d e"], ["a b", "c d"]])
    assert [*find_long_factors(targets, references, 3)] == [(0, 0, 4), (0, 2, 3)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        queries.repeated_passages(spark, sample_dir).toArrow(),
        run_reference_sql(sample_dir, "documents", queries.REPEATED_PASSAGES_SQL),
    )
