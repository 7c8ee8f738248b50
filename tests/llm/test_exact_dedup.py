import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quotemill.llm import queries
from quotemill.llm.exact_dedup import ENTRY_DTYPE, find_exact_duplicates, merge_runs
from tests.comparison import assert_same_table
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    run_reference_sql,
)


@pytest.mark.parametrize(
    ("keep", "best", "fan_in"), [("smallest", min, 2), ("largest", max, 4)]
)
def test_deduplicates_edge_cases_and_hot_key_across_merge_rounds(
    spark, keep, best, fan_in
):
    rows = make_edge_case_rows() + [
        (n, "hot" if n % 3 == 0 else f"Text {n % 170}") for n in range(900)
    ]
    rows += [(1000, "text 1"), (1001, "Text 1 ")]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = best((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for index, doc_id in enumerate(ids):
            expected[
                doc_id, keep_id, len(ids), index == ids.index(keep_id), digest
            ] += 1

    result = find_exact_duplicates(
        documents(spark, rows, 7), keep, fan_in, rows_per_node=60
    )
    assert (
        collect_multiset(
            result, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )
        == expected
    )


def test_hash_collisions_do_not_merge_distinct_texts():
    # Simulate hash collisions: three different texts share one digest.
    first_run = np.array(
        [(5, b"a", 3, False, 8, 0, 2), (5, b"b", 3, False, 1, 1, 1)], ENTRY_DTYPE
    )
    second_run = np.array(
        [(5, b"a", 3, False, 4, 2, 3), (5, b"a", 4, False, 0, 3, 1)], ENTRY_DTYPE
    )
    merged = merge_runs([first_run, second_run])[["sha256", "bytes", "rank", "copies"]]
    assert merged.tolist() == [(b"a", 3, 4, 5), (b"a", 4, 0, 1), (b"b", 3, 1, 1)]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        queries.exact_duplicate_groups(spark, sample_dir).toArrow(),
        run_reference_sql(sample_dir, "documents", queries.EXACT_DUPLICATE_GROUPS_SQL),
    )
