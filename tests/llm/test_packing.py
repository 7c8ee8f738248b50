import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.packing import find_best_fill, minimum_slack_bins, pack_sequences
from quotemill.llm.queries import tokenizer_path
from tests.builders import collect_row_counts
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    encode_token_ids,
)


def get_sequence_lengths(segments):
    """Return each sequence's length, asserting that its segments are contiguous from offset 0."""
    lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id]
        lengths[segment.sequence_id] += segment.length
    return [*lengths.values()]


def assert_lossless(segments, rows):
    actual, expected = Counter(), Counter()
    for segment in segments:
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        assert len(ids) == segment.length > 0
        actual.update(
            (segment.doc_id, segment.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, segment.start)
        )
    for doc_id, text in rows:
        ids = [*encode_token_ids(text), 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 70))
def test_best_fill_matches_brute_force_subset_sum(lengths, capacity):
    selected = find_best_fill(sorted(set(lengths)), Counter(lengths), capacity)
    subset_sums = [
        sum(subset) for size in range(10) for subset in combinations(lengths, size)
    ]
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


@given(st.lists(st.integers(1, 20), max_size=60))
def test_bins_contain_each_segment_once_within_capacity(lengths):
    bins = [*minimum_slack_bins(lengths, 20)]
    assert sorted(index for indices in bins for index in indices) == [
        *range(len(lengths))
    ]
    assert all(sum(lengths[index] for index in indices) <= 20 for indices in bins)


def test_minimum_slack_uses_fewer_bins_than_greedy_packing():
    assert len([*minimum_slack_bins([5, 4, 3, 3, 3, 2], 10)]) == 2


def test_packs_edge_cases_losslessly_across_multiple_pools(spark):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(300)
    ]
    docs = documents(spark, rows)
    segments = pack_sequences(docs, tokenizer_path(), 64, 1, pool_bytes=8_000).collect()
    assert_lossless(segments, rows)
    lengths = get_sequence_lengths(segments)
    assert max(lengths) == 64
    assert np.mean(lengths) > 63


def test_splits_equal_length_documents_without_padding_regardless_of_partitioning(
    spark,
):
    rows = [(doc_id, "a " * 39) for doc_id in range(160)]
    single_partition_result, multi_partition_result = (
        pack_sequences(documents(spark, rows, num_partitions), tokenizer_path(), 64, 1)
        for num_partitions in (1, 5)
    )
    segments = single_partition_result.collect()
    assert_lossless(segments, rows)
    assert get_sequence_lengths(segments) == [64] * 100
    assert Counter(map(tuple, segments)) == collect_row_counts(multi_partition_result)


def test_empty_input_returns_no_rows(spark):
    assert pack_sequences(documents(spark, []), tokenizer_path(), 64, 1).collect() == []


def test_query_has_valid_checksums_and_bounded_padding(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir).collect()
    token_ids_by_doc = {
        row.doc_id: np.array([*encode_token_ids(row.text), 1], "<u4") for row in docs
    }
    segments = queries.packed_sequences(spark, sample_dir).collect()
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            token_ids_by_doc[segment.doc_id][segment.start :][: segment.length]
        )
    lengths = get_sequence_lengths(segments)
    assert sum(lengths) == sum(map(len, token_ids_by_doc.values()))
    assert len(lengths) <= sum(lengths) // 2048 + 2
