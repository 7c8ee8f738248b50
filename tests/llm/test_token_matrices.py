from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from quotemill.llm import queries
from quotemill.llm.queries import tokenizer_path
from quotemill.llm.token_matrices import (
    as_matrix,
    best_fit_decreasing,
    read_sequences,
    write_token_matrices,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    encode_token_ids,
)


@given(st.sampled_from([1, 7, 15, 16]), st.data())
def test_best_fit_decreasing_matches_linear_scan(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=40))
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + length)
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(index for members in bins for index in members) == [
        *range(len(lengths))
    ]
    assert sorted(
        sum(lengths[index] for index in members) for members in bins
    ) == sorted(loads)


def test_edge_cases_round_trip_losslessly(spark, tmp_path):
    rows = make_edge_case_rows() + [(n, generate_text(n, n % 40)) for n in range(200)]
    path = str(tmp_path / "matrices")
    write_token_matrices(
        documents(spark, rows), path, tokenizer_path(), 64, 1, 7, pool_bytes=9_000
    )

    sequences = {row.sequence_id: row for row in read_sequences(spark, path).collect()}
    actual = Counter()
    for matrix in pq.read_table(path).to_pylist():
        ids_and_positions = zip(
            as_matrix(matrix, "input_ids"),
            as_matrix(matrix, "position_ids"),
            strict=True,
        )
        for sequence_id, (ids, positions) in enumerate(
            ids_and_positions, matrix["first_sequence_id"]
        ):
            row = sequences.pop(sequence_id)
            assert (row.input_ids, row.position_ids) == (
                ids.tobytes(),
                positions.tobytes(),
            )
            assert (ids[row.n_tokens :] == 7).all()
            for doc_id, start, (a, b) in zip(
                row.doc_ids, row.doc_starts, pairwise(row.cu_seqlens)
            ):
                assert positions[a:b].tolist() == [*range(b - a)]
                actual[doc_id, start, *ids[a:b].tolist()] += 1
    assert not sequences
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 64])
        for doc_id, ids in [
            (doc_id, [*encode_token_ids(text), 1]) for doc_id, text in rows
        ]
        for start in range(0, len(ids), 64)
    )


def test_writes_empty_input_and_rejects_existing_path(spark, tmp_path):
    args = documents(spark, []), str(tmp_path / "matrices"), tokenizer_path(), 64, 1, 0
    write_token_matrices(*args)
    assert read_sequences(spark, args[1]).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_matrices(*args)


def test_query_padding_is_below_two_percent(spark, sample_dir):
    lengths = [
        row.n_tokens
        for row in queries.packed_token_matrices(spark, sample_dir).collect()
    ]
    assert 0.98 * 2048 < np.mean(lengths) <= max(lengths) == 2048
