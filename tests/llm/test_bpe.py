import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm import bpe, queries
from quotemill.llm.queries import tokenizer_path
from quotemill.llm.subwords import SubwordEncoder, read_vocabulary
from quotemill.llm.words import split_words
from tests.builders import collect_row_counts
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    encode_token_ids,
    tokenizer,
)


def decoded(ids):
    return tokenizer().decode(ids, skip_special_tokens=False)


def byte_level_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder():
    vocabulary = read_vocabulary(tokenizer_path())
    return SubwordEncoder(vocabulary.definition, vocabulary.dtype)


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.sampled_from([" ", "\n", "\u0301", "'s", "Σ", "<|endoftext|>"])
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, parts):
    text = "".join(parts)
    ids, _ = encoder.encode_texts(split_words(pa.array([text])), end_id=1)
    assert ids.tolist() == [*encode_token_ids(text), 1]


@pytest.mark.parametrize("frequent_words", [0, 200])
def test_round_trip_matches_tokenizer_on_edge_cases(spark, frequent_words):
    encoded = bpe.encode(
        documents(spark, make_edge_case_rows()), tokenizer_path(), frequent_words
    )
    result = bpe.decode(encoded, tokenizer_path()).select(
        "doc_id", "id_bytes", "decoded"
    )
    expected = [
        (doc_id, encode_token_ids(text)) for doc_id, text in make_edge_case_rows()
    ]
    assert collect_row_counts(result) == Counter(
        (doc_id, np.array(ids, "<u4").tobytes(), decoded(ids))
        for doc_id, ids in expected
    )


def test_decode_skips_unknown_ids_and_preserves_other_columns_without_shuffle(spark):
    long_sequence = encode_token_ids(generate_text(1, 50)) * 4_000
    rows = [
        ([320, None, 10**6, -1, 321], None, "x"),
        (None, 2, "x"),
        ([], 3, "x"),
        (long_sequence, 4, "x"),
    ]
    encoded = spark.createDataFrame(rows, "ids array<int>, row int, decoded string")
    result = bpe.decode(encoded.coalesce(1), tokenizer_path())
    assert "Exchange hashpartitioning" not in get_physical_plan(result)
    assert collect_row_counts(result) == Counter(
        [(None, decoded([320, 321])), (2, ""), (3, ""), (4, decoded(long_sequence))]
    )


def test_decode_uses_tokenizer_decoder(spark):
    text = "Grüße,  world\n"
    ids = Tokenizer.from_file(byte_level_path()).encode(text).ids
    encoded = spark.createDataFrame([(ids,)], "ids array<int>")
    assert collect_row_counts(bpe.decode(encoded, byte_level_path())) == Counter(
        [(text,)]
    )


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        read_vocabulary(byte_level_path())


def test_empty_input_returns_no_rows(spark):
    encoded = bpe.encode(documents(spark, []), tokenizer_path())
    assert bpe.decode(encoded, tokenizer_path()).collect() == []


def test_query_returns_expected_digests(spark, sample_dir):
    expected = Counter()
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = encode_token_ids(row["text"])
        payloads = np.array(ids, "<u4").tobytes(), decoded(ids).encode()
        expected[
            row["doc_id"], len(ids), *(hashlib.sha256(x).hexdigest() for x in payloads)
        ] += 1
    assert collect_row_counts(queries.bpe_round_trip(spark, sample_dir)) == expected
