import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import queries, string_kernel
from quotemill.llm.string_kernel import Landmarks, split_sentences
from quotemill.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.builders import make_df
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)

# The abusive texts below are synthetic test data.
INSULTS = ["idiot", "moron", "worthless", "stupid"]
LABELS_SCHEMA = "doc_id BIGINT, label INT"


def subsequences(word):
    padded, weights = f"<{word}>", Counter()
    for a, b, c in combinations(range(len(padded)), 3):
        if c - a - 2 <= string_kernel.MAX_SKIPPED:
            weights[padded[a] + padded[b] + padded[c]] += string_kernel.DECAY ** (
                c - a - 2
            )
    return {
        key: value / math.hypot(*weights.values()) for key, value in weights.items()
    }


def test_kernel_matches_subsequence_enumeration():
    words = [
        "idiot",
        "idxiot",
        "banana",
        "bandana",
        "a",
        "éléphant",
        "漢字",
        "aaaaaaaa",
        "",
    ]
    features = [*map(subsequences, words)]
    cosines = [
        [sum(a[key] * b.get(key, 0) for key in a) for b in features] for a in features
    ]
    expected = np.array(cosines) ** string_kernel.DEGREE
    np.testing.assert_allclose(Landmarks(words).kernel(words), expected, atol=1e-6)


def test_nystrom_features_reproduce_kernel_against_landmarks():
    landmarks = Landmarks(INSULTS)
    other_words = ["idiots", "morons", "table"]
    landmark_features, other_features = (
        landmarks.kernel(words) @ landmarks.whitening()
        for words in (INSULTS, other_words)
    )
    np.testing.assert_allclose(
        other_features @ landmark_features.T, landmarks.kernel(other_words), atol=1e-5
    )


def test_split_sentences_returns_normalized_word_sets():
    sentences = split_sentences(pa.array(["No, NO! It's a b c", "", "d e f*g"]))
    word_sets = [
        {*sentences.words.take(sentences.codes[a:b]).to_pylist()}
        for a, b in pairwise(sentences.offsets)
    ]
    assert word_sets == [{"no"}, {"its", "a", "b", "c", "abc"}, {"d", "e", "fg"}]
    assert sentences.text_offsets.tolist() == [0, 2, 2, 3]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = make_edge_case_rows()
    labels = [(9001, 1), (9007, 0), (None, 1), (3, None)]
    for doc_id in range(300):
        insult = rng.choice(INSULTS) if doc_id % 5 == 0 else ""
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 25)} {insult} {generate_text(-doc_id - 1000, 25)}",
            )
        )
        labels.append((doc_id, int(bool(insult))))
    return fit_toxicity_model(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels * 2)
    )


def test_detects_obfuscated_insults_at_any_position_without_flagging_edge_cases(
    spark, model
):
    variants = [
        "IDIOT!",
        "i.d.i.o.t",
        "m o r o n",
        "stu\u200bpid",
        "worthxless",
        "stuupid",
        "morron",
    ]
    toxic_rows = [
        (-n, f"{generate_text(n, 30)} {variant} {generate_text(n + 50, 9)}")
        for n, variant in enumerate(variants, 1)
    ]
    toxic_rows += [(-99, f"{generate_text(99, 20_000)} moron")]
    benign_rows = make_edge_case_rows() + [
        (n, generate_text(n, 80)) for n in range(1000, 1050)
    ]
    scored = score_toxicity(documents(spark, toxic_rows + benign_rows), model).collect()
    assert all(0 < row.score < 1 for row in scored)
    assert Counter((row.doc_id, row.score >= 0.5) for row in scored) == Counter(
        [(doc_id, True) for doc_id, _ in toxic_rows]
        + [(doc_id, False) for doc_id, _ in benign_rows]
    )


def test_handles_empty_labels_and_documents(spark):
    untrained_model = fit_toxicity_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []
    scored = score_toxicity(
        documents(spark, [(1, "idiot"), (2, None)]), untrained_model
    ).collect()
    assert [row.score < 0.5 for row in scored] == [True, True]


def test_query_is_accurate_on_held_out_labels(spark, larger_dir):
    labels = queries.read_table(spark, larger_dir, "labels")
    predictions = (
        queries.toxicity_scores(spark, larger_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = collect_multiset(predictions, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )
