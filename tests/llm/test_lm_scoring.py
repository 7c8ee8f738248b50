import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm.attention import NetworkConfig, AttentionNetwork
from quotemill.llm.lm_scoring import score_documents
from quotemill.llm.queries import RANK_FILE, tokenizer_path
from tests.llm.corpus import ascii_lower, documents, make_edge_case_rows, words_of

TINY_ARCHITECTURE = NetworkConfig(
    stride=3, width=4, hidden=6, classes=3, own_symbols=6, shared_symbols=2
)
COUNTS = np.array([50, 0, 9, 30, 1, 2, 0, 14, 3, 5.0])


@pytest.fixture
def model():
    network = AttentionNetwork(COUNTS, TINY_ARCHITECTURE)
    return network, np.random.default_rng(0).normal(0, 0.7, network.size)


def compute_log_probabilities(model, *sequences):
    network, weights = model
    offsets = np.cumsum([0, *map(len, sequences)])
    return network.score(weights, np.concatenate(sequences), offsets)


@pytest.mark.parametrize("before", [[], [3, 1], [0, 2, 3, 7, 8, 4, 4]])
def test_next_token_probabilities_sum_to_one(model, before):
    log_probs = [
        compute_log_probabilities(model, [*before, token])[-1]
        for token in range(len(COUNTS))
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_token_score_depends_only_on_preceding_context_window(model):
    token_ids = [0, 2, 3, 7, 8, 4, 0, 3, 2, 7, 0, 9]
    scores = compute_log_probabilities(model, token_ids)
    batched_scores = compute_log_probabilities(model, [3, 3, 9], token_ids, [7, 9])
    assert batched_scores[3:-2] == pytest.approx(scores)
    perturbed_scores = compute_log_probabilities(
        model, [*token_ids[:3], 0, *token_ids[4:]]
    )
    assert np.flatnonzero(
        ~np.isclose(perturbed_scores, scores, rtol=1e-9)
    ).tolist() == [3, 4, 5, 6, 7, 8]


def test_gradient_matches_finite_differences(model):
    network, weights = model
    windows = network.windows(
        np.array([0, 2, 3, 1, 8, 4, 0, 9, 7, 9]), np.array([0, 8, 10])
    )
    gradient = np.zeros(network.size)
    network.predict(weights, windows, gradient)
    central_differences = [
        (
            network.predict(weights - step, windows)
            - network.predict(weights + step, windows)
        ).sum()
        for step in 1e-6 * np.eye(network.size)
    ]
    np.testing.assert_allclose(
        gradient, np.array(central_differences) / 2e-6, atol=1e-6
    )


def collect_scores(spark, rows, held_out):
    return score_documents(
        documents(spark, rows), held_out, tokenizer_path(RANK_FILE)
    ).collect()


def test_unigram_baseline_is_exact_and_model_learns_word_order(spark):
    rng = random.Random(0)
    phrases = ["The cat sat down.", "A dog ran off.", "We eat ripe figs."]
    ordered_texts = [" ".join(rng.choices(phrases, k=60)) for _ in range(200)]
    rows = make_edge_case_rows() + [*enumerate(ordered_texts)]
    rows += [(1001, " ".join(rng.sample(ordered_texts[1].split(), 240)))]
    scores = collect_scores(spark, rows, held_out=F.col("doc_id") % 5 == 1)

    tokenized_docs = [
        (doc_id, [*words_of(ascii_lower(text)), None]) for doc_id, text in rows
    ]
    held_out = {doc_id for doc_id, _ in rows if doc_id and doc_id % 5 == 1}
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id not in held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert Counter((*row[:5], round(row.base_score, 5)) for row in scores) == Counter(
        (
            doc_id,
            doc_id in held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            round(
                sum(
                    math.log10((counts[token] + 0.5) / smoothed_total)
                    for token in tokens
                ),
                5,
            ),
        )
        for doc_id, tokens in tokenized_docs
    )
    assert all(-math.inf < row.score < 0 for row in scores)
    by_id = {row.doc_id: row for row in scores}
    assert by_id[1].score > 0.5 * by_id[1].base_score > by_id[1001].score


@pytest.mark.parametrize("rows", [[], [(1, "all is held out")]])
def test_handles_empty_training_set(spark, rows):
    scores = collect_scores(spark, rows, held_out=F.lit(True))
    assert len(scores) == len(rows)
    assert all(
        (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0) for row in scores
    )
    assert all(
        row.score / row.n_subwords == pytest.approx(-4.7, abs=0.2) for row in scores
    )
