"""Toxicity classification using an SVM with a Nystroem-approximated subsequence kernel.

The SVM is trained on sentences, with labels derived from their documents. Sentences in a clean
document are negatives. Sentences in a toxic document are positives if they contain its most
predictive words: those whose stems are least likely to occur in toxic documents by chance. Hard
negative mining then adds the clean sentences that the model scores as most toxic. A document's
score is determined by its highest-scoring sentences.
"""

import math
import random
import string
from collections import Counter
from collections.abc import Callable
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import arrays, linear
from quotemill.llm.arrays import Batches
from quotemill.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    get_labelled_texts,
    sample_labels,
)
from quotemill.llm.jobs import cache_per_worker, temporary
from quotemill.llm.string_kernel import Landmarks, Sentences, split_sentences
from quotemill.llm.words import WordCache

WordScorer = Callable[[pa.Array], np.ndarray]

# Words with more characters than this are dropped from training sentences.
_MAX_WORD_LENGTH = 40
_STEM_LENGTHS = (4, 5, 6, 7, _MAX_WORD_LENGTH)
_MAX_PREDICTIVE_STEMS = 20_000
_TOXIC_SENTENCES_PER_TEXT = 4
_MINING_ROUNDS = 2
_COST = 10.0
_OBFUSCATED_COST = 1.0


class ToxicityModel(NamedTuple):
    """A fitted SVM whose margin is `kernel(sentence, landmarks) @ coefficients + bias`.

    `calibration` adjusts the logistic mapping from a text's two highest margins to its score.
    """

    landmarks: list[str]
    coefficients: np.ndarray
    bias: float
    calibration: np.ndarray


class _TrainingExample(NamedTuple):
    """A labelled training sentence, with its most predictive word first."""

    label: int
    words: tuple[str, ...]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8_000, n_landmarks: int = 384
) -> ToxicityModel:
    """Fit a model on at most `max_rows` rows of `labels` (`doc_id`, `label`; 1 means toxic).

    Toxic rows are capped at a quarter of `max_rows`, and null labels are ignored. If either class
    has no examples, the returned model classifies every text as clean.
    """
    is_toxic = F.col("label").cast("int") == 1
    sampled_labels = sample_labels(labels.filter(is_toxic), max_rows // 4).unionByName(
        sample_labels(labels.filter(~is_toxic), max_rows - max_rows // 4)
    )
    spark = docs.sparkSession
    with temporary(get_labelled_texts(docs, sampled_labels)) as sample:
        examples = _mine_training_sentences(
            sample, partial(_score_words_by_stem, _select_predictive_stems(sample)), 0.0
        )
        if {example.label for example in examples} != {0, 1}:
            return ToxicityModel([], np.zeros(0, np.float32), -1.0, np.zeros(3))
        toxic_words = _most_common_top_words(
            [e for e in examples if e.label], n_landmarks * 2 // 3
        )
        model, hard_negatives = _fit_svm(examples, toxic_words), []
        for _ in range(_MINING_ROUNDS):
            clean_docs = sample.filter(F.col("label") == 0)
            hard_negatives += _mine_training_sentences(
                clean_docs, _build_margin_scorer(spark, model), -0.8 - model.bias
            )
            hard_negative_words = _most_common_top_words(
                hard_negatives, n_landmarks - len(toxic_words)
            )
            model = _fit_svm(
                sorted({*examples, *hard_negatives}),
                sorted({*toxic_words, *hard_negative_words}),
            )
        return model._replace(calibration=_calibrate(sample, model))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `text_hash` and the toxicity probability `score` for each row.

    The score depends only on the text, so duplicate rows get the same score. A text with no words
    scores the same as one containing only clean sentences.
    """
    margin_scorer = _build_margin_scorer(docs.sparkSession, model)

    def score_batches(batches: Batches) -> Batches:
        for chunk in arrays.split_batches(batches, "text"):
            margins = _top_sentence_margins(chunk["text"], margin_scorer, model.bias)
            scores = linear.sigmoid(
                _uncalibrated_log_odds(margins) + margins @ model.calibration
            )
            yield chunk.select(DOC_KEY).append_column("score", pa.array(scores))

    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    return texts.mapInArrow(score_batches, f"{DOC_KEY_SCHEMA}, score double")


def _extract_stems(words: pa.Array) -> list[pa.Array]:
    terminated_words = pc.binary_join_element_wise(words, ">", "")
    return [
        pc.utf8_slice_codeunits(terminated_words, 0, length) for length in _STEM_LENGTHS
    ]


def _count_stems(batches: Batches) -> Batches:
    for chunk in arrays.split_batches(batches, "text", arrays.CHUNK_BYTES // 2):
        sentences = split_sentences(chunk["text"])
        stems = pa.concat_arrays(_extract_stems(sentences.words)).dictionary_encode()
        stem_codes = arrays.to_numpy(stems.indices).reshape(
            len(_STEM_LENGTHS), len(sentences.words)
        )
        rows = arrays.offsets_to_row_indices(sentences.offsets[sentences.text_offsets])
        pairs = np.sort(rows << 32 | stem_codes[:, sentences.codes], axis=None)
        rows, codes = np.divmod(pairs[arrays.run_start_mask(pairs)], 1 << 32)
        toxic_hits = codes[arrays.to_numpy(chunk["label"])[rows] == 1]
        doc_counts, toxic_hits = (
            np.bincount(x, minlength=len(stems.dictionary)) for x in (codes, toxic_hits)
        )
        yield pa.record_batch(
            {"stem": stems.dictionary, "texts": doc_counts, "toxic": toxic_hits}
        )


def _select_predictive_stems(sample: DataFrame) -> pa.Table:
    """Return the stems most predictive of toxicity, ranked by log-likelihood ratio.

    The ratio compares the hypothesis that a text containing the stem is ten times less likely to
    be clean against the base rate.
    """
    n_docs, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    base_rate = (n_toxic + 0.5) / (n_docs + 1)
    toxic_weight = math.log((0.9 + 0.1 * base_rate) / base_rate)
    clean_weight = math.log(0.1)
    log_odds = (
        F.sum("toxic") * toxic_weight + (F.sum("texts") - F.sum("toxic")) * clean_weight
    )
    counts = sample.mapInArrow(_count_stems, "stem string, texts long, toxic long")
    stems = counts.groupBy("stem").agg(log_odds.alias("odds")).filter(F.col("odds") > 0)
    return stems.orderBy(F.desc("odds"), "stem").limit(_MAX_PREDICTIVE_STEMS).toArrow()


def _score_words_by_stem(stems: pa.Table, words: pa.Array) -> np.ndarray:
    """Score each word by its best stem, sharpened so a sentence's sum approximates its maximum."""
    stem_indices = [
        pc.index_in(word_stems, stems["stem"]) for word_stems in _extract_stems(words)
    ]
    log_odds = [stems["odds"].take(indices).fill_null(0) for indices in stem_indices]
    return (np.max(log_odds, axis=0) + 0.01) ** 4


def _mine_training_sentences(
    sample: DataFrame, word_scorer: WordScorer, threshold: float
) -> list[_TrainingExample]:
    """Select each text's top-scoring sentence, plus similarly scored ones for toxic texts.

    Only sentences whose summed word scores exceed `threshold` are included.
    """

    def select_sentences(batches: Batches) -> Batches:
        for chunk in arrays.split_batches(batches, "text"):
            sentences, labels = split_sentences(chunk["text"]), arrays.to_numpy(
                chunk["label"]
            )
            word_scores = word_scorer(sentences.words)
            scores = arrays.row_sums(
                word_scores[sentences.codes], sentences.offsets
            ).astype(np.float32)
            rows = arrays.offsets_to_row_indices(sentences.text_offsets)
            ranks = arrays.row_ranks(scores, sentences.text_offsets)
            max_scores = np.zeros(len(chunk))
            max_scores[rows[ranks == 0]] = scores[ranks == 0]
            is_near_max = (ranks < _TOXIC_SENTENCES_PER_TEXT * labels[rows]) & (
                scores >= max_scores[rows] / 8
            )
            selected = np.flatnonzero(
                ((ranks == 0) | is_near_max) & (scores > threshold)
            )
            words = [
                _rank_words_by_score(sentences, index, word_scores)
                for index in selected
            ]
            yield pa.record_batch(
                {
                    "label": labels[rows[selected]],
                    "words": pa.array(words, pa.list_(pa.string())),
                }
            )

    records = (
        sample.mapInArrow(select_sentences, "label int, words array<string>")
        .toArrow()
        .to_pylist()
    )
    return sorted(
        _TrainingExample(row["label"], tuple(row["words"]))
        for row in records
        if row["words"]
    )


def _rank_words_by_score(
    sentences: Sentences, sentence_idx: int, scores: np.ndarray
) -> list[str]:
    codes = sentences.codes[
        sentences.offsets[sentence_idx] : sentences.offsets[sentence_idx + 1]
    ]
    ranked = sorted((-scores[code], sentences.words[code].as_py()) for code in codes)
    return [word for _, word in ranked if 0 < len(word) <= _MAX_WORD_LENGTH]


def _most_common_top_words(examples: list[_TrainingExample], limit: int) -> list[str]:
    return [
        word for word, _ in Counter(e.words[0] for e in examples).most_common(limit)
    ]


def _obfuscate_example(
    example: _TrainingExample, rng: random.Random
) -> _TrainingExample:
    """Return a toxic example with a random letter inserted into its most predictive word."""
    word, *other_words = example.words
    pos = rng.randint(1, len(word))
    return _TrainingExample(
        1, (word[:pos] + rng.choice(string.ascii_lowercase) + word[pos:], *other_words)
    )


def _fit_svm(
    examples: list[_TrainingExample], landmark_words: list[str]
) -> ToxicityModel:
    rng = random.Random(0)
    obfuscated = [
        _obfuscate_example(example, rng) for example in examples if example.label
    ]
    costs = np.repeat([_COST, _OBFUSCATED_COST], [len(examples), len(obfuscated)])
    examples = examples + obfuscated

    landmarks = Landmarks(landmark_words)
    whitening = landmarks.whitening()
    features = np.ones((len(examples), len(landmark_words) + 1), np.float32)
    for rows in batched(range(len(examples)), 1_000):
        words = sorted({word for row in rows for word in examples[row].words})
        kernel_by_word = dict(zip(words, landmarks.kernel(words)))
        kernel_sums = np.array(
            [sum(map(kernel_by_word.get, examples[row].words)) for row in rows]
        )
        features[rows, :-1] = kernel_sums @ whitening
    labels = np.array([example.label for example in examples])
    weights = linear.fit_linear(features, labels, linear.squared_hinge, costs)
    coefficients = (whitening @ weights[:-1]).astype(np.float32)
    return ToxicityModel(landmark_words, coefficients, float(weights[-1]), np.zeros(3))


def _build_margin_scorer(spark: SparkSession, model: ToxicityModel) -> WordScorer:
    """Build a scorer for each word's contribution to the sentence margin, cached per worker."""

    def build_cache(words: list[str], coefficients: np.ndarray) -> WordCache:
        landmarks = Landmarks(words)
        return WordCache(
            lambda new_words: pa.array(
                landmarks.weighted_sums(arrays.to_numpy(new_words), coefficients)
            )
        )

    get_cache = cache_per_worker(
        spark, build_cache, model.landmarks, model.coefficients
    )
    return lambda words: arrays.to_numpy(get_cache()(words))


def _top_sentence_margins(
    texts: pa.Array, margin_scorer: WordScorer, bias: float
) -> np.ndarray:
    """Return each text's top two sentence margins, floored at -1 (clean), and an intercept."""
    sentences = split_sentences(texts)
    word_margins = margin_scorer(sentences.words)[sentences.codes]
    margins = arrays.row_sums(word_margins, sentences.offsets) + bias
    candidates = np.flatnonzero(margins > -1)
    offsets = candidates.searchsorted(sentences.text_offsets)
    ranks = arrays.row_ranks(margins[candidates], offsets)
    top_margins = np.full((len(texts), 2), -1.0)
    top_margins[arrays.offsets_to_row_indices(offsets)[ranks < 2], ranks[ranks < 2]] = (
        margins[candidates[ranks < 2]]
    )
    return linear.add_intercept(top_margins)


def _uncalibrated_log_odds(margins: np.ndarray) -> np.ndarray:
    """Scale the highest sentence margin into the baseline log odds for calibration."""
    return 3 * margins[:, 0]


def _calibrate(sample: DataFrame, model: ToxicityModel) -> np.ndarray:
    margin_scorer = _build_margin_scorer(sample.sparkSession, model)

    def compute_margins(batches: Batches) -> Batches:
        for chunk in arrays.split_batches(batches, "text"):
            margins = _top_sentence_margins(chunk["text"], margin_scorer, model.bias)
            yield pa.record_batch(
                {"row": [*np.column_stack([margins, chunk["label"]])]}
            )

    labelled_margins = sample.mapInArrow(
        compute_margins, "row array<double>"
    ).toArrow()["row"]
    rows = np.array(sorted(labelled_margins.to_pylist()))
    margins, labels = rows[:, :-1], rows[:, -1]
    return linear.fit_linear(
        margins, labels, linear.logistic, 1.0, _uncalibrated_log_odds(margins)
    )
