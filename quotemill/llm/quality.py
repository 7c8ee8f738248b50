"""Document quality scoring with hierarchical empirical Bayes.

A classifier over surface text features gives each document its evidence, a log-likelihood ratio.
The prior it updates is the rate of good documents under the same path, shrunk toward the host
rate, which is in turn shrunk toward the corpus rate. The amount of shrinkage for sparse sites is
estimated from the between-site variance at each level.
"""

import math
import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm import arrays, linear
from quotemill.llm.arrays import Batches
from quotemill.llm.documents import (
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    get_labelled_texts,
    sample_labels,
)
from quotemill.llm.jobs import salted_join, materialize_to_parquet
from quotemill.llm.words import Words, split_words

_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_`{|}~",
    b"\n",
]
_KNOT_QUANTILES = [0.02, 0.1, 0.5, 0.9, 0.98]
# Prior rate of good documents before any labels are observed.
_DEFAULT_PRIOR_RATE = 0.9
# Prior strength, as a document pseudo-count, is clamped between 1 and this value.
_MAX_PRIOR_STRENGTH = 10_000


class QualityModel(NamedTuple):
    """A logistic model that is piecewise linear in each feature and constant beyond its knots."""

    knots: np.ndarray
    weights: np.ndarray
    base_rate: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return _piecewise_linear_basis(features, self.knots) @ self.weights


def url_host(url: Column) -> Column:
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Extract the top-level directory from a URL's path."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> QualityModel:
    """Fit the document classifier on at most `max_rows` of `labels` (`doc_id`, `label`; 1: good).

    Null labels and texts without words are ignored. Without labels, every text is presumed good.
    """

    def extract_training_rows(batches: Batches) -> Batches:
        for chunk in arrays.split_batches(batches, "text"):
            rows = np.column_stack(
                [extract_text_features(chunk["text"]), chunk["label"]]
            )
            yield pa.record_batch({"row": [*rows]}).filter(rows[:, 0] > 0)

    sample = get_labelled_texts(docs, sample_labels(labels, max_rows))
    collected = sample.mapInArrow(extract_training_rows, "row array<double>").toArrow()[
        "row"
    ]
    n_features = extract_text_features(pa.array([""])).shape[1]
    rows = np.unique(
        pc.list_flatten(collected).to_numpy().reshape(-1, n_features + 1), axis=0
    )
    features, targets = rows[:, :-1], rows[:, -1]
    knots = np.quantile(
        features if len(rows) else np.zeros((1, n_features)), _KNOT_QUANTILES, axis=0
    )
    base_rate = (targets.sum() + _DEFAULT_PRIOR_RATE) / (len(targets) + 1)
    offset = math.log(base_rate / (1 - base_rate))
    weights = linear.fit_linear(
        _piecewise_linear_basis(features, knots), targets, linear.logistic, 10.0, offset
    )
    return QualityModel(knots, weights, float(base_rate))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score the quality of each document.

    Returns `doc_id`, `score`, `kept`, `evidence`, `host_rate`, `path_rate` and `text_hash`.
    `score` is the probability that the document is good, and `kept` is `score >= threshold`. The
    two rates are leave-one-out posteriors, so a row's own evidence is not counted twice.

    A text without words scores 0, has null evidence and rates, and does not affect its site's
    rates. A null host or path forms its own group. Duplicate rows are each counted.
    """
    texts = select_keyed_texts(docs, host=F.xxhash64(host), path=F.xxhash64(path))
    schema = f"{DOC_KEY_SCHEMA}, host long, path long, evidence double"
    rows = materialize_to_parquet(
        texts.mapInArrow(partial(_with_evidence, model), schema)
    )
    rows = rows.withColumn("own", _posterior_probability(F.lit(model.base_rate)))

    key_count = F.count("*").alias("uses")
    path_aggs = [
        F.count("own").alias("path_n"),
        F.sum("own").alias("path_good"),
        key_count,
    ]
    paths = materialize_to_parquet(rows.groupBy("host", "path").agg(*path_aggs))
    host_aggs = [
        F.sum("path_n").alias("host_n"),
        F.sum("path_good").alias("host_good"),
        key_count,
    ]
    hosts = materialize_to_parquet(paths.groupBy("host").agg(*host_aggs))
    sites = salted_join(
        paths.withColumnRenamed("uses", "rows"), hosts, ["host"], "path"
    )
    sites = materialize_to_parquet(sites.withColumnRenamed("rows", "uses"))

    n_docs, n_good = (
        value or 0 for value in hosts.agg(F.sum("host_n"), F.sum("host_good")).first()
    )
    corpus_rate = (n_good + model.base_rate) / (n_docs + 1)
    corpus = hosts.withColumns({"all_n": F.lit(n_docs), "all_good": F.lit(n_good)})
    host_rate = _smoothed_rate(
        "host",
        F.lit(corpus_rate),
        _estimate_prior_strength(corpus, "host", "all", corpus_rate),
    )
    path_rate = _smoothed_rate(
        "path", host_rate, _estimate_prior_strength(sites, "path", "host", corpus_rate)
    )
    score = F.coalesce(_posterior_probability(path_rate), F.lit(0.0))
    return salted_join(rows, sites, ["host", "path"], "doc_id").select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).alias("kept"),
        "evidence",
        host_rate.alias("host_rate"),
        path_rate.alias("path_rate"),
        "text_hash",
    )


def _posterior_probability(prior: Column) -> Column:
    return prior / (prior + (1 - prior) * F.exp(-F.col("evidence")))


def _smoothed_rate(level: str, prior: Column, strength: float) -> Column:
    leave_one_out_sum = F.col(f"{level}_good") - F.col("own")
    return F.try_divide(
        strength * prior + leave_one_out_sum, strength + F.col(f"{level}_n") - 1
    )


def _estimate_prior_strength(
    groups: DataFrame, level: str, parent: str, rate: float
) -> float:
    """Estimate the parent prior's strength, as a pseudo-count, by the method of moments."""
    n = F.col(f"{level}_n")
    parent_n = F.col(f"{parent}_n")
    deviation = F.try_divide(f"{level}_good", n) - F.try_divide(
        f"{parent}_good", parent_n
    )
    sum_squares, dof, weight = (
        groups.filter(n > 0)
        .agg(
            F.sum(n * deviation**2),
            F.sum(1 - n / parent_n),
            F.sum((n - 1) * (1 - n / parent_n)),
        )
        .first()
    )
    # Intraclass correlation: the between-group variance not explained by sampling noise.
    correlation = (sum_squares / (rate * (1 - rate)) - dof) / weight if weight else 0.0
    return 1 / min(max(correlation, 1 / (_MAX_PRIOR_STRENGTH + 1)), 0.5) - 1


def _with_evidence(model: QualityModel, batches: Batches) -> Batches:
    for chunk in arrays.split_batches(batches, "text", arrays.CHUNK_BYTES // 4):
        features = extract_text_features(chunk["text"])
        evidence = pa.array(model.evidence(features), mask=features[:, 0] == 0)
        yield chunk.drop_columns("text").append_column("evidence", evidence)


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand each feature into one clipped ramp per knot interval, scaled by the knot range."""
    scale = np.maximum(knots[-1] - knots[0], 0.05)
    ramps = [
        (features.clip(low, high) - low) / scale for low, high in zip(knots, knots[1:])
    ]
    return linear.add_intercept(np.hstack(ramps))


def _distinct_ngram_ratio(words: Words, ngram_size: int) -> np.ndarray:
    """Return the smoothed ratio of distinct to total word n-grams in each text."""
    counts = np.maximum(np.diff(words.offsets) - ngram_size + 1, 0)
    starts = arrays.ranges(words.offsets[:-1], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(ngram_size):
        hashes = (
            hashes + words.codes[starts + step].astype(np.uint64)
        ) * 0x9E3779B97F4A7C15
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    is_first = arrays.run_start_mask(np.sort(rows << 40 | hashes >> 24))
    return (arrays.row_sums(is_first, arrays.lengths_to_offsets(counts)) + 1) / (
        counts + 1
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Extract language-agnostic surface features. The first is 0 for texts without words."""
    data, byte_offsets = arrays.from_binary_array(texts)
    histograms = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, byte_offsets[1:-1])
        ]
    )
    sizes = np.maximum(np.diff(byte_offsets), 1)
    byte_ratios = [
        histograms[:, [*byte_class]].sum(axis=1) / sizes for byte_class in _BYTE_CLASSES
    ]

    words = split_words(texts)
    counts = np.diff(words.offsets)
    lengths = arrays.to_numpy(pc.utf8_length(words.distinct))[words.codes]
    is_repeat = ~arrays.run_start_mask(words.codes)
    is_repeat[words.offsets[:-1][counts > 0]] = False
    word_features = [lengths, lengths == 1, lengths <= 3, is_repeat]
    means = [
        arrays.row_sums(values, words.offsets) / np.maximum(counts, 1)
        for values in word_features
    ]
    distinct_ratios = [
        _distinct_ngram_ratio(words, ngram_size) for ngram_size in (1, 3)
    ]
    return np.column_stack([np.log1p(counts), *byte_ratios, *means, *distinct_ratios])
