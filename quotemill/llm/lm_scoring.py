"""Score documents with a subword self-attention language model and a word unigram baseline."""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm import arrays
from quotemill.llm.arrays import Batches
from quotemill.llm.attention import NetworkConfig, AttentionNetwork
from quotemill.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from quotemill.llm.jobs import (
    cache_per_worker,
    materialize_to_parquet,
    sum_partition_vectors,
    temporary,
)
from quotemill.llm.subwords import (
    RankFileEncoder,
    Vocabulary,
    WordEncoder,
    read_rank_file,
)
from quotemill.llm.words import (
    count_words,
    lookup_word_indices,
    split_by_frequency,
    split_words,
)

# One learning rate per training round.
LEARNING_RATES = (0.02, 0.01, 0.005, 0.002)

_MAX_FREQUENT_WORDS = 500_000
_SMOOTHING = 0.5
# Small corpora train for multiple epochs (up to _MAX_EPOCHS) to reach this many tokens.
_TARGET_TRAINING_TOKENS = 4_000_000
_MAX_EPOCHS = 8
_ENCODED_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, trains boolean, n_words long, known long, log_counts double, "
    "rare_words array<string>, ids binary"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    rank_file: str,
    architecture: NetworkConfig = NetworkConfig(),
    learning_rates: tuple[float, ...] = LEARNING_RATES,
) -> DataFrame:
    """Train on rows that are not `held_out`, then score every row, using ASCII-lowercased text.

    `score` is the attention model's log10 probability of the text's `n_subwords` tokens, including
    the end-of-text token. Each round uses a new shard of the corpus: every task trains the current
    weights on its partition of that shard, and the resulting weights are averaged.

    For the unigram baseline, `n_tokens` counts the words plus the end-of-text token, and `n_known`
    counts those seen in the training set, whose size is `train_tokens`. `base_score` sums the log10
    probabilities of all `n_tokens`, with add-0.5 smoothing that also covers the unknown token.

    Null or empty text yields only the end-of-text token. A null `held_out` is treated as false.
    Rows are not deduplicated for training or scoring. With no training rows, `base_score` is 0
    and the model is close to uniform.
    """
    spark = docs.sparkSession
    vocabulary = read_rank_file(rank_file)
    get_encoder = cache_per_worker(
        spark, RankFileEncoder, vocabulary.definition, vocabulary.dtype
    )
    texts = select_keyed_texts(docs, trains=~F.coalesce(held_out, F.lit(False)))
    shard_id = F.pmod(F.hash(*DOC_KEY), F.lit(len(learning_rates)))

    with temporary(count_words(texts, marked_by="trains", lower=True)) as word_counts:
        n_train_words, n_distinct = word_counts.agg(
            F.sum("marked"), F.count_if(F.col("marked") > 0)
        ).first()
        frequent_counts, rare_counts = split_by_frequency(
            word_counts, _MAX_FREQUENT_WORDS
        )
        encoded = materialize_to_parquet(
            texts.mapInArrow(
                partial(_encode_batches, frequent_counts, get_encoder, vocabulary.size),
                _ENCODED_SCHEMA,
            )
            .withColumn("row", F.monotonically_increasing_id())
            .withColumn("round", F.when(F.col("trains"), shard_id).otherwise(-1)),
            partition_by=["round"],
        )
        rare_word_stats = materialize_to_parquet(
            _aggregate_rare_words(encoded, rare_counts)
        )

    subword_counts = _count_subwords(encoded.filter(F.col("round") >= 0), vocabulary)
    network = AttentionNetwork(subword_counts, architecture)
    epochs = min(
        _MAX_EPOCHS, math.ceil(_TARGET_TRAINING_TOKENS / max(1, subword_counts.sum()))
    )
    weights = network.initial_weights()
    for round_index, rate in enumerate(learning_rates):
        train_fn = partial(
            _train_partition, network, weights, vocabulary.dtype, rate, epochs
        )
        shard = encoded.filter(F.col("round") == round_index).select("ids")
        weighted_sums = sum_partition_vectors(shard, train_fn, network.size + 1)
        if weighted_sums[-1]:
            weights = (weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32)

    scoring_input = encoded.drop("rare_words", "round")
    schema = (
        f"{scoring_input.drop('ids').schema.toDDL()}, score double, n_subwords long"
    )
    scored = scoring_input.mapInArrow(
        partial(_score_batches, network, weights, vocabulary.dtype), schema
    )
    joined = scored.join(rare_word_stats, "row", "left").fillna(
        0, ["rare_known", "rare_log_counts"]
    )
    return _with_baseline(
        joined, n_train_words or 0, n_distinct, ends=int(subword_counts[-1])
    )


def _encode_batches(
    frequent_counts: Broadcast,
    get_encoder: Callable[[], WordEncoder],
    end_id: int,
    batches: Batches,
) -> Batches:
    """Yield each document's subword IDs, baseline sums over frequent words, and rare words."""
    counts = np.append(arrays.to_numpy(frequent_counts.value["marked"]), 0)
    for chunk in arrays.split_batches(batches, "text"):
        words = split_words(pc.ascii_lower(chunk["text"]))
        word_indices = lookup_word_indices(
            words.distinct, frequent_counts.value["word"]
        )
        log_counts = np.where(
            word_indices < 0, 0, np.log10(counts[word_indices] + _SMOOTHING)
        )
        rare_positions = np.flatnonzero((word_indices < 0)[words.codes])
        rare_words = words.distinct.take(words.codes[rare_positions])
        yield pa.record_batch(
            {name: chunk[name] for name in [*DOC_KEY, "trains"]}
            | {
                "n_words": np.diff(words.offsets),
                "known": arrays.row_sums(
                    (counts[word_indices] > 0)[words.codes], words.offsets
                ),
                "log_counts": arrays.row_sums(log_counts[words.codes], words.offsets),
                "rare_words": arrays.to_list_array(
                    rare_words, rare_positions.searchsorted(words.offsets)
                ),
                "ids": arrays.to_binary_array(
                    *get_encoder().encode_texts(words, end_id)
                ),
            }
        )


def _aggregate_rare_words(encoded: DataFrame, rare_counts: DataFrame) -> DataFrame:
    return (
        encoded.select("row", F.explode("rare_words").alias("word"))
        .join(rare_counts, "word")
        .groupBy("row")
        .agg(
            F.count_if(F.col("marked") > 0).alias("rare_known"),
            F.sum(F.log10(F.col("marked") + _SMOOTHING)).alias("rare_log_counts"),
        )
    )


def _with_baseline(
    scored: DataFrame, n_train_words: int, n_distinct: int, ends: int
) -> DataFrame:
    smoothed_total = n_train_words + ends + _SMOOTHING * (n_distinct + (ends > 0) + 1)
    n_tokens = F.col("n_words") + 1
    log_counts = (
        F.col("log_counts") + F.col("rare_log_counts") + math.log10(ends + _SMOOTHING)
    )
    return scored.select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        n_tokens.alias("n_tokens"),
        (F.col("known") + F.col("rare_known") + int(ends > 0)).alias("n_known"),
        F.lit(n_train_words + ends).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(smoothed_total)).alias("base_score"),
        "score",
        "n_subwords",
        "text_hash",
    )


def _count_subwords(encoded: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    vocab_size = vocabulary.size + 1
    dtype = vocabulary.dtype

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(vocab_size)
        for chunk in arrays.split_batches(batches, "ids"):
            counts += np.bincount(
                arrays.from_binary_array(chunk["ids"], dtype)[0], minlength=vocab_size
            )
        return counts

    return sum_partition_vectors(encoded.select("ids"), count_partition, vocab_size)


def _train_partition(
    network: AttentionNetwork,
    weights: np.ndarray,
    dtype: str,
    rate: float,
    epochs: int,
    batches: Batches,
) -> np.ndarray:
    """Train on one partition and return `[*trained_weights, 1]` scaled by its data size, for weighted averaging."""
    token_chunks = (
        arrays.from_binary_array(chunk["ids"], dtype)
        for chunk in arrays.split_batches(batches, "ids")
    )
    trained_weights, data_size = network.train(
        weights, (network.windows(*c) for c in token_chunks), rate, epochs
    )
    return np.append(trained_weights.astype(float), 1) * data_size


def _score_batches(
    network: AttentionNetwork, weights: np.ndarray, dtype: str, batches: Batches
) -> Batches:
    for chunk in arrays.split_batches(batches, "ids"):
        ids, offsets = arrays.from_binary_array(chunk["ids"], dtype)
        scores = arrays.row_sums(
            network.score(weights, ids, offsets), offsets
        ) / math.log(10)
        yield (
            chunk.drop_columns("ids")
            .append_column("score", pa.array(scores))
            .append_column("n_subwords", pa.array(np.diff(offsets)))
        )
