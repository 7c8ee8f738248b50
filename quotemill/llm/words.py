"""Whitespace tokenization, word counts and cached per-word lookups."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import Batches, split_batches, lengths_to_offsets, to_numpy
from quotemill.llm.jobs import most_frequent_filter

_MAX_FREQUENT_WORD_BYTES = 40
_MIN_FREQUENT_WORD_COUNT = 4


class Words(NamedTuple):
    """Dictionary-encoded words, where text `i` is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


def flatten_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts).cast(pa.string())
    # Replace empty texts with null, since splitting them would yield one empty word.
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        to_numpy(word_lists.value_lengths().fill_null(0))
    )


def split_words(texts: pa.Array) -> Words:
    words, offsets = flatten_words(texts)
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, to_numpy(encoded.indices), offsets)


def lookup_word_indices(words: pa.Array, table: pa.Array) -> np.ndarray:
    """Return each word's index in `table`, or -1 if absent. Neither array may have duplicates."""
    # Build the hash table on the smaller side (`words`) so that it fits in the CPU cache.
    matches = to_numpy(pc.index_in(table, value_set=words).fill_null(-1))
    indices = np.full(len(words), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


class WordCache:
    """Memoizes an expensive per-word function, with LFU eviction above `max_bytes`."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)
        self._uses = np.zeros(0, np.int32)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        indices = lookup_word_indices(distinct_words, self._words)
        misses = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._values = pa.concat_arrays([self._values, self._compute(misses)])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[indices] += 1
        values = self._values.take(indices)
        while self._words.nbytes + self._values.nbytes > self._max_bytes:
            keep_idx = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) * 3 // 4
            ]
            self._words, self._values = self._words.take(keep_idx), self._values.take(
                keep_idx
            )
            self._uses = self._uses[keep_idx]
        return values


def count_words(
    texts: DataFrame, marked_by: str | None = None, lower: bool = False
) -> DataFrame:
    """Count the occurrences (`uses`) of each distinct `word`, optionally after ASCII lowercasing.

    If `marked_by` names a boolean column, `marked` counts occurrences in rows where it is true.
    """
    count_cols = ["uses", "marked"] if marked_by else ["uses"]

    def count_in_chunks(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text"):
            words = split_words(
                pc.ascii_lower(chunk["text"]) if lower else chunk["text"]
            )
            columns = {"word": words.distinct, "uses": np.bincount(words.codes)}
            if marked_by:
                mask = np.repeat(to_numpy(chunk[marked_by]), np.diff(words.offsets))
                columns["marked"] = np.bincount(
                    words.codes[mask], minlength=len(words.distinct)
                )
            yield pa.record_batch(columns)

    schema = ", ".join(["word string", *(f"{name} long" for name in count_cols)])
    input_df = texts.select("text", *filter(None, [marked_by]))
    agg_exprs = [F.sum(name).alias(name) for name in count_cols]
    return input_df.mapInArrow(count_in_chunks, schema).groupBy("word").agg(*agg_exprs)


def split_by_frequency(table: DataFrame, limit: int) -> tuple[Broadcast, DataFrame]:
    """Split a materialized word table into a broadcast batch and a DataFrame of remaining words.

    The batch holds at most `limit` short, frequent words. These make up most of any text and would
    be skewed join keys, so tasks look them up locally.
    """
    is_short = F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
    is_frequent = most_frequent_filter(
        table, limit, is_short & (F.col("uses") >= _MIN_FREQUENT_WORD_COUNT)
    )
    rows = table.filter(is_frequent).drop("uses").toArrow()
    batch = pa.record_batch(
        {name: rows[name].combine_chunks() for name in rows.column_names}
    )
    return table.sparkSession.sparkContext.broadcast(batch), table.filter(
        ~is_frequent
    ).drop("uses")
