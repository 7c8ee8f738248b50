"""Packs documents into training sequences using the minimum bin slack heuristic."""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.llm import arrays
from quotemill.llm.documents import DOC_KEY, DOC_KEY_SCHEMA
from quotemill.llm.pieces import POOL_BYTES, pack_in_pools
from quotemill.llm.subwords import read_vocabulary

_PACKED_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    max_padding: float = 0.02,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    A piece holds `length` tokens in `ids` (little-endian uint32) and begins at token `start` of a
    document with `doc_tokens` tokens. It is placed at `offset` in sequence `sequence_id`, with no
    gaps between pieces. Sequence ids are unique but not consecutive. Every token belongs to
    exactly one piece.

    Each sequence takes the longest remaining piece plus the subset of others that minimises slack.
    Sequences whose padding fraction still exceeds `max_padding`, for example when all documents
    have the same length, have their pieces concatenated and split again.

    A null or empty text produces only `eos_id`. Duplicate rows and rows with a null `doc_id` are
    packed normally. Ties between equal-length pieces are broken by document hash.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    pack = partial(_pack_pool, vocabulary.dtype, capacity, max_padding)
    return pack_in_pools(
        docs, vocabulary, capacity, eos_id, pool_bytes, pack, _PACKED_SCHEMA
    )


def find_best_fill(
    lengths: Sequence[int], counts: Mapping[int, int], capacity: int
) -> Counter:
    """Return the count of each length that best fills `capacity`, preferring longer pieces.

    `lengths` must be sorted in ascending order.
    """
    # Subset-sum bitset: bit s of `reachable` is set if the lengths seen so far can sum to s.
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for index in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[index]
        history.append((length, reachable))
        remaining = min(counts[length], capacity // length)
        step = 1
        while remaining:
            step = min(step, remaining)
            reachable |= (reachable << step * length) & capacity_mask
            remaining, step = remaining - step, 2 * step
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] += 1
    return selected


def minimum_slack_bins(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the indices of the pieces assigned to each bin."""
    indices_by_length = defaultdict(list)
    for index, length in enumerate(lengths):
        indices_by_length[length].append(index)
    counts = Counter(lengths)
    distinct_lengths = sorted(indices_by_length)
    while distinct_lengths:
        longest = distinct_lengths[-1]
        counts[longest] -= 1
        pattern = find_best_fill(distinct_lengths, counts, capacity - longest)
        counts[longest] += 1
        pattern[longest] += 1
        num_bins = min(
            counts[length] // count_per_bin for length, count_per_bin in pattern.items()
        )
        for _ in range(num_bins):
            yield [indices_by_length[length].pop() for length in pattern.elements()]
        for length, count_per_bin in pattern.items():
            counts[length] -= count_per_bin * num_bins
            if not counts[length]:
                del distinct_lengths[bisect_right(distinct_lengths, length) - 1]


def _compute_piece_offsets(
    lengths: list[int], capacity: int, max_padding: float
) -> np.ndarray:
    """Return each piece's start offset within the pool's concatenated sequences."""
    piece_offsets, unpacked, num_sequences = np.zeros(len(lengths), np.int64), [], 0
    for piece_indices in minimum_slack_bins(lengths, capacity):
        offsets = arrays.lengths_to_offsets([lengths[index] for index in piece_indices])
        if capacity - offsets[-1] > max_padding * capacity:
            unpacked += piece_indices
        else:
            piece_offsets[piece_indices] = num_sequences * capacity + offsets[:-1]
            num_sequences += 1
    offsets = arrays.lengths_to_offsets([lengths[index] for index in unpacked])
    piece_offsets[unpacked] = num_sequences * capacity + offsets[:-1]
    return piece_offsets


def _pack_pool(
    dtype: str,
    capacity: int,
    max_padding: float,
    pool: pa.RecordBatch,
    first_sequence_id: int,
) -> arrays.Batches:
    ids, bounds = arrays.from_binary_array(pool["ids"], dtype)
    lengths = np.diff(bounds)
    piece_offsets = _compute_piece_offsets(lengths.tolist(), capacity, max_padding)

    remaining_capacity = capacity - piece_offsets % capacity
    split_counts = 1 + (lengths > remaining_capacity)
    row_indices = np.repeat(np.arange(len(pool)), split_counts)
    split_offsets = arrays.ranges(0, split_counts) * remaining_capacity[row_indices]
    bounds = np.append(bounds[row_indices] + split_offsets, len(ids))
    sequence_indices, offsets = np.divmod(
        piece_offsets[row_indices] + split_offsets, capacity
    )
    columns = {name: pool[name].take(row_indices) for name in DOC_KEY} | {
        "start": arrays.to_numpy(pool["start"])[row_indices] + split_offsets,
        "length": np.diff(bounds),
        "doc_tokens": pool["doc_tokens"].take(row_indices),
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": offsets,
        "ids": arrays.to_binary_array(ids, bounds),
    }
    for chunk in arrays.split_batches([pa.record_batch(columns)], "ids"):
        ids, bounds = arrays.from_binary_array(chunk["ids"], dtype)
        uint32_ids = arrays.to_binary_array(ids.astype("<u4"), bounds)
        yield chunk.drop_columns("ids").append_column("ids", uint32_ids)
