"""Writes a corpus as binary matrices of token ids, using best-fit-decreasing bin packing."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import arrays
from quotemill.llm.pieces import POOL_BYTES, pack_in_pools
from quotemill.llm.subwords import read_vocabulary

MATRIX_SCHEMA = (
    "first_sequence_id long, width int, item_bytes int, input_ids binary, position_ids binary, "
    "cu_seqlens array<array<int>>, doc_ids array<array<long>>, doc_starts array<array<long>>"
)
_MATRIX_ITEMS = 1 << 18


def write_token_matrices(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    width: int,
    end_id: int,
    pad_id: int,
    pool_bytes: int = POOL_BYTES,
) -> None:
    """Write every corpus token exactly once to a new Parquet directory, one matrix per row.

    `input_ids` and `position_ids` are row-major matrices of shape (sequences, `width`), stored as
    unsigned little-endian integers of `item_bytes` bytes. Positions reset to 0 at each segment and
    are 0 in the padding. For each sequence, `cu_seqlens` holds the cumulative segment lengths
    starting at 0, and `doc_ids` and `doc_starts` give each segment's source document and offset.
    Only documents longer than `width` are split.

    Each document ends with `end_id`, so a null or empty text yields a segment of length 1.
    Duplicate rows and rows with null ids are kept. Length ties are broken by document hash.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    output_dtype = vocabulary.dtype if max(width - 1, pad_id) < 1 << 16 else "<u4"
    pack = partial(
        _build_matrices, vocabulary.dtype, np.dtype(output_dtype), width, pad_id
    )
    matrices = pack_in_pools(
        docs, vocabulary, width, end_id, pool_bytes, pack, MATRIX_SCHEMA
    )
    # Rows are large, so keep row groups small to limit reader memory usage.
    matrices.write.option("parquet.block.row.count.limit", 16).parquet(
        path, compression="zstd"
    )


def as_matrix(row: Mapping, column: str) -> np.ndarray:
    """Return a zero-copy matrix view of a stored row's `input_ids` or `position_ids`."""
    return np.frombuffer(row[column], f"<u{row['item_bytes']}").reshape(
        -1, row["width"]
    )


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read token matrices as one row per sequence, with the unpadded length in `n_tokens`."""
    row_bytes = F.col("width") * F.col("item_bytes")

    def slice_sequence(column: str) -> Column:
        return F.substring(column, F.col("row") * row_bytes + 1, row_bytes).alias(
            column
        )

    matrices = spark.read.schema(MATRIX_SCHEMA).parquet(path)
    segments = F.posexplode(F.arrays_zip("cu_seqlens", "doc_ids", "doc_starts"))
    return matrices.select("*", segments.alias("row", "segments")).select(
        (F.col("first_sequence_id") + F.col("row")).alias("sequence_id"),
        F.element_at("segments.cu_seqlens", -1).alias("n_tokens"),
        "segments.*",
        "item_bytes",
        slice_sequence("input_ids"),
        slice_sequence("position_ids"),
    )


class CapacityTree:
    """A segment tree over remaining capacities; each node counts the open bins in its range."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._bins = [[] for _ in range(self._leaves)]

    def _count(self, node: int, delta: int) -> None:
        while node:
            self._counts[node] += delta
            node //= 2

    def add(self, bin_index: int, remaining: int) -> None:
        self._bins[remaining].append(bin_index)
        self._count(self._leaves + remaining, 1)

    def pop_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` as (index, remaining capacity), or return None."""
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        self._count(node, -1)
        return self._bins[node - self._leaves].pop(), node - self._leaves


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins of size `capacity` and return the item indices in each bin."""
    bins, open_bins = [], CapacityTree(capacity)
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        bin_index, remaining = open_bins.pop_tightest(lengths[index]) or (
            len(bins),
            capacity,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(index)
        if remaining > lengths[index]:
            open_bins.add(bin_index, remaining - lengths[index])
    return bins


def _build_matrices(
    dtype: str,
    output_dtype: np.dtype,
    width: int,
    pad_id: int,
    pool: pa.RecordBatch,
    sequence_id: int,
) -> arrays.Batches:
    lengths = np.diff(arrays.from_binary_array(pool["ids"], dtype)[1])
    all_bins = best_fit_decreasing(lengths.tolist(), width)
    for bins in batched(all_bins, max(1, _MATRIX_ITEMS // width)):
        segment_indices = np.concatenate(bins)
        segments = pool.take(segment_indices)
        cu_seqlens = [arrays.lengths_to_offsets(lengths[indices]) for indices in bins]
        token_mask = np.arange(width) < np.array(
            [[offsets[-1]] for offsets in cu_seqlens]
        )
        input_ids = np.full(token_mask.shape, pad_id, output_dtype)
        input_ids[token_mask] = arrays.from_binary_array(segments["ids"], dtype)[0]
        position_ids = np.zeros(token_mask.shape, output_dtype)
        position_ids[token_mask] = arrays.ranges(0, lengths[segment_indices])
        bin_offsets = arrays.lengths_to_offsets([*map(len, bins)])
        doc_ids, doc_starts = (
            arrays.to_list_array(
                arrays.to_list_array(segments[name], bin_offsets), [0, len(bins)]
            )
            for name in ("doc_id", "start")
        )
        yield pa.record_batch(
            {
                "first_sequence_id": [sequence_id],
                "width": pa.array([width], pa.int32()),
                "item_bytes": pa.array([output_dtype.itemsize], pa.int32()),
                "input_ids": [input_ids.tobytes()],
                "position_ids": [position_ids.tobytes()],
                "cu_seqlens": pa.array([cu_seqlens]).cast(
                    pa.list_(pa.list_(pa.int32()))
                ),
                "doc_ids": doc_ids,
                "doc_starts": doc_starts,
            }
        )
        sequence_id += len(bins)
