"""Prepares packer input: token ids split to fit a sequence and shuffled into pools."""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm import arrays
from quotemill.llm.arrays import Batches
from quotemill.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from quotemill.llm.jobs import cache_per_worker, get_shuffle_partitions
from quotemill.llm.subwords import SubwordEncoder, Vocabulary
from quotemill.llm.words import split_words

# A pool holds thousands of sequences, which gives the packer enough lengths to choose from and
# makes the final partially filled sequence negligible.
POOL_BYTES = 16 << 20

_PIECE_SCHEMA = f"{DOC_KEY_SCHEMA}, start long, doc_tokens long, ids binary"
_SEQUENCE_BITS = 25
_POOL_BITS = 14


def pack_in_pools(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    eos_id: int,
    pool_bytes: int,
    pack: Callable[[pa.RecordBatch, int], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call `pack(pieces, first_sequence_id)` on pools that together hold every token exactly once.

    Each document is tokenized, terminated with `eos_id` and split every `capacity` tokens. A single
    hash shuffle gives each pool a mix of all lengths and sources, regardless of input order.
    """
    if capacity < 1 or not 0 <= eos_id < vocabulary.size:
        raise ValueError(
            "Sequences need a positive capacity and an end id of the vocabulary."
        )
    if not 0 < pool_bytes <= 1 << _SEQUENCE_BITS:
        raise ValueError(f"pool_bytes must be between 1 and {1 << _SEQUENCE_BITS}.")
    spark, dtype = docs.sparkSession, vocabulary.dtype
    get_encoder = cache_per_worker(spark, SubwordEncoder, vocabulary.definition, dtype)

    def tokenize_and_split(batches: Batches) -> Batches:
        for chunk in arrays.split_batches(batches, "text"):
            ids, offsets = get_encoder().encode_texts(
                split_words(chunk["text"]), eos_id
            )
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            starts = arrays.ranges(0, piece_counts) * capacity
            bounds = np.append(offsets[row_indices] + starts, len(ids))
            yield (
                chunk.select(DOC_KEY)
                .take(row_indices)
                .append_column("start", pa.array(starts))
                .append_column("doc_tokens", pa.array(token_counts[row_indices]))
                .append_column("ids", arrays.to_binary_array(ids, bounds))
            )

    def pack_partition(batches: Batches) -> Batches:
        first_pool_id = TaskContext.get().partitionId() << _POOL_BITS
        chunks = arrays.split_batches(batches, "ids", math.ceil(pool_bytes / 4))
        pools = arrays.coalesce_batches(
            chunks, pool_bytes, lambda chunk: chunk["ids"].nbytes
        )
        for pool_id, pool in enumerate(pools, first_pool_id):
            yield from pack(pool, pool_id << _SEQUENCE_BITS)

    texts = select_keyed_texts(docs)
    text_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_partitions = min(
        math.ceil(text_bytes / pool_bytes), get_shuffle_partitions(spark)
    )
    piece_hash = F.xxhash64(*DOC_KEY, "start")
    return (
        texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        # Salt with the partition id so that duplicate rows are also spread across partitions.
        .withColumn("lot", F.xxhash64(piece_hash, F.spark_partition_id()))
        .repartition(num_partitions, "lot")
        .drop("lot")
        .sortWithinPartitions(piece_hash)
        .mapInArrow(pack_partition, schema)
    )
