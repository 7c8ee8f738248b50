"""Near-duplicate detection with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within the Hamming radius share a variant within half the radius of both. Each
distinct fingerprint emits all such variants, and collisions are verified and turned into edges.

Variants are shuffled by their XOR fold, the XOR of their bit groups. Folding is linear, so many
variants of a fingerprint map to the same bucket. They are shuffled as one row and expanded there.
"""

import math
from collections import defaultdict
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotemill.llm import arrays
from quotemill.llm.arrays import Batches
from quotemill.llm.components import connected_components
from quotemill.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from quotemill.llm.jobs import salted_join, materialize_to_parquet
from quotemill.llm.words import flatten_words

_SEED = 42
_VARIANTS_PER_BUCKET = 500_000


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Returns `doc_id`, `fingerprint`, `component_id`, `kept` and `text_hash` for each row. Documents
    are connected if their 64-bit fingerprints differ in at most `max_distance` bits. `component_id`
    is the component's smallest id. Exactly one row with that id is `kept`, even if duplicated.

    Texts without words have fingerprint 0 and are matched like any other. Rows with a null id are
    also matched, but one is kept only if every id in its component is null; `component_id` is then
    null.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("Shingles need a word, and the distance cannot be negative.")
    rows = materialize_to_parquet(
        select_keyed_texts(docs)
        .mapInArrow(
            partial(_with_fingerprints, shingle_words),
            f"{DOC_KEY_SCHEMA}, fingerprint long",
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    nodes = materialize_to_parquet(
        rows.groupBy("fingerprint").agg(
            F.count("*").alias("uses"), F.min(sort_key).alias("first")
        )
    )
    roots = connected_components(build_hamming_ball_edges(nodes, max_distance)).toDF(
        "fingerprint", "root"
    )
    root = F.coalesce("root", "fingerprint")
    members = materialize_to_parquet(
        nodes.join(roots, "fingerprint", "left").withColumn("root", root)
    )
    representatives = materialize_to_parquet(
        members.groupBy("root").agg(
            F.sum("uses").alias("uses"), F.min("first").alias("first")
        )
    )
    rows_with_root = salted_join(rows, members.drop("first"), ["fingerprint"], "row")
    return salted_join(rows_with_root, representatives, ["root"], "row").select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_hash",
    )


def _with_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for chunk in arrays.split_batches(batches, "text", arrays.CHUNK_BYTES // 4):
        fingerprints = compute_fingerprints(chunk["text"], shingle_words).view(np.int64)
        yield chunk.select(DOC_KEY).append_column("fingerprint", pa.array(fingerprints))


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its XXH64 shingle hashes.

    Repeated shingles are each counted. Only ASCII letters are lowercased, and a text shorter than
    `shingle_words` is treated as a single shingle.
    """
    words, offsets = flatten_words(pc.ascii_lower(texts))
    buffer = (
        pc.binary_join(arrays.to_list_array(words, [0, len(words)]), " ")[0]
        .as_buffer()
        .to_pybytes()
    )
    word_starts = arrays.lengths_to_offsets(
        arrays.to_numpy(pc.binary_length(words)) + 1
    )

    widths = np.minimum(np.diff(offsets), shingle_words)
    counts = np.diff(offsets) - widths + (widths > 0)
    shingle_starts = arrays.ranges(offsets[:-1], counts)
    starts = word_starts[shingle_starts]
    ends = word_starts[shingle_starts + np.repeat(widths, counts)] - 1
    hashes = np.array(
        [
            xxh64_intdigest(buffer[a:b], _SEED)
            for a, b in zip(starts.tolist(), ends.tolist())
        ],
        "<u8",
    )

    # Building a histogram of each byte's values is far cheaper than counting its eight bits.
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    bin_offsets = np.repeat(256 * np.arange(len(texts)), counts)
    majority_bytes = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(
            bin_offsets + byte, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority_bytes.append(
            np.packbits(2 * (histograms @ bit_table) > counts[:, None], axis=1)
        )
    return np.hstack(majority_bytes).view("<u8").ravel()


def build_hamming_ball_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build edges `(a, b)` giving the same components as all pairs within `max_distance`.

    `nodes` should be materialized and contain distinct fingerprints.
    """
    bit_flips = [
        bits
        for size in range(math.ceil(max_distance / 2) + 1)
        for bits in combinations(range(64), size)
    ]
    fold_width = max(
        4, (nodes.count() * len(bit_flips) // _VARIANTS_PER_BUCKET).bit_length()
    )
    masks_by_fold = defaultdict(list)
    for bits in bit_flips:
        fold = reduce(xor, (1 << bit % fold_width for bit in bits), 0)
        masks_by_fold[fold].append(sum(1 << bit for bit in bits))
    masks = np.array(
        [mask for group in masks_by_fold.values() for mask in group], np.uint64
    )
    mask_offsets = arrays.lengths_to_offsets([*map(len, masks_by_fold.values())])

    def build_bucket_edges(bucket: pa.Table) -> pa.Table:
        return _link_bucket_collisions(masks, mask_offsets, max_distance, bucket)

    folds = F.expr(f"array({', '.join(f'{fold}L' for fold in masks_by_fold)})")
    bit_groups = (
        F.shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, fold_width)
    )
    fingerprint_fold = reduce(lambda a, b: a.bitwiseXOR(b), bit_groups).bitwiseAND(
        (1 << fold_width) - 1
    )
    return (
        nodes.select("fingerprint", F.posexplode(folds).alias("part", "fold"))
        .select(
            "fingerprint",
            "part",
            fingerprint_fold.bitwiseXOR(F.col("fold")).alias("bucket"),
        )
        .groupBy("bucket")
        .applyInArrow(build_bucket_edges, "a long, b long")
    )


def _link_bucket_collisions(
    masks: np.ndarray, mask_offsets: np.ndarray, max_distance: int, bucket: pa.Table
) -> pa.Table:
    """Link fingerprints that share a variant to a hub, the fingerprint closest to that variant.

    If any two are within `max_distance` via this variant, the hub is within that distance of both.
    A star graph therefore gives the same connectivity as comparing all pairs.
    """
    mask_groups = bucket["part"].to_numpy()
    sizes = np.diff(mask_offsets)[mask_groups]
    fingerprints = np.repeat(bucket["fingerprint"].to_numpy().view(np.uint64), sizes)
    variants = fingerprints ^ masks[arrays.ranges(mask_offsets[mask_groups], sizes)]
    order = np.argsort(variants)
    is_singleton = arrays.run_start_mask(variants[order])
    is_singleton[:-1] &= is_singleton[1:]
    fingerprints = fingerprints[order[~is_singleton]]
    variants = variants[order[~is_singleton]]

    fingerprints = fingerprints[
        np.lexsort((fingerprints, np.bitwise_count(fingerprints ^ variants), variants))
    ]
    is_hub = arrays.run_start_mask(variants)
    hubs = fingerprints[is_hub][np.cumsum(is_hub) - 1]
    is_match = ~is_hub & (np.bitwise_count(hubs ^ fingerprints) <= max_distance)
    edges = np.sort(
        np.column_stack([hubs, fingerprints])[is_match].view(np.int64), axis=1
    )
    a, b = np.unique(edges, axis=0).T.copy()
    return pa.table({"a": a, "b": b})
