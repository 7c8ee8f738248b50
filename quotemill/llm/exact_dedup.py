"""Exact text deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into runs. In round r, each group of `fan_in` nodes whose ids
differ only in digit r partitions its runs by digit r of the digest and exchanges the parts, and
each node merges the runs it receives. After the last round, each node holds one digest range for
the whole corpus. The data per node never grows, and duplicates collapse to one entry per run.
"""

import math
from collections.abc import Iterable
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm import arrays
from quotemill.llm.arrays import Batches
from quotemill.llm.documents import DOC_KEY, select_keyed_texts
from quotemill.llm.jobs import salted_join, materialize_to_parquet

# Runs are sorted by `digest`; `sha256` and `bytes` guard against hash collisions. Among duplicates,
# the entry with the smallest (no_id, rank, row) is kept.
ENTRY_DTYPE = np.dtype(
    [
        ("digest", "<u8"),
        ("sha256", "S32"),
        ("bytes", "<i4"),
        ("no_id", "?"),
        ("rank", "<i8"),
        ("row", "<i8"),
        ("copies", "<i8"),
    ]
)
_RUN_SCHEMA = "node long, run binary"
_GROUP_SCHEMA = (
    "text_hash long, sha256 binary, bytes int, keep_rank long, keep_row long, uses long"
)


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 4,
    rows_per_node: int = 250_000,
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash`.

    Among identical texts, the row with the smallest or largest id is kept. Entries with the same
    digest are merged only if their SHA-256 and length also match.

    Null and empty texts are treated as equal. Exactly one row per group is `kept`, even if that
    row is duplicated. A row with a null id is kept only if every id in its group is null, in
    which case `keep_id` is null.
    """
    if keep not in ("smallest", "largest") or fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(
            "keep must be 'smallest' or 'largest', and fan_in a power of two."
        )
    # Bitwise NOT reverses the order of all 64-bit ids without overflow.
    rank_fn = F.col if keep == "smallest" else F.bitwise_not
    fingerprints = materialize_to_parquet(
        select_keyed_texts(docs).select(
            *DOC_KEY,
            F.unhex(F.sha2("text", 256)).alias("sha256"),
            F.octet_length("text").alias("bytes"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    groups = materialize_to_parquet(
        _tree_merge(
            fingerprints.withColumn("rank", rank_fn("doc_id")), fan_in, rows_per_node
        )
    )
    groups = groups.withColumn("group_size", F.col("uses"))
    return salted_join(
        fingerprints, groups, ["text_hash", "sha256", "bytes"], "row"
    ).select(
        "doc_id",
        rank_fn("keep_rank").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "text_hash",
    )


def _tree_merge(fingerprints: DataFrame, fan_in: int, rows_per_node: int) -> DataFrame:
    num_partitions = fingerprints.rdd.getNumPartitions()
    num_leaves = max(2, num_partitions, math.ceil(fingerprints.count() / rows_per_node))
    digit_bits = fan_in.bit_length() - 1
    num_rounds = math.ceil((num_leaves - 1).bit_length() / digit_bits)

    def build_leaf_runs(batches: Batches) -> Batches:
        for batch_index, batch in enumerate(batches):
            node = (
                TaskContext.get().partitionId() + batch_index * num_partitions
            ) % fan_in**num_rounds
            yield _partition_run(
                merge_runs([_build_entries(batch)]), node, 0, digit_bits
            )

    runs = fingerprints.mapInArrow(build_leaf_runs, _RUN_SCHEMA)
    for level in range(1, num_rounds):
        runs = _merge_and_repartition(runs, level, digit_bits)
    return runs.groupBy("node").applyInArrow(_build_duplicate_groups, _GROUP_SCHEMA)


def _build_entries(batch: pa.RecordBatch) -> np.ndarray:
    entries = np.ones(len(batch), ENTRY_DTYPE)
    entries["digest"] = arrays.to_numpy(batch["text_hash"]).view(np.uint64)
    entries["sha256"] = arrays.from_binary_array(batch["sha256"], "S32")[0]
    entries["bytes"] = batch["bytes"]
    entries["no_id"] = arrays.to_numpy(batch["rank"].is_null())
    entries["rank"] = batch["rank"].fill_null(0)
    entries["row"] = batch["row"]
    return entries


def merge_runs(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge into one sorted run of each text's top-ranked entry. Hash collisions stay separate."""
    entries = np.concatenate([*runs])
    # NumPy's stable sort detects the sorted runs in its input and merges them.
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    is_unique = arrays.run_start_mask(entries["digest"])
    is_unique[:-1] &= is_unique[1:]
    tied = entries[~is_unique]
    entries[~is_unique] = tied[
        np.lexsort([tied[name] for name in reversed(ENTRY_DTYPE.names)])
    ]

    group_starts = np.flatnonzero(
        arrays.run_start_mask(entries[["digest", "sha256", "bytes"]])
    )
    merged = entries[group_starts]
    merged["copies"] = np.add.reduceat(entries["copies"], group_starts)
    return merged


def _partition_run(
    run: np.ndarray, node: int, level: int, digit_bits: int
) -> pa.RecordBatch:
    """Partition a run by one digest digit, routing each part to the peer node with that digit."""
    mask = (1 << digit_bits) - 1
    shift = level * digit_bits
    digits = (run["digest"] >> (64 - digit_bits - shift) & mask).astype(np.int64)
    starts = np.flatnonzero(arrays.run_start_mask(digits))
    target_nodes = node & ~(mask << shift) | digits[starts] << shift
    parts = arrays.to_binary_array(run, np.append(starts, len(run)))
    return pa.record_batch({"node": target_nodes, "run": parts})


def _merge_received_runs(runs: pa.Table) -> np.ndarray:
    return merge_runs(
        np.frombuffer(run.as_buffer(), ENTRY_DTYPE) for run in runs["run"]
    )


def _merge_and_repartition(runs: DataFrame, level: int, digit_bits: int) -> DataFrame:
    def merge_node_runs(node_runs: pa.Table) -> pa.Table:
        return pa.table(
            _partition_run(
                _merge_received_runs(node_runs),
                node_runs["node"][0].as_py(),
                level,
                digit_bits,
            )
        )

    return runs.groupBy("node").applyInArrow(merge_node_runs, _RUN_SCHEMA)


def _build_duplicate_groups(runs: pa.Table) -> pa.Table:
    run = _merge_received_runs(runs)
    return pa.table(
        {
            "text_hash": run["digest"].astype(np.int64),
            "sha256": arrays.to_binary_array(run["sha256"], np.arange(len(run) + 1)),
            "bytes": run["bytes"].copy(),
            "keep_rank": pa.array(run["rank"].copy(), mask=run["no_id"].copy()),
            "keep_row": run["row"].copy(),
            "uses": run["copies"].copy(),
        }
    )
