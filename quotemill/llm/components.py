"""Connected components by iterative edge contraction."""

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import Batches, coalesce_batches, to_numpy
from quotemill.llm.jobs import materialize_to_parquet


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Label each `node` in the edge list `(a, b)` with the `root` of its connected component.

    In each iteration, every task contracts a bounded subset of the edges. A node seen by several
    tasks takes its root from one of them, and edges between different roots carry over to the
    next iteration.
    """
    labels = None
    for seed in count():
        edges = materialize_to_parquet(edges.distinct())
        num_tasks = max(1, math.ceil(edges.count() / links_per_task))
        candidate_roots = edges.coalesce(num_tasks).mapInArrow(
            partial(_contract_edges, seed, links_per_task),
            "node long, root long, rank long",
        )
        roots = materialize_to_parquet(
            candidate_roots.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
        )
        labels = (
            roots
            if labels is None
            else materialize_to_parquet(_replace_with_roots(labels, "root", roots))
        )
        if num_tasks == 1:
            return labels
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "a", roots), "b", roots
        ).filter(F.col("a") != F.col("b"))
        edges = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace nodes with their roots. Rows are distinct, so AQE can split skewed join keys."""
    joined = df.join(roots.toDF(column, "new_root"), column, "left")
    return joined.withColumn(column, F.coalesce("new_root", column)).select(df.columns)


def _contract_edges(seed: int, links_per_task: int, batches: Batches) -> Batches:
    # Randomize the node order each iteration so long chains don't shrink only one edge at a time.
    hash_multiplier = np.random.default_rng(seed).integers(1 << 62, 1 << 63) | 1
    for batch in coalesce_batches(batches, links_per_task):
        endpoints = np.concatenate([to_numpy(batch["a"]), to_numpy(batch["b"])])
        ranks, first_indices, node_indices = np.unique(
            endpoints * hash_multiplier, return_index=True, return_inverse=True
        )
        roots = _min_reachable_nodes(*node_indices.reshape(2, -1), len(ranks))
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )


def _min_reachable_nodes(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    parents = np.arange(num_nodes)
    while not np.array_equal(a, b):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        a, b = parents[a], parents[b]
    return parents
