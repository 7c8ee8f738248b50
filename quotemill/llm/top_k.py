"""Exact top-k maximum inner product search with norm and partial-sum pruning.

Vectors are rotated onto their right singular vectors, which preserves inner products and
concentrates energy in the leading dimensions. Candidates are scanned in descending norm order. By
the Cauchy-Schwarz inequality, a query can stop once the product of norms falls below its k-th
score, and a pair can be pruned once its partial sum plus the product of the residual norms does.
The remaining pairs are scored exactly with integer arithmetic.
"""

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm import arrays
from quotemill.llm.jobs import sum_partition_vectors

# Squared norms below this limit guarantee that inner products fit in a long.
_MAX_SQUARED_NORM = 9.2e18
# Tolerance for floating-point error in the bounds, relative to the product of norms.
_ROUNDING_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 512
_MAX_ITEM_BATCH_SIZE = 1024


def quantize(vector: Column, scale: float) -> Column:
    """Map each component to `floor(scale * x)`, or null if it is null, non-finite or too large."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int, block_values: int = 1 << 20
) -> DataFrame:
    """Return the top `k` rows by inner product for each query, excluding the query's own row.

    `vectors` has `vec_id` and an integer array `vector`. The result has `query_id`, a 1-based
    `rank`, `vec_id` and `score`. Queries and candidates are hash-partitioned into blocks of about
    `block_values` components, and each pair of blocks is searched in one cogroup.

    Ties are broken by ascending id. Rows with a null id, vector or component are excluded, as are
    vectors whose norm could overflow a score. Vectors with fewer dimensions are zero-padded.
    Duplicate rows are deduplicated as queries but remain separate candidates, so a query can match
    its own duplicate.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    ).select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<long>"),
        is_query.alias("asks"),
    )
    max_dim = F.greatest(F.max(F.size("vector")), F.lit(1))
    n_items, n_queries, dim = valid_df.agg(
        F.count("*"), F.count_if("asks"), max_dim
    ).first()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = max(1, math.ceil(n_queries * dim / block_values))
    n_item_blocks = max(
        math.ceil(parallelism / n_query_blocks), math.ceil(n_items * dim / block_values)
    )

    def assign_blocks(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        block = F.pmod(
            F.xxhash64("vec_id", "vector", F.spark_partition_id()), F.lit(n_blocks)
        )
        return (
            df.select("vec_id", "vector", block.cast("int").alias(block_col))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            .withColumn("vector_hash", F.xxhash64("vector"))
        )

    queries = assign_blocks(
        valid_df.filter("asks").distinct(),
        "row",
        n_query_blocks,
        "column",
        n_item_blocks,
    )
    items = assign_blocks(valid_df, "column", n_item_blocks, "row", n_query_blocks)
    block_results = (
        queries.groupBy("row", "column")
        .cogroup(items.toDF(*items.columns).groupBy("row", "column"))
        .applyInArrow(
            partial(_search_block, _compute_svd_rotation(valid_df, dim), k + 1),
            "query_id long, query_hash long, vec_id long, score long, like_query boolean",
        )
    )
    return _merge_top_k(block_results, k)


def _merge_top_k(block_results: DataFrame, k: int) -> DataFrame:
    """Merge the per-block top `k + 1` results into a global top `k`, dropping the self-match."""
    by_score = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    n_self_matches = F.count_if("like_query").over(
        by_score.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        block_results.withColumn("rank", F.row_number().over(by_score))
        .filter(F.col("rank") <= k + 1)
        .withColumn("is_own", F.col("like_query") & (n_self_matches == 1))
        .filter(~F.col("is_own"))
        .select(
            "query_id", F.row_number().over(by_score).alias("rank"), "vec_id", "score"
        )
        .filter(F.col("rank") <= k)
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < arrays.to_numpy(vectors.value_lengths())[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _compute_svd_rotation(df: DataFrame, dim: int) -> np.ndarray:
    """Compute the right singular vectors of the full dataset from its Gram matrix."""

    def compute_gram(batches: arrays.Batches) -> np.ndarray:
        matrices = (_to_matrix(batch["vector"], dim).astype(float) for batch in batches)
        return sum(
            (matrix.T @ matrix for matrix in matrices), np.zeros((dim, dim))
        ).ravel()

    return np.linalg.svd(
        sum_partition_vectors(df.select("vector"), compute_gram, dim**2).reshape(
            dim, dim
        )
    ).U


class Rotated(NamedTuple):
    """Integer vectors, their rotated coordinates, and their residual norms at each stage."""

    exact: np.ndarray
    turned: np.ndarray
    residuals: np.ndarray

    def rows(self, index: np.ndarray | slice) -> "Rotated":
        return Rotated(*(field[index] for field in self))


def _pruning_stage_bounds(dim: int) -> list[int]:
    return [0, dim // 2, 3 * dim // 4, 7 * dim // 8]


def rotate_vectors(vectors: np.ndarray, rotation: np.ndarray) -> Rotated:
    rotated = vectors @ rotation
    residuals = [
        np.linalg.norm(rotated[:, start:], axis=1)
        for start in _pruning_stage_bounds(len(rotation))
    ]
    return Rotated(vectors, rotated, np.column_stack(residuals))


def find_candidate_pairs(
    queries: Rotated, items: Rotated, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, item) indices whose upper bound meets the query's threshold at every stage."""
    item_idx = np.arange(len(items.exact))
    partial_sums = np.zeros((len(thresholds), len(item_idx)))
    for stage, (start, end) in enumerate(
        pairwise(_pruning_stage_bounds(items.exact.shape[1])), 1
    ):
        partial_sums += (
            queries.turned[:, start:end] @ items.turned[item_idx, start:end].T
        )
        residual_bounds = np.outer(
            queries.residuals[:, stage], items.residuals[item_idx, stage]
        )
        pair_mask = partial_sums + residual_bounds >= thresholds[:, None]
        item_mask = pair_mask.any(axis=0)
        if not item_mask.all():
            item_idx = item_idx[item_mask]
            partial_sums = partial_sums[:, item_mask]
            pair_mask = pair_mask[:, item_mask]
    query_idx, column_idx = np.nonzero(pair_mask)
    return query_idx, item_idx[column_idx]


def _search_top_k(
    queries: Rotated, items: Rotated, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the top `k` `(query, id, score)` per query, given items sorted by descending norm."""
    top_k = np.zeros((0, 3), np.int64)
    query_norms = queries.residuals[:, 0]
    item_norms = items.residuals[:, 0]
    tolerances = _ROUNDING_TOLERANCE * query_norms * item_norms.max(initial=0)
    thresholds = np.full(len(query_norms), -np.inf)
    start, batch_size = 0, k
    while start < len(ids):
        active = np.flatnonzero(query_norms * item_norms[start] >= thresholds)
        if not len(active):
            break
        batch = items.rows(slice(start, start + batch_size))
        query_idx, item_idx = find_candidate_pairs(
            queries.rows(active), batch, thresholds[active]
        )
        query_idx = active[query_idx]
        scores = np.zeros(len(item_idx), np.int64)
        for offset in range(0, len(item_idx), _MAX_ITEM_BATCH_SIZE):
            chunk = slice(offset, offset + _MAX_ITEM_BATCH_SIZE)
            scores[chunk] = np.vecdot(
                queries.exact[query_idx[chunk]], batch.exact[item_idx[chunk]]
            )

        top_k = np.vstack(
            [top_k, np.column_stack([query_idx, ids[start + item_idx], scores])]
        )
        top_k = top_k[np.lexsort((top_k[:, 1], -top_k[:, 2], top_k[:, 0]))]
        ranks = arrays.ranges(0, np.bincount(top_k[:, 0]))
        queries_with_k_hits, _, kth_scores = top_k[ranks == k - 1].T
        thresholds[queries_with_k_hits] = kth_scores - tolerances[queries_with_k_hits]
        top_k = top_k[ranks < k]
        start = start + batch_size
        batch_size = min(2 * batch_size, _MAX_ITEM_BATCH_SIZE)
    return top_k


def _search_block(
    rotation: np.ndarray, k: int, queries: pa.Table, items: pa.Table
) -> pa.Table:
    query_vectors, item_vectors = (
        rotate_vectors(
            _to_matrix(table["vector"].combine_chunks(), len(rotation)), rotation
        )
        for table in (queries, items)
    )
    order = np.argsort(-item_vectors.residuals[:, 0])
    item_vectors, ids = item_vectors.rows(order), items["vec_id"].to_numpy()[order]
    batch_results = [
        _search_top_k(
            query_vectors.rows(slice(start, start + _QUERY_BATCH_SIZE)),
            item_vectors,
            ids,
            k,
        )
        + [start, 0, 0]
        for start in range(0, max(1, len(queries)), _QUERY_BATCH_SIZE)
    ]
    query_idx, match_ids, scores = np.vstack(batch_results).T.copy()
    query_ids = queries["vec_id"].to_numpy()[query_idx]
    self_scores = np.vecdot(query_vectors.exact, query_vectors.exact)[query_idx]
    return pa.table(
        {
            "query_id": query_ids,
            "query_hash": queries["vector_hash"].to_numpy()[query_idx],
            "vec_id": match_ids,
            "score": scores,
            "like_query": (match_ids == query_ids) & (scores == self_scores),
        }
    )
