"""Exact top-k inner product search using Fagin's threshold algorithm.

Vectors are partitioned into *shards* and queries into *blocks*, and each task searches one shard for
one block. It sorts the shard along every dimension and scans each list from the top or bottom,
depending on the sign of the query component. Every vector encountered is scored in full. The values
at the current scan depth give an upper bound on the score of any unseen vector, so a query stops once
that bound falls below its k-th best score. The per-shard results are then merged.

Early termination depends on the data: it is effective when a few dimensions dominate, but rare for
dense, high-dimensional vectors. Queries are therefore processed in batches that share one scan.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import unpack_lists
from tallyhouse.llm.runtime import prepare_workers, get_shuffle_partitions

TILE_COMPONENTS = 1 << 20
BATCH_QUERIES = 256
BATCH_VECTORS = 4096
LOWEST, HIGHEST = -(2**63), 2**63 - 1

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each `embedding` as floor(scale * x), returning `vec_id` and `vector`.

    Embeddings that are null or contain a null, NaN or infinity are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    quantized = f"transform(embedding, x -> floor({scale} * double(x)))"
    return embeddings.filter(is_finite).selectExpr("vec_id", f"{quantized} AS vector")


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return the top `k` vectors for each query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`. A query never matches its own id, and returns
    fewer than `k` results if there are too few candidates. Ties go to the smaller id. Rows with a null
    id, vector or component are ignored. Short vectors are zero-padded. Duplicate vectors match once
    per row, and queries with the same id share a single top-`k` ranking. Scores are clamped to the
    signed 64-bit range.

    Args:
        tile_components: approximate number of vector components each task holds from each input.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    prepare_workers(spark)
    queries = _select_valid_vectors(queries, is_query=True)
    vectors = _select_valid_vectors(vectors, is_query=False)
    size_exprs = (
        "count_if(is_query)",
        "count_if(NOT is_query)",
        "greatest(max(size(vector)), 1)",
    )
    n_queries, n_vectors, n_dims = (
        queries.union(vectors).selectExpr(*size_exprs).first()
    )
    n_shards = max(1, ceil(n_vectors * n_dims / tile_components))
    n_blocks = ceil(
        max(
            n_queries * max(n_dims, k) / tile_components,
            spark.sparkContext.defaultParallelism / n_shards,
        )
    )

    def assign_tiles(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        partition_expr = (
            f"int(pmod(xxhash64(vec_id, vector), {n_partitions})) AS {partition_col}"
        )
        return df.selectExpr(
            "*",
            partition_expr,
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
        )

    candidates = (
        assign_tiles(queries, "block", n_blocks, "shard", n_shards)
        .unionByName(assign_tiles(vectors, "shard", n_shards, "block", n_blocks))
        .repartition(get_shuffle_partitions(spark), "block", "shard")
        .groupBy("block", "shard")
        .applyInArrow(
            lambda tile: _search_tile(tile, k, n_dims),
            "query_id long, vec_id long, score long",
        )
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank, "vec_id", "score").filter(
        f"rank <= {k}"
    )


class SortedLists:
    """An index over one shard's vectors, ordered by id, with one descending list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.rows = np.argsort(vectors, axis=0)[::-1]
        self.scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Return the top `k` vectors for each query in a batch."""
        size = len(self.ids)
        dimensions = np.arange(queries.shape[1])
        best_scores = np.full((len(queries), k), LOWEST)
        best_rows = np.full((len(queries), k), size)
        active = np.arange(len(queries))
        seen = np.zeros(size, bool)
        depth = 0
        while len(active) and not seen.all():
            weights = queries[active]
            window = slice(depth, min(size, 2 * depth + 1))
            # Always scan the first list so that an all-zero query still visits every vector.
            from_top = (weights > 0).any(axis=0) | (dimensions == 0)
            from_bottom = (weights < 0).any(axis=0)
            in_window = np.zeros(size, bool)
            in_window[self.rows[window, from_top]] = in_window[
                self.rows[::-1][window, from_bottom]
            ] = True
            new_rows = np.flatnonzero(in_window & ~seen)
            for start in range(0, len(new_rows), BATCH_VECTORS):
                rows = new_rows[start : start + BATCH_VECTORS]
                scores = _exact_matmul(weights, self.vectors[rows].T)
                is_candidate = (scores >= best_scores[active, -1:]) & (
                    query_ids[active, None] != self.ids[rows]
                )
                best_scores[active], best_rows[active] = _merge_top_k(
                    best_scores[active], best_rows[active], scores, rows, is_candidate
                )
            seen, depth, self.scored = (
                seen | in_window,
                window.stop,
                self.scored + len(active) * len(new_rows),
            )
            frontier = self.vectors[self.rows[[depth - 1, -depth]], dimensions].reshape(
                -1, 1
            )
            upper_bound = _exact_matmul(
                np.hstack([weights.clip(min=0), weights.clip(max=0)]), frontier
            )[:, 0]
            # Keep scanning on equality: an unseen vector could still win the tie-break on id.
            active = active[upper_bound >= best_scores[active, -1]]
        hits = np.nonzero(best_rows < size)
        return pa.table(
            [query_ids[hits[0]], self.ids[best_rows[hits]], best_scores[hits]],
            schema=_RESULT_SCHEMA,
        )


def _select_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    valid = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid.selectExpr(
        "bigint(vec_id) AS vec_id",
        "CAST(vector AS array<long>) AS vector",
        f"{is_query} is_query",
    )


def _search_tile(tile: pa.Table, k: int, n_dims: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    values, offsets = unpack_lists(tile["vector"].combine_chunks())
    matrix = np.zeros((len(tile), n_dims), np.int64)
    matrix[np.arange(n_dims) < np.diff(offsets)[:, None]] = values
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    index = SortedLists(ids[~is_query], matrix[~is_query])
    query_rows = np.flatnonzero(is_query)
    batches = np.array_split(query_rows, len(query_rows) // BATCH_QUERIES + 1)
    return pa.concat_tables(
        index.search(ids[batch], matrix[batch], k) for batch in batches
    )


def _exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact matrix product, clamped to int64. Use doubles if no sum can round, else Python integers."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max() < 2**52:
        return (left_float @ right_float).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object))
        .clip(LOWEST, HIGHEST)
        .astype(np.int64)
    )


def _merge_top_k(
    best_scores: np.ndarray,
    best_rows: np.ndarray,
    scores: np.ndarray,
    rows: np.ndarray,
    is_candidate: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored candidates into each query's current top-k results."""
    n_queries, k = best_rows.shape
    query_indices, columns = np.nonzero(is_candidate)
    all_queries = np.append(np.repeat(np.arange(n_queries), k), query_indices)
    all_scores = np.append(best_scores, scores[query_indices, columns])
    all_rows = np.append(best_rows, rows[columns])
    order = np.lexsort((all_rows, ~all_scores, all_queries))
    top_indices = order[
        np.searchsorted(all_queries[order], np.arange(n_queries))[:, None]
        + np.arange(k)
    ]
    return all_scores[top_indices], all_rows[top_indices]
