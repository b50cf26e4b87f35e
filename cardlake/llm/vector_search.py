"""Exact top-k search by inner product, with bounds from segment statistics.

Vectors are cut into segments, a few long ones first and then shorter ones. With
a segment's mean and deviation of both vectors, the inner product over the
segment is at most length * (mean * mean + deviation * deviation), which is the
same as a lower bound on the distance. A candidate whose bound falls below the
k-th best score seen so far is left out at the coarse level or at the finer
one; the exact score is computed for the others only.

Queries and candidates are packed into blocks of rows. Each task compares one
block of queries with one block of candidates and returns the best k of each
query, so no task holds all of either side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.common import stored

SEGMENTS = (4, 16)
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
CHUNK = 256  # queries compared at once, so that a task's tables stay small


def quantized(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 64) -> DataFrame:
    """(vec_id, vector): each component x as floor(scale * x).

    Vectors that are NULL or hold a NULL or non-finite component are left out.
    """
    exact = F.transform(vectors[vector_column], lambda x: x.cast("double"))
    usable = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(vectors[vector_column].isNotNull() & vectors[id_column].isNotNull() & usable).select(
        vectors[id_column].alias("vec_id"), F.transform(exact, lambda x: F.floor(x * scale)).alias("vector")
    )


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` best candidates, ties to the smaller vec_id.

    Both sides are (vec_id, vector) with integer components; a shorter vector
    counts as ending in zeros. A query's own row is no candidate for it. A query
    with fewer than ``k`` candidates gets them all.
    """
    queries, candidates = stored(queries, "search-queries"), stored(candidates, "search-candidates")
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    candidate_blocks = max(1, -(-candidates.count() // CANDIDATE_BLOCK))
    dealt = lambda side, own, blocks, other, others: side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))
    )
    left = dealt(queries, "query_block", query_blocks, "candidate_block", candidate_blocks)
    right = dealt(candidates, "candidate_block", candidate_blocks, "query_block", query_blocks)
    keys = ["query_block", "candidate_block"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda q, c: _best_of_blocks(q, c, k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


def _statistics(matrix: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, scaled so that a product of two rows is the bound."""
    parts = matrix.reshape(len(matrix), segments, -1)
    return np.hstack([parts.mean(axis=2), parts.std(axis=2)]) * np.sqrt(parts.shape[2])


def _best_of_blocks(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    found = [np.empty((0, 3), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_values("vec_id")
        longest = max(queries["vector"].map(len).max(), candidates["vector"].map(len).max(), 1)
        width = -(-longest // SEGMENTS[-1]) * SEGMENTS[-1]
        ids, right = candidates["vec_id"].to_numpy(), _matrix(candidates["vector"], width)
        bounds = [_statistics(right, segments) for segments in SEGMENTS]
        for start in range(0, len(queries), CHUNK):
            part = queries.iloc[start : start + CHUNK]
            left = _matrix(part["vector"], width)
            found += _search(part["vec_id"].to_numpy(), left, ids, right, bounds, k)
    return pd.DataFrame(np.vstack(found), columns=["query_id", "vec_id", "score"])


def _search(query_ids, left, ids, right, bounds, k) -> list[np.ndarray]:
    """Coarse bounds for all pairs, fine bounds for those that remain, exact scores for the last ones."""
    coarse = _statistics(left, SEGMENTS[0]) @ bounds[0].T
    fine = _statistics(left, SEGMENTS[1])
    found = []
    for row, query_id in enumerate(query_ids):
        slack = 1e-9 * (1 + abs(coarse[row]).max())
        likely = np.argpartition(-coarse[row], min(k, len(ids) - 1))[: k + 1]
        likely = likely[ids[likely] != query_id]
        scores = right[likely] @ left[row]
        least = np.sort(scores)[-k] if len(scores) >= k else -np.inf
        left_over = np.flatnonzero(coarse[row] + slack >= least)
        left_over = left_over[bounds[1][left_over] @ fine[row] + slack >= least]
        left_over = left_over[ids[left_over] != query_id]
        scores = np.rint(right[left_over] @ left[row]).astype(np.int64)
        best = np.lexsort((ids[left_over], -scores))[:k]
        found.append(np.column_stack([np.full(len(best), query_id), ids[left_over][best], scores[best]]))
    return found
