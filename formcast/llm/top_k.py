"""Exact search for the vectors with the largest inner product.

Queries and candidates are dealt out in blocks, and every query block meets
every candidate block in a task of its own.  There, the means and deviations of
vector segments bound each inner product from above (which bounds the distance
from below): first over whole vectors, then over ever finer segments.  Only pairs
that could still reach a query's best k are multiplied out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEGMENTS = (1, 4, 16)
PIECE = 512


def quantize(vectors: np.ndarray, scale: float) -> np.ndarray:
    """Each component times ``scale``, rounded down; exact whole numbers as doubles."""
    return np.floor(np.asarray(vectors, np.float64) * scale)


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that their products sum to a bound of the inner product.

    For a segment of m components, x.y = m (mean_x mean_y + covariance), and the
    covariance is at most the product of the deviations.
    """
    parts = [(p.mean(1) * p.shape[1] ** 0.5, p.std(1) * p.shape[1] ** 0.5)
             for p in np.array_split(vectors, segments, axis=1)]
    return np.stack([f for part in parts for f in part], 1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, as longs; beyond a long they stop at its limits."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1])
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, -2**63, 2**63 - 1).astype(np.int64)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, candidate id, score) of each query's best ``k`` candidates in this block.

    Equal scores go to the smaller id; a candidate with the query's own id takes no part.
    """
    order = np.argsort(-np.linalg.norm(candidates, axis=1), kind="stable")
    ids, candidates = ids[order], candidates[order]
    levels = [s for s in SEGMENTS if s <= queries.shape[1]]
    of_queries = [segment_features(queries, s) for s in levels]
    of_candidates = [segment_features(candidates, s) for s in levels]
    least = np.full(len(queries), -np.inf)
    at, who, score = (np.zeros(0, np.int64) for _ in range(3))
    for begin in range(0, len(ids), PIECE):
        piece = slice(begin, begin + PIECE)
        rows, columns = np.arange(len(queries)), np.arange(len(ids))[piece]
        for q, c in zip(of_queries, of_candidates):
            bound = q[rows] @ c[columns].T
            # Rounding can lower a bound by far less than this margin.
            alive = bound * (1 + 1e-9) + 1e-3 + np.abs(bound) * 1e-9 >= least[rows, None]
            rows, columns = rows[alive.any(1)], columns[alive.any(0)]
            if not len(rows):
                break
        if not len(rows):
            continue
        exact = inner_products(queries[rows], candidates[columns])
        r, c = np.nonzero((exact >= least[rows, None]) & (query_ids[rows, None] != ids[columns]))
        at, who, score = np.r_[at, rows[r]], np.r_[who, ids[columns[c]]], np.r_[score, exact[r, c]]
        order = np.lexsort((who, -score.astype(np.float64) if len(score) and np.abs(score).max() < 2**53 else ~score, at))
        at, who, score = at[order], who[order], score[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        at, who, score, place = (x[place < k] for x in (at, who, score, place))
        least[at[place == k - 1]] = score[place == k - 1]
    return at, who, score


def largest_inner_products(queries: DataFrame, candidates: DataFrame, k: int, id_column: str = "vec_id",
                           vector_column: str = "embedding", scale: float = 256.0, query_block: int = 2048,
                           candidate_block: int = 4096) -> DataFrame:
    """Each query's ``k`` candidates with the largest inner product: query_id, rank (from 1), id and score.

    Components are quantised to floor(scale * x) and the scores are exact whole
    numbers.  Ties go to the smaller id; a query is no candidate of its own.
    Vectors that are null or hold a null or non-finite component take no part;
    only vectors of equal length are compared.  A query with fewer candidates
    gets them all.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x * scale) < float("inf")))
    vectors = [df.where(F.col(vector_column).isNotNull() & finite & F.col(id_column).isNotNull())
               .select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
                       F.size(vector_column).alias("size")) for df in (queries, candidates)]
    n_query, n_candidate = (max(1, -(-df.count() // size)) for df, size in zip(vectors, (query_block, candidate_block)))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        a, b = (quantize(np.stack(df["vector"].to_numpy()), scale) for df in (left, right))
        own = left["id"].to_numpy()
        at, who, score = best_in_block(own, a, right["id"].to_numpy(), b, k)
        return pd.DataFrame({"query_id": own[at], "id": who, "score": score})

    keys = ("q", "c", "size")
    found = (dealt(vectors[0], "q", n_query, "c", n_candidate).groupBy(*keys)
             .cogroup(dealt(vectors[1], "c", n_candidate, "q", n_query).groupBy(*keys))
             .applyInPandas(search, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
