"""Exact nearest vectors by branch and bound over columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import search_blocks, usable_vectors


def top_by_column_blocks(q_ids: np.ndarray, queries: np.ndarray, c_ids: np.ndarray, candidates: np.ndarray, k: int,
                         width: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and scores of each query's k largest inner products, without its own id.

    Vectors are whole numbers.  Candidates lie column by column.  After each block of ``width``
    columns a candidate's score is known up to the product of both vectors' remaining lengths
    (Cauchy-Schwarz).  Candidates whose upper bound is under the k-th best lower bound are dropped,
    and the rest are moved together before the next block.
    """
    columns = np.ascontiguousarray(candidates.T)
    # Length of each vector's part from every block border on.
    mass = lambda v: np.sqrt(np.cumsum((v * v)[:, ::-1], axis=1)[:, ::-1])
    left, right = mass(queries), mass(candidates)
    rows, found, scores = [], [], []
    for q, query in enumerate(queries):
        alive = np.flatnonzero(c_ids != q_ids[q])
        score = np.zeros(len(alive))
        for at in range(0, len(query), width):
            score += query[at:at + width] @ columns[at:at + width, alive]
            if at + width >= len(query) or len(alive) <= k:
                continue
            slack = left[q, at + width] * right[alive, at + width]
            least = np.partition(score - slack, len(score) - k)[len(score) - k]
            kept = score + slack >= least - 1e-6
            alive, score = alive[kept], score[kept]
        best = np.lexsort((alive, -score))[:k]
        rows.append(np.full(len(best), q))
        found.append(alive[best])
        scores.append(score[best])
    return np.concatenate(rows), np.concatenate(found), np.rint(np.concatenate(scores)).astype(np.int64)


def exact_nearest(vectors: DataFrame, query_every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of scaled whole-number vectors.

    Every component x becomes floor(scale * x).  Queries are the rows whose vec_id is divisible by
    ``query_every``; candidates are all rows but the query's own.  Ties go to the smaller vec_id,
    and a query with fewer candidates gets them all.

    Null and empty vectors and those with null or non-finite components take no part; neither do
    rows with a null vec_id.  Repeated rows count once.  Vectors of different lengths never meet.
    """
    whole = (usable_vectors(vectors).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
             .dropDuplicates(["vec_id", "vector"]))
    return search_blocks(whole.filter(F.col("vec_id") % query_every == 0), whole, top_by_column_blocks, k, "long")
