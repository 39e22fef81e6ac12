"""Blocks of vectors for searches that compare a query set with every row."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, vector) of rows whose vector is not null or empty and has only finite components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector"))
            .filter("vec_id IS NOT NULL AND size(vector) > 0").filter(finite))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def search_blocks(queries: DataFrame, candidates: DataFrame, best: Callable[..., tuple[np.ndarray, np.ndarray, np.ndarray]],
                  k: int, score_type: str, query_rows: int = 4096, candidate_rows: int = 32_768,
                  least_blocks: int = 48) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best candidates, ties to the smaller vec_id.

    Candidates are dealt to blocks of at most about ``candidate_rows``, at least ``least_blocks`` for
    parallel work, and queries to blocks of about ``query_rows``.  One task compares one pair of
    blocks, so memory is bounded; each row is sent once per block of the other side.  ``best`` gets
    the ids and vectors of both blocks and k, and returns (query row, candidate row, score) for the
    best k per query of its block; their union is ranked again.  Vectors of different lengths are
    never compared.  A query is not its own candidate.
    """
    n_queries, n_candidates = queries.count(), candidates.count()
    q_blocks = n_queries // query_rows + 1
    c_blocks = max(least_blocks, n_candidates // candidate_rows + 1)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["q", "c", "length"]
    left = queries.select(block(q_blocks).alias("q"), every(c_blocks).alias("c"), F.size("vector").alias("length"), "vec_id", "vector")
    right = candidates.select(every(q_blocks).alias("q"), block(c_blocks).alias("c"), F.size("vector").alias("length"), "vec_id", "vector")

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        if not len(a) or not len(b):
            row, column, score = (np.zeros(0, np.int64),) * 3
            q_ids = c_ids = row
        else:
            b = b.sort_by("vec_id")  # so that ties fall to the smaller id
            q_ids, c_ids = a.column("vec_id").to_numpy(), b.column("vec_id").to_numpy()
            row, column, score = best(q_ids, _matrix(a.column("vector")), c_ids, _matrix(b.column("vector")), k)
        return pa.table({"query_id": q_ids[row], "vec_id": c_ids[column],
                         "score": pa.array(score, pa.int64() if score_type == "long" else pa.float64())})

    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(compare, f"query_id long, vec_id long, score {score_type}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
