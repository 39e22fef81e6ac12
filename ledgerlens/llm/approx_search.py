"""Approximate nearest vectors with a forest of sorted hash strings."""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import search_blocks, usable_vectors

_BITS = 32


@functools.cache
def _planes(trees: int, length: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((length, trees * _BITS))


def hash_strings(vectors: np.ndarray, trees: int) -> np.ndarray:
    """One 32-bit string per tree and vector: on which side of random planes the vector lies."""
    bits = vectors @ _planes(trees, vectors.shape[1]) > 0
    return np.packbits(bits, axis=1).view(">u4").astype(np.int64).T


def forest_candidates(queries: np.ndarray, rows: np.ndarray, trees: int, wanted: int):
    """Yield for each query the rows that share the longest hash prefixes with it.

    Each tree is the sorted array of its strings, in which the rows with a common prefix are one
    range.  A query takes the longest prefix, of one length in all trees, whose ranges hold ``wanted``
    entries together, or all rows if none does.
    """
    strings = hash_strings(rows, trees)
    order = strings.argsort(axis=1, kind="stable")
    strings = np.take_along_axis(strings, order, axis=1)
    own = hash_strings(queries, trees)

    def ranges(dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefix = own >> dropped
        return tuple(np.stack([np.searchsorted(*x) for x in zip(strings, ends << dropped)]) for ends in (prefix, prefix + 1))

    # Ranges only grow with each bit dropped, so the first that are large enough are found by halving.
    least, most = np.zeros(len(queries), np.int64), np.full(len(queries), _BITS)
    while (least < most).any():
        middle = (least + most) // 2
        low, high = ranges(middle)
        enough = (high - low).sum(0) >= wanted
        least, most = np.where(enough | (least == most), least, middle + 1), np.where(enough, middle, most)
    low, high = ranges(most)
    for q in range(len(queries)):
        near = np.zeros(len(rows), bool)
        for t in range(trees):
            near[order[t, low[t, q]:high[t, q]]] = True
        yield np.flatnonzero(near)


def best_places(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, largest first and ties in order; only those that can be among them are sorted."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(~(-scores > np.partition(-scores, k - 1)[k - 1]))  # keeps all ties and NaN
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def approximate_nearest(vectors: DataFrame, query_every: int = 20, k: int = 20, trees: int = 24,
                        effort: float = 1.0, least_candidates: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): about the k largest inner products with each query.

    Queries are the rows whose vec_id is divisible by ``query_every``; candidates are all rows but the
    query's own.  Every row is indexed.  In each block the forest is asked for ``effort`` entries per
    row over all ``trees``, repeats included, and at least ``least_candidates``; the rows found are
    ranked by their exact inner product in double precision, ties to the smaller vec_id.  The
    defaults keep recall above 0.9 even for vectors without any clusters, where the nearest rows are
    hardly nearer than others; clustered vectors need less.

    Null, empty and zero vectors and those with null or non-finite components take no part; neither
    do rows with a null vec_id.  Repeated rows count once.  Vectors of different lengths never meet.
    """
    rows = (usable_vectors(vectors).filter(F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id", "vector"]))

    def best(q_ids, queries, c_ids, candidates, k):
        wanted = max(least_candidates, int(effort * len(candidates)))
        found = []
        for q, near in enumerate(forest_candidates(queries, candidates, trees, wanted)):
            near = near[c_ids[near] != q_ids[q]]
            score = candidates[near] @ queries[q]
            top = best_places(score, k)
            found.append((np.full(len(top), q), near[top], score[top]))
        return tuple(map(np.concatenate, zip(*found)))

    return search_blocks(rows.filter(F.col("vec_id") % query_every == 0), rows, best, k, "double")
