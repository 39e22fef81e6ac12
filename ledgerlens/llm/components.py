"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import scratch_dir


def _stored(df: DataFrame) -> DataFrame:
    """Write a step's result to the shared scratch folder and read it back.

    Unlike a checkpoint, the files have a known size.  Estimates would otherwise multiply from
    round to round.
    """
    folder = scratch_dir(df.sparkSession, "components") + "/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _follow(df: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by its parent where it has one."""
    step = parents.select(F.col("node").alias(column), "parent")
    return (df.join(step, column, "left")
            .withColumn(column, F.coalesce("parent", column)).drop("parent"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is its smallest node.

    Each round hangs every node under its smallest neighbour, shortens those chains by one
    step and replaces links by links between parents.  Links inside a group vanish, so the graph
    shrinks until none is left, in rounds that grow with the logarithm of the longest chain.
    Smallest neighbours are pre-aggregated before the shuffle; a node with very many links costs
    no task more than its share.  Self links and repeated links are fine; no link gives no row.
    """
    links = _stored(links.select("a", "b").filter("a != b").distinct())
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    rounds = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        parents = parents.select("node", F.least("node", "parent").alias("parent"))
        rounds.append(_stored(_follow(parents.withColumnRenamed("parent", "up"), parents, "up")
                                   .select("node", F.col("up").alias("parent"))))
        links = _stored(_follow(_follow(links, rounds[-1], "a"), rounds[-1], "b")
                             .select("a", "b").filter("a != b").distinct())
    start = nodes.withColumn("component", F.col("node"))
    return reduce(lambda df, parents: _follow(df, parents, "component"), rounds, start).select("node", "component")


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union-find over whole arrays: merge the trees of every a[i] and b[i] in place."""
    while True:
        while True:
            above = roots[roots]
            if np.array_equal(above, roots):
                break
            roots[:] = above
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        open_ = low < high
        if not open_.any():
            return
        a, b = low[open_], high[open_]
        np.minimum.at(roots, b, a)
