"""Near-duplicate documents: SimHash fingerprints linked through vantage-point trees."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import in_parts
from ledgerlens.llm.components import connected_components, join_roots
from ledgerlens.session import checkpointed

_SEED = 42
_CANDIDATE_POINTS = 8


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint of a text: each bit is the majority over its hashed word shingles.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer words is one
    shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], _SEED)
                       for a, b in zip(starts[:len(words) - last].tolist(), ends[last:].tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at:at + 65536].astype(">u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint is a signed 64-bit integer."""
    def run(batches):
        for batch in in_parts(batches):
            values = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))],
                                             names=["doc_id", "fingerprint"])
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


class Split(NamedTuple):
    """One node of a vantage-point tree: points within ``radius`` of ``point`` go inside."""
    point: np.uint64
    radius: int
    inside: Split | int
    outside: Split | int


def _vantage(points: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """The point and radius that divide the points best, counting those near the boundary twice.

    None if no choice leaves both sides clearly smaller, as in a tight ball of near copies.
    """
    best, found = 0.9 * len(points), None
    for point in points[:: max(1, len(points) // _CANDIDATE_POINTS)]:
        within = np.cumsum(np.bincount(np.bitwise_count(points ^ point), minlength=65))
        radius = int(np.searchsorted(within, len(points) / 2))
        for r in (radius - 1, radius):
            if r < 0:
                continue
            inside = within[r]
            outside = len(points) - (within[r - reach] if r >= reach else 0)
            if max(inside, outside) < best:
                best, found = max(inside, outside), (point, r)
    return found


def _sides(points: np.ndarray, point: np.uint64, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices inside and outside; points just inside the boundary are on both sides.

    By the triangle inequality two points within ``reach`` of each other differ by at most
    ``reach`` in their distance to the vantage point, so every such pair shares a side.
    """
    distance = np.bitwise_count(points ^ point)
    return np.flatnonzero(distance <= radius), np.flatnonzero(distance.astype(int) > radius - reach)


def grow_tree(sample: np.ndarray, share: float, reach: int) -> tuple[Split | int, int]:
    """A tree whose shards hold about ``share`` of the points, and the number of its shards."""
    shards = 0

    def grow(points: np.ndarray) -> Split | int:
        nonlocal shards
        found = _vantage(points, reach) if len(points) > max(32, share * len(sample)) else None
        if found is None:
            shards += 1
            return shards - 1
        inside, outside = _sides(points, *found, reach)
        return Split(*found, grow(points[inside]), grow(points[outside]))
    return grow(sample), shards


def _shards(points: np.ndarray, tree: Split | int, reach: int):
    """Yield (shard, indices) of the points, boundary points in every shard they reach."""
    todo = [(tree, np.arange(len(points)))]
    while todo:
        node, own = todo.pop()
        if isinstance(node, int):
            yield node, own
        elif len(own):
            inside, outside = _sides(points[own], node.point, node.radius, reach)
            todo += [(node.inside, own[inside]), (node.outside, own[outside])]


def linked_roots(points: np.ndarray, reach: int, block: int = 1024) -> np.ndarray:
    """For each point the index of one representative of its group of linked points.

    The shard is divided by further vantage points until pairs are cheap to compare; what
    can't be divided is compared in blocks, so memory stays bounded.
    """
    roots = np.arange(len(points))
    todo = [np.arange(len(points))]
    while todo:
        own = todo.pop()
        found = _vantage(points[own], reach) if len(own) > block else None
        if found is not None:
            todo += [own[side] for side in _sides(points[own], *found, reach)]
            continue
        for i in range(0, len(own), block):
            for j in range(i, len(own), block):
                a, b = own[i:i + block], own[j:j + block]
                x, y = np.nonzero(np.bitwise_count(points[a][:, None] ^ points[b][None, :]) <= reach)
                join_roots(roots, a[x], b[y])
    return roots


def link_fingerprints(points: DataFrame, max_bits: int, shard_rows: int = 32_768,
                      sample_rows: int = 32_768) -> DataFrame:
    """Links (a, b) that join all nodes whose fingerprints differ in ``max_bits`` bits or fewer.

    ``points`` has one row per distinct ``fingerprint`` with a ``node`` id.  The tree that
    assigns shards is grown on the ``sample_rows`` fingerprints of smallest hash; the links do
    not depend on it.  A shard beyond ``shard_rows`` times four is cut into blocks, and each pair
    of blocks is a task of its own.  Each task returns at most one link per point.
    """
    total = points.count()
    sample = np.array([r[0] for r in points.select("fingerprint")
                       .orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sample_rows).collect()],
                      np.int64).view(np.uint64)
    tree, _ = grow_tree(sample, shard_rows / max(total, 1), max_bits)
    shipped = points.sparkSession.sparkContext.broadcast(tree)

    def spread(batches):
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, own in _shards(values, shipped.value, max_bits):
                if len(own):
                    rows = batch.take(pa.array(own))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), shard, np.int32)), *rows.columns],
                        names=["shard", "node", "fingerprint"])

    def link(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        nodes = table.column("node").to_numpy()
        roots = linked_roots(values, max_bits)
        joined = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": nodes[joined], "b": nodes[roots[joined]]})

    placed = checkpointed(points.select("node", "fingerprint").mapInArrow(
        spread, "shard int, node long, fingerprint long"))
    sizes = placed.groupBy("shard").agg(F.ceil(F.count("*") / (4 * shard_rows)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    blocks = (placed.join(F.broadcast(sizes), "shard")  # one small row per shard of the broadcast tree
              .withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("shard", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      "node", "fingerprint"))
    return blocks.groupBy("shard", "i", "j").applyInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Documents are linked where their fingerprints differ in ``max_bits`` bits or fewer;
    component_id is the smallest doc_id reachable over links.  Equal fingerprints become one
    point before any comparison, so copies cost nothing more, however many there are.

    Null and empty texts have fingerprint zero and are linked like any other.  Repeated rows
    share their group.  A row with a null doc_id gets the group of its fingerprint, or null if
    no row with an id has that fingerprint.  Other columns are not read.
    """
    marked = checkpointed(fingerprints(docs, shingle_words))
    points = checkpointed(marked.filter("doc_id IS NOT NULL").groupBy("fingerprint")
                          .agg(F.min("doc_id").cast("long").alias("node")))
    groups = connected_components(link_fingerprints(points, max_bits))
    known = (points.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return marked.join(known, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
