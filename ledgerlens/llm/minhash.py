"""Near-duplicate documents by set similarity: SuperMinHash signatures, banding and exact confirmation.

1. Each text becomes the set of its hashed word shingles.  Equal sets are one point from here on,
   so exact copies cost one row however many there are.
2. A set's signature comes from SuperMinHash.  Points that agree in a whole band of it are
   candidates, and chains of candidates form families.
3. Families are compared on their full sets, each text moving once per block of its family.
   Every task joins what it links with union-find and returns one link per point at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import in_parts_by_size
from ledgerlens.llm.components import connected_components, join_roots
from ledgerlens.session import checkpointed

_STEP, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_HALF, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
# Elements handled at once: their permutations take this many rows of memory.
_ELEMENTS = 4096
# Cells of one 0/1 matrix of sets by elements.
_CELLS = 1 << 22


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit numbers, so that each bit of the result depends on all."""
    x = (x ^ (x >> _HALF)) * _SPREAD
    x = (x ^ (x >> _HALF)) * _SPREAD
    return x ^ (x >> _HALF)


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer words is one shingle;
    a text without words has an empty set.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    if not size:
        return hashes
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = _mixed(shingles * _STEP + hashes[i:len(words) - size + 1 + i])
    return np.unique(shingles)


def super_minhash(elements: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signature of a set of hashed elements.

    Every element visits the slots in a random order of its own and offers its j-th slot a random
    number between j and j + 1; a slot keeps the smallest offer.  Once every slot holds less than
    j, the j-th and all later visits change nothing and are left out.  Step j runs for all
    elements together.  Numbers have 32 bits after the point.
    """
    lowest, steps = np.full(slots, np.iinfo(np.uint64).max), np.arange(1, slots + 1, dtype=np.uint64) * _STEP
    for at in range(0, len(elements), _ELEMENTS):
        own = elements[at:at + _ELEMENTS]
        rows, order = np.arange(len(own)), None
        for j in range(slots):
            if lowest.max() >> _HALF < j:
                break
            drawn = _mixed(own + steps[j])
            pick = j + (((drawn & _LOW) * np.uint64(slots - j)) >> _HALF).astype(np.int64)
            if not j:
                slot = first = pick
            else:
                if order is None:  # large sets fill all slots before they need this
                    order = np.tile(np.arange(slots, dtype=np.uint32), (len(own), 1))
                    order[rows, first] = 0
                slot = order[rows, pick]
                order[rows, pick] = order[:, j]
            np.minimum.at(lowest, slot, (np.uint64(j) << _HALF) | (drawn >> _HALF))
    return lowest


def _sketches(docs: DataFrame, shingle_words: int, bands: int, band_rows: int) -> DataFrame:
    """(doc_id, copy, n_shingles, point, bands) of every row.

    ``copy`` is a hash of the text and ``point`` one of its set, null for an empty set.
    """
    def run(batches):
        for batch in in_parts_by_size(batches):
            sizes, points, keys = [], [], []
            for text in batch.column("text"):
                elements = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(elements))
                if not len(elements):
                    points.append(None)
                    keys.append([])
                    continue
                points.append(xxhash.xxh3_64_intdigest(elements.tobytes()) - (1 << 63))
                key = np.arange(bands, dtype=np.uint64)
                for row in super_minhash(elements, bands * band_rows).reshape(band_rows, bands):
                    key = _mixed(key * _STEP + row)
                keys.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("copy"), pa.array(sizes, pa.int64()), pa.array(points, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "copy", "n_shingles", "point", "bands"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("copy"), "text").mapInArrow(
        run, f"doc_id {kind}, copy long, n_shingles long, point long, bands array<long>")


def _families(sketches: DataFrame) -> DataFrame:
    """(node, component) of all points that share a band with another, directly or through others."""
    rows = sketches.filter("point IS NOT NULL").select("point", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("point").alias("first"), F.max("point").alias("last")).filter("first != last")
    return connected_components(rows.join(shared, "band").select(F.col("first").alias("a"), F.col("point").alias("b")))


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
                  percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All (a, b) of left x right whose intersection is at least ``percent`` of their union.

    Sizes of intersections are products of 0/1 matrices over the elements that two sets hold at least.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, element, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(sets)), sizes), held > 1
    column = np.where(common, np.cumsum(common) - 1, -1)[element]
    owner, column = owner[column >= 0], column[column >= 0]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    columns = int(common.sum())
    shared, width = np.zeros((len(left), len(right))), max(1, min(columns, _CELLS // len(sets)))
    for at in range(0, columns, width):
        own = slice(*np.searchsorted(column, (at, at + width)))
        cells = np.zeros((len(sets), width), np.float32)
        cells[owner[own], column[own] - at] = 1
        shared += cells[left] @ cells[right].T
    a, b = np.nonzero(100 * shared >= percent * (sizes[left][:, None] + sizes[right] - shared))
    return left[a], right[b]


def _confirm(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all points of one family whose sets are similar enough.

    ``texts`` has ``family``, ``point``, ``text``, the point's block ``own`` and the pair of blocks
    (i, j) that the row is for; a task compares the one block with the other.
    """
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("family")
        points, own = table.column("point").to_numpy(), table.column("own").to_numpy()
        first, second = table.column("i").to_numpy(), table.column("j").to_numpy()
        text, family = table.column("text"), table.column("family").to_numpy()
        bounds = np.flatnonzero(np.concatenate(([True], family[1:] != family[:-1], [True])))
        joined = []
        for start, stop in zip(bounds[:-1], bounds[1:]):
            sets = [shingle_set(t.as_py(), shingle_words) for t in text.slice(start, stop - start)]
            mine = own[start:stop]
            left, right = (np.flatnonzero(mine == block[start:stop]) for block in (first, second))
            roots = np.arange(len(sets))
            join_roots(roots, *similar_pairs(sets, left, right, percent))
            moved = np.flatnonzero(roots != np.arange(len(sets)))
            joined.append((points[start + moved], points[start + roots[moved]]))
        a, b = map(np.concatenate, zip(*joined))
        return pa.table({"a": a, "b": b})
    return texts.groupBy("task", "i", "j").applyInArrow(link, "a long, b long")


def similar_text_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = 32, band_rows: int = 6,
                        block_rows: int = 1024, block_shingles: int = 2_000_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row.

    Documents are linked where the intersection of their shingle sets is at least ``percent`` of the
    union; component_id is the smallest doc_id reachable over links.  Every link is confirmed on
    full sets.  With the default bands a pair at 80 percent is missed with a chance of 1 in 17,000,
    and a closer one less often.  A family beyond ``block_rows`` texts or ``block_shingles`` shingles
    is cut into blocks, and each pair of blocks is a task.

    Null and empty texts have no shingles and are linked with nothing.  Repeated rows and rows that
    share a doc_id are judged by their own texts.  A row without a doc_id gets the smallest one of its group,
    or null if none of the group has one.  Other columns are not read.
    """
    sketches = checkpointed(_sketches(docs, shingle_words, bands, band_rows))
    families = checkpointed(_families(sketches).toDF("point", "family"))

    # One text for each point of a family, and how many blocks the family needs.
    chosen = (sketches.join(families, "point").groupBy("family", "point", "n_shingles")
              .agg(F.min(F.struct("doc_id", "copy")).alias("at")))
    sizes = families.join(sketches.select("point", "n_shingles").distinct(), "point").groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / block_rows, F.sum("n_shingles") / block_shingles)).cast("int").alias("blocks"))
    tasks = max(1, -(-families.count() // block_rows))
    small = F.pmod(F.xxhash64("family"), F.lit(tasks))  # small families share tasks
    placed = (chosen.join(sizes, "family")
              .withColumn("own", F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int"))
              .select("family", "point", "own", "blocks", F.col("at.doc_id").alias("doc_id"), F.col("at.copy").alias("copy"),
                      F.when(F.col("blocks") == 1, small).otherwise(F.col("family")).alias("task")))
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text")
    found = (texts.join(placed, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("copy")))
             .dropDuplicates(["point"])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("task", "family", "point", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "text"))
    linked = connected_components(_confirm(found, shingle_words, percent)).toDF("point", "component")

    copies = sketches.filter("point IS NOT NULL").groupBy("point").agg(F.min("doc_id").alias("first"))
    joined = copies.join(linked, "point")
    smallest = joined.groupBy("component").agg(F.min("first").alias("smallest"))
    named = joined.join(smallest, "component").select("point", "smallest")
    known = copies.join(named, "point", "left").select("point", F.coalesce("smallest", "first").alias("component_id"))
    return sketches.join(known, "point", "left").select(
        "doc_id", "n_shingles", F.when(F.col("point").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
