"""Remove byte strings that already occur earlier in the corpus.

Documents are bytes, ordered by doc_id.  Every byte covered by a string of ``min_bytes`` that
also starts earlier, in a smaller doc_id or earlier in the same document, is removed.

Sorting every suffix of a corpus against every other would move each text many times over, so
the suffix arrays get only text that can repeat:

1. Each window of ``min_bytes`` picks one anchor, its short substring of smallest hash.  Equal
   windows pick equal anchors, and neighbouring windows mostly share theirs.
2. Anchors that occur once prove their windows unique.  Where the text around an anchor is the same
   in all its places, every place but the first repeats.  The other windows are cut out of their
   texts and dealt to shards by anchor, so equal windows meet.
3. Each shard builds a suffix array and common prefixes, and finds every window with an earlier
   equal.  An anchor too frequent for one shard is spread over several; the windows that are
   first in those shards are then merged by binary search over their sorted digests.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.batches import in_parts
from ledgerlens.llm.suffix_arrays import common_prefixes, suffix_array
from ledgerlens.session import checkpointed

_ANCHOR = 24
_BLOCK = 1 << 16
_POSITION = np.uint64(2 * _BLOCK - 1)
_ROOT = 0x9E3779B97F4A7C15
_PARTS = 256
_FOUND = "doc long, variant long, start long, stop long, anchor long, digest long"


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    up, down = np.full(n, _ROOT, np.uint64), np.full(n, pow(_ROOT, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class _Hasher:
    """64-bit hashes of any substrings of one block of bytes, from sums over its prefixes."""

    def __init__(self, text: np.ndarray):
        up, self._down = _powers(1 << (len(text) | 1).bit_length())
        self._total = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[:len(text)], out=self._total[1:])

    def __call__(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        h = (self._total[stop] - self._total[start]) * self._down[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        return h


def window_anchors(text: np.ndarray, bounds: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: (anchor, digest, document, start, windows).

    ``text`` holds documents one after the other and ``bounds`` their ends, from 0 on.  The
    digest is a hash of all bytes under the run; start counts from the document's first byte.
    """
    out = [(np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3]
    for at in range(0, len(text) - min_bytes + 1, _BLOCK):
        block = text[at:at + _BLOCK + min_bytes - 1]
        hashed = _Hasher(block)
        hashes = hashed(slice(0, len(block) - _ANCHOR + 1), slice(_ANCHOR, len(block) + 1))
        # Smallest hash wins, then the leftmost: the position fills the low bits.
        lowest = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
        span, width = min_bytes - _ANCHOR + 1, 1
        while 2 * width <= span:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        if span > width:
            lowest = np.minimum(lowest[:width - span], lowest[span - width:])
        chosen = lowest & _POSITION
        inner = bounds[np.searchsorted(bounds, at, "right"):np.searchsorted(bounds, at + len(chosen))] - at
        starts = np.union1d(np.concatenate(([0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1)), inner)
        document = np.searchsorted(bounds, starts + at, "right") - 1
        stops = np.minimum(np.append(starts[1:], len(chosen)), bounds[document + 1] - at - min_bytes + 1)
        kept = stops > starts  # the others lie across the end of a document
        starts, stops, document = starts[kept], stops[kept], document[kept]
        out.append((hashes[chosen[starts]], hashed(starts, stops + min_bytes - 1), document,
                    starts + at - bounds[document], stops - starts))
    return tuple(map(np.concatenate, zip(*out)))


def _texts(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Rows keyed by ``doc``, the doc_id with nulls last, and ``variant``, a hash of the text."""
    return docs.select("doc_id", *carry, F.coalesce(F.col("doc_id").cast("long"), F.lit(2 ** 63 - 1)).alias("doc"),
                       F.xxhash64("text").alias("variant"), "text")


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts in one array, and where each text ends."""
    data = [(t.as_py() or "").encode() for t in texts]
    bounds = np.concatenate(([0], np.cumsum(np.fromiter(map(len, data), np.int64, len(data)))))
    return np.frombuffer(b"".join(data), np.uint8), bounds


def _anchors(texts: DataFrame, min_bytes: int) -> DataFrame:
    """(anchor, digest, doc, variant, run) for every run of windows of every text.

    ``run`` packs the run's start and its number of windows in one number.
    """
    def find(batches):
        for batch in in_parts(batches):
            anchor, digest, document, start, windows = window_anchors(*_joined(batch.column("text")), min_bytes)
            doc, variant = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "variant"))
            run = (start << 32) | (windows << 16)
            for i in range(0, len(run), 1 << 18):
                part = slice(i, i + (1 << 18))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[part].view(np.int64)), pa.array(digest[part].view(np.int64)),
                     pa.array(doc[document[part]]), pa.array(variant[document[part]]), pa.array(run[part])],
                    names=["anchor", "digest", "doc", "variant", "run"])
    return (texts.filter(F.octet_length("text") >= min_bytes).select("doc", "variant", "text")
            .mapInArrow(find, "anchor long, digest long, doc long, variant long, run long"))


_PIECES = "shard int, spread boolean, anchor long, doc long, variant long, run long, piece binary, stop long"


def _cut_pieces(texts: DataFrame, min_bytes: int, shards: int) -> DataFrame:
    """One row for each of a text's ``runs`` with the bytes under it, and one for each repeated span.

    Spans come from the runs in ``known``; they have a ``stop`` and no piece.  All columns go in,
    so that Spark can use the shuffled texts again for the final cut.
    """
    def cut(batches):
        for batch in in_parts(batches):
            lists = {c: batch.column(c) for c in ("shard", "spread", "anchor", "run", "known")}
            doc, variant = batch.column("doc").to_numpy(), batch.column("variant").to_numpy()
            counts = pc.list_value_length(lists["run"]).to_numpy()
            runs = lists["run"].flatten().to_numpy()
            first = (runs >> 32).tolist()
            last = ((runs >> 32) + (runs >> 16 & 0xFFFF) + min_bytes - 1).tolist()
            pieces, at = [], 0
            for text, n in zip(batch.column("text"), counts.tolist()):
                if n:
                    data = text.as_py().encode()
                    pieces += [data[i:j] for i, j in zip(first[at:at + n], last[at:at + n])]
                    at += n
            flat = {c: lists[c].flatten() for c in ("shard", "spread", "anchor")}
            flat |= {"doc": pa.array(np.repeat(doc, counts)), "variant": pa.array(np.repeat(variant, counts)), "run": lists["run"].flatten()}
            for i in range(0, at, 1 << 15):
                part = pa.array(pieces[i:i + (1 << 15)], pa.binary())
                yield pa.RecordBatch.from_pydict({c: v[i:i + (1 << 15)] for c, v in flat.items()}
                                                 | {"piece": part, "stop": pa.nulls(len(part), pa.int64())})

            counts = pc.list_value_length(lists["known"]).to_numpy()
            runs = lists["known"].flatten().to_numpy()
            own, start = np.repeat(np.arange(len(doc)), counts), runs >> 32
            own, start, stop = _merge(own, start, start + (runs >> 16 & 0xFFFF) + min_bytes - 1)
            yield pa.RecordBatch.from_pydict(
                {"shard": pa.array((doc[own] % shards).astype(np.int32)), "spread": pa.nulls(len(own), pa.bool_()),
                 "anchor": pa.nulls(len(own), pa.int64()), "doc": doc[own], "variant": variant[own], "run": start,
                 "piece": pa.nulls(len(own), pa.binary()), "stop": stop})
    arrays = [F.col(f"runs.{c}").alias(c) for c in ("shard", "spread", "anchor", "run")]
    return texts.select(*(c for c in texts.columns if c != "runs"), *arrays).mapInArrow(cut, _PIECES)


def _merge(own: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of one owner that touch or overlap, if later starts never have earlier stops."""
    order = np.lexsort((start, own))
    own, start, stop = own[order], start[order], stop[order]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (start[1:] > stop[:-1])
    last = np.append(new[1:], True)[:len(own)]
    return own[new], start[new], stop[last]


def _owners(doc: np.ndarray, variant: np.ndarray) -> np.ndarray:
    """A number for each row's document, in the order of doc_id and variant."""
    order = np.lexsort((variant, doc))
    new = (np.diff(doc[order]) != 0) | (np.diff(variant[order]) != 0)
    owner = np.zeros(len(doc), np.int64)
    owner[order[1:]] = np.cumsum(new)
    return owner


def _is_first(key: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether each row is the earliest with its key.  Equal rows are the same place."""
    order = np.lexsort((place, doc, key))
    first = order[np.searchsorted(key, key, sorter=order)]
    return (doc == doc[first]) & (place == place[first])


def first_windows(pieces: list[bytes], doc: np.ndarray, place: np.ndarray,
                  min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, offset, first) of the windows of one shard's pieces.

    ``first`` is false where an equal window starts earlier.  Equal pieces enter the suffix
    array once, as the earliest of them; all windows of the others are repeats.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    windows = sizes - min_bytes + 1
    piece = np.repeat(np.arange(len(pieces)), windows)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    earliest: dict[bytes, int] = {}
    order = np.lexsort((place, doc))
    single = np.zeros(len(pieces), bool)
    single[[i for i in order.tolist() if earliest.setdefault(pieces[i], i) == i]] = True
    same = np.fromiter((earliest[p] for p in pieces), np.int64, len(pieces))
    again = single[same] & ~single & (doc == doc[same]) & (place == place[same])  # repeated rows

    begin = np.cumsum(np.where(single, sizes, 0)) - np.where(single, sizes, 0)
    text = np.frombuffer(b"".join(p for p, s in zip(pieces, single) if s), np.uint8)
    array = suffix_array(text, min_bytes)
    breaks = common_prefixes(text, array) < min_bytes
    equal = np.empty(len(text), np.int64)
    equal[array] = np.where(breaks & np.append(breaks[1:], True), -1, np.cumsum(breaks))  # -1: nothing is equal
    own = np.flatnonzero(single[piece])
    first = np.zeros(len(piece), bool)
    group = equal[begin[piece[own]] + offset[own]]
    first[own[group < 0]] = True
    own, group = own[group >= 0], group[group >= 0]
    first[own] = _is_first(group, doc[piece[own]], place[piece[own]] + offset[own])
    if again.any():
        start = np.cumsum(windows) - windows
        copies = np.flatnonzero(again[piece])
        first[copies] = first[start[same[piece[copies]]] + offset[copies]]
    return piece, offset, first


def _spans(doc: np.ndarray, variant: np.ndarray, start: np.ndarray, stop: np.ndarray, anchor=None, digest=None) -> pa.Table:
    """Spans with an anchor are first in their shard and wait for the merge; the others are repeats."""
    none = pa.nulls(len(doc), pa.int64())
    return pa.table({"doc": doc, "variant": variant, "start": start, "stop": stop, "anchor": none if anchor is None else anchor,
                     "digest": none if digest is None else digest})


def _search_shard(min_bytes: int):
    """Find the repeated windows among a shard's pieces; spans known before pass through."""
    def search(table: pa.Table) -> pa.Table:
        known = pc.is_null(table.column("piece"))
        found = [_spans(*(table.filter(known).column(c).to_numpy() for c in ("doc", "variant", "run", "stop")))]
        table = table.filter(pc.invert(known))
        if len(table):
            doc, variant, run, anchor, spread = (table.column(c).to_numpy() for c in ("doc", "variant", "run", "anchor", "spread"))
            pieces, place, owner = table.column("piece").to_pylist(), run >> 32, _owners(doc, variant)
            piece, offset, first = first_windows(pieces, owner, place, min_bytes)
            start = place[piece] + offset
            own, begin, stop = _merge(owner[piece[~first]], start[~first], start[~first] + min_bytes)
            row = np.unique(owner, return_index=True)[1][own]
            found.append(_spans(doc[row], variant[row], begin, stop))
            open_ = np.flatnonzero(first & spread[piece])
            if len(open_):
                hashed = _Hasher(np.frombuffer(b"".join(pieces), np.uint8))
                sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
                at, piece, start = (np.cumsum(sizes) - sizes)[piece[open_]] + offset[open_], piece[open_], start[open_]
                found.append(_spans(doc[piece], variant[piece], start, start + min_bytes, anchor[piece],
                                    hashed(at, at + min_bytes).view(np.int64)))
        return pa.concat_tables(found)
    return search


def _merge_shards(table: pa.Table) -> pa.Table:
    """Keep settled spans, and windows first in their shard that have an earlier equal in another."""
    waits = pc.is_valid(table.column("anchor"))
    rows = table.filter(waits)
    doc, variant, start, stop, anchor, digest = (
        rows.column(c).to_numpy() for c in ("doc", "variant", "start", "stop", "anchor", "digest"))
    later = ~_is_first(digest ^ (anchor * np.int64(31)), _owners(doc, variant), start)
    return pa.concat_tables([table.select(["doc", "variant", "start", "stop", "anchor", "digest"]).filter(pc.invert(waits)),
                             _spans(doc[later], variant[later], start[later], stop[later])])


def repeated_spans(texts: DataFrame, min_bytes: int, shard_runs: int = 16_000) -> DataFrame:
    """(doc, variant, spans) of every text with repeated bytes; spans may overlap."""
    anchors = _anchors(texts, min_bytes)
    repeated = checkpointed(
        anchors.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("differ"))
        .filter("n > 1"))
    size = repeated.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("runs"), F.max("n").alias("most")).first()
    shards = size["runs"] // shard_runs + 1
    spread = F.col("n") > shard_runs  # such an anchor is dealt by document
    dealt = F.when(spread, F.xxhash64("anchor", "doc", "variant", "run")).otherwise(F.xxhash64("anchor"))
    # Anchors with over a thousandth of all runs, a thousand at most, are joined in salted parts.
    common = [r["anchor"] for r in repeated.filter(F.col("n") > max(shard_runs, size["runs"] // 1000)).select("anchor").collect()]
    is_common = F.col("anchor").isin(common)
    part = F.when(is_common, F.xxhash64("doc", "variant", "run").bitwiseAND(F.lit(_PARTS - 1))).otherwise(F.lit(0))
    parts = F.when(is_common, F.sequence(F.lit(0), F.lit(_PARTS - 1))).otherwise(F.array(F.lit(0)))
    place = F.struct("doc", "variant", F.shiftright("run", 32))
    first = F.min(place).over(Window.partitionBy("anchor", "part", F.when(spread, dealt)))
    cut = F.col("differ") | spread
    run = F.struct(F.pmod(dealt, F.lit(shards)).cast("int").alias("shard"), spread.alias("spread"), "anchor", "run")
    runs = (anchors.withColumn("part", part.cast("int")).join(repeated.withColumn("part", F.explode(parts)), ["anchor", "part"])
            .withColumn("first", first).filter(cut | (place != F.col("first")))
            .select("doc", "variant", F.when(cut, run).alias("cut"), F.when(~cut, F.col("run")).alias("known"))
            .groupBy("doc", "variant").agg(F.collect_set("cut").alias("runs"), F.collect_set("known").alias("known")))
    found = (_cut_pieces(texts.join(runs, ["doc", "variant"]), min_bytes, shards)
             .groupBy("shard").applyInArrow(_search_shard(min_bytes), _FOUND))
    if (size["most"] or 0) > shard_runs:
        met = F.when(F.col("anchor").isNull(), F.xxhash64("doc", "variant", "start")).otherwise(F.xxhash64("anchor", "digest"))
        found = found.groupBy(F.pmod(met, F.lit(shards)).alias("bucket")).applyInArrow(_merge_shards, _FOUND)
    return found.groupBy("doc", "variant").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def remove_repeats(docs: DataFrame, min_bytes: int = 100, carry: Sequence[str] = ()) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) of every row: the removed spans and the bytes that stay.

    Columns named in ``carry`` are kept beside them.

    Spans are maximal [start, stop) byte ranges in order.  ``kept`` is binary, since a cut can
    fall inside a character.  ``min_bytes`` must be over 32.

    Null and empty texts and texts under ``min_bytes`` stay whole.  Rows equal in doc_id and text
    count as one document and are treated alike; rows that share only the doc_id are ordered by
    a hash of their text, and rows with a null doc_id come last.  Other columns are not read.
    """
    if min_bytes <= _ANCHOR:
        raise ValueError(f"min_bytes must be over {_ANCHOR}")
    texts = _texts(docs, carry)
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def cut(batches):
        for batch in in_parts(batches):
            n_bytes, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data, merged = (text.as_py() or "").encode(), []
                for s in sorted(spans.as_py() or [], key=lambda s: s["start"]):
                    if merged and s["start"] <= merged[-1]["stop"]:
                        merged[-1]["stop"] = max(merged[-1]["stop"], s["stop"])
                    else:
                        merged.append(s)
                edges = [0, *(x for s in merged for x in (s["start"], s["stop"])), len(data)]
                n_bytes.append(len(data))
                removed.append(merged)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(removed, span_type),
                 pa.array(kept, pa.binary()), *map(batch.column, carry)], names=schema.names)

    added = StructType.fromDDL("n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
    schema = StructType([docs.schema["doc_id"], *added, *(docs.schema[c] for c in carry)])
    return texts.join(repeated_spans(texts, min_bytes), ["doc", "variant"], "left").mapInArrow(cut, schema)
