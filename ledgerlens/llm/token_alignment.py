"""Alignment of two tokenizers' tokens over the same texts, with corpus-wide counts of linked pairs.

Both tokenizers cut a text's bytes into tokens.  Two tokens are linked if their bytes overlap, and
where tokens of both end, the text falls into groups that hold whole tokens of either.

1. Each task handles many texts at once as Arrow columns: token lengths are summed up within
   each document, and a hash join on these ends yields the text's segments, the stretches between any two
   neighbouring ends.  Each segment is the overlap of one token of either side, so it is one link.
2. Tasks count in how many documents they see a pair linked; Spark adds the counts up.
3. A second pass over the stored segments looks up each link's count and writes down the groups.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import in_parts, in_parts_by_size
from ledgerlens.llm.tokens import encoder, ship_tokenizer, token_bytes
from ledgerlens.session import checkpointed, scratch_dir

# Bits for a token's end within its document; the document's number in the batch comes above them.
_END_BITS = 36
# Bytes of text whose tokens are joined at once; the join needs some hundred times as much memory.
_PART = 1 << 20
# Documents whose segments are unpacked at once.
_ROWS = 200


class _Vocabulary(NamedTuple):
    texts: pa.Array
    lengths: pa.Array


@functools.lru_cache(maxsize=2)
def _vocabulary(kind: str, data: bytes) -> _Vocabulary:
    texts = pa.array(token_bytes(kind, data), pa.binary())
    return _Vocabulary(texts, pc.cast(pc.binary_length(texts), pa.int64()))


def _lists(ids: list[bytes]) -> pa.ListArray:
    """Lists of token ids from their little-endian bytes."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _spells(tokens: pa.ListArray, vocabulary: _Vocabulary, texts: list[bytes]) -> np.ndarray:
    """For each text, whether its tokens' bytes joined are the text."""
    joined = vocabulary.texts.take(tokens.values)
    bounds = np.frombuffer(joined.buffers()[1], np.int32)[tokens.offsets.to_numpy()].tolist()
    data = memoryview(joined.buffers()[2] or b"").cast("B")
    return np.array([data[a:b] == text for a, b, text in zip(bounds[:-1], bounds[1:], texts)], bool)


def _ends(tokens: pa.ListArray, vocabulary: _Vocabulary, name: str) -> pa.Table:
    """One row per token: its id, and its document and end in one number."""
    ids, document = pc.list_flatten(tokens), pc.list_parent_indices(tokens).to_numpy()
    total = np.concatenate(([0], pc.cumulative_sum(vocabulary.lengths.take(ids)).to_numpy()))
    before = total[tokens.offsets.to_numpy()[document]]  # bytes of all documents before this one
    return pa.table({"end": (document << _END_BITS) + total[1:] - before, name: ids})


def segments(a: pa.ListArray, b: pa.ListArray, a_words: _Vocabulary, b_words: _Vocabulary) -> pa.Table:
    """(document, a, b) of every segment in order; ids are doubled, plus one where the token ends."""
    joined = _ends(a, a_words, "a").join(_ends(b, b_words, "b"), "end", join_type="full outer", use_threads=False)
    joined = joined.sort_by("end").combine_chunks()

    def marked(side: pa.ChunkedArray) -> pa.ChunkedArray:
        ends = pc.cast(side.is_valid(), pa.int32())
        return pc.add(pc.multiply(pc.fill_null_backward(side), pa.scalar(2, pa.int32())), ends)
    return pa.table({"document": pc.shift_right(joined["end"], _END_BITS), "a": marked(joined["a"]), "b": marked(joined["b"])})


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Both ids of each segment in one number."""
    return (a.astype(np.int64) >> 1 << 32) | (b >> 1)


def _tally(found: pa.Table) -> pa.StructArray:
    """In how many documents of the batch each pair is linked."""
    pairs = pa.table({"document": found["document"], "pair": _pairs(found["a"].to_numpy(), found["b"].to_numpy())})
    held = pairs.group_by(["document", "pair"], use_threads=False).aggregate([])
    return held.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "n"]).to_struct_array().combine_chunks()


class _Printer:
    """Writes groups as text: ids joined by commas, ``|`` between the sides and ``;`` between groups."""

    def __init__(self, a_size: int, b_size: int):
        self._b_from = 2 * a_size
        self._texts = pa.array([f"{i}{end}" for i in range(a_size) for end in ",|"]
                               + [f"{i}{end}" for i in range(b_size) for end in ",;"], pa.large_string())

    def __call__(self, a: np.ndarray, b: np.ndarray, offsets: np.ndarray) -> list[str]:
        """One text per document; ``a`` and ``b`` are its segments and ``offsets`` their bounds."""
        cut = a & b & 1
        groups = np.cumsum(cut) - cut
        places, codes = [], []
        for side, ids, first in ((0, a, 0), (1, b, self._b_from)):
            own = np.flatnonzero(ids & 1)
            places.append(2 * groups[own] + side)
            codes.append(first + (ids[own] & ~1) + cut[own])
        place = np.concatenate(places)
        order = np.argsort(place, kind="stable")
        written = self._texts.take(pa.array(np.concatenate(codes)[order]))
        ends = np.frombuffer(written.buffers()[1], np.int64)
        data = memoryview(written.buffers()[2] or b"")
        first_group = np.concatenate((groups, [int(cut.sum())]))[offsets]
        bounds = ends[np.searchsorted(place[order], 2 * first_group)].tolist()
        return [bytes(data[x:y - 1]).decode() if y > x else "" for x, y in zip(bounds[:-1], bounds[1:])]


def _packed(a: np.ndarray, b: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Each document's segments, compressed: plain numbers would take several times the text's room."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(a[x:y].tobytes() + b[x:y].tobytes()) for x, y in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def _unpacked(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both sides of all segments, and the bounds of each document's."""
    unpack = zstandard.ZstdDecompressor().decompress
    sides = [np.frombuffer(unpack(data.as_buffer()), np.int32).reshape(2, -1) for data in packed]
    a, b = np.concatenate(sides, axis=1)
    return a, b, np.cumsum([0, *(side.shape[1] for side in sides)])


def _segment_table(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """(row, doc_id, segments, tally) of every text, stored; ``tally`` is a batch's counts, all in its first row."""
    spark = docs.sparkSession
    a_file, b_file = ship_tokenizer(spark, a_path), ship_tokenizer(spark, b_path)

    def align(batches):
        a_ids, b_ids = encoder(*a_file.value, special_as_text=True).ids, encoder(*b_file.value).ids
        a_words, b_words = _vocabulary(*a_file.value), _vocabulary(*b_file.value)
        for batch in in_parts_by_size(batches, size=_PART):
            texts = [" " + t if t else "" for t in batch.column("text").to_pylist()]
            a, b = [a_ids(t) for t in texts], [b_ids(t[1:]) for t in texts]
            raw = [t.encode() for t in texts]
            whole = _spells(_lists(a), a_words, raw) & _spells(_lists(b), b_words, raw)
            a, b = ([ids if ok else b"" for ids, ok in zip(side, whole)] for side in (a, b))
            found = segments(_lists(a), _lists(b), a_words, b_words)
            offsets = np.searchsorted(found["document"].to_numpy(), np.arange(len(texts) + 1))
            packed = pa.array(_packed(found["a"].to_numpy(), found["b"].to_numpy(), offsets), pa.binary())
            counted = _tally(found)
            tally = pa.ListArray.from_arrays(pa.array([0] + [len(counted)] * len(texts), pa.int32()), counted)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed, tally], names=["doc_id", "segments", "tally"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, segments binary, tally array<struct<pair: long, n: long>>")
    folder = scratch_dir(spark, "segments") + "/rows"
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def _sums_by_join(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """(row, n_best, count_sum) where the counts are too many for each worker's memory."""
    def pairs(batches):
        for batch in in_parts(batches, _ROWS):
            a, b, offsets = _unpacked(batch.column("segments"))
            row = np.repeat(batch.column("row").to_numpy(), np.diff(offsets))
            held = pa.table({"row": row, "pair": _pairs(a, b)}).group_by(["row", "pair"], use_threads=False)
            yield from held.aggregate([([], "count_all")]).rename_columns(["row", "pair", "links"]).to_batches()
    links = stored.select("row", "segments").mapInArrow(pairs, "row long, pair long, links long")
    return links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("n")).alias("count_sum"))


def align_tokens(docs: DataFrame, a_path: str, b_path: str, memory_pairs: int = 4_000_000) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every whole text.

    Tokenizer A reads a blank and the text, B reads the text and adds the blank itself; strings
    of special tokens are plain text.  A pair of ids counts once per row that holds it linked.
    ``count_sum`` adds the counts of all links, and ``n_best`` counts the links whose pair has the highest count of
    its A id, ties included.  ``groups`` lists both sides' ids: ``a1,a2|b1;a3|b2,b3``.

    Up to ``memory_pairs`` different pairs are sent to every worker; more are joined by Spark.

    Null and empty texts have no tokens, nor have texts that one side doesn't spell exactly.  Repeated rows come
    each by themselves, a null doc_id is kept, and other columns are not read.
    """
    spark = docs.sparkSession
    stored = _segment_table(docs, a_path, b_path)
    counts = (stored.select(F.explode("tally").alias("t")).groupBy("t.pair")
              .agg(F.sum("t.n").alias("n")))
    counts = checkpointed(counts)
    a_id = F.shiftright("pair", 32)
    highest = counts.groupBy(a_id.alias("a_id")).agg(F.max("n").alias("highest"))
    counts = (counts.withColumn("a_id", a_id).join(highest, "a_id")
              .select("pair", "n", (F.col("n") == F.col("highest")).alias("best")))
    small = counts.limit(memory_pairs + 1).count() <= memory_pairs
    table = counts.toArrow().sort_by("pair") if small else None
    shipped = spark.sparkContext.broadcast(table and [table[c].to_numpy() for c in ("pair", "n", "best")])
    sizes = [len(token_bytes(*ship_tokenizer(spark, path).value)) for path in (a_path, b_path)]

    def finish(batches):
        write = _Printer(*sizes)
        for batch in in_parts(batches, _ROWS):
            a, b, offsets = _unpacked(batch.column("segments"))

            def total(values: np.ndarray) -> pa.Array:
                return pa.array(np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[offsets]))
            sums = [pa.nulls(batch.num_rows, pa.int64())] * 2
            if shipped.value:
                pairs, n, best = shipped.value
                at = np.searchsorted(pairs, _pairs(a, b))
                sums = [total(best[at]), total(n[at])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), total(a & 1), total(b & 1), total(a & b & 1),
                 pa.array(np.diff(offsets).astype(np.int64)), *sums, pa.array(write(a, b, offsets), pa.string())],
                names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    out = stored.select("row", "doc_id", "segments").mapInArrow(
        finish, f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, "
                f"n_best long, count_sum long, groups string")
    if not small:
        out = out.drop("n_best", "count_sum").join(_sums_by_join(stored, counts), "row", "left").fillna(0, ["n_best", "count_sum"])
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
