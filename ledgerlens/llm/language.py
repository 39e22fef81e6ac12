"""Language of a text by its nearest centroid among character n-gram vectors."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from ledgerlens.llm.batches import in_parts

UNKNOWN = "und"
ADDED = StructType().add("lang_pred", StringType()).add("score", DoubleType()).add("accepted", BooleanType())
_WORD_SIGNS = re.compile(r"[^\W\d_]+")  # letters, and numerals such as ½ or ②
# Letters and bytes of longer characters stay, everything else in ASCII separates words.
_SEPARATE = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_BITS = 12
_SIZES = 11  # texts of 1, 2, 4 ... 1024 different letter pairs or more


class LanguageModel(NamedTuple):
    """Unit centroids by row, the language of each, n-gram weights and the least cosines to accept.

    ``least_cosines`` has a row per language, in sorted order, and a column per size of text.
    """
    centroids: np.ndarray
    languages: list[str]
    weights: np.ndarray
    least_cosines: np.ndarray


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's byte pairs and triples in 4096 hashed bins each, words padded by blanks."""
    data = np.frombuffer((" " + text.lower() + " ").encode().translate(_SEPARATE), np.uint8).astype(np.uint32)
    pairs = (data[:-1] << np.uint32(8)) | data[1:]
    triples = (pairs[:-1] << np.uint32(8)) | data[2:]
    counts = np.zeros(2 << _BITS, np.float32)
    for i, grams in enumerate((pairs[pairs != 0x2020], triples[(triples & 0xFFFF != 0x2020) & (triples >> 8 != 0x2020)])):
        bins = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)
        counts[i << _BITS:(i + 1) << _BITS] = np.bincount(bins, minlength=1 << _BITS)
    return counts


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of unit length: damped counts times the weight of their n-gram."""
    v = np.log1p(counts) * weights
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Centroids of up to k groups by cosine, started from vectors far from each other."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack((centroids, vectors[(vectors @ centroids.T).max(1).argmin()]))
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def has_letter(text: str) -> bool:
    """Whether the text holds a letter of any script."""
    return any(any(map(str.isalpha, found.group())) for found in _WORD_SIGNS.finditer(text))


def _size(counts: np.ndarray) -> int:
    """Which size of text these n-gram counts belong to; a word said many times is a short text."""
    return min(max(int(np.count_nonzero(counts[:1 << _BITS])), 1).bit_length(), _SIZES) - 1


def _least_cosines(vectors: np.ndarray, heads: list[str], weights: np.ndarray, clusters: int) -> np.ndarray:
    """Least cosine to accept for each size of text in one language.

    Every other text is cut to several lengths and held against centroids of the rest.  The limit
    is two thirds of the cosine that 95 % of them reach, and 0 for sizes that are not seen.
    """
    centroids, seen = _cluster(vectors[::2], clusters), [[] for _ in range(_SIZES)]
    for text in heads[1::2]:
        for part in {text[:1 << n] for n in range(2, _SIZES + 1)}:
            if has_letter(part):
                counts = ngram_counts(part)
                seen[_size(counts)].append((_vectors(counts[None], weights) @ centroids.T).max())
    limits = np.array([np.quantile(c, 0.05) / 1.5 if c else np.nan for c in seen])
    known = np.flatnonzero(~np.isnan(limits))
    if not len(known):
        return np.zeros(_SIZES)
    limits[known[-1]:], limits[:known[0]] = limits[known[-1]], 0
    # A shorter text never needs more than a longer one.
    return np.fmin.accumulate(limits[::-1])[::-1]


def fit_languages(docs: DataFrame, sample_per_language: int = 250, clusters: int = 4) -> LanguageModel | None:
    """Learn centroids from rows with a ``text`` and a ``lang``; None if there are none.

    The fit uses a sample of about ``sample_per_language`` rows of each language, those of
    smallest hash, so the driver holds a few thousand texts however large the table is.  The hash
    covers id, language and text, so rows without an id or with a shared one are drawn like any
    other; equal rows are drawn once.
    """
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return None
    shares = docs.sparkSession.createDataFrame(
        [(r["lang"], min(1.0, sample_per_language / r["count"])) for r in counts], "lang string, share double")
    draw = F.pmod(F.xxhash64("doc_id", "lang", "text", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)

    def count(batches):
        for batch in in_parts(batches):
            rows = [(lang.as_py(), ngram_counts(text.as_py()).astype("<f4").tobytes(), text.as_py()[:1 << _SIZES])
                    for lang, text in zip(batch.column("lang"), batch.column("text")) if has_letter(text.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.binary()),
                                              pa.array([r[2] for r in rows], pa.string())], names=["lang", "counts", "head"])

    rows = (known.join(F.broadcast(shares), "lang").filter(draw < F.col("share"))
            .select("doc_id", "lang", "text").distinct().select("lang", "text").mapInArrow(count, "lang string, counts binary, head string").collect())
    if not rows:
        return None
    rows.sort()
    langs = np.array([r["lang"] for r in rows])
    counts = np.stack([np.frombuffer(r["counts"], "<f4") for r in rows])
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1).astype(np.float32)
    vectors = _vectors(counts, weights)
    names = sorted(set(langs.tolist()))
    groups = [_cluster(vectors[langs == name], clusters) for name in names]
    centroids = np.vstack(groups)
    heads = np.array([r["head"] for r in rows], object)
    limits = np.stack([_least_cosines(vectors[langs == name], heads[langs == name].tolist(), weights, clusters) for name in names])
    return LanguageModel(centroids, [n for n, g in zip(names, groups) for _ in g], weights, limits)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every row; all other columns are kept.

    A whole text goes to the language of the centroid with the largest cosine.  score is the
    share of that language in a softmax over the languages' best cosines.  accepted is false for
    a text clearly farther from its language than nearly all fitted texts of that language, cut to
    a similar length.

    Null texts and texts without a letter are ``und`` with score 0 and not accepted; so is every
    text if there is no model.  Added columns replace columns of the same names.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # a few centroids per language
    docs = docs.drop(*ADDED.names)

    def identify(batches):
        model = shipped.value
        names = sorted(set(model.languages)) if model else []
        own = [np.array([n == name for n in model.languages]) for name in names] if model else []
        for batch in in_parts(batches):
            out = []
            for at in range(0, batch.num_rows, 256):
                texts = [t.as_py() or "" for t in batch.column("text")[at:at + 256]]
                rows = [i for i, t in enumerate(texts) if model and has_letter(t)]
                found = [(UNKNOWN, 0.0, False)] * len(texts)
                if rows:
                    counts = np.stack([ngram_counts(texts[i]) for i in rows])
                    cosines = _vectors(counts, model.weights) @ model.centroids.T
                    best = np.stack([cosines[:, o].max(1) for o in own], axis=1)
                    odds = np.exp(20 * (best - best.max(1, keepdims=True)))
                    for i, b, o, c in zip(rows, best, odds, counts):
                        found[i] = names[b.argmax()], float(1 / o.sum()), bool(b.max() >= model.least_cosines[b.argmax(), _size(c)])
                out += found
            columns = [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays(batch.columns + columns,
                                             names=[*batch.schema.names, *ADDED.names])

    return docs.mapInArrow(identify, StructType([*docs.schema, *ADDED]))


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds
