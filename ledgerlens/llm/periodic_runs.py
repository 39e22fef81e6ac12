"""Stretches of a text that repeat the same words over and over, found through Lyndon roots.

A run is a stretch of words with smallest period q that no neighbouring word extends.  Whatever
the period, some word of it starts a Lyndon root: q words that sort before all their own
endings, under the normal order of words or under the reverse one.  So the longest Lyndon word at
each position, once for each order, names every period worth testing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import in_parts_by_size


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position.

    This is the grouping phase of a suffix sorter.  Suffixes form groups by the Lyndon word that they
    are known to start with, in its order, at first one letter.  The highest group is final.
    Each of its suffixes hands its word to the nearest suffix before it that isn't final yet, whose
    own word grows by it.  Suffixes of one group that took equally many words form a new group right above
    their old one, and the next highest group follows.
    """
    n = len(ranks)
    length = [1] * n
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))  # neighbours that aren't final
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    group, below = list(ranks), list(range(-1, len(members) - 1))
    top, above = len(members) - 1, [*range(1, len(members)), -1]
    while top >= 0:
        final = [i for i in members[top] if group[i] == top]
        taken: dict[int, int] = {}
        for i in final:
            left, right = before[i], after[i]
            if right < n:
                before[right] = left
            if left >= 0:
                after[left] = right
                taken[left] = taken.get(left, 0) + 1
        top = below[top]
        if not taken:
            continue
        word = length[final[0]]
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in taken.items():
            length[i] += times * word
            moved.setdefault((group[i], -times), []).append(i)
        for (old, _), own in sorted(moved.items()):  # most words first, so that they end up highest
            new, higher = len(members), above[old] if old != top else -1
            members.append(own)
            below.append(old)
            above.append(higher)
            above[old] = new
            if higher >= 0:
                below[higher] = new
            else:
                top = new
            for i in own:
                group[i] = new
    return length


def _stretches(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False]))))
    return edges[::2], edges[1::2]


def repetitive_regions(words: np.ndarray, exponent: int) -> list[tuple[int, int]]:
    """Parts of the text outside which no run repeats its period ``exponent`` times.

    In such a run all words but the last q occur again at most q words later, and they are at least
    exponent - 1 times q.  So words that don't occur again soon enough for the stretch around them
    are cut out until nothing changes, which in ordinary text leaves little or nothing.
    """
    n = len(words)
    by_word = np.argsort(words, kind="stable")
    again = np.full(n, n)
    same = words[by_word[1:]] == words[by_word[:-1]]
    again[by_word[:-1][same]] = (by_word[1:] - by_word[:-1])[same]
    mask = again < n
    while True:
        starts, ends = _stretches(mask)
        own = np.repeat(ends - starts, ends - starts)
        kept = again[mask] * (exponent - 1) <= own
        if kept.all():
            break
        mask[np.flatnonzero(mask)[~kept]] = False
    regions: list[tuple[int, int]] = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        end = min(n, end + (end - start) // (exponent - 1))
        if regions and start <= regions[-1][1]:
            regions[-1] = regions[-1][0], max(end, regions[-1][1])
        else:
            regions.append((start, end))
    return regions


def _region_runs(words: np.ndarray, exponent: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs of one region that repeat ``exponent`` times or more."""
    n, found = len(words), set()
    ranks = np.unique(words, return_inverse=True)[1]
    for order in (ranks, ranks.max() - ranks):
        periods = np.array(lyndon_lengths(order.tolist()))
        for period in np.unique(periods[periods * exponent <= n]).tolist():
            # Stretches of words that equal the word one period on: their ends are where a common extension stops.
            starts, ends = _stretches(words[:-period] == words[period:])
            roots = np.flatnonzero(periods == period)
            at = np.searchsorted(starts, roots, "right") - 1
            at, roots = at[at >= 0], roots[at >= 0]
            at = np.unique(at[roots < ends[at]])
            long_enough = at[ends[at] - starts[at] >= (exponent - 1) * period]
            found |= {(s, e - s + period, period) for s, e in zip(starts[long_enough].tolist(), ends[long_enough].tolist())}
    return found


def text_runs(words: list[bytes], min_words: int, exponent: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_words`` words and ``exponent`` periods, in order."""
    numbers: dict[bytes, int] = {}
    coded = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = [(start + s, length, period) for start, end in repetitive_regions(coded, exponent)
            for s, length, period in _region_runs(coded[start:end], exponent) if length >= min_words]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run repeats: of each run only the first period stays."""
    if not runs:
        return words
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period:start + length] = True
    return [words[i] for i in np.flatnonzero(~dropped).tolist()]


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_periodic_runs(docs: DataFrame, min_words: int = 6, exponent: int = 4) -> DataFrame:
    """(doc_id, runs, collapsed): every run of every whole text, and the text with each run cut to one period.

    Words end at ASCII white space.  ``runs`` lists (start, length, period) in words, by start and then
    period, for runs of at least ``min_words`` words that hold their period ``exponent`` times (2 or more).
    ``collapsed`` has single blanks between words.

    Null and empty texts have no runs and an empty collapsed text.  Repeated rows come each by
    themselves, a null doc_id is kept, and other columns are not read.
    """
    if exponent < 2:
        raise ValueError("a run holds its period at least twice")

    def run(batches):
        for batch in in_parts_by_size(batches):
            runs, texts = [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode().split()
                found = text_runs(words, min_words, exponent)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(b" ".join(collapse(words, found)).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, _RUNS), pa.array(texts, pa.string())],
                                             names=["doc_id", "runs", "collapsed"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One line per text of ``find_periodic_runs``: number of runs, the longest one, and checksums.

    The longest run is the first of equal length, then the one of smallest period; without runs its columns are null.
    ``runs_sha256`` covers one line ``start,length,period`` per run, ``collapsed_sha256`` the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
        .withColumn("exponent_milli", F.expr("1000 * length div period")))
