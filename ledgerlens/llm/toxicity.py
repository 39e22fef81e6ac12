"""Toxicity of a text from a weighted grammar over its clauses.

Words of a clause become symbols: an insult, a threat, a target (who is addressed), a negation, a
verb of reported speech, or nothing.  Small transducers, one per kind of context, read the
symbols side by side, once from each end; together they say in which context every insult or threat stands.  A
text is scored by how many of its clauses match each context, with weights learned from labels.
Insults differ by language and change with time, so their words and word stems are learned
too, beside a few that are given.
"""

from __future__ import annotations

import itertools
import math
import re
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import in_parts
from ledgerlens.session import checkpointed

# Words of the grammar, by symbol, in English, German, French and Spanish.
THREATS = "kill hurt destroy beat burn töten umbringen schlagen tuer frapper brûler matar golpear quemar"
TARGETS = ("you your yours he she they them him her this these those people du dich dein ihr sie euch "
           "tu toi vous ton votre il elle ils usted ustedes tú ellos él ella")
NEGATIONS = "not no never neither nor isn't aren't don't nicht kein keine nie pas jamais aucun nunca ningún"
REPORTS = "said says called quoted wrote claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó"

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")
_STEMS = range(4, 8)
_CLEAN_TEXTS = 10  # clean texts per toxic one when insults are learned


class Transducer(NamedTuple):
    """A context that ``symbol`` opens for the ``after`` next and the ``before`` last words of its clause."""
    symbol: str
    after: int
    before: int


# "you are a fool", "I will hurt you"; "not a fool"; "he said fool", "fool, he said".
CONTEXTS = {"target": Transducer("Y", 4, 3), "negation": Transducer("N", 2, 0), "report": Transducer("R", 6, 3)}


def _compose(symbols: str, reaches: list[int]) -> tuple[list[list[int]], list[int]]:
    """One automaton for all contexts in one direction: next state by state and symbol, and the context of each state.

    A state counts down the words for which each context still holds.
    """
    states = list(itertools.product(*(range(reach + 1) for reach in reaches)))
    number = {s: i for i, s in enumerate(states)}
    step = [[number[tuple(reach if symbol == own else max(left - 1, 0) for own, reach, left in zip(symbols, reaches, s))]
             for symbol in SYMBOLS] for s in states]
    return step, [sum((left > 0) << i for i, left in enumerate(s)) for s in states]


SYMBOLS = ".ITYNR"
_OPENERS = "".join(t.symbol for t in CONTEXTS.values())
_FORWARD = _compose(_OPENERS, [t.after for t in CONTEXTS.values()])
_BACKWARD = _compose(_OPENERS, [t.before for t in CONTEXTS.values()])
_KINDS = 2 * 2 ** len(CONTEXTS)  # insult or threat, in each combination of contexts
GIVEN = {w: s for s, group in zip("TYNR", (THREATS, TARGETS, NEGATIONS, REPORTS)) for w in group.split()}
_EXCUSES = {w for w, s in GIVEN.items() if s in "NR"}
_EXCUSED = sum(1 << i for i, t in enumerate(CONTEXTS.values()) if t.symbol in "NR")


def _contexts(symbols: list[int]) -> list[int]:
    """The contexts in which each word of a clause stands, as bits."""
    found = [0] * len(symbols)
    for (step, context), order in ((_FORWARD, range(len(symbols))), (_BACKWARD, reversed(range(len(symbols))))):
        state = 0
        for i in order:
            found[i] |= context[state]
            state = step[state][symbols[i]]
    return found


class ToxicityModel(NamedTuple):
    """Insult words, stems that begin insults, and the weight of each kind of clause."""
    words: frozenset[str]
    stems: frozenset[str]
    weights: np.ndarray
    bias: float


class ClauseMatcher:
    """Finds clauses with an insult or threat and says in which context it stands."""

    def __init__(self, words: frozenset[str], stems: frozenset[str]):
        self._symbols = dict.fromkeys(words, "I") | GIVEN
        self._stems = stems
        hits = sorted(re.escape(w) + r"\b" for w, s in self._symbols.items() if s in "IT")
        self._hit = re.compile(r"\b(?:" + "|".join(hits + sorted(map(re.escape, stems))) + ")")

    def _symbol(self, word: str) -> int:
        symbol = self._symbols.get(word)
        if symbol is None:
            symbol = "I" if any(word[:n] in self._stems for n in _STEMS) else "."
        return SYMBOLS.index(symbol)

    def __call__(self, text: str | None) -> np.ndarray:
        """Number of matched clauses of each kind."""
        found = np.zeros(_KINDS)
        text, end = (text or "").lower(), 0
        for hit in self._hit.finditer(text):
            if hit.start() < end:
                continue  # the clause has been read
            start = end
            for mark in _CLAUSE_END.finditer(text, end, hit.start()):
                start = mark.end()
            mark = _CLAUSE_END.search(text, hit.end())
            end = mark.end() if mark else len(text)
            symbols = [self._symbol(word[0]) for word in _WORD.finditer(text, start, end)]
            kinds = {(symbol - 1) * 2 ** len(CONTEXTS) + context
                     for symbol, context in zip(symbols, _contexts(symbols)) if symbol in (1, 2)}
            found[list(kinds)] += 1
        return found


def _with_stems(words: set[str]) -> set[str]:
    """The words and the first letters of every longer one, marked by a star."""
    return words | {w[:n] + "*" for w in words for n in _STEMS if n < len(w)}


def used_terms(text: str) -> tuple[set[str], set[str]]:
    """Words and stems of a text, and those that it uses outside negation and reported speech."""
    words, plain = set(), set()
    for clause in _CLAUSE_END.split(text.lower()):
        found = _WORD.findall(clause)
        words.update(found)
        if _EXCUSES.isdisjoint(found):
            plain.update(found)
            continue
        contexts = _contexts([SYMBOLS.index(GIVEN.get(word, ".")) for word in found])
        plain.update(word for word, context in zip(found, contexts) if not context & _EXCUSED)
    return _with_stems(words - GIVEN.keys()), _with_stems(plain - GIVEN.keys())


def _sketch(text: str) -> int:
    """Smallest checksum of five words in a row; near copies mostly share it, other texts don't."""
    words = text.lower().split()
    return min(zlib.crc32(" ".join(words[i:i + 5]).encode()) for i in range(max(1, len(words) - 4)))


def _evidence(toxic: int, clean: int, toxic_texts: int, clean_texts: int) -> float:
    """Bound on -log of the chance that a term without meaning falls on toxic texts this often."""
    n, share = toxic + clean, toxic_texts / (toxic_texts + clean_texts)
    if toxic <= share * n:
        return 0.0
    rest = clean * math.log(clean / n / (1 - share)) if clean else 0.0
    return toxic * math.log(toxic / n / share) + rest


def learn_insults(labelled: DataFrame, least_odds: float = 10.0, chance: float = 1e-5) -> tuple[frozenset[str], frozenset[str]]:
    """Words and word stems that mark toxic texts more often than ``chance`` explains.

    Their share of toxic texts must be ``least_odds`` times that of clean texts, counting either all
    uses or those outside negation and reported speech; so clean texts may deny or quote an insult.

    Frequent insults are found first.  Then only toxic texts without any of them are compared with
    the clean ones, again and again.  Few texts are left each time, so three uses of a rare insult
    can be enough.  Copies and most near copies of a text count once.  A stem is kept if it marks at least twice as many
    texts as any one word it begins, which shows a family of insults, and if no shorter stem does.

    Candidates come from rows with ``fit``; the others are further clean texts to hold them against.
    """
    def mark(batches):
        for batch in in_parts(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([_sketch(t.as_py()) for t in batch.column("text")], pa.int64())],
                                             names=["toxic", "fit", "text", "sketch"])

    texts = checkpointed(labelled.select("toxic", "fit", "text").mapInArrow(mark, "toxic int, fit boolean, text string, sketch long")
                         .groupBy("toxic", "sketch").agg(F.max(F.struct("fit", "text")).alias("row")).select("toxic", "row.*"))
    total = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_fit = texts.filter("fit AND toxic = 0").count()
    if len(total) < 2:
        return frozenset(), frozenset()

    def split(batches):
        for batch in in_parts(batches):
            for label, text in zip(batch.column("toxic"), batch.column("text")):
                terms, plain = used_terms(text.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label.as_py()] * len(terms), pa.int32()), pa.array(list(terms), pa.string()),
                     pa.array([int(t in plain) for t in terms], pa.int32())], names=["toxic", "term", "plain"])

    def more_toxic(toxic, clean, n_clean, odds):
        return (toxic + 0.5) * ((n_clean + 1) / (total[1] + 1)) >= odds * (clean + 0.5)

    counts = (texts.filter("fit").mapInArrow(split, "toxic int, term string, plain int").groupBy("term")
              .agg(F.sum("toxic").alias("t"), F.count_if(F.col("toxic") == 0).alias("c"),
                   F.count_if(F.expr("toxic = 1 AND plain = 1")).alias("pt"), F.count_if(F.expr("toxic = 0 AND plain = 1")).alias("pc")))
    likely = [(F.col(t) >= 3) & more_toxic(F.col(t), F.col(c), n_fit, min(least_odds, 3.0)) for t, c in (("t", "c"), ("pt", "pc"))]
    candidates = {r["term"] for r in counts.filter(likely[0] | likely[1]).select("term").collect()}

    def hold(batches):  # a blank before a term: used outside negation and reported speech
        for batch in in_parts(batches):
            held = []
            for text in batch.column("text"):
                terms, plain = used_terms(text.as_py())
                held.append([*(terms & candidates), *(" " + t for t in plain & candidates)])
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.string()))], names=["terms"])

    held = {label: texts.filter(F.col("toxic") == label).select("text").mapInArrow(hold, "terms array<string>") for label in (0, 1)}
    clean = Counter(dict(held[0].select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    left = [r["terms"] for r in held[1].collect()]
    marked = Counter(itertools.chain.from_iterable(left))
    use = {}
    for term in candidates:
        for t in (term, " " + term):
            if more_toxic(marked[t], clean[t], total[0], least_odds):
                use.setdefault(term, t)
    names = {t: term for term, t in use.items()}
    marked, clean = ({term: count[t] for term, t in use.items()} for count in (marked, clean))
    left = [{names[t] for t in terms if t in names} for terms in left]

    words, stems = set(), set()
    while left:
        now = Counter(itertools.chain.from_iterable(left))
        found = {t for t, n in now.items() if n >= 3 and _evidence(n, clean[t], len(left), total[0]) >= -math.log(chance)}
        words |= {t for t in found if not t.endswith("*")}
        stems |= {t[:-1] for t in found if t.endswith("*")
                  and marked[t] >= 2 * max((marked[w] for w in words if w.startswith(t[:-1])), default=0)}
        known = words | {s + "*" for s in stems}
        rest = [terms for terms in left if known.isdisjoint(terms)]
        if len(rest) == len(left):
            break
        left = rest
    stems = {s for s in stems if not any(s[:n] in stems for n in _STEMS if n < len(s))}
    return frozenset(w for w in words if not any(w[:n] in stems for n in _STEMS)), frozenset(stems)


def _fit_weights(found: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression with a small ridge; no kind of clause can make a text less toxic."""
    x, weights, bias = np.log1p(found), np.ones(found.shape[1]), -1.0
    share = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
    for _ in range(3000):
        error = share * (1 / (1 + np.exp(-(x @ weights + bias))) - toxic)
        weights = np.maximum(weights - 2 * (x.T @ error + 1e-4 * weights), 0)
        bias -= 2 * error.sum()
    return weights, float(bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_per_label: int = 3000) -> ToxicityModel:
    """Learn insults and clause weights from ``docs`` (text) and ``labels`` (toxic, 0 or 1) by doc_id.

    The fit uses about ``sample_per_label`` labels of each kind, those of smallest hash of their
    doc_id; that bounds what is sent to every task and what the driver gets.  Insults are held
    against ten times as many clean texts, which tells rare ones from chance.  Null texts and
    labels are skipped.  Without labels of both kinds the model knows only the given threats.
    """
    known = labels.filter("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    plain = ToxicityModel(frozenset(), frozenset(), np.ones(_KINDS), -1.0)
    if len(counts) < 2:
        return plain
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, sample_per_label / counts[1]).otherwise(sample_per_label / counts[0])
    more = F.when(F.col("toxic") == 1, share).otherwise(_CLEAN_TEXTS * share)
    sample = checkpointed(docs.select("doc_id", "text").filter("text IS NOT NULL")
                          .join(F.broadcast(known.filter(draw < more).withColumn("fit", draw < share)), "doc_id"))
    words, stems = learn_insults(sample)
    rows = count_clauses(sample.filter("fit"), words, stems).orderBy("doc_id").collect()
    toxic = np.array([r["toxic"] for r in rows])
    if len(set(toxic.tolist())) < 2:
        return plain
    return ToxicityModel(words, stems, *_fit_weights(np.array([r["clauses"] for r in rows]), toxic))


def count_clauses(docs: DataFrame, words: frozenset[str], stems: frozenset[str]) -> DataFrame:
    """(doc_id, toxic, clauses): the number of matched clauses of each kind in every row's text."""
    def count(batches):
        match = ClauseMatcher(words, stems)
        for batch in in_parts(batches):
            clauses = [match(t.as_py()).tolist() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"),
                                              pa.array(clauses, pa.list_(pa.float64()))], names=["doc_id", "toxic", "clauses"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "toxic", "text").mapInArrow(count, f"doc_id {kind}, toxic int, clauses array<double>")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, clauses) of every row: the chance of a toxic label, from the whole text.

    ``clauses`` counts the matched clauses of each kind.  Null and empty texts match nothing and
    get the lowest score.  Repeated rows are scored each; a null doc_id is kept; other columns are
    not read.
    """
    counted = count_clauses(docs.select("doc_id", "text", F.lit(None).cast("int").alias("toxic")), model.words, model.stems)
    parts = [F.log1p(F.col("clauses")[i]) * float(w) for i, w in enumerate(model.weights) if w]
    total = sum(parts, F.lit(model.bias))
    return counted.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"), "clauses")
