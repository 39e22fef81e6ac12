"""Runs of repeating words against plain search; texts are made up."""

import hashlib

import numpy as np
import pytest

from ledgerlens.llm.periodic_runs import find_periodic_runs, lyndon_lengths, summarize_runs, text_runs


def _plain_runs(words, min_words, exponent):
    """Try every period at every place; a multiple of a run's period finds the same stretch again."""
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start + period >= max(min_words, exponent * period):
                inside = any(s <= start and stop + period <= s + n for s, n in found)
                found.update({} if inside else {(start, stop - start + period): period})
            start = max(stop, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def test_lyndon_words_end_before_the_next_smaller_ending():
    rng = np.random.default_rng(1)
    for _ in range(500):
        s = rng.integers(0, rng.integers(1, 4), rng.integers(0, 14)).tolist()
        assert lyndon_lengths(s) == [next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s)) - i for i in range(len(s))]


@pytest.mark.parametrize("min_words, exponent", [(6, 4), (1, 2), (5, 3)])
def test_runs_equal_a_plain_search(min_words, exponent):
    rng = np.random.default_rng(exponent)
    for _ in range(500):
        words = []
        while len(words) < rng.integers(0, 60):
            words += [str(w).encode() for w in rng.integers(0, rng.integers(1, 4), rng.integers(1, 6))] * int(rng.integers(1, 7))
        assert text_runs(words, min_words, exponent) == _plain_runs(words, min_words, exponent)


def test_whole_texts_and_odd_rows(spark):
    song = "la " * 5 + "di da\tdu " * 4 + "END"
    rows = [(1, song, "x"), (1, song, "y"), (None, "", "x"), (3, None, "x"), (4, "  one\n two ", "x"), (5, "é " * 100_000, "x")]
    found = find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    runs = [(5, 12, 3)]
    assert got == [(1, runs, "la la la la la di da du END")] * 2 + [(None, [], ""), (3, [], ""), (4, [], "one two"), (5, [(0, 100_000, 1)], "é")]
    assert find_periodic_runs(found.select("doc_id", "collapsed").toDF("doc_id", "text").limit(0)).count() == 0

    summary = {r.doc_id: r for r in summarize_runs(found).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(summary[1])[1:] == (1, 5, 12, 3, sha("5,12,3\n"), sha("la la la la la di da du END"), 4000)
    assert tuple(summary[3])[1:] == (0, None, None, None, sha(""), sha(""), None)
