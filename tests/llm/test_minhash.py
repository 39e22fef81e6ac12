"""Word-set groups against all pairs, and signatures against the plain algorithm; texts are made up."""

import tracemalloc

import numpy as np
import pytest

from ledgerlens.llm import jobs
from ledgerlens.llm.minhash import _mixed, shingle_set, similar_pairs, similar_text_groups, super_minhash


def _one_by_one(elements, slots):
    """Each element in turn shuffles the slots and makes all its offers."""
    lowest = [2 ** 64 - 1] * slots
    for element in elements:
        order = list(range(slots))
        for j in range(slots):
            drawn = int(_mixed(np.array([(int(element) + (j + 1) * 0x9E3779B97F4A7C15) % 2 ** 64], np.uint64))[0])
            pick = j + (drawn % 2 ** 32 * (slots - j) >> 32)
            order[j], order[pick] = order[pick], order[j]
            lowest[order[j]] = min(lowest[order[j]], (j << 32) | drawn >> 32)
    return lowest


@pytest.mark.parametrize("n", [1, 2, 7, 60, 5000])
def test_stopping_early_changes_no_signature(n):
    elements = np.random.default_rng(n).integers(0, 2 ** 64, n, np.uint64)
    assert super_minhash(elements, 24).tolist() == _one_by_one(elements, 24)


def test_agreement_estimates_similarity():
    rng = np.random.default_rng(0)
    same, a, b = (rng.integers(0, 2 ** 64, n, np.uint64) for n in (800, 100, 100))
    agree = super_minhash(np.concatenate((same, a)), 1000) == super_minhash(np.concatenate((same, b)), 1000)
    assert abs(agree.mean() - 0.8) < 0.04


def _copies():
    """Chains of copies that change a little each time, copies of one text that change anywhere, and odd texts."""
    rng = np.random.default_rng(5)
    texts = [None, "", " \t\n", "one", "ONE", "one one", "A  b\tc", "a b C", " ", "Ä b", "ä b"]
    for _ in range(6):
        words = [f"w{n}" for n in rng.integers(0, 500, 60)]
        for _ in range(8):
            words[rng.integers(60)] = f"x{rng.integers(10 ** 6)}"
            words[rng.integers(60)] = f"x{rng.integers(10 ** 6)}"
            texts.append(" ".join(words))
    base = [f"v{n}" for n in range(200)]
    for i in range(150):
        own = list(base)
        for at in rng.integers(0, 200, i % 25):
            own[at] = f"y{rng.integers(10 ** 6)}"
        texts.append(" ".join(own))
    return texts


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_groups_equal_all_pairs(spark, block_rows):
    rows = [(i * 7 % 1009, t) for i, t in enumerate(_copies())]
    sets = {i: set(shingle_set(t, 2).tolist()) for i, t in rows}
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id long, text string, point string, family int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_text_groups(docs, 2, block_rows=block_rows).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert len(set(root.values())) < len(root) - 100


def test_missing_and_repeated_ids(spark):
    text, other = " ".join(f"a{n}" for n in range(40)), " ".join(f"b{n}" for n in range(40))
    rows = [(None, text), (None, text), (7, text), (7, other), (9, other + " end"), (None, "alone here"), (None, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in similar_text_groups(docs, 2).collect()), key=str)
    assert got == sorted([(None, 39, 7), (None, 39, 7), (7, 39, 7), (7, 39, 7), (9, 40, 7), (None, 1, None), (None, 0, None), (3, 0, 3)], key=str)
    assert similar_text_groups(docs.limit(0), 2).count() == 0


def test_job_keeps_one_of_each_group(spark, tmp_path):
    docs = spark.createDataFrame([(4, "a b c"), (2, "A b c"), (5, None), (None, "x y")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert {(r.doc_id, r.component_id, r.kept) for r in jobs.similar_word_sets(spark, str(tmp_path)).collect()} == {
        (4, 2, False), (2, 2, True), (5, 5, True), (None, None, False)}


def test_comparing_short_texts_takes_little_memory():
    sets = [np.arange(n, n + 100, dtype=np.uint64) for n in (0, 5, 1000)] + [np.arange(0, dtype=np.uint64)]
    every = np.arange(len(sets))
    tracemalloc.start()
    a, b = similar_pairs(sets, every, every, 80)
    used = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {(x, y) for x, y in zip(a.tolist(), b.tolist()) if x < y} == {(0, 1)}
    assert used < 1 << 20
