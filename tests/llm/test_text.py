"""Operators on documents, compared with plain versions on small rows made up for the tests."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import repeated_spans as RS
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.language import fit_languages, identify_languages
from ledgerlens.llm.mixing import mix_documents
from ledgerlens.llm.near_duplicates import linked_roots, near_duplicate_groups, simhash
from ledgerlens.llm.packing import assign_pieces, pack_documents
from ledgerlens.llm.suffix_arrays import common_prefixes, suffix_array
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string, ids int"
BASE = " ".join(f"word{i * 7919 % 1000}" for i in range(120))
ODD = [None, "", " ", "\n\n", "a", "123 !?", "<|endoftext|> x <|endoftext|>", "double  blank\n  and\ttab ", "naïve straße 漢字 🙂 it's",
       "　wide  space", BASE, BASE, BASE + " end", "x" * 5000, "ab " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a null id and columns that clash with the operators' own."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 == 0 else f"s{i % 3}", "own", i) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[10], (None, BASE, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_and_packed_ids_equal_the_library(docs, tokenizer):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer)
    want = {t: library.encode(t or "", add_special_tokens=False).ids for t in ODD}
    counts = count_tokens(docs, tokenizer).filter("doc_id IS NOT NULL").collect()
    assert len(counts) == len(ODD) + 1
    assert all((r.n_tokens, r.n_bytes) == (len(want[ODD[r.doc_id]]), len((ODD[r.doc_id] or "").encode())) for r in counts)

    pieces = pack_documents(docs.filter("doc_id IS NOT NULL").distinct(), tokenizer, block_tokens=3000).collect()
    ids, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, parts in ids.items():
        assert [i for s in sorted(parts) for i in parts[s]] == want[ODD[doc_id]] + [0]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
        assert int(ends[-1]).bit_count() == 1  # 1024 or another power of two: no padding


def test_pieces_fill_sequences_with_even_cost():
    lengths = np.random.default_rng(1).integers(1, 900, 400).tolist()
    tokens, cost = defaultdict(int), defaultdict(float)
    for _, _, length, sequence, offset in assign_pieces(lengths, 1024, 64):
        assert offset == tokens[sequence]
        tokens[sequence] += length
        cost[sequence] += length + length ** 2 / 384
    full = [cost[s] for s, n in tokens.items() if n == 1024]
    assert sum(tokens.values()) == sum(lengths) and len(full) == sum(lengths) // 1024
    assert np.std(full) < 0.25 * np.mean(full)


def test_suffix_array_and_prefixes():
    for n, letters in ((1, 1), (60, 1), (300, 2), (2000, 4)):
        text = np.random.default_rng(n).integers(97, 97 + letters, n).astype(np.uint8)
        data, order = text.tobytes(), suffix_array(text, n)
        assert order.tolist() == sorted(range(n), key=lambda i: data[i:])
        shared = [len(os.path.commonprefix([data[a:], data[b:]])) for a, b in zip(order, order[1:])]
        assert common_prefixes(text, order)[1:].tolist() == shared


def _without_repeats(rows, size):
    seen, out = {}, {}
    for doc_id, text in sorted({(i, t or "") for i, t in rows}):
        data = text.encode()
        covered = np.zeros(len(data), bool)
        for p in range(len(data) - size + 1):
            if seen.setdefault(data[p:p + size], (doc_id, p)) != (doc_id, p):
                covered[p:p + size] = True
        out[doc_id] = bytes(b for b, c in zip(data, covered) if not c)
    return out


@pytest.mark.parametrize("shard_runs", [16_000, 5])
def test_repeats_equal_a_search_by_hand(spark, docs, monkeypatch, shard_runs):
    monkeypatch.setattr(RS.repeated_spans, "__defaults__", (shard_runs,))
    shared = BASE[200:420]
    more = spark.createDataFrame([(100 + i, f"{i} unlike start {i * i} {shared} {i ** 5} end", None, None, None, i) for i in range(40)], SCHEMA)
    rows = docs.filter("doc_id IS NOT NULL").union(more)
    want = _without_repeats([(r.doc_id, r.text) for r in rows.collect()], 100)
    got = RS.remove_repeats(rows, 100).collect()
    assert len(got) == rows.count() and all(r.kept == want[r.doc_id] for r in got)
    assert all(len(r.kept) == r.n_bytes - sum(s.stop - s.start for s in r.spans) for r in got)


def test_groups_equal_all_pairs(spark, docs):
    words = BASE.split()
    near = [(200 + i, " ".join(words[:i] + ["new"] + words[i + 1:]), None, None, None, 0) for i in range(60)]
    rows = docs.union(spark.createDataFrame(near, SCHEMA)).collect()
    got = near_duplicate_groups(docs.union(spark.createDataFrame(near, SCHEMA)), 3, 3).collect()
    prints = {r.doc_id: simhash(r.text, 3) for r in rows if r.doc_id is not None}
    group = {i: i for i in prints}
    for _ in prints:  # smallest id over links until nothing changes
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == group:
            break
        group = new
    assert len(got) == len(rows)
    assert all(r.component_id == (group[10] if r.doc_id is None else group[r.doc_id]) for r in got)
    assert simhash(None, 3) == simhash(" \n", 3) == 0


def test_linked_roots_of_a_tight_ball():
    rng = np.random.default_rng(3)
    points = np.unique(np.concatenate([np.uint64(1) << rng.integers(0, 63, 300).astype(np.uint64), rng.integers(0, 2 ** 63, 3000).astype(np.uint64)]))
    roots = linked_roots(points, 3, block=64)
    ball = np.bitwise_count(points) == 1
    assert len(set(roots[ball].tolist())) == 1 and not set(roots[ball].tolist()) & set(roots[~ball].tolist())


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_mix_reaches_its_targets(spark, docs):
    rows = [(i, "w " * (1 + i % 7), None, "abc"[min(i % 30, 2)] if i % 30 < 29 else None, None, 0) for i in range(3000)]
    mix = mix_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    by, source = defaultdict(int), {r[0]: r[3] for r in rows}
    for r in mix:
        by[source[r.doc_id], r.source_size, r.target] += r.taken
        assert r.taken <= 3 * r.size
    total = sum(r.size for r in mix)
    assert all(abs(taken - target) <= 1 and target <= 3 * size for (_, size, target), taken in by.items())
    assert abs(sum(r.taken for r in mix) - total) <= 4
    odd = mix_documents(docs).collect()
    assert len(odd) == docs.count() and all(r.taken == 0 for r in odd if r.size == 0)


def test_languages(spark, docs):
    made_up = {"aa": "lorem ipsum dolor amet", "bb": "zwark gribble fnord quix"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(made_up[lang].split()).tolist() * 5), lang, None, None, 0)
            for i in range(200) for lang in made_up]
    train = spark.createDataFrame(rows, SCHEMA)
    model = fit_languages(train.filter("doc_id < 150"))
    got = identify_languages(train.filter("doc_id >= 150"), model)
    assert got.filter("lang = lang_pred AND accepted").count() == 100
    odd = identify_languages(docs, model)
    assert odd.count() == docs.count()
    assert {r.doc_id for r in odd.filter("lang_pred = 'und'").collect()} == {0, 1, 2, 3, 5}
    assert identify_languages(docs, fit_languages(docs.limit(0))).filter("accepted").count() == 0


def test_toxicity(spark, docs):
    """Insults here are made-up words with one stem; clean texts hold none."""
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, f"plain text number n{i} about t{i % 50}. " + (f"you are grobzak{'abcdefgh'[i % 8]}x, grobzaky!" if toxic else "fine."), None, None, None, 0))
        labels.append((i, int(toxic)))
    texts, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(texts, labels.filter("doc_id < 300"))
    wrong = score_toxicity(texts, model).join(labels, "doc_id").filter((F.col("score") >= 0.5) != (F.col("toxic") == 1))
    assert wrong.isEmpty()
    odd = score_toxicity(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score < 0.5 for r in odd)
    score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect()


def test_empty_tables(docs, tokenizer):
    none = docs.limit(0)
    for df in (count_tokens(none, tokenizer), pack_documents(none, tokenizer), near_duplicate_groups(none), mix_documents(none),
               RS.remove_repeats(none)):
        assert df.isEmpty()


def test_pipeline_stages(spark, docs, tmp_path):
    import corpus_pipeline
    rows = docs
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, rows, "").write.parquet(f"{tmp_path}/{name}")
        done = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert done.columns == docs.columns
            assert stage(spark, docs.limit(0), "").isEmpty() and stage(spark, docs, "").columns == docs.columns
            rows = done
    assert done.count() > 0 and hashlib.sha1(done.first().ids).digest()
