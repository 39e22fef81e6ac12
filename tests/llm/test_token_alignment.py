"""Aligned tokens against a plain comparison of all byte ranges; texts are made up."""

import hashlib
import os
from collections import Counter

import pytest

from ledgerlens.llm import jobs
from ledgerlens.llm.token_alignment import align_tokens
from ledgerlens.llm.tokens import token_bytes

TEXTS = [None, "", " ", "a", "a  b \n c ", "<|endoftext|> <s>x</s>", "naïve straße 漢字 🙂 it's", "▁ literal", "tab\tand　wide",
         "unbelievable tokenization", "unbelievable tokenization again", "x" * 3000, "\x00 zero", " leading"]


def _ranges(ids, spelled):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(spelled[i]), i))
        at += len(spelled[i])
    return out


@pytest.fixture(scope="module")
def plain():
    import sentencepiece
    from tokenizers import Tokenizer
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    bytes_a, bytes_b = (token_bytes(os.path.splitext(p)[1], open(p, "rb").read()) for p in paths)
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    found = []
    for text in TEXTS:
        a = _ranges(first.encode(" " + text, add_special_tokens=False).ids if text else [], bytes_a)
        b = _ranges(second.encode(text) if text else [], bytes_b)
        if any(b"".join(spelled[i] for *_, i in side) != (" " + (text or "")).encode() for side, spelled in ((a, bytes_a), (b, bytes_b))):
            a = b = []
        links = [(i, j) for s, e, i in a for t, f, j in b if max(s, t) < min(e, f)]
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = ["|".join(",".join(str(i) for s, _, i in side if start <= s < stop) for side in (a, b))
                  for start, stop in zip([0, *cuts], cuts)]
        found.append((len(a), len(b), len(cuts), links, ";".join(groups)))
    counts = Counter(pair for *_, links, _ in found for pair in set(links))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    return paths, [(a, b, cuts, len(links), sum(counts[p] == best[p[0]] for p in links), sum(map(counts.__getitem__, links)), groups)
                   for a, b, cuts, links, groups in found]


@pytest.mark.parametrize("memory_pairs", [1000, 3])
def test_alignment_equals_all_pairs_of_ranges(spark, plain, memory_pairs):
    paths, expected = plain
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(TEXTS)], "doc_id long, text string, a string, row int")
    got = {r[0]: tuple(r[1:]) for r in align_tokens(docs, *paths, memory_pairs=memory_pairs).collect()}
    assert got == dict(enumerate(expected))
    assert sum(r[0] == 0 for r in expected) == 3  # null, empty, and a literal mark that one side reads as a blank
    assert align_tokens(docs.limit(0), *paths).count() == 0


def test_repeated_rows_and_missing_ids_each_count(spark, plain):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert [(r.n_links, r.n_best, r.count_sum) for r in align_tokens(docs, *plain[0]).collect()] == [(1, 1, 3)] * 3


def test_job_digests_groups(spark, plain, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.groups_sha256 for r in jobs.tokenizer_alignment(spark, str(tmp_path)).collect()}
    assert got == {i: hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else "" for i, r in enumerate(plain[1])}
