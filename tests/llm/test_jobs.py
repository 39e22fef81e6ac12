"""Every column that the jobs return, against plain versions on made-up tables."""

import base64
import hashlib
import os
import random
import re
import struct
import tempfile
import zlib

import pytest
import xxhash
from tokenizers import Tokenizer

from ledgerlens.llm import jobs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    rng = random.Random(5)
    pool = [f"{a}{b}" for a in ("ka", "Lo", "mi", "ré", "su") for b in ("ton", "wer", "飯", "pix", "zal", "")]
    passage = " ".join(rng.choice(pool) for _ in range(60))
    plain = [" ".join(rng.choice(pool) for _ in range(n)) for n in (1, 2, 3, 30, 200, 900)]
    return [None, "", " \t\n", *plain, plain[4], plain[4] + " end", f"before {passage} after", f"{passage} again {passage}",
            "<|endoftext|> inside", "x" * 3000, "no\xa0break ½"]


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="jobs-test-")
    rows = [(i + 1, t, ("web", "book", None)[i % 3], ("en", "de")[i % 2]) for i, t in enumerate(_texts())]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i, *_ in rows], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(i, f"http://made.up/{i}", t) for i, t, *_ in rows], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder, {i: t or "" for i, t, *_ in rows}


def _by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: tuple(v for c, v in r.asDict().items() if c != key) for r in rows}


@pytest.fixture(scope="module")
def tokens(tables):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    return {i: encoder.encode(t, add_special_tokens=False).ids for i, t in tables[1].items()}


def test_packed_sequences(spark, tables, tokens):
    docs, sequences = {i: [] for i in tokens}, {}
    for r in jobs.packed_sequences(spark, tables[0]).collect():
        ids = (tokens[r.doc_id] + [0])[r.start:r.start + r.length]
        assert r.length == len(ids) > 0 and r.doc_tokens == len(tokens[r.doc_id]) + 1
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        docs[r.doc_id].append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces, total in [*((p, len(tokens[i]) + 1) for i, p in docs.items()), *((p, None) for p in sequences.values())]:
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
        assert end == total if total else end <= 1024


def test_token_budget(spark, tables, tokens):
    assert _by_id(jobs.token_budget(spark, tables[0])) == {
        i: (len(t.encode()), len(tokens[i]), len(tokens[i]) > 1024) for i, t in tables[1].items()}


def test_similar_documents(spark, tables):
    prints = {}
    for i, text in tables[1].items():
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert len(set(group.values())) < len(group) - 3
    assert _by_id(jobs.similar_documents(spark, tables[0])) == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_repeated_text(spark, tables):
    seen, want = set(), {}
    for i, text in sorted(tables[1].items()):
        data, removed = text.encode(), set()
        for start in range(len(data) - 99):
            piece = data[start:start + 100]
            removed.update(range(start, start + 100) if piece in seen else ())
            seen.add(piece)
        kept = bytes(b for k, b in enumerate(data) if k not in removed)
        want[i] = (len(data), len(removed), sum(k - 1 not in removed for k in removed), hashlib.sha256(kept).hexdigest())
    assert sum(n > 0 for _, n, *_ in want.values()) >= 4
    assert _by_id(jobs.repeated_text(spark, tables[0])) == want


def test_page_archives(spark, tables):
    last = {t: i for i, t in sorted(tables[1].items())}
    want = {i: (len(t.encode()), base64.b32encode(hashlib.sha1(t.encode()).digest()).decode(),
                "response" if last[t] == i else "revisit", None if last[t] == i else last[t]) for i, t in tables[1].items()}
    assert _by_id(jobs.page_archives(spark, tables[0]), "page_id") == want


def test_source_mix(spark, tables):
    """With weights 1, 2, 3 and no source above three times its size, targets share all words."""
    size = {i: len(WORDS.findall(t)) for i, t in tables[1].items()}
    source = {i: ("web", "book", None)[(i - 1) % 3] for i in size}
    total = {s: sum(n for i, n in size.items() if source[i] == s) for s in ("book", "web", None)}
    target, open_ = {}, {"book": 1, "web": 2, None: 3}
    while open_:
        left = sum(size.values()) - sum(target.values())
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in open_ if share[s] > 3 * total[s]]
        target |= {s: 3.0 * total[s] for s in full} or share
        open_ = {s: w for s, w in open_.items() if s not in target}
    rows = jobs.source_mix(spark, tables[0]).collect()
    assert sorted(r.doc_id for r in rows) == sorted(size)
    taken = dict.fromkeys(total, 0)
    for r in rows:
        s = source[r.doc_id]
        assert (r["size"], r.source_size) == (size[r.doc_id], total[s]) and r.target == pytest.approx(target[s])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[s] += r.taken
    assert all(abs(taken[s] - target[s]) <= max(size.values()) for s in total)


def test_held_out_folds(spark, tables):
    languages, toxicity = (_by_id(job(spark, tables[0])) for job in (jobs.document_languages, jobs.document_toxicity))
    for i, text in tables[1].items():
        fold = zlib.crc32(str(i).encode())
        held_out, lang, score = languages[i][:3]
        assert held_out == (fold % 4 == 2) and 0 <= score <= 1
        assert lang in ({"en", "de"} if any(c.isalpha() for c in text) else {"und"})
        held_out, score, predicted = toxicity[i]
        assert held_out == (fold % 5 == 0) and 0 <= score <= 1 and predicted == int(score >= 0.5)
