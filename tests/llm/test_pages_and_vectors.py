"""Archives and vector searches, compared with plain versions on small made-up rows."""

import base64
import hashlib

import numpy as np
import pytest

from ledgerlens.llm import approx_search
from ledgerlens.llm.approx_search import approximate_nearest, best_places, forest_candidates, hash_strings
from ledgerlens.llm.exact_search import exact_nearest
from ledgerlens.llm.warc import chunked, join_segments, read_archives, unchunked, write_archives


def test_archives_give_pages_back(spark, tmp_path):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 50_000, "a\r\n\r\nWARC/1.1\r\n" * 900, "0\r\n\r\n"]
    rows = [(i, f"http://made.up/{i}\r\nX: y", h, 1) for i, h in enumerate(html)] + [(6, "http://made.up/6", html[6], 1)]
    rows += [(4, None, html[4], 2), (None, "http://made.up/n", "lost", 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int")
    write_archives(pages, f"{tmp_path}/warc", segment_bytes=1000, records_per_file=20)
    got = read_archives(spark, f"{tmp_path}/warc").collect()
    assert len(got) == len(rows)
    latest = {"": 1, "<p>é</p>": 3, "x" * 50_000: 4, html[5]: 5, html[6]: 6}
    for r in got:
        text = "lost" if r.page_id is None else html[r.page_id] or ""
        first = r.page_id is None or latest[text] == r.page_id
        assert r.payload_bytes == len(text.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", latest[text]))
        assert r.payload == (text.encode() if first else None)


def test_segments_and_chunks():
    assert unchunked(chunked(b"")) == b"" and unchunked(chunked(b"ab" * 5000, 7)) == b"ab" * 5000
    assert join_segments([(2, 4, b"cd"), (1, None, b"ab")]) == (b"abcd", 1)
    for broken in ([(2, 4, b"cd")], [(1, None, b"ab"), (2, 5, b"cd")], [(1, None, b"ab")]):
        with pytest.raises(ValueError):
            join_segments(broken)


@pytest.fixture(scope="module")
def vectors(spark):
    """600 vectors, some equal, with odd ones that take no part."""
    v = np.random.default_rng(5).standard_normal((600, 24)).astype(np.float32) / 5
    v[100:140] = v[60]
    rows = [(i, x.tolist(), "own") for i, x in enumerate(v)]
    odd = [(1000, None, ""), (1020, [], ""), (1040, [None] * 24, ""), (1060, [float("nan")] * 24, ""), (None, v[0].tolist(), "")]
    return v.astype(float), spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<float>, score string")


def _best(v, every, k):
    out = {}
    for q in range(0, len(v), every):
        score = v @ v[q]
        score[q] = -np.inf
        out[q] = [int(i) for i in np.lexsort((np.arange(len(v)), -score))[:k]]
    return out


def _found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_exact_search(vectors):
    v, df = vectors
    assert _found(exact_nearest(df)) == _best(np.floor(v * 256), 50, 5)
    assert exact_nearest(df.limit(0)).isEmpty()
    assert exact_nearest(df.filter("vec_id IN (0, 1, 2)")).count() == 2


def test_approximate_search(vectors):
    v, df = vectors
    want, got = _best(v, 20, 20), _found(approximate_nearest(df))
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    assert np.mean([len({*got[q]} & {*want[q]}) / 20 for q in want]) >= 0.9


@pytest.mark.parametrize("wanted", [1, 40, 300, 10_000])
def test_forest_takes_the_longest_prefix_with_enough_rows_in_few_steps(monkeypatch, wanted):
    rows = np.random.default_rng(3).standard_normal((200, 8))
    rows[50:60] = rows[0]
    strings, searches, search = hash_strings(rows, 4), [], np.searchsorted
    monkeypatch.setattr(approx_search.np, "searchsorted", lambda *x: searches.append(1) or search(*x))
    for q, near in enumerate(forest_candidates(rows[:20], rows, 4, wanted)):
        alike = next(a for d in range(33) if (a := strings >> d == strings[:, q:q + 1] >> d).sum() >= wanted or d == 32)
        assert near.tolist() == np.flatnonzero(alike.any(0)).tolist()
    assert len(searches) <= 2 * 4 * 7


def test_best_places_equal_a_full_sort():
    for scores in ([], [1.0], [2.0, 5.0, 2.0, 5.0, 2.0, 1.0], [np.nan, 1.0, np.nan, 3.0], [np.inf, np.nan, -np.inf, 0.0, np.inf]):
        scores = np.array(scores)
        for k in (1, 3, 9):
            assert best_places(scores, k).tolist() == np.lexsort((np.arange(len(scores)), -scores))[:k].tolist()
