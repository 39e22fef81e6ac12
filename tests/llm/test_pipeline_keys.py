"""Rows without a doc_id, or with a shared one, get decisions of their own; all texts are made up."""

import numpy as np
import pytest

import corpus_pipeline
from ledgerlens.llm.language import has_letter
from tests.llm.test_language import _text


@pytest.mark.parametrize("doc_id", [None, 5])
def test_no_unlike_text_is_lost(spark, doc_id):
    texts = [(_text(lang, i, 40), lang) for i in range(1000) for lang in ("aa", "bb")]
    rows = [(doc_id, t, lang, "abcd"[i % 4], i) for i, (t, lang) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n int")
    known = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert len(known) >= 0.99 * len(rows)  # the farthest texts of a language may be rejected
    copies = spark.createDataFrame([*rows, *rows[:3], (9, texts[0][0], "aa", "b", -1), (4, texts[1][0], "aa", "b", -2)], docs.schema)
    once = corpus_pipeline.keep_one_of_similar(spark, copies, "").collect()
    lost = {0, 1} if doc_id is None else {1}  # the copy has the smaller id
    assert sorted(r.n for r in once if r.n >= 0) == [i for i in range(len(rows)) if i not in lost]

    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    taken = [sum(r.source == s for r in mixed) for s in "abcd"]  # weights 1, 2, 3, 1 of equal documents
    assert all(abs(n - len(rows) * w / 7) <= 2 for n, w in zip(taken, (1, 2, 3, 1)))


def test_numerals_are_no_letters():
    assert not any(map(has_letter, ["", "½ ² ①", "12_3 !", "①½"])) and all(map(has_letter, ["½a", "漢", "é", "1 x"]))
