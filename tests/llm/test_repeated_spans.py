"""Texts that share a doc_id, or have none, are documents of their own; all texts are made up."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.repeated_spans import remove_repeats
from tests.llm.test_text import _without_repeats


def test_many_texts_without_an_id(spark):
    """Among 1500 texts many pairs agree in any 16 bits of a hash; one text in three repeats a shared part."""
    rng = np.random.default_rng(5)
    letters = lambda n: bytes(rng.integers(97, 123, n).astype(np.uint8)).decode()
    shared = letters(150)
    texts = [letters(int(rng.integers(110, 400))) + shared * (i % 3 == 0) for i in range(1500)]
    rows = spark.createDataFrame([(None if i % 2 else 7, t) for i, t in enumerate(texts)], "doc_id long, text string")
    order = [r.text for r in rows.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).collect()]
    want = _without_repeats(list(enumerate(order)), 100)
    assert sorted(r.kept for r in remove_repeats(rows, 100).collect()) == sorted(want.values())
