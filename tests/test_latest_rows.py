"""The store of latest rows: space follows the keys, and batches may run again."""

import os
import tempfile

from pyspark.sql.types import StructType

from ledgerlens.streaming.latest_rows import LatestRowsWriter, latest_rows

KEY, SCHEMA = ("k",), StructType().add("k", "integer").add("v", "integer")


def _batch(spark, n):
    return spark.createDataFrame([(n % 3, n), (None, -n)], SCHEMA)


def _rows(spark, folder, through=None):
    return {r.k: r.v for r in latest_rows(spark, folder, KEY, SCHEMA, through).collect()}


def test_old_batches_are_gathered_and_removed(spark):
    folder = tempfile.mkdtemp(prefix="latest-test-")
    assert _rows(spark, folder) == {}
    writer = LatestRowsWriter(folder, KEY, SCHEMA, gather_every=3)
    for n in range(12):
        writer.write(_batch(spark, n), n)
        want = {i % 3: i for i in range(n + 1)} | {None: -n}
        assert _rows(spark, folder) == want
        if n:
            assert _rows(spark, folder, n - 1) == {i % 3: i for i in range(n)} | {None: 1 - n}
    assert sorted(os.listdir(folder)) == ["batch=10", "batch=11", "batch=9", "full"]
    assert sorted(os.listdir(f"{folder}/full")) == ["batch=11", "batch=8"]


def test_a_restart_repeats_the_last_batch(spark):
    """The second run writes batch 5 again and removes nothing that the first one wrote."""
    folder = tempfile.mkdtemp(prefix="latest-test-")
    first, second = (LatestRowsWriter(folder, KEY, SCHEMA, gather_every=3) for _ in range(2))
    for n in range(6):
        first.write(_batch(spark, n), n)
    kept = {d for d in os.listdir(folder)}
    for n in range(5, 9):
        second.write(_batch(spark, n), n)
    assert _rows(spark, folder) == {0: 6, 1: 7, 2: 8, None: -8}
    assert kept <= set(os.listdir(folder)) | {"batch=5"}
