"""Refresh of the stored tables from a batch of raw exports."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from ledgerlens.operators import branches
from ledgerlens.sources import sinks as SK
from ledgerlens.sources.tables import TABLE_NAMES, is_ready, load_tables, read_table


def test_refresh_writes_status_of_new_tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    t = load_tables(spark, d)
    divisions = t.products.select("division").filter(F.col("division").isNotNull()).distinct()
    out = os.path.join(tempfile.mkdtemp(prefix="refresh-test-"), "tables")
    status = {r["table_name"]: r["row_count"] for r in
              SK.refresh_tables(spark, read_table(spark, d, "report_lines"), t.aliases, divisions, out).collect()}
    assert set(status) == set(TABLE_NAMES) and all(v > 0 for v in status.values())
    assert is_ready(spark, out)
    with pytest.raises(ValueError, match="no completed set"):
        load_tables(spark, tempfile.mkdtemp(prefix="not-ready-"), require_ready=True)
    # the copy of an upload is parsed once
    monthly = read_table(spark, out, "monthly_sales")
    assert monthly.select("file").distinct().count() == 1
    # the new folder is a complete set: analyses run on it
    assert branches.branch_peak_trough(load_tables(spark, out, require_ready=True).monthly).count() > 0
    assert load_tables(spark, out).aliases.count() == t.aliases.count()
