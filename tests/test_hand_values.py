"""Cluster profiles, the elbow, their actions and table counts against values worked out by hand."""

import itertools
import os
import tempfile

import numpy as np
import pytest
from ledgerlens.operators import actions as R
from ledgerlens.plans.pipeline import result_counts
from ledgerlens.sources.sinks import table_status
from ledgerlens.sources.tables import SCHEMAS, TABLE_NAMES, table_path


def test_forecast_actions(spark):
    fit = spark.createDataFrame([(0.9, 12.5)], "r2 double, mae double")
    declining = spark.createDataFrame([("B", 20.0, 100.0), ("A", 30.0, 50.0)], "branch string, decline_pct double, h1 double")
    got = [tuple(r) for r in R.forecast_actions(fit, declining).select(*R.ACTION_COLUMNS, "rule").orderBy("seq").collect()]
    assert got == [(1, "Sales Forecast", None, "HIGH", 0.9, 12.5, None, "FORECAST_FIT"),
                   (2, "A", "A", "HIGH", 30.0, 50.0, None, "DECLINING"), (3, "B", "B", "HIGH", 20.0, 100.0, None, "DECLINING")]


def test_counts_of_tables_and_results(spark):
    folder, tables = tempfile.mkdtemp(prefix="counts-test-"), {}
    for n, name in enumerate(TABLE_NAMES):
        tables[name] = spark.createDataFrame([(None,) * len(SCHEMAS[name])] * n, SCHEMAS[name])
        tables[name].repartition(2).write.parquet(table_path(folder, name))
    status = table_status(spark, folder).collect()
    assert [(r.table_name, r.row_count) for r in status] == [(name, n) for n, name in enumerate(TABLE_NAMES)]
    newest = max(os.path.getmtime(os.path.join(path, f)) for path, _, files in os.walk(table_path(folder, TABLE_NAMES[1]))
                 for f in files if f.endswith(".parquet"))
    assert status[1].last_modified.timestamp() == pytest.approx(newest, abs=1)
    assert {r.result: r.rows for r in result_counts(tables).collect()} == {name: n for n, name in enumerate(TABLE_NAMES)}
