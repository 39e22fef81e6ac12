"""Plan checks and partition invariance."""

import os

import pytest

from ledgerlens.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", ["cross_sell_matrix", "menu_scores", "branch_scorecard", "channel_mix",
                                  "load_product_profitability", "export_manifest", "prioritize_actions",
                                  "forecast_features", "division_mix"])
def test_no_python_evaluation_in_plans(spark, data_root, name):
    plan = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert not any(node in text for node in PYTHON_NODES)


def test_filters_reach_the_scan(spark, data_root):
    plan = jobs.cross_sell_matrix(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "EqualTo(row_type,product)" in text.replace(" ", "")
    assert "cost_pct" not in text and "profit_pct" not in text


def test_results_do_not_depend_on_partitioning(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            out.append({name: sorted(map(tuple, getattr(jobs, name)(spark, d).collect()), key=str)
                        for name in ("cross_sell_gaps", "menu_class_summary", "branch_vs_chain",
                                     "size_upgrade_revenue", "playbook_actions")})
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_concurrent_checkpoints_match_the_plain_plans(spark, data_root):
    from ledgerlens.plans import pipeline
    from ledgerlens.sources.tables import load_tables
    from ledgerlens.functions.items import tag_items

    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    items = tag_items(t.products)
    plain = pipeline.revenue_analyses(t, items, materialized=False)
    stored = pipeline.revenue_analyses(t, items, materialized=True)
    assert plain.keys() == stored.keys()
    for name in plain:
        assert sorted(map(tuple, plain[name].collect()), key=str) == \
            sorted(map(tuple, stored[name].collect()), key=str), name
    assert pipeline.materialize_all({}) == {}


def test_shared_load_results_equal_the_standalone_jobs(spark, data_root):
    from ledgerlens.plans import pipeline

    d = os.path.join(data_root, "sf0.001")
    r = pipeline.run_all(spark, d)
    assert all(hasattr(jobs, name) for name in r)
    assert "forecast_rows" not in r
    for name in ("menu_scores", "forecast_features", "declining_branches", "branch_features",
                 "standardize_features", "fit_forecast", "prioritize_actions", "executive_kpis",
                 "branch_action_cards", "top_urgent_actions", "action_distribution"):
        assert r[name].columns == getattr(jobs, name)(spark, d).columns, name
        assert sorted(map(tuple, r[name].collect()), key=str) == \
            sorted(map(tuple, getattr(jobs, name)(spark, d).collect()), key=str), name
    counts = {row["result"]: row["rows"] for row in pipeline.result_counts(r).collect()}
    assert set(counts) == set(r)


@pytest.mark.parametrize("name", ["menu_quadrants", "menu_kill_list", "quadrant_actions", "menu_scores", "menu_map",
                                  "menu_score_actions", "size_distribution", "size_upgrade_revenue", "size_actions",
                                  "modifier_attach"])
def test_products_are_read_once(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") <= 1  # none after a checkpoint
