"""Medians and ranks found over all tasks equal those of windows; small rows are made up."""

import os
from dataclasses import replace

import numpy as np

from ledgerlens.config import DEFAULT_CONFIG
from ledgerlens.functions.positions import group_medians, with_rank_pct
from ledgerlens.operators import menu as M
from ledgerlens.plans import jobs


def test_medians_and_ranks_with_many_ties(spark):
    rng = np.random.default_rng(3)
    values = {"a": rng.integers(0, 5, 301), "b": rng.integers(0, 1000, 400), "c": np.array([7]), "d": np.array([1, 4])}
    rows = [(g, float(v), i) for g, own in values.items() for i, v in enumerate(own)]
    df = spark.createDataFrame(rows, "g string, v double, i int").repartition(7)
    assert {r.g: r.m for r in group_medians(df, "g", {"v": "m"}).collect()} == {g: np.median(own) for g, own in values.items()}
    for r in with_rank_pct(df, "g", "v", "rank").collect():
        own = values[r.g]
        assert r.rank == ((own < r.v).sum() + ((own == r.v).sum() + 1) / 2) / len(own)
    assert group_medians(df.limit(0), "g", {"v": "m"}).count() == 0


def test_menu_results_do_not_depend_on_the_way(spark, data_root):
    items, large = jobs.tag_items(spark, os.path.join(data_root, "sf0.001")), replace(DEFAULT_CONFIG, large_menu=True)
    for job in (M.menu_quadrants, M.menu_scores):
        assert sorted(map(str, job(items, large).collect())) == sorted(map(str, job(items).collect()))
