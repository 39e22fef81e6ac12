"""Approximate menu queries against their exact counterparts on the stored tables."""

import os

from pyspark.sql import functions as F

from ledgerlens.plans import jobs


def test_approx_breadth_within_tolerance(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    items = jobs.tag_items(spark, d)
    exact = (items.groupBy("branch").agg(F.countDistinct("product").alias("n"))
             .select(F.lit("branch_items").alias("kind"), F.col("branch").alias("name"), "n")
             .unionByName(items.groupBy("product").agg(F.countDistinct("branch").alias("n"))
                          .select(F.lit("item_branches").alias("kind"), F.col("product").alias("name"), "n")))
    j = jobs.approx_menu_breadth(spark, d).join(exact, on=["kind", "name"], how="full").collect()
    errs = [abs(r["estimate"] - r["n"]) / r["n"] for r in j]
    assert len(errs) == exact.count()
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_medians_within_one_percent_of_rank(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    approx = jobs.approx_menu_quadrants(spark, d)
    exact = jobs.menu_quadrants(spark, d)
    meds = approx.select("category", "qty_median", "margin_median").distinct().collect()
    for m in meds:
        rows = exact.filter(F.col("category") == m["category"])
        n = rows.count()
        for col, med in (("qty", m["qty_median"]), ("profit_margin", m["margin_median"])):
            below = rows.filter(F.col(col) < med).count()
            at_or_below = rows.filter(F.col(col) <= med).count()
            middle = (n + 1) / 2
            assert below - 0.01 * n <= middle <= at_or_below + 0.01 * n + 1
    # classes follow from the reported medians
    bad = approx.filter(
        F.col("bcg_class") != F.when((F.col("qty") >= F.col("qty_median")) & (F.col("profit_margin") >= F.col("margin_median")), "Star")
        .when(F.col("qty") >= F.col("qty_median"), "Plow Horse")
        .when(F.col("profit_margin") >= F.col("margin_median"), "Puzzle").otherwise("Dog"))
    assert bad.count() == 0
