"""The merged action table and what is derived from it, on a few made-up actions with results worked out by hand."""

import pytest

from ledgerlens.operators import report as P
from ledgerlens.operators.actions import quadrant_actions

ACTION = "seq int, subject string, branch string, priority string, metric double, benchmark double, potential double, rule string"


@pytest.fixture
def actions(spark):
    items = [("A", "FOOD", "D", 1.0, 2.0, 3.0)]
    kills = spark.createDataFrame([(1, *items[0])], "rank int, product string, category string, division string, qty double, profit double, profit_margin double")
    ranks = spark.createDataFrame([("Puzzle", 1, "B", 50.0), ("Puzzle", 11, "X", 1.0), ("Plow Horse", 1, "C", 4.0), ("Star", 1, "S", 9.0)],
                                  "bcg_class string, rank int, product string, profit_margin double")
    return P.prioritize_actions({
        "Size Upsell": spark.createDataFrame([(1, "All", None, None, 9.0, None, 10.0, "SIZE_UPSELL")], ACTION),
        "Seasonal Strategy": spark.createDataFrame([(1, "Summer", None, "LOW", None, None, None, "SEASON")], ACTION),
        "Cross-Sell": spark.createDataFrame([(2, "North", "North", "HIGH", 5.0, 7.5, 20.0, "FOOD_ATTACH"),
                                             (1, "South", "South", "MEDIUM", 6.0, 7.5, 1.0, "FOOD_ATTACH")], ACTION),
        "Menu Engineering": quadrant_actions(kills, ranks), "Channel Expansion": None})


def test_order_defaults_and_categories(actions):
    got = actions.orderBy("rank").select("rank", "source", "seq", "subject", "branch", "category", "priority", "metric", "benchmark", "potential")
    assert [tuple(r) for r in got.collect()] == [
        (1, "Cross-Sell", 2, "North", "North", "Cross-Sell", "HIGH", 5.0, 7.5, 20.0),
        (2, "Menu Engineering", 1, "A", "Chain-wide", "KILL", "HIGH", 3.0, None, None),
        (3, "Menu Engineering", 2, "B", "Chain-wide", "PROMOTE", "HIGH", 50.0, None, None),
        (4, "Cross-Sell", 1, "South", "South", "Cross-Sell", "MEDIUM", 6.0, 7.5, 1.0),
        (5, "Menu Engineering", 3, "C", "Chain-wide", "REPRICE", "MEDIUM", 4.0, None, None),
        (6, "Size Upsell", 1, "All", "Chain-wide", "Size Upsell", "MEDIUM", 9.0, None, 10.0),
        (7, "Seasonal Strategy", 1, "Summer", "Summer", "Seasonal Strategy", "LOW", None, None, None)]


def test_sentences(actions):
    first = actions.filter("rank = 1").first()
    assert first.insight == "North: 5.0 against 7.5"
    assert first.action == "Train staff to suggest food with every drink (potential 20.0)"


def test_counts_and_most_urgent(actions):
    assert {tuple(r) for r in P.action_distribution(actions).collect()} == {
        ("Cross-Sell", "HIGH", 1), ("Cross-Sell", "MEDIUM", 1), ("Menu Engineering", "HIGH", 2), ("Menu Engineering", "MEDIUM", 1),
        ("Size Upsell", "MEDIUM", 1), ("Seasonal Strategy", "LOW", 1)}
    urgent = P.top_urgent_actions(actions, n=1).select("source", "n_high", "pos", "rank", "subject")
    assert {tuple(r) for r in urgent.collect()} == {("Cross-Sell", 1, 1, 1, "North"), ("Menu Engineering", 2, 1, 2, "A")}
    assert [r.source for r in P.top_urgent_actions(actions, n=5, max_sources=1).collect()] == ["Cross-Sell"]


def test_branch_cards(spark, actions):
    scores = spark.createDataFrame([("North", "R", 1.0, 2.0, 3.0, 4.0, 5.0), ("West", None, 1.0, 2.0, 3.0, 4.0, 5.0)],
                                   "branch string, region string, total_revenue double, profit_margin double, food_attach_rate double, "
                                   "mod_attach_rate double, delivery_pct double")
    months = spark.createDataFrame([("North", "May")], "branch string, peak_month string")
    cards = {r.branch: r for r in P.branch_action_cards(scores, months, actions).collect()}
    assert (cards["North"].peak_month, cards["North"].n_high, cards["North"].n_actions) == ("May", 1, 1)
    assert [(a["rank"], a.subject) for a in cards["North"].actions] == [(1, "North")]
    assert (cards["West"].peak_month, cards["West"].n_high, cards["West"].n_actions, cards["West"].actions) == ("N/A", 0, 0, [])


def test_executive_summary(spark, actions):
    one = lambda row, schema: spark.createDataFrame([row], schema)
    summary = P.executive_kpis(
        actions, one((10.5,), "chain_mean double"), one((3.5,), "chain_mean double"), one((99.0,), "uplift double"),
        spark.createDataFrame([(True, 12.0), (False, 12.0), (False, 12.0)], "is_active boolean, benchmark double"),
        spark.createDataFrame([(1,), (2,)], "rank int"), one((0.9,), "r2 double")).first()
    assert summary.asDict() == {"total_actions": 7, "high_actions": 3, "other_actions": 4, "mean_food_attach": 10.5, "mean_modifier_attach": 3.5,
                                "size_uplift": 99.0, "inactive_delivery_branches": 2, "active_delivery_share": 12.0, "kill_list_size": 2, "forecast_r2": 0.9}
