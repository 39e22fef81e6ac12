"""Edge cases of the analyses on small hand-built rows."""

from decimal import Decimal as D

import pytest

from ledgerlens.config import MONTH_NAMES
from ledgerlens.operators import branches as B
from ledgerlens.operators import menu as M
from ledgerlens.operators import seasonal as S
from ledgerlens.operators import sizes as SZ
from ledgerlens.sources.tables import SCHEMAS


def _dist(spark, rows):
    return spark.createDataFrame(rows, "size string, qty double, revenue double, profit double, avg_price double, "
                                       "avg_profit double, pct_of_total double")


def test_size_uplift_without_large_uses_assumed_price(spark):
    dist = _dist(spark, [("SMALL", 100.0, 300.0, 0.0, 3.0, 0.0, 50.0), ("MEDIUM", 100.0, 400.0, 0.0, 4.0, 0.0, 50.0)])
    row = SZ.size_upgrade_revenue(dist).first()
    assert row["large_missing"] is True
    assert row["uplift"] == pytest.approx(100 * 0.1 * (4 - 3) + 100 * 0.1 * (4 * 1.2 - 4))


def test_size_uplift_is_zero_without_small(spark):
    dist = _dist(spark, [("MEDIUM", 100.0, 400.0, 0.0, 4.0, 0.0, 50.0), ("LARGE", 100.0, 500.0, 0.0, 5.0, 0.0, 50.0)])
    row = SZ.size_upgrade_revenue(dist).first()
    assert row["uplift"] == 0.0 and row["large_missing"] is False


def _monthly(spark, rows):
    full = [(b, y, D(0), MONTH_NAMES[m - 1], D(str(s)), m, "f") for b, y, m, s in rows]
    return spark.createDataFrame(full, SCHEMAS["monthly_sales"])


def test_peak_trough_all_zero_and_ties(spark):
    rows = [("Z", 2030, m, 0) for m in range(1, 13)]
    rows += [("T", 2030, m, 5 if m in (3, 7) else (1 if m in (2, 9) else 0)) for m in range(1, 13)]
    got = {r["branch"]: (r["peak_month"], r["trough_month"], r["trough_sales"])
           for r in B.branch_peak_trough(_monthly(spark, rows)).collect()}
    assert got["Z"] == ("January", "N/A", None)
    assert got["T"] == ("March", "February", 1.0)


def test_resilience_needs_all_months_and_counts_closed_ones(spark):
    full = [("A", 2030, m, 10 if m not in (5, 6) else 20) for m in range(1, 13)]
    closed = [("C", 2030, m, 0 if m <= 6 else 10) for m in range(1, 13)]
    gap = [("G", 2030, m, 10) for m in range(1, 12)]
    got = {r["branch"]: r["resilience"] for r in S.trough_resilience(_monthly(spark, full + closed + gap)).collect()}
    assert got["A"] == pytest.approx(200.0)
    assert got["C"] == 0.0
    assert got["G"] is None


def test_quadrant_ties_at_the_median_count_as_high(spark):
    rows = spark.createDataFrame([("a", "FOOD", "D", 1.0, 10.0), ("b", "FOOD", "D", 2.0, 20.0), ("c", "FOOD", "D", 3.0, 30.0)],
                                 "product string, category string, division string, qty double, profit_margin double")
    got = {r["product"]: r["bcg_class"] for r in M.classify(rows).collect()}
    assert got == {"a": "Dog", "b": "Star", "c": "Star"}
