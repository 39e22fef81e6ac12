"""Model checks: ridge against the full closed form, k-means invariants, streaming resume."""

import os
import tempfile
from decimal import Decimal

import numpy as np
import pytest

from ledgerlens.config import DEFAULT_CONFIG
from ledgerlens.operators import forecast as FC
from ledgerlens.sources.tables import SCHEMAS, read_table
from ledgerlens.streaming import live_revenue as LR


def test_ridge_matches_full_closed_form(spark, data_root):
    monthly = read_table(spark, os.path.join(data_root, "sf0.01"), "monthly_sales")
    rows = FC.forecast_rows(monthly)
    fit = FC.fit_forecast(rows)
    pdf = rows.select("branch", "month_num", "sales", *FC.FEATURES).toPandas()
    branches = sorted(pdf["branch"].unique())
    x = np.column_stack([pdf[f].astype(float) for f in FC.FEATURES]
                        + [(pdf["branch"] == b).astype(float) for b in branches])
    z = np.column_stack([np.ones(len(pdf)), x])
    pen = np.diag([0.0] + [1.0] * x.shape[1]) * DEFAULT_CONFIG.forecast_alpha
    beta = np.linalg.solve(z.T @ z + pen, z.T @ pdf["sales"].to_numpy())
    assert np.allclose(fit.theta, beta[:7], rtol=1e-6, atol=1e-4)
    levels = {r["branch"]: r["level"] for r in fit.levels.collect()}
    assert np.allclose([levels[b] for b in branches], beta[7:], rtol=1e-6, atol=1e-4)
    pred = z @ beta
    y = pdf["sales"].to_numpy()
    # next-year forecast from the same coefficients, floored at zero
    first = pdf.groupby("branch")["month_num"].min()
    fc = {(r["branch"], r["month_num"]): r["predicted_sales"] for r in FC.forecast_sales(fit).collect()}
    for b in branches[:3]:
        for mth in range(1, 7):
            ang = 2 * np.pi * mth / 12
            feats = [np.sin(ang), np.cos(ang), mth in (5, 6), mth in (7, 8), mth in (10, 11, 12), mth - first[b] + 1]
            want = beta[0] + np.dot(beta[1:7], np.array(feats, dtype=float)) + beta[7 + branches.index(b)]
            assert fc[(b, mth)] == pytest.approx(max(0.0, want), rel=1e-6, abs=1e-3)
    drivers = {r["feature"]: (r["coefficient"], r["rank"]) for r in FC.forecast_drivers(spark, fit).collect()}
    order = sorted(FC.FEATURES, key=lambda f: -abs(beta[1 + FC.FEATURES.index(f)]))
    assert [f for f, _ in sorted(drivers.items(), key=lambda kv: kv[1][1])] == order
    m = FC.fit_metrics(fit).first()
    assert m["r2"] == pytest.approx(1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-6)
    assert m["mae"] == pytest.approx(np.abs(y - pred).mean(), rel=1e-6)


def test_live_revenue_resumes_without_double_counting(spark):
    work = tempfile.mkdtemp(prefix="live-test-")
    schema = SCHEMAS["product_profitability"]

    def part(i, rows):
        full = [(b, "TABLE", "FOOD", "D", p, Decimal(q), Decimal(r), Decimal(0), Decimal(r), Decimal(0), Decimal(0),
                 t, f) for b, p, q, r, t, f in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{work}/in/part-{i}")

    part(0, [("A", "X", "1", "10", "product", "f1"), ("A", "X", "1", "10", "product", "f1"),
             ("B", "Y", "2", "5", "product", "f2"), ("A", "Total", "9", "9", "subtotal", "f1")])
    src, ck, snap = f"{work}/in/part-*", f"{work}/ck", f"{work}/snap"
    LR.start_live_branch_revenue(spark, src, ck, snap, max_files_per_trigger=1).awaitTermination()
    first = {r["branch"]: (r["revenue"], r["n_files"]) for r in LR.live_branch_revenue(spark, snap).collect()}
    assert first == {"A": (Decimal("20"), 1), "B": (Decimal("5"), 1)}
    # restart from the same checkpoint after new rows land: old rows are not counted again
    part(1, [("A", "Z", "1", "7", "product", "f3")])
    LR.start_live_branch_revenue(spark, src, ck, snap, max_files_per_trigger=1).awaitTermination()
    live = LR.live_branch_revenue(spark, snap)
    batch = LR.batch_branch_revenue(spark.read.schema(schema).parquet(src))
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, batch.collect()))
    assert {r["branch"]: r["n_files"] for r in live.collect()} == {"A": 2, "B": 1}


def test_growth_across_a_missing_month(spark):
    from decimal import Decimal

    from ledgerlens.operators.seasonal import branch_month_growth
    months = [("b", 2030, m, Decimal(100)) for m in range(1, 13) if m != 8] + [("b", 2031, 1, Decimal(150))]
    monthly = spark.createDataFrame(months, "branch string, year int, month_num int, sales decimal(20,4)")
    got = {(r["year"], r["month_num"]): r for r in branch_month_growth(monthly).collect()}
    assert got[2031, 1]["yoy_growth_pct"] == 50.0 and got[2031, 1]["mom_growth_pct"] == 50.0
    assert got[2030, 9]["mom_growth_pct"] is None


def _invented_sales(spark, changed=0):
    """Fourteen months of made-up sales; ``changed`` is added from September on."""
    rows = [(b, 2030, m, Decimal(1000 * (i + 1) + 37 * m * (i + 1) % 300 + (changed if m >= 9 else 0)))
            for i, b in enumerate(("a", "b", "c")) for m in range(1 + 3 * (i == 2), 13)]
    return spark.createDataFrame(rows, "branch string, year int, month_num int, sales decimal(20,4)")


def test_backtest_uses_only_earlier_months(spark):
    before, after = ({(r["branch"], r["month_num"]): r for r in FC.forecast_backtest(_invented_sales(spark, c)).collect()}
                     for c in (0, 5000))
    # c opens in April, so it has six months with sales from October on.
    assert set(before) == {(b, m) for b in "ab" for m in range(7, 13)} | {("c", m) for m in (10, 11, 12)}
    for key in before:
        same = before[key]["predicted_sales"] == pytest.approx(after[key]["predicted_sales"], rel=1e-9)
        assert same == (key[1] <= 9)
    errors = [abs(r["sales"] - r["predicted_sales"]) for (_, m), r in before.items() if m == 11]
    assert before["a", 11]["month_mae"] == pytest.approx(np.mean(errors))


def test_plan_adds_up_and_continues_maturity(spark):
    monthly = _invented_sales(spark)
    aliases = spark.createDataFrame([("a", "a", "N"), ("A", "a", "M"), ("b", "b", "N")], SCHEMAS["branch_aliases"])
    fit = FC.fit_forecast(FC.forecast_rows(monthly))
    plan = {(r["level"], r["name"], r["month_num"]): r for r in FC.sales_plan(monthly, fit, aliases).collect()}
    assert {k[:2] for k in plan} == {("branch", "a"), ("branch", "b"), ("branch", "c"), ("region", "M"), ("region", "N"),
                                     ("region", "Unknown"), ("chain", "Chain-wide")}
    for m in range(1, 13):
        total = plan["chain", "Chain-wide", m]
        assert total["n_branches"] == 3
        for level in ("branch", "region"):
            parts = [r for k, r in plan.items() if k[0] == level and k[2] == m]
            assert sum(r["planned_sales"] for r in parts) == pytest.approx(total["planned_sales"])
            assert sum(r["base_sales"] for r in parts) == pytest.approx(total["base_sales"])
    # Twelve more months of maturity than the same month of the base year.
    anew = {(r["branch"], r["month_num"]): r["predicted_sales"] for r in FC.forecast_sales(fit).collect()}
    assert plan["branch", "a", 3]["planned_sales"] - anew["a", 3] == pytest.approx(12 * fit.theta[6])
    assert plan["branch", "c", 2]["base_sales"] == 0


def test_forecast_beside_actuals(spark):
    rows = [("a", 2030, 1, Decimal(10)), ("b", 2030, 1, Decimal(5)), ("a", 2031, 1, Decimal(12)), ("b", 2031, 1, Decimal(0))]
    monthly = spark.createDataFrame(rows, "branch string, year int, month_num int, sales decimal(20,4)")
    forecast = spark.createDataFrame([("a", 1, 11.0), ("a", 2, 7.0)], "branch string, month_num int, predicted_sales double")
    got = {r["month_num"]: tuple(r)[1:] for r in FC.forecast_vs_actual(monthly, forecast).collect()}
    assert got[1] == (15.0, 11.0, 12.0, 2, 1) and got[2] == (None, 7.0, None, 0, 1) and got[3] == (None, None, None, 0, 0)
