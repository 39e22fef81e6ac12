"""Recommendation thresholds on both sides, on small hand-built analysis rows."""

from ledgerlens.operators import actions as R


def _rows(df):
    return [tuple(r) for r in df.select(*R.ACTION_COLUMNS).orderBy("seq").collect()]


def test_cross_sell_gap_threshold(spark):
    gaps = spark.createDataFrame([
        ("A", 100.0, 20.0, 35.0, True, 15.0, 15.0), ("B", 100.0, 19.9, 35.0, True, 15.1, 15.1),
        ("C", 100.0, 40.0, 35.0, False, -5.0, -5.0), ("D", 100.0, 20.0, 35.0, True, 15.0, 15.0)],
        "branch string, bev_qty double, food_attach_rate double, chain_mean double, is_low boolean, "
        "gap double, potential_qty double")
    got = _rows(R.cross_sell_actions(gaps))
    assert [(s, b, p) for _, s, b, p, *_ in got] == [("B", "B", "HIGH"), ("A", "A", "MEDIUM"), ("D", "D", "MEDIUM")]
    assert got[0][0] == 1 and got[-1][0] == 3


def test_modifier_gap_threshold_and_order(spark):
    attach = spark.createDataFrame([
        ("A", 1.0, 1.0, 1.0, 5.0, 25.0, 20.0), ("B", 1.0, 1.0, 1.0, 4.5, 25.0, 20.5),
        ("C", 1.0, 1.0, 1.0, 25.0, 25.0, 0.0), ("D", 1.0, 1.0, 1.0, None, 25.0, None)],
        "branch string, mod_qty double, mod_revenue double, bev_qty double, mod_attach_rate double, "
        "chain_mean double, gap double")
    got = _rows(R.modifier_actions(attach))
    assert [(b, p) for _, _, b, p, *_ in got] == [("A", "MEDIUM"), ("B", "HIGH")]


def test_channel_revenue_threshold_and_top_ten(spark):
    rows = [(f"B{i:02d}", False, 1_000_000.0 * i, 0.5, 20.0, 1.0, 0) for i in range(12)]
    rows += [("BIG", False, 30_000_000.0, 0.0, 20.0, 1.0, 0), ("BIGGER", False, 30_000_001.0, 0.0, 20.0, 1.0, 0),
             ("ACTIVE", True, 90_000_000.0, 5.0, 20.0, None, 0)]
    ws = spark.createDataFrame(rows, "branch string, is_active boolean, total_revenue double, delivery_pct double, "
                                     "benchmark double, potential double, rank int")
    got = _rows(R.channel_actions(ws))
    assert len(got) == 10
    assert [(b, p) for _, _, b, p, *_ in got[:3]] == [("BIGGER", "HIGH"), ("BIG", "MEDIUM"), ("B11", "MEDIUM")]


def test_seasonal_resilience_cutoff(spark):
    summary = spark.createDataFrame([(10.0, 20.0, 5.0, 30.0, 40.0)],
                                    "low_total double, summer_total double, avg_monthly double, q3_total double, "
                                    "q4_total double")
    res = spark.createDataFrame([("A", 60.0), ("B", 60.1), ("C", 90.0), ("D", None), ("E", 70.0), ("F", 80.0),
                                 ("G", 75.0), ("H", 65.0)], "branch string, resilience double")
    got = _rows(R.seasonal_actions(summary, res))
    assert [s for _, s, *_ in got[:3]] == ["Seasonal Low (May-Jun)", "Summer Peak (Jul-Aug)", "Q4 Holidays (Oct-Dec)"]
    assert [b for _, _, b, *_ in got[3:]] == ["C", "F", "G", "E", "H"]


def test_playbook_thresholds(spark):
    # chain means: food 30, mod 30, delivery 3, margin 60
    sc = spark.createDataFrame([
        ("A", 25.0, 30.0, 3.0, 60.0), ("B", 24.9, 19.9, 0.5, 56.9), ("C", 14.9, 9.9, 6.0, 57.0),
        ("D", 55.2, 60.2, 2.5, 66.1)],
        "branch string, food_attach_rate double, mod_attach_rate double, delivery_pct double, profit_margin double")
    got = [(b, s, p) for _, s, b, p, *_ in _rows(R.playbook_actions(sc))]
    assert got == [("B", "food_attach_rate", "MEDIUM"), ("B", "mod_attach_rate", "MEDIUM"),
                   ("B", "delivery_pct", "MEDIUM"), ("B", "profit_margin", "HIGH"),
                   ("C", "food_attach_rate", "HIGH"), ("C", "mod_attach_rate", "HIGH")]
