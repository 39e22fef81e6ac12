"""Item tagging, sizes and shared expressions on small hand-built rows."""

from decimal import Decimal

import numpy as np

from pyspark.sql import functions as F

from ledgerlens.functions.exprs import avg_tie_rank_pct, r1
from ledgerlens.functions.items import sized_items, split_sizes, tag_items
from ledgerlens.sources.tables import SCHEMAS


def _products(spark, rows):
    full = [(b, s, c, d, p, Decimal(q), Decimal(r), Decimal("1"), Decimal(r) - 1, Decimal(0), Decimal(0), t, "f")
            for b, s, c, d, p, q, r, t in rows]
    return spark.createDataFrame(full, SCHEMAS["product_profitability"])


def test_modifier_and_topping_flags(spark):
    df = _products(spark, [
        ("B", "TABLE", "BEVERAGES", "D", "ADD OAT MILK", "2", "0", "product"),
        ("B", "TABLE", "BEVERAGES", "D", "ADDITIVE FREE SYRUP", "2", "3", "product"),
        ("B", "TABLE", "BEVERAGES", "D", "DECAFEINATED LATTE", "1", "3", "product"),
        ("B", "TABLE", "FOOD", "D", "YOGHURT COMBO", "1", "0", "product"),
        ("B", "TABLE", "FOOD", "D", "PAID COMBO", "1", "5", "product"),
        ("B", "TABLE", None, None, "MYSTERY COMBO", "1", "0", "product"),
        ("B", None, None, None, "Total By Branch", "9", "9", "subtotal"),
    ])
    got = {r["product"]: (r["is_modifier"], r["is_topping"]) for r in tag_items(df).collect()}
    assert got == {"ADD OAT MILK": (True, False), "ADDITIVE FREE SYRUP": (False, False),
                   "DECAFEINATED LATTE": (True, False), "YOGHURT COMBO": (False, True),
                   "PAID COMBO": (False, False), "MYSTERY COMBO": (False, False)}


def test_split_sizes_edges(spark):
    df = spark.createDataFrame([("LATTE LARGE",), ("LATTE  SMALL",), ("LARGE",), ("LATTE large",),
                                ("MEDIUM LATTE",), ("TEA MEDIUM",)], "product string")
    got = {r["product"]: (r["base_product"], r["size"]) for r in split_sizes(df).collect()}
    assert got == {"LATTE LARGE": ("LATTE", "LARGE"), "LATTE  SMALL": ("LATTE", "SMALL"),
                   "LARGE": ("LARGE", None), "LATTE large": ("LATTE large", None),
                   "MEDIUM LATTE": ("MEDIUM LATTE", None), "TEA MEDIUM": ("TEA", "MEDIUM")}


def test_sized_items_skip_modifiers(spark):
    df = _products(spark, [("B", "TABLE", "BEVERAGES", "D", "ADD SHOT LARGE", "1", "1", "product"),
                           ("B", "TABLE", "FOOD", "D", "CAKE SMALL", "1", "1", "product")])
    got = [(r["base_product"], r["size"]) for r in sized_items(tag_items(df)).collect()]
    assert got == [("CAKE", "SMALL")]


def test_r1_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (2.45,), (-0.25,), (1.05,)], "x double")
    got = [r[0] for r in df.select(r1(F.col("x"))).collect()]
    assert got == [float(np.round(v, 1)) for v in (0.25, 0.35, 2.45, -0.25, 1.05)]


def test_average_tie_rank(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 3.0), ("b", 5.0)], "g string, x double")
    got = sorted(tuple(r) for r in df.select("g", "x", avg_tie_rank_pct("x", ["g"]).alias("p")).collect())
    assert got == [("a", 1.0, 0.25), ("a", 2.0, 0.625), ("a", 2.0, 0.625), ("a", 3.0, 1.0), ("b", 5.0, 1.0)]
