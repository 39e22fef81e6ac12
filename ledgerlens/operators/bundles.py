"""Bundle ingredients and bundle prices, chain-wide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.functions.exprs import dbl, r1, rank_window_filter, ratio
from ledgerlens.operators.sql_common import ITEMS_CTE, r1_sql


def bundle_candidates(items: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Top beverages by units and top high-volume foods by total profit.

    Ranking is a per-category top-n, so each input partition keeps only its own top rows
    before the shuffle.
    """
    per = (items.filter(~F.col("is_modifier")
                        & F.col("category").isin(cfg.beverage_category, cfg.food_category))
           .groupBy("product", "category")
           .agg(dbl(F.sum("qty")).alias("qty"), dbl(F.sum("revenue")).alias("revenue"),
                dbl(F.sum("profit")).alias("profit")))
    is_drink = F.col("category") == cfg.beverage_category
    merit = F.when(is_drink, F.col("qty")).otherwise(F.col("profit"))
    top = rank_window_filter(per.filter(is_drink | (F.col("qty") > cfg.bundle_food_min_qty)), ["category"],
                             [merit.desc(), F.col("product").asc()], max(cfg.bundle_beverages, cfg.bundle_foods))
    top = top.filter(F.col("rank") <= F.when(is_drink, cfg.bundle_beverages).otherwise(cfg.bundle_foods))
    margin = F.when(F.col("revenue") > 0, r1(F.try_divide("profit", "revenue") * 100)).when(~is_drink, 0.0)
    return top.select("category", "rank", "product", "qty", "revenue", "profit", margin.alias("margin"))


def bundle_pricing(candidates: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each top beverage paired with each of the first foods, at the bundle discount.

    Both sides are bounded by the configured top-n, so the pairing is a small broadcast
    product.
    """
    bev = candidates.filter(F.col("category") == cfg.beverage_category).select(
        F.col("product").alias("beverage"), F.col("qty").alias("bq"), F.col("revenue").alias("br"),
        F.col("profit").alias("bp"))
    food = candidates.filter((F.col("category") == cfg.food_category)
                             & (F.col("rank") <= cfg.bundle_foods_paired)).select(
        F.col("product").alias("food"), F.col("qty").alias("fq"), F.col("revenue").alias("fr"),
        F.col("profit").alias("fp"))
    factor = 1.0 - cfg.bundle_discount_pct / 100.0
    pairs = bev.crossJoin(F.broadcast(food))
    individual = ratio(F.col("br"), F.col("bq")) + ratio(F.col("fr"), F.col("fq"))
    cost = ratio(F.col("br") - F.col("bp"), F.col("bq")) + ratio(F.col("fr") - F.col("fp"), F.col("fq"))
    return (pairs.withColumn("individual_price", individual).withColumn("unit_cost", cost)
            .withColumn("bundle_price", F.col("individual_price") * F.lit(factor))
            .withColumn("bundle_margin", r1(ratio(F.col("bundle_price") - F.col("unit_cost"),
                                                  F.col("bundle_price")) * 100))
            .select("beverage", "food", "individual_price", "unit_cost", "bundle_price",
                    "bundle_margin", F.col("bq").alias("bev_qty")))


def top_bundles(bundles: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The few bundles worth proposing: those of highest margin."""
    return bundles.orderBy(F.desc("bundle_margin"), "beverage", "food").limit(cfg.bundle_actions)


BUNDLE_CANDIDATES_CTE = f"""{ITEMS_CTE},
per AS (SELECT product, category, sum(qty)::DOUBLE AS qty, sum(revenue)::DOUBLE AS revenue,
               sum(profit)::DOUBLE AS profit
        FROM items WHERE NOT is_modifier AND category IN ('BEVERAGES', 'FOOD') GROUP BY product, category),
rb AS (SELECT category, row_number() OVER (ORDER BY qty DESC, product) AS rank, product, qty, revenue, profit,
              CASE WHEN revenue > 0 THEN {r1_sql("profit / revenue * 100")} END AS margin
       FROM per WHERE category = 'BEVERAGES'),
rf AS (SELECT category, row_number() OVER (ORDER BY profit DESC, product) AS rank, product, qty, revenue, profit,
              CASE WHEN revenue > 0 THEN {r1_sql("profit / revenue * 100")} ELSE 0.0 END AS margin
       FROM per WHERE category = 'FOOD' AND qty > 1000),
cand AS (SELECT * FROM rb WHERE rank <= 10 UNION ALL SELECT * FROM rf WHERE rank <= 10)"""

BUNDLE_CANDIDATES_SQL = f"WITH {BUNDLE_CANDIDATES_CTE}\nSELECT * FROM cand"

BUNDLE_PRICING_CTE = f"""{BUNDLE_CANDIDATES_CTE},
pairs AS (
  SELECT b.product AS beverage, f.product AS food,
    b.revenue / b.qty + f.revenue / f.qty AS individual_price,
    (b.revenue - b.profit) / b.qty + (f.revenue - f.profit) / f.qty AS unit_cost, b.qty AS bev_qty
  FROM cand b, cand f WHERE b.category = 'BEVERAGES' AND f.category = 'FOOD' AND f.rank <= 3),
priced AS (SELECT beverage, food, individual_price, unit_cost, individual_price * 0.92::DOUBLE AS bundle_price,
                  bev_qty FROM pairs),
bundles AS (SELECT beverage, food, individual_price, unit_cost, bundle_price,
                   {r1_sql("(bundle_price - unit_cost) / bundle_price * 100")} AS bundle_margin, bev_qty
            FROM priced)"""

BUNDLE_PRICING_SQL = f"WITH {BUNDLE_PRICING_CTE}\nSELECT * FROM bundles"
