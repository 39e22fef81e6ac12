"""Cross-sell and modifier analyses: how much food and how many add-ons go with drinks.

All four results are per-branch or per-product aggregates.  The detail rows are combined
map-side (partial aggregation), so a branch holding a large share of the rows costs one
partial sum per input partition, not a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.functions.exprs import dbl, r1, rank_window_filter, ratio
from ledgerlens.operators.branch_stats import branch_item_stats
from ledgerlens.operators.regions import attach_region
from ledgerlens.operators.sql_common import ITEMS_CTE, REGIONS_CTE, r1_sql




def tenths_mean(rate: Column) -> Column:
    """Unweighted mean of one-decimal rates, summed exactly as integer tenths."""
    tenths = F.sum(F.rint(rate * 10).cast("long"))
    return F.try_divide(tenths.cast("double"), F.count(rate).cast("double")) / F.lit(10.0)






def cross_sell_matrix(items: DataFrame, aliases: DataFrame, cfg: Config = DEFAULT_CONFIG,
                      stats: DataFrame | None = None) -> DataFrame:
    """Per branch: standalone beverage and non-topping food volume, revenue and profit.

    Food modifiers count as food.  ``food_attach_rate`` is food units per 100 beverage
    units and ``food_revenue_share`` the food share of both, each rounded to one decimal.
    """
    agg = (stats if stats is not None else branch_item_stats(items, cfg)).filter(F.col("n_cross") > 0)
    out = agg.select(
        "branch", "bev_qty", "bev_revenue", "bev_profit", "food_qty", "food_revenue", "food_profit",
        r1(ratio(F.col("food_qty"), F.col("bev_qty")) * 100).alias("food_attach_rate"),
        r1(ratio(F.col("food_revenue"), F.col("bev_revenue") + F.col("food_revenue")) * 100)
        .alias("food_revenue_share"))
    return attach_region(out, aliases).select(
        "branch", "region", "bev_qty", "bev_revenue", "bev_profit", "food_qty", "food_revenue",
        "food_profit", "food_attach_rate", "food_revenue_share")


def cross_sell_gaps(matrix: DataFrame) -> DataFrame:
    """Each branch's food attach rate against the unweighted chain mean.

    The mean is one row; it is broadcast to every branch row.
    """
    mean = matrix.agg(tenths_mean(F.col("food_attach_rate")).alias("chain_mean"))
    rate = F.col("food_attach_rate")
    return (matrix.crossJoin(F.broadcast(mean))
            .select("branch", "bev_qty", rate, "chain_mean",
                    (rate < F.col("chain_mean")).alias("is_low"),
                    (F.col("chain_mean") - rate).alias("gap"))
            .withColumn("potential_qty", F.col("bev_qty") * F.col("gap") / 100))


def modifier_attach(items: DataFrame, cfg: Config = DEFAULT_CONFIG, stats: DataFrame | None = None) -> DataFrame:
    """Per branch: modifiers of any category against standalone beverage units."""
    rated = ((stats if stats is not None else branch_item_stats(items, cfg)).filter(F.col("n_modbev") > 0)
             .select("branch", "mod_qty", "mod_revenue", "bev_qty")
             .withColumn("mod_attach_rate", r1(ratio(F.col("mod_qty"), F.col("bev_qty")) * 100)))
    mean = rated.agg(tenths_mean(F.col("mod_attach_rate")).alias("chain_mean"))
    return (rated.crossJoin(F.broadcast(mean))
            .withColumn("gap", F.col("chain_mean") - F.col("mod_attach_rate"))
            .select("branch", "mod_qty", "mod_revenue", "bev_qty", "mod_attach_rate",
                    "chain_mean", "gap"))


def top_modifiers(items: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The best-selling paid and free modifiers chain-wide, ranked by units."""
    per = (items.filter(F.col("is_modifier")).groupBy("product")
           .agg(dbl(F.sum("qty")).alias("qty"), F.sum("revenue").alias("rev_dec"),
                dbl(F.sum("profit")).alias("profit")))
    kind = F.when(F.col("rev_dec") > 0, "paid").when(F.col("rev_dec") == 0, "free")
    kinded = (per.withColumn("kind", kind).filter(F.col("kind").isNotNull())
              .withColumn("revenue", dbl("rev_dec")))
    ranked = rank_window_filter(kinded, ["kind"], [F.col("qty").desc(), F.col("product").asc()],
                                cfg.top_modifiers)
    return ranked.select("kind", "rank", "product", "qty", "revenue", "profit")


def modifier_channel_mix(items: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per branch and service channel: paid and free modifier units against standalone
    beverage units, to see in which channel add-ons are offered.

    Paid means revenue > 0 on the row, free means revenue 0.  Rates are units per 100
    beverage units, rounded to one decimal, NULL without beverages.
    """
    mod, rev = F.col("is_modifier"), F.col("revenue")
    bev = ~mod & (F.col("category") == cfg.beverage_category)

    def s(cond: Column) -> Column:
        return F.coalesce(dbl(F.sum(F.when(cond, F.col("qty")))), F.lit(0.0))

    per = (items.filter(F.col("service_type").isNotNull() & (mod | bev))
           .groupBy("branch", "service_type")
           .agg(s(mod & (rev > 0)).alias("paid_mod_qty"), s(mod & (rev == 0)).alias("free_mod_qty"),
                s(bev).alias("bev_qty")))
    return per.select("*", r1(ratio(F.col("paid_mod_qty"), F.col("bev_qty")) * 100).alias("paid_attach_rate"),
                      r1(ratio(F.col("free_mod_qty"), F.col("bev_qty")) * 100).alias("free_attach_rate"))


CROSS_SELL_MATRIX_CTE = f"""{ITEMS_CTE},
{REGIONS_CTE},
agg AS (
  SELECT branch,
    coalesce(sum(qty) FILTER (WHERE NOT is_modifier AND category = 'BEVERAGES'), 0)::DOUBLE AS bev_qty,
    coalesce(sum(revenue) FILTER (WHERE NOT is_modifier AND category = 'BEVERAGES'), 0)::DOUBLE AS bev_revenue,
    coalesce(sum(profit) FILTER (WHERE NOT is_modifier AND category = 'BEVERAGES'), 0)::DOUBLE AS bev_profit,
    coalesce(sum(qty) FILTER (WHERE category = 'FOOD' AND NOT is_topping), 0)::DOUBLE AS food_qty,
    coalesce(sum(revenue) FILTER (WHERE category = 'FOOD' AND NOT is_topping), 0)::DOUBLE AS food_revenue,
    coalesce(sum(profit) FILTER (WHERE category = 'FOOD' AND NOT is_topping), 0)::DOUBLE AS food_profit
  FROM items
  WHERE (NOT is_modifier AND category = 'BEVERAGES') OR (category = 'FOOD' AND NOT is_topping)
  GROUP BY branch),
matrix AS (
  SELECT a.branch, r.region, bev_qty, bev_revenue, bev_profit, food_qty, food_revenue, food_profit,
    {r1_sql("CASE WHEN bev_qty <> 0 THEN food_qty / bev_qty END * 100")} AS food_attach_rate,
    {r1_sql("CASE WHEN bev_revenue + food_revenue <> 0 THEN food_revenue / (bev_revenue + food_revenue) END * 100")}
      AS food_revenue_share
  FROM agg a LEFT JOIN regions r USING (branch))"""

CROSS_SELL_MATRIX_SQL = f"WITH {CROSS_SELL_MATRIX_CTE}\nSELECT * FROM matrix"

CROSS_SELL_GAPS_CTE = f"""{CROSS_SELL_MATRIX_CTE},
mean AS (SELECT sum(round_even(food_attach_rate * 10, 0)::BIGINT)::DOUBLE / count(food_attach_rate) / 10
           AS chain_mean FROM matrix),
gaps AS (
  SELECT branch, bev_qty, food_attach_rate, chain_mean, food_attach_rate < chain_mean AS is_low,
         chain_mean - food_attach_rate AS gap,
         bev_qty * (chain_mean - food_attach_rate) / 100 AS potential_qty
  FROM matrix, mean)"""

CROSS_SELL_GAPS_SQL = f"WITH {CROSS_SELL_GAPS_CTE}\nSELECT * FROM gaps"

MODIFIER_ATTACH_CTE = f"""{ITEMS_CTE},
agg AS (
  SELECT branch,
    coalesce(sum(qty) FILTER (WHERE is_modifier), 0)::DOUBLE AS mod_qty,
    coalesce(sum(revenue) FILTER (WHERE is_modifier), 0)::DOUBLE AS mod_revenue,
    coalesce(sum(qty) FILTER (WHERE NOT is_modifier AND category = 'BEVERAGES'), 0)::DOUBLE AS bev_qty
  FROM items WHERE is_modifier OR category = 'BEVERAGES' GROUP BY branch),
rated AS (SELECT *, {r1_sql("CASE WHEN bev_qty <> 0 THEN mod_qty / bev_qty END * 100")} AS mod_attach_rate
          FROM agg),
mean AS (SELECT sum(round_even(mod_attach_rate * 10, 0)::BIGINT)::DOUBLE / count(mod_attach_rate) / 10
           AS chain_mean FROM rated),
attach AS (SELECT branch, mod_qty, mod_revenue, bev_qty, mod_attach_rate, chain_mean,
                  chain_mean - mod_attach_rate AS gap FROM rated, mean)"""

MODIFIER_ATTACH_SQL = f"WITH {MODIFIER_ATTACH_CTE}\nSELECT * FROM attach"

TOP_MODIFIERS_SQL = f"""WITH {ITEMS_CTE},
per AS (SELECT product, sum(qty)::DOUBLE AS qty, sum(revenue) AS rev, sum(profit)::DOUBLE AS profit
        FROM items WHERE is_modifier GROUP BY product),
k AS (SELECT *, CASE WHEN rev > 0 THEN 'paid' WHEN rev = 0 THEN 'free' END AS kind FROM per),
r AS (SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY qty DESC, product ASC) AS rank,
             product, qty, rev::DOUBLE AS revenue, profit FROM k WHERE kind IS NOT NULL)
SELECT * FROM r WHERE rank <= 15
"""

MODIFIER_CHANNEL_MIX_SQL = f"""WITH {ITEMS_CTE},
per AS (SELECT branch, service_type,
          coalesce(sum(qty) FILTER (WHERE is_modifier AND revenue > 0), 0)::DOUBLE AS paid_mod_qty,
          coalesce(sum(qty) FILTER (WHERE is_modifier AND revenue = 0), 0)::DOUBLE AS free_mod_qty,
          coalesce(sum(qty) FILTER (WHERE NOT is_modifier AND category = 'BEVERAGES'), 0)::DOUBLE AS bev_qty
        FROM items WHERE service_type IS NOT NULL AND (is_modifier OR category = 'BEVERAGES')
        GROUP BY branch, service_type)
SELECT *, {r1_sql("CASE WHEN bev_qty <> 0 THEN paid_mod_qty / bev_qty END * 100")} AS paid_attach_rate,
          {r1_sql("CASE WHEN bev_qty <> 0 THEN free_mod_qty / bev_qty END * 100")} AS free_attach_rate
FROM per
"""
