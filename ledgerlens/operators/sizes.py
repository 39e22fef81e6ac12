"""Cup-size analyses: the size mix, full size ladders and the value of upsizing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.functions.exprs import dbl, r1, ratio
from ledgerlens.functions.items import sized_items
from ledgerlens.operators.branch_stats import branch_item_stats
from ledgerlens.operators.cross_sell import tenths_mean
from ledgerlens.operators.sql_common import ITEMS_CTE, r1_sql




def size_distribution(items: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Chain-wide units, revenue, profit and unit prices per cup size."""
    per = (sized_items(items, cfg).groupBy("size")
           .agg(F.sum("qty").alias("qty_dec"), dbl(F.sum("revenue")).alias("revenue"),
                dbl(F.sum("profit")).alias("profit"))
           .withColumn("qty", dbl("qty_dec")))
    # Exact decimal total of the (at most three) size rows.
    return (per.withColumn("all_qty", dbl(F.sum("qty_dec").over(Window.partitionBy())))
            .select("size", "qty", "revenue", "profit",
                    ratio(F.col("revenue"), F.col("qty")).alias("avg_price"),
                    ratio(F.col("profit"), F.col("qty")).alias("avg_profit"),
                    r1(ratio(F.col("qty"), F.col("all_qty")) * 100).alias("pct_of_total")))


def branch_size_mix(items: DataFrame, cfg: Config = DEFAULT_CONFIG, stats: DataFrame | None = None) -> DataFrame:
    """Units per branch and size, the large and small shares and the chain mean large share."""
    per = ((stats if stats is not None else branch_item_stats(items, cfg)).filter(F.col("n_sized") > 0)
           .select("branch", "small_qty", "medium_qty", "large_qty"))
    per = (per.withColumn("total", F.col("small_qty") + F.col("medium_qty") + F.col("large_qty"))
           .withColumn("large_pct", r1(ratio(F.col("large_qty"), F.col("total")) * 100))
           .withColumn("small_pct", r1(ratio(F.col("small_qty"), F.col("total")) * 100)))
    mean = per.agg(tenths_mean(F.col("large_pct")).alias("mean_large_pct"))
    return per.crossJoin(F.broadcast(mean)).select(
        "branch", "small_qty", "medium_qty", "large_qty", "total", "large_pct", "small_pct",
        "mean_large_pct")


def full_size_ladders(items: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per base product sold in every configured size: units, revenue, profit and price per size."""
    per = (sized_items(items, cfg).groupBy("base_product", "size")
           .agg(dbl(F.sum("qty")).alias("qty"), dbl(F.sum("revenue")).alias("revenue"),
                dbl(F.sum("profit")).alias("profit")))
    n_sizes = F.count(F.lit(1)).over(Window.partitionBy("base_product"))
    return (per.withColumn("n_sizes", n_sizes).filter(F.col("n_sizes") == len(cfg.sizes))
            .select("base_product", "size", "qty", "revenue", "profit",
                    ratio(F.col("revenue"), F.col("qty")).alias("avg_price")))


def size_upgrade_revenue(dist: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Revenue from moving a share of small and medium buyers one size up, at average prices.

    Without a large size its price is assumed from the medium price; without a small or
    medium size there is nothing to move and the uplift is 0.
    """
    small, medium, large = cfg.sizes
    sz = F.col("size")

    def pick(size: str, col: str) -> Column:
        return F.max(F.when(sz == size, F.col(col)))

    row = dist.agg(pick(small, "qty").alias("qs"), pick(medium, "qty").alias("qm"),
                   pick(small, "avg_price").alias("ps"), pick(medium, "avg_price").alias("pm"),
                   pick(large, "avg_price").alias("pl_raw"),
                   F.max(F.when(sz == small, 1)).alias("has_s"), F.max(F.when(sz == medium, 1)).alias("has_m"),
                   F.max(F.when(sz == large, 1)).alias("has_l"))
    rate = F.lit(cfg.size_upgrade_rate)
    large_missing = F.col("has_l").isNull()
    pl = F.when(large_missing, F.col("pm") * F.lit(cfg.missing_large_price_factor)).otherwise(F.col("pl_raw"))
    uplift = (F.col("qs") * rate * (F.col("pm") - F.col("ps"))
              + F.col("qm") * rate * (pl - F.col("pm")))
    both = F.col("has_s").isNotNull() & F.col("has_m").isNotNull()
    return row.select(F.when(both, uplift).otherwise(F.lit(0.0)).alias("uplift"),
                      large_missing.alias("large_missing"))


SIZED_CTE = f"""{ITEMS_CTE},
sized AS (SELECT *, regexp_extract(product, ' (SMALL|MEDIUM|LARGE)$', 1) AS size,
                 rtrim(product[1:length(product) - length(regexp_extract(product, ' (SMALL|MEDIUM|LARGE)$', 1)) - 1],
                       ' \t\n\r') AS base_product
          FROM items WHERE NOT is_modifier AND regexp_extract(product, ' (SMALL|MEDIUM|LARGE)$', 1) <> '')"""

SIZE_DISTRIBUTION_CTE = f"""{SIZED_CTE},
sd0 AS (SELECT size, sum(qty) AS qd, sum(qty)::DOUBLE AS qty, sum(revenue)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit
        FROM sized GROUP BY size),
dist AS (SELECT size, qty, revenue, profit,
                CASE WHEN qty <> 0 THEN revenue / qty END AS avg_price,
                CASE WHEN qty <> 0 THEN profit / qty END AS avg_profit,
                {r1_sql("qty / (SELECT sum(qd) FROM sd0)::DOUBLE * 100")} AS pct_of_total
         FROM sd0)"""

SIZE_DISTRIBUTION_SQL = f"WITH {SIZE_DISTRIBUTION_CTE}\nSELECT * FROM dist"

BRANCH_SIZE_MIX_TAIL = """b0 AS (SELECT branch, coalesce(sum(qty) FILTER (WHERE size = 'SMALL'), 0)::DOUBLE AS small_qty,
              coalesce(sum(qty) FILTER (WHERE size = 'MEDIUM'), 0)::DOUBLE AS medium_qty,
              coalesce(sum(qty) FILTER (WHERE size = 'LARGE'), 0)::DOUBLE AS large_qty
       FROM sized GROUP BY branch),
b1 AS (SELECT *, small_qty + medium_qty + large_qty AS total FROM b0),
b2 AS (SELECT *, CASE WHEN total <> 0 THEN """ + r1_sql("large_qty / total * 100") + """ END AS large_pct,
              CASE WHEN total <> 0 THEN """ + r1_sql("small_qty / total * 100") + """ END AS small_pct FROM b1),
mix AS (SELECT *, (SELECT sum(round_even(large_pct * 10, 0)::BIGINT)::DOUBLE / count(large_pct) / 10 FROM b2)
          AS mean_large_pct FROM b2)"""

BRANCH_SIZE_MIX_CTE = f"{SIZED_CTE},\n{BRANCH_SIZE_MIX_TAIL}"

BRANCH_SIZE_MIX_SQL = f"WITH {BRANCH_SIZE_MIX_CTE}\nSELECT * FROM mix"

FULL_SIZE_LADDERS_SQL = f"""WITH {SIZED_CTE},
per AS (SELECT base_product, size, sum(qty)::DOUBLE AS qty, sum(revenue)::DOUBLE AS revenue,
               sum(profit)::DOUBLE AS profit FROM sized GROUP BY base_product, size)
SELECT base_product, size, qty, revenue, profit, CASE WHEN qty <> 0 THEN revenue / qty END AS avg_price
FROM per WHERE base_product IN (SELECT base_product FROM per GROUP BY base_product HAVING count(*) = 3)
"""

SIZE_UPGRADE_REVENUE_CTE = f"""{SIZE_DISTRIBUTION_CTE},
p AS (SELECT max(qty) FILTER (WHERE size = 'SMALL') AS qs, max(qty) FILTER (WHERE size = 'MEDIUM') AS qm,
             max(avg_price) FILTER (WHERE size = 'SMALL') AS ps, max(avg_price) FILTER (WHERE size = 'MEDIUM') AS pm,
             max(avg_price) FILTER (WHERE size = 'LARGE') AS plr,
             count(*) FILTER (WHERE size = 'SMALL') AS hs, count(*) FILTER (WHERE size = 'MEDIUM') AS hm,
             count(*) FILTER (WHERE size = 'LARGE') AS hl FROM dist),
upgrade AS (SELECT CASE WHEN hs > 0 AND hm > 0 THEN
                     qs * 0.1::DOUBLE * (pm - ps)
                     + qm * 0.1::DOUBLE * ((CASE WHEN hl = 0 THEN pm * 1.2::DOUBLE ELSE plr END) - pm)
                   ELSE 0.0 END AS uplift, hl = 0 AS large_missing FROM p)"""

SIZE_UPGRADE_REVENUE_SQL = f"WITH {SIZE_UPGRADE_REVENUE_CTE}\nSELECT * FROM upgrade"
