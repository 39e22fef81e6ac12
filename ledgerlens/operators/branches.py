"""Branch playbook figures: scorecard, top products, peak and trough months, chain means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.functions.exprs import dbl, month_name, r1, rank_window_filter, ratio_or_zero
from ledgerlens.operators.branch_stats import branch_item_stats
from ledgerlens.operators.cross_sell import tenths_mean
from ledgerlens.operators.regions import attach_region
from ledgerlens.operators.sql_common import ITEMS_CTE, REGIONS_CTE, r1_sql

SCORE_METRICS = ("food_attach_rate", "mod_attach_rate", "delivery_pct", "profit_margin")




def branch_scorecard(items: DataFrame, category: DataFrame, aliases: DataFrame,
                     cfg: Config = DEFAULT_CONFIG, stats: DataFrame | None = None) -> DataFrame:
    """One row per branch of the category summary with its playbook metrics.

    Revenue and profit come from the category summary; attach rates and channel shares
    from the item rows, both reduced to one row per branch before the join.
    """
    totals = (category.filter((F.col("row_type") == "category") & F.col("branch").isNotNull())
              .filter(~F.col("branch").isin(*cfg.exclude_branches) if cfg.exclude_branches
                      else F.lit(True))
              .groupBy("branch")
              .agg(dbl(F.sum("revenue")).alias("total_revenue"),
                   dbl(F.sum("profit")).alias("total_profit")))
    per = (stats if stats is not None else branch_item_stats(items, cfg)).select(
        "branch", "bev_qty", "food_qty", "mod_qty",
                                               "delivery_revenue", "table_revenue")
    z = F.lit(0.0)
    joined = totals.join(per, on="branch", how="left")
    rev = F.col("total_revenue")
    out = joined.select(
        "branch", "total_revenue", "total_profit",
        r1(ratio_or_zero(F.col("total_profit"), rev) * 100).alias("profit_margin"),
        r1(ratio_or_zero(F.coalesce(F.col("food_qty"), z), F.coalesce(F.col("bev_qty"), z)) * 100)
        .alias("food_attach_rate"),
        r1(ratio_or_zero(F.coalesce(F.col("mod_qty"), z), F.coalesce(F.col("bev_qty"), z)) * 100)
        .alias("mod_attach_rate"),
        r1(ratio_or_zero(F.coalesce(F.col("delivery_revenue"), z), rev) * 100).alias("delivery_pct"),
        r1(ratio_or_zero(F.coalesce(F.col("table_revenue"), z), rev) * 100).alias("table_pct"))
    return attach_region(out, aliases, default="Unknown").select(
        "branch", "region", "total_revenue", "total_profit", "profit_margin", "food_attach_rate",
        "mod_attach_rate", "delivery_pct", "table_pct")


def branch_top_products(items: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The most profitable standalone products of each branch.

    The per-branch top-n is planned as a window group limit, so each partition keeps only
    its local top rows of a large branch.
    """
    per = (items.filter(~F.col("is_modifier")).groupBy("branch", "product")
           .agg(dbl(F.sum("profit")).alias("profit")))
    ranked = rank_window_filter(per, ["branch"], [F.col("profit").desc(), F.col("product").asc()],
                                cfg.branch_top_products)
    return ranked.select("branch", "rank", "product", "profit")


def month_sales(monthly: DataFrame, year: int) -> DataFrame:
    """Sales per (branch, month_num) of one year, over files and repeated rows."""
    return (monthly.filter(F.col("year") == year).groupBy("branch", "month_num")
            .agg(F.sum("sales").alias("sales")))


def branch_peak_trough(monthly: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each branch's best month and weakest positive month; ties go to the earlier month."""
    ms = month_sales(monthly, cfg.base_year)
    pos = F.col("sales") > 0
    agg = ms.groupBy("branch").agg(
        F.min_by("month_num", F.struct((-F.col("sales")).alias("s"), F.col("month_num"))).alias("pm"),
        F.max("sales").alias("peak_sales"),
        F.min_by(F.when(pos, F.col("month_num")),
                 F.when(pos, F.struct(F.col("sales"), F.col("month_num")))).alias("tm"),
        F.min(F.when(pos, F.col("sales"))).alias("trough_sales"))
    return agg.select("branch", month_name(F.col("pm")).alias("peak_month"),
                      dbl("peak_sales").alias("peak_sales"),
                      F.coalesce(month_name(F.col("tm")), F.lit("N/A")).alias("trough_month"),
                      dbl("trough_sales").alias("trough_sales"))


def branch_playbook(scorecard: DataFrame, months: DataFrame, products: DataFrame) -> DataFrame:
    """Scorecard, peak and trough month and top products of every scorecard branch, in one row.

    A branch without sales in the base year has the months ``N/A``; one without products an empty list.
    """
    top = (products.groupBy("branch").agg(F.sort_array(F.collect_list(F.struct("rank", "product", "profit"))).alias("top"))
           .select("branch", F.transform("top", lambda p: F.struct(p["product"].alias("product"), p["profit"].alias("profit")))
                   .alias("top_products")))
    none = F.array().cast("array<struct<product: string, profit: double>>")
    return (scorecard.join(months.select("branch", "peak_month", "trough_month"), "branch", "left").join(top, "branch", "left")
            .withColumns({"peak_month": F.coalesce("peak_month", F.lit("N/A")),
                          "trough_month": F.coalesce("trough_month", F.lit("N/A")),
                          "top_products": F.coalesce("top_products", none)}))


def branch_vs_chain(scorecard: DataFrame) -> DataFrame:
    """Each branch's value of four playbook metrics beside the unweighted chain mean."""
    long = scorecard.unpivot("branch", list(SCORE_METRICS), "metric", "value")
    means = long.groupBy("metric").agg(tenths_mean(F.col("value")).alias("chain_mean"))
    # One row per metric: a fixed-size broadcast.
    return (long.join(F.broadcast(means), on="metric")
            .select("branch", "metric", "value", "chain_mean",
                    (F.col("value") - F.col("chain_mean")).alias("diff")))


SCORECARD_CTE = f"""{ITEMS_CTE},
{REGIONS_CTE},
tot AS (SELECT branch, sum(revenue)::DOUBLE AS total_revenue, sum(profit)::DOUBLE AS total_profit
        FROM category_summary WHERE row_type = 'category' AND branch IS NOT NULL GROUP BY branch),
per AS (SELECT branch,
    coalesce(sum(qty) FILTER (WHERE NOT is_modifier AND category = 'BEVERAGES'), 0)::DOUBLE AS bev_qty,
    coalesce(sum(qty) FILTER (WHERE category = 'FOOD' AND NOT is_topping), 0)::DOUBLE AS food_qty,
    coalesce(sum(qty) FILTER (WHERE is_modifier), 0)::DOUBLE AS mod_qty,
    coalesce(sum(revenue) FILTER (WHERE NOT is_modifier AND service_type = 'DELIVERY'), 0)::DOUBLE AS dr,
    coalesce(sum(revenue) FILTER (WHERE NOT is_modifier AND service_type = 'TABLE'), 0)::DOUBLE AS tr
  FROM items GROUP BY branch),
j AS (SELECT t.branch, total_revenue, total_profit, coalesce(bev_qty, 0) AS bq, coalesce(food_qty, 0) AS fq,
             coalesce(mod_qty, 0) AS mq, coalesce(dr, 0) AS dr, coalesce(tr, 0) AS tr
      FROM tot t LEFT JOIN per USING (branch)),
scorecard AS (
  SELECT j.branch, coalesce(r.region, 'Unknown') AS region, total_revenue, total_profit,
    CASE WHEN total_revenue > 0 THEN {r1_sql("total_profit / total_revenue * 100")} ELSE 0.0 END AS profit_margin,
    CASE WHEN bq > 0 THEN {r1_sql("fq / bq * 100")} ELSE 0.0 END AS food_attach_rate,
    CASE WHEN bq > 0 THEN {r1_sql("mq / bq * 100")} ELSE 0.0 END AS mod_attach_rate,
    CASE WHEN total_revenue > 0 THEN {r1_sql("dr / total_revenue * 100")} ELSE 0.0 END AS delivery_pct,
    CASE WHEN total_revenue > 0 THEN {r1_sql("tr / total_revenue * 100")} ELSE 0.0 END AS table_pct
  FROM j LEFT JOIN regions r USING (branch))"""

BRANCH_SCORECARD_SQL = f"WITH {SCORECARD_CTE}\nSELECT * FROM scorecard"

BRANCH_TOP_PRODUCTS_SQL = f"""WITH {ITEMS_CTE},
per AS (SELECT branch, product, sum(profit)::DOUBLE AS profit FROM items WHERE NOT is_modifier
        GROUP BY branch, product),
r AS (SELECT branch, row_number() OVER (PARTITION BY branch ORDER BY profit DESC, product) AS rank,
             product, profit FROM per)
SELECT * FROM r WHERE rank <= 5
"""

MONTH_NAMES_SQL = ("['January','February','March','April','May','June','July','August',"
                   "'September','October','November','December']")

BRANCH_PEAK_TROUGH_SQL = f"""WITH ms AS (
  SELECT branch, month_num, sum(sales) AS sales FROM monthly_sales WHERE year = 2030
  GROUP BY branch, month_num),
a AS (SELECT branch, arg_min(month_num, (-sales, month_num)) AS pm, max(sales) AS peak_sales,
             arg_min(month_num, (sales, month_num)) FILTER (WHERE sales > 0) AS tm,
             min(sales) FILTER (WHERE sales > 0) AS trough_sales
      FROM ms GROUP BY branch)
SELECT branch, {MONTH_NAMES_SQL}[pm] AS peak_month, peak_sales::DOUBLE AS peak_sales,
       coalesce({MONTH_NAMES_SQL}[tm], 'N/A') AS trough_month, trough_sales::DOUBLE AS trough_sales
FROM a
"""

BRANCH_VS_CHAIN_SQL = f"""WITH {SCORECARD_CTE},
long AS (UNPIVOT (SELECT branch, food_attach_rate, mod_attach_rate, delivery_pct, profit_margin FROM scorecard)
         ON food_attach_rate, mod_attach_rate, delivery_pct, profit_margin INTO NAME metric VALUE value),
m AS (SELECT metric, sum(round_even(value * 10, 0)::BIGINT)::DOUBLE / count(value) / 10 AS chain_mean
      FROM long GROUP BY metric)
SELECT branch, metric, value, chain_mean, value - chain_mean AS diff FROM long JOIN m USING (metric)
"""
