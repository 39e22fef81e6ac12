"""Menu engineering: quadrant classes, kill list, rankings and weighted menu scores.

Everything here works on the menu grain (product, category, division), which comes from
one partial-then-final aggregation of the item rows.  Medians, quantiles and percentile
ranks run per category on that grain, whose size follows the menu, not the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.functions.exprs import avg_tie_rank_pct, dbl, r1, rank_window_filter
from ledgerlens.functions.positions import group_medians, with_rank_pct
from ledgerlens.operators.sql_common import ITEMS_CTE, r1_sql
from ledgerlens.session import checkpointed

MENU_KEY = ["product", "category", "division"]
STAR, PLOW, PUZZLE, DOG = "Star", "Plow Horse", "Puzzle", "Dog"


def menu_rows(items: DataFrame, cfg: Config = DEFAULT_CONFIG, with_toppings: bool = True,
              with_breadth: bool = False) -> DataFrame:
    """Standalone items of the two menu categories, summed to (product, category, division).

    Rows without a division are left out.  ``profit_margin`` is profit per 100 of revenue,
    0 unless revenue is positive.
    """
    rows = items.filter(~F.col("is_modifier") & F.col("division").isNotNull()
                        & F.col("category").isin(cfg.beverage_category, cfg.food_category))
    if not with_toppings:
        rows = rows.filter(~F.col("is_topping"))
    aggs = [dbl(F.sum("qty")).alias("qty"), dbl(F.sum("revenue")).alias("revenue"),
            dbl(F.sum("cost")).alias("cost"), dbl(F.sum("profit")).alias("profit")]
    if with_breadth:
        aggs.append(F.countDistinct("branch").alias("n_branches"))
    out = rows.groupBy(*MENU_KEY).agg(*aggs)
    return out.withColumn("profit_margin", F.when(F.col("revenue") > 0,
                                                  F.col("profit") / F.col("revenue") * 100)
                          .otherwise(F.lit(0.0)))


def bcg_class(qty_high: Column, margin_high: Column) -> Column:
    """Quadrant class from whether qty and margin reach their medians."""
    return (F.when(qty_high & margin_high, STAR).when(qty_high, PLOW)
            .when(margin_high, PUZZLE).otherwise(DOG))


def classify(rows: DataFrame, exact: bool = True, accuracy: int = 10000, large: bool = False) -> DataFrame:
    """Add the category medians of qty and margin and the quadrant class.

    Exact medians interpolate linearly between the two middle values; with ``large`` they are found
    without sorting a category in one task.  The approximate variant uses ``percentile_approx``, whose
    rank error is at most 1/accuracy of the rows.
    """
    rows = rows.filter(F.col("category").isNotNull())
    columns = [c for c in rows.columns if c != "category"]
    names = {"qty": "qty_median", "profit_margin": "margin_median"}
    if exact and not large:  # windows over the aggregated menu, so the detail rows are read once
        category = Window.partitionBy("category")
        rows = rows.select("category", *columns, F.median("qty").over(category).alias("qty_median"),
                           F.median("profit_margin").over(category).alias("margin_median"))
    else:  # aggregated in parts, so no task holds a category
        rows = checkpointed(rows)
        medians = group_medians(rows, "category", names) if exact else rows.groupBy("category").agg(
            *(F.percentile_approx(c, 0.5, accuracy).cast("double").alias(name) for c, name in names.items()))
        rows = rows.join(F.broadcast(medians), "category").select("category", *columns, "qty_median", "margin_median")
    return rows.withColumn("bcg_class", bcg_class(F.col("qty") >= F.col("qty_median"), F.col("profit_margin") >= F.col("margin_median")))


def menu_quadrants(items: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Star, Plow Horse, Puzzle or Dog for every menu row, toppings included."""
    return classify(menu_rows(items, cfg), large=cfg.large_menu).select(
        *MENU_KEY, "qty", "revenue", "cost", "profit", "profit_margin", "qty_median",
        "margin_median", "bcg_class")


def approx_menu_quadrants(items: DataFrame, cfg: Config = DEFAULT_CONFIG,
                          accuracy: int = 10000) -> DataFrame:
    """Quadrants with approximate category medians, for menus too large to sort per category."""
    return classify(menu_rows(items, cfg), exact=False, accuracy=accuracy).select(
        *MENU_KEY, "qty", "profit_margin", "qty_median", "margin_median", "bcg_class")


def menu_kill_list(quadrants: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Dogs below the lower quantile of both qty and margin over the whole menu."""
    q = quadrants.agg(F.percentile("qty", cfg.kill_quantile).alias("q_qty"),
                      F.percentile("profit_margin", cfg.kill_quantile).alias("q_margin"))
    dogs = (quadrants.filter(F.col("bcg_class") == DOG).crossJoin(F.broadcast(q))
            .filter((F.col("qty") < F.col("q_qty")) & (F.col("profit_margin") < F.col("q_margin"))))
    ranked = rank_window_filter(dogs, [], [F.col("profit").asc(), *[F.col(c).asc() for c in MENU_KEY]],
                                None)
    return ranked.select("rank", *MENU_KEY, "qty", "profit", "profit_margin")


def quadrant_rankings(quadrants: DataFrame) -> DataFrame:
    """Rank within class: Stars by profit, Puzzles by margin, Plow Horses by qty, Dogs by name."""
    cls = F.col("bcg_class")
    order = [F.when(cls == STAR, F.col("profit")).desc_nulls_last(),
             F.when(cls == PUZZLE, F.col("profit_margin")).desc_nulls_last(),
             F.when(cls == PLOW, F.col("qty")).desc_nulls_last(),
             F.when(cls == DOG, F.col("category")).asc_nulls_last(),
             *[F.col(c).asc() for c in MENU_KEY]]
    ranked = rank_window_filter(quadrants, ["bcg_class"], order, None)
    return ranked.select("bcg_class", "rank", *MENU_KEY, "qty", "profit", "profit_margin")


def menu_scores(items: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Percentile-rank scores within category and the weighted menu power, toppings excluded."""
    rows = menu_rows(items, cfg, with_toppings=False, with_breadth=True).withColumn(
        "avg_price", F.when(F.col("qty") > 0, F.col("revenue") / F.col("qty")).otherwise(F.lit(0.0)))
    if cfg.large_menu:
        rows = checkpointed(rows)
    for src, name in [("qty", "volume_score"), ("profit_margin", "margin_score"),
                      ("revenue", "revenue_score"), ("profit", "profit_score"),
                      ("n_branches", "breadth_score")]:
        rows = with_rank_pct(rows, "category", src, name) if cfg.large_menu else rows.withColumn(name, avg_tie_rank_pct(src, ["category"]))
        rows = rows.withColumn(name, F.col(name) * 100)
    wv, wm, wp, wb = cfg.power_weights
    power = (F.lit(wv) * F.col("volume_score") + F.lit(wm) * F.col("margin_score")
             + F.lit(wp) * F.col("profit_score") + F.lit(wb) * F.col("breadth_score"))
    scored = classify(rows.withColumn("menu_power", r1(power)), large=cfg.large_menu)
    return scored.select(*MENU_KEY, "qty", "revenue", "profit", "profit_margin", "n_branches",
                         "avg_price", "volume_score", "margin_score", "revenue_score",
                         "profit_score", "breadth_score", "menu_power", "bcg_class")


def menu_score_rankings(scores: DataFrame) -> DataFrame:
    """Stars and Puzzles by power, Dogs weakest first, Plow Horses by qty."""
    cls = F.col("bcg_class")
    order = [F.when(cls.isin(STAR, PUZZLE), F.col("menu_power")).desc_nulls_last(),
             F.when(cls == DOG, F.col("menu_power")).asc_nulls_last(),
             F.when(cls == PLOW, F.col("qty")).desc_nulls_last(),
             *[F.col(c).asc() for c in MENU_KEY]]
    ranked = rank_window_filter(scores, ["bcg_class"], order, None)
    return ranked.select("bcg_class", "rank", *MENU_KEY, "menu_power", "qty")


def _exact_sum(col: str, scale: int = 4) -> Column:
    """Order-independent sum of doubles that carry at most ``scale`` decimals."""
    return dbl(F.sum(F.col(col).cast(f"decimal(38,{scale})")))


def menu_class_summary(scores: DataFrame) -> DataFrame:
    """Per class: item count, total units, revenue and profit, mean margin and mean power.

    Totals are summed as decimals so that rounding does not depend on partitioning.
    """
    n = F.count(F.lit(1))
    return scores.groupBy("bcg_class").agg(
        n.alias("n_items"), r1(_exact_sum("qty")).alias("total_qty"),
        r1(_exact_sum("revenue")).alias("total_revenue"),
        r1(_exact_sum("profit")).alias("total_profit"),
        r1(_exact_sum("profit_margin", 12) / n).alias("avg_margin"),
        r1(_exact_sum("menu_power", 1) / n).alias("avg_power"))


def menu_map(scores: DataFrame, category: str | None = None) -> DataFrame:
    """One category (or all) with bubble sizes and the slice's own medians and qty range."""
    sl = scores if category is None else scores.filter(F.col("category") == category)
    stats = sl.agg(F.median("qty").alias("slice_qty_median"),
                   F.median("profit_margin").alias("slice_margin_median"),
                   F.min("qty").alias("slice_qty_min"), F.max("qty").alias("slice_qty_max"))
    return (sl.crossJoin(F.broadcast(stats))
            .withColumn("bubble_size", F.greatest(F.abs(F.col("profit")), F.lit(1.0)))
            .select(*MENU_KEY, "qty", "profit_margin", "bcg_class", "bubble_size",
                    "slice_qty_median", "slice_margin_median", "slice_qty_min", "slice_qty_max"))


def menu_power_histogram(scores: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Item counts per equal-width menu-power bin on 0..100 and class; 100 is in the last bin."""
    bins = cfg.menu_histogram_bins
    width = 100.0 / bins
    b = F.least(F.floor(F.col("menu_power") / F.lit(width)) + 1, F.lit(bins)).cast("int")
    return (scores.withColumn("bin", b).groupBy("bin", "bcg_class")
            .agg(F.count(F.lit(1)).alias("n_items"))
            .withColumn("bin_low", (F.col("bin") - 1) * F.lit(100.0) / F.lit(float(bins)))
            .select("bin", "bin_low", "bcg_class", "n_items"))


def approx_menu_breadth(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct items per branch and distinct branches per item."""
    per_branch = items.groupBy("branch").agg(
        F.approx_count_distinct("product", rsd).alias("estimate")).select(
        F.lit("branch_items").alias("kind"), F.col("branch").alias("name"), "estimate")
    per_item = items.groupBy("product").agg(
        F.approx_count_distinct("branch", rsd).alias("estimate")).select(
        F.lit("item_branches").alias("kind"), F.col("product").alias("name"), "estimate")
    return per_branch.unionByName(per_item)


MENU_ROWS_CTE = f"""{ITEMS_CTE},
mrows AS (
  SELECT product, category, division, sum(qty)::DOUBLE AS qty, sum(revenue)::DOUBLE AS revenue,
         sum(cost)::DOUBLE AS cost, sum(profit)::DOUBLE AS profit
  FROM items WHERE NOT is_modifier AND division IS NOT NULL AND category IN ('BEVERAGES', 'FOOD')
  GROUP BY product, category, division),
mrows2 AS (SELECT *, CASE WHEN revenue > 0 THEN profit / revenue * 100 ELSE 0.0 END AS profit_margin
           FROM mrows),
med AS (SELECT category, quantile_cont(qty, 0.5) AS qty_median,
               quantile_cont(profit_margin, 0.5) AS margin_median FROM mrows2 GROUP BY category),
quad AS (
  SELECT m.product, m.category, m.division, qty, revenue, cost, profit, profit_margin, qty_median,
         margin_median,
         CASE WHEN qty >= qty_median AND profit_margin >= margin_median THEN 'Star'
              WHEN qty >= qty_median THEN 'Plow Horse'
              WHEN profit_margin >= margin_median THEN 'Puzzle' ELSE 'Dog' END AS bcg_class
  FROM mrows2 m JOIN med USING (category))"""

MENU_QUADRANTS_SQL = f"WITH {MENU_ROWS_CTE}\nSELECT * FROM quad"

MENU_KILL_LIST_SQL = f"""WITH {MENU_ROWS_CTE},
q AS (SELECT quantile_cont(qty, 0.25) AS q_qty, quantile_cont(profit_margin, 0.25) AS q_margin FROM quad)
SELECT row_number() OVER (ORDER BY profit, product, category, division) AS rank,
       product, category, division, qty, profit, profit_margin
FROM quad, q WHERE bcg_class = 'Dog' AND qty < q_qty AND profit_margin < q_margin
"""

QUADRANT_RANKINGS_SQL = f"""WITH {MENU_ROWS_CTE}
SELECT bcg_class,
  row_number() OVER (PARTITION BY bcg_class ORDER BY
    CASE WHEN bcg_class = 'Star' THEN profit END DESC NULLS LAST,
    CASE WHEN bcg_class = 'Puzzle' THEN profit_margin END DESC NULLS LAST,
    CASE WHEN bcg_class = 'Plow Horse' THEN qty END DESC NULLS LAST,
    CASE WHEN bcg_class = 'Dog' THEN category END ASC NULLS LAST,
    product, category, division) AS rank,
  product, category, division, qty, profit, profit_margin
FROM quad
"""

MENU_SCORES_CTE = f"""{ITEMS_CTE},
srows AS (
  SELECT product, category, division, sum(qty)::DOUBLE AS qty, sum(revenue)::DOUBLE AS revenue,
         sum(profit)::DOUBLE AS profit, count(DISTINCT branch) AS n_branches
  FROM items WHERE NOT is_modifier AND NOT is_topping AND division IS NOT NULL
    AND category IN ('BEVERAGES', 'FOOD')
  GROUP BY product, category, division),
s1 AS (SELECT *, CASE WHEN revenue > 0 THEN profit / revenue * 100 ELSE 0.0 END AS profit_margin,
              CASE WHEN qty > 0 THEN revenue / qty ELSE 0.0 END AS avg_price FROM srows),
s2 AS (SELECT *,
  (rank() OVER (PARTITION BY category ORDER BY qty) + count(qty) OVER (PARTITION BY category ORDER BY qty))
     / 2.0::DOUBLE / count(*) OVER (PARTITION BY category) * 100 AS volume_score,
  (rank() OVER (PARTITION BY category ORDER BY profit_margin)
     + count(profit_margin) OVER (PARTITION BY category ORDER BY profit_margin))
     / 2.0::DOUBLE / count(*) OVER (PARTITION BY category) * 100 AS margin_score,
  (rank() OVER (PARTITION BY category ORDER BY revenue) + count(revenue) OVER (PARTITION BY category ORDER BY revenue))
     / 2.0::DOUBLE / count(*) OVER (PARTITION BY category) * 100 AS revenue_score,
  (rank() OVER (PARTITION BY category ORDER BY profit) + count(profit) OVER (PARTITION BY category ORDER BY profit))
     / 2.0::DOUBLE / count(*) OVER (PARTITION BY category) * 100 AS profit_score,
  (rank() OVER (PARTITION BY category ORDER BY n_branches)
     + count(n_branches) OVER (PARTITION BY category ORDER BY n_branches))
     / 2.0::DOUBLE / count(*) OVER (PARTITION BY category) * 100 AS breadth_score
  FROM s1),
s3 AS (SELECT *, {r1_sql("0.25::DOUBLE * volume_score + 0.25::DOUBLE * margin_score + 0.3::DOUBLE * profit_score + 0.2::DOUBLE * breadth_score")}
                 AS menu_power FROM s2),
smed AS (SELECT category, quantile_cont(qty, 0.5) AS qm, quantile_cont(profit_margin, 0.5) AS mm
         FROM s3 GROUP BY category),
scores AS (
  SELECT product, category, division, qty, revenue, profit, profit_margin, n_branches, avg_price,
         volume_score, margin_score, revenue_score, profit_score, breadth_score, menu_power,
         CASE WHEN qty >= qm AND profit_margin >= mm THEN 'Star' WHEN qty >= qm THEN 'Plow Horse'
              WHEN profit_margin >= mm THEN 'Puzzle' ELSE 'Dog' END AS bcg_class
  FROM s3 JOIN smed USING (category))"""

MENU_SCORES_SQL = f"WITH {MENU_SCORES_CTE}\nSELECT * FROM scores"

MENU_SCORE_RANKINGS_CTE = f"""{MENU_SCORES_CTE},
srank AS (
  SELECT bcg_class,
    row_number() OVER (PARTITION BY bcg_class ORDER BY
      CASE WHEN bcg_class IN ('Star', 'Puzzle') THEN menu_power END DESC NULLS LAST,
      CASE WHEN bcg_class = 'Dog' THEN menu_power END ASC NULLS LAST,
      CASE WHEN bcg_class = 'Plow Horse' THEN qty END DESC NULLS LAST,
      product, category, division) AS rank,
    product, category, division, menu_power, qty, avg_price
  FROM scores)"""

MENU_SCORE_RANKINGS_SQL = (f"WITH {MENU_SCORE_RANKINGS_CTE}\nSELECT bcg_class, rank, product, category, "
                           "division, menu_power, qty FROM srank")

MENU_CLASS_SUMMARY_SQL = f"""WITH {MENU_SCORES_CTE}
SELECT bcg_class, count(*) AS n_items, {r1_sql("sum(qty::DECIMAL(38,4))::DOUBLE")} AS total_qty,
  {r1_sql("sum(revenue::DECIMAL(38,4))::DOUBLE")} AS total_revenue,
  {r1_sql("sum(profit::DECIMAL(38,4))::DOUBLE")} AS total_profit,
  {r1_sql("sum(profit_margin::DECIMAL(38,12))::DOUBLE / count(*)")} AS avg_margin,
  {r1_sql("sum(menu_power::DECIMAL(38,1))::DOUBLE / count(*)")} AS avg_power
FROM scores GROUP BY bcg_class
"""

MENU_MAP_SQL = f"""WITH {MENU_SCORES_CTE},
st AS (SELECT quantile_cont(qty, 0.5) AS slice_qty_median, quantile_cont(profit_margin, 0.5)
         AS slice_margin_median, min(qty) AS slice_qty_min, max(qty) AS slice_qty_max FROM scores)
SELECT product, category, division, qty, profit_margin, bcg_class, greatest(abs(profit), 1.0) AS bubble_size,
       slice_qty_median, slice_margin_median, slice_qty_min, slice_qty_max
FROM scores, st
"""

MENU_POWER_HISTOGRAM_SQL = f"""WITH {MENU_SCORES_CTE},
b AS (SELECT least(floor(menu_power / (100.0::DOUBLE / 30)) + 1, 30)::INTEGER AS bin, bcg_class FROM scores)
SELECT bin, (bin - 1) * 100.0::DOUBLE / 30.0::DOUBLE AS bin_low, bcg_class, count(*) AS n_items
FROM b GROUP BY bin, bcg_class
"""
