"""Data-quality checks on the stored report tables: profiles, coverage and reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.sources.tables import Tables

SUM_TYPE = "decimal(30,4)"


def profile_tables(t: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Rows, branches, detail and subtotal rows, distinct items and base-year sales per table."""
    def prof(name: str, df: DataFrame, detail, item: str, sales=None) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct("branch").alias("branches"),
            F.count_if(detail).alias("detail_rows"),
            F.countDistinct(F.when(detail, F.col(item))).alias("distinct_items"),
            (sales if sales is not None else F.lit(None)).cast(SUM_TYPE).alias("base_year_sales")
        ).select(F.lit(name).alias("table_name"), "rows", "branches", "detail_rows",
                 (F.col("rows") - F.col("detail_rows")).alias("subtotal_rows"), "distinct_items",
                 "base_year_sales")

    year = F.col("year") == cfg.base_year
    m = prof("monthly_sales", t.monthly, year, "month", F.sum(F.when(year, F.col("sales"))))
    m = m.withColumn("subtotal_rows", F.lit(0).cast("long"))
    p = prof("product_profitability", t.products, F.col("row_type") == "product", "product")
    g = prof("sales_by_group", t.groups, F.col("row_type") == "product", "product")
    c = prof("category_summary", t.category, F.col("row_type") == "category", "category")
    return m.unionByName(p).unionByName(g).unionByName(c)


def branch_coverage(t: Tables) -> DataFrame:
    """Which of the monthly, product and category tables each branch appears in."""
    tagged = reduce(lambda a, b: a.unionByName(b), [
        df.select("branch").filter(F.col("branch").isNotNull()).distinct().withColumn("src", F.lit(i))
        for i, df in enumerate((t.monthly, t.products, t.category))])
    out = tagged.groupBy("branch").agg(*[F.bool_or(F.col("src") == i).alias(n) for i, n in
                                         enumerate(("in_monthly", "in_products", "in_category"))])
    return out.withColumn("n_tables", (F.col("in_monthly").cast("int") + F.col("in_products").cast("int")
                                       + F.col("in_category").cast("int")))


def reconcile_revenue(category: DataFrame, monthly: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Branch-total revenue of the category summary beside base-year totals of the monthly table."""
    cat = category.filter(F.col("row_type") == "branch_total").agg(
        F.sum("revenue").cast(SUM_TYPE).alias("category_total"))
    yr = monthly.filter(F.col("year") == cfg.base_year)
    distinct_total = yr.agg(F.sum_distinct("total_by_year").cast(SUM_TYPE).alias("monthly_distinct_total"))
    per_export = (yr.groupBy("branch", "year", "file").agg(F.max("total_by_year").alias("t"))
                  .agg(F.sum("t").cast(SUM_TYPE).alias("monthly_branch_total")))
    return (cat.crossJoin(distinct_total).crossJoin(per_export)
            .withColumn("difference", (F.col("category_total") - F.col("monthly_branch_total")).cast(SUM_TYPE)))


def duplicate_rows_report(t: Tables) -> DataFrame:
    """Groups of fully identical rows that occur more than once in a stored table."""
    def dups(name: str, df: DataFrame, item: str) -> DataFrame:
        return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") > 1)
                .select(F.lit(name).alias("table_name"), "file", "branch", F.col(item).alias("product"),
                        "copies"))
    return (dups("monthly_sales", t.monthly, "month")
            .unionByName(dups("product_profitability", t.products, "product"))
            .unionByName(dups("sales_by_group", t.groups, "product"))
            .unionByName(dups("category_summary", t.category, "category")))


def subtotal_reconciliation(products: DataFrame) -> DataFrame:
    """Printed branch totals of each product export against the sum of its product rows."""
    detail = F.col("row_type") == "product"
    printed = (F.col("row_type") == "subtotal") & (F.col("product") == "Total By Branch")
    z = F.lit(0).cast(SUM_TYPE)

    def s(cond, col):
        return F.coalesce(F.sum(F.when(cond, F.col(col))).cast(SUM_TYPE), z)

    out = (products.filter(detail | printed).groupBy("file", "branch")
           .agg(s(detail, "qty").alias("detail_qty"), s(detail, "revenue").alias("detail_revenue"),
                s(printed, "qty").alias("printed_qty"), s(printed, "revenue").alias("printed_revenue"),
                F.count_if(printed).alias("n_branch_totals")))
    return out.withColumn("revenue_gap", (F.col("printed_revenue") - F.col("detail_revenue")).cast(SUM_TYPE))


def group_sales_consistency(groups: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue of each branch's product in the sales-by-group report against the
    product profitability report, with the gaps; a product missing from one side has NULL there.

    Both sides are reduced to (branch, product) before the full outer join, so a branch
    holding a large share of the rows is combined map-side first.
    """
    def side(df: DataFrame, tag: str) -> DataFrame:
        return (df.filter(F.col("row_type") == "product").groupBy("branch", "product")
                .agg(F.sum("qty").cast(SUM_TYPE).alias(f"qty_{tag}"),
                     F.sum("revenue").cast(SUM_TYPE).alias(f"revenue_{tag}")))

    j = side(groups, "groups").join(side(products, "products"), on=["branch", "product"], how="full")
    z = F.lit(0).cast(SUM_TYPE)
    return j.select(
        "branch", "product", "qty_groups", "qty_products", "revenue_groups", "revenue_products",
        (F.coalesce(F.col("qty_groups"), z) - F.coalesce(F.col("qty_products"), z)).cast(SUM_TYPE).alias("qty_gap"),
        (F.coalesce(F.col("revenue_groups"), z) - F.coalesce(F.col("revenue_products"), z)).cast(SUM_TYPE)
        .alias("revenue_gap"),
        F.col("qty_groups").isNotNull().alias("in_groups"), F.col("qty_products").isNotNull().alias("in_products"))


GROUP_SALES_CONSISTENCY_SQL = """
WITH g AS (SELECT branch, product, sum(qty)::DECIMAL(30,4) AS qty_groups, sum(revenue)::DECIMAL(30,4) AS revenue_groups
           FROM sales_by_group WHERE row_type = 'product' GROUP BY branch, product),
p AS (SELECT branch, product, sum(qty)::DECIMAL(30,4) AS qty_products, sum(revenue)::DECIMAL(30,4) AS revenue_products
      FROM product_profitability WHERE row_type = 'product' GROUP BY branch, product)
SELECT coalesce(g.branch, p.branch) AS branch, coalesce(g.product, p.product) AS product,
       qty_groups, qty_products, revenue_groups, revenue_products,
       (coalesce(qty_groups, 0) - coalesce(qty_products, 0))::DECIMAL(30,4) AS qty_gap,
       (coalesce(revenue_groups, 0) - coalesce(revenue_products, 0))::DECIMAL(30,4) AS revenue_gap,
       qty_groups IS NOT NULL AS in_groups, qty_products IS NOT NULL AS in_products
FROM g FULL JOIN p ON g.branch = p.branch AND g.product = p.product
"""


PROFILE_TABLES_SQL = """
SELECT 'monthly_sales' AS table_name, count(*) AS rows, count(DISTINCT branch) AS branches,
       count(*) FILTER (WHERE year = 2030) AS detail_rows, 0::BIGINT AS subtotal_rows,
       count(DISTINCT month) FILTER (WHERE year = 2030) AS distinct_items,
       sum(sales) FILTER (WHERE year = 2030)::DECIMAL(30,4) AS base_year_sales FROM monthly_sales
UNION ALL
SELECT 'product_profitability', count(*), count(DISTINCT branch), count(*) FILTER (WHERE row_type = 'product'),
       count(*) - count(*) FILTER (WHERE row_type = 'product'),
       count(DISTINCT product) FILTER (WHERE row_type = 'product'), NULL FROM product_profitability
UNION ALL
SELECT 'sales_by_group', count(*), count(DISTINCT branch), count(*) FILTER (WHERE row_type = 'product'),
       count(*) - count(*) FILTER (WHERE row_type = 'product'),
       count(DISTINCT product) FILTER (WHERE row_type = 'product'), NULL FROM sales_by_group
UNION ALL
SELECT 'category_summary', count(*), count(DISTINCT branch), count(*) FILTER (WHERE row_type = 'category'),
       count(*) - count(*) FILTER (WHERE row_type = 'category'),
       count(DISTINCT category) FILTER (WHERE row_type = 'category'), NULL FROM category_summary
"""

BRANCH_COVERAGE_SQL = """
WITH b AS (SELECT branch FROM monthly_sales UNION SELECT branch FROM product_profitability
           UNION SELECT branch FROM category_summary)
SELECT branch,
  branch IN (SELECT branch FROM monthly_sales WHERE branch IS NOT NULL) AS in_monthly,
  branch IN (SELECT branch FROM product_profitability WHERE branch IS NOT NULL) AS in_products,
  branch IN (SELECT branch FROM category_summary WHERE branch IS NOT NULL) AS in_category,
  ((branch IN (SELECT branch FROM monthly_sales WHERE branch IS NOT NULL))::INTEGER
   + (branch IN (SELECT branch FROM product_profitability WHERE branch IS NOT NULL))::INTEGER
   + (branch IN (SELECT branch FROM category_summary WHERE branch IS NOT NULL))::INTEGER) AS n_tables
FROM b WHERE branch IS NOT NULL
"""

RECONCILE_REVENUE_SQL = """
WITH c AS (SELECT sum(revenue)::DECIMAL(30,4) AS category_total FROM category_summary WHERE row_type = 'branch_total'),
d AS (SELECT sum(DISTINCT total_by_year)::DECIMAL(30,4) AS monthly_distinct_total FROM monthly_sales WHERE year = 2030),
e AS (SELECT sum(t)::DECIMAL(30,4) AS monthly_branch_total FROM (
        SELECT max(total_by_year) AS t FROM monthly_sales WHERE year = 2030 GROUP BY branch, year, file))
SELECT category_total, monthly_distinct_total, monthly_branch_total,
       (category_total - monthly_branch_total)::DECIMAL(30,4) AS difference FROM c, d, e
"""

DUPLICATE_ROWS_REPORT_SQL = """
SELECT 'monthly_sales' AS table_name, file, branch, month AS product, copies FROM (
  SELECT *, count(*) AS copies FROM monthly_sales GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'product_profitability', file, branch, product, copies FROM (
  SELECT *, count(*) AS copies FROM product_profitability GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'sales_by_group', file, branch, product, copies FROM (
  SELECT *, count(*) AS copies FROM sales_by_group GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'category_summary', file, branch, category, copies FROM (
  SELECT *, count(*) AS copies FROM category_summary GROUP BY ALL HAVING count(*) > 1)
"""

SUBTOTAL_RECONCILIATION_SQL = """
WITH s AS (
  SELECT file, branch,
    coalesce(sum(qty) FILTER (WHERE row_type = 'product'), 0)::DECIMAL(30,4) AS detail_qty,
    coalesce(sum(revenue) FILTER (WHERE row_type = 'product'), 0)::DECIMAL(30,4) AS detail_revenue,
    coalesce(sum(qty) FILTER (WHERE row_type = 'subtotal'), 0)::DECIMAL(30,4) AS printed_qty,
    coalesce(sum(revenue) FILTER (WHERE row_type = 'subtotal'), 0)::DECIMAL(30,4) AS printed_revenue,
    count(*) FILTER (WHERE row_type = 'subtotal') AS n_branch_totals
  FROM product_profitability
  WHERE row_type = 'product' OR (row_type = 'subtotal' AND product = 'Total By Branch')
  GROUP BY file, branch)
SELECT *, (printed_revenue - detail_revenue)::DECIMAL(30,4) AS revenue_gap FROM s
"""
