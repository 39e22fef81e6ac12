"""Branch dimension lookups: canonical names and regions from the alias table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sql_common import REGIONS_CTE


def branch_regions(aliases: DataFrame) -> DataFrame:
    """One row per canonical branch with its smallest non-null region.

    The alias table grows with the branch count only; adaptive execution turns the join
    into a broadcast when its measured size is under the broadcast threshold.
    """
    return aliases.groupBy("branch").agg(F.min("region").alias("region"))


def attach_region(df: DataFrame, aliases: DataFrame, default: str | None = None) -> DataFrame:
    """Left-join the region of each row's branch; a miss is NULL or ``default``."""
    out = df.join(branch_regions(aliases), on="branch", how="left")
    if default is not None:
        out = out.withColumn("region", F.coalesce(F.col("region"), F.lit(default)))
    return out


def report_branch_regions(monthly: DataFrame, products: DataFrame, category: DataFrame,
                          aliases: DataFrame) -> DataFrame:
    """Region of every distinct branch found in the monthly, product or category table."""
    branches = (monthly.select("branch").unionByName(products.select("branch"))
                .unionByName(category.select("branch"))
                .filter(F.col("branch").isNotNull()).distinct())
    return attach_region(branches, aliases).select("branch", "region")


def canonicalize_branches(groups: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each distinct raw branch value of the sales-by-group table to its canonical name.

    The name is trimmed, loses one leading ``Branch: `` prefix and is trimmed again, then
    looked up exactly in the alias table.  Unknown names pass through with ``is_known``
    false.  Counting happens before the lookup, so the join sees one row per raw value.
    """
    raw = groups.groupBy(F.col("branch").alias("raw_branch")).agg(F.count(F.lit(1)).alias("rows"))
    trimmed = F.regexp_replace(F.col("raw_branch"), r"^\s+|\s+$", "")
    name = F.regexp_replace(F.regexp_replace(trimmed, r"^Branch: ", ""), r"^\s+|\s+$", "")
    lookup = aliases.select(F.col("raw_name").alias("name"), F.col("branch").alias("alias_branch"))
    return (raw.withColumn("name", name)
            .join(lookup, on="name", how="left")
            .select("raw_branch",
                    F.coalesce(F.col("alias_branch"), F.col("name")).alias("canonical"),
                    F.col("alias_branch").isNotNull().alias("is_known"),
                    "rows"))


ATTACH_REGION_SQL = f"""
WITH {REGIONS_CTE},
b AS (SELECT branch FROM monthly_sales UNION SELECT branch FROM product_profitability
      UNION SELECT branch FROM category_summary)
SELECT b.branch, r.region FROM b LEFT JOIN regions r USING (branch)
WHERE b.branch IS NOT NULL
"""

CANONICALIZE_BRANCHES_SQL = """
WITH raw AS (SELECT branch AS raw_branch, count(*) AS rows FROM sales_by_group GROUP BY branch),
n AS (SELECT raw_branch, rows,
        regexp_replace(regexp_replace(regexp_replace(raw_branch, '^\\s+|\\s+$', '', 'g'),
          '^Branch: ', ''), '^\\s+|\\s+$', '', 'g') AS name FROM raw)
SELECT n.raw_branch, coalesce(a.branch, n.name) AS canonical, a.branch IS NOT NULL AS is_known,
       n.rows
FROM n LEFT JOIN branch_aliases a ON a.raw_name = n.name
"""
