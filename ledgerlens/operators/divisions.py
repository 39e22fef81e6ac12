"""Menu-section mix: each division's share of a branch's standalone revenue against the chain.

A branch that sells a section far below the chain's share of it is a candidate for better
placement or promotion of that section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import dbl, ratio
from ledgerlens.operators.sql_common import ITEMS_CTE
from ledgerlens.session import checkpointed


def division_mix(items: DataFrame) -> DataFrame:
    """Per branch and division: revenue, profit, share of the branch and the chain's share.

    Shares come from exact decimal sums.  The branch total is a window over the
    (branch, division) grain, a handful of rows per branch; the chain shares are one row
    per division.
    """
    per = checkpointed(items.filter(~F.col("is_modifier") & F.col("division").isNotNull())
                       .groupBy("branch", "division").agg(F.sum("revenue").alias("rev"), F.sum("profit").alias("prof")))
    branch_total = F.sum("rev").over(Window.partitionBy("branch"))
    chain = per.groupBy("division").agg(F.sum("rev").alias("div_rev"))
    chain = chain.withColumn("all_rev", F.sum("div_rev").over(Window.partitionBy(F.lit(0))))
    chain = chain.select("division", (ratio(dbl("div_rev"), dbl("all_rev")) * 100).alias("chain_share_pct"))
    out = (per.withColumn("branch_rev", branch_total)
           .join(chain, on="division", how="left")
           .select("branch", "division", dbl("rev").alias("revenue"), dbl("prof").alias("profit"),
                   (ratio(dbl("rev"), dbl("branch_rev")) * 100).alias("share_pct"), "chain_share_pct"))
    return out.withColumn("gap_pct", F.col("share_pct") - F.col("chain_share_pct"))


def branch_cost_drift(items: DataFrame) -> DataFrame:
    """Cost per 100 of revenue for each branch and division, against the chain's for that
    division; a branch whose costs run high for the same section shows a positive drift.

    Only rows with positive revenue count, so free add-ons do not distort the ratio.
    """
    rows = items.filter(~F.col("is_modifier") & F.col("division").isNotNull() & (F.col("revenue") > 0))
    per = rows.groupBy("branch", "division").agg(F.sum("cost").alias("c"), F.sum("revenue").alias("r"))
    chain = per.groupBy("division").agg(F.sum("c").alias("cc"), F.sum("r").alias("cr"))
    return (per.join(chain, on="division")
            .select("branch", "division", dbl("r").alias("revenue"), dbl("c").alias("cost"),
                    (ratio(dbl("c"), dbl("r")) * 100).alias("cost_pct"),
                    (ratio(dbl("cc"), dbl("cr")) * 100).alias("chain_cost_pct"))
            .withColumn("drift_pct", F.col("cost_pct") - F.col("chain_cost_pct")))


DIVISION_MIX_SQL = f"""WITH {ITEMS_CTE},
per AS (SELECT branch, division, sum(revenue) AS rev, sum(profit) AS prof FROM items
        WHERE NOT is_modifier AND division IS NOT NULL GROUP BY branch, division),
bt AS (SELECT branch, sum(rev) AS branch_rev FROM per GROUP BY branch),
ch AS (SELECT division, sum(rev)::DOUBLE / (SELECT sum(rev) FROM per)::DOUBLE * 100 AS chain_share_pct
       FROM per GROUP BY division)
SELECT p.branch, p.division, rev::DOUBLE AS revenue, prof::DOUBLE AS profit,
       CASE WHEN branch_rev <> 0 THEN rev::DOUBLE / branch_rev::DOUBLE END * 100 AS share_pct, chain_share_pct,
       CASE WHEN branch_rev <> 0 THEN rev::DOUBLE / branch_rev::DOUBLE END * 100 - chain_share_pct AS gap_pct
FROM per p JOIN bt USING (branch) LEFT JOIN ch USING (division)
"""

BRANCH_COST_DRIFT_SQL = f"""WITH {ITEMS_CTE},
per AS (SELECT branch, division, sum(cost) AS c, sum(revenue) AS r FROM items
        WHERE NOT is_modifier AND division IS NOT NULL AND revenue > 0 GROUP BY branch, division),
ch AS (SELECT division, sum(c) AS cc, sum(r) AS cr FROM per GROUP BY division)
SELECT branch, division, r::DOUBLE AS revenue, c::DOUBLE AS cost,
       CASE WHEN r <> 0 THEN c::DOUBLE / r::DOUBLE END * 100 AS cost_pct,
       CASE WHEN cr <> 0 THEN cc::DOUBLE / cr::DOUBLE END * 100 AS chain_cost_pct,
       CASE WHEN r <> 0 THEN c::DOUBLE / r::DOUBLE END * 100
         - CASE WHEN cr <> 0 THEN cc::DOUBLE / cr::DOUBLE END * 100 AS drift_pct
FROM per JOIN ch USING (division)
"""
