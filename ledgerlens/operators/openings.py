"""How new branches grow after opening."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.functions.exprs import dbl


def branch_ramp_up(monthly: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Sales of each new branch by months since opening, beside the mean established branch that month.

    A branch opens in its first month with sales.  Established branches opened in January of the
    base year or before.  Months without sales are left out but still count as months open.
    """
    month = F.col("year") * 12 + F.col("month_num")
    per = (monthly.groupBy("branch", "year", "month_num").agg(F.sum("sales").alias("total")).filter("total > 0")
           .withColumn("opened", F.min(month).over(Window.partitionBy("branch"))))
    established = F.col("opened") <= cfg.base_year * 12 + 1
    mean = (per.filter(established).groupBy("year", "month_num")
            .agg((dbl(F.sum("total")) / F.count(F.lit(1))).alias("established_mean")))
    return (per.filter(~established).join(mean, ["year", "month_num"], "left")
            .select("branch", "year", "month_num", (month - F.col("opened") + 1).cast("int").alias("months_open"),
                    dbl("total").alias("sales"), "established_mean",
                    (dbl("total") / F.col("established_mean") * 100).alias("relative_pct")))


BRANCH_RAMP_UP_SQL = """WITH per AS (
  SELECT branch, year, month_num, sum(sales) AS total, min(year * 12 + month_num) OVER (PARTITION BY branch) AS opened
  FROM monthly_sales GROUP BY branch, year, month_num HAVING sum(sales) > 0),
e AS (SELECT year, month_num, sum(total)::DOUBLE / count(*) AS established_mean FROM per
      WHERE opened <= 2030 * 12 + 1 GROUP BY year, month_num)
SELECT branch, year, month_num, (year * 12 + month_num - opened + 1)::INT AS months_open, total::DOUBLE AS sales,
       established_mean, total::DOUBLE / established_mean * 100 AS relative_pct
FROM per LEFT JOIN e USING (year, month_num) WHERE opened > 2030 * 12 + 1"""
