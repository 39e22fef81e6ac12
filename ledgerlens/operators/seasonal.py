"""Seasonality: chain-wide months, season figures and each branch's low-season resilience."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.functions.exprs import dbl, month_name, ratio
from ledgerlens.operators.branches import MONTH_NAMES_SQL, month_sales


def chain_monthly(monthly: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Base-year sales per month over all branches, files and repeated rows."""
    return (monthly.filter(F.col("year") == cfg.base_year).groupBy("month_num")
            .agg(F.sum("sales").alias("sales"))
            .select(month_name(F.col("month_num")).alias("month"), "month_num", "sales"))


def season_summary(chain: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """One row of chain season figures from the (at most twelve) monthly sums."""
    m, s = F.col("month_num"), F.col("sales")
    pos = s > 0

    def total(months: tuple[int, ...]):
        return F.coalesce(dbl(F.sum(F.when(m.isin(*months), s))), F.lit(0.0))

    row = chain.agg(
        F.min_by(m, F.struct((-s).alias("s"), m)).alias("pm"), F.max(s).alias("peak_sales"),
        F.min_by(F.when(pos, m), F.when(pos, F.struct(s, m))).alias("tm"),
        F.min(F.when(pos, s)).alias("trough_sales"),
        (dbl(F.sum(s)) / F.count(s).cast("double")).alias("avg_monthly"),
        total(cfg.low_season).alias("low_total"), total(cfg.summer).alias("summer_total"),
        total(cfg.q3).alias("q3_total"), total(cfg.q4).alias("q4_total"))
    avg = F.col("avg_monthly")

    def index(col: str, n: int):
        return F.when(avg != 0, F.col(col) / avg / F.lit(float(n)) * 100)

    return row.select(
        month_name(F.col("pm")).alias("peak_month"), dbl("peak_sales").alias("peak_sales"),
        month_name(F.col("tm")).alias("trough_month"), dbl("trough_sales").alias("trough_sales"),
        "avg_monthly", "low_total", "summer_total", "q3_total", "q4_total",
        index("low_total", len(cfg.low_season)).alias("low_index"),
        index("summer_total", len(cfg.summer)).alias("summer_index"))


def trough_resilience(monthly: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Low-season sales against twice the mean of the other months, zero months included.

    Closed months pull the mean down, so a branch that closed part of the year can score
    above 100; the figure is left unrounded.
    """
    ms = month_sales(monthly, cfg.base_year)
    low = F.col("month_num").isin(*cfg.low_season)
    n_other = 12 - len(cfg.low_season)
    agg = ms.groupBy("branch").agg(
        F.coalesce(dbl(F.sum(F.when(low, F.col("sales")))), F.lit(0.0)).alias("low_sales"),
        dbl(F.sum(F.when(~low, F.col("sales")))).alias("other_sum"),
        F.count(F.when(~low, F.lit(1))).alias("n_other"),
        F.count(F.when(low, F.lit(1))).alias("n_low"))
    other_mean = F.col("other_sum") / F.col("n_other").cast("double")
    complete = (F.col("n_other") == n_other) & (F.col("n_low") == len(cfg.low_season))
    return (agg.withColumn("other_mean", F.when(F.col("n_other") > 0, other_mean))
            .withColumn("resilience",
                        F.when(complete & (F.col("other_mean") != 0),
                               ratio(F.col("low_sales"), F.col("other_mean") * 2) * 100))
            .select("branch", "low_sales", "other_mean", "resilience"))


def branch_month_growth(monthly: DataFrame) -> DataFrame:
    """Sales per branch, year and month with month-over-month and year-over-year growth and
    the branch's rank in the chain that month.

    Windows run on the (branch, year, month) grain: growth over one branch's months, the
    rank over the branches of one month.
    """
    per = (monthly.groupBy("branch", "year", "month_num").agg(F.sum("sales").alias("s"))
           .withColumn("sales", dbl("s")))
    by_branch = Window.partitionBy("branch").orderBy(F.col("year") * 12 + F.col("month_num"))
    # Exactly one and twelve calendar months back, whatever months are missing between.
    prev = F.sum("s").over(by_branch.rangeBetween(-1, -1))
    last_year = F.sum("s").over(by_branch.rangeBetween(-12, -12))
    rank = F.rank().over(Window.partitionBy("year", "month_num").orderBy(F.col("s").desc()))
    return per.select(
        "branch", "year", "month_num", month_name(F.col("month_num")).alias("month"), "sales",
        (ratio(dbl(F.col("s") - prev), dbl(prev)) * 100).alias("mom_growth_pct"),
        (ratio(dbl(F.col("s") - last_year), dbl(last_year)) * 100).alias("yoy_growth_pct"),
        rank.cast("int").alias("chain_rank"))


CHAIN_MONTHLY_SQL = f"""SELECT {MONTH_NAMES_SQL}[month_num] AS month, month_num, sum(sales) AS sales
FROM monthly_sales WHERE year = 2030 GROUP BY month_num
"""

SEASON_SUMMARY_CTE = f"""cm AS (SELECT month_num, sum(sales) AS sales FROM monthly_sales WHERE year = 2030
                      GROUP BY month_num),
row AS (SELECT arg_min(month_num, (-sales, month_num)) AS pm, max(sales)::DOUBLE AS peak_sales,
               arg_min(month_num, (sales, month_num)) FILTER (WHERE sales > 0) AS tm,
               (min(sales) FILTER (WHERE sales > 0))::DOUBLE AS trough_sales,
               sum(sales)::DOUBLE / count(sales)::DOUBLE AS avg_monthly,
               coalesce(sum(sales) FILTER (WHERE month_num IN (5, 6)), 0)::DOUBLE AS low_total,
               coalesce(sum(sales) FILTER (WHERE month_num IN (7, 8)), 0)::DOUBLE AS summer_total,
               coalesce(sum(sales) FILTER (WHERE month_num IN (7, 8, 9)), 0)::DOUBLE AS q3_total,
               coalesce(sum(sales) FILTER (WHERE month_num IN (10, 11, 12)), 0)::DOUBLE AS q4_total
        FROM cm),
summary AS (
  SELECT {MONTH_NAMES_SQL}[pm] AS peak_month, peak_sales, {MONTH_NAMES_SQL}[tm] AS trough_month, trough_sales,
         avg_monthly, low_total, summer_total, q3_total, q4_total,
         CASE WHEN avg_monthly <> 0 THEN low_total / avg_monthly / 2.0::DOUBLE * 100 END AS low_index,
         CASE WHEN avg_monthly <> 0 THEN summer_total / avg_monthly / 2.0::DOUBLE * 100 END AS summer_index
  FROM row)"""

SEASON_SUMMARY_SQL = f"WITH {SEASON_SUMMARY_CTE}\nSELECT * FROM summary"

TROUGH_RESILIENCE_CTE = """ms AS (SELECT branch, month_num, sum(sales) AS sales FROM monthly_sales WHERE year = 2030
                GROUP BY branch, month_num),
a AS (SELECT branch, coalesce(sum(sales) FILTER (WHERE month_num IN (5, 6)), 0)::DOUBLE AS low_sales,
             (sum(sales) FILTER (WHERE month_num NOT IN (5, 6)))::DOUBLE AS other_sum,
             count(*) FILTER (WHERE month_num NOT IN (5, 6)) AS n_other,
             count(*) FILTER (WHERE month_num IN (5, 6)) AS n_low
      FROM ms GROUP BY branch),
b AS (SELECT *, CASE WHEN n_other > 0 THEN other_sum / n_other::DOUBLE END AS other_mean FROM a),
resilience AS (
  SELECT branch, low_sales, other_mean,
         CASE WHEN n_other = 10 AND n_low = 2 AND other_mean <> 0 THEN low_sales / (other_mean * 2) * 100 END
           AS resilience
  FROM b)"""

TROUGH_RESILIENCE_SQL = f"WITH {TROUGH_RESILIENCE_CTE}\nSELECT * FROM resilience"

BRANCH_MONTH_GROWTH_SQL = f"""
WITH per AS (SELECT branch, year, month_num, sum(sales) AS s FROM monthly_sales GROUP BY branch, year, month_num),
w AS (SELECT p.*, m.s AS prev, y.s AS ly, rank() OVER (PARTITION BY p.year, p.month_num ORDER BY p.s DESC) AS chain_rank
      FROM per p
      LEFT JOIN per m ON m.branch = p.branch AND m.year * 12 + m.month_num = p.year * 12 + p.month_num - 1
      LEFT JOIN per y ON y.branch = p.branch AND y.year = p.year - 1 AND y.month_num = p.month_num)
SELECT branch, year, month_num, {MONTH_NAMES_SQL}[month_num] AS month, s::DOUBLE AS sales,
  CASE WHEN prev <> 0 THEN (s - prev)::DOUBLE / prev::DOUBLE END * 100 AS mom_growth_pct,
  CASE WHEN ly <> 0 THEN (s - ly)::DOUBLE / ly::DOUBLE END * 100 AS yoy_growth_pct,
  chain_rank::INTEGER AS chain_rank
FROM w
"""
