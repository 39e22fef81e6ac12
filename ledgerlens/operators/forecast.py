"""Monthly sales forecast: one pooled ridge regression with a per-branch level.

Model: sales = b0 + features·beta + u_branch, minimising squared error plus
alpha·(|beta|² + |u|²), intercept unpenalised.  One indicator column per branch would make
the normal equations as wide as the branch count.  Instead the branch block is eliminated
in closed form: for fixed (b0, beta) the best level of branch g is
u_g = (t_g − s_gᵀθ)/(n_g + α), with n_g rows, s_g the column sums of z = (1, features) and
t_g the sales sum of the branch.  Substituting gives a 7×7 system

    (ZᵀZ + αP − Σ_g s_g s_gᵀ/(n_g+α)) θ = Zᵀy − Σ_g s_g t_g/(n_g+α),   P = diag(0, 1, …, 1)

whose terms are all plain Spark aggregates.  Only those 7×7 numbers reach the driver; the
branch levels stay a Spark column, so the fit scales with rows and with branches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.functions.exprs import dbl, month_name
from ledgerlens.operators.branches import month_sales
from ledgerlens.operators.regions import attach_region
from ledgerlens.session import checkpointed

FEATURES = ("month_sin", "month_cos", "is_seasonal_low", "is_summer", "is_q4", "months_active")


def month_features(m: Column, first_month: Column, cfg: Config = DEFAULT_CONFIG) -> list[Column]:
    """Season and maturity features of month ``m`` for a branch that opened in ``first_month``."""
    angle = F.lit(2 * math.pi) * m / F.lit(12.0)

    def flag(months: tuple[int, ...]) -> Column:
        return m.isin(*months).cast("int")

    return [F.sin(angle).alias("month_sin"), F.cos(angle).alias("month_cos"),
            flag(cfg.low_season).alias("is_seasonal_low"), flag(cfg.summer).alias("is_summer"),
            flag(cfg.q4).alias("is_q4"), (m - first_month + 1).cast("int").alias("months_active")]


def forecast_rows(monthly: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Positive base-year months of branches with enough of them, with model features.

    Also carries ``first_month`` and the exact decimal ``sales_dec`` for later steps.
    """
    pos = month_sales(monthly, cfg.base_year).filter(F.col("sales") > 0)
    w = Window.partitionBy("branch")
    rows = (pos.withColumn("n", F.count(F.lit(1)).over(w))
            .withColumn("first_month", F.min("month_num").over(w))
            .filter(F.col("n") >= cfg.forecast_min_months))
    return rows.select("branch", "month_num", dbl("sales").alias("sales"),
                       *month_features(F.col("month_num"), F.col("first_month"), cfg),
                       "first_month", F.col("sales").alias("sales_dec"))


def forecast_features(monthly: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Training rows of the forecast with their features."""
    return forecast_rows(monthly, cfg).select("branch", "month_num", "sales", *FEATURES)


@dataclass
class ForecastFit:
    theta: np.ndarray            # intercept followed by the six feature coefficients
    levels: DataFrame            # branch, level, first_month
    rows: DataFrame              # the training rows
    alpha: float

    def predict(self, df: DataFrame) -> Column:
        pred = F.lit(float(self.theta[0]))
        for coef, name in zip(self.theta[1:], FEATURES):
            pred = pred + F.lit(float(coef)) * F.col(name).cast("double")
        return pred + F.col("level")


def _z(name: str | None) -> Column:
    return F.lit(1.0) if name is None else F.col(name).cast("double")


def fit_forecast(rows: DataFrame, cfg: Config = DEFAULT_CONFIG) -> ForecastFit:
    """Solve the pooled ridge regression by branch elimination (see the module notes)."""
    alpha = cfg.forecast_alpha
    names: list[str | None] = [None, *FEATURES]
    p = len(names)
    pairs = [(j, k) for j in range(p) for k in range(j, p)]
    y = F.col("sales")
    gram = rows.agg(*[F.sum(_z(names[j]) * _z(names[k])).alias(f"g{j}_{k}") for j, k in pairs],
                    *[F.sum(_z(names[j]) * y).alias(f"c{j}") for j in range(p)])
    per = rows.groupBy("branch").agg(F.count(F.lit(1)).cast("double").alias("n"),
                                     *[F.sum(_z(names[j])).alias(f"s{j}") for j in range(p)],
                                     F.sum(y).alias("t"), F.first("first_month").alias("first_month"))
    d = F.col("n") + F.lit(alpha)
    corr = per.agg(*[F.sum(F.col(f"s{j}") * F.col(f"s{k}") / d).alias(f"h{j}_{k}") for j, k in pairs],
                   *[F.sum(F.col(f"s{j}") * F.col("t") / d).alias(f"e{j}") for j in range(p)])
    g, h = gram.first(), corr.first()
    a = np.zeros((p, p))
    b = np.zeros(p)
    if g is None or g["c0"] is None:
        theta = np.full(p, np.nan)
    else:
        for j, k in pairs:
            a[j, k] = a[k, j] = (g[f"g{j}_{k}"] or 0.0) - (h[f"h{j}_{k}"] or 0.0)
        for j in range(p):
            b[j] = (g[f"c{j}"] or 0.0) - (h[f"e{j}"] or 0.0)
        a += alpha * np.diag([0.0] + [1.0] * (p - 1))
        theta = np.linalg.solve(a, b)
    level = (F.col("t") - sum((F.lit(float(theta[j])) * F.col(f"s{j}") for j in range(p)), F.lit(0.0))) / d
    levels = per.select("branch", level.alias("level"), "first_month")
    return ForecastFit(theta=theta, levels=levels, rows=rows, alpha=alpha)


def fit_metrics(fit: ForecastFit) -> DataFrame:
    """In-sample R², MAE, row and branch counts, as one row."""
    scored = fit.rows.join(fit.levels.select("branch", "level"), on="branch")
    scored = scored.withColumn("pred", fit.predict(scored))
    y = F.col("sales")
    stats = scored.agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("branch").alias("n_branches"),
                       F.avg(y).alias("ybar"), F.sum((y - F.col("pred")) ** 2).alias("sse"),
                       F.avg(F.abs(y - F.col("pred"))).alias("mae"), F.sum(y * y).alias("syy"))
    sst = F.col("syy") - F.col("n_rows") * F.col("ybar") * F.col("ybar")
    return stats.select((F.lit(1.0) - F.try_divide(F.col("sse"), sst)).alias("r2"), "mae",
                        "n_rows", "n_branches")


def forecast_sales(fit: ForecastFit, cfg: Config = DEFAULT_CONFIG, continue_maturity: bool = False) -> DataFrame:
    """Predicted sales of every fitted branch for the first months of the next year.

    By default ``months_active`` starts anew, so a late opener begins the new year with a negative
    one; with ``continue_maturity`` it goes on from the base year.
    """
    if not 1 <= cfg.forecast_months <= 12:
        raise ValueError("forecast horizon must be 1 to 12 months")
    grid = fit.levels.select("branch", "level", "first_month",
                             F.explode(F.sequence(F.lit(1), F.lit(cfg.forecast_months))).alias("month_num"))
    feats = grid.select("branch", "month_num", "level",
                        *month_features(F.col("month_num"), F.col("first_month") - (12 if continue_maturity else 0), cfg))
    return feats.select("branch", "month_num", month_name(F.col("month_num")).alias("month"),
                        F.greatest(fit.predict(feats), F.lit(0.0)).alias("predicted_sales"))


def sales_plan(monthly: DataFrame, fit: ForecastFit, aliases: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Next year's monthly plan for every fitted branch, every region and the chain, beside base-year sales."""
    plan = forecast_sales(fit, replace(cfg, forecast_months=12), continue_maturity=True)
    base = month_sales(monthly, cfg.base_year).select("branch", "month_num", dbl("sales").alias("base"))
    rows = attach_region(plan.join(base, ["branch", "month_num"], "left"), aliases, "Unknown")
    levels = {"branch": F.col("branch"), "region": F.col("region"), "chain": F.lit("Chain-wide")}
    level = F.array(*(F.struct(F.lit(k).alias("level"), name.alias("name")) for k, name in levels.items()))
    return (rows.select(F.inline(level), "month_num", "predicted_sales", "base").groupBy("level", "name", "month_num")
            .agg(F.sum("predicted_sales").alias("planned_sales"), F.coalesce(F.sum("base"), F.lit(0.0)).alias("base_sales"),
                 F.count(F.lit(1)).alias("n_branches")))


def forecast_backtest(monthly: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each month of the second half-year predicted from the months before it only, beside its sales.

    A branch takes part once it has enough months with sales before the predicted one.
    ``month_mae`` is the mean absolute error of all branches in that month.
    """
    sales = checkpointed(month_sales(monthly, cfg.base_year).select("branch", F.lit(cfg.base_year).alias("year"), "month_num", "sales"))
    months = []
    for m in range(7, 13):
        fit = fit_forecast(forecast_rows(sales.filter(F.col("month_num") < m), cfg), cfg)
        at = fit.levels.select("branch", "level", *month_features(F.lit(m), F.col("first_month"), cfg))
        seen = sales.filter((F.col("month_num") == m) & (F.col("sales") > 0)).select("branch", "month_num", dbl("sales").alias("sales"))
        months.append(at.select("branch", F.greatest(fit.predict(at), F.lit(0.0)).alias("predicted_sales")).join(seen, "branch"))
    rows = checkpointed(reduce(DataFrame.unionByName, months))
    error = rows.groupBy("month_num").agg(F.avg(F.abs(F.col("sales") - F.col("predicted_sales"))).alias("month_mae"))
    return rows.join(error, "month_num").select("branch", "month_num", "sales", "predicted_sales", "month_mae")


def forecast_drivers(spark, fit: ForecastFit) -> DataFrame:
    """The six non-branch coefficients, largest magnitude first."""
    rows = [(name, float(c)) for name, c in zip(FEATURES, fit.theta[1:])]
    df = spark.createDataFrame(rows, "feature string, coefficient double")
    w = Window.orderBy(F.abs(F.col("coefficient")).desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w))


def declining_branches(rows: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Fitted branches whose second-half mean falls below a share of the first-half mean."""
    h1m = F.col("month_num") <= 6
    agg = rows.groupBy("branch").agg(
        dbl(F.sum(F.when(h1m, F.col("sales_dec")))).alias("s1"), F.count(F.when(h1m, 1)).alias("n1"),
        dbl(F.sum(F.when(~h1m, F.col("sales_dec")))).alias("s2"), F.count(F.when(~h1m, 1)).alias("n2"))
    out = agg.filter((F.col("n1") > 0) & (F.col("n2") > 0)).select(
        "branch", (F.col("s1") / F.col("n1")).alias("h1"), (F.col("s2") / F.col("n2")).alias("h2"))
    return (out.filter(F.col("h2") < F.lit(cfg.decline_ratio) * F.col("h1"))
            .withColumn("decline_pct", (F.lit(1.0) - F.col("h2") / F.col("h1")) * 100))


def forecast_vs_actual(monthly: DataFrame, forecast: DataFrame, cfg: Config = DEFAULT_CONFIG,
                       branch: str | None = None) -> DataFrame:
    """Base-year actuals, forecasts and positive next-year actuals per month.

    Chain-wide by default, or for one branch.  Actuals cover every branch with sales while
    forecasts cover the fitted branches only, so both branch counts are reported.
    """
    spark = monthly.sparkSession
    if branch is not None:
        monthly = monthly.filter(F.col("branch") == branch)
        forecast = forecast.filter(F.col("branch") == branch)
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month_num"))
    base = (monthly.filter(F.col("year") == cfg.base_year).groupBy("month_num")
            .agg(dbl(F.sum("sales")).alias("actual_base"),
                 F.countDistinct("branch").alias("n_actual_branches")))
    nxt = (monthly.filter((F.col("year") == cfg.base_year + 1) & (F.col("sales") > 0)).groupBy("month_num")
           .agg(dbl(F.sum("sales")).alias("actual_next")))
    fc = forecast.groupBy("month_num").agg(F.sum("predicted_sales").alias("forecast"),
                                           F.countDistinct("branch").alias("n_forecast_branches"))
    return (months.join(base, "month_num", "left").join(fc, "month_num", "left")
            .join(nxt, "month_num", "left")
            .select("month_num", "actual_base", "forecast", "actual_next",
                    F.coalesce(F.col("n_actual_branches"), F.lit(0)).alias("n_actual_branches"),
                    F.coalesce(F.col("n_forecast_branches"), F.lit(0)).alias("n_forecast_branches")))


FORECAST_FEATURES_CTE = """ms AS (SELECT branch, month_num, sum(sales) AS sales FROM monthly_sales WHERE year = 2030
                GROUP BY branch, month_num HAVING sum(sales) > 0),
el AS (SELECT branch, min(month_num) AS first_month FROM ms GROUP BY branch HAVING count(*) >= 6),
feats AS (SELECT ms.branch, month_num, sales::DOUBLE AS sales, sales AS sales_dec,
                 sin(2 * pi() * month_num / 12.0) AS month_sin, cos(2 * pi() * month_num / 12.0) AS month_cos,
                 (month_num IN (5, 6))::INTEGER AS is_seasonal_low, (month_num IN (7, 8))::INTEGER AS is_summer,
                 (month_num IN (10, 11, 12))::INTEGER AS is_q4, (month_num - first_month + 1)::INTEGER AS months_active
          FROM ms JOIN el USING (branch))"""

FORECAST_FEATURES_SQL = f"""WITH {FORECAST_FEATURES_CTE}
SELECT branch, month_num, sales, month_sin, month_cos, is_seasonal_low, is_summer, is_q4, months_active FROM feats
"""

DECLINING_BRANCHES_SQL = f"""WITH {FORECAST_FEATURES_CTE},
h AS (SELECT branch, (sum(sales_dec) FILTER (WHERE month_num <= 6))::DOUBLE / count(*) FILTER (WHERE month_num <= 6) AS h1,
             (sum(sales_dec) FILTER (WHERE month_num > 6))::DOUBLE / count(*) FILTER (WHERE month_num > 6) AS h2
      FROM feats GROUP BY branch
      HAVING count(*) FILTER (WHERE month_num <= 6) > 0 AND count(*) FILTER (WHERE month_num > 6) > 0)
SELECT branch, h1, h2, (1 - h2 / h1) * 100 AS decline_pct FROM h WHERE h2 < 0.85 * h1
"""
