"""Recommendation rules: each is a filter and projection over one analysis result.

Every rule emits the same action schema, with its figures as columns rather than inside
sentences.  ``seq`` numbers the rows in emission order; action tables hold at most a few
rows per branch or product, so that numbering is a small single-partition sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.operators.bundles import top_bundles
from ledgerlens.operators.cross_sell import tenths_mean
from ledgerlens.operators.menu import DOG, PLOW, PUZZLE, STAR

ACTION_COLUMNS = ["seq", "subject", "branch", "priority", "metric", "benchmark", "potential"]
HIGH, MEDIUM, LOW = "HIGH", "MEDIUM", "LOW"


def _null() -> Column:
    return F.lit(None).cast("double")


def _rows(df: DataFrame, rule: str | Column, subject: Column, branch: Column | None,
          priority: Column | str, metric: Column | None, benchmark: Column | None = None,
          potential: Column | None = None, order: list[Column] | None = None,
          part: int = 0, extra: list[Column] | None = None) -> DataFrame:
    """Project one rule's rows onto the action schema, numbered within the rule part."""
    pr = F.lit(priority) if isinstance(priority, str) else priority
    rl = F.lit(rule) if isinstance(rule, str) else rule
    w = Window.orderBy(*(order or [F.lit(0)]))
    return df.select(
        F.lit(part).alias("_part"), F.row_number().over(w).alias("_r"),
        rl.alias("rule"), subject.cast("string").alias("subject"),
        (branch if branch is not None else F.lit(None)).cast("string").alias("branch"),
        pr.alias("priority"),
        (metric if metric is not None else _null()).cast("double").alias("metric"),
        (benchmark if benchmark is not None else _null()).cast("double").alias("benchmark"),
        (potential if potential is not None else _null()).cast("double").alias("potential"),
        *(extra or []))


def _emit(*parts: DataFrame) -> DataFrame:
    """Union rule parts and number them in emission order."""
    allp = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    extras = [c for c in allp.columns if c not in ACTION_COLUMNS + ["rule", "_part", "_r"]]
    w = Window.orderBy(F.col("_part"), F.col("_r"))
    return (allp.withColumn("seq", F.row_number().over(w))
            .select(*ACTION_COLUMNS, "rule", *extras))


def _first(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    return df.orderBy(*order).limit(n)


def cross_sell_actions(gaps: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Branches below the chain's food attach rate, lowest rate first; HIGH beyond the high-gap threshold."""
    low = gaps.filter(F.col("is_low"))
    pr = F.when(F.col("gap") > cfg.cross_sell_high_gap, HIGH).otherwise(MEDIUM)
    return _emit(_rows(low, "FOOD_ATTACH", F.col("branch"), F.col("branch"), pr,
                       F.col("food_attach_rate"), F.col("chain_mean"), F.col("potential_qty"),
                       [F.col("food_attach_rate"), F.col("branch")]))


def modifier_actions(attach: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Branches below the chain's add-on attach rate, highest rate first; HIGH beyond the high-gap threshold."""
    below = attach.filter(F.col("mod_attach_rate") < F.col("chain_mean"))
    pr = F.when(F.col("gap") > cfg.modifier_high_gap, HIGH).otherwise(MEDIUM)
    return _emit(_rows(below, "MODIFIER_UPSELL", F.col("branch"), F.col("branch"), pr,
                       F.col("mod_attach_rate"), F.col("chain_mean"), None,
                       [F.col("mod_attach_rate").desc(), F.col("branch")]))


def quadrant_actions(kill_list: DataFrame, rankings: DataFrame) -> DataFrame:
    """The first kill-list items, then the top Puzzles to promote and the top Plow Horses to reprice.

    ``category`` says what to do with the item.
    """
    def kind(name: str) -> Column:
        return F.lit(name).alias("category")
    kills = kill_list.filter(F.col("rank") <= 10)
    puzzles = rankings.filter((F.col("bcg_class") == PUZZLE) & (F.col("rank") <= 10))
    plows = rankings.filter((F.col("bcg_class") == PLOW) & (F.col("rank") <= 5))
    return _emit(
        _rows(kills, "KILL", F.col("product"), None, HIGH, F.col("profit_margin"),
              order=[F.col("rank")], part=0, extra=[kind("KILL")]),
        _rows(puzzles, "PROMOTE", F.col("product"), None, HIGH, F.col("profit_margin"),
              order=[F.col("rank")], part=1, extra=[kind("PROMOTE")]),
        _rows(plows, "REPRICE", F.col("product"), None, MEDIUM, F.col("profit_margin"),
              order=[F.col("rank")], part=2, extra=[kind("REPRICE")]))


def bundle_actions(bundles: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The highest-margin bundles, with the customer's saving as the potential."""
    top = top_bundles(bundles, cfg)
    return _emit(_rows(top, "BUNDLE", F.concat_ws(" + ", "beverage", "food"), None, HIGH,
                       F.col("bundle_price"), F.col("individual_price"),
                       F.col("individual_price") - F.col("bundle_price"),
                       [F.col("bundle_margin").desc(), F.col("beverage"), F.col("food")]))


def playbook_actions(scorecard: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Up to four actions per branch where a playbook metric lags the chain mean."""
    means = scorecard.agg(*[tenths_mean(F.col(m)).alias(f"mean_{m}") for m in
                            ("food_attach_rate", "mod_attach_rate", "delivery_pct", "profit_margin")])
    sc = scorecard.crossJoin(F.broadcast(means))

    def check(i: int, metric: str, fire: Column, pr: Column) -> Column:
        return F.when(fire, F.struct(F.lit(i).alias("i"), F.lit(metric).alias("m"),
                                     pr.alias("p"), F.col(metric).cast("double").alias("v"),
                                     F.col(f"mean_{metric}").cast("double").alias("b")))

    f, mf = F.col("food_attach_rate"), F.col("mean_food_attach_rate")
    m, mm = F.col("mod_attach_rate"), F.col("mean_mod_attach_rate")
    d, md = F.col("delivery_pct"), F.col("mean_delivery_pct")
    pm, mp = F.col("profit_margin"), F.col("mean_profit_margin")
    checks = F.array_compact(F.array(
        check(0, "food_attach_rate", f < mf - cfg.playbook_food_gap,
              F.when(f < mf - cfg.playbook_food_high_gap, HIGH).otherwise(MEDIUM)),
        check(1, "mod_attach_rate", m < mm - cfg.playbook_mod_gap,
              F.when(m < mm - cfg.playbook_mod_high_gap, HIGH).otherwise(MEDIUM)),
        check(2, "delivery_pct", (d < cfg.playbook_delivery_max) & (md > cfg.playbook_delivery_mean_min),
              F.lit(MEDIUM)),
        check(3, "profit_margin", pm < mp - cfg.playbook_margin_gap, F.lit(HIGH))))
    fired = sc.select("branch", F.explode(checks).alias("c"))
    return _emit(_rows(fired, F.upper(F.col("c.m")), F.col("c.m"), F.col("branch"), F.col("c.p"),
                       F.col("c.v"), F.col("c.b"), None, [F.col("branch"), F.col("c.i")]))


def seasonal_actions(summary: DataFrame, resilience: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Three season rows, then lessons from the most resilient branches."""
    s = summary
    def season(i: int, subject: str, pr: str, metric: str, bench: str) -> Column:
        return F.struct(F.lit(i).alias("i"), F.lit(subject).alias("subj"), F.lit(pr).alias("p"),
                        F.col(metric).cast("double").alias("v"), F.col(bench).cast("double").alias("b"))

    seasons = s.select(F.inline(F.array(
        season(0, "Seasonal Low (May-Jun)", HIGH, "low_total", "avg_monthly"),
        season(1, "Summer Peak (Jul-Aug)", HIGH, "summer_total", "avg_monthly"),
        season(2, "Q4 Holidays (Oct-Dec)", MEDIUM, "q4_total", "q3_total"))))
    top = _first(resilience.filter(F.col("resilience").isNotNull()),
                 [F.col("resilience").desc(), F.col("branch")], cfg.resilience_branches)
    strong = top.filter(F.col("resilience") > cfg.resilience_min)
    return _emit(
        _rows(seasons, "SEASON", F.col("subj"), None, F.col("p"), F.col("v"), F.col("b"),
              order=[F.col("i")], part=0),
        _rows(strong, "RESILIENCE", F.lit("Seasonal Low"), F.col("branch"), MEDIUM,
              F.col("resilience"), order=[F.col("resilience").desc(), F.col("branch")], part=1))


def channel_actions(whitespace: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The largest branches without delivery, with the revenue a typical share would add."""
    inactive = whitespace.filter(~F.col("is_active"))
    top = _first(inactive, [F.col("total_revenue").desc(), F.col("branch")], cfg.channel_actions)
    pr = F.when(F.col("total_revenue") > cfg.channel_high_revenue, HIGH).otherwise(MEDIUM)
    return _emit(_rows(top, "LAUNCH_DELIVERY", F.col("branch"), F.col("branch"), pr,
                       F.col("delivery_pct"), F.col("benchmark"), F.col("potential"),
                       [F.col("total_revenue").desc(), F.col("branch")]))


def size_actions(dist: DataFrame, uplift: DataFrame, mix: DataFrame,
                 cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """One chain-wide size upsell row, then the branches with the lowest large-cup share below the mean."""
    large = cfg.sizes[-1]
    head = uplift.crossJoin(
        dist.agg(F.max(F.when(F.col("size") == large, F.col("pct_of_total"))).alias("large_share")))
    low = _first(mix.filter(F.col("large_pct") < F.col("mean_large_pct")),
                 [F.col("large_pct").asc(), F.col("branch")], cfg.size_actions)
    return _emit(
        _rows(head, "SIZE_UPSELL", F.lit("Size Upsell"), None, HIGH, F.col("large_share"),
              None, F.col("uplift"), part=0),
        _rows(low, "LARGE_SHARE", F.col("branch"), F.col("branch"), MEDIUM, F.col("large_pct"),
              F.col("mean_large_pct"), None, [F.col("large_pct"), F.col("branch")], part=1))


def forecast_actions(fit: DataFrame, declining: DataFrame) -> DataFrame:
    """The forecast fit, then one row per declining branch in name order."""
    return _emit(
        _rows(fit, "FORECAST_FIT", F.lit("Sales Forecast"), None, HIGH, F.col("r2"), F.col("mae"),
              part=0),
        _rows(declining, "DECLINING", F.col("branch"), F.col("branch"), HIGH, F.col("decline_pct"),
              F.col("h1"), None, [F.col("branch")], part=1))


def cluster_actions(profiles: DataFrame) -> DataFrame:
    """One action per cluster, chosen by the first matching part of its label."""
    per = profiles.groupBy("cluster", "label").agg(
        F.sort_array(F.collect_list("branch")).alias("members"),
        F.count(F.lit(1)).alias("n_members"), F.avg("total_revenue").alias("mean_revenue"))
    lab = F.col("label")
    rule = (F.when(lab.contains("Emerging"), "GROW").when(lab.contains("High-Revenue"), "PROTECT")
            .when(lab.contains("Dine-In"), "DINE_IN").when(lab.contains("Delivery"), "DELIVERY")
            .otherwise("OPTIMISE"))
    pr = F.when(lab.contains("Emerging"), HIGH).otherwise(MEDIUM)
    return _emit(_rows(per, rule, lab, None, pr, F.col("mean_revenue"), order=[F.col("cluster")],
                       extra=[F.col("cluster"), F.col("n_members"), F.col("members")]))


def menu_score_actions(rankings: DataFrame, scores: DataFrame) -> DataFrame:
    """Top Stars to protect, Puzzles to promote, weakest Dogs to remove and Plow Horses to reprice."""
    r = rankings.join(scores.select("product", "category", "division", "avg_price"),
                      on=["product", "category", "division"], how="left")
    cls = F.col("bcg_class")

    def part(c: str, n: int) -> DataFrame:
        return r.filter((cls == c) & (F.col("rank") <= n))

    return _emit(
        _rows(part(STAR, 5), "PROTECT", F.col("product"), None, HIGH, F.col("menu_power"),
              order=[F.col("rank")], part=0),
        _rows(part(PUZZLE, 5), "PROMOTE", F.col("product"), None, HIGH, F.col("menu_power"),
              order=[F.col("rank")], part=1),
        _rows(part(DOG, 5), "KILL", F.col("product"), None, MEDIUM, F.col("menu_power"),
              order=[F.col("rank")], part=2),
        _rows(part(PLOW, 3), "REPRICE", F.col("product"), None, MEDIUM, F.col("menu_power"), None,
              F.col("qty") * F.col("avg_price") * 0.05, order=[F.col("rank")], part=3))


# Cross-check statements for the rules, built on the analyses' own cross-check CTEs.

def _action_sql(ctes: str, body: str) -> str:
    return f"""WITH {ctes},
acts AS ({body})
SELECT row_number() OVER (ORDER BY _part, _r) AS seq, subject, branch, priority,
       metric::DOUBLE AS metric, benchmark::DOUBLE AS benchmark, potential::DOUBLE AS potential
FROM acts"""


def _sql_sources():
    from ledgerlens.operators import branches as B
    from ledgerlens.operators import bundles as BU
    from ledgerlens.operators import channels as CH
    from ledgerlens.operators import cross_sell as X
    from ledgerlens.operators import menu as M
    from ledgerlens.operators import seasonal as S
    from ledgerlens.operators import sizes as SZ
    return B, BU, CH, X, M, S, SZ


_B, _BU, _CH, _X, _M, _S, _SZ = _sql_sources()

CROSS_SELL_ACTIONS_SQL = _action_sql(_X.CROSS_SELL_GAPS_CTE, """
  SELECT 0 AS _part, row_number() OVER (ORDER BY food_attach_rate, branch) AS _r, branch AS subject, branch,
         CASE WHEN gap > 15 THEN 'HIGH' ELSE 'MEDIUM' END AS priority, food_attach_rate AS metric,
         chain_mean AS benchmark, potential_qty AS potential
  FROM gaps WHERE is_low""")

MODIFIER_ACTIONS_SQL = _action_sql(_X.MODIFIER_ATTACH_CTE, """
  SELECT 0 AS _part, row_number() OVER (ORDER BY mod_attach_rate DESC, branch) AS _r, branch AS subject, branch,
         CASE WHEN gap > 20 THEN 'HIGH' ELSE 'MEDIUM' END AS priority, mod_attach_rate AS metric,
         chain_mean AS benchmark, NULL AS potential
  FROM attach WHERE mod_attach_rate < chain_mean""")

BUNDLE_ACTIONS_SQL = _action_sql(_BU.BUNDLE_PRICING_CTE, """
  SELECT 0 AS _part, row_number() OVER (ORDER BY bundle_margin DESC, beverage, food) AS _r,
         beverage || ' + ' || food AS subject, NULL AS branch, 'HIGH' AS priority, bundle_price AS metric,
         individual_price AS benchmark, individual_price - bundle_price AS potential
  FROM bundles QUALIFY _r <= 5""")

CHANNEL_ACTIONS_SQL = _action_sql(_CH.DELIVERY_WHITESPACE_CTE, """
  SELECT 0 AS _part, row_number() OVER (ORDER BY total_revenue DESC, branch) AS _r, branch AS subject, branch,
         CASE WHEN total_revenue > 30000000 THEN 'HIGH' ELSE 'MEDIUM' END AS priority,
         delivery_pct AS metric, benchmark, potential
  FROM ws WHERE NOT is_active QUALIFY _r <= 10""")

SEASONAL_ACTIONS_SQL = _action_sql(_S.SEASON_SUMMARY_CTE + ",\n" + _S.TROUGH_RESILIENCE_CTE, """
  SELECT 0 AS _part, 1 AS _r, 'Seasonal Low (May-Jun)' AS subject, NULL AS branch, 'HIGH' AS priority,
         low_total AS metric, avg_monthly AS benchmark, NULL AS potential FROM summary
  UNION ALL SELECT 0, 2, 'Summer Peak (Jul-Aug)', NULL, 'HIGH', summer_total, avg_monthly, NULL FROM summary
  UNION ALL SELECT 0, 3, 'Q4 Holidays (Oct-Dec)', NULL, 'MEDIUM', q4_total, q3_total, NULL FROM summary
  UNION ALL SELECT * FROM (
    SELECT 1, row_number() OVER (ORDER BY resilience DESC, branch) AS r, 'Seasonal Low', branch, 'MEDIUM',
           resilience, NULL, NULL
    FROM resilience WHERE resilience IS NOT NULL QUALIFY r <= 5) WHERE resilience > 60""")

SIZE_ACTIONS_SQL = _action_sql(
    _SZ.SIZE_UPGRADE_REVENUE_CTE + ",\n" + _SZ.BRANCH_SIZE_MIX_TAIL, """
  SELECT 0 AS _part, 1 AS _r, 'Size Upsell' AS subject, NULL AS branch, 'HIGH' AS priority,
         (SELECT max(pct_of_total) FROM dist WHERE size = 'LARGE') AS metric, NULL AS benchmark,
         uplift AS potential FROM upgrade
  UNION ALL SELECT * FROM (
    SELECT 1, row_number() OVER (ORDER BY large_pct, branch) AS r, branch, branch, 'MEDIUM', large_pct,
           mean_large_pct, NULL
    FROM mix WHERE large_pct < mean_large_pct QUALIFY r <= 5)""")

PLAYBOOK_ACTIONS_SQL = _action_sql(_B.SCORECARD_CTE + """,
m AS (SELECT sum(round_even(food_attach_rate * 10, 0)::BIGINT)::DOUBLE / count(food_attach_rate) / 10 AS mf,
             sum(round_even(mod_attach_rate * 10, 0)::BIGINT)::DOUBLE / count(mod_attach_rate) / 10 AS mm,
             sum(round_even(delivery_pct * 10, 0)::BIGINT)::DOUBLE / count(delivery_pct) / 10 AS md,
             sum(round_even(profit_margin * 10, 0)::BIGINT)::DOUBLE / count(profit_margin) / 10 AS mp
      FROM scorecard),
c AS (
  SELECT branch, 0 AS i, 'food_attach_rate' AS subject,
         CASE WHEN food_attach_rate < mf - 15 THEN 'HIGH' ELSE 'MEDIUM' END AS priority,
         food_attach_rate AS metric, mf AS benchmark FROM scorecard, m WHERE food_attach_rate < mf - 5
  UNION ALL SELECT branch, 1, 'mod_attach_rate', CASE WHEN mod_attach_rate < mm - 20 THEN 'HIGH' ELSE 'MEDIUM' END,
         mod_attach_rate, mm FROM scorecard, m WHERE mod_attach_rate < mm - 10
  UNION ALL SELECT branch, 2, 'delivery_pct', 'MEDIUM', delivery_pct, md FROM scorecard, m
         WHERE delivery_pct < 1 AND md > 2
  UNION ALL SELECT branch, 3, 'profit_margin', 'HIGH', profit_margin, mp FROM scorecard, m
         WHERE profit_margin < mp - 3)""", """
  SELECT 0 AS _part, row_number() OVER (ORDER BY branch, i) AS _r, subject, branch, priority, metric, benchmark,
         NULL AS potential FROM c""")

QUADRANT_ACTIONS_SQL = _action_sql(_M.MENU_ROWS_CTE + """,
q AS (SELECT quantile_cont(qty, 0.25) AS q_qty, quantile_cont(profit_margin, 0.25) AS q_margin FROM quad),
kill AS (SELECT row_number() OVER (ORDER BY profit, product, category, division) AS rank, product, profit_margin
         FROM quad, q WHERE bcg_class = 'Dog' AND qty < q_qty AND profit_margin < q_margin),
rk AS (SELECT bcg_class, row_number() OVER (PARTITION BY bcg_class ORDER BY
         CASE WHEN bcg_class = 'Puzzle' THEN profit_margin END DESC NULLS LAST,
         CASE WHEN bcg_class = 'Plow Horse' THEN qty END DESC NULLS LAST, product, category, division) AS rank,
         product, profit_margin FROM quad WHERE bcg_class IN ('Puzzle', 'Plow Horse'))""", """
  SELECT 0 AS _part, rank AS _r, product AS subject, NULL AS branch, 'HIGH' AS priority, profit_margin AS metric,
         NULL AS benchmark, NULL AS potential FROM kill WHERE rank <= 10
  UNION ALL SELECT 1, rank, product, NULL, 'HIGH', profit_margin, NULL, NULL FROM rk
         WHERE bcg_class = 'Puzzle' AND rank <= 10
  UNION ALL SELECT 2, rank, product, NULL, 'MEDIUM', profit_margin, NULL, NULL FROM rk
         WHERE bcg_class = 'Plow Horse' AND rank <= 5""")

MENU_SCORE_ACTIONS_SQL = _action_sql(_M.MENU_SCORE_RANKINGS_CTE, """
  SELECT CASE bcg_class WHEN 'Star' THEN 0 WHEN 'Puzzle' THEN 1 WHEN 'Dog' THEN 2 ELSE 3 END AS _part,
         rank AS _r, product AS subject, NULL AS branch,
         CASE WHEN bcg_class IN ('Star', 'Puzzle') THEN 'HIGH' ELSE 'MEDIUM' END AS priority,
         menu_power AS metric, NULL AS benchmark,
         CASE WHEN bcg_class = 'Plow Horse' THEN qty * avg_price * 0.05::DOUBLE END AS potential
  FROM srank WHERE (bcg_class IN ('Star', 'Puzzle', 'Dog') AND rank <= 5) OR (bcg_class = 'Plow Horse' AND rank <= 3)""")
