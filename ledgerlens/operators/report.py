"""Prioritised action table, branch cards, distributions and the executive summary row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import number_rows

# Action sources in the order they are labelled in the prioritised table.
SOURCES = ("Cross-Sell", "Modifier Upsell", "Menu Engineering", "Bundle/Combo", "Branch Playbook",
           "Seasonal Strategy", "Channel Expansion", "Size Upsell")

PRIORITIES = ("HIGH", "MEDIUM", "LOW")


def priority_rank(priority: Column) -> Column:
    """0 for HIGH, 1 for MEDIUM, 2 for LOW, 3 for anything else."""
    out = F.lit(len(PRIORITIES))
    for i, p in reversed(list(enumerate(PRIORITIES))):
        out = F.when(priority == p, i).otherwise(out)
    return out


# Plain-language action per rule.
RULE_PHRASES = {
    "FOOD_ATTACH": "Train staff to suggest food with every drink",
    "MODIFIER_UPSELL": "Prompt paid add-ons (extra shot, syrups, milk swaps) at the till",
    "KILL": "Remove the item from the menu",
    "PROMOTE": "Promote the item: it earns well but sells little",
    "REPRICE": "Raise the price or trim the cost: it sells well at a thin margin",
    "BUNDLE": "Offer the drink and food as a bundle",
    "FOOD_ATTACH_RATE": "Lift food attach toward the chain mean",
    "MOD_ATTACH_RATE": "Lift add-on sales toward the chain mean",
    "DELIVERY_PCT": "Start or push delivery",
    "PROFIT_MARGIN": "Review costs and prices: margin trails the chain",
    "SEASON": "Plan promotions and staffing for the season",
    "RESILIENCE": "Copy this branch's low-season practices",
    "LAUNCH_DELIVERY": "Launch delivery at this branch",
    "SIZE_UPSELL": "Suggest the next cup size up",
    "LARGE_SHARE": "Push large sizes at this branch",
}


def _fmt(c: Column) -> Column:
    return F.coalesce(F.format_number(c, 1), F.lit("n/a"))


def _sentences(df: DataFrame) -> DataFrame:
    """Plain sentences from each action's figures."""
    phrases = F.create_map(*[F.lit(x) for kv in RULE_PHRASES.items() for x in kv])
    who = F.when(F.col("branch").isNotNull() & (F.col("branch") != F.col("subject")),
                 F.concat(F.col("branch"), F.lit(", "))).otherwise(F.lit(""))
    insight = F.concat(who, F.col("subject"), F.lit(": "), _fmt(F.col("metric")),
                       F.when(F.col("benchmark").isNotNull(),
                              F.concat(F.lit(" against "), _fmt(F.col("benchmark")))).otherwise(F.lit("")))
    action = F.concat(F.coalesce(phrases[F.col("rule")], F.initcap(F.regexp_replace(F.col("rule"), "_", " "))),
                      F.when(F.col("potential").isNotNull(),
                             F.concat(F.lit(" (potential "), _fmt(F.col("potential")), F.lit(")"))).otherwise(F.lit("")))
    return df.withColumn("insight", insight).withColumn("action", action)


def prioritize_actions(sources: dict[str, DataFrame]) -> DataFrame:
    """Union the rules' actions, fill defaults and rank HIGH, MEDIUM, LOW, then source, then seq.

    An action keeps its rule's own ``category``; without one it gets the source.

    No de-duplication: two rules may recommend the same thing for one branch.
    """
    parts = [df.select("*", F.lit(name).alias("source"), *([] if "category" in df.columns else [F.lit(None).cast("string").alias("category")]))
             for name, df in sources.items() if df is not None]
    allp = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    allp = allp.select("source", "rule", "seq", "subject", "branch", "priority", "metric", "benchmark",
                       "potential", "category")
    seasonal = F.col("source") == "Seasonal Strategy"
    filled = (allp.withColumn("branch", F.coalesce(F.col("branch"),
                                                   F.when(seasonal, F.col("subject")), F.lit("Chain-wide")))
              .withColumn("category", F.coalesce("category", "source"))
              .withColumn("priority", F.coalesce(F.col("priority"), F.lit("MEDIUM"))))
    ranked = number_rows(_sentences(filled), [priority_rank(F.col("priority")), F.col("source"), F.col("seq")],
                         "rank")
    return ranked.select("rank", "source", "rule", "seq", "subject", "branch", "category", "priority",
                         "metric", "benchmark", "potential", "insight", "action")


def branch_action_cards(scorecard: DataFrame, peak_trough: DataFrame, actions: DataFrame) -> DataFrame:
    """One card per scorecard branch with its actions in priority order.

    A branch's action list is bounded by the number of rules, so collecting it per branch
    stays small.
    """
    per = actions.groupBy("branch").agg(
        F.count_if(F.col("priority") == "HIGH").alias("n_high"), F.count(F.lit(1)).alias("n_actions"),
        F.sort_array(F.collect_list(F.struct("rank", "source", "priority", "subject", "insight",
                                             "action"))).alias("actions"))
    empty = F.array().cast("array<struct<rank:int,source:string,priority:string,subject:string,"
                           "insight:string,action:string>>")
    return (scorecard.join(peak_trough.select("branch", "peak_month"), on="branch", how="left")
            .join(per, on="branch", how="left")
            .select("branch", "region", "total_revenue", "profit_margin", "food_attach_rate",
                    "mod_attach_rate", "delivery_pct", F.coalesce(F.col("peak_month"), F.lit("N/A"))
                    .alias("peak_month"), F.coalesce(F.col("n_high"), F.lit(0)).alias("n_high"),
                    F.coalesce(F.col("n_actions"), F.lit(0)).alias("n_actions"),
                    F.coalesce(F.col("actions"), empty).alias("actions")))


def action_distribution(actions: DataFrame) -> DataFrame:
    """Action count per source and priority."""
    return actions.groupBy("source", "priority").agg(F.count(F.lit(1)).alias("n_actions"))


def top_urgent_actions(actions: DataFrame, n: int = 3, max_sources: int | None = None) -> DataFrame:
    """Per source: the HIGH count and the first ``n`` HIGH actions in priority order."""
    high = actions.filter(F.col("priority") == "HIGH")
    w = Window.partitionBy("source").orderBy("rank")
    out = (high.withColumn("n_high", F.count(F.lit(1)).over(Window.partitionBy("source")))
           .withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= n))
    if max_sources is not None:
        out = out.withColumn("src_rank", F.dense_rank().over(Window.orderBy("source"))) \
            .filter(F.col("src_rank") <= max_sources).drop("src_rank")
    return out.select("source", "n_high", "pos", "rank", "subject", "branch", "insight", "action")


def executive_kpis(actions: DataFrame, gaps: DataFrame, attach: DataFrame, uplift: DataFrame,
                   whitespace: DataFrame, kill_list: DataFrame, fit: DataFrame) -> DataFrame:
    """One summary row of the whole run."""
    a = actions.agg(F.count(F.lit(1)).alias("total_actions"),
                    F.count_if(F.col("priority") == "HIGH").alias("high_actions"),
                    F.count_if(F.col("priority") != "HIGH").alias("other_actions"))
    g = gaps.agg(F.first("chain_mean", ignorenulls=True).alias("mean_food_attach"))
    m = attach.agg(F.first("chain_mean", ignorenulls=True).alias("mean_modifier_attach"))
    u = uplift.select(F.col("uplift").alias("size_uplift"))
    w = whitespace.agg(F.count_if(~F.col("is_active")).alias("inactive_delivery_branches"),
                       F.first("benchmark", ignorenulls=True).alias("active_delivery_share"))
    k = kill_list.agg(F.count(F.lit(1)).alias("kill_list_size"))
    f = fit.select(F.col("r2").alias("forecast_r2"))
    return a.crossJoin(g).crossJoin(m).crossJoin(u).crossJoin(w).crossJoin(k).crossJoin(f)
