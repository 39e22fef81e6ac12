"""Run every analysis, model and rule over one shared load of the stored tables.

The item rows are scanned with pushed-down filters rather than cached: at scale a
re-scan of the pruned columns is cheaper than holding the detail rows.  What is shared
is the small aggregated results (per-branch statistics, the menu grain, sizes, months),
which are checkpointed once to the shared checkpoint folder; later steps read those,
which keeps plans small and survives lost executors.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.functions.items import split_sizes, tag_items
from ledgerlens.operators import actions as R
from ledgerlens.operators import branches as B
from ledgerlens.operators import bundles as BU
from ledgerlens.operators import channels as CH
from ledgerlens.operators import clustering as CL
from ledgerlens.operators import cross_sell as X
from ledgerlens.operators import divisions as DV
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import menu as M
from ledgerlens.operators import report as P
from ledgerlens.operators import seasonal as S
from ledgerlens.operators import sizes as SZ
from ledgerlens.operators.branch_stats import branch_item_stats
from ledgerlens.session import checkpoint_root, checkpointed
from ledgerlens.sources.tables import Tables, load_tables


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregated result (see ``session.checkpointed``)."""
    return checkpointed(df)


def materialize_all(dfs: dict[str, DataFrame], max_parallel: int = 8) -> dict[str, DataFrame]:
    """Checkpoint independent aggregated results as concurrent Spark jobs.

    Each result is a small aggregate of the same detail rows.  One after another, every
    job leaves most task slots idle while it plans, scans and finishes; submitted from
    separate threads, Spark's scheduler runs their stages side by side on the shared
    executors.  Results must not depend on each other.
    """
    if not dfs:
        return {}
    # Resolve the shared folder once, before threads race to set it.
    checkpoint_root(next(iter(dfs.values())).sparkSession)
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(dfs))) as pool:
        futures = {k: pool.submit(checkpointed, df) for k, df in dfs.items()}
        return {k: f.result() for k, f in futures.items()}


# Result name of each action source.
RULE_RESULTS = {"Cross-Sell": "cross_sell_actions", "Modifier Upsell": "modifier_actions",
                "Menu Engineering": "quadrant_actions", "Bundle/Combo": "bundle_actions",
                "Branch Playbook": "playbook_actions", "Seasonal Strategy": "seasonal_actions",
                "Channel Expansion": "channel_actions", "Size Upsell": "size_actions"}


def actions_from(r: dict[str, DataFrame], cfg: Config = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The eight revenue analyses' action tables from their analysis results, keyed by source."""
    return {
        "Cross-Sell": R.cross_sell_actions(r["cross_sell_gaps"], cfg),
        "Modifier Upsell": R.modifier_actions(r["modifier_attach"], cfg),
        "Menu Engineering": R.quadrant_actions(r["menu_kill_list"], r["quadrant_rankings"]),
        "Bundle/Combo": R.bundle_actions(r["bundle_pricing"], cfg),
        "Branch Playbook": R.playbook_actions(r["branch_scorecard"], cfg),
        "Seasonal Strategy": R.seasonal_actions(r["season_summary"], r["trough_resilience"], cfg),
        "Channel Expansion": R.channel_actions(r["delivery_whitespace"], cfg),
        "Size Upsell": R.size_actions(r["size_distribution"], r["size_upgrade_revenue"], r["branch_size_mix"], cfg),
    }


def revenue_analyses(t: Tables, items: DataFrame, cfg: Config = DEFAULT_CONFIG,
                     materialized: bool = False) -> dict[str, DataFrame]:
    """The analysis results the action rules read.

    With ``materialized`` the per-branch statistics and every aggregated result are
    checkpointed once, so the rules and the action table plan over small inputs and the
    detail rows are aggregated once per grain.
    """
    stats = materialize(branch_item_stats(items, cfg)) if materialized else branch_item_stats(items, cfg)
    shared = {
        "cross_sell_gaps": X.cross_sell_gaps(X.cross_sell_matrix(items, t.aliases, cfg, stats=stats)),
        "modifier_attach": X.modifier_attach(items, cfg, stats=stats),
        "menu_quadrants": M.menu_quadrants(items, cfg),
        "bundle_candidates": BU.bundle_candidates(items, cfg),
        "branch_scorecard": B.branch_scorecard(items, t.category, t.aliases, cfg, stats=stats),
        "chain_monthly": S.chain_monthly(t.monthly, cfg),
        "trough_resilience": S.trough_resilience(t.monthly, cfg),
        "channel_mix": CH.channel_mix(items, t.aliases, cfg, stats=stats),
        "size_distribution": SZ.size_distribution(items, cfg),
        "branch_size_mix": SZ.branch_size_mix(items, cfg, stats=stats),
    }
    r: dict[str, DataFrame] = materialize_all(shared) if materialized else shared
    r["menu_kill_list"] = M.menu_kill_list(r["menu_quadrants"], cfg)
    r["quadrant_rankings"] = M.quadrant_rankings(r["menu_quadrants"])
    r["bundle_pricing"] = BU.bundle_pricing(r["bundle_candidates"], cfg)
    r["season_summary"] = S.season_summary(r["chain_monthly"], cfg)
    r["delivery_whitespace"] = CH.delivery_whitespace(r["channel_mix"], cfg)
    r["size_upgrade_revenue"] = SZ.size_upgrade_revenue(r["size_distribution"], cfg)
    return r


def revenue_actions(t: Tables, items: DataFrame, cfg: Config = DEFAULT_CONFIG,
                    materialized: bool = False) -> dict[str, DataFrame]:
    """The eight revenue analyses' action tables over one load."""
    return actions_from(revenue_analyses(t, items, cfg, materialized), cfg)


def prioritized(t: Tables, items: DataFrame, cfg: Config = DEFAULT_CONFIG, materialized: bool = True) -> DataFrame:
    """The ranked action table over one load."""
    return P.prioritize_actions(revenue_actions(t, items, cfg, materialized))


def run_all(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Every named result over one load; shared aggregates are checkpointed, models fitted here."""
    t = load_tables(spark, data_dir)
    items = tag_items(t.products, cfg)
    r = revenue_analyses(t, items, cfg, materialized=True)
    r.update(materialize_all({
        "menu_scores": M.menu_scores(items, cfg),
        "forecast_rows": FC.forecast_rows(t.monthly, cfg),
        "branch_features": CL.branch_features(t.category, items, t.aliases, cfg),
    }))
    r["tag_items"] = items
    r["split_sizes"] = split_sizes(items, cfg)
    r["cross_sell_matrix"] = X.cross_sell_matrix(items, t.aliases, cfg)
    r["top_modifiers"] = X.top_modifiers(items, cfg)
    r["branch_top_products"] = B.branch_top_products(items, cfg)
    r["branch_peak_trough"] = B.branch_peak_trough(t.monthly, cfg)
    r["branch_playbook"] = B.branch_playbook(r["branch_scorecard"], r["branch_peak_trough"], r["branch_top_products"])
    r["branch_vs_chain"] = B.branch_vs_chain(r["branch_scorecard"])
    r["full_size_ladders"] = SZ.full_size_ladders(items, cfg)
    r["division_mix"] = DV.division_mix(items)
    r["menu_score_rankings"] = M.menu_score_rankings(r["menu_scores"])
    r["menu_class_summary"] = M.menu_class_summary(r["menu_scores"])
    r["menu_map"] = M.menu_map(r["menu_scores"])
    r["menu_power_histogram"] = M.menu_power_histogram(r["menu_scores"], cfg)
    rows = r.pop("forecast_rows")
    fit = FC.fit_forecast(rows, cfg)
    r["forecast_features"] = rows.select("branch", "month_num", "sales", *FC.FEATURES)
    r["fit_forecast"] = FC.fit_metrics(fit)
    r["forecast_sales"] = FC.forecast_sales(fit, cfg)
    r["forecast_drivers"] = FC.forecast_drivers(spark, fit)
    r["declining_branches"] = FC.declining_branches(rows, cfg)
    r["forecast_vs_actual"] = FC.forecast_vs_actual(t.monthly, r["forecast_sales"], cfg)
    r["standardize_features"] = CL.standardize_features(r["branch_features"])
    r["cluster_branches"] = CL.cluster_branches(r["standardize_features"], r["branch_features"], cfg)
    r["cluster_profiles"] = CL.cluster_profiles(r["branch_features"], r["cluster_branches"])
    r["cluster_elbow"] = CL.cluster_elbow(r["standardize_features"], cfg)
    rules = actions_from(r, cfg)
    r["prioritize_actions"] = materialize(P.prioritize_actions(rules))
    r.update({RULE_RESULTS[source]: actions for source, actions in rules.items()})
    r["forecast_actions"] = R.forecast_actions(r["fit_forecast"], r["declining_branches"])
    r["cluster_actions"] = R.cluster_actions(r["cluster_profiles"])
    r["menu_score_actions"] = R.menu_score_actions(r["menu_score_rankings"], r["menu_scores"])
    r["branch_action_cards"] = P.branch_action_cards(r["branch_scorecard"], r["branch_peak_trough"],
                                                     r["prioritize_actions"])
    r["action_distribution"] = P.action_distribution(r["prioritize_actions"])
    r["top_urgent_actions"] = P.top_urgent_actions(r["prioritize_actions"])
    r["executive_kpis"] = executive_kpis(r)
    return r


def executive_kpis(r: dict[str, DataFrame]) -> DataFrame:
    """The one-row summary from the results of a run."""
    return P.executive_kpis(r["prioritize_actions"], r["cross_sell_gaps"], r["modifier_attach"],
                            r["size_upgrade_revenue"], r["delivery_whitespace"], r["menu_kill_list"],
                            r["fit_forecast"])


def result_counts(results: dict[str, DataFrame]) -> DataFrame:
    """Row count of every result, as one lazy union of count aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("result"), "rows")
             for name, df in results.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
