"""One function per named result, each reading the stored tables under ``data_dir``.

A job is a thin composition of operators: it loads the tables lazily, tags the item rows
and hands them to the operator chain.  Nothing is collected; the caller decides whether
to write, count or show the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.functions.items import split_sizes as _split_sizes
from ledgerlens.functions.items import tag_items as _tag_items
from ledgerlens.operators import actions as R
from ledgerlens.operators import branches as B
from ledgerlens.operators import bundles as BU
from ledgerlens.operators import channels as CH
from ledgerlens.operators import clustering as CL
from ledgerlens.operators import cross_sell as X
from ledgerlens.operators import divisions as DV
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import menu as M
from ledgerlens.operators import openings as OP
from ledgerlens.operators import quality as Q
from ledgerlens.operators import receipts as RC
from ledgerlens.operators import regions as RG
from ledgerlens.operators import report as P
from ledgerlens.operators import seasonal as S
from ledgerlens.operators import sizes as SZ
from ledgerlens.operators.branch_stats import branch_item_stats
from ledgerlens.plans import pipeline as PL
from ledgerlens.plans import publishing as PB
from ledgerlens.session import checkpointed, scratch_dir
from ledgerlens.sources import parsers as PR
from ledgerlens.sources import report_lines as RL
from ledgerlens.sources import sinks as SK
from ledgerlens.sources import versions as VS
from ledgerlens.sources.tables import Tables, load_tables, read_table
from ledgerlens.streaming import live_revenue as LR


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return load_tables(spark, data_dir)


def _items(t: Tables, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return _tag_items(t.products, cfg)


def _actions(df: DataFrame) -> DataFrame:
    return df.select(*R.ACTION_COLUMNS)


# Item tagging and dimensions

def tag_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows with modifier and topping flags."""
    return _items(_t(spark, data_dir))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct item name split into base product and cup size."""
    return _split_sizes(_items(_t(spark, data_dir)))


def attach_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of every branch found in the report tables."""
    t = _t(spark, data_dir)
    return RG.report_branch_regions(t.monthly, t.products, t.category, t.aliases)


def canonicalize_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw branch names of the sales-by-group report mapped to canonical names."""
    t = _t(spark, data_dir)
    return RG.canonicalize_branches(t.groups, t.aliases)


# Cross-sell and modifiers

def cross_sell_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beverage and food volumes per branch with food attach rate and revenue share."""
    t = _t(spark, data_dir)
    return X.cross_sell_matrix(_items(t), t.aliases)


def cross_sell_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food attach rate of each branch against the chain mean, with the implied extra units."""
    return X.cross_sell_gaps(cross_sell_matrix(spark, data_dir))


def cross_sell_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food cross-sell actions for branches below the chain mean."""
    return _actions(R.cross_sell_actions(cross_sell_gaps(spark, data_dir)))


def modifier_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modifier units per branch against standalone beverage units."""
    items = _items(_t(spark, data_dir))
    return X.modifier_attach(items, stats=checkpointed(branch_item_stats(items)))


def modifier_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-on upsell actions for branches below the chain mean."""
    return _actions(R.modifier_actions(modifier_attach(spark, data_dir)))


def modifier_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid and free add-ons per 100 beverages by branch and service channel."""
    return X.modifier_channel_mix(_items(_t(spark, data_dir)))


def top_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling paid and free modifiers chain-wide."""
    return X.top_modifiers(_items(_t(spark, data_dir)))


# Menu engineering

def menu_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star, Plow Horse, Puzzle or Dog class of every menu item."""
    return M.menu_quadrants(_items(_t(spark, data_dir)))


def approx_menu_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu classes against approximate category medians."""
    return M.approx_menu_quadrants(_items(_t(spark, data_dir)))


def menu_kill_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dogs weak in both volume and margin."""
    return M.menu_kill_list(checkpointed(menu_quadrants(spark, data_dir)))


def quadrant_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of menu items within their class."""
    return M.quadrant_rankings(menu_quadrants(spark, data_dir))


def quadrant_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove, promote and reprice actions from the menu classes."""
    quad = checkpointed(menu_quadrants(spark, data_dir))
    return _actions(R.quadrant_actions(M.menu_kill_list(quad), M.quadrant_rankings(quad)))


def menu_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted menu power of every item from volume, margin, profit and breadth."""
    return M.menu_scores(_items(_t(spark, data_dir)))


def menu_score_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of scored items within their class."""
    return M.menu_score_rankings(menu_scores(spark, data_dir))


def menu_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item count, totals, mean margin and mean power per class."""
    return M.menu_class_summary(menu_scores(spark, data_dir))


def menu_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu items with bubble sizes and the slice's own medians and qty range."""
    return M.menu_map(checkpointed(menu_scores(spark, data_dir)))


def menu_power_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item counts per menu-power bin and class."""
    return M.menu_power_histogram(menu_scores(spark, data_dir))


def menu_score_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protect, promote, remove and reprice actions from the menu scores."""
    scores = checkpointed(menu_scores(spark, data_dir))
    return _actions(R.menu_score_actions(M.menu_score_rankings(scores), scores))


def approx_menu_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct items per branch and branches per item."""
    return M.approx_menu_breadth(_items(_t(spark, data_dir)))


# Bundles

def bundle_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top beverages by volume and top high-volume foods by profit."""
    return BU.bundle_candidates(_items(_t(spark, data_dir)))


def bundle_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices and margins of beverage-and-food bundles."""
    return BU.bundle_pricing(bundle_candidates(spark, data_dir))


def bundle_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-margin bundles as actions."""
    return _actions(R.bundle_actions(bundle_pricing(spark, data_dir)))


# Branch playbooks

def branch_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, margin, attach rates and channel shares per branch."""
    t = _t(spark, data_dir)
    return B.branch_scorecard(_items(t), t.category, t.aliases)


def branch_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most profitable standalone products of every branch."""
    return B.branch_top_products(_items(_t(spark, data_dir)))


def branch_peak_trough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best month and weakest trading month per branch."""
    return B.branch_peak_trough(_t(spark, data_dir).monthly)


def branch_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard, peak and trough month and top products per branch, in one row."""
    return B.branch_playbook(branch_scorecard(spark, data_dir), branch_peak_trough(spark, data_dir),
                             branch_top_products(spark, data_dir))


def branch_vs_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playbook metrics of each branch beside the chain mean."""
    return B.branch_vs_chain(branch_scorecard(spark, data_dir))


def playbook_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to four playbook actions per branch."""
    return _actions(R.playbook_actions(branch_scorecard(spark, data_dir)))


# Seasonality

def chain_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-wide sales per month of the base year."""
    return S.chain_monthly(_t(spark, data_dir).monthly)


def branch_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per branch with growth rates and chain rank."""
    return S.branch_month_growth(_t(spark, data_dir).monthly)


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-wide peak, trough, mean and season totals."""
    return S.season_summary(chain_monthly(spark, data_dir))


def trough_resilience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of normal sales each branch keeps in the low season."""
    return S.trough_resilience(_t(spark, data_dir).monthly)


def seasonal_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season actions and lessons from the most resilient branches."""
    monthly = _t(spark, data_dir).monthly
    return _actions(R.seasonal_actions(S.season_summary(S.chain_monthly(monthly)),
                                       S.trough_resilience(monthly)))


def branch_ramp_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of new branches by months since opening."""
    return OP.branch_ramp_up(_t(spark, data_dir).monthly)


# Receipts

def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical demand per branch, weekday and hour."""
    return RC.hourly_demand(read_table(spark, data_dir, "receipts"))


def item_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's sales over the months of the base year."""
    return RC.item_seasonality(read_table(spark, data_dir, "receipts"))


def bundle_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often proposed bundles already sell together."""
    bundles = checkpointed(BU.top_bundles(bundle_pricing(spark, data_dir)))
    return RC.bundle_uptake(read_table(spark, data_dir, "receipts"), bundles)


def offer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of drink receipts that also took an add-on, food or both."""
    return RC.offer_funnel(read_table(spark, data_dir, "receipts"), _t(spark, data_dir).products)


def pairing_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The food most often bought with each drink, per branch."""
    return RC.pairing_suggestions(read_table(spark, data_dir, "receipts"), _t(spark, data_dir).products)


# Channels

def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standalone revenue and units per branch and service channel."""
    t = _t(spark, data_dir)
    return CH.channel_mix(_items(t), t.aliases)


def delivery_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches with almost no delivery and the revenue a typical share would add."""
    return CH.delivery_whitespace(channel_mix(spark, data_dir))


def channel_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery launch actions for the largest inactive branches."""
    return _actions(R.channel_actions(delivery_whitespace(spark, data_dir)))


# Sizes

def size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue, profit and unit prices per cup size."""
    return SZ.size_distribution(_items(_t(spark, data_dir)))


def branch_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per cup size and large share per branch."""
    return SZ.branch_size_mix(_items(_t(spark, data_dir)))


def full_size_ladders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold in every size with figures per size."""
    return SZ.full_size_ladders(_items(_t(spark, data_dir)))


def size_upgrade_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue from moving a share of buyers one size up."""
    return SZ.size_upgrade_revenue(checkpointed(size_distribution(spark, data_dir)))


def size_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size upsell actions, chain-wide and for branches with few large cups."""
    items = _items(_t(spark, data_dir))
    r = PL.materialize_all({"dist": SZ.size_distribution(items), "stats": branch_item_stats(items)})
    return _actions(R.size_actions(r["dist"], SZ.size_upgrade_revenue(r["dist"]), SZ.branch_size_mix(items, stats=r["stats"])))


# Forecast

def _fc_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows (branch-month grain), checkpointed: the fit reads them several times."""
    return checkpointed(FC.forecast_rows(_t(spark, data_dir).monthly))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows and features of the sales forecast."""
    return FC.forecast_features(_t(spark, data_dir).monthly)


def fit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample fit of the pooled ridge forecast."""
    return FC.fit_metrics(FC.fit_forecast(_fc_rows(spark, data_dir)))


def forecast_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-year monthly forecasts per fitted branch."""
    return FC.forecast_sales(FC.fit_forecast(_fc_rows(spark, data_dir)))


def forecast_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal and maturity coefficients, largest effect first."""
    return FC.forecast_drivers(spark, FC.fit_forecast(_fc_rows(spark, data_dir)))


def declining_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted branches whose second half falls well below the first."""
    return FC.declining_branches(_fc_rows(spark, data_dir))


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-year actuals, forecasts and next-year actuals per month."""
    monthly = _t(spark, data_dir).monthly
    return FC.forecast_vs_actual(monthly, FC.forecast_sales(FC.fit_forecast(_fc_rows(spark, data_dir))))


def forecast_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast fit and declining-branch actions."""
    rows = _fc_rows(spark, data_dir)
    return _actions(R.forecast_actions(FC.fit_metrics(FC.fit_forecast(rows)), FC.declining_branches(rows)))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast tested on months it hasn't seen."""
    return FC.forecast_backtest(_t(spark, data_dir).monthly)


def sales_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's monthly plan per branch, region and chain."""
    t = _t(spark, data_dir)
    return FC.sales_plan(t.monthly, FC.fit_forecast(_fc_rows(spark, data_dir)), t.aliases)


# Branch clustering

def branch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clustering features per branch."""
    t = _t(spark, data_dir)
    return CL.branch_features(t.category, _items(t), t.aliases)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the branch features."""
    return CL.standardize_features(branch_features(spark, data_dir))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch features, checkpointed: scaling, k-means and labelling all read them."""
    return checkpointed(branch_features(spark, data_dir))


def cluster_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of branches, numbered by mean revenue."""
    feats = _features(spark, data_dir)
    return CL.cluster_branches(CL.standardize_features(feats), feats)


def cluster_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best k-means inertia per candidate k."""
    return CL.cluster_elbow(standardize_features(spark, data_dir))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster means with a tier and channel label, per branch."""
    feats = _features(spark, data_dir)
    return CL.cluster_profiles(feats, CL.cluster_branches(CL.standardize_features(feats), feats))


def cluster_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One action per branch cluster."""
    return R.cluster_actions(cluster_profiles(spark, data_dir))


# Prioritised actions and summaries

def prioritize_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All revenue actions in one ranked table."""
    t = _t(spark, data_dir)
    return PL.prioritized(t, _items(t))


def branch_action_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One card per branch with its metrics and actions."""
    t = _t(spark, data_dir)
    r = PL.revenue_analyses(t, _items(t), materialized=True)
    return P.branch_action_cards(r["branch_scorecard"], B.branch_peak_trough(t.monthly),
                                 P.prioritize_actions(PL.actions_from(r)))


def action_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action counts per source and priority."""
    return P.action_distribution(prioritize_actions(spark, data_dir))


def top_urgent_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first HIGH actions of every source."""
    return P.top_urgent_actions(prioritize_actions(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the whole run."""
    t = _t(spark, data_dir)
    r = PL.revenue_analyses(t, _items(t), materialized=True)
    r["prioritize_actions"] = P.prioritize_actions(PL.actions_from(r))
    r["fit_forecast"] = FC.fit_metrics(FC.fit_forecast(_fc_rows(spark, data_dir)))
    return PL.executive_kpis(r)


def run_all_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every result over one load."""
    return PL.result_counts(PL.run_all(spark, data_dir))


# Raw exports and stored tables

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines")


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of uploaded files with identical copies flagged."""
    return RL.export_manifest(_lines(spark, data_dir))


def late_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads that arrived well after the rest of their folder."""
    return RL.late_exports(_lines(spark, data_dir))


def read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines split into trimmed cells."""
    return RL.read_report_lines(_lines(spark, data_dir))


def drop_report_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content lines of the raw exports."""
    return RL.drop_report_noise(_lines(spark, data_dir))


def load_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales parsed from the raw exports."""
    return PR.load_monthly_sales(_lines(spark, data_dir), _t(spark, data_dir).aliases)


def load_product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product profit rows parsed from the raw exports."""
    lines = _lines(spark, data_dir)
    return PR.load_product_profitability(lines, _t(spark, data_dir).aliases, PR.known_divisions(lines))


def find_menu_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu sections that the product profit exports print, and whether the stored tables know them."""
    known = _t(spark, data_dir).products.select(F.col("division").alias("section")).distinct().withColumn("known", F.lit(True))
    return (PR.menu_sections(_lines(spark, data_dir)).join(known, "section", "left")
            .select("category", "section", "products", "qty", "profit", F.col("known").isNotNull().alias("is_known")))


def load_sales_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-by-group rows parsed from the raw exports."""
    return PR.load_sales_by_group(_lines(spark, data_dir), _t(spark, data_dir).aliases)


def load_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category summary rows parsed from the raw exports."""
    return PR.load_category_summary(_lines(spark, data_dir), _t(spark, data_dir).aliases)


def table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and latest change time of each stored table."""
    return SK.table_status(spark, data_dir)


def refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the batch of raw exports into a new set of stored tables under the checkpoint root."""
    lines = _lines(spark, data_dir)
    return SK.refresh_tables(spark, lines, _t(spark, data_dir).aliases, PR.known_divisions(lines),
                             scratch_dir(spark, "refresh"))


def check_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which uploads the stored tables can be built from; the lines of the others go to a quarantine table."""
    lines = _lines(spark, data_dir)
    checks = checkpointed(SK.check_uploads(lines, _t(spark, data_dir).aliases))
    SK.quarantine_uploads(lines, checks, scratch_dir(spark, "quarantine"))
    return checks


def recommend_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked actions that a batch of raw exports leads to, through a new set of stored tables."""
    lines, out = _lines(spark, data_dir), scratch_dir(spark, "uploads")
    SK.refresh_tables(spark, lines, _t(spark, data_dir).aliases, PR.known_divisions(lines), out)
    t = load_tables(spark, out, require_ready=True)
    return PL.prioritized(t, _items(t))


def merge_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored tables in the scratch folder and merge the batch of raw exports into them."""
    t, lines, store = _t(spark, data_dir), _lines(spark, data_dir), scratch_dir(spark, "merge")
    divisions = PR.known_divisions(lines).union(t.groups.select("division").filter("division IS NOT NULL")).distinct()
    VS.publish_tables(spark, t.by_name(), store)
    return VS.merge_exports(spark, lines, t.aliases, divisions, store)


def publish_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the uploads of each day as the new current tables; incomplete days change nothing."""
    return PB.publish_uploads(spark, _lines(spark, data_dir), _t(spark, data_dir).aliases, scratch_dir(spark, "published"))


# Data quality

def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, branch, detail and item counts per stored table."""
    return Q.profile_tables(_t(spark, data_dir))


def branch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which report tables each branch appears in."""
    return Q.branch_coverage(_t(spark, data_dir))


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-summary totals beside monthly year totals."""
    t = _t(spark, data_dir)
    return Q.reconcile_revenue(t.category, t.monthly)


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored more than once."""
    return Q.duplicate_rows_report(_t(spark, data_dir))


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed branch totals against summed product rows per export."""
    return Q.subtotal_reconciliation(_t(spark, data_dir).products)


def group_sales_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-by-group figures against product profit figures per branch and product."""
    t = _t(spark, data_dir)
    return Q.group_sales_consistency(t.groups, t.products)


# Streaming

def live_branch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored product table as append-only input and return the live totals."""
    work = scratch_dir(spark, "live-revenue")
    source = f"{data_dir.rstrip('/')}/product_profitability.parque[t]"
    q = LR.start_live_branch_revenue(spark, source, f"{work}/checkpoint", f"{work}/snapshot")
    q.awaitTermination()
    return LR.live_branch_revenue(spark, f"{work}/snapshot")


# Menu sections

def division_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each menu section's share of branch revenue against the chain."""
    return DV.division_mix(_items(_t(spark, data_dir)))


def branch_cost_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per 100 of revenue per branch and section against the chain."""
    return DV.branch_cost_drift(_items(_t(spark, data_dir)))
