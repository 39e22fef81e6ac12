"""Service-channel mix and delivery white space per branch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.functions.exprs import r1, rank_window_filter, ratio_or_zero
from ledgerlens.operators.branch_stats import branch_item_stats
from ledgerlens.operators.cross_sell import tenths_mean
from ledgerlens.operators.regions import attach_region
from ledgerlens.operators.sql_common import ITEMS_CTE, REGIONS_CTE, r1_sql




def channel_mix(items: DataFrame, aliases: DataFrame, cfg: Config = DEFAULT_CONFIG,
                stats: DataFrame | None = None) -> DataFrame:
    """Standalone revenue and units per branch and channel, with delivery and table shares.

    The channel sums come from the shared per-branch aggregate, a pivot with a fixed
    schema over the three configured channels.
    """
    mix = ((stats if stats is not None else branch_item_stats(items, cfg)).filter(F.col("n_chan") > 0)
           .withColumn("total_revenue", F.col("takeaway_revenue") + F.col("table_revenue")
                       + F.col("delivery_revenue")))
    tot = F.col("total_revenue")
    mix = (mix.withColumn("delivery_pct", r1(ratio_or_zero(F.col("delivery_revenue"), tot) * 100))
           .withColumn("table_pct", r1(ratio_or_zero(F.col("table_revenue"), tot) * 100)))
    return attach_region(mix, aliases).select(
        "branch", "region", "takeaway_revenue", "table_revenue", "delivery_revenue", "takeaway_qty",
        "table_qty", "delivery_qty", "total_revenue", "delivery_pct", "table_pct")


def delivery_whitespace(mix: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Inactive delivery branches, the active branches' mean share, and the revenue it implies."""
    active = F.col("delivery_pct") >= cfg.delivery_active_pct
    bench = mix.agg(F.coalesce(tenths_mean(F.when(active, F.col("delivery_pct"))), F.lit(0.0))
                    .alias("benchmark"))
    out = (mix.withColumn("is_active", active).crossJoin(F.broadcast(bench))
           .withColumn("potential", F.when(~F.col("is_active"),
                                           F.col("total_revenue") * F.col("benchmark") / 100)))
    order = [F.when(~F.col("is_active"), F.col("total_revenue")).desc_nulls_last(),
             F.when(F.col("is_active"), F.col("delivery_pct")).desc_nulls_last(),
             F.col("branch").asc()]
    ranked = rank_window_filter(out, ["is_active"], order, None)
    return ranked.select("branch", "is_active", "total_revenue", "delivery_pct", "benchmark",
                         "potential", "rank")


CHANNEL_MIX_CTE = f"""{ITEMS_CTE},
{REGIONS_CTE},
agg AS (SELECT branch,
    coalesce(sum(revenue) FILTER (WHERE service_type = 'TAKE AWAY'), 0)::DOUBLE AS takeaway_revenue,
    coalesce(sum(revenue) FILTER (WHERE service_type = 'TABLE'), 0)::DOUBLE AS table_revenue,
    coalesce(sum(revenue) FILTER (WHERE service_type = 'DELIVERY'), 0)::DOUBLE AS delivery_revenue,
    coalesce(sum(qty) FILTER (WHERE service_type = 'TAKE AWAY'), 0)::DOUBLE AS takeaway_qty,
    coalesce(sum(qty) FILTER (WHERE service_type = 'TABLE'), 0)::DOUBLE AS table_qty,
    coalesce(sum(qty) FILTER (WHERE service_type = 'DELIVERY'), 0)::DOUBLE AS delivery_qty
  FROM items WHERE NOT is_modifier AND service_type IS NOT NULL GROUP BY branch),
t AS (SELECT *, takeaway_revenue + table_revenue + delivery_revenue AS total_revenue FROM agg),
mix AS (SELECT t.branch, r.region, takeaway_revenue, table_revenue, delivery_revenue, takeaway_qty, table_qty,
               delivery_qty, total_revenue,
               CASE WHEN total_revenue > 0 THEN {r1_sql("delivery_revenue / total_revenue * 100")} ELSE 0.0 END
                 AS delivery_pct,
               CASE WHEN total_revenue > 0 THEN {r1_sql("table_revenue / total_revenue * 100")} ELSE 0.0 END
                 AS table_pct
        FROM t LEFT JOIN regions r USING (branch))"""

CHANNEL_MIX_SQL = f"WITH {CHANNEL_MIX_CTE}\nSELECT * FROM mix"

DELIVERY_WHITESPACE_CTE = f"""{CHANNEL_MIX_CTE},
bm AS (SELECT coalesce(sum(round_even(delivery_pct * 10, 0)::BIGINT) FILTER (WHERE delivery_pct >= 1)::DOUBLE
                / count(*) FILTER (WHERE delivery_pct >= 1) / 10, 0.0) AS benchmark FROM mix),
ws AS (SELECT branch, delivery_pct >= 1 AS is_active, total_revenue, delivery_pct, benchmark,
              CASE WHEN delivery_pct < 1 THEN total_revenue * benchmark / 100 END AS potential,
              row_number() OVER (PARTITION BY delivery_pct >= 1 ORDER BY
                CASE WHEN delivery_pct < 1 THEN total_revenue END DESC NULLS LAST,
                CASE WHEN delivery_pct >= 1 THEN delivery_pct END DESC NULLS LAST, branch) AS rank
       FROM mix, bm)"""

DELIVERY_WHITESPACE_SQL = f"WITH {DELIVERY_WHITESPACE_CTE}\nSELECT * FROM ws"
