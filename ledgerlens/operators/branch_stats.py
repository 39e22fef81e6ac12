"""One per-branch pass over the item rows that feeds every per-branch analysis.

Cross-sell, modifier attach, channel mix, cup-size mix and the scorecard all need
conditional sums of the item rows by branch.  Computing them in one aggregate means one
scan and one shuffle of partial sums; when several analyses run in one plan, Spark reuses
that exchange instead of aggregating the rows again.  The row counts tell each analysis
which branches belong to its own result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.functions.exprs import dbl
from ledgerlens.functions.items import size_of


def _sum0(cond: Column, col: str) -> Column:
    return F.coalesce(dbl(F.sum(F.when(cond, F.col(col)))), F.lit(0.0))


def branch_item_stats(items: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Conditional sums and row counts of the item rows per branch."""
    mod = F.col("is_modifier")
    std = ~mod
    bev = std & (F.col("category") == cfg.beverage_category)
    food = (F.col("category") == cfg.food_category) & ~F.col("is_topping")
    st = F.col("service_type")
    size = size_of(F.col("product"), cfg)
    small, medium, large = cfg.sizes
    chans = [("takeaway", cfg.takeaway_channel), ("table", cfg.table_channel), ("delivery", cfg.delivery_channel)]
    return items.groupBy("branch").agg(
        F.count_if(bev | food).alias("n_cross"), F.count_if(mod | bev).alias("n_modbev"),
        F.count_if(std & st.isNotNull()).alias("n_chan"), F.count_if(std & size.isNotNull()).alias("n_sized"),
        _sum0(bev, "qty").alias("bev_qty"), _sum0(bev, "revenue").alias("bev_revenue"),
        _sum0(bev, "profit").alias("bev_profit"), _sum0(food, "qty").alias("food_qty"),
        _sum0(food, "revenue").alias("food_revenue"), _sum0(food, "profit").alias("food_profit"),
        _sum0(mod, "qty").alias("mod_qty"), _sum0(mod, "revenue").alias("mod_revenue"),
        *[_sum0(std & (st == v), "revenue").alias(f"{k}_revenue") for k, v in chans],
        *[_sum0(std & (st == v), "qty").alias(f"{k}_qty") for k, v in chans],
        _sum0(std & (size == small), "qty").alias("small_qty"),
        _sum0(std & (size == medium), "qty").alias("medium_qty"),
        _sum0(std & (size == large), "qty").alias("large_qty"))
