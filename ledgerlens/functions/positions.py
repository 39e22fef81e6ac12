"""Exact medians and percentile ranks within groups too large for one task.

A window sorts each group in one task.  Here equal values are counted first, the counts are
sorted over all tasks together, and a table with one row per task and group tells how many rows lie
below each task's first value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed


def value_positions(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, value, rows, below, total): for each value of a group the rows that hold it, those below it, and all rows."""
    counts = df.groupBy(group, value).agg(F.count("*").alias("rows"))
    placed = checkpointed(counts.orderBy(group, value).withColumn("task", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy(group, "task").agg(F.sum("rows").alias("held")).select(
        group, "task", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
        F.sum("held").over(Window.partitionBy(group)).alias("total"))
    smaller = Window.partitionBy(group, "task").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(tasks, [group, "task"]).select(
        group, value, "rows", (F.col("before") + F.coalesce(F.sum("rows").over(smaller), F.lit(0))).alias("below"), "total")


def group_medians(df: DataFrame, group: str, names: dict[str, str]) -> DataFrame:
    """One row per group with the median of each column under its new name, halfway between two middle values."""
    out = None
    for value, name in names.items():
        first, last = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
        middle = value_positions(df, group, value).filter((F.col("below") < last) & (F.col("below") + F.col("rows") >= first))
        median = middle.groupBy(group).agg((F.min(value) * 0.5 + F.max(value) * 0.5).alias(name))
        out = median if out is None else out.join(median, group)
    return out


def with_rank_pct(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add the average rank of each row's value over the group's number of rows, in (0, 1]."""
    rank = (2 * F.col("below") + F.col("rows") + 1) / F.lit(2.0) / F.col("total")
    return df.join(value_positions(df, group, value).select(group, value, rank.alias(name)), [group, value])
