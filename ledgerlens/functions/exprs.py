"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import MONTH_NAMES


def dbl(c: Column | str) -> Column:
    """Exact decimal sums are cast to double only for ratios and reporting."""
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def r1(c: Column) -> Column:
    """Round to one decimal, half to even (the way NumPy rounds a series)."""
    return F.rint(c * F.lit(10.0)) / F.lit(10.0)


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (ANSI mode would raise instead)."""
    return F.try_divide(num, den)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den when den > 0, else 0."""
    return F.when(den > 0, F.try_divide(num, den)).otherwise(F.lit(0.0))


def month_name(month_num: Column) -> Column:
    """English month name of a 1-based month number; NULL outside 1..12."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.when(month_num.between(1, 12), F.element_at(names, month_num.cast("int")))


def avg_tie_rank_pct(value: str, partition: list[str]) -> Column:
    """Average 1-based rank of tied values over the partition's row count, in (0, 1].

    ``rank()`` is one more than the rows strictly below; a count over the default RANGE
    frame is the rows at or below.  Their mean is the average rank of a tie group.
    """
    ordered = Window.partitionBy(*partition).orderBy(F.col(value).asc())
    whole = Window.partitionBy(*partition)
    return (F.rank().over(ordered) + F.count(F.col(value)).over(ordered)) / F.lit(2.0) \
        / F.count(F.lit(1)).over(whole)


def rank_window_filter(df: DataFrame, partition: list[str], order: list[Column], n: int | None,
                       rank_col: str = "rank") -> DataFrame:
    """Per-group top-n by ``row_number``; Spark plans it as a window group limit."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(0))
    out = df.withColumn(rank_col, F.row_number().over(w.orderBy(*order)))
    return out.filter(F.col(rank_col) <= n) if n is not None else out


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of every row in ``order``, computed in parallel.

    ``row_number()`` over an unpartitioned window moves every row into one task.  Here a
    range-partitioned sort spreads the rows, each sorted partition numbers its own rows,
    and the row counts of the partitions before it are added as an offset.  Only one count
    per partition is gathered, so the broadcast offset table is bounded by the partition
    count, not by the data.  The sorted rows are checkpointed once so the partition each row
    landed in is fixed before it is counted.  ``order`` must be a total order (no ties).
    """
    from ledgerlens.session import checkpointed

    cols = df.columns
    placed = checkpointed(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    local = placed.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (local.join(F.broadcast(offsets), on="_part")
            .select(*cols, (F.col("_offset") + F.col("_local")).cast("int").alias(name)))
