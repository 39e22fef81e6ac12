"""Running per-branch item revenue as product export rows arrive.

The stream keeps one state row per (branch, export file) in Spark's checkpointed state
store, so distinct files per branch stay exact without keeping rows.  The stream runs in
update mode: each micro-batch publishes only the (branch, file) groups it changed, under its
own batch id.  A replayed batch rewrites only its own folder, so a restart from the
checkpoint never counts a row twice; readers take the latest version of every group.  Old versions
are gathered and removed as the stream goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming.latest_rows import LatestRowsWriter, latest_rows

GROUP = ("branch", "file")
TOTALS = (StructType().add("branch", "string").add("file", "string").add("qty", "decimal(30,4)")
          .add("revenue", "decimal(30,4)").add("profit", "decimal(30,4)"))


def start_live_branch_revenue(spark: SparkSession, source_path: str, checkpoint_dir: str, snapshot_dir: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True, gather_every: int = 20) -> StreamingQuery:
    """Start the stream over product rows landing under ``source_path`` (a folder or glob).

    Every ``gather_every`` micro-batches the latest totals are gathered, and older versions go.
    """
    reader = spark.readStream.schema(SCHEMAS["product_profitability"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_path).filter(F.col("row_type") == "product")
    state = rows.groupBy(*GROUP).agg(F.sum("qty").alias("qty"), F.sum("revenue").alias("revenue"),
                                               F.sum("profit").alias("profit"))

    totals = LatestRowsWriter(snapshot_dir, GROUP, TOTALS, gather_every)
    writer = (state.writeStream.outputMode("update").foreachBatch(totals.write)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def live_branch_revenue(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Current per-branch totals from the latest published version of every (branch, file)."""
    snap = latest_rows(spark, snapshot_dir, GROUP, TOTALS)
    return snap.groupBy("branch").agg(F.sum("qty").alias("qty"), F.sum("revenue").alias("revenue"),
                                      F.sum("profit").alias("profit"), F.count("file").alias("n_files"))


def batch_branch_revenue(products: DataFrame) -> DataFrame:
    """The same totals computed in one batch over the whole table."""
    rows = products.filter(F.col("row_type") == "product")
    return rows.groupBy("branch").agg(F.sum("qty").cast("decimal(38,4)").alias("qty"),
                                      F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
                                      F.sum("profit").cast("decimal(38,4)").alias("profit"),
                                      F.countDistinct("file").alias("n_files"))


LIVE_BRANCH_REVENUE_SQL = """
SELECT branch, sum(qty)::DECIMAL(38,4) AS qty, sum(revenue)::DECIMAL(38,4) AS revenue,
       sum(profit)::DECIMAL(38,4) AS profit, count(DISTINCT file) AS n_files
FROM product_profitability WHERE row_type = 'product' GROUP BY branch
"""
