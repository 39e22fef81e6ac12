"""Daily publication of uploaded exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.session import checkpointed, scratch_dir
from ledgerlens.sources.parsers import known_divisions
from ledgerlens.sources.report_lines import KINDS
from ledgerlens.sources.sinks import check_uploads, parse_exports
from ledgerlens.sources.versions import current_version, load_version, publish_tables


def publish_uploads(spark: SparkSession, lines: DataFrame, aliases: DataFrame, store: str,
                    cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Publish each day's uploads as the new current tables, day after day; one row per day.

    A day's batch is all files last changed on that date.  It is complete if each of the four kinds of report has
    a file that passes the upload checks.  Then what its accepted files hold replaces all four tables;
    an incomplete day leaves the current ones as they are.

    Columns: batch (the date), n_files, published, current_batch (whose tables are current afterwards) and
    current_revenue (branch totals of the stored category summary, read back).  Lines are
    dealt out by day once, so each day reads its own only; the days themselves are a short list.
    """
    checks = check_uploads(lines, aliases)
    times = lines.groupBy("file").agg(F.max("file_time").cast("date").alias("batch"))
    files = checkpointed(times.join(checks, "file"))
    kinds = F.count_distinct(F.when(F.col("accepted"), F.col("kind")))
    days = files.groupBy("batch").agg(F.count("*").alias("n_files"), (kinds == len(KINDS)).alias("complete")).orderBy("batch").collect()
    folder = scratch_dir(spark, "days") + "/lines"
    lines.join(files.filter("accepted").select("file", "batch"), "file").write.partitionBy("batch").parquet(folder)
    dealt = spark.read.schema(StructType([*lines.schema, StructField("batch", DateType())])).parquet(folder)  # lists all days, once

    out, batch, revenue = [], None, None
    for day in days:
        if day["complete"]:
            own = dealt.filter(F.col("batch") == day["batch"]).drop("batch")
            publish_tables(spark, parse_exports(own, aliases, known_divisions(own), cfg), store)
            stored = load_version(spark, store, aliases, current_version(spark, store)).category
            total = F.coalesce(F.sum(F.when(F.col("row_type") == "branch_total", F.col("revenue"))), F.lit(0))
            batch, revenue = day["batch"], stored.agg(total.cast("decimal(30,4)")).first()[0]
        out.append((day["batch"], day["n_files"], day["complete"], batch, revenue))
    return spark.createDataFrame(out, "batch date, n_files long, published boolean, current_batch date, current_revenue decimal(30,4)")
