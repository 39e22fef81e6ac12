"""Incremental ingest of report exports as their lines arrive.

Arriving rows have the report-line layout (file, line_no, line, file_time) and are taken in
arrival order.  Every micro-batch is parsed by the same jobs as a batch refresh and appended
under its own batch id; a replayed batch overwrites its own folder, so the stored result after a
restart equals a batch parse of all files.

A micro-batch takes all files that wait, oldest first, up to a number of bytes.  Most of its time is the
same for one small file as for a thousand, so the time to catch up follows the bytes and not the files.

A file may arrive in several drops, in the order of its lines.  The headings that a drop leaves open
are stored by file, and the next drop's rows start from them.  Blocks of months are joined when the
table is read, since they can lie in different drops.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.sources.parsers import OpenHeadings, join_month_blocks
from ledgerlens.sources.sinks import parse_parts
from ledgerlens.sources.tables import SCHEMAS, TABLE_NAMES, table_path
from ledgerlens.streaming.latest_rows import LatestRowsWriter, latest_rows


def start_report_ingest(spark: SparkSession, source_path: str, aliases: DataFrame, divisions: DataFrame,
                        out_dir: str, checkpoint_dir: str, max_bytes_per_trigger: int = 32 << 20,
                        cfg: Config = DEFAULT_CONFIG) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` processing drains what has landed and stops."""
    lines = (spark.readStream.schema(SCHEMAS["report_lines"])
             .option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(source_path))

    folder = f"{out_dir.rstrip('/')}/open_headings"
    store = LatestRowsWriter(folder, OpenHeadings.KEY, OpenHeadings.SCHEMA)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        before = latest_rows(batch.sparkSession, folder, OpenHeadings.KEY, OpenHeadings.SCHEMA, through=batch_id - 1)
        headings = OpenHeadings(before.join(batch.select("file").distinct(), "file", "left_semi"))
        tables = parse_parts(batch, aliases, divisions, cfg, headings)
        with ThreadPoolExecutor(len(tables)) as jobs:  # Spark runs the four jobs side by side
            list(jobs.map(lambda name: tables[name].write.mode("overwrite")
                          .parquet(f"{table_path(out_dir, name)}/batch={batch_id}"), tables))
        store.write(reduce(DataFrame.union, headings.after), batch_id)

    return (lines.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_ingested(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One ingested table, all batches together."""
    rows = spark.read.parquet(table_path(out_dir, name)).drop("batch")
    return join_month_blocks(rows) if name == "monthly_sales" else rows


def ingest_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows and batches per ingested table."""
    def status(name: str) -> DataFrame:
        batches = spark.read.parquet(table_path(out_dir, name)).agg(F.count_distinct("batch").alias("batches"))
        rows = read_ingested(spark, out_dir, name).agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("file").alias("files"))
        return rows.join(batches).select(F.lit(name).alias("table_name"), "row_count", "batches", "files")

    return reduce(DataFrame.union, map(status, TABLE_NAMES))
