"""Report exports on disk: a folder of text files read into numbered raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import scratch_dir


def _skipped_files(spark: SparkSession, top, copies: str) -> list[tuple[str, str, float]]:
    """Copy the files that Spark's readers skip, those with a name or folder in ``_`` or ``.``, under plain names.

    Returns (name of the copy, path within the folder, time of change in seconds) for each.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs, base, found = top.getFileSystem(conf), top.toUri().getPath().rstrip("/") + "/", []
    files = fs.listFiles(top, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().toUri().getPath().removeprefix(base)
        if any(part[0] in "_." or part.endswith("._COPYING_") for part in name.split("/")):
            copy = jvm.org.apache.hadoop.fs.Path(f"{copies}/{len(found)}.txt")
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, status.getPath(), copy.getFileSystem(conf), copy, False, conf)
            found.append((f"{len(found)}.txt", name, status.getModificationTime() / 1000))
    return found


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(file, line_no, line, file_time) for every line of every file under a folder.

    ``file`` is the path within the folder, ``line_no`` counts from 1 with blank lines, and ``line`` has
    no line end; a line feed, a carriage return or both together end a line.  One byte-order mark at the
    start of a file is removed; nothing else changes.

    Large files are read in blocks by several tasks.  Each block keeps its lines in order, and a table
    with one row per block tells how many lines come before it.  So no file has to fit one task, and the
    numbers don't depend on how files are divided.  The lines are stored once in the scratch folder.
    """
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    work = scratch_dir(spark, "exports")

    def lines(path, base: str) -> DataFrame:
        # Addresses write special characters with percent signs, but a plus sign stands for itself.
        found = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        return (spark.read.option("recursiveFileLookup", "true").text(path)
                .select(found.alias("path"), F.col("_metadata.file_block_start").alias("block"),
                        F.col("_metadata.file_modification_time").alias("file_time"),
                        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
                .withColumn("file", F.substr("path", F.locate(base, F.col("path")) + F.lit(len(base)))).drop("path"))

    lines(folder, top.toUri().getPath().rstrip("/") + "/").write.parquet(f"{work}/lines/part=read")
    skipped = _skipped_files(spark, top, f"{work}/skipped")
    if skipped:
        names = spark.createDataFrame(skipped, "copy string, name string, changed double")
        copied = lines(f"{work}/skipped", "/skipped/").withColumnRenamed("file", "copy").join(F.broadcast(names), "copy")
        (copied.select("block", F.timestamp_seconds("changed").alias("file_time"), "at", "line", F.col("name").alias("file"))
         .write.parquet(f"{work}/lines/part=skipped"))

    stored = spark.read.parquet(f"{work}/lines")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored.groupBy("file", "block").agg(F.min("at").alias("first"), F.count("*").alias("lines")).select(
        "file", "block", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return stored.join(blocks, ["file", "block"]).select(
        "file", (F.col("at") + F.col("shift")).cast("int").alias("line_no"), "line", "file_time")
