"""Published versions of the stored report tables, switched in one step and updated branch by branch.

A store is one folder:

* ``rows/<table>/version=...`` holds the rows that a version wrote;
* ``index/<version>`` tells for every table and branch which version wrote the rows in use;
* ``current/<version>`` is an empty file, created last.  The newest one names the current version.

So readers see all of a version or nothing of it, and a version that fails before its last step changes
nothing.  Files in use are never rewritten: a merge writes the branches that it touches and points
all others at the rows they have.  One job publishes at a time.

A whole table is written as it comes, without a folder per branch: Spark lists all folders before it reads, and
what that sends to the driver grows with their number.  Only a merge keeps its branches apart, in ``part=...``.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.session import checkpointed
from ledgerlens.sources.report_lines import export_manifest
from ledgerlens.sources.sinks import parse_exports, unique_exports
from ledgerlens.sources.tables import SCHEMAS, TABLE_NAMES, Tables

_INDEX = "table_name string, part string, version string"


def _path(spark: SparkSession, *parts: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join(parts))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def current_version(spark: SparkSession, store: str) -> str | None:
    """The version that readers see now; None before the first publication."""
    fs, folder = _path(spark, store, "current")
    return max((s.getPath().getName() for s in fs.listStatus(folder)), default=None) if fs.exists(folder) else None


def _next_version(spark: SparkSession, store: str) -> str:
    """Versions sort by number; the random part keeps the rows of a failed attempt apart from the next one's."""
    number = int((current_version(spark, store) or "0-").split("-")[0]) + 1
    return f"{number:010d}-{uuid.uuid4().hex[:8]}"


def _folder(store: str, name: str, version: str) -> str:
    return f"{store}/rows/{name}/version={version}"


def _write_branches(table: DataFrame, folder: str) -> None:
    """Add rows to a version, by branch.  Spark splits a large branch over tasks and gathers small ones."""
    table.withColumn("part", F.col("branch")).hint("rebalance", "part").write.mode("append").partitionBy("part").parquet(folder)


def _written(spark: SparkSession, store: str, name: str, versions: list[str]) -> DataFrame:
    """Rows that some versions wrote, with the ``version`` and the ``part`` that the index knows them by.

    The part is the branch; rows without one have none.
    """
    if versions:
        rows = spark.read.schema(SCHEMAS[name]).option("recursiveFileLookup", "true").parquet(*(_folder(store, name, v) for v in versions))
        version = F.regexp_extract(F.col("_metadata.file_path"), f"/rows/{name}/version=([^/]+)/", 1)
    else:
        rows, version = spark.createDataFrame([], SCHEMAS[name]), F.lit("")
    return rows.withColumns({"version": version, "part": F.when(F.col("branch") != "", F.col("branch"))})


def _switch(spark: SparkSession, index: DataFrame, store: str, version: str) -> str:
    index.coalesce(1).write.parquet(f"{store}/index/{version}")
    fs, marker = _path(spark, store, "current", version)
    if not fs.createNewFile(marker):
        raise OSError(f"version {version} exists")
    return version


def _parts(rows: DataFrame, name: str) -> DataFrame:
    """(table_name, part, version) of the parts that rows belong to."""
    return rows.select(F.lit(name).alias("table_name"), "part", "version").distinct()


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], store: str) -> str:
    """Make four new tables the current ones; nothing of the former version stays in use.  Returns the version."""
    version = _next_version(spark, store)
    with ThreadPoolExecutor(len(TABLE_NAMES)) as jobs:  # Spark runs the four jobs side by side
        list(jobs.map(lambda name: tables[name].select(*SCHEMAS[name].fieldNames()).write.parquet(_folder(store, name, version)),
                      TABLE_NAMES))
    index = reduce(DataFrame.union, (_parts(_written(spark, store, name, [version]), name) for name in TABLE_NAMES))
    return _switch(spark, index, store, version)


def _rows_in_use(rows: DataFrame, name: str, index: DataFrame) -> DataFrame:
    """A table's rows under an index, given those of all versions that it names."""
    own = index.filter(F.col("table_name") == name)
    named = rows.join(own.filter("part IS NOT NULL").select("part", "version"), ["part", "version"], "left_semi")
    nameless = rows.filter("part IS NULL").join(own.filter("part IS NULL").select("version"), "version", "left_semi")
    columns = SCHEMAS[name].fieldNames()
    return named.select(*columns).union(nameless.select(*columns))


def load_version(spark: SparkSession, store: str, aliases: DataFrame, version: str | None = None) -> Tables:
    """The tables of a version, by default the current one.  A version stays readable after later ones."""
    version = version or current_version(spark, store)
    if version is None:
        raise ValueError(f"{store} has no published tables")
    index = spark.read.schema(_INDEX).parquet(f"{store}/index/{version}")
    used = index.groupBy("table_name").agg(F.collect_set("version").alias("versions")).collect()
    versions = {r["table_name"]: sorted(r["versions"]) for r in used}
    return Tables(*(_rows_in_use(_written(spark, store, name, versions.get(name, [])), name, index) for name in TABLE_NAMES), aliases)


def merge_exports(spark: SparkSession, lines: DataFrame, aliases: DataFrame, divisions: DataFrame, store: str,
                  cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Merge new exports into the current tables and publish the result.

    For each kind of report, a branch's rows are replaced if the new exports have rows of that branch; all other
    branches keep theirs, whatever their files are called.  Rows without a branch are replaced if a new
    export that has such rows carries the name of their file.  Merging a batch twice changes nothing.

    Returns (table_name, row_count, new_rows, branches_replaced) of every table.
    """
    before = current_version(spark, store)
    if before is None:
        raise ValueError(f"{store} has no published tables to merge into")
    version, current = _next_version(spark, store), load_version(spark, store, aliases, before)
    batch = unique_exports(lines, checkpointed(export_manifest(lines)))
    index = spark.read.schema(_INDEX).parquet(f"{store}/index/{before}")
    parsed = parse_exports(batch, aliases, divisions, cfg)

    def merge(name: str) -> tuple[tuple, DataFrame]:
        folder = _folder(store, name, version)
        _write_branches(parsed[name].select(*SCHEMAS[name].fieldNames()), folder)
        fresh = _written(spark, store, name, [version])
        counts = fresh.agg(F.count("*"), F.count_distinct("branch"), F.count_if(F.col("part").isNull())).first()
        if counts[2]:
            old = current.by_name()[name].filter("coalesce(branch, '') = ''")
            again = fresh.filter("part IS NULL").select("file").distinct()
            _write_branches(old.join(again, "file", "left_anti").select(*SCHEMAS[name].fieldNames()), folder)
        own = _parts(fresh, name)
        others = index.filter(F.col("table_name") == name).join(
            own.select(F.col("part").alias("new")), F.col("part").eqNullSafe(F.col("new")), "left_anti")
        return (name, counts[0], counts[1]), own.union(others)

    with ThreadPoolExecutor(len(TABLE_NAMES)) as jobs:
        status, parts = zip(*jobs.map(merge, TABLE_NAMES))
    _switch(spark, reduce(DataFrame.union, parts), store, version)
    merged = load_version(spark, store, aliases, version).by_name()
    counts = reduce(DataFrame.union, (df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name, df in merged.items()))
    return (counts.join(spark.createDataFrame(status, "table_name string, new_rows long, branches_replaced long"), "table_name")
            .select("table_name", "row_count", "new_rows", "branches_replaced"))
