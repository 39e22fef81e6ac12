"""Stored report tables: status, checks of uploads, and full refresh from raw exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, MONTH_NAMES, Config
from ledgerlens.session import checkpointed
from ledgerlens.sources import parsers as PR
from ledgerlens.sources.report_lines import KINDS, content_lines, export_kind, export_manifest, read_report_lines
from ledgerlens.sources.tables import READY_MARKER, SCHEMAS, TABLE_NAMES, table_path


def table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and latest file modification time of each stored table."""
    parts = []
    for name in TABLE_NAMES:
        df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
        parts.append(df.select(F.col("_metadata.file_modification_time").alias("t"))
                     .agg(F.count(F.lit(1)).alias("row_count"), F.max("t").alias("last_modified"))
                     .select(F.lit(name).alias("table_name"), "row_count", "last_modified"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def unique_exports(lines: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Lines of the batch without second copies of files uploaded twice under another name."""
    m = manifest if manifest is not None else export_manifest(lines)
    keep = m.filter(F.col("duplicate_of").isNull() | (F.col("file") < F.col("duplicate_of"))).select("file")
    return lines.join(keep, on="file", how="left_semi")


def parse_exports(lines: DataFrame, aliases: DataFrame, divisions: DataFrame,
                  cfg: Config = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The four report tables parsed from one batch of raw exports."""
    parts = parse_parts(lines, aliases, divisions, cfg)
    return parts | {"monthly_sales": PR.join_month_blocks(parts["monthly_sales"])}


def parse_parts(lines: DataFrame, aliases: DataFrame, divisions: DataFrame, cfg: Config = DEFAULT_CONFIG,
                headings: PR.OpenHeadings | None = None) -> dict[str, DataFrame]:
    """Rows of files that may be incomplete, by table; months stay in their printed blocks until all parts are read."""
    return {"monthly_sales": PR.month_blocks(lines, aliases, headings=headings),
            "product_profitability": PR.load_product_profitability(lines, aliases, divisions, cfg, headings=headings),
            "sales_by_group": PR.load_sales_by_group(lines, aliases, headings=headings),
            "category_summary": PR.load_category_summary(lines, aliases, headings=headings)}


def check_kinds(manifest: DataFrame) -> None:
    """Reject a batch that lacks one of the four report kinds (one row per kind reaches the driver)."""
    kinds = {r["kind"] for r in manifest.select("kind").distinct().collect()}
    missing = [k for k in KINDS if k not in kinds]
    if missing:
        raise ValueError(f"batch has no export of kind {', '.join(missing)}")


def check_monthly(manifest: DataFrame, monthly: DataFrame) -> None:
    """Reject a batch in which a monthly export yielded no month rows."""
    files = manifest.filter((F.col("kind") == "monthly_sales")
                            & (F.col("duplicate_of").isNull() | (F.col("file") < F.col("duplicate_of"))))
    empty = files.select("file").join(monthly.select("file").distinct(), on="file", how="left_anti").limit(1).collect()
    if empty:
        raise ValueError(f"monthly export {empty[0]['file']} yields no month rows")


def check_month_blocks(lines: DataFrame) -> None:
    """Reject a batch in which a monthly export lacks its first or its last block of months."""
    blocks = [F.coalesce(F.bool_or(F.array_contains("cells", m)), F.lit(False)) for m in (MONTH_NAMES[0], MONTH_NAMES[9])]
    part = (content_lines(lines).filter("kind = 'monthly_sales'").groupBy("file").agg((blocks[0] & blocks[1]).alias("whole"))
            .filter("NOT whole").orderBy("file").limit(1).collect())
    if part:
        raise ValueError(f"monthly export {part[0]['file']} lacks a block of months")


def check_uploads(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per uploaded file: whether the stored tables can be built from it, else the reason.

    ``unknown_kind``: the name fits no report.  ``missing_months``: a monthly export lacks data rows
    of known branches in its January or its October block.  ``no_branch``: another export names no
    known branch, or no branch at all for sales by group.
    """
    cells = read_report_lines(lines).withColumn("kind", export_kind(F.col("file")))
    names = aliases.select(F.col("raw_name").alias("name")).distinct().withColumn("known", F.lit(True))
    known = F.coalesce("known", F.lit(False))
    first, second = F.get("cells", F.lit(0)), F.coalesce(F.get("cells", F.lit(1)), F.lit(""))

    opens = F.when(F.array_contains("cells", MONTH_NAMES[0]), 9).when(F.array_contains("cells", MONTH_NAMES[9]), 3)
    monthly = PR.carry(cells.filter("kind = 'monthly_sales'"), {"least": F.when(opens.isNotNull(), F.struct(opens.alias("v")))},
                       include_current=True)
    filled = F.size(F.filter(F.slice("cells", 3, F.size("cells")), lambda c: c != ""))
    data = monthly.withColumn("name", F.when(second != "", second).otherwise(first)).join(names, "name", "left") \
        .withColumn("data", known & (filled >= F.col("least")))
    whole = data.groupBy("file").agg((F.bool_or(F.col("data") & (F.col("least") == 9))
                                      & F.bool_or(F.col("data") & (F.col("least") == 3))).alias("usable"))
    named = (cells.filter("kind NOT IN ('monthly_sales', 'unknown')").withColumn("name", first).join(names, "name", "left")
             .groupBy("file").agg(F.bool_or(F.when(F.col("kind") == "sales_by_group", F.col("name").startswith("Branch: "))
                                            .otherwise(known)).alias("usable")))
    kind = F.col("kind")
    reason = (F.when(kind == "unknown", "unknown_kind").when(F.coalesce("usable", F.lit(False)), F.lit(None))
              .when(kind == "monthly_sales", "missing_months").otherwise("no_branch"))
    return (lines.select("file").distinct().join(whole.union(named), "file", "left")
            .withColumn("kind", export_kind(F.col("file"))).withColumn("reason", reason)
            .select("file", "kind", F.col("reason").isNull().alias("accepted"), "reason"))


def quarantine_uploads(lines: DataFrame, checks: DataFrame, out_path: str) -> None:
    """Write the lines of rejected files to a new table, for someone to look at."""
    lines.join(checks.filter("NOT accepted"), "file", "left_semi").write.mode("errorifexists").parquet(out_path)


def mark_ready(spark: SparkSession, out_dir: str) -> DataFrame:
    """Write the table status as the ready marker, last, and return it as stored."""
    marker = f"{out_dir.rstrip('/')}/{READY_MARKER}"
    # Cached reads of this folder, if any, are dropped so readers see the new tables.
    spark.catalog.refreshByPath(out_dir)
    table_status(spark, out_dir).coalesce(1).write.mode("errorifexists").parquet(marker)
    return spark.read.parquet(marker)


def write_tables(tables: dict[str, DataFrame], aliases: DataFrame, out_dir: str) -> None:
    """Write the branch aliases and the four tables into a new folder, a complete set to load.

    An existing table there is an error, never deleted.
    """
    aliases.write.mode("errorifexists").parquet(table_path(out_dir, "branch_aliases"))
    for name in TABLE_NAMES:
        tables[name].write.mode("errorifexists").parquet(table_path(out_dir, name))


def refresh_tables(spark: SparkSession, lines: DataFrame, aliases: DataFrame, divisions: DataFrame,
                   out_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Parse a batch of exports, validate it, write the new stored tables and report their status.

    The upload manifest (one row per file) is checkpointed once and serves both the copy
    removal and the checks, so the lines are aggregated once.  ``out_dir`` must be a new
    folder: a batch that fails a check leaves no usable tables there, and readers switch to
    it only once the status comes back.
    """
    manifest = checkpointed(export_manifest(lines))
    check_kinds(manifest)
    check_month_blocks(lines)
    write_tables(parse_exports(unique_exports(lines, manifest), aliases, divisions, cfg), aliases, out_dir)
    check_monthly(manifest, spark.read.schema(SCHEMAS["monthly_sales"])
                  .parquet(table_path(out_dir, "monthly_sales")))
    return mark_ready(spark, out_dir)
