"""Raw export lines: cell splitting, export kinds, noise removal and the upload manifest.

Exports arrive as rows of (file, line_no, line, file_time).  Splitting is a regular
expression and higher-order functions on the JVM, so no line passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Export kinds, recognised from the lower-cased base-name prefix followed by "_".
KINDS = ("monthly_sales", "product_profit", "sales_by_group", "category_summary")

# Page header: two digits, '-', three letters, '-', two digits, at the start of a line.
PAGE_HEADER = r"^[0-9]{2}-\p{L}{3}-[0-9]{2}"
# Repeated column headers, by their first cell.
COLUMN_HEADERS = ("Product Desc", "Description", "Category")
COPYRIGHT_MARK = "Copyright"
# Stands for a comma outside double quotes while a line is split; no export holds it.
_CELL_END = "\x01"
_TRIM = r"^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(c, _TRIM, "")


def clean_text(line: Column) -> Column:
    """The line without a leading byte-order mark and surrounding white space."""
    return strip_ws(F.regexp_replace(line, r"^\uFEFF", ""))


def _unquote(cell: Column) -> Column:
    t = strip_ws(cell)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    inner = F.regexp_replace(F.substr(t, F.lit(2), F.length(t) - 2), '""', '"')
    return strip_ws(F.when(quoted, inner).otherwise(t))


def split_cells(text: Column) -> Column:
    """CSV cells of one line: split at commas outside quotes, outer quotes removed, cells trimmed.

    Cut at its quotes, a line alternates between text outside and inside them.  After a quote
    that is never closed everything counts as inside.
    """
    marked = F.transform(F.split(text, '"', -1), lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", _CELL_END))
                         .otherwise(part))
    return F.transform(F.split(F.array_join(marked, '"'), _CELL_END, -1), _unquote)


def export_kind(file: Column) -> Column:
    """Report kind from the lower-cased file base name, or 'unknown'."""
    base = F.lower(F.regexp_extract(file, r"([^/]*)$", 1))
    out = F.lit("unknown")
    for k in reversed(KINDS):
        out = F.when(base.startswith(k + "_"), k).otherwise(out)
    return out


def read_report_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines split into trimmed cells, with file and line number kept."""
    text = clean_text(F.col("line"))
    return (lines.select("file", "line_no", text.alias("text"))
            .filter(F.col("text") != "")
            .select("file", "line_no", split_cells(F.col("text")).alias("cells"))
            .withColumn("n_cells", F.size("cells")))


def content_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with text, cells, first cell and export kind."""
    text = clean_text(F.col("line"))
    return (lines.select("file", "line_no", text.alias("text"), export_kind(F.col("file")).alias("kind"))
            .filter(F.col("text") != "")
            .withColumn("cells", split_cells(F.col("text")))
            .withColumn("n_cells", F.size("cells"))
            .withColumn("first", F.col("cells")[0]))


def is_noise(text: Column, first: Column, line_no: Column, kind: Column, keep_empty_first: Column) -> Column:
    """Whether a split line is a title, page header, column header, footer or empty heading."""
    return (text.rlike(PAGE_HEADER) | text.contains(COPYRIGHT_MARK) | first.isin(*COLUMN_HEADERS)
            | (line_no <= 2) | (~keep_empty_first & (first == "")))


def drop_noise(cells: DataFrame) -> DataFrame:
    """Content lines only: no titles, page headers, column headers, footers or empty first cells.

    Monthly exports keep lines with an empty first cell, because their block headers and
    carried-down years depend on them.
    """
    noise = is_noise(F.col("text"), F.col("first"), F.col("line_no"), F.col("kind"),
                     F.col("kind") == "monthly_sales")
    return cells.filter(~noise)


def drop_report_noise(lines: DataFrame) -> DataFrame:
    """Content lines of every export as (file, line_no, trimmed text)."""
    return drop_noise(content_lines(lines)).select("file", "line_no", F.col("text").alias("line"))


def export_manifest(lines: DataFrame) -> DataFrame:
    """One row per uploaded file: kind, line and page counts, time and an identical copy.

    Copies are found without comparing files pairwise: files are grouped by line count and
    two order-independent content hashes, each file is checked line by line against the
    first file of its group, and a verified file points at the smallest other name in its
    group.
    """
    lead = F.regexp_replace(F.regexp_replace(F.col("line"), r"^\uFEFF", ""), r"^\s+", "")
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.hash(F.col("line"), F.col("line_no")).cast("decimal(38,0)")
    per = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(lead.rlike(PAGE_HEADER)).alias("n_pages"),
        F.max("file_time").alias("file_time"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))
    gkey = ["n_lines", "h1", "h2"]
    w = Window.partitionBy(*gkey)
    grouped = per.withColumn("rep", F.min("file").over(w)).withColumn("n_same", F.count(F.lit(1)).over(w))
    cand = grouped.filter(F.col("n_same") > 1).select("file", "rep", "n_lines")
    # The candidate lists have one row per file; adaptive execution runs them first and
    # broadcasts them by their measured size, so the line side is not shuffled on a hot file.
    mine = lines.join(cand.select("file", "rep"), on="file").select("file", "rep", "line_no", "line")
    rep_lines = lines.join(cand.select(F.col("rep").alias("file")).distinct(), on="file") \
        .select(F.col("file").alias("rep"), "line_no", F.col("line").alias("rep_line"))
    matched = (mine.join(rep_lines, on=["rep", "line_no"])
               .groupBy("file").agg(F.count_if(F.col("line") == F.col("rep_line")).alias("n_equal")))
    verified = (cand.join(matched, on="file", how="left")
                .filter(F.col("n_equal") == F.col("n_lines")).select("file", "rep"))
    vw = Window.partitionBy("rep").orderBy("file")
    ranked = verified.withColumn("pos", F.row_number().over(vw)) \
        .withColumn("second", F.nth_value("file", 2).over(vw.rowsBetween(Window.unboundedPreceding,
                                                                          Window.unboundedFollowing))) \
        .withColumn("n_ver", F.count(F.lit(1)).over(Window.partitionBy("rep")))
    dup = ranked.filter(F.col("n_ver") > 1).select(
        "file", F.when(F.col("file") == F.col("rep"), F.col("second")).otherwise(F.col("rep")).alias("duplicate_of"))
    return (per.join(dup, on="file", how="left")
            .select("file", export_kind(F.col("file")).alias("kind"), "n_lines", "n_pages", "file_time",
                    "duplicate_of"))




def late_exports(lines: DataFrame, late_days: float = 7.0) -> DataFrame:
    """Uploads that arrived well after the rest of their upload folder.

    One row per file: its folder, upload time, days after the folder's median upload time
    (negative when earlier), and a flag when that exceeds ``late_days``.  Times are wall-clock
    values without zone, compared as seconds from a fixed origin, so the session time zone
    does not change the result.
    """
    secs = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', file_time)")
    per = (lines.groupBy("file").agg(F.max("file_time").alias("file_time"))
           .withColumn("folder", F.regexp_extract(F.col("file"), r"^(.*)/[^/]*$", 1))
           .withColumn("t", secs.cast("double")))
    median = per.groupBy("folder").agg(F.median("t").alias("m"))
    days = (F.col("t") - F.col("m")) / F.lit(86400.0)
    return (per.join(median, on="folder")
            .select("file", "folder", "file_time", days.alias("days_late"), (days > late_days).alias("is_late")))


LATE_EXPORTS_SQL = """
WITH f AS (SELECT file, regexp_extract(file, '^(.*)/[^/]*$', 1) AS folder, max(file_time) AS file_time
           FROM report_lines GROUP BY file),
m AS (SELECT folder, quantile_cont(epoch(file_time)::DOUBLE, 0.5) AS med FROM f GROUP BY folder)
SELECT file, folder, file_time, (epoch(file_time)::DOUBLE - med) / 86400.0 AS days_late,
       (epoch(file_time)::DOUBLE - med) / 86400.0 > 7 AS is_late
FROM f JOIN m USING (folder)
"""


EXPORT_MANIFEST_SQL = """
WITH f AS (
  SELECT file, count(*) AS n_lines,
    count(*) FILTER (WHERE regexp_matches(ltrim(regexp_replace(line, '^\\x{FEFF}', '')), '^[0-9]{2}-\\p{L}{3}-[0-9]{2}'))
      AS n_pages,
    max(file_time) AS file_time,
    string_agg(line_no::VARCHAR || ':' || line, chr(10) ORDER BY line_no) AS content
  FROM report_lines GROUP BY file),
k AS (SELECT *, lower(regexp_extract(file, '([^/]*)$', 1)) AS base FROM f)
SELECT a.file,
  CASE WHEN starts_with(a.base, 'monthly_sales_') THEN 'monthly_sales'
       WHEN starts_with(a.base, 'product_profit_') THEN 'product_profit'
       WHEN starts_with(a.base, 'sales_by_group_') THEN 'sales_by_group'
       WHEN starts_with(a.base, 'category_summary_') THEN 'category_summary' ELSE 'unknown' END AS kind,
  a.n_lines, a.n_pages, a.file_time,
  (SELECT min(b.file) FROM k b WHERE b.file <> a.file AND b.n_lines = a.n_lines AND b.content = a.content)
    AS duplicate_of
FROM k a
"""
