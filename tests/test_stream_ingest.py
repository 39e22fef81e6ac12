"""Incremental report ingest on invented uploads: restarts neither lose nor repeat rows."""

import tempfile

from pyspark.sql import functions as F

from ledgerlens.sources.sinks import parse_exports
from ledgerlens.streaming.report_ingest import ingest_status, read_ingested, start_report_ingest
from tests.test_ingest import PRODUCT_EXPORT, _aliases, _lines

CATEGORY_EXPORT = [
    "Chain,,,,,,,,,", "Theoretical Profit By Category,,,,,,,,,", "01-Feb-31,,,Years:2030,,,,Page 1 of,, 1",
    "Category,Qty,Total Price,,Total Cost,Total Cost %,Total Profit,,Total Profit %,",
    "North Yard,,,,,,,,,", "BEVERAGES,10,1,,2,20,8,,80,", "FOOD,5,1,,1,50,1,,50,",
    "Total By Branch:,15,1,,3,30,9,,70,"]


def test_stream_ingest_equals_batch_parse_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="ingest-test-")
    uploads = [{"up/product_profit_1.csv": PRODUCT_EXPORT}, {"up/category_summary_1.csv": CATEGORY_EXPORT},
               {"up/product_profit_2.csv": PRODUCT_EXPORT[:12]}]
    aliases = _aliases(spark)
    divisions = spark.createDataFrame([("HOT BAR",), ("BAKERY",)], "division string")

    def land(i):
        _lines(spark, uploads[i]).coalesce(1).write.parquet(f"{work}/landing/drop-{i}")

    def run():
        start_report_ingest(spark, f"{work}/landing/drop-*", aliases, divisions, f"{work}/tables",
                            f"{work}/checkpoint").awaitTermination()

    land(0)
    land(1)
    run()
    land(2)
    run()
    run()
    all_lines = _lines(spark, {k: v for u in uploads for k, v in u.items()})
    batch = parse_exports(all_lines, aliases, divisions)
    for name in ("product_profitability", "category_summary"):
        got = sorted(map(tuple, read_ingested(spark, f"{work}/tables", name).collect()), key=str)
        want = sorted(map(tuple, batch[name].collect()), key=str)
        assert got == want and len(got) > 0


def test_waiting_files_are_taken_together(spark):
    """Five files that wait make one micro-batch; a limit of one byte takes them one by one, with the same rows."""
    work = tempfile.mkdtemp(prefix="backlog-test-")
    aliases, divisions = _aliases(spark), spark.createDataFrame([("HOT BAR",), ("BAKERY",)], "division string")
    uploads = {f"up/category_summary_{i}.csv": CATEGORY_EXPORT[:8 - i % 2] for i in range(5)}
    for i, (name, text) in enumerate(uploads.items()):
        _lines(spark, {name: text}).coalesce(1).write.parquet(f"{work}/landing/drop-{i}")
    want = sorted(map(tuple, parse_exports(_lines(spark, uploads), aliases, divisions)["category_summary"].collect()), key=str)
    for out, limit, batches in (("together", {}, 1), ("single", {"max_bytes_per_trigger": 1}, 5)):
        start_report_ingest(spark, f"{work}/landing/drop-*", aliases, divisions, f"{work}/{out}", f"{work}/{out}-checkpoint",
                            **limit).awaitTermination()
        assert sorted(map(tuple, read_ingested(spark, f"{work}/{out}", "category_summary").collect()), key=str) == want
        status = {r["table_name"]: r for r in ingest_status(spark, f"{work}/{out}").collect()}["category_summary"]
        assert (status["batches"], status["files"]) == (batches, 5)


GROUP_EXPORT = [
    "Chain,,,,", "Sales by Items By Group,,,,", "01-Feb-31,,,Page 1 of,1", "Description,Barcode,Qty,Total Amount,",
    "Branch: Chain - North Yard,,,,", "Division: HOT BAR,,,,", "Group: COFFEE,,,,", "LATTE,,3,30.00,", "MOCHA,,2,22.00,",
    "Total by Group: COFFEE,,5,52.00,", "Group: TEA,,,,", "GREEN TEA,,1,4.00,", "Total by Group: TEA,,1,4.00,",
    "Total by Division: HOT BAR,,6,56.00,", "Total by Branch: North Yard,,6,56.00,", "STRAY,,1,1.00,"]
MONTHLY_EXPORT = [
    "Chain,,,,,,,,,,", "Comparative Monthly Sales,,,,,,,,,,", "01-Feb-31,,Year,,,,,,,Page 1 of,1",
    ",,January,February,March,April,May,June,July,August,September",
    "2030,Chain - North Yard,1,2,3,4,5,6,7,8,9", ",Chain South Pier,1,1,1,1,1,1,1,1,1", ",Total,,,,,,,,,",
    ",,October,November,December,Total By Year", "2030,Chain - North Yard,10,11,12,78", ",Chain South Pier,2,2,2,15"]


def test_files_that_arrive_in_parts(spark):
    """Three drops hold parts of many files; together the files are cut before every one of their lines."""
    work = tempfile.mkdtemp(prefix="parts-test-")
    exports = {"product_profit": PRODUCT_EXPORT, "category_summary": CATEGORY_EXPORT, "sales_by_group": GROUP_EXPORT,
               "monthly_sales": MONTHLY_EXPORT}
    files = {f"up/{kind}_{cut}.csv": (text, cut) for kind, text in exports.items() for cut in range(1, len(text))}
    lines = _lines(spark, {f: text for f, (text, _) in files.items()})
    cuts = spark.createDataFrame([(f, cut) for f, (_, cut) in files.items()], "file string, cut int")
    drop = F.when(F.col("line_no") <= F.col("cut"), 0).when(F.col("line_no") <= F.col("cut") + 4, 1).otherwise(2)
    parts = lines.join(cuts, "file").withColumn("drop", drop)
    aliases, divisions = _aliases(spark), spark.createDataFrame([("HOT BAR",), ("BAKERY",)], "division string")
    for i in range(3):
        parts.filter(F.col("drop") == i).select(*lines.columns).coalesce(1).write.parquet(f"{work}/landing/drop-{i}")
        start_report_ingest(spark, f"{work}/landing/drop-*", aliases, divisions, f"{work}/tables",
                            f"{work}/checkpoint").awaitTermination()
    for name, want in parse_exports(lines, aliases, divisions).items():
        got = read_ingested(spark, f"{work}/tables", name)
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
        assert want.select("file").distinct().count() == len(exports[{"product_profitability": "product_profit"}.get(name, name)]) - 1
