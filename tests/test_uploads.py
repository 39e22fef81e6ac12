"""Checks of uploaded exports before a refresh, on exports made up for the test."""

import datetime
import os
import tempfile

from ledgerlens.plans import jobs
from ledgerlens.sources import sinks as SK
from ledgerlens.sources.parsers import known_divisions
from ledgerlens.sources.tables import SCHEMAS, read_table

JAN, OCT = ",,January,February", ",,October,November,December"
NINE, THREE = ",North,1,2,3,4,5,6,7,8,9", "North,,1,2,3"


def _lines(spark, files):
    time = datetime.datetime(2031, 2, 1)
    return spark.createDataFrame([(f, i + 1, text, time) for f, lines in files.items() for i, text in enumerate(lines)],
                                 SCHEMAS["report_lines"])


def test_uploads_are_accepted_or_rejected_with_a_reason(spark):
    lines = _lines(spark, {
        "u/monthly_sales_ok.csv": [JAN, NINE, OCT, THREE],
        "u/monthly_sales_no_october.csv": [JAN, NINE, OCT, ",Elsewhere,1,2,3"],
        "u/monthly_sales_short.csv": [JAN, ",North,1,2", OCT, THREE],
        "u/monthly_sales_blank.csv": [" ", ""],
        "u/Product_Profit_ok.csv": ["Title", "North,,,"], "u/product_profit_bad.csv": ["Title", "Elsewhere,,,"],
        "u/sales_by_group_ok.csv": ["Branch: Elsewhere,,"], "u/sales_by_group_bad.csv": ["North,,"],
        "u/notes.csv": ["North"]})
    aliases = spark.createDataFrame([("North", "North Yard", None)], SCHEMAS["branch_aliases"])
    checks = SK.check_uploads(lines, aliases)
    got = {r["file"][2:-4]: r["reason"] for r in checks.collect()}
    assert got == {"monthly_sales_ok": None, "monthly_sales_no_october": "missing_months", "monthly_sales_short": "missing_months",
                   "monthly_sales_blank": "missing_months", "Product_Profit_ok": None, "product_profit_bad": "no_branch",
                   "sales_by_group_ok": None, "sales_by_group_bad": "no_branch", "notes": "unknown_kind"}
    out = os.path.join(tempfile.mkdtemp(prefix="quarantine-test-"), "lines")
    SK.quarantine_uploads(lines, checks, out)
    rejected = {r["file"][2:-4] for r in spark.read.parquet(out).select("file").distinct().collect()}
    assert rejected == {name for name, reason in got.items() if reason}


def test_a_first_import_knows_its_menu_sections(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, d, "report_lines")
    stored = read_table(spark, d, "product_profitability").filter("division IS NOT NULL")
    named = {r["division"] for r in known_divisions(lines).collect()}
    parsed = {r["division"] for r in jobs.load_product_profitability(spark, d).select("division").distinct().collect()}
    assert parsed - {None} and parsed - {None} <= named
    assert named <= {r["division"] for r in stored.select("division").distinct().collect()}


def test_uploads_lead_to_ranked_actions(spark, data_root):
    rows = jobs.recommend_from_uploads(spark, os.path.join(data_root, "sf0.001")).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1)) and rows
