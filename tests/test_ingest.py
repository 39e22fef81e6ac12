"""Raw export parsing on small invented exports (every name and number is made up for the test)."""

import datetime
from decimal import Decimal as D

from ledgerlens.sources import parsers as PR
from ledgerlens.sources import report_lines as RL
from ledgerlens.sources.tables import SCHEMAS

T0 = datetime.datetime(2031, 2, 1, 8, 0)
BOM = "\ufeff"


def _lines(spark, files):
    rows = [(f, i + 1, text, T0) for f, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["report_lines"])


def _aliases(spark):
    return spark.createDataFrame([("Chain - North Yard", "North Yard", "N"), ("North Yard", "North Yard", "N"),
                                  ("Chain South Pier", "South Pier", None)], SCHEMAS["branch_aliases"])


PRODUCT_EXPORT = [
    BOM + "Chain,,,,,,,,,", "Theoretical Profit By Item,,,,,,,,,",
    "01-Feb-31,,,Years:2030 Month:0,,,,Page 1 of,, 2",
    "Product Desc,Qty,Total Price,,Total Cost,Total Cost %,Total Profit,,Total Profit %,",
    "Chain - North Yard,,,,,,,,,", "TAKE AWAY,,,,,,,,,", "BEVERAGES,,,,,,,,,", "HOT BAR,,,,,,,,,",
    'LATTE LARGE,"1,200.00","6,000.00",,"1,500.00",25.00,"4,500.00",,75.00,  ',
    "MOCHA SMALL,10.00,0.00,,20.00,-,30.00,,-,\t",
    "ZERO ROW,0.00,0.00,,0.00,-,0.00,,-,",
    "02-Feb-31,,,Years:2030 Month:0,,,,Page 2 of,, 2",
    "Product Desc,Qty,Total Price,,Total Cost,Total Cost %,Total Profit,,Total Profit %,",
    "TEA MEDIUM,5.00,10.00,,4.00,40.00,6.00,,60.00,",
    "Total By Division:,1215.00,60.00,,1524.00,25.00,4536.00,,75.00,",
    "MYSTERY SHELF,,,,,,,,,",
    "ODD BAR,2.00,4.00,,1.00,25.00,3.00,,75.00,",
    "Total By Category:,1217.00,60.00,,1525.00,25.00,4539.00,,75.00,",
    "FOOD,,,,,,,,,", "BAKERY,,,,,,,,,", "CROISSANT,3.00,9.00,,3.00,33.33,6.00,,66.67,",
    "Total By Department:,1220.00,60.00,,1528.00,25.00,4545.00,,75.00,",
    "Total By Branch:,1220.00,60.00,,1528.00,25.00,4545.00,,75.00,",
    "ORPHAN ROW,1.00,1.00,,1.00,50.00,1.00,,50.00,",
    'R1,"Copyright 2031 Made Up Systems, Ltd.",,,,,,,,',
]


def test_read_report_lines_cells(spark):
    lines = _lines(spark, {"up/monthly_sales_1.csv": [BOM + "A, b ,\"c,d\" ,\"e \"\"q\"\"\",", "   ", "\t x \t"]})
    got = [(r["line_no"], r["cells"], r["n_cells"]) for r in RL.read_report_lines(lines).orderBy("line_no").collect()]
    assert got == [(1, ["A", "b", "c,d", 'e "q"', ""], 5), (3, ["x"], 1)]


def test_drop_report_noise(spark):
    lines = _lines(spark, {"up/Product_Profit_7.csv": PRODUCT_EXPORT})
    kept = [r["line"] for r in RL.drop_report_noise(lines).orderBy("line_no").collect()]
    assert kept[0] == "Chain - North Yard,,,,,,,,,"
    assert not any(k.startswith(("01-Feb", "02-Feb", "Product Desc")) or "Copyright" in k for k in kept)
    assert "MOCHA SMALL,10.00,0.00,,20.00,-,30.00,,-," in kept


def test_product_profitability_context_and_repair(spark):
    lines = _lines(spark, {"up/product_profit_1.csv": PRODUCT_EXPORT})
    divisions = spark.createDataFrame([("HOT BAR",), ("BAKERY",)], "division string")
    rows = PR.load_product_profitability(lines, _aliases(spark), divisions).orderBy("product").collect()
    got = {r["product"]: (r["branch"], r["service_type"], r["category"], r["division"], r["qty"], r["revenue"],
                          r["row_type"]) for r in rows}
    assert got["LATTE LARGE"] == ("North Yard", "TAKE AWAY", "BEVERAGES", "HOT BAR", D("1200"), D("6000"), "product")
    # a printed price of 0 is replaced by cost + profit
    assert got["MOCHA SMALL"][5] == D("50")
    # page breaks keep the context
    assert got["TEA MEDIUM"][:4] == ("North Yard", "TAKE AWAY", "BEVERAGES", "HOT BAR")
    # an unknown division heading is not a division: its rows have none
    assert got["ODD BAR"][:4] == ("North Yard", "TAKE AWAY", "BEVERAGES", None)
    assert got["CROISSANT"][:4] == ("North Yard", "TAKE AWAY", "FOOD", "BAKERY")
    assert "ZERO ROW" not in got and "MYSTERY SHELF" not in got and "ORPHAN ROW" not in got
    subtotals = {r["product"]: (r["service_type"], r["category"], r["division"], r["revenue"])
                 for r in rows if r["row_type"] == "subtotal"}
    assert subtotals["Total By Division"] == ("TAKE AWAY", "BEVERAGES", "HOT BAR", D("6060"))
    assert subtotals["Total By Category"] == ("TAKE AWAY", "BEVERAGES", None, D("6064"))
    assert subtotals["Total By Branch"] == (None, None, None, D("6073"))


def test_sales_by_group(spark):
    lines = _lines(spark, {"up/SALES_BY_GROUP_1.csv": [
        "Chain,,,", "Sales By Items By Group,,,", "01-Feb-2031,,Page 1 of,1", "Description,Barcode,Qty,Total Amount",
        "Branch: Chain South Pier,,,", "Division: HOT BAR,,,", "Group: CLASSICS,,,", 'LATTE,,3,"1,000.50"',
        "ZERO,,0,0.00", "Total by Group: CLASSICS,,3,1000.50", "Total by Division: HOT BAR,,3,1000.50",
        "Division: BAKERY,,,", "Total by Group: LOOSE,,0,0", "Total by Branch: Chain South Pier,,3,1000.50",
        "Branch: Unknown Kiosk,,,", "Division: HOT BAR,,,", "TEA,,1,2.00"]})
    rows = [tuple(r) for r in PR.load_sales_by_group(lines, _aliases(spark)).select(
        "branch", "division", "product_group", "product", "qty", "row_type").collect()]
    assert sorted(rows, key=str) == sorted([
        ("South Pier", "HOT BAR", "CLASSICS", "LATTE", D("3"), "product"),
        ("South Pier", "HOT BAR", "CLASSICS", "Total by Group: CLASSICS", D("3"), "group_total"),
        ("South Pier", "HOT BAR", None, "Total by Division: HOT BAR", D("3"), "division_total"),
        ("South Pier", "BAKERY", "LOOSE", "Total by Group: LOOSE", D("0"), "group_total"),
        ("South Pier", None, None, "Total by Branch: South Pier", D("3"), "branch_total"),
        ("Unknown Kiosk", "HOT BAR", None, "TEA", D("1"), "product")], key=str)


def test_category_summary(spark):
    lines = _lines(spark, {"x/category_summary_1.csv": [
        "Chain,,,,,,,,,", "Theoretical Profit By Category,,,,,,,,,", "01-Feb-31,,,Years:2030,,,,Page 1 of,, 1",
        "Category,Qty,Total Price,,Total Cost,Total Cost %,Total Profit,,Total Profit %,",
        "North Yard,,,,,,,,,", 'BEVERAGES,"1,000.5",9.99,,"2,000.00",20.00,"8,000.00",,80.00,',
        "02-Feb-31,,,Years:2030,,,,Page 2 of,, 2", "FOOD,10,1,,5,50,5,,50,",
        "Total By Branch:,1010.5,1.00,,2005.00,20.00,8005.00,,80.00,",
        "Total By Branch:,1,1,,1,50,1,,50,"]})
    rows = [tuple(r) for r in PR.load_category_summary(lines, _aliases(spark)).select(
        "branch", "category", "qty", "revenue", "row_type").collect()]
    assert sorted(rows, key=str) == sorted([
        ("North Yard", "BEVERAGES", D("1000.5"), D("10000"), "category"),
        ("North Yard", "FOOD", D("10"), D("10"), "category"),
        ("North Yard", "TOTAL", D("1010.5"), D("10010"), "branch_total"),
        (None, "TOTAL", D("1"), D("2"), "branch_total")], key=str)


def test_monthly_sales_blocks(spark):
    lines = _lines(spark, {"x/monthly_sales_1.csv": [
        "Chain,,,,,,,,,,,,,", "Comparative Monthly Sales ,,,,,,,,,,,,,", "01-Feb-2031,,Year,,,,,,,,,,Page 1 of,1",
        ",,January,February,March,April,May,June,July,August,September",
        '2030,Chain - North Yard,1,2,3,4,5,6,7,8,"1,009.5"', ",Chain South Pier,,1,1,1,1,1,1,1,1,1",
        ",Total,,,,,,,,,,", ",,October,November,December,Total By Year",
        "2030,Chain - North Yard,10,11,12,1088.5", ",Chain South Pier,2,2,2"]})
    rows = PR.load_monthly_sales(lines, _aliases(spark)).collect()
    by = {(r["branch"], r["month_num"]): (r["sales"], r["total_by_year"]) for r in rows}
    assert len(rows) == 24
    assert by[("North Yard", 9)] == (D("1009.5"), D("1088.5"))
    assert by[("North Yard", 12)] == (D("12"), D("1088.5"))
    # an empty month cell shifts the later months left, as the export does
    assert by[("South Pier", 1)] == (D("1"), D("0"))
    assert by[("South Pier", 10)] == (D("2"), D("0"))


def test_export_manifest_copies(spark):
    a = ["Chain,,", "01-Feb-31,,Page 1", "x,1,2", "02-Feb-31,,Page 2", "y,3,4"]
    lines = _lines(spark, {"u/monthly_sales_1.csv": a, "u/monthly_sales_1 (1).csv": a, "u/monthly_sales_1 (2).csv": a,
                           "u/Category_Summary_2.csv": a[:-1] + ["y,3,5"], "u/notes.csv": ["hello"]})
    got = {r["file"]: (r["kind"], r["n_lines"], r["n_pages"], r["duplicate_of"])
           for r in RL.export_manifest(lines).collect()}
    assert got == {
        "u/monthly_sales_1.csv": ("monthly_sales", 5, 2, "u/monthly_sales_1 (1).csv"),
        "u/monthly_sales_1 (1).csv": ("monthly_sales", 5, 2, "u/monthly_sales_1 (2).csv"),
        "u/monthly_sales_1 (2).csv": ("monthly_sales", 5, 2, "u/monthly_sales_1 (1).csv"),
        "u/Category_Summary_2.csv": ("category_summary", 5, 2, None),
        "u/notes.csv": ("unknown", 1, 0, None)}


def test_parsing_does_not_depend_on_chunk_size(spark):
    monthly = ["Chain,,,", "Comparative Monthly Sales,,,", ",,January,February,March,April,May,June,July,August,September",
               "2030,Chain - North Yard,1,2,3,4,5,6,7,8,9", ",Chain South Pier,1,1,1,1,1,1,1,1,1",
               "2031,Chain - North Yard,4,0,0,0,0,0,0,0,0", ",,October,November,December,Total By Year",
               "2030,Chain - North Yard,10,11,12,78", ",Chain South Pier,2,2,2,15", "2031,Chain - North Yard,0,0,0,4"]
    lines = _lines(spark, {"up/product_profit_1.csv": PRODUCT_EXPORT, "up/monthly_sales_1.csv": monthly})
    divisions = spark.createDataFrame([("HOT BAR",), ("BAKERY",)], "division string")
    al = _aliases(spark)

    def run(chunk):
        p = PR.load_product_profitability(lines, al, divisions, chunk_lines=chunk).collect()
        m = PR.load_monthly_sales(lines, al, chunk_lines=chunk).collect()
        return sorted(map(tuple, p), key=str), sorted(map(tuple, m), key=str)

    whole = run(1 << 16)
    assert len(whole[1]) == 36
    for chunk in (1, 2, 3, 5):
        assert run(chunk) == whole


def test_refresh_rejects_a_batch_without_every_report_kind(spark):
    import tempfile

    import pytest

    from ledgerlens.sources.sinks import refresh_tables
    lines = _lines(spark, {"up/product_profit_1.csv": PRODUCT_EXPORT})
    divisions = spark.createDataFrame([("HOT BAR",)], "division string")
    out = tempfile.mkdtemp(prefix="refresh-test-")
    with pytest.raises(ValueError, match="no export of kind"):
        refresh_tables(spark, lines, _aliases(spark), divisions, out)
    import os
    assert os.listdir(out) == []
    from ledgerlens.sources.tables import is_ready
    assert not is_ready(spark, out)


def test_clean_numeric_columns(spark):
    df = spark.createDataFrame([(' "1,234.5" ',), ("-",), ("",), (None,), ("abc",), ("1_000",), ("-12.25\t",)], "v string")
    got = [r["v"] for r in PR.clean_numeric_columns(df, ["v"]).collect()]
    assert got == [D("1234.5"), D(0), D(0), D(0), D(0), D(0), D("-12.25")]


def test_cells_of_long_and_unclosed_lines(spark):
    wide = ",".join(['"1,5"'] * 100_000)
    lines = _lines(spark, {"up/monthly_sales_1.csv": [wide, 'a,"b,c']})
    rows = RL.read_report_lines(lines).orderBy("line_no").collect()
    assert rows[0]["n_cells"] == 100_000 and set(rows[0]["cells"]) == {"1,5"}
    assert rows[1]["cells"] == ["a", '"b,c']


def test_subtotals_without_an_open_branch_are_dropped(spark):
    lines = _lines(spark, {"up/product_profit_1.csv": [
        "Chain,,,", "Title,,,", "Unknown Place,,,,,,,,,", "Total By Branch:,1.00,2.00,,1.00,50.00,1.00,,50.00,"]})
    divisions = spark.createDataFrame([("HOT BAR",)], "division string")
    assert PR.load_product_profitability(lines, _aliases(spark), divisions).count() == 0


def test_monthly_export_without_its_last_months_is_rejected(spark):
    import pytest

    from ledgerlens.sources.sinks import check_month_blocks
    first, last = ",,January,February", ",,October,November,December"
    check_month_blocks(_lines(spark, {"monthly_sales_1.csv": ["Chain", first, last]}))
    with pytest.raises(ValueError, match="monthly_sales_2.csv lacks"):
        check_month_blocks(_lines(spark, {"monthly_sales_1.csv": ["Chain", first, last], "monthly_sales_2.csv": ["Chain", first]}))
