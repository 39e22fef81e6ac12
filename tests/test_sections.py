"""Menu sections told by the layout of product profit exports; the export is made up."""

from decimal import Decimal

from ledgerlens.sources.parsers import known_divisions, load_product_profitability, menu_sections
from ledgerlens.sources.tables import SCHEMAS

EXPORT = ["Report", "Period", "North", "TAKE AWAY", "BEVERAGES,,,", "HOT DRINKS", "TEA,3,9,0,4,0,5,0,0", "MILK,0,0,0,0,0,0,0,0",
          "01-Feb-31,page", "Product Desc,Qty", "TEA,1,9,0,4,0,-5,0,0", "Total By Division:,4,0,0,8,0,0,0,0", "LOOSE,1,9,0,4,0,5,0,0",
          "COLD DRINKS, ", "Total By Category:,4,0,0,8,0,0,0,0", "GIFT CARDS", "CARD,2,9,0,0,0,2,0,0", "FOOD", "CAKES", "PIE,1,9,0,4,0,5,0,0",
          "Total by Branch:,4,0,0,8,0,0,0,0"]


def _lines(spark, name, lines):
    return spark.createDataFrame([(name, i + 1, line, None) for i, line in enumerate(lines)], SCHEMAS["report_lines"])


def test_sections_follow_from_the_layout(spark):
    lines = _lines(spark, "u/Product_Profit_1.csv", EXPORT)
    expected = {("BEVERAGES", "HOT DRINKS", 1, Decimal(4), Decimal(0)), (None, "GIFT CARDS", 1, Decimal(2), Decimal(2)),
                ("FOOD", "CAKES", 1, Decimal(1), Decimal(5))}
    for chunk in (1, 3, 1000):
        assert {tuple(r) for r in menu_sections(lines, chunk_lines=chunk).collect()} == expected


def test_profit_exports_alone_get_their_divisions(spark):
    lines = _lines(spark, "product_profit_1.csv", EXPORT)
    aliases = spark.createDataFrame([("North", "North", None)], SCHEMAS["branch_aliases"])
    rows = load_product_profitability(lines, aliases, known_divisions(lines)).filter("row_type = 'product'").collect()
    assert sorted((r.product, str(r.division)) for r in rows) == [
        ("CARD", "GIFT CARDS"), ("LOOSE", "None"), ("PIE", "CAKES"), ("TEA", "HOT DRINKS"), ("TEA", "HOT DRINKS")]
    named = lines.union(_lines(spark, "sales_by_group_1.csv", ["a", "b", "Division: CAKES"]))
    assert [r.division for r in known_divisions(named).collect()] == ["CAKES"]
