"""Property: where page breaks fall does not change what an export parses to."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.sources import parsers as PR
from tests.test_ingest import PRODUCT_EXPORT, _aliases, _lines

PAGE_BREAK = ["03-Mar-31,,,Years:2030 Month:0,,,,Page 3 of,, 3",
              "Product Desc,Qty,Total Price,,Total Cost,Total Cost %,Total Profit,,Total Profit %,"]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=4, max_value=len(PRODUCT_EXPORT) - 1), min_size=1, max_size=4),
       st.sampled_from([1, 3, 1 << 16]))
def test_page_breaks_do_not_change_products(spark, positions, chunk):
    divisions = spark.createDataFrame([("HOT BAR",), ("BAKERY",)], "division string")
    aliases = _aliases(spark)
    broken = list(PRODUCT_EXPORT)
    for p in sorted(set(positions), reverse=True):
        broken[p:p] = PAGE_BREAK
    lines = _lines(spark, {"up/product_profit_1.csv": PRODUCT_EXPORT, "up/product_profit_2.csv": broken})
    rows = PR.load_product_profitability(lines, aliases, divisions, chunk_lines=chunk).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file"], []).append(tuple(v for k, v in r.asDict().items() if k != "file"))
    assert sorted(by_file["up/product_profit_1.csv"], key=str) == sorted(by_file["up/product_profit_2.csv"], key=str)
