"""Published table versions: switching, merging branch by branch, and daily uploads; small exports are made up."""

import datetime
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans.publishing import publish_uploads
from ledgerlens.sources import versions as VS
from ledgerlens.sources.tables import SCHEMAS, TABLE_NAMES, load_tables, read_table

ALIASES = [(b, b, None) for b in ("North", "South")]
TITLE = ["Report", "Period"]


def _category(*branches, cost=1):
    body = [line for b in branches for line in (b, f"FOOD,5,0,0,{cost},0,2,0,0", f"Total By Branch:,5,0,0,{cost},0,2,0,0")]
    return TITLE + body


MONTHLY = TITLE + [",,January,February,March,April,May,June,July,August,September", "2030,North," + ",".join("123456789"),
                   ",,October,November,December,Total By Year", "2030,North,1,2,3,51"]
GROUPS = TITLE + ["Branch: North", "Division: HOT", "Group: TEA", "TEA,,3,9", "Total by Branch:,,3,9"]
PRODUCTS = TITLE + ["North", "TABLE", "BEVERAGES", "HOT", "TEA,3,9,0,4,0,5,0,0", "Total By Branch:,3,9,0,4,0,5,0,0"]


def _lines(spark, files):
    """Files as {(name, day): lines}."""
    rows = [(name, i + 1, line, datetime.datetime(2031, 2, day, 12)) for (name, day), lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["report_lines"])


@pytest.fixture
def aliases(spark):
    return spark.createDataFrame(ALIASES, SCHEMAS["branch_aliases"])


def _files_written(store):
    return {os.path.join(d, f) for d, _, names in os.walk(os.path.join(store, "rows")) for f in names if f.startswith("part-")}


def _tables(spark, **rows):
    return {n: rows.get(n, spark.createDataFrame([], SCHEMAS[n])) for n in TABLE_NAMES}


def _category_rows(spark, *rows):
    money = lambda n: [Decimal(n)] * 6
    return spark.createDataFrame([(b, c, *money(n), "category", f) for b, c, n, f in rows], SCHEMAS["category_summary"])


def test_merge_of_one_branch_writes_only_that_branch(spark, aliases, tmp_path):
    store, none = str(tmp_path / "store"), spark.createDataFrame([], "division string")
    old = _category_rows(spark, ("North", "FOOD", 1, "category_summary_all.csv"), ("South", "FOOD", 2, "category_summary_all.csv"),
                         (None, "TOTAL", 3, "category_summary_all.csv"), (None, "TOTAL", 4, "other.csv"), ("", "TOTAL", 5, "third.csv"))
    first = VS.publish_tables(spark, _tables(spark, category_summary=old), store)
    before = _files_written(store)
    lines = _lines(spark, {("category_summary_all.csv", 1): _category("North", cost=7), ("unknown_other.csv", 1): ["x"]})
    for _ in range(2):  # merging again changes nothing
        status = {r.table_name: tuple(r)[1:] for r in VS.merge_exports(spark, lines, aliases, none, store).collect()}
        assert status == {"category_summary": (6, 2, 1)} | {n: (0, 0, 0) for n in TABLE_NAMES if n != "category_summary"}
        now = VS.load_version(spark, store, aliases).category.collect()
        assert sorted((str(r.branch), r.category, int(r.cost)) for r in now) == [
            ("", "TOTAL", 5), ("None", "TOTAL", 3), ("None", "TOTAL", 4), ("North", "FOOD", 7), ("North", "TOTAL", 7), ("South", "FOOD", 2)]
    new = {os.path.basename(os.path.dirname(f)) for f in _files_written(store) - before}
    assert new == {"part=North"} and before <= _files_written(store)
    assert VS.load_version(spark, store, aliases, first).category.count() == 5  # the old version stays readable

    stray = _lines(spark, {("category_summary_all.csv", 1): TITLE + ["Total By Branch:,5,0,0,9,0,2,0,0"]})
    VS.merge_exports(spark, stray, aliases, none, store)
    costs = [int(r.cost) for r in VS.load_version(spark, store, aliases).category.filter("coalesce(branch, '') = ''").collect()]
    assert sorted(costs) == [4, 5, 9]


def test_published_tables_have_no_folder_per_branch(spark, aliases, tmp_path):
    store, branches = str(tmp_path / "store"), [f"Branch {i:02d}" for i in range(50)] + ["", None]
    VS.publish_tables(spark, _tables(spark, category_summary=_category_rows(spark, *((b, "FOOD", 1, "a.csv") for b in branches))), store)
    VS.publish_tables(spark, _tables(spark, category_summary=_category_rows(spark, *((b, "FOOD", 2, "b.csv") for b in branches))), store)
    assert len({os.path.dirname(f) for f in _files_written(store) if "/category_summary/" in f}) == 2  # one for each version
    rows = VS.load_version(spark, store, aliases).category.collect()
    assert sorted(((r.branch, int(r.cost)) for r in rows), key=str) == sorted(((b, 2) for b in branches), key=str)


def test_merge_of_stored_tables_keeps_all_other_branches(spark, data_root, tmp_path):
    d, store = os.path.join(data_root, "sf0.01"), str(tmp_path / "store")
    t, lines = load_tables(spark, d), read_table(spark, d, "report_lines")
    divisions = t.products.select("division").filter(F.col("division").isNotNull()).distinct()
    VS.publish_tables(spark, t.by_name(), store)
    VS.merge_exports(spark, lines, t.aliases, divisions, store)
    new_files = [r["file"] for r in lines.select("file").distinct().collect()]
    for name, merged in VS.load_version(spark, store, t.aliases).by_name().items():
        stored = t.by_name()[name]
        new = [r["branch"] for r in merged.filter(F.col("file").isin(new_files)).select("branch").distinct().collect() if r["branch"]]
        other = ~F.col("branch").isin(new)
        assert merged.filter(F.col("branch").isin(new) & ~F.col("file").isin(new_files)).isEmpty()
        assert sorted(map(str, merged.filter(other).collect())) == sorted(map(str, stored.select(*merged.columns).filter(other).collect()))


def test_a_failed_publication_changes_nothing(spark, aliases, tmp_path):
    store = str(tmp_path / "store")
    with pytest.raises(ValueError, match="no published tables"):
        VS.load_version(spark, store, aliases)
    good = _tables(spark, category_summary=_category_rows(spark, ("North", "FOOD", 1, "a.csv")))
    version = VS.publish_tables(spark, good, store)
    broken = good | {"category_summary": good["category_summary"].withColumn("branch", F.raise_error(F.lit("stop")).cast("string"))}
    with pytest.raises(Exception, match="stop"):
        VS.publish_tables(spark, broken, store)
    assert VS.current_version(spark, store) == version and VS.load_version(spark, store, aliases).category.count() == 1
    VS.publish_tables(spark, _tables(spark), store)
    assert VS.load_version(spark, store, aliases).category.isEmpty()


def test_daily_uploads(spark, aliases, tmp_path):
    whole = {"monthly_sales_1.csv": MONTHLY, "sales_by_group_1.csv": GROUPS, "product_profit_1.csv": PRODUCTS}
    files = {("category_summary_0.csv", 1): _category("North")}  # incomplete, before anything is published
    files |= {(n, 2): lines for n, lines in whole.items()} | {("category_summary_1.csv", 2): _category("North", "South"), ("notes.txt", 2): ["x"]}
    files |= {(f"b/{n}", 3): lines for n, lines in whole.items()} | {("b/category_summary_1.csv", 3): _category("Nowhere")}
    files |= {(f"c/{n}", 4): lines for n, lines in whole.items()} | {("c/category_summary_1.csv", 4): _category("South", cost=8)}
    store, day = str(tmp_path / "store"), lambda n: datetime.date(2031, 2, n)
    got = [tuple(r) for r in publish_uploads(spark, _lines(spark, files), aliases, store).orderBy("batch").collect()]
    assert got == [(day(1), 1, False, None, None), (day(2), 5, True, day(2), Decimal(6)), (day(3), 4, False, day(2), Decimal(6)),
                   (day(4), 4, True, day(4), Decimal(10))]
    now = VS.load_version(spark, store, aliases)
    assert {name: df.count() for name, df in now.by_name().items()} == {
        "monthly_sales": 12, "product_profitability": 2, "sales_by_group": 2, "category_summary": 2}
    assert {r.division for r in now.products.filter("row_type = 'product'").collect()} == {"HOT"}


def test_daily_uploads_of_many_branches_make_few_folders(spark, tmp_path):
    """Two days with forty branches each: every table of a day is one folder, whatever the number of branches."""
    branches, store = [f"Branch {i:02d}" for i in range(40)], str(tmp_path / "store")
    aliases = spark.createDataFrame([(b, b, None) for b in ["North", *branches]], SCHEMAS["branch_aliases"])
    whole = {"monthly_sales_1.csv": MONTHLY, "sales_by_group_1.csv": GROUPS, "product_profit_1.csv": PRODUCTS,
             "category_summary_1.csv": _category(*branches)}
    files = {(f"{day}/{n}", day): lines for day in (1, 2) for n, lines in whole.items()}
    got = [tuple(r) for r in publish_uploads(spark, _lines(spark, files), aliases, store).orderBy("batch").collect()]
    days = [datetime.date(2031, 2, day) for day in (1, 2)]
    assert got == [(day, 4, True, day, Decimal(3 * len(branches))) for day in days]
    assert len({os.path.dirname(f) for f in _files_written(store)}) == len(days) * len(TABLE_NAMES)
