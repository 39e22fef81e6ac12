"""Round trips: stored rows rendered back into export layouts parse to the same rows.

The rendered exports are made up for the test from the stored tables, with page breaks,
quoted thousands and alias names, so the parser sees the layout it reads in production.
"""

import datetime
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlens.config import MONTH_NAMES
from ledgerlens.sources import parsers as PR
from ledgerlens.sources.tables import SCHEMAS, read_table

T0 = datetime.datetime(2031, 2, 1, 8, 0)


def _num(v: Decimal) -> str:
    return f'"{v:,.4f}"'


def _raw_names(aliases):
    out = {}
    for r in sorted(aliases, key=lambda r: r["raw_name"]):
        out.setdefault(r["branch"], r["raw_name"])
    return out


def _as_lines(spark, files):
    rows = [(f, i + 1, text, T0) for f, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["report_lines"])


# The odd tables hold conflicting rows for one branch, year, file and month, which one
# export block cannot print, so the monthly round trip runs on the clean tables only.
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_monthly_sales_round_trip(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    stored = read_table(spark, d, "monthly_sales").distinct().collect()
    aliases = read_table(spark, d, "branch_aliases")
    raw = _raw_names(aliases.collect())
    blocks = defaultdict(lambda: defaultdict(dict))
    totals = {}
    for r in stored:
        blocks[r["file"]][(r["year"], r["branch"])][r["month_num"]] = r["sales"]
        totals[(r["file"], r["year"], r["branch"])] = r["total_by_year"]
    files = {}
    for f, groups in blocks.items():
        lines = ["Chain,,,,,,,,,,,,,", "Comparative Monthly Sales ,,,,,,,,,,,,,",
                 "01-Feb-2031,,\"Year: 2031,2030\",,,,,,,,,,Page 1 of,1",
                 ",,January,February,March,April,May,June,July,August,September"]
        keys = sorted(groups)
        for i, (year, branch) in enumerate(keys):
            first = i == 0 or keys[i - 1][0] != year
            lines.append(f"{year if first else ''},{raw.get(branch, branch)},"
                         + ",".join(_num(groups[(year, branch)][m]) for m in range(1, 10)))
            if i % 3 == 2:
                lines += ["02-Feb-2031,,,,,,,,,,,,Page 2 of,2",
                          ",,January,February,March,April,May,June,July,August,September"]
        lines.append(",Total,,,,,,,,,,")
        lines.append(",,October,November,December,Total By Year")
        for i, (year, branch) in enumerate(keys):
            first = i == 0 or keys[i - 1][0] != year
            lines.append(f"{year if first else ''},{raw.get(branch, branch)},"
                         + ",".join(_num(groups[(year, branch)][m]) for m in range(10, 13))
                         + "," + _num(totals[(f, year, branch)]))
        lines.append('R1,"Copyright 2031 Made Up Systems, Ltd.",,,,,,,,,,,,')
        files[f] = lines
    parsed = PR.load_monthly_sales(_as_lines(spark, files), aliases).collect()
    def key(r):
        return (r["file"], r["branch"], r["year"], r["month_num"])

    got = sorted((key(r), r["month"], r["sales"], r["total_by_year"]) for r in parsed)
    want = sorted((key(r), MONTH_NAMES[r["month_num"] - 1], r["sales"], r["total_by_year"]) for r in stored)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_summary_round_trip(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    stored = read_table(spark, d, "category_summary").collect()
    aliases = read_table(spark, d, "branch_aliases")
    raw = _raw_names(aliases.collect())
    by_file = defaultdict(lambda: defaultdict(list))
    for r in stored:
        by_file[r["file"]][r["branch"]].append(r)
    files = {}
    for f, branches in by_file.items():
        lines = ["Chain,,,,,,,,,", "Theoretical Profit By Category,,,,,,,,,",
                 "01-Feb-31,,,Years:2030 Month:0,,,,Page 1 of,, 1",
                 "Category,Qty,Total Price,,Total Cost,Total Cost %,Total Profit,,Total Profit %,"]

        def row(label, r):
            return (f"{label},{_num(r['qty'])},{_num(r['revenue'] / 10)},,{_num(r['cost'])},{_num(r['cost_pct'])},"
                    f"{_num(r['profit'])},,{_num(r['profit_pct'])},")

        for r in branches.get(None, []):
            # a category line before any branch heading has no branch and is dropped
            lines.append(row("Total By Branch:" if r["row_type"] == "branch_total" else r["category"], r))
        for branch, rows in sorted(((b, rs) for b, rs in branches.items() if b is not None), key=str):
            # one block per printed total, as a file appended twice repeats its blocks
            totals = [r for r in rows if r["row_type"] == "branch_total"]
            cats = [r for r in rows if r["row_type"] != "branch_total"]
            n = max(1, len(totals))
            for i in range(n):
                lines.append(f"{raw[branch]},,,,,,,,,")
                for r in cats[i::n]:
                    lines.append(row(r["category"], r))
                    if len(lines) % 5 == 0:
                        lines.append("02-Feb-31,,,Years:2030 Month:0,,,,Page 2 of,, 2")
                if i < len(totals):
                    lines.append(row("Total By Branch:", totals[i]))
        files[f] = lines
    parsed = PR.load_category_summary(_as_lines(spark, files), aliases).collect()
    cols = ("file", "branch", "category", "qty", "cost", "profit", "cost_pct", "profit_pct", "row_type")
    got = sorted((tuple(r[c] for c in cols) + (r["revenue"],) for r in parsed), key=str)
    want = sorted((tuple(r[c] for c in cols) + (r["cost"] + r["profit"],) for r in stored
                   if r["branch"] in raw or (r["branch"] is None and r["row_type"] == "branch_total")), key=str)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_product_profitability_round_trip(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    stored = read_table(spark, d, "product_profitability").filter("row_type = 'product'").collect()
    aliases = read_table(spark, d, "branch_aliases")
    raw = _raw_names(aliases.collect())
    divisions = sorted({r["division"] for r in stored if r["division"] is not None})
    headings = set(divisions) | {"TAKE AWAY", "TABLE", "DELIVERY", "BEVERAGES", "FOOD"} | set(raw.values())
    rows = [r for r in stored if r["branch"] in raw and r["service_type"] and r["category"]
            and r["product"] not in headings and not r["product"].startswith(("Total By ", "Total by "))]
    by_file = defaultdict(list)
    for r in rows:
        by_file[r["file"]].append(r)

    def line(r):
        price = r["revenue"] if r["revenue"] != 0 else Decimal(0)
        name = '"' + r["product"].replace('"', '""') + '"' if any(ch in r["product"] for ch in ',"') else r["product"]
        return f"{name},{_num(r['qty'])},{_num(price)},,{_num(r['cost'])},-,{_num(r['profit'])},,-,"

    files = {}
    for f, rs in by_file.items():
        lines = ["Chain,,,,,,,,,", "Theoretical Profit By Item,,,,,,,,,",
                 "01-Feb-31,,,Years:2030 Month:0,,,,Page 1 of,, 9",
                 "Product Desc,Qty,Total Price,,Total Cost,Total Cost %,Total Profit,,Total Profit %,"]
        def key(r):
            return (r["branch"], r["service_type"], r["category"], r["division"] or "~", r["product"])

        rs = sorted(rs, key=key)
        prev = (None, None, None, None)
        for r in rs:
            b, s, c, dv = r["branch"], r["service_type"], r["category"], r["division"]
            if b != prev[0]:
                if prev[0] is not None:
                    lines.append("Total By Branch:,1,1,,1,-,1,,-,")
                lines.append(f"{raw[b]},,,,,,,,,")
                prev = (b, None, None, None)
            if s != prev[1]:
                lines.append(f"{s},,,,,,,,,")
                prev = (b, s, None, None)
            if c != prev[2]:
                lines.append(f"{c},,,,,,,,,")
                prev = (b, s, c, None)
            if (dv or "~") != (prev[3] or "~") or prev[3] is None:
                if prev[3] is not None:
                    lines.append("Total By Division:,1,1,,1,-,1,,-,")
                lines.append(f"{dv},,,,,,,,," if dv else "MADE UP SHELF,,,,,,,,,")
                prev = (b, s, c, dv or "~")
            lines.append(line(r))
            if len(lines) % 40 == 0:
                lines += ["02-Feb-31,,,Years:2030 Month:0,,,,Page 2 of,, 9",
                          "Product Desc,Qty,Total Price,,Total Cost,Total Cost %,Total Profit,,Total Profit %,"]
        lines.append("Total By Branch:,1,1,,1,-,1,,-,")
        files[f] = lines
    div_df = spark.createDataFrame([(x,) for x in divisions], "division string")
    parsed = PR.load_product_profitability(_as_lines(spark, files), aliases, div_df).filter(
        "row_type = 'product'").collect()
    cols = ("file", "branch", "service_type", "category", "division", "product", "qty", "revenue", "cost", "profit")
    got = sorted((tuple(r[c] for c in cols) for r in parsed), key=str)
    want = sorted((tuple(r[c] for c in cols) for r in rows), key=str)
    assert len(rows) > 0.9 * len(stored)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_sales_by_group_round_trip(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    stored = read_table(spark, d, "sales_by_group").filter("row_type = 'product'").collect()
    aliases = read_table(spark, d, "branch_aliases")
    raw = _raw_names(aliases.collect())
    rows = [r for r in stored if r["division"] and r["product_group"]
            and not r["product"].startswith(("Branch: ", "Division: ", "Group: ", "Total by "))]
    by_file = defaultdict(list)
    for r in rows:
        by_file[r["file"]].append(r)
    files = {}
    for f, rs in by_file.items():
        lines = ["Chain,,,", "Sales By Items By Group,,,", "01-Feb-2031,,Page 1 of,5", "Description,Barcode,Qty,Total Amount"]
        prev = (None, None, None)
        for r in sorted(rs, key=lambda r: (r["branch"], r["division"], r["product_group"], r["product"])):
            b, dv, g = r["branch"], r["division"], r["product_group"]
            if b != prev[0]:
                if prev[0] is not None:
                    lines.append(f"Total by Branch: {raw.get(prev[0], prev[0])},,1,1")
                lines.append(f"Branch: {raw.get(b, b)},,,")
                prev = (b, None, None)
            if dv != prev[1]:
                if prev[1] is not None:
                    lines.append(f"Total by Division: {prev[1]},,1,1")
                lines.append(f"Division: {dv},,,")
                prev = (b, dv, None)
            if g != prev[2]:
                if prev[2] is not None:
                    lines.append(f"Total by Group: {prev[2]},,1,1")
                lines.append(f"Group: {g},,,")
                prev = (b, dv, g)
            name = '"' + r["product"].replace('"', '""') + '"' if any(ch in r["product"] for ch in ',"') else r["product"]
            lines.append(f"{name},,{_num(r['qty'])},{_num(r['revenue'])}")
            if len(lines) % 50 == 0:
                lines += ["02-Feb-2031,,Page 2 of,5", "Description,Barcode,Qty,Total Amount"]
        files[f] = lines
    parsed = PR.load_sales_by_group(_as_lines(spark, files), aliases).filter("row_type = 'product'").collect()
    cols = ("file", "branch", "division", "product_group", "product", "qty", "revenue")
    got = sorted((tuple(r[c] for c in cols) for r in parsed), key=str)
    want = sorted((tuple(r[c] for c in cols) for r in rows), key=str)
    assert len(rows) > 0.9 * len(stored)
    assert got == want
