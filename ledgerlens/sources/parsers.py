"""Parsers for the four report layouts, as Spark jobs over many export files.

A report's meaning depends on the heading lines above each row.  Each parser turns every
line into events ("set the division to X", "clear the category") and carries the latest
event of each level down the file with a window that ends one line back, so a closing
subtotal still sees the context it closes.  Each event is a struct, so "cleared" is a
value the window can carry rather than a NULL it would skip.  Windows are partitioned by
file and by chunk of lines (a segmented scan), so many exports run in parallel and one very
long export is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.config import DEFAULT_CONFIG, MONTH_NAMES, Config
from ledgerlens.session import checkpointed
from ledgerlens.sources.report_lines import content_lines, drop_noise

MONEY = "decimal(20,4)"


def parse_number(cell: Column) -> Column:
    """White space, quotes and thousands commas removed; empty, '-' or unparseable is 0."""
    cleaned = F.regexp_replace(cell, r'[\s",]', "")
    return F.coalesce(cleaned.try_cast(MONEY), F.lit(0).cast(MONEY))


def clean_numeric_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Parse printed numbers in the named string columns into DECIMAL(20,4), 0 when unusable."""
    return df.withColumns({c: parse_number(F.col(c)) for c in cols})


def repair_revenue(is_product: Column, price: Column, cost: Column, profit: Column) -> Column:
    """Revenue of a parsed row.

    Exports print large totals divided by 10 or 100, so subtotal and category rows always
    use cost + profit; a product row keeps its printed price unless that is 0.
    """
    return F.when(is_product & (price != 0), price).otherwise(cost + profit).cast(MONEY)


def _cell(i: int) -> Column:
    return F.get(F.col("cells"), i)


def _num(i: int) -> Column:
    return parse_number(_cell(i))


def _set(value: Column) -> Column:
    return F.struct(value.cast("string").alias("v"))


def _clear() -> Column:
    return F.struct(F.lit(None).cast("string").alias("v"))


# Lines per chunk of the carry-down scan: a file longer than this is split over tasks.
CHUNK_LINES = 1 << 16


class OpenHeadings:
    """Headings that carry over from one part of a file to the next, when a file is parsed in parts.

    ``before`` has one row per file and level (KEY) with the latest heading in earlier parts; a closed level has a
    NULL value.  Parsing adds those that change in the part at hand to ``after``.
    """

    KEY = ("file", "level")
    SCHEMA = StructType().add("file", "string").add("level", "string").add("value", "string")

    def __init__(self, before: DataFrame):
        self.before = before
        self.after: list[DataFrame] = []

    def chunk_before(self, levels: dict[str, Column]) -> DataFrame:
        """One row per file, as if another chunk of lines came before its first."""
        event = F.struct(F.col("value").alias("v"))
        return (self.before.groupBy("file").agg(*[F.max(F.when(F.col("level") == n, event)).alias(f"_f_{n}") for n in levels])
                .withColumn("_chunk", F.lit(-1).cast("long")))

    def keep(self, finals: DataFrame, levels: dict[str, Column]) -> None:
        """Note the last event of every file and level, given those of its chunks."""
        events = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), F.col(f"_f_{n}").alias("e")) for n in levels]))
        self.after.append(finals.select("file", "_chunk", events.alias("x")).filter("x.e IS NOT NULL")
                          .groupBy("file", F.col("x.level").alias("level")).agg(F.max_by("x.e", "_chunk").alias("e"))
                          .select("file", "level", F.col("e.v").alias("value")))


def carry(df: DataFrame, levels: dict[str, Column], include_current: bool = False,
          chunk_lines: int = CHUNK_LINES, headings: OpenHeadings | None = None) -> DataFrame:
    """Replace each event column with the value carried down from earlier lines of its file.

    A segmented scan, so no file has to fit one task: lines are cut into chunks of
    ``chunk_lines``; each chunk carries its own events with a window, and the state a chunk
    starts from is the last event of the chunks before it, read from a table with one row
    per chunk.  With ``headings`` a file's first chunk starts from what its earlier parts left open.
    """
    end = Window.currentRow if include_current else -1
    ev = df.withColumn("_chunk", F.floor((F.col("line_no") - 1) / F.lit(chunk_lines)))
    for name, event in levels.items():
        ev = ev.withColumn(f"_e_{name}", event)
    # Last event of every chunk, per level; the struct orders by line number first.
    finals = ev.groupBy("file", "_chunk").agg(*[
        F.max(F.when(F.col(f"_e_{n}").isNotNull(),
                     F.struct(F.col("line_no").alias("n"), F.col(f"_e_{n}").alias("e")))).getField("e")
        .alias(f"_f_{n}") for n in levels])
    if headings:
        finals = checkpointed(finals)
        headings.keep(finals, levels)
        finals = finals.unionByName(headings.chunk_before(levels))
    before = Window.partitionBy("file").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    incoming = finals.select("file", "_chunk", *[F.last(f"_f_{n}", ignorenulls=True).over(before)
                                                 .alias(f"_i_{n}") for n in levels])
    w = Window.partitionBy("file", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, end)
    out = ev.join(incoming, on=["file", "_chunk"], how="left")
    for name in levels:
        local = F.last(f"_e_{name}", ignorenulls=True).over(w)
        out = out.withColumn(name, F.coalesce(local, F.col(f"_i_{name}")).getField("v"))
    return out.drop("_chunk", *[f"_e_{n}" for n in levels], *[f"_i_{n}" for n in levels])


def _lines_of(lines: DataFrame, kind: str) -> DataFrame:
    return drop_noise(content_lines(lines).filter(F.col("kind") == kind))


def _branch_lookup(df: DataFrame, aliases: DataFrame, name: Column) -> DataFrame:
    """Canonical branch of a raw name printed in a line, NULL when it is not a known alias."""
    dim = aliases.select(F.col("raw_name").alias("_raw"), F.col("branch").alias("_known_branch"))
    return df.withColumn("_raw", name).join(dim, on="_raw", how="left").drop("_raw")


def menu_sections(lines: DataFrame, cfg: Config = DEFAULT_CONFIG, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """(category, section, products, qty, profit) of the menu sections that product profit exports print.

    Sections are told by the layout alone: a heading is a line with text in its first cell only, and a
    section is a heading with product lines right below it.  A category heading, the next heading or a subtotal
    ends it.  So branches and service types, which only hold further headings, give no row.
    """
    df, f = _lines_of(lines, "product_profit"), F.col("first")
    total = f.startswith("Total By ") | f.startswith("Total by ")
    heading = ~total & (f != "") & F.forall(F.slice("cells", 2, F.greatest(F.col("n_cells") - 1, F.lit(0))), lambda c: c == "")
    is_category = heading & f.isin(cfg.beverage_category, cfg.food_category)
    df = df.withColumn("heading", heading | total)
    ctx = carry(df, {"category": F.when(is_category, _set(f)).when(total & f.rlike("Category|Department|Branch"), _clear()),
                     "section": F.when(is_category | total, _clear()).when(heading, _set(f))}, chunk_lines=chunk_lines)
    sold = (F.col("n_cells") >= 7) & ((_num(1) != 0) | (_num(4) != 0) | (_num(6) != 0))
    return (ctx.filter(~F.col("heading") & sold & F.col("section").isNotNull()).groupBy("category", "section")
            .agg(F.count_distinct("first").alias("products"), F.sum(_num(1)).cast("decimal(30,4)").alias("qty"),
                 F.sum(_num(6)).cast("decimal(30,4)").alias("profit")))


def known_divisions(lines: DataFrame) -> DataFrame:
    """Menu sections that the batch itself names: the ``Division:`` headings of its sales-by-group exports.

    A batch without such headings is searched for the sections that its product profit exports print.
    """
    named = (_lines_of(lines, "sales_by_group").filter(F.col("first").startswith("Division: "))
             .select(F.substr("first", F.lit(11)).alias("division")))
    return menu_sections(lines).select(F.col("section").alias("division")).distinct() if named.isEmpty() else named.distinct()


def load_product_profitability(lines: DataFrame, aliases: DataFrame, divisions: DataFrame,
                               cfg: Config = DEFAULT_CONFIG, chunk_lines: int = CHUNK_LINES,
                               headings: OpenHeadings | None = None) -> DataFrame:
    """Product and subtotal rows of product profit exports.

    Headings are, in this order: a known branch alias, a service type, a category, a known
    division; ``Total By``/``Total by`` lines are subtotals; anything else is a product.
    Every row needs an open branch, and a product at least seven cells and a non-zero qty, cost
    or profit.  Product revenue is the printed price unless it is 0; subtotal revenue is
    always cost + profit, because the export prints large totals divided by 10 or 100.
    """
    df = _branch_lookup(_lines_of(lines, "product_profit"), aliases, F.col("first"))
    known_div = divisions.select(F.col("division").alias("_div")).distinct().withColumn("_is_div", F.lit(True))
    df = df.join(known_div, df["first"] == known_div["_div"], "left").drop("_div")
    f = F.col("first")
    services = [cfg.takeaway_channel, cfg.table_channel, cfg.delivery_channel]
    is_branch = F.col("_known_branch").isNotNull()
    is_service = ~is_branch & f.isin(*services)
    is_cat = ~is_branch & ~is_service & f.isin(cfg.beverage_category, cfg.food_category)
    is_div = ~is_branch & ~is_service & ~is_cat & F.coalesce(F.col("_is_div"), F.lit(False))
    is_total = ~is_branch & ~is_service & ~is_cat & ~is_div & (f.startswith("Total By ") | f.startswith("Total by "))
    label = F.regexp_replace(F.regexp_replace(f, ":+$", ""), r"^\s+|\s+$", "")
    closes = (F.when(label.contains("Division"), 4).when(label.contains("Category"), 3)
              .when(label.contains("Department"), 2).when(label.contains("Branch"), 1))
    df = df.withColumn("_kind", F.when(is_branch, "b").when(is_service, "s").when(is_cat, "c")
                       .when(is_div, "d").when(is_total, "t").otherwise("p")).withColumn("_closes", closes)
    k, c = F.col("_kind"), F.col("_closes")

    def ev(level: int, own: str, value: Column) -> Column:
        # Set by its own heading, cleared by any higher heading or a closing subtotal.
        higher = {1: [], 2: ["b"], 3: ["b", "s"], 4: ["b", "s", "c"]}[level]
        return (F.when(k == own, _set(value))
                .when(k.isin(*higher) if higher else F.lit(False), _clear())
                .when((k == "t") & (c <= level), _clear()))

    ctx = carry(df, {"branch": ev(1, "b", F.col("_known_branch")), "service_type": ev(2, "s", f),
                     "category": ev(3, "c", f), "division": ev(4, "d", f)}, chunk_lines=chunk_lines, headings=headings)
    qty, price, cost, profit = _num(1), _num(2), _num(4), _num(6)
    rows = ctx.filter(F.col("branch").isNotNull()
                      & ((k == "t") | ((k == "p") & (F.col("n_cells") >= 7) & ((qty != 0) | (cost != 0) | (profit != 0)))))
    revenue = repair_revenue(k == "p", price, cost, profit)
    return rows.select(
        "branch", "service_type", "category", "division",
        F.when(k == "t", label).otherwise(f).alias("product"),
        qty.alias("qty"), revenue.alias("revenue"), cost.alias("cost"), profit.alias("profit"),
        _num(5).alias("cost_pct"), _num(8).alias("profit_pct"),
        F.when(k == "t", "subtotal").otherwise("product").alias("row_type"), "file")


def load_sales_by_group(lines: DataFrame, aliases: DataFrame, chunk_lines: int = CHUNK_LINES,
                        headings: OpenHeadings | None = None) -> DataFrame:
    """Product, group, division and branch total rows of sales-by-group exports.

    Branches are looked up by alias and unknown names pass through.  A group total falls
    back to its own label when no group is open and clears nothing; division and branch
    totals close their level.
    """
    df = _lines_of(lines, "sales_by_group")
    f = F.col("first")
    raw = F.regexp_replace(F.regexp_replace(F.substr(f, F.lit(9)), r"^\s+|\s+$", ""), r"^\s+|\s+$", "")
    df = _branch_lookup(df, aliases, F.when(f.startswith("Branch: "), raw))
    kind = (F.when(f.startswith("Branch: "), "b").when(f.startswith("Division: "), "d")
            .when(f.startswith("Group: "), "g").when(f.startswith("Total by Group:"), "tg")
            .when(f.startswith("Total by Division:"), "td").when(f.startswith("Total by Branch:"), "tb")
            .otherwise("p"))
    df = df.withColumn("_kind", kind)
    k = F.col("_kind")
    branch_name = F.coalesce(F.col("_known_branch"), raw)
    ctx = carry(df, {
        "branch": F.when(k == "b", _set(branch_name)).when(k == "tb", _clear()),
        "division": F.when(k == "d", _set(F.substr(f, F.lit(11)))).when(k.isin("b", "td", "tb"), _clear()),
        "product_group": F.when(k == "g", _set(F.substr(f, F.lit(8)))).when(k.isin("b", "d", "td", "tb"), _clear()),
    }, chunk_lines=chunk_lines, headings=headings)
    qty, revenue = _num(2), _num(3)
    group_label = F.regexp_replace(F.split_part(f, F.lit(":"), F.lit(2)), r"^\s+|\s+$", "")
    grp = F.coalesce(F.col("product_group"), group_label)
    rows = ctx.filter(k.isin("tg", "td", "tb") | ((k == "p") & F.col("branch").isNotNull()
                                                   & (F.col("n_cells") >= 4) & ((qty != 0) | (revenue != 0))))
    return rows.select(
        "branch",
        F.when(k == "tb", F.lit(None)).otherwise(F.col("division")).cast("string").alias("division"),
        F.when(k == "tg", grp).when(k == "p", F.col("product_group")).cast("string").alias("product_group"),
        F.when(k == "tg", F.concat(F.lit("Total by Group: "), grp))
        .when(k == "td", F.concat(F.lit("Total by Division: "), F.coalesce(F.col("division"), F.lit(""))))
        .when(k == "tb", F.concat(F.lit("Total by Branch: "), F.coalesce(F.col("branch"), F.lit(""))))
        .otherwise(f).alias("product"),
        qty.alias("qty"), revenue.alias("revenue"),
        F.when(k == "tg", "group_total").when(k == "td", "division_total").when(k == "tb", "branch_total")
        .otherwise("product").alias("row_type"), "file")


def load_category_summary(lines: DataFrame, aliases: DataFrame, chunk_lines: int = CHUNK_LINES,
                          headings: OpenHeadings | None = None) -> DataFrame:
    """Category and branch total rows of category summary exports.

    A known branch alias opens a block that stays open across page breaks until
    ``Total By Branch:``, which is kept as category TOTAL even without an open branch.
    Revenue is always cost + profit.
    """
    df = _branch_lookup(_lines_of(lines, "category_summary"), aliases, F.col("first"))
    f = F.col("first")
    is_branch = F.col("_known_branch").isNotNull()
    is_total = ~is_branch & f.startswith("Total By Branch:")
    ctx = carry(df, {"branch": F.when(is_branch, _set(F.col("_known_branch"))).when(is_total, _clear())},
                chunk_lines=chunk_lines, headings=headings)
    rows = ctx.filter(is_total | (~is_branch & F.col("branch").isNotNull()))
    cost, profit = _num(4), _num(6)
    return rows.select(
        "branch", F.when(is_total, "TOTAL").otherwise(f).alias("category"), _num(1).alias("qty"),
        repair_revenue(F.lit(False), F.lit(0), cost, profit).alias("revenue"), cost.alias("cost"),
        profit.alias("profit"),
        _num(5).alias("cost_pct"), _num(8).alias("profit_pct"),
        F.when(is_total, "branch_total").otherwise("category").alias("row_type"), "file")


def month_blocks(lines: DataFrame, aliases: DataFrame, chunk_lines: int = CHUNK_LINES,
                 headings: OpenHeadings | None = None) -> DataFrame:
    """Rows of monthly sales exports as printed: (branch, year, file, block, values).

    Header lines switch between the January–September block and the October–December
    block; the year printed in the first cell carries down to the rows below it.  The
    branch is the second cell, else the first.  Values are the non-empty cells from the
    third on: at least nine in the first block, A, and at least three in the second, B, where a
    fourth is the year total.
    """
    df = _lines_of(lines, "monthly_sales")
    c0, c1 = F.coalesce(_cell(0), F.lit("")), F.coalesce(_cell(1), F.lit(""))
    is_year = c0.rlike(r"^[0-9]{4}$")
    header_a = F.array_contains(F.col("cells"), MONTH_NAMES[0])
    header_b = F.array_contains(F.col("cells"), MONTH_NAMES[9])
    ctx = carry(df, {"_block": F.when(header_a, _set(F.lit("A"))).when(header_b, _set(F.lit("B"))),
                     "_year": F.when(is_year, _set(c0))}, include_current=True, chunk_lines=chunk_lines, headings=headings)
    name = F.when(c1 != "", c1).when(~is_year & (c0 != "") & (c0 != "Total"), c0)
    vals = F.filter(F.slice(F.col("cells"), F.lit(3), F.size("cells")), lambda x: x != "")
    rows = (ctx.filter(~header_a & ~header_b & name.isNotNull() & (name != "Total") & F.col("_year").isNotNull())
            .withColumn("vals", F.transform(vals, lambda x: parse_number(x))))
    rows = _branch_lookup(rows, aliases, name).withColumn("branch", F.coalesce(F.col("_known_branch"), name)) \
        .withColumn("year", F.col("_year").cast("int"))
    least = F.when(F.col("_block") == "A", 9).when(F.col("_block") == "B", 3)
    return rows.filter(F.size("vals") >= least).select("branch", "year", "file", F.col("_block").alias("block"),
                                                       F.col("vals").alias("values"))


def join_month_blocks(blocks: DataFrame) -> DataFrame:
    """Twelve zero-filled month rows per branch, year and file: both blocks side by side."""
    values = F.col("values")
    a = blocks.filter("block = 'A'").select("branch", "year", "file", F.slice(values, 1, 9).alias("a"))
    b = blocks.filter("block = 'B'").select("branch", "year", "file", F.slice(values, 1, 3).alias("b"),
                                            F.get(values, F.lit(3)).alias("total_by_year"))
    zero = F.lit(0).cast(MONEY)
    j = a.join(b, on=["branch", "year", "file"], how="full")
    months = F.concat(F.coalesce(F.col("a"), F.array_repeat(zero, 9)),
                      F.coalesce(F.col("b"), F.array_repeat(zero, 3)))
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return (j.select("branch", "year", F.coalesce(F.col("total_by_year"), zero).alias("total_by_year"), "file",
                     F.posexplode(F.arrays_zip(names.alias("month"), months.alias("sales"))).alias("pos", "m"))
            .select("branch", "year", "total_by_year", F.col("m.month").alias("month"),
                    F.col("m.sales").cast(MONEY).alias("sales"), (F.col("pos") + 1).cast("int").alias("month_num"),
                    "file"))


def load_monthly_sales(lines: DataFrame, aliases: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Twelve zero-filled month rows per branch, year and file of monthly sales exports."""
    return join_month_blocks(month_blocks(lines, aliases, chunk_lines))
