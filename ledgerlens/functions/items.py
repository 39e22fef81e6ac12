"""Item tagging: modifiers, food toppings, standalone items and cup sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config

ITEM_COLUMNS = ["branch", "service_type", "category", "division", "product",
                "qty", "revenue", "cost", "profit"]


def is_modifier(product: Column, cfg: Config = DEFAULT_CONFIG) -> Column:
    """A modifier's name starts with one of the configured prefixes (case-sensitive)."""
    return reduce(lambda a, b: a | b, [product.startswith(p) for p in cfg.modifier_prefixes])


def tag_items(products: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Product rows of the product profitability table with modifier and topping flags.

    Subtotal rows are dropped.  Repeated rows are kept as they stand.  A topping is a FOOD
    item whose name carries the topping marker and that sold at revenue 0.
    """
    p = F.col("product")
    return (products.filter(F.col("row_type") == "product")
            .select(*ITEM_COLUMNS)
            .withColumn("is_modifier", is_modifier(p, cfg))
            .withColumn("is_topping", F.coalesce(p.contains(cfg.topping_marker)
                                                 & (F.col("category") == cfg.food_category)
                                                 & (F.col("revenue") == 0), F.lit(False))))


def standalone(items: DataFrame) -> DataFrame:
    """Item rows that are not modifiers."""
    return items.filter(~F.col("is_modifier"))


def size_of(product: Column, cfg: Config = DEFAULT_CONFIG) -> Column:
    """The size word a name ends with after a space, else NULL (plain suffix tests, no regex)."""
    out = F.lit(None).cast("string")
    for size in reversed(cfg.sizes):
        out = F.when(product.endswith(" " + size), F.lit(size)).otherwise(out)
    return out


def base_of(product: Column, cfg: Config = DEFAULT_CONFIG) -> Column:
    """The name without its size word, trailing white space removed."""
    size = size_of(product, cfg)
    cut = F.length(product) - F.length(size) - F.lit(1)
    return F.when(size.isNotNull(),
                  F.regexp_replace(F.substr(product, F.lit(1), cut), r"\s+$", "")
                  ).otherwise(product)


def split_sizes(items: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """One row per distinct item name with its base product and size.

    A name is sized when it ends in a space and a size word with something before them;
    a bare size word is an unsized name.
    """
    p = F.col("product")
    size = F.when(F.length(p) > F.length(size_of(p, cfg)) + 1, size_of(p, cfg))
    return (items.select("product").distinct()
            .select(p, F.when(size.isNotNull(), base_of(p, cfg)).otherwise(p).alias("base_product"),
                    size.alias("size")))


def sized_items(items: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Standalone items of any category whose name ends in a size word."""
    p = F.col("product")
    return (standalone(items)
            .withColumn("size", size_of(p, cfg))
            .filter(F.col("size").isNotNull())
            .withColumn("base_product", base_of(p, cfg)))


TAG_ITEMS_SQL = """
SELECT branch, service_type, category, division, product, qty, revenue, cost, profit,
       (starts_with(product, 'ADD ') OR starts_with(product, 'REPLACE ') OR starts_with(product, 'DECAFE'))
         AS is_modifier,
       coalesce(contains(product, 'COMBO') AND category = 'FOOD' AND revenue = 0, false) AS is_topping
FROM product_profitability WHERE row_type = 'product'
"""

SPLIT_SIZES_SQL = """
WITH p AS (SELECT DISTINCT product FROM product_profitability WHERE row_type = 'product'),
s AS (SELECT product,
        CASE WHEN ends_with(product, ' SMALL') THEN 'SMALL' WHEN ends_with(product, ' MEDIUM') THEN 'MEDIUM'
             WHEN ends_with(product, ' LARGE') THEN 'LARGE' END AS sz FROM p),
t AS (SELECT product, CASE WHEN length(product) > length(sz) + 1 THEN sz END AS size FROM s)
SELECT product,
       CASE WHEN size IS NULL THEN product
            ELSE regexp_replace(product[1:length(product) - length(size) - 1], '\\s+$', '') END AS base_product,
       size
FROM t
"""
