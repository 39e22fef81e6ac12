"""Schemas of the stored report tables and a lazy loader for them.

Tables are read with declared schemas, so a scan never infers types and Catalyst can
prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

MONEY = DecimalType(20, 4)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, StructType] = {
    "branch_aliases": _schema(("raw_name", StringType()), ("branch", StringType()),
                              ("region", StringType())),
    "report_lines": _schema(("file", StringType()), ("line_no", IntegerType()),
                            ("line", StringType()), ("file_time", TimestampNTZType())),
    "monthly_sales": _schema(("branch", StringType()), ("year", IntegerType()),
                             ("total_by_year", MONEY), ("month", StringType()),
                             ("sales", MONEY), ("month_num", IntegerType()),
                             ("file", StringType())),
    "product_profitability": _schema(
        ("branch", StringType()), ("service_type", StringType()), ("category", StringType()),
        ("division", StringType()), ("product", StringType()), ("qty", MONEY),
        ("revenue", MONEY), ("cost", MONEY), ("profit", MONEY), ("cost_pct", MONEY),
        ("profit_pct", MONEY), ("row_type", StringType()), ("file", StringType())),
    "sales_by_group": _schema(
        ("branch", StringType()), ("division", StringType()), ("product_group", StringType()),
        ("product", StringType()), ("qty", MONEY), ("revenue", MONEY),
        ("row_type", StringType()), ("file", StringType())),
    "category_summary": _schema(
        ("branch", StringType()), ("category", StringType()), ("qty", MONEY),
        ("revenue", MONEY), ("cost", MONEY), ("profit", MONEY), ("cost_pct", MONEY),
        ("profit_pct", MONEY), ("row_type", StringType()), ("file", StringType())),
    "receipts": _schema(
        ("receipt_id", LongType()), ("branch", StringType()), ("sold_at", TimestampNTZType()), ("service_type", StringType()),
        ("items", ArrayType(_schema(("product", StringType()), ("qty", MONEY), ("revenue", MONEY))))),
}

# The four stored report tables, in the order reports list them.
TABLE_NAMES = ("monthly_sales", "product_profitability", "sales_by_group", "category_summary")


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table under a tables folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Tables:
    """One lazy load of the stored tables; nothing is read until an action runs."""

    monthly: DataFrame
    products: DataFrame
    groups: DataFrame
    category: DataFrame
    aliases: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"monthly_sales": self.monthly, "product_profitability": self.products,
                "sales_by_group": self.groups, "category_summary": self.category}


# Written last by a refresh or merge; its presence marks a complete set of tables.
READY_MARKER = "_ready.parquet"


def is_ready(spark: SparkSession, data_dir: str) -> bool:
    """Whether a refresh or merge finished writing the tables under ``data_dir``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{READY_MARKER}")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def load_tables(spark: SparkSession, data_dir: str, require_ready: bool = False) -> Tables:
    """The stored tables under ``data_dir``; with ``require_ready`` only a completed refresh."""
    if require_ready and not is_ready(spark, data_dir):
        raise ValueError(f"{data_dir} holds no completed set of tables")
    return Tables(monthly=read_table(spark, data_dir, "monthly_sales"),
                  products=read_table(spark, data_dir, "product_profitability"),
                  groups=read_table(spark, data_dir, "sales_by_group"),
                  category=read_table(spark, data_dir, "category_summary"),
                  aliases=read_table(spark, data_dir, "branch_aliases"))
