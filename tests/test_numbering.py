"""Parallel row numbering equals row_number() over one global window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import number_rows


def test_number_rows_matches_a_global_window(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                              "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        # Repeated and null group keys; (grp, id) is still a total order.
        rows = [(i, None if i % 11 == 0 else f"g{i % 5}", float(i % 3)) for i in range(2000)]
        df = spark.createDataFrame(rows, "id long, grp string, x double").repartition(5)
        order = [F.col("grp").desc_nulls_last(), F.col("id")]
        got = number_rows(df, order, "pos")
        assert got.columns == ["id", "grp", "x", "pos"]
        expected = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
        assert number_rows(df.limit(0), order, "pos").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
