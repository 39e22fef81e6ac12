"""The latest row of every key that a stream changes, in space that follows the keys and not the batches.

A store is one folder.  ``batch=N`` holds the rows that micro-batch N changed.  Every few batches
``full/batch=N`` gathers the latest row of every key up to N, and readers start from there.

A batch that runs again after a restart replaces its own folders only, and all that it starts from is still
there: a folder is removed one gathering later than it could be, which also spares readers that have just begun.
Only folders that this run of the stream wrote are removed; each restart leaves the few of the run before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _hadoop(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _finished(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batches that were written to the end, in order."""
    fs, path = _hadoop(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n.removeprefix("batch=")) for n in names
                  if n.startswith("batch=") and fs.exists(_hadoop(spark, f"{folder}/{n}/_SUCCESS")[1]))


def latest_rows(spark: SparkSession, folder: str, key: tuple[str, ...], schema: StructType,
                through: int | None = None) -> DataFrame:
    """The latest row of every key, over all batches or through a given one."""
    full = [n for n in _finished(spark, f"{folder}/full") if through is None or n < through][-1:]
    changes = [n for n in _finished(spark, folder) if (through is None or n <= through) and (not full or n > full[0])]
    paths = [f"{folder}/full/batch={n}" for n in full] + [f"{folder}/batch={n}" for n in changes]
    if not paths:
        return spark.createDataFrame([], schema)
    number = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=(\d+)/[^/]*$", 1).cast("long")
    values = [c for c in schema.fieldNames() if c not in key]
    rows = spark.read.schema(schema).parquet(*paths).withColumn("_batch", number)
    return rows.groupBy(*key).agg(F.max_by(F.struct(*values), "_batch").alias("_latest")).select(*key, "_latest.*")


class LatestRowsWriter:
    """Stores the rows that each micro-batch of one run changes, at most one per key and batch."""

    def __init__(self, folder: str, key: tuple[str, ...], schema: StructType, gather_every: int = 20):
        self.folder, self.key, self.schema, self.gather_every = folder, key, schema, gather_every
        self._changes: dict[int, str] = {}
        self._full: dict[int, str] = {}

    def write(self, changed: DataFrame, batch_id: int) -> None:
        self._changes[batch_id] = f"{self.folder}/batch={batch_id}"
        changed.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._changes[batch_id])
        if (batch_id + 1) % self.gather_every == 0:
            self._gather(changed.sparkSession, batch_id)

    def _gather(self, spark: SparkSession, batch_id: int) -> None:
        rows = latest_rows(spark, self.folder, self.key, self.schema, through=batch_id)
        self._full[batch_id] = f"{self.folder}/full/batch={batch_id}"
        rows.write.mode("overwrite").parquet(self._full[batch_id])
        last = max((n for n in _finished(spark, f"{self.folder}/full") if n < batch_id), default=-1)
        for written, first_needed in ((self._changes, last + 1), (self._full, last)):
            for n in [n for n in written if n < first_needed]:
                fs, path = _hadoop(spark, written.pop(n))
                fs.delete(path, True)
