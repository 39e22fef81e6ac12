"""From raw documents to packed training sequences, in five stages.

``run(spark, tables_dir)`` reads ``documents`` and applies the stages in order.  Each stage takes
what the one before has kept and returns documents with the same columns; the last returns packed
pieces.  Between stages the documents are written to the session's shared scratch folder and read
again, so a lost executor costs one stage's work at most.

Every stage accepts null texts and ids, repeated rows, empty tables and further columns of any
name, which are kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.language import fit_languages, identify_languages
from ledgerlens.llm.mixing import mix_documents
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.repeated_spans import remove_repeats
from ledgerlens.session import scratch_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """(key, row) of every row; the key is a hash of its id, source and text, so only equal documents share one."""
    return docs.select(F.xxhash64("doc_id", "source", "text").alias("key"), F.struct("*").alias("row"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a letter and those unlike every known language."""
    model = fit_languages(docs)
    safe = ["text" if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)]  # no clash with added columns
    return identify_languages(docs.toDF(*safe), model).filter("accepted").select(safe).toDF(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near duplicates.

    Rows are judged by their own texts, also where they share an id or have none; those without one come
    after all others in their group.
    """
    rows = _keyed(docs)
    groups = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), "row.text"), shingle_words=3, max_bits=3)
    named = groups.select(F.col("doc_id").alias("key"), "component_id").distinct()
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = (rows.select("key", "row.doc_id").join(named, "key").groupBy("component_id").agg(F.min(place).alias("first"))
             .select(F.col("first.key").alias("key")))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut text of 100 bytes or more that an earlier document holds too.

    A character that a cut splits goes as a whole.  Null texts become empty, and a column
    ``n_chars`` follows the new text.
    """
    rows = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    text = F.when(F.size("spans") > 0, text).otherwise(F.col("kept").cast("string"))
    cut = remove_repeats(rows, min_bytes=100, carry=["row"]).select("row.*", text.alias("_new_text"))
    new = {"text": F.col("_new_text"), "n_chars": F.length("_new_text").cast("long")}
    return cut.select(*(new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources have their target shares, in the order of the mix.

    A document comes once for each time that the mix reads at least half of it.  Rows that are
    equal in id, source and text are treated alike.
    """
    copies = F.round(F.try_divide("taken", "size")).cast("int")
    rows = _keyed(docs)
    mix = (mix_documents(rows.select(F.col("key").alias("doc_id"), "row.source", "row.text")).withColumn("copies", copies)
           .filter("copies > 0").dropDuplicates(["doc_id"])
           .select(F.col("doc_id").alias("key"), "copies", "finish", (F.col("source_size") / F.col("target")).alias("round")))
    return (rows.join(mix, "key").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
            .orderBy(F.col("finish") + F.col("copy") * F.col("round")).select("row.*"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, cut and packed into sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_text", cut_repeated_text),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        folder = f"{scratch_dir(spark, name)}/documents"
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, tables_dir)
