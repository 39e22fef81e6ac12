"""One job per operator: apply it to a stored table and return its result.

Each function takes the session and the folder that holds the tables as ``<table>.parquet``.
The tokenizer folder is the environment variable TOKENIZER_DIR unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.approx_search import approximate_nearest
from ledgerlens.llm.exact_search import exact_nearest
from ledgerlens.llm.language import fit_languages, fold, identify_languages
from ledgerlens.llm.minhash import similar_text_groups
from ledgerlens.llm.mixing import mix_documents
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.repeated_spans import remove_repeats
from ledgerlens.llm.token_alignment import align_tokens
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.toxicity import fit_toxicity, score_toxicity
from ledgerlens.llm.warc import read_archives, write_archives
from ledgerlens.session import scratch_dir

TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(folder: str | None, name: str = TOKENIZER) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"), _tokenizer(tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints of three-word shingles."""
    groups = near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_budget(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                 max_tokens: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one sequence."""
    counts = count_tokens(_table(spark, tables_dir, "documents"), _tokenizer(tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of what stays."""
    kept = remove_repeats(_table(spark, tables_dir, "documents"), min_bytes=100)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_languages(docs.filter(fold(4) != 2))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def page_archives(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list what each record holds.

    Archives go to ``archive_dir``, a folder that doesn't exist yet, or else to a new one in the
    session's shared scratch folder.
    """
    folder = f"{archive_dir or scratch_dir(spark, 'warc')}/archives"
    write_archives(_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, _table(spark, tables_dir, "labels").filter(fold(5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest whole-number inner product for every fiftieth vector."""
    return exact_nearest(_table(spark, tables_dir, "embeddings"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mix_documents(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "finish")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty nearest vectors for every twentieth vector."""
    return approximate_nearest(_table(spark, tables_dir, "embeddings"))


def similar_word_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document among texts that share 80 percent of their word pairs, and which one to keep."""
    groups = similar_text_groups(_table(spark, tables_dir, "documents"), shingle_words=2, percent=80)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def tokenizer_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how usual its linked pairs are in the corpus."""
    aligned = align_tokens(_table(spark, tables_dir, "documents"), _tokenizer(tokenizer_dir),
                           _tokenizer(tokenizer_dir, PIECE_TOKENIZER))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
