"""Token counts per document, looked up word by word next to the text."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import in_parts
from ledgerlens.llm.tokens import encoder, ship_tokenizer


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text, one row per input row.

    Two tiers answer a word's length: a broadcast table of frequent words, bounded by the
    tokenizer's vocabulary, and a bounded cache in each worker that encodes the rest once.
    Words are never shuffled; the job is a single pass over the texts.

    Null and empty texts have no bytes and no tokens.  Repeated rows are counted each, a null
    doc_id is kept, and other columns are not read.
    """
    spark = docs.sparkSession
    shipped = ship_tokenizer(spark, tokenizer_path)
    frequent = spark.sparkContext.broadcast(encoder(*shipped.value).frequent_words())

    def count(batches):
        tokens = encoder(*shipped.value).counter(frequent.value)
        for batch in in_parts(batches):
            lengths = [tokens(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(lengths, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", n_bytes, "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long")
