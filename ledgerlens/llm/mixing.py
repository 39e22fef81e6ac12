"""Mix documents of many sources so that each source supplies its target share of words."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import number_rows
from ledgerlens.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source (``lane`` = struct of its name) with its ``source_size``.

    Sources in code point order, null last, take the weights in turn.  They share the total size
    by weight; a source stops at ``max_repeats`` times its own size and the excess is shared
    again by weight until no source is above its limit.
    """
    ranked = number_rows(sources.withColumn("source", F.col("lane.source")),
                         [F.col("source").asc_nulls_last()], "rank").drop("source")
    turn = F.array(*map(F.lit, weights))
    ranked = checkpointed(ranked.withColumn("weight", F.element_at(turn, (F.col("rank") - 1) % len(weights) + 1)))
    limit = F.col("source_size") * max_repeats
    total = ranked.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * level > limit
        now = ranked.agg(F.count_if(above).alias("full"), F.sum(F.when(above, limit)).alias("held"),
                         F.sum(F.when(~above, F.col("weight"))).alias("open")).first()
        if now["full"] == full or not now["open"]:
            break
        full, level = now["full"], (total - (now["held"] or 0)) / now["open"]
    return ranked.select("lane", F.least(limit.cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                  seed: int = 0) -> DataFrame:
    """How much of every document the mix takes, in the order in which the mix reads them.

    Weighted fair queueing: the documents of a source queue up in shuffled order, and each
    finishes at a virtual time of the source's words so far over its target.  Sorted by that time,
    every stretch of the mix holds the sources in their target shares, and the mix ends at time
    1, when the words taken equal the total size.  A source with a target above its size starts its
    queue again, ``max_repeats`` times at most.  The document that is being read at the end is
    taken in part.

    Columns: doc_id, size (words), source_size, target, taken (words, repeats counted) and
    finish (virtual time of the first reading; above 1 if it is not completed).

    A queue is cut into stretches by the leading bits of the shuffling hash.  Each is summed on
    its own and stretches are then offset by their totals, so one large source spreads over many
    tasks.  Null and empty texts have size 0 and are taken 0 times; a null source is a source.
    Repeated rows queue each; rows with a null doc_id queue by size.  The result depends only on
    the rows and the seed.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    turn = F.xxhash64(F.lit(seed), "doc_id")
    rows = checkpointed(docs.select("doc_id", F.struct("source").alias("lane"), size.alias("size"), turn.alias("turn")))
    bits = max(1, math.ceil(math.log2(max(rows.count(), 2)) / 2))  # as many stretches as rows in each
    rows = rows.withColumn("stretch", F.shiftright("turn", 64 - bits))

    stretches = rows.groupBy("lane", "stretch").agg(F.sum("size").alias("words"))
    sources = stretches.groupBy("lane").agg(F.sum("words").alias("source_size"))
    queue = Window.partitionBy("lane").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (stretches.withColumn("before", F.coalesce(F.sum("words").over(queue), F.lit(0))).drop("words")
               .join(sources, "lane").join(source_targets(sources, weights, max_repeats), "lane"))

    own = (Window.partitionBy("lane", "stretch").orderBy("turn", "doc_id", "size")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.withColumn("end", F.sum("size").over(own)).join(offsets, ["lane", "stretch"])
    end = F.col("before") + F.col("end")
    rounds = F.floor(F.try_divide("target", "source_size"))
    rest = F.round(F.col("target") - rounds * F.col("source_size")).cast("long")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - end + F.col("size")))
    taken = F.coalesce(rounds * F.col("size") + last, F.lit(0)).cast("long")
    return placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"),
                         F.coalesce(F.try_divide(end, F.col("target")), F.lit(0.0)).alias("finish")).orderBy("finish", "doc_id")
