"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.columns import kept_names, named, numbered, restored
from tallyloom.operators.ranking import global_ordinal
from tallyloom.session import written

#: Random offsets tried for each source.
OFFSETS = 16
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=(1, 2, 3), most: int = 3) -> DataFrame:
    """Target size of every source, from ``sizes`` (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total size by weight. No target exceeds ``most`` times its source's
    size; what is cut off is shared by weight among the others, until no
    target is above its limit. Adds ``target``.
    """
    ordered = global_ordinal(sizes, [F.col("source").isNull(), F.col("source")], "_turn")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_turn") - 1) % len(weights))
    table = written(ordered.select("source", "source_size", weight.cast("double").alias("_weight"),
                                   (F.col("source_size") * most).cast("double").alias("_limit")), "sources")
    level, capped = 0.0, -1
    while True:
        full = F.col("_limit") <= F.col("_weight") * level
        now = table.agg(F.sum("source_size").alias("total"), F.count_if(full).alias("capped"),
                        F.sum(F.when(full, F.col("_limit")).otherwise(0.0)).alias("given"),
                        F.sum(F.when(~full, F.col("_weight"))).alias("open")).first()
        if now["capped"] == capped or not now["open"]:
            break
        capped, level = now["capped"], (now["total"] - now["given"]) / now["open"]
    return table.select("source", "source_size",
                        F.least("_limit", F.col("_weight") * level).alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights=(1, 2, 3), most: int = 3, seed: int = 42) -> DataFrame:
    """How many copies of each document a mix of sources takes.

    Each document of a source is expected ``target / source_size`` times. The
    documents of a source stand in a row, ordered by size class; their expected
    copies are summed along the row, one random offset is added, and a document
    is taken once for every whole number that its sum passes. So a source's
    share is met in every size class. Of ``OFFSETS`` random offsets a source
    has the one that brings it nearest to its target; reruns agree.

    ``docs`` needs ``doc_id`` and ``source``, both of which may be null or
    repeat; ``size`` is never null. Returns all columns of ``docs`` and
    ``size, source_size, target, copies`` (which replace columns of these
    names). Sources whose size is 0 are not taken. No rows give no rows.

    A source's row is numbered in two steps, so that no task holds a whole
    source: counts of small groups first, then places within a group. The
    number of groups grows with the square root of the number of documents.
    """
    names = kept_names(docs, "size", "source_size", "target", "copies")
    groups = max(1, math.isqrt(docs.count()) // 4)
    placed = docs.select(
        *numbered(names), size.alias("size"), "source", "doc_id",
        # Rows of one id and size keep their order from run to run.
        F.xxhash64(*[named(c) for c in names]).alias("_tie"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_source"),
        F.floor(4 * F.log2(size + 1)).cast("int").alias("_class"),
        F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int").alias("_group"))
    keys = ["_source", "_class", "_group"]
    # The texts are read here and for the result, and nowhere else.
    small = written(placed.select("source", "doc_id", "size", "_tie", *keys), "mix-sizes")
    tally = written(small.groupBy("source", *keys).agg(F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_size")),
                    "mix-groups")
    targets = source_targets(tally.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, most)
    before = (Window.partitionBy("_source").orderBy("_class", "_group")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = written(
        tally.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .select(*keys, "_start", "source_size", "target"), "mix-starts")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("size", "doc_id", "_tie"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def copies(offset: Column) -> Column:
        upto = F.col("_start") + F.col("_place")
        return F.least(F.floor(upto * rate + offset) - F.floor((upto - 1) * rate + offset), F.ceil(rate)).cast("int")

    # Short binary fractions, so that whole rates stay exact.
    offsets = [F.lit(x / 1024) for x in random.Random(seed).sample(range(1024), OFFSETS)]
    sized = small.withColumn("_place", place).join(starts, keys)
    taken = sized.groupBy("_source").agg(
        F.first("target").alias("_aim"), *[F.sum(F.col("size") * copies(x)).alias(f"_{i}") for i, x in enumerate(offsets)])
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{i}") - F.col("_aim")), x.alias("_offset"))
                                 for i, x in enumerate(offsets)]))
    chosen = written(starts.join(taken.select("_source", best["_offset"].alias("_offset")), "_source"), "mix-offsets")
    return (placed.withColumn("_place", place).join(chosen, keys)
            .select(*restored(names), "size", "source_size", "target", copies(F.col("_offset")).alias("copies")))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken."""
    names = kept_names(mixed, "copies", "size", "source_size", "target")
    copies = mixed.select(*numbered(names), F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return copies.select(*restored(names))
