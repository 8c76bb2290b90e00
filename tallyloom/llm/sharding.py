"""Sharding documents by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.columns import kept_names, numbered, restored
from tallyloom.session import written


def _directory(rows: DataFrame, above: int, bits: int, limit: int) -> DataFrame:
    """For every prefix of ``above + bits`` hash bits its shard: the shortest
    prefix, of more than ``above`` bits where that isn't 0, that holds at most
    ``limit`` bytes; null where even the whole prefix holds more."""
    deep = above + bits
    cells = written(rows.groupBy(F.shiftrightunsigned("_hash", 64 - deep).alias("_cell"))
                    .agg(F.sum("bytes").alias("_bytes")), "shard-cells")
    depths = F.sequence(F.lit(above + 1 if above else 0), F.lit(deep))
    spread = (cells.withColumn("_depth", F.explode(depths))
              .withColumn("_prefix", F.expr(f"shiftrightunsigned(_cell, {deep} - _depth)")))
    fitting = written(spread.groupBy("_depth", "_prefix").agg(F.sum("_bytes").alias("shard_bytes"))
                      .where(F.col("shard_bytes") <= limit), "shard-prefixes")
    return written(spread.join(fitting, ["_depth", "_prefix"], "left")
                   .groupBy("_cell").agg(F.min(F.when(F.col("shard_bytes").isNotNull(),
                                                      F.struct("_depth", "_prefix", "shard_bytes"))).alias("_found")),
                   "shard-directory")


def assign_shards(docs: DataFrame, limit: int, text: str = "text") -> DataFrame:
    """A shard of at most ``limit`` bytes of UTF-8 text for every document.

    The directory is indexed by the first bits of a hash of ``doc_id`` and
    text. A bucket that holds more than ``limit`` bytes splits on its next bit,
    and only that one, until every bucket fits. Adds ``bytes``, ``shard`` (the
    bucket's bits as text, at first '') and ``shard_bytes``, replacing columns
    of these names.

    Rows that agree in all bits are copies of each other; if together they are
    too large, they are dealt to numbered pages ('<bits>+<page>') that fit. A
    single text over the limit has a shard for itself. Null texts take 0 bytes.
    """
    names = kept_names(docs, "bytes", "shard", "shard_bytes")
    own = [f"c{i}" for i in range(len(names))]
    rows = docs.select(*numbered(names),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"),
                       F.xxhash64("doc_id", text).alias("_hash"))
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    above, bits = 0, max(0, math.ceil(math.log2(max(1, total / limit)))) + 4
    done, columns = None, [*own, "bytes", "_hash"]
    while True:
        deep = min(64, above + bits)
        found = _directory(rows, above, deep - above, limit)
        joined = (rows.withColumn("_cell", F.shiftrightunsigned("_hash", 64 - deep))
                  .join(found, "_cell"))
        bits_text = F.expr("right(lpad(bin(_found._prefix), 64, '0'), _found._depth)")
        fits = joined.where(F.col("_found").isNotNull()).select(
            *own, "bytes", bits_text.alias("shard"),
            F.col("_found.shard_bytes").alias("shard_bytes"))
        done = fits if done is None else done.unionByName(fits)
        if not found.where(F.col("_found").isNull()).head(1):
            return done.select(*restored(names), "bytes", "shard", "shard_bytes")
        rows = written(joined.where(F.col("_found").isNull()).select(*columns), "shard-oversized")
        above, bits = deep, 12
        if deep == 64:
            paged = done.unionByName(_pages(rows, own, limit))
            return paged.select(*restored(names), "bytes", "shard", "shard_bytes")


def _pages(rows: DataFrame, own: list, limit: int) -> DataFrame:
    """Copies of the same row, dealt to pages of at most ``limit`` bytes. They
    are first spread over 64 lanes, so that no task holds them all."""
    lane = F.pmod(F.monotonically_increasing_id(), F.lit(64))
    at = F.row_number().over(Window.partitionBy("_hash", "_lane").orderBy("bytes")) - 1
    each = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.col("bytes")))
    paged = (rows.withColumn("_lane", lane).withColumn("_page", F.floor(at / each))
             .withColumn("shard", F.concat(F.expr("lpad(bin(_hash), 64, '0')"), F.lit("+"),
                                           (F.col("_page") * 64 + F.col("_lane")).cast("string"))))
    sizes = paged.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"))
    return paged.join(sizes, "shard").select(*own, "bytes", "shard", "shard_bytes")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write every shard as a folder ``shard=<bits>`` of Parquet files."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(folder)
