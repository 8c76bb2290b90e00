"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import numbered, restored
from tallyloom.operators.components import connected_components
from tallyloom.session import written

#: A cell of more fingerprints than this is compared in parts.
CROWDED = 2048

#: The 32 two-bit segments of a fingerprint, as six axes of the grid.
AXES = [0x3FF << 0, 0x3FF << 10, 0x3FF << 20, 0x3FF << 30, 0xFFF << 40, 0xFFF << 52]
_LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of ``text``, as a signed integer.

    Words are what ASCII white space separates, with A-Z in lower case; each
    run of ``shingle`` words is hashed by XXH64 with seed 42, as often as it
    occurs. A bit is set if it is set in more than half of the hashes. Fewer
    words than that are hashed as one run; without any the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), "<u8")
    set_bits = np.zeros(64, "i8")
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype="u4")
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``digest`` (a hash of the text) and ``fp`` of every row of
    ``docs``, from its whole text."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "digest": batch["digest"],
                                "fp": [fingerprint(t, shingle) for t in batch["text"]]})

    return (docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
            .mapInPandas(of, "doc_id long, digest long, fp long"))


def _long(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def segment_counts(fp: Column) -> Column:
    """The number of set bits in each two-bit segment of ``fp``, written as that
    many ones. Two such codes differ in as many bits as the Manhattan distance
    of the counts, which is never above the bit distance of the fingerprints."""
    high = F.shiftrightunsigned(fp, 1)
    ones, twos = fp.bitwiseOR(high).bitwiseAND(_long(_LOW_BITS)), fp.bitwiseAND(high).bitwiseAND(_long(_LOW_BITS))
    return ones.bitwiseOR(F.shiftleft(twos, 1))


def _close_pairs(cells: np.ndarray, counts: np.ndarray, fps: np.ndarray, most: int):
    """Positions of rows in the same cell (rows are sorted by cell) that are
    within ``most`` bits of each other."""
    left, step, found = np.arange(len(cells)), 0, ([], [])
    while len(left):
        step += 1
        left = left[left + step < len(cells)]
        left = left[cells[left] == cells[left + step]]
        close = left[np.bitwise_count(counts[left] ^ counts[left + step]) <= most]
        close = close[np.bitwise_count(fps[close] ^ fps[close + step]) <= most]
        found[0].append(close)
        found[1].append(close + step)
    return np.concatenate(found[0] or [[]]).astype("i8"), np.concatenate(found[1] or [[]]).astype("i8")


def _tree_links(fps: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links that connect what the pairs ``a``, ``b`` connect, one fewer than a
    group has fingerprints, and at most three for each of them."""
    nodes, at = np.unique(np.concatenate([fps[a], fps[b]]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
    order = np.argsort(root, kind="stable")
    first = np.searchsorted(root[order], root[order])
    place = np.arange(len(nodes)) - first
    child = place > 0
    return pd.DataFrame({"a": nodes[order][child], "b": nodes[order][(first + (place - 1) // 2)[child]]})


def fingerprint_links(fps: DataFrame, most: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints (``fp``)
    within ``most`` bits of each other, directly or through others.

    A fingerprint becomes a point: the number of bits set in each of its
    segments. The Manhattan distance of two points is at most the bit distance,
    so fingerprints in range have points in range, and those agree on at least
    ``6 - most`` of the grid's six axes. Each choice of so many axes gives a
    point one cell, and only points that share a cell are compared: first by
    Manhattan distance, then bit by bit. Cells of more than ``CROWDED`` points
    are compared in parts, each pair of parts in a place of its own.
    """
    if not 0 <= most < len(AXES):
        raise ValueError(f"most must be from 0 to {len(AXES) - 1}")
    counts = segment_counts(F.col("fp"))
    choices = [sum(axes) for axes in combinations(AXES, len(AXES) - most)]
    cells = fps.select("fp", counts.alias("counts")).select("fp", "counts", F.explode(F.array(
        *[F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(_long(m))) for i, m in enumerate(choices)])).alias("cell"))
    crowded = written(cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED), "crowded")
    parts = F.ceil(F.col("n") / (CROWDED // 2)).cast("int")
    own = F.pmod(F.xxhash64("fp"), parts)
    spread = (cells.join(crowded, "cell", "left")
              .withColumn("part", F.explode(F.when(F.col("n").isNull(), F.array(F.lit(0)))
                                            .otherwise(F.sequence(F.lit(0), parts - 1))))
              .withColumn("cell", F.when(F.col("n").isNull(), F.col("cell")).otherwise(
                  F.xxhash64("cell", F.least(own, "part"), F.greatest(own, "part")))))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in _then_none(batches):
            rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch])
            if rows is None or not len(rows):
                continue
            cell = rows["cell"].to_numpy()
            # The last cell may go on in the next batch.
            end = len(cell) if batch is None else int(np.searchsorted(cell, cell[-1]))
            rest = rows.iloc[end:]
            now = rows.iloc[:end]
            # Unsigned, as NumPy counts the bits of a negative number's absolute value.
            counts, points = (now[c].to_numpy("i8").view("u8") for c in ("counts", "fp"))
            a, b = _close_pairs(cell[:end], counts, points, most)
            if len(a):
                yield _tree_links(now["fp"].to_numpy(), a, b)

    return (spread.select("cell", "counts", "fp").repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(links, "a long, b long").distinct())


def _then_none(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def _grouped(docs: DataFrame, shingle: int, most: int) -> DataFrame:
    """``doc_id``, ``digest`` (a hash of the text), ``fp`` and the group of every
    row of ``docs``: ``root`` and its smallest ``doc_id``, ``component_id``."""
    each = written(fingerprints(docs, shingle), "fingerprints")
    distinct = written(each.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fp"), most)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = written(rooted.join(least, "root").select("fp", "root", "component_id"), "fingerprint-classes")
    return each.join(classes, "fp")


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``most`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to, itself
    included. A null text counts as an empty one, and empty texts are linked
    like any other. Other columns of ``docs`` are not used.
    """
    return _grouped(docs, shingle, most).select("doc_id", "fp", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, most: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of every group one row
    stays, that with the smallest ``doc_id``.

    Rows are told apart by id and text. So texts that differ widely both stay,
    also if their ids are null or equal, and a row that is repeated stays once.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "digest")).alias("first")
    kept = written(_grouped(docs, shingle, most).groupBy("root").agg(first)
                   .select(F.col("first.doc_id").alias("_id"), F.col("first.digest").alias("_digest")), "kept")
    names = docs.columns
    rows = docs.select(*numbered(names), "doc_id", F.xxhash64("text").alias("_text"))
    chosen = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_digest")), "left_semi")
    return chosen.dropDuplicates(["doc_id", "_text"]).select(*restored(names))
