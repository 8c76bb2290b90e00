"""Exact top-k search by inner product, skipping blocks that can't matter."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.neighbours import common_length, usable
from tallyloom.session import written

#: Documents of a block, blocks and queries of a task.
BLOCK = 256
BLOCKS = 64
QUERIES = 1024
#: Rows that give each query its first threshold, at most.
SAMPLE = 4096

_BLOCK_SCHEMA = "ids binary, features binary, highest binary, lowest binary"


def features(vectors: np.ndarray, scale: int = 1024) -> np.ndarray:
    """Whole-number features: each component times ``scale``, rounded down."""
    return np.floor(vectors.astype("f8") * scale)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in order of id, as blocks with their forward index and term bounds."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch])
        whole = len(rest) // BLOCK * BLOCK
        for at in range(0, whole, BLOCK):
            yield _block(rest.iloc[at:at + BLOCK])
        rest = rest.iloc[whole:]
    if rest is not None and len(rest):
        yield _block(rest)


def _block(rows: pd.DataFrame) -> pd.DataFrame:
    index = features(np.stack(rows["embedding"]))
    return pd.DataFrame({"ids": [rows["vec_id"].to_numpy("i8").tobytes()], "features": [index.tobytes()],
                         "highest": [index.max(axis=0).tobytes()], "lowest": [index.min(axis=0).tobytes()]})


def search_blocks(ids: list, indexes: list, highest: np.ndarray, lowest: np.ndarray, query_id: int,
                  query: np.ndarray, k: int, least: float = -math.inf) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best of all blocks for one query, best first,
    of those that score ``least`` or more.

    A block's bound sums, over all terms, the most that any of its documents
    can gain there. Blocks are scored in order of their bounds, until a bound
    is below ``least`` or the k-th score so far.
    """
    bounds = highest @ np.maximum(query, 0) + lowest @ np.minimum(query, 0)
    best, scores = np.empty(0, "i8"), np.empty(0)
    for block in np.argsort(-bounds, kind="stable"):
        if bounds[block] < (scores[-1] if len(best) == k else least):
            break
        own = indexes[block] @ query
        good = (ids[block] != query_id) & (own >= least)
        best = np.concatenate([best, ids[block][good]])
        scores = np.concatenate([scores, own[good]])
        order = np.lexsort((best, -scores))[:k]
        best, scores = best[order], scores[order]
    return best, scores


def top_k_inner_product(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) where ``queries``
    holds, the ``k`` other rows with the highest inner product of features.

    Rows are stored in blocks of neighbouring ids, with a forward index and the
    highest and lowest feature of each term. Queries meet the blocks in groups
    of bounded size; each group gives its own best, and the best of these are
    returned: ``query_id, rank, vec_id, score``, ties by ``vec_id``. A query's
    k-th score among ``SAMPLE`` rows is its threshold in every group from the
    start, so most groups have little to score.

    Vectors that are null or hold null or non-finite components take no part,
    nor do those of another length than most have; a repeated row counts once.
    Scores are exact while their absolute terms sum to less than 2**53.
    """
    length = common_length(vectors.where(usable("embedding")), "embedding")
    rows = (vectors.where(usable("embedding") & (F.size("embedding") == length))
            .select("vec_id", "embedding").distinct())
    stored = written(rows.repartitionByRange("vec_id").sortWithinPartitions("vec_id")
                     .mapInPandas(_blocks, _BLOCK_SCHEMA), "blocks")
    asked = written(rows.where(queries), "queries")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    known_ids, known = sample["vec_id"].to_numpy("i8"), features(np.stack(sample["embedding"])) if len(sample) else None
    groups, parts = math.ceil(stored.count() / BLOCKS) or 1, math.ceil(asked.count() / QUERIES) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    here = stored.select("*", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int").alias("group"),
                         every(parts).alias("part"))
    there = asked.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"),
                         every(groups).alias("group"))

    def search(blocks: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(blocks) and len(asking):
            ids = [np.frombuffer(x, "i8") for x in blocks["ids"]]
            indexes = [np.frombuffer(x, "f8").reshape(-1, length) for x in blocks["features"]]
            highest, lowest = (np.stack([np.frombuffer(x, "f8") for x in blocks[c]]) for c in ("highest", "lowest"))
            for query_id, query in zip(asking["vec_id"], features(np.stack(asking["embedding"]))):
                first = (known @ query)[known_ids != query_id]
                least = np.partition(first, -k)[-k] if len(first) >= k else -math.inf
                best, scores = search_blocks(ids, indexes, highest, lowest, query_id, query, k, least)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": best, "score": scores.astype("i8")}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="i8")

    keys = ["group", "part"]
    found = (here.groupBy(*keys).cogroup(there.groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score long").distinct())
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
