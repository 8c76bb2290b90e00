"""Approximate nearest neighbours by a forest of random-projection trees."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import written

#: Vectors that the trees' planes are fitted on, at most.
SAMPLE = 20_000
#: Vectors of a leaf, on average, unless the sample is too small to split so far.
LEAF = 1024
#: Vectors whose own neighbours tell how many leaves a search must visit.
PROBES = 100
#: Vectors and queries that a task compares at a time, about.
BLOCK = 8192


@dataclass
class Forest:
    """Complete binary trees: node i splits to 2i + 1 and 2i + 2 by the side of
    a plane. ``planes`` is (trees, nodes, dimensions), ``cuts`` (trees, nodes)."""

    planes: np.ndarray
    cuts: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over all trees."""
        nodes = self.cuts.shape[1]
        at = np.zeros((len(self.cuts), len(vectors)), "i8")
        for tree, (planes, cuts) in enumerate(zip(self.planes, self.cuts)):
            for _ in range(int(math.log2(nodes + 1))):
                here = at[tree]
                side = np.einsum("ij,ij->i", vectors, planes[here]) > cuts[here]
                at[tree] = 2 * here + 1 + side
            at[tree] += tree * (nodes + 1) - nodes
        return at

    def search(self, vector: np.ndarray, wanted: int) -> list[int]:
        """The ``wanted`` leaves nearest to ``vector``, from one queue shared by
        all trees. Squared distances to the planes that lie between add up to
        how far a leaf is."""
        nodes = self.cuts.shape[1]
        sides = self.planes @ vector - self.cuts
        queue, found = [(0.0, tree, 0) for tree in range(len(sides))], []
        while queue and len(found) < wanted:
            far, tree, at = heapq.heappop(queue)
            while at < nodes:
                side = float(sides[tree, at])
                near = 2 * at + 1 + (side > 0)
                heapq.heappush(queue, (far + side * side, tree, 4 * at + 3 - near))
                at = near
            found.append(tree * (nodes + 1) + at - nodes)
        return found


def fit_forest(sample: np.ndarray, trees: int, depth: int, seed: int = 42) -> Forest:
    """Trees of ``depth`` levels. Each plane stands across the line between two
    random vectors of its node, where it halves the node's vectors."""
    random = np.random.default_rng(seed)
    planes = np.zeros((trees, 2 ** depth - 1, sample.shape[1]), "f4")
    cuts = np.zeros(planes.shape[:2], "f4")
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(2 ** depth - 1):
            own = members.pop(node)
            if len(own) > 1:
                a, b = sample[random.choice(own, 2, replace=False)]
                planes[tree, node] = (a - b) / (np.linalg.norm(a - b) or 1)
            along = sample[own] @ planes[tree, node]
            cuts[tree, node] = np.median(along) if len(own) else 0
            members[2 * node + 1], members[2 * node + 2] = own[along <= cuts[tree, node]], own[along > cuts[tree, node]]
    return Forest(planes, cuts)


def leaves_to_visit(forest: Forest, sample: np.ndarray, k: int, recall: float) -> int:
    """The number of leaves to visit so that the share ``recall`` of the ``k``
    nearest neighbours is found, as measured on vectors of ``sample``."""
    total, held = forest.cuts.shape[0] * (forest.cuts.shape[1] + 1), forest.leaves(sample)
    needed = []
    for at, vector in enumerate(sample[:PROBES]):
        turn = np.empty(total, "i8")
        turn[forest.search(vector, total)] = np.arange(total)
        far = ((sample - vector) ** 2).sum(axis=1)
        far[at] = np.inf
        near = np.argsort(far)[:min(k, len(sample) - 1)]
        # A neighbour is found in whichever tree its leaf comes first.
        needed += turn[held[:, near]].min(axis=0).tolist()
    return 1 + int(np.quantile(needed, recall, method="higher")) if needed else total


def usable(vector: str, zero: bool = True) -> Column:
    """Whether a vector has components, all of them finite numbers, and, unless
    ``zero``, at least one that isn't 0."""
    fine = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine if zero else fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def common_length(vectors: DataFrame, vector: str) -> int:
    """The number of components that most vectors have; 0 if there are none."""
    found = vectors.groupBy(F.size(vector).alias("n")).agg(F.count(F.lit(1)).alias("rows"))
    return (found.orderBy(F.desc("rows"), "n").first() or {"n": 0})["n"]


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, trees: int = 8,
                       recall: float = 0.97) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) where ``queries``
    holds, the ``k`` nearest of all other rows that its search finds.

    A forest is fitted on a sample of at most ``SAMPLE`` vectors, and every
    vector stands in one leaf of each tree. A query visits the leaves that are
    nearest to it, as many as the share ``recall`` of neighbours needs in the
    sample, and its exact Euclidean distance to every vector there decides.
    Returns ``query_id, rank, vec_id, score``, nearest first, ties by ``vec_id``.

    Null, zero and non-finite vectors take no part, nor do those of another
    length than most have. Copies of a vector are compared once and listed by
    the smallest ids; a repeated row counts once.
    """
    length = common_length(vectors.where(usable("embedding", False)), "embedding")
    rows = (vectors.where(usable("embedding", False) & (F.size("embedding") == length))
            .select("vec_id", "embedding").distinct())
    lane = F.pmod(F.xxhash64("vec_id"), F.lit(16))
    first = F.row_number().over(Window.partitionBy("embedding", lane).orderBy("vec_id"))
    distinct = written(
        rows.withColumn("_at", first).where(F.col("_at") <= k + 1)
        .groupBy("embedding").agg(F.slice(F.array_sort(F.collect_list("vec_id")), 1, k + 1).alias("ids")), "vectors")
    asked = written(rows.where(queries), "queries")
    count, questions = distinct.count(), asked.count()
    sample = distinct.orderBy(F.xxhash64("embedding"), "ids").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    depth = max(0, min(round(math.log2(max(1, count) / LEAF)), int(math.log2(max(1, len(sample)) / 8))))
    known = np.stack(sample).astype("f4") if count else np.zeros((0, 1), "f4")
    forest = fit_forest(known, trees, depth)
    wanted = leaves_to_visit(forest, known, k, recall)
    blocks = math.ceil(max(1, count) / 2 ** depth / BLOCK)
    parts = math.ceil(max(1, questions) * min(1, wanted / trees / 2 ** depth) / BLOCK)

    @F.pandas_udf("array<long>")
    def leaves(batch: pd.Series) -> pd.Series:
        return pd.Series(list(forest.leaves(np.stack(batch).astype("f4")).T))

    @F.pandas_udf("array<long>")
    def searched(batch: pd.Series) -> pd.Series:
        return pd.Series([forest.search(x.astype("f4"), wanted) for x in batch])

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    cells = (distinct.select("ids", "embedding", F.explode(leaves("embedding")).alias("leaf"))
             .select("*", F.pmod(F.xxhash64("ids"), F.lit(blocks)).cast("int").alias("block"), every(parts).alias("part")))
    visits = (asked.select("vec_id", "embedding", F.explode(searched("embedding")).alias("leaf"))
              .select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), every(blocks).alias("block")))

    def compare(stored: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(stored) and len(asking):
            there = np.stack(stored["embedding"]).astype("f8")
            ids, firsts = stored["ids"].to_numpy(), np.array([x[0] for x in stored["ids"]])
            for query, vector in zip(asking["vec_id"], asking["embedding"]):
                score = np.sqrt(((there - vector.astype("f8")) ** 2).sum(axis=1))
                # One more than k, as the query's own vector may be among them.
                near = np.flatnonzero(score <= np.partition(score, k)[k]) if len(score) > k else np.arange(len(score))
                out += [(query, ids[i], score[i]) for i in near[np.lexsort((firsts[near], score[near]))][:k + 1]]
        return pd.DataFrame(out, columns=["query_id", "ids", "score"])

    keys = ["leaf", "block", "part"]
    found = (cells.groupBy(*keys).cogroup(visits.groupBy(*keys))
             .applyInPandas(compare, "query_id long, ids array<long>, score double"))
    pairs = (found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
