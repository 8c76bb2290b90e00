"""Mining hard negatives: rows of another label that are nearly as close to an
anchor as its positives are."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.neighbours import common_length, usable
from tallyloom.llm.topk import features
from tallyloom.session import written

#: Rows that codebooks are fitted on and first thresholds taken from, at most.
SAMPLE = 4096
CODES = 12
#: Rows and anchors that meet in a task, about.
ROWS, ANCHORS = 16_384, 2048


def fit_codebook(vectors: np.ndarray, codes: int = CODES, rounds: int = 8, seed: int = 42) -> np.ndarray:
    """Centres of ``vectors`` by a few rounds of k-means."""
    random = np.random.default_rng(seed)
    centres = vectors[random.permutation(len(vectors))[:codes]].copy()
    for _ in range(rounds):
        own = nearest_code(vectors, centres)
        for code in range(len(centres)):
            if (own == code).any():
                centres[code] = vectors[own == code].mean(axis=0)
    return centres


def nearest_code(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


class MultiIndex:
    """Rows by the nearest centres of both halves of their vectors.

    A cell holds the rows of one centre in the first half and one in the second.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        self.books, self.cut = books, books[0].shape[1]
        halves = vectors[:, :self.cut], vectors[:, self.cut:]
        codes = [nearest_code(half, book) for half, book in zip(halves, books)]
        self.radii = []
        for half, book, code in zip(halves, books, codes):
            radius = np.full(len(book), -np.inf)
            np.maximum.at(radius, code, np.linalg.norm(half - book[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells with rows by falling bound on their inner products with ``query``.

        A half's bound is the product with its centre plus the most that the
        radius can add. Both halves are sorted by it, and a heap walks the sums
        of the two sequences from the highest on.
        """
        bounds = []
        for half, book, radius in zip((query[:self.cut], query[self.cut:]), self.books, self.radii):
            used = np.isfinite(radius)
            bounds.append(np.where(used, book @ half + np.linalg.norm(half) * np.where(used, radius, 0), -np.inf))
        first, second = (np.argsort(-b, kind="stable") for b in bounds)
        high, low = bounds[0][first].tolist(), bounds[1][second].tolist()
        heap = [(-(high[0] + low[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if bound == math.inf:
                return
            if j + 1 < len(low):
                heapq.heappush(heap, (-(high[i] + low[j + 1]), i, j + 1))
            if not j and i + 1 < len(high):
                heapq.heappush(heap, (-(high[i + 1] + low[0]), i + 1, 0))
            cell = int(first[i]) * len(low) + int(second[j])
            rows = slice(self.starts[cell], self.starts[cell + 1])
            if rows.stop > rows.start:
                # Room for rounding, as the scores are exact.
                yield -bound + 1e-9 * abs(bound) + 1e-6, rows

    def best(self, query: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], k: int
             ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores (lowest, highest), ids and scores of the ``k``
        best rows in it that are ``allowed``, best first, ties by id.

        Ends when no cell to come can reach the k-th score of any window, or its
        lowest one while fewer are found.
        """
        found = [(np.empty(0, "i8"), np.empty(0))] * len(windows)
        least = [low for low, _ in windows]
        for bound, rows in self.cells(query):
            if bound < min(least):
                break
            scores, ids = self.vectors[rows] @ query, self.ids[rows]
            near = allowed[rows] & (scores >= min(least))
            if not near.any():
                continue
            scores, ids = scores[near], ids[near]
            for w, (_, high) in enumerate(windows):
                inside = (scores >= least[w]) & (scores <= high)
                if inside.any():
                    all_ids, all_scores = (np.concatenate(x) for x in zip(found[w], (ids[inside], scores[inside])))
                    order = np.lexsort((all_ids, -all_scores))[:k]
                    found[w] = all_ids[order], all_scores[order]
                    if len(order) == k:
                        least[w] = max(least[w], float(found[w][1][-1]))
        return found


def _windows(positives: np.ndarray, share: tuple[int, int]) -> list[tuple[float, float]]:
    """The scores that a negative may have beside each positive's, in percent."""
    return [(-(-share[0] * p // 100), share[1] * p // 100) for p in positives]


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   share: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Hard negatives of each row of ``vectors`` (``vec_id``, ``embedding``,
    ``label``) where ``anchors`` holds.

    A row's score is the inner product of its features with the anchor's; each
    feature is a component times ``scale``, rounded down. An anchor's positives
    are the ``positives`` other rows of its label with the highest scores. For
    each, the ``negatives`` best rows of other labels are returned whose score
    is between the two percentages ``share`` of the positive's: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``. Ties go
    to the smaller ``vec_id``.

    Rows with a null label, and vectors that are null or hold null or non-finite
    components take no part, nor do those of another length than most have; a
    repeated row counts once. Scores are exact while their absolute terms sum to
    less than 2**53.
    """
    fine = vectors.where(usable("embedding") & F.col("label").isNotNull())
    length = common_length(fine, "embedding")
    rows = fine.where(F.size("embedding") == length).select("vec_id", "label", "embedding").distinct()
    rows = written(rows, "labelled-vectors")
    asked = written(rows.where(anchors), "anchors")
    groups, parts = max(1, math.ceil(rows.count() / ROWS)), max(1, math.ceil(asked.count() / ANCHORS))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    known = features(np.stack(sample["embedding"]), scale) if len(sample) else np.zeros((1, max(2, length)))
    books = [fit_codebook(half) for half in np.split(known, [known.shape[1] // 2], axis=1)]
    first = MultiIndex(sample["vec_id"].to_numpy("i8"), sample["label"].to_numpy(), known[:len(sample)], books)

    def search(asking: DataFrame, k: int, windows: Callable, same: bool) -> DataFrame:
        """The ``k`` best rows of ``asking``'s windows in all groups of rows. The
        sample is searched first: what it holds is a threshold for every group."""
        def each(stored: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(stored) and len(anchors):
                index = MultiIndex(stored["vec_id"].to_numpy("i8"), stored["label"].to_numpy(),
                                   features(np.stack(stored["embedding"]), scale), books)
                for row, query in zip(anchors.itertuples(), features(np.stack(anchors["embedding"]), scale)):
                    wanted = windows(row)
                    seen, allowed = (((i.labels == row.label) == same) & (i.ids != row.vec_id) for i in (first, index))
                    ahead = [float(scores[-1]) if len(scores) == k else low
                             for (low, _), (_, scores) in zip(wanted, first.best(query, seen, wanted, k))]
                    narrowed = [(least, high) for least, (_, high) in zip(ahead, wanted)]
                    for place, (ids, scores) in enumerate(index.best(query, allowed, narrowed, k)):
                        out += [(row.vec_id, place, i, s) for i, s in zip(ids.tolist(), scores.astype("i8").tolist())]
            return pd.DataFrame(out, columns=["anchor_id", "place", "vec_id", "score"])

        def every(n: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

        here = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), every(parts).alias("part"))
        there = asking.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), every(groups).alias("group"))
        found = (here.groupBy("group", "part").cogroup(there.groupBy("group", "part"))
                 .applyInPandas(each, "anchor_id long, place int, vec_id long, score long"))
        rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id"))
        return written(found.withColumn("rank", rank).where(F.col("rank") <= k), "mined")

    closest = search(asked, positives, lambda row: [(-math.inf, math.inf)], same=True)
    given = closest.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    given = asked.join(given.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    mined = search(given.select("vec_id", "label", "embedding", F.col("positives.score").alias("scores")),
                   negatives, lambda row: _windows(row.scores, share), same=False)
    pairs = closest.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
                           F.col("score").alias("positive_score"))
    return mined.join(pairs, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
