"""Two-dimensional k-means as Spark jobs.

Each round is one pass over the points: every point is assigned
to its nearest centre by a column expression, and per-cluster sums and counts
are aggregated partially in each task and merged in the shuffle. Only k
summary rows per round reach the driver; the centres go back into the next
round as literals, so the plan does not grow round by round.

Rules: Euclidean distance, a tie going to the lowest cluster id; an empty
cluster keeps its centre; centres carried between rounds are rounded to
32-bit floats; every centre may start at (1/k, 1/k).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.session import written

Centres = dict  # cluster id -> (x, y)


def f32(v: float) -> float:
    """Round a double to the nearest 32-bit float."""
    return float(np.float32(v))


def equal_start(k: int) -> Centres:
    """Every centre at (1/k, 1/k), as 32-bit floats; no centres for k = 0."""
    if k < 0:
        raise ValueError("k must not be negative")
    if k == 0:
        return {}
    return {i: (f32(1.0 / k), f32(1.0 / k)) for i in range(k)}


def usable_points(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Points with both coordinates, repeats kept."""
    return points.where(F.col(x).isNotNull() & F.col(y).isNotNull())


def nearest(centres: Centres, x: str = "x", y: str = "y") -> Column:
    """Id of the nearest centre; ties go to the lowest id."""
    cands = []
    for cid in sorted(centres):
        cx, cy = centres[cid]
        dx = F.col(x) - F.lit(float(cx))
        dy = F.col(y) - F.lit(float(cy))
        cands.append(F.struct(F.sqrt(dx * dx + dy * dy).alias("d"), F.lit(int(cid)).alias("id")))
    return F.array_min(F.array(*cands))["id"]


def assign(points: DataFrame, centres: Centres, x: str = "x", y: str = "y",
           out: str = "cluster") -> DataFrame:
    """Points with both coordinates plus ``cluster``; no centres gives no rows."""
    pts = usable_points(points, x, y)
    if not centres:
        return pts.where(F.lit(False)).withColumn(out, F.lit(None).cast("int"))
    return pts.withColumn(out, nearest(centres, x, y).cast("int"))


def partial_sums(assigned: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Per cluster: ``sum_x, sum_y, n`` and the new centre ``x = sum_x / n``,
    ``y = sum_y / n``. Sums and counts merge associatively, so the result does
    not depend on how the points are split across tasks."""
    return (assigned.groupBy("cluster")
            .agg(F.sum(x).alias("sum_x"), F.sum(y).alias("sum_y"), F.count(F.lit(1)).alias("n"))
            .select("cluster", "sum_x", "sum_y", "n",
                    (F.col("sum_x") / F.col("n")).alias("x"),
                    (F.col("sum_y") / F.col("n")).alias("y")))


def update(assigned: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Mean x and y of each non-empty cluster: ``(cluster, x, y)``."""
    return partial_sums(assigned, x, y).select("cluster", "x", "y")


class Round(NamedTuple):
    start: Centres      # centres the round started from (rounded)
    means: Centres      # unrounded means of the non-empty clusters
    sizes: dict         # cluster -> number of points
    next: Centres       # centres carried into the next round (rounded)


def run_round(points: DataFrame, centres: Centres) -> Round:
    """One assign-and-average round, collecting k summary rows."""
    rows = partial_sums(assign(points, centres)).collect()
    means = {r["cluster"]: (r["x"], r["y"]) for r in rows}
    sizes = {r["cluster"]: r["n"] for r in rows}
    nxt = {c: ((f32(means[c][0]), f32(means[c][1])) if c in means else centres[c])
           for c in centres}
    return Round(centres, means, sizes, nxt)


def prepare_points(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """The usable points, projected and written for repeated rounds.

    Every round scans these points, so they are spread over at least the
    default parallelism first (a single large input split would otherwise
    make every round a single task).
    """
    pts = usable_points(points, x, y).select(F.col(x).alias("x"), F.col(y).alias("y"))
    parallelism = pts.sparkSession.sparkContext.defaultParallelism
    if pts.rdd.getNumPartitions() < parallelism:
        pts = pts.repartition(parallelism)
    return written(pts, "points")


def lloyd(points: DataFrame, centres: Centres, rounds: int, on_round=None) -> list:
    """Run ``rounds`` rounds from ``centres``; returns the list of :class:`Round`.

    ``on_round(r, round)`` is called after each round (1-based ``r``); a job
    uses it to save the centres, and may return replacement centres (read
    back from what it saved) for the next round.
    """
    history = []
    current = dict(centres)
    for r in range(1, rounds + 1):
        rd = run_round(points, current)
        history.append(rd)
        current = rd.next
        if on_round is not None:
            replaced = on_round(r, rd)
            if replaced is not None:
                current = replaced
    return history


def until_converged(points: DataFrame, centres: Centres, max_rounds: int = 50) -> list:
    """Rounds until a round's rounded centres equal its starting centres, or
    ``max_rounds`` rounds have run."""
    history = []
    current = dict(centres)
    for _ in range(max_rounds):
        rd = run_round(points, current)
        history.append(rd)
        if rd.next == current:
            break
        current = rd.next
    return history


def final_means(points: DataFrame, last_start: Centres) -> DataFrame:
    """The last round recomputed lazily from its starting centres:
    ``(cluster, x, y)`` for each non-empty cluster, unrounded."""
    return update(assign(points, last_start))


def cluster_errors(points: DataFrame, centres: Centres) -> DataFrame:
    """Per non-empty cluster: ``n_points`` and ``sse``, the sum of squared
    distances from its points to the centre they were assigned to."""
    assigned = assign(points, centres)
    cx = F.element_at(F.create_map(*[v for c in sorted(centres)
                                     for v in (F.lit(int(c)), F.lit(float(centres[c][0])))]),
                      F.col("cluster"))
    cy = F.element_at(F.create_map(*[v for c in sorted(centres)
                                     for v in (F.lit(int(c)), F.lit(float(centres[c][1])))]),
                      F.col("cluster"))
    dx, dy = F.col("x") - cx, F.col("y") - cy
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points"),
                                           F.sum(dx * dx + dy * dy).alias("sse"))


def read_centres(spark, path: str) -> tuple[int | None, Centres]:
    """Read saved ``cluster<TAB>x,y`` lines (and the round they belong to, when
    saved with one) as 32-bit float centres."""
    df = spark.read.text(path)
    cols = df.columns
    parsed = df.select(
        F.split("value", "\t").getItem(0).cast("int").alias("cluster"),
        F.split(F.split("value", "\t").getItem(1), ",").alias("xy"),
        *([F.col("round")] if "round" in cols else []))
    rows = parsed.collect()  # one line per cluster
    rnd = max((r["round"] for r in rows), default=None) if "round" in cols else None
    centres = {r["cluster"]: (f32(float(r["xy"][0])), f32(float(r["xy"][1]))) for r in rows
               if rnd is None or r["round"] == rnd}
    return rnd, centres


def converge_k(points: DataFrame, k: int, seed: int = 7) -> tuple[Centres, dict]:
    """Lloyd rounds from k-means|| starting centres until the assignment is a
    fixed point: every centre equals the mean of its nearest points (the
    cluster sizes no longer change and no centre moves by more than 1e-9
    relative).

    Starting centres come from Spark ML's distributed k-means|| seeding. An
    empty cluster is re-seeded with the point farthest from its nearest
    centre (a distributed top-1). Fewer than ``k`` distinct points are an error.
    """
    if points.select("x", "y").distinct().limit(k).count() < k:
        raise ValueError(f"there are fewer than {k} distinct points")
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, initMode="k-means||").fit(vec)
    centres = {i: (float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())}
    while len(centres) < k:
        centres[len(centres)] = centres[0]
    sizes: dict = {}
    prev_sizes: dict = {}
    while True:
        rows = partial_sums(assign(points, centres)).collect()
        means = {r["cluster"]: (r["x"], r["y"]) for r in rows}
        sizes = {r["cluster"]: r["n"] for r in rows}
        empty = [c for c in centres if c not in means]
        if empty:
            far = (assign(points, centres)
                   .withColumn("_d", nearest_distance(centres))
                   .orderBy(F.col("_d").desc()).limit(len(empty)).collect())
            new = dict(means)
            for c, row in zip(empty, far):
                new[c] = (row["x"], row["y"])
            for c in centres:
                new.setdefault(c, centres[c])
            centres = new
            continue
        still = all(abs(means[c][i] - centres[c][i]) <= 1e-9 * max(1.0, abs(centres[c][i]))
                    for c in centres for i in (0, 1))
        centres = means
        if still and sizes == prev_sizes:
            break
        prev_sizes = sizes
    return centres, sizes


def nearest_distance(centres: Centres, x: str = "x", y: str = "y") -> Column:
    """Distance from a point to its nearest centre."""
    ds = []
    for cid in sorted(centres):
        cx, cy = centres[cid]
        dx = F.col(x) - F.lit(float(cx))
        dy = F.col(y) - F.lit(float(cy))
        ds.append(F.sqrt(dx * dx + dy * dy))
    return F.least(*ds) if len(ds) > 1 else ds[0]
