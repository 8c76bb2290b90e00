"""k-means queries and jobs over two-dimensional points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.clustering import (
    assign, cluster_errors, converge_k, equal_start, final_means, lloyd, partial_sums,
    prepare_points, read_centres, until_converged,
)
from tallyloom.plans.inputs import load_points
from tallyloom.sources.sinks import write_key_value
from tallyloom.sources.tables import load_table

ASSIGN_CENTRES = {0: (0.0, 0.0), 1: (100.0, 0.0), 2: (0.0, 100.0), 3: (100.0, 100.0)}
STEP_CENTRES = {0: (0.0, 0.0), 1: (50.0, 50.0), 2: (100.0, 100.0)}


def _points(spark, folder):
    return load_table(spark, folder, "points")


def kmeans_assign(spark: SparkSession, folder: str, centres: dict | None = None) -> DataFrame:
    """Every point with both coordinates and the id of its nearest centre."""
    c = ASSIGN_CENTRES if centres is None else centres
    return assign(_points(spark, folder), c).select("point_id", "x", "y", "cluster")


def kmeans_partial_step(spark: SparkSession, folder: str, centres: dict | None = None) -> DataFrame:
    """One update from given centres as per-cluster sums, counts and new centres."""
    c = STEP_CENTRES if centres is None else centres
    return partial_sums(assign(_points(spark, folder), c))


def kmeans_rounds(points: DataFrame, k: int = 2, rounds: int = 3, start: dict | None = None) -> DataFrame:
    """Lloyd's algorithm for a fixed number of rounds from equal starting
    centres; the last round's means of its non-empty clusters."""
    pts = prepare_points(points)
    centres = equal_start(k) if start is None else start
    history = lloyd(pts, centres, rounds - 1)
    last_start = history[-1].next if history else centres
    return final_means(pts, last_start)


def kmeans_job(spark: SparkSession, folder: str) -> DataFrame:
    """k = 2, three rounds from equal starting centres."""
    return kmeans_rounds(_points(spark, folder), 2, 3)


def kmeans_single_round_job(spark: SparkSession, folder: str) -> DataFrame:
    """One round from mergeable partial sums, k = 2 centres at (0.5, 0.5)."""
    return kmeans_rounds(_points(spark, folder), 2, 1, start={0: (0.5, 0.5), 1: (0.5, 0.5)})


def _centre_lines(df: DataFrame, round_no: int) -> DataFrame:
    return df.select(F.col("cluster").cast("string").alias("k"),
                     F.concat_ws(",", F.col("x").cast("string"), F.col("y").cast("string")).alias("v"),
                     F.lit(round_no).alias("round"))


def save_round(spark: SparkSession, output_path: str, round_no: int, means: DataFrame) -> None:
    """Save a round's centres as ``cluster<TAB>x,y`` lines under
    ``<output>/centres/round=<n>``.

    The first round replaces an earlier run's output. Later ones leave the
    rounds before them in place, so a run that fails can go on from the last
    round that was saved.
    """
    lines = _centre_lines(means, round_no).select(F.concat_ws("\t", "k", "v").alias("value"), "round").coalesce(1)
    if round_no == 1:
        lines.write.mode("overwrite").partitionBy("round").text(f"{output_path}/centres")
    else:
        lines.drop("round").write.mode("overwrite").text(f"{output_path}/centres/round={round_no}")


def run_kmeans_job(spark: SparkSession, input_path: str, output_path: str, k: int = 2,
                   rounds: int = 3, stop_after: int | None = None, resume: bool = False) -> DataFrame:
    """Lloyd rounds writing each round's centres; each round starts from the
    centres read back from the previous round's output.

    With ``resume`` the job reads the centres saved by the last completed
    round, lays them over the equal starting centres and runs the remaining
    rounds; if none remain, it returns the saved centres. ``stop_after`` ends
    the run early after that round.
    """
    pts = prepare_points(load_points(spark, input_path))
    centres = equal_start(k)
    first = 1
    if resume:
        done, saved = read_centres(spark, f"{output_path}/centres")
        centres.update(saved)
        first = (done or 0) + 1
    last = rounds if stop_after is None else min(stop_after, rounds)
    result = None
    for r in range(first, last + 1):
        result = final_means(pts, centres)
        save_round(spark, output_path, r, result)
        _, saved = read_centres(spark, f"{output_path}/centres")
        centres = {c: saved.get(c, centres[c]) for c in centres}
    if result is None:
        return spark.createDataFrame([(c, *map(float, xy)) for c, xy in sorted(centres.items())],
                                     "cluster int, x double, y double")
    return result


def run_kmeans_single_round_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write one round's ``cluster<TAB>x,y`` lines, replacing earlier output."""
    pts = prepare_points(load_points(spark, input_path))
    r = partial_sums(assign(pts, {0: (0.5, 0.5), 1: (0.5, 0.5)})).select("cluster", "x", "y")
    write_key_value(r, output_path, "cluster", F.concat_ws(",", F.col("x").cast("string"),
                                                           F.col("y").cast("string")))
    return r


def kmeans_until_converged(spark: SparkSession, folder: str, k: int = 2,
                           max_rounds: int = 50) -> DataFrame:
    """Rounds from equal starting centres until the rounded centres stop
    moving (at most ``max_rounds``), with the number of rounds run."""
    pts = prepare_points(_points(spark, folder))
    history = until_converged(pts, equal_start(k), max_rounds)
    return final_means(pts, history[-1].start).withColumn("rounds", F.lit(len(history)).cast("int"))


def kmeans_k_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """k clusters whose centres are the means of their nearest points."""
    pts = prepare_points(_points(spark, folder))
    centres, _ = converge_k(pts, k)
    return partial_sums(assign(pts, centres)).select("cluster", "x", "y", "n")


def kmeans_cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and squared error of the clusters of round 3 of the k = 2 job."""
    pts = prepare_points(_points(spark, folder))
    history = lloyd(pts, equal_start(2), 2)
    return cluster_errors(pts, history[-1].next)
