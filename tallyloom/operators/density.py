"""Clusters of any shape: points that lie close together, by a range join."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.components import connected_components
from tallyloom.session import written

#: Offsets from a cell to the cells that points in range of its own can be in.
_AROUND = [d for d in product(range(-2, 3), repeat=2)]


def _near(eps: float, ax, ay, bx, by) -> Column:
    return F.round(F.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by)), 9) <= eps


def _neighbour_cells(offsets: list[tuple[int, int]]) -> Column:
    return F.explode(F.array(*[F.struct((F.col("cx") + dx).alias("x"), (F.col("cy") + dy).alias("y")) for dx, dy in offsets]))


def _in_range(asking: DataFrame, places: DataFrame, eps: float) -> DataFrame:
    """Every row of ``asking`` with each of ``places`` in range, whose columns
    are led by ``o``. Both have ``x, y`` and their cell, ``cx, cy``."""
    others = places.select(*[F.col(c).alias(f"o{c}") for c in places.columns])
    around = asking.withColumn("at", _neighbour_cells(_AROUND))
    return around.join(others, (F.col("at.x") == F.col("ocx")) & (F.col("at.y") == F.col("ocy"))
                       & _near(eps, F.col("x"), F.col("y"), F.col("ox"), F.col("oy"))).drop("at")


def _linked_cells(core: DataFrame, eps: float) -> DataFrame:
    """Pairs (``a``, ``b``) of cells with core places in range of each other."""
    # The outermost places in eight directions nearly always settle it.
    ends = {f"e{i}": F.max(F.struct(along.alias("far"), "x", "y")) for i, along in enumerate(
        sign * of for sign in (1, -1) for of in (F.col("x"), F.col("y"), F.col("x") + F.col("y"), F.col("x") - F.col("y")))}
    cells = written(core.groupBy("cx", "cy").agg(
        F.min("id").alias("node"), F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
        F.array(*ends.values()).alias("ends")), "core-cells")
    others = cells.select(*[F.col(c).alias(f"o{c}") for c in cells.columns])
    half = [d for d in _AROUND if d > (0, 0)]
    pairs = cells.withColumn("at", _neighbour_cells(half)).join(
        others, (F.col("at.x") == F.col("ocx")) & (F.col("at.y") == F.col("ocy")))
    gap_x = F.greatest(F.lit(0.0), F.col("ox0") - F.col("x1"), F.col("x0") - F.col("ox1"))
    gap_y = F.greatest(F.lit(0.0), F.col("oy0") - F.col("y1"), F.col("y0") - F.col("oy1"))
    sure = F.exists("ends", lambda a: F.exists("oends", lambda b: _near(eps, a["x"], a["y"], b["x"], b["y"])))
    judged = written(pairs.where(F.round(F.sqrt(gap_x * gap_x + gap_y * gap_y), 9) <= eps).select(
        F.col("node").alias("a"), F.col("onode").alias("b"), "cx", "cy", "ocx", "ocy", sure.alias("sure"),
        *[F.col(c) for c in ("x0", "x1", "y0", "y1", "ox0", "ox1", "oy0", "oy1")]), "cell-pairs")
    # For the rest, places are compared that are in range of the other cell's outline.
    open_pairs = judged.where(~F.col("sure"))

    def near_outline(cx: str, cy: str, side: str, name: str) -> DataFrame:
        dx = F.greatest(F.lit(0.0), F.col(f"{side}x0") - F.col("px"), F.col("px") - F.col(f"{side}x1"))
        dy = F.greatest(F.lit(0.0), F.col(f"{side}y0") - F.col("py"), F.col("py") - F.col(f"{side}y1"))
        points = core.select(F.col("cx").alias("pcx"), F.col("cy").alias("pcy"), F.col("x").alias("px"), F.col("y").alias("py"))
        return (open_pairs.join(points, (F.col(cx) == F.col("pcx")) & (F.col(cy) == F.col("pcy")))
                .where(F.round(F.sqrt(dx * dx + dy * dy), 9) <= eps)
                .select("a", "b", F.col("px").alias(f"{name}x"), F.col("py").alias(f"{name}y")))

    met = (near_outline("cx", "cy", "o", "l").join(near_outline("ocx", "ocy", "", "r"), ["a", "b"])
           .where(_near(eps, F.col("lx"), F.col("ly"), F.col("rx"), F.col("ry"))).select("a", "b"))
    return judged.where("sure").select("a", "b").union(met).distinct()


def density_clusters(points: DataFrame, eps: float = 1.0, min_points: int = 10) -> DataFrame:
    """``point_id, cluster, is_core`` of every point with finite ``x`` and ``y``.

    Points within ``eps`` (to 9 decimals) are neighbours, and each is its own. A
    core point has ``min_points`` neighbours or more. Core points that
    neighbours connect form a cluster, named by the smallest ``point_id`` of
    its core points; other points join the smallest cluster of their core
    neighbours, or none. Rows of one ``point_id`` are one point.

    The plane is cut into cells so small that all points of a cell are
    neighbours. A cell of ``min_points`` or more is core as a whole and needs no
    comparisons, so distances are only taken for the few points of thin cells
    and between the outlines of cells. Points at the same place are one place
    with a weight.
    """
    if not eps > 0 or min_points < 1:
        raise ValueError("eps must be above 0 and min_points at least 1")
    # The least x and y decide if rows of one id should differ.
    finite = points.where((F.abs("x") < float("inf")) & (F.abs("y") < float("inf")))
    each = written(finite.groupBy("point_id").agg(F.min(F.struct("x", "y")).alias("at"))
                   .select("point_id", (F.col("at.x") + 0.0).alias("x"), (F.col("at.y") + 0.0).alias("y")), "distinct-points")
    # A little less than the side whose diagonal is eps.
    side = eps * 0.7071067
    places = written(each.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.min("point_id").alias("id"))
                     .withColumn("cx", F.floor(F.col("x") / side)).withColumn("cy", F.floor(F.col("y") / side)), "places")
    cells = written(places.groupBy("cx", "cy").agg(F.sum("n").alias("held")), "cells")
    thin = places.join(cells.where(F.col("held") < min_points), ["cx", "cy"])
    by_range = (_in_range(thin.select("x", "y", "cx", "cy"), places, eps).groupBy("x", "y").agg(F.sum("on").alias("near"))
                .where(F.col("near") >= min_points).select("x", "y"))
    core = written(places.join(cells.where(F.col("held") >= min_points).select("cx", "cy"), ["cx", "cy"], "left_semi")
                   .select("x", "y", "cx", "cy", "id")
                   .unionByName(places.select("x", "y", "cx", "cy", "id").join(by_range, ["x", "y"], "left_semi")), "core-places")
    nodes = core.groupBy("cx", "cy").agg(F.min("id").alias("node"))
    roots = connected_components(_linked_cells(core, eps))
    named = nodes.join(roots, "node", "left").select("cx", "cy", F.coalesce("root", "node").alias("cluster"))
    clustered = written(core.join(named, ["cx", "cy"]), "clustered-places")
    others = thin.select("x", "y", "cx", "cy").join(clustered.select("x", "y"), ["x", "y"], "left_anti")
    border = _in_range(others, clustered, eps).groupBy("x", "y").agg(F.min("ocluster").alias("cluster"))
    found = written(clustered.select("x", "y", "cluster", F.lit(True).alias("core"))
                    .unionByName(border.withColumn("core", F.lit(False))), "found-places")
    return each.join(found, ["x", "y"], "left").select("point_id", "cluster", F.coalesce("core", F.lit(False)).alias("is_core"))
