"""Connected components of a graph that only the cluster can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for every
    node of ``links`` (``a``, ``b``; both long; any order, repeats allowed).

    Every node points to a parent, at first itself. In each round a node and
    its parent take the smallest grandparent among the node and its neighbours,
    so paths shorten by half and trees join at their tops; it ends when no
    parent changes, after about as many rounds as the logarithm of the longest
    path. Each round is written, so lineage stays short.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    edges = written(both.toDF("a", "b"), "edges")
    state = written(edges.select(F.col("a").alias("node")).distinct().withColumn("parent", F.col("node")), "parents")
    while True:
        up = state.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        grand = written(state.join(up, "parent"), "grandparents")
        near = (edges.join(grand.select(F.col("node").alias("b"), "grand"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("grand").alias("near")))
        least = F.least("grand", "near")
        offers = grand.join(near, "node").select(F.explode(F.array(
            F.struct("node", least.alias("offer"), F.col("parent").alias("was")),
            F.struct(F.col("parent").alias("node"), least.alias("offer"), F.lit(None).cast("long").alias("was")))))
        new = written(offers.select("col.*").groupBy("node")
                      .agg(F.min("offer").alias("parent"), F.max("was").alias("was")), "parents")
        state = new.select("node", "parent")
        if not new.where("parent <> was").head(1):
            return state.withColumnRenamed("parent", "root")
