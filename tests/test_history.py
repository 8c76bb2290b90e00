"""Cut-off dates, periods, clusters, phrases and reach on small rows made up for
the tests."""

from __future__ import annotations

import os
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.operators.density import density_clusters
from tallyloom.operators.history import unbroken_periods, validity_spans, values_as_of
from tallyloom.operators.relational import lookup_join
from tallyloom.plans import history_queries as hq
from tallyloom.plans import search_queries as sq


def _day(n: int) -> datetime:
    return datetime(2024, 1, n)


def test_values_as_of_take_the_last_known_row(spark):
    log = spark.createDataFrame([
        ("a", _day(9), 9), ("a", _day(2), 2), ("a", _day(2), 3), ("a", _day(2), None),  # late and tied rows
        ("b", _day(5), 5), ("c", _day(20), 7), (None, _day(1), 1)], "k string, at timestamp_ntz, v int")
    got = values_as_of(log, "k", "at", ["v"], [_day(10), _day(5), _day(5), _day(1)]).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        (_day(5), "a", 3, _day(2)), (_day(10), "a", 9, _day(9)), (_day(5), "b", 5, _day(5)), (_day(10), "b", 5, _day(5)),
        *[(_day(n), None, 1, _day(1)) for n in (1, 5, 10)]], key=repr)
    assert values_as_of(log, "k", "at", ["v"], []).count() == values_as_of(log.limit(0), "k", "at", ["v"], [_day(1)]).count() == 0


def test_spans_follow_one_another(spark):
    log = spark.createDataFrame([("a", "old", _day(1)), ("a", None, _day(3)), ("a", "x", _day(2)), ("a", "y", _day(2)),
                                 ("a", "y", _day(2))], "k string, v string, at timestamp_ntz")
    assert sorted(map(tuple, validity_spans(log, "k", "v", "at").collect()), key=lambda r: r[2]) == [
        ("a", "old", _day(1), _day(2)), ("a", "y", _day(2), _day(3)), ("a", None, _day(3), None)]


def test_periods_end_at_gaps(spark):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 1), date(2024, 3, 3), date(2023, 12, 31), None]
    rows = unbroken_periods(spark.createDataFrame([("b", d) for d in days], "k string, d date"), "k", "d").orderBy("first_date").collect()
    assert [(r.first_date, r.last_date, r.days, r.missing_days) for r in rows] == [
        (date(2023, 12, 31), date(2023, 12, 31), 1, 58), (date(2024, 2, 28), date(2024, 3, 1), 3, 1),
        (date(2024, 3, 3), date(2024, 3, 3), 1, None)]


def _plain_clusters(points: dict, eps: float, least: int) -> dict:
    """Density clusters from all distances."""
    ids = sorted(points)
    at = np.array([points[i] for i in ids]).reshape(-1, 2)
    near = np.round(np.sqrt(((at[:, None] - at[None]) ** 2).sum(axis=2)), 9) <= eps
    core = near.sum(axis=1) >= least
    cluster = np.where(core, np.arange(len(ids)), len(ids))
    while True:
        lowest = np.where(near & core[None], cluster[None], len(ids)).min(axis=1)
        new = np.where(core, np.minimum(cluster, lowest), len(ids))
        if (new == cluster).all():
            break
        cluster = new
    joined = np.where(near & core[None], cluster[None], len(ids)).min(axis=1)
    return {i: (ids[c] if c < len(ids) else None, bool(k)) for i, c, k in zip(ids, joined, core)}


@pytest.mark.parametrize("eps, least", [(1.0, 10), (0.6, 4), (1.0, 1), (0.3, 40)])
def test_density_clusters_equal_all_distances(spark, eps, least):
    pick = np.random.default_rng(9)
    ring = np.linspace(0, 6.28, 200)
    at = np.concatenate([
        pick.normal([0, 0], 0.4, (400, 2)), pick.normal([2.4, 0], 0.4, (300, 2)),  # two crowds that nearly touch
        np.stack([8 + 4 * np.cos(ring), 4 * np.sin(ring)], axis=1), pick.uniform(-15, 15, (300, 2)),
        np.repeat([[20.0, 20.0], [21.0, 20.0], [-20.0, 0.0], [-0.0, -20.0], [0.0, -20.0]], 30, axis=0),  # copies, exactly 1 apart
        np.round(pick.uniform(-3, 3, (200, 2)))])
    points = {int(i): tuple(map(float, p)) for i, p in zip(pick.permutation(len(at)), at)}
    rows = [(i, *p) for i, p in points.items()]
    rows += rows[:50] + [(90_001, None, 1.0), (90_002, float("nan"), 1.0), (90_003, 1.0, float("inf"))]
    found = density_clusters(spark.createDataFrame(rows, "point_id long, x double, y double"), eps, least).collect()
    assert len(found) == len(points)
    assert {r.point_id: (r.cluster, r.is_core) for r in found} == _plain_clusters(points, eps, least)


def test_clusters_of_the_points_table(spark, odd):
    points = spark.read.parquet(os.path.join(odd, "points.parquet"))
    want = {r.point_id: (r.x, r.y) for r in points.collect() if r.x is not None and r.y is not None}
    found = hq.point_density_clusters_job(spark, odd).collect()
    assert {r.point_id: (r.cluster, r.is_core) for r in found} == _plain_clusters(want, 1.0, 10)


def test_reach_is_near_exact_counts_and_merges(spark, sf001, scratch):
    crawls = spark.read.parquet(os.path.join(sf001, "videos.parquet"))
    half = F.xxhash64("video_id", "crawled_at") % 2 == 0
    root = os.path.join(scratch, "reach")
    assert [hq.add_daily_reach(spark, root, crawls.where(part)) for part in (half, ~half)] == [0, 1]
    exact = {}
    for name, unit in (("day", "day"), ("month", "month"), ("year", "year")):
        for r in (crawls.groupBy("genre", F.to_date(F.date_trunc(unit, "crawled_at")).alias("d"))
                  .agg(F.count_distinct("video_id").alias("n")).collect()):
            exact[r.genre, name, r.d] = r.n
    for rows in (hq.genre_reach(spark, root).collect(), hq.genre_reach_job(spark, sf001).collect()):
        assert {(r.genre, r.period, r.start_date) for r in rows} == set(exact) and len(rows) == len(exact)
        assert all(abs(r.videos / exact[r.genre, r.period, r.start_date] - 1) <= 0.05 for r in rows)


def test_phrases_overlap_and_stay_on_their_line(spark):
    files = spark.createDataFrame([("d/a.txt", "a  a\ta a\nb a\na b\n"), ("d/b.txt", "x a b"), ("d/c.txt", "")],
                                  "file_name string, body string")
    got = sq.phrase_search(files, ["a a", " a b ", "a", "a a", "b a a"]).collect()
    want = [(n, "d/a.txt", o) for n in (0, 3) for o in (0, 2, 4)] + [(1, "d/a.txt", 13), (1, "d/b.txt", 2), (2, "d/b.txt", 2)]
    want += [(2, "d/a.txt", o) for o in (0, 2, 4, 6, 11, 13)]
    assert sorted(map(tuple, got)) == sorted(want)
    for phrases in (["a", " \t"], []):
        with pytest.raises(ValueError):
            sq.phrase_search(files, phrases)


def test_a_hot_key_of_a_shuffled_lookup_is_split(spark):
    limits = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        facts = spark.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(7).alias("code"), F.uuid().alias("u"))
        lookup = spark.range(60_000).select(F.col("id").alias("code"), F.col("id").cast("string").alias("name"))
        joined = lookup_join(facts, lookup, "code", "name", default="", strategy="shuffle")
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in limits:
            spark.conf.unset(name)
