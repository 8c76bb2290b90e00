"""Iterative and approximate queries against brute-force NumPy/Python
versions, and the merge rules of stored tables."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from tallyloom.operators.clustering import equal_start, f32
from tallyloom.operators.matrix import matrix_multiply
from tallyloom.plans import kmeans_queries as kq
from tallyloom.plans import table_queries as tq
from tallyloom.plans import text_queries as xq


def _points(spark, folder):
    pts = spark.read.parquet(os.path.join(folder, "points.parquet")).where("x IS NOT NULL AND y IS NOT NULL")
    return np.array([(r.x, r.y) for r in pts.select("x", "y").collect()])


def _assign_np(p, centres):
    ids = sorted(centres)
    c = np.array([centres[i] for i in ids])
    d = np.sqrt(((p[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
    return np.array(ids)[np.argmin(d, axis=1)]


def lloyd_np(p, centres, max_rounds, stop_when_still):
    rounds = 0
    for _ in range(max_rounds):
        rounds += 1
        a = _assign_np(p, centres)
        means = {c: tuple(p[a == c].mean(axis=0)) for c in centres if (a == c).any()}
        nxt = {c: (f32(means[c][0]), f32(means[c][1])) if c in means else centres[c] for c in centres}
        if stop_when_still and nxt == centres:
            return means, rounds
        centres = nxt
    return means, rounds


def test_until_converged_matches_numpy(spark, sf001):
    p = _points(spark, sf001)
    want, rounds = lloyd_np(p, equal_start(2), 50, True)
    got = kq.kmeans_until_converged(spark, sf001).collect()
    assert {r.rounds for r in got} == {rounds}
    assert {r.cluster: pytest.approx((r.x, r.y), rel=1e-9) for r in got} == want


def test_k_clusters_is_a_fixed_point(spark, sf001):
    p = _points(spark, sf001)
    got = kq.kmeans_k_clusters(spark, sf001).collect()
    centres = {r.cluster: (r.x, r.y) for r in got}
    assert sorted(centres) == list(range(8))
    a = _assign_np(p, centres)
    for r in got:
        assert r.n >= 1 and r.n == (a == r.cluster).sum()
        mx, my = p[a == r.cluster].mean(axis=0)
        assert r.x == pytest.approx(mx, rel=1e-6, abs=1e-9) and r.y == pytest.approx(my, rel=1e-6, abs=1e-9)
    assert sum(r.n for r in got) == len(p)


def test_partial_step_does_not_depend_on_partitioning(spark, sf001):
    a = kq.kmeans_partial_step(spark, sf001).orderBy("cluster").collect()
    pts = spark.read.parquet(os.path.join(sf001, "points.parquet")).repartition(13)
    from tallyloom.operators.clustering import assign, partial_sums
    b = partial_sums(assign(pts, kq.STEP_CENTRES)).orderBy("cluster").collect()
    assert [(r.cluster, r.n) for r in a] == [(r.cluster, r.n) for r in b]
    for x, y in zip(a, b):
        assert x.sum_x == pytest.approx(y.sum_x, rel=1e-12) and x.y == pytest.approx(y.y, rel=1e-12)


def test_matrix_product_equals_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(-5, 6, size=(7, 5))
    b = rng.integers(-5, 6, size=(5, 4))
    cells = lambda m: [(int(i), int(j), int(m[i, j])) for i in range(m.shape[0]) for j in range(m.shape[1])]
    schema = "row_id int, col_id int, value int"
    got = matrix_multiply(spark.createDataFrame(cells(a), schema), spark.createDataFrame(cells(b), schema))
    c = np.zeros((7, 4), dtype=np.int64)
    for r in got.collect():
        c[r.row_id, r.col_id] = r.value
    assert (c == a @ b).all() and got.count() == 28


def test_frequent_words_bounds(spark, sf001):
    files = spark.read.parquet(os.path.join(sf001, "text_files.parquet")).collect()
    import re
    counts = Counter(w for f in files for w in re.findall(r"[^ \t\n\r\f]+", f.body))
    n = sum(counts.values())
    got = {r.word: r.est_count for r in xq.approx_top_words(spark, sf001).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[w] >= (0.001 - 0.0001) * n and abs(got[w] - counts[w]) <= 0.0001 * n for w in got)


def test_distinct_words_per_file(spark, sf001):
    import re
    files = spark.read.parquet(os.path.join(sf001, "text_files.parquet")).collect()
    want = {f.file_name: len(set(re.findall(r"[^ \t\n\r\f]+", f.body))) for f in files}
    got = {r.file_name: r.distinct_words for r in xq.approx_distinct_words(spark, sf001).collect()}
    assert got == want


def test_code_merges_are_order_free_and_idempotent(spark, sf001, scratch):
    log = spark.read.parquet(os.path.join(sf001, "product_codes.parquet"))
    want = sorted(tq.product_code_upsert_job(spark, sf001).collect())
    batches = log.randomSplit([1.0, 1.0, 1.0], seed=5)
    for order in ([0, 1, 2], [2, 0, 1, 0]):
        root = os.path.join(scratch, "t" + "".join(map(str, order)))
        for i in order:
            tq.apply_code_revisions(spark, root, batches[i])
        assert sorted(tq.read_code_table(spark, root).collect()) == want


def test_late_crawl_never_replaces_a_newer_one(spark, scratch):
    cols = ", ".join(f"{c} {t}" for c, t in [
        ("video_id", "string"), ("uploader", "string"), ("age_days", "int"), ("genre", "string"),
        ("length_s", "int"), ("views", "bigint"), ("rating", "double"), ("ratings", "int"),
        ("comments", "int"), ("crawled_at", "timestamp_ntz")])
    import datetime as dt
    newer = [("v1", "u", 1, "Music", 10, 500, 4.0, 3, 1, dt.datetime(2020, 1, 2))]
    late = [("v1", "u", 1, "Music", 10, 100, 2.0, 3, 1, dt.datetime(2020, 1, 1))]
    root = os.path.join(scratch, "snap")
    tq.apply_video_crawls(spark, root, spark.createDataFrame(newer, cols))
    tq.apply_video_crawls(spark, root, spark.createDataFrame(late, cols))
    tq.apply_video_crawls(spark, root, spark.createDataFrame(newer, cols))
    rows = tq.read_video_table(spark, root).collect()
    assert len(rows) == 1 and rows[0].views == 500
    assert tq.video_table(spark, root).batch_ids() == [0, 1, 2]


def test_code_table_prefers_a_description_on_ties(spark, scratch):
    import datetime as dt
    t = dt.datetime(2021, 5, 5)
    rows = [("C1", None, t), ("C1", "alpha", t), ("C2", "x", t), ("C2", "y", dt.datetime(2020, 1, 1))]
    df = spark.createDataFrame(rows, "product_code string, product_desc string, revised_at timestamp_ntz")
    root = os.path.join(scratch, "codes")
    tq.apply_code_revisions(spark, root, df)
    assert {r.product_code: r.product_desc for r in tq.read_code_table(spark, root).collect()} == {"C1": "alpha", "C2": "x"}


def test_unfinished_snapshot_is_not_read(spark, scratch):
    import datetime as dt
    root = os.path.join(scratch, "codes")
    for i, desc in enumerate(["one", "two", "three"]):
        rows = [("C1", desc, dt.datetime(2021, 5, 5 + i))]
        df = spark.createDataFrame(rows, "product_code string, product_desc string, revised_at timestamp_ntz")
        tq.apply_code_revisions(spark, root, df)
    os.remove(os.path.join(root, "batch=2", "_SUCCESS"))
    assert tq.code_table(spark, root).batch_ids() == [0, 1]
    assert [r.product_desc for r in tq.read_code_table(spark, root).collect()] == ["two"]


def test_matrix_addition_commutes(spark, sf001):
    from tallyloom.operators.matrix import cells_of, matrix_add
    cells = spark.read.parquet(os.path.join(sf001, "matrix_cells.parquet"))
    ab = sorted(matrix_add(cells_of(cells, "a"), cells_of(cells, "c")).collect())
    ba = sorted(matrix_add(cells_of(cells, "c"), cells_of(cells, "a")).collect())
    assert ab == ba


def test_partial_sum_round_equals_one_lloyd_round(spark, sf001):
    from tallyloom.operators.clustering import assign, lloyd, partial_sums, prepare_points
    pts = prepare_points(spark.read.parquet(os.path.join(sf001, "points.parquet")))
    one = lloyd(pts, kq.STEP_CENTRES, 1)[0].means
    step = {r.cluster: (r.x, r.y) for r in partial_sums(assign(pts, kq.STEP_CENTRES)).collect()}
    assert step.keys() == one.keys()
    for c in step:
        assert step[c] == pytest.approx(one[c], rel=1e-12)


def test_reduce_side_and_map_side_lookups_agree_on_unique_keys(spark):
    from tallyloom.operators.relational import lookup_join
    facts = spark.createDataFrame([(i, f"K{i % 7}") for i in range(50)] + [(99, None)],
                                  "product_id int, product_code string")
    dim = spark.createDataFrame([(f"K{i}", f"d{i}") for i in range(5)], "product_code string, product_desc string")
    j5 = lookup_join(facts, dim, "product_code", "product_desc", default="", strategy="shuffle").collect()
    j6 = lookup_join(facts, dim, "product_code", "product_desc", strategy="broadcast").collect()
    assert len(j5) == len(j6) == 51
    assert sorted((r.product_id, r.product_desc or "") for r in j5) == \
        sorted((r.product_id, r.product_desc or "") for r in j6)


def test_word_counts_do_not_depend_on_input_partitioning(spark, sf001):
    from tallyloom.operators.text import space_split_word_count, word_document_frequency
    files = spark.read.parquet(os.path.join(sf001, "text_files.parquet"))
    for op in (space_split_word_count, word_document_frequency):
        assert sorted(op(files).collect()) == sorted(op(files.repartition(7)).collect())


def test_zero_centres_assign_nothing(spark, sf001):
    from tallyloom.operators.clustering import equal_start
    assert equal_start(0) == {}
    pts = spark.read.parquet(os.path.join(sf001, "points.parquet"))
    assert kq.kmeans_rounds(pts, k=0, rounds=3).count() == 0
    assert kq.kmeans_assign(spark, sf001, centres={}).count() == 0
