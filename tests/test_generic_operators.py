"""Generic readers and sorts on small built rows, odd rows included."""

from __future__ import annotations

import os

from tallyloom.operators.ranking import secondary_sort, sort_by_key, sorted_within_groups
from tallyloom.sources.feeds import drop_short_records, read_delimited
from tallyloom.sources.lines import read_lines
from tests.helpers import write_files

from pyspark.sql import functions as F


def _records(spark, lines):
    return spark.createDataFrame([(i, ln) for i, ln in enumerate(lines)], "line_no bigint, record string")


def test_read_delimited_tokens_and_quarantine(spark):
    recs = _records(spark, ["e1|d1|3500000|x", " e3 |d2| 4000000 |y|extra", "e4||5000000|z", "", "e5|d|12x|w"])
    cols = [("emp_id", "string"), ("dept_id", "string"), ("salary", "int"), ("emp_info", "string")]
    p = read_delimited(recs, cols, "|", "tokens", trim=True)
    assert [tuple(r) for r in p.accepted.orderBy("line_no").collect()] == [
        (0, "e1", "d1", 3500000, "x"), (1, "e3", "d2", 4000000, "y")]
    assert {(r.line_no, r.reason) for r in p.quarantined.collect()} == {(2, "short"), (3, "short"),
                                                                        (4, "bad_number")}


def test_read_delimited_split_keeps_empty_fields(spark):
    recs = _records(spark, ["B1,1/1/2015,,5", "B1,1/1/2015,3,5,,", "B1,,3,5"])
    cols = [("base", "string"), ("date", "string"), ("v", "int"), ("t", "int")]
    p = read_delimited(recs, cols, ",", "split")
    assert [tuple(r) for r in p.accepted.orderBy("line_no").collect()] == [
        (1, "B1", "1/1/2015", 3, 5), (2, "B1", "", 3, 5)]
    assert [r.reason for r in p.quarantined.collect()] == ["bad_number"]


def test_drop_short_records(spark):
    recs = _records(spark, ["0,0", "7", "", "1,,"])
    assert [r.line_no for r in drop_short_records(recs, ",", 2).collect()] == [0]
    assert [r.line_no for r in drop_short_records(recs, ",", 1, mode="split").collect()] == [0, 1, 2, 3]


def test_read_lines_from_a_folder(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"a.txt": "to be\r\nto  go\n", "sub/b.txt": "x"})
    rows = read_lines(spark, src, with_offsets=True).orderBy("file_name", "line_no").collect()
    assert [(os.path.basename(r.file_name), r.line_no, r.offset, r.line) for r in rows] == [
        ("a.txt", 0, 0, "to be"), ("a.txt", 1, 7, "to  go"), ("b.txt", 0, 0, "x")]


def test_sort_by_text_key_and_secondary_sort(spark):
    df = spark.createDataFrame([(2, 0, 1), (10, 0, 1), (1, 2, 5), (1, 10, 4), (1, 10, None)],
                               "r int, c int, v int")
    assert [(r.r, r.c) for r in sort_by_key(df, ["r", "c"]).collect()] == [(1, 10), (1, 10), (1, 2),
                                                                          (10, 0), (2, 0)]
    got = {r.r: [tuple(x) for x in r["values"]] for r in secondary_sort(df, "r", "c", "v").collect()}
    assert got[1] == [(2, 5), (10, None), (10, 4)]
    parts = sorted_within_groups(df, "r", ["c"]).collect()
    assert sorted((r.r, r.c) for r in parts) == sorted((r.r, r.c) for r in df.collect())


def _python_lines(body: bytes):
    """Lines, byte offsets and CR handling of one file, computed directly."""
    out, pos = [], 0
    text = body
    while pos < len(text):
        end = text.find(b"\n", pos)
        if end < 0:
            out.append((pos, text[pos:].decode("utf-8")))
            break
        piece = text[pos:end]
        if piece.endswith(b"\r"):
            piece = piece[:-1]
        out.append((pos, piece.decode("utf-8")))
        pos = end + 1
    return out


def test_split_reader_numbers_lines_across_many_splits(spark, scratch):
    # Made-up text with CRLF, blank, non-ASCII and long lines.
    files = {
        "a.txt": "first line\r\nsecond é line\n\n" + "x" * 300 + "\nend\r",
        "dir/b.txt": "".join(f"line {i} ünï\n" for i in range(200)),
        "c.txt": "",
        "d.txt": "one\r\r\ntwo",
    }
    src = write_files(os.path.join(scratch, "in"), files)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        rows = read_lines(spark, src, with_offsets=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(os.path.relpath(r.file_name.replace("file:", ""), src), r.line_no, r.offset, r.line) for r in rows}
    want = {(name, i, off, line) for name, text in files.items()
            for i, (off, line) in enumerate(_python_lines(text.encode("utf-8")))}
    assert got == want


def test_broadcast_guard_checks_rows_and_bytes(spark):
    from tallyloom.operators.relational import size_checked_broadcast
    small = spark.createDataFrame([("K", "kitchen")], "k string, d string")
    wide = spark.createDataFrame([("K", "x" * 5000), ("M", "y" * 5000)], "k string, d string")
    assert size_checked_broadcast(small, max_rows=10)[1] is True
    assert size_checked_broadcast(wide, max_rows=10, max_bytes=4000)[1] is False
    assert size_checked_broadcast(wide, max_rows=1)[1] is False


def test_top_k_breaks_ties_and_ranks_from_one(spark):
    from tallyloom.operators import ranking
    df = spark.range(0, 500).select((F.col("id") % 37).alias("score"), F.col("id").alias("key"))
    got = [tuple(r) for r in ranking.top_k(df, 20, [F.col("score").desc(), F.col("key").asc()]).orderBy("rank").collect()]
    want = sorted(((i % 37, i) for i in range(500)), key=lambda x: (-x[0], x[1]))[:20]
    assert got == [(*x, n) for n, x in enumerate(want, 1)]


def test_union_all_and_select_project_keep_duplicates(spark):
    from pyspark.sql import functions as F

    from tallyloom.operators.relational import select_project, union_all
    a = spark.createDataFrame([("e1", 3_500_000), ("e1", 3_500_000)], "emp_id string, salary int")
    b = spark.createDataFrame([(3_499_999, "e2")], "salary int, emp_id string")
    u = union_all(a, b)
    assert u.count() == 3
    kept = select_project(u, F.col("salary") >= 3_500_000, ["emp_id"]).collect()
    assert [r.emp_id for r in kept] == ["e1", "e1"]


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    from tallyloom.session import checkpoint_root, scratch_folder
    root = checkpoint_root(spark)
    a, b = scratch_folder(spark, "x"), scratch_folder(spark, "x")
    assert a.startswith(root + "/x-") and a != b
