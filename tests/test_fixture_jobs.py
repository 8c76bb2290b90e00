"""The batch jobs on small hand-made inputs with known answers, from raw
text files to text output."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyloom.plans import feed_queries as fq
from tallyloom.plans import kmeans_queries as kq
from tallyloom.plans import matrix_queries as mq
from tallyloom.plans import report_queries as rq
from tallyloom.plans import table_queries as tq
from tallyloom.plans import text_queries as xq
from tests.helpers import read_output_lines, write_files

MOVIES = ("1::Alpha (1995)::Animation|Comedy\n2::Beta (1996)::Comedy||Drama\n"
          "3::Gamma::The Sequel (1997)::Drama\n4::Too short\n")
TRIPS = "B01,1/1/2015,10,100\nB01,1/8/2015,20,200\nB01,1/13/2015,5,50\nB02,2/1/2015,7,70\nB02,n/a,1,2\n"
VIDEOS = ("v1|u1|10|Music|200|4.0\nv2|u2|11|Music|100|5.0\nv3|u3|12|Comedy|50|3.0\n"
          "v4|u4|13|Sports|70|3.0\nv5|u5|14|News|90|2.0\n")
EMPLOYEES = ("e1|d1|3500000|at the threshold\ne2|d1|3499999|just below\n"
             " e3 |d2| 4000000 |padded|extra\ne4||5000000|only three tokens\n")


def test_genre_count_job_takes_the_last_field(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"batch00/movies.dat": MOVIES})
    out = os.path.join(scratch, "out")
    fq.run_genre_count_job(spark, src, out)
    assert sorted(read_output_lines(out)) == ["Animation\t1", "Comedy\t2", "Drama\t2"]
    fq.run_genre_count_job(spark, src, out)  # replaces earlier output
    assert len(read_output_lines(out)) == 3


def test_genre_count_by_position_quarantines_short_lines(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"batch00/movies.dat": MOVIES})
    out = os.path.join(scratch, "out")
    fq.run_genre_count_by_position_job(spark, src, out)
    assert sorted(read_output_lines(out)) == ["Animation 1", "Comedy 2", "Drama 1", "The Sequel (1997) 1"]
    q = spark.read.parquet(out + "_quarantine").collect()
    assert [(r.line_no, r.reason) for r in q] == [(3, "short")]
    with pytest.raises(AnalysisException):
        fq.run_genre_count_by_position_job(spark, src, out)


def test_weekday_trips_day_first(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"batch00/trips.csv": TRIPS})
    out = os.path.join(scratch, "out")
    fq.run_weekday_trips_dmy_job(spark, src, out)
    assert sorted(read_output_lines(out)) == [
        "B01,FRI\t50,5", "B01,SAT\t200,20", "B01,THR\t100,10", "B02,\t2,1", "B02,FRI\t70,7"]


def test_weekday_trips_month_first(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"batch00/trips.csv": TRIPS.replace("\n", "\r\n")})
    out = os.path.join(scratch, "out")
    fq.run_weekday_trips_mdy_job(spark, src, out)
    assert sorted(read_output_lines(out)) == [
        "(B01,THR,300,30)", "(B01,TUE,50,5)", "(B02,,2,1)", "(B02,SUN,70,7)"]


def test_top_genres_written_lowest_first(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"batch00/videos.txt": VIDEOS})
    out = os.path.join(scratch, "out")
    fq.run_top_genres_by_rating_job(spark, src, out, k=2)
    assert read_output_lines(out) == ["Comedy\t3.0", "Music\t4.5"]
    assert fq.run_top_genres_by_rating_job(spark, src, out, k=10).count() == 4
    with pytest.raises(ValueError):
        fq.run_top_genres_by_rating_job(spark, src, out, k=0)


def test_salary_selection_keeps_the_threshold(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"batch00/employees.txt": EMPLOYEES})
    out = os.path.join(scratch, "out")
    fq.run_salary_selection_job(spark, src, out)
    assert sorted(read_output_lines(out)) == ["e1|3500000\t", "e3|4000000\t"]


RELATIONS = {"batch00/relation_a.txt": "1|100|K\n2|200|K\n3|300|M\n4|400|Z\n",
             "batch00/relation_b.txt": "K|kitchen\nM|music\nM|media\nT|toys\n"}


def test_reduce_side_join_gives_blank_on_a_miss(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), RELATIONS)
    out = os.path.join(scratch, "out")
    fq.run_product_desc_join_job(spark, src, out)
    assert sorted(read_output_lines(out)) == ["1\t100 kitchen", "2\t200 kitchen", "3\t300 media", "4\t400 "]


def test_map_side_lookup_prints_null_and_sorts(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), RELATIONS)
    out = os.path.join(scratch, "out")
    fq.run_product_desc_lookup_job(spark, src, src, out)
    assert read_output_lines(out) == ["1\t100,kitchen", "2\t200,kitchen", "3\t300,media", "4\t400,null"]


def test_relation_joins_write_four_outputs(spark, scratch):
    prods = spark.createDataFrame([(1, 100, "K"), (2, 200, "K"), (3, 300, "M"), (4, 400, "Z")],
                                  "product_id bigint, product_price int, product_code string")
    codes = spark.createDataFrame([("K", "kitchen"), ("M", "music"), ("M", "media"), ("T", "toys")],
                                  "product_code string, product_desc string").selectExpr(
        "*", "timestamp_ntz'2020-01-01 00:00:00' AS revised_at")
    p_path, c_path = os.path.join(scratch, "p"), os.path.join(scratch, "c")
    prods.write.parquet(p_path)
    codes.write.parquet(c_path)
    prefix = os.path.join(scratch, "joined")
    tq.run_relation_joins_job(spark, p_path, c_path, prefix)
    counts = {s: len(read_output_lines(prefix + s)) for s in tq.JOIN_SUFFIXES.values()}
    assert counts == {"_join": 4, "_leftOuterJoin": 5, "_rightOuterJoin": 5, "_fullOuterJoin": 6}
    with pytest.raises(FileExistsError):
        tq.run_relation_joins_job(spark, p_path, c_path, prefix)


MATRIX_A = "0 0 1\n0 1 2\n1 0 3\n1 1 4\n"
MATRIX_B = "0 0 5\n0 1 6\n1 0 7\n1 1 8\n"


def _cells(spark, **m):
    rows = [(name, r, c, v) for name, text in m.items()
            for r, c, v in (map(int, ln.split()) for ln in text.splitlines())]
    return spark.createDataFrame(rows, "matrix_name string, row_id int, col_id int, value int")


def test_matrix_sum_and_text_order(spark, scratch):
    cells = _cells(spark, a=MATRIX_A + "2 0 1\n10 0 1\n", b=MATRIX_B)
    path = os.path.join(scratch, "cells.parquet")
    cells.write.parquet(path)
    out = os.path.join(scratch, "out")
    mq.run_matrix_sum_job(spark, path, out)
    assert read_output_lines(out) == ["0,0\t6", "0,1\t8", "1,0\t10", "1,1\t12", "10,0\t1", "2,0\t1"]


def test_matrix_add_passes_one_sided_cells(spark, scratch):
    a = write_files(os.path.join(scratch, "a"), {"matrix_a.txt": MATRIX_A + "5 5 9\n"})
    b = write_files(os.path.join(scratch, "b"), {"matrix_b.txt": MATRIX_B})
    out = os.path.join(scratch, "out")
    mq.run_matrix_add_job(spark, a, b, out)
    assert sorted(read_output_lines(out)) == ["(0,0,6)", "(0,1,8)", "(1,0,10)", "(1,1,12)", "(5,5,9)"]


def test_matrix_multiply_dense_and_sparse(spark, scratch):
    path = os.path.join(scratch, "cells.parquet")
    _cells(spark, a=MATRIX_A, b=MATRIX_B).write.parquet(path)
    out = os.path.join(scratch, "out")
    mq.run_matrix_multiply_job(spark, path, out)
    assert sorted(read_output_lines(out)) == ["0 0\t19", "0 1\t22", "1 0\t43", "1 1\t50"]
    sparse = os.path.join(scratch, "sparse.parquet")
    _cells(spark, a=MATRIX_A, b=MATRIX_B.replace("0 0 5\n", "")).write.parquet(sparse)
    r = {(x.row_id, x.col_id): x.value for x in
         mq.run_matrix_multiply_job(spark, sparse, os.path.join(scratch, "o2")).collect()}
    assert r[(0, 0)] == 14


def test_matrix_multiply_tells_raw_files_by_name(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"matrix_a.txt": MATRIX_A, "matrix_b.txt": MATRIX_B, "notes.txt": "0 0 7\n"})
    out = os.path.join(scratch, "out")
    mq.run_matrix_multiply_job(spark, src, out)
    assert sorted(read_output_lines(out)) == ["0 0\t19", "0 1\t22", "1 0\t43", "1 1\t50"]


POINTS = "0,0\n1,1\n9,9\n10,10\n7\n"


def test_kmeans_job_rounds_and_resume(spark, scratch):
    src = write_files(os.path.join(scratch, "pts"), {"points.txt": POINTS})
    out = os.path.join(scratch, "out")
    kq.run_kmeans_job(spark, src, out, k=2, rounds=1)
    assert sorted(read_output_lines(os.path.join(out, "centres", "round=1"))) == ["0\t5.0,5.0"]
    full = os.path.join(scratch, "full")
    r = {x.cluster: (x.x, x.y) for x in kq.run_kmeans_job(spark, src, full, k=2, rounds=3).collect()}
    assert r == {0: (9.5, 9.5), 1: (0.5, 0.5)}
    part = os.path.join(scratch, "part")
    kq.run_kmeans_job(spark, src, part, k=2, rounds=3, stop_after=1)
    resumed = {x.cluster: (x.x, x.y) for x in kq.run_kmeans_job(spark, src, part, k=2, rounds=3,
                                                                  resume=True).collect()}
    assert resumed == r


def test_kmeans_goes_on_after_a_failed_round(spark, scratch, monkeypatch):
    src = write_files(os.path.join(scratch, "pts"), {"points.txt": POINTS})
    out = os.path.join(scratch, "out")
    save = kq.save_round

    def failing(spark, path, number, means):
        if number == 2:
            means = means.withColumn("x", F.raise_error(F.lit("lost")).cast("double"))
        save(spark, path, number, means)

    monkeypatch.setattr(kq, "save_round", failing)
    with pytest.raises(Exception, match="lost"):
        kq.run_kmeans_job(spark, src, out, k=2, rounds=3)
    monkeypatch.undo()
    for _ in range(2):  # the second call finds a finished run
        got = {x.cluster: (x.x, x.y) for x in kq.run_kmeans_job(spark, src, out, k=2, rounds=3, resume=True).collect()}
        assert got == {0: (9.5, 9.5), 1: (0.5, 0.5)}


def test_single_round_job(spark, scratch):
    src = write_files(os.path.join(scratch, "pts"), {"points.txt": POINTS})
    out = os.path.join(scratch, "out")
    kq.run_kmeans_single_round_job(spark, src, out)
    assert read_output_lines(out) == ["0\t5.0,5.0"]


TEXT = {"docs/a.txt": "to be\nto  go\n", "docs/b.txt": "é be \n\n"}


def test_word_count_job_counts_empty_words(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), TEXT)
    out = os.path.join(scratch, "out")
    xq.run_word_count_job(spark, src, out)
    assert sorted(read_output_lines(out)) == [" 2", "be 2", "go 1", "to 2", "é 1"]
    with pytest.raises(AnalysisException):
        xq.run_word_count_job(spark, src, out)


def test_inverted_index_job_postings(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), TEXT)
    out = os.path.join(scratch, "out")
    xq.run_inverted_index_job(spark, src, out)
    assert sorted(read_output_lines(out)) == [
        "be\ta.txt:3 b.txt:2 ", "go\ta.txt:9 ", "to\ta.txt:0 a.txt:6 ", "é\tb.txt:0 "]
    spaced = os.path.join(scratch, "spaced")
    xq.run_inverted_index_job(spark, src, spaced, sep=" : ")
    assert "go\ta.txt : 9 " in read_output_lines(spaced)


def test_feed_ingest_job_writes_every_kind(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {
        "batch00/movies.dat": MOVIES, "batch00/trips.csv": "base_number,date,active_vehicles,trips\n" + TRIPS,
        "batch00/videos.txt": VIDEOS, "batch00/employees.txt": EMPLOYEES, "batch00/notes.md": "a note\n", **RELATIONS})
    out = os.path.join(scratch, "out")
    summary = {(r.kind, r.status, r.reason): r.n for r in fq.run_feed_ingest_job(spark, src, out).collect()}
    assert summary[("trips", "quarantined", "bad_number")] == 1
    assert summary[("trips", "accepted", None)] == 5
    assert summary[("movies", "quarantined", "short")] == 1
    assert summary[("videos", "quarantined", "short")] == 5
    assert summary[("employees", "quarantined", "short")] == 1
    assert summary[(None, "quarantined", "unknown_kind")] == 1
    for kind, first in {"movies": [1, "Alpha (1995)", ["Animation", "Comedy"]], "employees": ["e1", "d1", 3500000, "at the threshold"],
                        "products": ["1", "100", "K"], "codes": ["K", "kitchen"]}.items():
        row = spark.read.parquet(os.path.join(out, kind)).orderBy("line_no").first()
        assert list(row)[2:] == first
    notes = spark.read.parquet(os.path.join(out, "quarantine")).where("reason = 'unknown_kind'").collect()
    assert [n.record for n in notes] == ["a note"]
    trips = spark.read.parquet(os.path.join(out, "trips")).orderBy("line_no").collect()
    assert [str(t.trip_date) for t in trips] == ["2015-01-01", "2015-01-08", "2015-01-13", "2015-02-01", "None"]


def test_lookup_last_record_wins_across_splits(spark, scratch):
    codes = "".join(f"C{i % 5}|desc {i}\n" for i in range(60))
    src = write_files(os.path.join(scratch, "in"), {
        "b/relation_a.txt": "".join(f"{i}|{i * 10}|C{i % 6}\n" for i in range(12)),
        "b/relation_b.txt": codes})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40")
    try:
        got = {r.product_id: r.product_desc for r in fq.product_desc_lookup(
            fq.load_feed(spark, src), fq.load_feed(spark, src)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    last = {f"C{i % 5}": f"desc {i}" for i in range(60)}
    assert got == {str(i): last.get(f"C{i % 6}") for i in range(12)}


def test_parse_job_writes_rows_and_quarantine(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {"batch00/employees.txt": EMPLOYEES})
    out = os.path.join(scratch, "out")
    fq.run_parse_job(spark, "employees", src, out)
    assert [r.salary for r in spark.read.parquet(out).orderBy("line_no").collect()] == [3500000, 3499999, 4000000]
    assert [r.reason for r in spark.read.parquet(out + "_quarantine").collect()] == ["short"]


def test_joins_of_raw_relation_lines(spark, scratch):
    src = write_files(os.path.join(scratch, "in"), {
        "b/relation_a.txt": "1|100|K\r\n2|x|K\n3|300| K\n4|400||5\n5|1\n", "b/relation_b.txt": "K|kitchen\nK|kit|more\nT|\n|blank\n"})
    prefix = os.path.join(scratch, "joined")
    os.makedirs(prefix + "_fullOuterJoin")
    with pytest.raises(FileExistsError):
        fq.run_relation_joins_files_job(spark, src, src, prefix)
    assert not os.path.exists(prefix + "_join")
    prefix = os.path.join(scratch, "again")
    fq.run_relation_joins_files_job(spark, src, src, prefix)
    inner = ["\t4\t400\tblank", "K\t1\t100\tkit", "K\t1\t100\tkitchen"]
    assert sorted(read_output_lines(prefix + "_join")) == inner
    assert sorted(read_output_lines(prefix + "_fullOuterJoin")) == sorted([*inner, " K\t3\t300\tnull"])
    rejected = spark.read.parquet(prefix + "_quarantine").collect()
    assert sorted((r.record, r.reason) for r in rejected) == [("2|x|K", "bad_number"), ("5|1", "short"), ("T|", "short")]


def test_daily_trips_set_unreadable_dates_aside(spark, scratch):
    import datetime as dt
    at = dt.datetime(2016, 1, 1)
    rows = [("B1", "1/1/2015", 1, 10, at), ("B1", "01/1/2015", 2, 20, at + dt.timedelta(1)), ("B1", "1/7/2015", 3, 40, at),
            ("B1", "1/8/2015", 3, None, at), ("B1", "n/a", 1, 1, at), ("B1", "13/1/9999", 1, 1, at), ("B1", None, 1, 1, at)]
    src, out = os.path.join(scratch, "trips.parquet"), os.path.join(scratch, "out")
    spark.createDataFrame(rows, "base_number string, trip_date string, active_vehicles int, trips int, "
                                "reported_at timestamp_ntz").write.parquet(src)
    rq.run_daily_trips_current_job(spark, src, out)
    got = spark.read.parquet(out).orderBy("trip_date").collect()
    assert [(str(r.trip_date), r.trips, r.trips_7d) for r in got] == [
        ("2015-01-01", 20, 20.0), ("2015-01-07", 40, 30.0), ("2015-01-08", None, 40.0)]
    assert spark.read.parquet(out + "_quarantine").count() == 3
