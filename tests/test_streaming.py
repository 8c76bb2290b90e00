"""Streaming queries restarted from their checkpoints end with exactly the
batch results: nothing lost, nothing counted twice."""

from __future__ import annotations

import os
from datetime import datetime

from tallyloom.operators.upsert import BatchTable
from tallyloom.operators.text import index_by_file, space_split_word_count
from tallyloom.sources.lines import token_occurrences
from tallyloom.streaming import queries as sq
from tallyloom.streaming import trips
from tests.conftest import assert_same_rows


def _land(df, folder, parts):
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(folder)


def _two_waves(spark, table, start, scratch, n=4):
    src, ckpt, out = (os.path.join(scratch, x) for x in ("src", "ckpt", "out"))
    parts = table.randomSplit([1.0] * n, seed=11)
    _land(table, src, parts[: n // 2])
    start(spark, src, table.schema, ckpt, out).awaitTermination()
    start(spark, src, table.schema, ckpt, out).awaitTermination()  # restart with nothing new
    _land(table, src, parts[n // 2:])
    start(spark, src, table.schema, ckpt, out).awaitTermination()
    return out


def test_word_count_stream(spark, sf001, scratch):
    files = spark.read.parquet(os.path.join(sf001, "text_files.parquet"))
    out = _two_waves(spark, files, sq.start_word_count, scratch)
    assert_same_rows(sq.read_word_counts(spark, out).collect(),
                     [tuple(r) for r in space_split_word_count(files).collect()])


def test_inverted_index_stream(spark, sf001, scratch):
    files = spark.read.parquet(os.path.join(sf001, "text_files.parquet"))
    out = _two_waves(spark, files, sq.start_inverted_index, scratch)
    want = index_by_file(token_occurrences(files.select("file_name", "body"))).collect()
    assert_same_rows(sq.read_inverted_index(spark, out).collect(), [tuple(r) for r in want])


def test_weekday_totals_stream_keeps_late_reports(spark, odd, scratch):
    from tallyloom.plans.table_queries import weekday_totals_mdy
    reports = spark.read.parquet(os.path.join(odd, "base_trips.parquet"))
    out = _two_waves(spark, reports, sq.start_weekday_totals, scratch)
    assert_same_rows(sq.read_weekday_totals(spark, out).collect(),
                     [tuple(r) for r in weekday_totals_mdy(spark, odd).collect()])


def test_snapshot_stream(spark, odd, scratch):
    from tallyloom.plans.table_queries import video_snapshot_upsert_job
    videos = spark.read.parquet(os.path.join(odd, "videos.parquet"))
    out = _two_waves(spark, videos, sq.start_video_snapshot, scratch)
    assert_same_rows(sq.read_video_snapshot(spark, out).collect(),
                     [tuple(r) for r in video_snapshot_upsert_job(spark, odd).collect()])
    top = sq.read_top_genres  # the top-k reader works over any stored average table
    avg_out = _two_waves(spark, videos, sq.start_genre_average, os.path.join(scratch, "avg"))
    got = top(spark, avg_out, 3).collect()
    assert [r["rank"] for r in got] == [1, 2, 3] and got[0].average >= got[-1].average


def test_batches_resolve_and_replays_replace(spark, scratch):
    table = BatchTable(spark, os.path.join(scratch, "table"), ["k"])
    assert table.read() is None
    schema = "k string, v bigint"
    table.write(spark.createDataFrame([("a", 1), ("b", 1), (None, 5)], schema), 0)
    for _ in range(2):  # the second time is a replay
        table.write(spark.createDataFrame([("a", 2)], schema), 1)
        table.write(spark.createDataFrame([("b", 7), (None, 6)], schema), 2)
    assert table.batch_ids() == [0, 1, 2]
    assert sorted((r.k or "", r.v) for r in table.read().collect()) == [("", 6), ("a", 2), ("b", 7)]


def test_long_running_stream_processes_arrivals(spark, sf001, scratch):
    files = spark.read.parquet(os.path.join(sf001, "text_files.parquet"))
    src, ckpt, out = (os.path.join(scratch, x) for x in ("src", "ckpt", "out"))
    files.coalesce(1).write.parquet(src)
    q = sq.start_word_count(spark, src, files.schema, ckpt, out, available_now=False)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert_same_rows(sq.read_word_counts(spark, out).collect(),
                     [tuple(r) for r in space_split_word_count(files).collect()])


def test_product_code_stream_keeps_latest_revision(spark, odd, scratch):
    from tallyloom.plans.table_queries import product_code_upsert_job
    codes = spark.read.parquet(os.path.join(odd, "product_codes.parquet"))
    out = _two_waves(spark, codes, sq.start_product_code_upsert, scratch)
    assert_same_rows(sq.read_product_codes(spark, out).collect(),
                     [tuple(r) for r in product_code_upsert_job(spark, odd).collect()])


def test_files_of_one_name_from_different_batches_are_one_file(spark, scratch):
    schema = "file_name string, body string"
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    files = spark.createDataFrame([("x/a.txt", "to be\n"), ("y/a.txt", "be to to\n")], schema)
    _land(files, src, [files.where("file_name = 'x/a.txt'"), files.where("file_name = 'y/a.txt'")])
    sq.start_inverted_index(spark, src, files.schema, os.path.join(scratch, "ckpt"), out).awaitTermination()
    want = index_by_file(token_occurrences(files)).collect()
    assert len(want) == 2
    assert_same_rows(sq.read_inverted_index(spark, out).collect(), [tuple(r) for r in want])


REPORTS = "base_number string, trip_date string, active_vehicles int, trips int, reported_at timestamp_ntz"


def _report(day: str, at: str, trips, base: str = "B1", vehicles: int = 1):
    """A trip report made up for the test."""
    return base, day, vehicles, trips, datetime.fromisoformat(at)


def _waves(spark, scratch, start, name, *waves):
    """Run ``start`` again after each wave of reports; the last query."""
    src, ckpt, out = (os.path.join(scratch, name, x) for x in ("src", "ckpt", "out"))
    for rows in waves:
        spark.createDataFrame(rows, REPORTS).coalesce(1).write.mode("append").parquet(src)
        query = start(spark, src, spark.createDataFrame([], REPORTS).schema, ckpt, out)
        query.awaitTermination()
    return query, out


def test_weekly_trips_close_and_late_reports_are_kept(spark, scratch):
    # 1 January 2024 is a Monday, so its week takes reports until the end of 21 January.
    waves = [
        [_report("1/1/2024", "2024-01-02", 10), _report("1/7/2024", "2024-01-08", 5), _report("n/a", "2024-01-08", 99),
         _report("1/8/2024", "2024-01-09", None)],
        [_report("1/1/2024", "2024-01-21T23:59:59", 12), _report("1/7/2024", "2024-01-22", 50), _report("1/7/2024", "2024-01-22", 50)],
        [_report("3/4/2024", "2024-03-05", 1)], [_report("3/5/2024", "2024-03-06", 2)]]
    query, totals = _waves(spark, scratch, trips.start_weekly_trips, "totals", *waves)
    _, late = _waves(spark, scratch, trips.start_late_reports, "late", *waves)
    rows = {str(r.week_start): (r.trips, r.late_reports) for r in trips.read_weekly_trips(spark, totals, late).collect()}
    assert rows == {"2024-01-01": (17, 2), "2024-01-08": (None, 0), "2024-03-04": (3, 0)}
    # The weeks of January are forgotten by now.
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_corrections_match_across_a_restart(spark, scratch):
    waves = [
        [_report("1/1/2024", "2024-01-02T12:00:00", 10), _report("1/1/2024", "2024-01-02T12:00:00", 11), _report("1/2/2024", "2024-01-03", 7)],
        [_report("1/1/2024", "2024-01-20", None), _report("1/1/2024", "2024-02-01T12:00:00", 12)],
        [_report("1/2/2024", "2024-02-02T00:00:01", 8)], [_report("1/2/2024", "2024-06-01", 1)], [_report("1/3/2024", "2024-06-02", 1)]]
    query, out = _waves(spark, scratch, trips.start_trip_corrections, "pairs", *waves)
    rows = sorted((str(r.reported_at)[:10], r.trips, str(r.corrected_at)[:10], r.corrected_trips)
                  for r in trips.read_trip_corrections(spark, out).collect())
    assert rows == [("2024-01-02", 11, "2024-01-20", None), ("2024-01-02", 11, "2024-02-01", 12), ("2024-01-20", None, "2024-02-01", 12)]
    # Of the reports of winter none is left to wait for.
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 4
