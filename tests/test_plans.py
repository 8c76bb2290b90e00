"""Physical plan shape: no Python in the plans, filters reach the scan,
lookups are broadcast, row-wise jobs do not shuffle, and offsets need one
exchange of whole files only."""

from __future__ import annotations

import os

import pytest

from tallyloom.plans import feed_queries as fq
from tallyloom.plans import kmeans_queries as kq
from tallyloom.plans import matrix_queries as mq
from tallyloom.plans import table_queries as tq
from tallyloom.plans import text_queries as xq


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


QUERIES = [xq.inverted_index_job, xq.word_count_job, fq.read_delimited_movies, fq.genre_count_job,
           tq.product_desc_or_null, tq.relation_joins_job, mq.matrix_multiply_job, kq.kmeans_assign,
           tq.top_k_uploaders_by_average_rating, tq.weekday_totals_mdy]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plans(spark, folder, query):
    p = plan(query(spark, folder))
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_salary_filter_is_pushed_to_the_scan_without_shuffle(spark, folder):
    p = plan(tq.filter_salary_at_least(spark, folder))
    assert "PushedFilters: [IsNotNull(salary), GreaterThanOrEqual(salary,3500000)]" in p
    assert "Exchange" not in p


def test_lookup_join_broadcasts_the_reduced_codes(spark, folder):
    df = tq.product_desc_or_null(spark, folder)
    df.collect()
    assert "BroadcastHashJoin" in plan(df)


def test_nearest_centre_needs_no_shuffle(spark, folder):
    p = plan(kq.kmeans_assign(spark, folder))
    assert "Exchange" not in p


def test_offsets_shuffle_files_once(spark, folder):
    df = xq.token_positions(spark, folder)
    p = df._jdf.queryExecution().executedPlan().toString()
    assert p.count("Exchange hashpartitioning") == 1
    assert "RangePartitioning" not in p and "SinglePartition" not in p


def test_top_k_is_bounded(spark, folder):
    p = plan(tq.top_k_genres_by_average(spark, folder))
    assert "TakeOrderedAndProject" in p or "limit=5" in p


def _exchanges(df) -> int:
    return plan(df).count("Exchange hashpartitioning") + plan(df).count("Exchange rangepartitioning")


def test_text_index_shuffles_files_then_words_only(spark, folder):
    assert _exchanges(xq.inverted_index_job(spark, folder)) == 2
    assert _exchanges(xq.inverted_index_by_file(spark, folder)) == 2


def test_document_frequency_is_one_aggregation(spark, folder):
    p = plan(xq.word_document_frequency(spark, folder))
    assert p.count("Exchange hashpartitioning(word") == 1


def test_four_joins_are_broadcast(spark, folder):
    p = plan(tq.relation_joins_job(spark, folder))
    assert "SortMergeJoin" not in p and p.count("BroadcastHashJoin") == 2


def test_feeds_are_pruned_by_name_and_ingested_in_one_scan(spark, folder):
    assert "StringEndsWith(file_path,/trips.csv)" in plan(fq.read_delimited_trips(spark, folder))
    assert plan(fq.feed_ingest_job(spark, folder)).count("FileScan parquet") == 1
