"""Command-line entry for the file-to-file jobs.

    spark-submit tallyloom/cli.py <job> <arguments...>
    python -m tallyloom.cli <job> <arguments...>

Each job reads its input paths (a Parquet table or a folder of raw text
files) and writes its output as described by its ``run_*`` function.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tallyloom.plans import feed_queries as fq
from tallyloom.plans import history_queries as hq
from tallyloom.plans import kmeans_queries as kq
from tallyloom.plans import matrix_queries as mq
from tallyloom.plans import report_queries as rq
from tallyloom.plans import search_queries as sq
from tallyloom.plans import table_queries as tq
from tallyloom.plans import text_queries as xq

# job name -> (function, positional argument names, optional integer arguments)
JOBS = {
    "word-count": (xq.run_word_count_job, ["input", "output"], {}),
    "inverted-index": (xq.run_inverted_index_job, ["input", "output"], {}),
    "genre-count": (fq.run_genre_count_job, ["input", "output"], {}),
    "genre-count-by-position": (fq.run_genre_count_by_position_job, ["input", "output"], {}),
    "weekday-trips-dmy": (fq.run_weekday_trips_dmy_job, ["input", "output"], {}),
    "weekday-trips-mdy": (fq.run_weekday_trips_mdy_job, ["input", "output"], {}),
    "top-genres-by-rating": (fq.run_top_genres_by_rating_job, ["input", "output", "k"], {}),
    "salary-selection": (fq.run_salary_selection_job, ["input", "output"], {"threshold": 3_500_000}),
    "product-desc-join": (fq.run_product_desc_join_job, ["input", "output"], {}),
    "product-desc-lookup": (fq.run_product_desc_lookup_job, ["products", "lookup", "output"], {}),
    "feed-ingest": (fq.run_feed_ingest_job, ["input", "output"], {}),
    "relation-joins": (tq.run_relation_joins_job, ["products", "codes", "output_prefix"], {}),
    "relation-joins-files": (fq.run_relation_joins_files_job, ["products", "codes", "output_prefix"], {}),
    "parse-feed": (fq.run_parse_job, ["kind", "input", "output"], {}),
    "daily-trips": (rq.run_daily_trips_current_job, ["input", "output"], {}),
    "word-weights": (sq.run_tf_idf_index_job, ["input", "output"], {}),
    "next-words": (sq.run_next_word_frequency_job, ["input", "output"], {}),
    "search": (sq.run_ranked_search_job, ["input", "output", "queries"], {"k": 10}),
    "phrase-search": (sq.run_phrase_search_job, ["input", "output", "phrases"], {}),
    "views-as-of": (hq.run_video_views_as_of_job, ["input", "output", "cutoffs"], {}),
    "delivery-diff": (hq.run_delivery_diff_job, ["old", "new", "output"], {}),
    "matrix-sum": (mq.run_matrix_sum_job, ["input", "output"], {}),
    "matrix-add": (mq.run_matrix_add_job, ["a", "b", "output"], {}),
    "matrix-multiply": (mq.run_matrix_multiply_job, ["input", "output"], {}),
    "kmeans": (kq.run_kmeans_job, ["input", "output"], {"k": 2, "rounds": 3}),
    "kmeans-single-round": (kq.run_kmeans_single_round_job, ["input", "output"], {}),
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tallyloom", description="Run a tallyloom batch job.")
    sub = p.add_subparsers(dest="job", required=True)
    for name, (fn, positional, options) in JOBS.items():
        summary = " ".join((fn.__doc__ or "").strip().split("\n\n")[0].split())
        s = sub.add_parser(name, help=summary.replace("``", ""))
        for arg in positional:
            s.add_argument(arg, type=int if arg == "k" else str, nargs="+" if arg in ("queries", "phrases", "cutoffs") else None)
        for opt, default in options.items():
            s.add_argument(f"--{opt.replace('_', '-')}", type=int, default=default)
        if name == "inverted-index":
            s.add_argument("--separator", default=":", help="between file and offset, e.g. ' : '")
        if name == "kmeans":
            s.add_argument("--resume", action="store_true", help="continue from the saved centres")
    return p


def main(argv: list | None = None) -> int:
    args = parser().parse_args(argv)
    fn, positional, options = JOBS[args.job]
    kwargs = {opt: getattr(args, opt) for opt in options}
    if args.job == "inverted-index":
        kwargs["sep"] = args.separator
    if args.job == "kmeans":
        kwargs["resume"] = args.resume
    spark = SparkSession.builder.appName(f"tallyloom-{args.job}").getOrCreate()
    fn(spark, *[getattr(args, a) for a in positional], **kwargs)
    return 0


if __name__ == "__main__":
    sys.exit(main())
