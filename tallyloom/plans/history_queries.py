"""Reports over time: views at cut-off dates, code histories, reporting periods,
subtotals, differences between deliveries, and reach from stored summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import lenient_date, weekday_label
from tallyloom.functions.text import strip_final_cr
from tallyloom.operators.density import density_clusters
from tallyloom.operators.history import unbroken_periods, validity_spans, values_as_of
from tallyloom.operators.upsert import BatchTable
from tallyloom.plans.inputs import load_feed
from tallyloom.session import scratch_folder
from tallyloom.sources.sinks import write_table
from tallyloom.sources.tables import load_table

CUTOFFS = ["2023-07-01", "2024-01-01", "2024-07-01", "2025-01-01"]


# ---- views at cut-off times ----------------------------------------------

def video_views_as_of(crawls: DataFrame, cutoffs: list[str] = CUTOFFS) -> DataFrame:
    """``cutoff, video_id, views, crawled_at``: the views that each video had by
    its last crawl at or before each cut-off (ISO dates or times). Crawls
    without views don't count; of crawls at the same time the most views do."""
    times = [datetime.fromisoformat(c) for c in cutoffs]
    return values_as_of(crawls.where(F.col("views").isNotNull()), "video_id", "crawled_at", ["views"], times)


def video_views_as_of_job(spark: SparkSession, folder: str, cutoffs: list[str] = CUTOFFS) -> DataFrame:
    """Views of every video at given cut-off times."""
    return video_views_as_of(load_table(spark, folder, "videos"), cutoffs)


def run_video_views_as_of_job(spark: SparkSession, input_path: str, output_path: str, cutoffs: list[str]) -> None:
    """Write the views that the videos of a Parquet crawl log had at each
    cut-off time as Parquet, replacing earlier output."""
    write_table(video_views_as_of(spark.read.parquet(input_path), cutoffs), output_path)


# ---- product codes -------------------------------------------------------

def product_code_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every description of each product code, with the time that it held."""
    return validity_spans(load_table(spark, folder, "product_codes"), "product_code", "product_desc", "revised_at")


# ---- trip reports --------------------------------------------------------

def base_reporting_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken reporting periods of every base, and the days missing between them."""
    reports = load_table(spark, folder, "base_trips")
    return unbroken_periods(reports.select("base_number", lenient_date("trip_date").alias("day")), "base_number", "day")


def trip_subtotals(reports: DataFrame) -> DataFrame:
    """Trips and vehicles by base, month and weekday, with all subtotals.

    ``level`` names the columns that a row is about ('total' for none), so a
    null month of unreadable dates is told apart from a subtotal over months.
    Reports are added up once; the levels are built from those sums.
    """
    date = lenient_date("trip_date")
    keys = ["base_number", "month", "weekday"]
    sums = [F.sum(F.col(c).cast("bigint")).alias(c) for c in ("trips", "active_vehicles")]
    finest = reports.select("base_number", F.trunc(date, "month").alias("month"), weekday_label(date).alias("weekday"),
                            "trips", "active_vehicles").groupBy(*keys).agg(*sums)
    levels = finest.cube(*keys).agg(*sums, *[F.grouping(k).alias(f"_{k}") for k in keys])
    kept = F.concat_ws(",", *[F.when(F.col(f"_{k}") == 0, k) for k in keys])
    return levels.select(F.when(kept == "", "total").otherwise(kept).alias("level"), *keys, "trips", "active_vehicles")


def trip_subtotals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and vehicles by base, month and weekday, with every subtotal."""
    return trip_subtotals(load_table(spark, folder, "base_trips"))


# ---- deliveries ----------------------------------------------------------

def delivery_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Lines added to and removed from each file between two deliveries of feed
    lines: ``file_path, line, change, copies``. A line is compared without a
    final CR, and one that both hold is no change unless its copies differ."""
    signed = old.select("file_path", "line", F.lit(-1).alias("by")).unionByName(new.select("file_path", "line", F.lit(1).alias("by")))
    copies = signed.groupBy("file_path", strip_final_cr("line").alias("line")).agg(F.sum("by").alias("by")).where("by <> 0")
    return copies.select("file_path", "line", F.when(F.col("by") > 0, "added").otherwise("removed").alias("change"),
                         F.abs("by").alias("copies"))


def run_delivery_diff_job(spark: SparkSession, old_path: str, new_path: str, output_path: str) -> None:
    """Write the lines that differ between two deliveries (Parquet tables of
    feed lines or raw folders) as Parquet, replacing earlier output."""
    write_table(delivery_diff(load_feed(spark, old_path), load_feed(spark, new_path)), output_path)


# ---- reach ---------------------------------------------------------------

#: Sketches of 2 ** 14 registers: a standard error of about 0.7 %.
SKETCH_BITS = 14


def daily_reach(spark: SparkSession, table_root: str) -> BatchTable:
    """The stored summaries of which videos were crawled, by genre and day."""
    return BatchTable(spark, table_root, ["genre", "day"])


def add_daily_reach(spark: SparkSession, table_root: str, crawls: DataFrame) -> int:
    """Store one summary for each genre and day of ``crawls``, as a new batch;
    earlier crawls are not read again. Returns the batch id."""
    days = crawls.groupBy("genre", F.to_date("crawled_at").alias("day"))
    return daily_reach(spark, table_root).append(days.agg(F.hll_sketch_agg("video_id", F.lit(SKETCH_BITS)).alias("seen")))


def genre_reach(spark: SparkSession, table_root: str) -> DataFrame:
    """``genre, period, start_date, videos``: the estimated number of different
    videos in every day, month and year, from the stored summaries alone."""
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "day")).alias("start_date"))
                                  for p in ("day", "month", "year")]))
    return (daily_reach(spark, table_root).rows().select("genre", "seen", periods.alias("at"))
            .groupBy("genre", "at.period", "at.start_date")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("seen")).cast("double").alias("videos")))


def genre_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of different videos crawled per genre and period."""
    root = scratch_folder(spark, "genre-reach")
    add_daily_reach(spark, root, load_table(spark, folder, "videos"))
    return genre_reach(spark, root)


# ---- points --------------------------------------------------------------

def point_density_clusters_job(spark: SparkSession, folder: str, eps: float = 1.0, min_points: int = 10) -> DataFrame:
    """Dense clusters of the points, with scattered points left out as noise."""
    return density_clusters(load_table(spark, folder, "points"), eps, min_points)
