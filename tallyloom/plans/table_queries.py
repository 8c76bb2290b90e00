"""Queries over the typed catalogue tables: movies, employees, products and
product codes, daily trip reports and video crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import WEEKDAY_LABELS
from tallyloom.functions.text import trim_control
from tallyloom.operators.aggregates import explode_tags, group_average, pipe_pieces, weekday_totals
from tallyloom.operators.ranking import top_k
from tallyloom.operators.relational import (
    all_outer_joins, anti_lookup, filter_at_least, latest_per_key, lookup_join,
)
from tallyloom.operators.upsert import BatchTable
from tallyloom.sources.sinks import JOIN_SUFFIXES, refuse_existing, write_joins
from tallyloom.sources.tables import load_table

SALARY_THRESHOLD = 3_500_000


# ---- movies -------------------------------------------------------------

def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-empty genre piece of each movie row, with its position."""
    movies = load_table(spark, folder, "movies")
    return explode_tags(movies, pipe_pieces("genres"), out="genre", keep=["movie_id"],
                        position="position").select("movie_id", "position", "genre")


def genre_counts(movies: DataFrame) -> DataFrame:
    """Occurrences of each genre piece over all movie rows."""
    return (movies.select(F.explode(pipe_pieces("genres")).alias("genre"))
            .groupBy("genre").agg(F.count(F.lit(1)).alias("count")))


def tag_count_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Number of occurrences of each genre in the catalogue."""
    return genre_counts(load_table(spark, folder, "movies"))


def top_k_movie_genres(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k most frequent genres with counts and ranks."""
    counts = genre_counts(load_table(spark, folder, "movies"))
    return top_k(counts, k, [F.col("count").desc(), F.col("genre").asc()])


# ---- employees ----------------------------------------------------------

def filter_salary_at_least(spark: SparkSession, folder: str,
                           threshold: int = SALARY_THRESHOLD) -> DataFrame:
    """Employees whose salary is at least ``threshold``, all columns."""
    return filter_at_least(load_table(spark, folder, "employees"), "salary", threshold)


def department_high_earner_counts(spark: SparkSession, folder: str,
                                  threshold: int = SALARY_THRESHOLD) -> DataFrame:
    """Employees earning at least ``threshold`` per (trimmed) department."""
    emp = filter_at_least(load_table(spark, folder, "employees"), "salary", threshold)
    return (emp.select(trim_control("dept_id").alias("dept_id"))
            .groupBy("dept_id").agg(F.count(F.lit(1)).alias("n")))


# ---- products and codes -------------------------------------------------

def current_codes(codes: DataFrame) -> DataFrame:
    """One description per code: the latest revision, ties to the greatest
    description with null lowest."""
    return latest_per_key(codes, ["product_code"], ["revised_at", "product_desc"],
                          keep=["product_desc", "revised_at"])


def products_with_description(spark: SparkSession, folder: str, default=None,
                              strategy: str = "broadcast") -> DataFrame:
    products = load_table(spark, folder, "products")
    codes = current_codes(load_table(spark, folder, "product_codes"))
    return lookup_join(products, codes.select("product_code", "product_desc"), "product_code",
                       "product_desc", default=default, strategy=strategy)


def product_desc_or_null(spark: SparkSession, folder: str) -> DataFrame:
    """Every product with its code's current description, null on a miss."""
    return products_with_description(spark, folder).select(
        "product_id", "product_price", "product_code", "product_desc")


def product_desc_or_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Every product with its code's current description, '' on a miss.

    The reduced code table is broadcast when small (it does not grow with
    the products), so a code shared by a large share of the products never
    concentrates in one task; a large code table takes a shuffle join.
    """
    return products_with_description(spark, folder, default="").select(
        "product_id", "product_price", "product_desc")


def products_without_description(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose code is null or absent from the code table."""
    products = load_table(spark, folder, "products")
    codes = load_table(spark, folder, "product_codes")
    return anti_lookup(products, codes, "product_code").select(
        "product_id", "product_price", "product_code")


def listed_price_by_description(spark: SparkSession, folder: str) -> DataFrame:
    """Number of products and total listed price per current description."""
    p = products_with_description(spark, folder)
    return p.groupBy("product_desc").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum(F.col("product_price").cast("bigint")).alias("price_total"))


def relation_joins(products: DataFrame, codes: DataFrame) -> DataFrame:
    """Inner, left, right and full outer joins on the exact code, tagged by
    ``join_kind``; every revision of a code takes part."""
    j = all_outer_joins(products.select("product_code", "product_id", "product_price"),
                        codes.select("product_code", "product_desc", "revised_at"), "product_code")
    return j.select("join_kind", "product_code", "product_id", "product_price", "product_desc",
                    "revised_at")


def relation_joins_job(spark: SparkSession, folder: str) -> DataFrame:
    """All four joins of products with product codes."""
    return relation_joins(load_table(spark, folder, "products"),
                          load_table(spark, folder, "product_codes"))


def run_relation_joins_job(spark: SparkSession, products_path: str, codes_path: str,
                           output_prefix: str) -> DataFrame:
    """Join Parquet tables of products and codes and write the four joins to
    ``<prefix>_join``, ``<prefix>_leftOuterJoin``, ``<prefix>_rightOuterJoin``
    and ``<prefix>_fullOuterJoin``; fails before it writes anything if one of
    them exists."""
    refuse_existing(spark, *[output_prefix + suffix for suffix in JOIN_SUFFIXES.values()])
    result = relation_joins(spark.read.parquet(products_path), spark.read.parquet(codes_path))
    write_joins(result, output_prefix)
    return result


# ---- daily trip reports --------------------------------------------------

def weekday_totals_dmy(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and vehicles per trimmed base and weekday, dates day first."""
    return weekday_totals(load_table(spark, folder, "base_trips"), "base_number", "trip_date",
                          "trips", "active_vehicles", order="dmy", trim=True)


def weekday_totals_mdy(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and vehicles per base and weekday, dates month first, untrimmed."""
    return weekday_totals(load_table(spark, folder, "base_trips"), "base_number", "trip_date",
                          "trips", "active_vehicles", order="mdy", trim=False)


def weekday_totals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and vehicles per base, month (``YYYY-MM``) and weekday, dates
    read month first and untrimmed; an unreadable date gives month and
    weekday ''."""
    from tallyloom.functions.dates import lenient_date, weekday_of
    trips = load_table(spark, folder, "base_trips")
    d = lenient_date("trip_date", "mdy")
    return (trips.select("base_number",
                         F.coalesce(F.date_format(d, "yyyy-MM"), F.lit("")).alias("month"),
                         weekday_of("trip_date", "mdy").alias("weekday"),
                         F.col("trips").cast("bigint").alias("_t"),
                         F.col("active_vehicles").cast("bigint").alias("_v"))
            .groupBy("base_number", "month", "weekday")
            .agg(F.sum("_t").alias("trips"), F.sum("_v").alias("active_vehicles")))


def busiest_weekday(totals: DataFrame) -> DataFrame:
    """Per base, the weekday with the most trips; ties to the earlier label."""
    order = F.array_position(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), F.col("weekday"))
    best = (totals.where((F.col("weekday") != "") & F.col("trips").isNotNull())
            .groupBy("base_number")
            .agg(F.max(F.struct(F.col("trips"), (-order).alias("o"), F.col("weekday"))).alias("b")))
    return best.select("base_number", F.col("b.weekday").alias("weekday"), F.col("b.trips").alias("trips"))


def busiest_weekday_per_base(spark: SparkSession, folder: str) -> DataFrame:
    """For each base, its busiest weekday by month-first weekday totals."""
    return busiest_weekday(weekday_totals_mdy(spark, folder))


# ---- video crawls -------------------------------------------------------

def genre_average_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per exact genre value over every crawl row."""
    return group_average(load_table(spark, folder, "videos"), "genre", "rating")


def top_genres(averages: DataFrame, k: int) -> DataFrame:
    """Top k genres by average, null genres and null averages left out."""
    ok = averages.where(F.col("genre").isNotNull() & F.col("average").isNotNull())
    return top_k(ok, k, [F.col("average").desc(), F.col("genre").asc()])


def top_k_genres_by_average(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k genres with the highest mean rating, with rank."""
    return top_genres(genre_average_rating(spark, folder), k)


def top_k_uploaders_by_average_rating(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k uploaders with the highest mean rating, with the number of ratings.

    One uploader may hold a large share of the rows; the mean is aggregated
    partially in every task, so that uploader costs one partial row per task.
    """
    videos = load_table(spark, folder, "videos")
    avgs = (group_average(videos, "uploader", "rating", count_col="n")
            .where(F.col("n") > 0))
    return top_k(avgs, k, [F.col("average").desc(), F.col("uploader").asc()]).select(
        "uploader", "average", "n", "rank")


# ---- merged snapshots ---------------------------------------------------

VIDEO_COLUMNS = ["video_id", "uploader", "age_days", "genre", "length_s", "views", "rating",
                 "ratings", "comments", "crawled_at"]


def latest_crawls(videos: DataFrame) -> DataFrame:
    """Each video's most recent crawl; ties to the most views, then to the
    greatest remaining columns so the choice is stable."""
    rest = [c for c in VIDEO_COLUMNS if c not in ("video_id", "crawled_at", "views")]
    return latest_per_key(videos.select(*VIDEO_COLUMNS), ["video_id"], ["crawled_at", "views"] + rest,
                          keep=VIDEO_COLUMNS[1:]).select(*VIDEO_COLUMNS)


def video_snapshot_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot table of every video's most recent crawl."""
    return latest_crawls(load_table(spark, folder, "videos"))


def product_code_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current code table: the latest revision of every code."""
    return current_codes(load_table(spark, folder, "product_codes")).select(
        "product_code", "product_desc", "revised_at")


CODE_COLUMNS = ["product_code", "product_desc", "revised_at"]


def code_table(spark: SparkSession, table_root: str):
    """The stored current code table at ``table_root``: its batches resolved
    per code by the latest ``revised_at``, then the greatest description."""
    return BatchTable(spark, table_root, ["product_code"], ["revised_at", "product_desc"])


def video_table(spark: SparkSession, table_root: str):
    """The stored video snapshot at ``table_root``: its batches resolved per
    video by the latest ``crawled_at``, then the most views."""
    return BatchTable(spark, table_root, ["video_id"], ["crawled_at", "views"])


def apply_code_revisions(spark: SparkSession, table_root: str, batch: DataFrame) -> int:
    """Merge a batch of code revisions into the stored current code table.

    Only the batch is written; an existing row stays unless an incoming
    revision wins, and applying a batch again changes nothing. Returns the
    batch id.
    """
    return code_table(spark, table_root).append(batch.select(*CODE_COLUMNS))


def apply_video_crawls(spark: SparkSession, table_root: str, batch: DataFrame) -> int:
    """Merge a batch of crawls into the stored video snapshot; an older or
    late crawl never replaces a newer one. Returns the batch id."""
    return video_table(spark, table_root).append(batch.select(*VIDEO_COLUMNS))


def read_code_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The current stored code table."""
    return code_table(spark, table_root).read()


def read_video_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The current stored video snapshot."""
    return video_table(spark, table_root).read()
