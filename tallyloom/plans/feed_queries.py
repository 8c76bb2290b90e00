"""Queries and jobs over raw delimited feed lines.

Every job keeps the file position of each record, quarantines rejected
records with a reason next to its output (``<output>_quarantine``, Parquet),
and writes its result as text lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import weekday_of
from tallyloom.functions.numbers import parse_decimal, parse_int
from tallyloom.functions.text import (
    field_at, file_base_name, last_field, split_fields, tokens, trim_control,
)
from tallyloom.operators.aggregates import pipe_pieces
from tallyloom.operators.ranking import top_k
from tallyloom.operators.relational import all_outer_joins, latest_per_key, lookup_join
from tallyloom.plans.inputs import load_feed
from tallyloom.sources.feeds import (
    LAYOUTS, Layout, Parsed, feed_records, parse_all, parse_feed, parse_records, parse_relation_records, tag_relations,
)
from tallyloom.sources.sinks import JOIN_SUFFIXES, refuse_existing, write_joins, write_key_value, write_lines, write_table
from tallyloom.sources.tables import load_table


def _feed(spark, folder):
    return load_table(spark, folder, "feed_lines")


def _quarantine_path(output_path: str) -> str:
    return output_path.rstrip("/") + "_quarantine"


# ---- typed parsing -------------------------------------------------------

def read_tagged_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of ``relation_*`` files tagged ``a`` (products) or ``b`` (codes)."""
    return tag_relations(_feed(spark, folder))


def read_delimited_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trip rows from ``trips.csv`` feed lines."""
    return parse_feed(_feed(spark, folder), "trips").accepted


def read_delimited_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Typed movie rows from ``movies.dat`` feed lines."""
    return parse_feed(_feed(spark, folder), "movies").accepted


def read_delimited_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Typed video rows from ``videos.txt`` feed lines."""
    return parse_feed(_feed(spark, folder), "videos").accepted


def read_delimited_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Typed employee rows from ``employees.txt`` feed lines."""
    return parse_feed(_feed(spark, folder), "employees").accepted


def run_parse_job(spark: SparkSession, kind: str, input_path: str, output_path: str) -> None:
    """Parse one kind of feed file (``trips``, ``movies``, ``videos``,
    ``employees``, ``products`` or ``codes``): accepted rows to ``output_path``
    and quarantined records to ``<output_path>_quarantine``, both as Parquet."""
    parsed = parse_feed(load_feed(spark, input_path), kind)
    write_table(parsed.accepted, output_path)
    write_table(parsed.quarantined, _quarantine_path(output_path))


def feed_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw feed record with its kind, status and reason, and its typed
    columns where it was accepted."""
    return parse_all(_feed(spark, folder))


def run_feed_ingest_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write one typed Parquet table per feed kind under ``output_path/<kind>``
    and all rejected records, with their reason, under
    ``output_path/quarantine``. The feed is parsed once, to
    ``output_path/records``. Returns the number of records by kind, status and
    reason."""
    write_table(parse_all(load_feed(spark, input_path)), f"{output_path}/records")
    records = spark.read.parquet(f"{output_path}/records")
    for kind in LAYOUTS:
        accepted = records.where((F.col("kind") == kind) & (F.col("status") == "accepted"))
        write_table(accepted.select("file_path", "line_no", f"{kind}.*"), f"{output_path}/{kind}")
    write_table(records.where(F.col("status") == "quarantined")
                .select("file_path", "line_no", "kind", "reason", "record"), f"{output_path}/quarantine")
    return records.groupBy("kind", "status", "reason").agg(F.count(F.lit(1)).alias("n"))


# ---- joins of raw product and code lines ----------------------------------

#: Both relations with inner empty fields kept and whole-number ids and prices.
PRODUCT_LINES = Layout("relation_a.txt", lambda r: split_fields(r, "|"), 3, lambda f: {
    "product_id": parse_int(field_at(f, 0)), "product_price": parse_int(field_at(f, 1)),
    "product_code": field_at(f, 2)}, ("product_id", "product_price"))
CODE_LINES = Layout("relation_b.txt", lambda r: split_fields(r, "|"), 2, lambda f: {
    "product_code": field_at(f, 0), "product_desc": field_at(f, 1)})


def _relation(feed: DataFrame, layout: Layout) -> Parsed:
    return parse_records(feed_records(feed, layout.file_name), layout)


def raw_relation_joins(products: DataFrame, codes: DataFrame) -> DataFrame:
    """The four joins of parsed product and code lines, tagged by ``join_kind``."""
    joined = all_outer_joins(products.drop("file_path", "line_no"), codes.drop("file_path", "line_no"), "product_code")
    return joined.select("join_kind", "product_code", "product_id", "product_price", "product_desc")


def relation_joins_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Inner, left, right and full joins of raw product and code lines."""
    feed = _feed(spark, folder)
    return raw_relation_joins(_relation(feed, PRODUCT_LINES).accepted, _relation(feed, CODE_LINES).accepted)


def run_relation_joins_files_job(spark: SparkSession, products_path: str, codes_path: str,
                                 output_prefix: str) -> None:
    """Join the lines of ``relation_a.txt`` files with those of
    ``relation_b.txt`` files and write the inner, left, right and full join to
    ``<prefix>_join``, ``_leftOuterJoin``, ``_rightOuterJoin`` and
    ``_fullOuterJoin``, and rejected lines to ``<prefix>_quarantine``. Fails
    before it writes anything if one of the outputs exists."""
    refuse_existing(spark, *[output_prefix + end for end in [*JOIN_SUFFIXES.values(), "_quarantine"]])
    products = _relation(load_feed(spark, products_path), PRODUCT_LINES)
    codes = _relation(load_feed(spark, codes_path), CODE_LINES)
    write_joins(raw_relation_joins(products.accepted, codes.accepted), output_prefix)
    write_table(products.quarantined.unionByName(codes.quarantined), output_prefix + "_quarantine", mode="errorifexists")


# ---- genre counts -------------------------------------------------------

def genre_counts_last_field(feed: DataFrame) -> DataFrame:
    """Movies per genre, genres from the last '::' field; short records skipped."""
    recs = feed_records(feed, "movies.dat").withColumn("_f", split_fields("record", "::"))
    genres = recs.where(F.size("_f") >= 3).select(F.explode(pipe_pieces(last_field("_f"))).alias("genre"))
    return genres.groupBy("genre").agg(F.count(F.lit(1)).alias("count"))


def genre_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Genre counts from raw movie lines, genres from the last field."""
    return genre_counts_last_field(_feed(spark, folder))


def run_genre_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``genre<TAB>count`` lines, replacing earlier output."""
    result = genre_counts_last_field(load_feed(spark, input_path))
    write_key_value(result, output_path, "genre", "count")
    return result


def genre_counts_third_field(feed: DataFrame) -> Parsed:
    """Movies per genre from the third '::' field; short records quarantined."""
    recs = feed_records(feed, "movies.dat").withColumn("_f", split_fields("record", "::"))
    short = F.size("_f") < 3
    quarantined = recs.where(short).select("file_path", "line_no", F.lit("short").alias("reason"), "record")
    genres = recs.where(~short).select(F.explode(pipe_pieces(field_at("_f", 2))).alias("genre"))
    return Parsed(genres.groupBy("genre").agg(F.count(F.lit(1)).alias("count")), quarantined)


def genre_count_by_position_job(spark: SparkSession, folder: str) -> DataFrame:
    """Genre counts from raw movie lines, genres from the third field."""
    return genre_counts_third_field(_feed(spark, folder)).accepted


def run_genre_count_by_position_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``genre count`` lines (fails if the output exists) and quarantine short records."""
    parsed = genre_counts_third_field(load_feed(spark, input_path))
    write_lines(parsed.accepted, output_path, F.concat_ws(" ", "genre", F.col("count").cast("string")))
    write_table(parsed.quarantined, _quarantine_path(output_path))
    return parsed.accepted


# ---- weekday trip totals ------------------------------------------------

def weekday_trips_dmy(feed: DataFrame) -> Parsed:
    """Day-first weekday totals from raw trip lines; pieces split at ',' with
    empties ignored and trimmed; short records skipped; non-integer counts
    quarantined."""
    recs = feed_records(feed, "trips.csv").withColumn("_p", tokens("record", ","))
    recs = recs.where(F.size("_p") >= 4)
    p = [trim_control(field_at("_p", i)) for i in range(4)]
    typed = recs.select("file_path", "line_no", "record", p[0].alias("base_number"),
                        p[1].alias("_date"), parse_int(p[2]).alias("_v"), parse_int(p[3]).alias("_t"))
    bad = F.col("_v").isNull() | F.col("_t").isNull()
    quarantined = typed.where(bad).select("file_path", "line_no", F.lit("bad_number").alias("reason"),
                                          "record")
    totals = (typed.where(~bad)
              .withColumn("weekday", weekday_of("_date", "dmy"))
              .groupBy("base_number", "weekday")
              .agg(F.sum(F.col("_t").cast("bigint")).alias("trips"),
                   F.sum(F.col("_v").cast("bigint")).alias("active_vehicles")))
    return Parsed(totals, quarantined)


def weekday_trips_mdy(feed: DataFrame) -> Parsed:
    """Month-first weekday totals from raw trip lines; fields split at every
    ',' and untrimmed; short records and counts that are not integers exactly
    as written are quarantined."""
    recs = feed_records(feed, "trips.csv").withColumn("_f", split_fields("record", ","))
    typed = recs.select("file_path", "line_no", "record", F.size("_f").alias("_n"),
                        field_at("_f", 0).alias("base_number"), field_at("_f", 1).alias("_date"),
                        parse_int(field_at("_f", 2)).alias("_v"), parse_int(field_at("_f", 3)).alias("_t"))
    reason = (F.when(F.col("_n") < 4, "short")
              .when(F.col("_v").isNull() | F.col("_t").isNull(), "bad_number"))
    typed = typed.withColumn("_reason", reason)
    quarantined = typed.where(F.col("_reason").isNotNull()).select(
        "file_path", "line_no", F.col("_reason").alias("reason"), "record")
    totals = (typed.where(F.col("_reason").isNull())
              .withColumn("weekday", weekday_of("_date", "mdy"))
              .groupBy("base_number", "weekday")
              .agg(F.sum(F.col("_t").cast("bigint")).alias("trips"),
                   F.sum(F.col("_v").cast("bigint")).alias("active_vehicles")))
    return Parsed(totals, quarantined)


def weekday_trips_dmy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and vehicles per base and weekday, dates day first."""
    return weekday_trips_dmy(_feed(spark, folder)).accepted


def weekday_trips_mdy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and vehicles per base and weekday, dates month first, untrimmed."""
    return weekday_trips_mdy(_feed(spark, folder)).accepted


def run_weekday_trips_dmy_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``base,weekday<TAB>trips,vehicles`` lines, replacing earlier output."""
    parsed = weekday_trips_dmy(load_feed(spark, input_path))
    r = parsed.accepted
    write_key_value(r, output_path, F.concat_ws(",", "base_number", "weekday"),
                    F.concat_ws(",", F.col("trips").cast("string"), F.col("active_vehicles").cast("string")))
    write_table(parsed.quarantined, _quarantine_path(output_path))
    return r


def run_weekday_trips_mdy_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``(base,weekday,trips,vehicles)`` lines; fails if the output exists."""
    parsed = weekday_trips_mdy(load_feed(spark, input_path))
    r = parsed.accepted
    line = F.concat(F.lit("("), F.concat_ws(",", "base_number", "weekday", F.col("trips").cast("string"),
                                             F.col("active_vehicles").cast("string")), F.lit(")"))
    write_lines(r, output_path, line)
    write_table(parsed.quarantined, _quarantine_path(output_path))
    return r


# ---- top genres by rating -----------------------------------------------

def top_genres_by_rating(feed: DataFrame, k: int) -> Parsed:
    """The k genres with the highest mean rating from raw video lines; genre
    is the 4th piece ('' when missing), rating the last piece."""
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    recs = feed_records(feed, "videos.txt").withColumn("_p", tokens("record", "|"))
    typed = recs.select("file_path", "line_no", "record",
                        F.coalesce(field_at("_p", 3), F.lit("")).alias("genre"),
                        parse_decimal(trim_control(last_field("_p"))).alias("rating"))
    bad = F.col("rating").isNull()
    quarantined = typed.where(bad).select("file_path", "line_no", F.lit("bad_number").alias("reason"),
                                          "record")
    avgs = typed.where(~bad).groupBy("genre").agg(F.avg("rating").alias("average"))
    return Parsed(top_k(avgs, k, [F.col("average").desc(), F.col("genre").asc()]), quarantined)


def top_genres_by_rating_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k genres with the highest mean rating from raw video lines."""
    return top_genres_by_rating(_feed(spark, folder), k).accepted


def run_top_genres_by_rating_job(spark: SparkSession, input_path: str, output_path: str,
                                 k: int) -> DataFrame:
    """Write ``genre<TAB>average`` lines lowest first (highest rank number first)."""
    parsed = top_genres_by_rating(load_feed(spark, input_path), k)
    r = parsed.accepted
    write_key_value(r.coalesce(1), output_path, "genre", "average", order_by=[F.col("rank").desc()])
    write_table(parsed.quarantined, _quarantine_path(output_path))
    return r


# ---- salary selection ---------------------------------------------------

def salary_selection(feed: DataFrame, threshold: int = 3_500_000) -> Parsed:
    """Employees earning at least ``threshold`` projected to (emp_id, salary)."""
    recs = feed_records(feed, "employees.txt").withColumn("_p", tokens("record", "|"))
    recs = recs.where(F.size("_p") >= 4)
    typed = recs.select("file_path", "line_no", "record",
                        trim_control(field_at("_p", 0)).alias("emp_id"),
                        parse_int(trim_control(field_at("_p", 2))).alias("salary"))
    bad = F.col("salary").isNull()
    quarantined = typed.where(bad).select("file_path", "line_no", F.lit("bad_number").alias("reason"),
                                          "record")
    return Parsed(typed.where(~bad & (F.col("salary") >= threshold)).select("emp_id", "salary"),
                  quarantined)


def salary_selection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with salary of at least 3,500,000, as (emp_id, salary)."""
    return salary_selection(_feed(spark, folder)).accepted


def run_salary_selection_job(spark: SparkSession, input_path: str, output_path: str,
                             threshold: int = 3_500_000) -> DataFrame:
    """Write ``emp_id|salary<TAB>`` lines (an empty value), replacing earlier output."""
    parsed = salary_selection(load_feed(spark, input_path), threshold)
    r = parsed.accepted
    write_key_value(r, output_path, F.concat_ws("|", "emp_id", F.col("salary").cast("string")), F.lit(""))
    write_table(parsed.quarantined, _quarantine_path(output_path))
    return r


# ---- product description joins -----------------------------------------

def _last_description(codes: DataFrame) -> DataFrame:
    """One description per code: the record last by (file_path, line_no)."""
    return latest_per_key(codes, ["product_code"], ["file_path", "line_no"], keep=["product_desc"])


def product_desc_join(feed: DataFrame) -> Parsed:
    """Left join of raw product records to raw code records; '' on a miss."""
    products, codes, quarantined = parse_relation_records(feed)
    joined = lookup_join(products, _last_description(codes), "product_code", "product_desc",
                         default="", strategy="shuffle")
    return Parsed(joined.select("product_id", "product_price", "product_desc"), quarantined)


def product_desc_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw product record with its code's description or ''."""
    return product_desc_join(_feed(spark, folder)).accepted


def run_product_desc_join_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``product_id<TAB>price description`` lines, replacing earlier output."""
    parsed = product_desc_join(load_feed(spark, input_path))
    r = parsed.accepted
    write_key_value(r, output_path, "product_id", F.concat_ws(" ", "product_price", "product_desc"))
    write_table(parsed.quarantined, _quarantine_path(output_path))
    return r


def product_desc_lookup(products_feed: DataFrame, lookup_feed: DataFrame) -> DataFrame:
    """Raw products (``relation_a.txt``) looked up in a small code file
    (``relation_b.txt``); the last record per code wins, null on a miss."""
    prod = feed_records(products_feed, "relation_a.txt").withColumn("_p", tokens("record", "|"))
    prod = prod.where(F.size("_p") >= 3).select(
        field_at("_p", 0).alias("product_id"), field_at("_p", 1).alias("product_price"),
        field_at("_p", 2).alias("product_code"))
    look = feed_records(lookup_feed, "relation_b.txt").withColumn("_p", tokens("record", "|"))
    look = look.where(F.size("_p") >= 2).select(
        "file_path", "line_no", field_at("_p", 0).alias("product_code"),
        field_at("_p", 1).alias("product_desc"))
    joined = lookup_join(prod, _last_description(look), "product_code", "product_desc",
                         strategy="broadcast")
    return joined.select("product_id", "product_price", "product_desc")


def product_desc_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product records with the looked-up description, null on a miss."""
    feed = _feed(spark, folder)
    return product_desc_lookup(feed, feed)


def run_product_desc_lookup_job(spark: SparkSession, products_path: str, lookup_path: str,
                                output_path: str) -> DataFrame:
    """Write ``product_id<TAB>price,desc`` lines sorted bytewise by product_id,
    a missing description printed as ``null``; replaces earlier output."""
    r = product_desc_lookup(load_feed(spark, products_path), load_feed(spark, lookup_path))
    write_key_value(r, output_path, "product_id",
                    F.concat(F.coalesce("product_price", F.lit("null")), F.lit(","),
                             F.coalesce("product_desc", F.lit("null"))),
                    order_by=["product_id"])
    return r
