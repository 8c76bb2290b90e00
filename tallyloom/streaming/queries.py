"""Streaming queries: each ``start_*`` function starts a query and returns the
``StreamingQuery``; :func:`read_result` reads the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyloom.functions.text import split_fields
from tallyloom.operators.aggregates import weekday_totals
from tallyloom.operators.ranking import top_k
from tallyloom.operators.text import index_by_file
from tallyloom.operators.upsert import BatchTable
from tallyloom.plans.feed_queries import genre_counts_last_field
from tallyloom.plans.table_queries import VIDEO_COLUMNS
from tallyloom.sources.lines import lines_of_bodies, token_occurrences


def source(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


TRIGGER_INTERVAL = "10 seconds"


def _start(df: DataFrame, handler, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    """Start with ``availableNow`` (process what has arrived, then stop) or,
    for a long-running query, a micro-batch every ``TRIGGER_INTERVAL``."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=TRIGGER_INTERVAL)
    return w.start()


def _replace_sink(spark: SparkSession, table_root: str, key: list):
    log = BatchTable(spark, table_root, key)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
    return handle


def read_result(spark: SparkSession, table_root: str, key: list, order: list | None = None
                ) -> DataFrame | None:
    """The current table kept by a streaming query: its batches resolved
    by ``key`` (newest change wins, or greatest by ``order``)."""
    return BatchTable(spark, table_root, key, order).read()


def read_word_counts(spark: SparkSession, table_root: str) -> DataFrame | None:
    """Table of :func:`start_word_count`."""
    return read_result(spark, table_root, ["word"])


def read_genre_averages(spark: SparkSession, table_root: str) -> DataFrame | None:
    """Table of :func:`start_genre_average`."""
    return read_result(spark, table_root, ["genre"])


def read_weekday_totals(spark: SparkSession, table_root: str) -> DataFrame | None:
    """Table of :func:`start_weekday_totals`."""
    return read_result(spark, table_root, ["base_number", "weekday"])


def read_genre_counts(spark: SparkSession, table_root: str) -> DataFrame | None:
    """Table of :func:`start_genre_count`."""
    return read_result(spark, table_root, ["genre"])


def read_video_snapshot(spark: SparkSession, table_root: str) -> DataFrame | None:
    """Table of :func:`start_video_snapshot`."""
    return read_result(spark, table_root, ["video_id"], SNAPSHOT_ORDER)


def start_word_count(spark, source_folder: str, schema: StructType, checkpoint: str, table_root: str,
                     available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Running single-space word counts of arriving text files ``(file_name, body)``."""
    files = source(spark, source_folder, schema, files_per_batch)
    words = lines_of_bodies(files.select("file_name", "body")).select(
        F.explode(split_fields("line", " ")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    sink = _replace_sink(spark, table_root, ["word"])
    return _start(counts, sink, checkpoint, "update", available_now)


def start_genre_average(spark, source_folder: str, schema: StructType, checkpoint: str, table_root: str,
                        available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Running mean rating per genre of arriving video crawls."""
    videos = source(spark, source_folder, schema, files_per_batch)
    avgs = videos.groupBy("genre").agg(F.avg("rating").alias("average"))
    sink = _replace_sink(spark, table_root, ["genre"])
    return _start(avgs, sink, checkpoint, "update", available_now)


def read_top_genres(spark: SparkSession, table_root: str, k: int = 5) -> DataFrame:
    """Top k genres by average from the table kept by :func:`start_genre_average`."""
    avgs = read_genre_averages(spark, table_root)
    ok = avgs.where(F.col("genre").isNotNull() & F.col("average").isNotNull())
    return top_k(ok, k, [F.col("average").desc(), F.col("genre").asc()])


def start_weekday_totals(spark, source_folder: str, schema: StructType, checkpoint: str, table_root: str,
                         available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Running month-first weekday totals of arriving trip reports."""
    trips = source(spark, source_folder, schema, files_per_batch)
    totals = weekday_totals(trips, "base_number", "trip_date", "trips", "active_vehicles", order="mdy")
    return _start(totals, _replace_sink(spark, table_root, ["base_number", "weekday"]), checkpoint,
                  "update", available_now)


def start_genre_count(spark, source_folder: str, schema: StructType, checkpoint: str, table_root: str,
                      available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Running genre counts of arriving raw movie feed lines."""
    feed = source(spark, source_folder, schema, files_per_batch)
    counts = genre_counts_last_field(feed)
    sink = _replace_sink(spark, table_root, ["genre"])
    return _start(counts, sink, checkpoint, "update", available_now)


SNAPSHOT_ORDER = ["crawled_at", "views"]


def start_video_snapshot(spark, source_folder: str, schema: StructType, checkpoint: str, table_root: str,
                         available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Keep each video's most recent crawl. Every micro-batch's crawls are
    stored as a batch of the snapshot; a video resolves to its crawl with
    the latest ``crawled_at`` (then most views), so an older or late crawl
    never replaces a newer one and a replayed batch changes nothing."""
    log = BatchTable(spark, table_root, ["video_id"], SNAPSHOT_ORDER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select(*VIDEO_COLUMNS), batch_id)

    crawls = source(spark, source_folder, schema, files_per_batch)
    return _start(crawls, handle, checkpoint, "append", available_now)


CODE_ORDER = ["revised_at", "product_desc"]
CODE_COLUMNS = ["product_code", "product_desc", "revised_at"]


def start_product_code_upsert(spark, source_folder: str, schema: StructType, checkpoint: str,
                              table_root: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Keep the current code table while code revisions stream in: per code,
    the revision with the latest ``revised_at`` (ties to the greatest
    description, null lowest); a late revision never replaces a newer one."""
    log = BatchTable(spark, table_root, ["product_code"], CODE_ORDER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select(*CODE_COLUMNS), batch_id)

    revisions = source(spark, source_folder, schema, files_per_batch)
    return _start(revisions, handle, checkpoint, "append", available_now)


def read_product_codes(spark: SparkSession, table_root: str) -> DataFrame | None:
    """Table of :func:`start_product_code_upsert`."""
    return read_result(spark, table_root, ["product_code"], CODE_ORDER)


def start_inverted_index(spark, source_folder: str, schema: StructType, checkpoint: str, table_root: str,
                         available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Per-file inverted index of arriving text files.

    A file arrives whole in one micro-batch, so its (word, file) rows are
    final when the batch is processed: each batch's index is written as its
    own part ``batch=<id>`` of the table, with no streaming state.
    """
    root = table_root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        idx = index_by_file(token_occurrences(batch.select("file_name", "body")))
        idx.write.mode("overwrite").parquet(f"{root}/batch={batch_id:010d}")

    files = source(spark, source_folder, schema, files_per_batch)
    return _start(files, handle, checkpoint, "append", available_now)


def read_inverted_index(spark: SparkSession, table_root: str) -> DataFrame:
    """The index kept by :func:`start_inverted_index`. Files of the same name
    that came in different batches are one file, as in the batch index."""
    parts = spark.read.parquet(table_root)
    return parts.groupBy("word", "file").agg(
        F.array_sort(F.flatten(F.collect_list("offsets"))).alias("offsets"), F.sum("n").alias("n"))
