"""Weighted word index, ranked and phrase search, and next-word frequencies of text files."""

from __future__ import annotations

import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import WHITESPACE_TOKEN, tokens
from tallyloom.operators.text import body_words, spread
from tallyloom.plans.inputs import load_text_files
from tallyloom.sources.lines import lines_of_bodies, words_of_lines
from tallyloom.sources.sinks import write_table
from tallyloom.sources.tables import load_table

QUERIES = ["renvel chelrika", "東京 naïve", "that was the"]


def with_word_figure(rows: DataFrame, figure, name: str) -> DataFrame:
    """``rows`` with an aggregate over all rows of the same ``word``.

    The aggregates are dealt anew before the join: both sides are then shuffled
    for it, so Spark may broadcast the small one or split a frequent word.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.join(rows.groupBy("word").agg(figure.alias(name)).repartition(parts), "word")


def word_weights(files: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """How strongly each word characterises each file that contains it:
    ``word, file_name, occurrences, files, weight``.

    ``files`` counts the files with the word, and ``weight`` is occurrences x
    ln(all files / files with the word). With ``words`` (a small table with a
    column ``word``) only those are weighed.
    """
    found = body_words(files)
    if words is not None:
        found = found.join(F.broadcast(words.select("word").distinct()), "word", "left_semi")
    counts = found.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("occurrences"))
    weighed = with_word_figure(counts, F.count(F.lit(1)), "files")
    return weighed.select("word", "file_name", "occurrences", "files",
                          (F.col("occurrences") * F.ln(F.lit(files.count()) / F.col("files"))).alias("weight"))


def tf_idf_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """The weight of every word in every text file that contains it."""
    return word_weights(load_table(spark, folder, "text_files"))


def run_tf_idf_index_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the weighted word index of the files at ``input_path`` as Parquet,
    replacing earlier output."""
    write_table(word_weights(load_text_files(spark, input_path)), output_path)


def ranked_search(files: DataFrame, queries: list[str], k: int = 10) -> DataFrame:
    """The ``k`` files that match each query best: ``query_no, rank, file_name, score``.

    A file's score is the sum of the weights of the query's distinct words in
    it, to 6 decimals; ties go to the smaller name. Only words of the queries
    are counted, and each task passes on its ``k`` best files of a query.
    """
    if k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    terms = files.sparkSession.createDataFrame(
        [(i, word) for i, text in enumerate(queries) for word in sorted(set(re.findall(WHITESPACE_TOKEN, text)))],
        "query_no int, word string")
    scores = (word_weights(files, terms).join(F.broadcast(terms), "word").groupBy("query_no", "file_name")
              .agg(F.round(F.sum("weight"), 6).alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_no").orderBy(F.desc("score"), "file_name"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k).select("query_no", "rank", "file_name", "score")


def ranked_search_job(spark: SparkSession, folder: str, queries: list[str] = QUERIES, k: int = 10) -> DataFrame:
    """The files that match each of a batch of queries best."""
    return ranked_search(load_table(spark, folder, "text_files"), queries, k)


def run_ranked_search_job(spark: SparkSession, input_path: str, output_path: str, queries: list[str],
                          k: int = 10) -> None:
    """Search the files at ``input_path`` for each query text and write the
    best matches as Parquet, replacing earlier output."""
    write_table(ranked_search(load_text_files(spark, input_path), queries, k), output_path)


def next_words(files: DataFrame) -> DataFrame:
    """How often each word directly follows another on a line, and the share of
    all words that follow it: ``word, next_word, count, share``."""
    words = lines_of_bodies(spread(files)).select(tokens("line").alias("w"))
    before = F.slice("w", F.lit(1), F.greatest(F.size("w") - 1, F.lit(0)))
    pairs = (words.select(F.explode(F.zip_with(before, F.slice("w", F.lit(2), F.size("w")), lambda a, b: F.struct(
        a.alias("word"), b.alias("next_word")))).alias("pair")).select("pair.*"))
    counts = pairs.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("count"))
    return with_word_figure(counts, F.sum("count"), "total").select(
        "word", "next_word", "count", (F.col("count") / F.col("total")).alias("share"))


def next_word_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which words follow each word of the text files, and how often."""
    return next_words(load_table(spark, folder, "text_files").select("file_name", "body"))


def run_next_word_frequency_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the next-word frequencies of the files at ``input_path`` as
    Parquet, replacing earlier output."""
    write_table(next_words(load_text_files(spark, input_path)), output_path)


PHRASES = ["of the", "that was the", "東京 the"]


def phrase_search(files: DataFrame, phrases: list[str] = PHRASES) -> DataFrame:
    """Every place where a phrase occurs word for word on a line: ``phrase_no,
    file_name, offset`` (that of its first word in the inverted index).

    Only lines that hold all words of a phrase are cut into words, and only
    words of phrases go on. Each says where a phrase would begin if it were
    part of it; the phrase is there if all its words agree.
    """
    split = [re.findall(WHITESPACE_TOKEN, phrase) for phrase in phrases]
    if not all(split):
        raise ValueError("a phrase has no words")
    if not split:
        raise ValueError("there are no phrases")
    terms = files.sparkSession.createDataFrame(
        [(no, len(words), at, word) for no, words in enumerate(split) for at, word in enumerate(words)],
        "phrase_no int, size int, at int, word string")
    lines = lines_of_bodies(files, with_offsets=True)
    promising = [reduce(and_, [F.col("line").contains(word) for word in set(words)]) for words in split]
    found = words_of_lines(lines.where(reduce(or_, promising))).join(F.broadcast(terms), "word")
    begins = found.groupBy("phrase_no", "size", "file_name", "line_no", (F.col("position") - F.col("at")).alias("begin"))
    return (begins.agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("offset")).where("n = size")
            .select("phrase_no", "file_name", "offset"))


def phrase_search_job(spark: SparkSession, folder: str, phrases: list[str] = PHRASES) -> DataFrame:
    """Every place in the text files where one of the phrases occurs."""
    return phrase_search(load_table(spark, folder, "text_files"), phrases)


def run_phrase_search_job(spark: SparkSession, input_path: str, output_path: str, phrases: list[str]) -> None:
    """Write every place where one of the phrases occurs in the files at
    ``input_path`` as Parquet, replacing earlier output."""
    write_table(phrase_search(load_text_files(spark, input_path), phrases), output_path)
