"""Queries and jobs over whole text files: lines, word counts, inverted indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.ranking import top_k
from tallyloom.operators.text import (
    distinct_words_per_file, frequent_words, index_by_file, index_by_source, postings_array,
    postings_text,
    count_space_split_words, space_split_word_count, word_document_frequency as _doc_freq, word_totals,
)
from tallyloom.plans.inputs import load_text_files
from tallyloom.sources.lines import lines_of_bodies, read_lines as read_raw_lines, token_occurrences, words_of_lines
from tallyloom.sources.sinks import write_key_value, write_lines
from tallyloom.sources.tables import load_table


def _files(spark, folder):
    return load_table(spark, folder, "text_files").select("file_name", "body")


def _documents(spark, folder):
    return load_table(spark, folder, "documents").select("doc_id", F.col("text").alias("body"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every text file as one row per line: file_name, line_no, line."""
    return lines_of_bodies(_files(spark, folder))


def read_lines_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with the UTF-8 byte offset at which each starts."""
    return lines_of_bodies(_files(spark, folder), with_offsets=True)


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence with the offset the inverted index assigns it."""
    return token_occurrences(_files(spark, folder))


def inverted_index_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Inverted index split per (word, file): each word's offsets within a file."""
    return index_by_file(token_occurrences(_files(spark, folder)))


def inverted_index(files: DataFrame, sep: str = ":") -> DataFrame:
    """``(word, postings)``: every occurrence as ``file<sep>offset`` plus a space."""
    return postings_text(index_by_source(token_occurrences(files)), sep=sep)


def inverted_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Positional inverted index over all text files, postings as text."""
    return inverted_index(_files(spark, folder))


def inverted_index_spaced_job(spark: SparkSession, folder: str) -> DataFrame:
    """The inverted index with postings rendered ``file : offset``."""
    return inverted_index(_files(spark, folder), sep=" : ")


def _occurrences_at(spark: SparkSession, input_path: str) -> DataFrame:
    """Word occurrences of a Parquet table of files or of a raw folder (read in splits)."""
    if input_path.rstrip("/").endswith(".parquet"):
        return token_occurrences(load_text_files(spark, input_path))
    return words_of_lines(read_raw_lines(spark, input_path, with_offsets=True), window_keys=["_block"])


def run_inverted_index_job(spark: SparkSession, input_path: str, output_path: str,
                           sep: str = ":") -> DataFrame:
    """Write ``word<TAB>postings`` lines for the files at ``input_path``,
    replacing earlier output."""
    result = postings_text(index_by_source(_occurrences_at(spark, input_path)), sep=sep)
    write_key_value(result, output_path, "word", "postings")
    return result


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts with lines split at single spaces only."""
    return space_split_word_count(_files(spark, folder))


def run_word_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``word count`` lines; fails if ``output_path`` exists."""
    if input_path.rstrip("/").endswith(".parquet"):
        result = space_split_word_count(load_text_files(spark, input_path))
    else:
        result = count_space_split_words(read_raw_lines(spark, input_path))
    write_lines(result, output_path, F.concat_ws(" ", "word", F.col("count").cast("string")))
    return result


def word_count_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Single-space word counts over the document corpus."""
    return space_split_word_count(_documents(spark, folder), name_col="doc_id")


def inverted_index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Positional inverted index of the documents, each doc_id a file."""
    occ = token_occurrences(_documents(spark, folder), name_col="doc_id")
    return postings_array(index_by_file(occ, file_col="doc_id"), "doc_id", "doc_id")


def top_k_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most frequent words with counts and ranks; ties to the smaller word."""
    counts = word_totals(_files(spark, folder))
    return top_k(counts, k, [F.col("count").desc(), F.col("word").asc()])


def word_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: number of files containing it and total occurrences."""
    return _doc_freq(_files(spark, folder))


def approx_top_words(spark: SparkSession, folder: str, phi: float = 0.001) -> DataFrame:
    """Words making up at least a share ``phi`` of all word occurrences."""
    return frequent_words(_files(spark, folder), phi)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct words in each text file."""
    return distinct_words_per_file(_files(spark, folder))
