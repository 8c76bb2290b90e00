"""Word counts and positional inverted indexes over whole text files.

Words of the index family are maximal runs of characters other than space,
tab, LF, CR and form feed. Words never span lines, so counts that need no
offsets tokenise the whole body at once and skip line splitting.

Index layout. The scalable form is one row per (word, file) with that file's
sorted offsets: a file is a single row, so each group is bounded by one
file. Per-word posting lists are assembled from those rows; for a word that
occurs everywhere the per-word row is as large as its postings, which is what
the per-word layout asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import WHITESPACE_TOKEN, split_fields
from tallyloom.sources.lines import lines_of_bodies


def spread(files: DataFrame) -> DataFrame:
    """Whole-file rows spread over at least the default parallelism.

    Tokenising turns each body into many rows, so a table read as fewer
    splits than there are cores would leave cores idle; with a large input
    (more splits than cores) this changes nothing.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        return files.repartition(parallelism)
    return files


def body_words(files: DataFrame, name_col: str = "file_name", body_col: str = "body",
               pattern: str = WHITESPACE_TOKEN) -> DataFrame:
    """``(name_col, word)``: one row per word occurrence, no offsets."""
    return spread(files).select(F.col(name_col),
                        F.explode(F.regexp_extract_all(body_col, F.lit(pattern), 0)).alias("word"))


def count_space_split_words(lines: DataFrame) -> DataFrame:
    """Count words made by splitting each ``line`` at single spaces only.

    Empty pieces are words (the empty word '') except the empty pieces after
    the last non-empty one: a leading or doubled space and a blank line each
    yield one empty word, a line of only spaces yields none.
    """
    words = lines.select(F.explode(split_fields("line", " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def space_split_word_count(files: DataFrame, name_col: str = "file_name",
                           body_col: str = "body") -> DataFrame:
    """:func:`count_space_split_words` over the lines of whole-file rows."""
    return count_space_split_words(lines_of_bodies(spread(files), name_col, body_col))


def word_totals(files: DataFrame, name_col: str = "file_name", body_col: str = "body") -> DataFrame:
    """``(word, count)`` over all bodies, tokenising at white space."""
    return (body_words(files, name_col, body_col)
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_document_frequency(files: DataFrame, name_col: str = "file_name",
                            body_col: str = "body") -> DataFrame:
    """Per word: the number of distinct files containing it and its total count.

    Each body yields one row per word occurrence and one row per distinct
    word (a body is a whole file, so its distinct words are its file
    count), in a single pass; one aggregation by word, partial before the
    shuffle, sums both.
    """
    words = F.regexp_extract_all(body_col, F.lit(WHITESPACE_TOKEN), 0)
    occ = F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(1).alias("o"), F.lit(0).alias("f")))
    per_file = F.transform(F.array_distinct(words),
                           lambda w: F.struct(w.alias("word"), F.lit(0).alias("o"), F.lit(1).alias("f")))
    rows = spread(files).select(F.inline(F.concat(occ, per_file)))
    return rows.groupBy("word").agg(F.sum("f").cast("bigint").alias("files"),
                                    F.sum("o").cast("bigint").alias("occurrences"))


def distinct_words_per_file(files: DataFrame, name_col: str = "file_name",
                            body_col: str = "body") -> DataFrame:
    """Exact number of distinct words in each body, computed within the row
    (no shuffle). A body without words gives 0."""
    words = F.regexp_extract_all(body_col, F.lit(WHITESPACE_TOKEN), 0)
    return files.select(F.col(name_col), F.size(F.array_distinct(words)).cast("bigint")
                        .alias("distinct_words"))


def frequent_words(files: DataFrame, phi: float, name_col: str = "file_name",
                   body_col: str = "body") -> DataFrame:
    """Words whose count is at least ``phi`` times the total number of word
    occurrences, with their counts (exact, so within any error bound).

    Counting is a partial-then-final aggregation holding one counter per word;
    the total is a scalar subquery over the partial counts.
    """
    counts = word_totals(files, name_col, body_col)
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(phi) * total).select(
        "word", F.col("count").alias("est_count"))


def index_by_file(occurrences: DataFrame, file_col: str = "file") -> DataFrame:
    """``(word, file, offsets, n)``: each word's ascending offsets within one file."""
    return occurrences.groupBy("word", file_col).agg(
        F.array_sort(F.collect_list("offset")).alias("offsets"),
        F.count(F.lit(1)).alias("n"))


def index_by_source(occurrences: DataFrame, name_col: str = "file_name",
                    file_col: str = "file") -> DataFrame:
    """``(word, name_col, file, offsets)`` per word and source file.

    Occurrences come partitioned by the source name, so this grouping needs
    no shuffle: each task aggregates its own files.
    """
    return occurrences.groupBy("word", name_col, file_col).agg(
        F.array_sort(F.collect_list("offset")).alias("offsets"))


def postings_text(per_source: DataFrame, sep: str = ":", file_col: str = "file") -> DataFrame:
    """``(word, postings)`` with every occurrence rendered as ``file<sep>offset``
    followed by one space, ordered by file (bytewise) then offset.

    The per-source offset lists are gathered per word (one shuffle on the
    word) and merged by sorting their ``(file, offset)`` pairs, which also
    merges sources that share a file name.
    """
    parts = per_source.select("word", F.struct(F.col(file_col).alias("f"), F.col("offsets").alias("o"))
                              .alias("p"))
    pairs = F.array_sort(F.flatten(F.transform(
        F.collect_list("p"), lambda x: F.transform(x["o"], lambda o: F.struct(x["f"].alias("f"),
                                                                              o.alias("o"))))))
    rendered = F.transform(pairs, lambda q: F.concat(q["f"], F.lit(sep), q["o"].cast("string"), F.lit(" ")))
    return parts.groupBy("word").agg(F.array_join(rendered, "").alias("postings"))


def postings_array(by_file: DataFrame, file_col: str, file_alias: str) -> DataFrame:
    """``(word, postings array<struct<file_alias, offset>>)`` ordered by file then offset."""
    parts = by_file.select("word", F.struct(F.col(file_col).alias("f"), F.col("offsets").alias("o"))
                           .alias("p"))
    flat = F.flatten(F.transform(
        F.array_sort(F.collect_list("p")),
        lambda x: F.transform(x["o"], lambda o: F.struct(x["f"].alias(file_alias),
                                                         o.alias("offset")))))
    return parts.groupBy("word").agg(flat.alias("postings"))
