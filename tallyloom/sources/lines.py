"""Lines and word occurrences of text files.

Lines end at LF; a CR right before the LF belongs to the terminator. A file
that ends in a terminator has no empty line after it, and an empty file has
no lines.

Two inputs are supported. A table of whole files has one row ``(name, body)``
per file (:func:`lines_of_bodies`): byte offsets are a running sum over the
lines of a file and word offsets a running sum over the words of a line; the
bodies are hash-partitioned by file name once, before they are exploded, so
both windows reuse that partitioning and no line or word row is shuffled.
A folder of raw files is read in splits (:func:`read_lines`), so no file is
ever held in one row and a large file is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import WHITESPACE_TOKEN, file_base_name, strip_final_cr, utf16_length
from tallyloom.session import written


def read_text_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row ``(file_name, body)`` per raw text file under ``path``."""
    # wholetext goes to text() itself: its keyword default would override an
    # earlier .option("wholetext", ...).
    return (spark.read.option("recursiveFileLookup", "true" if recursive else "false")
            .text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("value").alias("body")))


def lines_of_bodies(files: DataFrame, name_col: str = "file_name", body_col: str = "body",
                    with_offsets: bool = False, keep_cr: bool = False) -> DataFrame:
    """One row per line: ``name_col``, ``line_no`` (from 0), ``line`` and, with
    ``with_offsets``, ``offset``: the UTF-8 byte position where the line starts.

    Every terminator counts its bytes (1 for LF, 2 for CRLF). With
    ``keep_cr`` only the LF is removed, as raw feed lines are stored.
    """
    body = F.col(body_col)
    raw = F.split(body, "\n", -1)
    n_lines = (F.when(body == "", F.lit(0))
               .otherwise(F.size(raw) - F.when(body.endswith("\n"), 1).otherwise(0)))
    src = files
    if with_offsets:
        # A fixed count (the session's shuffle partitions): each body byte
        # becomes many line and word rows, so coalescing partitions by input
        # bytes would leave cores idle.
        n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        src = files.repartition(n, name_col)
    # The line array and its size are computed before the generator so that
    # only the name and the count travel with each generated line, never
    # the whole body.
    pieces = src.select(F.col(name_col), F.size(raw).alias("_n_raw"),
                        F.slice(raw, 1, n_lines).alias("_pieces"))
    exploded = pieces.select(F.col(name_col), "_n_raw",
                             F.posexplode("_pieces").alias("line_no", "_piece"))
    terminated = F.col("line_no") < F.col("_n_raw") - 1
    out = exploded.select(
        F.col(name_col),
        F.col("line_no").cast("bigint").alias("line_no"),
        (F.col("_piece") if keep_cr else
         F.when(terminated, strip_final_cr("_piece")).otherwise(F.col("_piece"))).alias("line"),
        (F.octet_length("_piece") + 1).cast("bigint").alias("_bytes"),
    )
    if not with_offsets:
        return out.drop("_bytes")
    running = Window.partitionBy(name_col).orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return out.select(
        F.col(name_col), "line_no",
        (F.sum("_bytes").over(running) - F.col("_bytes")).alias("offset"),
        "line",
    )


def words_of_lines(lines: DataFrame, name_col: str = "file_name", pattern: str = WHITESPACE_TOKEN,
                   window_keys: list | None = None) -> DataFrame:
    """Word occurrences of lines carrying ``offset``: ``word``, ``name_col``,
    ``file`` (the name after its last '/'), ``line_no``, ``position`` (index
    among the line's words) and ``offset`` = line start offset + the sum,
    over earlier words on the line, of their length in UTF-16 code units
    plus one.

    ``window_keys`` are extra columns the lines are partitioned by; adding
    them to the per-line window lets it reuse that partitioning.
    """
    keys = [name_col] + list(window_keys or []) + ["line_no"]
    words = lines.select(
        *[F.col(c) for c in keys], "offset",
        F.posexplode(F.regexp_extract_all("line", F.lit(pattern), 0)).alias("position", "word"),
    ).withColumn("_w", utf16_length("word") + 1)
    running = Window.partitionBy(*keys).orderBy("position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    file_col = (file_base_name(F.col(name_col)) if dict(lines.dtypes)[name_col] == "string"
                else F.col(name_col).cast("string"))
    return words.select(
        "word",
        F.col(name_col),
        file_col.alias("file"),
        "line_no",
        F.col("position").cast("int").alias("position"),
        (F.col("offset") + F.sum("_w").over(running) - F.col("_w")).cast("bigint").alias("offset"),
    )


def token_occurrences(files: DataFrame, name_col: str = "file_name", body_col: str = "body",
                      pattern: str = WHITESPACE_TOKEN) -> DataFrame:
    """One row per word occurrence of whole-file rows, with the offset an
    inverted index assigns it (see :func:`words_of_lines`)."""
    lines = lines_of_bodies(files, name_col, body_col, with_offsets=True)
    return words_of_lines(lines, name_col, pattern)


def read_lines(spark: SparkSession, path: str, with_offsets: bool = False,
               max_broadcast_rows: int = 2_000_000, keep_cr: bool = False) -> DataFrame:
    """One row per line of every raw text file under ``path``: ``file_name``,
    ``line_no``, ``line`` and, with ``with_offsets``, the line's byte
    ``offset`` (plus the ``_block`` the line was read from, which the lines
    are partitioned by).

    Files are read in splits, so a file of any size is read in parallel.
    Lines end at LF and keep a CR until it is known to precede an LF. Each
    split's line count and byte total are aggregated (one small row per
    split), prefix-summed per file and joined back, broadcast when the
    number of splits allows (``keep_cr`` keeps every CR, removing only the
    LF); a line's number is its split's first line
    number plus its position within the split, taken from the row id the
    scan assigns. Byte offsets add a running sum within each split: a
    window no larger than one split.
    """
    from tallyloom.operators.relational import size_checked_broadcast

    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_size").alias("_size"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq"),
                   F.col("value").alias("_piece")))
    blocks = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.octet_length("_piece") + 1).alias("_b"),
        F.min("_seq").alias("_first"),
        F.max("_size").alias("_size"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_name")
    starts = blocks.select(
        "file_name", "_block", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_line_base"),
        F.coalesce(F.sum("_b").over(before), F.lit(0)).alias("_byte_base"),
        F.sum("_n").over(whole).alias("_lines"),
        (F.sum("_b").over(whole) == F.col("_size") + 1).alias("_open_end"))
    # Written, so that the text is read once for the counts and once for the lines.
    side, _ = size_checked_broadcast(written(starts, "line-starts"), max_broadcast_rows)
    joined = raw.drop("_size").join(side, ["file_name", "_block"])
    line_no = (F.col("_line_base") + F.col("_seq") - F.col("_first")).cast("bigint")
    terminated = ~(F.col("_open_end") & (line_no == F.col("_lines") - 1))
    out = joined.select(
        "file_name", line_no.alias("line_no"),
        (F.col("_piece") if keep_cr else
         F.when(terminated, strip_final_cr("_piece")).otherwise(F.col("_piece"))).alias("line"),
        "_block", "_byte_base", "_seq",
        (F.octet_length("_piece") + 1).cast("bigint").alias("_bytes"))
    if not with_offsets:
        return out.select("file_name", "line_no", "line")
    running = Window.partitionBy("file_name", "_block").orderBy("_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return out.select(
        "file_name", "line_no",
        (F.col("_byte_base") + F.sum("_bytes").over(running) - F.col("_bytes")).alias("offset"),
        "line", "_block")
