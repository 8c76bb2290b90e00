"""Input loaders shared by the jobs: a job's input path may name a Parquet
table or a folder of raw text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import tokens
from tallyloom.sources.feeds import read_feed_folder
from tallyloom.sources.lines import read_text_files


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def load_text_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, body)`` from a Parquet table of files or a raw folder."""
    if _is_parquet(path):
        return spark.read.parquet(path).select("file_name", "body")
    return read_text_files(spark, path)


def load_feed(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, line_no, line)`` from a Parquet feed table or a raw folder."""
    if _is_parquet(path):
        return spark.read.parquet(path).select("file_path", "line_no", "line")
    return read_feed_folder(spark, path)


def load_cells(spark: SparkSession, path: str, *names: str) -> DataFrame:
    """Matrix cells ``(row_id, col_id, value)`` of the named matrices, or of all
    when none is named: from a Parquet table, or from a folder of raw ``row col
    value`` lines, where file ``matrix_<name>.txt`` holds matrix ``<name>``.
    Lines with fewer than three fields are skipped."""
    if _is_parquet(path):
        df = spark.read.parquet(path)
        if names:
            df = df.where(F.col("matrix_name").isin(*names))
        return df.select("row_id", "col_id", "value")
    lines = spark.read.text(path)
    if names:
        lines = lines.where(F.col("_metadata.file_name").isin(*[f"matrix_{n}.txt" for n in names]))
    t = lines.select(tokens("value").alias("t")).where(F.size("t") >= 3)
    return t.select(F.col("t")[0].cast("int").alias("row_id"), F.col("t")[1].cast("int").alias("col_id"),
                    F.col("t")[2].cast("int").alias("value"))


def load_matrix(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One matrix: ``name`` from a Parquet table, or all cells of a raw path."""
    return load_cells(spark, path, *([name] if _is_parquet(path) else []))


def load_points(spark: SparkSession, path: str) -> DataFrame:
    """Points ``(x, y)``: from a Parquet table or raw ``x,y`` lines (lines with
    fewer than two fields skipped)."""
    if _is_parquet(path):
        return spark.read.parquet(path)
    t = spark.read.text(path).select(tokens("value", ",").alias("t")).where(F.size("t") >= 2)
    return t.select(F.col("t")[0].cast("double").alias("x"), F.col("t")[1].cast("double").alias("y"))
