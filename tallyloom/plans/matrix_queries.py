"""Queries and jobs over sparse integer matrices stored as coordinate cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.matrix import (
    cell_key, cells_of, matrix_add, matrix_multiply, matrix_sum, rows_by_column,
)
from tallyloom.operators.ranking import global_ordinal
from tallyloom.plans.inputs import load_cells, load_matrix
from tallyloom.sources.sinks import write_key_value, write_lines
from tallyloom.sources.tables import load_table


def _cells(spark, folder):
    return load_table(spark, folder, "matrix_cells")


def matrix_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cell-wise sum over every matrix cell."""
    return matrix_sum(_cells(spark, folder).select("row_id", "col_id", "value"))


def run_matrix_sum_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``row,col<TAB>sum`` lines ordered bytewise by ``row,col``."""
    r = matrix_sum(load_cells(spark, input_path))
    write_key_value(r, output_path, cell_key(), "value_sum", order_by=[cell_key()])
    return r


def matrix_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of every row and of every column of each matrix, from one scan."""
    lines = F.explode(F.array(F.struct(F.lit("row").alias("axis"), F.col("row_id").alias("line_id")),
                              F.struct(F.lit("col").alias("axis"), F.col("col_id").alias("line_id")))).alias("line")
    return (_cells(spark, folder).select("matrix_name", lines, "value").select("matrix_name", "line.*", "value")
            .groupBy("matrix_name", "axis", "line_id").agg(F.sum(F.col("value").cast("bigint")).alias("total")))


def matrix_add_job(spark: SparkSession, folder: str) -> DataFrame:
    """A + C over the cells of matrices 'a' and 'c'."""
    cells = _cells(spark, folder)
    return matrix_add(cells_of(cells, "a"), cells_of(cells, "c"))


def run_matrix_add_job(spark: SparkSession, a_path: str, b_path: str, output_path: str,
                       a_name: str = "a", b_name: str = "c") -> DataFrame:
    """Write ``(row,col,value)`` lines; fails if the output exists."""
    r = matrix_add(load_matrix(spark, a_path, a_name), load_matrix(spark, b_path, b_name))
    line = F.concat(F.lit("("), F.concat_ws(",", F.col("row_id").cast("string"),
                                             F.col("col_id").cast("string"),
                                             F.coalesce(F.col("value").cast("string"), F.lit("null"))),
                    F.lit(")"))
    write_lines(r, output_path, line)
    return r


def matrix_multiply_job(spark: SparkSession, folder: str) -> DataFrame:
    """A x B over the cells of matrices 'a' and 'b'."""
    cells = _cells(spark, folder)
    return matrix_multiply(cells_of(cells, "a"), cells_of(cells, "b"))


def run_matrix_multiply_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``i j<TAB>value`` lines, replacing earlier output."""
    r = matrix_multiply(load_cells(spark, input_path, "a"), load_cells(spark, input_path, "b"))
    write_key_value(r, output_path, F.concat_ws(" ", F.col("row_id").cast("string"),
                                                F.col("col_id").cast("string")), "value")
    return r


def matrix_sum_product(spark: SparkSession, folder: str) -> DataFrame:
    """(A + C) x B."""
    cells = _cells(spark, folder)
    return matrix_multiply(cells_of(cells, "a", "c"), cells_of(cells, "b"))


def cell_sums_text_order(spark: SparkSession, folder: str) -> DataFrame:
    """Cell sums numbered in bytewise order of their text key ``row,col``."""
    sums = matrix_sum(_cells(spark, folder).select("row_id", "col_id", "value"))
    keyed = sums.select(cell_key().alias("cell_key"), "value_sum")
    return global_ordinal(keyed, ["cell_key"])


def matrix_rows_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Each row of matrix 'a' as its cells ordered by column."""
    return rows_by_column(cells_of(_cells(spark, folder), "a"))
