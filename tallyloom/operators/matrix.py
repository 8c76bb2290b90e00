"""Sparse integer matrices stored as coordinate cells ``(row_id, col_id, value)``.

Values are summed in 64-bit integers. A cell repeated in the input adds up;
a cell whose values are all null is absent from products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.relational import DEFAULT_MAX_BROADCAST_ROWS, size_checked_broadcast


def cells_of(cells: DataFrame, *names: str) -> DataFrame:
    """Cells of the named matrices, as ``(row_id, col_id, value)``."""
    return cells.where(F.col("matrix_name").isin(*names)).select("row_id", "col_id", "value")


def matrix_sum(cells: DataFrame, out: str = "value_sum") -> DataFrame:
    """Cell-wise sum of every input cell; zero sums kept, null when all values are null."""
    return cells.groupBy("row_id", "col_id").agg(F.sum(F.col("value").cast("bigint")).alias(out))


def matrix_add(a: DataFrame, b: DataFrame) -> DataFrame:
    """A + B; a cell present on one side only passes through."""
    return matrix_sum(a.select("row_id", "col_id", "value").unionByName(
        b.select("row_id", "col_id", "value")), out="value")


def dense_values(cells: DataFrame) -> DataFrame:
    """One row per cell with at least one non-null value, its values summed."""
    return (cells.where(F.col("value").isNotNull())
            .groupBy("row_id", "col_id").agg(F.sum(F.col("value").cast("bigint")).alias("value")))


def matrix_multiply(a: DataFrame, b: DataFrame,
                    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """C[i,j] = sum over x of A[i,x] * B[x,j] for any shapes.

    Only x present on both sides contribute; (i, j) with no contributing pair
    is omitted, a zero sum is kept. The join on the inner index broadcasts
    the right operand when its cell count is small, so each task multiplies
    its A cells locally and aggregates partially before the shuffle on (i, j).
    """
    av = dense_values(a).select(F.col("row_id").alias("i"), F.col("col_id").alias("x"),
                                F.col("value").alias("av"))
    bv = dense_values(b).select(F.col("row_id").alias("x"), F.col("col_id").alias("j"),
                                F.col("value").alias("bv"))
    side, _ = size_checked_broadcast(bv, max_broadcast_rows)
    prod = av.join(side, "x").select("i", "j", (F.col("av") * F.col("bv")).alias("p"))
    return prod.groupBy("i", "j").agg(F.sum("p").alias("value")).select(
        F.col("i").alias("row_id"), F.col("j").alias("col_id"), "value")


def rows_by_column(cells: DataFrame) -> DataFrame:
    """Each row as its list of ``(col_id, value)`` cells ordered by column,
    then by value with null first; repeated cells kept."""
    return cells.groupBy("row_id").agg(
        F.array_sort(F.collect_list(F.struct("col_id", "value"))).alias("cells"))


def cell_key(row="row_id", col="col_id"):
    """Text key ``row,col`` in plain decimal."""
    return F.concat(F.col(row).cast("string"), F.lit(","), F.col(col).cast("string"))
