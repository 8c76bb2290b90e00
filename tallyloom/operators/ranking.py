"""Top-k reports, sorting by key and global ordinals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import written


def _asc(c) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a list of sort columns), with
    ``rank`` 1..n. ``k < 1`` is an error.

    Spark plans the limit as a bounded per-task top-k (``TakeOrderedAndProject``);
    only the k winners are ranked, in one task.
    """
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    order = [_asc(c) for c in order]
    winners = df.orderBy(*order).limit(k)
    return winners.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_ordinal(df: DataFrame, order: list, name: str = "ordinal") -> DataFrame:
    """Number rows from 1 in the total order ``order`` without a single-task window.

    The rows are range-partitioned and sorted; each task's row count is
    collected per partition (one small row per partition), turned into a
    starting offset by a prefix sum over partitions, and added to the row's
    index within its partition.
    """
    order = [_asc(c) for c in order]
    # Written, so that the counts and the numbering read the same sorted rows.
    tagged = written(df.orderBy(*order)
                     .withColumn("_pid", F.spark_partition_id())
                     .withColumn("_mid", F.monotonically_increasing_id()), "numbered")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    # One row per partition: bounded by the partition count, not the data.
    out = tagged.join(F.broadcast(starts), "_pid")
    return out.select(*df.columns,
                      (F.coalesce(F.col("_start"), F.lit(0)) + local + 1).alias(name))


def sort_by_key(df: DataFrame, key: list, as_text: bool = True) -> DataFrame:
    """Order rows by ``key``: bytewise on the text form of the key when
    ``as_text`` (so ``10,0`` precedes ``2,0``), else by the typed columns.
    The sort is range-partitioned, so no single task holds all rows."""
    if as_text:
        text = F.concat_ws(",", *[F.col(c).cast("string") for c in key])
        return df.orderBy(text)
    return df.orderBy(*key)


def secondary_sort(df: DataFrame, group: str, order: str, value: str, out: str = "values") -> DataFrame:
    """Each group's ``(order, value)`` pairs as one list ordered by ``order``
    (then by value, nulls first). The list holds the whole group."""
    return df.groupBy(group).agg(F.array_sort(F.collect_list(F.struct(order, value))).alias(out))


def sorted_within_groups(df: DataFrame, group: str, order: list) -> DataFrame:
    """Rows clustered by ``group`` and sorted by ``order`` inside each task,
    for groups too large to hold as one list."""
    return df.repartition(group).sortWithinPartitions(group, *order)
