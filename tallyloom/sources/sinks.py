"""Text and table sinks.

Key-value jobs replace earlier output; line-writing jobs refuse to overwrite
an existing path. Ordered outputs are globally sorted before the write, so
the part files, read in name order, hold the lines in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _text(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def write_key_value(df: DataFrame, path: str, key, value, sep: str = "\t",
                    order_by=None) -> None:
    """Write ``key<sep>value`` lines, replacing any earlier output at ``path``.

    A null value prints as the text ``null``.
    """
    line = F.concat(F.coalesce(_text(key), F.lit("null")), F.lit(sep),
                    F.coalesce(_text(value), F.lit("null"))).alias("value")
    write_lines(df, path, line, mode="overwrite", order_by=order_by)


def write_lines(df: DataFrame, path: str, line, mode: str = "errorifexists",
                order_by=None) -> None:
    """Write one text line per row. ``mode`` defaults to failing when ``path`` exists."""
    line = F.col(line) if isinstance(line, str) else line
    if order_by is not None:
        cols = order_by if isinstance(order_by, (list, tuple)) else [order_by]
        df = df.orderBy(*cols)
    out = df.select(line.alias("value"))
    out.write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a typed result as Parquet."""
    df.write.mode(mode).parquet(path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob ``pattern``, in any storage Spark can reach."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if one of ``paths`` exists."""
    there = [path for path in paths if matching_paths(spark, path)]
    if there:
        raise FileExistsError(f"output exists: {', '.join(there)}")


JOIN_SUFFIXES = {"inner": "_join", "left": "_leftOuterJoin", "right": "_rightOuterJoin",
                 "full": "_fullOuterJoin"}


def write_joins(joined: DataFrame, output_prefix: str) -> None:
    """Write rows tagged by ``join_kind`` as tab-separated lines, each kind to
    its own output. They are joined once for the four writes."""
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("null"))
                               for c in joined.columns if c != "join_kind"])
    joined = joined.persist()
    try:
        for kind, suffix in JOIN_SUFFIXES.items():
            write_lines(joined.where(F.col("join_kind") == kind), output_prefix + suffix, line)
    finally:
        joined.unpersist()
