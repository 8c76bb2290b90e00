"""Grouped aggregations: per-key means, tag counts and weekday totals.

All are plain ``groupBy().agg()`` so Spark aggregates partially before the
shuffle; a key that holds a large share of the rows costs one partial row
per task, not one huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import weekday_of
from tallyloom.functions.text import trim_control


def group_average(df: DataFrame, key: str, value: str, out: str = "average",
                  count_col: str | None = None) -> DataFrame:
    """Mean of the non-null ``value`` per ``key`` (null key is one group)."""
    aggs = [F.avg(value).alias(out)]
    if count_col:
        aggs.append(F.count(value).alias(count_col))
    return df.groupBy(key).agg(*aggs)


def explode_tags(df: DataFrame, tags, out: str = "tag", keep: list | None = None,
                 position: str | None = None) -> DataFrame:
    """One row per element of the array column ``tags`` (null or empty arrays
    give no rows), optionally with its 0-based ``position``."""
    tags = F.col(tags) if isinstance(tags, str) else tags
    keep = keep or []
    if position:
        return df.select(*keep, F.posexplode(tags).alias(position, out)).withColumn(
            position, F.col(position).cast("int"))
    return df.select(*keep, F.explode(tags).alias(out))


def pipe_pieces(s) -> Column:
    """Non-empty pieces of a '|'-separated field, untrimmed, order and repeats kept."""
    s = F.col(s) if isinstance(s, str) else s
    return F.filter(F.split(s, r"\|", -1), lambda x: x != "")


def weekday_totals(df: DataFrame, base: str, date_text: str, trips: str, vehicles: str,
                   order: str = "mdy", trim: bool = False) -> DataFrame:
    """Sum trips and vehicles per base and weekday label of a date text.

    ``order`` is the date's field order (``"mdy"`` or ``"dmy"``), read
    leniently; an unreadable date gives the weekday ''. With ``trim`` the base
    and the date text are first stripped of characters up to U+0020. Sums are
    64-bit; nulls are skipped and a sum over nulls only is null.
    """
    b = trim_control(base) if trim else F.col(base)
    d = trim_control(date_text) if trim else F.col(date_text)
    return (df.select(b.alias("base_number"),
                      weekday_of(d, order).alias("weekday"),
                      F.col(trips).cast("bigint").alias("_t"),
                      F.col(vehicles).cast("bigint").alias("_v"))
            .groupBy("base_number", "weekday")
            .agg(F.sum("_t").alias("trips"), F.sum("_v").alias("active_vehicles")))
