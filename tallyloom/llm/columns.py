"""Carrying a caller's columns, whatever their names, beside an operator's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def kept_names(df: DataFrame, *replaced: str) -> list[str]:
    """Names of the columns of ``df`` but for those that an operator replaces;
    case does not matter, as in Spark."""
    return [c for c in df.columns if c.lower() not in replaced]


def named(column: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + column.replace("`", "``") + "`")


def numbered(names: list[str]) -> list[Column]:
    """The columns ``names`` under the names c0, c1 and so on."""
    return [named(c).alias(f"c{i}") for i, c in enumerate(names)]


def restored(names: list[str]) -> list[Column]:
    """What :func:`numbered` renamed, under its first names."""
    return [F.col(f"c{i}").alias(c) for i, c in enumerate(names)]
