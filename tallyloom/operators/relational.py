"""Filters, projections, joins and lookups.

Lookup tables are broadcast only behind a size check: the lookup is reduced
first (one row per key), its rows counted and their bytes measured, and it
is broadcast only under both limits; larger lookups take a shuffle join,
where adaptive execution splits skewed fact partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def filter_at_least(df: DataFrame, column: str, threshold) -> DataFrame:
    """Rows whose ``column`` is at least ``threshold`` (inclusive); nulls dropped.

    The comparison reaches the Parquet scan as a pushed filter.
    """
    return df.where(F.col(column) >= F.lit(threshold))


def select_project(df: DataFrame, predicate: Column, columns: list) -> DataFrame:
    """Filter, then keep ``columns``; duplicates stay and nothing is shuffled."""
    return df.where(predicate).select(*columns)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def latest_per_key(df: DataFrame, key: list, order: list, keep: list | None = None) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` (compared left to
    right, nulls lowest). ``keep`` lists the columns returned besides the key.

    Implemented as ``max(struct(order..., keep...))`` per key, which Spark
    aggregates partially on the map side, so a hot key costs one row per task.
    """
    keep = keep if keep is not None else [c for c in df.columns if c not in key]
    payload = list(order) + [c for c in keep if c not in order]
    best = F.max(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(payload)]))
    agg = df.groupBy(*key).agg(best.alias("_best"))
    return agg.select(*key, *[F.col(f"_best._{payload.index(c)}").alias(c) for c in keep])


def size_checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                           max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES):
    """``broadcast(df)`` when it has at most ``max_rows`` rows taking at most
    ``max_bytes`` (measured as their JSON text), else ``df`` as is.

    Returns ``(side, broadcast?)``. Every task measures its own rows, so the
    check passes no rows on.
    """
    measured = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))).alias("b")).first()
    small = measured["n"] <= max_rows and (measured["b"] or 0) <= max_bytes
    return (F.broadcast(df), True) if small else (df, False)


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, value: str,
                default=None, strategy: str = "broadcast",
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Left outer join of ``facts`` with a lookup holding one row per ``key``.

    Every fact row appears once; ``value`` is the lookup's value for an
    exactly equal key, or ``default`` on a miss or a null key. ``strategy``
    ``"broadcast"`` ships a size-checked lookup to every task (map-side join);
    ``"shuffle"`` repartitions both sides on the key (reduce-side join).
    """
    if strategy == "broadcast":
        side, _ = size_checked_broadcast(lookup.select(key, value), max_broadcast_rows)
    elif strategy == "shuffle":
        # Dealt anew, the lookup no longer lies by key: both sides are then
        # shuffled for the join, and Spark can split a key that many facts share.
        parts = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        side = lookup.select(key, value).repartition(parts).hint("merge")
    else:
        raise ValueError("strategy must be 'broadcast' or 'shuffle'")
    out = facts.join(side.withColumnRenamed(key, "_lk"), F.col(key) == F.col("_lk"), "left").drop("_lk")
    if default is not None:
        out = out.withColumn(value, F.coalesce(F.col(value), F.lit(default)))
    return out


def anti_lookup(facts: DataFrame, lookup: DataFrame, key: str,
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Fact rows whose ``key`` is null or equals no lookup key."""
    keys = lookup.select(F.col(key).alias("_lk")).where(F.col("_lk").isNotNull()).distinct()
    side, _ = size_checked_broadcast(keys, max_broadcast_rows)
    return facts.join(side, F.col(key) == F.col("_lk"), "left_anti")


def all_outer_joins(left: DataFrame, right: DataFrame, key: str,
                    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Inner, left, right and full outer equi-joins on ``key`` in one pass.

    Each output row carries ``join_kind``. A matched pair belongs to all four
    joins, a left-only row to ``left`` and ``full``, a right-only row to
    ``right`` and ``full``. The matched and left-only rows come from one left
    join; the right-only rows from an anti join against the distinct left
    keys. With a small right side both joins are broadcast, so a key held by a
    large share of the left rows never lands in one task.
    """
    right_cols = [c for c in right.columns if c != key]
    left_cols = [c for c in left.columns if c != key]
    r = right.withColumnRenamed(key, "_rk").withColumn("_matched", F.lit(True))
    r_side, _ = size_checked_broadcast(r, max_broadcast_rows)
    lj = left.join(r_side, F.col(key) == F.col("_rk"), "left")
    kinds = F.when(F.col("_matched"), F.array(*[F.lit(k) for k in ("inner", "left", "right", "full")])
                   ).otherwise(F.array(F.lit("left"), F.lit("full")))
    left_part = lj.select(F.explode(kinds).alias("join_kind"), F.col(key),
                          *left_cols, *right_cols)
    lkeys = left.select(F.col(key).alias("_lk")).where(F.col("_lk").isNotNull()).distinct()
    lk_side, _ = size_checked_broadcast(lkeys, max_broadcast_rows)
    r_only = right.join(lk_side, F.col(key) == F.col("_lk"), "left_anti")
    right_part = r_only.select(F.explode(F.array(F.lit("right"), F.lit("full"))).alias("join_kind"),
                               F.col(key),
                               *[F.lit(None).cast(t).alias(c) for c, t in left.dtypes if c != key],
                               *right_cols)
    return left_part.unionByName(right_part)
