"""What was known at a time, how long it held, and where a series has gaps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.relational import latest_per_key


def values_as_of(log: DataFrame, key: str, time: str, values: list[str], cutoffs: list[datetime],
                 name: str = "cutoff") -> DataFrame:
    """The last row of each ``key`` at or before each of ``cutoffs``:
    ``name, key, *values, time``. A key without such a row has none.

    Rows of a key at the same time rank by ``values``, nulls lowest. Each row
    belongs to the first cut-off that it precedes, and only the newest of a key
    and cut-off is shuffled; it then holds until the key's next one. So a key
    has no more rows than there are cut-offs, however often it was recorded.
    """
    times = sorted(set(cutoffs))
    # A map-side index of cut-offs: the number of those that come too early for a row.
    listed = F.array(*[F.lit(t).cast("timestamp_ntz") for t in times]) if times else F.array().cast("array<timestamp_ntz>")
    at = F.size(F.filter(listed, lambda t: t < F.col(time)))
    newest = latest_per_key(log.withColumn("_at", at).where((F.col("_at") < len(times)) & F.col(time).isNotNull()),
                            [key, "_at"], [time, *values], keep=[time, *values])
    until = F.lead("_at", 1, len(times)).over(Window.partitionBy(key).orderBy("_at"))
    held = newest.withColumn("_until", until)
    return held.select(F.explode(F.slice(listed, F.col("_at") + 1, F.col("_until") - F.col("_at"))).alias(name),
                       key, *values, time)


def validity_spans(log: DataFrame, key: str, value: str, time: str) -> DataFrame:
    """Every value that a key has had: ``key, value, valid_from, valid_to``.

    Of a key's rows at the same time the greatest value counts, nulls lowest. A
    value holds from its time up to, but not including, that of the next row;
    the last one's ``valid_to`` is null.
    """
    each = log.groupBy(key, F.col(time).alias("valid_from")).agg(F.max(value).alias(value))
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return each.select(key, value, "valid_from", following.alias("valid_to"))


def unbroken_periods(days: DataFrame, key: str, day: str) -> DataFrame:
    """The runs of consecutive dates of each key: ``key, first_date, last_date,
    days`` and ``missing_days`` before the next run, null for the last.

    Dates repeat in the input as often as they like; each is counted once
    before a key's dates are put in order. Null dates are left out.
    """
    each = days.where(F.col(day).isNotNull()).select(key, F.col(day).alias("_day")).distinct()
    ordered = Window.partitionBy(key).orderBy("_day")
    # Along a run, the date and its number rise together.
    run = F.unix_date("_day") - F.row_number().over(ordered)
    runs = (each.withColumn("_run", run).groupBy(key, "_run")
            .agg(F.min("_day").alias("first_date"), F.max("_day").alias("last_date"), F.count(F.lit(1)).cast("int").alias("days")))
    following = F.lead("first_date").over(Window.partitionBy(key).orderBy("first_date"))
    return runs.select(key, "first_date", "last_date", "days", (F.date_diff(following, "last_date") - 1).alias("missing_days"))
