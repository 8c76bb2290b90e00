"""Daily trip reports while they stream in: weekly totals that close, and
reports matched with their corrections."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tallyloom.functions.dates import lenient_date
from tallyloom.operators.upsert import BatchTable
from tallyloom.streaming.queries import _start, source

#: Days after the first day of a week from which its reports are late.
OPEN_DAYS = 21
#: Days in which a correction must follow.
CORRECTION_DAYS = 30
#: How far reports may arrive out of order.
DISORDER = "1 day"

_TOTALS = "base_number string, week_start date, trips long"
_STATE = "days array<struct<day: date, reported_at: timestamp_ntz, trips: int, vehicles: int>>"


def _dated(reports: DataFrame) -> DataFrame:
    """Reports with a readable date, and the time of their arrival as Spark's
    watermarks need it."""
    return (reports.withColumn("trip_date", lenient_date("trip_date")).where(F.col("trip_date").isNotNull())
            .withColumn("arrival", F.col("reported_at").cast("timestamp")))


def _with_week(reports: DataFrame) -> DataFrame:
    week = F.to_date(F.date_trunc("week", "trip_date"))
    late = F.col("reported_at") >= F.date_add(week, OPEN_DAYS).cast("timestamp_ntz")
    return _dated(reports).withColumn("week_start", week).withColumn("late", late)


def _rank(report: tuple) -> tuple:
    """The order of reports of one day: arrival, trips, vehicles, nulls lowest."""
    _, reported_at, trips, vehicles = report
    return reported_at, trips is not None, trips or 0, vehicles is not None, vehicles or 0


def update_week(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the current report of each day of a week of a base, and give the
    week's total. The state goes when no report can be in time any more."""
    if state.hasTimedOut:
        state.remove()
        return
    days = {row[0]: tuple(row) for row in state.get[0]} if state.exists else {}
    for batch in batches:
        batch = batch.astype({"trips": "Int64", "active_vehicles": "Int64"}).astype(object)
        for day, at, trips, vehicles in zip(batch["trip_date"], batch["reported_at"], batch["trips"], batch["active_vehicles"]):
            report = (day, pd.Timestamp(at).to_pydatetime(), *(None if pd.isna(v) else int(v) for v in (trips, vehicles)))
            days[day] = max(days.get(day, report), report, key=_rank)
    state.update(([*days.values()],))
    ends = int(pd.Timestamp(key[1]).timestamp() * 1000) + OPEN_DAYS * 86_400_000
    # A day more, as the watermark and the session's time zone need not agree on midnight.
    state.setTimeoutTimestamp(max(ends + 86_400_000, state.getCurrentWatermarkMs() + 1))
    known = [report[2] for report in days.values() if report[2] is not None]
    yield pd.DataFrame({"base_number": [key[0]], "week_start": [key[1]], "trips": pd.array([sum(known) if known else None], "Int64")})


def start_weekly_trips(spark: SparkSession, source_folder: str, schema: StructType, checkpoint: str, table_root: str,
                       available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Keep the weekly trips of each base while reports arrive in order.

    The current report of a day is the last that came in time, within
    ``OPEN_DAYS`` of the week's first day. State holds seven reports for each
    open week of a base. See :func:`start_late_reports` for the others.
    """
    reports = _with_week(source(spark, source_folder, schema, files_per_batch)).where(~F.col("late"))
    totals = (reports.withWatermark("arrival", DISORDER).groupBy("base_number", "week_start")
              .applyInPandasWithState(update_week, _TOTALS, _STATE, "update", GroupStateTimeout.EventTimeTimeout))
    table = BatchTable(spark, table_root, ["base_number", "week_start"])
    return _start(totals, table.write, checkpoint, "update", available_now)


def start_late_reports(spark: SparkSession, source_folder: str, schema: StructType, checkpoint: str, table_root: str,
                       available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Set aside the reports that came too late for their week, whole."""
    reports = _with_week(source(spark, source_folder, schema, files_per_batch)).where("late").drop("arrival", "late")
    table = BatchTable(spark, table_root, ["base_number", "week_start"])
    return _start(reports, table.write, checkpoint, "append", available_now)


def read_weekly_trips(spark: SparkSession, totals_root: str, late_root: str) -> DataFrame:
    """``base_number, week_start, trips, late_reports`` of every base and week
    with any report, from the tables of the two queries."""
    totals = BatchTable(spark, totals_root, ["base_number", "week_start"]).read()
    late = BatchTable(spark, late_root, ["base_number", "week_start"]).rows()
    counts = late.groupBy("base_number", "week_start").agg(F.count(F.lit(1)).alias("late_reports"))
    return totals.join(counts, ["base_number", "week_start"], "full").select(
        "base_number", "week_start", "trips", F.coalesce("late_reports", F.lit(0)).cast("long").alias("late_reports"))


PAIR = ["base_number", "trip_date", "reported_at", "corrected_at"]


def start_trip_corrections(spark: SparkSession, source_folder: str, schema: StructType, checkpoint: str, table_root: str,
                           available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Match each report with the later ones of its base and date that arrive
    within ``CORRECTION_DAYS``.

    Both sides of the join are the same stream. Watermarks on both and the time
    limit let Spark forget a report once no correction can reach it.
    """
    def reports() -> DataFrame:
        return _dated(source(spark, source_folder, schema, files_per_batch)).withWatermark("arrival", DISORDER)

    first = reports().select("base_number", "trip_date", "reported_at", "trips", "arrival")
    second = reports().select(F.col("base_number").alias("base"), F.col("trip_date").alias("date"),
                              F.col("reported_at").alias("corrected_at"), F.col("trips").alias("corrected_trips"),
                              F.col("arrival").alias("corrected_arrival"))
    limit = F.lit(timedelta(days=CORRECTION_DAYS))
    # The wider limit on arrival is for the state: it may shift with the time zone, the first one not.
    matched = first.join(second, (F.col("base_number") == F.col("base")) & (F.col("trip_date") == F.col("date"))
                         & (F.col("corrected_at") > F.col("reported_at")) & (F.col("corrected_at") <= F.col("reported_at") + limit)
                         & (F.col("corrected_arrival") >= F.col("arrival") - F.expr("interval 1 day"))
                         & (F.col("corrected_arrival") <= F.col("arrival") + limit + F.expr("interval 1 day")))
    pairs = matched.select("base_number", "trip_date", "reported_at", "trips", "corrected_at", "corrected_trips")
    return _start(pairs, BatchTable(spark, table_root, PAIR).write, checkpoint, "append", available_now)


def read_trip_corrections(spark: SparkSession, table_root: str) -> DataFrame:
    """The matched pairs. Copies of a report are one, with the most trips."""
    pairs = BatchTable(spark, table_root, PAIR).rows()
    return (pairs.groupBy(*PAIR).agg(F.max("trips").alias("trips"), F.max("corrected_trips").alias("corrected_trips"))
            .select("base_number", "trip_date", "reported_at", "trips", "corrected_at", "corrected_trips"))
