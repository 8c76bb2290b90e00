"""Reports over logs that hold corrections and repeats: current daily trips,
department pay and video growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import lenient_date
from tallyloom.functions.text import trim_control
from tallyloom.operators.relational import latest_per_key
from tallyloom.sources.sinks import write_table
from tallyloom.sources.tables import load_table


# ---- daily trips ---------------------------------------------------------

def unreadable_reports(reports: DataFrame) -> DataFrame:
    """The trip reports whose date can't be read, with a reason."""
    return reports.where(lenient_date("trip_date").isNull()).withColumn("reason", F.lit("bad_date"))


def current_daily_trips(reports: DataFrame) -> DataFrame:
    """The latest report of each base and date, with the mean trips of the
    seven days that end there (``trips_7d``).

    A base has one row a day by then, so a window over a base stays small
    however often its days were corrected.
    """
    dated = reports.withColumn("trip_date", lenient_date("trip_date")).where(F.col("trip_date").isNotNull())
    current = latest_per_key(dated, ["base_number", "trip_date"], ["reported_at", "trips", "active_vehicles"],
                             keep=["trips", "active_vehicles"])
    week = Window.partitionBy("base_number").orderBy(F.unix_date("trip_date")).rangeBetween(-6, 0)
    return current.withColumn("trips_7d", F.avg("trips").over(week))


def daily_trips_current_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current daily trips of each base, with the seven-day mean."""
    return current_daily_trips(load_table(spark, folder, "base_trips"))


def run_daily_trips_current_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the current daily trips of the reports in a Parquet table, and
    those with unreadable dates to ``<output>_quarantine``."""
    reports = spark.read.parquet(input_path)
    write_table(current_daily_trips(reports), output_path)
    write_table(unreadable_reports(reports), output_path.rstrip("/") + "_quarantine")


# ---- department pay ------------------------------------------------------

def department_pay(employees: DataFrame) -> DataFrame:
    """Headcount, payroll and exact median salary of each trimmed department.

    Rows with the same ``emp_id`` are one employee. The median keeps a count of
    each distinct salary, not a list of employees.
    """
    each = latest_per_key(employees, ["emp_id"], ["dept_id", "salary"])
    return each.groupBy(trim_control("dept_id").alias("dept_id")).agg(
        F.count(F.lit(1)).alias("n_employees"), F.sum(F.col("salary").cast("bigint")).alias("payroll"),
        F.percentile("salary", 0.5).alias("median_salary"))


def department_pay_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount, payroll and median salary of each department."""
    return department_pay(load_table(spark, folder, "employees").select("emp_id", "dept_id", "salary"))


# ---- video growth --------------------------------------------------------

def _days(span: Column) -> Column:
    """An interval in days, fractions included."""
    hours, minutes, seconds = (F.extract(F.lit(part), span).cast("double") for part in ("HOUR", "MINUTE", "SECOND"))
    return F.extract(F.lit("DAY"), span) + (hours * 3600 + minutes * 60 + seconds) / 86400


def video_growth(crawls: DataFrame) -> DataFrame:
    """Views gained between the first and the last crawl of each video that was
    crawled at two or more times, in total and per day. Of crawls at the same
    time the one with the most views counts; crawls without views don't."""
    ends = (crawls.where(F.col("views").isNotNull()).groupBy("video_id")
            .agg(F.min(F.struct("crawled_at", (-F.col("views")).alias("less"))).alias("first"),
                 F.max(F.struct("crawled_at", "views")).alias("last"))
            .where("first.crawled_at < last.crawled_at"))
    gained = F.col("last.views") + F.col("first.less")
    return ends.select(
        "video_id", F.col("first.crawled_at").alias("first_crawled_at"), F.col("last.crawled_at").alias("last_crawled_at"),
        gained.alias("views_gained"),
        (gained / _days(F.col("last.crawled_at") - F.col("first.crawled_at"))).alias("views_per_day"))


def video_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Views gained by every video that was crawled more than once."""
    return video_growth(load_table(spark, folder, "videos"))
