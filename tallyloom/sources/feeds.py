"""Raw delimited feed lines: routing by file name and typed parsing.

A feed is a table of ``(file_path, line_no, line)`` rows, one per line of the
original text files (see :func:`read_feed_folder` for raw folders). Each
parser keeps the file position of every record and splits its input into
accepted typed rows and quarantined records with a reason:

* ``short``: fewer fields than the layout needs;
* ``bad_number``: a numeric field that is not a number of the required type.

Parsing is a single projection over the lines: no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import lenient_date
from tallyloom.functions.numbers import parse_decimal, parse_int, parse_long
from tallyloom.functions.text import (
    field_at, file_base_name, last_field, split_fields, strip_final_cr, tokens, trim_control,
)
from tallyloom.sources.lines import read_lines


class Parsed(NamedTuple):
    """Accepted typed rows and quarantined records of one parse; ``tagged``
    holds every record once with its ``_reason`` (null when accepted)."""

    accepted: DataFrame
    quarantined: DataFrame
    tagged: DataFrame | None = None


def read_feed_folder(spark: SparkSession, path: str) -> DataFrame:
    """Feed lines ``(file_path, line_no, line)`` from a folder of raw text
    files, read in splits; each line keeps everything but its LF."""
    return read_lines(spark, path, keep_cr=True).withColumnRenamed("file_name", "file_path")


def _is_named(file_name: str) -> Column:
    """Whether a path's last part is ``file_name``, in a form that reaches the scan."""
    return F.col("file_path").endswith("/" + file_name) | (F.col("file_path") == file_name)


def feed_records(feed: DataFrame, file_name: str | None = None,
                 name_prefix: str | None = None) -> DataFrame:
    """Records of the feed files named ``file_name`` (or starting with
    ``name_prefix``), in every batch folder: ``file_path, line_no, record``
    where ``record`` is the line with one final CR removed."""
    cond = F.lit(True)
    if file_name is not None:
        cond = cond & _is_named(file_name)
    if name_prefix is not None:
        # The plain test reaches the scan, the exact one doesn't.
        cond = (cond & F.col("file_path").contains(name_prefix)
                & file_base_name("file_path").startswith(name_prefix))
    return feed.where(cond).select("file_path", "line_no", strip_final_cr("line").alias("record"))


def _split(df: DataFrame, reason: Column, accepted_cols: list) -> Parsed:
    tagged = df.withColumn("_reason", reason)
    accepted = tagged.where(F.col("_reason").isNull()).select("file_path", "line_no", *accepted_cols)
    quarantined = tagged.where(F.col("_reason").isNotNull()).select(
        "file_path", "line_no", F.col("_reason").alias("reason"), "record")
    return Parsed(accepted, quarantined, tagged.select("file_path", "line_no", "_reason"))


def tag_relations(feed: DataFrame) -> DataFrame:
    """Route the lines of ``relation_*`` files: relation ``a`` when the file name
    contains ``relation_a``, ``b`` for every other such file."""
    recs = feed_records(feed, name_prefix="relation_")
    rel = F.when(file_base_name("file_path").contains("relation_a"), "a").otherwise("b")
    return recs.select("file_path", "line_no", rel.alias("relation"), "record")


class Layout(NamedTuple):
    """How the records of one kind of feed file are read: the file's name, its
    fields, how many it needs, and its typed columns by name."""

    file_name: str
    split: Callable[[Column], Column]
    least: int
    columns: Callable[[Column], dict[str, Column]]
    numbers: tuple[str, ...] = ()


def _trip(f: Column) -> dict[str, Column]:
    p = [trim_control(field_at(f, i)) for i in range(4)]
    return {"base_number": p[0], "trip_date": lenient_date(p[1], "mdy"), "active_vehicles": parse_int(p[2]),
            "trips": parse_int(p[3])}


def _movie(f: Column) -> dict[str, Column]:
    title = F.array_join(F.slice(f, F.lit(2), F.greatest(F.size(f) - 2, F.lit(0))), "::")
    return {"movie_id": parse_long(field_at(f, 0)), "title": title,
            "genres": F.filter(F.split(last_field(f), r"\|", -1), lambda x: x != "")}


def _video(f: Column) -> dict[str, Column]:
    p = [field_at(f, i) for i in range(7)]
    return {"video_id": p[0], "uploader": p[1], "age_days": parse_int(p[2]), "genre": p[3], "length_s": parse_int(p[4]),
            "views": parse_long(p[5]), "rating": parse_decimal(p[6])}


def _employee(f: Column) -> dict[str, Column]:
    p = [trim_control(field_at(f, i)) for i in range(4)]
    return {"emp_id": p[0], "dept_id": p[1], "salary": parse_int(p[2]), "emp_info": p[3]}


def _texts(*names: str) -> Callable[[Column], dict[str, Column]]:
    return lambda f: {name: field_at(f, i) for i, name in enumerate(names)}


def _pieces(sep: str) -> Callable[[Column], Column]:
    return lambda record: tokens(record, sep)


#: Every kind of feed file. Empty pieces are ignored, but in movies, where a
#: title may itself contain '::'.
LAYOUTS = {
    "trips": Layout("trips.csv", _pieces(","), 4, _trip, ("active_vehicles", "trips")),
    "movies": Layout("movies.dat", lambda record: split_fields(record, "::"), 3, _movie, ("movie_id",)),
    "videos": Layout("videos.txt", _pieces("|"), 7, _video, ("age_days", "length_s", "views", "rating")),
    "employees": Layout("employees.txt", _pieces("|"), 4, _employee, ("salary",)),
    "products": Layout("relation_a.txt", _pieces("|"), 3, _texts("product_id", "product_price", "product_code")),
    "codes": Layout("relation_b.txt", _pieces("|"), 2, _texts("product_code", "product_desc")),
}


def parse_records(records: DataFrame, layout: Layout) -> Parsed:
    """Typed rows and quarantined records of ``records`` (``file_path, line_no,
    record``), all of the same kind."""
    fields = records.withColumn("_f", layout.split(F.col("record")))
    columns = layout.columns(F.col("_f"))
    typed = fields.select("*", *[c.alias(name) for name, c in columns.items()])
    bad = F.lit(False)
    for name in layout.numbers:
        bad = bad | F.col(name).isNull()
    return _split(typed, F.when(F.size("_f") < layout.least, "short").when(bad, "bad_number"), list(columns))


def parse_feed(feed: DataFrame, kind: str) -> Parsed:
    """Typed rows and quarantined records of one kind of feed file."""
    return parse_records(feed_records(feed, LAYOUTS[kind].file_name), LAYOUTS[kind])


def parse_all(feed: DataFrame) -> DataFrame:
    """Every record of a feed once, from one scan: ``file_path, line_no, kind,
    status, reason, record`` and a struct of typed columns for each kind.

    ``status`` is ``accepted`` or ``quarantined``; ``reason`` is ``short``,
    ``bad_number``, or ``unknown_kind`` for files that no layout names.
    Accepted records fill the struct of their kind; only others keep ``record``.
    """
    def by_kind(value: Callable[[str, Layout], Column]) -> Column:
        cases = F
        for kind, layout in LAYOUTS.items():
            cases = cases.when(F.col("kind") == kind, value(kind, layout))
        return cases

    kind = F
    for name, layout in LAYOUTS.items():
        kind = kind.when(_is_named(layout.file_name), name)
    records = feed.select("file_path", "line_no", strip_final_cr("line").alias("record"), kind.alias("kind"))
    fields = records.withColumn("_f", by_kind(lambda _, layout: layout.split(F.col("record"))))
    typed = fields.select("*", *[
        F.when((F.col("kind") == name) & (F.size("_f") >= layout.least),
               F.struct(*[c.alias(n) for n, c in layout.columns(F.col("_f")).items()])).alias(name)
        for name, layout in LAYOUTS.items()])

    def fault(name: str, layout: Layout) -> Column:
        bad = F.lit(False)
        for number in layout.numbers:
            bad = bad | F.col(f"{name}.{number}").isNull()
        return F.when(F.col(name).isNull(), "short").when(bad, "bad_number")

    judged = typed.withColumn("reason", F.when(F.col("kind").isNull(), "unknown_kind").otherwise(by_kind(fault)))
    fine = F.col("reason").isNull()
    return judged.select(
        "file_path", "line_no", "kind", F.when(fine, "accepted").otherwise("quarantined").alias("status"), "reason",
        F.when(~fine, F.col("record")).alias("record"), *[F.when(fine, F.col(name)).alias(name) for name in LAYOUTS])


def parse_relation_records(feed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Products (``relation_a`` files) and codes (other ``relation_*`` files)
    as text fields, plus the quarantined records with too few pieces.

    Returns ``(products, codes, quarantined)``; products carry
    ``product_id, product_price, product_code``, codes carry
    ``product_code, product_desc``, and both keep ``file_path, line_no``.
    """
    tagged = tag_relations(feed).withColumn("_p", tokens("record", "|"))
    need = F.when(F.col("relation") == "a", 3).otherwise(2)
    short = F.size("_p") < need
    quarantined = tagged.where(short).select("file_path", "line_no", F.lit("short").alias("reason"),
                                             "record")
    ok = tagged.where(~short)
    products = ok.where(F.col("relation") == "a").select(
        "file_path", "line_no", field_at("_p", 0).alias("product_id"),
        field_at("_p", 1).alias("product_price"), field_at("_p", 2).alias("product_code"))
    codes = ok.where(F.col("relation") == "b").select(
        "file_path", "line_no", field_at("_p", 0).alias("product_code"),
        field_at("_p", 1).alias("product_desc"))
    return products, codes, quarantined


_CASTS = {"string": None, "int": parse_int, "bigint": parse_long, "double": parse_decimal}


def fields_of(record, sep: str, mode: str):
    """Fields of a record: ``tokens`` (empty pieces ignored, later fields
    shift left) or ``split`` (empty fields kept, trailing ones dropped)."""
    if mode == "tokens":
        return tokens(record, sep)
    if mode == "split":
        return split_fields(record, sep)
    raise ValueError("mode must be 'tokens' or 'split'")


def drop_short_records(records: DataFrame, sep: str, min_fields: int, mode: str = "tokens",
                       record_col: str = "record") -> DataFrame:
    """Records with at least ``min_fields`` fields; shorter ones are dropped."""
    return records.where(F.size(fields_of(F.col(record_col), sep, mode)) >= min_fields)


def read_delimited(records: DataFrame, columns: list, sep: str, mode: str = "tokens",
                   trim: bool = False, record_col: str = "record") -> Parsed:
    """Turn delimited text records into a typed table by position.

    ``columns`` lists ``(name, type)`` pairs, type one of ``string``, ``int``,
    ``bigint`` or ``double``; numbers must be written exactly as numbers.
    Records with fewer fields than columns are quarantined as ``short``,
    records with a field that is not a number of its type as ``bad_number``.
    Extra fields are ignored. ``records`` keeps any other columns (such as
    ``file_path`` and ``line_no``) on both outputs.
    """
    keys = [c for c in records.columns if c != record_col]
    f = fields_of(F.col(record_col), sep, mode)
    df = records.withColumn("_f", f)
    typed, bad = [], F.lit(False)
    for i, (name, kind) in enumerate(columns):
        raw = field_at("_f", i)
        raw = trim_control(raw) if trim else raw
        cast = _CASTS[kind]
        value = raw if cast is None else cast(raw)
        typed.append(value.alias(name))
        if cast is not None:
            bad = bad | F.col(name).isNull()
    df = df.select(*keys, F.col(record_col), F.size("_f").alias("_n"), *typed)
    reason = F.when(F.col("_n") < len(columns), "short").when(bad, "bad_number")
    tagged = df.withColumn("_reason", reason)
    accepted = tagged.where(F.col("_reason").isNull()).select(*keys, *[n for n, _ in columns])
    quarantined = tagged.where(F.col("_reason").isNotNull()).select(
        *keys, F.col("_reason").alias("reason"), F.col(record_col).alias("record"))
    return Parsed(accepted, quarantined, tagged.select(*keys, "_reason"))
