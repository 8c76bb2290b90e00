"""Lenient date reading and weekday labels for daily trip reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels, Sunday first; Thursday is written THR.
WEEKDAY_LABELS = ["SUN", "MON", "TUE", "WED", "THR", "FRI", "SAT"]

_DATE_TEXT = r"\A([0-9]+)/([0-9]+)/([0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(s, order: str = "mdy") -> Column:
    """Read ``a/b/c`` text as a date, leniently.

    ``order`` is ``"mdy"`` (month first) or ``"dmy"`` (day first). The date is
    1 January of the year plus (month - 1) months plus (day - 1) days, so month
    13 rolls into the next year and day 0 is the last day of the previous
    month. Any other form, and dates outside years 1 to 9999, give null.
    """
    if order not in ("mdy", "dmy"):
        raise ValueError("order must be 'mdy' or 'dmy'")
    s = _col(s)
    matched = s.rlike(_DATE_TEXT)

    def part(i, most):
        # Numbers above ``most`` lead beyond year 9999 whatever the others are.
        return F.least(F.regexp_extract(s, _DATE_TEXT, i).try_cast("decimal(38,0)"), F.lit(most)).cast("int")

    first, second = (1, 2) if order == "mdy" else (2, 1)
    months = part(3, 20_000) * 12 + part(first, 240_000) - 1
    start = F.make_date(F.floor(months / 12).cast("int"), F.pmod(months, F.lit(12)) + 1, F.lit(1))
    moved = F.date_add(start, part(second, 8_000_000) - 1)
    return F.when(matched & F.year(moved).between(1, 9999), moved)


def weekday_label(d) -> Column:
    """SUN..SAT label of a date (THR for Thursday); '' when the date is null."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.coalesce(F.get(labels, F.dayofweek(_col(d)) - 1), F.lit(""))


def weekday_of(s, order: str = "mdy") -> Column:
    """SUN..SAT label of ``a/b/c`` date text, read as :func:`lenient_date` does
    but for any year; '' for any other form.

    Weekdays repeat every 400 years, which are 4800 months or 146097 days.
    """
    s = _col(s)
    first, second, year = (F.regexp_extract(s, _DATE_TEXT, i).try_cast("decimal(38,0)") for i in (1, 2, 3))
    month, day = (first, second) if order == "mdy" else (second, first)
    months = F.pmod(F.pmod(year, F.lit(400)) * 12 + F.pmod(month, F.lit(4800)) - 1, F.lit(4800)).cast("int")
    start = F.make_date((F.lit(2000) + F.floor(months / 12)).cast("int"), (months % 12 + 1).cast("int"), F.lit(1))
    moved = F.date_add(start, (F.pmod(day, F.lit(146097)) - 1).cast("int"))
    return weekday_label(F.when(s.rlike(_DATE_TEXT), moved))
