"""Column expressions against plain-Python models of their rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.functions.dates import lenient_date, weekday_label, weekday_of
from tallyloom.functions.numbers import parse_decimal, parse_int
from tallyloom.functions.text import split_fields, strip_final_cr, tokens, trim_control, utf16_length


def java_split(s: str, sep: str) -> list[str]:
    """String.split with a literal separator: trailing empty fields dropped."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def lenient(text: str, order: str):
    m = re.fullmatch(r"([0-9]+)/([0-9]+)/([0-9]+)", text or "")
    if not m:
        return None
    a, b, y = map(int, m.groups())
    mo, d = (a, b) if order == "mdy" else (b, a)
    yy, mm = divmod((y * 12) + (mo - 1), 12)
    # Python's dates begin at year 1, so years before it are counted from 400 years later.
    later = 400 if yy < 1 else 0
    try:
        first = dt.date(yy + later, mm + 1, 1).toordinal() - (146097 if later else 0)
        return dt.date.fromordinal(first + d - 1)
    except (ValueError, OverflowError):
        return None


def _eval(spark, values, expr_of, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(expr_of(F.col("v"))).collect()]


TEXT = st.text(alphabet=st.sampled_from(list("ab :|,\t\r\né😀")), max_size=12)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXT, min_size=1, max_size=30))
def test_split_fields_follows_java_split(spark, values):
    for sep in [" ", "::", ","]:
        got = _eval(spark, values, lambda c: split_fields(c, sep))
        assert got == [java_split(v, sep) for v in values]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXT, min_size=1, max_size=30))
def test_tokens_collapse_separator_runs(spark, values):
    got = _eval(spark, values, lambda c: tokens(c))
    assert got == [re.findall(r"[^ \t\n\r\f]+", v) for v in values]
    got = _eval(spark, values, lambda c: tokens(c, "|"))
    assert got == [[p for p in v.split("|") if p] for v in values]


def test_utf16_length_counts_surrogate_pairs(spark):
    values = ["", "abc", "é", "😀", "a😀b😀", "日本", "ﬁ", "x" * 50]
    got = _eval(spark, values, utf16_length)
    assert got == [len(v.encode("utf-16-le")) // 2 for v in values]


def test_trim_control_and_final_cr(spark):
    values = [" a ", "\t\x01a b\x00 ", "a\r", "a\r\r", "", "   ", "a "]
    assert _eval(spark, values, trim_control) == ["a", "a b", "a", "a", "", "", "a "]
    assert _eval(spark, values, strip_final_cr)[2:4] == ["a", "a\r"]


def test_strict_numbers(spark):
    values = ["12", "+7", "-3", " 5", "12x", "nan?", "-", "3500000.0", "2147483648", "", "007"]
    assert _eval(spark, values, parse_int) == [12, 7, -3, None, None, None, None, None, None, None, 7]
    dec = ["4.0", "-1.5e2", ".5", "5.", "1e", "abc", " 4.0", "+3"]
    assert _eval(spark, dec, parse_decimal) == [4.0, -150.0, 0.5, 5.0, None, None, None, 3.0]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(
    st.builds(lambda a, b, y: f"{a}/{b}/{y}", st.integers(0, 40), st.integers(0, 40), st.integers(1900, 3000)),
    st.sampled_from(["n/a", "", " 1/1/2015", "2015-01-01", "01/02/2015", "1/1/2015 "])), min_size=1, max_size=20))
def test_lenient_dates_roll_over(spark, values):
    for order in ["mdy", "dmy"]:
        got = _eval(spark, values, lambda c: lenient_date(c, order))
        assert got == [lenient(v, order) for v in values]


def test_dates_at_the_ends_of_the_calendar(spark):
    values = ["13/1/0", "1/1/0", "0/1/10000", "13/1/9999", "1/400/0", "1/1/99999999999999999999999999999999999999999"]
    got = _eval(spark, values, lambda c: lenient_date(c).cast("string"))
    assert got == ["0001-01-01", None, "9999-12-01", None, "0001-02-03", None]


def test_weekday_labels(spark):
    values = ["1/1/2015", "1/13/2015", "2/1/2015", "n/a", None]
    got = _eval(spark, values, lambda c: weekday_label(lenient_date(c, "mdy")))
    assert got == ["THR", "TUE", "SUN", "", ""]


def test_weekdays_of_any_year(spark):
    values = ["1/1/12015", "1/1/0", "1/1/2015", "13/1/2014", "1/0/2015", "0/1/2015", "9999999/9999999/9999999", "1/1", None]
    got = _eval(spark, values, lambda c: weekday_of(c, "mdy"))
    assert got[:6] == ["THR", "SAT", "THR", "THR", "WED", "MON"] and got[6] and got[7:] == ["", ""]
    assert _eval(spark, ["2/1/2015"], lambda c: weekday_of(c, "dmy")) == ["FRI"]
