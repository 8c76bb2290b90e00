"""Column expressions shared by the jobs: tokenising, splitting, trimming,
strict number parsing, lenient dates and weekday labels.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation; none is a Python UDF.
"""

from tallyloom.functions.dates import lenient_date, weekday_label, WEEKDAY_LABELS
from tallyloom.functions.numbers import parse_int, parse_long, parse_decimal
from tallyloom.functions.text import (
    WHITESPACE_TOKEN,
    field_at,
    last_field,
    split_fields,
    strip_final_cr,
    tokens,
    trim_control,
    utf16_length,
    file_base_name,
)

__all__ = [
    "WEEKDAY_LABELS", "WHITESPACE_TOKEN", "field_at", "file_base_name", "last_field",
    "lenient_date", "parse_decimal", "parse_int", "parse_long", "split_fields",
    "strip_final_cr", "tokens", "trim_control", "utf16_length", "weekday_label",
]
