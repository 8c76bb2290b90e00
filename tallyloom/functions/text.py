"""Text expressions: tokenisers, field splitting and string measures."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: space, tab, line feed, carriage return, form feed.
WHITESPACE_TOKEN = "[^ \t\n\r\f]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(s, chars: str = " \t\n\r\f") -> Column:
    """Maximal runs of characters outside ``chars``; runs of separators collapse,
    so empty fields vanish and later fields shift left."""
    pattern = "[^" + "".join(re.escape(ch) for ch in chars) + "]+"
    return F.regexp_extract_all(_col(s), F.lit(pattern), 0)


def split_fields(s, sep: str) -> Column:
    """Split at every literal ``sep`` keeping leading and inner empty fields and
    dropping the empty fields after the last non-empty one.

    An empty string gives one empty field; a string made only of separators
    gives no fields.
    """
    s = _col(s)
    quoted = re.escape(sep)
    if len(sep) == 1:
        # With a one-character separator the dropped fields are exactly those
        # cut by the trailing run of separators, so strip that run first.
        stripped = F.regexp_replace(s, f"(?:{quoted})+\\z", "")
        return (F.when(s == "", F.array(F.lit("")))
                .when(stripped == "", F.array().cast("array<string>"))
                .otherwise(F.split(stripped, quoted, -1)))
    parts = F.split(s, quoted, -1)
    keep = F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    return (F.when(s == "", F.array(F.lit("")))
            .otherwise(F.slice(parts, 1, F.coalesce(keep, F.lit(0)))))


def field_at(arr, index: int) -> Column:
    """Zero-based field of an array, or null when the array is shorter."""
    return F.get(_col(arr), F.lit(index))


def last_field(arr) -> Column:
    """Last element of an array, or null for an empty array."""
    return F.try_element_at(_col(arr), F.lit(-1))


def trim_control(s) -> Column:
    """Strip leading and trailing characters up to U+0020 (spaces and controls)."""
    return F.regexp_replace(_col(s), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def strip_final_cr(s) -> Column:
    """Remove one carriage return at the end of a line, if present."""
    s = _col(s)
    return F.when(s.endswith("\r"), s.substr(F.lit(1), F.length(s) - 1)).otherwise(s)


def utf16_length(s) -> Column:
    """Length in UTF-16 code units: code points, plus one for each character
    outside the Basic Multilingual Plane.

    Such a character takes four UTF-8 bytes, three more than its one code
    point; when the byte count exceeds the code-point count by less than
    three there is none, and the code-point count is the answer.
    """
    s = _col(s)
    exact = (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("bigint")
    return F.when(F.octet_length(s) - F.length(s) < 3, F.length(s).cast("bigint")).otherwise(exact)


def file_base_name(path) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(path), "([^/]*)$", 1)
