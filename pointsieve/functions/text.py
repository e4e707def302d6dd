"""Column expressions for delimited point text: header names, fields and number checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal number: optional sign, digits, optional point and fraction,
# optional exponent; or NaN in any case.
NUMBER_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN])\z"
DIGITS_PATTERN = r"^[0-9]+\z"
MAX_INTENSITY = 65535


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(line, "^﻿", "")


def split_fields(line: Column) -> Column:
    """Comma-separated fields, keeping empty trailing fields."""
    return F.split(line, ",", -1)


def header_names(fields: Column) -> Column:
    """Header fields trimmed of spaces and of one pair of double quotes, in lower case."""
    return F.transform(fields, lambda f: F.lower(F.regexp_replace(F.trim(f), r'(?s)^"(.*)"\z', "$1")))


def name_position(names: Column, name: str) -> Column:
    """1-based position of `name` (case-insensitive) among header names, 0 if absent."""
    return F.array_position(names, name.lower()).cast("int")


def is_number(field: Column) -> Column:
    return F.trim(field).rlike(NUMBER_PATTERN)


def intensity_ok(field: Column) -> Column:
    """Digits only and from 0 to 65535 (leading zeros allowed)."""
    t = F.trim(field)
    significant = F.regexp_replace(t, "^0+(?=[0-9])", "")
    short = F.when(t.rlike(DIGITS_PATTERN) & (F.length(significant) <= 5), significant)
    return F.coalesce(short.cast("int") <= F.lit(MAX_INTENSITY), F.lit(False))
