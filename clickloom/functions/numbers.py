"""Strict parsing of numeric strings.

Spark's casts also accept padding, ``NaN``, hexadecimal and suffixes such as ``1f``. In a sample or
model file these indicate corruption, so text must match a pattern before it is cast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
INTEGER = r"[+-]?+[0-9]++"
DECIMAL_PATTERN = INTEGER + r"(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(value: Column) -> Column:
    """Return whether the value is finite. Also false for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer, or return null if the text is invalid."""
    return when(matches(text, INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column, sql_type: str) -> Column:
    """Parse a decimal number as ``sql_type``, or return null if the text is invalid. Overflow yields infinity."""
    return when(matches(text, DECIMAL_PATTERN), text.try_cast(sql_type))
