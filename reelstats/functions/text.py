"""Column expressions for turning raw delimited text into typed values.

All of these stay inside Spark's JVM expression engine, so parsing runs in
whole-stage generated code with no Python on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An integer field: optional surrounding spaces or tabs, an optional sign, then digits.
# \z anchors at the very end: Java's $ would also match before a final line break.
_INTEGER_FIELD = r"^[ \t]*([+-]?[0-9]+)[ \t]*\z"


def strip_one_cr(line: Column) -> Column:
    """Remove a single trailing carriage return, leaving any earlier one in place."""
    return F.when(
        line.endswith("\r"), line.substr(F.lit(1), F.length(line) - F.lit(1))
    ).otherwise(line)


def split_fields(line: Column, separator: str) -> Column:
    """Split on a literal separator, keeping empty fields (also trailing ones)."""
    return F.split(line, re.escape(separator), -1)


def integer_text(field: Column) -> Column:
    """The sign and digits of an integer field, or null when it is not one."""
    digits = F.regexp_extract(field, _INTEGER_FIELD, 1)
    return F.when(field.isNotNull() & (digits != ""), digits)


def parse_integer(field: Column, data_type: T.DataType) -> Column:
    """Parse an integer field to ``data_type``; null if malformed or out of range.

    The regular expression accepts only sign and digits, so the cast can fail
    only on overflow, which ``try_cast`` turns into null.
    """
    return integer_text(field).try_cast(data_type)


def field_at(fields: Column, index: int) -> Column:
    """Field by zero-based position; null past the end of the array."""
    return F.get(fields, index)
