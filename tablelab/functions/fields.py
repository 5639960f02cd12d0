"""Column expressions for splitting raw text records into fields and parsing them.

Records in raw text files are split the way the JVM's ``String.split`` does: every
separator splits, trailing empty fields are dropped, an empty line is one empty field
and a line made only of separators has no fields. Spark's ``split`` keeps trailing empty
fields, so the trailing separators are stripped first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction and optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# White space as the JVM's regular expressions define it.
_WS = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str) -> Column:
    """Split ``line`` on every literal ``sep``; trailing empty fields are dropped.

    ``""`` gives ``[""]`` and a line made only of separators gives ``[]``. Null lines give
    null.
    """
    line, q = _col(line), re.escape(sep)
    stripped = F.regexp_replace(line, rf"({q})+\z", "")
    return F.when((stripped == "") & (line != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, q, -1)
    )


def count_fields(line: Column | str, sep: str) -> Column:
    """Number of fields under JVM split rules (0 for a line made only of separators)."""
    return F.size(split_fields(line, sep))


def field(fields: Column | str, index: int) -> Column:
    """0-based element of a field array, null when out of range."""
    return F.get(_col(fields), index)


def trim_ws(c: Column | str) -> Column:
    """Trim JVM white space (space, tab, newlines, form feed) from both ends."""
    return F.regexp_replace(_col(c), f"^{_WS}+|{_WS}+$", "")


def is_decimal(text: Column | str) -> Column:
    """True when the text, trimmed of white space, is a decimal number."""
    return F.coalesce(trim_ws(text).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(text: Column | str) -> Column:
    """The trimmed text as a double when it is a decimal number, else null."""
    t = trim_ws(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_int(text: Column | str, type_name: str = "int") -> Column:
    """The trimmed text as an integer of ``type_name`` when it is one, else null."""
    t = trim_ws(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))
