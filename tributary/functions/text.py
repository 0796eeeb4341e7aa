"""Column expressions for delimited text payloads.

Every helper returns a Spark ``Column`` so that parsing stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field made only of ASCII digits.  ``\z`` anchors at the very end of the
# input; ``$`` would also accept a trailing line terminator such as "\n".
DIGITS = r"^[0-9]+\z"
# An optional minus sign followed by ASCII digits.
SIGNED_DIGITS = r"^-?[0-9]+\z"
# Edge characters removed by a JVM-style trim: every code point up to U+0020.
_EDGE = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Largest epoch-millisecond value a Spark timestamp can hold.
MAX_TIMESTAMP_MS = 9223372036854775


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_line(line: str | Column, marker: str = "-") -> Column:
    """Non-null, non-empty, and free of ``marker`` anywhere in the line."""
    c = col(line)
    return c.isNotNull() & (F.length(c) > 0) & ~c.contains(marker)


def fields(line: str | Column, sep: str = ",") -> Column:
    """All fields of a line, trailing empty fields included."""
    return F.split(col(line), sep, -1)


def field(line: str | Column, position: int, sep: str = ",") -> Column:
    """The 1-based ``position``-th field, or null when the line is shorter."""
    return F.get(fields(line, sep), position - 1)


def jvm_trim(c: str | Column) -> Column:
    """Strip all characters up to U+0020 from both ends (tabs, CR, LF too)."""
    return F.regexp_replace(col(c), _EDGE, "")


def is_digits(c: str | Column) -> Column:
    """Non-empty and made only of ASCII digits."""
    return col(c).rlike(DIGITS)


def digits_as_long(c: str | Column) -> Column:
    """A digits-only field as bigint; null unless it is digits fitting 64 bits."""
    c = col(c)
    return F.when(is_digits(c), c.try_cast("bigint"))


def digits_as_int(c: str | Column) -> Column:
    """A digits-only field as int; null unless it is digits fitting 32 bits."""
    c = col(c)
    return F.when(is_digits(c), c.try_cast("int"))


def signed_as_int(c: str | Column) -> Column:
    """An optional '-' then digits, as int; null when malformed or beyond 32 bits."""
    c = col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("int"))


def millis_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to a timestamp; null beyond the timestamp range."""
    ms = col(ms)
    return F.when(ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(ms))
