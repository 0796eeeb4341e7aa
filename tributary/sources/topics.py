"""Message topics: raw comma-separated payloads parsed into typed records.

A topic table (or a Kafka stream decoded to the same shape) holds one message
per row: ``msg_id``, ``topic_partition``, ``arrival_ts`` and the payload
``line``.  A :class:`Layout` says which comma field becomes which typed
column; :func:`parse_lines` applies it with column expressions only, so the
same code serves batch tables and streaming DataFrames.

Validity follows the feeds' rules: the line is non-null, non-empty, free of
the ``-`` marker (which also removes negative numbers and dates), has at
least ``min_fields`` fields, and every numeric field is ASCII digits that fit
its width.  Extra fields are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions import text as T


@dataclass(frozen=True)
class Field:
    name: str
    position: int  # 1-based comma field
    kind: str = "string"  # "string", "int" (32-bit digits) or "long" (64-bit digits)
    trim: bool = False  # strip edge characters up to U+0020 first


@dataclass(frozen=True)
class Layout:
    fields: tuple[Field, ...]
    min_fields: int
    marker: str = "-"

    def numeric(self) -> list[Field]:
        return [f for f in self.fields if f.kind != "string"]


# click_log payload: user_id,username,ad_id,emit_time
CLICKS = Layout(
    (Field("user_id", 1, "int"), Field("username", 2), Field("ad_id", 3, "long"),
     Field("emit_time", 4, "long")),
    min_fields=4,
)
# ad_log payload: ad_id,ad_name,ad_type,emit_time
ADS = Layout(
    (Field("ad_id", 1, "long"), Field("ad_name", 2), Field("ad_type", 3),
     Field("emit_time", 4, "long")),
    min_fields=4,
)
# key_lines payload: key,ts_ms,count
KEYED = Layout((Field("key", 1), Field("t", 2, "long"), Field("count", 3, "long")), min_fields=3)
# key_lines when only the key and the event time matter.
KEYED_TIME = Layout((Field("key", 1), Field("t", 2, "long")), min_fields=2)
# key_lines with the event time field trimmed before it is read.
KEYED_TIME_TRIMMED = Layout((Field("key", 1), Field("t", 2, "long", trim=True)), min_fields=2)
# key_lines as pattern events: every field trimmed; id,time,count.
PATTERN_EVENTS = Layout(
    (Field("id", 1, trim=True), Field("time", 2, "long", trim=True),
     Field("count", 3, "long", trim=True)),
    min_fields=3,
)


# Largest values of the two integer widths, as written in decimal.
INT_MAX = "2147483647"
LONG_MAX = "9223372036854775807"
_DIGIT = "[0-9]"


def digits_at_most(limit: str) -> str:
    """Regex for ASCII digit strings (leading zeros allowed) whose value is at
    most ``limit``: shorter numbers, or same-length ones that first fall below
    ``limit`` at some digit, or ``limit`` itself."""
    n = len(limit)
    alternatives = [f"{_DIGIT}{{1,{n - 1}}}"]
    for i, ch in enumerate(limit):
        if ch != "0":
            below = "0" if ch == "1" else f"[0-{int(ch) - 1}]"
            rest = n - i - 1
            alternatives.append(limit[:i] + below + (f"{_DIGIT}{{{rest}}}" if rest else ""))
    alternatives.append(limit)
    return "0*(?:" + "|".join(alternatives) + ")"


def line_pattern(layout: Layout) -> str:
    """One anchored regex a valid line matches: at least ``min_fields`` comma
    fields, each numeric field digits within its width (edge characters up to
    U+0020 allowed around it when the field is trimmed)."""
    by_pos = {f.position: f for f in layout.fields}
    parts = []
    for pos in range(1, layout.min_fields + 1):
        f = by_pos.get(pos)
        if f is None or f.kind == "string":
            parts.append("[^,]*")
            continue
        edge = r"[\x00-\x20]*" if f.trim else ""
        digits = digits_at_most(INT_MAX if f.kind == "int" else LONG_MAX)
        parts.append(f"{edge}{digits}{edge}")
    return "(?s)^" + ",".join(parts) + r"(?:,.*)?\z"


def _typed(raw: Column, f: Field) -> Column:
    value = T.jvm_trim(raw) if f.trim else raw
    if f.kind == "int":
        return T.digits_as_int(value)
    if f.kind == "long":
        return T.digits_as_long(value)
    return value


def _reason(line: Column, size: Column, typed: list[Column], layout: Layout) -> Column:
    bad_number = F.lit(False)
    for t in typed:
        bad_number = bad_number | t.isNull()
    return (
        F.when(line.isNull(), F.lit("null"))
        .when(F.length(line) == 0, F.lit("empty"))
        .when(line.contains(layout.marker), F.lit("marker"))
        .when(size < layout.min_fields, F.lit("too_few_fields"))
        .when(bad_number, F.lit("bad_number"))
    )


def reject_reason(line: str | Column, layout: Layout) -> Column:
    """Why a line fails ``layout``, or null when it parses (a single expression)."""
    c = T.col(line)
    parts = T.fields(c)
    typed = [_typed(F.get(parts, f.position - 1), f) for f in layout.numeric()]
    return _reason(c, F.size(parts), typed, layout)


def is_valid(line: str | Column, layout: Layout) -> Column:
    """Whether a line parses under ``layout``, decided by one regular
    expression over the whole line (no split)."""
    c = T.col(line)
    return (c.isNotNull() & (F.length(c) > 0) & ~c.contains(layout.marker)
            & c.rlike(line_pattern(layout)))


def parse_lines(df: DataFrame, layout: Layout, line: str = "line",
                keep_invalid: bool = False) -> DataFrame:
    """Add one typed column per layout field.

    With ``keep_invalid=False`` only valid lines are returned: they are
    selected by :func:`is_valid`, which the optimizer can push into the scan
    as a single cheap predicate, and only the surviving lines are split and
    converted.  Otherwise every row is kept and a ``reject_reason`` column
    (null for valid lines) is added, so a caller can route rejects to a
    quarantine table.
    """
    parts = T.fields(line)
    if keep_invalid:
        typed = [_typed(F.get(parts, f.position - 1), f).alias(f.name) for f in layout.fields]
        return df.select("*", *typed, reject_reason(line, layout).alias("reject_reason"))
    kept = df.where(is_valid(line, layout))
    return kept.select("*", *[_converted(F.get(parts, f.position - 1), f).alias(f.name)
                              for f in layout.fields])


def _converted(raw: Column, f: Field) -> Column:
    """A field of a line already known to be valid."""
    value = T.jvm_trim(raw) if f.trim else raw
    if f.kind == "string":
        return value
    return value.try_cast("int" if f.kind == "int" else "bigint")
