"""Time normalisation: epoch numbers to timestamps, timestamps to text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import col, millis_to_timestamp


def seconds_to_timestamp(seconds: str | Column) -> Column:
    return F.timestamp_seconds(col(seconds))


def format_millis(ms: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch milliseconds rendered in the session time zone."""
    return F.date_format(millis_to_timestamp(ms), pattern)


def normalize_times(df: DataFrame, millis: list[str] = (), seconds: list[str] = ()) -> DataFrame:
    """Replace epoch-millisecond and epoch-second columns by timestamps."""
    for c in millis:
        df = df.withColumn(c, millis_to_timestamp(c))
    for c in seconds:
        df = df.withColumn(c, seconds_to_timestamp(c))
    return df
