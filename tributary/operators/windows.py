"""Event-time and processing-time windows.

Windows are half-open ``[start, start + size)`` and aligned to the epoch
(plus an optional offset).  With ``slide < size`` every row falls in
``size / slide`` windows; Spark expands the rows once and groups them with a
partial (map-side) aggregate, so a hot key costs no more than its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_window(df: DataFrame, ts: str | Column, size_ms: int, slide_ms: int | None = None,
                offset_ms: int = 0) -> DataFrame:
    """Add ``window_start``, ``window_end`` (timestamps) and ``window_end_ms``.

    Sliding windows add one row per window holding the row.  Rows without a
    time have none.  Borders are computed in whole microseconds; a window that
    reaches beyond the range of timestamps is left out.
    """
    size, slide = 1000 * size_ms, 1000 * (slide_ms or size_ms)
    t = F.unix_micros(ts)
    since = F.pmod(F.pmod(t, F.lit(slide)) - F.lit(1000 * offset_ms), F.lit(slide))
    starts = [F.try_subtract(t, since + F.lit(i)) for i in range(0, size, slide)]
    start = starts[0] if len(starts) == 1 else F.explode(F.array(*starts))
    windowed = df.withColumn("__start", start).withColumn("__end", F.try_add("__start", F.lit(size)))
    held = F.col("__end").isNotNull() if size % slide == 0 else F.col("__end") > t
    return (
        windowed.where(held)
        .withColumn("window_start", F.timestamp_micros("__start"))
        .withColumn("window_end", F.timestamp_micros("__end"))
        .withColumn("window_end_ms", F.unix_millis("window_end"))
        .drop("__start", "__end")
    )


def window_aggregate(df: DataFrame, keys: list[str], ts: str | Column, size_ms: int,
                     aggs: list[Column], slide_ms: int | None = None,
                     offset_ms: int = 0) -> DataFrame:
    """Group rows by ``keys`` and window, applying ``aggs``."""
    windowed = with_window(df, ts, size_ms, slide_ms, offset_ms)
    return windowed.groupBy(*keys, "window_start", "window_end").agg(*aggs)
