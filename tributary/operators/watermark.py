"""Per-message event-time watermarks in arrival order.

The watermark a message sees is the largest event time among all messages
that arrived before it, minus a delay.  It is shared by every key, so it is a
running maximum over the whole feed in arrival order; :mod:`.scan` computes
it in parallel.  Classifying rows against it (on time, late, dropped) is then
a plain column expression, so windowed jobs stay ordinary grouped
aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.scan import Running, running

ARRIVAL_ORDER = ("arrival_ts", "msg_id")


def with_watermark_before(df: DataFrame, time_ms: str, delay_ms: int,
                          order_by: tuple[str, ...] = ARRIVAL_ORDER, out: str = "wm",
                          carried_max: int | None = None) -> DataFrame:
    """Add ``out``: the largest earlier ``time_ms`` minus ``delay_ms``, or null.

    ``carried_max`` is the largest time seen before this DataFrame's rows,
    e.g. in earlier micro-batches of a stream.
    """
    seed = None if carried_max is None else {"__max_before": carried_max}
    scanned = running(df, list(order_by), [Running("__max_before", "max", time_ms, inclusive=False)],
                      initial=seed)
    return scanned.withColumn(out, F.col("__max_before") - F.lit(delay_ms)).drop("__max_before")


def counts_in_window(wm: str | Column, window_end_ms: str | Column, lateness_ms: int = 0) -> Column:
    """True when a row still counts for a window ending at ``window_end_ms``.

    A window closes once the watermark reaches its last millisecond
    (``end - 1``); allowed lateness keeps it open that much longer.
    """
    wm = F.col(wm) if isinstance(wm, str) else wm
    end = F.col(window_end_ms) if isinstance(window_end_ms, str) else window_end_ms
    return wm.isNull() | (wm < end - F.lit(1) + F.lit(lateness_ms))


def lateness_class(wm: str | Column, window_end_ms: str | Column, lateness_ms: int) -> Column:
    """``on_time``, ``late`` or ``dropped`` for a row and its window."""
    wm = F.col(wm) if isinstance(wm, str) else wm
    end = F.col(window_end_ms) if isinstance(window_end_ms, str) else window_end_ms
    close = end - F.lit(1)
    return (
        F.when(wm.isNull() | (wm < close), F.lit("on_time"))
        .when(wm < close + F.lit(lateness_ms), F.lit("late"))
        .otherwise(F.lit("dropped"))
    )
