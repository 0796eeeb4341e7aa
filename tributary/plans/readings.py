"""Running minimum of keyed readings in arrival (``seq``) order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.scan import Running, running_by
from tributary.session import work_dir
from tributary.sources.tables import load_table
from tributary.streaming.stateful import running_min_rows, start_running_min
from tributary.streaming.topic import table_stream


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "keyed_values")


def running_min(rows: DataFrame, key: str = "key", order: str = "seq", value: str = "value",
                initial: int | None = None, out: str = "running_min") -> DataFrame:
    """Per key, the smallest non-null value so far, one row per input row.

    With ``initial`` the state starts at that value instead of empty, so the
    result never exceeds it (a state cell that reads as 0 before any update).
    A per-key segmented scan, so one very busy key is still spread over many
    tasks.
    """
    scanned = running_by(rows.select(order, key, value), [key], [order], [Running(out, "min", value)])
    if initial is not None:
        scanned = scanned.withColumn(out, F.least(F.lit(initial).cast("bigint"), F.col(out)))
    return scanned


def replayed_running_min(spark: SparkSession, base_dir: str, initial: int | None,
                         out: str) -> DataFrame:
    """Read the readings as a stream through the per-key running minimum."""
    root = work_dir(spark, f"running-min-{out}")
    stream = table_stream(spark, base_dir, "keyed_values")
    start_running_min(stream, root, name=f"running_min_{out}").awaitTermination()
    rows = running_min_rows(spark, root)
    m = F.col("running_min")
    if initial is not None:
        m = F.least(F.lit(initial).cast("bigint"), m)
    return rows.select("seq", "key", "value", m.alias(out))


def running_min_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running minimum per key over the replayed readings, with per-key state;
    null until the key has a non-null reading."""
    return replayed_running_min(spark, base_dir, None, "running_min")


def running_min_zero_initial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running minimum whose per-key state starts at zero, over the replayed readings."""
    return replayed_running_min(spark, base_dir, 0, "state_min")
