"""Sessions: events of a key that follow each other within a gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.scan import Running, running_by


def session_starts(events: DataFrame, keys: list[str], time_ms: str, tiebreak: str, gap_ms: int) -> DataFrame:
    """The first event of every session: ``keys``, its time, ``before`` and ``previous``.

    ``before`` counts the key's earlier events; ``previous`` is the time of the
    last of them.  One scan in order of time finds them, so a key with a huge
    share of the events is spread over many tasks.
    """
    scanned = running_by(events.select(*keys, time_ms, tiebreak), keys, [time_ms, tiebreak], [
        Running("previous", "max", time_ms, inclusive=False), Running("before", "count", inclusive=False)])
    return scanned.where(F.col("previous").isNull() | (F.col(time_ms) - F.col("previous") >= gap_ms)).drop(tiebreak)


def sessions(events: DataFrame, keys: str | list[str], time_ms: str, tiebreak: str,
             gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """``keys``, ``start_ms``, ``last_ms`` and ``events`` of every session.

    A new session starts at an event at least ``gap_ms`` after the key's
    previous one; equal times stay together.  Where the next session starts,
    the one before has ended, and a key has no more sessions than gaps fit into
    the time it covers, so this last step is small for every key.
    """
    keys = [keys] if isinstance(keys, str) else keys
    starts = session_starts(events, keys, time_ms, tiebreak, gap_ms).withColumnRenamed(time_ms, "start_ms")
    ends = events.groupBy(*keys).agg(F.max(time_ms).alias("previous"), F.count(F.lit(1)).alias("before"))
    in_order = Window.partitionBy(*keys).orderBy(F.col("start_ms").asc_nulls_last())

    def following(c: str) -> Column:
        return F.lead(c).over(in_order)

    return (starts.unionByName(ends, allowMissingColumns=True)
            .withColumn("last_ms", following("previous")).withColumn("events", following("before") - F.col("before"))
            .where("start_ms is not null").select(*keys, "start_ms", "last_ms", "events"))
