"""How many users are active at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import text as T
from tributary.operators.scan import Running, running
from tributary.operators.sessions import session_starts
from tributary.plans.ads import IDLE, MINUTE, clicks, tumbling_start

HOUR = 60 * MINUTE


def level_changes(events: DataFrame, user: str, time_ms: str, tiebreak: str, idle_ms: int) -> DataFrame:
    """``t`` and ``change``: by how much the number of active users changes at that moment.

    A user is active from an event until ``idle_ms`` after it; spans that meet or overlap are one.
    """
    starts = session_starts(events, [user], time_ms, tiebreak, idle_ms)
    ends = starts.where("previous is not null").select(F.col("previous").alias("last")).unionByName(
        events.groupBy(user).agg(F.max(time_ms).alias("last")).select("last"))
    changes = starts.select(F.col(time_ms).alias("t"), F.lit(1).alias("change")).unionByName(
        ends.select(F.try_add("last", F.lit(idle_ms)).alias("t"), F.lit(-1).alias("change")).where("t is not null"))
    return changes.groupBy("t").agg(F.sum("change").alias("change"))


def peaks(changes: DataFrame, window_ms: int, ranges: int | None = None) -> DataFrame:
    """``start``, ``peak`` and ``at`` (its first moment) for every window in which anyone is active.

    The level is a running sum over all changes in order of time.  Each window
    also gets a moment at its start, where the level carried into it counts.
    """
    start = tumbling_start("t", window_ms)
    moments = (changes.unionByName(changes.select(start.alias("t"), F.lit(0).cast("bigint").alias("change")).distinct())
               .groupBy("t").agg(F.sum("change").alias("change")))
    ranges = ranges or int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = running(moments, ["t"], [Running("level", "sum", "change")], ranges)
    best = levels.groupBy(start.alias("start")).agg(F.max(F.struct("level", (-F.col("t")).alias("sooner"))).alias("best"))
    return best.where("best.level > 0").select("start", F.col("best.level").alias("peak"), (-F.col("best.sooner")).alias("at"))


def peak_active_users_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clock hour, the most users active at one moment, and when that was first so."""
    found = peaks(level_changes(clicks(spark, base_dir), "user_id", "emit_time", "msg_id", IDLE), HOUR)
    return found.select(T.millis_to_timestamp("start").alias("hour_start"), F.col("peak").alias("peak_users"),
                        T.millis_to_timestamp("at").alias("peak_at")).where("peak_at is not null")
