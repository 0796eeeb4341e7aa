"""As-of join: each row meets the latest row of another table up to its own time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.scan import Running, running_by


def latest_before(left: DataFrame, right: DataFrame, key: str, time: str, tiebreak: str,
                  ranges: int | None = None) -> DataFrame:
    """``left`` with the columns of the ``right`` row of the same ``key`` with the largest ``time`` not after its own.

    Of several such rows the one with the smallest ``tiebreak`` counts; without
    any, the columns are null.  Apart from ``key`` and ``time``, names must
    differ between both tables.

    Both tables are merged in order of time, and the latest right time is
    carried forward over them, however busy a key is.  Then a left row knows
    whom it meets, so the join is by equality and makes no further pairs.
    """
    ranges = ranges or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in right.columns if c not in (key, time)]
    meeting = right.groupBy(key, time).agg(F.min_by(F.struct(*others), tiebreak).alias("__met"))
    merged = (left.withColumn("__right_time", F.lit(None).cast("bigint")).withColumn("__side", F.lit(1))
              .unionByName(meeting.select(key, time, F.col(time).alias("__right_time"), F.lit(0).alias("__side")),
                           allowMissingColumns=True))
    carried = running_by(merged, [key], [time, "__side"], [Running("__latest", "max", "__right_time")], ranges)
    found = meeting.select(F.col(key).alias("__key"), F.col(time).alias("__time"), "__met")
    return (carried.where("__side = 1").join(found, (F.col(key) == F.col("__key")) & (F.col("__latest") == F.col("__time")), "left")
            .select(*left.columns, F.col("__latest").alias(f"latest_{time}"), *[F.col(f"__met.{c}").alias(c) for c in others]))
