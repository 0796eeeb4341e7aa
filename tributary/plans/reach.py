"""How many users an ad reaches, from stored summaries that merge for any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.plans.ads import tumbling_start
from tributary.sources.tables import load_table
from tributary.sources.versions import current, named_dir, replace

HOUR = 3_600_000
#: Sketches of 2**13 registers are off by about 1.2% (one standard error), and exact for a handful of users.
REGISTERS = 13


def hourly_summaries(engagement: DataFrame) -> DataFrame:
    """``ad_id``, ``hour_ms`` and ``users``, a sketch of the users that the ad reached in that hour."""
    return (engagement.groupBy("ad_id", tumbling_start("ts_ms", HOUR).alias("hour_ms"))
            .agg(F.hll_sketch_agg("user_id", REGISTERS).alias("users")))


def reach(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """Users reached in each hour and in the ``hours`` that end with it, each user counted once.

    An ad has one summary an hour, so even a busy one has few rows to merge.
    """
    period = Window.partitionBy("ad_id").orderBy("hour_ms").rangeBetween(-(hours - 1) * HOUR, 0)
    return summaries.select(
        "ad_id", F.timestamp_millis("hour_ms").alias("hour_start"), F.hll_sketch_estimate("users").alias("users_hour"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(period)).alias("users_day"))


def ad_reach_trailing_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every ad's hourly summaries, then tell from them whom it reached within a day."""
    folder = named_dir(spark, "ad-hourly-users")
    replace(hourly_summaries(load_table(spark, base_dir, "ad_engagement")), folder)
    return reach(spark.read.parquet(current(spark, folder)))
