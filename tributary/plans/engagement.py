"""Audience reports over the ad engagement extract.

Grouping keys are used exactly as written (case, spaces and nulls form
their own groups).  Distinct users per group are exact by default, using
Spark's expand-based distinct aggregation, which pre-aggregates by
``(group, user)`` before the final count so a hot ad type is not one
task's work; :func:`audience_approx` swaps in HyperLogLog++ for tables too
large for exact distinct counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.scan import Running, running
from tributary.sources.tables import load_table


def engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "ad_engagement")


def _totals() -> list:
    return [F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("click_times"), F.lit(0)).cast("bigint").alias("clicks")]


def totals(rows: DataFrame) -> DataFrame:
    """One row: all rows, total clicks, distinct users."""
    return rows.agg(*_totals(), F.count_distinct("user_id").alias("users"))


def audience(rows: DataFrame, by: str = "ad_type") -> DataFrame:
    """Per value of ``by``: rows, total clicks and distinct users."""
    return rows.groupBy(by).agg(*_totals(), F.count_distinct("user_id").alias("users"))


def audience_approx(rows: DataFrame, by: str = "ad_type", rsd: float = 0.02) -> DataFrame:
    """As :func:`audience`, with distinct users estimated (relative SD ``rsd``)."""
    return rows.groupBy(by).agg(*_totals(),
                                F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def engagement_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-table rows, clicks and distinct users."""
    return totals(engagement(spark, base_dir))


def audience_per_ad_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, clicks and distinct users per ad type as written."""
    return audience(engagement(spark, base_dir), "ad_type")


def audience_per_ad_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, clicks and distinct users per ad name as written."""
    return audience(engagement(spark, base_dir), "ad_name")


def audience_per_ad_type_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ad type with an approximate distinct-user count."""
    return audience_approx(engagement(spark, base_dir), "ad_type")


AD_AVG_CLICKS_QUERY = """
SELECT ad_id, count(DISTINCT user_id) AS users, avg(click_times) AS avg_clicks
FROM (SELECT DISTINCT * FROM {table})
GROUP BY ad_id
HAVING count(DISTINCT user_id) > :min_users
"""


def ad_avg_clicks(spark: SparkSession, rows: DataFrame, min_users: int = 3) -> DataFrame:
    """SQL report: de-duplicated rows, mean clicks per ad, ads reaching more
    than ``min_users`` users, ranked 1, 2, 3 ... by mean clicks (nulls last,
    ties by ad id).

    The ranking is a running count over that order, computed by the
    parallel prefix scan rather than one global window task.
    """
    view = f"engagement_rows_{uuid.uuid4().hex[:8]}"  # one view per call, safe for concurrent jobs
    rows.createOrReplaceTempView(view)
    groups = spark.sql(AD_AVG_CLICKS_QUERY.format(table=view), args={"min_users": int(min_users)})
    ranked = running(groups, [F.col("avg_clicks").desc_nulls_last(), F.col("ad_id").asc()],
                     [Running("rank", "count")])
    return ranked.select("ad_id", "users", "avg_clicks", F.col("rank").cast("int").alias("rank"))


def ad_avg_clicks_having(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rows, average clicks per ad for ads with more than three users, ranked."""
    return ad_avg_clicks(spark, engagement(spark, base_dir))
