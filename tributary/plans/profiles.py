"""Continuous age sums over the replayed profile stream.

The continuous SQL groups by ``(sex, id)`` but selects only ``id`` and the
sum, so an id can appear once per distinct ``sex`` value.  Its changelog
form emits, for every input row in ``seq`` order, a retraction of the old
group sum and an addition of the new one (only an addition for a group's
first row, nothing when the sum is unchanged).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.changelog import sum_changelog
from tributary.session import work_dir
from tributary.sources.tables import load_table
from tributary.sources.versions import named_dir, replace
from tributary.streaming.sink import latest_per_key, start_update_sink
from tributary.streaming.stateful import changelog_rows, start_sum_changelog
from tributary.streaming.topic import table_stream

AGE_SUM_BY_SEX_AND_ID = """
SELECT id, sum(age) AS age_sum
FROM {view}
WHERE id < :bound
GROUP BY sex, id
"""

CHANGELOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("change_no", T.IntegerType()),
    T.StructField("is_add", T.BooleanType()),
    T.StructField("id", T.LongType()),
    T.StructField("age_sum", T.LongType()),
])


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "profile_updates")


def age_sum_sql(spark: SparkSession, rows: DataFrame, bound: int = 192) -> DataFrame:
    """The continuous SQL query, with the id bound passed as a parameter."""
    view = f"profile_rows_{uuid.uuid4().hex[:8]}"  # one view per call, safe for concurrent jobs
    rows.createOrReplaceTempView(view)
    return spark.sql(AGE_SUM_BY_SEX_AND_ID.format(view=view), args={"bound": bound})


# The streaming form keeps ``sex`` in its output so each update can be
# matched to its group; the reported result then drops it.
AGE_SUM_BY_SEX_AND_ID_TRACKED = """
SELECT sex, id, sum(age) AS age_sum
FROM {view}
WHERE id < :bound
GROUP BY sex, id
"""


def replay_profiles(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """The profile table read as a stream; each micro-batch is put in ``seq``
    order by the jobs, and batches follow the table's files."""
    return table_stream(spark, base_dir, "profile_updates")


def profile_age_sum_below_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous SQL over the replayed profile stream: sum of age per (sex, id)
    for ids below 192, reported as id and the sum once the stream is consumed."""
    root = work_dir(spark, "profile-age-sum")
    stream = replay_profiles(spark, base_dir, root)
    view = f"profile_stream_{uuid.uuid4().hex[:8]}"  # one view per call, safe for concurrent jobs
    stream.createOrReplaceTempView(view)
    query = spark.sql(AGE_SUM_BY_SEX_AND_ID_TRACKED.format(view=view), args={"bound": 192})
    start_update_sink(query, root, "profile_age_sum_below_id").awaitTermination()
    return latest_per_key(spark, f"{root}/updates", ["sex", "id"], ["age_sum"]).select("id", "age_sum")


def age_by_id(rows: DataFrame, bound: int = 192) -> DataFrame:
    """The fluent form: grouped by id alone."""
    return rows.where(F.col("id") < bound).groupBy("id").agg(F.sum("age").alias("age_sum"))


def profile_age_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fluent form over the replayed profile stream: sum of age per id below 192."""
    root = work_dir(spark, "profile-age-by-id")
    stream = replay_profiles(spark, base_dir, root)
    start_update_sink(age_by_id(stream), root, "profile_age_by_id").awaitTermination()
    return latest_per_key(spark, f"{root}/updates", ["id"], ["age_sum"])


def changelog(rows: DataFrame, bound: int = 192) -> DataFrame:
    """Retract/add changes of the per-(sex, id) age sum, one or two per input row,
    for ids below ``bound``; see :mod:`tributary.operators.changelog`."""
    return sum_changelog(rows.where(F.col("id") < bound), ["sex", "id"], "seq", "age", ["id"], "age_sum")


def write_changelog_csv(changes: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a batch changelog as headed CSV (``mode="overwrite"`` replaces earlier output)."""
    changes.write.mode(mode).option("header", True).csv(path)


def profile_age_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changelog of the per-(sex, id) age sum over the replayed profile stream,
    with per-group state carried between micro-batches; the changelog is
    written as headed CSV in place of earlier output and returned as read back from it."""
    root = work_dir(spark, "profile-changelog")
    stream = replay_profiles(spark, base_dir, root).where(F.col("id") < 192)
    start_sum_changelog(stream, root, ["sex", "id"], "seq", "age", ["id"], "age_sum",
                        name="profile_age_changelog").awaitTermination()
    written = replace(changelog_rows(spark, root), named_dir(spark, "profile-age-changes"), write_changelog_csv)
    return spark.read.schema(CHANGELOG_SCHEMA).option("header", True).csv(written)
