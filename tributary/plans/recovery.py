"""A second, tolerant look at clicks that ingestion has quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import text as T
from tributary.functions.time import format_millis
from tributary.session import work_dir
from tributary.sources.tables import load_table
from tributary.sources.topics import CLICKS, is_valid

#: A date and time written as yyyy-MM-dd HH:mm:ss; whether the date exists is checked afterwards.
WRITTEN_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"


def written_millis(c: Column) -> Column:
    """Epoch milliseconds of a real date and time written in UTC, or null."""
    year, month, day, hour, minute, second = (F.regexp_extract(c, WRITTEN_TIME, i).try_cast("int") for i in range(1, 7))
    return F.when(c.rlike(WRITTEN_TIME) & (year > 0), F.unix_millis(F.try_make_timestamp(
        year, month, day, hour, minute, second.cast("decimal(8,6)"), F.lit("UTC"))))


def second_look(lines: DataFrame) -> DataFrame:
    """``msg_id``, ``line`` and the click read from it, for all lines that ingestion rejects.

    Control characters and spaces around fields are ignored, hyphens are
    allowed, and times may be written as dates.  ``recovered`` says whether
    that makes the line a click.
    """
    parts = T.fields("line")
    f = [T.jvm_trim(F.get(parts, i)) for i in range(4)]
    read = lines.where(~F.coalesce(is_valid("line", CLICKS), F.lit(False))).select(
        "msg_id", "line", T.digits_as_int(f[0]).alias("user_id"), f[1].alias("username"),
        T.digits_as_long(f[2]).alias("ad_id"), F.coalesce(T.digits_as_long(f[3]), written_millis(f[3])).alias("emit_time"))
    return read.withColumn("recovered", F.col("user_id").isNotNull() & F.col("ad_id").isNotNull() & F.col("emit_time").isNotNull())


def recover_clicks(lines: DataFrame, root: str) -> DataFrame:
    """Split the rejected lines in one pass: clicks that can be read after all are returned.

    The others stay in quarantine, as ``msg_id`` and ``line`` in :func:`still_quarantined`.
    """
    second_look(lines).write.partitionBy("recovered").parquet(f"{root}/looked-at")
    return lines.sparkSession.read.parquet(f"{root}/looked-at").where("recovered = 'true'").select(
        "msg_id", "user_id", "username", "ad_id", T.millis_to_timestamp("emit_time").alias("emit_ts"),
        format_millis("emit_time").alias("emit_text"))


def still_quarantined(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/looked-at").where("recovered = 'false'").select("msg_id", "line")


def quarantined_click_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks quarantined only for padding, hyphens or a written time, with all times alike."""
    return recover_clicks(load_table(spark, base_dir, "click_log"), work_dir(spark, "click-recovery"))
