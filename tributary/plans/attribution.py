"""Which serve of an ad a click goes back to, and the engagement extract built on both topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.asof import latest_before
from tributary.plans.ads import serves
from tributary.sources.tables import load_table
from tributary.sources.topics import CLICKS, is_valid, parse_lines
from tributary.sources.versions import named_dir, replace


def clicks_once(lines: DataFrame) -> DataFrame:
    """Valid clicks, of equal lines only the first to arrive: msg_id, user_id, username, ad_id, emit_time."""
    first = (lines.where(is_valid("line", CLICKS)).groupBy("line")
             .agg(F.min(F.struct("arrival_ts", "msg_id")).alias("first")))
    return parse_lines(first.select("line", F.col("first.msg_id").alias("msg_id")), CLICKS).drop("line")


def attributed(click_rows: DataFrame, serve_rows: DataFrame) -> DataFrame:
    """Every click with the latest serve of its ad up to then, or nulls if there was none."""
    served = serve_rows.select("ad_id", "emit_time", F.col("msg_id").alias("ad_msg_id"), "ad_name", "ad_type")
    found = latest_before(click_rows.select(F.col("msg_id").alias("click_msg_id"), "user_id", "ad_id", "emit_time"),
                          served, "ad_id", "emit_time", "ad_msg_id")
    return found.select("click_msg_id", "user_id", "ad_id", "ad_msg_id", "ad_name", "ad_type",
                        (F.col("emit_time") - F.col("latest_emit_time")).alias("lag_ms"))


def click_ad_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click, counted once however often it was delivered, with the serve it goes back to."""
    return attributed(clicks_once(load_table(spark, base_dir, "click_log")), serves(spark, base_dir))


def engagement_extract(click_rows: DataFrame, serve_rows: DataFrame) -> DataFrame:
    """Per user and ad: clicks, the latest of them, and what the ad is called by now."""
    latest = F.struct("emit_time", "msg_id")
    per_user = click_rows.groupBy("user_id", "ad_id").agg(
        F.max_by("username", latest).alias("username"), F.count(F.lit(1)).alias("click_times"),
        F.max("emit_time").alias("ts_ms"))
    ads = serve_rows.groupBy("ad_id").agg(F.max_by(F.struct("ad_name", "ad_type"), latest).alias("ad"))
    return per_user.join(ads, "ad_id", "left").select(
        "user_id", "username", "ad_id", F.col("ad.ad_name").alias("ad_name"), F.col("ad.ad_type").alias("ad_type"),
        "click_times", "ts_ms")


def engagement_extract_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the extract that audience reports read, in place of the one before."""
    extract = engagement_extract(clicks_once(load_table(spark, base_dir, "click_log")), serves(spark, base_dir))
    return spark.read.parquet(replace(extract, named_dir(spark, "engagement-extract")))
