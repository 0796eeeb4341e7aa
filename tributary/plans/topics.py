"""Whole-topic jobs: arrival delay profiles and typed ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import text as T
from tributary.session import work_dir
from tributary.sources.tables import load_table
from tributary.sources.topics import ADS, CLICKS, KEYED, KEYED_TIME, Layout, parse_lines
from tributary.streaming.ingest import ingested_rows, start_ingest
from tributary.streaming.topic import FILES_PER_BATCH, table_stream

# Each topic with its payload layout and the field holding the event time.
TOPIC_TIMES: dict[str, tuple[Layout, str]] = {
    "click_log": (CLICKS, "emit_time"),
    "ad_log": (ADS, "emit_time"),
    "key_lines": (KEYED_TIME, "t"),
}


def arrival_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(topic, delay_ms)`` for every valid message of every topic."""
    parts = []
    for topic, (layout, time_field) in TOPIC_TIMES.items():
        parsed = parse_lines(load_table(spark, base_dir, topic), layout)
        parts.append(parsed.select(F.lit(topic).alias("topic"),
                                   (F.unix_millis("arrival_ts") - F.col(time_field)).alias("delay_ms")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delay_quantiles(delays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: valid messages and approximate 50th, 90th and 99th percentiles.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    result costs one small shuffle; with ``accuracy`` 10 000 the rank error
    is at most 1/10 000 of the messages.
    """
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    return (delays.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("__q"))
            .select("topic", "messages", F.col("__q")[0].alias("p50_ms"),
                    F.col("__q")[1].alias("p90_ms"), F.col("__q")[2].alias("p99_ms")))


def approx_arrival_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long valid messages take to arrive after their event time, per topic."""
    return delay_quantiles(arrival_delays(spark, base_dir))


# --- continuous typed ingestion --------------------------------------------------------

def _ingest_columns(topic: str) -> tuple[Layout, list]:
    """The payload layout of a topic and the typed columns of its ingested table."""
    if topic == "click_log":
        return CLICKS, [F.col("msg_id"), F.col("arrival_ts"), F.col("user_id"), F.col("username"),
                        F.col("ad_id"), T.millis_to_timestamp("emit_time").alias("emit_ts")]
    if topic == "ad_log":
        return ADS, [F.col("msg_id"), F.col("arrival_ts"), F.col("ad_id"), F.col("ad_name"),
                     F.col("ad_type"), T.millis_to_timestamp("emit_time").alias("emit_ts")]
    if topic == "key_lines":
        return KEYED, [F.col("msg_id"), F.col("arrival_ts"), F.col("key"),
                       T.millis_to_timestamp("t").alias("event_ts"), F.col("count")]
    raise ValueError(f"no ingest layout for topic {topic!r}")


def ingest_topic(spark: SparkSession, base_dir: str, topic: str, root: str | None = None) -> DataFrame:
    """Read a topic table as a stream into a typed table plus a quarantine;
    returns the typed table once the stream has caught up."""
    layout, columns = _ingest_columns(topic)
    root = root or work_dir(spark, f"ingest-{topic}")
    start_ingest(table_stream(spark, base_dir, topic, FILES_PER_BATCH), layout, columns, f"{root}/rows",
                 f"{root}/quarantine", f"{root}/_checkpoint", name=f"ingest_{topic}").awaitTermination()
    return ingested_rows(spark, f"{root}/rows")


def click_stream_ingest_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed click table from the click topic; bad messages quarantined."""
    return ingest_topic(spark, base_dir, "click_log")


def ad_stream_ingest_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ad-serve table from the ad topic; bad messages quarantined."""
    return ingest_topic(spark, base_dir, "ad_log")


def key_stream_ingest_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed keyed events from the key-line feed; bad lines quarantined."""
    return ingest_topic(spark, base_dir, "key_lines")
