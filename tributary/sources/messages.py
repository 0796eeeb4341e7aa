"""Publishing records to a message topic.

Records are ``(key, value)`` strings.  With Kafka connection options the
rows go to a Kafka topic through Spark's Kafka sink (the connector jar must
be on the classpath); otherwise they are written to a folder that acts as a
file-backed topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(records: DataFrame, *, path: str | None = None, kafka_servers: str | None = None,
            topic: str | None = None, mode: str = "append") -> None:
    """Write ``records`` (with ``key`` and ``value`` columns) to a topic; a
    file-backed topic is appended to unless ``mode`` says otherwise."""
    if kafka_servers:
        (records.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())
    elif path:
        records.write.mode(mode).parquet(path)
    else:
        raise ValueError("give a Kafka server list and topic, or a folder path")


def decode(records: DataFrame) -> DataFrame:
    """Kafka rows (binary key and value) as strings, with their offsets."""
    return records.select(records["key"].cast("string").alias("key"),
                          records["value"].cast("string").alias("value"),
                          "topic", "partition", "offset", "timestamp")
