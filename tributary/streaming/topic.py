"""Topic streams: Kafka, or a folder of Parquet deliveries replayed in order.

Jobs read messages in the topic shape ``msg_id, topic_partition,
arrival_ts, line``.  A Kafka topic is mapped onto it by
:func:`kafka_topic`; a stored table is read in place as a file stream by
:func:`table_stream`; and :func:`deliver` appends a table (or any slice of
it) to a folder that :func:`replayed_topic` reads, to feed a stream in
several deliveries.  Every call to :func:`deliver` is one delivery: later
deliveries get later file times, and a micro-batch always takes whole
deliveries, so batches follow delivery order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


#: Files that one micro-batch takes in jobs whose result does not depend on the order of files.
FILES_PER_BATCH = 1_000


def deliver(rows: DataFrame, folder: str, order_by: tuple[str, ...] = ("arrival_ts", "msg_id")) -> None:
    """Append ``rows`` to a replay folder as one delivery, sorted in ``order_by``."""
    rows.sortWithinPartitions(*order_by).write.mode("append").parquet(folder)


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<base_dir>/<name>.parquet`` read in place as a file stream.

    Its files are the stream's input, so nothing is copied.  The file source
    wants a folder, so a table stored as one file is named by a glob that
    matches just that file.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    is_dir = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory()
    source = path if is_dir else f"{base_dir.rstrip('/')}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def replayed_topic(spark: SparkSession, folder: str, schema: T.StructType = TOPIC_SCHEMA,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A replay folder as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_topic(spark: SparkSession, servers: str, topic: str,
                starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic in the topic shape.

    ``msg_id`` combines partition and offset (partition * 10^12 + offset), the
    broker timestamp is the arrival time, and the value is the payload line.
    Needs the Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return from_kafka_records(raw)


def from_kafka_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows (partition, offset, timestamp, value) in the topic shape."""
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(10**12) + F.col("offset")).alias("msg_id"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("line"))
