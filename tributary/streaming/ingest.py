"""Continuous typed ingestion of a topic, with a quarantine for bad messages.

One streaming query reads the topic once per micro-batch, parses it once,
and writes the valid messages as a typed table and every rejected message
(``msg_id``, raw ``line`` and the reason) to a quarantine table.  Both are
batch-tagged appends with commit records (see :mod:`.sink`), so a query
stopped at any point resumes from its checkpoint without losing or
repeating a message; read them back with :func:`ingested_rows` and
:func:`quarantined`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.sources.topics import Layout, parse_lines
from tributary.streaming.sink import append_batch, read_batches


def start_ingest(stream: DataFrame, layout: Layout, columns: list[Column], table_path: str,
                 quarantine_path: str, checkpoint_root: str, trigger: dict | None = None,
                 name: str = "ingest") -> StreamingQuery:
    """Start the ingest query; valid rows go to ``table_path``, rejects to ``quarantine_path``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, layout, keep_invalid=True).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append_batch(parsed.where(F.col("reject_reason").isNull()).select(*columns),
                         table_path, batch_id)
            append_batch(parsed.where(F.col("reject_reason").isNotNull())
                         .select("msg_id", "line", "reject_reason"), quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    return (stream.writeStream.foreachBatch(each).queryName(name)
            .option("checkpointLocation", checkpoint_root)
            .trigger(**(trigger or {"availableNow": True})).start())


def ingested_rows(spark: SparkSession, table_path: str) -> DataFrame:
    return read_batches(spark, table_path).drop("batch_id")


def quarantined(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return read_batches(spark, quarantine_path).drop("batch_id")
