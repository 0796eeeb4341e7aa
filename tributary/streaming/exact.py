"""Streams whose event-time rules are exact per message.

Spark's own watermark moves between micro-batches, so a message can be
judged against a watermark that is up to one batch stale.  Jobs that must
judge every message against the largest event time seen before *it* run
each micro-batch through the batch operators instead: the batch is ordered
by arrival, the largest event time of all earlier batches is carried in,
and per-message results (or additive partial aggregates) are appended with
:mod:`.sink`.  The carried value is one number per batch, kept next to the
outputs, so a restarted query picks up exactly where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.streaming.sink import append_batch, read_batches

Step = Callable[[DataFrame, "int | None"], dict[str, DataFrame]]


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def carried_max(spark, root: str, batch_id: int) -> int | None:
    """Largest event time over all batches before ``batch_id`` (None if none)."""
    if not path_exists(spark, f"{root}/_max/_commits"):
        return None
    prior = read_batches(spark, f"{root}/_max", [], before_batch=batch_id)
    return prior.agg(F.max("max_t")).first()[0]


def start(stream: DataFrame, root: str, step: Step, event_times: Callable[[DataFrame], DataFrame],
          query_name: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Run ``step`` on every micro-batch with the carried largest event time.

    ``step(batch, carried)`` returns named DataFrames, appended under
    ``root/<name>``; ``event_times(batch)`` gives the batch's valid event
    times (column ``t``), whose maximum is carried into later batches.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            carried = carried_max(spark, root, batch_id)
            for name, out in step(batch, carried).items():
                append_batch(out, f"{root}/{name}", batch_id)
            batch_max = event_times(batch).agg(F.max("t").alias("max_t"))
            append_batch(batch_max, f"{root}/_max", batch_id)
        finally:
            batch.unpersist()

    writer = (stream.writeStream.foreachBatch(each)
              .option("checkpointLocation", f"{root}/_checkpoint"))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
