"""Event-time jobs over a message topic, runnable as a batch or as a stream.

An :class:`EventTimeJob` is defined once by

* ``per_batch(lines, carried)`` - the work for any slice of the topic in
  arrival order, given the largest event time of everything before it: it
  returns either additive partial aggregates or per-message rows;
* ``finish`` - turns the combined slices into the job's result.

:meth:`EventTimeJob.batch` runs it over a whole table at once.
:meth:`EventTimeJob.run_stream` reads the topic as a stream, runs
``per_batch`` on every micro-batch (with the carried maximum, see
:mod:`tributary.streaming.exact`), and combines what the batches appended;
additive partials are summed, so stopping and resuming gives the same final
rows as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.session import work_dir
from tributary.sources.topics import Layout, parse_lines
from tributary.streaming import exact
from tributary.streaming.sink import read_batches
from tributary.streaming.replay import BATCH_ROWS, ordered_stream


@dataclass(frozen=True)
class EventTimeJob:
    name: str
    topic: str
    layout: Layout
    time_field: str
    per_batch: Callable[[DataFrame, int | None], DataFrame]
    key: tuple[str, ...]
    additive: tuple[str, ...] = ()
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    def batch(self, lines: DataFrame) -> DataFrame:
        """The job over a whole table of messages."""
        return self.finish(self.per_batch(lines, None))

    def event_times(self, lines: DataFrame) -> DataFrame:
        return parse_lines(lines, self.layout).select(F.col(self.time_field).alias("t"))

    def start(self, stream: DataFrame, root: str, trigger: dict | None = None,
              query_name: str | None = None) -> StreamingQuery:
        """Start the streaming query; results accumulate under ``root``."""
        return exact.start(stream, root, lambda b, c: {"out": self.per_batch(b, c)},
                           self.event_times, query_name or self.name, trigger)

    def result(self, spark: SparkSession, root: str) -> DataFrame:
        """The standing result of everything the stream has processed."""
        parts = read_batches(spark, f"{root}/out", list(self.key))
        if self.additive:
            parts = parts.groupBy(*self.key).agg(*[F.sum(c).alias(c) for c in self.additive])
        else:
            parts = parts.drop("batch_id")
        return self.finish(parts)

    def run_stream(self, spark: SparkSession, base_dir: str, root: str | None = None,
                   trigger: dict | None = None, batch_rows: int = BATCH_ROWS) -> DataFrame:
        """Read the topic table as a stream, process all of it, return the result.

        By default the query runs until it has caught up (``availableNow``).
        With a continuous trigger such as ``{"processingTime": "5 seconds"}``
        it checkpoints on that cadence and is stopped once everything
        available has been processed.  Micro-batches follow arrival order and
        have about ``batch_rows`` messages.
        """
        root = root or work_dir(spark, self.name)
        query = self.start(ordered_stream(spark, base_dir, self.topic, f"{root}/replay", "arrival_ts", batch_rows),
                           root, trigger)
        if trigger and "availableNow" not in trigger:
            query.processAllAvailable()
            query.stop()
        else:
            query.awaitTermination()
        return self.result(spark, root)
