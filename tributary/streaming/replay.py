"""Stored tables replayed as streams in order, a bounded number of rows at a time.

A file source takes files by age, which says nothing about the order of their
rows.  So a table too large for one micro-batch is delivered slice by slice
along its order, each slice as the same number of files, and the stream takes
that many files at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.tables import load_table
from tributary.streaming.topic import table_stream

#: Rows that a micro-batch takes, about, and rows of each of its files.
BATCH_ROWS, FILE_ROWS = 20_000_000, 1_000_000


def deliver_in_order(rows: DataFrame, folder: str, order: str, batches: int, files: int = 1) -> None:
    """Write ``rows`` to ``folder`` in about equal slices, those first in ``order`` first.

    Rows with equal ``order`` stay together; those without come first.  Every slice has ``files`` files.
    """
    place = F.unix_micros(order) if dict(rows.dtypes)[order] == "timestamp" else F.col(order)
    borders = rows.select(F.percentile_approx(place, [i / batches for i in range(1, batches)], 100 * batches)).first()[0] \
        if batches > 1 else []
    borders = [None, *sorted(set(borders or [])), None]
    for low, high in zip(borders, borders[1:]):
        part = rows if low is None else rows.where(place > low)
        part = part if high is None else part.where((place <= high) | place.isNull() if low is None else place <= high)
        part.repartition(files).write.mode("append").parquet(folder)


def ordered_stream(spark: SparkSession, base_dir: str, name: str, folder: str, order: str,
                   batch_rows: int = BATCH_ROWS) -> DataFrame:
    """The table ``name`` as a stream whose micro-batches follow ``order`` and have about ``batch_rows`` rows.

    A table of no more rows is read in place.  ``folder`` must be new.
    """
    table = load_table(spark, base_dir, name)
    batches = -(-table.count() // batch_rows)
    if batches <= 1:
        return table_stream(spark, base_dir, name)
    files = -(-batch_rows // FILE_ROWS)
    deliver_in_order(table, folder, order, batches, files)
    return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files).parquet(folder)
