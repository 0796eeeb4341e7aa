"""The most clicked ads of each window, published once when the window closes.

The stream keeps click counts of every micro-batch.  After a batch, the
watermark has moved from one time to another, and exactly the windows that end
in between are complete.  Their counts are added up and their top ads are
appended to the published table, whose rows never change again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.plans.ads import SECOND, sliding_clicks_per_ad
from tributary.session import work_dir
from tributary.sources.topics import CLICKS, parse_lines
from tributary.streaming.exact import carried_max
from tributary.streaming.replay import BATCH_ROWS, ordered_stream
from tributary.streaming.sink import append_batch, read_batches

TOP = 3
DELAY = 5 * SECOND
#: Number of the batch that closes all windows, after any other.
LAST_BATCH = 2**62


def _publish(spark: SparkSession, root: str, batch_id: int, after: int | None, upto: int | None) -> None:
    """Publish the windows whose last millisecond is later than ``after``, up to ``upto``."""
    # Borders are compared with the stored window ends, so files of other windows are skipped.
    closing = F.lit(True) if after is None else F.col("window_end") > F.timestamp_millis(F.lit(after + 1))
    if upto is not None:
        closing &= F.col("window_end") <= F.timestamp_millis(F.lit(upto + 1))
    ranked = Window.partitionBy("window_start").orderBy(F.desc("clicks"), "ad_id")
    top = (read_batches(spark, f"{root}/counts").where(closing)
           .groupBy("window_start", "window_end", "ad_id").agg(F.sum("clicks").alias("clicks"))
           .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= TOP))
    append_batch(top.select("window_start", "rank", "window_end", "ad_id", "clicks"), f"{root}/published", batch_id)


def _watermark(largest: int | None) -> int | None:
    """The watermark after a click at ``largest``, within the range of timestamps."""
    return None if largest is None else min(largest - DELAY, 2**63 // 1000 - 2)


def start_trending(clicks: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Read clicks in arrival order and publish every window that closes to ``root/published``.

    A batch that runs again after a failure publishes the same rows, which
    readers see once.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            carried = carried_max(spark, root, batch_id)
            rows = parse_lines(batch, CLICKS)
            append_batch(sliding_clicks_per_ad(rows, carried), f"{root}/counts", batch_id)
            largest = rows.agg(F.max("emit_time").alias("max_t"))
            append_batch(largest, f"{root}/_max", batch_id)
            now = max((t for t in (carried, largest.first()[0]) if t is not None), default=None)
            if now != carried:
                _publish(spark, root, batch_id, _watermark(carried), _watermark(now))
        finally:
            batch.unpersist()

    return (clicks.writeStream.foreachBatch(each).queryName("trending_ads").option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def close_all(spark: SparkSession, root: str) -> None:
    """Publish the windows that are still open; call it once no more clicks will come."""
    _publish(spark, root, LAST_BATCH, _watermark(carried_max(spark, root, LAST_BATCH)), None)


def published(spark: SparkSession, root: str) -> DataFrame:
    """All rows published so far."""
    return read_batches(spark, f"{root}/published").drop("batch_id")


def trending_ads_per_window(spark: SparkSession, base_dir: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """The three most clicked ads of each 10 s window sliding by 5 s, under a 5 s watermark."""
    root = work_dir(spark, "trending-ads")
    query = start_trending(ordered_stream(spark, base_dir, "click_log", f"{root}/replay", "arrival_ts", batch_rows), root)
    query.processAllAvailable()
    query.stop()
    close_all(spark, root)
    return published(spark, root)
