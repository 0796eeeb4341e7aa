"""Per-key streaming state: running minimum and retract/add changelogs.

Each micro-batch is processed with the batch operators (a per-key segmented
scan, so a busy key is spread over tasks), seeded with every key's state from
earlier batches as one extra "prior" row per key.  Seeding is a union, not a
join, so a hot key costs no skewed join.  The new per-key state and the
output rows are appended with their batch id (see :mod:`.sink`); a re-run
batch rewrites the same rows, which readers drop, so restarts neither lose
nor repeat anything.  Rows of one key must reach the stream in order (a
replay in ``seq`` order, or a topic keyed so a key stays in one partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators import changelog as CL
from tributary.operators.scan import Running, running_by
from tributary.streaming.exact import path_exists
from tributary.streaming.sink import append_batch, latest_per_key, read_batches


def _prior_state(spark: SparkSession, path: str, keys: list[str], cols: list[str],
                 batch_id: int) -> DataFrame | None:
    if not path_exists(spark, f"{path}/_commits"):
        return None
    return latest_per_key(spark, path, keys, cols, before_batch=batch_id)


def _start(stream: DataFrame, root: str, each, name: str, trigger: dict | None) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/_checkpoint")
            .queryName(name).trigger(**(trigger or {"availableNow": True})).start())


def start_running_min(stream: DataFrame, root: str, key: str = "key", order: str = "seq",
                      value: str = "value", trigger: dict | None = None,
                      name: str = "running_min") -> StreamingQuery:
    """Running minimum per ``key``: rows go to ``root/rows``, state to ``root/state``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(order, key, value, F.lit(False).alias("prior"))
        prior = _prior_state(spark, f"{root}/state", [key], ["min"], batch_id)
        if prior is not None:
            rows = rows.unionByName(prior.select(F.lit(CL.FIRST_ORDER).alias(order), key,
                                                 F.col("min").alias(value), F.lit(True).alias("prior")))
        scanned = running_by(rows, [key], [order], [Running("running_min", "min", value)])
        append_batch(scanned.where(~F.col("prior")).drop("prior"), f"{root}/rows", batch_id)
        append_batch(scanned.groupBy(key).agg(F.min("running_min").alias("min")), f"{root}/state", batch_id)

    return _start(stream, root, each, name, trigger)


def running_min_rows(spark: SparkSession, root: str, order: str = "seq") -> DataFrame:
    return read_batches(spark, f"{root}/rows", [order]).drop("batch_id")


def start_sum_changelog(stream: DataFrame, root: str, keys: list[str], order: str, value: str,
                        report: list[str], out: str, trigger: dict | None = None,
                        name: str = "changelog") -> StreamingQuery:
    """Changelog of ``sum(value)`` per ``keys``: changes to ``root/changes``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        inputs = CL.changelog_inputs(batch, keys, order, value)
        prior = _prior_state(spark, f"{root}/state", keys, ["total", "values", "rows"], batch_id)
        if prior is not None:
            inputs = inputs.unionByName(CL.seed_rows(prior, keys, order))
        scanned = CL.running_sums(inputs, keys, order)
        append_batch(CL.changes(scanned, order, report, out), f"{root}/changes", batch_id)
        append_batch(CL.end_state(scanned, keys, order), f"{root}/state", batch_id)

    return _start(stream, root, each, name, trigger)


def changelog_rows(spark: SparkSession, root: str, order: str = "seq") -> DataFrame:
    return read_batches(spark, f"{root}/changes", [order, "change_no"]).drop("batch_id")
