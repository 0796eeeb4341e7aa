"""Append-only, batch-tagged outputs that read back exactly once.

A ``foreachBatch`` function may run again for the same batch after a
failure.  Nothing an earlier attempt wrote is deleted.  Instead every write
is one *attempt*: its rows carry ``batch_id`` and a fresh ``attempt`` id,
and only after the rows are written does a one-row record of the attempt go
to the hidden ``_commits`` folder beside them (Spark skips ``_`` folders
when reading the data).  Readers keep, per batch, the rows of its first
committed attempt.  An attempt that died before committing is never read,
and a batch committed twice is read once, without shuffling the rows: the
rows are matched against the commit table, one row per batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    attempt = uuid.uuid4().hex
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
     .withColumn("attempt", F.lit(attempt))
     .write.mode("append").parquet(path))
    spark = df.sparkSession
    (spark.createDataFrame([(int(batch_id), attempt)], "batch_id bigint, attempt string")
     .write.mode("append").parquet(f"{path}/_commits"))


def read_batches(spark: SparkSession, path: str, key: list[str] | None = None,
                 before_batch: int | None = None) -> DataFrame:
    """All committed batches written to ``path``, each batch once.

    ``key`` is accepted for callers that name the output's key; the read does
    not need it.
    """
    commits = spark.read.parquet(f"{path}/_commits")
    if before_batch is not None:
        commits = commits.where(F.col("batch_id") < before_batch)
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(path).join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def latest_per_key(spark: SparkSession, path: str, key: list[str], value_cols: list[str],
                   before_batch: int | None = None) -> DataFrame:
    """Each key's row from its latest batch (before ``before_batch`` if given)."""
    df = read_batches(spark, path, key, before_batch)
    best = df.groupBy(*[F.col(k) for k in key]).agg(
        F.max_by(F.struct(*value_cols), "batch_id").alias("__v"))
    return best.select(*key, *[F.col(f"__v.{c}").alias(c) for c in value_cols])


def start_update_sink(stream_result: DataFrame, root: str, name: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode, appending each batch's
    updated rows to ``root/updates``; read it back with :func:`latest_per_key`."""
    def each(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, f"{root}/updates", batch_id)

    return (stream_result.writeStream.outputMode("update").foreachBatch(each)
            .option("checkpointLocation", f"{root}/_checkpoint").queryName(name)
            .trigger(**(trigger or {"availableNow": True})).start())
