"""Text and CSV files, batch and streaming, plus console and CSV sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``line``) of the text files under ``path``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_lines_stream(spark: SparkSession, path: str | None = None, host: str | None = None,
                      port: int | None = None) -> DataFrame:
    """Lines as a stream: new files under ``path``, or a TCP socket.

    A socket source cannot be replayed after a failure, so it suits
    demonstrations only; files (or Kafka) give recoverable streams.
    """
    if host:
        return (spark.readStream.format("socket").option("host", host).option("port", port)
                .load().withColumnRenamed("value", "line"))
    return spark.readStream.text(path).withColumnRenamed("value", "line")


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
             sep: str = ",", line_sep: str | None = None, mode: str = "FAILFAST") -> DataFrame:
    """A typed CSV scan with a declared schema (never inferred).

    ``mode`` is Spark's parse mode: ``FAILFAST`` stops at the first bad line,
    ``DROPMALFORMED`` skips bad lines, ``PERMISSIVE`` keeps them as nulls.
    """
    reader = spark.read.schema(schema).option("header", header).option("sep", sep).option("mode", mode)
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",",
              mode: str = "errorifexists") -> None:
    """Write headed CSV; pass ``mode="overwrite"`` to replace earlier output."""
    df.write.mode(mode).option("header", header).option("sep", sep).csv(path)


def print_rows(df: DataFrame, n: int = 20) -> None:
    """Print rows on the client (batch) - the console view of a result."""
    df.show(n, truncate=False)
