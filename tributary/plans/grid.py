"""Jobs over a headed CSV export of six integer columns.

The export arrives as numbered lines (``line_no``, ``line``); a text file
read with :func:`read_export_lines` has the same shape.  A data line is
valid when it has exactly six comma fields, each an optional ``-`` and ASCII
digits fitting 32 bits.  Header lines (``c0,c1,c2,c3,c4,c5``, which recur
where files were concatenated) are neither valid nor rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import text as T
from tributary.operators.scan import Running, running
from tributary.sources.tables import load_table

COLUMNS = [f"c{i}" for i in range(6)]
HEADER = ",".join(COLUMNS)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """A CSV text file as ``(line_no, line)`` rows, numbered from 0 in file order."""
    text = spark.read.text(path).select(F.col("value").alias("line"),
                                        F.monotonically_increasing_id().alias("__id"))
    numbered = running(text, ["__id"], [Running("__before", "count", inclusive=False)])
    return numbered.select(F.col("__before").alias("line_no"), "line")


def classify(lines: DataFrame) -> DataFrame:
    """Each line with ``kind`` (header, valid or rejected) and typed c0..c5."""
    parts = T.fields("line")
    typed = [T.signed_as_int(F.get(parts, i)).alias(c) for i, c in enumerate(COLUMNS)]
    out = lines.select("line_no", "line", F.size(parts).alias("__n"), *typed)
    all_ok = F.col("__n") == 6
    for c in COLUMNS:
        all_ok = all_ok & F.col(c).isNotNull()
    kind = (F.when(F.col("line") == HEADER, F.lit("header"))
            .when(all_ok, F.lit("valid")).otherwise(F.lit("rejected")))
    return out.withColumn("kind", kind).drop("__n")


def grid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "grid_csv_lines")


def min_row(lines: DataFrame) -> DataFrame:
    """The valid row with the smallest c0, ties broken by c1 .. c5.

    ``min`` over a struct compares field by field and aggregates partially
    on every partition, so only one row per partition is shuffled.
    """
    valid = classify(lines).where(F.col("kind") == "valid")
    best = valid.agg(F.min(F.struct(*COLUMNS)).alias("__m"))
    return best.where(F.col("__m").isNotNull()).select(*[F.col(f"__m.{c}").alias(c) for c in COLUMNS])


def csv_min_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole row holding the smallest first column of the export."""
    return min_row(grid_lines(spark, base_dir))


def column_extremes(lines: DataFrame) -> DataFrame:
    c = classify(lines)
    valid = F.col("kind") == "valid"
    return c.agg(F.min(F.when(valid, F.col("c0"))).alias("min_c0"),
                 F.max(F.when(valid, F.col("c1"))).alias("max_c1"),
                 F.count(F.when(valid, 1)).alias("valid_rows"),
                 F.count(F.when(F.col("kind") == "rejected", 1)).alias("rejected_rows"))


def csv_column_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """min(c0), max(c1) and valid / rejected line counts of the export."""
    return column_extremes(grid_lines(spark, base_dir))


def ingest(lines: DataFrame, table_path: str, quarantine_path: str,
           mode: str = "errorifexists") -> None:
    """Write valid lines as a typed table and rejected lines to a quarantine
    (``mode="overwrite"`` replaces earlier output)."""
    c = classify(lines).cache()
    try:
        c.where(F.col("kind") == "valid").select("line_no", *COLUMNS) \
            .write.mode(mode).parquet(table_path)
        c.where(F.col("kind") == "rejected").select("line_no", F.col("line").alias("text")) \
            .write.mode(mode).parquet(quarantine_path)
    finally:
        c.unpersist()


def grid_csv_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the export into a typed table, rejected lines set aside; returns the table."""
    from tributary.session import work_dir

    out = out_dir or work_dir(spark, "grid-ingest")
    ingest(grid_lines(spark, base_dir), f"{out}/rows", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/rows")
