"""The engagement extract as CSV files that bring back every value."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.sources.tables import load_table
from tributary.sources.versions import named_dir, replace

#: Nothing between two commas is null, a pair of quotes is empty text.  Quotes
#: within a text are doubled, and all other characters, line breaks and edge
#: spaces included, stand for themselves.
EXACT = {"header": True, "sep": ",", "lineSep": "\n", "quote": '"', "escape": '"', "nullValue": "", "encoding": "UTF-8",
         "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Files with line breaks in texts can't be split, so each is kept to a size that one task reads.
FILE_ROWS = 1_000_000


def write_exact_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files from which :func:`read_exact_csv` loads the same rows."""
    df.write.options(**EXACT, emptyValue='""', maxRecordsPerFile=FILE_ROWS).csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load the files under ``schema``; a line or header that doesn't fit it ends the job."""
    # Spark turns text that equals the null mark into null, so empty text is read as a mark of its own.
    empty = uuid.uuid4().hex
    rows = (spark.read.schema(schema).options(**EXACT, emptyValue=empty, multiLine=True, mode="FAILFAST", enforceSchema=False)
            .csv(path))
    return rows.select(*[F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else f.name for f in schema])


def engagement_csv_exchange(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hand the engagement extract over as CSV, in place of earlier files, and load it back."""
    extract = load_table(spark, base_dir, "ad_engagement")
    return read_exact_csv(spark, replace(extract, named_dir(spark, "engagement-csv"), write_exact_csv), extract.schema)
