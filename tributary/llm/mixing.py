"""Mixing sources to target weights by Poisson replication.

A source's rate is its target size divided by its actual size.  Each of its
documents is repeated as often as a Poisson draw with that mean says, so a
source reaches its target size on average while every document is decided on
its own, from a hash of its id.  The copies are then shuffled globally.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.sources.tables import load_table

#: Without target weights, a source weighs its share of the text to this power.
FLATTENING = 0.7
#: Sources beyond this number are joined by a shuffle, not by broadcast.
BROADCAST_SOURCES = 50_000


def poisson_table(rate: float) -> list[float]:
    """The least count, then P(X <= count) from that count on, to double precision."""
    if not rate > 0:
        return [0.0, 1.0]
    spread = 9 * np.sqrt(rate) + 30
    counts = np.arange(max(0, int(rate - spread)), int(rate + spread) + 1, dtype=float)
    factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, counts[-1] + 1)))])
    below = np.cumsum(np.exp(counts * np.log(rate) - rate - factorial[counts.astype(int)]))
    first = int(np.searchsorted(below, 2.0**-54))
    last = int(np.searchsorted(below, 1 - 2.0**-50))
    return [counts[first], *below[first:last + 1]]


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None,
                 size: float | None = None) -> DataFrame:
    """Per source (null is one too): ``bytes`` and ``rate``, the mean number of copies.

    ``size`` is the wanted size of the mixture in bytes, by default that of the
    input.  A source that ``weights`` does not name gets no copies.
    """
    totals = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("bytes"))
    if weights is None:
        totals = totals.withColumn("weight", F.pow("bytes", F.lit(FLATTENING)))
    else:
        named = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        totals = totals.join(named, F.col("source") == F.col("name"), "left").drop("name").fillna(0.0, ["weight"])
    totals = stored(totals, "source-sizes")
    all_bytes, all_weights = totals.agg(F.sum("bytes"), F.sum("weight")).first()
    return totals.select("source", "bytes", (F.col("weight") / F.lit(float(all_weights or 1))
                                             * F.lit(float(size or all_bytes or 0)) / F.col("bytes")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, size: float | None = None,
                seed: int = 17) -> DataFrame:
    """``docs`` with each row repeated to reach the target weights, in random order.

    Adds ``copy``, 0 for a row's first copy.  Rows with equal ids are repeated
    equally often; a row without an id is decided by its text.  Empty texts
    take part, an empty table stays empty.
    """
    @F.pandas_udf("array<double>")
    def table(rates: pd.Series) -> pd.Series:
        return rates.map(poisson_table)

    rates = source_rates(docs, weights, size).select(F.col("source").alias("__source"),
                                                     table("rate").alias("__below"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64(F.lit(seed), "doc_id")).otherwise(
        F.xxhash64(F.lit(seed), "text"))
    draw = key.bitwiseAND(F.lit(2**53 - 1)) / F.lit(2.0**53)
    copies = F.expr("cast(__below[0] as int) + size(filter(slice(__below, 2, size(__below) - 1), p -> p <= __draw))")
    place = F.xxhash64(F.lit(seed), "doc_id", "copy", "source")
    return (docs.drop("copy").join(rates, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("__draw", draw).withColumn("__copies", copies).where("__copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)))
            .select(*[c for c in docs.columns if c != "copy"], "copy")
            .repartition(place).sortWithinPartitions(F.xxhash64(place, F.lit(seed))))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, mixed so that small sources weigh more than their share."""
    return mix_sources(load_table(spark, base_dir, "documents"))
