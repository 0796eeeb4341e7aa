"""Sharding by a consistent-hash ring with bounded loads.

Every shard owns many points on a ring of hashes; a row belongs to the next
point clockwise from the hash of its key.  A full shard passes rows on
clockwise.  Shard capacities add up to exactly the number of rows, so row
counts differ by one at most, and since only rows beyond a capacity move on,
most rows keep their shard when one is added.

Which rows move on is decided on counts per point, a table whose size depends
on the number of shards alone.  A row then finds its shard from its rank among
the rows of its point.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.llm.words import mixed
from tributary.sources.tables import load_table

#: Points of each shard on the ring.
POINTS = 128
#: Rows of one point are ranked in groups of about this size.
GROUP_ROWS = 50_000
#: Bytes that a document takes in a shard beside its text.
HEADER_BYTES = 16


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all points in clockwise order, and the shard that owns each."""
    at = mixed(np.arange(1, shards * points + 1, dtype=np.uint64)).view(np.int64)
    order = np.argsort(at, kind="stable")
    return at[order], order // points


def place(counts: Mapping[int, int], owners: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int]]:
    """Send the rows of each point to shards: (point, first rank, last rank, shard, first slot).

    Each point fills its own shard first; what is left then goes clockwise to
    the next shard with room.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, out, over = [0] * shards, [], []

    def put(point: int, rank: int, n: int, shard: int) -> int:
        n = min(n, room[shard] - used[shard])
        if n:
            out.append((point, rank, rank + n - 1, shard, used[shard]))
            used[shard] += n
        return n

    for point in sorted(counts):
        n = put(point, 0, counts[point], int(owners[point]))
        if n < counts[point]:
            over.append((point, n, counts[point] - n))
    for point, rank, n in over:
        at = point
        while n:
            at = (at + 1) % len(owners)
            sent = put(point, rank, n, int(owners[at]))
            rank, n = rank + sent, n - sent
    return out


def assign_shards(df: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot``, its gapless place in the shard.

    Rows with equal or null keys start at one point of the ring and spread over
    as many shards as their number needs.  An empty table stays empty.
    """
    spark = df.sparkSession
    positions, owners = ring(shards)

    @F.pandas_udf("int")
    def point(hashes: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(positions, hashes.to_numpy()) % len(positions))

    rows = stored(df.drop("shard", "slot").withColumn("__point", point(F.xxhash64(key)))
                  .withColumn("__row", F.monotonically_increasing_id()), "ring-rows")
    counts = {r["__point"]: r["count"] for r in rows.groupBy("__point").count().collect()}  # one row a point
    parts: dict[int, list[tuple[int, int, int, int]]] = {}
    for at, *part in place(counts, owners, shards):
        parts.setdefault(at, []).append(tuple(part))
    plan = spark.createDataFrame(
        [(p, -(-counts[p] // GROUP_ROWS), parts[p]) for p in parts],
        "__point int, __groups int, __parts array<struct<low:bigint,high:bigint,shard:int,slot:bigint>>")
    grouped = rows.join(F.broadcast(plan), "__point").withColumn(
        "__group", F.pmod(F.xxhash64("__row"), F.col("__groups")))
    within = Window.partitionBy("__point", "__group").orderBy(F.xxhash64(key), "__row")
    before = Window.partitionBy("__point").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("__point", "__group").count().select(
        "__point", "__group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    return (grouped.withColumn("__rank", F.row_number().over(within) - 1).join(sizes, ["__point", "__group"])
            .withColumn("__rank", F.col("__rank") + F.col("__before"))
            .withColumn("__part", F.expr("filter(__parts, p -> __rank between p.low and p.high)[0]"))
            .select(*[c for c in df.columns if c not in ("shard", "slot")], F.col("__part.shard").alias("shard"),
                    (F.col("__part.slot") + F.col("__rank") - F.col("__part.low")).alias("slot")))


def document_shards(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """Where each document goes, with its size and text checksum (no text: that of an empty one).

    ``law`` says what holds of the shards: row counts are at most one apart.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = load_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + HEADER_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, shards).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                                              "slot", F.lit(None).cast("int").alias("grown_shard"))
