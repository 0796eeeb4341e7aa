"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are trained where the data lies.  Parts are dealt out by position,
entry and salt, so whoever holds an entry's parts can add them up.  Once an
entry has moved, most parts still belong to it and stay; only those that are
now nearer to another entry go through the next shuffle.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.llm.vectors import integer_vectors, integers, lists, squared_distances
from tributary.sources.tables import load_table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Parts of one position that share a salt, about; an entry that has more of them has several owners.
MEMBERS = 250_000
OWNER = ["position", "entry", "salt"]


def cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as (position, vector, component); zeros fill up the last part."""
    size = -(-vectors.shape[1] // parts)
    padded = np.pad(vectors, ((0, 0), (0, parts * size - vectors.shape[1])))
    return padded.reshape(len(vectors), parts, size).swapaxes(0, 1)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For parts of one position, the nearest entry (of equals, the first) and the squared distance."""
    distance = squared_distances(parts, entries)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(parts)), best]


def train_codebooks(vectors: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as (position, entry, component), for ``vec_id`` and integer ``embedding``.

    They start as the parts of the vectors with the smallest ids.  Every round
    assigns all parts and moves each entry to the floored mean of its parts.
    """
    start = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    codebooks = cut(integers(start.column(0), width), parts).copy()
    size = codebooks.shape[2]
    salts = max(1, -(-vectors.count() // MEMBERS))
    schema = "position int, entry int, salt int, part array<int>"

    def record(position, entry, salt, part):
        return pa.record_batch([pa.array(np.asarray(c, np.int32)) for c in (position, entry, salt)]
                               + [lists(part.astype(np.int32))], names=[*OWNER, "part"])

    def deal(batches):
        """All parts with their first entries."""
        for b in batches:
            salt = b.column("salt").to_numpy()
            for position, part in enumerate(cut(integers(b.column("embedding"), width), parts)):
                yield record(np.full(len(salt), position), nearest_entries(part, codebooks[position])[0], salt, part)

    def reassigned(codebooks, leaving):
        """Parts that now belong to another entry, or those that stay."""
        def select(batches):
            for b in batches:
                position, before, salt = (b.column(c).to_numpy() for c in OWNER)
                part, entry = integers(b.column("part"), size), np.zeros(b.num_rows, np.int32)
                for p in np.unique(position):
                    entry[position == p] = nearest_entries(part[position == p], codebooks[p])[0]
                kept = (entry != before) == leaving
                yield record(position[kept], entry[kept], salt[kept], part[kept])
        return select

    salted = vectors.withColumn("salt", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(salts)).cast("int"))
    members = stored(salted.mapInArrow(deal, schema).repartition(*OWNER), "members")
    for turn in range(rounds):
        if turn:
            stay, leave = (members.mapInArrow(reassigned(codebooks, leaving), schema) for leaving in (False, True))
            members = stored(stay, "members-staying").union(stored(leave.repartition(*OWNER), "members-moving"))
        sums = (members.groupBy("position", "entry").agg(F.count("*"), *[F.sum(F.col("part")[i]) for i in range(size)])
                .toPandas().to_numpy().astype(np.int64))  # a row for each entry
        codebooks = codebooks.copy()
        codebooks[sums[:, 0], sums[:, 1]] = sums[:, 3:] // sums[:, 2:3]
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, width: int) -> DataFrame:
    """``vectors`` with ``code``, two hexadecimal digits a part, and ``error`` (squared) in place of ``embedding``.

    Columns that already have these names are replaced.
    """
    replaced = ("embedding", "code", "error")
    digits = np.array([f"{i:02x}" for i in range(codebooks.shape[1])])

    def assign(batches):
        for b in batches:
            found = [nearest_entries(part, entries) for part, entries in
                     zip(cut(integers(b.column("embedding"), width), len(codebooks)), codebooks)]
            code = digits[np.stack([entry for entry, _ in found], axis=1)]
            rest = b.select([c for c in b.schema.names if c not in replaced])
            yield pa.record_batch([*rest.columns, pa.array(["".join(c) for c in code], pa.string()),
                                   pa.array(sum(error for _, error in found))], names=[*rest.schema.names, "code", "error"])

    kept = ", ".join(f"`{c}` {t}" for c, t in vectors.dtypes if c not in replaced)
    return vectors.mapInArrow(assign, f"{kept}, code string, error bigint")


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's code and error, and the error of all embeddings with its label.

    Components count as floor(256 * x).  Vectors that are null, hold components
    that are null, non-finite or 524,288 and more, or differ in width from the
    first one are left out.
    """
    table = load_table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding")
    first = table.where("size(embedding) > 0").orderBy("vec_id").select(F.size("embedding")).first()
    if first is None:
        return table.limit(0).select("vec_id", F.lit("").alias("code"), *[
            F.lit(0).cast("bigint").alias(c) for c in ("error", "label_error")], F.lit("").alias("codebooks_sha256"))
    vectors = stored(integer_vectors(table, "embedding", first[0]), "integer-vectors")
    codebooks = train_codebooks(vectors, first[0])
    codes = stored(encode(vectors, codebooks, first[0]), "codes")
    labels = codes.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("__label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
