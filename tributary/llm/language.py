"""Language identification: naive Bayes over hashed character n-grams.

Each text is a bag of its one- to three-character sequences.  Counts per
language are summed by Spark over all learning texts; the resulting matrix of
log-probabilities has a fixed number of columns, is broadcast, and scores
whole batches of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.tables import load_table

ORDERS = 3
#: Hash buckets for each n-gram length.
BUCKETS = 1 << 15
#: Characters handled at once; longer texts are scored in pieces and added up.
PIECE = 1 << 20
UNDETERMINED = "und"


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, str]]:
    """Groups of texts of about PIECE characters: (row of each text, texts joined by two NULs)."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for i in range(0, len(text or ""), PIECE):
            part = text[i:i + PIECE]
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= PIECE:
                yield np.array(rows), parts
                rows, parts, size = [], [], 0
    if rows:
        yield np.array(rows), parts


def _grams(parts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each text starts, and the buckets of all n-grams of each length.

    Sequences that would start between two texts get the bucket after the last.
    """
    parts = [p.lower() for p in parts]
    codes = np.frombuffer("".join(p + "\0\0" for p in parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(p) + 2 for p in parts])
    out, h = [], np.zeros(len(codes), np.uint32)
    for order in range(ORDERS):
        h = h * np.uint32(0x01000193)
        h[:len(h) - order] += codes[order:]
        bucket = ((h * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int32) + order * BUCKETS
        bucket[ends - 1] = bucket[ends - 2] = ORDERS * BUCKETS
        out.append(bucket)
    return np.concatenate([[0], ends[:-1]]), out


def fit_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and per language the log-probability of each bucket.

    Learns from all rows whose ``text`` and ``lang`` are set.  The driver gets
    one number per language and bucket, whatever the size of the input.
    """
    def count(batches):
        found: dict[str, np.ndarray] = {}
        for b in batches:
            langs = b.column("lang").to_pylist()
            for rows, parts in _pieces(b.column("text").to_pylist()):
                of = np.array([langs[r] for r in rows], object)
                for lang in set(of):
                    total = found.setdefault(lang, np.zeros(ORDERS * BUCKETS + 1, np.int64))
                    for bucket in _grams([parts[i] for i in np.flatnonzero(of == lang)])[1]:
                        total += np.bincount(bucket, minlength=len(total))
        for lang, total in found.items():
            used = np.flatnonzero(total[:-1])
            yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                                   pa.array(total[used])], names=["lang", "bucket", "n"])

    counts = (docs.select("lang", "text").where("lang is not null and text is not null")
              .mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = counts.column("lang").to_pylist()
    langs = sorted(set(names))
    table = np.zeros((len(langs), ORDERS * BUCKETS))
    place = {lang: i for i, lang in enumerate(langs)}
    table[[place[n] for n in names], counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    table = table.reshape(len(langs), ORDERS, BUCKETS) + 0.5
    table = np.log(table / table.sum(axis=2, keepdims=True)).reshape(len(langs), ORDERS * BUCKETS)
    return langs, np.hstack([table, np.zeros((len(langs), 1))]).astype(np.float32)


def predict_language(docs: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from the whole text.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text when nothing was learned.  Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)  # languages x 100,000 numbers

    def predict(batches):
        for b in batches:
            sums = np.zeros((b.num_rows, max(1, len(langs))))
            for rows, parts in _pieces(b.column("__text").to_pylist()):
                starts, grams = _grams(parts)
                for i in range(len(langs)):
                    total = sum(np.add.reduceat(shared.value[i][g], starts, dtype=np.float64) for g in grams)
                    np.add.at(sums[:, i], rows, total / ORDERS)  # each character counts in ORDERS sequences
            best = sums.argmax(axis=1)
            share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            known = ~b.column("__text").is_null().to_numpy(zero_copy_only=False) & bool(langs)
            yield pa.record_batch([
                b.column("doc_id"),
                pa.array([langs[i] if k else UNDETERMINED for i, k in zip(best, known)], pa.string()),
                pa.array(np.where(known, share, 0.0))], names=["doc_id", "lang_pred", "score"])

    lettered = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("__text"))
    return lettered.mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                        "lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Documents with ``crc32(doc_id) % 4 = 2`` are held out, so that predictions
    can be compared with their stated language.
    """
    docs = load_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    langs, table = fit_languages(docs.where(~held_out))
    return predict_language(docs, langs, table).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
