"""A quality classifier that compares how well texts compress.

Two zstandard dictionaries are built, one from good and one from bad labelled
text.  A text that resembles good text compresses better with the good
dictionary.  The difference of the two compressed sizes, divided by the
text's own size, is turned into a probability by a logistic regression that
also sees how compressible the text is at all, since text made of one
repeated phrase shrinks to nothing with either dictionary.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tributary.llm.storage import stored
from tributary.sources.tables import load_table

#: Labelled texts of each class that a model is fitted on, at most; they are read whole.
FIT_TEXTS = 4_000
#: One in so many of them stays out of the dictionaries, to calibrate scores on.
LEFT_OUT = 4
#: Weight of the penalty on calibration weights.
PENALTY = 0.3
#: Dictionaries are built from pieces of this many bytes.
PIECE = 2_000
DICTIONARY_BYTES = 112_640
LEVEL = 3


@dataclass
class QualityModel:
    """Both dictionaries and the calibration (weights, feature means and scales)."""

    good: bytes
    bad: bytes
    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def probability(self, sizes: np.ndarray) -> np.ndarray:
        """P(good) from rows of (size with good, size with bad, plain size); no text: 0."""
        x = (_features(sizes) - self.mean) / self.scale
        p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -500, 500)))
        return np.where(sizes[:, 2] > 0, p, 0.0)


def _features(sizes: np.ndarray) -> np.ndarray:
    good, bad, plain = sizes.T.astype(float)
    plain = plain + 1
    gain, rest = (bad - good) / plain, good / plain
    return np.stack([np.ones(len(sizes)), gain, (bad - good) / (good + bad), rest, rest * rest,
                     gain * rest, np.log(plain)], axis=1)


def _dictionary(texts: list[bytes]) -> bytes:
    pieces = [t[i:i + PIECE] for t in texts for i in range(0, len(t), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to choose from: use it as it is
        return b"".join(pieces)[:DICTIONARY_BYTES]


def _compressed_sizes(good: bytes, bad: bytes) -> Callable[[pa.Array], np.ndarray]:
    tools = []
    for content in (good, bad):
        words = zstandard.ZstdCompressionDict(content)
        words.precompute_compress(level=LEVEL)
        tools.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False))

    def sizes(texts: pa.Array) -> np.ndarray:
        raw = [t.as_buffer() if t.is_valid else b"" for t in texts.cast(pa.binary())]
        return np.array([[len(tools[0].compress(t)), len(tools[1].compress(t)), len(t)] for t in raw],
                        np.int64).reshape(-1, 3)

    return sizes


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps with a penalty, so that separable classes don't make scores extreme
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + PENALTY * np.eye(len(w)), x.T @ (y - p) - PENALTY * w)
    return w


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on at most FIT_TEXTS documents of each class, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are
    ignored).  Without labelled texts of both classes there is no model.  Scores
    are calibrated on texts that neither dictionary has seen, if there are any.
    """
    classes = [labels.where(F.col("quality") == q).select("doc_id", F.col("quality").alias("__good")).distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_TEXTS) for q in (0, 1)]
    # At most 2 * FIT_TEXTS ids, so the texts themselves are not shuffled.
    # Copies of a text are on the same side, or calibration would see known text.
    picked = stored(docs.select("doc_id", "text").join(F.broadcast(classes[0].union(classes[1])), "doc_id")
                    .where(F.length("text") > 0).select("text", "__good").withColumn(
                        "left_out", F.pmod(F.xxhash64("text"), F.lit(LEFT_OUT)) == 0), "quality-sample")

    def learn(group: pa.Table) -> pa.Table:
        texts = sorted(t.encode() for t in group.column("text").to_pylist())
        return pa.table({"good": group.column("__good")[:1].cast(pa.int32()), "dictionary": [_dictionary(texts)]})

    found = {r["good"]: bytes(r["dictionary"]) for r in picked.where("not left_out").groupBy("__good")
             .applyInArrow(learn, "good int, dictionary binary").collect()}  # one for each class
    if len(found) < 2:
        return None
    good, bad = found[1], found[0]

    def measure(batches):
        sizes = _compressed_sizes(good, bad)
        for b in batches:
            s = sizes(b.column("text"))
            yield pa.record_batch([pa.array(s[:, i]) for i in range(3)] + [b.column("__good").cast(pa.int64()), b.column("left_out")],
                                  names=["g", "b", "n", "y", "left_out"])

    rows = np.array(picked.mapInArrow(measure, "g long, b long, n long, y long, left_out boolean").collect(), np.int64)
    rows = rows[np.lexsort(rows.T)]
    unseen = rows[rows[:, 4] == 1]
    if len(np.unique(unseen[:, 3])) == 2:
        rows = unseen
    x = _features(rows[:, :3])
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    mean[0], scale[0] = 0, 1
    return QualityModel(good, bad, _logistic((x - mean) / scale, rows[:, 3]), mean, scale)


def score_quality(docs: DataFrame, model: QualityModel | None, column: str = "score") -> DataFrame:
    """``docs`` with the probability that its ``text`` is good, from the whole text.

    Null and empty texts score 0; without a model every other text scores 0.5.
    An input column of the result's name is replaced.
    """
    docs = docs.drop(column)
    if model is None:
        return docs.withColumn(column, F.when(F.length("text") > 0, 0.5).otherwise(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of DICTIONARY_BYTES

    def score(batches):
        sizes = _compressed_sizes(shared.value.good, shared.value.bad)
        for b in batches:
            p = shared.value.probability(sizes(b.column("text")))
            kept = [n for n in b.schema.names if n in names]
            yield pa.record_batch([b.column(n) for n in kept] + [pa.array(p)], names=[*kept, column])

    names = set(docs.columns)
    schema = StructType([*docs.schema.fields, StructField(column, DoubleType())])
    return docs.mapInArrow(score, schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score, learned from two thirds of the labelled documents.

    Documents with ``crc32(doc_id) % 3 = 1`` are held out, so that the score
    can be compared with their labels.
    """
    docs = load_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_quality(docs, load_table(spark, base_dir, "labels").where(~held_out))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
