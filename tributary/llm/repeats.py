"""Removal of byte strings that occur earlier in the corpus.

A byte goes if it lies in a string of LENGTH bytes that also starts earlier,
in a document with a smaller id or further up in the same one.

Every such string has an anchor, the ANCHOR bytes in it with the smallest hash.
Neighbouring strings mostly share theirs, so a text falls into runs of strings
with one anchor, and one hash stands for all strings of a run.  Runs whose
anchor occurs once in the corpus hold nothing repeated.  A run that an earlier
document has as well is repeated as a whole.  Only where an anchor has several
surroundings, at the edges of a copy, are single strings compared, once for
each different run.  All comparisons are ordinary aggregations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.llm.words import _power_tables, mixed, text_bytes
from tributary.sources.tables import load_table

LENGTH, ANCHOR = 100, 50
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


class _Strings:
    """Hashes of the strings of LENGTH bytes in one text, and the runs that they form."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _power_tables(len(data) + 1)
        self._total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * power[:len(data)], out=self._total[1:])
        low, span, width = self._all(ANCHOR), LENGTH - ANCHOR + 1, 1
        while 2 * width <= span:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        more = span - width
        low = np.minimum(low[:len(low) - more], low[more:])
        start = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        end = np.append(start[1:], len(low))
        self.anchors, self.sizes = low[start], end - start
        self.runs = mixed((self._total[end + LENGTH - 1] - self._total[start]) * self._inverse[start])

    def _all(self, width: int) -> np.ndarray:
        return mixed((self._total[width:] - self._total[:-width]) * self._inverse[:len(self._total) - width])

    def hashes(self) -> np.ndarray:
        return self._all(LENGTH)

    def within(self, runs: np.ndarray) -> np.ndarray:
        """Whether each string lies in one of these runs."""
        return np.repeat(np.isin(self.runs, runs), self.sizes)


def _each(batch: pa.RecordBatch):
    data, offsets = text_bytes(batch.column("text"))
    for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
        yield i, doc_id, data[offsets[i]:offsets[i + 1]]


def _hash_list(column: pa.Array, row: int) -> np.ndarray:
    value = column[row]
    return value.values.to_numpy().view(np.uint64) if value.is_valid else np.zeros(0, np.uint64)


def _rows(ids: list, parts: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    """One row for each hash of each document."""
    columns = [np.repeat(np.array(ids, np.int64), [len(p[0]) for p in parts])]
    columns += [np.concatenate(c).view(np.int64) for c in zip(*parts)]
    return pa.record_batch([pa.array(c) for c in columns], names=["doc_id", *names])


def _repeated_in(own: np.ndarray) -> np.ndarray:
    """Whether each string has an equal one before it in the same text."""
    again = np.zeros(len(own), bool)
    in_order = np.sort(own)
    if (in_order[1:] == in_order[:-1]).any():
        again[:] = True
        again[np.unique(own, return_index=True)[1]] = False
    return again


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, the ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Null and empty texts have no bytes; texts shorter than LENGTH lose none.
    Rows with one id do not count as earlier than each other, and rows without
    an id are compared with themselves only.
    """
    docs = docs.select("doc_id", "text")

    def find(batches):
        for b in batches:
            ids, parts = [], []
            for _, doc_id, data in _each(b):
                if doc_id is not None and len(data) >= LENGTH:
                    strings = _Strings(data)
                    runs, at = np.unique(strings.runs, return_index=True)
                    ids.append(doc_id)
                    parts.append([strings.anchors[at], runs])
            if ids:
                yield _rows(ids, parts, ["anchor", "run"])

    runs = stored(docs.mapInArrow(find, "doc_id bigint, anchor bigint, run bigint"), "runs")
    shared = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    runs = stored(runs.join(shared, "anchor"), "shared-runs")
    first = stored(runs.groupBy("anchor", "run").agg(F.min("doc_id").alias("first")), "first-runs")
    whole = (runs.join(first.select("run", "first"), "run").where("doc_id > first")
             .groupBy("doc_id").agg(F.collect_list("run").alias("runs")))

    # Different runs with one anchor may still have some strings in common.
    forked = first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    forks = stored(first.join(forked, "anchor").groupBy(F.col("first").alias("doc_id"))
                   .agg(F.collect_list("run").alias("runs")), "forked-runs")

    def single(batches):
        for b in batches:
            ids, parts = [], []
            for i, doc_id, data in _each(b):
                if len(data) >= LENGTH:
                    strings = _Strings(data)
                    ids.append(doc_id)
                    parts.append([np.unique(strings.hashes()[strings.within(_hash_list(b.column("runs"), i))])])
            if ids:
                yield _rows(ids, parts, ["string"])

    strings = stored(docs.join(forks, "doc_id").mapInArrow(single, "doc_id bigint, string bigint"), "strings")
    earliest = (strings.groupBy("string").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .where("first < last").select("string", "first"))
    part = (strings.join(earliest, "string").where("doc_id > first")
            .groupBy("doc_id").agg(F.collect_list("string").alias("strings")))
    taken = stored(whole.join(part, "doc_id", "full"), "repeated-strings")

    def cut(batches):
        for b in batches:
            rows = []
            for i, doc_id, data in _each(b):
                gone = np.zeros(len(data) + 1, np.int64)
                if len(data) >= LENGTH:
                    strings = _Strings(data)
                    own = strings.hashes()
                    again = _repeated_in(own) | strings.within(_hash_list(b.column("runs"), i))
                    if len(single := _hash_list(b.column("strings"), i)):
                        again |= np.isin(own, single)
                    at = np.flatnonzero(again)
                    gone[at] += 1
                    gone[at + LENGTH] -= 1
                removed = np.cumsum(gone)[:-1] > 0
                rows.append((doc_id, data[~removed].tobytes(), len(data), int(removed.sum()),
                             int((np.diff(removed.astype(np.int8), prepend=0) == 1).sum())))
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return docs.join(taken, "doc_id", "left").mapInArrow(
        cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many of its bytes repeat earlier text, and a digest of the rest."""
    return remove_repeats(load_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
