"""Benchmark decontamination with a full-text index for each training shard.

A shard is one batch of documents.  Its words become numbers, and an FM-index
(the Burrows-Wheeler transform of the word sequence with ranks in a wavelet
matrix) finds every test phrase by backward search.  Places are read off
sampled suffix positions, and the found spans of each document are merged.

Only words that some phrase contains are indexed, in stretches long enough to
hold a phrase; no other word can be part of a match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.words import ALPHANUMERIC, slices, split_words
from tributary.sources.tables import load_table

#: Consecutive words that make a match; a shorter item must occur as a whole.
PHRASE_WORDS = 10
#: Test phrases that are broadcast and searched at once; more take further passes.
PHRASES_PER_PASS = 500_000
#: Every so many places, an index keeps the place of a suffix.
SAMPLING = 8

SPANS = "array<struct<first:bigint,last:bigint>>"


class FmIndex:
    """Index over a sequence of numbers, in which 0 separates stretches."""

    def __init__(self, symbols: np.ndarray):
        self.n = n = len(symbols)
        order = self._suffixes(symbols)
        before = symbols[order - 1]  # the transform: what stands before each suffix
        self.levels, level = [], before
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        for bit in range(self.bits - 1, -1, -1):
            ones = (level >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), n - int(ones.sum())))
            level = np.concatenate([level[~ones], level[ones]])
        self.less = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=(1 << self.bits)))])
        self.before = before
        # Stretch starts are kept as well, so that no walk crosses a separator.
        self.place = np.where((order % SAMPLING == 0) | (before == 0), order, -1)

    @staticmethod
    def _suffixes(symbols: np.ndarray) -> np.ndarray:
        """Suffixes in order, by doubling the compared length; each separator is unlike the others."""
        n = len(symbols)
        gaps = symbols == 0
        rank = np.where(gaps, np.cumsum(gaps) - 1, symbols + int(gaps.sum()))
        width = 1
        while True:
            following = np.zeros(n, np.int64)
            following[:n - width] = rank[width:] + 1
            key = rank * (max(n, int(rank.max(initial=0))) + 2) + following
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = np.empty(n, np.int64)
            rank[order] = new
            width *= 2
            if new[-1] == n - 1:
                return order

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``at`` entries of the transform."""
        low, high = np.zeros_like(at), at
        for bit, ones, zeros in self.levels:
            right = (symbol >> bit) & 1 == 1
            low = np.where(right, zeros + ones[low], low - ones[low])
            high = np.where(right, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase (rows of numbers, padded on the left)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for i in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= i) & (low < high))
            if not len(live):
                break
            symbol = phrases[live, -i]
            known = symbol < 1 << self.bits
            symbol = np.where(known, symbol, 0)
            start = self.less[symbol]
            low[live], high[live] = (np.where(known, start + self.rank(symbol, x[live]), 0) for x in (low, high))
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes with these ranks start."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(self.place[rows] < 0)
        while len(walking):
            symbol = self.before[rows[walking]]
            rows[walking] = self.less[symbol] + self.rank(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[self.place[rows[walking]] < 0]
        return self.place[rows] + steps


@dataclass
class Phrases:
    """Distinct phrases as rows of word numbers, and the items that hold each."""

    words: np.ndarray  # hashes of all words in phrases, sorted; a word's number is its place, from 1
    phrases: np.ndarray
    lengths: np.ndarray
    first_item: np.ndarray  # phrase i belongs to items[first_item[i]:first_item[i + 1]]
    items: np.ndarray


def item_phrases(benchmark: DataFrame) -> DataFrame:
    """The distinct phrases of all items: ``words`` (their hashes) and ``items`` that hold them.

    Items without an id have phrases as well, but do not appear in ``items``.
    """
    def cut(batches):
        for b in batches:
            ids, found = b.column("item_id"), []
            for row, _, data, offsets in slices(b.column("text")):
                words = split_words(data, offsets, ALPHANUMERIC)
                for i in range(len(offsets) - 1):
                    h = words.hash[words.first[i]:words.first[i + 1]].view(np.int64)
                    found += [(row + i, h[j:j + PHRASE_WORDS]) for j in range(max(1, len(h) - PHRASE_WORDS + 1))
                              if len(h)]
            yield pa.record_batch([ids.take(pa.array([r for r, _ in found], pa.int64())),
                                   pa.array([h for _, h in found], pa.list_(pa.int64()))], names=["item_id", "words"])

    return (benchmark.select("item_id", "text")
            .mapInArrow(cut, "item_id bigint, words array<bigint>")
            .groupBy("words").agg(F.collect_set("item_id").alias("items")))


def _packed(rows: list) -> Phrases:
    lengths = np.array([len(r["words"]) for r in rows], np.int64)
    words = np.unique(np.concatenate([np.array(r["words"], np.int64) for r in rows]).view(np.uint64))
    phrases = np.zeros((len(rows), PHRASE_WORDS), np.int64)
    for i, r in enumerate(rows):
        phrases[i, PHRASE_WORDS - lengths[i]:] = np.searchsorted(words, np.array(r["words"], np.int64).view(np.uint64)) + 1
    return Phrases(words, phrases, lengths, np.concatenate([[0], np.cumsum([len(r["items"]) for r in rows])]),
                   np.concatenate([np.array(r["items"], np.int64) for r in rows]))


def _numbers(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at + 1, 0)


def _stretches(numbers: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of at least ``least`` known words within one text, a 0 before and after each; and their places."""
    known = np.concatenate([[False], numbers > 0, [False]])
    inner = first[(first > 0) & (first < len(numbers))]
    begin = known[1:-1] & ~known[:-2]
    begin[inner] = known[1:-1][inner]
    end = known[1:-1] & ~known[2:]
    end[inner - 1] = known[1:-1][inner - 1]
    begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
    long = end - begin >= least
    begin, size = begin[long], (end - begin)[long]
    if not len(begin):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    to = np.cumsum(size + 1) - size  # leaves a 0 before each run
    place = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    out = np.zeros(int(size.sum()) + len(size) + 1, np.int64)
    where = np.full(len(out), -1)
    out[np.repeat(to, size) + place] = numbers[np.repeat(begin, size) + place]
    where[np.repeat(to, size) + place] = np.repeat(begin, size) + place
    return out, where


def _search(docs: DataFrame, rows: list, text: str) -> DataFrame:
    """One pass: adds ``__words``, ``__items`` and ``__spans`` found with these phrases."""
    shared = docs.sparkSession.sparkContext.broadcast(_packed(rows) if rows else None)

    def search(batches):
        p = shared.value
        for b in batches:
            counts, numbers, total = [0], [], 0
            for _, _, data, offsets in slices(b.column(text)):
                words = split_words(data, offsets, ALPHANUMERIC)
                counts.append(words.first[1:] + total)
                total += len(words.start)
                numbers.append(_numbers(words.hash, p.words) if p else np.zeros(len(words.start), np.int64))
            first = np.concatenate([[0], *counts[1:]]).astype(np.int64)
            items = [[] for _ in range(b.num_rows)]
            spans = [[] for _ in range(b.num_rows)]
            indexed, where = _stretches(np.concatenate(numbers), first, int(p.lengths.min())) if p and total else ((), ())
            if len(indexed):
                index = FmIndex(indexed)
                low, high = index.search(p.phrases, p.lengths)
                found = high - low
                phrase = np.repeat(np.arange(len(found)), found)
                suffix = np.arange(len(phrase)) + np.repeat(low - np.cumsum(found) + found, found)
                begin = where[index.locate(suffix)]
                doc = np.searchsorted(first, begin, "right") - 1
                for d, q in np.unique(np.stack([doc, phrase], axis=1), axis=0):
                    items[d].extend(p.items[p.first_item[q]:p.first_item[q + 1]].tolist())
                begin, end = _merged(begin, begin + p.lengths[phrase], first)
                for d, s, e in zip(np.searchsorted(first, begin, "right") - 1, begin, end):
                    spans[d].append({"first": s - first[d], "last": e - first[d] - 1})
            yield pa.record_batch(
                [*b.columns, pa.array(np.diff(first)), pa.array([sorted(set(i)) for i in items], pa.list_(pa.int64())),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))],
                names=[*b.schema.names, "__words", "__items", "__spans"])

    added = T.StructType.fromDDL(f"__words bigint, __items array<bigint>, __spans {SPANS}")
    return docs.mapInArrow(search, T.StructType(docs.schema.fields + added.fields))


def _merged(begin: np.ndarray, end: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of spans; spans of different texts stay apart."""
    if not len(begin):
        return begin, end
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    doc = np.searchsorted(first, begin, "right")
    new = np.concatenate([[True], (begin[1:] > end[:-1]) | (doc[1:] != doc[:-1])])
    return begin[new], end[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(end) - 1]])]


def _union(spans: Column) -> Column:
    """Merge overlapping and touching spans of one document."""
    empty = F.array().cast(SPANS)
    return F.aggregate(F.array_sort(spans), empty, lambda done, s: F.when(
        (F.size(done) > 0) & (s["first"] <= F.element_at(done, -1)["last"] + 1),
        F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["first"].alias("first"),
            F.greatest(F.element_at(done, -1)["last"], s["last"]).alias("last"))))).otherwise(F.concat(done, F.array(s))))


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``leak_words``, ``leak_items`` and ``leak_spans``.

    ``leak_words`` counts the words of the text, ``leak_items`` are the ids of
    the benchmark items that share PHRASE_WORDS consecutive words with it (or
    all words, if they have fewer), ``leak_spans`` the shared stretches by the
    numbers of their first and last word, merged.  Null and empty texts have no
    words; neither have items without words.  What is shared with an item
    without an id is in ``leak_spans`` only.  Input columns with these names
    are replaced.
    """
    docs = docs.drop("leak_words", "leak_items", "leak_spans")
    phrases = item_phrases(benchmark)
    n = phrases.count()
    passes = max(1, -(-n // PHRASES_PER_PASS))
    found = docs
    for i in range(passes):
        part = phrases.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == i).orderBy("words").collect() if n else []
        found = _search(found, part, text).withColumnsRenamed({"__items": f"__items{i}", "__spans": f"__spans{i}"})
        if i + 1 < passes:
            found = found.drop("__words")
    items = F.flatten(F.array(*[f"__items{i}" for i in range(passes)]))
    spans = F.flatten(F.array(*[f"__spans{i}" for i in range(passes)]))
    return found.select(*docs.columns, F.col("__words").alias("leak_words"),
                        (F.array_distinct(items) if passes > 1 else F.col("__items0")).alias("leak_items"),
                        (_union(spans) if passes > 1 else F.col("__spans0")).alias("leak_spans"))


def remove_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the words they share with the benchmark.

    A document that consists of nothing else goes; one without a match stays
    as it is, even if it is empty.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            if text is None or found is None or not len(found):
                out.append(None)
                continue
            raw = text.encode()
            words = split_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), ALPHANUMERIC)
            at, kept = 0, []
            for span in found:
                kept.append(raw[at:words.start[span["first"]]])
                at = words.end[span["last"]]
            out.append(b"".join([*kept, raw[at:]]).decode())
        return pd.Series(out, dtype=object)

    found = find_contamination(docs, benchmark)
    hit = F.size("leak_spans") > 0
    # Clean texts are not sent to Python again.
    rest = F.when(hit, cut(F.when(hit, F.col("text")), F.when(hit, F.col("leak_spans")))).otherwise(F.col("text"))
    whole = F.aggregate("leak_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    return (found.where(~hit | (whole < F.col("leak_words"))).withColumn("text", rest).select(*docs.columns))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how much of it is shared with the benchmark, and with which items."""
    found = find_contamination(load_table(spark, base_dir, "documents").select("doc_id", "text"),
                               load_table(spark, base_dir, "benchmark"))
    hit = F.aggregate("leak_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    ids = F.array_sort(F.transform("leak_items", lambda i: i.cast("string")))
    return found.select("doc_id", F.col("leak_words").alias("n_words"), hit.alias("n_hit"),
                        F.size("leak_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
