"""Near-duplicate documents: an exact Jaccard join on five-word shingles.

Two sets of a similarity of 0.75 differ in at most a third as many shingles as
the smaller one has.  Shingles are hashed into segments, whose number depends
on the size band of the set.  A difference spoils one segment at most, so if a
set fills more segments than that, similar sets agree in whole segments, and
it is enough to index the cheapest few.  In short texts, where single shingles
say little, segments are larger and each is also indexed with any one shingle
left out, so that a segment survives one difference.  Candidates are verified
on the complete sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.graph import components
from tributary.llm.storage import stored
from tributary.llm.words import NON_BLANK, mixed, sequences, slices, split_words
from tributary.sources.tables import load_table

SHINGLE_WORDS = 5
#: Sets are linked from this share of common shingles on, in hundredths.
SIMILARITY = 75
#: Shingles that this many documents of a batch share count as common, the most frequent first.
COMMON_DOCUMENTS, COMMON_SHINGLES = 2, 1_000_000
#: Common shingles are told apart by whether they occur at least so often.
OFTEN = (2, 16, 128, 1024)
#: 64-bit words in a set's sketch: at least and, for very long texts, at most.
SKETCH_WORDS = (32, 2_048)
#: Sets that share a signature are paired by a join up to this number, beyond it block by block.
PAIRED, BLOCK = 24, 2_000
#: Documents to look up beyond this number are joined by a shuffle, not by broadcast.
BROADCAST_DOCUMENTS = 2_000_000


def shingle_sets(column: pa.Array):
    """Per slice: first row, shingles of all its texts (distinct and sorted within each), their borders.

    A text of fewer words is one shingle; one without words has none.
    """
    for row, _, data, offsets in slices(column):
        words = split_words(data, offsets, NON_BLANK)
        count = np.diff(words.first)
        place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], count)
        runs = sequences(words.hash, SHINGLE_WORDS)
        size = np.where(count < SHINGLE_WORDS, np.minimum(count, 1), count - SHINGLE_WORDS + 1)
        first = np.concatenate([[0], np.cumsum(size)])
        hashes = np.empty(first[-1], np.uint64)
        hashes[np.repeat(count >= SHINGLE_WORDS, size)] = runs[np.flatnonzero(
            place <= np.repeat(count, count) - SHINGLE_WORDS)]
        for i in np.flatnonzero((count > 0) & (count < SHINGLE_WORDS)):
            hashes[first[i]] = (sequences(words.hash[words.first[i]:words.first[i + 1]], int(count[i]))
                                + np.uint64(count[i]))[0]
        for i in np.flatnonzero(size > 1):
            hashes[first[i]:first[i + 1]].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[first[:-1][size > 0]] = True
        yield row, hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[first[1:]] - total[first[:-1]]


def _set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each whole set; equal sets get equal ones."""
    return mixed(_sums(hashes, first) ^ mixed(_sums(mixed(hashes), first))).view(np.int64)


def _plan(band: int) -> tuple[int, bool]:
    """Segments of sets with about 2**band shingles, and whether to leave out one at a time.

    The cheaper plan wins.  A signature costs one row, and one made of a
    single shingle costs more the fewer shingles a text has.
    """
    n = 1.5 * 2**band

    def cost(segments: float, rows: float) -> float:
        load = n / segments
        return rows + 64 / n * rows * load * np.exp(-load) / (1 - np.exp(-load))

    few = max(1, 2**band // 4)
    return (few, True) if cost(few, n + few) < cost(2**band, n / 3 + 1) else (2**band, False)


_PLANS = [_plan(b) for b in range(48)]
_SEGMENTS = np.array([s for s, _ in _PLANS])
_LEAVING_OUT = np.array([d for _, d in _PLANS])


def signatures(hashes: np.ndarray, first: np.ndarray, common: np.ndarray,
               counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(set, signature)`` rows; sets of the required similarity share one at least.

    ``common`` is sorted; ``counts`` says how often these shingles occur.
    """
    n = np.diff(first)
    allowed = n // 3  # differences between a set and any similar one, at most
    often = np.zeros(len(hashes), np.int8)
    if len(common):
        at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        often = np.where(common[at] == hashes, np.searchsorted(OFTEN, counts, "right")[at], 0).astype(np.int8)
    own = np.maximum(np.frexp(n.astype(float))[1] - 1, 0)
    sets, out, lacking = [], [], np.zeros(len(n), bool)
    # A set that is similar to sets of the next band is indexed there as well.
    for band, taking_part in ((own, n > 0), (own + 1, (n > 0) & (4 * n >= 3 * 2.0**(own + 1)))):
        segments = np.where(taking_part, _SEGMENTS[band], 0)
        start = np.concatenate([[0], np.cumsum(segments)])
        member = np.repeat(taking_part, n)
        doc = np.repeat(np.arange(len(n)), n)[member]
        h = hashes[member]
        spot = (mixed(h + band[doc].astype(np.uint64)) % segments[doc].astype(np.uint64)).astype(np.int64)
        at = start[doc] + spot
        content = np.zeros(start[-1], np.uint64)
        np.add.at(content, at, h)
        size = np.bincount(at, minlength=start[-1])
        cost = np.full(start[-1], len(OFTEN), np.int8)  # as common as the rarest shingle
        for level in range(len(OFTEN) - 1, -1, -1):
            cost[at[often[member] <= level]] = level
        label = (spot + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + band[doc].astype(np.uint64)
        used = np.flatnonzero(size)
        of = np.searchsorted(start, used, "right") - 1
        name = np.zeros(start[-1], np.uint64)
        name[at] = label
        key = mixed(content[used] + name[used])
        less = _LEAVING_OUT[band]
        survives = np.bincount(of, np.where(less[of] & (size[used] > 1), 2, 1), len(n))
        lacking |= taking_part & (survives <= allowed)
        # Segments of common shingles alone are the costliest, so they come last.
        order = np.lexsort((key, cost[used], of))
        of, key = of[order], key[order]
        rank = np.arange(len(of)) - np.searchsorted(of, of)
        keep = less[of] | (rank <= allowed[of])
        sets.append(of[keep])
        out.append(key[keep])
        left = np.flatnonzero(less[doc] & (size[at] > 1))
        sets.append(doc[left])
        out.append(mixed(content[at[left]] - h[left] + label[left]))
    # Sets that fill too few segments are indexed by their cheapest single shingles.
    member = np.repeat(lacking, n)
    doc, h = np.repeat(np.arange(len(n)), n)[member], hashes[member]
    order = np.lexsort((h, often[member], doc))
    doc, h = doc[order], h[order]
    rank = np.arange(len(doc)) - np.searchsorted(doc, doc)
    keep = rank <= n[doc] // 4
    return np.concatenate([*sets, doc[keep]]), np.concatenate([*out, h[keep]])


def sketches(hashes: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """For each set, whether an odd number of its shingles falls into each of its cells.

    Two sketches differ in no more cells than the sets differ in shingles.  A
    set has at least as many cells as shingles, so that this tells large sets
    apart too.  Cells double in number: the halves of a sketch, one laid over
    the other, are the sketch with half as many.
    """
    least, most = SKETCH_WORDS
    n = np.maximum(np.diff(first), 1)
    words = np.clip(2 ** np.ceil(np.log2(n / 64)), least, most).astype(np.int64)
    start = np.concatenate([[0], np.cumsum(words)])
    out = np.empty(start[-1], np.int64)
    for i in range(0, len(n), 1_000):
        borders, begin = first[i:i + 1_001], start[i:i + 1_001]
        count = np.diff(borders)
        cell = (hashes[borders[0]:borders[-1]] >> np.uint64(7)).astype(np.int64) % np.repeat(64 * words[i:i + 1_000], count)
        cell += np.repeat(64 * (begin[:-1] - begin[0]), count)
        odd = (np.bincount(cell, minlength=64 * (begin[-1] - begin[0])) & 1).astype(np.uint8)
        out[begin[0]:begin[-1]] = np.packbits(odd).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(start.astype(np.int32)), pa.array(out))


def _common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of passages that many documents share, looked for in pieces of about 8 MB, and how often they occur.

    They only decide which signatures are preferred, so their number may be limited.
    """
    def counted(parts):
        h, n = np.unique(np.concatenate(parts), return_counts=True)
        often = n >= COMMON_DOCUMENTS
        return pa.record_batch([pa.array(h[often].view(np.int64)), pa.array(n[often])], names=["h", "n"])

    def find(batches):
        parts = []
        for b in batches:
            for _, h, _ in shingle_sets(b.column("text")):
                parts.append(h)
                if sum(map(len, parts)) > 1_000_000:
                    yield counted(parts)
                    parts = []
        if parts:
            yield counted(parts)

    found = (docs.select("text").mapInArrow(find, "h bigint, n bigint").groupBy("h").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "h").limit(COMMON_SHINGLES).toArrow())
    shingles = found.column("h").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found.column("n").to_numpy()[order]


def _verified(pairs: DataFrame, distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose complete sets are similar enough.

    Sketches rule out most pairs; only texts of the others are read again.
    ``distinct`` has one row for each set.
    """
    one, two = (distinct.select(F.col("node").alias(x), F.col("sketch").alias(f"sketch_{x}"),
                                F.col("n_shingles").alias(f"size_{x}")) for x in "ab")

    def halved(sketch: str, other: str) -> Column:
        """The sketch with as many cells as the other one; those of similar sets differ by one doubling at most."""
        words = F.size(other)
        return F.when(F.size(sketch) > words, F.zip_with(F.slice(sketch, 1, words), F.slice(sketch, words + 1, words),
                                                         lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(sketch))

    apart = F.aggregate(F.zip_with(halved("sketch_a", "sketch_b"), halved("sketch_b", "sketch_a"),
                                   lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    pairs = stored(pairs.select("a", "b").distinct().join(one, "a").join(two, "b")
                   .where(7 * apart <= F.col("size_a") + F.col("size_b")).select("a", "b"), "close-pairs")
    involved = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    wanted = stored(distinct.join(involved, "node", "left_semi").select(F.col("doc_id").alias("__id")).distinct(),
                    "candidates")
    if wanted.count() <= BROADCAST_DOCUMENTS:
        wanted = F.broadcast(wanted)

    def gather(batches):
        for b in batches:
            for _, h, first in shingle_sets(b.column("text")):
                yield pa.record_batch([pa.array(_set_keys(h, first)), pa.ListArray.from_arrays(
                    pa.array(first.astype(np.int32)), pa.array(h.view(np.int64)))], names=["node", "shingles"])

    sets = stored(docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("__id"))).select("text")
                  .mapInArrow(gather, "node bigint, shingles array<bigint>").dropDuplicates(["node"]), "candidate-sets")
    both = F.size(F.array_intersect("x", "y"))
    return stored(pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
                  .where(100 * both >= SIMILARITY * (F.size("x") + F.size("y") - both)).select("a", "b"), "similar-pairs")


def _apart(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Signatures whose sets are in several components (``part``) after these links, and how many they are."""
    same = Window.partitionBy("signature")
    found = components(links).withColumnRenamed("component", "__part")
    return stored(shared.join(found, "node", "left")
                  .select("signature", "node", "size", F.coalesce("__part", "node").alias("part"))
                  .withColumn("low", F.min("part").over(same)).withColumn("high", F.max("part").over(same))
                  .withColumn("members", F.count("*").over(same))
                  .where("low != high").drop("low", "high"), "shared-signatures")


def _pairs_of_few(shared: DataFrame) -> DataFrame:
    """All pairs of sets in different components that share one of the rarer signatures."""
    few = shared.where(F.col("members") <= PAIRED)
    other = few.select("signature", F.col("node").alias("a"), F.col("size").alias("other_size"), F.col("part").alias("other_part"))
    return (few.join(other, "signature").where((F.col("other_part") < F.col("part")) & _close_sizes())
            .select("a", F.col("node").alias("b")).distinct())


def _close_sizes() -> Column:
    return F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * SIMILARITY


def _shortest_forest(a: np.ndarray, b: np.ndarray, length: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Which links, the shortest ones, connect all components that the links ``a``, ``b`` connect."""
    label = np.unique(part, return_inverse=True)[1]
    left, kept = np.argsort(length, kind="stable"), []
    while len(left := left[label[a[left]] != label[b[left]]]):
        # Every component takes its shortest link, then the connected ones become one.
        ends = np.column_stack([label[a[left]], label[b[left]]]).ravel()
        chosen = left[np.unique(np.unique(ends, return_index=True)[1] // 2)]
        kept.append(chosen)
        root = np.arange(len(label))
        for x, y in zip(label[a[chosen]], label[b[chosen]]):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        while (root != root[root]).any():
            root = root[root]
        label = root[label]
    return np.concatenate(kept) if kept else left


def _pairs_of_many(shared: DataFrame, distinct: DataFrame, forest: bool) -> DataFrame:
    """Pairs of sets in different components that share a common signature and have similar sketches.

    The sets are compared in blocks, and only similar ones become rows; with
    ``forest``, only enough of a block's pairs to connect the same components.
    """
    def compare(group: pa.Table) -> pa.Table:
        i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
        block, size, node, part = (group.column(c).to_numpy() for c in ("block", "size", "node", "part"))
        sketch = group.column("sketch").combine_chunks()
        words, sketch = sketch.value_lengths().to_numpy(), sketch.flatten().to_numpy().view(np.uint64)
        start, found = np.cumsum(words) - words, []
        for w in np.unique(words):
            # Sets of this many words with each other and with those of twice as many.
            near = np.flatnonzero((words == w) | (words == 2 * w))
            cells = np.zeros((len(near), w), np.uint64)
            for times in (1, 2):
                of = np.flatnonzero(words[near] == times * w)
                for half in range(times):
                    cells[of] ^= sketch[start[near[of], None] + half * w + np.arange(w)]
            rows, columns = (np.flatnonzero(block[near] == x) for x in (i, j))
            at_once = max(1, 1_600_000 // (w * max(1, len(columns))))
            c = near[columns]
            for k in range(0, len(rows), at_once):
                r = near[rows[k:k + at_once], None]
                n = np.bitwise_count(cells[rows[k:k + at_once], None] ^ cells[columns]).sum(axis=-1, dtype=np.int64)
                small, large = np.minimum(size[r], size[c]), np.maximum(size[r], size[c])
                one, two = np.nonzero((part[r] != part[c]) & (np.minimum(words[r], words[c]) == w)
                                      & (7 * n <= small + large) & (100 * small >= SIMILARITY * large))
                found.append((r[one, 0], c[two], n[one, two]))
        a, b, apart = map(np.concatenate, zip(*found)) if found else np.zeros((3, 0), int)
        if forest:
            kept = _shortest_forest(a, b, apart, part)
            a, b = a[kept], b[kept]
        return pa.table({"a": np.minimum(node[a], node[b]), "b": np.maximum(node[a], node[b])})

    many = (shared.where(F.col("members") > PAIRED).join(distinct.select("node", "sketch"), "node")
            .withColumn("blocks", F.ceil(F.col("members") / BLOCK)).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .select("signature", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                    "block", "node", "size", "part", "sketch"))
    return many.groupBy("signature", "i", "j").applyInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to.  Texts
    without words have no shingles and no links.  Equal sets are handled as one.
    """
    def keys(batches):
        for b in batches:
            for row, h, first in shingle_sets(b.column("text")):
                yield pa.record_batch([b.column("doc_id").slice(row, len(first) - 1), pa.array(np.diff(first)),
                                       pa.array(_set_keys(h, first)), sketches(h, first)],
                                      names=["doc_id", "n_shingles", "node", "sketch"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    nodes = stored(docs.mapInArrow(keys, f"doc_id {id_type}, n_shingles bigint, node bigint, "
                                    "sketch array<bigint>"), "shingle-sets")
    distinct = stored(nodes.groupBy("node").agg(
        F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("doc_id")),
        "distinct-sets")
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs))

    def index(batches):
        for b in batches:
            for _, h, first in shingle_sets(b.column("text")):
                of, key = signatures(h, first, *common.value)
                yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(_set_keys(h, first)[of]),
                                       pa.array(np.diff(first)[of].astype(np.int32))], names=["signature", "node", "size"])

    same = Window.partitionBy("signature")
    before = F.lag("node").over(same.orderBy("node"))
    rows = docs.mapInArrow(index, "signature bigint, node bigint, size int")
    # Copies of a set count once; of two sets or more, a signature is shared.
    shared = (rows.withColumn("before", before).where("before is null or before != node")
              .withColumn("low", F.min("node").over(same)).withColumn("high", F.max("node").over(same))
              .withColumn("members", F.bit_xor(F.xxhash64("node")).over(same)).where("low != high")
              # Two similar sets share many signatures; those with the same members are one from here on.
              .select(F.xxhash64("low", "high", "members").alias("signature"), "node", "size").distinct())
    shared = stored(shared, "shared-signatures")

    # First every set is compared with the one that leads most of its signatures.
    head = F.min(F.struct(F.xxhash64("node"), "node", "size"))
    led = (shared.withColumn("h", head.over(same)).withColumn("other_size", F.col("h.size"))
           .where((F.col("node") != F.col("h.node")) & _close_sizes())
           .groupBy(F.col("h.node").alias("a"), F.col("node").alias("b")).agg(F.count("*").alias("n")))
    links = _verified(led.groupBy("b").agg(F.max_by("a", F.struct("n", "a")).alias("a")), distinct, docs)
    # Then with all others that share a signature, as long as they are not connected yet.  Where
    # many share one, enough pairs to connect similar ones come first, as most of these are links.
    left = _apart(shared, links)
    links = links.union(_verified(_pairs_of_few(left).union(_pairs_of_many(left, distinct, True)), distinct, docs))
    left = left.where(F.col("members") > PAIRED)
    if not left.isEmpty():
        left = _apart(left.select("signature", "node", "size"), links)
        links = links.union(_verified(_pairs_of_many(left.withColumn("members", F.lit(PAIRED) + F.col("members")), distinct, False),
                                      distinct, docs))

    classes = nodes.drop("sketch").join(components(links), "node", "left").withColumn(
        "class", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    least = classes.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return classes.join(least, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of shingles and its group of near-duplicates."""
    return near_duplicates(load_table(spark, base_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Rows with one id are one document; documents without an id all stay.
    """
    groups = stored(near_duplicates(docs), "near-duplicates")
    leaving = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = stored(repeated.join(leaving, "doc_id", "left_anti"), "repeated-ids")
    leaving = stored(leaving.union(repeated), "leaving")
    if leaving.count() <= BROADCAST_DOCUMENTS:
        leaving, repeated = F.broadcast(leaving), F.broadcast(repeated)
    return docs.join(leaving, "doc_id", "left_anti").select(*docs.columns).union(
        docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))
