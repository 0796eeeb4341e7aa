"""Approximate nearest neighbours by stable projections and a chi-square stopping test.

Normally distributed projections onto a few dimensions keep distances: the
squared projected distance of two vectors, divided by their squared distance,
follows a chi-square distribution.  So the neighbours of a query can be looked
for in the order of their projected distance, which a kd-tree yields.  The
search stops as soon as any vector nearer than the best ones found would have
turned up by now, with the wanted probability.

The upper levels of the tree are fitted on a sample and deal all vectors out to
regions.  Each region is searched in tasks of its own: first by the queries that
lie in it, then by those whose stopping test doesn't hold at its border.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.llm.vectors import matrix
from tributary.sources.tables import load_table

NEIGHBOURS = 5
#: Even, so that the chi-square distribution has a closed form.
DIMENSIONS = 8
#: Chance that a true neighbour isn't cut off by the stopping test.
CONFIDENCE = 0.97
#: Vectors that the regions are fitted on, and regions at most.
SAMPLE, MOST_REGIONS = 50_000, 1_024
#: Vectors and queries of a search task, about; vectors of a kd-tree leaf.
VECTORS, QUERIES, LEAF = 20_000, 10_000, 256


def chi_square(x: np.ndarray | float, freedom: int):
    """Chance that a chi-square value with an even number of degrees of freedom is at most ``x``."""
    terms = [(x / 2)**i / math.factorial(i) for i in range(freedom // 2)]
    return 1 - np.exp(-x / 2) * sum(terms)


def stopping_ratio(confidence: float, freedom: int) -> float:
    """The search may stop at this squared projected distance for a squared distance of 1."""
    low, high = 0.0, 1_000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, freedom) < confidence else (low, middle)
    return high


class Tree:
    """A kd-tree of ``2**depth`` leaves, split at medians; ``low`` and ``high`` border the leaves."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.axis, self.at = np.zeros(2**depth, np.int64), np.zeros(2**depth)
        self.low = np.full((2**depth, points.shape[1]), -np.inf)
        self.high = -self.low
        waiting = [(1, np.arange(len(points)), -np.full(points.shape[1], np.inf), np.full(points.shape[1], np.inf))]
        while waiting:
            node, members, low, high = waiting.pop()
            if node >= 2**depth:
                self.low[node - 2**depth], self.high[node - 2**depth] = low, high
                continue
            some = points[members]
            axis = int(np.ptp(some, axis=0).argmax()) if len(some) else 0
            at = float(np.median(some[:, axis])) if len(some) else 0.0
            self.axis[node], self.at[node] = axis, at
            right = some[:, axis] > at
            upper, lower = low.copy(), high.copy()
            upper[axis], lower[axis] = max(low[axis], at), min(high[axis], at)
            waiting += [(2 * node, members[~right], low, lower), (2 * node + 1, members[right], upper, high)]

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.at[node])
        return node - 2**self.depth

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distances from points to leaves, 0 within them."""
        out = np.zeros((len(points), len(self.low)))
        for i in range(points.shape[1]):
            x = points[:, i:i + 1]
            out += np.maximum(np.maximum(self.low[:, i] - x, x - self.high[:, i]), 0)**2
        return out


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def search(points: np.ndarray, planes: np.ndarray, copies: np.ndarray, queries: np.ndarray, reach: np.ndarray,
           wanted: int, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, point, cosine)`` of the nearest points found, enough for ``wanted`` copies.

    ``reach`` is the squared distance within which neighbours are of interest.
    Both ``points`` and ``queries`` have unit length.
    """
    tree = Tree(projected := points @ planes, max(0, math.ceil(math.log2(max(1, len(points)) / LEAF))))
    leaf = tree.leaf(projected)
    order = np.argsort(leaf, kind="stable")
    first = np.searchsorted(leaf[order], np.arange(len(tree.low) + 1))
    away = tree.distances(queries @ planes)
    visits = np.argsort(away, axis=1)
    best = np.full((len(queries), wanted), -1)
    cosine = np.full((len(queries), wanted), -np.inf)
    reach, done = reach.copy(), 0
    while done < visits.shape[1]:
        # Twice as many leaves each time, nearest first, so that early finds spare later ones.
        now = visits[:, done:2 * done + 1]
        row, rank = np.nonzero(np.take_along_axis(away, now, 1) <= ratio * reach[:, None])
        if not len(row):
            break
        of = now[row, rank]
        by_leaf = np.argsort(of, kind="stable")
        borders = np.searchsorted(of[by_leaf], np.arange(len(tree.low) + 1))
        for i in np.flatnonzero(np.diff(borders)):
            some, members = row[by_leaf[borders[i]:borders[i + 1]]], order[first[i]:first[i + 1]]
            found = np.hstack([cosine[some], queries[some] @ points[members].T])
            number = np.hstack([best[some], np.broadcast_to(members, (len(some), len(members)))])
            top = np.argpartition(-found, wanted - 1, axis=1)[:, :wanted]
            cosine[some], best[some] = np.take_along_axis(found, top, 1), np.take_along_axis(number, top, 1)
        rank = np.argsort(-cosine, axis=1)
        cosine, best = np.take_along_axis(cosine, rank, 1), np.take_along_axis(best, rank, 1)
        enough = np.where(best >= 0, copies[best], 0).cumsum(axis=1) >= wanted
        last = cosine[np.arange(len(queries)), enough.argmax(axis=1)]
        reach = np.where(enough[:, -1], np.minimum(reach, np.maximum(2 - 2 * last, 0) + 1e-12), reach)
        done = 2 * done + 1
    row, column = np.nonzero(best >= 0)
    return row, best[row, column], cosine[row, column]


def nearest_vectors(vectors: DataFrame, asking: str, count: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) of the ``count`` nearest vectors found.

    ``vectors`` has ``vec_id`` and ``embedding``; those that meet the condition
    ``asking`` are the queries.  All others are candidates, and so are the other
    queries.  Vectors that are null, zero, without an id or hold null or
    non-finite components take no part.  Shorter vectors count as if they ended
    in zeros.  Of equal scores the smaller ids come first.
    """
    v = F.col("vector")
    usable = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(v, lambda x: x != 0)
    same = Window.partitionBy("key", "vector").orderBy("vec_id")
    # One more than wanted of each vector's copies is enough, as a query leaves out itself.
    rows = (vectors.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"),
                                                       F.expr(asking).alias("asking")).where(usable)
            .withColumn("key", F.xxhash64("vector")))
    nodes = stored(rows.withColumn("rank", F.row_number().over(same)).where(F.col("rank") <= count + 1)
                   .groupBy("key", "vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                   .select(F.col("ids")[0].alias("node"), "ids", "vector"), "distinct-vectors")
    total, width = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    planes = np.random.default_rng(7).normal(size=(width, DIMENSIONS))
    ratio = stopping_ratio(CONFIDENCE, DIMENSIONS)
    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toArrow().column(0)
    regions = min(MOST_REGIONS, 2**math.ceil(math.log2(max(1, total / VECTORS))))
    tree = Tree(unit(matrix(sample, width)) @ planes, int(math.log2(regions)))

    def place(batches):
        for b in batches:
            region = tree.leaf(unit(matrix(b.column("vector"), width)) @ planes)
            yield b.append_column("region", pa.array(region.astype(np.int32)))

    placed = stored(nodes.mapInArrow(place, "node bigint, ids array<bigint>, vector array<double>, region int"), "regions")
    # Regions that hold more vectors than a task should are dealt at random into parts.
    parts = placed.groupBy("region").agg(F.ceil(F.count("*") / VECTORS).alias("parts"))
    asked = stored(rows.where("asking").select("key", "vector").distinct()
                   .select(F.monotonically_increasing_id().alias("query"), "vector", F.lit(4.0).alias("reach")), "queries")

    def visiting(queries: DataFrame, turn: int) -> DataFrame:
        """Queries in every region that they have to search: at first their own, then the others within reach."""
        def visit(batches):
            for b in batches:
                for i in range(0, b.num_rows, 1_000):
                    part = b.slice(i, 1_000)
                    spot = unit(matrix(part.column("vector"), width)) @ planes
                    own = np.arange(regions) == tree.leaf(spot)[:, None]
                    reached = tree.distances(spot) <= ratio * part.column("reach").to_numpy()[:, None]
                    row, region = np.nonzero(reached & ~own if turn else own)
                    yield part.take(pa.array(row)).append_column("region", pa.array(region.astype(np.int32)))
        return queries.mapInArrow(visit, "query bigint, vector array<double>, reach double, region int")

    def look(points: pa.Table, queries: pa.Table) -> pa.Table:
        ids = points.column("ids").combine_chunks()
        row, of, cosine = search(
            unit(matrix(points.column("vector"), width)), planes, ids.value_lengths().to_numpy(),
            unit(matrix(queries.column("vector"), width)), queries.column("reach").to_numpy(), count + 1, ratio) \
            if len(points) and len(queries) else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"query": queries.column("query").take(pa.array(row)), "ids": ids.take(pa.array(of)), "cosine": cosine})

    def searched(queries: DataFrame, turn: int) -> DataFrame:
        visits = stored(visiting(queries, turn), "visits")
        shares = visits.groupBy("region").agg(F.ceil(F.count("*") / QUERIES).alias("shares"))
        dealt = F.broadcast(parts.join(shares, "region"))  # a row for each region

        def part(of: str, n: str) -> F.Column:
            return F.pmod(F.xxhash64(of), F.col(n))

        def each(n: str) -> F.Column:
            return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))

        here = placed.join(dealt, "region").withColumn("part", part("node", "parts")).withColumn("share", each("shares"))
        there = visits.join(dealt, "region").withColumn("share", part("query", "shares")).withColumn("part", each("parts"))
        task = ["region", "part", "share"]
        return stored(here.select(*task, "ids", "vector").groupBy(*task).cogroup(
            there.select(*task, "query", "vector", "reach").groupBy(*task)).applyInArrow(
            look, "query bigint, ids array<bigint>, cosine double"), "found")

    near = searched(asked, 0)
    ranked = Window.partitionBy("query").orderBy(F.desc("cosine"))
    filled = ranked.rowsBetween(Window.unboundedPreceding, 0)
    within = (near.withColumn("n", F.sum(F.size("ids")).over(filled)).where(F.col("n") > count)
              .groupBy("query").agg(F.greatest(2 - 2 * F.max("cosine"), F.lit(0.0)).alias("within")))
    near = near.union(searched(stored(asked.join(within, "query", "left").select(
        "query", "vector", (F.coalesce("within", "reach") + 1e-12).alias("reach")), "queries-left"), 1))
    # Rows that share a vector share what was found for it.
    found = (near.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= count + 1)
             .groupBy("query").agg(F.collect_list(F.struct("cosine", "ids")).alias("found"))
             .join(asked.select("query", "vector"), "query").select(F.xxhash64("vector").alias("key"), "vector", "found"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (rows.where("asking").select(F.col("vec_id").alias("query_id"), "key", "vector").join(found, ["key", "vector"])
            .select("query_id", F.explode("found").alias("f")).select("query_id", F.col("f.cosine").alias("score"),
                                                                      F.explode("f.ids").alias("vec_id"))
            .where("vec_id != query_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(load_table(spark, base_dir, "embeddings"), "vec_id % 50 = 0")
