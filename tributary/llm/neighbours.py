"""Near-duplicate embeddings by NN-descent.

Every vector keeps a list of its nearest neighbours that it is not linked with.
Neighbours of neighbours are likely to be neighbours, so each round compares,
for every vector (linked ones together), the members of its neighbourhood with
one another, and the vectors in the same cells of a new division of space.
Links found are only kept as far as they join groups.  The rounds end when an
exact search for a sample of vectors shows that next to no pair is missing; if
pairs are too rare for a sample to tell, they go on until one finds no link.
Then all pairs within each group are compared, each once, and only counted.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.graph import components
from tributary.llm.storage import stored
from tributary.llm.vectors import matrix
from tributary.sources.tables import load_table

SIMILARITY = 0.95
NEIGHBOURS = 8
#: Each round makes this many divisions of space into cells of about CELL vectors.
DIVISIONS, CELL = 5, 40
#: Larger neighbourhoods are dealt at random into parts of about this size; groups are compared part by part.
GROUP = 2_000
#: Vectors that are searched exactly to measure recall: eight times as many each time, until they have TRUE_PAIRS.
AUDITED, MOST_AUDITED = 400, 25_600
TRUE_PAIRS = 400
ENOUGH_RECALL = 0.995


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of unit length in double precision."""
    m = matrix(column, width)
    m /= np.abs(m).max(axis=1, keepdims=True, initial=1e-300)
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))


def _cosines(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
    """Between all rows of both columns; -2 for vectors of unequal width."""
    sizes = [pc.list_value_length(c).to_numpy() for c in (a, b)]
    width = max(s.max(initial=0) for s in sizes)
    return np.where(sizes[0][:, None] == sizes[1], _matrix(a, width) @ _matrix(b, width).T, -2)


def _forest(near: np.ndarray) -> np.ndarray:
    """Enough of these links to connect all that they connect."""
    out, waiting = np.zeros_like(near), near.any(axis=1)
    while waiting.any():
        front = np.array([np.argmax(waiting)])
        waiting[front] = False
        while len(front):
            new = np.flatnonzero(near[front].any(axis=0) & waiting)
            out[front[near[np.ix_(front, new)].argmax(axis=0)], new] = True
            waiting[new] = False
            front = new
    return out


def _compare(members: DataFrame) -> DataFrame:
    """Within each ``g``, every member's nearest vectors of other components, and links that join these."""
    def compare(group: pa.Table) -> pa.Table:
        ids, at = np.unique(group.column("node").to_numpy(), return_index=True)
        component = group.column("component").to_numpy()[at]
        vectors = group.column("vector").take(pa.array(at))
        s = _cosines(vectors, vectors)
        s[component[:, None] == component] = -2
        kept = _forest(s >= SIMILARITY)
        if len(ids) > 1:
            k = min(int(group.column("keep")[0].as_py()), len(ids) - 1)
            kept[np.arange(len(ids))[:, None], np.argpartition(-s, k - 1, axis=1)[:, :k]] = True
        a, b = np.nonzero(kept & (s > -2))
        return pa.table({"a": ids[a], "b": ids[b], "similarity": s[a, b]})

    return members.groupBy("g").applyInArrow(compare, "a bigint, b bigint, similarity double")


def _cells(nodes: DataFrame, count: int, width: int, turn: int) -> DataFrame:
    """Groups ``x`` of vectors on the same side of random planes."""
    bits = max(0, int(np.ceil(np.log2(max(1, count) / CELL))))
    planes = np.random.default_rng([3, turn]).normal(size=(width, DIVISIONS * bits))

    def side(batches):
        for b in batches:
            signs = (_matrix(b.column("vector"), width) @ planes > 0).reshape(b.num_rows, DIVISIONS, bits)
            cell = signs @ (1 << np.arange(bits, dtype=np.int64)) * DIVISIONS + np.arange(DIVISIONS)
            yield pa.record_batch([b.column("node"), pa.array(list(cell), pa.list_(pa.int64()))], names=["node", "cells"])

    return (nodes.select("node", "vector").mapInArrow(side, "node bigint, cells array<bigint>")
            .select(F.explode("cells").alias("x"), "node").select(F.xxhash64("x", F.lit("cell")).alias("x"), "node"))


def _neighbourhoods(lists: DataFrame, parts: DataFrame) -> DataFrame:
    """For each component ``x``: its members, their neighbours and those that have them as neighbours."""
    around = lists.select("a", "b").union(lists.select("b", "a")).union(parts.select("node", "node")).toDF("of", "node")
    return (around.join(parts.withColumnRenamed("node", "of"), "of")
            .select(F.xxhash64("component", F.lit("component")).alias("x"), "node").distinct())


def _dealt(members: DataFrame, turn: int) -> DataFrame:
    """Split the members of each ``x`` at random so that no group ``g`` is much larger than GROUP."""
    large = members.groupBy("x").count().where(F.col("count") > GROUP).select("x", F.ceil(F.col("count") / GROUP).alias("parts"))
    return members.join(F.broadcast(large), "x", "left").withColumn("g", F.xxhash64(
        "x", F.pmod(F.xxhash64("node", F.lit(turn)), F.coalesce("parts", F.lit(1))))).drop("x", "parts")


def _audit(nodes: DataFrame, count: int) -> tuple[DataFrame, bool]:
    """All near-duplicates of a sample of vectors, and whether they are enough to measure recall by."""
    audited = AUDITED
    while True:
        true = _true_pairs(nodes, audited)
        enough = audited >= count or true.count() >= TRUE_PAIRS
        if enough or audited >= MOST_AUDITED:
            return true, enough
        audited = min(8 * audited, MOST_AUDITED)


def _true_pairs(nodes: DataFrame, audited: int) -> DataFrame:
    """All near-duplicates of ``audited`` vectors, found exactly."""
    sample = nodes.orderBy(F.xxhash64("node")).select("node", "vector").limit(audited).toArrow()
    ids, wanted = sample.column("node").to_numpy(), sample.column("vector")

    def search(batches):
        for b in batches:
            node = b.column("node").to_numpy()
            for i in range(0, len(ids), 400):
                some = ids[i:i + 400]
                row, of = np.nonzero((_cosines(b.column("vector"), wanted[i:i + 400]) >= SIMILARITY) & (node[:, None] != some))
                yield pa.record_batch([pa.array(some[of]), pa.array(node[row])], names=["a", "b"])

    return stored(nodes.select("node", "vector").mapInArrow(search, "a bigint, b bigint"), "true-pairs")


def _recall(true: DataFrame, parts: DataFrame) -> float:
    """The share of the true pairs whose vectors are in one component."""
    one, two = (parts.toDF(x, f"component_{x}") for x in "ab")
    found, all_ = true.join(one, "a").join(two, "b").agg(
        F.sum((F.col("component_a") == F.col("component_b")).cast("int")), F.count("*")).first()
    return found / all_ if all_ else 1.0


def grouped_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct vectors and the groups that links between them lead to.

    ``vectors`` has ``vec_id`` and ``embedding``.  The result has ``node`` (the
    smallest id of equal vectors), ``vector``, ``copies`` and ``component`` (the
    smallest node of the group).  Vectors that are null, zero or hold null or
    non-finite numbers are left out.  Vectors of unequal width are never linked.
    """
    v = F.col("vector")
    usable = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(v, lambda x: x != 0)
    nodes = stored(vectors.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
                   .where(usable).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    count, width = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    parts = nodes.select("node", F.col("node").alias("component"))
    if not count:
        return nodes.join(parts, "node")
    true, enough = _audit(nodes, count)
    lists, turn = None, 0
    while True:
        members = _cells(nodes, count, width, turn).withColumn("keep", F.lit(NEIGHBOURS))
        if lists is not None:
            members = members.union(_neighbourhoods(lists, parts).withColumn("keep", F.lit(2)))
        found = stored(_compare(_dealt(stored(members, "members"), turn).join(nodes.select("node", "vector"), "node")
                                .join(parts, "node")), "neighbours")
        links = found.where(F.col("similarity") >= SIMILARITY).select("a", "b")
        if more := not links.isEmpty():
            joint = components(parts.toDF("a", "b").union(links))
            parts = stored(nodes.select("node").join(joint, "node", "left")
                           .select("node", F.coalesce("component", "node").alias("component")), "components")
        if turn and (enough or not more) and _recall(true, parts) >= ENOUGH_RECALL:
            return nodes.join(parts, "node")
        one, two = (parts.toDF(x, f"component_{x}") for x in "ab")
        nearest = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
        lists = stored((found if lists is None else lists.union(found)).groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
                       .join(one, "a").join(two, "b").where("component_a != component_b")
                       .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= NEIGHBOURS)
                       .select("a", "b", "similarity"), "lists")
        turn += 1


def _within_groups(nodes: DataFrame, result: Callable[..., pa.Table], schema: str) -> DataFrame:
    """``result(rows, columns, near)`` for blocks that hold every pair within a group once.

    A group is split into parts of about GROUP vectors, and every two parts
    meet in a task of their own.
    """
    def compare(group: pa.Table) -> pa.Table:
        i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
        part = group.column("part").to_numpy()
        rows, columns = (group.take(pa.array(np.flatnonzero(part == p))) for p in (i, j))
        if not len(rows) or not len(columns):
            return result(group.slice(0, 0), group.slice(0, 0), np.zeros((0, 0), bool))
        near = _cosines(rows.column("vector"), columns.column("vector")) >= SIMILARITY
        return result(rows, columns, np.triu(near, 1) if i == j else near)

    linked = nodes.where("node != component")
    sizes = linked.groupBy("component").count()
    large = sizes.where(F.col("count") >= GROUP).select("component", F.ceil((F.col("count") + 1) / GROUP).alias("parts"))
    first = nodes.join(sizes.select(F.col("component").alias("node")), "node", "left_semi")
    return (linked.union(first.select(linked.columns)).join(F.broadcast(large), "component", "left")
            .withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
            .select("component", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                    "part", "node", "vector", "copies")
            .groupBy("component", "i", "j").applyInArrow(compare, schema))


def similar_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct vectors as in ``grouped_vectors``, and all links between them.

    Links have ``a`` and ``b``, both ways, for a cosine of SIMILARITY or more.
    Their number grows with the square of a group's size; ``count_links`` makes
    no row for a link.
    """
    def pairs(rows: pa.Table, columns: pa.Table, near: np.ndarray) -> pa.Table:
        a, b = np.nonzero(near)
        a, b = rows.column("node").to_numpy()[a], columns.column("node").to_numpy()[b]
        return pa.table({"a": np.concatenate([a, b]), "b": np.concatenate([b, a])})

    nodes = grouped_vectors(vectors)
    return nodes, _within_groups(nodes, pairs, "a bigint, b bigint")


def count_links(nodes: DataFrame) -> DataFrame:
    """``node`` and ``others``, the number of vectors linked with it, copies included; for linked ones only."""
    def count(rows: pa.Table, columns: pa.Table, near: np.ndarray) -> pa.Table:
        ids = [t.column("node").to_numpy() for t in (rows, columns)]
        n = [near @ columns.column("copies").to_numpy(), near.T @ rows.column("copies").to_numpy()]
        return pa.table({"node": np.concatenate(ids), "n": np.concatenate(n).astype(np.int64)})

    return _within_groups(nodes, count, "node bigint, n bigint").groupBy("node").agg(F.sum("n").alias("others"))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every embedding, its number of near-duplicates and the group that links lead to."""
    vectors = load_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    nodes = stored(grouped_vectors(vectors), "grouped-vectors")
    groups = nodes.join(count_links(nodes), "node", "left").select(
        "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id"))
    return (vectors.withColumn("vector", F.col("embedding").cast("array<double>")).join(groups, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
