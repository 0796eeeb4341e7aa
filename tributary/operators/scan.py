"""Running aggregates over one global order, computed in parallel.

Several jobs need a value that depends on *every earlier row* of a whole
table in a fixed order: the event-time watermark seen by each message in
arrival order, a message's position in a sorted sequence, or the running
count of matching events.  A window function with no ``partitionBy`` would
run all of that in a single task.  Running max, sum and count are
associative, so they are computed as a two-level parallel prefix scan:

1. range-partition the rows by the order (Spark samples the bounds, so a hot
   key or a burst of equal timestamps is split across ranges by the unique
   tiebreak column) and sort within each range;
2. per range, one pass over Arrow batches computes the local running value
   (``mapInArrow``: no shuffle, no pandas conversion, nulls kept exactly);
3. per range, the total is aggregated into a table with at most one row per
   range, whose exclusive prefix is a tiny window and is broadcast back.

The broadcast side is bounded by the number of ranges, never by the data.
The scanned ranges are written once before the totals are taken: range
bounds are sampled per shuffle, so two independent reads of the same
repartition could disagree on which rows form range ``i``.  Reading one
materialized copy keeps totals and rows consistent and cuts the lineage, so
a lost executor recomputes nothing upstream.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.session import checkpoint_root, work_dir

_NONE = -(2**63)  # sentinel for "no earlier row" in running maxima
_NONE_MIN = 2**63 - 1  # the same for running minima


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``kind`` is ``"max"``, ``"min"``, ``"sum"`` or ``"count"``.  With ``inclusive=False``
    the value covers only rows strictly before the current one.  Nulls in
    ``column`` are skipped.  An empty running max is null; an empty sum or
    count is 0.  (An empty running max or min is null.)
    """

    name: str
    kind: str
    column: str | None = None
    inclusive: bool = True


def _identity(kind: str) -> int:
    return _NONE if kind == "max" else _NONE_MIN if kind == "min" else 0


def _combine(kind: str):
    return F.max if kind == "max" else F.min if kind == "min" else F.sum


def _scan_input(agg: Running) -> F.Column:
    if agg.kind in ("max", "min"):
        return F.coalesce(F.col(agg.column).cast("bigint"), F.lit(_identity(agg.kind)))
    if agg.kind == "sum":
        return F.coalesce(F.col(agg.column).cast("bigint"), F.lit(0))
    if agg.kind == "count":
        src = F.lit(1) if agg.column is None else F.col(agg.column).isNotNull().cast("bigint")
        return src.cast("bigint")
    raise ValueError(f"unknown running aggregate {agg.kind!r}")


def _local_scan(aggs: list[Running], inputs: list[str], outputs: list[str]):
    kinds = [a.kind for a in aggs]
    inclusive = [a.inclusive for a in aggs]

    def scan(batches):
        carry = [_identity(k) for k in kinds]
        for batch in batches:
            cols = {}
            for i, (k, src) in enumerate(zip(kinds, inputs)):
                x = batch.column(src).to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
                if k == "max":
                    run = np.maximum.accumulate(np.maximum(x, carry[i])) if len(x) else x
                elif k == "min":
                    run = np.minimum.accumulate(np.minimum(x, carry[i])) if len(x) else x
                else:
                    run = np.cumsum(x) + carry[i] if len(x) else x
                if inclusive[i]:
                    out = run
                else:
                    out = np.empty_like(run)
                    if len(run):
                        out[0] = carry[i]
                        out[1:] = run[:-1]
                if len(run):
                    carry[i] = int(run[-1])
                cols[outputs[i]] = pa.array(out, type=pa.int64())
            names = batch.schema.names
            arrays = [batch.column(n) for n in names] + [cols[o] for o in outputs]
            yield pa.RecordBatch.from_arrays(arrays, names=names + outputs)

    return scan


#: Per-range tables of more rows than this are joined by a shuffle, not by broadcast.
BROADCAST_RANGES = 20_000


def _small(per_range: DataFrame, ranges: int) -> DataFrame:
    return F.broadcast(per_range) if ranges <= BROADCAST_RANGES else per_range


def _ordered_ranges(df: DataFrame, n: int, order: list) -> tuple[DataFrame | None, DataFrame]:
    """``df`` sorted into ``n`` consecutive ranges, with a ``__range`` column.

    Range partitioning first samples its input, then shuffles it, so the
    input is cached to be computed once; the cached frame is returned for
    the caller to release.  A single range needs neither: one task sorts it.
    """
    if n == 1:
        return None, df.coalesce(1).sortWithinPartitions(*order).withColumn("__range", F.lit(0))
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = (source.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("__range", F.spark_partition_id()))
    return source, ordered


def default_ranges(df: DataFrame) -> int:
    """As many ranges as the input has partitions, at least one.

    Input partitions follow the data size (one per file split), so a small
    table is scanned by a few tasks and a very large one by as many as it needs.
    """
    return max(1, df.rdd.getNumPartitions())


def running(df: DataFrame, order_by: list[str], aggs: list[Running],
            ranges: int | None = None, initial: dict[str, int] | None = None) -> DataFrame:
    """Add one column per :class:`Running` aggregate over the global order.

    ``order_by`` must be a total order (end it with a unique column) so the
    result is deterministic.  ``initial`` seeds an aggregate with a value
    carried in from rows processed earlier, such as a previous micro-batch.
    ``ranges`` defaults to :func:`default_ranges`.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = ranges or default_ranges(df)
    initial = initial or {}
    every = _with_seen(aggs)
    inputs = [f"__in_{a.name}" for a in every]
    locals_ = [f"__loc_{a.name}" for a in every]

    source, ordered = _ordered_ranges(
        df.select("*", *[_scan_input(a).alias(i) for a, i in zip(every, inputs)]), n, list(order_by))

    schema = T.StructType(
        ordered.schema.fields + [T.StructField(o, T.LongType(), False) for o in locals_]
    )
    if n == 1:
        # One range holds everything: its local running values are the
        # global ones, so no totals, copy or join are needed.
        local = ordered.mapInArrow(_local_scan(every, inputs, locals_), schema)
        return local.select(*df.columns, *_results(aggs, lambda a: F.col(f"__loc_{a.name}"), initial))
    # One written copy in the shared checkpoint folder: totals and rows read
    # the same ranges, and the lineage stops here.
    copy = work_dir(spark, "ordered-scan")
    try:
        ordered.mapInArrow(_local_scan(every, inputs, locals_), schema).write.parquet(copy)
    finally:
        if source is not None:
            source.unpersist()
    scanned = spark.read.parquet(copy)

    # Per-range totals, then the exclusive prefix over ranges: at most n rows.
    totals = scanned.groupBy("__range").agg(
        *[_combine(a.kind)(i).alias(i) for a, i in zip(every, inputs)]
    )
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        "__range",
        *[F.coalesce(_combine(a.kind)(i).over(before), F.lit(_identity(a.kind))).alias(f"__pre_{a.name}")
          for a, i in zip(every, inputs)],
    )

    joined = scanned.join(_small(prefix, n), "__range")

    return joined.select(*df.columns, *_results(
        aggs, lambda a: _both(a.kind, F.col(f"__pre_{a.name}"), F.col(f"__loc_{a.name}")), initial))


def _seen(a: Running) -> Running:
    """How many values a running max or min covers; with none, its result is null."""
    return Running(f"__seen_{a.name}", "count", a.column, a.inclusive)


def _with_seen(aggs: list[Running]) -> list[Running]:
    return [*aggs, *[_seen(a) for a in aggs if a.kind in ("max", "min")]]


def _both(kind: str, x: F.Column, y: F.Column) -> F.Column:
    return F.greatest(x, y) if kind == "max" else F.least(x, y) if kind == "min" else x + y


def _results(aggs: list[Running], value, initial: dict[str, int] | None = None) -> list[F.Column]:
    """The result columns; ``value`` gives an aggregate's value over all rows so far."""
    out = []
    for a in aggs:
        v, seed = value(a), (initial or {}).get(a.name)
        if seed is not None:
            v = _both(a.kind, v, F.lit(int(seed)))
        elif a.kind in ("max", "min"):
            v = F.when(value(_seen(a)) > 0, v)
        out.append(v.alias(a.name))
    return out


# --- per-key (segmented) running aggregates ------------------------------------------


def _same_key_as_previous(batch: pa.RecordBatch, keys: list[str], prev_last: list | None):
    """Row i has the same key as row i-1; row 0 compares with ``prev_last``,
    the last key of the previous batch (False when there is none)."""
    n = batch.num_rows
    same = np.ones(n, dtype=bool)
    if n == 0:
        return same
    for k in keys:
        col = batch.column(k)
        if n > 1:
            a, b = col.slice(1), col.slice(0, n - 1)
            eq = pc.fill_null(pc.equal(a, b), False)
            both_null = pc.and_(pc.is_null(a), pc.is_null(b))
            same[1:] &= pc.or_(eq, both_null).to_numpy(zero_copy_only=False)
    same[0] = prev_last is not None and [batch.column(k)[0].as_py() for k in keys] == prev_last
    return same


def _segmented_local_scan(keys: list[str], aggs: list[Running], inputs: list[str]):
    kinds = [a.kind for a in aggs]

    def scan(batches):
        carry = [_identity(k) for k in kinds]
        last_key = None
        seg_offset = 0
        pos0 = 0
        for batch in batches:
            n = batch.num_rows
            starts = ~_same_key_as_previous(batch, keys, last_key)
            local_seg = np.cumsum(starts)  # 0 = rows continuing the previous batch's segment
            cols = {}
            for i, (k, src) in enumerate(zip(kinds, inputs)):
                x = batch.column(src).to_numpy(zero_copy_only=False).astype(np.int64)
                before = carry[i]
                if n and not starts[0]:  # fold the carried value into the continuing segment
                    x[0] = (max(x[0], before) if k == "max" else min(x[0], before) if k == "min"
                            else x[0] + before)
                grouped = pd.Series(x).groupby(local_seg)
                inc = (grouped.cummax() if k == "max" else grouped.cummin() if k == "min"
                       else grouped.cumsum()).to_numpy(dtype=np.int64)
                # exclusive value: the previous row's running value, or the
                # identity where a segment starts (integers only, no NaN)
                exc = np.empty(n, dtype=np.int64)
                if n:
                    exc[0] = before
                    exc[1:] = inc[:-1]
                    exc[starts] = _identity(k)
                    carry[i] = int(inc[-1])
                cols[f"__inc_{aggs[i].name}"] = inc
                cols[f"__exc_{aggs[i].name}"] = exc
            seg = seg_offset + local_seg
            seg_offset = int(seg[-1]) if n else seg_offset
            if n:
                last_key = [batch.column(k)[n - 1].as_py() for k in keys]
            names = batch.schema.names
            arrays = [batch.column(c) for c in names]
            extra = {name: pa.array(v, type=pa.int64()) for name, v in cols.items()}
            extra["__first_seg"] = pa.array(seg == 1)
            extra["__pos"] = pa.array(np.arange(pos0, pos0 + n, dtype=np.int64))
            pos0 += n
            yield pa.RecordBatch.from_arrays(arrays + list(extra.values()),
                                             names=names + list(extra.keys()))

    return scan


def running_by(df: DataFrame, keys: list[str], order_by: list[str], aggs: list[Running],
               ranges: int | None = None) -> DataFrame:
    """Running aggregates per key (a segmented scan), skew-proof.

    Like ``Window.partitionBy(keys).orderBy(order_by)`` with a running frame,
    but a key is not bound to one task: rows are range-partitioned by
    ``keys + order_by``, so a key holding a third of all rows is spread over
    many ranges.  Each range scans its rows once; a range that starts in the
    middle of a key receives that key's total from the ranges before it
    (found on the per-range table of first key, last key and last-segment
    total, at most one row per range).  Null keys form their own group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = ranges or default_ranges(df)
    every = _with_seen(aggs)
    inputs = [f"__in_{a.name}" for a in every]
    source, ordered = _ordered_ranges(
        df.select("*", *[_scan_input(a).alias(i) for a, i in zip(every, inputs)]), n, [*keys, *order_by])
    extra = []
    for a in every:
        extra += [T.StructField(f"__inc_{a.name}", T.LongType(), False),
                  T.StructField(f"__exc_{a.name}", T.LongType(), False)]
    extra += [T.StructField("__first_seg", T.BooleanType(), False),
              T.StructField("__pos", T.LongType(), False)]
    schema = T.StructType(ordered.schema.fields + extra)
    if n == 1:
        # One range: every key starts inside it, so nothing is carried in.
        local = ordered.mapInArrow(_segmented_local_scan(keys, every, inputs), schema)
        return local.select(*df.columns, *_results(aggs, _segment_value))
    copy = work_dir(spark, "segmented-scan")
    try:
        ordered.mapInArrow(_segmented_local_scan(keys, every, inputs), schema).write.parquet(copy)
    finally:
        if source is not None:
            source.unpersist()
    scanned = spark.read.parquet(copy)

    key_struct = F.struct(*keys)
    per_range = scanned.groupBy("__range").agg(
        F.min_by(key_struct, "__pos").alias("first_key"), F.max_by(key_struct, "__pos").alias("last_key"),
        *[F.max_by(f"__inc_{a.name}", "__pos").alias(f"last_{a.name}") for a in every])
    # Ranges that end in one key follow each other, so a running total over
    # them is what the next range takes over if it begins with that key.
    ending = Window.partitionBy("last_key").orderBy("__range").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("__range")
    totals = F.struct(*[_combine(a.kind)(f"last_{a.name}").over(ending).alias(a.name) for a in every])
    carried = (per_range.withColumn("totals", totals)
               .select("__range", "first_key", F.lag("last_key").over(before).alias("key_before"),
                       F.lag("totals").over(before).alias("carried"))
               .where(F.col("first_key").eqNullSafe(F.col("key_before")))
               .select("__range", *[F.col("carried")[a.name].alias(f"__c_{a.name}") for a in every]))
    joined = scanned.join(_small(carried, n), "__range", "left")

    return joined.select(*df.columns, *_results(aggs, lambda a: _segment_value(a, F.col(f"__c_{a.name}"))))


def _segment_value(a: Running, carried: F.Column | None = None) -> F.Column:
    """A segmented aggregate's result: the range-local value, combined with
    the key's total from earlier ranges for rows of the range's first key."""
    local = F.col(f"__inc_{a.name}" if a.inclusive else f"__exc_{a.name}")
    if carried is None:
        return local
    return F.when(F.col("__first_seg") & carried.isNotNull(), _both(a.kind, local, carried)).otherwise(local)
