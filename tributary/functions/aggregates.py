"""User-defined mergeable aggregates, for folds no built-in aggregate expresses.

An aggregate is four Python functions over plain values:

* ``zero()`` - an empty accumulator;
* ``add(acc, row)`` - fold one input row (a tuple of ``value_cols``);
* ``merge(a, b)`` - combine two accumulators (associative and commutative);
* ``finish(acc)`` - the result value.

It runs like Spark's own partial aggregation: every input partition folds
its rows per key in one pass (``mapInArrow``, so integers and nulls stay exact), only the per-partition
accumulators are shuffled by key, and a grouped ``applyInArrow`` merges
them.  A hot key therefore costs one accumulator per partition in the
shuffle, not its rows.  Accumulators travel pickled, so they may be any
picklable value.  A task hands on its accumulators whenever it holds
``KEYS_IN_MEMORY`` keys, so its memory is bounded.  Prefer built-in aggregates whenever one fits.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEYS_IN_MEMORY = 100_000


def aggregate_by(df: DataFrame, keys: list[str], value_cols: list[str], zero: Callable,
                 add: Callable, merge: Callable, finish: Callable,
                 result_type: T.DataType) -> DataFrame:
    """Group ``df`` by ``keys`` and aggregate ``value_cols`` with the functions."""
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType(key_fields + [T.StructField("__acc", T.BinaryType())])
    out_schema = T.StructType(key_fields + [T.StructField("result", result_type)])

    partial_arrow, out_arrow = to_arrow_schema(partial_schema), to_arrow_schema(out_schema)

    def written(accs: dict) -> pa.RecordBatch:
        rows = [(*k, pickle.dumps(a)) for k, a in accs.items()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), partial_arrow)], schema=partial_arrow)

    def fold_partition(batches):
        accs: dict = {}
        for batch in batches:
            for rec in zip(*[c.to_pylist() for c in batch.columns]):
                k = rec[: len(keys)]
                accs[k] = add(accs[k] if k in accs else zero(), rec[len(keys):])
                if len(accs) >= KEYS_IN_MEMORY:
                    yield written(accs)
                    accs = {}
        if accs:
            yield written(accs)

    def merge_group(group: pa.Table) -> pa.Table:
        acc = zero()
        for blob in group.column("__acc").to_pylist():
            acc = merge(acc, pickle.loads(blob))
        row = [group.column(k)[0].as_py() for k in keys] + [finish(acc)]
        return pa.Table.from_arrays([pa.array([v], f.type) for v, f in zip(row, out_arrow)], schema=out_arrow)

    partials = df.select(*keys, *value_cols).mapInArrow(fold_partition, partial_schema)
    return partials.groupBy(*keys).applyInArrow(merge_group, out_schema)


def reduce_by(df: DataFrame, keys: list[str], value_col: str, reduce: Callable,
              result_type: T.DataType) -> DataFrame:
    """Reduce ``value_col`` per key with an associative, commutative binary function."""

    def add(acc, row):
        return (True, row[0] if not acc[0] else reduce(acc[1], row[0]))

    def merge(a, b):
        if not a[0]:
            return b
        return a if not b[0] else (True, reduce(a[1], b[1]))

    return aggregate_by(df, keys, [value_col], lambda: (False, None), add, merge,
                        lambda acc: acc[1], result_type)
