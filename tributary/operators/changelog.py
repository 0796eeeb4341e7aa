"""Retract/add changelogs of a running sum per key.

For every input row, in order within its key: the key's first row adds the
new sum; a later row retracts the old sum and adds the new one when the sum
changed, and emits nothing otherwise.  A sum over only-null values is null,
which differs from every number.  Adds minus retractions always net to the
batch aggregate.

The running values come from a per-key segmented scan, so no key is bound
to one task.  ``seed`` rows (``prior=True``) carry a key's totals from
earlier input, e.g. earlier micro-batches of a stream: they are folded into
the running values but emit nothing themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.scan import Running, running_by

FIRST_ORDER = -(2**63)  # order value of seed rows: before every real row

_RUNNING = [
    Running("sum_new", "sum", "__v"), Running("sum_old", "sum", "__v", inclusive=False),
    Running("vals_new", "sum", "__has"), Running("vals_old", "sum", "__has", inclusive=False),
    Running("rows_before", "sum", "__one", inclusive=False),
]


def changelog_inputs(rows: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """Rows in the scan's shape: value as 0 or itself, a non-null flag, a row weight."""
    return rows.select(order, *keys, F.coalesce(value, F.lit(0)).cast("bigint").alias("__v"),
                       F.col(value).isNotNull().cast("bigint").alias("__has"),
                       F.lit(1).cast("bigint").alias("__one"), F.lit(False).alias("prior"))


def seed_rows(state: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Seed rows from per-key state (``total``, ``values``, ``rows``)."""
    return state.select(F.lit(FIRST_ORDER).alias(order), *keys, F.col("total").alias("__v"),
                        F.col("values").alias("__has"), F.col("rows").alias("__one"),
                        F.lit(True).alias("prior"))


def running_sums(inputs: DataFrame, keys: list[str], order: str) -> DataFrame:
    return running_by(inputs, keys, [order], _RUNNING)


def changes(scanned: DataFrame, order: str, report: list[str], out: str) -> DataFrame:
    """Changelog rows (``order``, change_no, is_add, ``report``..., ``out``)."""
    real = scanned.where(~F.col("prior"))
    new = F.when(F.col("vals_new") > 0, F.col("sum_new"))
    old = F.when(F.col("vals_old") > 0, F.col("sum_old"))
    first = F.col("rows_before") == 0
    adds = real.where(first).select(order, F.lit(1).alias("change_no"), F.lit(True).alias("is_add"),
                                    *report, new.alias(out))
    pairs = real.where(~first & ~new.eqNullSafe(old)).select(order, *report, F.explode(F.array(
        F.struct(F.lit(1).alias("change_no"), F.lit(False).alias("is_add"), old.alias(out)),
        F.struct(F.lit(2).alias("change_no"), F.lit(True).alias("is_add"), new.alias(out)),
    )).alias("__c")).select(order, "__c.change_no", "__c.is_add", *report, f"__c.{out}")
    return adds.unionByName(pairs)


def end_state(scanned: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Per key, the totals after its last row: ``total``, ``values``, ``rows``."""
    return scanned.groupBy(*keys).agg(
        F.max_by("sum_new", order).alias("total"), F.max_by("vals_new", order).alias("values"),
        (F.max_by("rows_before", order) + 1).alias("rows"))


def sum_changelog(rows: DataFrame, keys: list[str], order: str, value: str, report: list[str],
                  out: str) -> DataFrame:
    """The changelog of ``sum(value)`` per ``keys`` over ``order`` (batch form)."""
    return changes(running_sums(changelog_inputs(rows, keys, order, value), keys, order),
                   order, report, out)
