"""Three-stage sequence patterns over an ordered event table.

The pattern is: a *start* event, the *very next* event satisfying a middle
condition, then ``min_k`` to ``max_k`` later events satisfying an end
condition, with non-matching events in between skipped.  Matches overlap
and have no time bound; each start can yield one match per ``k``.

Instead of running an automaton per event, the sequence is numbered once:

* ``pos`` - the event's position in the order (a parallel prefix count, per
  key when the pattern is keyed), so
  "the very next event" is the equi-join ``pos = start.pos + 1``;
* ``ends`` - the running count of end-condition events up to each event, so
  "the k-th matching event after the middle" is the equi-join
  ``ends = middle.ends + k``.

Both numberings are unique keys, so the joins cannot skew however the
event ids are distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.scan import Running, running, running_by


def number_sequence(events: DataFrame, order_by: list[str], end_condition: Column,
                    keys: list[str] | None = None) -> DataFrame:
    """Add ``__pos`` (0-based position) and ``__ends`` (inclusive count of
    end-condition events), globally or per ``keys``."""
    flagged = events.withColumn("__is_end", end_condition.cast("bigint"))
    numbering = [Running("__pos", "count", inclusive=False), Running("__ends", "sum", "__is_end")]
    if keys:
        return running_by(flagged, keys, order_by, numbering)
    return running(flagged, order_by, numbering)


def match_pattern(events: DataFrame, order_by: list[str], start: Column, middle: Column,
                  end: Column, min_k: int = 2, max_k: int = 4, emit: str = "all",
                  id_col: str = "msg_id", keys: list[str] | None = None) -> DataFrame:
    """Matches of start -> next(middle) -> ``min_k``..``max_k`` x followedBy(end).

    Returns one row per match with ``start_<col>`` for every input column of
    the start event, ``k`` and ``end_<id_col>``.  ``emit="longest"`` keeps
    only the largest ``k`` per start.  With ``keys`` each key's events form
    their own sequence (``keys`` must be columns of ``events``).
    """
    keys = keys or []
    cols = events.columns
    seq = number_sequence(events, order_by, end, keys).withColumn(
        "__start", start).withColumn("__middle", middle)
    starts = seq.where("__start").select(
        *keys, *[F.col(c).alias(f"start_{c}") for c in cols], (F.col("__pos") + 1).alias("__mpos"))
    mids = seq.where("__middle").select(*keys, F.col("__pos").alias("__mpos"),
                                        F.col("__ends").alias("__mends"))
    heads = starts.join(mids, [*keys, "__mpos"])
    wanted = (heads.withColumn("k", F.explode(F.sequence(F.lit(min_k), F.lit(max_k))))
              .withColumn("__ends", F.col("__mends") + F.col("k")))
    ends = seq.where(F.col("__is_end") == 1).select(*keys, "__ends",
                                                      F.col(id_col).alias(f"end_{id_col}"))
    matches = wanted.join(ends, [*keys, "__ends"]).select(
        *[f"start_{c}" for c in cols], F.col("k").cast("int").alias("k"), f"end_{id_col}")
    if emit == "all":
        return matches
    if emit != "longest":
        raise ValueError("emit must be 'all' or 'longest'")
    # At most max_k - min_k + 1 rows per start: a small grouped maximum.
    best = matches.groupBy(f"start_{id_col}").agg(
        F.max(F.struct("k", f"end_{id_col}", *[f"start_{c}" for c in cols if c != id_col])).alias("__b"))
    return best.select(*[F.col(f"start_{id_col}") if c == id_col else F.col(f"__b.start_{c}")
                         for c in cols],
                       F.col("__b.k").alias("k"), F.col(f"__b.end_{id_col}").alias(f"end_{id_col}"))
