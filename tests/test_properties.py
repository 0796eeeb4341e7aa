"""Operators against brute-force models on generated inputs."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tributary.operators.patterns import match_pattern
from tributary.operators.scan import Running, running
from pyspark.sql import functions as F

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-(2**62), 2**62))),
    min_size=0, max_size=60)


@SETTINGS
@given(rows=rows_strategy, ranges=st.integers(1, 5))
def test_running_aggregates_match_a_sequential_model(spark, rows, ranges):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, grp int, v long")
    out = running(df, ["grp", "id"], [Running("mx", "max", "v", inclusive=False),
                                      Running("n", "count"), Running("s", "sum", "v")], ranges=ranges)
    got = {r["id"]: (r["mx"], r["n"], r["s"]) for r in out.collect()}
    mx, n, s = None, 0, 0
    for i, g, v in sorted(data, key=lambda r: (r[1], r[0])):
        before = mx
        n += 1
        s += v or 0
        assert got[i] == (before, n, s)
        if v is not None:
            mx = v if mx is None else max(mx, v)
    assert len(got) == len(data)


def model_matches(events, min_k=2, max_k=4):
    """Row-by-row model: start 'a', very next count > 2, then k-th event containing 'a'."""
    out = []
    for i, (eid, ident, count) in enumerate(events):
        if ident != "a" or i + 1 >= len(events) or events[i + 1][2] <= 2:
            continue
        later = [e for e in events[i + 2:] if "a" in e[1]]
        for k in range(min_k, max_k + 1):
            if len(later) >= k:
                out.append((eid, k, later[k - 1][0]))
    return sorted(out)


@SETTINGS
@given(ids=st.lists(st.sampled_from(["a", "b", "ab", "x", "ba"]), min_size=0, max_size=40),
       seed=st.integers(0, 10**6))
def test_pattern_matches_model(spark, ids, seed):
    rnd = random.Random(seed)
    events = [(i, ident, rnd.choice([1, 3, 5])) for i, ident in enumerate(ids)]
    df = spark.createDataFrame(events or [(0, "z", 0)], "msg_id long, id string, count long")
    if not events:
        df = df.limit(0)
    m = match_pattern(df, ["msg_id"], F.col("id") == "a", F.col("count") > 2, F.col("id").contains("a"))
    got = sorted((r["start_msg_id"], r["k"], r["end_msg_id"]) for r in m.collect())
    assert got == model_matches(events)


@SETTINGS
@given(times=st.lists(st.integers(0, 60_000), min_size=1, max_size=40))
def test_sliding_counts_total_two_per_row_without_drops(spark, topic, times):
    from tributary.plans import keyed_feed

    ordered = sorted(times)
    lines = [f"k,{t}" for t in ordered]
    total = keyed_feed.SLIDING_KEY_COUNT.batch(topic(lines)).agg(F.sum("n")).first()[0]
    assert total == 2 * len(lines)


@SETTINGS
@given(ids=st.lists(st.tuples(st.sampled_from(["u", "v"]), st.sampled_from(["a", "b", "ab", "x"])),
                    min_size=0, max_size=40),
       seed=st.integers(0, 10**6))
def test_keyed_pattern_matches_model_per_key(spark, ids, seed):
    rnd = random.Random(seed)
    events = [(i, user, ident, rnd.choice([1, 3])) for i, (user, ident) in enumerate(ids)]
    df = spark.createDataFrame(events or [(0, "z", "z", 0)],
                               "msg_id long, user string, id string, count long")
    if not events:
        df = df.limit(0)
    m = match_pattern(df, ["msg_id"], F.col("id") == "a", F.col("count") > 2,
                      F.col("id").contains("a"), keys=["user"])
    got = sorted((r["start_msg_id"], r["k"], r["end_msg_id"]) for r in m.collect())
    want = []
    for user in ("u", "v"):
        want += model_matches([(e[0], e[2], e[3]) for e in events if e[1] == user])
    assert got == sorted(want)


keyed_rows = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, None]), st.sampled_from(["x", None]),
              st.one_of(st.none(), st.integers(-(2**62), 2**62))),
    min_size=0, max_size=60)


@SETTINGS
@given(rows=keyed_rows, ranges=st.integers(1, 6))
def test_per_key_running_aggregates_match_a_sequential_model(spark, rows, ranges):
    from tributary.operators.scan import running_by

    data = [(i, k, k2, v) for i, (k, k2, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k int, k2 string, v long")
    out = running_by(df, ["k", "k2"], ["seq"], [
        Running("mn", "min", "v"), Running("mx_before", "max", "v", inclusive=False),
        Running("s", "sum", "v"), Running("n_before", "count", inclusive=False)], ranges=ranges)
    got = {r["seq"]: (r["mn"], r["mx_before"], r["s"], r["n_before"]) for r in out.collect()}
    state = {}
    for seq, k, k2, v in data:
        vals, s, n = state.setdefault((k, k2), ([], 0, 0))
        expected_before = max(vals) if vals else None
        if v is not None:
            vals.append(v)
        s += v or 0
        assert got[seq] == (min(vals) if vals else None, expected_before, s, n)
        state[(k, k2)] = (vals, s, n + 1)
    assert len(got) == len(data)
