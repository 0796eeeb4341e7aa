"""Answers worked out by hand: late deliveries, joint watermarks, large numbers."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.aggregates import aggregate_by, reduce_by
from tributary.plans import ads, keyed_feed
from tributary.streaming.topic import deliver, replayed_topic


def test_older_arrivals_in_a_later_delivery_count(spark, topic, scratch):
    lines = topic(["a,1,1"] * 100)
    folder, run = f"{scratch}/feed", f"{scratch}/run"
    for delivery in (lines.where("msg_id >= 60"), lines.where("msg_id < 60")):
        deliver(delivery, folder)
        keyed_feed.start_arrival_counts(replayed_topic(spark, folder), run, "arrivals",
                                        keyed_feed.arrival_first_field_counts).awaitTermination()
    got = {r["window_start"]: r["n"] for r in keyed_feed.arrival_counts_so_far(spark, run, "key").collect()}
    start = dt.datetime(2026, 5, 4)
    # One line a second for 100 s, each in two windows of 10 s.
    assert got == {start + dt.timedelta(seconds=s): 5 if s in (-5, 95) else 10 for s in range(-5, 100, 5)}


def test_no_click_is_late_before_the_first_serve(spark):
    at = dt.datetime(2026, 5, 4)
    clicks = spark.createDataFrame(
        [(1, at, "u", 7, 100_000), (2, at + dt.timedelta(seconds=1), "u", 7, 1_000)],
        "msg_id bigint, arrival_ts timestamp, username string, ad_id int, emit_time bigint")
    serves = spark.createDataFrame(
        [(1, at + dt.timedelta(seconds=2), "n", "t", 7, 2_000), (2, at + dt.timedelta(seconds=3), "n", "t", 7, 101_000)],
        "msg_id bigint, arrival_ts timestamp, ad_name string, ad_type string, ad_id int, emit_time bigint")
    pairs = ads.watermarked_window_join(clicks, serves).select("click_msg_id", "ad_msg_id").collect()
    assert sorted(map(tuple, pairs)) == [(1, 2), (2, 1)]


def test_interval_join_bounds(spark):
    clicks = spark.createDataFrame([(1, "u", 7, t) for t in (20_000, -5)],
                                   "msg_id bigint, username string, ad_id int, emit_time bigint")
    serves = spark.createDataFrame(
        [(i, "n", "t", 7, t) for i, t in enumerate((9_999, 10_000, 19_999, 20_000, 20_001, -10_005, -10_006))],
        "msg_id bigint, ad_name string, ad_type string, ad_id int, emit_time bigint")
    got = [(r["ad_msg_id"], r["lag_ms"]) for r in ads.interval_join(clicks, serves).collect()]
    assert sorted(got) == [(1, 10_000), (2, 1), (3, 0), (5, 10_000)]


def test_mean_of_counts_beyond_64_bits(topic):
    big = 9_000_000_000_000_000_000
    rows = keyed_feed.SLIDING_EXACT_AVERAGE.batch(topic([f"a,10000,{big}", f"a,10001,{big}"])).collect()
    assert {(r["n"], r["avg_count"]) for r in rows} == {(2, float(big))}


def test_user_aggregates_keep_large_integers_and_null_keys(spark):
    key = 2**53 + 1
    df = spark.createDataFrame([(key, key), (key, None), (None, 5), (None, key)], "k bigint, v bigint").repartition(3)
    got = reduce_by(df.where("v is not null"), ["k"], "v", max, T.LongType()).collect()
    assert {tuple(r) for r in got} == {(key, key), (None, key)}
    nulls = aggregate_by(df, ["k"], ["v"], lambda: 0, lambda n, r: n + (r[0] is None), lambda a, b: a + b,
                         lambda n: n, T.LongType())
    assert {tuple(r) for r in nulls.where(F.col("k").isNotNull()).collect()} == {(key, 1)}
