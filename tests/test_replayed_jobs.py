"""Jobs that keep state or publish for good: batches of any size, stops and restarts give the same rows."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from tributary.plans import activity, attribution, keyed_feed, reach, recovery
from tributary.sources.tables import load_table
from tributary.streaming.replay import ordered_stream


def test_batches_are_bounded_and_follow_the_order(spark, data_root, scratch):
    stream = ordered_stream(spark, str(data_root / "odd"), "click_log", f"{scratch}/replay", "arrival_ts", batch_rows=200)
    seen = []

    def note(batch, _):
        seen.append(batch.agg(F.count("*"), F.min("arrival_ts"), F.max("arrival_ts")).first())

    stream.writeStream.foreachBatch(note).trigger(availableNow=True).start().awaitTermination()
    assert sum(n for n, _, _ in seen) == load_table(spark, str(data_root / "odd"), "click_log").count()
    assert len(seen) > 3 and max(n for n, _, _ in seen) < 300
    assert all(before[2] <= after[1] for before, after in zip(seen, seen[1:]))


def test_event_time_job_in_ten_batches(spark, data_root, scratch):
    base = str(data_root / "odd")
    lines = load_table(spark, base, "key_lines")
    got = keyed_feed.SLIDING_KEY_COUNT.run_stream(spark, base, scratch, batch_rows=-(-lines.count() // 10))
    assert spark.read.parquet(f"{scratch}/out").select("batch_id").distinct().count() >= 10
    assert_same(got, keyed_feed.SLIDING_KEY_COUNT.batch(lines).toPandas())


def test_attribution_with_ties_and_a_busy_ad(spark):
    serves = [(9, 10, 5, "later id"), (9, 10, 4, "first id"), (9, 30, 6, "next"), (8, 1, 7, "other ad")]
    clicks = [(i, 1, 9, t) for i, t in enumerate([9, 10, 29, 30, 31] * 40)] + [(500, 1, 7, 50)]
    got = attribution.attributed(
        spark.createDataFrame(clicks, "msg_id bigint, user_id int, ad_id bigint, emit_time bigint"),
        spark.createDataFrame([(*s, "t") for s in serves],
                              "ad_id bigint, emit_time bigint, msg_id bigint, ad_name string, ad_type string"))
    expected = {i: max(((t0, -m, n) for ad0, t0, m, n in serves if ad0 == ad and t0 <= t), default=None)
                for i, _, ad, t in clicks}
    assert {r["click_msg_id"]: (r["ad_name"], r["lag_ms"]) for r in got.collect()} == {
        i: (expected[i][2], t - expected[i][0]) if expected[i] else (None, None) for i, _, _, t in clicks}


def test_peak_at_the_start_of_an_hour(spark):
    minute = 60_000
    clicks = spark.createDataFrame([(1, 1, 50 * minute), (2, 2, 55 * minute), (3, 2, 85 * minute), (4, 3, 200 * minute)],
                                   "msg_id bigint, user_id int, emit_time bigint")
    changes = activity.level_changes(clicks, "user_id", "emit_time", "msg_id", 30 * minute)
    assert sorted(map(tuple, activity.peaks(changes, 60 * minute).collect())) == [
        (0, 2, 55 * minute), (60 * minute, 2, 60 * minute), (180 * minute, 1, 200 * minute)]


def test_messages_are_accepted_recovered_or_quarantined(spark, topic, scratch):
    # Made up: padding, written times, dates that don't exist, and lines beyond repair.
    lines = topic(["7,a,9,1000", " 7\t,b,9,1000", "7,c-d,9,1000", "7,e,9,2026-02-28 23:59:59", "7,f,9,2026-02-30 00:00:00",
                   "7,g,9,2026-02-28 24:00:00", "-7,h,9,1000", "7,i,9", None, "", "7,j,9,2026-02-28 23:59:60"])
    got = {r["msg_id"]: (r["username"], r["emit_text"]) for r in recovery.recover_clicks(lines, scratch).collect()}
    assert got == {1: ("b", "1970-01-01 00:00:01"), 2: ("c-d", "1970-01-01 00:00:01"), 3: ("e", "2026-02-28 23:59:59")}
    left = recovery.still_quarantined(spark, scratch)
    assert {r["msg_id"]: r["line"] for r in left.collect()} == {
        r["msg_id"]: r["line"] for r in lines.collect() if r["msg_id"] not in (0, 1, 2, 3)}


def test_estimated_reach_is_close_to_exact_counts(spark, data_root):
    exact = duck(data_root / "sf0.01", """
        WITH hours AS (SELECT DISTINCT ad_id, ts_ms // 3600000 AS h, user_id FROM ad_engagement),
        rows AS (SELECT DISTINCT ad_id, h FROM hours)
        SELECT r.ad_id, epoch_ms(r.h * 3600000) AS hour_start, count(DISTINCT CASE WHEN u.h = r.h THEN user_id END) AS users_hour,
               count(DISTINCT user_id) AS users_day
        FROM rows r JOIN hours u ON u.ad_id = r.ad_id AND u.h BETWEEN r.h - 23 AND r.h GROUP BY ALL""")
    got = reach.ad_reach_trailing_day(spark, str(data_root / "sf0.01")).toPandas()
    both = got.merge(exact, on=["ad_id", "hour_start"], suffixes=("", "_exact"))
    assert len(both) == len(got) == len(exact)
    for c in ("users_hour", "users_day"):
        assert ((both[c] - both[f"{c}_exact"]).abs() <= 0.1 * both[f"{c}_exact"]).all()
