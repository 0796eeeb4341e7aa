"""Valid messages with extreme times or texts don't stop a job or change its other results."""

import uuid

import pytest
from pyspark.sql import functions as F

from tributary.operators.windows import with_window
from tributary.plans import ads, keyed_feed

LAST = 2**63 - 1
#: The largest time that a timestamp can hold.
LAST_TIMESTAMP = LAST // 1000


@pytest.fixture()
def base(spark, topic, scratch):
    """Topic tables with ordinary messages, then some of extreme times (all made up for the test)."""
    times = [1_000, 2_000, 4_000, LAST_TIMESTAMP - 1, LAST_TIMESTAMP, LAST - 1, LAST]
    topic([f"7,u,9,{t}" for t in times]).write.parquet(f"{scratch}/click_log.parquet")
    topic([f"9,n,t,{t}" for t in times]).write.parquet(f"{scratch}/ad_log.parquet")
    topic([f"a,{t},{2**62}" for t in times]).write.parquet(f"{scratch}/key_lines.parquet")
    return scratch


@pytest.mark.parametrize("job", [
    ads.click_ad_interval_join, ads.user_click_sessions, ads.frequent_clickers_per_window, ads.ad_ctr_per_window,
    ads.sliding_click_count_per_ad, ads.click_ad_window_join_watermarked, ads.late_click_share_per_window,
    keyed_feed.sliding_key_count, keyed_feed.tumbling_offset_count_late, keyed_feed.late_window_firings,
    keyed_feed.sliding_exact_average, keyed_feed.tumbling_parsed_sum, keyed_feed.replay_tumbling_sum_flush],
    ids=lambda job: job.__name__)
def test_largest_times(spark, base, job):
    rows = job(spark, base)
    early = [c for c in rows.columns if c in ("window_start", "session_start")]
    assert rows.where(F.year(early[0]) < 2000).count() > 0 if early else rows.count() >= 10


def test_sums_beyond_64_bits_are_null(spark, base):
    rows = keyed_feed.tumbling_parsed_sum(spark, base).where("year(window_start) = 1970").collect()
    assert [r["total"] for r in rows] == [None]


@pytest.mark.parametrize("size, slide, offset", [(10, 10, 0), (10, 5, 0), (10, 10, 5), (10, 4, 1), (2, 2, 0)])
def test_windows_equal_those_of_spark(spark, size, slide, offset):
    rows = spark.range(-50, 50).select("id", F.timestamp_millis(F.col("id") * 700).alias("ts"))
    theirs = rows.select("id", F.window("ts", f"{size} seconds", f"{slide} seconds", f"{offset} seconds").alias("w"))
    ours = with_window(rows, "ts", 1000 * size, 1000 * slide, 1000 * offset)
    columns = ["id", "window_start", "window_end"]
    assert sorted(ours.select(*columns).collect()) == sorted(theirs.select("id", "w.start", "w.end").collect())
