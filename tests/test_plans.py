"""Physical plans: pruned scans, pushed filters, no nested-loop or cartesian joins."""

import pytest

from tributary.plans import ads, engagement, keyed_feed
from tributary.sources.tables import load_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("job", [
    lambda s, b: ads.window_join(ads.clicks(s, b), ads.serves(s, b)),
    lambda s, b: ads.interval_join(ads.clicks(s, b), ads.serves(s, b)),
    lambda s, b: ads.ad_ctr_per_window(s, b),
    lambda s, b: ads.user_click_sessions(s, b),
])
def test_joins_are_equi_joins(spark, base, job):
    p = plan(job(spark, base))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_topic_scans_read_only_needed_columns(spark, base):
    p = plan(ads.window_join(ads.clicks(spark, base), ads.serves(spark, base)))
    assert "ReadSchema: struct<msg_id:bigint,line:string>" in p
    assert "topic_partition" not in p


def test_engagement_scan_is_pruned(spark, base):
    p = plan(engagement.audience_per_ad_type(spark, base))
    assert "ReadSchema: struct<user_id:int,ad_type:string,click_times:bigint>" in p


def test_window_counts_aggregate_partially_before_the_shuffle(spark, base, topic):
    lines = load_table(spark, base, "key_lines").repartition(4)  # several ranges
    p = plan(keyed_feed.SLIDING_KEY_COUNT.batch(lines))
    assert p.count("HashAggregate") >= 2
    assert "BroadcastExchange" in p  # only the per-range totals of the scan are broadcast
    single = plan(keyed_feed.SLIDING_KEY_COUNT.batch(load_table(spark, base, "key_lines").coalesce(1)))
    assert "BroadcastExchange" not in single  # one range needs no carried totals
