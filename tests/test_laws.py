"""Invariants that tie jobs to each other and to their inputs."""

import pytest
from pyspark.sql import functions as F

from tributary.plans import ads, engagement, grid, keyed_feed, readings
from tributary.sources.tables import load_table
from tributary.sources.topics import CLICKS, parse_lines


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return str(data_root / request.param)


def test_classes_add_up_to_lateness_aware_counts(spark, base):
    lines = load_table(spark, base, "key_lines")
    rows = keyed_feed.offset_window_rows(lines)
    kept = (rows.where(F.col("class") != "dropped")
            .groupBy("key", "window_start").agg(F.count(F.lit(1)).alias("n")))
    counts = keyed_feed.TUMBLING_OFFSET_COUNT_LATE.batch(lines).select("key", "window_start", "n")
    assert kept.exceptAll(counts).count() == 0 and counts.exceptAll(kept).count() == 0
    last = (keyed_feed.window_firings(rows).groupBy("key", "window_start")
            .agg(F.max("n").alias("n")))
    assert last.exceptAll(counts).count() == 0


def test_session_clicks_sum_to_valid_clicks(spark, base):
    total = ads.user_click_sessions(spark, base).agg(F.sum("clicks")).first()[0]
    assert total == ads.clicks(spark, base).count()


def test_audiences_sum_to_totals(spark, base):
    t = engagement.engagement_totals(spark, base).first()
    for by in (engagement.audience_per_ad_type, engagement.audience_per_ad_name):
        s = by(spark, base).agg(F.sum("rows"), F.sum("clicks")).first()
        assert (s[0], s[1]) == (t["rows"], t["clicks"])


def test_grid_lines_are_valid_rejected_or_header(spark, base):
    lines = grid.grid_lines(spark, base)
    kinds = {r["kind"]: r["count"] for r in grid.classify(lines).groupBy("kind").count().collect()}
    assert sum(kinds.values()) == lines.count()
    ext = grid.column_extremes(lines).first()
    assert ext["valid_rows"] == kinds.get("valid", 0)
    assert ext["rejected_rows"] == kinds.get("rejected", 0)


def test_clicks_parse_back_from_published_records(spark, base, topic):
    records = ads.click_records(ads.clicks(spark, base))
    back = parse_lines(records.withColumnRenamed("value", "line"), CLICKS)
    assert back.count() == records.count()
    original = ads.clicks(spark, base).select("msg_id", "user_id", "username", "ad_id", "emit_time")
    assert back.select("msg_id", "user_id", "username", "ad_id", "emit_time").exceptAll(original).count() == 0


def test_running_minimum_never_rises(spark, base):
    from tributary.operators.scan import Running, running_by

    rm = readings.running_min(readings.readings(spark, base))
    prev = running_by(rm.withColumnRenamed("running_min", "m"), ["key"], ["seq"],
                      [Running("prev_min", "min", "m", inclusive=False)])
    assert prev.where(F.col("m") > F.col("prev_min")).count() == 0
