"""Streams stopped and resumed give the same rows as one batch run."""

import pyspark.sql.functions as F
import pytest

from oracle import assert_same
from tributary.plans import keyed_feed, topics
from tributary.sources.tables import load_table
from tributary.streaming.stateful import (changelog_rows, running_min_rows, start_running_min,
                                          start_sum_changelog)
from tributary.streaming.topic import deliver, replayed_topic


def _halves(df, order="arrival_ts"):
    """Two deliveries: everything before the median of ``order``, then the rest."""
    key = F.unix_micros(order) if order == "arrival_ts" else F.col(order)
    bound = df.select(F.percentile_approx(key, 0.5, 10000)).first()[0]
    return df.where(key < bound), df.where(key >= bound)


@pytest.mark.parametrize("job", [keyed_feed.SLIDING_KEY_COUNT, keyed_feed.LATE_WINDOW_FIRINGS,
                                 keyed_feed.SLIDING_TRUNCATED_AVERAGE, keyed_feed.KEY_PATTERN_MATCHES],
                         ids=lambda j: j.name)
def test_event_time_stream_resumes_exactly(spark, data_root, scratch, job):
    lines = load_table(spark, str(data_root / "sf0.01"), "key_lines")
    first, second = _halves(lines)
    for part in (first, second):
        deliver(part, f"{scratch}/topic")
        job.start(replayed_topic(spark, f"{scratch}/topic"), scratch).awaitTermination()
    assert job.result(spark, scratch).count() > 0
    assert_same(job.result(spark, scratch), job.batch(lines).toPandas())


def test_ingest_is_exactly_once_across_restarts(spark, data_root, scratch):
    base = str(data_root / "odd")
    lines = load_table(spark, base, "click_log")
    first, second = _halves(lines)
    topics_root = f"{scratch}/ingest"
    from tributary.streaming.ingest import ingested_rows, quarantined, start_ingest

    layout, columns = topics._ingest_columns("click_log")
    for part in (first, second):
        deliver(part, f"{topics_root}/topic")
        start_ingest(replayed_topic(spark, f"{topics_root}/topic"), layout, columns,
                     f"{topics_root}/rows", f"{topics_root}/quarantine", f"{topics_root}/_cp").awaitTermination()
    rows = ingested_rows(spark, f"{topics_root}/rows")
    bad = quarantined(spark, f"{topics_root}/quarantine")
    ids = rows.select("msg_id").union(bad.select("msg_id"))
    assert ids.count() == lines.count() == ids.distinct().count()
    assert bad.where(F.col("line").isNull()).count() == lines.where(F.col("line").isNull()).count()


def test_running_min_state_survives_restart(spark, data_root, scratch):
    table = load_table(spark, str(data_root / "odd"), "keyed_values")
    first, second = _halves(table, "seq")
    for part in (first, second):
        deliver(part, f"{scratch}/src", order_by=("seq",))
        stream = spark.readStream.schema(table.schema).parquet(f"{scratch}/src")
        start_running_min(stream, scratch).awaitTermination()
    from tributary.plans.readings import running_min

    assert_same(running_min_rows(spark, scratch), running_min(table).toPandas())


def test_changelog_stream_survives_restart_and_nets_to_sums(spark, data_root, scratch):
    table = load_table(spark, str(data_root / "odd"), "profile_updates")
    first, second = _halves(table, "seq")
    for part in (first, second):
        deliver(part, f"{scratch}/src", order_by=("seq",))
        stream = spark.readStream.schema(table.schema).parquet(f"{scratch}/src").where("id < 192")
        start_sum_changelog(stream, scratch, ["sex", "id"], "seq", "age", ["id"], "age_sum").awaitTermination()
    from tributary.plans.profiles import changelog

    log = changelog_rows(spark, scratch)
    assert_same(log, changelog(table).toPandas())
    net = (log.groupBy("id").agg(F.sum(F.when(F.col("is_add"), F.col("age_sum"))
                                       .otherwise(-F.col("age_sum"))).alias("s")))
    sums = table.where("id < 192").groupBy("id").agg(F.sum("age").alias("s"))
    assert sorted(net.na.fill(0).collect()) == sorted(sums.na.fill(0).collect())


def test_batch_outputs_read_once_per_batch(spark, scratch):
    from tributary.streaming.sink import append_batch, read_batches

    rows = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    append_batch(rows, f"{scratch}/out", 0)
    append_batch(rows, f"{scratch}/out", 0)  # the same batch written again after a restart
    append_batch(rows.where("k = 1"), f"{scratch}/out", 1)
    # an attempt that wrote rows but died before committing
    rows.withColumn("batch_id", F.lit(2).cast("bigint")).withColumn("attempt", F.lit("lost")) \
        .write.mode("append").parquet(f"{scratch}/out")
    got = sorted(tuple(r) for r in read_batches(spark, f"{scratch}/out").select("batch_id", "k").collect())
    assert got == [(0, 1), (0, 2), (1, 1)]
    assert read_batches(spark, f"{scratch}/out", before_batch=1).count() == 2


def test_watermarked_join_stream_resumes_exactly(spark, data_root, scratch):
    from tributary.plans import ads

    base = str(data_root / "sf0.01")
    clicks, serves = load_table(spark, base, "click_log"), load_table(spark, base, "ad_log")
    key = F.unix_micros("arrival_ts")
    bound = clicks.select(F.percentile_approx(key, 0.5, 10000)).first()[0]
    for part in (key < bound, key >= bound):
        deliver(clicks.where(part), f"{scratch}/clicks")
        deliver(serves.where(part), f"{scratch}/ads")
        ads.start_watermarked_join(replayed_topic(spark, f"{scratch}/clicks"),
                                   replayed_topic(spark, f"{scratch}/ads"), scratch).awaitTermination()
    want = ads.watermarked_window_join(ads.clicks(spark, base), ads.serves(spark, base))
    got = ads.watermarked_join_result(spark, scratch)
    assert got.count() > 0
    assert_same(got, want.toPandas())
