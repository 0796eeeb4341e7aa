"""Files, CSV, Kafka record mapping, user-defined aggregates."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.aggregates import aggregate_by, reduce_by
from tributary.functions.time import format_millis, normalize_times
from tributary.plans import grid
from tributary.sources import files
from tributary.streaming.topic import from_kafka_records


def test_text_and_csv_round_trip(spark, scratch):
    rows = spark.createDataFrame([(3, 9, 0, 0, 0, 0), (1, 2, 3, 4, 5, 6)],
                                 ", ".join(f"c{i} int" for i in range(6)))
    files.write_csv(rows, f"{scratch}/csv")
    schema = T.StructType([T.StructField(f"c{i}", T.IntegerType()) for i in range(6)])
    back = files.read_csv(spark, f"{scratch}/csv", schema)
    assert sorted(tuple(r) for r in back.collect()) == [(1, 2, 3, 4, 5, 6), (3, 9, 0, 0, 0, 0)]
    lines = files.read_lines(spark, f"{scratch}/csv")
    assert lines.where(F.col("line") == "c0,c1,c2,c3,c4,c5").count() >= 1


def test_export_lines_are_numbered_in_file_order(spark, scratch):
    text = ["c0,c1,c2,c3,c4,c5", "5,1,1,1,1,1", "bad", "2,7,1,1,1,1"]
    spark.createDataFrame([(t,) for t in text], "value string").coalesce(1) \
        .write.text(f"{scratch}/export")
    lines = grid.read_export_lines(spark, f"{scratch}/export")
    assert [tuple(r) for r in lines.orderBy("line_no").collect()] == list(enumerate(text))
    assert grid.min_row(lines).first()["c0"] == 2


def test_kafka_records_map_to_topic_shape(spark):
    ts = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([(b"k", b"1,u,2,3", "clicks", 3, 41, ts)],
                                "key binary, value binary, topic string, partition int, offset long, "
                                "timestamp timestamp")
    row = from_kafka_records(raw).first()
    assert (row["msg_id"], row["topic_partition"], row["line"]) == (3 * 10**12 + 41, 3, "1,u,2,3")


def test_user_defined_aggregates_match_built_ins(spark):
    rows = [(k, v) for k in ("a", "b", None) for v in range(1, 40)] + [("a", None)] * 3
    df = spark.createDataFrame(rows, "k string, v long").repartition(5)
    mean = aggregate_by(df, ["k"], ["v"], lambda: (0, 0),
                        lambda acc, r: acc if r[0] is None or r[0] != r[0] else (acc[0] + r[0], acc[1] + 1),
                        lambda a, b: (a[0] + b[0], a[1] + b[1]),
                        lambda acc: acc[0] // acc[1] if acc[1] else None, T.LongType())
    expected = df.groupBy("k").agg(F.expr("sum(v) div count(v)").alias("result"))
    assert sorted(map(tuple, mean.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    biggest = reduce_by(df.where(F.col("v").isNotNull()), ["k"], "v", max, T.LongType())
    assert {r["k"]: r["result"] for r in biggest.collect()} == {"a": 39, "b": 39, None: 39}


def test_time_helpers(spark):
    df = spark.createDataFrame([(1569486060000, 1569486060)], "ms long, s long")
    row = normalize_times(df, millis=["ms"], seconds=["s"]).first()
    assert row["ms"] == row["s"]
    text = df.select(format_millis("ms").alias("t")).first()["t"]
    assert text == "2019-09-26 08:21:00"


def test_valid_line_and_window_aggregate(spark, topic):
    from tributary.functions.text import valid_line
    from tributary.operators.windows import window_aggregate

    lines = topic(["a,1", "", None, "a-b,1", "b,2"])
    assert [r["line"] for r in lines.where(valid_line("line")).orderBy("msg_id").collect()] == ["a,1", "b,2"]
    counts = window_aggregate(lines, [], "arrival_ts", 10_000, [F.count(F.lit(1)).alias("n")], 5_000)
    assert sorted(r["n"] for r in counts.collect()) == [5, 5]


def test_kafka_decode(spark):
    from tributary.sources.messages import decode

    ts = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([(b"12", b"7,u,12,1", "t", 0, 5, ts)],
                                "key binary, value binary, topic string, partition int, offset long, "
                                "timestamp timestamp")
    row = decode(raw).first()
    assert (row["key"], row["value"], row["offset"]) == ("12", "7,u,12,1", 5)


def test_line_stream_from_files(spark, scratch):
    spark.createDataFrame([("x,1",), ("y,2",)], "value string").write.text(f"{scratch}/in")
    q = (files.read_lines_stream(spark, f"{scratch}/in").writeStream.format("parquet")
         .option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start(f"{scratch}/out"))
    q.awaitTermination()
    assert sorted(r["line"] for r in spark.read.parquet(f"{scratch}/out").collect()) == ["x,1", "y,2"]
    files.print_rows(spark.read.parquet(f"{scratch}/out"))
