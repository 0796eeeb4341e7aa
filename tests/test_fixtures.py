"""Small hand-built inputs with answers worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from tributary.plans import ads, engagement, grid, keyed_feed, profiles, readings
from tributary.sources.tables import load_table
from tributary.sources.topics import KEYED, parse_lines

T0 = 1569486060000  # 2019-09-26 08:21:00 UTC, the sample feed's first event
KEYED_LINES = [f"a,{T0 + s * 1000},1" for s in (0, 3, 4, 6, 9)]


def ms(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def by_window(rows, value):
    return {(r["key"], ms(r["window_start"]) - T0): r[value] for r in rows}


def test_sliding_count(topic):
    rows = keyed_feed.SLIDING_KEY_COUNT.batch(topic(KEYED_LINES)).collect()
    assert by_window(rows, "n") == {("a", -5000): 3, ("a", 0): 5, ("a", 5000): 2}


def test_offset_tumbling_count(topic):
    rows = keyed_feed.TUMBLING_OFFSET_COUNT_LATE.batch(topic(KEYED_LINES)).collect()
    assert by_window(rows, "n") == {("a", -5000): 3, ("a", 5000): 2}


def test_tumbling_sum(topic):
    rows = keyed_feed.TUMBLING_PARSED_SUM.batch(topic(KEYED_LINES)).collect()
    assert by_window(rows, "total") == {("a", 0): 5}


def test_truncated_average(topic):
    rows = keyed_feed.SLIDING_TRUNCATED_AVERAGE.batch(topic(KEYED_LINES)).collect()
    assert sorted(r["avg_ms"] for r in rows) == [1569486062333.0, 1569486064400.0, 1569486067500.0]


def test_word_count_keeps_inner_empty_tokens(topic):
    counts = {r["word"]: r["count"] for r in keyed_feed.word_counts(topic(KEYED_LINES)).collect()}
    assert counts["a"] == 5 and counts["1"] == 5 and counts[str(T0)] == 1
    odd = {r["word"]: r["count"] for r in keyed_feed.word_counts(topic(["a,,b,,", ",,", None, ""])).collect()}
    assert odd == {"a": 1, "": 1, "b": 1}
    no_empty = keyed_feed.word_counts(topic(["a,,b,,", ",,"]), keep_empty=False).collect()
    assert {r["word"] for r in no_empty} == {"a", "b"}


def test_parsing_rejects(topic):
    lines = ["", None, "a-b,1,1", "a,1,-1", "a,x,1", "a,1", "a, 1,1", "a,1\r,1", "a,1\n,1",
             "a,99999999999999999999,1", "a,1,2,extra", "a,1,2,"]
    got = parse_lines(topic(lines), KEYED, keep_invalid=True).select("line", "reject_reason").collect()
    valid = [r["line"] for r in got if r["reject_reason"] is None]
    assert valid == ["a,1,2,extra", "a,1,2,"]
    reasons = {r["line"]: r["reject_reason"] for r in got}
    assert reasons["a-b,1,1"] == "marker" and reasons["a,1"] == "too_few_fields"
    assert reasons["a,x,1"] == "bad_number" and reasons[""] == "empty"


def test_lateness_classes_and_firings(topic):
    lines = [f"k,{T0 + s * 1000}" for s in (0, 10, 3, 15, 4)]
    rows = keyed_feed.offset_window_rows(topic(lines)).orderBy("msg_id").collect()
    assert [r["class"] for r in rows] == ["on_time", "on_time", "late", "on_time", "dropped"]
    counts = keyed_feed.TUMBLING_OFFSET_COUNT_LATE.batch(topic(lines)).collect()
    assert by_window(counts, "n") == {("k", -5000): 2, ("k", 5000): 1, ("k", 15000): 1}
    firings = keyed_feed.LATE_WINDOW_FIRINGS.batch(topic(lines)).collect()
    log = sorted((ms(r["window_start"]) - T0, r["firing_no"], r["n"], r["is_late"]) for r in firings)
    assert log == [(-5000, 1, 1, False), (-5000, 2, 2, True), (5000, 1, 1, False), (15000, 1, 1, False)]


def test_late_only_window_fires_once_per_late_row(topic):
    # the window [-5, 5) gets no on-time row: both its rows arrive late
    lines = [f"k,{T0 + s * 1000}" for s in (10, 3, 4)]
    firings = keyed_feed.LATE_WINDOW_FIRINGS.batch(topic(lines)).collect()
    log = sorted((ms(r["window_start"]) - T0, r["firing_no"], r["n"], r["is_late"]) for r in firings)
    assert log == [(-5000, 1, 1, True), (-5000, 2, 2, True), (5000, 1, 1, False)]


def test_replay_flush_sums(topic):
    rows = keyed_feed.REPLAY_TUMBLING_SUM_FLUSH.batch(topic(["a,1,1", "b,1,1", "b,3,1"])).collect()
    assert {(r["key"], ms(r["window_start"])): r["total"] for r in rows} == {("a", 0): 1, ("b", 0): 2}


CLICKS = ["1,foo,1,1569486060000", "2,bar,2,1569486063000", "3,dag,3,1569486064000",
          "2,cdg,4,1569486066000", "4,jog,2,1569486069000"]
SERVES = ["1,NBA,sport,1569486060000", "2,DayUp,entertainment,569486063000",
          "3,ECUP,sport,1569486064000", "2,Qcamp,entertainment,1569486066000",
          "4,ACUP,sport,1569486069000"]


def _clicks(topic, lines=CLICKS):
    return parse_lines(topic(lines), ads.CLICKS)


def _serves(topic, lines=SERVES):
    return parse_lines(topic(lines, start_id=100), ads.ADS)


def test_window_join(topic):
    pairs = ads.window_join(_clicks(topic), _serves(topic)).collect()
    assert sorted((r["username"], r["ad_name"], r["ad_type"]) for r in pairs) == sorted([
        ("foo", "NBA", "sport"), ("bar", "Qcamp", "entertainment"), ("jog", "Qcamp", "entertainment"),
        ("dag", "ECUP", "sport"), ("cdg", "ACUP", "sport")])
    fixed = [s.replace("569486063000", "1569486063000") if "DayUp" in s else s for s in SERVES]
    pairs = ads.window_join(_clicks(topic), _serves(topic, fixed)).collect()
    assert sorted(r["ad_name"] for r in pairs if r["ad_name"] == "DayUp") == ["DayUp", "DayUp"]


def test_interval_join_bounds(topic):
    clicks = _clicks(topic, ["1,u,7,20000", "2,v,7,30000"])
    serves = _serves(topic, ["7,n,t,10000", "7,n,t,20000", "7,n,t,20001", "7,n,t,9999"])
    got = sorted((r["click_msg_id"], r["lag_ms"]) for r in ads.interval_join(clicks, serves).collect())
    assert got == [(0, 0), (0, 10000), (1, 9999), (1, 10000)]


def test_ctr_and_frequent_clickers(topic):
    clicks = _clicks(topic, ["1,u,7,1000", "1,u,7,2000", "1,u,7,3000", "2,v,8,1000"])
    serves = _serves(topic, ["7,n,t,500", "7,n,t,600"])
    ctr = {r["ad_id"]: (r["serves"], r["clicks"], r["ctr"]) for r in ads.ctr_per_window(clicks, serves).collect()}
    assert ctr == {7: (2, 3, 1.5), 8: (0, 1, None)}
    frequent = ads.frequent_clickers(clicks).collect()
    assert [(r["user_id"], r["clicks"]) for r in frequent] == [(1, 3)]


def test_sessions_split_at_exactly_the_gap(topic):
    gap = 30 * 60 * 1000
    times = [0, gap - 1, 2 * gap - 2, 4 * gap - 2, 4 * gap - 2]
    clicks = _clicks(topic, [f"5,u,1,{t}" for t in times] + [f"6,w,1,{t}" for t in (0, gap)])
    s = ads.sessions(clicks, "user_id", "emit_time", "msg_id")
    got = sorted((r["user_id"], r["start_ms"], r["last_ms"], r["events"]) for r in s.collect())
    assert got == [(5, 0, 2 * gap - 2, 3), (5, 4 * gap - 2, 4 * gap - 2, 2), (6, 0, 0, 1), (6, gap, gap, 1)]


def test_click_records_round_trip(topic):
    rec = ads.click_records(_clicks(topic, ["007,Ann ,0012,0001569486060000", "1,b,2,3,x"])).collect()
    assert [(r["key"], r["value"]) for r in rec] == [("12", "7,Ann ,12,1569486060000"), ("2", "1,b,2,3")]


def test_pattern_matches(topic):
    lines = ["a,1000,1", "b,2000,3", "ca,3000,1", "x,4000,9", "ab,5000,1", "ba,6000,1", "aa,7000,1",
             "da,8000,1"]
    all_ = keyed_feed.KEY_PATTERN_MATCHES.batch(topic(lines)).collect()
    assert sorted((r["k"], r["id"], r["time"], r["count"]) for r in all_) == [
        (2, "a", 1000, 1), (3, "a", 1000, 1), (4, "a", 1000, 1)]
    ends = {r["k"]: r["end_msg_id"] for r in all_}
    assert ends == {2: 4, 3: 5, 4: 6}
    longest = keyed_feed.KEY_PATTERN_LONGEST.batch(topic(lines)).collect()
    assert [(r["k"], r["end_msg_id"]) for r in longest] == [(4, 6)]
    weak = [line.replace("b,2000,3", "b,2000,2") for line in lines]
    assert keyed_feed.KEY_PATTERN_MATCHES.batch(topic(weak)).count() == 0


def test_pattern_fields_are_trimmed(topic):
    lines = [" a ,1000,1", "b,\t2000,3\r", "xa,3000,1", "ya,4000,1"]
    got = keyed_feed.KEY_PATTERN_MATCHES.batch(topic(lines)).collect()
    assert [(r["id"], r["k"]) for r in got] == [("a", 2)]


def test_engagement(spark):
    rows = [(1, "foo", 1, "NBA", "sport", 10, T0), (2, "bar", 2, "The last stand", "movie", 100, T0),
            (3, "dag", 3, "Climbing", "adventurous Sport", 3, T0), (2, "cdg", 4, "voting", "polictic", 50, T0),
            (4, "jog", 2, "Navy in far sea", "military", 20, T0)]
    df = spark.createDataFrame(rows, "user_id int, username string, ad_id int, ad_name string, "
                                     "ad_type string, click_times bigint, ts_ms bigint")
    assert engagement.totals(df).first().asDict() == {"rows": 5, "clicks": 183, "users": 4}
    per_type = engagement.audience(df, "ad_type").collect()
    assert len(per_type) == 5 and all(r["users"] == 1 and r["rows"] == 1 for r in per_type)
    odd = df.union(spark.createDataFrame([(9, None, 9, "x", None, None, T0)] * 2, df.schema))
    by = {r["ad_type"]: (r["rows"], r["clicks"], r["users"]) for r in engagement.audience(odd, "ad_type").collect()}
    assert by[None] == (2, 0, 1)


def test_grid_min_row_and_extremes(spark):
    lines = ["c0,c1,c2,c3,c4,c5", "3,9,0,0,0,0", "1,2,3,4,5,6", "", "1,2,3", "1,2,3,4,5,6,7",
             "0,1,2,3,4,5.5", "0,n/a,1,1,1,1", " 0,1,1,1,1,1", "0,3000000000,1,1,1,1", "c0,c1,c2,c3,c4,c5",
             "1,2,3,4,5,-7"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    assert grid.min_row(df).first().asDict() == {"c0": 1, "c1": 2, "c2": 3, "c3": 4, "c4": 5, "c5": -7}
    ext = grid.column_extremes(df).first().asDict()
    assert ext == {"min_c0": 1, "max_c1": 9, "valid_rows": 3, "rejected_rows": 7}


def test_profile_sums_and_changelog(spark):
    rows = [(0, 192, "foo", 34, "M"), (1, 152, "fun", 43, "F"), (2, 123, "fun", 23, "M"),
            (3, 184, "fun", 73, "F"), (4, 135, "fun", 13, "M")]
    df = spark.createDataFrame(rows, "seq bigint, id bigint, name string, age bigint, sex string")
    got = sorted(tuple(r) for r in profiles.age_sum_sql(spark, df).collect())
    assert got == [(123, 23), (135, 13), (152, 43), (184, 73)]
    more = df.union(spark.createDataFrame(
        [(5, 152, "x", 7, "F"), (6, 152, "y", 0, "F"), (7, 152, "z", 5, "M"), (8, 7, "n", None, None),
         (9, 7, "n", None, None), (10, 7, "n", 4, None)], df.schema))
    log = sorted(tuple(r) for r in profiles.changelog(more).collect())
    assert [e for e in log if e[0] >= 5] == [
        (5, 1, False, 152, 43), (5, 2, True, 152, 50), (7, 1, True, 152, 5),
        (8, 1, True, 7, None), (10, 1, False, 7, None), (10, 2, True, 7, 4)]
    assert len([e for e in log if e[0] < 5]) == 4


def test_running_minimum(spark):
    rows = [(0, 2, 21), (1, 4, 1), (2, 5, 4), (3, 2, 30), (4, 2, -3), (5, 2, 8), (6, 9, None), (7, 9, 5)]
    df = spark.createDataFrame(rows, "seq bigint, key int, value bigint")
    got = [r["running_min"] for r in readings.running_min(df).orderBy("seq").collect()]
    assert got == [21, 1, 4, 21, -3, -3, None, 5]
    zero = [r["state_min"] for r in readings.running_min(df, initial=0, out="state_min").orderBy("seq").collect()]
    assert zero == [0, 0, 0, 0, -3, -3, 0, 0]


def test_arrival_window_counts(topic):
    # lines arrive one second apart from 2026-05-04 00:00:00
    lines = ["a,b,a", "", None, "a,,A", " a\r"]
    start = dt.datetime(2026, 5, 4)

    def offset(r):
        return int((r["window_start"] - start).total_seconds())

    per_window = {}
    for r in keyed_feed.arrival_token_counts(topic(lines)).collect():
        per_window.setdefault(offset(r), {})[r["token"]] = r["n"]
    assert per_window == {-5: {"a": 3, "b": 1, "A": 1, " a\r": 1}, 0: {"a": 3, "b": 1, "A": 1, " a\r": 1}}
    firsts = keyed_feed.arrival_first_field_counts(topic(lines)).collect()
    assert sorted((r["key"], r["n"]) for r in firsts if offset(r) == 0) == [("", 1), (" a\r", 1), ("a", 2)]


def test_stream_reads_a_table_folder_in_place(spark, topic, scratch):
    lines = KEYED_LINES + ["b,1569486061000,1", "bad", "a-1,1,1"]
    topic(lines).repartition(3).write.parquet(f"{scratch}/tables/key_lines.parquet")
    streamed = keyed_feed.SLIDING_KEY_COUNT.run_stream(spark, f"{scratch}/tables", root=f"{scratch}/run")
    batch = keyed_feed.SLIDING_KEY_COUNT.batch(topic(lines))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_whole_line_check_agrees_with_field_checks(spark, data_root, topic):
    from tributary.sources import topics as tp

    edge_lines = ["2147483647,u,9223372036854775807,1", "2147483648,u,1,1", "1,u,9223372036854775808,1",
                  "0002147483647,u,00009223372036854775807,1", "1,u,1,1\n", "1,u,1,1,\n,", "1,u,1",
                  " 1 ,\t1000\t,\r3\r", "a,1", "a,1 ,1", "a,,1"]
    frames = [topic(edge_lines)] + [load_table(spark, str(data_root / "odd"), t)
                                    for t in ("click_log", "ad_log", "key_lines")]
    for layout in (tp.CLICKS, tp.ADS, tp.KEYED, tp.KEYED_TIME, tp.KEYED_TIME_TRIMMED, tp.PATTERN_EVENTS):
        for frame in frames:
            both = frame.select(tp.is_valid("line", layout).alias("one"),
                                tp.reject_reason("line", layout).isNull().alias("fields"))
            assert both.where(F.col("one") != F.col("fields")).count() == 0, layout
