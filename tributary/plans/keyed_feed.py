"""Jobs over the keyed line feed (``key,ts_ms,count`` messages).

Each job comes in two layers: a DataFrame function that works on any batch
of feed messages (a whole table, or one micro-batch of a stream with the
largest event time carried in from earlier batches), and a ``(spark,
base_dir)`` entry that reads the ``key_lines`` table.

Event-time jobs share one rule: a message sees the watermark ``wm`` = the
largest event time among messages that arrived before it (arrival order is
``arrival_ts`` then ``msg_id``) minus the delay, and counts for a window
unless ``wm >= window_end - 1 ms`` (plus any allowed lateness).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions import text as T
from tributary.operators.patterns import match_pattern
from tributary.operators.scan import Running, running_by
from tributary.plans.feeds import EventTimeJob
from tributary.session import work_dir
from tributary.streaming.sink import append_batch, read_batches
from tributary.streaming.topic import FILES_PER_BATCH, table_stream
from tributary.operators.watermark import counts_in_window, lateness_class, with_watermark_before
from tributary.operators.windows import with_window
from tributary.sources.tables import load_table
from tributary.sources.topics import (KEYED, KEYED_TIME, KEYED_TIME_TRIMMED, PATTERN_EVENTS, Layout,
                                      parse_lines)

SECOND = 1000
WINDOW_COLUMNS = ["key", "window_start", "window_end"]


def key_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "key_lines")


def watermarked_events(lines: DataFrame, layout: Layout, delay_ms: int,
                       carried_max: int | None = None) -> DataFrame:
    """Valid feed events with their event timestamp ``ts`` and watermark ``wm``."""
    wanted = ["msg_id", "arrival_ts"] + [f.name for f in layout.fields]
    events = parse_lines(lines, layout).select(*wanted)
    events = with_watermark_before(events, "t", delay_ms, carried_max=carried_max)
    return events.withColumn("ts", T.millis_to_timestamp("t"))


# --- event-time windows ------------------------------------------------------------

def _counted(lines: DataFrame, layout: Layout, delay_ms: int, carried: int | None, size_ms: int,
             slide_ms: int | None = None, offset_ms: int = 0, lateness_ms: int = 0) -> DataFrame:
    """Valid events expanded to their windows, keeping only the counted ones."""
    ev = watermarked_events(lines, layout, delay_ms, carried)
    win = with_window(ev, "ts", size_ms, slide_ms, offset_ms)
    return win.where(counts_in_window("wm", "window_end_ms", lateness_ms))


def _sliding_counts(lines: DataFrame, carried: int | None) -> DataFrame:
    return (_counted(lines, KEYED_TIME, 5 * SECOND, carried, 10 * SECOND, 5 * SECOND)
            .groupBy(*WINDOW_COLUMNS).agg(F.count(F.lit(1)).alias("n")))


def offset_window_rows(lines: DataFrame, carried_max: int | None = None) -> DataFrame:
    """Events in their 10 s tumbling window offset by 5 s, with a lateness class
    under a 5 s watermark delay and 5 s allowed lateness."""
    ev = watermarked_events(lines, KEYED_TIME, 5 * SECOND, carried_max)
    win = with_window(ev, "ts", 10 * SECOND, offset_ms=5 * SECOND)
    return win.withColumn("class", lateness_class("wm", "window_end_ms", 5 * SECOND))


def _offset_counts(lines: DataFrame, carried: int | None) -> DataFrame:
    return (offset_window_rows(lines, carried).where(F.col("class") != "dropped")
            .groupBy(*WINDOW_COLUMNS).agg(F.count(F.lit(1)).alias("n")))


def window_firings(rows: DataFrame) -> DataFrame:
    """The firing log implied by classified rows.

    A window with on-time rows fires once with their count when the watermark
    passes its end (or at end of input).  Each late row then fires it again,
    in arrival order, with the new running total.  Dropped rows fire nothing.
    """
    kept = rows.where(F.col("class") != "dropped")
    per_window = kept.groupBy(*WINDOW_COLUMNS).agg(
        F.sum((F.col("class") == "on_time").cast("bigint")).alias("on_time"))
    first = (per_window.where(F.col("on_time") > 0)
             .select(*WINDOW_COLUMNS, F.lit(1).alias("firing_no"),
                     F.col("on_time").alias("n"), F.lit(False).alias("is_late")))
    # Late rows ranked per window in arrival order, by a per-window segmented
    # count, so a window flooded with late rows is still spread over tasks.
    late_rows = kept.where(F.col("class") == "late").select(*WINDOW_COLUMNS, "arrival_ts", "msg_id")
    late = (running_by(late_rows, WINDOW_COLUMNS, ["arrival_ts", "msg_id"], [Running("late_no", "count")])
            .join(per_window, WINDOW_COLUMNS)
            .select(*WINDOW_COLUMNS,
                    (F.col("late_no") + (F.col("on_time") > 0).cast("int")).cast("int").alias("firing_no"),
                    (F.col("on_time") + F.col("late_no")).cast("bigint").alias("n"),
                    F.lit(True).alias("is_late")))
    return first.unionByName(late)


def _time_sums(lines: DataFrame, carried: int | None) -> DataFrame:
    # Sum in decimal(38,0) so a busy window cannot overflow 64 bits.
    return (_counted(lines, KEYED_TIME_TRIMMED, 5 * SECOND, carried, 10 * SECOND, 5 * SECOND)
            .groupBy(*WINDOW_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("t").cast("decimal(38,0)")).alias("sum_t")))


def _truncated_average(parts: DataFrame) -> DataFrame:
    return parts.select(*WINDOW_COLUMNS, F.col("n").cast("bigint").alias("n"),
                        F.expr("sum_t div n").cast("double").alias("avg_ms"))


def _count_sums(lines: DataFrame, carried: int | None) -> DataFrame:
    return (_counted(lines, KEYED, 5 * SECOND, carried, 10 * SECOND, 5 * SECOND)
            .groupBy(*WINDOW_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("count").cast("decimal(38,0)")).alias("sum_c")))


def _exact_average(parts: DataFrame) -> DataFrame:
    return parts.select(*WINDOW_COLUMNS, F.col("n").cast("bigint").alias("n"),
                        (F.col("sum_c").cast("double") / F.col("n")).alias("avg_count"))


def _tumbling_sums(size_ms: int, delay_ms: int):
    def partials(lines: DataFrame, carried: int | None) -> DataFrame:
        return (_counted(lines, KEYED, delay_ms, carried, size_ms)
                .groupBy(*WINDOW_COLUMNS).agg(F.sum(F.col("count").cast("decimal(38,0)")).alias("total")))
    return partials


def _total_of_64_bits(parts: DataFrame) -> DataFrame:
    """Totals beyond 64 bits are null, so that one window can't end the stream."""
    return parts.select(*WINDOW_COLUMNS, F.col("total").try_cast("bigint").alias("total"))


_WINDOW_KEY = tuple(WINDOW_COLUMNS)

SLIDING_KEY_COUNT = EventTimeJob(
    "sliding_key_count", "key_lines", KEYED_TIME, "t", _sliding_counts, _WINDOW_KEY, ("n",))
TUMBLING_OFFSET_COUNT_LATE = EventTimeJob(
    "tumbling_offset_count_late", "key_lines", KEYED_TIME, "t", _offset_counts, _WINDOW_KEY, ("n",))
LATE_ROW_CLASSES = EventTimeJob(
    "late_row_classes", "key_lines", KEYED_TIME, "t",
    lambda lines, c: offset_window_rows(lines, c).select("msg_id", "key", "window_start", "class"),
    ("msg_id",))
LATE_WINDOW_FIRINGS = EventTimeJob(
    "late_window_firings", "key_lines", KEYED_TIME, "t",
    lambda lines, c: offset_window_rows(lines, c).select(
        "msg_id", "arrival_ts", "key", "window_start", "window_end", "class"),
    ("msg_id",), finish=window_firings)
SLIDING_TRUNCATED_AVERAGE = EventTimeJob(
    "sliding_truncated_average", "key_lines", KEYED_TIME_TRIMMED, "t", _time_sums, _WINDOW_KEY,
    ("n", "sum_t"), _truncated_average)
SLIDING_EXACT_AVERAGE = EventTimeJob(
    "sliding_exact_average", "key_lines", KEYED, "t", _count_sums, _WINDOW_KEY,
    ("n", "sum_c"), _exact_average)
TUMBLING_PARSED_SUM = EventTimeJob(
    "tumbling_parsed_sum", "key_lines", KEYED, "t", _tumbling_sums(10 * SECOND, 5 * SECOND),
    _WINDOW_KEY, ("total",), _total_of_64_bits)
# Ascending timestamps: the watermark trails the largest time by 1 ms.  At
# the end of a bounded replay every window still open is emitted, which the
# combined result already holds.
REPLAY_TUMBLING_SUM_FLUSH = EventTimeJob(
    "replay_tumbling_sum_flush", "key_lines", KEYED, "t", _tumbling_sums(2 * SECOND, 1),
    _WINDOW_KEY, ("total",), _total_of_64_bits)


def sliding_key_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sliding 10 s / 5 s event-time count per key with a 5 s watermark, as a stream."""
    return SLIDING_KEY_COUNT.run_stream(spark, base_dir)


def topic_sliding_count_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sliding key count as a named topic consumer that checkpoints every
    5 seconds and resumes from its checkpoint after a stop."""
    return SLIDING_KEY_COUNT.run_stream(spark, base_dir, trigger={"processingTime": "5 seconds"})


def tumbling_offset_count_late(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset tumbling count per key keeping rows within the allowed lateness, as a stream."""
    return TUMBLING_OFFSET_COUNT_LATE.run_stream(spark, base_dir)


def late_row_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid event labelled on_time, late or dropped for its window."""
    return LATE_ROW_CLASSES.run_stream(spark, base_dir)


def late_window_firings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firing log of offset tumbling windows with allowed lateness."""
    return LATE_WINDOW_FIRINGS.run_stream(spark, base_dir)


def sliding_truncated_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and sliding window, the event-time mean truncated to whole ms."""
    return SLIDING_TRUNCATED_AVERAGE.run_stream(spark, base_dir)


def sliding_exact_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and sliding window, the exact mean of the count field."""
    return SLIDING_EXACT_AVERAGE.run_stream(spark, base_dir)


def tumbling_parsed_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed parse, then 10 s tumbling sums per key under a 5 s watermark, as a stream."""
    return TUMBLING_PARSED_SUM.run_stream(spark, base_dir)


def replay_tumbling_sum_flush(spark: SparkSession, base_dir: str) -> DataFrame:
    """2 s tumbling sums of a replayed feed, every window closed at the end."""
    return REPLAY_TUMBLING_SUM_FLUSH.run_stream(spark, base_dir)


# --- processing-time windows and plain counts ---------------------------------

def arrival_tokens(lines: DataFrame) -> DataFrame:
    """Non-empty comma tokens of every non-empty line, with the line's arrival time."""
    return (lines.where(F.col("line").isNotNull() & (F.length("line") > 0))
            .select("arrival_ts", F.explode(T.fields("line")).alias("token"))
            .where(F.length("token") > 0))


def arrival_token_counts(lines: DataFrame) -> DataFrame:
    win = with_window(arrival_tokens(lines), "arrival_ts", 10 * SECOND, 5 * SECOND)
    return win.groupBy("token", "window_start", "window_end").agg(F.count(F.lit(1)).alias("n"))


def start_arrival_counts(stream: DataFrame, root: str, name: str, count) -> StreamingQuery:
    """Count each micro-batch on its own and append the partial counts to ``root/counts``.

    Counts add up, so neither state nor a watermark is kept and no row is ever late.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        append_batch(count(batch), f"{root}/counts", batch_id)

    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/_checkpoint")
            .queryName(name).trigger(availableNow=True).start())


def arrival_counts_so_far(spark: SparkSession, root: str, key: str) -> DataFrame:
    """The summed counts of all micro-batches up to now."""
    return (read_batches(spark, f"{root}/counts").groupBy(key, "window_start", "window_end")
            .agg(F.sum("n").alias("n")))


def run_arrival_counts(spark: SparkSession, base_dir: str, name: str, count, key: str) -> DataFrame:
    """Read the feed as a stream and count it in arrival-time windows."""
    root = work_dir(spark, name)
    stream = table_stream(spark, base_dir, "key_lines", max_files_per_trigger=FILES_PER_BATCH)
    start_arrival_counts(stream, root, name, count).awaitTermination()
    return arrival_counts_so_far(spark, root, key)


def arrival_token_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts in 10 s / 5 s windows over arrival (processing) time, as a stream."""
    return run_arrival_counts(spark, base_dir, "arrival_token_count", arrival_token_counts, "token")


def arrival_first_fields(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("line").isNotNull())
            .select("arrival_ts", F.substring_index("line", ",", 1).alias("key")))


def arrival_first_field_counts(lines: DataFrame) -> DataFrame:
    win = with_window(arrival_first_fields(lines), "arrival_ts", 10 * SECOND, 5 * SECOND)
    return win.groupBy(*WINDOW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def arrival_first_field_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts per first field in 10 s / 5 s arrival-time windows, as a stream."""
    return run_arrival_counts(spark, base_dir, "arrival_first_field_count", arrival_first_field_counts, "key")


def word_counts(lines: DataFrame, line: str = "line", keep_empty: bool = True) -> DataFrame:
    """Count comma-separated words over whole lines.

    Trailing empty tokens are dropped (as a JVM ``split`` does); leading and
    inner empty tokens are kept unless ``keep_empty`` is false.  Nothing is
    trimmed or case-folded.
    """
    stripped = F.regexp_replace(F.col(line), r",+\z", "")
    words = (lines.where(F.col(line).isNotNull())
             .select(stripped.alias("__l")).where(F.length("__l") > 0)
             .select(F.explode(T.fields("__l")).alias("word")))
    if not keep_empty:
        words = words.where(F.length("word") > 0)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count over the feed's lines treated as one text file."""
    return word_counts(key_lines(spark, base_dir))



# --- sequence patterns ------------------------------------------------------------

def pattern_events(lines: DataFrame, carried_max: int | None = None,
                   delay_ms: int = 5 * SECOND) -> DataFrame:
    """Trimmed ``id,time,count`` events, minus those older than the watermark
    (largest earlier arrival-order time minus ``delay_ms``) when they arrive."""
    parsed = parse_lines(lines, PATTERN_EVENTS).select("msg_id", "arrival_ts", "id", "time", "count")
    marked = with_watermark_before(parsed, "time", delay_ms, carried_max=carried_max)
    return marked.where(F.col("wm").isNull() | (F.col("time") >= F.col("wm"))).drop("wm")


def match_key_pattern(events: DataFrame, emit: str = "all") -> DataFrame:
    """An ``a`` event, directly followed by a count above 2, then 2 to 4
    events whose id contains ``a``, over the unkeyed time-ordered sequence."""
    m = match_pattern(events.select("msg_id", "id", "time", "count"), ["time", "msg_id"],
                      start=F.col("id") == "a", middle=F.col("count") > 2,
                      end=F.col("id").contains("a"), emit=emit)
    return m.select("start_msg_id", "k", "end_msg_id", F.col("start_id").alias("id"),
                    F.col("start_time").alias("time"), F.col("start_count").alias("count"))


KEY_PATTERN_MATCHES = EventTimeJob(
    "key_pattern_matches", "key_lines", PATTERN_EVENTS, "time", pattern_events, ("msg_id",),
    finish=lambda ev: match_key_pattern(ev, "all"))
KEY_PATTERN_LONGEST = EventTimeJob(
    "key_pattern_longest", "key_lines", PATTERN_EVENTS, "time", pattern_events, ("msg_id",),
    finish=lambda ev: match_key_pattern(ev, "longest"))


def key_pattern_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every match of the three-stage pattern, one row per (start, k); events are
    read as a stream and matched over the whole ordered sequence."""
    return KEY_PATTERN_MATCHES.run_stream(spark, base_dir)


def key_pattern_longest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The longest match of the three-stage pattern per start event."""
    return KEY_PATTERN_LONGEST.run_stream(spark, base_dir)
