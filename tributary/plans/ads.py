"""Jobs over the ad-serving feeds: clicks (``click_log``) and serves (``ad_log``).

Both topics carry raw comma-separated payloads; :data:`CLICKS` and
:data:`ADS` parse them.  Window joins key on ``(ad_id, window start)`` as a
plain bigint pair so the join is an ordinary equi-join: the hot ad is spread
over its many windows.  In batch form, adaptive execution also splits any
partition that is still too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import text as T
from tributary.operators.scan import Running, running
from tributary.operators.sessions import sessions
from tributary.operators.watermark import counts_in_window, with_watermark_before
from tributary.operators.windows import with_window
from tributary.sources.tables import load_table
from pyspark.sql.streaming import StreamingQuery

from tributary.plans.feeds import EventTimeJob
from tributary.session import work_dir
from tributary.sources.topics import ADS, CLICKS, parse_lines
from tributary.streaming.exact import path_exists
from tributary.streaming.sink import append_batch, read_batches
from tributary.streaming.topic import FILES_PER_BATCH, table_stream

SECOND = 1000
MINUTE = 60 * SECOND
#: A user who hasn't clicked for this long is no longer active.
IDLE = 30 * MINUTE


def clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid clicks: msg_id, arrival_ts, user_id, username, ad_id, emit_time."""
    raw = load_table(spark, base_dir, "click_log")
    return parse_lines(raw, CLICKS).select("msg_id", "arrival_ts", "user_id", "username",
                                           "ad_id", "emit_time")


def serves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ad serves: msg_id, arrival_ts, ad_id, ad_name, ad_type, emit_time."""
    raw = load_table(spark, base_dir, "ad_log")
    return parse_lines(raw, ADS).select("msg_id", "arrival_ts", "ad_id", "ad_name", "ad_type",
                                        "emit_time")


def tumbling_start(ms: str, size_ms: int) -> F.Column:
    """Epoch-aligned start (ms) of the tumbling window holding ``ms``."""
    return F.col(ms) - F.pmod(F.col(ms), F.lit(size_ms))


def tumbling_end(start: Column, size_ms: int) -> Column:
    """End (ms) of the window that begins at ``start``, or the largest number if that is smaller."""
    return F.coalesce(F.try_add(start, F.lit(size_ms)), F.lit(2**63 - 1))


# --- joins ----------------------------------------------------------------------

def window_join(click_rows: DataFrame, serve_rows: DataFrame, size_ms: int = 10 * SECOND) -> DataFrame:
    """Every click and serve of the same ad in the same tumbling window."""
    c = click_rows.select(F.col("msg_id").alias("click_msg_id"), "username", "ad_id",
                          tumbling_start("emit_time", size_ms).alias("ws"))
    a = serve_rows.select(F.col("msg_id").alias("ad_msg_id"), "ad_name", "ad_type", "ad_id",
                          tumbling_start("emit_time", size_ms).alias("ws"))
    return c.join(a, ["ad_id", "ws"]).select(
        "click_msg_id", "ad_msg_id", "username", "ad_name", "ad_type",
        T.millis_to_timestamp("ws").alias("window_start"))


def start_window_join(click_stream: DataFrame, ad_stream: DataFrame, out_dir: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream-stream window join of two topic streams into a Parquet table.

    Every valid event is kept whenever it arrives, so join state is not
    bounded by a watermark; :func:`watermarked_window_join` is the bounded
    form that drops events arriving after their window closed.
    """
    pairs = window_join(parse_lines(click_stream, CLICKS), parse_lines(ad_stream, ADS))
    return (pairs.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .queryName("click_ad_window_join").trigger(**(trigger or {"availableNow": True}))
            .start(out_dir))


def click_ad_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks paired with serves of the same ad in the same 10 s window, with
    both topics read as streams."""
    root = work_dir(spark, "click-ad-window-join")
    start_window_join(table_stream(spark, base_dir, "click_log", FILES_PER_BATCH),
                      table_stream(spark, base_dir, "ad_log", FILES_PER_BATCH),
                      f"{root}/pairs", f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/pairs")


def interval_join(click_rows: DataFrame, serve_rows: DataFrame,
                  before_ms: int = 10 * SECOND) -> DataFrame:
    """Every serve of the clicked ad within ``before_ms`` up to the click.

    A range join made an equi-join: clicks are keyed by the number of the
    ``before_ms`` wide bucket that holds them, each serve is put in its own bucket and the
    one after (serves are the smaller side), and the exact bound is a filter on
    the pairs.
    """
    def bucket(t: str) -> Column:
        return F.expr(f"({t} - pmod({t}, {before_ms})) div {before_ms}")

    c = (click_rows.select(F.col("msg_id").alias("click_msg_id"), "username", "ad_id",
                           F.col("emit_time").alias("click_t"))
         .withColumn("bucket", bucket("click_t")))
    a = serve_rows.select(F.col("msg_id").alias("ad_msg_id"), "ad_name", "ad_type", "ad_id",
                          F.col("emit_time").alias("ad_t"),
                          F.explode(F.array(bucket("emit_time"), bucket("emit_time") + 1)).alias("bucket"))
    lag = F.col("click_t") - F.col("ad_t")
    return (c.join(a, ["ad_id", "bucket"])
            .where(lag.between(0, before_ms))
            .select("click_msg_id", "ad_msg_id", "username", "ad_name", "ad_type",
                    lag.alias("lag_ms")))


def click_ad_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks paired with serves of the same ad in the 10 s up to the click."""
    return interval_join(clicks(spark, base_dir), serves(spark, base_dir))


def _joint_sides(click_rows: DataFrame, serve_rows: DataFrame) -> DataFrame:
    """Clicks and serves as one table with a ``side`` tag (0 click, 1 serve)."""
    c = click_rows.select("msg_id", "arrival_ts", F.lit(0).alias("side"), "ad_id", "emit_time",
                          "username", F.lit(None).cast("string").alias("ad_name"),
                          F.lit(None).cast("string").alias("ad_type"))
    a = serve_rows.select("msg_id", "arrival_ts", F.lit(1).alias("side"), "ad_id", "emit_time",
                          F.lit(None).cast("string").alias("username"), "ad_name", "ad_type")
    return c.unionByName(a).select(
        "*",
        F.when(F.col("side") == 0, F.col("emit_time")).alias("click_t"),
        F.when(F.col("side") == 1, F.col("emit_time")).alias("ad_t"))


def kept_under_joint_watermark(click_rows: DataFrame, serve_rows: DataFrame,
                               size_ms: int = 10 * SECOND, delay_ms: int = 5 * SECOND,
                               carried: tuple[int | None, int | None] = (None, None)) -> DataFrame:
    """Events of both inputs that arrive before the joint watermark closed their window.

    Each input keeps its own watermark (its largest earlier event time in
    the joint arrival order ``arrival_ts, side, msg_id``, minus ``delay_ms``);
    the join's watermark is the smaller of the two and exists once both
    inputs have data.  ``carried`` holds each input's largest event time from
    earlier micro-batches.
    """
    seeds = {n: v for n, v in (("click_max", carried[0]), ("ad_max", carried[1])) if v is not None}
    marked = running(_joint_sides(click_rows, serve_rows), ["arrival_ts", "side", "msg_id"], [
        Running("click_max", "max", "click_t", inclusive=False),
        Running("ad_max", "max", "ad_t", inclusive=False)], initial=seeds)
    both = F.col("click_max").isNotNull() & F.col("ad_max").isNotNull()
    joint = F.when(both, F.least("click_max", "ad_max") - F.lit(delay_ms))
    ws = tumbling_start("emit_time", size_ms)
    return marked.where(counts_in_window(joint, tumbling_end(ws, size_ms))).drop("click_max", "ad_max")


def watermarked_window_join(click_rows: DataFrame, serve_rows: DataFrame,
                            size_ms: int = 10 * SECOND, delay_ms: int = 5 * SECOND) -> DataFrame:
    """The window join as a streaming job runs it: events arriving after the
    joint watermark closed their window are dropped before pairing."""
    kept = kept_under_joint_watermark(click_rows, serve_rows, size_ms, delay_ms)
    return window_join(kept.where("side = 0"), kept.where("side = 1"), size_ms)


def start_watermarked_join(click_stream: DataFrame, ad_stream: DataFrame, root: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Both topics as one stream; each micro-batch keeps the events that beat
    the joint watermark (carrying both inputs' largest event times from
    earlier batches) and appends them to ``root/kept``."""
    both = (click_stream.withColumn("topic_side", F.lit(0))
            .unionByName(ad_stream.withColumn("topic_side", F.lit(1))))

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            carried = (None, None)
            if path_exists(spark, f"{root}/_max/_commits"):
                prior = read_batches(spark, f"{root}/_max", before_batch=batch_id)
                row = prior.agg(F.max("click_max"), F.max("ad_max")).first()
                carried = (row[0], row[1])
            c = parse_lines(batch.where("topic_side = 0"), CLICKS)
            a = parse_lines(batch.where("topic_side = 1"), ADS)
            kept = kept_under_joint_watermark(c, a, carried=carried)
            append_batch(kept, f"{root}/kept", batch_id)
            maxima = _joint_sides(c, a).agg(F.max("click_t").alias("click_max"),
                                            F.max("ad_t").alias("ad_max"))
            append_batch(maxima, f"{root}/_max", batch_id)
        finally:
            batch.unpersist()

    return (both.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/_checkpoint")
            .queryName("click_ad_window_join_watermarked")
            .trigger(**(trigger or {"availableNow": True})).start())


def watermarked_join_result(spark: SparkSession, root: str) -> DataFrame:
    kept = read_batches(spark, f"{root}/kept")
    return window_join(kept.where("side = 0"), kept.where("side = 1"))


def click_ad_window_join_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window join that drops events arriving after the joint watermark closed
    their window, with both topics read as one stream."""
    root = work_dir(spark, "click-ad-window-join-watermarked")
    start_watermarked_join(table_stream(spark, base_dir, "click_log"),
                           table_stream(spark, base_dir, "ad_log"), root).awaitTermination()
    return watermarked_join_result(spark, root)


# --- windowed reports -----------------------------------------------------------

def ctr_per_window(click_rows: DataFrame, serve_rows: DataFrame, size_ms: int = 10 * SECOND) -> DataFrame:
    """Serves, clicks and click-through ratio per ad and tumbling window.

    Both inputs are tagged and grouped once, so no join (and no outer join
    between two skewed inputs) is needed.
    """
    tagged = (click_rows.select("ad_id", "emit_time", F.lit(0).alias("is_serve"))
              .unionByName(serve_rows.select("ad_id", "emit_time", F.lit(1).alias("is_serve"))))
    grouped = (tagged.withColumn("ws", tumbling_start("emit_time", size_ms))
               .groupBy("ad_id", "ws")
               .agg(F.sum("is_serve").cast("bigint").alias("serves"),
                    F.sum(1 - F.col("is_serve")).cast("bigint").alias("clicks")))
    return grouped.select(
        "ad_id", T.millis_to_timestamp("ws").alias("window_start"), "serves", "clicks",
        F.when(F.col("serves") > 0, F.col("clicks") / F.col("serves")).alias("ctr"))


def ad_ctr_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ad and 10 s window: serves, clicks and their ratio."""
    return ctr_per_window(clicks(spark, base_dir), serves(spark, base_dir))


def frequent_clickers(click_rows: DataFrame, size_ms: int = 10 * SECOND, more_than: int = 2) -> DataFrame:
    ev = click_rows.withColumn("ts", T.millis_to_timestamp("emit_time"))
    return (with_window(ev, "ts", size_ms)
            .groupBy("user_id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("clicks"))
            .where(F.col("clicks") > more_than))


def frequent_clickers_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users clicking more than twice within one 10 s window."""
    return frequent_clickers(clicks(spark, base_dir))


def sliding_clicks_per_ad(click_rows: DataFrame, carried_max: int | None = None) -> DataFrame:
    """Clicks per ad in 10 s windows sliding by 5 s under a 5 s watermark."""
    ev = with_watermark_before(click_rows.select("msg_id", "arrival_ts", "ad_id", "emit_time"),
                               "emit_time", 5 * SECOND, carried_max=carried_max)
    win = with_window(ev.withColumn("ts", T.millis_to_timestamp("emit_time")), "ts",
                      10 * SECOND, 5 * SECOND)
    return (win.where(counts_in_window("wm", "window_end_ms"))
            .groupBy("ad_id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("clicks")))


# --- sessions ---------------------------------------------------------------------

def user_click_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's clicks grouped into sessions closed by 30 idle minutes."""
    return sessions_of(clicks(spark, base_dir), ["user_id"])


def click_sessions_per_ad(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's clicks on one ad grouped into sessions closed by 30 idle minutes."""
    return sessions_of(clicks(spark, base_dir), ["user_id", "ad_id"])


def sessions_of(click_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sessions of clicks with equal ``keys``; one lasts until IDLE after its last click."""
    s = sessions(click_rows, keys, "emit_time", "msg_id", IDLE)
    return s.select(*keys, T.millis_to_timestamp("start_ms").alias("session_start"),
                    T.millis_to_timestamp(F.try_add("last_ms", F.lit(IDLE))).alias("session_end"),
                    F.col("events").cast("bigint").alias("clicks"))


SLIDING_CLICK_COUNT_PER_AD = EventTimeJob(
    "sliding_click_count_per_ad", "click_log", CLICKS, "emit_time",
    lambda lines, carried: sliding_clicks_per_ad(parse_lines(lines, CLICKS), carried),
    ("ad_id", "window_start", "window_end"), ("clicks",))


def sliding_click_count_per_ad(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per ad in sliding 10 s / 5 s event-time windows, 5 s watermark,
    consumed as a checkpointed stream."""
    return SLIDING_CLICK_COUNT_PER_AD.run_stream(spark, base_dir, trigger={"processingTime": "5 seconds"})


# --- publishing ---------------------------------------------------------------------

def click_records(click_rows: DataFrame) -> DataFrame:
    """Clicks as topic records: key is the ad id, value the canonical CSV payload.

    Numbers are re-rendered from their parsed values, so leading zeros go
    and the value parses back to the same click.
    """
    value = F.concat_ws(",", F.col("user_id").cast("string"), F.col("username"),
                        F.col("ad_id").cast("string"), F.col("emit_time").cast("string"))
    return click_rows.select("msg_id", F.col("ad_id").cast("string").alias("key"),
                             value.alias("value"))


def publish_clicks_to_topic(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish valid clicks as ``user_id,username,ad_id,emit_time`` records keyed by ad id.

    Without Kafka options the topic is a folder under the session's
    checkpoint root; the published records are read back and returned.
    """
    from tributary.sources.messages import publish

    target = out_dir or work_dir(spark, "click-topic")
    publish(click_records(clicks(spark, base_dir)), path=target)
    return spark.read.parquet(target)


# --- feed health reports --------------------------------------------------------------

def late_click_share(click_rows: DataFrame, size_ms: int = 10 * SECOND,
                     delay_ms: int = 5 * SECOND) -> DataFrame:
    """Per tumbling window: valid clicks, those dropped because the arrival-order
    watermark had already closed the window, and the dropped share.

    A monitor for choosing the watermark delay: with no late data the share
    is 0 everywhere.
    """
    ev = with_watermark_before(click_rows.select("msg_id", "arrival_ts", "emit_time"),
                               "emit_time", delay_ms)
    ws = tumbling_start("emit_time", size_ms)
    dropped = (~counts_in_window("wm", tumbling_end(ws, size_ms))).cast("bigint")
    per_window = (ev.withColumn("ws", ws).groupBy("ws")
                  .agg(F.count(F.lit(1)).alias("clicks"), F.sum(dropped).alias("dropped")))
    return per_window.select(T.millis_to_timestamp("ws").alias("window_start"), "clicks",
                             F.col("dropped").cast("bigint").alias("dropped"),
                             (F.col("dropped") / F.col("clicks")).alias("dropped_share"))


def late_click_share_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of clicks per 10 s window that arrive after a 5 s watermark closed it."""
    return late_click_share(clicks(spark, base_dir))


def name_variants(serve_rows: DataFrame) -> DataFrame:
    """Per ad: serves, distinct names served under, the most served name (ties
    to the smallest name) and its share of the ad's serves.

    Serves are first counted per ``(ad_id, ad_name)`` with a partial
    aggregate, so the hot ad collapses to one row per name before the
    per-ad step.
    """
    per_name = serve_rows.groupBy("ad_id", "ad_name").agg(F.count(F.lit(1)).alias("n"))
    per_ad = per_name.groupBy("ad_id").agg(
        F.sum("n").alias("serves"), F.count(F.lit(1)).alias("names"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("ad_name"))).alias("__top"))
    return per_ad.select("ad_id", F.col("serves").cast("bigint").alias("serves"), "names",
                         F.col("__top.ad_name").alias("top_name"),
                         (-F.col("__top.neg_n") / F.col("serves")).alias("top_share"))


def ad_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each ad is served under another name, from the serve topic."""
    return name_variants(serves(spark, base_dir))
