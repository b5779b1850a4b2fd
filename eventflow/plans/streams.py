"""Streaming jobs over the stored tables.

Each job replays its table as a stream of ordered micro-batches (see
``streaming.replay``), runs a checkpointed Structured Streaming query until
the input is exhausted, and returns what its sink committed, read back.
The stream results equal the batch jobs of the same name without the
``stream_`` prefix, for any micro-batch size.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.parse import phone_ok
from eventflow.functions.text import space_tokens
from eventflow.operators import joins, lookups, tokens
from eventflow.plans import dictionary, scores, text
from eventflow.session import job, work_dir
from eventflow.sinks import files as sinks
from eventflow.sources.tables import read_table, stream_table
from eventflow.streaming import carry, keyed, replay, stateful
from eventflow.streaming.replay import BATCH_ROWS

# A time far in the event-time future (9999-12-31) that closes every window.
END_OF_TIME_MS = 253_402_300_799_000


def _run(writer):
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _to_parquet(df: DataFrame, path: str, checkpoint: str):
    return _run(
        df.writeStream.format("parquet").option("path", path)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )


def _foreach(df: DataFrame, handler, checkpoint: str, mode: str = "append"):
    return _run(
        df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
        .outputMode(mode)
    )


@job
def stream_word_count(spark: SparkSession, root: str, rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Word counts kept as checkpointed aggregate state.  Each micro-batch
    appends the counts it changed (update mode) to a change table keyed by
    batch id; the result table is the latest count of every word."""
    base = work_dir(spark, "stream-word-count")
    lines = replay.replay(spark, read_table(spark, root, "text_lines", "seq", "value"), "seq",
                          f"{base}/input", rows_per_batch)
    counts = lines.select(F.explode(space_tokens("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/changes/batch_id={batch_id}")

    _foreach(counts, handle, f"{base}/checkpoint", mode="update")
    changes = spark.read.parquet(f"{base}/changes")
    latest = changes.groupBy("word").agg(F.max(F.struct("batch_id", "count")).alias("_l"))
    return latest.select("word", F.col("_l.count").alias("count"))


@job
def stream_running_word_count(spark: SparkSession, root: str,
                              rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Per-token running word counts on a stream: ``seq, pos, word, count``.

    Each micro-batch is counted with the block-wise prefix scan, starting
    every word from the counter the previous batch stored (one row per
    word, kept per batch id), so the hot word is spread over many tasks in
    every batch; a replayed batch overwrites its own output."""
    base = work_dir(spark, "stream-running-word-count")
    lines = replay.replay(spark, read_table(spark, root, "text_lines", "seq", "value"), "seq",
                          f"{base}/input", rows_per_batch)
    handler = carry.running_count_batches(spark, f"{base}/out", "word", ["seq", "pos"])
    _foreach(tokens.tokenize(lines), handler, f"{base}/checkpoint")
    return spark.read.schema(COUNTED_TOKENS).parquet(f"{base}/out/rows").select("seq", "pos", "word", "count")


COUNTED_TOKENS = "seq long, pos int, word string, count long, batch_id long"


@job
def stream_phone_split(spark: SparkSession, root: str, rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Phone numbers routed to a valid and an invalid sink from one read of
    each micro-batch; returns both sinks read back with ``valid``."""
    base = work_dir(spark, "stream-phone-split")
    rows = replay.replay(spark, read_table(spark, root, "phone_lines", "seq", "value"), "seq",
                         f"{base}/input", rows_per_batch)
    routed = rows.withColumn("valid", phone_ok("value"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.filter("valid").drop("valid").write.mode("overwrite").parquet(
                f"{base}/valid/batch_id={batch_id}")
            batch.filter("not valid").drop("valid").write.mode("overwrite").parquet(
                f"{base}/invalid/batch_id={batch_id}")
        finally:
            batch.unpersist()

    _foreach(routed, handle, f"{base}/checkpoint")
    schema = "seq long, value string, batch_id long"
    valid = spark.read.schema(schema).parquet(f"{base}/valid").select("seq", "value", F.lit(True).alias("valid"))
    invalid = spark.read.schema(schema).parquet(f"{base}/invalid").select("seq", "value", F.lit(False).alias("valid"))
    return valid.unionByName(invalid)


READING_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("n", T.IntegerType()),
])


def _readings(spark, root):
    return read_table(spark, root, "readings", "seq", "event_ms", "sensor", "n")


@job
def stream_sessions(spark: SparkSession, root: str, delay: str = "300 seconds",
                    rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Dynamic-gap sessions with Spark's session windows under a watermark,
    appended once each session closes.  After the input is exhausted an
    end-of-time marker row closes the remaining sessions."""
    base = work_dir(spark, "stream-sessions")
    data = replay.replay(spark, _readings(spark, root), "seq", f"{base}/input", rows_per_batch)
    spark.createDataFrame([], READING_SCHEMA).write.mode("append").parquet(f"{base}/control")
    control = replay.control_stream(spark, READING_SCHEMA, f"{base}/control")
    gap = F.when(F.col("n") % 10 == 0, F.lit("5 seconds")).otherwise(F.lit("2 seconds"))
    sessions = (
        data.unionByName(control)
        .withColumn("ts", F.timestamp_millis("event_ms"))
        .withWatermark("ts", delay)
        # The predicate names the event-time column so Catalyst keeps it
        # above the watermark: the marker row must move the watermark
        # before it is dropped.
        .filter(F.when(F.col("ts").isNotNull(), F.col("sensor").isNotNull() & F.col("n").isNotNull()))
        .groupBy("sensor", F.session_window("ts", gap).alias("w"))
        .agg(F.sum(F.col("n").cast("long")).alias("n_sum"), F.count(F.lit(1)).alias("rows"))
        .select(
            "sensor",
            F.unix_millis(F.col("w.start")).alias("session_start"),
            F.unix_millis(F.col("w.end")).alias("session_end"),
            "n_sum", "rows",
        )
    )
    _to_parquet(sessions, f"{base}/out", f"{base}/checkpoint")
    replay.write_end_marker(spark, READING_SCHEMA, f"{base}/control", {"event_ms": END_OF_TIME_MS})
    _to_parquet(sessions, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


@job
def stream_window_rows_on_close(spark: SparkSession, root: str, rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Readings emitted with their 10 s window when it closes under the
    per-row ascending watermark; rows of closed windows are dropped."""
    base = work_dir(spark, "stream-rows-on-close")
    data = replay.replay(spark, _readings(spark, root), "seq", f"{base}/input", rows_per_batch)
    q = _foreach(data, carry.rows_on_close_batches(spark, f"{base}/out"), f"{base}/checkpoint")
    last = q.lastProgress["batchId"] if q.lastProgress else -1
    carry.flush_open(spark, f"{base}/out", last)
    return spark.read.parquet(f"{base}/out/emitted").select(
        "seq", "sensor", "event_ms", "window_start", "window_end"
    )


@job
def stream_window_sum_on_close(spark: SparkSession, root: str, rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Sums of n per sensor and 10 s window, each given once when the per-row
    ascending watermark closes its window: ``sensor, window_start,
    window_end, rows, n_sum``."""
    base = work_dir(spark, "stream-sum-on-close")
    data = replay.replay(spark, _readings(spark, root), "seq", f"{base}/input", rows_per_batch)
    _foreach(data, carry.sums_on_close_batches(spark, f"{base}/out"), f"{base}/checkpoint")
    return carry.closed_sums(spark, f"{base}/out", ended=True)


@job
def stream_rolling_hourly_text(spark: SparkSession, root: str, folder: str | None = None,
                               interval_ms: int = 10_000) -> DataFrame:
    """Text lines archived by a query that finishes files every ten seconds:
    ``year, day, hour, roll_start, value`` of the finished files.  The query
    is stopped once it has archived all present lines; a later call with the
    same shared ``folder`` goes on from there."""
    base = folder or work_dir(spark, "rolling-text")
    lines = stream_table(spark, root, "text_lines", "received_at", "value")
    query = sinks.roll_hourly_text(lines, f"{base}/out", f"{base}/checkpoint", interval_ms)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    rows = sinks.read_text_buckets(spark, f"{base}/out", parts=sinks.ROLLED)
    return rows.select("year", "day", "hour", F.col("roll_start").cast("long").alias("roll_start"), "value")


@job
def stream_late_split(spark: SparkSession, root: str, rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Readings classified against 2 s windows with 1 s lateness on a
    stream; accepted and too-late sinks read back together."""
    base = work_dir(spark, "stream-late-split")
    data = replay.replay(spark, _readings(spark, root), "seq", f"{base}/input", rows_per_batch)
    _foreach(data, carry.late_split_batches(spark, f"{base}/out"), f"{base}/checkpoint")
    cols = ["seq", "sensor", "event_ms", "window_start", "window_end", "status"]
    acc = spark.read.parquet(f"{base}/out/accepted").select(*cols)
    late = spark.read.parquet(f"{base}/out/too_late").select(*cols)
    return acc.unionByName(late)


@job
def stream_running_sum(spark: SparkSession, root: str, rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Per sensor, the cumulative sum of n after every reading in arrival
    order, on a stream: ``seq, sensor, n, running_sum``.  The sums (one row
    per sensor) are carried from batch to batch under the batch id, and each
    batch sums from them with the block-wise scan, so the hot sensor is
    split over many tasks in every batch."""
    base = work_dir(spark, "stream-running-sum")
    rows = _readings(spark, root).filter(F.col("n").isNotNull()).select("seq", "sensor", "n")
    data = replay.replay(spark, rows, "seq", f"{base}/input", rows_per_batch)
    _foreach(data, carry.running_sum_batches(spark, f"{base}/out", "sensor", "n", ["seq"]),
             f"{base}/checkpoint")
    return spark.read.schema(SUMMED_READINGS).parquet(f"{base}/out/rows").select(
        "seq", "sensor", "n", "running_sum")


SUMMED_READINGS = "seq long, sensor string, n int, running_sum long, batch_id long"


@job
def stream_late_window_sums(spark: SparkSession, root: str, rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Window sums per sensor and 2 s window from readings accepted with 1 s
    lateness, on a stream.  Each micro-batch appends the change it made to
    every window it touched (a late-accepted row fires its window again) and
    diverts too-late readings to their own sink; the windows' sums are the
    sums of their changes: ``sensor, window_start, window_end, n_sum, rows,
    late_rows``."""
    base = work_dir(spark, "stream-late-window-sums")
    data = replay.replay(spark, _readings(spark, root), "seq", f"{base}/input", rows_per_batch)
    _foreach(data, carry.late_split_batches(spark, f"{base}/out", sums=True), f"{base}/checkpoint")
    changes = spark.read.schema(WINDOW_SUM_CHANGES).parquet(f"{base}/out/sums")
    return changes.groupBy("sensor", "window_start", "window_end").agg(
        F.sum("n_sum").alias("n_sum"), F.sum("rows").alias("rows"),
        F.sum("late_rows").alias("late_rows"),
    )


WINDOW_SUM_CHANGES = ("sensor string, window_start long, window_end long, n_sum long, rows long, "
                      "late_rows long, batch_id long")


@job
def stream_dict_snapshots(spark: SparkSession, root: str, rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """After every dictionary update on a stream, every current entry as
    ``code--->name``: ``upd_seq, code, name, text``.  The current dictionary
    is carried from batch to batch, one row per code."""
    base = work_dir(spark, "stream-dict-snapshots")
    upd = dictionary.valid_updates(spark, root).select("seq", "code", "name")
    data = replay.replay(spark, upd, "seq", f"{base}/input", rows_per_batch)
    _foreach(data, carry.snapshot_batches(spark, f"{base}/out"), f"{base}/checkpoint")
    return spark.read.schema(SNAPSHOTS).parquet(f"{base}/out/snapshots").select(
        "upd_seq", "code", "name", "text")


SNAPSHOTS = "upd_seq long, code string, name string, text string, batch_id long"


@job
def stream_late_rows_side_output(spark: SparkSession, root: str,
                                 rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Per sensor and 2 s window with 1 s lateness, on a stream: each
    window's on-time rows, a firing again with every accepted row so far for
    each late-accepted row, and too-late rows diverted to the side output:
    ``sensor, window_start, window_end, firing, seq, event_ms, n, output``."""
    base = work_dir(spark, "stream-late-rows-side-output")
    data = replay.replay(spark, _readings(spark, root), "seq", f"{base}/input", rows_per_batch)
    _foreach(data, carry.firing_batches(spark, f"{base}/out"), f"{base}/checkpoint")
    return spark.read.schema(FIRINGS).parquet(f"{base}/out/firings").select(
        "sensor", "window_start", "window_end", "firing", "seq", "event_ms", "n", "output")


FIRINGS = ("sensor string, window_start long, window_end long, firing long, seq long, "
           "event_ms long, n int, output string, batch_id long")


CHANGE_FEED_OUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("text", T.StringType()),
])


def _feed_update_or_probe(code, row, state, default: str = "not match"):
    """An update writes the code's entry and is echoed as ``(code,name)``; a
    probe reads the entry (``default`` when absent or the code is null)."""
    if row["is_update"]:
        name = row["name"]
        text = None if code is None or name is None else f"({code},{name})"
        return [("update", row["seq"], code, text)], stateful.latest_write(row, state)
    if code is None or state is None:
        return [("probe", row["seq"], code, default)], state
    return [("probe", row["seq"], code, state[0])], state


@job
def stream_dict_change_feed(spark: SparkSession, root: str, rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Lookup results and dictionary updates in one result stream: updates
    and probes on one time line (updates first at equal times), the latest
    name per code in keyed state; each probe gives its result, each update
    is echoed as ``(code,name)``: ``kind, seq, code, text``."""
    base = work_dir(spark, "stream-dict-change-feed")
    line = dictionary_line(spark, root).withColumn("tie", F.when(F.col("is_update"), 0).otherwise(1))
    data = replay.replay(spark, line, "t_ms", f"{base}/input", rows_per_batch)
    handler = keyed.process_batches(spark, f"{base}/out", "code", ["t_ms", "tie", "seq"], _feed_update_or_probe,
                                    stateful.LATEST_WRITE, CHANGE_FEED_OUT)
    _foreach(data, handler, f"{base}/checkpoint")
    return keyed.emitted(spark, f"{base}/out", CHANGE_FEED_OUT)


@job
def stream_keyed_state_counter(spark: SparkSession, root: str,
                               rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Per code, the running probe count after every probe, on a stream
    (null codes skipped): ``seq, code, count``.  The counters (one row per
    code) are carried from batch to batch under the batch id, and each batch
    counts from them with the block-wise scan, so the hot code is split
    over many tasks in every batch."""
    base = work_dir(spark, "stream-probe-counter")
    rows = read_table(spark, root, "code_probes", "seq", "code").filter(F.col("code").isNotNull())
    data = replay.replay(spark, rows, "seq", f"{base}/input", rows_per_batch)
    _foreach(data, carry.running_count_batches(spark, f"{base}/out", "code", ["seq"]), f"{base}/checkpoint")
    return spark.read.schema(COUNTED_CODES).parquet(f"{base}/out/rows").select("seq", "code", "count")


COUNTED_CODES = "seq long, code string, count long, batch_id long"


@job
def stream_count_window(spark: SparkSession, root: str, size: int = 3,
                        rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Per sensor count windows of three readings: ``sensor, window_no,
    fired_seq, count``.  A sensor's windows follow from its running count
    alone (every third reading fires), so the stream carries only the
    counters (one row per sensor) from batch to batch, and each batch counts
    from them with the block-wise scan, splitting the hot sensor."""
    base = work_dir(spark, "stream-count-window")
    data = replay.replay(spark, _readings(spark, root).select("seq", "sensor"), "seq",
                         f"{base}/input", rows_per_batch)

    def firings(counted: DataFrame) -> DataFrame:
        return counted.filter(F.col("_n") % size == 0).select(
            "sensor",
            (F.col("_n") / size - 1).cast("long").alias("window_no"),
            F.col("seq").alias("fired_seq"),
            F.lit(size).cast("long").alias("count"),
        )

    handler = carry.running_count_batches(spark, f"{base}/out", "sensor", ["seq"], count_col="_n",
                                          shape=firings)
    _foreach(data, handler, f"{base}/checkpoint")
    return spark.read.schema(COUNT_WINDOWS).parquet(f"{base}/out/rows").select(
        "sensor", "window_no", "fired_seq", "count")


COUNT_WINDOWS = "sensor string, window_no long, fired_seq long, count long, batch_id long"


def dictionary_line(spark: SparkSession, root: str) -> DataFrame:
    """Valid updates and probes on one time line: ``code, t_ms, seq,
    is_update, name``."""
    upd = dictionary.valid_updates(spark, root).select(
        "code", F.col("upd_ms").alias("t_ms"), "seq", F.lit(True).alias("is_update"), "name"
    )
    prb = dictionary.probes(spark, root).select(
        "code", F.col("probe_ms").alias("t_ms"), "seq", F.lit(False).alias("is_update"),
        F.lit(None).cast("string").alias("name"),
    )
    return upd.unionByName(prb)


@job
def stream_code_lookup_ttl(spark: SparkSession, root: str, ttl_ms: int = 100_000,
                           rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Enrichment with a 100 s time-to-live on a stream of updates and
    probes in time order; the latest value per code lives in keyed state."""
    base = work_dir(spark, "stream-lookup-ttl")
    line = replay.replay(spark, dictionary_line(spark, root), "t_ms", f"{base}/input", rows_per_batch)
    out = stateful.lookup_ttl_stream(line, ttl_ms)
    _to_parquet(out, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


@job
def stream_dict_refresh_lookup(spark: SparkSession, root: str,
                               rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Probes enriched against a dictionary table that each micro-batch
    re-reads, so versions that land between batches are seen.  The
    dictionary is the update log of the polled files; each batch broadcasts
    it (size-checked) and joins its probes as of their time:
    ``seq, code, name, matched``."""
    base = work_dir(spark, "stream-dict-refresh")
    log_path = f"{base}/dictionary"
    dictionary.update_log(spark, root).write.mode("append").parquet(log_path)
    probes = replay.replay(spark, dictionary.probes(spark, root), "seq", f"{base}/input", rows_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dim = spark.read.parquet(log_path).select(
            "code", "name", F.unix_millis("polled_at").alias("t_ms"), "path", "line_no"
        )
        out = lookups.broadcast_lookup(batch, dim).select("seq", "code", "name", "matched")
        out.write.mode("overwrite").parquet(f"{base}/out/batch_id={batch_id}")

    _foreach(probes, handle, f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select("seq", "code", "name", "matched")


@job
def stream_pair_join(spark: SparkSession, root: str, rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Two line streams joined on equal values with both sides kept in
    join state; each pair is emitted once:
    ``left_seq, right_seq, value, text``."""
    base = work_dir(spark, "stream-pair-join")
    rows = read_table(spark, root, "pair_lines", "seq", "side", "value")
    files = replay.stage_chunks(rows, "seq", f"{base}/input", rows_per_batch)
    src = replay.stream_chunks(spark, rows.schema, f"{base}/input", files)
    left = src.filter((F.col("side") == "left") & F.col("value").isNotNull()).select(
        F.col("seq").alias("left_seq"), F.col("value").alias("lv")
    )
    src2 = replay.stream_chunks(spark, rows.schema, f"{base}/input", files)
    right = src2.filter((F.col("side") == "right") & F.col("value").isNotNull()).select(
        F.col("seq").alias("right_seq"), F.col("value").alias("rv")
    )
    pairs = left.join(right, F.col("lv") == F.col("rv")).select(
        "left_seq", "right_seq", F.col("lv").alias("value"),
        F.concat_ws("\t", "lv", "rv").alias("text"),
    )
    _to_parquet(pairs, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


@job
def stream_score_running_min_by(spark: SparkSession, root: str,
                                rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Per group of valid score lines, the earliest line holding the minimum
    so far, after every line, on a stream: ``seq, grp, name, value``.  The
    extremes (one row per group) are carried from batch to batch under the
    batch id, and each batch scans from them block-wise, so the hot group
    is split over many tasks in every batch."""
    base = work_dir(spark, "stream-score-min-by")
    valid = scores.parsed_scores(spark, root).filter("valid").select("seq", "name", "value", "grp")
    rows = replay.replay(spark, valid, "seq", f"{base}/input", rows_per_batch)

    def min_by(ext: DataFrame) -> DataFrame:
        return ext.select("seq", "grp", F.col("min_label").alias("name"), F.col("min_value").alias("value"))

    handler = carry.running_extremes_batches(spark, f"{base}/out", "grp", "value", "name", ["seq"],
                                             shape=min_by)
    _foreach(rows, handler, f"{base}/checkpoint")
    return spark.read.schema(SCORE_MIN_BY).parquet(f"{base}/out/rows").select("seq", "grp", "name", "value")


SCORE_MIN_BY = "seq long, grp string, name string, value int, batch_id long"


SALTED_OUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("matched", T.BooleanType()),
    T.StructField("salt", T.IntegerType()),
])


def _salted_update_or_probe(key, row, state, default: str = "not match!"):
    """An update writes the entry of its (code, salt); a probe reads it."""
    code, salt = key
    if row["is_update"]:
        return [], stateful.latest_write(row, state)
    if code is None or state is None:
        return [(row["seq"], code, default, False, salt)], state
    return [(row["seq"], code, state[0], True, salt)], state


@job
def stream_code_lookup_salted(spark: SparkSession, root: str, n: int = 8,
                              rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Salted latest-value lookup on a stream: each probe keeps a salt in
    [0, n) from its sequence number, each update is copied to all n salts,
    and the keyed state lives per (code, salt), so a hot code is spread over
    n state keys and tasks: ``seq, code, name, matched, salt``."""
    base = work_dir(spark, "stream-lookup-salted")
    line = dictionary_line(spark, root).withColumn(
        "tie", F.when(F.col("is_update"), 0).otherwise(1)
    ).withColumn(
        "salt",
        F.explode(
            F.when(F.col("is_update"), F.sequence(F.lit(0), F.lit(n - 1)))
            .otherwise(F.array(lookups.salt_of(F.col("seq"), n)))
        ),
    )
    stream = replay.replay(spark, line, "t_ms", f"{base}/input", rows_per_batch)
    handler = keyed.process_batches(spark, f"{base}/out", ["code", "salt"], ["t_ms", "tie", "seq"],
                                    _salted_update_or_probe, stateful.LATEST_WRITE, SALTED_OUT)
    _foreach(stream, handler, f"{base}/checkpoint")
    return keyed.emitted(spark, f"{base}/out", SALTED_OUT)


@job
def stream_count_window_all_concat(spark: SparkSession, root: str, size: int = 2,
                                   rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Each two consecutive text lines of the whole stream concatenated, on
    a stream; the incomplete window waits for the next micro-batch:
    ``window_no, first_seq, value``."""
    base = work_dir(spark, "stream-count-window-all")
    lines = replay.replay(spark, read_table(spark, root, "text_lines", "seq", "value"), "seq",
                          f"{base}/input", rows_per_batch)
    _foreach(lines, carry.count_window_all_batches(spark, f"{base}/out", size), f"{base}/checkpoint")
    return spark.read.schema("window_no long, first_seq long, value string").parquet(
        f"{base}/out/emitted"
    ).select("window_no", "first_seq", "value")


CUMULATIVE_OUT = T.StructType([
    T.StructField("trigger_seq", T.LongType()),
    T.StructField("left_seq", T.LongType()),
    T.StructField("right_seq", T.LongType()),
    T.StructField("value", T.StringType()),
])


def _refire_pairs(value, row, state):
    """Append the arrival to its side's list; emit every pair of the value
    so far, with the arrival as the trigger."""
    lefts, rights = state
    if row["side"] == "left":
        lefts = [*lefts, row["seq"]]
    else:
        rights = [*rights, row["seq"]]
    pairs = [(row["seq"], left, right, value) for left in lefts for right in rights]
    return pairs, (lefts, rights)


@job
def stream_reconcile_lines(spark: SparkSession, root: str, within: str = "10 minutes", late: str = "10 minutes",
                           rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Two line streams reconciled: equal lines that arrive ``within`` each other
    are paired, the others reported alone once no partner can come:
    ``left_seq, right_seq, value, status``.  Join state holds only lines
    that can still match (see ``joins.reconcile``)."""
    base = work_dir(spark, "stream-reconcile")
    rows = read_table(spark, root, "pair_lines", "seq", "received_at", "side", "value")
    files = replay.stage_chunks(rows, "seq", f"{base}/input", rows_per_batch)
    spark.createDataFrame([], rows.schema).write.parquet(f"{base}/control")

    def side(name: str) -> DataFrame:
        lines = replay.stream_chunks(spark, rows.schema, f"{base}/input", files)
        ends = replay.control_stream(spark, rows.schema, f"{base}/control")
        return lines.unionByName(ends).filter(F.col("side") == name).drop("side")

    found = joins.reconcile(side("left"), side("right"), within, late)
    _to_parquet(found, f"{base}/out", f"{base}/checkpoint")
    # A last line on either side, far in the future, settles all lines before it.
    end = datetime.datetime.fromtimestamp(END_OF_TIME_MS / 1000)
    for name in ("left", "right"):
        replay.write_end_marker(spark, rows.schema, f"{base}/control", {"received_at": end, "side": name})
    _to_parquet(found, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


@job
def stream_pair_join_cumulative(spark: SparkSession, root: str,
                                rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """The re-firing two-stream join on a stream: per line value, the
    arrivals of each side are kept in keyed state and every arrival emits
    all pairs of its value so far: ``trigger_seq, left_seq, right_seq,
    value``.  State and output grow without bound by definition."""
    base = work_dir(spark, "stream-pair-join-cumulative")
    rows = read_table(spark, root, "pair_lines", "seq", "side", "value").filter(
        F.col("value").isNotNull()
    )
    stream = replay.replay(spark, rows, "seq", f"{base}/input", rows_per_batch)
    handler = keyed.process_batches(spark, f"{base}/out", "value", ["seq"], _refire_pairs,
                                    "lefts array<long>, rights array<long>", CUMULATIVE_OUT, initial=([], []))
    _foreach(stream, handler, f"{base}/checkpoint")
    return keyed.emitted(spark, f"{base}/out", CUMULATIVE_OUT)


@job
def stream_word_count_to_topic(spark: SparkSession, root: str, topic: str = "word-counts",
                               n: int = 3, rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Running word counts of a line stream shaped as producer records (key
    ``word``, value ``word--count``, partition by the word's hash), one
    record per token.  Each batch counts from the word counters the previous
    batch stored (see ``carry.running_count_batches``).  The records land in
    a table here, read back as ``seq, pos, key, value, topic, partition``;
    with a broker, ``sources.topic.write_topic`` publishes each batch's
    records."""
    base = work_dir(spark, "stream-word-count-to-topic")
    lines = replay.replay(spark, read_table(spark, root, "text_lines", "seq", "value"), "seq",
                          f"{base}/input", rows_per_batch)

    handler = carry.running_count_batches(spark, f"{base}/out", "word", ["seq", "pos"],
                                          shape=lambda counted: text.count_records(counted, topic, n))
    _foreach(tokens.tokenize(lines), handler, f"{base}/checkpoint")
    return spark.read.schema(text.TOPIC_RECORDS).parquet(f"{base}/out/rows").select(
        "seq", "pos", "key", "value", "topic", "partition")
