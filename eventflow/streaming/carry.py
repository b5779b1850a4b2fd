"""Micro-batch jobs that carry the event-time front across batches.

The per-row watermark (largest event time of every earlier arrival) spans
the whole stream, so it cannot be a per-key state.  Each micro-batch reads
the front left by the previous batch, computes the in-batch front with the
two-level prefix scan, and stores its own front under its batch id.  A batch
that is replayed after a failure reads the same stored front and rewrites
the same output folders, so the answer does not depend on retries, and not
on batch sizes either.  Only the first batch starts without state: if what an
earlier batch stored is missing, the read fails and the query stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.time import window_start
from eventflow.operators import event_time, lookups, running

_FRONT = T.StructType([T.StructField("front", T.LongType())])


class FrontLog:
    """Event-time fronts stored per batch id under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def after(self, batch_id: int):
        """The front after ``batch_id`` (None before the first batch)."""
        if batch_id < 0:
            return None
        row = self.spark.read.schema(_FRONT).parquet(f"{self.folder}/batch_id={batch_id}").first()
        return None if row is None else row.front

    def put(self, batch_id: int, front) -> None:
        self.spark.createDataFrame([(front,)], _FRONT).coalesce(1).write.mode("overwrite").parquet(
            f"{self.folder}/batch_id={batch_id}"
        )


def _batch_front(batch: DataFrame, before, t_col: str):
    top = batch.agg(F.max(F.col(t_col).cast("long"))).first()[0]
    if top is None:
        return before
    return top if before is None else max(before, top)


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def late_split_batches(spark: SparkSession, out: str, size_ms: int = 2000,
                       lateness_ms: int = 1000, t_col: str = "event_ms",
                       sums: bool = False):
    """``foreachBatch`` handler: classify rows against windows with allowed
    lateness; accepted rows go to ``out/accepted``, too-late rows to
    ``out/too_late``, one folder per batch id.

    With ``sums`` each batch also writes, to ``out/sums``, the change it
    made to every window it touched (``sensor, window_start, window_end,
    n_sum, rows, late_rows`` of its accepted rows): a window that a late
    row reaches fires again with that change.  Summing a window's changes
    gives its sums over all accepted rows."""
    log = FrontLog(spark, f"{out}/_front")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            before = log.after(batch_id - 1)
            classified = event_time.late_status(
                batch, size_ms=size_ms, lateness_ms=lateness_ms, t_col=t_col, carry=before
            ).persist()
            try:
                accepted, late = event_time.split_late(classified)
                _write(accepted, f"{out}/accepted/batch_id={batch_id}")
                _write(late, f"{out}/too_late/batch_id={batch_id}")
                if sums:
                    _write(event_time.late_window_sums(classified), f"{out}/sums/batch_id={batch_id}")
            finally:
                classified.unpersist()
            log.put(batch_id, _batch_front(batch, before, t_col))
        finally:
            batch.unpersist()

    return handle


HELD = "sensor string, window_start long, window_end long, seq long, event_ms long, n int"


def firing_batches(spark: SparkSession, out: str, size_ms: int = 2000,
                   lateness_ms: int = 1000, t_col: str = "event_ms"):
    """``foreachBatch`` handler: every firing of every window with its rows,
    too-late rows to the side output (``event_time.window_firings``), one
    folder per batch id under ``out/firings``.

    A late-accepted row fires its window again with every accepted row of
    that window so far, including rows of earlier batches.  Those wait in
    ``out/_held`` only while their window can still take a late row: once
    the front reaches ``window_end + lateness`` every later row of the
    window is too late, so the held rows stay within the allowed lateness
    of the front, not the whole stream."""
    log = FrontLog(spark, f"{out}/_front")

    def held_after(batch_id: int):
        if batch_id < 0:
            return None
        return spark.read.schema(HELD).parquet(f"{out}/_held/batch_id={batch_id}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            before = log.after(batch_id - 1)
            earlier = held_after(batch_id - 1)
            classified = event_time.late_status(
                batch, size_ms=size_ms, lateness_ms=lateness_ms, t_col=t_col, carry=before
            ).persist()
            after = _batch_front(batch, before, t_col)
            try:
                _write(event_time.window_firings(classified, earlier=earlier),
                       f"{out}/firings/batch_id={batch_id}")
                accepted, _ = event_time.split_late(classified)
                held = accepted.select("sensor", "window_start", "window_end", "seq", t_col, "n")
                if earlier is not None:
                    held = earlier.unionByName(held)
                if after is not None:
                    held = held.filter(F.col("window_end") + lateness_ms > F.lit(after))
                _write(held, f"{out}/_held/batch_id={batch_id}")
            finally:
                classified.unpersist()
            log.put(batch_id, after)
        finally:
            batch.unpersist()

    return handle


def rows_on_close_batches(spark: SparkSession, out: str, size_ms: int = 10_000,
                          offset_ms: int = 2_000, t_col: str = "event_ms"):
    """``foreachBatch`` handler: drop rows whose window already closed under
    the ascending per-row watermark (front - 1 ms), hold kept rows until the
    watermark passes their window's last millisecond, then emit them to
    ``out/emitted``.  Rows still open after a batch wait in ``out/_open``;
    ``flush_open`` emits them when the stream ends."""
    log = FrontLog(spark, f"{out}/_front")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            before = log.after(batch_id - 1)
            f = event_time.front(batch, t_col, carry=before)
            wm = F.col("_front") - 1
            rows = f.withColumn(
                "window_start", window_start(t_col, size_ms, offset_ms)
            ).withColumn("window_end", F.col("window_start") + size_ms)
            kept = rows.filter(wm.isNull() | (wm < F.col("window_end") - 1)).select(
                "seq", "sensor", t_col, "window_start", "window_end"
            )
            after = _batch_front(batch, before, t_col)
            waiting = kept
            prev_open = _read_open(spark, out, batch_id - 1)
            if prev_open is not None:
                waiting = prev_open.unionByName(kept)
            if after is None:
                closed = F.lit(False)
            else:
                closed = F.lit(after - 1) >= F.col("window_end") - 1
            waiting.persist()
            _write(waiting.filter(closed), f"{out}/emitted/batch_id={batch_id}")
            _write(waiting.filter(~closed), f"{out}/_open/batch_id={batch_id}")
            waiting.unpersist()
            log.put(batch_id, after)
        finally:
            batch.unpersist()

    return handle


def _read_open(spark: SparkSession, out: str, batch_id: int):
    if batch_id < 0:
        return None
    return spark.read.parquet(f"{out}/_open/batch_id={batch_id}")


def flush_open(spark: SparkSession, out: str, last_batch_id: int) -> None:
    """End of stream: every window closes, so the rows still waiting after
    ``last_batch_id`` are emitted."""
    waiting = _read_open(spark, out, last_batch_id)
    if waiting is not None:
        _write(waiting, f"{out}/emitted/batch_id=final")


CLOSING_SUMS = "sensor string, window_start long, window_end long, rows long, n_sum long, batch_id long, closed boolean"


def sums_on_close_batches(spark: SparkSession, out: str, size_ms: int = 10_000,
                          offset_ms: int = 2_000, t_col: str = "event_ms"):
    """``foreachBatch`` handler: sum ``n`` per sensor and window, and give each
    sum once, when the ascending per-row watermark (front - 1 ms) passes the
    window's last millisecond.  Rows of closed windows are dropped.

    Each batch is summed before the shuffle and added to the sums of the
    windows that the previous batch left open: one row per sensor and open
    window, whatever the number of readings.  ``closed_sums`` reads the result."""
    log = FrontLog(spark, f"{out}/_front")
    window = ["sensor", "window_start", "window_end"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            before = log.after(batch_id - 1)
            after = _batch_front(batch, before, t_col)
            start = window_start(t_col, size_ms, offset_ms)
            rows = event_time.front(batch, t_col, carry=before).withColumn("window_start", start)
            rows = rows.withColumn("window_end", F.col("window_start") + size_ms)
            in_time = F.col("_front").isNull() | (F.col("_front") < F.col("window_end"))
            sums = rows.filter(in_time).groupBy(*window).agg(
                F.count("*").alias("rows"), F.sum(F.col("n").cast("long")).alias("n_sum"))
            if batch_id > 0:
                waiting = _closing(spark, out).filter((F.col("batch_id") == batch_id - 1) & ~F.col("closed"))
                sums = sums.unionByName(waiting.select(*window, "rows", "n_sum")).groupBy(*window).agg(
                    F.sum("rows").alias("rows"), F.sum("n_sum").alias("n_sum"))
            closed = F.lit(False) if after is None else F.col("window_end") <= F.lit(after)
            sums.withColumn("closed", closed).write.mode("overwrite").partitionBy("closed").parquet(
                f"{out}/sums/batch_id={batch_id}")
            log.put(batch_id, after)
        finally:
            batch.unpersist()

    return handle


def _closing(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(CLOSING_SUMS).parquet(f"{out}/sums")


def closed_sums(spark: SparkSession, out: str, ended: bool = False) -> DataFrame:
    """Sums of the windows closed so far; those of all windows once the stream has ``ended``."""
    sums, fronts = _closing(spark, out), spark.read.schema("front long, batch_id long").parquet(f"{out}/_front")
    done = F.col("closed")
    if ended:
        done = done | (F.col("batch_id") == F.lit(fronts.agg(F.max("batch_id")).first()[0]))
    return sums.filter(done).select("sensor", "window_start", "window_end", "rows", "n_sum")


_PENDING = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("rows_before", T.LongType()),
])


def count_window_all_batches(spark: SparkSession, out: str, size: int = 2,
                             value: str = "value", order_col: str = "seq"):
    """``foreachBatch`` handler for unkeyed count windows on a stream.

    Rows are numbered over the whole stream: each batch continues from the
    row count left by the previous batch, numbered with the two-level prefix
    count.  Full windows (``size`` rows) are written to ``out/emitted`` per
    batch id as ``window_no, first_seq, value`` (values joined with no
    separator, a null adding nothing); the rows of the incomplete last
    window wait under ``out/_pending`` per batch id, with the running row
    count, so a replayed batch reads the same carry and writes the same
    output.
    """
    from eventflow.operators.prefix import Agg, block_of, prefix_scan

    def carry_of(batch_id: int):
        if batch_id < 0:
            return spark.createDataFrame([], _PENDING), 0
        pending = spark.read.schema(_PENDING).parquet(f"{out}/_pending/batch_id={batch_id}")
        first = pending.select("rows_before").first()
        return pending.filter(F.col("idx").isNotNull()), (first.rows_before if first else 0)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pending, before = carry_of(batch_id - 1)
        rows = batch.select(F.col(order_col).alias("seq"), F.col(value).alias("value"))
        numbered = prefix_scan(
            rows, [], [F.col("seq")], [Agg("_rn", "count", F.lit(1))],
            block=block_of(rows, "seq"),
        ).select((F.col("_rn") - 1 + F.lit(before)).alias("idx"), "seq", "value")
        numbered.persist()
        try:
            total = before + numbered.count()
            all_rows = numbered.unionByName(pending.select("idx", "seq", "value"))
            complete = (total // size) * size
            grouped = all_rows.filter(F.col("idx") < complete).groupBy(
                (F.col("idx") / size).cast("long").alias("window_no")
            ).agg(F.sort_array(F.collect_list(F.struct(
                "idx", "seq", F.coalesce("value", F.lit("")).alias("v")
            ))).alias("_rows"))
            grouped.select(
                "window_no", F.col("_rows")[0]["seq"].alias("first_seq"),
                F.array_join(F.col("_rows.v"), "").alias("value"),
            ).write.mode("overwrite").parquet(f"{out}/emitted/batch_id={batch_id}")
            all_rows.filter(F.col("idx") >= complete).withColumn(
                "rows_before", F.lit(total).cast("long")
            ).coalesce(1).write.mode("overwrite").parquet(f"{out}/_pending/batch_id={batch_id}")
            if total == complete:
                # No row waits: keep the running count in a marker row.
                spark.createDataFrame([(None, None, None, total)], _PENDING).coalesce(1).write.mode(
                    "append").parquet(f"{out}/_pending/batch_id={batch_id}")
        finally:
            numbered.unpersist()

    return handle


DICTIONARY = "code string, seq long, name string"


def snapshot_batches(spark: SparkSession, out: str):
    """``foreachBatch`` handler over valid dictionary updates (``seq, code,
    name``): after every update, every current entry, to ``out/snapshots``.

    The dictionary each batch leaves (one row per code: its latest write) is
    stored under its batch id in ``out/_dictionary``; the next batch starts
    from it.  A replayed batch reads the same stored dictionary and
    overwrites its own folders, so retries change nothing."""

    def previous(batch_id: int):
        if batch_id < 0:
            return None
        return spark.read.schema(DICTIONARY).parquet(f"{out}/_dictionary/batch_id={batch_id}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            before = previous(batch_id - 1)
            _write(lookups.snapshots(batch, initial=before), f"{out}/snapshots/batch_id={batch_id}")
            writes = batch.select("code", "seq", "name")
            if before is not None:
                writes = writes.unionByName(before)
            latest = writes.groupBy("code").agg(F.max_by(F.struct("seq", "name"), "seq").alias("w"))
            _write(latest.select("code", "w.seq", "w.name"), f"{out}/_dictionary/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return handle


def running_count_batches(spark: SparkSession, out: str, key: str, order: list[str],
                          count_col: str = "count", shape=None):
    """``foreachBatch`` handler: running count per key after every row, to
    ``out/rows``, with the counters carried from batch to batch.

    Each micro-batch is counted with the two-level prefix scan
    (``running.running_count``), which starts every key from the counter the
    previous batch stored under ``out/_state``, so a hot key is spread over
    many tasks within the batch instead of reaching one task.  The batch
    then stores the merged counters (one row per key) under its own batch
    id; a replayed batch reads the same counters and overwrites its own
    folders, so each row is emitted once.  ``shape`` (counted rows -> rows)
    shapes the rows before they are written, e.g. as topic records."""
    return _carried_running(
        spark, out, key, shape,
        scan=lambda batch, before: running.running_count(
            batch, key, order_by=order, out=count_col, initial=before),
        state=lambda batch: running.count_state(batch, key, out=count_col),
        merge=lambda a, b: a.unionByName(b).groupBy(key).agg(F.sum(count_col).alias(count_col)),
    )


def running_sum_batches(spark: SparkSession, out: str, key: str, value: str, order: list[str],
                        sum_col: str = "running_sum", shape=None):
    """``foreachBatch`` handler: cumulative sum of ``value`` per key after
    every row, carried from batch to batch as ``running_count_batches``
    carries counters (null values add nothing)."""
    return _carried_running(
        spark, out, key, shape,
        scan=lambda batch, before: running.running_sum(
            batch, key, value, order_by=order, out=sum_col, initial=before),
        state=lambda batch: running.sum_state(batch, key, value, out=sum_col),
        merge=lambda a, b: a.unionByName(b).groupBy(key).agg(F.sum(sum_col).alias(sum_col)),
    )


def running_extremes_batches(spark: SparkSession, out: str, key: str, value: str, label: str,
                             order: list[str], shape=None):
    """``foreachBatch`` handler: running extremes per key after every row
    (``running.running_extremes`` columns), carried from batch to batch as
    ``running_count_batches`` carries counters: the state is one row per key
    holding its minimum, maximum and first row so far."""
    return _carried_running(
        spark, out, key, shape,
        scan=lambda batch, before: running.running_extremes(
            batch, key, value, label, order_by=order, initial=before),
        state=lambda batch: running.extremes_state(batch, key, value, label, order_by=order),
        merge=lambda a, b: running.merge_extremes_states(a, b, key),
    )


def _carried_running(spark: SparkSession, out: str, key: str, shape, scan, state, merge):
    """Run ``scan(batch, state_before)`` per micro-batch, write its rows
    (through ``shape``) under the batch id, and store ``merge(state(batch),
    state_before)``, one row per key, for the next batch."""

    def previous(batch_id: int):
        if batch_id < 0:
            return None
        return spark.read.parquet(f"{out}/_state/batch_id={batch_id}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            before = previous(batch_id - 1)
            rows = scan(batch, before)
            _write(rows if shape is None else shape(rows), f"{out}/rows/batch_id={batch_id}")
            now = state(batch)
            if before is not None:
                now = merge(now, before)
            _write(now, f"{out}/_state/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return handle
