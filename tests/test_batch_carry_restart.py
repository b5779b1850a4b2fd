"""Micro-batch jobs that carry a table from batch to batch (the current
dictionary, rows of windows still open to late rows, per-key counters)
survive a failure: a
batch that fails after writing its output is replayed, reads the same carry
and overwrites its own folders, so nothing is lost or repeated."""

import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from eventflow.operators import lookups, tokens
from eventflow.streaming import carry, replay
from tests.helpers import bag


def _fails_once_after(handler, batch_no: int, flag: str):
    """Run ``handler``; at ``batch_no`` raise once after it wrote its output."""

    def handle(batch, batch_id):
        handler(batch, batch_id)
        if batch_id == batch_no and not os.path.exists(flag):
            open(flag, "w").close()
            raise RuntimeError("injected failure")

    return handle


def _run_with_restart(spark, stream, handler, ckpt):
    def run():
        q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", ckpt)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    try:
        run()
        raise AssertionError("the injected failure did not happen")
    except Exception as exc:
        assert "injected failure" in str(exc)
    run()


def test_snapshots_survive_a_failure(spark, tmp_dir):
    # Made-up updates: codes rewritten, repeated and added over time.
    rows = [(1, "AA", "one"), (2, "BB", "two"), (3, "AA", "uno"), (4, "CC", "three"),
            (5, "BB", "dos"), (5, "BB", "dos"), (6, "DD", "four"), (7, "AA", "eins"),
            (8, "CC", "tres"), (9, "EE", "five"), (10, "BB", "zwei")]
    updates = spark.createDataFrame(rows, "seq long, code string, name string")
    src = replay.replay(spark, updates, "seq", os.path.join(tmp_dir, "in"), rows_per_batch=3)
    out = os.path.join(tmp_dir, "out")
    handler = _fails_once_after(carry.snapshot_batches(spark, out), 1,
                                os.path.join(tmp_dir, "failed-once"))
    _run_with_restart(spark, src, handler, os.path.join(tmp_dir, "ckpt"))
    got = spark.read.parquet(f"{out}/snapshots").select("upd_seq", "code", "name", "text")
    assert bag(got.collect()) == bag(lookups.snapshots(updates).collect())


def test_running_word_count_carried_by_batch_survives_a_failure(spark, tmp_dir):
    # Made-up lines with one frequent word, so it crosses every batch.
    lines = spark.createDataFrame(
        [(i, v) for i, v in enumerate(
            ["a b a", "b c", "a", "c c a", "b a", "a b c", "c", "b b", "a a a", "c a"], start=1)],
        "seq long, value string",
    )
    src = replay.replay(spark, lines, "seq", os.path.join(tmp_dir, "in"), rows_per_batch=2)
    out = os.path.join(tmp_dir, "out")
    handler = _fails_once_after(carry.running_count_batches(spark, out, "word", ["seq", "pos"]), 2,
                                os.path.join(tmp_dir, "failed-once"))
    _run_with_restart(spark, tokens.tokenize(src), handler, os.path.join(tmp_dir, "ckpt"))
    got = spark.read.parquet(f"{out}/rows").select("seq", "pos", "word", "count")
    expected = tokens.running_word_count(lines, block_size=2).select("seq", "pos", "word", "count")
    assert bag(got.collect()) == bag(expected.collect())


def test_running_extremes_carried_by_batch_keep_the_earliest_tie(spark, tmp_dir):
    from eventflow.operators import running

    # Made-up score lines: equal minima and maxima land in different batches.
    rows = [(1, "a", 5, "a1"), (2, "b", 2, "b1"), (3, "a", 3, "a2"), (4, "a", 3, "a3"),
            (5, "b", 2, "b2"), (6, "a", 9, "a4"), (7, "a", 9, "a5"), (8, "b", 1, "b3"),
            (9, "a", 3, "a6"), (10, "b", 7, "b4")]
    df = spark.createDataFrame(rows, "seq long, g string, v int, name string")
    src = replay.replay(spark, df, "seq", os.path.join(tmp_dir, "in"), rows_per_batch=2)
    out = os.path.join(tmp_dir, "out")
    handler = _fails_once_after(carry.running_extremes_batches(spark, out, "g", "v", "name", ["seq"]), 2,
                                os.path.join(tmp_dir, "failed-once"))
    _run_with_restart(spark, src, handler, os.path.join(tmp_dir, "ckpt"))
    cols = ["seq", "g", "min_value", "min_label", "max_value", "max_label", "first_label"]
    got = spark.read.parquet(f"{out}/rows").select(*cols)
    expected = running.running_extremes(df, "g", "v", "name").select(*cols)
    assert bag(got.collect()) == bag(expected.collect())
    last_a = {r.seq: r for r in got.collect()}[9]
    assert (last_a.min_label, last_a.max_label, last_a.first_label) == ("a2", "a4", "a1")


@settings(max_examples=4, deadline=None)
@given(
    words=st.lists(st.sampled_from(["hot", "hot", "hot", "x", "y", "z"]), min_size=1, max_size=30),
    per_batch=st.integers(1, 7),
)
def test_carried_counts_do_not_depend_on_batch_size(spark, words, per_batch):
    import tempfile

    from eventflow.operators import running

    # Made-up keyed rows with one hot key; any micro-batch size.
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "seq long, k string")
    folder = tempfile.mkdtemp(prefix="eventflow-test-")
    src = replay.replay(spark, df, "seq", os.path.join(folder, "in"), rows_per_batch=per_batch)
    out = os.path.join(folder, "out")
    q = (src.writeStream.foreachBatch(carry.running_count_batches(spark, out, "k", ["seq"]))
         .option("checkpointLocation", os.path.join(folder, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(f"{out}/rows").select("seq", "k", "count")
    expected = running.running_count(df, "k", block_size=2).select("seq", "k", "count")
    assert bag(got.collect()) == bag(expected.collect())
