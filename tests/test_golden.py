"""Small hand-checked cases for windows, event time, count windows, joins,
bucketed output and restart from a checkpoint."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventflow.functions.time import duration_ms
from eventflow.operators import joins, windows
from eventflow.streaming.ingest import ingest_to_parquet
from tests.helpers import bag


def _timed(spark, times):
    rows = [(i + 1, t, "k", 1) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "seq long, event_ms long, sensor string, n int")


def test_sessions_of_the_one_per_second_pattern(spark):
    # n = 1..30, one per second from 0, with an extra 6 s pause after each tenth.
    rows, t = [], 0
    for n in range(1, 31):
        rows.append((n, t, "k", n))
        t += 1000 + (6000 if n % 10 == 0 else 0)
    df = spark.createDataFrame(rows, "seq long, event_ms long, sensor string, n int")
    got = windows.session_sums(df, "sensor", "event_ms", windows.reading_gap("n"), "n", block_size=3000)
    assert bag(got.select("session_start", "session_end", "n_sum").collect()) == bag(
        [(0, 14000, 55), (16000, 30000, 155), (32000, 46000, 255)]
    )


def test_sessions_touching_and_nested(spark):
    rows = [(i + 1, t, "k", n) for i, (t, n) in
            enumerate([(0, 1), (2000, 2), (4001, 10), (5000, 3), (8500, 4), (20000, 5)])]
    df = spark.createDataFrame(rows, "seq long, event_ms long, sensor string, n int")
    got = windows.session_sums(df, "sensor", "event_ms", windows.reading_gap("n"), "n")
    assert bag(got.select("session_start", "session_end", "n_sum").collect()) == bag(
        [(0, 4000, 3), (4001, 10500, 17), (20000, 22000, 5)]
    )


def test_count_windows(spark):
    lines = spark.createDataFrame([(i, f"k\t{i}") for i in range(1, 10)], "seq long, value string")
    got = windows.count_windows_all(lines, "value", 2, block_size=3)
    assert bag(got.select("value").collect()) == bag(
        [("k\t1k\t2",), ("k\t3k\t4",), ("k\t5k\t6",), ("k\t7k\t8",)]
    )
    keyed = spark.createDataFrame(list(enumerate("aababa", 1)), "seq long, key string")
    fired = windows.count_windows(keyed, "key", 3, block_size=2)
    assert bag(fired.collect()) == bag([("a", 0, 4, 3)])


def test_pair_joins(spark):
    lines = spark.createDataFrame(
        [(1, "left", "x"), (2, "right", "x"), (3, "left", "x"), (4, "right", "x")],
        "seq long, side string, value string",
    )
    once = joins.pair_join(lines)
    assert once.count() == 4 and {r.text for r in once.collect()} == {"x\tx"}
    cumulative = joins.cumulative_pair_join(lines, block_size=2)
    per_trigger = {r.trigger_seq: r["count"] for r in cumulative.groupBy("trigger_seq").count().collect()}
    assert per_trigger == {2: 1, 3: 2, 4: 4}


def test_ingest_restarts_exactly_once(spark, tmp_dir):
    lines = spark.createDataFrame(
        # Made-up lines; the marked one makes the first attempt fail once.
        [(1, "a"), (2, "b 中国"), (3, "c"), (4, "d")], "seq long, value string"
    )
    src = os.path.join(tmp_dir, "src")
    lines.coalesce(1).write.parquet(src)
    flag = os.path.join(tmp_dir, "failed-once")

    @F.pandas_udf("string")
    def fail_once(v: pd.Series) -> pd.Series:
        if v.str.contains("中国").any() and not os.path.exists(flag):
            open(flag, "w").close()
            raise RuntimeError("injected failure")
        return v

    stream = spark.readStream.schema(lines.schema).parquet(src).select(
        "seq", fail_once("value").alias("value")
    )
    table, ckpt = os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "ckpt")
    ingest_to_parquet(stream, table, ckpt, restarts=2)
    assert os.path.exists(flag)
    assert bag(spark.read.parquet(table).collect()) == bag(lines.collect())
    # A rerun over the same input commits nothing new.
    ingest_to_parquet(stream, table, ckpt)
    assert spark.read.parquet(table).count() == 4


def test_durations_need_units():
    assert duration_ms("2000 seconds") == 2_000_000
    assert duration_ms("3 s") == 3000 and duration_ms("100 ms") == 100 and duration_ms("2 hours") == 7_200_000
    with pytest.raises(ValueError):
        duration_ms("2000")
