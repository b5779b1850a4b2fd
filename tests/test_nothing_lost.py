"""Rows survive reruns, late arrival and damaged state."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from eventflow.functions.parse import int32, json_object
from eventflow.operators import lookups, running
from eventflow.plans.outputs import write_sessions
from eventflow.plans.topics import land_json_records
from eventflow.sources.topic import starting_offsets_json
from eventflow.streaming import carry, replay


def test_batches_of_one_hour_stay_side_by_side(spark, tmp_dir):
    rows = spark.range(3).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(1).cast("long").alias("key_id"),
        F.lit(1).cast("long").alias("user"), F.lit(1).alias("k"), F.lit("a").alias("act"), F.lit("n").alias("note"), F.lit(b"x").alias("raw"),
        F.timestamp_seconds(F.lit(0)).alias("timestamp"), F.when(F.col("id") < 2, "ok").otherwise("reject").alias("status"))
    for batch, which in (("a", "offset != 1"), ("b", "offset = 1"), ("a", "offset != 1")):
        land_json_records(rows.where(which), f"{tmp_dir}/main", f"{tmp_dir}/bad", batch)
    assert sorted(r.offset for r in spark.read.parquet(f"{tmp_dir}/main").collect()) == [0, 1]
    assert [r.offset for r in spark.read.parquet(f"{tmp_dir}/bad").collect()] == [2]
    for batch in ("a", "b", "b"):
        write_sessions(spark.createDataFrame([(batch, 0)], "sensor string, session_start long"), f"{tmp_dir}/sessions", batch)
    assert sorted(r.sensor for r in spark.read.parquet(f"{tmp_dir}/sessions").collect()) == ["a", "b"]


def test_rows_without_an_order_value_come_first(spark):
    rows = spark.createDataFrame([(None, "a", 1), (2, "a", 2), (1, "a", 4)], "seq long, k string, v int")
    assert sorted((r.v, r.running_sum) for r in running.running_sum(rows, "k", "v").collect()) == [(1, 1), (2, 7), (4, 5)]
    probes = spark.createDataFrame([(1, "AA", 5), (2, "AA", None)], "seq long, code string, probe_ms long")
    updates = spark.createDataFrame([(1, "AA", 3, "one")], "seq long, code string, upd_ms long, name string")
    assert sorted((r.seq, r.matched) for r in lookups.lookup(probes, updates).collect()) == [(1, True), (2, False)]


def test_missing_state_stops_the_stream(spark, tmp_dir):
    handle = carry.running_count_batches(spark, tmp_dir, "k", ["seq"])
    batch = lambda *seqs: spark.createDataFrame([(s, "a") for s in seqs], "seq long, k string")
    handle(batch(1, 2), 0)
    handle(batch(3), 1)
    assert spark.read.parquet(f"{tmp_dir}/rows/batch_id=1").first()["count"] == 3
    shutil.rmtree(f"{tmp_dir}/_state/batch_id=1")  # written by this test
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        handle(batch(4), 2)


def test_numbers_and_objects_with_anything_after_them_are_rejected(spark):
    numbers = ["5", "+5", "-07", "5\n", "5\r", " 5", "5 ", "", None]
    got = spark.createDataFrame([(n,) for n in numbers], "t string").select(int32("t")).collect()
    assert [r[0] for r in got] == [5, 5, -7] + [None] * 6
    good = ['{"a":1}', ' {"a":{"b":[1,2]}}\n', "{}"]
    bad = ['{"a":1} x', '{"a":1} ]', '{"a":1}}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},"b":2', "[1]", "1", "", "{", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in rows.select(json_object("t").isNotNull()).collect()] == [True] * len(good) + [False] * len(bad)


def test_offsets_name_every_partition():
    assert starting_offsets_json("t", {1: 7}, 3) == '{"t": {"0": -2, "1": 7, "2": -2}}'
    with pytest.raises(ValueError):
        starting_offsets_json("t", {1: 7})
