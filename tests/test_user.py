"""User-function surfaces: per-task set-up and clean-up, mergeable
aggregates and table functions."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators import user
from tests.helpers import bag


def test_cleanup_runs_when_the_transform_fails(spark, tmp_dir):
    df = spark.range(0, 100, numPartitions=4).select(F.col("id").alias("seq"))
    schema = T.StructType([T.StructField("seq", T.LongType())])

    def setup(task):
        return os.path.join(tmp_dir, f"task-{task}")

    def cleanup(marker):
        open(marker, "w").close()

    def boom(pdf, task, resource):
        raise RuntimeError("made-up failure")

    with pytest.raises(Exception):
        user.with_task_setup(df, schema, boom, setup, cleanup).collect()
    assert any(name.startswith("task-") for name in os.listdir(tmp_dir))


def test_user_aggregate_merges_like_a_built_in(spark):
    rows = [(k, v) for k in ("a", "b", None) for v in (1, 2, None, 40)] + [("hot", 1)] * 50
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    total = user.UserAggregate(
        create=lambda: 0,
        add=lambda acc, v: acc + (0 if v is None or pd.isna(v) else int(v)),
        merge=lambda a, b: a + b,
        result=lambda acc: acc,
        acc_type=T.LongType(),
        result_type=T.LongType(),
    )
    many = spark.range(3000).select((F.col("id") % 700).cast("string").alias("k"), F.col("id").cast("int").alias("v"))
    for rows, most_groups in ((df, 100), (df, 1), (many, 50)):
        got = user.aggregate(rows, ["k"], "v", total, "s", most_groups)
        expected = rows.groupBy("k").agg(F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("s"))
        assert bag(got.collect()) == bag(expected.collect())


def test_table_function_positions(spark):
    df = spark.createDataFrame([(1, "a,b"), (2, None), (3, "")], "seq long, value string")
    got = user.flat_map(df, "value", lambda v: v.split(","))
    assert bag(got.collect()) == bag([(1, 0, "a"), (1, 1, "b"), (3, 0, "")])


def test_window_function_gets_whole_windows_and_exact_integers(spark):
    big = 2**60 + 1  # a float cannot hold it
    rows = [(k, w, big + i if k != "b" else None) for k in ("a", "b", None) for w in (0, 10, None) for i in range(7)]
    rows += [("hot", 0, i) for i in range(25_000)] + [("z", 0, big)]
    df = spark.createDataFrame(rows, "k string, w long, v long").repartition(5)
    schema = T.StructType([*df.schema.fields, T.StructField("n", T.LongType())])

    def sized(key, batches):
        parts = list(batches)
        n = sum(len(part) for part in parts)
        for part in parts:
            assert all(part[c].isna().all() if pd.isna(of) else (part[c] == of).all() for c, of in zip(["k", "w"], key))
            yield part.assign(n=n)

    got = user.per_window(df, ["k", "w"], sized, schema)
    sizes = {"hot": 25_000, "z": 1}
    assert bag(got.collect()) == bag([(k, w, v, sizes.get(k, 7)) for k, w, v in rows])


def test_small_windows_share_python_batches(spark, capsys):
    df = spark.range(0, 4000, numPartitions=2).select("id", (F.col("id") / 2).cast("long").alias("w"))
    got = user.per_window(df, ["w"], lambda key, batches: batches, df.schema)
    assert bag(got.collect()) == bag(df.collect())
    got.explain()
    assert "FlatMapGroups" not in capsys.readouterr().out  # it would build frames and a batch for each window
