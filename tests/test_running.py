"""Running concatenation and user reduce against single-window versions,
with blocks small enough that keys cross many block boundaries."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventflow.functions.parse import delimited
from eventflow.operators import fold, running
from tests.helpers import bag

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.one_of(st.none(), st.integers(-9, 9))),
    min_size=1, max_size=40,
)


def _frame(spark, rows):
    data = [(i * 2, k, v, None if v is None else f"w{v}") for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, k string, v int, s string")


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, block=st.integers(1, 15))
def test_running_concat_matches_whole_key_window(spark, rows, block):
    df = _frame(spark, rows)
    got = running.running_concat(df, "k", "s", block_size=block, sep="|")
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    seen = F.collect_list("s").over(w)
    exp = df.select("*", F.when(F.size(seen) > 0, F.array_join(seen, "|")).alias("concat"))
    assert bag(got.collect()) == bag(exp.collect())


@pytest.mark.parametrize("block_rows", [1000, 7])
@pytest.mark.parametrize("fn", [
    lambda a, b: (b[0], a[1] - b[1]),
    lambda a, b: a,
    lambda a, b: b,
    lambda a, b: (a[0] + b[0], None if b[1] is None else b[1] // 2),
], ids=["subtract", "first", "second", "mixed"])
def test_running_reduce_equals_a_plain_fold(spark, fn, block_rows):
    # Made-up records with nulls, numbers beyond 2^53 and a key of half the rows.
    pick = random.Random(5)
    rows = [(i if i else None, pick.choice(["a", "a", "b", "c", None]), f"s{i}", 2**53 + 2 * i + 1) for i in range(40)]
    held, expected = {}, []
    for seq, key, s, v in rows:
        held[key] = fn(held[key], (s, v)) if key in held else (s, v)
        expected.append((seq, key, *held[key]))
    df = spark.createDataFrame(rows, "seq long, k string, s string, v long").repartition(3)
    assert bag(fold.running_reduce(df, "k", ["s", "v"], fn, block_rows=block_rows).collect()) == bag(expected)


def test_delimited_lines(spark):
    df = spark.createDataFrame(
        [("1000\ts1\t5",), ("1000\ts1",), ("x\ts1\t5",), ("2000\ts2\t7\textra",), (" 3\ts\t1",),
         (None,), ("3000\ts3\t7\t\t",)],
        "line string",
    )
    p = df.select(delimited("line", "\t", [("t", "long"), ("key", "string"), ("n", "int")]).alias("p"))
    got = p.select("p.t", "p.key", "p.n", "p.valid").collect()
    assert bag(got) == bag([(1000, "s1", 5, True), (None, None, None, False),
                            (None, None, None, False), (2000, "s2", 7, True),
                            (None, None, None, False), (None, None, None, False),
                            (3000, "s3", 7, True)])
