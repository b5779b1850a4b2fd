import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventflow.operators.prefix import Agg, block_of, next_value, prefix_scan
from tests.helpers import bag

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(-5, 5)), min_size=1, max_size=40
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, block=st.integers(1, 12))
def test_prefix_scan_matches_single_window(spark, rows, block):
    data = [(i * 3, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v int")
    got = prefix_scan(
        df, ["k"], [F.col("seq")],
        [Agg("s", "sum", F.col("v")), Agg("c", "count", F.lit(1)),
         Agg("mx", "max", F.col("v")), Agg("mn", "min", F.col("v"))],
        block=block_of(df, "seq", block),
    )
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select(
        "*", F.sum("v").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("c"),
        F.max("v").over(w).alias("mx"), F.min("v").over(w).alias("mn"),
    )
    assert bag(got.collect()) == bag(exp.collect())


def test_strict_prefix_skips_repeated_rows(spark):
    df = spark.createDataFrame(
        [(1, 10), (2, 30), (2, 30), (3, 20)], "seq long, t long"
    )
    got = prefix_scan(
        df, [], [F.col("seq")], [Agg("front", "max", F.col("t"))],
        block=block_of(df, "seq", 2), strict_col="seq",
    )
    assert bag(got.collect()) == bag([(1, 10, None), (2, 30, 10), (2, 30, 10), (3, 20, 30)])


def test_next_value(spark):
    random.seed(3)
    data = [(k, s) for s in range(0, 60, 3) for k in ("x", "y") if random.random() < 0.7]
    df = spark.createDataFrame(data, "k string, seq long")
    got = next_value(df, ["k"], "seq", "nxt", block_size=5)
    w = Window.partitionBy("k").orderBy("seq")
    exp = df.withColumn("nxt", F.lead("seq").over(w))
    assert bag(got.collect()) == bag(exp.collect())


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    from eventflow.operators import lookups, tokens
    from eventflow.plans import dictionary
    from eventflow.sources.tables import read_table

    lines = read_table(spark, sf001, "text_lines", "seq", "value")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts, block in [("1", None), ("3", 7), ("8", 50)]:
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            counts = tokens.running_word_count(lines, block_size=block).collect()
            looked = lookups.lookup(dictionary.probes(spark, sf001),
                                    dictionary.valid_updates(spark, sf001), block_size=block).collect()
            results.append((bag(counts), bag(looked)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
