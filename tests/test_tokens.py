from pyspark.sql import functions as F

from eventflow.operators import tokens
from tests.helpers import bag


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, value string")


def test_tokenize_edge_rules(spark):
    df = lines(spark, ["a b  ", " a  b", "", "  ", None, "x\ty  z"])
    got = bag(tokens.tokenize(df).collect())
    assert got == bag([
        (0, 0, "a"), (0, 1, "b"),
        (1, 0, ""), (1, 1, "a"), (1, 2, ""), (1, 3, "b"),
        (2, 0, ""),
        (5, 0, "x\ty"), (5, 1, ""), (5, 2, "z"),
    ])


def test_running_and_final_word_count(spark):
    df = lines(spark, ["a b a", "b a"])
    running = bag(tokens.running_word_count(df, block_size=1).select("word", "count").collect())
    assert running == bag([("a", 1), ("b", 1), ("a", 2), ("b", 2), ("a", 3)])
    final = bag(tokens.word_count(df).collect())
    assert final == [("a", 3), ("b", 2)]


def test_running_word_count_ignores_block_size(spark, sf001):
    df = spark.read.parquet(f"{sf001}/text_lines.parquet").select("seq", "value")
    results = [
        bag(tokens.running_word_count(df, block_size=b).collect()) for b in (None, 1000, 7)
    ]
    assert results[0] == results[1] == results[2]
    last = (
        tokens.running_word_count(df)
        .groupBy("word").agg(F.max("count").alias("c"))
    )
    assert bag(last.collect()) == bag(tokens.word_count(df).collect())
