"""Blocks of the order column hold about as many rows each, whatever its values."""

from pyspark.sql import functions as F

from eventflow.operators import running
from eventflow.operators.prefix import auto_blocks, block_at
from eventflow.streaming import replay

ROWS = 40_000


def blocks(df, rows=1000):
    cut = df.select("t", block_at(auto_blocks(df, "t", rows), F.col("t")).alias("block"))
    found = cut.groupBy("block").agg(F.count("*").alias("n"), F.min("t").alias("low"), F.max("t").alias("high")).orderBy("block").collect()
    assert all(a.high < b.low for a, b in zip(found, found[1:]))  # blocks follow the order
    return [r.n for r in found]


def test_outliers_do_not_gather_rows_in_one_block(spark):
    base = spark.range(ROWS).select((F.col("id") * 7 + 1_700_000_000_000).alias("t"))
    far = spark.createDataFrame([(0,), (253_402_300_799_000,), (-9_000_000_000_000_000_000,), (9_000_000_000_000_000_000,)], "t long")
    for df in (base, base.union(far), base.select((F.col("t") + 1_800_000_000_000_000_000).alias("t"))):
        assert sum(blocks(df)) == df.count()
        assert max(blocks(df)) <= 2000


def test_uneven_values_and_large_tables_are_cut_evenly(spark):
    df = spark.range(ROWS).select(F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(F.col("id") * 1_000_000_000).alias("t"))
    assert max(blocks(df, 1000)) <= 2000
    assert max(blocks(df, 50)) <= 100  # more blocks than cells


def test_small_empty_and_null_columns(spark):
    assert blocks(spark.createDataFrame([(5,), (5,), (9,)], "t long")) == [3]
    assert blocks(spark.createDataFrame([], "t long")) == []
    df = spark.createDataFrame([(None,)], "t long")
    assert df.select(block_at(auto_blocks(df, "t"), F.col("t"))).first()[0] is None


def test_running_sum_over_wide_sequence_numbers(spark):
    rows = [(1_800_000_000_000_000_000 + i, "a", i) for i in range(50)] + [(1, "a", 1000), (253_402_300_799_000, "a", 1)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    got = {r.seq: r.running_sum for r in running.running_sum(df, key="k", value="v", order_by="seq").collect()}
    total = 0
    for seq, _, v in sorted(rows):
        total += v
        assert got[seq] == total


def test_replayed_batches_are_even_and_written_by_many_tasks(spark, tmp_dir, monkeypatch):
    # One value far off must not gather the rest in one micro-batch.
    monkeypatch.setattr(replay, "FILE_ROWS", 50)
    rows = spark.createDataFrame([(i, i) for i in range(399)] + [(10**15, 399)], "seq long, n int")
    sizes = []

    def handle(batch, batch_id):
        sizes.append((batch.count(), batch.agg({"n": "min"}).first()[0], len(batch.inputFiles())))

    stream = replay.replay(spark, rows, "seq", f"{tmp_dir}/in", rows_per_batch=100)
    stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{tmp_dir}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    assert sum(n for n, _, _ in sizes) == 400 and all(90 <= n <= 110 for n, _, _ in sizes)
    assert [first for _, first, _ in sizes] == sorted(first for _, first, _ in sizes) and len(sizes) == 4
