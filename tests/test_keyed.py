"""User logic over keyed state: states pass from batch to batch, and keys are cheap."""

import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.streaming import keyed
from tests.helpers import bag

OUT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()), T.StructField("seen", T.LongType())])


def _count(key, row, state):
    seen = (0 if state is None else state[0]) + 1
    return [(row["seq"], key, seen)], None if row["last"] else (seen,)


def test_states_pass_from_batch_to_batch_and_a_replay_changes_nothing(spark, tmp_dir):
    rows = [(i, k, (i, k) == (3, "b")) for i in range(6) for k in ("a", "b", None)]
    handle = keyed.process_batches(spark, tmp_dir, "k", ["seq"], _count, "seen long", OUT)
    parts = [spark.createDataFrame([r for r in rows if r[0] // 2 == n], "seq long, k string, last boolean") for n in range(3)]
    # the first batch and the second arrive again after a failure
    for n in (0, 0, 1, 1, 2):
        handle(parts[n].orderBy(F.desc("seq")), n)
    # the state of b is dropped with its fourth row
    expected = [(i, k, i - 3 if k == "b" and i > 3 else i + 1) for i, k, _ in rows]
    assert bag(keyed.emitted(spark, tmp_dir, OUT).collect()) == bag(expected)


def test_many_keys_cost_little_more_than_their_rows(spark, tmp_dir):
    def run(name, keys):
        rows = spark.range(40_000).select(F.col("id").alias("seq"), (F.col("id") % keys).cast("string").alias("k"), F.lit(False).alias("last"))
        start = time.monotonic()
        keyed.process_batches(spark, f"{tmp_dir}/{name}", "k", ["seq"], _count, "seen long", OUT)(rows, 0)
        return time.monotonic() - start

    run("first", 10)
    few, many = run("few", 10), run("many", 40_000)
    assert keyed.emitted(spark, f"{tmp_dir}/many", OUT).where("seen = 1").count() == 40_000
    assert many < 5 * few + 3
