"""Jobs that save keyed state and resume from it give the same result as
one uninterrupted run, wherever the cut falls."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventflow.operators.prefix import Agg, block_of, prefix_scan
from eventflow.plans import dictionary, outputs, text, topics
from tests.helpers import bag

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(-5, 5)), min_size=1, max_size=30
)


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, cut=st.integers(0, 30), block=st.integers(1, 9))
def test_prefix_scan_resumes_from_initial_state(spark, rows, cut, block):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, k string, v int")
    aggs = [Agg("s", "sum", F.col("v")), Agg("c", "count", F.lit(1)),
            Agg("mx", "max", F.col("v")), Agg("mn", "min", F.col("v"))]
    whole = prefix_scan(df, ["k"], [F.col("seq")], aggs, block=block_of(df, "seq", block))
    before, after = df.filter(F.col("seq") < cut), df.filter(F.col("seq") >= cut)
    state = before.groupBy("k").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("c"),
                                    F.max("v").alias("mx"), F.min("v").alias("mn"))
    resumed = prefix_scan(after, ["k"], [F.col("seq")], aggs, block=block_of(after, "seq", block),
                          initial=state)
    assert bag(resumed.collect()) == bag(whole.filter(F.col("seq") >= cut).collect())


def test_counter_and_ttl_lookup_resume_at_any_cut(spark, sf001):
    counter = bag(dictionary.keyed_state_counter(spark, sf001).collect())
    ttl = bag(dictionary.code_lookup_ttl(spark, sf001).collect())
    for cut in (-1, 100, 10**12):
        assert bag(dictionary.keyed_state_counter(spark, sf001, cut=cut).collect()) == counter
    for cut_ms in (0, 10**15):
        assert bag(dictionary.code_lookup_ttl(spark, sf001, cut_ms=cut_ms).collect()) == ttl


def test_a_second_call_with_the_same_folder_continues(spark, tmp_dir):
    lines = spark.range(9).select(F.col("id").alias("seq"), F.col("id").cast("string").alias("value"))
    records = spark.range(9).select(
        F.lit(None).cast("binary").alias("key"), F.col("id").cast("string").cast("binary").alias("value"), F.lit("app-lines").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"), F.lit(0).alias("timestampType"))
    for rows, order, name, job in (
        (lines, "seq", "text_lines", outputs.resumable_ingest), (records, "offset", "topic_records", topics.topic_lines_to_hourly_text),
    ):
        for part, n in ((F.col(order) < 4, 4), (F.col(order) >= 4, 9)):
            rows.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/{name}.parquet")
            found = job(spark, tmp_dir, folder=f"{tmp_dir}/job-{name}")
            assert sorted(int(r.value) for r in found.collect()) == list(range(n))


def test_published_counts_and_landed_events_continue(spark, tmp_dir):
    events = [(i, b'{"user": %d}' % i, "app-events", 0, i, i) for i in range(6)] + [(6, b"{", "app-events", 0, 6, 6)]
    lines = [(i, "a b a") for i in range(5)]
    for part in (slice(0, 2), slice(2, None)):
        table = spark.createDataFrame(events[part], "id int, value binary, topic string, partition int, offset long, s long")
        table.select(F.lit(None).cast("binary").alias("key"), "value", "topic", "partition", "offset", F.timestamp_seconds("s").alias("timestamp"),
                     F.lit(0).alias("timestampType")).write.mode("append").parquet(f"{tmp_dir}/topic_records.parquet")
        spark.createDataFrame(lines[part], "seq long, value string").write.mode("append").parquet(f"{tmp_dir}/text_lines.parquet")
        landed = topics.topic_json_to_parquet_with_quarantine(spark, tmp_dir, folder=f"{tmp_dir}/landing").collect()
        counted = text.word_count_to_topic(spark, tmp_dir, folder=f"{tmp_dir}/counts").collect()
        assert sorted(r.user for r in landed) == list(range(6))[: part.stop]
        n = part.stop or 5
        assert sorted(r.value.decode() for r in counted) == sorted([f"a--{i + 1}" for i in range(2 * n)] + [f"b--{i + 1}" for i in range(n)])


def test_file_changes_continue_from_their_manifest(spark, sf001, tmp_dir):
    once = bag(dictionary.dict_file_changes(spark, sf001).collect())
    for _ in range(2):
        assert bag(dictionary.dict_file_changes_resumable(spark, sf001, folder=f"{tmp_dir}/job").collect()) == once
