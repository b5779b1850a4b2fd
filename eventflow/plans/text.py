"""Jobs over text lines: tokens, word counts, windows and topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import epoch_ms, window_start
from eventflow.functions.text import space_tokens
from eventflow.operators import fold, tokens, windows
from eventflow.plans.sql_common import TOKENS
from eventflow.session import job, work_dir
from eventflow.sources.tables import read_table, stream_table
from eventflow.sources.topic import partition_of, topic_records, write_topic
from eventflow.streaming import carry


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines", "seq", "received_at", "value")


@job
def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Count of every word over all text lines: ``word, count``."""
    return tokens.word_count(read_table(spark, root, "text_lines", "value"))


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({TOKENS}) AS word FROM text_lines)
GROUP BY word
"""


@job
def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every line with its 0-based position: ``seq, pos, word``."""
    return tokens.tokenize(read_table(spark, root, "text_lines", "seq", "value"))


TOKENIZE_LINES_SQL = f"""
SELECT seq, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT seq, {TOKENS} AS t FROM text_lines)
"""


@job
def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Per token, in (seq, pos) order, the count of its word so far."""
    return tokens.running_word_count(read_table(spark, root, "text_lines", "seq", "value"))


@job
def running_reduce(spark: SparkSession, root: str) -> DataFrame:
    """A user's function of two records folded over each word's tokens, with the result
    after every token.  The function here keeps the word and adds the numbers, so the
    result is the word's count so far: ``seq, pos, word, count``."""
    toks = tokens.tokenize(read_table(spark, root, "text_lines", "seq", "value")).withColumn("count", F.lit(1).cast("long"))
    out = fold.running_reduce(toks, "word", ["word", "count"], lambda a, b: (a[0], a[1] + b[1]), ["seq", "pos"])
    return out.select("seq", "pos", "word", "count")


RUNNING_WORD_COUNT_SQL = f"""
SELECT seq, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM ({TOKENIZE_LINES_SQL})
"""


def count_records(counted: DataFrame, topic: str = "word-counts", n: int = 3) -> DataFrame:
    """Counted words as producer records: key ``word``, value ``word--count``, and every
    record of a word in one of ``n`` partitions."""
    text = F.concat(F.col("word"), F.lit("--"), F.col("count").cast("string"))
    records = topic_records(counted, key=F.col("word"), value=text, topic=topic, partition=partition_of("word", n=n))
    return records.select("seq", "pos", "key", F.col("value_bytes").alias("value"), "topic", "partition")


TOPIC_RECORDS = "seq long, pos int, key binary, value binary, topic string, partition int, batch_id long"


@job
def word_count_to_topic(spark: SparkSession, root: str, topic: str = "word-counts",
                        n: int = 3, folder: str | None = None, servers: str | None = None) -> DataFrame:
    """Running word counts as producer records (``count_records``), landed in a
    topic table and, with ``servers``, published to these brokers: ``seq, pos,
    key, value, topic, partition`` read back.  A later call with the same shared ``folder``
    counts on from there, over the lines that are new; a batch that breaks
    off is published again in place of its first attempt."""
    base = folder or work_dir(spark, "word-count-topic")
    lines = stream_table(spark, root, "text_lines", "seq", "value")
    count = carry.running_count_batches(
        spark, f"{base}/out", "word", ["seq", "pos"], shape=lambda counted: count_records(counted, topic, n))

    def count_and_publish(batch: DataFrame, batch_id: int) -> None:
        count(batch, batch_id)
        if servers:
            landed = spark.read.schema(TOPIC_RECORDS).parquet(f"{base}/out/rows")
            write_topic(landed.filter(F.col("batch_id") == batch_id), servers)

    tokens.tokenize(lines).writeStream.foreachBatch(count_and_publish).option(
        "checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(TOPIC_RECORDS).parquet(f"{base}/out/rows").drop("batch_id")


@job
def word_count_per_window(spark: SparkSession, root: str, size_ms: int = 10_000,
                          offset_ms: int = 2_000) -> DataFrame:
    """Words per tumbling window of arrival time:
    ``window_start, window_end, word, count``."""
    rows = read_table(spark, root, "text_lines", "received_at", "value")
    toks = rows.select(
        window_start(epoch_ms("received_at"), size_ms, offset_ms).alias("window_start"),
        F.explode(space_tokens("value")).alias("word"),
    )
    return toks.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count")).select(
        "window_start", (F.col("window_start") + size_ms).alias("window_end"), "word", "count"
    )


WORD_COUNT_PER_WINDOW_SQL = f"""
SELECT ws AS window_start, ws + 10000 AS window_end, word, count(*) AS count
FROM (SELECT 2000 + 10000 * floor(((epoch_us(received_at) // 1000) - 2000) / 10000)::BIGINT AS ws,
             unnest({TOKENS}) AS word
      FROM text_lines)
GROUP BY ws, word
"""


@job
def count_window_all_concat(spark: SparkSession, root: str, size: int = 2) -> DataFrame:
    """Each two consecutive lines of the whole stream concatenated:
    ``window_no, first_seq, value``."""
    return windows.count_windows_all(read_table(spark, root, "text_lines", "seq", "value"), size=size)


COUNT_WINDOW_ALL_CONCAT_SQL = """
SELECT window_no, min(seq) AS first_seq, string_agg(coalesce(value, ''), '' ORDER BY seq) AS value
FROM (SELECT seq, value, (row_number() OVER (ORDER BY seq) - 1) // 2 AS window_no FROM text_lines)
GROUP BY window_no
HAVING count(*) = 2
"""
