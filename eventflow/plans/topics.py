"""Jobs over topic records (Kafka layout): decoding, JSON parsing, word
counts and archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.json_fields import field_profile
from eventflow.functions.text import utf8_text
from eventflow.operators import tokens, windows
from eventflow.operators.prefix import Agg, block_of, prefix_scan
from eventflow.session import job, work_dir
from eventflow.sinks import archive
from eventflow.sinks import files as sinks
from eventflow.sources import topic as topics
from eventflow.sources.tables import read_table, stream_table
from eventflow.streaming import latest

RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records", *RECORD_COLUMNS)


@job
def read_topic_strings(spark: SparkSession, root: str, topic: str = "app-lines",
                       start="earliest") -> DataFrame:
    """Records of one topic from ``start`` as strings:
    ``topic, partition, offset, record``."""
    return topics.decode_records(topics.from_start(records(spark, root), topic, start))


@job
def topic_word_count(spark: SparkSession, root: str, topic: str = "app-lines",
                     start="earliest") -> DataFrame:
    """Word counts over the decoded payloads of one topic: ``word, count``."""
    recs = topics.from_start(records(spark, root), topic, start).filter(F.col("value").isNotNull())
    return tokens.word_count(recs.select(utf8_text("value").alias("value")))


@job
def parse_json_records(spark: SparkSession, root: str, topic: str = "app-events") -> DataFrame:
    """JSON keys and values of one topic parsed, rejects flagged:
    ``topic, partition, offset, status, key_id, user, k, act, note, raw``."""
    parsed = topics.parse_json_records(records(spark, root).filter(F.col("topic") == topic))
    return parsed.drop("timestamp")


@job
def topic_lines_to_hourly_text(spark: SparkSession, root: str, topic: str = "app-lines",
                               zone: str = "Asia/Shanghai", folder: str | None = None) -> DataFrame:
    """Archive one topic's payloads as hourly text folders by record time,
    from a checkpointed stream (each record written once across restarts).
    A later call with the same shared ``folder`` continues the archive.
    Returns the committed files read back: ``year, day, hour, value``."""
    base = folder or work_dir(spark, "topic-archive")
    stream = stream_table(spark, root, "topic_records", *RECORD_COLUMNS)
    lines = stream.filter((F.col("topic") == topic) & F.col("value").isNotNull()).select(
        "timestamp", utf8_text("value").alias("value")
    )
    sinks.write_hourly_text(lines, f"{base}/out", time_col="timestamp", zone=zone,
                            checkpoint=f"{base}/checkpoint")
    return sinks.read_text_buckets(spark, f"{base}/out").select("year", "day", "hour", "value")


MAIN_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key_id", T.LongType()),
    T.StructField("user", T.LongType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("act", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("hour", T.StringType()),
])


def land_json_records(parsed: DataFrame, main_path: str, quarantine_path: str, batch_id: str) -> None:
    """Write ok rows to the main table by ``hour`` (UTC) and rejects with
    their raw bytes to the quarantine table.  Each batch of records has a
    ``batch_id`` and partitions of its own within an hour: landing it again
    replaces its rows, and other batches of that hour stay."""
    ok = parsed.filter(F.col("status") == "ok").select(
        "topic", "partition", "offset", "key_id", "user", "k", "act", "note",
        sinks.hour_bucket("timestamp").alias("hour"), F.lit(batch_id).alias("batch_id"),
    )
    sinks.write_partitioned_parquet(ok, main_path, ["hour", "batch_id"])
    bad = parsed.filter(F.col("status") == "reject").select(
        "topic", "partition", "offset", "raw", sinks.hour_bucket("timestamp").alias("hour"), F.lit(batch_id).alias("batch_id")
    )
    sinks.write_partitioned_parquet(bad, quarantine_path, ["hour", "batch_id"])


@job
def topic_json_to_parquet_with_quarantine(spark: SparkSession, root: str, topic: str = "app-events",
                                          folder: str | None = None) -> DataFrame:
    """Parsed JSON records landed in hourly Parquet, rejects quarantined, by a
    checkpointed stream: a batch that breaks off is landed again in place of
    its first attempt.  A later call with the same shared ``folder`` lands
    the records that are new.  Returns the main table read back."""
    base = folder or work_dir(spark, "topic-landing")

    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = topics.parse_json_records(batch).persist()
        try:
            land_json_records(parsed, f"{base}/main", f"{base}/quarantine", str(batch_id))
        finally:
            parsed.unpersist()

    stream = stream_table(spark, root, "topic_records", *RECORD_COLUMNS).filter(F.col("topic") == topic)
    stream.writeStream.foreachBatch(land).option("checkpointLocation", f"{base}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    return sinks.read_parquet_buckets(spark, f"{base}/main", MAIN_SCHEMA).select(MAIN_SCHEMA.names)


@job
def topic_audit(spark: SparkSession, root: str) -> DataFrame:
    """Health of each topic partition before jobs rely on it: lost offsets,
    producer retries (equal to the record one offset before), null and
    unreadable payloads, and how far timestamps fall behind."""
    text = F.col("value").cast("string")
    rows = records(spark, root).select(
        "topic", "partition", "offset", F.unix_millis("timestamp").alias("ms"),
        # Stands for the record's content, so that payloads stay out of the scan.
        F.struct(F.sha2("key", 256).alias("key"), F.sha2("value", 256).alias("value"), "timestamp").alias("content"),
        F.col("value").isNull().alias("no_value"), (~F.is_valid_utf8(text)).alias("bad_text"),
    )
    seen = prefix_scan(
        rows, ["topic", "partition"], [F.col("offset")],
        [Agg("before", "max", F.struct("offset", "content")), Agg("front", "max", F.col("ms"))],
        block=block_of(rows, "offset"), include_current=False,
    )
    retry = (F.col("before.offset") == F.col("offset") - 1) & F.col("before.content").eqNullSafe(F.col("content"))
    first, last, n = F.min("offset"), F.max("offset"), F.count("*")
    return seen.groupBy("topic", "partition").agg(
        first.alias("first_offset"), last.alias("last_offset"), n.alias("records"),
        (last - first + 1 - n).alias("missing_offsets"), F.count_if(retry).alias("retries"),
        F.count_if("no_value").alias("null_values"), F.count_if("bad_text").alias("bad_text"),
        F.greatest(F.lit(0).cast("long"), F.max(F.col("front") - F.col("ms"))).alias("max_behind_ms"),
    )


@job
def topic_latest_per_key(spark: SparkSession, root: str, topic: str = "app-events", folder: str | None = None) -> DataFrame:
    """The latest record of every key of a topic, deleted keys left out: ``key,
    value, timestamp, partition, offset``.  A later call with the same shared
    ``folder`` reads only the records that are new since."""
    table = folder or work_dir(spark, "latest-per-key")
    latest.update_latest(spark, records(spark, root).filter(F.col("topic") == topic), table)
    return latest.read_latest(spark, table)


@job
def topic_field_profile(spark: SparkSession, root: str, topic: str = "app-events") -> DataFrame:
    """The fields in a topic's JSON events, at any depth: ``path, type, records``."""
    return field_profile(read_table(spark, root, "topic_records", "topic", "value").filter(F.col("topic") == topic))


ARCHIVED = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("hour", T.StringType()),
])


@job
def compact_hourly_archive(spark: SparkSession, root: str, rows_per_file: int = archive.ROWS_PER_FILE) -> DataFrame:
    """All records archived by hour (UTC) in a file for each task and hour, as a
    continuous job leaves them, then merged into few files: ``topic,
    partition, offset, value, hour, file`` read back."""
    folder = work_dir(spark, "hourly-archive")
    rows = records(spark, root).withColumn("hour", sinks.hour_bucket("timestamp")).select(ARCHIVED.names)
    archive.write_archive(rows.repartition(spark.sparkContext.defaultParallelism), folder, ["hour"])
    archive.merge_files(spark, folder, ARCHIVED, rows_per_file=rows_per_file)
    return archive.read_archive(spark, folder, ARCHIVED)


@job
def topic_user_sessions(spark: SparkSession, root: str, topic: str = "app-events", gap_ms: int = 1_800_000) -> DataFrame:
    """Sessions of a topic's users, which end after ``gap_ms`` without an event:
    ``user, session_start, session_end, events, first_act, last_act``.
    Unreadable records and producer retries do not count."""
    sent = topics.mark_retries(records(spark, root).filter(F.col("topic") == topic)).filter("not retry")
    events = topics.parse_json_records(sent).filter("status = 'ok' and user is not null")
    events = events.select("user", "act", "timestamp", "partition", "offset", F.unix_millis("timestamp").alias("t"))
    # Stored, as sessions read their rows several times and parsing is the larger part.
    parsed = work_dir(spark, "session-events")
    events.write.parquet(parsed)
    events = spark.read.schema(events.schema).parquet(parsed)
    order = F.struct("timestamp", "partition", "offset")
    return windows.sessionize(events, "user", "t", F.lit(gap_ms), "offset").groupBy("user", "session_start").agg(
        F.max("_end").alias("session_end"), F.count("*").alias("events"),
        F.min_by("act", order).alias("first_act"), F.max_by("act", order).alias("last_act"))


def _before(column: str) -> str:
    return f"lag({column}) OVER (PARTITION BY topic, partition ORDER BY \"offset\")"


# Text that is not valid UTF-8 cannot be told in this dialect: ``bad_text`` is left out.
TOPIC_AUDIT_SQL = f"""
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (retry) AS retries, count(*) FILTER (value IS NULL) AS null_values,
       greatest(0, max(front - ms)) AS max_behind_ms
FROM (SELECT *, {_before('"offset"')} = "offset" - 1 AND {_before("timestamp")} = timestamp
                AND {_before("key")} IS NOT DISTINCT FROM key AND {_before("value")} IS NOT DISTINCT FROM value AS retry,
             max(ms) OVER (PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
      FROM (SELECT *, epoch_ms(timestamp) AS ms FROM topic_records))
GROUP BY topic, partition
"""
