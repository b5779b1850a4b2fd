"""Topic records in the Kafka source layout.

Records carry ``key binary, value binary, topic, partition, offset,
timestamp, timestampType``, as Spark's Kafka source presents them.  The
functions here work on such a DataFrame whether it comes from a broker
(``read_topic``), from a stored table or from a stream.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.parse import json_field, json_object
from eventflow.functions.text import utf8_text
from eventflow.operators.prefix import Agg, block_of, prefix_scan


def read_topic(spark: SparkSession, servers: str, topic: str, start="earliest",
               discover_every_ms: int = 30_000, partitions: int | None = None) -> DataFrame:
    """Stream one topic from a broker with Spark's Kafka source.

    ``start`` is ``earliest``, ``latest`` or ``{partition: offset}``.  Spark asks
    for an offset of every partition, so offsets need the topic's number of
    ``partitions``; those without an entry start at earliest.  A restarted query
    resumes from its checkpoint; partitions created later are picked up.
    Needs the spark-sql-kafka package on the classpath.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets_json(topic, start, partitions))
        .option("kafka.metadata.max.age.ms", str(discover_every_ms))
        .load()
    )


def starting_offsets_json(topic: str, start, partitions: int | None = None) -> str:
    """Kafka ``startingOffsets`` for ``start`` (-2 means earliest)."""
    if isinstance(start, str):
        return start
    if partitions is None:
        raise ValueError("starting offsets need the topic's number of partitions")
    offsets = dict.fromkeys(range(partitions), -2) | {int(p): int(o) for p, o in start.items()}
    return json.dumps({topic: {str(p): o for p, o in sorted(offsets.items())}})


def from_start(records: DataFrame, topic: str, start="earliest") -> DataFrame:
    """Records of ``topic`` at or after the start offset of their partition.

    ``earliest`` keeps all, ``latest`` none of the records already in the
    log; a dict maps partition to its committed offset (others: earliest).
    """
    rows = records.filter(F.col("topic") == topic)
    if start == "earliest":
        return rows
    if start == "latest":
        return rows.filter(F.lit(False))
    if not start:
        return rows
    pairs = []
    for p, o in start.items():
        pairs += [F.lit(int(p)), F.lit(int(o)).cast("long")]
    first = F.coalesce(F.element_at(F.create_map(*pairs), F.col("partition")), F.lit(0).cast("long"))
    return rows.filter(F.col("offset") >= first)


def decode_records(records: DataFrame, field: str = "record") -> DataFrame:
    """Payload bytes to a string record (invalid UTF-8 becomes U+FFFD)."""
    return records.select("topic", "partition", "offset", utf8_text("value").alias(field))


def parse_json_records(records: DataFrame) -> DataFrame:
    """Parse JSON keys and values of topic records.

    ``status`` is ``ok`` when the value is valid UTF-8 holding one JSON
    object and the key is null or a JSON object, else ``reject``.  Ok rows
    get ``key_id, user, k, act, note`` (null when absent or of another JSON
    type); rejects keep the raw value bytes.
    """
    text = F.col("value").cast("string")
    value_obj = F.when(F.is_valid_utf8(text), json_object(text))
    key_text = F.col("key").cast("string")
    key_obj = F.when(F.is_valid_utf8(key_text), json_object(key_text))
    # Parsed in a projection of its own, so that each text is parsed once.
    parsed = records.select(
        "topic", "partition", "offset", "timestamp", "value", F.col("key").isNull().alias("_no_key"),
        value_obj.alias("_v"), key_obj.alias("_k"),
    )
    ok = F.col("_v").isNotNull() & (F.col("_no_key") | F.col("_k").isNotNull())
    parsed = parsed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    v, k = F.col("_v"), F.col("_k")
    okc = F.col("_ok")
    return parsed.select(
        "topic", "partition", "offset",
        F.when(okc, "ok").otherwise("reject").alias("status"),
        F.when(okc, json_field(k, "id", "bigint")).alias("key_id"),
        F.when(okc, json_field(v, "user", "bigint")).alias("user"),
        F.when(okc, json_field(v, "k", "int")).alias("k"),
        F.when(okc, json_field(v, "act", "string")).alias("act"),
        F.when(okc, json_field(v, "note", "string")).alias("note"),
        F.when(~okc, F.col("value")).alias("raw"),
        "timestamp",
    )


def mark_retries(records: DataFrame, out: str = "retry") -> DataFrame:
    """Add ``out``: the record equals the one at the preceding offset of its
    partition in key, value and timestamp, as when a producer sends twice."""
    content = F.struct(F.sha2("key", 256).alias("key"), F.sha2("value", 256).alias("value"), "timestamp")
    rows = records.withColumn("_content", content)
    seen = prefix_scan(
        rows, ["topic", "partition"], [F.col("offset")], [Agg("_before", "max", F.struct("offset", "_content"))],
        block=block_of(rows, "offset"), include_current=False)
    same = (F.col("_before.offset") == F.col("offset") - 1) & F.col("_before._content").eqNullSafe(F.col("_content"))
    return seen.select(*records.columns, F.coalesce(same, F.lit(False)).alias(out))


def partition_of(*cols, n: int) -> Column:
    """The output partition of a record: ``pmod(hash(cols), n)``, so every
    record of one key goes to the same partition and all ``n`` are used."""
    return F.pmod(F.hash(*[F.col(c) if isinstance(c, str) else c for c in cols]), F.lit(n)).cast("int")


def topic_records(df: DataFrame, key: Column, value: Column, topic: str,
                  partition: Column) -> DataFrame:
    """Shape rows as producer records: key and value as UTF-8 bytes."""
    return df.select(
        "*",
        F.encode(key, "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value_bytes"),
        F.lit(topic).alias("topic"),
        partition.cast("int").alias("partition"),
    )


def write_topic(df: DataFrame, servers: str, checkpoint: str | None = None, acks: str = "all",
                linger_ms: int = 100):
    """Publish ``key, value, topic, partition`` rows with Spark's Kafka sink
    (at-least-once; a retried batch may write a record twice).  Streaming
    input starts a query checkpointed at ``checkpoint``; batch input is
    written once."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "kafka.acks": acks,
        "kafka.linger.ms": str(linger_ms),
    }
    cols = df.select("key", "value", "topic", "partition")
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("a stream needs a checkpoint folder")
        return cols.writeStream.format("kafka").options(**opts).option(
            "checkpointLocation", checkpoint
        ).start()
    cols.write.format("kafka").options(**opts).save()
    return None
