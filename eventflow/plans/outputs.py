"""Jobs that land data in time-bucketed folders and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators import windows
from eventflow.session import job, work_dir
from eventflow.sinks import files as sinks
from eventflow.sources.tables import read_table, stream_table
from eventflow.streaming.ingest import ingest_to_parquet


@job
def minute_bucket_text_output(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Text lines written under ``minute=yyyyMMddHHmm`` folders of their
    arrival time and read back: ``minute, value``."""
    out = work_dir(spark, "minute-text")
    rows = read_table(spark, root, "text_lines", "received_at", "value")
    sinks.write_minute_text(rows, out, zone=zone)
    return sinks.read_text_buckets(spark, out, parts=("minute",)).select("minute", "value")


@job
def hourly_text_output(spark: SparkSession, root: str, zone: str = "Asia/Shanghai",
                       rows_per_file: int = 1000) -> DataFrame:
    """Text lines in hourly folders of ``zone``, files rolled every
    ``rows_per_file`` rows, read back: ``year, day, hour, value``."""
    out = work_dir(spark, "hourly-text")
    rows = read_table(spark, root, "text_lines", "received_at", "value")
    sinks.write_hourly_text(rows, out, zone=zone, rows_per_file=rows_per_file)
    return sinks.read_text_buckets(spark, out).select("year", "day", "hour", "value")


RECORD_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("year", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("hour", T.StringType()),
])


@job
def hourly_parquet_output(spark: SparkSession, root: str, zone: str = "Asia/Shanghai",
                          codec: str = "snappy") -> DataFrame:
    """Lines as records ``(name = line, age = 20)`` streamed into hourly
    Parquet folders (files commit with each checkpointed batch), read back:
    ``name, age, year, day, hour``."""
    base = work_dir(spark, "hourly-parquet")
    lines = stream_table(spark, root, "text_lines", "received_at", "value")
    recs = lines.filter(F.col("value").isNotNull()).select(
        F.col("value").alias("name"), F.lit(20).alias("age"), "received_at"
    )
    sinks.write_hourly_parquet(recs, f"{base}/out", "received_at", zone=zone, codec=codec,
                               checkpoint=f"{base}/checkpoint")
    return sinks.read_parquet_buckets(spark, f"{base}/out", RECORD_SCHEMA)


SESSION_SCHEMA = T.StructType([
    T.StructField("sensor", T.StringType()),
    T.StructField("session_start", T.LongType()),
    T.StructField("session_end", T.LongType()),
    T.StructField("n_sum", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("hour", T.StringType()),
])


def write_sessions(sessions: DataFrame, path: str, batch_id: str) -> None:
    """Sessions into ``hour=yyyyMMddHH`` folders of their start (UTC),
    with a partition for each batch: storing a batch again replaces its own
    sessions and no others."""
    rows = sessions.withColumn(
        "hour", F.date_format(F.timestamp_millis(F.col("session_start")), "yyyyMMddHH")
    )
    sinks.write_partitioned_parquet(rows.withColumn("batch_id", F.lit(batch_id)), path, ["hour", "batch_id"])


@job
def sensor_sessions_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Dynamic-gap sensor sessions stored as hourly Parquet and read back."""
    out = work_dir(spark, "sessions")
    rows = read_table(spark, root, "readings", "seq", "event_ms", "sensor", "n").filter(
        F.col("n").isNotNull()
    )
    sess = windows.session_sums(rows, "sensor", "event_ms", windows.reading_gap("n"), "n").select(
        "sensor", "session_start", "session_end", "n_sum", "rows"
    )
    write_sessions(sess, out, "0")
    return sinks.read_parquet_buckets(spark, out, SESSION_SCHEMA).select(SESSION_SCHEMA.names)


INGEST_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
])


@job
def resumable_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Text lines streamed into a Parquet table through a checkpointed file
    sink (exactly once across restarts) and read back: ``seq, value``.

    ``folder`` keeps the table and its checkpoint; a later call with the same
    shared folder goes on where the last one ended, also after its driver died."""
    base = folder or work_dir(spark, "ingest")
    lines = stream_table(spark, root, "text_lines", "seq", "value")
    ingest_to_parquet(lines, f"{base}/table", f"{base}/checkpoint")
    return spark.read.schema(INGEST_SCHEMA).parquet(f"{base}/table")
