"""A table of the latest record for each key of a topic, kept up to date by runs.

Each run reads the records after the saved offsets, reduces them to the latest one of
each key and stores these changes beside the new offsets.  The offsets are written
last: a run that breaks off has changed nothing, and the next one, in any process,
takes the same records again.  Deletions are stored like other records, so an older
record that comes late cannot bring a key back.  Readers merge the changes; from time
to time a run merges them for all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import path_exists

LATEST = "key binary, value binary, timestamp timestamp, partition int, offset long"
_OFFSETS = "partition int, next long, since long"
#: Runs whose changes are stored apart before they are merged.
MERGE_AFTER = 16


def latest_records(records: DataFrame) -> DataFrame:
    """The record of each key with the greatest timestamp, then partition, then offset."""
    latest = F.max(F.struct("timestamp", "partition", "offset", "value")).alias("r")
    return records.groupBy("key").agg(latest).select("key", "r.value", "r.timestamp", "r.partition", "r.offset")


def _saved(spark: SparkSession, table: str) -> tuple[int, int, DataFrame]:
    """The last finished run, the first run that readers need, and the offsets reached."""
    if not path_exists(spark, f"{table}/offsets"):
        return -1, 0, spark.createDataFrame([], _OFFSETS)
    saved = spark.read.schema(f"{_OFFSETS}, run long").parquet(f"{table}/offsets")
    last = saved.agg(F.max("run")).first()[0]
    if last is None:
        return -1, 0, spark.createDataFrame([], _OFFSETS)
    saved = saved.where(F.col("run") == last).drop("run")
    return last, saved.first().since, saved


def _changes(spark: SparkSession, table: str, since: int, last: int) -> DataFrame:
    changes = spark.read.schema(f"{LATEST}, run long").parquet(f"{table}/changes")
    return changes.where(F.col("run").between(since, last)).drop("run")


def update_latest(spark: SparkSession, records: DataFrame, table: str, merge_after: int = MERGE_AFTER) -> None:
    """One run over ``records`` of a topic.  Those with a null key belong to no key."""
    last, since, saved = _saved(spark, table)
    ends = records.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    # One row for each partition of the topic.  Fixed here, as the topic may grow meanwhile.
    reached = ends.join(saved, "partition", "full").select(
        "partition", F.coalesce("next", F.lit(0).cast("long")).alias("start"), F.greatest("next", "end").alias("next")).collect()
    if all(r.start == r.next for r in reached):
        return
    taken = F.broadcast(spark.createDataFrame(reached, "partition int, start long, next long"))
    fresh = records.where("key is not null").join(taken, "partition").where("offset >= start and offset < next")
    changes = latest_records(fresh.select("key", "value", "timestamp", "partition", "offset"))
    run = last + 1
    if run - since >= merge_after:
        changes, since = latest_records(changes.unionByName(_changes(spark, table, since, last))), run
    changes.write.mode("overwrite").parquet(f"{table}/changes/run={run}")
    offsets = spark.createDataFrame([(r.partition, r.next, since) for r in reached], _OFFSETS)
    offsets.coalesce(1).write.mode("overwrite").parquet(f"{table}/offsets/run={run}")


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """``key, value, timestamp, partition, offset`` of every key that is not deleted."""
    last, since, _ = _saved(spark, table)
    if last < 0:
        return spark.createDataFrame([], LATEST)
    return latest_records(_changes(spark, table, since, last)).where("value is not null")
