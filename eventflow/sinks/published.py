"""Published window sums that take in readings which came too late for them.

The table keeps the sum as it was first published beside the corrected one, so a repair
always starts from the same number and can be repeated.  It rewrites only the hours
that have late readings, and readers see all of its changes at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.sinks.archive import read_archive, write_archive
from eventflow.sinks.files import hour_bucket

_WINDOW = ["sensor", "window_start", "window_end", "hour"]
PUBLISHED = T.StructType([
    T.StructField("sensor", T.StringType()), *(T.StructField(c, T.LongType()) for c in (
        "window_start", "window_end", "late_rows", "published_sum", "corrected_sum")), T.StructField("hour", T.StringType())])


def _sums(rows: DataFrame) -> DataFrame:
    """Rows and sum of ``n`` for each window; a null ``n`` adds 0."""
    hour = hour_bucket(F.timestamp_millis("window_start")).alias("hour")
    return rows.groupBy("sensor", "window_start", "window_end", hour).agg(
        F.count("*").alias("rows"), F.sum(F.coalesce("n", F.lit(0)).cast("long")).alias("n_sum"))


def publish_sums(accepted: DataFrame, table: str) -> None:
    """Publish the sums of readings that came in time."""
    sums = _sums(accepted).select(*_WINDOW, F.lit(0).cast("long").alias("late_rows"), F.col("n_sum").alias("published_sum"), F.col("n_sum").alias("corrected_sum"))
    write_archive(sums.select(PUBLISHED.names), table, ["hour"])


def repair_sums(spark: SparkSession, table: str, late: DataFrame) -> None:
    """Correct the sums of all windows in ``late``, which holds every reading that came
    too late for them so far.  A window without a published sum is added."""
    added = _sums(late)
    hours = [r.hour for r in added.select("hour").distinct().collect()]
    old = read_archive(spark, table, PUBLISHED).where(F.col("hour").isin(hours))
    files = [r.file for r in old.select("file").distinct().collect()]
    both = old.select(*_WINDOW, "published_sum").join(added, _WINDOW, "full")
    total = F.coalesce("published_sum", F.lit(0)) + F.coalesce("n_sum", F.lit(0))
    repaired = both.select(*_WINDOW, F.coalesce("rows", F.lit(0)).alias("late_rows"), "published_sum", total.alias("corrected_sum"))
    write_archive(repaired.select(PUBLISHED.names), table, ["hour"], replaces=files)


def read_sums(spark: SparkSession, table: str) -> DataFrame:
    return read_archive(spark, table, PUBLISHED).drop("file", "hour")
