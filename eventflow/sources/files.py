"""Line files and dictionary files that are rewritten in place.

Spark's file source only sees new files, so a file rewritten in place is
read by polling: each poll records ``path, poll, polled_at, content``
(``content`` null while the file is missing), e.g. with ``watch_files``.
``changed_versions`` keeps the polls whose bytes differ from that path's
previous present content, and ``version_lines`` re-emits every line of each
such version.  ``emit_changes_resumable`` keeps a manifest of emitted
checksums so a restarted job does not emit an unchanged file again.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.parse import code_name
from eventflow.functions.text import file_lines, utf8_text
from eventflow.operators.prefix import Agg, block_of, prefix_scan

LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("poll", T.LongType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("checksum", T.StringType()),
])


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Text lines of the files under ``path`` as ``value``; with
    ``stream=True`` new files become new micro-batches."""
    return spark.readStream.text(path) if stream else spark.read.text(path)


def _locate(spark: SparkSession, path: str):
    """The file system of ``path`` and its full name there."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system, system.makeQualified(found)


def poll_files(spark: SparkSession, paths: Sequence[str], poll: int) -> DataFrame:
    """One poll of the files ``paths`` (read on the executors): ``path, poll,
    polled_at, content``, with a null ``content`` for a missing file."""
    located = [_locate(spark, path) for path in paths]
    present = [name.toString() for system, name in located if system.exists(name)]
    polled = spark.createDataFrame([(name.toString(),) for _, name in located], "path string")
    if present:
        # a file may vanish between the look and the read
        found = spark.read.format("binaryFile").option("ignoreMissingFiles", "true").load(present)
        polled = polled.join(found.select("path", "content"), "path", "left")
    else:
        polled = polled.withColumn("content", F.lit(None).cast("binary"))
    return polled.select(
        "path", F.lit(int(poll)).cast("long").alias("poll"),
        F.current_timestamp().alias("polled_at"), "content",
    )


def watch_files(spark: SparkSession, paths: Sequence[str], log: str, seconds: float,
                polls: int | None = None) -> None:
    """Append a poll of ``paths`` to the Parquet table ``log`` every ``seconds``,
    ``polls`` times or until stopped.  Poll numbers go on where the log ends, so a
    restarted watch continues it; feed the log to ``changed_versions``."""
    system, folder = _locate(spark, log)
    last = spark.read.parquet(log).agg(F.max("poll")).first()[0] if system.exists(folder) else None
    first = 0 if last is None else last + 1
    for poll in itertools.count(first) if polls is None else range(first, first + polls):
        if poll > first:
            time.sleep(seconds)
        poll_files(spark, paths, poll).coalesce(1).write.mode("append").parquet(log)


def changed_versions(polls: DataFrame, carry: DataFrame | None = None,
                     block_size: int | None = None) -> DataFrame:
    """Polls whose content is present and differs from the path's latest
    earlier present content (or that have none).  Missing files change
    nothing.  ``carry`` (``path, checksum``) gives the checksum already
    emitted for a path before these polls.  Adds ``checksum``."""
    present = polls.filter(F.col("content").isNotNull()).withColumn(
        "checksum", F.sha2(F.col("content"), 256)
    )
    prev = prefix_scan(
        present, ["path"], [F.col("poll")],
        [Agg("_prev", "max", F.struct(F.col("poll").alias("p"), F.col("checksum").alias("c")))],
        block=block_of(present, "poll", block_size), include_current=False,
    )
    before = F.col("_prev.c")
    if carry is not None:
        prev = prev.join(carry.select("path", F.col("checksum").alias("_carry")), "path", "left")
        before = F.coalesce(before, F.col("_carry"))
    changed = prev.filter(before.isNull() | (before != F.col("checksum")))
    return changed.select(*polls.columns, "checksum")


def poll_log(polls: DataFrame, block_size: int | None = None) -> DataFrame:
    """What each poll found: ``path, poll, status, version, checksum``.

    ``status`` is ``missing``, ``changed`` (the first content of a path counts) or
    ``unchanged`` since the path's latest present content; ``version`` counts
    the changes so far and ``checksum`` is the content's MD5."""
    changed = changed_versions(polls, block_size=block_size).select("path", "poll", F.lit(True).alias("_changed"))
    marked = polls.select("path", "poll", F.md5("content").alias("checksum")).join(changed, ["path", "poll"], "left")
    counted = prefix_scan(marked, ["path"], [F.col("poll")], [Agg("version", "count", F.col("_changed"))],
                          block=block_of(marked, "poll", block_size))
    status = F.when(F.col("checksum").isNull(), "missing").when(F.col("_changed"), "changed").otherwise("unchanged")
    return counted.select("path", "poll", status.alias("status"), "version", "checksum")


def version_lines(versions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line of each version: ``path, poll, *keep, line_no, line``."""
    return versions.select(
        "path", "poll", *keep,
        F.posexplode(file_lines(utf8_text("content"))).alias("line_no", "line"),
    ).withColumn("line_no", F.col("line_no").cast("int"))


def dict_file_changes(polls: DataFrame) -> DataFrame:
    """All lines of every changed file version: ``path, poll, line_no, line``."""
    return version_lines(changed_versions(polls)).select("path", "poll", "line_no", "line")


def update_log(lines: DataFrame) -> DataFrame:
    """Dictionary updates from version lines ``code TAB name``: lines with at
    least two fields (trailing empty fields dropped) become ``code, name``;
    others are skipped."""
    parsed = lines.withColumn("_p", code_name("line"))
    keep = [c for c in lines.columns if c != "line"]
    return parsed.filter(F.col("_p.valid")).select(
        *keep, F.col("_p.code").alias("code"), F.col("_p.name").alias("name")
    )


def emit_changes_resumable(spark: SparkSession, polls: DataFrame, out_path: str,
                           manifest_path: str) -> None:
    """Emit the lines of changed versions among ``polls``, resuming from a
    manifest of emitted versions.

    Polls at or before a path's last manifest version are skipped; the
    manifest's checksum stands in for content seen before a restart.  The
    lines are written with dynamic partition overwrite per ``(path, poll)``
    first, the manifest rows appended after, so a rerun after a failure
    rewrites the same versions instead of doubling them.
    """
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
    except Exception as exc:  # the first run has no manifest yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        manifest = spark.createDataFrame([], MANIFEST_SCHEMA)
    last = manifest.groupBy("path").agg(
        F.max(F.struct("version", "checksum")).alias("_m")
    ).select("path", F.col("_m.version").alias("_version"), F.col("_m.checksum").alias("checksum"))
    fresh = polls.join(last.select("path", "_version"), "path", "left").filter(
        F.col("_version").isNull() | (F.col("poll") > F.col("_version"))
    ).drop("_version")
    versions = changed_versions(fresh, carry=last.select("path", "checksum"))
    lines = version_lines(versions).select("line_no", "line", "path", "poll")
    (
        lines.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("path", "poll")
        .parquet(out_path)
    )
    versions.select("path", F.col("poll").alias("version"), "checksum").write.mode(
        "append"
    ).parquet(manifest_path)


def read_emitted_lines(spark: SparkSession, out_path: str) -> DataFrame:
    """The lines written by ``emit_changes_resumable``."""
    return spark.read.schema(LINES_SCHEMA).parquet(out_path).select(
        "path", "poll", "line_no", "line"
    )
