"""Parquet archives whose files are replaced in one step.

An archive is a folder of bucketed files and a log of commits.  Files belong to the
archive from the moment that their commit is written, and a commit may replace older
files.  A write that breaks off is thus never seen, and running it again neither
loses nor doubles a row.  One job writes to an archive at a time.  Replaced files stay
in the folder for readers that still use them; ``replaced_files`` lists them for removal.

Names of buckets are plain (dates and hours), as they are part of file names.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.session import path_exists

_COMMIT = "id string, replaced array<string>"
#: Rows of a merged file.
ROWS_PER_FILE = 1_000_000


def _files(spark: SparkSession, archive: str) -> tuple[list[str], list[str]]:
    """Live and replaced files, below ``archive/files``."""
    if not path_exists(spark, f"{archive}/commits"):
        return [], []
    commits = spark.read.schema(_COMMIT).parquet(f"{archive}/commits").collect()
    done = {c.id for c in commits}
    replaced = {name for c in commits for name in c.replaced}
    found = [f.split("/files/", 1)[1] for f in spark.read.schema("none int").parquet(f"{archive}/files").inputFiles()]
    known = [f for f in found if f.split("/")[0].removeprefix("commit=") in done]
    return [f for f in known if f not in replaced], [f for f in known if f in replaced]


def replaced_files(spark: SparkSession, archive: str) -> list[str]:
    """Files that no reader of the present state needs."""
    return [f"{archive}/files/{name}" for name in _files(spark, archive)[1]]


def _read(spark: SparkSession, archive: str, schema: T.StructType, files: Sequence[str]) -> DataFrame:
    if not files:
        return spark.createDataFrame([], schema).withColumn("file", F.lit(""))
    rows = spark.read.schema(schema).option("basePath", f"{archive}/files").parquet(*(f"{archive}/files/{name}" for name in files))
    return rows.select(*schema.names, F.substring_index("_metadata.file_path", "/files/", -1).alias("file"))


def read_archive(spark: SparkSession, archive: str, schema: T.StructType) -> DataFrame:
    """The rows of the archive, with the ``file`` that holds each."""
    return _read(spark, archive, schema, _files(spark, archive)[0])


def write_archive(rows: DataFrame, archive: str, buckets: Sequence[str], commit: str | None = None, replaces: Iterable[str] = ()) -> None:
    """Add ``rows`` in folders named by ``buckets`` and replace the files ``replaces``.

    Writing again under the same ``commit`` (a batch number, say) replaces what the first
    attempt wrote.
    """
    commit = commit or uuid.uuid4().hex
    spark = rows.sparkSession
    rows.write.mode("overwrite").partitionBy(*buckets).parquet(f"{archive}/files/commit={commit}")
    spark.createDataFrame([(commit, list(replaces))], _COMMIT).coalesce(1).write.mode("overwrite").parquet(f"{archive}/commits/commit={commit}")


def merge_files(spark: SparkSession, archive: str, schema: T.StructType, bucket: str = "hour", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Merge the files of every ``bucket`` that has more than its rows need.

    Afterwards a bucket of ``r`` rows has at most ``r / rows_per_file`` files, rounded up.
    """
    sizes = read_archive(spark, archive, schema).groupBy(bucket, "file").count().collect()
    rows, files = {}, {}
    for size in sizes:
        rows[size[bucket]] = rows.get(size[bucket], 0) + size["count"]
        files.setdefault(size[bucket], []).append(size.file)
    target = {name: math.ceil(n / rows_per_file) for name, n in rows.items()}
    crowded = [name for name in rows if len(files[name]) > target[name]]
    if not crowded:
        return
    old = [f for name in crowded for f in files[name]]
    targets = spark.createDataFrame([(name, target[name]) for name in crowded], T.StructType([schema[bucket], T.StructField("_files", T.IntegerType())]))
    spread = F.pmod(F.xxhash64(*schema.names), F.col("_files"))
    merged = _read(spark, archive, schema, old).drop("file").join(F.broadcast(targets), bucket)
    merged = merged.withColumn("_files", spread).repartition(bucket, "_files").drop("_files")
    write_archive(merged, archive, [bucket], replaces=old)
