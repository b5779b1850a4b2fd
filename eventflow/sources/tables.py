"""Reading the stored event tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reads name the
columns they need so the scan prunes the rest, and filters applied later are
pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` under ``root``, keeping only ``columns`` if given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def stream_table(
    spark: SparkSession, root: str, name: str, *columns: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read table ``name`` as a stream: new Parquet files that land in its
    folder become new micro-batches, in file order."""
    path = table_path(root, name)
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    found = static.inputFiles()
    if len(found) == 1 and found[0].rstrip("/").endswith(f"/{name}.parquet"):
        # A single-file table: stream its folder, filtered to that file.
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    else:
        df = reader.parquet(path)
    return df.select(*columns) if columns else df
