"""Replaying a stored table as a stream of ordered micro-batches.

Backfills and tests of streaming jobs need a table delivered in arrival
order, a bounded slice at a time.  ``replay`` cuts the table into ranges of
the order column, writes each range as the same number of files (ranges in
order, so file times rise with the order column) and streams that many files
per micro-batch.  ``end_marker`` adds one row far in the event-time future in a
separate control folder, the usual way to close every window of a bounded
replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators.prefix import auto_blocks, block_at

# Rows per micro-batch when replaying a table.
BATCH_ROWS = 1 << 20

# Rows of one file: a micro-batch of more rows is written and read by several tasks.
FILE_ROWS = 1 << 17

# Chunk number column of the staged copy.
CHUNK = "_chunk"


def stage_chunks(df: DataFrame, order_col: str, folder: str, rows_per_batch: int = BATCH_ROWS) -> int:
    """Write ``df`` as consecutive ranges of ``order_col`` with about as many
    rows each, in order; returns the number of files of each range.

    The input is read once: every row is written to the partition folder of
    its chunk under ``folder + "-staged"``.  Each chunk is then copied, in
    order, into a folder of its own under ``folder``; partition pruning makes
    each copy read only its own chunk, so the whole staging costs two passes
    over the data whatever the number of chunks.
    """
    spark, files = df.sparkSession, max(1, rows_per_batch // FILE_ROWS)
    cuts = auto_blocks(df, order_col, rows_per_batch)
    staged = f"{folder.rstrip('/')}-staged"
    df.withColumn(CHUNK, F.coalesce(block_at(cuts, F.col(order_col)), F.lit(0))).write.partitionBy(CHUNK).parquet(staged)
    schema = T.StructType([*df.schema.fields, T.StructField(CHUNK, T.LongType())])
    present = spark.read.schema(schema).parquet(staged)
    for i in range(max(1, len(cuts[0]) - 1) * cuts[1]):
        chunk = f"{folder}/{i}"
        present.filter(F.col(CHUNK) == i).drop(CHUNK).repartition(files).write.parquet(chunk)
        # Tasks without rows write no file, but a micro-batch is a fixed number of files.
        for _ in range(files - len(spark.read.schema(df.schema).parquet(chunk).inputFiles())):
            spark.createDataFrame([], df.schema).coalesce(1).write.mode("append").parquet(chunk)
    return files


def replay(spark: SparkSession, df: DataFrame, order_col: str, folder: str,
           rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Stage ``df`` under ``folder`` and stream it back one chunk per
    micro-batch, in ``order_col`` order."""
    return stream_chunks(spark, df.schema, folder, stage_chunks(df, order_col, folder, rows_per_batch))


def stream_chunks(spark: SparkSession, schema, folder: str, files: int) -> DataFrame:
    """Stream what ``stage_chunks`` wrote, one chunk of ``files`` files per micro-batch."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files)
    return reader.option("recursiveFileLookup", "true").parquet(folder)


def control_stream(spark: SparkSession, schema, folder: str) -> DataFrame:
    """A stream of control rows (e.g. end markers) dropped into ``folder``."""
    return spark.readStream.schema(schema).parquet(folder)


def write_end_marker(spark: SparkSession, schema, folder: str, values: dict) -> None:
    """Drop one control row into ``folder``; columns not in ``values`` are
    null."""
    row = [values.get(f.name) for f in schema.fields]
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)
