"""Exactly-once ingestion of a stream into a Parquet table.

The file sink records each committed micro-batch in the table's
``_spark_metadata`` log and the query's checkpoint records source offsets,
so a job that fails mid-batch and restarts from its checkpoint re-runs that
batch and its files are committed exactly once; readers of the table only
see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def ingest_to_parquet(stream: DataFrame, table: str, checkpoint: str,
                      restarts: int = 3, trigger_once: bool = True):
    """Run the stream into ``table`` until its input is exhausted,
    restarting from ``checkpoint`` up to ``restarts`` times on failure."""
    attempt = 0
    while True:
        writer = (
            stream.writeStream.format("parquet")
            .option("path", table)
            .option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(availableNow=True) if trigger_once else writer
        query = writer.start()
        try:
            query.awaitTermination()
            return query
        except Exception:
            attempt += 1
            if attempt > restarts:
                raise
