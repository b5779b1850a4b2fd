"""Archives whose files are replaced: merging, repairs and rolling text, each broken off
and run again."""

import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.sinks import archive, published
from tests.helpers import bag

SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("value", T.BinaryType()), T.StructField("hour", T.StringType())])


class Stopped(Exception):
    pass


def stop_at(monkeypatch, step: int):
    """Let the ``step``-th write of a Parquet folder fail: before it, or after it wrote."""
    from pyspark.sql.readwriter import DataFrameWriter

    write, seen = DataFrameWriter.parquet, []

    def parquet(self, path, *args, **kwargs):
        seen.append(path)
        if len(seen) * 2 - 1 == step:
            raise Stopped
        write(self, path, *args, **kwargs)
        if len(seen) * 2 == step:
            raise Stopped

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)


def test_merge_broken_off_anywhere_keeps_each_row_once(spark, tmp_dir, monkeypatch):
    rows = [(i, None if i % 7 == 0 else b"" if i % 7 == 1 else b"\xff%d" % i, f"202601010{i % 3}") for i in range(60)] * 2
    table = spark.createDataFrame(rows, SCHEMA)
    archive.write_archive(table.repartition(6), tmp_dir, ["hour"], commit="0")
    archive.write_archive(table.repartition(6), tmp_dir, ["hour"], commit="0")  # the same batch again
    for step in range(1, 5):
        with monkeypatch.context() as patch:
            stop_at(patch, step)
            with pytest.raises(Stopped):
                archive.merge_files(spark, tmp_dir, SCHEMA, rows_per_file=25)
        assert bag(archive.read_archive(spark, tmp_dir, SCHEMA).drop("file").collect()) == bag(rows)
    archive.merge_files(spark, tmp_dir, SCHEMA, rows_per_file=25)
    merged = archive.read_archive(spark, tmp_dir, SCHEMA)
    assert bag(merged.drop("file").collect()) == bag(rows)
    files = merged.groupBy("hour").agg(F.count_distinct("file").alias("files")).collect()
    assert len(files) == 3 and all(r.files <= 2 for r in files)  # 40 rows an hour
    assert archive.replaced_files(spark, tmp_dir)
    assert merged.select("file").distinct().collect() == archive.read_archive(spark, tmp_dir, SCHEMA).select("file").distinct().collect()


def test_repair_repeats_and_takes_more_late_readings(spark, tmp_dir):
    hour = 3_600_000
    # Made-up readings: one window of 2 s in each of two hours, and one that had none in time.
    accepted = [("a", 0, 2000, 5), ("a", 0, 2000, None), ("a", hour, hour + 2000, 7)]
    late = [("a", 0, 2000, 1), ("b", 0, 2000, None)]
    frame = lambda rows: spark.createDataFrame(rows, "sensor string, window_start long, window_end long, n int")
    published.publish_sums(frame(accepted), tmp_dir)
    untouched = {r.file for r in archive.read_archive(spark, tmp_dir, published.PUBLISHED).where("window_start > 0").collect()}
    for more, total in ([], 6), ([], 6), ([("a", 0, 2000, 10)], 16):
        late = late + more
        published.repair_sums(spark, tmp_dir, frame(late))
        assert bag(published.read_sums(spark, tmp_dir).collect()) == bag([
            ("a", 0, 2000, 1 + bool(more), 5, total), ("b", 0, 2000, 1, None, 0), ("a", hour, hour + 2000, 0, 7, 7)])
    assert untouched == {r.file for r in archive.read_archive(spark, tmp_dir, published.PUBLISHED).where("window_start > 0").collect()}
