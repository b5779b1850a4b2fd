"""The table of latest records does not depend on how the records are cut into runs."""

import datetime
import random

import pytest

from eventflow.streaming import latest
from tests.helpers import bag
from tests.test_archive import Stopped, stop_at

SCHEMA = "key binary, value binary, partition int, offset long, timestamp timestamp"


def made_up_records() -> list[tuple]:
    """Records of few keys in three partitions: old ones that come late, deletions, empty values."""
    pick, rows = random.Random(2), []
    for partition in range(3):
        for offset in range(2, 40):
            time = datetime.datetime(2026, 1, 1) + datetime.timedelta(seconds=pick.randint(0, 30))
            rows.append((pick.choice([b"a", b"b", b"\xff", b"", None]), pick.choice([None, b"", b"%d" % offset]), partition, offset, time))
    return rows


def expected(rows: list[tuple]) -> list[tuple]:
    found = {}
    for key, value, partition, offset, time in sorted(rows, key=lambda r: (r[4], r[2], r[3])):
        found[key] = (key, value, time, partition, offset)
    return [row for key, row in found.items() if key is not None and row[1] is not None]


@pytest.mark.parametrize("merge_after", [2, 16])
def test_any_cut_into_runs_gives_the_same_table(spark, tmp_dir, monkeypatch, merge_after):
    rows = made_up_records()
    assert 0 < len(expected(rows)) < 4
    for run, (first, second, third) in enumerate([(9, 0, 0), (9, 30, 5), (20, 30, 5), (40, 40, 40)]):
        present = [r for r in rows if r[3] < (first, second, third)[r[2]]]
        records = spark.createDataFrame(present, SCHEMA)
        with monkeypatch.context() as patch:  # the run breaks off once, before its offsets are saved
            stop_at(patch, 2 + run % 2)
            with pytest.raises(Stopped):
                latest.update_latest(spark, records, tmp_dir, merge_after)
        latest.update_latest(spark, records, tmp_dir, merge_after)
        assert bag(latest.read_latest(spark, tmp_dir).collect()) == bag(expected(present))
    latest.update_latest(spark, spark.createDataFrame(rows, SCHEMA), tmp_dir)
    assert spark.read.parquet(f"{tmp_dir}/offsets").select("run").distinct().count() == 4  # nothing new, no run


def test_without_records(spark, tmp_dir):
    latest.update_latest(spark, spark.createDataFrame([], SCHEMA), tmp_dir)
    assert latest.read_latest(spark, tmp_dir).count() == 0
