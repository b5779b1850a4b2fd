"""Jobs whose result plain SQL does not state, checked by exact round trips:
what a job writes and reads back equals its input, reshaped by rules
computed here independently in Python."""

import datetime as dt
import os
from zoneinfo import ZoneInfo

import pytest

from eventflow.plans import dictionary, outputs, pairs, scores, streams, text, topics, user
from eventflow.sources.tables import read_table
from tests.conftest import data_root
from tests.helpers import bag

FOLDERS = ["sf0.001", "odd"]


def _root(folder):
    return os.path.join(data_root(), folder)


def _utc(ts):
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts


def _hourly(ts, zone):
    local = _utc(ts).astimezone(ZoneInfo(zone))
    return local.strftime("%Y"), local.strftime("%m%d"), local.strftime("%H")


def _lines(spark, root):
    return [r for r in read_table(spark, root, "text_lines", "seq", "received_at", "value").collect()
            if r.value is not None]


@pytest.mark.parametrize("folder", FOLDERS)
def test_minute_and_hourly_text_round_trip(spark, folder):
    root = _root(folder)
    lines = _lines(spark, root)
    minute = outputs.minute_bucket_text_output(spark, root).collect()
    assert bag(minute) == bag((_utc(r.received_at).strftime("%Y%m%d%H%M"), r.value) for r in lines)
    hourly = outputs.hourly_text_output(spark, root).collect()
    assert bag(hourly) == bag((*_hourly(r.received_at, "Asia/Shanghai"), r.value) for r in lines)
    records = outputs.hourly_parquet_output(spark, root).collect()
    assert bag(records) == bag((r.value, 20, *_hourly(r.received_at, "Asia/Shanghai")) for r in lines)


def _decode(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_archive_and_landing(spark, folder):
    root = _root(folder)
    recs = read_table(spark, root, "topic_records").collect()
    archived = topics.topic_lines_to_hourly_text(spark, root).collect()
    assert bag(archived) == bag(
        (*_hourly(r.timestamp, "Asia/Shanghai"), _decode(r.value))
        for r in recs if r.topic == "app-lines" and r.value is not None
    )
    landed = topics.topic_json_to_parquet_with_quarantine(spark, root).collect()
    when = {(r.topic, r.partition, r.offset): _utc(r.timestamp).strftime("%Y%m%d%H") for r in recs}
    ok = [r for r in topics.parse_json_records(spark, root).collect() if r.status == "ok"]
    assert bag(landed) == bag(
        (r.topic, r.partition, r.offset, r.key_id, r.user, r.k, r.act, r.note,
         when[(r.topic, r.partition, r.offset)]) for r in ok
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_records_of_running_counts(spark, folder):
    root = _root(folder)
    recs = text.word_count_to_topic(spark, root).collect()
    counts = {(r.seq, r.pos): (r.word, r["count"]) for r in text.running_word_count(spark, root).collect()}
    assert len(recs) == len(counts)
    part_of = {}
    for r in recs:
        word, count = counts[(r.seq, r.pos)]
        assert bytes(r.key).decode("utf-8") == word
        assert bytes(r.value).decode("utf-8") == f"{word}--{count}"
        assert 0 <= r.partition < 3 and part_of.setdefault(word, r.partition) == r.partition


@pytest.mark.parametrize("folder", FOLDERS)
def test_refreshed_lookup_and_task_setup(spark, folder):
    root = _root(folder)
    refreshed = streams.stream_dict_refresh_lookup(spark, root, rows_per_batch=97).collect()
    assert bag(refreshed) == bag(dictionary.code_lookup_broadcast(spark, root).collect())
    tagged = user.udf_partition_setup_tokenize(spark, root).collect()
    assert bag((r.seq, r.pos, r.word) for r in tagged) == bag(text.tokenize_lines(spark, root).collect())
    assert all(r.task is not None and r.task >= 0 for r in tagged)


def test_running_concat_forms_agree(spark):
    root = _root("odd")
    assert bag(user.keyed_process_running_concat(spark, root, rows_per_batch=97).collect()) == bag(
        pairs.running_concat(spark, root).collect()
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_and_resumable_forms_equal_batch(spark, folder):
    root = _root(folder)
    assert bag(streams.stream_word_count_to_topic(spark, root, rows_per_batch=97).collect()) == bag(
        text.word_count_to_topic(spark, root).collect()
    )
    for cut in (0, 37, 200):
        assert bag(dictionary.dict_polls_resumable_log(spark, root, cut=cut).collect()) == bag(
            dictionary.dict_polls_to_update_log(spark, root).collect()
        )


def _output_root(df, part: str) -> str:
    """The folder a job wrote, from the files its result reads."""
    return df.inputFiles()[0].split(f"/{part}=")[0]
