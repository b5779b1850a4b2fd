import hashlib
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventflow.plans import dictionary
from eventflow.sources import files
from tests.helpers import bag

POLL_SCHEMA = "path string, poll long, polled_at timestamp, content binary"


def python_lines(content):
    text = content.decode("utf-8", "replace")
    if text == "":
        return []
    for end in ("\r\n", "\r", "\n"):
        if text.endswith(end):
            text = text[: -len(end)]
            break
    out, cur, i = [], [], 0
    while i < len(text):
        ch = text[i]
        if ch == "\r" and i + 1 < len(text) and text[i + 1] == "\n":
            out.append("".join(cur)); cur = []; i += 2; continue
        if ch in "\r\n":
            out.append("".join(cur)); cur = []; i += 1; continue
        cur.append(ch); i += 1
    out.append("".join(cur))
    return out


def expected_changes(rows):
    last, out = {}, []
    for r in sorted(rows, key=lambda r: (r["path"], r["poll"])):
        c = r["content"]
        if c is None:
            continue
        h = hashlib.sha256(c).hexdigest()
        if last.get(r["path"]) != h:
            out += [(r["path"], r["poll"], i, line) for i, line in enumerate(python_lines(c))]
        last[r["path"]] = h
    return out


def test_change_rule_on_example(spark):
    a, b = b"CN\tChina\nFR\tFrance", b"CN\t\xe4\xb8\xad\xe5\x9b\xbd\r\n"
    polls = spark.createDataFrame(
        [("f", i, None, c) for i, c in enumerate([None, a, a, b, a, None, a, b""])],
        POLL_SCHEMA,
    )
    got = bag(files.dict_file_changes(polls).collect())
    assert got == bag([("f", 1, 0, "CN\tChina"), ("f", 1, 1, "FR\tFrance"),
                       ("f", 3, 0, "CN\t中国"), ("f", 4, 0, "CN\tChina"), ("f", 4, 1, "FR\tFrance")])


def test_dict_file_changes_matches_python(spark, sf01):
    rows = pq.read_table(f"{sf01}/dict_polls.parquet").to_pylist()
    assert bag(dictionary.dict_file_changes(spark, sf01).collect()) == bag(expected_changes(rows))


def test_resumable_changes_any_cut(spark, sf01, tmp_dir):
    full = bag(dictionary.dict_file_changes(spark, sf01).collect())
    polls = dictionary.polls(spark, sf01)
    for i, cuts in enumerate([(1, 60, 61), (120,), (0, 179, 179)]):
        out, manifest = f"{tmp_dir}/out{i}", f"{tmp_dir}/manifest{i}"
        for cut in cuts:
            files.emit_changes_resumable(spark, polls.filter(F.col("poll") < cut), out, manifest)
        files.emit_changes_resumable(spark, polls, out, manifest)
        files.emit_changes_resumable(spark, polls, out, manifest)
        assert bag(files.read_emitted_lines(spark, out).collect()) == full


def test_update_log_rows(spark, sf01):
    log = dictionary.update_log(spark, sf01)
    changes = dictionary.dict_file_changes(spark, sf01).collect()
    exp = []
    for path, poll, no, line in changes:
        f = line.split("\t")
        while f and f[-1] == "":
            f.pop()
        if len(f) >= 2:
            exp.append((path, poll, no, f[0], f[1]))
    assert bag(log.select("path", "poll", "line_no", "code", "name").collect()) == bag(exp)


def test_a_watched_file_may_appear_change_vanish_and_return(spark, tmp_dir):
    name, log = os.path.join(tmp_dir, "codes.txt"), os.path.join(tmp_dir, "log")
    for content in (None, b"CN\tChina", b"CN\tChina", b"FR\tFrance", None, b"FR\tFrance", b"CN\tChina"):
        if content is not None:
            with open(name, "wb") as fh:
                fh.write(content)
        elif os.path.exists(name):
            os.remove(name)
        files.watch_files(spark, [name], log, seconds=0, polls=1)
    polls = spark.read.parquet(log)
    assert [r.content is None for r in polls.orderBy("poll").collect()] == [True, False, False, False, True, False, False]
    changes = files.dict_file_changes(polls).orderBy("poll").collect()
    assert [(r.poll, r.line) for r in changes] == [(1, "CN\tChina"), (3, "FR\tFrance"), (6, "CN\tChina")]


def test_poll_log_counts_versions(spark):
    contents = [None, b"A", None, b"A", b"B", b"A", b""]
    polls = spark.createDataFrame([("f", i, c) for i, c in enumerate(contents)], "path string, poll long, content binary")
    found = sorted(tuple(r) for r in files.poll_log(polls, block_size=2).select("poll", "status", "version", "checksum").collect())
    assert [r[1:3] for r in found] == [
        ("missing", 0), ("changed", 1), ("missing", 1), ("unchanged", 1), ("changed", 2), ("changed", 3), ("changed", 4)]
    assert [r[3] for r in found] == [None if c is None else hashlib.md5(c).hexdigest() for c in contents]
