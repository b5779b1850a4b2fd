import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventflow.plans import topics
from eventflow.sources import topic as topic_src
from tests.helpers import bag


def java_split(line):
    if line is None:
        return []
    if line == "":
        return [""]
    stripped = line.rstrip(" ")
    return stripped.split(" ") if stripped else []


def _strict_json(raw):
    """The JSON value of raw UTF-8 bytes, or None when not valid JSON text."""
    def no_constants(name):
        raise ValueError(name)

    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(set(keys)) != len(keys):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        text = bytes(raw).decode("utf-8")
        return json.loads(text, parse_constant=no_constants, object_pairs_hook=no_repeats)
    except ValueError:
        return None


def _typed(obj, name, kind):
    v = obj.get(name)
    if kind == "int":
        if isinstance(v, int) and not isinstance(v, bool):
            return v
        return None
    return v if isinstance(v, str) else None


def expected_json_rows(path, topic):
    out = []
    for r in pq.read_table(path).to_pylist():
        if r["topic"] != topic:
            continue
        val = _strict_json(r["value"]) if r["value"] is not None else None
        key = _strict_json(r["key"]) if r["key"] is not None else None
        ok = isinstance(val, dict) and (r["key"] is None or isinstance(key, dict))
        if ok:
            k = _typed(val, "k", "int")
            if k is not None and not (-2**31 <= k < 2**31):
                k = None
            user = _typed(val, "user", "int")
            if user is not None and not (-2**63 <= user < 2**63):
                user = None
            kid = _typed(key, "id", "int") if key is not None else None
            if kid is not None and not (-2**63 <= kid < 2**63):
                kid = None
            out.append((r["topic"], r["partition"], r["offset"], "ok", kid, user, k,
                        _typed(val, "act", "str"), _typed(val, "note", "str"), None))
        else:
            out.append((r["topic"], r["partition"], r["offset"], "reject", None, None, None,
                        None, None, r["value"]))
    return out


def test_parse_json_records_matches_python(spark, sf01):
    got = topics.parse_json_records(spark, sf01).collect()
    exp = expected_json_rows(f"{sf01}/topic_records.parquet", "app-events")
    assert bag(got) == bag(exp)
    assert any(r.status == "reject" for r in got) and any(r.status == "ok" for r in got)


def test_parse_json_records_odd(spark, odd):
    got = topics.parse_json_records(spark, odd).collect()
    assert bag(got) == bag(expected_json_rows(f"{odd}/topic_records.parquet", "app-events"))


def test_topic_strings_and_words(spark, sf01):
    rows = [r for r in pq.read_table(f"{sf01}/topic_records.parquet").to_pylist()
            if r["topic"] == "app-lines"]
    decoded = [(r["topic"], r["partition"], r["offset"],
                None if r["value"] is None else r["value"].decode("utf-8", "replace")) for r in rows]
    assert bag(topics.read_topic_strings(spark, sf01).collect()) == bag(decoded)
    counts = {}
    for *_, text in decoded:
        if text is None:
            continue
        for w in java_split(text):
            counts[w] = counts.get(w, 0) + 1
    assert bag(topics.topic_word_count(spark, sf01).collect()) == bag(counts.items())
    start = {0: 10, 2: 500}
    after = [d for d in decoded if d[2] >= start.get(d[1], 0)]
    got = topics.read_topic_strings(spark, sf01, start=start).collect()
    assert bag(got) == bag(after)
    assert topics.read_topic_strings(spark, sf01, start="latest").count() == 0


def test_topic_record_examples(spark):
    df = spark.createDataFrame(
        [(b'{"id":1}', b'{"k":69}', "t", 0, 5), (None, b"a b", "t", 0, 6),
         (b"id-5", b'{"k":1}', "t", 1, 0), (None, b"\x61\xff", "t", 1, 1)],
        "key binary, value binary, topic string, partition int, offset long",
    ).withColumn("timestamp", F.current_timestamp())
    parsed = {r.offset if r.partition == 0 else 100 + r.offset: r
              for r in topic_src.parse_json_records(df).collect()}
    assert parsed[5].status == "ok" and parsed[5].key_id == 1 and parsed[5].k == 69
    assert parsed[6].status == "reject" and bytes(parsed[6].raw) == b"a b"
    assert parsed[100].status == "reject"
    decoded = [r.record for r in topic_src.decode_records(df).orderBy("partition", "offset").collect()]
    assert decoded[-1] == "a�"


def test_user_sessions_leave_out_retries_and_unreadable_records(spark, tmp_dir):
    # Made-up events of one user in two partitions; times in minutes.
    event = b'{"user": 1, "act": "%s"}'
    rows = [(0, 0, 0, event % b"view"), (0, 1, 0, event % b"view"), (1, 5, 25, event % b"cart"), (0, 2, 10, b"{"), (0, 3, 55, b'{"user": 1}'),
            (1, 6, 86, event % b"late"), (0, 4, 20, b'{"act": "none"}'), (0, 9, 0, event % b"view")]
    table = spark.createDataFrame(rows, "partition int, offset long, minute long, value binary").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("app-events").alias("topic"), "partition", "offset",
        F.timestamp_seconds(F.col("minute") * 60).alias("timestamp"), F.lit(0).alias("timestampType"))
    table.write.parquet(f"{tmp_dir}/topic_records.parquet")
    found = topics.topic_user_sessions(spark, tmp_dir).select("user", "session_start", "session_end", "events", "first_act", "last_act").collect()
    minute = 60_000
    assert sorted(tuple(r) for r in found) == [(1, 0, 85 * minute, 4, "view", None), (1, 86 * minute, 116 * minute, 1, "late", "late")]
