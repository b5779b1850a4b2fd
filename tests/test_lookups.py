from pyspark.sql import functions as F

from eventflow.operators import lookups
from eventflow.plans import dictionary
from tests.helpers import bag

# The dictionary and probes of the worked example, in arrival order.
EVENTS = [
    (0, "probe", "CN", None),
    (1000, "update", "CN", "China"),
    (2000, "probe", "CN", None),
    (3000, "update", "FR", "France"),
    (4000, "update", "CN", "中国"),
    (103999, "probe", "CN", None),
    (104000, "probe", "CN", None),
    (105000, "probe", "XX", None),
]


def frames(spark):
    upd = spark.createDataFrame(
        [(i, t, c, n) for i, (t, k, c, n) in enumerate(EVENTS) if k == "update"],
        "seq long, upd_ms long, code string, name string",
    )
    prb = spark.createDataFrame(
        [(i, t, c) for i, (t, k, c, n) in enumerate(EVENTS) if k == "probe"]
        + [(99, 106000, None)],
        "seq long, probe_ms long, code string",
    )
    return upd, prb


def test_lookup_forms_agree_on_example(spark):
    upd, prb = frames(spark)
    plain = {r.seq: r.name for r in lookups.lookup(prb, upd, block_size=1500).collect()}
    assert plain == {0: "not match", 2: "China", 5: "中国", 6: "中国", 7: "not match", 99: "not match"}
    salted = {r.seq: (r.name, r.salt) for r in lookups.salted_lookup(prb, upd, n=8).collect()}
    assert {k: v[0] for k, v in salted.items()} == {
        k: ("not match!" if v == "not match" else v) for k, v in plain.items()
    }
    assert all(0 <= s < 8 for _, s in salted.values())
    ttl = {r.seq: (r.name, r.status) for r in lookups.lookup_ttl(prb, upd).collect()}
    assert ttl == {
        0: ("no match", "miss"), 2: ("China", "hit"), 5: ("中国", "hit"),
        6: ("no match", "expired"), 7: ("no match", "miss"), 99: ("no match", "miss"),
    }
    dim = upd.select("code", "name", F.col("upd_ms").alias("t_ms"), F.lit("p").alias("path"),
                     F.col("seq").alias("line_no"))
    bc = {r.seq: r.name for r in lookups.broadcast_lookup(prb, dim).collect()}
    assert bc == plain


def test_snapshots_and_feed(spark):
    upd, prb = frames(spark)
    snaps = bag(lookups.snapshots(upd, block_size=1).select("upd_seq", "text").collect())
    assert snaps == bag([(1, "CN--->China"), (3, "CN--->China"), (3, "FR--->France"),
                         (4, "CN--->中国"), (4, "FR--->France")])
    feed = lookups.change_feed(lookups.lookup(prb, upd), upd)
    updates = sorted(r.text for r in feed.filter("kind = 'update'").collect())
    assert updates == sorted(["(CN,China)", "(FR,France)", "(CN,中国)"])


def test_snapshots_are_spread_evenly_over_tasks(spark, monkeypatch):
    # Made-up updates: two of three write one code; one comes twice, one has no name.
    monkeypatch.setattr(lookups, "SNAPSHOT_BLOCK_ROWS", 100)
    rows = [(i, "hot" if i % 3 else f"c{i % 10}", f"n{i}" if i != 400 else None) for i in range(800)]
    rows.append(rows[500])
    snaps = lookups.snapshots(spark.createDataFrame(rows, "seq long, code string, name string"))
    current, expected = {}, []
    for seq, code, name in sorted(rows, key=lambda r: r[0]):
        current[code] = name
        expected += [(seq, c, n, n and f"{c}--->{n}") for c, n in current.items()]
    assert bag(snaps.collect()) == bag(expected)
    per_task = [r["count"] for r in snaps.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) >= 8 and max(per_task) < 1.5 * sorted(per_task)[len(per_task) // 2]


def test_lookup_forms_agree_on_tables(spark, sf01):
    plain = dictionary.code_lookup(spark, sf01)
    salted = dictionary.code_lookup_salted(spark, sf01).select(
        "seq", "code", F.when(F.col("matched"), F.col("name")).otherwise("not match").alias("name"),
        "matched",
    )
    assert bag(plain.collect()) == bag(salted.collect())
    assert plain.count() == spark.read.parquet(f"{sf01}/code_probes.parquet").count()


def test_broadcast_lookup_equals_its_shuffled_fallback(spark, odd):
    dim = dictionary.update_log(spark, odd).select(
        "code", "name", F.unix_millis("polled_at").alias("t_ms"), "path", "line_no"
    )
    probes = dictionary.probes(spark, odd)
    small = lookups.broadcast_lookup(probes, dim).select("seq", "code", "name", "matched")
    large = lookups.broadcast_lookup(probes, dim, max_rows=10).select("seq", "code", "name", "matched")
    assert bag(small.collect()) == bag(large.collect())
