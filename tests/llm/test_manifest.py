"""Merkle manifest against a tree built in plain Python."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from eventflow.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return h("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root and the hashes beside each node on its way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 8 * 8 : place // 8 * 8 + 8]
            beside[i] += run[: place % 8] + run[place % 8 + 1 :]
            at[i] //= 8
        nodes = [h("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


def test_equals_plain_tree(spark):
    # Groups of one, eight, nine and more rows than a block holds, one without a name.
    sizes = {None: 1, "b": 8, "a": 9, "ß": 1030, **{f"l{i}": 1 for i in range(9)}}
    rows = [(i * 7 % 5000, lang, f"Text {lang} {i}" if i % 5 else None) for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(7)
    docs = docs.select("*", *(F.lit(1).alias(c) for c in ("tree", "size", "at", "block", "digest", "row", "part", "group", "id", "kept")))
    found = manifest.build(docs, COLUMNS, keep=["text"]).proofs()
    found = found.withColumn("back", manifest.folded_root("leaf", F.col("proof"))).collect()

    groups = {lang: sorted((r for r in rows if r[1] == lang), key=lambda r: r[0]) for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))}
    trees = {lang: plain_tree([leaf(dict(zip(COLUMNS, r))) for r in own]) for lang, own in groups.items()}
    root, above = plain_tree([subroot for subroot, _ in trees.values()])
    expected = {}
    for upper, (lang, own) in zip(above, groups.items()):
        for row, beside in zip(own, trees[lang][1]):
            expected[leaf(dict(zip(COLUMNS, row)))] = (row[0], row[2], trees[lang][0], root, "".join(beside + upper), root)
    assert {r.leaf: (r.doc_id, r.text, r.subroot, r.root, "".join(s.left + s.right for s in r.proof), r.back) for r in found} == expected
    assert len(found) == len(rows)


def test_changed_rows_lead_elsewhere(spark):
    docs = spark.createDataFrame([(i, "en", f"text {i}") for i in range(20)], "doc_id long, lang string, text string")
    proofs = manifest.build(docs, COLUMNS).proofs()
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 4, "other").otherwise(F.col("text")))
    folded = changed.select("doc_id", manifest.row_hash(*COLUMNS).alias("now")).join(proofs, "doc_id").select(
        "doc_id", (manifest.folded_root(F.col("now"), F.col("proof")) == F.col("root")).alias("same"))
    assert [r.doc_id for r in folded.where("not same").collect()] == [4]


def test_odd_tables(spark):
    schema = "doc_id long, lang string, text string"
    empty = manifest.build(spark.createDataFrame([], schema), COLUMNS)
    assert empty.root is None and empty.proofs().count() == 0
    one = manifest.build(spark.createDataFrame([(None, None, None)], schema), COLUMNS)
    assert one.root == h("---") and one.proofs().first().proof == []
    same = manifest.build(spark.createDataFrame([(1, "en", "x" * 300_000)] * 70 + [(None, "en", "")] * 3, schema), COLUMNS).proofs()
    assert same.where(manifest.folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 73


def test_each_node_has_a_place_of_its_own():
    for levels in range(1, 6):
        found = np.concatenate(manifest.places(levels))
        assert sorted(found) == list(range((8**levels - 1) // 7))
    # The root's subtree of half the height comes first, then the first subtree below it.
    assert [p.tolist()[:9] for p in manifest.places(4)[:3]] == [[0], list(range(1, 9)), list(range(9, 90, 9))]
