"""Benchmark items, license notices and repetition inside texts."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from eventflow.llm import decontaminate, licenses, repetition

WORD = re.compile("[^\x20\x09-\x0D]+")


def test_benchmark_passages_are_found_with_a_changed_word(spark):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [(i, words(n)) for i, n in enumerate([6, 15, 17, 31, 40, 64, 200])]
    docs, expected = [(900, None), (901, ""), (902, " ".join(words(3000)))], set()
    for i, item in items:
        edited = list(item)
        if len(item) > 30:
            edited[len(item) // 2] = "changed"
        docs.append((i, " ".join(words(50) + edited + words(20)).upper()))
        docs.append((100 + i, " ".join(words(20) + item[: len(item) // 2])))  # half an item is no match
        expected.add((i, i, 50))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(50, None), (51, "")], "item_id long, text string")
    found = decontaminate.benchmark_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == expected
    left = {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()}
    assert left == {r.doc_id for r in docs.collect()} - {i for i, _, _ in expected}
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_edited_items_are_found_wherever_words_changed(spark):
    rng = random.Random(9)
    docs, items = [], []
    for n in [14, 15, 16, 32, 40, 44, 48] * 12:
        item = [f"w{rng.randrange(10_000, 99_999)}" for _ in range(n)]
        edited = ["first1", *item[1:-1], "last01"]
        if n >= 40:
            edited[n // 2] = "middle"
        items.append((len(items), " ".join(item)))
        docs.append((len(docs), " ".join(["before"] * 9 + edited + ["after"] * 9)))
    # one long word carries most of the weight, and only its surroundings are left
    long = "x" * 400
    items.append((len(items), " ".join(f"a{k}" for k in range(12)) + f" {long} " + " ".join(f"b{k}" for k in range(12))))
    docs.append((len(docs), f"c a8 a9 a10 a11 {long} b0 b1 b2 b3 d"))
    found = decontaminate.benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(len(items))]


def test_fingerprints_find_all_pairs_that_brute_force_finds(monkeypatch):
    rng = random.Random(12)
    items = [[rng.choice("abcdefgh") * rng.randrange(1, 9) + str(rng.randrange(99)) for _ in range(rng.randrange(3, 90))] for _ in range(60)]
    texts = []
    for _ in range(400):
        text = list(rng.choice(items))
        for _ in range(rng.randrange(5)):
            text[rng.randrange(len(text))] = f"y{rng.randrange(99)}"
        texts.append(["before"] * rng.randrange(20) + text + ["after"] * rng.randrange(20))

    def alike(item, text):
        n = min(5, len(item))
        own = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)}
        weight = lambda shingles: sum(len(w) for s in shingles for w in s)
        return weight(own & {tuple(text[k : k + n]) for k in range(len(text) - n + 1)}) / weight(own)

    table, rows = decontaminate._Items(list(range(60)), [" ".join(i) for i in items], 0.8), pa.array([" ".join(t) for t in texts])
    expected = [{i for i, item in enumerate(items) if alike(item, text) >= 0.8} for text in texts]
    assert [set(found) for found in table.found(rows)] == expected
    assert 100 < sum(map(len, expected)) < 400
    monkeypatch.setattr(decontaminate, "RADIUS", -1)
    assert not any(table.found(rows))


def test_all_items_are_matched_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", 2)
    rows = [(i, " ".join(f"v{i}x{k}" for k in range(20))) for i in range(9)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.benchmark_passages(table, table.withColumnRenamed("doc_id", "item_id"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(9)]


def test_every_notice_is_found_at_any_place(spark):
    rows = [(10 * i + k, "filler " * k + text.upper() + " more words") for i, (_, text) in enumerate(licenses.NOTICES) for k in range(10)]
    docs = spark.createDataFrame([*rows, (-1, None), (-2, "mit license")], "doc_id long, text string")
    found = {(r.doc_id, r.license): r.start_word for r in licenses.scan_licenses(docs).collect()}
    for i, (name, _) in enumerate(licenses.NOTICES):
        assert all(found.get((10 * i + k, name)) == k for k in range(10)), name
    assert all(doc >= 0 for doc, _ in found)


def test_short_notices_and_licenses_that_differ_by_a_word(spark):
    header = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = licenses._BSD_2.replace("Redistributions", "* Redistributions")
    texts = {
        "Some text. (c) ALL RIGHTS  RESERVED": {"LicenseRef-All-Rights-Reserved"}, "all rights": set(), "reserved": set(),
        header.format("program", "General Public License", 2): {"GPL-2.0"},
        header.format("program", "General Public License", 3): {"GPL-3.0"},
        header.format("program", "Affero General Public License", 3): {"AGPL-3.0"},
        header.format("library", "Lesser General Public License", "2.1"): {"LGPL-2.1"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License, version 2. This work is licensed under the GNU General Public License, version 3.": {"GPL-2.0", "GPL-3.0"},
        bsd + " THIS SOFTWARE IS PROVIDED AS IS": {"BSD-2-Clause"}, licenses._BSD_3: {"BSD-3-Clause"}, licenses._BSD: {"BSD-3-Clause"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": {"CC-BY-SA-3.0"},
        "This work is licensed under CC0 1.0 Universal": {"CC0-1.0"},
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: set() for i in range(len(texts))}
    for r in licenses.scan_licenses(docs).collect():
        found[r.doc_id].add(r.license)
    assert found == dict(enumerate(texts.values()))
    own = licenses.scan_licenses(docs, notices=(("own", "reserved"),))
    assert sorted((r.doc_id, r.start_word) for r in own.collect()) == [(0, 5), (2, 0)]


def test_repetition_counts_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "x\n\nx\nx ", "a b c a b c", "# a | b $5 é" * 3]
    texts += ["".join(rng.choice(["a ", "b ", "cd\n", "é, "]) for _ in range(n)) for n in (3, 20, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in docs.select("text", repetition.repetition(F.col("text"), (5,)).alias("r")).collect():
        w = WORD.findall(row.text or "")

        def inside(n):
            runs = [tuple(w[k : k + n]) for k in range(len(w) - n + 1)]
            return {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(n)}

        lines = [x for x in (row.text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        assert (row.r.n_words, row.r.word_chars) == (len(w), sum(map(len, w)))
        assert row.r.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or ""))
        assert row.r.n_dup_lines == len(lines) - len(set(lines))
        assert row.r.n_repeat_words == len(inside(3))
        assert row.r.repeated_chars_5 == sum(len(w[k]) for k in inside(5))


def test_only_plain_text_passes_the_rules(spark):
    rng = random.Random(5)
    plain = " ".join(f"word{rng.randrange(999)}" for _ in range(80))
    rows = [(0, plain, 1), (1, "same words " * 50, 2), (2, plain.replace(" ", "### "), 3), (3, "short", 4), (4, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, measures int")
    assert [tuple(r) for r in repetition.drop_repetitive(docs).collect()] == [rows[0]]
