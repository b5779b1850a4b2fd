"""Near duplicates and repeated passages against brute force."""

import random
import re
from collections import Counter, defaultdict

from eventflow.llm import frames, near_duplicates, repeated_text

WORD = re.compile("[^\x20\x09-\x0D]+")


def links_by_hand(rows, similarity=0.8):
    sets = {}
    for i, text in rows:
        w = WORD.findall(text or "")
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    near = defaultdict(set)
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and len(a & b) >= similarity * len(a | b):
                near[i].add(j)
                near[j].add(i)
    least, out = {}, {}
    for i in sorted(sets):
        todo = [] if i in least else [i]
        while todo:
            j = todo.pop()
            if j not in least:
                least[j] = i
                todo += near[j]
        out[i] = (least[i], len(near[i]))
    return out


def near_copies():
    rng = random.Random(1)
    bases = [[f"w{rng.randrange(900)}" for _ in range(100)] for _ in range(9)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "a b"), (4, " a\tb\n"), (5, "a b c")]
    for i in range(10, 120):
        words = list(bases[0] if i % 2 else bases[i % 9])
        for _ in range(rng.randrange(3)):
            words[rng.randrange(100)] = f"x{rng.randrange(99)}"
        rows.append((i, " ".join(words)))
    return rows


def test_classes_and_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 16)  # one group fills several tiles
    monkeypatch.setattr(near_duplicates, "LEADERS", 3)
    rows = near_copies()
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), recall=0.999999).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == links_by_hand(rows)


def test_texts_between_two_large_groups_join_them(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 8)
    monkeypatch.setattr(near_duplicates, "LEADERS", 2)
    page = [f"w{k}" for k in range(200)]
    rows = []
    for i in range(120):  # three steps of 15 words: only neighbouring steps are near
        words = [f"v{k}" if k < 15 * (i % 3) else w for k, w in enumerate(page)]
        words[199] = f"x{i}"
        rows.append((i, " ".join(words)))
    rows = [r for r in rows if r[0] % 3 != 1 or r[0] == 61]  # a single text is left in the middle
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), recall=0.999999).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == links_by_hand(rows)
    assert {r.class_id for r in found} == {0}


def test_thousands_of_copies_leave_one(spark):
    page = [f"w{k}" for k in range(100)]
    rows = [(i, " ".join([*page[: i % 100], f"x{i}", *page[i % 100 + 1 :]])) for i in range(5000)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.doc_id for r in kept.collect()] == [0]


def test_one_of_each_group_stays_with_all_columns(spark):
    rows = [(2, "a b c", "x"), (1, "a b c", "y"), (1, "a b c", "y"), (3, None, "z"), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_runs_reach_the_wanted_recall():
    runs = near_duplicates.runs_for(0.995, 0.8, 3)
    assert 1 - (1 - 0.8**3) ** runs >= 0.995 > 1 - (1 - 0.8**3) ** (runs - 1)


def repeats_by_hand(rows, n):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        w, drop = WORD.findall(text or ""), set()
        for k in range(len(w) - n + 1):
            if tuple(w[k : k + n]) in seen:
                drop |= set(range(k, k + n))
            seen.add(tuple(w[k : k + n]))
        out[i] = (len(w), len(drop), [x for k, x in enumerate(w) if k not in drop])
    return out


def test_repeats_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", 1500)  # several groups
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice("ab") for _ in range(rng.choice([0, 3, 9, 70]))) + rng.choice(["", " ", "\n"])) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "é ü " * 30)]
    for n in (6, 7):
        docs = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, part int")
        found = repeated_text.remove_repeated_text(docs, passage=n)
        assert found.columns == ["text", "doc_id", "part", "n_words", "n_removed"]
        got = {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in found.collect()}
        assert got == repeats_by_hand(rows, n)


def test_repeated_rows_leave_one_copy(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(7, text)] * 3, "doc_id long, text string")
    assert Counter(r.n_removed for r in repeated_text.remove_repeated_text(docs).collect()) == {0: 1, 30: 2}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert repeated_text.remove_repeated_text(docs).count() == 0


def test_rows_without_an_id_are_spread_over_groups(spark, monkeypatch):
    send = repeated_text._send_blocks

    def bounded(key, table, **options):
        assert table.num_rows < 100
        return send(key, table, **options)

    monkeypatch.setattr(repeated_text, "_send_blocks", bounded)
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", 20_000)
    same = " ".join(f"same{k}" for k in range(100))
    rows = [(None, same if i % 2 else " ".join(f"own{i}x{k}" for k in range(100))) for i in range(400)]
    clean = repeated_text.remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.n_removed for r in clean.collect()) == [0] * 201 + [100] * 199


def test_a_run_carries_its_own_samples_only(spark):
    texts = spark.createDataFrame([(7, list(range(6)))], "id long, path array<long>")
    dealt = near_duplicates._dealt(texts, runs=2, depth=3).orderBy("run").collect()
    assert [tuple(row) for row in dealt] == [(7, 0, [0, 1, 2]), (7, 1, [3, 4, 5])]


def test_rows_without_a_partner_are_left_out_before_a_join(spark, monkeypatch):
    rows, keys = spark.range(20_000).withColumnRenamed("id", "row"), spark.range(0, 20_000, 10).withColumnRenamed("id", "row")
    left = {r.row for r in frames.likely_in(rows, keys, "row").collect()}
    assert set(range(0, 20_000, 10)) <= left and len(left) < 2000 + 18_000 / 8
    assert frames.likely_in(rows, keys.where("row < 0"), "row").count() == 0
    monkeypatch.setattr(frames, "BITMAPS", 1)  # too small for the keys: more rows stay, none is lost
    many = spark.range(0, 200_000, 2).withColumnRenamed("id", "row")
    assert frames.likely_in(many, many, "row").count() == 100_000
