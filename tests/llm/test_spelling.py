"""Spelling variants against a comparison of all words with all."""

import random
from collections import Counter

from pyspark.sql import functions as F

from eventflow.llm import spelling


def near(a: str, b: str) -> bool:
    """One letter added, dropped or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(words: dict[str, int]) -> list[tuple]:
    forms, out = {}, []
    for word, n in words.items():
        others = sorted((-words[o], o) for o in words if near(word, o))
        best = others[0] if others and -others[0][0] >= 2 * n else None
        forms[word] = best and best[1]
        out.append([word, forms[word], None, n, len(others), best and -best[0]])
    for row in out:
        row[2] = row[0]
        while forms[row[2]]:
            row[2] = forms[row[2]]
    return sorted((tuple(row) for row in out), key=repr)


def rows(table) -> list[tuple]:
    return sorted((tuple(r) for r in table.select("word", "form", "root", "n", "n_near", "form_n").collect()), key=repr)


def test_equals_brute_force(spark):
    pick = random.Random(3)
    words = {"".join(pick.choice("aabé") for _ in range(pick.randint(1, 7))): 2 ** pick.randint(0, 9) for _ in range(300)}
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(5)
    assert rows(spelling.group_variants(table)) == expected(words)


def test_counts_whole_words_of_all_texts(spark):
    # Made-up texts: capitals, accents, digits inside words, blanks, nulls and a long text.
    texts = ["Table TABLE tabl1e table", "tablé tablé\ttablÉ,tablé", None, "", "  ", "word " * 3 + "étéété" * 3, "abcdef " * 50_000 + "abcdeg " * 3, "twice twice"]
    docs = spark.createDataFrame([(t, 7) for t in texts], "text string, n int").withColumn("word", F.lit("x"))
    found = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert found == {"table": 3, "tablé": 3, "abcdef": 50_000, "abcdeg": 3}
    assert rows(spelling.group_variants(spelling.count_words(docs))) == expected(found)


def test_odd_words(spark):
    table = spark.createDataFrame([(None, 9), ("", 4), ("a", 2), ("b\0c", 5), ("bc", 1)], "word string, n long")
    assert rows(spelling.group_variants(table)) == sorted(
        [("", None, "", 4, 1, None), ("a", "", "", 2, 1, 4), ("b\0c", None, "b\0c", 5, 0, None), ("bc", None, "bc", 1, 0, None)], key=repr)
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_chains_end_at_the_last_form(spark):
    words = {"aaaaa"[: 5 - i] + "bbbbb"[:i]: 3**i for i in range(6)}
    assert {r.root for r in spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()} == {"bbbbb"}
    assert Counter(words)["bbbbb"] == 243
