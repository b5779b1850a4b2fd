"""Language identification: held-out accuracy on made-up languages, and texts summed by hand."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventflow.llm import language

#: Made-up languages share most syllables.
SYLLABLES = {"aa": "ka to mi re su ne", "bb": "ka to mi re lo vi", "cc": "ка то ми ре су не"}


def text(lang: str, seed: int, words: int = 30) -> str:
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang].split(), k=pick.randint(1, 3))) for _ in range(words))


def test_held_out_texts(spark):
    rows = [(i, text(lang, i), lang) for lang in SYLLABLES for i in range(60)] + [(0, "ka", None), (0, None, "aa"), (0, "12", "zz"), (0, "", "aa")]
    docs = spark.createDataFrame(rows, "seed int, text string, lang string").withColumn("score", F.lit("extra"))
    model = language.fit(docs.where("seed < 40"))
    assert model.languages == ["aa", "bb", "cc"]
    tested = docs.where("seed >= 40").select("lang", language.language(model, F.col("text")).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in tested) >= 0.95 * len(tested) == 57
    assert all(0 < r.found.score <= 1 for r in tested)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(text("aa", 1), "aa"), (text("bb", 1), "bb")] * 2, "text string, lang string")
    odd = spark.createDataFrame([(None,), ("",), ("12 +\n",), (text("bb", 2) * 20_000,), ("ñ",)], "text string")
    found = [tuple(r.f) for r in odd.select(language.language(language.fit(docs), F.col("text")).alias("f")).collect()]
    assert found[:3] == [("und", 0.0)] * 3 and found[3][0] == "bb" and found[4][0] in ("aa", "bb")
    untaught = language.fit(docs.limit(0))
    assert {tuple(r.f) for r in odd.select(language.language(untaught, F.col("text")).alias("f")).collect()} == {("und", 0.0)}


def test_sums_equal_those_by_hand():
    texts = ["Tea, 2 teas!", None, "ÉTÉ", "many " * 9000 + " ".join(chr(0x4E00 + i) for i in range(9000))]
    found = language.bundles(pa.array(texts))
    for own, row in zip(texts, found):
        padded = " " + " ".join("".join(c.lower() if c.isalpha() else " " for c in own or "").split()) + " "
        total = np.zeros(language.WIDTH)
        for i in range(1, len(padded) - 1):
            if padded[i] != " ":
                total += language._signs(np.array([sum(ord(c) << s for c, s in zip(padded[i - 1 : i + 2], (42, 21, 0)))], np.uint64))[0]
        assert np.allclose(row, total / (np.linalg.norm(total) or 1), atol=1e-4)
    # The same text gets the same result in any company.
    assert np.allclose(language.bundles(pa.array(texts[2:3]))[0], found[2], atol=1e-6)
