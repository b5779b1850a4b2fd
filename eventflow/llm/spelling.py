"""Grouping of spelling variants: words that differ in one letter.

Permuterm rotations turn one edit at any place into an equal prefix.  A word with an
end mark is written starting at each of its letters in turn: ``word.``, ``ord.w``,
``rd.wo``.  Words that differ in one letter have rotations that are equal but for
that letter, which stands last; a word that lacks the letter has a rotation equal
to that prefix.  Sorted rotations thus bring all neighbours together, in groups no
larger than the alphabet, and each group is scanned once: a word needs only the
number of its neighbours and the most frequent one, never all pairs.

Words are counted before anything is shuffled, so a frequent word costs one row for
each batch of texts.  Null and empty texts have no words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.frames import stored

#: Letters of words once A to Z are small.
LETTERS = "a-zÀ-ÿ"
_END = "\0"


def count_words(docs: DataFrame, text: str = "text", letters: str = LETTERS, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """``word, n`` of all words with ``shortest`` letters and ``rarest`` occurrences or more.

    A word is a whole run of ``letters``; only A to Z are made small before.
    """
    run = re.compile(f"[{letters}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter()
            for raw in batch[0].cast(pa.binary()).to_pylist():
                # bytes.lower leaves all but A to Z as they are
                words.update(map(re.Match.group, run.finditer((raw or b"").lower().decode("utf-8", "replace"))))
            yield pa.record_batch([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def _rotations(words: DataFrame) -> DataFrame:
    """Every rotation of every word as ``key, letter, first, n``: whole ones without a
    ``letter``, and those that leave out their last ``letter``.

    ``first`` marks the first of equal letters in a row: leaving out any of them gives the
    same word, which is to be counted once.
    """
    at, word = F.col("at"), F.col("word")
    head, letter = F.substring(word, F.lit(1), at), F.substring(word, at + 1, F.lit(1))
    rotation = lambda start: F.concat(F.substring(word, start, F.length(word)), F.lit(_END), head)
    whole = F.struct(rotation(at + 1).alias("key"), F.lit(None).cast("string").alias("letter"), F.lit(False).alias("first"))
    short = F.struct(rotation(at + 2).alias("key"), letter.alias("letter"), ((at == 0) | (F.substring(word, at, F.lit(1)) != letter)).alias("first"))
    placed = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length(word))).alias("at"))
    return placed.select("n", F.inline(F.when(at < F.length(word), F.array(whole, short)).otherwise(F.array(whole))))


def _neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` of words that have neighbours; ``best`` is the most frequent."""
    rotations = _rotations(words).repartition("key")
    tail, head = F.substring_index("key", _END, 1), F.substring_index("key", _END, -1)
    rotations = rotations.withColumn("word", F.concat(head, F.coalesce("letter", F.lit("")), tail))
    group = Window.partitionBy("key")
    ranked = group.orderBy(F.desc("n"), "word")
    entry = F.struct((-F.col("n")).alias("minus_n"), "word")
    whole = F.col("letter").isNull()
    scanned = rotations.select(
        "word", "letter", "first", F.row_number().over(ranked).alias("rank"),
        F.first(entry).over(ranked).alias("top"), F.lead(entry).over(ranked).alias("next"),
        F.count("letter").over(group).alias("edited"), F.count_if("first").over(group).alias("longer"), F.max(whole).over(group).alias("has_whole"))
    near = F.when(whole, F.col("longer")).otherwise(F.col("edited") - 1 + (F.col("has_whole") & F.col("first")).cast("long"))
    best = F.when(F.col("rank") == 1, F.col("next")).otherwise(F.col("top"))
    found = scanned.select("word", near.alias("near"), best.alias("best")).where("best is not null")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: ``word, root``.  Each round doubles the steps
    taken, and counts at least double from form to form, so few rounds are needed."""
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        step = links.join(onward, "root", "left")
        links = stored(step.select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "spelling-roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def group_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Find the form of which each word is a variant: ``word, n, form, root, n_near, form_n``.

    ``words`` has one row for each ``word`` with its count ``n``.  Words are near if one
    letter is added, dropped or replaced.  The form of a word is the most frequent near
    word (of equals the first by code points) if it is ``ratio`` times as frequent, else
    null; ``root`` is the end of the chain of forms.  Null words are left out.  A word
    that holds U+0000, the end mark, has no near words.
    """
    words = stored(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")), "spelling-words")
    near = _neighbours(words.where(~F.contains("word", F.lit(_END))))
    best_n = -F.col("best.minus_n")
    is_form = best_n >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, best_n).alias("form_n")), "spelling-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
