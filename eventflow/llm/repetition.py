"""Quality rules on repetition: how much of a text lies inside repeated lines
and repeated runs of words.

Rolling hashes of several run lengths find every run that occurs twice or more
in the same text, and the characters that such runs cover are measured.
Documents are judged one by one, so the job needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.words import BLANKS, Words, covered, mix, repeated, slices, windows

MIN_WORDS = 50
MAX_REPEATED_WORDS = 0.5
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINE_CHARS = 0.3
#: Largest share of a text's characters in repeated runs of so many words.
MAX_REPEATED_CHARS = {5: 0.4, 7: 0.35, 10: 0.3}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _duplicate_lines(text: str) -> tuple[int, int]:
    """Lines equal to an earlier line of the text, and their characters."""
    seen: set[str] = set()
    n = chars = 0
    for line in text.split("\n"):
        if line in seen:
            n, chars = n + 1, chars + len(line)
        elif line.strip(BLANKS):
            seen.add(line)
    return n, chars


def _measures(texts: pa.Array, runs: tuple[int, ...]) -> dict[str, np.ndarray]:
    words = Words(texts)
    lengths = words.lengths()
    own = mix(np.arange(1, len(texts) + 1)).repeat(words.counts)
    hashes, room = words.hashes(), words.room()
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[words.data])])
    lines = np.array([_duplicate_lines(t) if t else (0, 0) for t in texts.to_pylist()], np.int64).reshape(-1, 2)
    out = {
        "n_words": words.counts, "word_chars": words.total(lengths),
        "n_symbols": symbols[words.offsets[1:]] - symbols[words.offsets[:-1]],
        "n_dup_lines": lines[:, 0], "dup_line_chars": lines[:, 1],
    }

    def in_repeated(n: int) -> np.ndarray:
        marked = np.zeros(len(words), bool)
        at = np.flatnonzero(room >= n)
        marked[at] = repeated(windows(hashes, n)[at] ^ own[at]) if len(at) else False
        return covered(marked, n)

    out["n_repeat_words"] = words.total(in_repeated(3))
    return out | {f"repeated_chars_{n}": words.total(in_repeated(n) * lengths) for n in runs}


def repetition(text: Column, runs: tuple[int, ...] = tuple(MAX_REPEATED_CHARS)) -> Column:
    """Counts of words, symbols, repeated lines and repeated runs of each text.

    The result is a struct of longs: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``dup_line_chars``, ``n_repeat_words`` (words in runs of three
    that occur twice or more) and ``repeated_chars_N`` for each length N in
    ``runs``.  A null text counts as an empty one: all zero.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words", *(f"repeated_chars_{n}" for n in runs)]

    @F.arrow_udf(f"struct<{','.join(f'{n}:bigint' for n in names)}>")
    def measure(texts: pa.Array) -> pa.Array:
        parts = [_measures(part, runs) for _, part in slices(texts)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[n] for p in parts] or [np.zeros(0)]).astype(np.int64)) for n in names], names)

    return measure(text)


def failed_basics(r: Column) -> Column:
    """Too few words, or more than half of them in repeated runs of three."""
    return (r["n_words"] < MIN_WORDS) | (r["n_repeat_words"] > MAX_REPEATED_WORDS * r["n_words"])


def passed(r: Column, max_chars: Mapping[int, float] = MAX_REPEATED_CHARS) -> Column:
    """Whether a text with these measures is kept."""
    ok = ~failed_basics(r) & (r["n_symbols"] <= MAX_SYMBOLS_PER_WORD * r["n_words"])
    ok &= r["dup_line_chars"] <= MAX_DUPLICATE_LINE_CHARS * r["word_chars"]
    for n, most in max_chars.items():
        ok &= r[f"repeated_chars_{n}"] <= most * r["word_chars"]
    return ok


def drop_repetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns.

    Null, empty and blank texts have no words and are dropped.  Rows are judged
    alone: repeated rows all stay or all go.
    """
    name = "measures"
    while name in docs.columns:
        name += "_"
    judged = docs.withColumn(name, repetition(F.col(f"`{text}`")))
    return judged.where(passed(F.col(name))).drop(name)
