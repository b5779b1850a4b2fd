"""Tokenising lines and counting words.

Lines split on U+0020 only, with Java ``String.split`` edge rules (see
``functions.text.space_tokens``).  Word counts aggregate with map-side
partial aggregation, so a word that is a tenth of all tokens is combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.text import space_tokens
from eventflow.operators.prefix import Agg, block_of, prefix_scan


def tokenize(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return df.select(*keep, F.posexplode(space_tokens(col)).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """Count of every distinct token over all lines: ``word, count``."""
    words = df.select(F.explode(space_tokens(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(
    df: DataFrame, col: str = "value", order_col: str = "seq", block_size: int | None = None
) -> DataFrame:
    """Per token in ``(order_col, pos)`` order, the count of its word so far.

    Returns ``seq, pos, word, count``; a word's counts run 1, 2, 3, ...
    """
    toks = tokenize(df, col, keep=(order_col,))
    return prefix_scan(
        toks,
        ["word"],
        [F.col(order_col), F.col("pos")],
        [Agg("count", "count", F.lit(1))],
        block=block_of(toks, order_col, block_size),
    ).select(order_col, "pos", "word", "count")
