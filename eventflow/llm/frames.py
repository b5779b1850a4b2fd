"""Small helpers for frames that pass through the text operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.session import work_dir

BITMAPS = 8192  # of 32,768 bits each: 32 MB
_BITS_FOR_EACH_KEY = 16


def fresh(name: str, *frames: DataFrame) -> str:
    """A column name like ``name`` that none of the frames has."""
    taken = {c.lower() for df in frames for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written to the shared working folder and read again.

    Later steps then start from files that every executor can read, so a lost
    executor costs its own tasks only and long plans are cut short.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_in(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``df`` without most of the rows whose ``key`` is not in ``keys``.

    No row with a partner is lost, and about one in sixteen of the others stays, so a
    join must follow; it then shuffles little more than the rows that it returns.
    All tasks get a bitmap of hashed keys.  It grows with ``keys`` up to ``BITMAPS``;
    with more keys than that (about 17 million) more of the other rows stay.
    """
    bitmaps = min(BITMAPS, keys.count() * _BITS_FOR_EACH_KEY // 32768 + 1)
    place = F.pmod(F.xxhash64(key), F.lit(bitmaps * 32768))
    number, bit = F.shiftright(place, 15), place.bitwiseAND(32767)
    number_, bits_ = fresh("number", df), fresh("bits", df)
    marks = keys.select(number.alias(number_), bit.alias(bits_)).repartition(number_)
    marks = marks.groupBy(number_).agg(F.bitmap_construct_agg(bits_).alias(bits_))
    byte = F.conv(F.hex(F.substring(bits_, F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = F.getbit(byte, bit.bitwiseAND(7)) == 1
    return df.join(F.broadcast(marks), (number == F.col(number_)) & marked, "left_semi")


def one_for_each(df: DataFrame, key: str) -> DataFrame:
    """One of the rows with equal ``key``.  Unlike an aggregate, a window sorts long
    rows only once, after the shuffle, which a join on ``key`` then shares."""
    first = fresh("first", df)
    earlier = F.lag(F.lit(True)).over(Window.partitionBy(key).orderBy(key))
    return df.withColumn(first, earlier.isNull()).where(first).drop(first)


def text_groups(docs: DataFrame, text: str, group_bytes: int) -> int:
    """How many groups of about ``group_bytes`` the texts fill, 1 at least."""
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0]
    return max(1, math.ceil((size or 0) / group_bytes))
