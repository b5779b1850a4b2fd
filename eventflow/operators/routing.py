"""Validation splits, explicit partition routing and key-skew measurement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_route(df: DataFrame, predicate: Column, flag: str = "valid") -> DataFrame:
    """Add a boolean route column; a null predicate counts as false, so every
    row reaches exactly one output."""
    return df.withColumn(flag, F.coalesce(predicate, F.lit(False)))


def split_valid(df: DataFrame, flag: str = "valid"):
    """(valid, invalid) outputs of a routed DataFrame.  Both filter the same
    plan; write them from one read with ``foreachBatch`` or a cached input."""
    return df.filter(F.col(flag)), df.filter(~F.col(flag))


def route_by_id(df: DataFrame, n: int, id_col: str) -> DataFrame:
    """Lay rows out in exactly ``n`` partitions, partition i holding the rows
    whose ``id_col`` is i (ids must already lie in [0, n))."""
    return df.repartitionById(n, F.col(id_col))


def key_skew(df: DataFrame, key: str, count_col: str = "probes") -> DataFrame:
    """Rows per key with their share of all rows and a rank (1 = most rows,
    ties share the smaller rank).

    The rank of a count is 1 + the number of keys with a larger count.  It
    is read from the histogram of counts (one row per distinct count, at
    most about sqrt(2 x rows) rows), so no window spans all keys.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    total = df.select(F.count(F.lit(1))).scalar()
    hist = counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("_keys"))
    w = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        count_col, (F.coalesce(F.sum("_keys").over(w), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return counts.join(ranks, count_col).select(
        key, count_col, (F.col(count_col) / total).cast("double").alias("share"), "rank"
    )
