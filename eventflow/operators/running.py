"""Keyed running aggregates that emit one row per input row.

Every function takes the arrival order as an explicit column (``order_by``)
and returns the input rows with the running value of their key after that
row.  All are two-level prefix scans (see ``prefix``), so a hot key is
spread over many tasks instead of being sorted in one.  For the final value
per key use a plain ``groupBy().agg()``; the last running row equals it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.prefix import BLOCK, Agg, block_of, prefix_scan


def _order_cols(order_by) -> list[Column]:
    cols = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _first_name(order_by) -> str:
    first = order_by if isinstance(order_by, str) else list(order_by)[0]
    if not isinstance(first, str):
        raise TypeError("the first order column must be given by name")
    return first


def running_sum(
    df: DataFrame, key: str, value: str, order_by="seq", out: str = "running_sum",
    block_size: int | None = None, initial: DataFrame | None = None,
) -> DataFrame:
    """Cumulative sum of ``value`` per ``key`` after every row (rows with a
    null ``value`` add nothing).

    ``initial`` (``key, out``) continues each key's sum from a saved state,
    as ``sum_state`` of the earlier rows gives it."""
    first = _first_name(order_by)
    return prefix_scan(
        df, [key], _order_cols(order_by),
        [Agg(out, "sum", F.col(value).cast("long"))],
        block=block_of(df, first, block_size),
        initial=initial,
    )


def sum_state(df: DataFrame, key: str, value: str, out: str = "running_sum") -> DataFrame:
    """The sum state rows leave behind: ``key, out`` (null where all of a
    key's values are null), partially aggregated before the shuffle."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias(out))


def running_count(
    df: DataFrame, key: str, order_by="seq", out: str = "count", block_size: int | None = None,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Number of rows of the row's key up to and including it: 1, 2, 3, ...

    ``initial`` (``key, out``) continues each key's count from a saved
    state, as ``count_state`` of the earlier rows gives it."""
    first = _first_name(order_by)
    return prefix_scan(
        df, [key], _order_cols(order_by),
        [Agg(out, "count", F.lit(1))],
        block=block_of(df, first, block_size),
        initial=initial,
    )


def count_state(df: DataFrame, key: str, out: str = "count") -> DataFrame:
    """The counter state rows leave behind: ``key, out`` (rows per key), a
    partially aggregated count, so a hot key costs one row per task."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def _extreme_aggs(value: str, label: str, order: list[Column]) -> list[Agg]:
    pos = F.struct(*order)  # earliest row wins ties
    neg_pos = F.struct(*[(-c) for c in order])
    v = F.col(value)
    return [
        Agg("_min", "min", F.struct(v.alias("v"), pos.alias("p"), F.col(label).alias("l"))),
        Agg("_max", "max", F.struct(v.alias("v"), neg_pos.alias("p"), F.col(label).alias("l"))),
        Agg("_first", "min", F.struct(pos.alias("p"), F.col(label).alias("l"))),
    ]


def running_extremes(
    df: DataFrame, key: str, value: str, label: str, order_by="seq",
    block_size: int | None = None, initial: DataFrame | None = None,
) -> DataFrame:
    """Running extremes of ``value`` per ``key``.

    Adds ``min_value``/``max_value`` (extreme so far), ``min_label``/
    ``max_label`` (``label`` of the earliest row holding it, the minBy/maxBy
    row) and ``first_label`` (``label`` of the key's first row, which the
    plain min/max report alongside the extreme).  ``initial`` continues
    each key from a saved state, as ``extremes_state`` of the earlier rows
    gives it.
    """
    order = _order_cols(order_by)
    first = _first_name(order_by)
    scanned = prefix_scan(
        df, [key], order, _extreme_aggs(value, label, order),
        block=block_of(df, first, block_size),
        initial=initial,
    )
    return scanned.select(
        *df.columns,
        F.col("_min.v").alias("min_value"),
        F.col("_min.l").alias("min_label"),
        F.col("_max.v").alias("max_value"),
        F.col("_max.l").alias("max_label"),
        F.col("_first.l").alias("first_label"),
    )


def extremes_state(df: DataFrame, key: str, value: str, label: str, order_by="seq") -> DataFrame:
    """The extremes state rows leave behind, one row per key (``key, _min,
    _max, _first``), partially aggregated before the shuffle.  States of
    consecutive parts merge with ``merge_extremes_states``."""
    aggs = _extreme_aggs(value, label, _order_cols(order_by))
    return df.groupBy(key).agg(*[getattr(F, a.kind)(a.value).alias(a.out) for a in aggs])


def merge_extremes_states(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """One state from two ``extremes_state`` tables."""
    return a.unionByName(b).groupBy(key).agg(
        F.min("_min").alias("_min"), F.max("_max").alias("_max"), F.min("_first").alias("_first"))


def final_extremes(df: DataFrame, key: str, value: str, label: str, order_by="seq") -> DataFrame:
    """Final extremes per key in one aggregation (partial aggregation on the
    map side, so a hot key costs no more than any other)."""
    order = _order_cols(order_by)
    pos = F.struct(*order)
    neg_pos = F.struct(*[(-c) for c in order])
    v = F.col(value)
    lab = F.col(label)
    agg = df.groupBy(key).agg(
        F.min(F.struct(v.alias("v"), pos.alias("p"), lab.alias("l"))).alias("_min"),
        F.max(F.struct(v.alias("v"), neg_pos.alias("p"), lab.alias("l"))).alias("_max"),
        F.min(F.struct(pos.alias("p"), lab.alias("l"))).alias("_first"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        key,
        F.col("_min.v").alias("min_value"),
        F.col("_min.l").alias("min_label"),
        F.col("_max.v").alias("max_value"),
        F.col("_max.l").alias("max_label"),
        F.col("_first.l").alias("first_label"),
        "n_rows",
    )


def running_repeat_concat(
    df: DataFrame, key: str, order_by="seq", sep: str = "\t", out: str = "concat",
    block_size: int | None = None,
) -> DataFrame:
    """Running concatenation when the key is the value itself.

    Every row of a key carries the same text, so the concatenation after the
    k-th row is that text repeated k times: only the running count travels
    through the shuffle, and the (quadratic) strings are built per row.
    """
    counted = running_count(df, key, order_by, "_k", block_size)
    return counted.select(
        *df.columns,
        F.array_join(F.array_repeat(F.col(key), F.col("_k").cast("int")), sep).alias(out),
    )


def running_concat(
    df: DataFrame, key: str, value: str, order_by="seq", sep: str = "\t", out: str = "concat",
    block_size: int | None = None,
) -> DataFrame:
    """Running concatenation of ``value`` per ``key``, joined by ``sep``,
    after every row (null values add nothing; null until the key has a
    value).

    Within each ``(key, block)`` the prefix is a windowed ``collect_list``;
    each block's whole text is carried to later blocks of the key through a
    per-key scan of the block totals, one row per key and block.  The output
    is quadratic in a key's rows by definition; the work per task is not.
    """
    order = _order_cols(order_by)
    first = _first_name(order_by)
    d = df.withColumn(BLOCK, block_of(df, first, block_size))
    part = [key, BLOCK]
    w_in = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seen = F.collect_list(F.col(value)).over(w_in)
    win = d.withColumn("_loc", F.when(F.size(seen) > 0, F.array_join(seen, sep)))

    ordered = F.filter(
        F.sort_array(F.collect_list(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)],
                                             F.col(value).alias("v")))),
        lambda x: x["v"].isNotNull(),
    )
    totals = d.groupBy(*part).agg(ordered.alias("_rows")).select(
        *part, F.when(F.size("_rows") > 0, F.array_join(F.col("_rows.v"), sep)).alias("_tot")
    )
    w_out = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    before = F.collect_list("_tot").over(w_out)
    carry = totals.select(*part, F.when(F.size(before) > 0, F.array_join(before, sep)).alias("_car"))
    joined = win.join(carry, part, "inner")
    both = F.when(F.col("_car").isNull() & F.col("_loc").isNull(), F.lit(None).cast("string"))
    return joined.select(
        *df.columns, both.otherwise(F.concat_ws(sep, "_car", "_loc")).alias(out)
    )
