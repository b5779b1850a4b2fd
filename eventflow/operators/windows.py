"""Tumbling, dynamic-gap session and count windows.

Sessions and count windows depend on order within a key; both are built on
the two-level prefix scan, so a hot sensor is processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.text import as_col
from eventflow.functions.time import window_start
from eventflow.operators.prefix import BLOCK, Agg, block_of, prefix_scan


def tumble(df: DataFrame, t_col: str, size_ms: int, offset_ms: int = 0) -> DataFrame:
    """Add ``window_start``/``window_end`` of the tumbling window of each row
    (no aggregation)."""
    start = window_start(t_col, size_ms, offset_ms)
    return df.withColumn("window_start", start).withColumn(
        "window_end", F.col("window_start") + F.lit(size_ms)
    )


def reading_gap(n) -> Column:
    """Gap of a reading: 5 s when ``n % 10 == 0``, else 2 s."""
    return F.when(as_col(n) % 10 == 0, F.lit(5000)).otherwise(F.lit(2000)).cast("long")


def _local_starts(df: DataFrame, key: str, t_col: str, gap: Column, order_tiebreak: str,
                  block_size: int | None) -> DataFrame:
    """Rows with ``_end`` (``t + gap``), their block, and two in-block
    running values over rows ordered by ``(t, order_tiebreak)``: ``_L``, the
    largest end of earlier rows of the block, and ``_M``, the latest time at
    or before the row where ``t > _L`` (a session start if the block were
    the whole key).  Both windows share one partitioning and sort."""
    t = F.col(t_col).cast("long")
    rows = df.withColumn("_end", t + gap).withColumn(BLOCK, block_of(df, t_col, block_size))
    w = Window.partitionBy(key, BLOCK).orderBy(F.col(t_col), F.col(order_tiebreak))
    rows = rows.withColumn(
        "_L", F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    start = F.when(F.col("_L").isNull() | (t > F.col("_L")), t)
    return rows.withColumn("_M", F.max(start).over(w.rowsBetween(Window.unboundedPreceding, 0)))


def _session_carry(blocks: DataFrame, key: str) -> DataFrame:
    """Per ``(key, block)`` from ``_bend`` (largest end in the block) and
    ``_mlast`` (its last local start): ``_C``, the largest end of all
    earlier blocks, and ``_S``, the session start carried into the block.

    A local start in a block is a session start exactly when it lies past
    ``_C``; since times rise within a key, the latest such start of an
    earlier block is the carried session start.  This table has one row per
    key and block, so scanning it per key is cheap.
    """
    w = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    c = blocks.withColumn("_C", F.max("_bend").over(w))
    real = F.when(
        F.col("_mlast").isNotNull() & (F.col("_C").isNull() | (F.col("_mlast") > F.col("_C"))),
        F.col("_mlast"),
    )
    return c.withColumn("_A", real).withColumn("_S", F.max("_A").over(w)).select(
        key, BLOCK, "_C", "_S"
    )


def _global_start() -> Column:
    """Session start from the local start ``_M`` and the block carry."""
    return F.when(
        F.col("_M").isNotNull() & (F.col("_C").isNull() | (F.col("_M") > F.col("_C"))),
        F.col("_M"),
    ).otherwise(F.col("_S"))


def sessionize(
    df: DataFrame,
    key: str,
    t_col: str,
    gap: Column,
    order_tiebreak: str = "seq",
    block_size: int | None = None,
) -> DataFrame:
    """Assign each row its dynamic-gap session.

    Each row opens ``[t, t + gap)``; overlapping or touching intervals of a
    key merge transitively.  A row starts a session when its ``t`` is past
    every earlier interval end of its key; its session start is the latest
    start at or before it.  Rows are cut into blocks of time per key and
    each block is scanned once in its own window partition (see
    ``_local_starts``); a per-block carry (see ``_session_carry``) turns the
    local starts into global ones, so a hot key is spread over many tasks.
    Adds ``session_start`` and ``_end`` (``t + gap``).
    """
    rows = _local_starts(df, key, t_col, gap, order_tiebreak, block_size)
    blocks = rows.groupBy(key, BLOCK).agg(
        F.max("_end").alias("_bend"), F.max("_M").alias("_mlast")
    )
    joined = rows.join(_session_carry(blocks, key), [key, BLOCK])
    return joined.select(*df.columns, _global_start().alias("session_start"), "_end")


def session_sums(
    df: DataFrame, key: str, t_col: str, gap: Column, value: str, block_size: int | None = None
) -> DataFrame:
    """Sessions per key: ``key, session_start, session_end, n_sum, rows``.

    Rows first collapse into their local sessions (one row per key, block
    and local start, aggregated where the window left them, with no further
    shuffle); only those partial sessions meet the block carry and are
    merged into global sessions.
    """
    rows = _local_starts(df, key, t_col, gap, "seq", block_size)
    local = rows.groupBy(key, BLOCK, "_M").agg(
        F.max("_end").alias("_e"),
        F.sum(F.col(value).cast("long")).alias("_n"),
        F.count(F.lit(1)).alias("_rows"),
    )
    blocks = local.groupBy(key, BLOCK).agg(F.max("_e").alias("_bend"), F.max("_M").alias("_mlast"))
    joined = local.join(_session_carry(blocks, key), [key, BLOCK])
    return joined.groupBy(key, _global_start().alias("session_start")).agg(
        F.max("_e").alias("session_end"),
        F.sum("_n").alias("n_sum"),
        F.sum("_rows").alias("rows"),
    )


def count_windows(
    df: DataFrame, key: str, size: int = 3, order_col: str = "seq", block_size: int | None = None
) -> DataFrame:
    """Keyed count windows: rows of a key numbered in order; every ``size``-th
    row fires window ``(k // size)`` over the ``size`` rows before it.  An
    incomplete tail never fires.  Returns ``key, window_no, fired_seq, count``.
    """
    numbered = prefix_scan(
        df, [key], [F.col(order_col)], [Agg("_rn", "count", F.lit(1))],
        block=block_of(df, order_col, block_size),
    )
    fired = numbered.filter(F.col("_rn") % size == 0)
    return fired.select(
        key,
        (F.col("_rn") / size - 1).cast("long").alias("window_no"),
        F.col(order_col).alias("fired_seq"),
        F.lit(size).cast("long").alias("count"),
    )


def count_windows_all(
    df: DataFrame, value: str = "value", size: int = 2, order_col: str = "seq",
    block_size: int | None = None,
) -> DataFrame:
    """Unkeyed count windows: rows numbered 0, 1, 2, ... over the whole
    input in order; each run of ``size`` rows is concatenated with no
    separator (a null value adds nothing); an incomplete tail is dropped.

    The global numbering is a two-level prefix count (only the per-block
    summary is scanned in one partition); the windows are then grouped by
    number, ``size`` rows each.
    """
    numbered = prefix_scan(
        df, [], [F.col(order_col)], [Agg("_rn", "count", F.lit(1))],
        block=block_of(df, order_col, block_size),
    )
    idx = F.col("_rn") - 1
    grouped = numbered.groupBy((idx / size).cast("long").alias("window_no")).agg(
        F.sort_array(
            F.collect_list(F.struct(idx.alias("i"), F.col(order_col).alias("s"), F.coalesce(F.col(value), F.lit("")).alias("v")))
        ).alias("_rows")
    )
    full = grouped.filter(F.size("_rows") == size)
    return full.select(
        "window_no",
        F.col("_rows")[0]["s"].alias("first_seq"),
        F.array_join(F.col("_rows.v"), "").alias("value"),
    )
