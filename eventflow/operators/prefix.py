"""Two-level prefix scan: running aggregates that stay parallel on hot keys.

A running aggregate over ``Window.partitionBy(key).orderBy(seq)`` sorts every
row of a key in one task, so a key holding a third of the data becomes a
third of the job in a single task.  Here rows are cut into *blocks* of the
order column.  Each ``(key, block)`` is scanned in its own window partition,
each block is summarised to one row per key, the summaries are scanned per
key (a table of ``keys x blocks`` rows, small next to the data), and the
carry of all earlier blocks is joined back.  The in-block window, the block
summary and the join all use the same ``(key, block)`` hash partitioning.

Supported aggregates are the associative ones: ``sum``, ``count``, ``max``
and ``min`` (``max``/``min`` of a struct give arg-max/arg-min rows).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"

# Rows per block the automatic block size aims at (over all keys).  A hot key
# holding a third of the rows then has at most a third of this per task, and
# the per-key summary scan sees rows / BLOCK_ROWS rows.
BLOCK_ROWS = 1 << 20

# Cells of equal row counts that the order column is cut into.
CELLS = 256


@dataclass(frozen=True)
class Agg:
    """One running aggregate: ``out = kind(value)`` over the prefix."""

    out: str
    kind: str  # "sum" | "count" | "max" | "min"
    value: Column


_LEVEL1 = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_LEVEL2 = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "sum":
        return (
            F.when(carry.isNull(), local)
            .when(local.isNull(), carry)
            .otherwise(carry + local)
        )
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "min":
        return F.least(carry, local)
    raise ValueError(f"unsupported running aggregate {kind!r}")


def _merge(kind: str, a: Column, b: Column) -> Column:
    """Merge two partial aggregates of one kind, either of which may be null."""
    if kind in ("sum", "count"):
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)
    if kind == "max":
        return F.greatest(a, b)
    if kind == "min":
        return F.least(a, b)
    raise ValueError(f"unsupported running aggregate {kind!r}")


def auto_blocks(df: DataFrame, order_col: str, rows: int = BLOCK_ROWS) -> tuple[list[int], int]:
    """Where to cut ``order_col`` into blocks of about ``rows`` rows each.

    Quantiles of the column give up to ``CELLS`` cells that hold as many rows
    each, however uneven the values are; in larger tables every cell is cut
    into parts of equal width.  Returns the cells' bounds and the parts of a
    cell.  One narrow aggregation is run for it."""
    c = F.col(order_col).cast("long")
    n, cuts = df.agg(F.count(c), F.percentile_approx(c, [i / CELLS for i in range(CELLS + 1)], 10 * CELLS)).first()
    cells = min(CELLS, -(-n // rows))
    return [cuts[i * CELLS // cells] for i in range(cells + 1)] if n else [], max(1, -(-n // (CELLS * rows)))


def block_at(blocks: tuple[list[int], int], value: Column) -> Column:
    """The block that holds ``value``; later values never have smaller blocks.
    Values outside the measured range belong to the first or last block."""
    bounds, parts = blocks
    value = value.cast("long")
    longs = lambda values: F.array(*(F.lit(v).cast("long") for v in values))
    cell = F.lit(0).cast("long")
    if len(bounds) > 2:
        # How many inner bounds are smaller: the place of the value among them.
        cell = F.array_position(F.sort_array(F.array_append(longs(bounds[1:-1]), value)), value) - 1
    if parts > 1:
        at = cell.cast("int")
        low, high = F.get(longs(bounds), at).cast("double"), F.get(longs(bounds), at + 1).cast("double")
        part = F.floor((value.cast("double") - low) / (high - low + 1) * parts).cast("long")
        cell = cell * parts + F.greatest(F.lit(0), F.least(part, F.lit(parts - 1)))
    return F.when(value.isNotNull(), cell)


def block_of(df: DataFrame, order_col: str, size: int | None = None) -> Column:
    """Block id of each row: ``floor(order_col / size)``, or the blocks of
    ``auto_blocks`` without a size.  Rows without an order value come first."""
    if size:
        block = F.floor(F.col(order_col) / F.lit(int(size)).cast("long")).cast("long")
        return F.coalesce(block, F.lit(-(1 << 62)))
    return F.coalesce(block_at(auto_blocks(df, order_col), F.col(order_col)), F.lit(0))


def prefix_scan(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    aggs: list[Agg],
    *,
    block: Column,
    strict_col: str | None = None,
    include_current: bool = True,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add one column per ``Agg`` holding its running value.

    ``keys`` must not be null (callers route null keys around the scan).
    ``block`` must be monotone in ``order``: every row of an earlier block
    precedes every row of a later one.  By default the prefix includes the
    current row (rows frame in ``order``); ``include_current=False`` stops
    one row before it.  With ``strict_col`` the prefix
    holds only rows whose ``strict_col`` is strictly smaller, so identical
    repeated rows do not see each other.  With no keys the scan is global;
    its summary (one row per block) is then scanned in a single partition.

    ``initial`` (``keys`` plus one column per ``Agg`` named ``out``) holds
    each key's aggregate over rows before ``df``, e.g. the state a previous
    run saved; it is merged into the per-block carry, one row per key and
    block, so resuming never joins state to the rows themselves.
    """
    part = [*keys, BLOCK]
    d = df.withColumn(BLOCK, block)
    if strict_col is None:
        w_in = (
            Window.partitionBy(*part)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1)
        )
    else:
        w_in = (
            Window.partitionBy(*part)
            .orderBy(F.col(strict_col))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
    local = [_LEVEL1[a.kind](a.value).over(w_in).alias(f"_loc_{a.out}") for a in aggs]
    win = d.select("*", *local)

    summary = win.groupBy(*part).agg(
        *[_LEVEL1[a.kind](a.value).alias(f"_sum_{a.out}") for a in aggs]
    )
    w_out = (
        Window.partitionBy(*keys).orderBy(BLOCK) if keys else Window.orderBy(BLOCK)
    ).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part,
        *[_LEVEL2[a.kind](f"_sum_{a.out}").over(w_out).alias(f"_car_{a.out}") for a in aggs],
    )
    if initial is not None:
        init = initial.select(*keys, *[F.col(a.out).alias(f"_ini_{a.out}") for a in aggs])
        carry = carry.join(init, keys, "left").select(
            *part,
            *[
                _merge(a.kind, F.col(f"_ini_{a.out}"), F.col(f"_car_{a.out}")).alias(f"_car_{a.out}")
                for a in aggs
            ],
        )
    joined = win.join(carry, part, "inner")
    out = joined.select(
        *[c for c in df.columns],
        *[
            _combine(a.kind, F.col(f"_car_{a.out}"), F.col(f"_loc_{a.out}")).alias(a.out)
            for a in aggs
        ],
    )
    return out


def next_value(
    df: DataFrame, keys: list[str], order_col: str, out: str, block_size: int | None = None
) -> DataFrame:
    """Add ``out``: the smallest ``order_col`` among the key's rows that come
    after this one (null for the last), i.e. ``lead`` without putting a key
    in one task.  Rows must be unique in ``(keys, order_col)``."""
    rev = df.withColumn("_rev", -F.col(order_col))
    return prefix_scan(
        rev,
        keys,
        [F.col("_rev")],
        [Agg(out, "min", F.col(order_col))],
        block=block_of(rev, "_rev", block_size),
        include_current=False,
    ).drop("_rev")
