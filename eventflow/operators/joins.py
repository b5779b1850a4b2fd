"""Two-stream equi-joins of line streams.

``pair_join`` emits each matching (left, right) pair once.  The join is a
plain shuffled equi-join on the value; adaptive execution splits a skewed
value's partition.  ``cumulative_pair_join`` reproduces a trigger that fires
on every arrival without purging: each arrival of a value re-emits every
pair of that value seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators.prefix import Agg, block_of, prefix_scan


def _sides(lines: DataFrame, side_col: str, value_col: str):
    live = lines.filter(F.col(value_col).isNotNull())
    left = live.filter(F.col(side_col) == "left").select(
        F.col("seq").alias("left_seq"), F.col(value_col).alias("value")
    )
    right = live.filter(F.col(side_col) == "right").select(
        F.col("seq").alias("right_seq"), F.col(value_col).alias("value")
    )
    return live, left, right


def pair_join(lines: DataFrame, side_col: str = "side", value_col: str = "value") -> DataFrame:
    """Every (left, right) pair with exactly equal non-null values:
    ``left_seq, right_seq, value, text = value TAB value``."""
    _, left, right = _sides(lines, side_col, value_col)
    joined = left.join(right, "value", "inner")
    return joined.select(
        "left_seq", "right_seq", "value", F.concat_ws("\t", "value", "value").alias("text")
    )


def cumulative_pair_join(
    lines: DataFrame, side_col: str = "side", value_col: str = "value", block_size: int | None = None
) -> DataFrame:
    """For each arrival r of a value, every pair (l, m) of that value with
    ``seq(l) <= seq(r)`` and ``seq(m) <= seq(r)``.

    Arrivals of each value are numbered 1..N in seq order (a two-level
    running count).  A pair whose later member is arrival k is emitted by
    arrivals k..N: the pair is exploded over those positions and joined to
    the arrivals on ``(value, position)`` to name the trigger.
    """
    live = lines.filter(F.col(value_col).isNotNull()).select(
        "seq", F.col(side_col).alias("side"), F.col(value_col).alias("value")
    )
    numbered = prefix_scan(
        live, ["value"], [F.col("seq")], [Agg("pos", "count", F.lit(1))],
        block=block_of(live, "seq", block_size),
    )
    totals = live.groupBy("value").agg(F.count(F.lit(1)).alias("n_arrivals"))
    left = numbered.filter(F.col("side") == "left").select(
        F.col("seq").alias("left_seq"), "value", F.col("pos").alias("lpos")
    )
    right = numbered.filter(F.col("side") == "right").select(
        F.col("seq").alias("right_seq"), "value", F.col("pos").alias("rpos")
    )
    pairs = left.join(right, "value").join(totals, "value")
    fired = pairs.select(
        "left_seq", "right_seq", "value",
        F.explode(F.sequence(F.greatest("lpos", "rpos"), F.col("n_arrivals"))).alias("pos"),
    )
    arrivals = numbered.select("value", "pos", F.col("seq").alias("trigger_seq"))
    return fired.join(arrivals, ["value", "pos"]).select(
        "trigger_seq", "left_seq", "right_seq", "value"
    )


def reconcile(left: DataFrame, right: DataFrame, within: str, late: str) -> DataFrame:
    """Pair equal lines of two streams that arrive ``within`` each other, and report
    lines left without a partner: ``left_seq, right_seq, value, status``.

    Both have ``seq, received_at, value``.  Watermarks on both sides (lines may be
    ``late`` by so much) tell when a line can have no more partners: it is then
    reported, if it had none, and dropped from the join state.  A null line has no
    partner.
    """
    def side(lines: DataFrame, name: str) -> DataFrame:
        # Null lines get keys of their own, as they equal nothing.
        key = F.coalesce(F.concat(F.lit("="), "value"), F.concat(F.lit(f"{name} "), F.col("seq").cast("string")), F.lit(name))
        return lines.withWatermark("received_at", late).select(
            F.col("seq").alias(f"{name}_seq"), F.col("received_at").alias(f"{name}_at"), F.col("value").alias(f"{name}_value"), key.alias(f"{name}_key"))

    near = F.expr(f"left_key = right_key and right_at >= left_at - interval {within} and right_at <= left_at + interval {within}")
    status = F.when(F.col("left_key").isNull(), "right_only").when(F.col("right_key").isNull(), "left_only").otherwise("paired")
    return side(left, "left").join(side(right, "right"), near, "full_outer").select(
        "left_seq", "right_seq", F.coalesce("left_value", "right_value").alias("value"), status.alias("status"))
