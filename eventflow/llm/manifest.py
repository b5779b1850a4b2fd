"""A Merkle tree over the rows of a table, and proofs that a row belongs to it.

Each row is hashed, and so is each run of ``FANOUT`` hashes, until one root is left
for each group of rows and then one for the table.  Whoever keeps the root can
check any row with the hashes beside its way up, without the rest of the table.

The tree is stored in blocks of ``LEVELS`` levels.  A block keeps its nodes in van
Emde Boas order: it is cut at half its height, the upper part comes first, then
each lower part, all stored the same way.  A node and its way up are thus close
together, and its place follows from its number alone.  The roots of the blocks
are the leaves of the next ones, so every task sees one block at most, however
many rows a group has.

Equal rows have proofs of their own.  Rows with a null id or group come first.
An empty table has no root and no proofs.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.frames import stored

FANOUT = 8
LEVELS = 4
#: Leaves of a block.
CAPACITY = FANOUT ** (LEVELS - 1)

_BLOCK = "tree long, size long, block long, nodes binary, digest string"
_PROOF = "array<struct<left:string,right:string>>"


def row_hash(*columns: str | Column) -> Column:
    """Hash of a row: SHA-256 over its values, each with its length in bytes before it."""
    def field(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to; the table's own root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def _nodes(levels: int) -> int:
    return (FANOUT**levels - 1) // (FANOUT - 1)


@functools.cache
def places(levels: int) -> list[np.ndarray]:
    """Place of each node in a block of ``levels`` levels, a list for each level, root first."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top = levels // 2
    out, lower = list(places(top)), places(levels - top)
    for depth, inner in enumerate(lower):
        part, node = np.divmod(np.arange(FANOUT ** (top + depth)), FANOUT**depth)
        out.append(_nodes(top) + part * _nodes(levels - top) + inner[node])
    return out


def _widths(leaves: int, levels: int) -> list[int]:
    """Nodes at each level of a block with ``leaves`` leaves, root first."""
    widths = [leaves]
    while len(widths) < levels:
        widths.insert(0, -(-widths[0] // FANOUT))
    return widths


def _levels(leaves: int, size: int) -> int:
    """Levels of a block.  The only block of its tree ends at the first single node."""
    return LEVELS if size > CAPACITY else next(k for k in range(1, LEVELS + 1) if FANOUT ** (k - 1) >= leaves)


def _build(table: pa.Table) -> pa.Table:
    """One block from the hashes of its leaves."""
    table = table.sort_by("at")
    size = table["size"][0].as_py()
    nodes = table["digest"].to_pylist()
    levels = _levels(len(nodes), size)
    tree = np.zeros((_nodes(levels), 32), np.uint8)
    for place in reversed(places(levels)):
        tree[place[: len(nodes)]] = np.frombuffer(bytes.fromhex("".join(nodes)), np.uint8).reshape(-1, 32)
        root = nodes[0]
        nodes = [hashlib.sha256("".join(nodes[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]
    return pa.table({"tree": table["tree"][:1], "size": [size], "block": table["block"][:1], "nodes": [tree.tobytes()], "digest": [root]})


def _beside(nodes: bytes, leaves: int, size: int) -> list[tuple[list[str], list[str]]]:
    """For each level of a block from the leaves up: the hashes to the left and to the
    right of each node in its run."""
    levels = _levels(leaves, size)
    tree, out = np.frombuffer(nodes, np.uint8).reshape(-1, 32), []
    for place, width in list(zip(places(levels), _widths(leaves, levels)))[:0:-1]:
        text = tree[place[:width]].tobytes().hex()
        starts = [i // FANOUT * FANOUT for i in range(width)]
        out.append(([text[64 * s : 64 * i] for i, s in enumerate(starts)],
                    [text[64 * (i + 1) : 64 * (s + FANOUT)] for i, s in enumerate(starts)]))
    return out


def _prove(table: pa.Table, block: pa.Table) -> pa.Table:
    """The leaves of a block with their proofs: the hashes beside them in the block, then
    those beside the block's root."""
    table = table.sort_by("at")
    own = _beside(block["nodes"][0].as_py(), len(table), block["size"][0].as_py())
    above = block["above"][0].as_py()
    left, right = [], []
    for i in range(len(table)):
        for depth, (before, after) in enumerate(own):
            left.append(before[i // FANOUT**depth])
            right.append(after[i // FANOUT**depth])
        left.extend(s["left"] for s in above)
        right.extend(s["right"] for s in above)
    steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
    ends = np.arange(len(table) + 1, dtype=np.int32) * (len(own) + len(above))
    subroot = pa.array([block["subroot"][0].as_py()] * len(table), pa.string())
    return table.append_column("subroot", subroot).append_column("proof", pa.ListArray.from_arrays(pa.array(ends), steps))


def _leaves(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / CAPACITY))


def _blocks(nodes: DataFrame) -> list[DataFrame]:
    """Blocks over ``nodes`` (``tree, size, at, digest``), then those over their roots, until
    every tree ends in one block.  Each round leaves one of ``CAPACITY`` nodes."""
    levels = []
    while not levels or not nodes.isEmpty():
        leaves = _leaves(nodes).select("tree", "size", "at", "block", "digest")
        levels.append(stored(leaves.groupBy("tree", "block").applyInArrow(_build, _BLOCK), "manifest-blocks"))
        nodes = _roots(levels[-1])
    return levels


def _roots(blocks: DataFrame) -> DataFrame:
    """The roots of blocks that are not alone in their tree, as nodes of the next round."""
    return blocks.where(F.col("size") > CAPACITY).select(
        "tree", F.ceil(F.col("size") / CAPACITY).alias("size"), F.col("block").alias("at"), "digest")


def _proofs(nodes: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``nodes`` with their proofs.  ``above`` (``tree, subroot, above``) proves the root of each tree."""
    found = None
    for k in reversed(range(len(levels))):
        blocks = levels[k].where(F.col("size") <= CAPACITY).join(above, "tree")
        if found is not None:
            upper = found.select("tree", F.col("at").alias("block"), "subroot", F.col("proof").alias("above"))
            blocks = blocks.unionByName(levels[k].where(F.col("size") > CAPACITY).join(upper, ["tree", "block"]))
        leaves = _leaves(_roots(levels[k - 1]) if k else nodes)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema) + f", subroot string, proof {_PROOF}"
        pairs = leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
        found = pairs.applyInArrow(_prove, schema)
    return found


def _numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Number the rows of each group from 0 (``at``) in ``order`` and count them (``size``).

    Rows are sorted over all tasks; only the number of rows that each group has in each
    task is added up by group, so a large group is not sorted in one task.
    """
    by = [group, *order]
    rows = rows.withColumn("row", F.monotonically_increasing_id())  # spreads equal rows
    rows = rows.repartitionByRange(*by, "row").sortWithinPartitions(*by, "row")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "manifest-rows")
    runs = rows.groupBy(F.col(group).alias("run_group"), F.col("part").alias("run_part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("run_group")
    earlier = whole.orderBy("run_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("run_group", "run_part", F.sum("n").over(whole).alias("size"),
                       (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    same = F.col(group).eqNullSafe(F.col("run_group")) & (F.col("part") == F.col("run_part"))
    return rows.join(runs, same).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "run_group", "run_part", "shift")


@dataclass(frozen=True)
class Manifest:
    """The stored tree of a table.  ``root`` is its hash, None for an empty table."""

    root: str | None
    rows: DataFrame
    blocks: list[DataFrame]
    subroots: DataFrame
    upper_blocks: list[DataFrame]

    def proofs(self) -> DataFrame:
        """``id, *keep, leaf, subroot, root, proof`` for every row.  ``proof`` lists, from the
        leaf up, the hashes to the left and to the right in each run."""
        spark = self.rows.sparkSession
        start = spark.createDataFrame([(0, None, [])], f"tree long, subroot string, above {_PROOF}")
        groups = _proofs(self.subroots, self.upper_blocks, start)
        above = groups.select(F.col("at").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("above"))
        found = _proofs(self.rows, self.blocks, above)
        return found.select("kept.*", F.col("digest").alias("leaf"), "subroot", F.lit(self.root).cast("string").alias("root"), "proof")


def build(rows: DataFrame, columns: Sequence[str], id: str = "doc_id", group: str = "lang", keep: Sequence[str] = ()) -> Manifest:
    """Hash ``columns`` of every row into a tree for each ``group``, in the order of ``id``,
    and the groups' roots, in their order, into the table's.  ``keep`` names columns that
    the proofs are to carry beside the id."""
    leaves = rows.select(
        F.col(group).alias("group"), F.col(id).alias("id"), row_hash(*columns).alias("digest"), F.struct(id, *keep).alias("kept"))
    # Stored first: sorting reads its input twice, and texts are long.
    leaves = stored(_numbered(stored(leaves, "manifest-hashes"), "group", "id", "digest"), "manifest-leaves")
    groups = leaves.where("at = 0").select(F.lit(0).cast("long").alias("tree"), F.col("group").alias("name"))
    groups = stored(_numbered(groups, "tree", "name"), "manifest-groups")

    trees = groups.select("name", F.col("at").alias("tree"))
    leaves = leaves.join(trees, F.col("group").eqNullSafe(F.col("name"))).select("tree", "size", "at", "digest", "kept")
    blocks = _blocks(leaves)
    tops = functools.reduce(DataFrame.unionByName, (b.where(F.col("size") <= CAPACITY).select("tree", "digest") for b in blocks))
    subroots = tops.withColumnRenamed("tree", "at").join(groups.select("tree", "size", "at"), "at").select("tree", "size", "at", "digest")
    upper = _blocks(subroots)
    root = upper[-1].first()
    return Manifest(root and root.digest, leaves, blocks, subroots, upper)
