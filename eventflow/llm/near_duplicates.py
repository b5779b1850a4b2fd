"""Near-duplicate documents: a similarity join on word shingles.

Each text is its set of five-word shingles; two texts are linked if the Jaccard
similarity of their sets is 0.8 or more.  Candidates come from chosen paths.  A
run samples one shingle of each set, with the same random order for all sets, and
splits the sets by it; buckets that stay large are split again by a second and a
third sampled shingle.  Texts of similarity ``s`` stay together with probability
``s`` at each split, so the number of runs follows from the wanted recall.  The
sets of a small bucket are then compared exactly, each with each.

Texts with equal sets are joined first and compared once.  A bucket of near copies
that no shingle splits is dealt into tiles of bounded size, and a few of its texts,
the leaders, go to every tile.  Texts that are connected to the largest group of
leaders need no further comparison: they are one class already.  Only the others
are compared with the whole bucket, so the work on a million copies of one page
grows with their number, not its square, and no class falls apart.

Links are counted afterwards, where they are asked for, by comparing the texts of
each class once.  Tiles return one row for each text, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.frames import fresh, likely_in, one_for_each, stored
from eventflow.llm.words import Words, mix, slices, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
DEPTH = 3
TILE = 400
LEADERS = 64
_TILE = ["leaf", "tile_a", "tile_b"]


def runs_for(recall: float, similarity: float, depth: int) -> int:
    """Runs after which a pair of this similarity has met in some bucket with
    probability ``recall``, if each run splits ``depth`` times."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and where those of each text begin.  A text with
    fewer words has one shingle, all of it; a text without words has none."""
    words = Words(texts)
    hashes, room = words.hashes(), words.room()
    full = np.flatnonzero(room >= size)
    out = np.zeros(len(words), np.uint64)
    out[full] = windows(hashes, size)[full] if len(full) else 0
    own = room >= size
    counts = words.counts
    for n in range(1, size):
        at = words.first[:-1][counts == n]
        if len(at):
            out[at], own[at] = windows(hashes, n)[at], True
    sums = np.concatenate([[0], np.cumsum(own)])
    return out[own], sums[words.first]


def _sketch(size: int, runs: int, depth: int):
    """Two sums that tell sets apart, and the sampled shingles of each run."""
    factors = mix(np.arange(1, runs * depth + 1)) | np.uint64(1)

    @F.arrow_udf("struct<set_a:bigint,set_b:bigint,path:array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sums, paths = [], []
        for _, part in slices(texts):
            shingles, first = _shingles(part, size)
            # sort by text, then by hash, to leave out repeats within a text
            owner = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(first))
            order = np.lexsort((shingles, owner))
            shingles = shingles[order]
            new = np.ones(len(shingles), bool)
            new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
            filled = np.flatnonzero(np.diff(first))
            total = np.zeros((2, len(part)), np.uint64)
            path = np.zeros((len(part), len(factors)), np.uint64)
            if len(filled):
                starts = first[:-1][filled]
                for k, salt in enumerate((0x51ED27, 0xB7E151)):
                    total[k, filled] = np.add.reduceat(np.where(new, mix(shingles ^ np.uint64(salt)), 0), starts)
                for k, factor in enumerate(factors):
                    path[filled, k] = np.minimum.reduceat(shingles * factor, starts)
            sums.append(total)
            paths.append(path)
        a, b = np.concatenate(sums, axis=1).view(np.int64) if sums else np.zeros((2, 0), np.int64)
        flat = pa.array(np.concatenate(paths).reshape(-1).view(np.int64) if paths else np.zeros(0, np.int64))
        cuts = pa.array(np.arange(len(a) + 1, dtype=np.int32) * len(factors))
        return pa.StructArray.from_arrays([pa.array(a), pa.array(b), pa.ListArray.from_arrays(cuts, flat)], ["set_a", "set_b", "path"])

    return sketch


def _set_of(size: int):
    """A text's different shingles as sorted 32-bit hashes."""

    @F.arrow_udf("binary")
    def shingle_set(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in slices(texts):
            shingles, first = _shingles(part, size)
            short = (shingles >> np.uint64(32)).astype(np.uint32)
            out += [np.unique(short[i:j]).tobytes() for i, j in zip(first, first[1:])]
        return pa.array(out, pa.binary())

    return shingle_set


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common elements of each two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    if len(sets) == 2:
        both = len(values) - len(np.unique(values))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]], np.float32)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]]))
    shared = np.bincount(column)[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    out = np.zeros((len(sets), len(sets)), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    for low in range(0, columns, 4096):
        i, j = np.searchsorted(column, [low, low + 4096])
        block = np.zeros((len(sets), min(4096, columns - low)), np.float32)
        block[owner[i:j], column[i:j] - low] = 1
        out += block @ block.T
    return out


def _near(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which two sets are linked, as a square of booleans."""
    sizes = np.array([len(s) for s in sets], np.float32)
    common = _overlaps(sets)
    near = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(near, False)
    return near


def _groups(near: np.ndarray) -> np.ndarray:
    """For each text the first one that it is connected to."""
    label = np.arange(len(near))
    while True:
        least = np.minimum(label, np.where(near, label, len(near)).min(axis=1, initial=len(near)))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The texts of each tile, by id and without repeats: their numbers (tile, id,
    mark, copies) and their sets.  The partition is sorted by tile."""
    parts: list[tuple[np.ndarray, list[np.ndarray]]] = []

    def tile() -> tuple[np.ndarray, list[np.ndarray]]:
        numbers = np.concatenate([n for n, _ in parts], axis=1)
        sets = [s for _, own in parts for s in own]
        at = np.unique(numbers[3], return_index=True)[1]
        return numbers[:, at], [sets[i] for i in at]

    for batch in batches:
        if not batch.num_rows:
            continue
        numbers = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in [*_TILE, "id", "mark", "copies"]])
        sets = [np.frombuffer(s, np.uint32) for s in batch.column("shingles").to_pylist()]
        cuts = np.flatnonzero((np.diff(numbers[:3], axis=1) != 0).any(axis=0)) + 1
        for i, j in pairwise([0, *cuts.tolist(), len(sets)]):
            if parts and (parts[-1][0][:3, -1] != numbers[:3, i]).any():
                yield tile()
                parts = []
            parts.append((numbers[:, i:j], sets[i:j]))
    if parts:
        yield tile()


def _link(similarity: float):
    """Connect the texts of each tile.  ``mark`` is 0 in buckets of one tile, else 1,
    and 2 for leaders.  Texts apart from the largest group of leaders are ``alone``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (leaf, _, _, ids, mark, _), sets in _tiles(batches):
            if len(ids) < 2:
                near = np.zeros((len(ids), len(ids)), bool)
            else:
                near = _near(sets, similarity)
            group, leaders = _groups(near), np.flatnonzero(mark == 2)
            alone = mark > 0
            if len(leaders):
                # all tiles of a bucket have the same leaders and so choose the same group
                among = _groups(near[np.ix_(leaders, leaders)])
                alone &= group != group[leaders[np.bincount(among).argmax()]]
            out = np.flatnonzero(near.any(axis=1) | alone)
            yield pa.record_batch([pa.array(c[out]) for c in (leaf, ids, ids[group], alone)], ["leaf", "id", "with_id", "alone"])

    return link


def _count(similarity: float):
    """Count the documents that each text of a tile is linked to.  ``mark`` is the
    text's side; texts of one side have a tile of their own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, tile_a, tile_b, ids, side, copies), sets in _tiles(batches):
            if len(ids) < 2:
                continue
            near = _near(sets, similarity)
            if tile_a[0] != tile_b[0]:
                near &= side[:, None] != side
            yield pa.record_batch([pa.array(ids), pa.array(near @ copies)], ["id", "links"])

    return count


def _compared(tiles: DataFrame, compare, schema: str) -> DataFrame:
    rows = tiles.select(*(F.col(c).cast("long").alias(c) for c in [*_TILE, "id", "mark", "copies"]), "shingles")
    return rows.repartition(*_TILE).sortWithinPartitions(*_TILE).mapInArrow(compare, schema)


def _up_to(n: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))


def _links(sets: DataFrame, similarity: float) -> DataFrame:
    """Edges ``(a, b)`` that connect all texts with a link inside their buckets."""
    schema = "leaf long, id long, with_id long, alone boolean"
    texts = sets.select("id", "copies", "shingles", F.explode("own").alias("bucket")).select("*", "bucket.*").drop("bucket")
    texts = texts.withColumn("sides", F.ceil(F.col("members") / TILE))
    texts = texts.withColumn("side", F.pmod(F.xxhash64("id", "leaf"), "sides"))
    leads = F.pmod(F.xxhash64("leaf", "id"), "members") < LEADERS
    tiles = texts.withColumn("mark", F.when(F.col("sides") == 1, 0).when(leads, 2).otherwise(1))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("sides") - 1)
    tiles = tiles.withColumn("tile_a", F.explode(F.when(F.col("mark") == 2, everywhere).otherwise(F.array("side"))))
    links = stored(_compared(tiles.withColumn("tile_b", F.lit(0)), _link(similarity), schema), "links")

    alone = stored(links.where("alone").select("leaf", "id").distinct(), "alone")
    if not alone.isEmpty():
        sizes = alone.groupBy("leaf").agg(F.ceil(F.count("*") / TILE).alias("others"))
        # few buckets are so large, and few of their texts are apart
        bucket = likely_in(texts, sizes, "leaf").join(sizes, "leaf").withColumn("mark", F.lit(0))
        whole = bucket.withColumn("tile_a", F.col("side")).withColumn("tile_b", _up_to(F.col("others")))
        rest = likely_in(texts, alone, "id").join(sizes, "leaf").withColumn("mark", F.lit(0))
        rest = rest.join(alone, ["leaf", "id"], "left_semi").withColumn("tile_a", _up_to(F.col("sides")))
        rest = rest.withColumn("tile_b", F.pmod(F.xxhash64("id"), "others"))
        links = links.union(stored(_compared(whole.unionByName(rest), _link(similarity), schema), "links"))
    return links.where("id != with_id").select(F.col("id").alias("a"), F.col("with_id").alias("b"))


def _link_counts(sets: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Rows ``(id, links)``: each two texts of a component are compared once."""
    sizes = roots.groupBy("root").agg(F.ceil(F.count("*") / TILE).alias("sides"))
    tiles = roots.join(sizes, "root").withColumn("mark", F.pmod(F.xxhash64("id"), "sides"))
    linked = likely_in(sets.select("id", "copies", "shingles"), roots, "id")
    tiles = tiles.join(linked, "id").withColumn("other", _up_to(F.col("sides")))
    tiles = tiles.select(
        F.col("root").alias("leaf"), F.least("mark", "other").alias("tile_a"), F.greatest("mark", "other").alias("tile_b"),
        "id", "mark", "copies", "shingles")
    return _compared(tiles, _count(similarity), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def connected(edges: DataFrame) -> DataFrame:
    """The component of each node of ``edges (a, b)``: rows ``(node, root)``.

    Each step joins every node to the neighbour that comes first in a random
    order, until no edge is left; that takes a number of steps that grows with
    the logarithm of the nodes.
    """
    rank = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("id"))
    steps: list[DataFrame] = []
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        best = both.groupBy("a").agg(F.min(rank("b")).alias("next"))
        step = stored(best.select(F.col("a").alias("node"), F.least(rank("a"), "next")["id"].alias("root")), "components")
        steps.append(step)
        for end in ("a", "b"):
            edges = edges.join(step.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", f"{end}_")
        edges = edges.select(F.col("a_").alias("a"), F.col("b_").alias("b")).where("a != b").distinct()
        edges = stored(edges, "components")
        if edges.isEmpty():
            break
    out = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("root"), F.col("root").alias("last"))
        out = out.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return out


def _dealt(texts: DataFrame, runs: int, depth: int) -> DataFrame:
    """Rows ``(id, run, path)``, one for each text and run, with the shingles that this
    run sampled.  Those of the other runs would make up most of what is shuffled."""
    rows = texts.select("id", "path", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    return rows.select("id", "run", F.slice("path", F.col("run") * depth + 1, F.lit(depth)).alias("path"))


def _buckets(texts: DataFrame, runs: int, depth: int) -> DataFrame:
    """Rows ``(id, run, leaf, members)`` of the buckets with two texts or more.
    Buckets above a tile's size are split again while there are levels left."""
    path = lambda level: [F.col("path")[k] for k in range(level)]
    rest = _dealt(texts, runs, depth)
    out = []
    for level in range(1, depth + 1):
        own = rest.withColumn("leaf", F.xxhash64("run", *path(level)))
        sizes = own.groupBy("leaf").agg(F.count("*").alias("members")).where("members > 1")
        sizes = stored(sizes, "sizes")
        # most texts are alone in their buckets
        own = stored(likely_in(own, sizes, "leaf").join(sizes, "leaf"), "buckets")
        done = F.lit(True) if level == depth else F.col("members") <= TILE
        out.append(own.where(done).select("id", "run", "leaf", "members"))
        rest = own.where(~done).drop("leaf", "members")
        if rest.isEmpty():
            break
    first, *others = out
    for other in others:
        first = first.union(other)
    return first


def _row(id: Column, text_hash: Column) -> Column:
    """A key that tells rows apart whose ids are equal or null."""
    return F.xxhash64(id.cast("long"), text_hash)


def _classes(
    docs: DataFrame, id: str, text: str, similarity: float, shingle_words: int, recall: float, count: bool,
) -> DataFrame:
    """Rows ``(id, row, class_id, class_row)``, one for each row of ``docs``, with
    ``n_links`` if ``count`` is set.

    ``class_row`` is the key of the row that stands for the class, the one with the
    smallest id; it is null for texts without words.
    """
    runs = runs_for(recall, similarity, DEPTH)
    column = lambda c: F.col(f"`{c}`")
    sketch = _sketch(shingle_words, runs, DEPTH)
    row = _row(column(id), F.xxhash64(column(text)))
    rows = docs.select(column(id).cast("long").alias("id"), row.alias("row"), sketch(column(text)).alias("s"))
    rows = stored(rows.select("id", "row", "s.*"), "sketches")
    has_words = (F.col("set_a") != 0) | (F.col("set_b") != 0)
    first = F.struct(F.isnull("id").alias("no_id"), "id", "row")
    texts = rows.where(has_words).groupBy("set_a", "set_b").agg(
        F.min(F.struct(first.alias("first"), "path")).alias("s"), F.count("*").alias("copies"))
    texts = stored(texts.select("set_a", "set_b", F.xxhash64("set_a", "set_b").alias("id"), "s.first", "s.path", "copies"), "texts")

    members = _buckets(texts, runs, DEPTH)
    # Buckets of different runs that hold the same texts are compared once.
    alike = members.groupBy("leaf").agg(F.min("run").alias("run"), F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("sum"))
    kept = alike.groupBy("n", "sum").agg(F.min(F.struct("run", "leaf"))["leaf"].alias("leaf"))
    own = members.join(kept, "leaf", "left_semi").groupBy("id").agg(F.collect_list(F.struct("leaf", "members")).alias("own"))
    own = stored(own.join(texts.select("id", "first.row", "copies"), "id"), "own")
    # Texts that share no bucket are left out before the join shuffles the others.
    source = likely_in(docs.select(row.alias("row"), column(text).alias("text")), own, "row")
    sets = source.select("row", _set_of(shingle_words)(F.col("text")).alias("shingles")).join(own, "row")
    sets = stored(sets.select("id", "copies", "shingles", "own"), "shingles")

    roots = stored(connected(_links(sets, similarity)).withColumnRenamed("node", "id"), "roots")
    least = roots.join(texts.select("id", "first"), "id").groupBy("root").agg(F.min("first").alias("class"))
    classes = roots.join(least, "root").select("id", "class")
    found = texts.select("set_a", "set_b", "id", "first", "copies").join(classes, "id", "left")
    kept_columns = ["set_a", "set_b", F.coalesce("class", "first").alias("class")]
    if count:
        found = found.join(_link_counts(sets, roots, similarity), "id", "left")
        kept_columns.append((F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("id", "row", "set_a", "set_b").join(found.select(*kept_columns), ["set_a", "set_b"], "left")
    links = [F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")] if count else []
    return out.select("id", "row", F.coalesce("class.id", "id").alias("class_id"), F.col("class.row").alias("class_row"), *links)


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text",
    similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS, recall: float = RECALL,
) -> DataFrame:
    """Group near-duplicate documents: rows ``(id, class_id, n_links)``.

    There is one row for each row of ``docs``.  ``class_id`` is the smallest id
    among the documents that are connected by links; ``n_links`` counts the other
    documents whose similarity to this one is ``similarity`` or more.

    Texts without words (null, empty, blank) are linked to nothing and form
    classes of their own.  Texts with fewer than ``shingle_words`` words are
    linked only if all their words are equal.  Repeated rows are copies of each
    other, and rows that share an id but not a text are judged apart.  An integer
    ``id`` is expected; a class whose rows all lack one has a null ``class_id``.
    """
    found = _classes(docs, id, text, similarity, shingle_words, recall, count=True)
    return found.select(F.col("id").alias(id), "class_id", "n_links")


def keep_one_of_each(
    docs: DataFrame, id: str = "doc_id", text: str = "text",
    similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS, recall: float = RECALL,
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with
    the smallest id; a null id comes last.

    Texts without words have no duplicates and stay.  Of rows that are equal in id
    and text one stays.
    """
    found = _classes(docs, id, text, similarity, shingle_words, recall, count=False)
    row = fresh("row", docs)
    firsts = found.where(F.col("class_row").isNull() | (F.col("row") == F.col("class_row"))).select(F.col("row").alias(row))
    own = docs.withColumn(row, _row(F.col(f"`{id}`"), F.xxhash64(F.col(f"`{text}`"))))
    return one_for_each(own.join(firsts, row, "left_semi"), row).drop(row)
