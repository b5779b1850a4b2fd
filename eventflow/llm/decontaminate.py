"""Benchmark decontamination: documents that hold items of a test set.

Every window of a text gets a 64-bit SimHash of its words, at the sizes that the
items have.  Sizes of eight words or more are rounded down by a fifth at most, so
that a large test set needs few of them.  Fingerprints are looked up by four 16-bit
blocks: two that differ in three bits or fewer agree in one block at least, so no
window within that radius is missed.  A hit is verified exactly: the five-word
shingles of the item, weighted by their length, that the text has at that place.

A few changed words can take an item's own fingerprint out of the radius.  Items
therefore have fingerprints of five-word windows as well, at so many places that
all others together weigh less than the similarity asked for.  A text that reaches
it has one of these windows unchanged, wherever the edits are.

Items are matched in blocks of bounded size.  Each block is one pass over the
documents, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.words import Words, slices, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 3
BLOCK_ITEMS = 10_000
BLOCK_BYTES = 16 << 20
_STEP = 1 << 14
_LARGEST = 224  # counts of a window's words must fit into a byte


def _window_size(words: int) -> int:
    """The size of the fingerprint for an item: its three leading binary digits."""
    rest = max(0, words.bit_length() - 3)
    return min(_LARGEST, words >> rest << rest)


def _fingerprints(hashes: np.ndarray, sizes: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """SimHash of each window, for each size: each bit is what most words have."""
    sums = np.zeros((len(hashes) + 1, 64), np.uint8)  # they wrap around, their differences are right
    np.cumsum(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1), axis=0, dtype=np.uint8, out=sums[1:])
    for size in sizes:
        if size <= len(hashes):
            yield size, np.packbits(sums[size:] - sums[:-size] > size // 2, axis=1).view(np.uint64).reshape(-1)


class _Index:
    """The fingerprints of one window size, by each of their four blocks."""

    def __init__(self, rows: list[tuple[int, int, int]]):
        self.prints = np.array([r[0] for r in rows], np.uint64)
        self.item = np.array([r[1] for r in rows])
        self.offset = np.array([r[2] for r in rows])
        blocks = self.prints.view(np.uint16).reshape(-1, 4)
        self.order = [np.argsort(b, kind="stable") for b in blocks.T]
        self.begin = [np.searchsorted(b[o], np.arange(65537)) for b, o in zip(blocks.T, self.order)]
        self.any = [np.diff(b) > 0 for b in self.begin]

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and an own fingerprint within the radius."""
        at, which = [], []
        for k, values in enumerate(prints.view(np.uint16).reshape(-1, 4).T):
            hit = np.flatnonzero(self.any[k][values])
            first = self.begin[k][values[hit]]
            n = self.begin[k][values[hit].astype(np.int64) + 1] - first
            own = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            hit, own = np.repeat(hit, n), self.order[k][own]
            close = np.bitwise_count(prints[hit] ^ self.prints[own]) <= RADIUS
            at.append(hit[close])
            which.append(own[close])
        return np.concatenate(at), np.concatenate(which)


def _telling(shingles: list[np.ndarray], weights: list[np.ndarray], similarity: float) -> Iterator[np.ndarray]:
    """For each item the shingles of which a similar text must have one."""
    values, counts = np.unique(np.concatenate([*shingles, np.zeros(0, np.uint64)]), return_counts=True)
    for own, weight in zip(shingles, weights):
        # those that few items share come first, and long ones before short ones
        order = np.lexsort((-weight, counts[np.searchsorted(values, own)]))
        rest = (weight.sum() - np.cumsum(weight[order])) / max(1, weight.sum())
        yield own[order[: int((rest >= similarity).sum()) + 1]]


class _Items:
    def __init__(self, ids: list[int | None], texts: list[str | None], similarity: float):
        words = Words(pc.utf8_lower(pa.array(texts, pa.string())))
        hashes, lengths = words.hashes(), words.lengths()
        self.ids, self.sizes, self.shingles, self.weights = ids, words.counts, [], []
        self.words = [hashes[i:j] for i, j in zip(words.first, words.first[1:])]
        for item, (i, j) in enumerate(zip(words.first, words.first[1:])):
            own, n = hashes[i:j], min(SHINGLE_WORDS, j - i)
            shingles, at = np.unique(windows(own, n), return_index=True) if n else (own, own)
            sums = np.concatenate([[0], np.cumsum(lengths[i:j])])
            self.shingles.append(shingles)
            self.weights.append(sums[at + n] - sums[at] if n else own)
        rows: dict[int, list] = {}
        for item, telling in enumerate(_telling(self.shingles, self.weights, similarity)):
            own, n = self.words[item], len(self.words[item])
            for size, prints in _fingerprints(own, {_window_size(n), min(SHINGLE_WORDS, n)}) if n else ():
                places = {0, n - size} if size == _window_size(n) else set()
                if size == SHINGLE_WORDS:
                    places.update(np.flatnonzero(np.isin(windows(own, size), telling)).tolist())
                rows.setdefault(size, []).extend((int(prints[at]), item, at) for at in sorted(places))
        self.index, self.similarity = {size: _Index(r) for size, r in rows.items()}, similarity

    def found(self, texts: pa.Array) -> list[dict[int, tuple[int, float]]]:
        """For each text: the items it holds, with the first word and the
        similarity of the best place."""
        out: list[dict[int, tuple[int, float]]] = [{} for _ in range(len(texts))]
        best: dict[tuple[int, int], tuple[float, int]] = {}
        words = Words(pc.utf8_lower(texts))
        if not len(words) or not self.index:
            return out
        hashes, room, sizes = words.hashes(), words.room(), set(self.index)
        places = set()
        for low in range(0, len(words), _STEP):
            for size, prints in _fingerprints(hashes[low : low + _STEP + max(sizes) - 1], sizes):
                index = self.index[size]
                at, which = index.near(prints[:_STEP])
                inside = room[at + low] >= size
                at, which = at[inside] + low, which[inside]
                text = np.searchsorted(words.first, at, side="right") - 1
                places.update(zip((at - index.offset[which]).tolist(), index.item[which].tolist(), text.tolist()))
        shingles: dict[int, np.ndarray] = {}
        for start, item, text in sorted(places):
            size = int(self.sizes[item])
            n, slack = min(SHINGLE_WORDS, size), size // 8
            begin = max(int(words.first[text]), start - slack)
            end = min(int(words.first[text + 1]), start + size + slack)
            if n not in shingles:
                shingles[n] = windows(hashes, n)
            has = np.isin(self.shingles[item], shingles[n][begin : max(begin, end - n + 1)])
            alike = float(self.weights[item][has].sum() / self.weights[item].sum())
            if alike < self.similarity:
                continue
            first = max(start, int(words.first[text]))
            own = hashes[first : start + size]
            rank = alike, int((own == self.words[item][first - start :][: len(own)]).sum())  # of equal places, the one in line
            if rank > best.get((text, item), (0.0, -1)):
                best[text, item] = rank
                out[text][item] = (first - int(words.first[text]), alike)
        return out


def _blocks(items: DataFrame, id: str, text: str, similarity: float) -> Iterator[_Items]:
    """The items in blocks that are small enough to go to every task."""
    items = items.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    n, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(max(n / BLOCK_ITEMS, size / BLOCK_BYTES)))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield _Items([r.id for r in rows], [r.text for r in rows], similarity)


def _held(items: _Items, text: Column) -> Column:
    kind = pa.struct([("item_id", pa.int64()), ("start_word", pa.int64()), ("similarity", pa.float64())])

    @F.arrow_udf("array<struct<item_id:bigint,start_word:bigint,similarity:double>>")
    def held(texts: pa.Array) -> pa.Array:
        rows = [found for _, part in slices(texts) for found in items.found(part)]
        return pa.array([[(items.ids[i], *at) for i, at in sorted(r.items())] for r in rows], pa.list_(kind))

    return held(text)


def benchmark_passages(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", similarity: float = SIMILARITY,
) -> DataFrame:
    """Rows ``(id, item_id, start_word, similarity)``: documents and the items they hold.

    ``similarity`` is the share of the item's shingles, by length, that the text
    has in one place; ``start_word`` counts words from 0.  A document has one row
    for each item.  Documents without a match have none, and neither have null,
    empty or blank texts or items.  Items of fewer than five words must occur
    whole.  Letters match in either case.
    """
    found = None
    for block in _blocks(items, item_id, item_text, similarity):
        own = docs.select(F.col(f"`{id}`").alias("id"), F.explode(_held(block, F.col(f"`{text}`"))).alias("hit"))
        own = own.select(F.col("id").alias(id), F.col("hit.item_id").alias("item_id"), "hit.start_word", "hit.similarity")
        found = own if found is None else found.unionAll(own)
    return found


def drop_contaminated(
    docs: DataFrame, items: DataFrame, text: str = "text",
    item_id: str = "item_id", item_text: str = "text", similarity: float = SIMILARITY,
) -> DataFrame:
    """The rows of ``docs`` that hold none of the items, with all their columns."""
    for block in _blocks(items, item_id, item_text, similarity):
        docs = docs.where(F.size(_held(block, F.col(f"`{text}`"))) == 0)
    return docs
