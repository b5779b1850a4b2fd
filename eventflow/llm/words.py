"""Words, hashes and windows of whole texts, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  An Arrow text column is one run of UTF-8 bytes,
so words of many documents are found and hashed together, without a Python
object for each word.  ``slices`` bounds the bytes that are held at once; a
single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BLOCK = 1 << 18
_P = 0x9E3779B97F4A7C15
_Q = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1

BLANKS = " \t\n\v\f\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that every bit depends on all."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_IN_WORD = np.ones(256, dtype=bool)
for _c in BLANKS.encode():
    _BYTES[_c] = 0
    _IN_WORD[_c] = False


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & _MASK, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_P, _BLOCK)
_DOWN = _powers(pow(_P, -1, 1 << 64), _BLOCK)


class Words:
    """The words of a column of texts, one after the other.

    ``starts`` are byte offsets into ``data``; document ``d`` owns the words
    ``first[d]`` up to ``first[d + 1]``.
    """

    def __init__(self, texts: pa.Array, fold: bytes | None = None):
        """``fold`` maps each byte to another first (to ignore case, say)."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        n = len(texts)
        at = np.zeros(1, np.int64) if not n else np.frombuffer(offsets, kind)[texts.offset : texts.offset + n + 1].astype(np.int64)
        raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
        if fold:
            raw = np.frombuffer(raw.tobytes().translate(fold), np.uint8)
        self.data, self.offsets = raw, at - at[0]
        self.inside = _IN_WORD[raw]
        begins = self.inside.copy()
        begins[1:] &= ~self.inside[:-1]
        edges = self.offsets[:-1][self.offsets[:-1] < len(raw)]
        begins[edges] = self.inside[edges]
        self.starts = np.flatnonzero(begins)
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def ends(self) -> np.ndarray:
        """The byte offset after each word."""
        ends = self.inside.copy()
        ends[:-1] &= ~self.inside[1:]
        last = self.offsets[1:][self.offsets[1:] > 0] - 1
        ends[last] = self.inside[last]
        return np.flatnonzero(ends) + 1

    def lengths(self) -> np.ndarray:
        """Code points of each word."""
        points = self.inside & ((self.data & 0xC0) != 0x80)
        return np.add.reduceat(points, self.starts, dtype=np.int64) if len(self) else np.zeros(0, np.int64)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.zeros(len(self), np.uint64)
        i, size = 0, len(self.data)
        while i < len(self):
            begin = self.starts[i]
            j = int(np.searchsorted(self.starts, begin + _BLOCK))
            stop = self.starts[j] if j < len(self) else size
            if stop - begin > _BLOCK:  # the last word, or the blanks after it, pass the block's end
                j = max(i + 1, j - 1)
                stop = self.starts[j] if j < len(self) else size
            up, down = (_UP, _DOWN) if stop - begin <= _BLOCK else (_powers(_P, stop - begin), _DOWN)
            values = _BYTES[self.data[begin:stop]]
            values *= up[: stop - begin]
            at = self.starts[i:j] - begin
            out[i:j] = np.add.reduceat(values, at) * down[at]
            i = j
        return mix(out)

    def room(self) -> np.ndarray:
        """Words from each word to the end of its document, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per document of a value for each word."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[self.first[1:]] - sums[self.first[:-1]]


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that start at each word; the last ``n - 1`` have none."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)

    def run(k: int) -> np.ndarray:
        if k == 1:
            return hashes
        half = k // 2
        part = run(half)
        out = part[:-half] * np.uint64(pow(_Q, half, 1 << 64)) + part[half:]
        return out[:-1] * np.uint64(_Q) + hashes[k - 1 :] if k % 2 else out

    return mix(run(n))


def covered(starts: np.ndarray, n: int) -> np.ndarray:
    """Which items lie in a window of ``n`` items that starts at a marked one."""
    steps = np.zeros(len(starts) + 1, np.int32)
    at = np.flatnonzero(starts)
    steps[at] += 1
    np.subtract.at(steps, np.minimum(at + n, len(starts)), 1)
    return np.cumsum(steps[:-1]) > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    if len(keys) < 2:
        return np.zeros(len(keys), bool)
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    return found(keys, twice)


def found(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array ``among``."""
    out = np.zeros(len(keys), bool)
    if not len(among):
        return out
    low = np.uint64(0xFFFFF)
    near = np.zeros(1 << 20, bool)  # most keys are told apart by their low bits
    near[among & low] = True
    maybe = np.flatnonzero(near[keys & low])
    at = np.searchsorted(among, keys[maybe])
    at[at == len(among)] = 0
    out[maybe] = among[at] == keys[maybe]
    return out


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of rows with ``limit`` bytes of text at most."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    i = 0
    while i < len(texts):
        before = sizes[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield i, texts.slice(i, j - i)
        i = j
