"""Removing passages that repeat earlier text, within or across documents.

Each text is cut into non-overlapping blocks of half a passage's length.  These
blocks are the index; every rolling window of the same length probes it.  A
passage that occurs twice always holds a whole indexed block, so all repeats are
hit.  Hits are then extended: the full-length windows around them are compared
between documents, and all but the first occurrence of each are removed.

Texts are gathered in groups of a few megabytes, whatever their ids.  A group sends each different
window once, packed and sorted, to the bucket of its hash, and gets back one bit
for each.  A passage that half of all documents share therefore costs one entry
for each group, not one for each document or pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.llm.frames import fresh, stored, text_groups
from eventflow.llm.words import Words, covered, found, windows

PASSAGE_WORDS = 20
GROUP_BYTES = 8 << 20
_REST = 40  # bits of a block's hash beside its bucket
_MOST_BUCKETS = 1 << 22

_ENTRIES = "part long, bucket long, keys binary, marks binary"
_ANSWERS = "part long, kind int, bucket long, bits binary"


def _ordered(table: pa.Table, key: str, text: str) -> tuple[pa.Table, np.ndarray]:
    """The group's documents by id; a null id comes last, equal ids by text."""
    order = pc.sort_indices(table, sort_keys=[(key, "ascending"), (text, "ascending")])
    table = table.take(order)
    return table, pc.fill_null(table[key], np.iinfo(np.int64).max).to_numpy()


def _blocks(words: Words, hashes: np.ndarray, size: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Word offsets at which a window of ``size`` words begins, and the
    windows' keys: bucket and 40 bits of the hash."""
    at = np.flatnonzero(words.room() >= size)
    keys = windows(hashes, size)[at] if len(at) else np.zeros(0, np.uint64)
    return at, (keys % np.uint64(buckets) << np.uint64(_REST)) | (keys >> np.uint64(64 - _REST))


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal sorted keys begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def _by_bucket(buckets: np.ndarray) -> list[tuple[int, slice]]:
    starts = _runs(buckets)
    return [(int(buckets[i]), slice(i, j)) for i, j in zip(starts, [*starts[1:], len(buckets)])]


def _rows(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table({name: pa.array([r[i] for r in rows], kinds[kind]) for i, (name, kind) in enumerate(fields)})


def _send_blocks(key, table: pa.Table, *, names, size: int, buckets: int) -> pa.Table:
    """Each different window of the group, marked if it is an indexed block
    here and if it occurs twice here."""
    table, _ = _ordered(table, *names)
    words = Words(table[names[1]])
    at, keys = _blocks(words, words.hashes(), size, buckets)
    indexed = (at - np.repeat(words.first[:-1], words.counts)[at]) % size == 0
    packed = np.sort((keys << np.uint64(1)) | indexed)  # an indexed one comes last among equals
    keys = packed >> np.uint64(1)
    starts = _runs(keys)
    ends = np.append(starts[1:], len(keys)) - 1 if len(starts) else starts
    marks = (packed[ends] & np.uint64(1)).astype(bool), ends > starts
    keys = keys[starts]
    rest = keys & np.uint64((1 << _REST) - 1)
    low, high = rest.astype(np.uint32), (rest >> np.uint64(32)).astype(np.uint8)
    return _rows([
        (key[0].as_py(), b, low[s].tobytes() + high[s].tobytes(), b"".join(np.packbits(m[s]).tobytes() for m in marks))
        for b, s in _by_bucket(keys >> np.uint64(_REST))], _ENTRIES)


def _answer_blocks(table: pa.Table) -> pa.Table:
    """One bit for each window: it is indexed somewhere and occurs twice."""
    rests, marks = [], []
    for keys, flags in zip(table["keys"].to_pylist(), table["marks"].to_pylist()):
        n = len(keys) // 5
        rests.append(np.frombuffer(keys, np.uint32, n).astype(np.uint64) | np.frombuffer(keys, np.uint8, n, 4 * n).astype(np.uint64) << np.uint64(32))
        bits = np.unpackbits(np.frombuffer(flags, np.uint8).reshape(2, -1), axis=1, count=n)
        marks.append(bits[0] | bits[1] << 1)
    packed = np.sort(np.concatenate(rests) << np.uint64(2) | np.concatenate(marks))
    all_rests = packed >> np.uint64(2)
    starts = _runs(all_rests)
    flags = np.bitwise_or.reduceat(packed, starts)
    many = (np.diff(np.append(starts, len(packed))) > 1) | (flags & np.uint64(2)).astype(bool)
    hits = all_rests[starts][many & (flags & np.uint64(1)).astype(bool)]
    return _rows([
        (part, 0, bucket, np.packbits(found(r, hits)).tobytes())
        for part, bucket, r in zip(table["part"].to_pylist(), table["bucket"].to_pylist(), rests)], _ANSWERS)


def _bits(answers: pa.Table, kind: int) -> dict[int, np.ndarray]:
    own = answers.filter(pc.equal(answers["kind"], kind))
    return {b: np.frombuffer(x, np.uint8) for b, x in zip(own["bucket"].to_pylist(), own["bits"].to_pylist())}


def _chosen(buckets: np.ndarray, bits: dict[int, np.ndarray]) -> np.ndarray:
    out = np.zeros(len(buckets), bool)
    for b, s in _by_bucket(buckets):
        out[s] = np.unpackbits(bits[b], count=s.stop - s.start)
    return out


def _around_hits(words: Words, answers: pa.Table, size: int, passage: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Word offsets and hashes of the passages that hold a hit."""
    hashes = words.hashes()
    at, keys = _blocks(words, hashes, size, buckets)
    sent = np.unique(keys)
    hit = np.zeros(len(words) + 1, bool)
    hit[at + 1] = found(keys, sent[_chosen(sent >> np.uint64(_REST), _bits(answers, 0))])
    del at, keys, sent
    hits = np.cumsum(hit, dtype=np.int32)
    starts = np.flatnonzero(words.room() >= passage)
    starts = starts[hits[starts + passage - size + 1] > hits[starts]]
    return starts, windows(hashes, passage)[starts] if len(starts) else np.zeros(0, np.uint64)


def _first_here(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The group's different passages by bucket: keys, buckets, the first place
    of each, and for each place the number of its passage."""
    keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
    bucket = keys % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return keys[order], bucket[order], first[order], rank[which]


def _send_passages(key, table: pa.Table, answers: pa.Table, *, names, size: int, passage: int, buckets: int) -> pa.Table:
    """Each different passage around a hit, with its first document here."""
    table, ids = _ordered(table, *names)
    words = Words(table[names[1]])
    starts, keys = _around_hits(words, answers, size, passage, buckets)
    keys, bucket, first, _ = _first_here(keys, buckets)
    owner = ids[np.searchsorted(words.first, starts[first], side="right") - 1] if len(first) else ids[:0]
    low, high = owner.astype(np.uint32), (owner >> 32).astype(np.int32)
    return _rows([(key[0].as_py(), b, keys[s].tobytes(), low[s].tobytes() + high[s].tobytes()) for b, s in _by_bucket(bucket)], _ENTRIES)


def _answer_passages(table: pa.Table) -> pa.Table:
    """One bit for each passage: an earlier document has it.  Groups come in the
    order of their numbers where ids are equal."""
    sent = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    owners = []
    for keys, ids in zip(sent, table["marks"].to_pylist()):
        n = len(keys)
        owners.append(np.frombuffer(ids, np.uint32, n).astype(np.int64) | np.frombuffer(ids, np.int32, n, 4 * n).astype(np.int64) << 32)
    keys, owner = np.concatenate(sent), np.concatenate(owners)
    order = np.lexsort((np.repeat(table["part"].to_numpy(), [len(k) for k in sent]), owner, keys))
    later = np.ones(len(keys), bool)
    later[order[_runs(keys[order])]] = False
    cuts = np.cumsum([0, *map(len, sent)])
    return _rows([
        (part, 1, bucket, np.packbits(later[i:j]).tobytes())
        for part, bucket, i, j in zip(table["part"].to_pylist(), table["bucket"].to_pylist(), cuts, cuts[1:])], _ANSWERS)


def _without(words: Words, texts: pa.ChunkedArray, drop: np.ndarray) -> pa.Array:
    """The texts without the words in ``drop`` and the blanks after them."""
    ends = np.append(words.starts[1:], len(words.data))
    last = words.first[1:][words.counts > 0] - 1
    ends[last] = words.offsets[1:][words.counts > 0]
    steps = np.zeros(len(words.data) + 1, np.int8)
    steps[words.starts[drop]] += 1
    steps[ends[drop]] -= 1
    keep = np.cumsum(steps[:-1], dtype=np.int8) == 0
    removed = words.total(np.where(drop, ends - words.starts, 0))
    offsets = words.offsets - np.concatenate([[0], np.cumsum(removed)])
    data = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[keep]))
    return pc.if_else(pc.is_valid(texts), pa.chunked_array([data.cast(pa.string())]), None)


def _remove(key, table: pa.Table, answers: pa.Table, *, names, size: int, passage: int, buckets: int, columns) -> pa.Table:
    table, _ = _ordered(table, *names)
    words = Words(table[names[1]])
    starts, keys = _around_hits(words, answers, size, passage, buckets)
    _, bucket, first, which = _first_here(keys, buckets)
    del keys
    later = np.ones(len(starts), bool)  # also than one in the same group
    later[first] = _chosen(bucket, _bits(answers, 1))
    marked = np.zeros(len(words), bool)
    marked[starts[later]] = True
    drop = covered(marked, passage)
    out = {
        names[1]: _without(words, table[names[1]], drop) if drop.any() else table[names[1]],
        "n_words": pa.array(words.counts.astype(np.int64)), "n_removed": pa.array(words.total(drop)),
    }
    return pa.table({c: out[c] if c in out else table[c] for c in columns})


def remove_repeated_text(docs: DataFrame, id: str = "doc_id", text: str = "text", passage: int = PASSAGE_WORDS) -> DataFrame:
    """Remove every word of a passage that also starts earlier.

    A passage is ``passage`` consecutive words of one document, compared exactly
    as written.  Earlier means a smaller integer ``id``, or an earlier start in
    the same document.  All passages are judged on the input.  The result has the
    columns and rows of ``docs``, with the words removed from ``text`` (blanks
    between the others stay), and two longs, ``n_words`` (before) and
    ``n_removed``; columns of these names are replaced.

    Null and empty texts stay as they are.  Rows with a null id come last; rows
    that share an id, or have none, are put in some order.  Passages are told apart by a
    64-bit hash.
    """
    part = fresh("part", docs)
    buckets = text_groups(docs, text, GROUP_BYTES)
    # stored, as every pass must find a row in the same group
    docs = docs.drop("n_words", "n_removed").withColumn(part, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(buckets)))
    docs = stored(docs, "text-groups", compression="zstd")
    size = (passage + 1) // 2
    blocks = {"names": (id, text), "size": size, "buckets": min(buckets, _MOST_BUCKETS)}
    common = {"passage": passage, **blocks}
    groups = docs.groupBy(part)

    answers = groups.applyInArrow(lambda key, own: _send_blocks(key, own, **blocks), _ENTRIES)
    answers = answers.groupBy("bucket").applyInArrow(_answer_blocks, _ANSWERS)
    sent = groups.cogroup(answers.groupBy("part")).applyInArrow(lambda key, own, hits: _send_passages(key, own, hits, **common), _ENTRIES)
    answers = answers.unionByName(sent.groupBy("bucket").applyInArrow(_answer_passages, _ANSWERS))
    schema = T.StructType([f for f in docs.schema if f.name != part]).add("n_words", "long").add("n_removed", "long")
    columns = schema.names
    return groups.cogroup(answers.groupBy("part")).applyInArrow(lambda key, own, found: _remove(key, own, found, columns=columns, **common), schema)
