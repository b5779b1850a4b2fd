"""Language identification with hyperdimensional profiles.

Each letter has a random vector of ``WIDTH`` signs.  The vectors of three letters in a
row, permuted by their place, are multiplied into the vector of that trigram; those of
all trigrams of a text are added up.  Sums of texts in one language form its profile,
and a text has the language whose profile is nearest by cosine.

Letters are those of Unicode, small and capital ones alike; all else counts as one
blank.  Signs are drawn from the code point, so a model needs its profiles only.
Every text is read whole; profiles are added up in the tasks, so that only one sum
for each language is collected.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.words import mix, slices

WIDTH = 1024
UNKNOWN = "und"
_SLICE = 1 << 20  # bytes of text looked at together
_TEXTS = 512
_GRAMS = 8192  # trigram vectors held at once
_PIECE = 1 << 20  # characters of a long text
_BLANK = 32
#: The eight signs that each byte stands for.
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1


@functools.cache
def _letters() -> np.ndarray:
    """The small letter of each code point, a blank for those that are no letters."""
    small = lambda c: ord(c.lower()) if len(c.lower()) == 1 else ord(c)
    return np.array([small(chr(i)) if chr(i).isalpha() else _BLANK for i in range(0x110000)], np.uint32)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The trigram around each letter, and the text of each."""
    pieces = [(d, text[i : i + _PIECE]) for d, text in enumerate(texts) for i in range(0, max(1, len(text)), _PIECE)]
    points = np.frombuffer(" ".join(["", *(p for _, p in pieces), ""]).encode("utf-32-le"), np.uint32)
    letters = _letters()[points].astype(np.uint64)
    owner = np.repeat([0, *(d for d, _ in pieces)], [1, *(len(p) + 1 for _, p in pieces)])
    centre = np.flatnonzero(letters != _BLANK)
    grams = letters[centre - 1] << np.uint64(42) | letters[centre] << np.uint64(21) | letters[centre + 1]
    return grams, owner[centre]


def _signs(grams: np.ndarray) -> np.ndarray:
    """The vector of each trigram: that of its letters, rotated by place and multiplied."""
    words = np.arange(WIDTH // 64, dtype=np.uint64)
    bits = np.zeros((len(grams), len(words)), np.uint64)
    for place, shift in enumerate((42, 21, 0)):
        letter = grams >> np.uint64(shift) & np.uint64((1 << 21) - 1)
        kinds, at = np.unique(letter, return_inverse=True)
        vectors = mix(mix(kinds)[:, None] + words + np.uint64(1))
        bits ^= np.roll(vectors, place, axis=1)[at]  # signs as bits: xor multiplies them
    return _SIGNS[bits.view(np.uint8)].reshape(len(grams), WIDTH)


def bundles(texts: pa.Array) -> np.ndarray:
    """The sum of each text's trigram vectors, scaled to length 1; zeros without a letter."""
    out = np.zeros((len(texts), WIDTH), np.float32)
    for start, part in slices(texts.cast(pa.binary()), _SLICE):
        for first in range(0, len(part), _TEXTS):
            own = [(raw or b"").decode("utf-8", "replace") for raw in part[first : first + _TEXTS].to_pylist()]
            grams, owner = _trigrams(own)
            coded = pa.array(grams).dictionary_encode()
            kinds, at = coded.dictionary.to_numpy(), coded.indices.to_numpy().astype(np.int64)
            order = np.argsort(at, kind="stable") if len(kinds) > _GRAMS else slice(None)
            at, owner = at[order], owner[order]
            sums = out[start + first : start + first + len(own)]
            for low in range(0, len(kinds), _GRAMS):
                some = kinds[low : low + _GRAMS]
                i, j = (np.searchsorted(at, [low, low + len(some)])) if len(kinds) > _GRAMS else (0, len(at))
                counts = np.bincount(owner[i:j] * len(some) + at[i:j] - low, minlength=len(own) * len(some))
                sums += counts.reshape(len(own), len(some)).astype(np.float32) @ _signs(some)
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, length, out=out, where=length > 0)


@dataclass(frozen=True)
class Model:
    """``profiles`` has a row of length 1 for each of ``languages``."""

    languages: list[str]
    profiles: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        found = bundles(texts)
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        some = found.any(axis=1)
        if self.languages and some.any():
            cosines = found[some] @ self.profiles.T
            names[some] = np.array(self.languages, object)[cosines.argmax(axis=1)]
            scores[some] = np.clip(cosines.max(axis=1), 0, 1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Profiles of all languages in ``docs``.  Every text counts alike; rows without a
    language or a letter teach nothing, and repeated rows count each time."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names, found = np.array(batch["lang"].to_pylist(), object), bundles(batch["text"])
            for name in set(names):
                sums[name] = sums.get(name, 0) + found[names == name].sum(axis=0, dtype=np.float64)
        for name, total in sums.items():
            yield pa.record_batch([pa.array([name] * WIDTH), pa.array(np.arange(WIDTH)), pa.array(total)], ["lang", "at", "total"])

    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sums = known.mapInArrow(add, "lang string, at long, total double").groupBy("lang", "at").agg(F.sum("total").alias("total")).toPandas()
    sums = sums.sort_values(["lang", "at"])
    languages, profiles = sums["lang"].unique(), sums["total"].to_numpy(np.float64).reshape(-1, WIDTH)
    length = np.linalg.norm(profiles, axis=1)
    taught = length > 0
    return Model(list(languages[taught]), (profiles[taught] / length[taught, None]).astype(np.float32))


def language(model: Model, text: Column) -> Column:
    """``lang`` and ``score`` (the cosine, 0 to 1) of each text.  Texts without a letter get
    ``und`` and 0; of equally near languages the first by name is taken."""
    return F.arrow_udf(model.predict, "lang string, score double")(text)
