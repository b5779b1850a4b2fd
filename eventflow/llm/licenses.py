"""License scans: which license notices a text holds.

Notices are templates.  Every text is covered with overlapping windows, at sizes
that double, and each window has 16 MinHash values of its five-word shingles.  Each
value is a band of its own: a window retrieves every template with which it shares
one.  Windows are at least a third longer than their templates and start at every
quarter, so one of them holds the whole notice at a Jaccard similarity of 0.37 or
more, and misses all bands with a probability below 0.001.  Matches are then
verified by the exact share of the template's shingles.  Notices of fewer than five
words are looked up as they are and must occur whole.

Some licenses differ by a word or a clause.  A match does not count where the notice
of another license has all the same words and more.

Case and punctuation are ignored.  There are few templates, so they go to every
task and documents need no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.words import Words, found, mix, slices, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 16
_FACTORS = mix(np.arange(1, BANDS + 1)) | np.uint64(1)
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)

_CC_KINDS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
_GNU = (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_2 = (
    f"{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution.")
_BSD_3 = (
    f"{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")

#: Notices that mark a text as being under a license: SPDX identifier, text.
NOTICES = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", _BSD),
    ("BSD-3-Clause", _BSD_3),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    *((name, f"This work is licensed under the GNU {kind}General Public License, version {version}.") for name, kind, version in _GNU),
    *((name, f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License "
       f"as published by the Free Software Foundation, either version {version} of the License")
      for name, kind, version in _GNU for what in ("program", "library")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "This work is licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    *((f"CC-{kind}-{version}", text) for kind, name in _CC_KINDS.items() for version, port in _CC_VERSIONS.items() for text in (
        f"This work is licensed under a Creative Commons {name if port == 'International' else name.replace('Derivatives', 'Derivs')} {version} {port} License.",
        f"Licensed under CC {kind} {version}.")),
)

_BLANK_PUNCTUATION = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _split(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, and the hash of the shingle at each, where the text has one."""
    words = Words(pc.utf8_lower(texts), _BLANK_PUNCTUATION)
    full = words.room() >= SHINGLE_WORDS
    out = np.full(len(words), _LAST)
    at = np.flatnonzero(full)
    out[at] = windows(words.hashes(), SHINGLE_WORDS)[at] if len(at) else out[at]
    return words, out, full


class _Templates:
    def __init__(self, notices: list[tuple[str, str]], similarity: float):
        words, shingles, full = _split(pa.array([text for _, text in notices], pa.string()))
        self.names = [name for name, _ in notices]
        self.shingles = [np.unique(shingles[i:j][full[i:j]]) for i, j in zip(words.first, words.first[1:])]
        if not words.counts.all():
            raise ValueError("a notice needs a word")
        self.short: dict[int, dict[int, set[str]]] = {}
        for name, i, n in zip(self.names, words.first, words.counts.tolist()):
            if n < SHINGLE_WORDS:
                self.short.setdefault(n, {}).setdefault(int(windows(words.hashes()[i : i + n], n)[0]), set()).add(name)
        self.similarity = similarity
        #: For each template, those of other licenses that may match wherever it does.
        self.rivals = [
            [j for j, other in enumerate(self.shingles) if self.names[i] != self.names[j] and len(own) and np.isin(own, other).mean() >= similarity]
            for i, own in enumerate(self.shingles)]
        self.bands: dict[int, list[dict[int, list[int]]]] = {}
        for i, own in enumerate(self.shingles):
            if not len(own):
                continue
            size = 1 << int(np.ceil(np.log2(len(own) * 4 / 3)))
            bands = self.bands.setdefault(size, [{} for _ in range(BANDS)])
            for band, factor in zip(bands, _FACTORS):
                band.setdefault(int((own * factor).min()), []).append(i)
        self.values = {size: [np.array(sorted(b), np.uint64) for b in bands] for size, bands in self.bands.items()}

    def _retrieved(self, shingles: np.ndarray, full: np.ndarray) -> set[tuple[int, int, int]]:
        """Template, first word and size of the windows that share a band."""
        out = set()
        for k, factor in enumerate(_FACTORS):
            least, size = np.where(full, shingles * factor, _LAST), 1
            while len(least):
                if size in self.values:
                    step = max(1, size // 4)
                    own = least[::step]
                    for at in np.flatnonzero(found(own, self.values[size][k])).tolist():
                        out.update((i, at * step, size) for i in self.bands[size][k][int(own[at])])
                if size >= max(self.values, default=0):
                    break
                # windows at the end of the slice are cut short there
                least = np.minimum(least, np.append(least[size:], np.full(min(size, len(least)), _LAST)))
                size *= 2
        return out

    def _outdone(self, i: int, at: np.ndarray, shingles: np.ndarray, low: int, high: int) -> bool:
        """Whether another license's notice has the matched places ``at``, and more."""
        for j in self.rivals[i]:
            room = 2 * len(self.shingles[j])
            begin, end = max(low, int(at[0]) - room), min(high, int(at[-1]) + room)
            own = np.isin(shingles[begin:end], self.shingles[j])
            if own[at - begin].all() and own.sum() > len(at):
                if len(np.unique(shingles[begin:end][own])) >= self.similarity * len(self.shingles[j]):
                    return True
        return False

    def found(self, texts: pa.Array) -> list[dict[str, tuple[int, float]]]:
        """For each text: licenses with the first word and share of the best match."""
        out: list[dict[str, tuple[int, float]]] = [{} for _ in range(len(texts))]
        words, shingles, full = _split(texts)
        for i, at, size in sorted(self._retrieved(shingles, full)):
            # a window may begin in one text and end in the next
            texts_at = np.searchsorted(words.first, [at, min(at + size, len(words)) - 1], side="right") - 1
            for text in range(texts_at[0], texts_at[1] + 1):
                begin, end = max(at - size, int(words.first[text])), min(at + 2 * size, int(words.first[text + 1]))
                own = np.isin(shingles[begin:end], self.shingles[i]) & full[begin:end]
                share = len(np.unique(shingles[begin:end][own])) / len(self.shingles[i])
                if share >= self.similarity and share > out[text].get(self.names[i], (0, 0.0))[1]:
                    if not self._outdone(i, begin + np.flatnonzero(own), shingles, int(words.first[text]), int(words.first[text + 1])):
                        out[text][self.names[i]] = (begin + int(np.argmax(own)) - int(words.first[text]), share)
        for n, names in self.short.items():
            runs = windows(words.hashes(), n)
            at = np.flatnonzero(found(runs, np.array(sorted(names), np.uint64)) & (words.room()[: len(runs)] >= n))
            for text, place in zip((np.searchsorted(words.first, at, side="right") - 1).tolist(), at.tolist()):
                for name in names[int(runs[place])]:
                    if out[text].get(name, (0, 0.0))[1] < 1:
                        out[text][name] = (place - int(words.first[text]), 1.0)
        return out


def scan_licenses(
    docs: DataFrame, id: str = "doc_id", text: str = "text",
    notices: tuple[tuple[str, str], ...] = NOTICES, similarity: float = SIMILARITY,
) -> DataFrame:
    """Rows ``(id, license, start_word, containment)``: texts and the licenses they name.

    ``containment`` is the share of a notice's shingles that the text has in one
    place; ``start_word`` counts words without punctuation from 0.  A document has
    one row for each license, the best match.  Texts without a notice, null and
    empty ones included, have no row; repeated rows are scanned alike.
    """
    templates = _Templates(list(notices), similarity)
    kind = pa.struct([("license", pa.string()), ("start_word", pa.int64()), ("containment", pa.float64())])

    @F.arrow_udf("array<struct<license:string,start_word:bigint,containment:double>>")
    def held(texts: pa.Array) -> pa.Array:
        rows = [r for _, part in slices(texts) for r in templates.found(part)]
        return pa.array([[(name, *at) for name, at in sorted(r.items())] for r in rows], pa.list_(kind))

    hits = docs.select(F.col(f"`{id}`").alias("id"), F.explode(held(F.col(f"`{text}`"))).alias("hit"))
    return hits.select(F.col("id").alias(id), "hit.license", "hit.start_word", "hit.containment")
