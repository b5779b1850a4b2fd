"""Names and types of the fields in JSON texts, at any depth.

Only names and types are wanted, so a text is read token by token: no value is
built, and nesting is bounded by the length of the text alone.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"""[ \t\n\r]*(?:
    (?P<mark>[][{}:,]) | (?P<string>"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")
    | (?P<decimal>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)) | (?P<integer>-?(?:0|[1-9][0-9]*))
    | (?P<boolean>true|false) | (?P<null>null))""", re.VERBOSE)
_OPEN = {"{": "object", "[": "array"}


def field_types(text: str) -> set[tuple[str, str]] | None:
    """``(path, type)`` of all fields if ``text`` is one JSON object, else None.

    The names on the way to a field are joined by dots.  Arrays are not entered.
    """
    found: set[tuple[str, str]] = set()
    inside: list[tuple[str, str | None]] = []  # bracket and path of each open value; no path in arrays
    path: str | None = ""
    at, end, state = 0, len(text.rstrip(" \t\n\r")), "value"
    while at < end:
        match = _TOKEN.match(text, at)
        if not match or (not inside and state != "value"):
            return None
        at, kind, token = match.end(), match.lastgroup, match[match.lastgroup]
        if kind == "string" and state in ("name", "first name"):
            outer = inside[-1][1]
            # A lone half of a surrogate pair is no text and becomes a question mark.
            name = json.loads(token).encode("utf-8", "replace").decode() if "\\" in token else token[1:-1]
            path = None if outer is None else name if len(inside) == 1 else f"{outer}.{name}"
            state = "colon"
        elif token == ":" and state == "colon":
            state = "value"
        elif token == "," and state == "next":
            state = "name" if inside[-1][0] == "{" else "value"
            path = None
        elif (token == "}" and state in ("first name", "next") or token == "]" and state in ("first value", "next")) and inside[-1][0] == {"}": "{", "]": "["}[token]:
            inside.pop()
            state = "next"
        elif state in ("value", "first value") and (kind != "mark" or token in _OPEN):
            type = _OPEN.get(token, kind) if kind == "mark" else kind
            if not inside and type != "object":
                return None
            if inside and path is not None:
                found.add((path, type))
            if kind == "mark":
                inside.append((token, path if token == "{" else None))
                path, state = None, "first name" if token == "{" else "first value"
            else:
                state = "next"
        else:
            return None
    return found if not inside and state == "next" else None


def field_profile(records: DataFrame, value: str = "value") -> DataFrame:
    """``path, type, records``: in how many texts each field has each type.

    Bytes that are not the UTF-8 text of one JSON object are left out.  Fields are counted
    in the tasks, so few rows are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for raw in batch[0].to_pylist():
                try:
                    counts.update(field_types((raw or b"").decode()) or ())
                except UnicodeDecodeError:
                    pass
            paths, types = zip(*counts) if counts else ((), ())
            yield pa.record_batch([pa.array(paths, pa.string()), pa.array(types, pa.string()), pa.array(counts.values(), pa.int64())], ["path", "type", "records"])

    counts = records.select(F.col(value).cast("binary")).mapInArrow(count, "path string, type string, records long")
    return counts.groupBy("path", "type").agg(F.sum("records").alias("records"))
