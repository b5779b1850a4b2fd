"""Fields of JSON texts against the standard parser."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from eventflow.functions.json_fields import field_profile, field_types

NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}


def walk(value: dict, outer: str = "") -> set[tuple[str, str]]:
    found = set()
    for name, inner in value.items():
        name = name.encode("utf-8", "replace").decode()  # half a surrogate pair is no text
        found.add((outer + name, NAMES[type(inner)]))
        if isinstance(inner, dict):
            found |= walk(inner, f"{outer}{name}.")
    return found


def plain(text: str):
    def refuse(name):
        raise ValueError(name)

    try:
        value = json.loads(text, parse_constant=refuse)
    except ValueError:
        return None
    return walk(value) if isinstance(value, dict) else None


texts = st.text(st.characters(exclude_categories=["Cs"]), max_size=5)
values = st.recursive(st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | texts,
                      lambda inner: st.lists(inner, max_size=3) | st.dictionaries(texts, inner, max_size=3), max_leaves=12)


@settings(max_examples=300, deadline=None)
@given(value=values, ascii=st.booleans(), indent=st.sampled_from([None, 1]), cut=st.integers(0, 80), put=st.sampled_from(["", ",", "}", "]", "0", '"', "{", ":", " "]))
def test_equals_the_standard_parser(value, ascii, indent, cut, put):
    text = json.dumps(value, ensure_ascii=ascii, indent=indent)
    assert field_types(text) == plain(text)
    broken = text[:cut] + put + text[cut + 1 :]
    assert field_types(broken) == plain(broken)


def test_odd_texts():
    for text in ("", " ", "{}", " {} \n", "{}x", "{} {}", "[{}]", "﻿{}", '{"a":01}', '{"a":1.}', '{"a":NaN}', '{"a":"\t"}', '{"a":1,}', '{,}', '{"a" 1}', "{ }", '{"a":٣}', "{", "}"):
        assert field_types(text) == plain(text), text
    assert field_types('{"a":1e5,"b":-0,"c.d":{"e":[{"f":1}]},"\\u0061b":"\\ud83d\\ude00"}') == {
        ("a", "decimal"), ("b", "integer"), ("c.d", "object"), ("c.d.e", "array"), ("ab", "string")}
    assert len(field_types('{"a":' * 4_000 + "[" * 4_000 + "]" * 4_000 + "}" * 4_000)) == 4_000


def test_counts_records(spark):
    rows = [(b'{"a": 1}',), (b'{"a": 2, "b": {"a": null}}',), (b'{"a": "x"}',), (b"\xff{}",), (b"[1]",), (None,), (b"",)]
    found = {tuple(r) for r in field_profile(spark.createDataFrame(rows, "value binary")).collect()}
    assert found == {("a", "integer", 2), ("a", "string", 1), ("b", "object", 1), ("b.a", "null", 1)}
