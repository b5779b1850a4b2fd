"""Typed parsing of delimited lines and JSON payloads, as Column expressions.

Malformed input never raises: each parser returns a struct whose fields are
null and a ``valid`` flag that is false, so callers route rejects to a side
output instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow.functions.text import as_col, fields

# A base-10 32-bit integer field: optional sign, digits, nothing else.
INT_TEXT = r"^[+-]?[0-9]+\z"

# Phone numbers accepted by the split: length 11 and one of these prefixes.
PHONE_PREFIXES = ("138", "178", "137")
PHONE_LENGTH = 11


def int32(text) -> Column:
    """``text`` as a 32-bit int when it is exactly an optionally signed
    decimal integer in range, else null."""
    text = as_col(text)
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def name_value(line, sep: str = " ") -> Column:
    """Parse ``name SEP value``: struct(name, value int, valid).

    Valid when the line splits into at least two fields, the first is
    non-empty and the second is a 32-bit integer; further fields are ignored.
    """
    parts = F.split(as_col(line), sep, -1)
    name = F.get(parts, 0)
    value = int32(F.get(parts, 1))
    ok = (
        as_col(line).isNotNull()
        & (F.size(parts) >= 2)
        & (F.coalesce(name, F.lit("")) != "")
        & value.isNotNull()
    )
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        F.when(ok, name).alias("name"),
        F.when(ok, value).alias("value"),
        ok.alias("valid"),
    )


def code_name(line, sep: str = "\t") -> Column:
    """Parse ``code SEP name`` with trailing empty fields dropped:
    struct(code, name, valid); valid when two fields remain."""
    parts = fields(line, sep)
    ok = F.coalesce(as_col(line).isNotNull() & (F.size(parts) >= 2), F.lit(False))
    return F.struct(
        F.when(ok, F.get(parts, 0)).alias("code"),
        F.when(ok, F.get(parts, 1)).alias("name"),
        ok.alias("valid"),
    )


def delimited(line, sep: str, schema: list[tuple[str, str]]) -> Column:
    """Parse a delimited line into typed fields: struct(*fields, valid).

    ``schema`` lists ``(name, type)`` for the leading fields, e.g.
    ``[("t", "long"), ("key", "string"), ("n", "int")]`` for
    ``ms TAB key TAB n``.  Trailing empty fields are dropped and further
    fields ignored.  Integer fields must be exactly an optionally signed
    decimal number in range (no padding), as Java's ``parseInt`` and
    ``parseLong`` demand.  The row is valid when every listed field is
    present and converts; otherwise every field is null.
    """
    parts = fields(line, sep)
    typed = []
    for i, (name, kind) in enumerate(schema):
        raw = F.get(parts, i)
        if kind in ("int", "long", "bigint", "short", "smallint", "tinyint", "byte"):
            value = F.when(raw.rlike(INT_TEXT), raw.try_cast(kind))
        elif kind == "string":
            value = raw
        else:
            value = raw.try_cast(kind)
        typed.append((name, value))
    ok = as_col(line).isNotNull() & (F.size(parts) >= len(schema))
    for _, value in typed:
        ok = ok & value.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(*[F.when(ok, v).alias(n) for n, v in typed], ok.alias("valid"))


def utf16_length(text) -> Column:
    """Length in UTF-16 code units (characters beyond the BMP count twice)."""
    text = as_col(text)
    return F.length(text) + F.length(F.regexp_replace(text, "[^\\x{10000}-\\x{10FFFF}]", ""))


def phone_ok(value) -> Column:
    """True when ``value`` is 11 UTF-16 units long with an accepted prefix;
    digits are not otherwise checked; null is not valid."""
    value = as_col(value)
    ok = (utf16_length(value) == PHONE_LENGTH) & F.substring(value, 1, 3).isin(*PHONE_PREFIXES)
    return F.coalesce(ok, F.lit(False))


_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# Text whose first non-blank character (JSON blanks: space, tab, CR, LF)
# opens an object.
OBJECT_START = r"^[ \t\r\n]*[{]"


def json_object(text) -> Column:
    """The text parsed as a JSON object (a variant), null unless the text is
    one JSON object and nothing else but blanks.

    The parser stops after the first value, so the text is parsed as the only
    element of an array and as the only member of an object.  Whatever follows
    a complete value breaks at least one of the two."""
    text = as_col(text)
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(text.rlike(OBJECT_START) & element.isNotNull(), F.variant_get(member, "$.v", "variant"))


def json_field(obj: Column, name: str, kind: str) -> Column:
    """Top-level field ``name`` of a JSON object, typed; null when absent or
    of another JSON type.  ``kind`` is ``bigint``, ``int`` or ``string``."""
    sub = F.variant_get(obj, f"$.{name}", "variant")
    typ = F.schema_of_variant(sub)
    if kind in ("bigint", "int"):
        return F.when(typ.isin(*_INTEGRAL), F.try_variant_get(sub, "$", kind))
    if kind == "string":
        return F.when(typ == "STRING", F.variant_get(sub, "$", "string"))
    raise ValueError(kind)
