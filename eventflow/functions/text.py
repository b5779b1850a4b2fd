"""Text expressions: tokens, fields, line splitting and byte decoding."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators of text files: CRLF, lone CR or lone LF.
LINE_BREAK = r"\r\n|\r|\n"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line) -> Column:
    """Tokens of a line split on U+0020 only, as Java's ``String.split(" ")``.

    Leading and inner empty tokens are kept, trailing ones dropped; an empty
    line is one empty token; an all-space or null line has no tokens.  Tabs
    and other white space stay inside tokens.
    """
    line = as_col(line)
    stripped = F.rtrim(line)  # removes trailing U+0020 only
    return (
        F.when(line.isNull(), F.array().cast("array<string>"))
        .when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def fields(line, sep: str) -> Column:
    """Fields of ``line`` split on a literal one-character separator with
    trailing empty fields dropped (an empty line is one empty field)."""
    line = as_col(line)
    pattern = re.escape(sep)
    trimmed = F.regexp_replace(line, f"(?:{pattern})+\\z", "")
    return F.split(trimmed, pattern, -1)


def utf8_text(binary) -> Column:
    """Decode bytes as UTF-8, each invalid byte sequence becoming U+FFFD."""
    return F.make_valid_utf8(as_col(binary).cast("string"))


def file_lines(text) -> Column:
    """Lines of a file's text: split at LF, CR or CRLF; a final line without
    a terminator counts and nothing follows a final terminator; an empty
    text has no lines; blank lines are lines."""
    text = as_col(text)
    body = F.regexp_replace(text, f"(?:{LINE_BREAK})\\z", "")
    return (
        F.when(text.isNull() | (text == ""), F.array().cast("array<string>"))
        .otherwise(F.split(body, LINE_BREAK, -1))
    )
