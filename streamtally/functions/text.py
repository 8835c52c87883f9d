"""Text expressions with the splitting and trimming rules of the JVM string API.

Spark's own ``split`` keeps trailing empty strings and its ``trim`` removes only
spaces, while the jobs this package reproduces split with ``String.split`` (which
drops trailing empty strings) and trim with ``String.trim`` (which removes every
character up to U+0020). These helpers express those rules with built-in
functions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(binary: Column) -> Column:
    """Decode bytes as UTF-8, each invalid byte sequence becoming U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def strip_control(text: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020.

    No-break and ideographic spaces are kept, as the JVM's ``String.trim`` does.
    """
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def split_fields(text: Column, sep: str) -> Column:
    """Split at a single-character separator, dropping trailing empty fields.

    An empty string gives one empty field. The separator is literal.
    """
    quoted = re.escape(sep)
    return F.split(F.regexp_replace(text, f"(?:{quoted})+\\z", ""), quoted)


def word_tokens(line: Column) -> Column:
    """Single-space tokens of a line.

    An empty line gives one empty token; otherwise trailing U+0020 spaces are
    removed, a line left empty gives none, and the rest splits at every single
    space, so runs of spaces give empty tokens in between. Case, tabs,
    punctuation and Unicode form are kept.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def is_int_literal(text: Column) -> Column:
    """True when text is an optional sign followed by ASCII digits only.

    Spark's casts trim white space first, so a bare ``try_cast`` would accept
    ``' 12'``; this guard keeps such values out.
    """
    return text.rlike(r"^[+-]?[0-9]+\z")
