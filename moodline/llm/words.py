"""Tokenization helpers for the corpus operators, as column expressions and on UTF-8 bytes.

A *token* is delimited by ASCII whitespace. A *word* is a run of ASCII letters, digits and non-ASCII characters, so it
is also delimited by punctuation. Only A-Z are lowercased, which keeps the result independent of the locale.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    substring,
    translate,
    when,
    zip_with,
)

TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
TOKEN_WITH_WHITESPACE_PATTERN = rf"[\x20\x09-\x0D]*+{TOKEN_PATTERN}[\x20\x09-\x0D]*"
# List characters individually: Java's regex engine uses a lookup table for those, but tests ranges sequentially.
WORD_PATTERN = "[" + string.ascii_letters + string.digits + r"\x{80}-\x{10FFFF}]+"

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def count_words(text: Column, pattern: str) -> Column:
    """Count the words matching ``pattern``. Returns 0 for null text."""
    return coalesce(regexp_count(text, lit(pattern)), lit(0)).cast("long")


def extract_normalized_words(text: Column) -> Column:
    """Extract the text's words in lowercase. Returns an empty array for null text."""
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def normalize_bytes(text: bytes) -> bytes:
    """Lowercase the text and replace each non-word byte with a space, so that ``split`` yields its words."""
    return text.translate(_NORMALIZATION_TABLE)


def remove_byte_spans(data: Column, spans_col: str) -> Column:
    """Remove the byte ranges in ``spans_col``, a sorted array of (``start``, ``stop``) structs, from ``data``."""
    starts = array_prepend(col(spans_col)["stop"], 0)
    stops = array_append(col(spans_col)["start"], length(data))
    # array_join only accepts strings. Casting to string and back preserves the bytes.
    parts = zip_with(
        starts,
        stops,
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    return when(data.isNotNull(), array_join(parts, "").cast("binary"))
