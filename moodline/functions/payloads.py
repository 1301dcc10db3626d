"""Strict parsing of JSON payloads. Malformed input returns null instead of raising."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    try_validate_utf8,
    when,
)

from moodline.functions.lookup import let

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_DECIMAL = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Random key, so that a payload cannot forge it.
_SENTINEL = f"seal{uuid.uuid4().hex}"


def decode_utf8(payload: Column) -> Column:
    """Decode the payload to a string, or return null if it is not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def is_empty_payload(payload: Column) -> Column:
    """Check whether the payload is null, empty or only ASCII whitespace."""
    return payload.isNull() | ~payload.cast("string").rlike(r"\S")


def json_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse the given keys into a struct of strings, or return null unless ``text`` is exactly one JSON object.

    Non-string values are returned as compact JSON, and duplicate keys take the last value. ``from_json`` ignores
    trailing content after the first value, so the text is wrapped in an envelope where a sentinel element must
    directly follow it. A payload cannot forge the sentinel or inject a second envelope.
    """
    fields_ddl = ", ".join(f"`{key}`: string" for key in (*keys, _SENTINEL))
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":""}}]}}')),
        f"{_SENTINEL} array<struct<{fields_ddl}>>, broken string",
        {**STRICT_JSON, "columnNameOfCorruptRecord": "broken"},
    )

    def unwrap_envelope(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        is_valid = (
            parsed["broken"].isNull()
            & (size(items) == 2)
            & get(items, 1)[_SENTINEL].isNotNull()
        )
        return when(is_valid, get(items, 0).dropFields(_SENTINEL))

    return let(envelope, unwrap_envelope)


def json_boolean(text: Column, key: str, value: Column) -> Column:
    """Convert the ``value`` that ``json_object`` parsed for ``key`` to a boolean, or null if not a JSON boolean.

    Once parsed as strings, true and "true" are indistinguishable. The few objects that contain the value followed by
    a quote, or a Unicode escape that could encode it, are reparsed with every unquoted boolean replaced by 0. This
    reveals the type of the key's last occurrence.
    """
    may_be_quoted = text.contains(concat(value, lit('"'))) | text.contains("\\u00")
    masked_json = regexp_replace(text, r":\s*(?:true|false)", ":0")
    is_unquoted = from_json(masked_json, f"`{key}` string", STRICT_JSON)[key] == "0"
    return when(
        value.isin("true", "false") & when(may_be_quoted, is_unquoted).otherwise(True),
        value == "true",
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional exponent. Other castable forms, such as 'NaN' or '1d', return null."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def header(name: str, value: Column) -> Column:
    """Build a message header with ``value`` encoded as text."""
    return struct(
        lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
    )


def header_text(name: str) -> Column:
    """Return the string value of the first header called ``name`` in the ``headers`` column, or null."""
    return get(F.filter("headers", lambda entry: entry["key"] == name), 0)[
        "value"
    ].cast("string")
