"""Helpers for large array expressions: let bindings and literal lookup tables."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    crc32,
    from_json,
    get,
    lit,
    try_element_at,
)

Lookup = Callable[[Column], Column]

_ENTRIES_PER_BUCKET = 3


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Inside a lambda, Spark would otherwise re-evaluate it at each reference. Implemented as an aggregate over an empty
    array, with ``value`` as the initial value and ``body`` as the finish function.
    """
    return aggregate(array(), value, lambda acc, _: acc, body)


def build_lookup(entries: Mapping[str, object], value_type: str) -> Lookup:
    """Build a constant-time lookup on string keys that returns null for unknown keys.

    Spark scans maps linearly, so entries are bucketed into small maps by CRC32, which both Python and Spark provide.
    The entries are embedded in the query plan, so the caller must check their size first.
    """
    buckets: list[dict[str, object]] = [
        {} for _ in range(len(entries) // _ENTRIES_PER_BUCKET + 1)
    ]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    hash_table = from_json(
        lit(json.dumps(buckets, separators=(",", ":"))),
        f"array<map<string, {value_type}>>",
    )
    return lambda key: try_element_at(
        get(hash_table, (crc32(key.cast("binary")) % len(buckets)).cast("int")), key
    )
