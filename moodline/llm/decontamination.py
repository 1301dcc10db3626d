"""Benchmark decontamination: find the word n-grams of test items in training documents, and remove them.

The items' n-grams are broadcast as a set of hashes, so the corpus is scanned once and never shuffled. Each hash match
is verified against the actual words to rule out collisions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from moodline.llm.arrays import true_runs
from moodline.llm.rows import (
    left_join_lookup,
    document_key,
    unused_column_name,
    with_fields,
)
from moodline.llm.tasks import apply_text_udf, share
from moodline.llm.words import (
    remove_byte_spans,
    normalize_bytes,
    extract_normalized_words,
)
from moodline.operators.rows import allow_skew_join

MAX_BROADCAST_BYTES = 16 << 20

_CONTAMINATION_FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "item_ids": "array<string>",
    "spans": "array<struct<start: int, stop: int>>",
}
# An odd multiplier, so that its powers have inverses modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
# Per-item overhead in a ``WindowSet``, excluding the text.
_ITEM_BYTES = 16
_WINDOW_DTYPE = np.dtype(
    [("hash", "u8"), ("item", "i4"), ("start", "i4"), ("stop", "i4")]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a DataFrame of ``item_id`` and ``text``.

    A window is an n-gram of ``window`` normalized words from an item, or the whole item if it is shorter. Adds
    ``n_words``, ``n_hit`` (the number of words covered by a matching window), ``item_ids`` (sorted, distinct strings)
    and ``spans`` (the ``start`` and ``stop`` UTF-8 byte offsets of each run of matched words).

    Null and empty texts have no words in either input, and long texts are not truncated. An item with a null id still
    matches but is omitted from ``item_ids``. Each row's result depends only on its text, even for duplicate rows. An
    empty benchmark matches nothing. A benchmark larger than ``max_broadcast_bytes`` falls back to a join, with the
    same result.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    items = benchmark.filter(col("text").isNotNull()).select(
        col("item_id").cast("string"), "text"
    )
    item_size = octet_length(concat_ws("", "item_id", "text")) + _ITEM_BYTES
    schema = (
        "struct<"
        + ", ".join(f"{name}: {dtype}" for name, dtype in _CONTAMINATION_FIELDS.items())
        + ">"
    )

    if (items.agg(F.sum(item_size)).first()[0] or 0) <= max_broadcast_bytes:
        window_set = WindowSet(
            items.select("item_id", col("text").cast("binary")).collect(), window
        )
        broadcast = share(docs.sparkSession, window_set)
        return with_fields(
            docs,
            apply_text_udf(
                lambda text: broadcast.value.scan(text), schema, col("text")
            ),
            _CONTAMINATION_FIELDS,
        )

    def scan_matches(text: bytes, matches: list[dict] | None) -> dict:
        return WindowSet(
            ((item["item_id"], item["window"]) for item in matches or ()), window
        ).scan(text)

    matches_col = unused_column_name(docs, "met")
    joined = left_join_lookup(
        docs,
        document_key(),
        _join_benchmark_windows(docs, items, window).toDF("key", matches_col),
    )
    return with_fields(
        joined,
        apply_text_udf(scan_matches, schema, col("text"), col(matches_col)),
        _CONTAMINATION_FIELDS,
    ).drop(matches_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_hit_ratio: float = 0.0
) -> DataFrame:
    """Keep documents, unchanged, with a matched-word fraction up to ``max_hit_ratio``; see ``find_contamination``."""
    annotated = find_contamination(
        docs.select("doc_id", "text", struct("*").alias("row")), benchmark, window
    )
    return annotated.filter(col("n_hit") <= col("n_words") * max_hit_ratio).select(
        "row.*"
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Run ``find_contamination`` and remove the matched spans from each ``text``. Null texts stay null."""
    cleaned_text = remove_byte_spans(col("text").cast("binary"), "spans")
    return find_contamination(docs, benchmark, window).withColumn(
        "text", cleaned_text.cast("string")
    )


class WindowSet:
    """Sorted hash index of benchmark windows, with offsets into each item's normalized text for verifying matches."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int):
        ids_by_text = defaultdict(set)
        for item_id, text in items:
            ids_by_text[b" ".join(normalize_bytes(bytes(text)).split())].add(item_id)
        ids_by_text.pop(b"", None)
        self.texts = list(ids_by_text)
        self.item_ids = [tuple(ids - {None}) for ids in ids_by_text.values()]
        lengths = [min(window, text.count(b" ") + 1) for text in self.texts]
        self.lengths = sorted(set(lengths))

        windows = np.concatenate(
            [
                np.empty(0, _WINDOW_DTYPE),
                *map(self._item_windows, range(len(lengths)), lengths),
            ]
        )
        self.windows = windows[np.argsort(windows["hash"])]
        self.hashes = np.ascontiguousarray(self.windows["hash"])
        # A lookup table of hash prefixes rejects nearly all non-matching windows before the binary search.
        prefix_bits = len(windows).bit_length() + 3
        self.shift = np.uint64(64 - prefix_bits)
        self.occupied = np.zeros(1 << prefix_bits, bool)
        self.occupied[self.hashes >> self.shift] = True

    def _item_windows(self, item: int, length: int) -> np.ndarray:
        (hashes,) = _window_hashes(self.texts[item].split(), [length])
        starts, stops = _word_bounds(self.texts[item])
        fields = [
            hashes,
            np.full(len(hashes), item),
            starts[: len(hashes)],
            stops[length - 1 :],
        ]
        return np.rec.fromarrays(fields, dtype=_WINDOW_DTYPE)

    def scan(self, text: bytes) -> dict:
        """Compute the ``find_contamination`` output fields for one text."""
        plain = normalize_bytes(text)
        words = plain.split()
        hit_mask = np.zeros(len(words), bool)
        items_by_ngram: dict[bytes, list[int]] = {}
        for length, hashes in zip(self.lengths, _window_hashes(words, self.lengths)):
            for start, low, high in self._probe(hashes):
                ngram = b" ".join(words[start : start + length])
                if ngram not in items_by_ngram:
                    candidates = self.windows[low:high].tolist()
                    items_by_ngram[ngram] = [
                        item
                        for _, item, begin, end in candidates
                        if self.texts[item][begin:end] == ngram
                    ]
                if items_by_ngram[ngram]:
                    hit_mask[start : start + length] = True
        item_ids = {
            item_id
            for item in set().union(*items_by_ngram.values())
            for item_id in self.item_ids[item]
        }
        spans = _byte_spans(plain, hit_mask) if items_by_ngram else []
        return {
            "n_words": len(words),
            "n_hit": np.count_nonzero(hit_mask),
            "item_ids": sorted(item_ids),
            "spans": spans,
        }

    def _probe(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Return the position of each input hash found in the set, with its matching range in ``self.windows``."""
        starts = np.flatnonzero(self.occupied[hashes >> self.shift])
        low = self.hashes.searchsorted(hashes[starts])
        present = self.hashes.take(low, mode="clip") == hashes[starts]
        starts, low = starts[present], low[present]
        return zip(
            starts.tolist(),
            low.tolist(),
            self.hashes.searchsorted(hashes[starts], "right").tolist(),
        )


def _window_hashes(words: list[bytes], lengths: list[int]) -> Iterator[np.ndarray]:
    """Yield the rolling window hashes for each length, as differences of prefix sums rescaled to position 0."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(words), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    scale = np.full(len(words), _HASH_BASE_INVERSE, np.uint64).cumprod()
    for length in lengths:
        differences = prefix_sums[length:] - prefix_sums[:-length]
        yield differences * scale[: len(differences)]


def _word_bounds(plain: bytes) -> tuple[np.ndarray, np.ndarray]:
    return true_runs(np.frombuffer(plain, np.uint8) != ord(" "))


def _byte_spans(plain: bytes, hit_mask: np.ndarray) -> list[tuple[int, int]]:
    (starts, stops), (hit_starts, hit_stops) = _word_bounds(plain), true_runs(hit_mask)
    return list(zip(starts[hit_starts].tolist(), stops[hit_stops - 1].tolist()))


def _join_benchmark_windows(
    docs: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Collect the matching windows and item ids per document key, for benchmarks too large to broadcast."""

    def explode_windows(length: Column) -> Column:
        starts = when(
            size("words") >= length, sequence(lit(1), size("words") - length + 1)
        )
        ngrams = transform(
            starts,
            lambda start: array_join(F.slice("words", start, length), " ").cast(
                "binary"
            ),
        )
        return explode(ngrams).alias("window")

    items = items.select(
        "item_id", extract_normalized_words(col("text")).alias("words")
    ).filter(size("words") > 0)
    items = items.withColumn("length", least(size("words"), lit(window)))
    lengths = [row["length"] for row in items.select("length").distinct().collect()]
    benchmark_windows = items.select(
        "item_id", explode_windows(col("length"))
    ).distinct()
    return (
        docs.select(
            document_key().alias("key"),
            extract_normalized_words(col("text")).alias("words"),
        )
        .withColumn("length", explode(lit(lengths).cast("array<int>")))
        .select("key", explode_windows(col("length")))
        .join(allow_skew_join(benchmark_windows), "window")
        .groupBy("key")
        .agg(collect_set(struct("item_id", "window")))
    )
