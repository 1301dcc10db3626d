"""Winnowing signatures that cheaply rule out duplicate substrings (Schleimer, Wilkerson and Aiken 2003).

A string's signature is the minimum hash of its half-length substrings. Equal strings have equal signatures, and strings
at adjacent offsets usually share one, so a text has far fewer runs of equal signatures than it has bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from moodline.llm.arrays import run_starts

_CACHED_BYTES = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SignatureRuns(NamedTuple):
    """Parallel arrays of each run's signature, text index and range of substring start offsets."""

    signatures: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def signature_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> SignatureRuns:
    """Compute signature runs for concatenated texts delimited by ``offsets``. Each needs at least ``length`` bytes."""
    run_offsets, run_values = [], []
    for start in range(0, offsets[-1] - length + 1, _CACHED_BYTES):
        signatures = _compute_signatures(
            data[start : min(offsets[-1], start + _CACHED_BYTES + length - 1)], length
        )
        run_indices = np.flatnonzero(run_starts(signatures))
        run_offsets.append(run_indices + start)
        run_values.append(signatures[run_indices])
    run_offsets = np.concatenate(run_offsets)
    run_values = np.concatenate(run_values).view(np.int64)

    start_limits = offsets[1:] - length + 1
    boundaries = np.sort(
        np.concatenate([run_offsets, offsets[:-1], start_limits]), kind="stable"
    )
    text_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
    is_valid = (boundaries[:-1] < boundaries[1:]) & (
        boundaries[:-1] < start_limits[text_indices]
    )
    starts = boundaries[:-1][is_valid]
    stops = boundaries[1:][is_valid]
    return SignatureRuns(
        run_values[run_offsets.searchsorted(starts, "right") - 1],
        text_indices[is_valid],
        starts,
        stops,
    )


def _compute_signatures(data: np.ndarray, length: int) -> np.ndarray:
    ngram_bytes = (length + 1) // 2
    word_bytes = 1 << min(ngram_bytes, 8).bit_length() - 1
    words = np.ndarray(
        len(data) - word_bytes + 1, f"<u{word_bytes}", data, strides=1
    ).astype(np.uint64)
    hashes = np.zeros(len(data) - ngram_bytes + 1, np.uint64)
    for offset in (
        *range(0, ngram_bytes - word_bytes, word_bytes),
        ngram_bytes - word_bytes,
    ):
        hashes ^= hashes >> np.uint64(29)
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    num_ngrams = length - ngram_bytes + 1
    window_size = 1
    while window_size < num_ngrams:
        step = min(window_size, num_ngrams - window_size)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        window_size += step
    return hashes
