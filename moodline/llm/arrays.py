"""NumPy and Arrow helpers shared by executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Expand half-open ranges into a single concatenated array of integers."""
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``. An oversized element gets its own slice."""
    totals = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(totals.searchsorted(totals[start] - weights[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no key group is split across batches. Group sizes must be bounded."""
    pending = []
    for batch in (batch for batch in batches if batch.num_rows):
        combined = pa.concat_batches(
            [pending[-1][-1:] if pending else batch[:1], batch]
        )
        starts = np.flatnonzero(
            run_starts(*(combined[key].to_numpy() for key in keys))[1:]
        )
        if len(starts):
            yield pa.concat_batches([*pending, batch[: starts[-1]]])
            pending = [batch[starts[-1] :]]
        else:
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch to at most ``limit`` bytes of a binary column per batch. An oversized value gets its own batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        chunks = [
            batch[rows]
            for rows in slice_by_weight(
                pc.binary_length(batch[column]).to_numpy(), limit
            )
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary column. The column must not contain nulls."""
    _, offsets, data = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    bounds = np.frombuffer(offsets, offset_dtype, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
