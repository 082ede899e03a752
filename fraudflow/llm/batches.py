"""Helpers for Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def parts(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts at a time become Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def blobs(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Binary cells as bytes; null becomes empty."""
    return [cell or b"" for cell in column.to_pylist()]


def slices(texts: list[bytes] | list[str], most: int) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of about ``most`` bytes or characters each.

    A text longer than that gets a range of its own, so no text is cut.
    """
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """First index of every run of equal keys in sorted columns."""
    if not len(keys[0]):
        return np.empty(0, np.int64)
    new = np.zeros(len(keys[0]), bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)
