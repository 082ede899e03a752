"""Words of many texts at once, as arrays of hashes.

A word is a longest run of bytes other than the space and the control
characters from tab to carriage return, as ``bytes.split`` finds them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fraudflow.llm.batches import blobs, parts, slices
from fraudflow.llm.repeats import PIECE, Hashes

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
# Bytes of text turned into words at once; a longer text is one step of its own.
AT_ONCE = 8 << 20


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many each text has."""
    if not texts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    joined = b"\n".join([*texts, b""])
    hashes, starts, at = [], [], 0
    while at < len(joined):
        end = _SPACE.search(joined, min(at + PIECE, len(joined)) - 1).end()
        part = np.frombuffer(joined, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(SPACE[part], prepend=True))
        hashes.append(Hashes(part).of(edges[::2], edges[1::2]))
        starts.append(edges[::2] + at)
        at = end
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    before = np.searchsorted(np.concatenate(starts), text_ends)
    return np.concatenate(hashes), np.diff(before, prepend=0)


def rolling(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` words in a row."""
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size if len(total) else 0):
        total *= np.uint64(0xD1342543DE82EF95)
        total += words[i : len(total) + i]
    total ^= total >> np.uint64(32)
    return total * np.uint64(0x9E3779B97F4A7C15)


def whole_windows(counts: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` words from each position on lie in one text."""
    inside = np.ones(max(int(counts.sum()) - size + 1, 0), bool)
    for end in np.cumsum(counts)[:-1]:
        inside[max(end - size + 1, 0) : end] = False
    return inside


def texts_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows with their texts from the second column, about ``AT_ONCE`` bytes at a time."""
    for batch in parts(batches):
        texts = blobs(batch.column(1))
        for start, end in slices(texts, AT_ONCE):
            yield batch.slice(start, end - start), texts[start:end]
