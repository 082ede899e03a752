"""Hashed character n-grams of words, over many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

NGRAMS = (3, 4, 5, 6)  # in bytes, a word's two ends included
BUCKET_BITS = 18


def spaced(text: bytes) -> bytes:
    """Lower-cased words with one space before, between and after them."""
    return b" " + b" ".join(text.lower().split()) + b" "


def ngrams(text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: start positions and hash buckets of n-grams inside one word.

    ``text`` is an array of bytes from :func:`spaced` texts.  The space on
    either side belongs to a word, so its ends have n-grams of their own.
    """
    spaces = np.append(0, np.cumsum(text == 32, dtype=np.int32))
    hashes = text.astype(np.uint32)
    for size in range(2, max(NGRAMS) + 1):
        hashes = hashes[:-1] * np.uint32(0x01000193) + text[size - 1 :]
        if size in NGRAMS and len(hashes):
            inner = spaces[size - 1 : size - 1 + len(hashes)] == spaces[1 : len(hashes) + 1]
            at = np.flatnonzero(inner)
            mixed = (hashes[at] ^ (hashes[at] >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            yield at, mixed >> np.uint32(32 - BUCKET_BITS)


def word_means(text: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean n-gram weight of every word, in order; a word without n-grams gets 0."""
    word = np.cumsum(text == 32, dtype=np.int32) - 1
    n = int(word[-1]) + 1 if len(word) else 0
    total, many = np.zeros(n), np.zeros(n)
    for at, bucket in ngrams(text):
        total += np.bincount(word[at], weights[bucket], n)
        many += np.bincount(word[at], minlength=n)
    return total / np.maximum(many, 1)
