"""Byte-level BPE encoding and decoding with a given vocabulary.

A piece of text starts as single bytes, and the neighbouring pair with the
lowest rank is merged until no pair has a rank.  A segment tree over the byte
positions keeps the leftmost pair of lowest rank at its root; a merge changes
at most three leaves, so a piece of n bytes takes O(n log n) steps even where
one piece is very long.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudflow.llm.batches import parts, slices

# The pattern that splits a text into pieces for this family of vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text split at once, and different pieces whose tokens a worker remembers.
SPLIT_AT_ONCE = 1 << 21
REMEMBERED = 150_000
# Pieces merged at once: few enough for their trees to stay in the processor's cache.
TOGETHER = 4096


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece."""
    if piece in ranks:
        return (ranks[piece],)
    n, rank_of = len(piece), ranks.get
    leaves = 1 << (n - 2).bit_length() if n > 2 else 1
    none = (len(ranks) + 1) * n  # above every leaf's value, rank * n + position
    pairs = [rank_of(piece[i : i + 2]) for i in range(n - 1)]
    tree = [none] * leaves + [none if r is None else r * n + i for i, r in enumerate(pairs)]
    tree += [none] * (2 * leaves - len(tree))
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    after, before = list(range(1, n + 2)), list(range(-1, n + 1))
    while (lowest := tree[1]) < none:
        at = lowest % n
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        first = before[at]
        # The merged token pairs anew with both neighbours, and its second half with none.
        rank = rank_of(piece[at : after[end]]) if end < n else None
        changed = [(leaves + at, none if rank is None else rank * n + at)]
        if end < n:
            changed.append((leaves + gone, none))
        if first >= 0:
            rank = rank_of(piece[first:end])
            changed.append((leaves + first, none if rank is None else rank * n + first))
        for node, value in changed:
            if tree[node] == value:
                continue
            tree[node] = value
            while node > 1:
                twin = tree[node ^ 1]
                node >>= 1
                if twin < value:
                    value = twin
                if tree[node] == value:
                    break
                tree[node] = value
    ids, at = [], 0
    while at < n:
        end = after[at]
        ids.append(ranks[piece[at:end]])
        at = end
    return tuple(ids)


class Vocabulary:
    """Merges many pieces at a time, with one segment tree per piece in a shared array."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks.get(bytes([b]), -1) for b in range(256)])
        halves = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(halves), np.int64)
        self.merged = np.array([halves[pair] for pair in self.pairs.tolist()], np.int64)
        self.none = (max(ranks.values()) + 1) * 64
        self.recent: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def _value(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, leaves: int) -> np.ndarray:
        """Leaf value of neighbouring tokens: rank * leaves + position, or above all if they have no rank."""
        pair = (left << 32) | right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        fits = (self.pairs[place] == pair) & (left >= 0) & (right >= 0)
        return np.where(fits, self.merged[place] * leaves + at, self.none)

    def _merge_equal(self, pieces: list[bytes], leaves: int) -> list[tuple[int, ...]]:
        """Token ids of pieces with at most ``leaves`` bytes."""
        m = len(pieces)
        size = np.array([len(piece) for piece in pieces])
        text = np.frombuffer(b"".join(piece.ljust(leaves, b"\0") for piece in pieces), np.uint8).reshape(m, leaves)
        place = np.arange(leaves + 1)
        token = np.full((m, leaves + 1), -1)
        token[:, :leaves] = np.where(place[:leaves] < size[:, None], self.single[text], -1)
        after, before = np.tile(place + 1, (m, 1)), np.tile(place - 1, (m, 1))
        tree = np.empty((m, 2 * leaves), np.int64)
        tree[:, leaves:] = self._value(token[:, :-1], token[:, 1:], place[:leaves], leaves)
        width = leaves // 2
        while width:
            tree[:, width : 2 * width] = np.minimum(tree[:, 2 * width : 4 * width : 2], tree[:, 2 * width + 1 : 4 * width : 2])
            width //= 2
        row = np.arange(m)
        while len(row := row[tree[row, 1] < self.none]):
            rank, at = np.divmod(tree[row, 1], leaves)
            gone = after[row, at]
            end = after[row, gone]
            after[row, at], before[row, end] = end, at
            token[row, at], token[row, gone] = rank, -1
            first = np.maximum(before[row, at], 0)
            # The merged token pairs anew with both neighbours, and its second half with none.
            tree[row, leaves + np.minimum(gone, leaves - 1)] = self.none
            tree[row, leaves + at] = self._value(rank, token[row, end], at, leaves)
            second = after[row, first]
            tree[row, leaves + first] = self._value(token[row, first], token[row, second], first, leaves)
            for node in (gone, at, first):
                node = (node + leaves) >> 1
                while node[0]:
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
                    node = node >> 1
        live = token >= 0
        ids, ends = token[live].tolist(), np.cumsum(live.sum(axis=1)).tolist()
        return [tuple(ids[a:b]) for a, b in zip([0, *ends], ends)]

    def merge_all(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each piece."""
        result = [(self.ranks[piece],) if piece in self.ranks else None for piece in pieces]
        rest: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if result[i] is None:
                rest.setdefault(max(4, 1 << (len(piece) - 1).bit_length()), []).append(i)
        for leaves, every in rest.items():
            for start in range(0, len(every), TOGETHER):
                own = every[start : start + TOGETHER]
                parts = [pieces[i] for i in own]
                found = self._merge_equal(parts, leaves) if leaves <= 64 else [merge(p, self.ranks) for p in parts]
                for i, ids in zip(own, found):
                    result[i] = ids
        return result


    def lookup(self, pieces: set[str]) -> dict[str, tuple[int, ...]]:
        """A dictionary that has the token ids of all these pieces.

        Remembers up to two times ``REMEMBERED`` pieces and forgets those
        not asked for lately.
        """
        if len(self.recent) + len(pieces) > REMEMBERED:
            self.recent, self.older = {}, self.recent
        missing = pieces - self.recent.keys()
        known = missing & self.older.keys()
        self.recent.update((piece, self.older[piece]) for piece in known)
        new = list(missing - known)
        self.recent.update(zip(new, self.merge_all([piece.encode() for piece in new])))
        return self.recent


@functools.lru_cache(maxsize=1)
def _vocabulary(tokens: tuple[tuple[bytes, int], ...]) -> Vocabulary:
    """Kept between the tasks of a worker process, with the pieces it remembers."""
    return Vocabulary(dict(tokens))


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids): token ids of every whole text, without special tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a
    null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(ranks.items()))  # one vocabulary file

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, split = _vocabulary(shared.value), regex.compile(SPLIT).findall
        for batch in parts(batches):
            texts, ids = [text or "" for text in batch.column(1).to_pylist()], []
            for start, end in slices(texts, SPLIT_AT_ONCE):
                pieces = [split(text) for text in texts[start:end]]
                known = vocabulary.lookup(set(chain.from_iterable(pieces)))
                ids += [np.fromiter(chain.from_iterable(map(known.__getitem__, own)), np.int32) for own in pieces]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32))
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), flat)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids, decoded): the UTF-8 bytes that each row's token ids stand for."""
    words = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        words[rank] = token
    shared = tokens.sparkSession.sparkContext.broadcast(words)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in parts(batches):
            texts = [b"".join(map(token, ids.values.to_numpy().tolist())) for ids in batch.column(1)]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"]
            )

    return tokens.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests that compare two tokenizers' output."""
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
