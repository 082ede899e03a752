"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits.  Two fingerprints that differ in at most three
bits differ in at most one bit of one of their two 32-bit halves.  Every
fingerprint is indexed under each half with one bit left out (64 keys), so
such a pair meets under a key by plain equality.  Pairs that meet are then
compared over all 64 bits.

Equal fingerprints are merged before the index is built.  Under a key only
a spanning forest of the links is produced, never all pairs, and a key with
very many fingerprints is split into blocks that are compared two by two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudflow.llm.batches import blobs, parts, run_starts
from fraudflow.llm.components import connected_components
from fraudflow.session import ensure_checkpoint_dir

HASH_SEED = 42
SHINGLE_WORDS = 3
MOST_BITS = 3
# Fingerprints under one key that a task compares at once.
BLOCK = 20_000
# Shingle hashes counted at once, so that a very long text needs little memory.
COUNTED = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as an unsigned integer; 0 if it has no word.

    ASCII letters are lower-cased, words are separated by ASCII white space,
    and a text shorter than a shingle counts as one shingle.  A bit is set
    when more than half of the shingle hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    set_in = np.zeros(64, np.int64)
    for start in range(0, n, COUNTED):
        size = min(COUNTED, n - start)
        hashes = np.fromiter((digest(next(shingles), seed) for _ in range(size)), np.uint64, size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, simhash) with the fingerprint as a signed long; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            values = np.array([fingerprint(t, shingle_words) for t in blobs(batch.column(1))], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "simhash"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(hashed, "doc_id long, simhash long")


def wildcard_keys(values: DataFrame) -> DataFrame:
    """(key, block, simhash): each fingerprint under both halves with each bit left out."""
    return values.select("simhash", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("slot")).select(
        F.expr(
            "shiftleft(cast(slot as bigint), 32) | ("
            "(CASE WHEN slot < 32 THEN simhash ELSE shiftrightunsigned(simhash, 32) END)"
            " & 4294967295 & ~shiftleft(1L, slot % 32))"
        ).alias("key"),
        F.lit(0).cast("long").alias("block"),
        "simhash",
    )


def _linked(diff: np.ndarray, slot: np.ndarray | int, most_bits: int) -> np.ndarray:
    """Which differing bits are a link that this slot has to report.

    Halves that are equal meet under all 32 slots; only the first reports.
    """
    half = np.where(np.asarray(slot) < 32, diff, diff >> np.uint64(32)) & np.uint64(0xFFFFFFFF)
    return (np.bitwise_count(diff) <= most_bits) & ((half != 0) | (np.asarray(slot) % 32 == 0))


def _forest(values: np.ndarray, slot: int, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected among one key's fingerprints."""
    rest = values
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = _linked(rest ^ at, slot, most_bits)
            if near.any():
                found, rest = rest[near], rest[~near]
                yield np.full(len(found), at), found
                reached.extend(found)


def _link_sorted(batches: Iterator[pa.RecordBatch], most_bits: int, block: int | None) -> Iterator[pa.RecordBatch]:
    """Links among fingerprints that share (key, block), from rows sorted by both.

    Emits (a, b, part) with part -1 for a link.  Where a key has more than
    ``block`` fingerprints, emits (key, fingerprint, block number) instead.
    """

    def rows(a, b, part):
        return pa.record_batch(
            [pa.array(a.astype(np.int64)), pa.array(b.view(np.int64)), pa.array(np.full(len(a), part, np.int32))],
            ["a", "b", "part"],
        )

    held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)]
    split_key, split_part = None, 0

    def finished(keys, parts, values):
        starts = run_starts(keys, parts)
        sizes = np.diff(np.append(starts, len(keys)))
        # Short runs: compare rows at every distance, all runs at once.
        short = np.repeat(sizes <= 32, sizes)
        slots = keys >> 32
        for gap in range(1, min(32, sizes.max(initial=0))):
            same = (keys[gap:] == keys[:-gap]) & (parts[gap:] == parts[:-gap]) & short[gap:]
            at = np.flatnonzero(same)
            at = at[_linked(values[at] ^ values[at + gap], slots[at], most_bits)]
            if len(at):
                yield rows(values[at].view(np.int64), values[at + gap], -1)
        for run in np.flatnonzero(sizes > 32):
            own = values[starts[run] : starts[run] + sizes[run]]
            for a, b in _forest(own, int(slots[starts[run]]), most_bits):
                yield rows(a.view(np.int64), b, -1)

    for batch in batches:
        new = [batch.column(i).to_numpy() for i in range(3)]
        new[2] = new[2].view(np.uint64)
        keys, parts, values = (np.concatenate(pair) for pair in zip(held, new))
        if not len(keys):
            continue
        if split_key is not None and keys[0] != split_key:
            split_key, split_part = None, 0
        last = run_starts(keys, parts)[-1]
        if split_key is not None and last > 0:  # the split key ends in these rows
            end = np.searchsorted(keys, split_key, side="right")
            yield rows(keys[:end], values[:end], split_part)
            keys, parts, values, last = keys[end:], parts[end:], values[end:], last - end
            split_key, split_part = None, 0
        yield from finished(keys[:last], parts[:last], values[:last])
        keys, parts, values = keys[last:], parts[last:], values[last:]
        while block and len(keys) > block:
            split_key = keys[0]
            yield rows(keys[:block], values[:block], split_part)
            keys, parts, values, split_part = keys[block:], parts[block:], values[block:], split_part + 1
        held = [keys, parts, values]
    if split_key is not None and len(held[0]):
        yield rows(held[0], held[2], split_part)
    else:
        yield from finished(*held)


def links(values: DataFrame, most_bits: int = MOST_BITS, block: int = BLOCK) -> DataFrame:
    """(a, b) links that connect every two distinct fingerprints within ``most_bits``.

    ``values`` has distinct, non-null longs in ``simhash``.  Two values
    within the distance end up in one component, though not every such pair
    is listed.  At most three bits are possible with two halves.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("two halves with one bit left out find distances up to 3")
    ensure_checkpoint_dir(values.sparkSession)

    def together(keyed: DataFrame, at_once: int | None) -> DataFrame:
        return (
            keyed.repartition("key", "block")
            .sortWithinPartitions("key", "block", "simhash")
            .mapInArrow(lambda b: _link_sorted(b, most_bits, at_once), "a long, b long, part int")
        )

    first = together(wildcard_keys(values), block).checkpoint()
    found = first.where("part < 0").select("a", "b")
    # Keys with more than one block of fingerprints: every two blocks meet in a task.
    large = first.where("part >= 0").select(F.col("a").alias("key"), F.col("b").alias("simhash"), "part")
    last = large.groupBy("key").agg(F.max("part").alias("last"))
    pairs = (
        large.join(last, "key")
        .select("key", "simhash", "part", "last", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other"))
        .select(
            "key",
            (F.least("part", "other").cast("long") * (F.col("last") + 1) + F.greatest("part", "other")).alias("block"),
            "simhash",
        )
    )
    return found.unionByName(together(pairs, None).select("a", "b"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``docs`` needs a unique, non-null ``doc_id`` and ``text``; other columns
    are ignored.  ``fingerprint`` is 16 lower-case hex digits.
    ``component_id`` is the smallest doc_id reachable over links of at most
    ``most_bits`` differing bits, the document itself included.  Documents
    without a word, and null texts, share fingerprint zero and so one group.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = fingerprints(docs, shingle_words).checkpoint()
    values = hashed.groupBy("simhash").agg(F.min("doc_id").alias("first_doc"))
    groups = connected_components(links(values.select("simhash"), most_bits))
    placed = values.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "component", F.coalesce("component", "simhash")
    )
    smallest = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = placed.join(smallest, "component").select("simhash", "component_id")
    return hashed.join(named, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
