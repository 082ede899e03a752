"""Removal of word passages that an earlier document, or an earlier place, already has.

A passage of ``WINDOW`` words is looked for by a fixed block inside it.  Every
document is cut into reference blocks of ``BLOCK`` words that do not overlap;
since a window is twice as long, it holds a whole one wherever it starts.

1. Every rolling window of ``BLOCK`` words probes the index of reference
   blocks.  A hit is a probe whose words some other place has too, as a
   reference block in one of the two.
2. Hits are extended to the windows around them.  Each window is compared with
   the earliest place that has its words, and neighbouring windows that repeat
   the same earlier stretch join to one maximal repeat.

Both steps first compare what one task holds, so that a passage found in very
many documents is sent once per task.  What is left travels as packed columns
of hashes and places, dealt by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudflow.llm.batches import blobs, parts, run_starts
from fraudflow.llm.words import rolling, texts_at_once, whole_windows, word_hashes

WINDOW = 20
BLOCK = (WINDOW + 1) // 2
# Words compared within a task before the rest is sent on.
WORDS_AT_ONCE = 600_000
# Bytes of text whose windows are dealt to one group.
GROUP_BYTES = 12 << 20

REPEAT = ["doc_id", "start", "end", "source_id", "source_start"]
REPEATS = ", ".join(f"{name} long" for name in REPEAT)
# A group's rows: packed columns still to compare, or a list of what a task has settled.
GROUPED = f"group long, hashes binary, docs binary, starts binary, settled array<struct<{REPEATS.replace(' long', ':long')}>>"


def pack(values: np.ndarray) -> bytes:
    """Differences between neighbours, lowest bytes of all first, so that sorted columns compress well."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    size = np.dtype(kind).itemsize
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()
    return np.cumsum(steps, dtype=kind)


class Chunk:
    """Words of some documents in order of doc_id, with each word's document and place in it."""

    def __init__(self, pieces: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]):
        ids, counts, words, marked = (np.concatenate(columns) for columns in zip(*pieces))
        order = np.argsort(ids, kind="stable")
        ends = np.cumsum(counts)
        self.counts = counts[order]
        begins = np.cumsum(self.counts) - self.counts
        self.place = np.arange(len(words)) - np.repeat(begins, self.counts)
        taken = np.repeat((ends - counts)[order], self.counts) + self.place
        self.doc, self.words, self.marked = np.repeat(ids[order], self.counts), words[taken], marked[taken]


def _chunks(batches: Iterator[pa.RecordBatch], at_once: int, reach: int = 0) -> Iterator[Chunk]:
    """Chunks of about ``at_once`` words from rows of (doc_id, text) that have a doc_id.

    Where rows go on with lists of hits, words from ``reach`` before a hit's
    start to its end are marked.
    """
    pieces, held = [], 0
    for rows, texts in texts_at_once(batch.filter(batch.column(0).is_valid()) for batch in batches):
        words, counts = word_hashes(texts)
        change = np.zeros(len(words) + 1, np.int32)
        if rows.num_columns > 2:
            begins = np.repeat(np.cumsum(counts) - counts, rows.column(2).value_lengths().fill_null(0))
            last = np.repeat(np.cumsum(counts), rows.column(2).value_lengths().fill_null(0))
            starts, ends = (rows.column(i).flatten().to_numpy() for i in (2, 3))
            np.add.at(change, np.minimum(begins + np.maximum(starts - reach, 0), last), 1)
            np.add.at(change, np.minimum(begins + ends, last), -1)
        pieces.append((rows.column(0).to_numpy(), counts, words, np.cumsum(change[:-1]) > 0))
        held += len(words)
        if held >= at_once:
            yield Chunk(pieces)
            pieces, held = [], 0
    if held:
        yield Chunk(pieces)


def _table(columns: list[np.ndarray]) -> pa.Table:
    return pa.table([pa.array(c, pa.int64()) for c in columns], REPEAT)


def _groups(group: np.ndarray, hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """One packed row for every group."""
    order = np.argsort(group, kind="stable")
    first = run_starts(group[order])
    packed = [[pack(part) for part in np.split(c[order], first)[1:]] for c in (hashes, docs, starts)]
    settled = pa.nulls(len(first), pa.list_(pa.struct([(name, pa.int64()) for name in REPEAT])))
    columns = [pa.array(group[order][first].astype(np.int64)), *(pa.array(c, pa.binary()) for c in packed), settled]
    return pa.record_batch(columns, ["group", "hashes", "docs", "starts", "settled"])


def _settled(group: int, columns: list[np.ndarray]) -> pa.RecordBatch:
    """A row of repeats that need no further comparison."""
    repeats = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], REPEAT)
    rows = pa.ListArray.from_arrays(pa.array([0, len(repeats)], pa.int32()), repeats)
    empty = pa.nulls(1, pa.binary())
    return pa.record_batch([pa.array([group]), empty, empty, empty, rows], ["group", "hashes", "docs", "starts", "settled"])


def _rows_of(table: pa.Table, kind: type, place: type) -> tuple[list[np.ndarray], pa.Table]:
    """A group's columns still to compare (hash, document, start) and its settled repeats."""
    packed = [table.column(i).drop_null().to_pylist() for i in (1, 2, 3)]
    columns = [np.concatenate([unpack(c, k) for c in cells] or [np.empty(0, k)]) for cells, k in zip(packed, (kind, np.int64, place))]
    settled = [chunk.flatten().flatten() for chunk in table.column(4).chunks]
    return columns, pa.concat_tables([_table([]) if not settled else pa.table(c, REPEAT) for c in settled] or [_table([[]] * 5)])


def _probes(batches: Iterator[pa.RecordBatch], block: int, groups: int, at_once: int) -> Iterator[pa.RecordBatch]:
    """Every different block of a chunk once, and hits among the chunk's own documents."""
    for chunk in _chunks(batches, at_once):
        at = np.flatnonzero(whole_windows(chunk.counts, block))
        hashes = rolling(chunk.words, block)[at]
        values, first, which, many = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        reference = np.zeros(len(values), bool)
        reference[which[chunk.place[at] % block == 0]] = True
        # Blocks found twice here are hits already.
        twice = at[many[which] > 1]
        begin = run_starts(chunk.doc[twice], twice - np.arange(len(twice)))
        if len(begin):
            last = twice[np.append(begin[1:], len(twice)) - 1]
            begin = twice[begin]
            none = np.full(len(begin), -1)
            hits = [chunk.doc[begin], chunk.place[begin], chunk.place[last] + 1, none, none]
            yield _settled(int(values[0] % np.uint64(groups)), hits)
        order = np.argsort(first)
        values, sent = values[order], at[first[order]]
        # 31 bits tell blocks of a group apart, the lowest says whether one is a reference block.
        codes = (values >> np.uint64(33) << np.uint64(1)).astype(np.uint32) | reference[order]
        yield _groups(values % np.uint64(groups), codes, chunk.doc[sent], chunk.place[sent].astype(np.int32))


def _hits(table: pa.Table) -> pa.Table:
    """Hits of a group: blocks that two tasks have, one of them as a reference block."""
    (codes, docs, starts), settled = _rows_of(table, np.uint32, np.int32)
    order = np.argsort(codes)  # reference places come last among those of one block
    content = codes[order] >> 1
    first = run_starts(content)
    size = np.diff(np.append(first, len(content)))
    hit = order[np.repeat((size > 1) & (codes[order][first + size - 1] & 1 == 1), size)]
    none = np.full(len(hit), -1)
    return pa.concat_tables([settled, _table([docs[hit], starts[hit], starts[hit] + 1, none, none])])


def _joined(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Repeated windows (document, start, source document, source start) in order, joined to stretches."""
    docs, starts, sources, places = columns
    order = np.lexsort((starts, docs))
    docs, starts, sources, places = (c[order] for c in columns)
    steps = np.arange(len(docs))
    first = run_starts(docs, starts - steps, sources, places - steps)
    last = np.append(first[1:], len(docs)) - 1
    return [docs[first], starts[first], starts[last] + 1 if len(first) else starts, sources[first], places[first]]


def _extended(
    batches: Iterator[pa.RecordBatch], window: int, block: int, groups: int, at_once: int
) -> Iterator[pa.RecordBatch]:
    """Windows around hits: each chunk's earliest place of every different one, and the chunk's own repeats.

    Windows that share their smallest block go to one group, so most
    neighbours stay together and come back as one stretch.
    """
    for chunk in _chunks(batches, at_once, window - block):
        near = np.flatnonzero(whole_windows(chunk.counts, window) & chunk.marked[: max(len(chunk.words) - window + 1, 0)])
        if not len(near):
            continue
        values, first, which = np.unique(rolling(chunk.words, window)[near], return_index=True, return_inverse=True)
        source = near[first[which]]
        # Rows repeated in the input are one place, not a repeat of each other.
        later = (chunk.doc[near] != chunk.doc[source]) | (chunk.place[near] != chunk.place[source])
        own = [c[rows] for rows in (near[later], source[later]) for c in (chunk.doc, chunk.place)]
        if len(own[0]):
            yield _settled(int(values[0] % np.uint64(groups)), _joined(own))
        smallest = rolling(chunk.words, block)
        smallest = np.lib.stride_tricks.sliding_window_view(smallest, window - block + 1).min(axis=1)
        order = np.argsort(first)
        sent = near[first[order]]
        yield _groups(smallest[sent] % np.uint64(groups), values[order], chunk.doc[sent], chunk.place[sent])


def _repeats(table: pa.Table) -> pa.Table:
    """Repeats of a group, each with the earliest place that has the same words."""
    (hashes, docs, starts), settled = _rows_of(table, np.uint64, np.int64)
    order = np.lexsort((starts, docs, hashes))
    hashes, docs, starts = hashes[order], docs[order], starts[order]
    first = run_starts(hashes)
    source = np.repeat(first, np.diff(np.append(first, len(hashes))))
    later = (docs != docs[source]) | (starts != starts[source])
    return pa.concat_tables([settled, _table(_joined([c[rows] for rows in (later, source[later]) for c in (docs, starts)]))])


def _lists(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each document's rows as one list per column, all in the same order."""
    found = rows.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("found"))
    return found.select("doc_id", *[F.col(f"found.{c}").alias(f"{c}s") for c in columns])


def earlier_repeats(docs: DataFrame, window: int = WINDOW, at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """(doc_id, start, end, source_id, source_start): maximal stretches of words that an earlier place has too.

    ``start`` and ``end`` number the words whose windows of ``window`` words
    repeat; the last window starts at ``end - 1``.  ``source_id`` and
    ``source_start`` name the earliest place of the first of them, by doc_id
    and then position, and the stretch follows that place word by word.
    """
    block = (window + 1) // 2
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    hits = (
        source.mapInArrow(lambda batches: _probes(batches, block, groups, at_once), GROUPED)
        .groupBy("group")
        .applyInArrow(_hits, REPEATS)
    )
    found = (
        source.join(_lists(hits, ["start", "end"]), "doc_id", "left")
        .mapInArrow(lambda batches: _extended(batches, window, block, groups, at_once), GROUPED)
        .groupBy("group")
        .applyInArrow(_repeats, REPEATS)
    )
    # Stretches end where their windows were dealt to another group; join those that go on.
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    goes_on = (
        (F.lag("end").over(in_order) == F.col("start"))
        & (F.lag("source_id").over(in_order) == F.col("source_id"))
        & (F.lag(F.col("source_start") - F.col("start")).over(in_order) == F.col("source_start") - F.col("start"))
    )
    return (
        found.repartition("doc_id")
        .distinct()
        .withColumn("part", F.when(goes_on, 0).otherwise(1))
        .withColumn("part", F.sum("part").over(in_order))
        .groupBy("doc_id", "part")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min(F.struct("start", "source_id", "source_start")).alias("first"))
        .select("doc_id", "start", "end", "first.source_id", "first.source_start")
    )


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        kept, sizes, removed = [], [], []
        for text, starts, ends in zip(blobs(batch.column(1)), *(batch.column(i).to_pylist() for i in (2, 3))):
            words = text.split()
            sizes.append(len(words))
            if starts:
                gone = np.zeros(len(words), bool)
                for start, end in zip(starts, ends):
                    gone[start : end + window - 1] = True
                words = [word for word, out in zip(words, gone.tolist()) if not out]
            removed.append(sizes[-1] - len(words))
            kept.append(b" ".join(words).decode())
        columns = [batch.column(0), pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.record_batch(columns, ["doc_id", "kept", "n_words", "n_removed"])


def remove_earlier_passages(docs: DataFrame, window: int = WINDOW, at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """(doc_id, kept, n_words, n_removed) for every document.

    A word goes if it lies in ``window`` words in a row that also start
    earlier: in a document with a smaller ``doc_id``, or before in the same
    one.  ``kept`` is the other words, joined by one space.  The first copy of
    a passage therefore stays whole.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text has no words.  A row without a doc_id is not compared and keeps all
    its words.  Repeated rows count as one document and get the same result.
    Where rows share an id but not a text, each loses the places found in any.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return source.join(_lists(earlier_repeats(docs, window, at_once), ["start", "end"]), "doc_id", "left").mapInArrow(
        lambda batches: _cut(batches, window), "doc_id long, kept string, n_words long, n_removed long"
    )
