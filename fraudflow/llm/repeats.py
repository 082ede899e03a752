"""Exact removal of long passages that occur more than once.

Every 200-byte window that starts anywhere else too is removed, over all
documents.  Windows are never shipped: each is represented by its anchor, the
48-byte string in it with the smallest hash, so equal windows have equal
anchors.  Neighbouring windows with one anchor form a stretch.

1. Equal stretches are settled by their hashes, within a task and then across
   the corpus.
2. Different stretches that share an anchor are fetched as text.  Their
   enhanced suffix array (suffixes in order, with common prefix lengths) is
   scanned with a stack: each interval of suffixes with a common prefix of 200
   bytes or more, preceded by different bytes, is a maximal repeat, and all of
   its occurrences are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudflow.llm.batches import blobs, parts, run_starts
from fraudflow.session import ensure_checkpoint_dir

LENGTH = 200
ANCHOR = 48
# Bytes hashed at once; a longer text is hashed in overlapping pieces.
PIECE = 1 << 20
# Bytes of stretches under one anchor that one suffix array covers.
SORTED_AT_ONCE = 2 << 20

_random = np.random.default_rng(20)
_BYTE = _random.integers(0, 2**64, 256, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < size:
        base = 0xD1342543DE82EF95
        for name, factor in (("up", base), ("down", pow(base, -1, 2**64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class Hashes:
    """64-bit hashes of any stretch of a byte array, each in constant time."""

    def __init__(self, text: np.ndarray):
        up, self.down = _power_tables(max(len(text) + 1, 2 * PIECE))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTE[text] * up[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.down[start]
        mixed ^= mixed >> np.uint64(32)
        return mixed * _MIX


def _pieces(ids: list[int], texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of (document, offset, bytes) of about ``PIECE`` bytes that hold every window once."""
    held, size = [], 0
    for doc, text in zip(ids, texts):
        for offset in range(0, len(text) - length + 1, PIECE):
            part = text[offset : offset + PIECE + length - 1]
            if held and size + len(part) > PIECE:
                yield held
                held, size = [], 0
            held.append((doc, offset, part))
            size += len(part)
    if held:
        yield held


def stretches(pieces: list[tuple[int, int, bytes]], length: int, anchor: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one anchor: its hash, the run's hash, document, start and end."""
    text = np.frombuffer(b"".join(part for *_, part in pieces), np.uint8)
    sizes = np.array([len(part) for *_, part in pieces])
    ends = np.cumsum(sizes)
    hashes = Hashes(text)
    at = np.arange(len(text) - anchor + 1)
    grams = hashes.of(at, at + anchor)
    # The position in the low bits makes the first of equal hashes the smallest.
    bits = np.uint64(22)
    lowest = (grams >> bits << bits) | at.astype(np.uint64)
    wide, width = length - anchor + 1, 1
    while 2 * width <= wide:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if wide > width:
        lowest = np.minimum(lowest[: width - wide], lowest[wide - width :])
    chosen = (lowest & np.uint64((1 << 22) - 1)).astype(np.int64)
    inside = np.ones(len(chosen), bool)
    for end in ends[:-1]:
        inside[max(end - length + 1, 0) : end] = False
    windows = np.flatnonzero(inside)
    new = np.ones(len(windows), bool)
    new[1:] = (chosen[windows[1:]] != chosen[windows[:-1]]) | (np.diff(windows) > 1)
    first = np.flatnonzero(new)
    start, end = windows[first], windows[np.append(first[1:], len(windows)) - 1] + length
    place = chosen[start]
    whole = (hashes.of(start, end) ^ (place - start).astype(np.uint64)) * _MIX
    piece = np.searchsorted(ends, start, side="right")
    shift = np.array([offset for _, offset, _ in pieces]) - (ends - sizes)
    return {
        "anchor": grams[place].view(np.int64),
        "stretch": whole.view(np.int64),
        "doc_id": np.array([doc for doc, *_ in pieces], np.int64)[piece],
        "start": start + shift[piece],
        "end": end + shift[piece],
    }


ROWS = "anchor long, stretch long, doc_id long, start long, end long, repeated boolean"


def _rows(found: dict[str, np.ndarray], keep: np.ndarray, repeated: bool) -> pa.RecordBatch:
    columns = [pa.array(found[name][keep]) for name in ("anchor", "stretch", "doc_id", "start", "end")]
    columns.append(pa.array(np.full(len(columns[0]), repeated)))
    return pa.record_batch(columns, ["anchor", "stretch", "doc_id", "start", "end", "repeated"])


def _joined(found: dict[str, np.ndarray], keep: np.ndarray) -> pa.RecordBatch:
    """Repeated stretches of a task, those that follow one another joined to one row."""
    own = {name: values[keep] for name, values in found.items()}
    new = np.ones(len(own["start"]), bool)
    new[1:] = (own["doc_id"][1:] != own["doc_id"][:-1]) | (own["start"][1:] > own["end"][:-1])
    first = np.flatnonzero(new)
    own = {name: values[first] for name, values in own.items()} | {
        "end": own["end"][np.append(first[1:], len(new)) - 1] if len(new) else own["end"]
    }
    own["anchor"] = (own["doc_id"].view(np.uint64) * _MIX).view(np.int64)  # spreads them over tasks
    return _rows(own, np.arange(len(first)), True)


def _anchored(batches: Iterator[pa.RecordBatch], length: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """Stretches of each text.  Equal ones in a task are settled here and sent once."""
    for batch in parts(batches):
        for pieces in _pieces(batch.column(0).to_pylist(), blobs(batch.column(1)), length):
            found = stretches(pieces, length, anchor)
            _, first, which, many = np.unique(
                found["stretch"], return_index=True, return_inverse=True, return_counts=True
            )
            yield _rows(found, first, False)
            yield _joined(found, np.flatnonzero(many[which] > 1))


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor and stretch: repeated stretches, and those to compare as text.

    Rows with ``repeated`` set pass.  Of the others, equal stretches are
    repeated; where an anchor has different stretches, one row of each is
    returned with ``repeated`` unset.  Holds one batch and two rows.
    """
    names = ["anchor", "stretch", "doc_id", "start", "end"]
    before = first = held = None  # last settled row, first row of its anchor, row not settled yet
    compared = False  # whether that first row was returned for comparison

    def settle(rows: dict[str, np.ndarray], ready: int) -> Iterator[pa.RecordBatch]:
        nonlocal before, first, compared
        anchor, stretch = rows["anchor"], rows["stretch"]
        follows = np.append(before is not None and before[0] == anchor[0], anchor[1:] == anchor[:-1])
        same = np.append(before is not None and before[1] == stretch[0], stretch[1:] == stretch[:-1]) & follows
        twice = same | np.append(same[1:], False)
        yield _rows(rows, np.flatnonzero(twice[:ready]), True)
        other = np.flatnonzero((follows & ~same)[:ready])  # starts a further stretch of its anchor
        starts = np.flatnonzero(~follows[:ready])
        group = np.searchsorted(starts, other, side="right") - 1
        yield _rows(rows, np.union1d(other, starts[np.unique(group[group >= 0])]), False)
        if (group < 0).any() and not compared:
            yield _rows({n: np.array([v]) for n, v in zip(names, first)}, np.array([0]), False)
            compared = True
        if ready:
            before = tuple(rows[n][ready - 1] for n in names)
            if len(starts):
                first = tuple(rows[n][starts[-1]] for n in names)
                compared = bool((group == len(starts) - 1).any())

    for batch in batches:
        passed = batch.column(5).to_numpy(zero_copy_only=False)
        if passed.any():
            yield batch.filter(pa.array(passed))
        rows = {n: batch.column(i).to_numpy()[~passed] for i, n in enumerate(names)}
        if held is not None:
            rows = {n: np.append(held[n], rows[n]) for n in names}
        if len(rows["anchor"]):
            yield from settle(rows, len(rows["anchor"]) - 1)
            held = {n: rows[n][-1:] for n in names}
    if held is not None:
        yield from settle(held, 1)


def suffix_array(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes at ``starts`` in order of their first ``depth`` bytes or more, with common prefix lengths.

    Sorts by 8 bytes and doubles that length by pairing ranks.  The second
    array holds each suffix's common prefix with the one before it.
    """
    n = len(text)
    rank = np.zeros(n + 8, np.uint64)
    rank[:n] = text
    for width in (1, 2, 4):
        rank[:-width] = (rank[:-width] << np.uint64(8 * width)) | rank[width:]
    words, width, ranks = rank[:n], 8, []
    _, rank = np.unique(words, return_inverse=True)
    while True:
        ranks.append((width, np.append(rank, np.full(2 * depth + 8, -1))))
        if width >= depth:
            break
        _, rank = np.unique(rank * (n + 1) + ranks[-1][1][width : width + n] + 1, return_inverse=True)
        width *= 2
    order = starts[np.argsort(rank[starts], kind="stable")]
    common = np.zeros(len(order), np.int64)
    for width, rank in reversed(ranks):
        common[1:] += width * (rank[order[1:] + common[1:]] == rank[order[:-1] + common[1:]])
    # Under eight bytes are left; the callers' texts differ there in a separator or a byte.
    for _ in range(7):
        at = np.flatnonzero((order + common < n) & (np.append(n, order[:-1]) + common < n))
        at = at[text[order[at] + common[at]] == text[order[at - 1] + common[at]]]
        common[at] += 1
    return order, common


def maximal_repeats(common: np.ndarray, left: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(first, last, length) of each maximal repeat: a range of the suffix array with a common prefix.

    ``common`` holds common prefix lengths with the suffix before, and
    ``left`` the byte before each suffix, or -1 where it has none.  A stack
    of open intervals is scanned once.  An interval whose suffixes all follow
    the same byte is part of a longer repeat and is left out.
    """
    stack: list[list[int]] = [[0, 0, -2]]
    lengths = common.tolist()[1:] + [0]
    for i, (length, before) in enumerate(zip(lengths, left.tolist())):
        first = i
        while stack[-1][0] > length:
            depth, first, known = stack.pop()
            before = known if known == before else -1
            if before == -1 and depth >= least:
                yield first, i, depth
        if stack[-1][0] == length:
            if stack[-1][2] != before:
                stack[-1][2] = -1
        else:
            stack.append([length, first, before])


def repeats_among(texts: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start, length) of every occurrence of a string of ``least`` bytes or more that repeats.

    The texts must be free of the byte 0xFF, as UTF-8 is.
    """
    marks = [b"\xff" + i.to_bytes(4, "big").replace(b"\xff", b"\xfe\xfe") for i in range(len(texts))]
    sizes = np.array([len(t) + len(m) for t, m in zip(texts, marks)])
    begin = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(part for pair in zip(texts, marks) for part in pair), np.uint8)
    owner = np.repeat(np.arange(len(texts)), sizes)
    ends = begin + [len(t) for t in texts]
    room = ends[owner] - np.arange(len(text))
    starts = np.flatnonzero(room >= least)
    if len(starts) < 2:
        return (np.empty(0, np.int64),) * 3
    order, common = suffix_array(text, starts, max(map(len, texts)))
    common[1:] = np.minimum(common[1:], np.minimum(room[order[1:]], room[order[:-1]]))
    left = np.where(order == begin[owner[order]], -1, text[order - 1].astype(np.int64))
    # Scan only outermost intervals that some two different bytes precede.
    outer = np.flatnonzero(common < least)
    lowest, highest = np.minimum.reduceat(left, outer), np.maximum.reduceat(left, outer)
    size = np.diff(np.append(outer, len(order)))
    chosen = np.repeat((size > 1) & ((lowest != highest) | (lowest == -1)), size)
    order, left = order[chosen], left[chosen]
    common = np.where(common < least, 0, common)[chosen]
    covered = np.zeros(len(order), np.int64)
    for first, last, length in maximal_repeats(common, left, least):
        np.maximum(covered[first : last + 1], length, out=covered[first : last + 1])
    found = np.flatnonzero(covered)
    return owner[order[found]], order[found] - begin[owner[order[found]]], covered[found]


SPANS = "doc_id long, start long, end long, window long"


def _compared(batches: Iterator[pa.RecordBatch], length: int, at_once: int) -> Iterator[pa.RecordBatch]:
    """Repeats among the texts of stretches, from rows sorted by anchor.

    Returns spans.  An anchor with more text than ``at_once`` is compared in
    parts; then each part's different windows come back as well, with their
    hash in ``window``, to be matched with the other parts' windows.
    """
    rows: list[tuple[int, int, int, bytes]] = []
    size = group = group_size = 0  # where the last anchor's rows begin, and their bytes
    large = None

    def spans(doc, start, end, window):
        kinds = [pa.array(a, pa.int64()) for a in (doc, start, end)]
        return pa.record_batch([*kinds, pa.array(window, pa.int64())], ["doc_id", "start", "end", "window"])

    def compare(part, in_parts):
        texts = [row[3] for row in part]
        if len(texts) > 1:
            which, at, span = repeats_among(texts, length)
            if len(which):
                docs, begins = (np.array([row[i] for row in part], np.int64) for i in (1, 2))
                yield spans(docs[which], begins[which] + at, begins[which] + at + span, [None] * len(which))
        if in_parts:
            pieces = [(i, 0, text) for i, text in enumerate(texts)]
            hashes = Hashes(np.frombuffer(b"".join(texts), np.uint8))
            ends = np.cumsum([len(t) for t in texts])
            at = np.concatenate([np.arange(e - len(t), e - length + 1) for e, (*_, t) in zip(ends, pieces)])
            window, first = np.unique(hashes.of(at, at + length), return_index=True)
            at = at[first]
            row = np.searchsorted(ends, at, side="right")
            begin = np.array([r[2] for r in part])[row] + at - (ends - [len(t) for t in texts])[row]
            yield spans(np.array([r[1] for r in part])[row], begin, begin + length, window.view(np.int64))

    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if rows and row[0] != rows[-1][0]:
                if large is not None:
                    yield from compare(rows, True)
                    rows, size, large = [], 0, None
                group, group_size = len(rows), 0
            if size + len(row[3]) > at_once and rows:
                if group:
                    yield from compare(rows[:group], False)
                    rows, size, group = rows[group:], group_size, 0
                elif row[0] == rows[-1][0]:
                    large = row[0]
                    yield from compare(rows, True)
                    rows, size, group_size = [], 0, 0
                else:
                    yield from compare(rows, False)
                    rows, size = [], 0
            rows.append(row)
            size += len(row[3])
            group_size += len(row[3])
    if rows:
        yield from compare(rows, large is not None)


def repeated_spans(
    docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, at_once: int = SORTED_AT_ONCE
) -> DataFrame:
    """(doc_id, start, end) byte spans that together hold every repeated ``length``-byte window.

    Spans may overlap or touch.  Every byte in one belongs to a string of
    ``length`` bytes that also starts at another place of the corpus.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    settled = (
        source.mapInArrow(lambda batches: _anchored(batches, length, anchor), ROWS)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "stretch", "doc_id", "start")
        .mapInArrow(_settled, ROWS)
        .checkpoint()
    )
    open_rows = settled.where(~F.col("repeated")).select("anchor", "doc_id", "start", "end")
    compared = (
        source.join(open_rows, "doc_id")
        .select("anchor", "doc_id", "start", F.expr("substring(text, int(start + 1), int(end - start))").alias("part"))
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(lambda batches: _compared(batches, length, at_once), SPANS)
        .checkpoint()
    )
    windows = compared.where("window is not null")
    shared = windows.groupBy("window").count().where("count > 1").select("window")
    spans = [
        settled.where("repeated").select("doc_id", "start", "end"),
        compared.where("window is null").select("doc_id", "start", "end"),
        windows.join(shared, "window").select("doc_id", "start", "end"),
    ]
    return spans[0].unionByName(spans[1]).unionByName(spans[2])


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """What is left of a text without some spans, the bytes removed and the runs they form."""
    kept, at, removed, runs, reached = [], 0, 0, 0, -1
    for start, end in sorted(spans):
        if start > reached:
            runs += 1
            kept.append(text[at:start])
            removed, reached, at = removed + end - start, end, end
        elif end > reached:
            removed, reached, at = removed + end - reached, end, end
    return b"".join([*kept, text[at:]]), removed, runs


def _cut(batches: Iterator[pa.RecordBatch], as_text: bool) -> Iterator[pa.RecordBatch]:
    kind = pa.string() if as_text else pa.binary()
    for batch in parts(batches):
        texts = blobs(batch.column(1))
        starts, ends = (batch.column(i).to_pylist() for i in (2, 3))
        rows = [without_spans(t, list(zip(s or (), e or ()))) for t, s, e in zip(texts, starts, ends)]
        numbers = [map(len, texts), (row[1] for row in rows), (row[2] for row in rows)]
        yield pa.record_batch(
            [
                batch.column(0),
                pa.array([row[0].decode(errors="ignore") if as_text else row[0] for row in rows], kind),
                *(pa.array(list(n), pa.int64()) for n in numbers),
                *batch.columns[4:],
            ],
            ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", *batch.schema.names[4:]],
        )


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, carry: tuple[str, ...] = (), as_text: bool = False
) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every document, and the columns in ``carry``.

    ``docs`` needs a unique ``doc_id`` and ``text``; columns not in ``carry``
    are ignored and a null text counts as empty.  A row without a doc_id is not
    compared and stays whole.  ``kept`` is what is
    left of the UTF-8 bytes once every byte covered by a repeated
    ``length``-byte string is gone, all occurrences included.  Matches never
    cross documents.  ``n_spans`` counts the maximal removed runs.  With
    ``as_text`` it is a string, and a character that lost some of its bytes is
    left out of it.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), *carry)
    more = "".join(f", `{name}` {source.schema[name].dataType.simpleString()}" for name in carry)
    return (
        source.join(spans, "doc_id", "left")
        .select("doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"), *carry)
        .mapInArrow(
            lambda batches: _cut(batches, as_text),
            f"doc_id long, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long{more}",
        )
    )
