"""Periodic runs of words, found while a text is read word by word.

A run is a longest stretch of words that repeats with some period for at least
twice that period: ``a b a b a`` has period 2.  Every run begins with a square,
the same words twice in a row, so the search is for squares as they complete.

The text is cut into blocks of every power of two.  Once a block is complete, a
catcher waits for it to come again at a distance of about two to four times its
length; any square of that period has such a block in its first half.  When the
last words read equal a caught block, their common suffix with the words one
period earlier is followed word by word.  Once it is as long as the period, a
square is complete; squares of one period that follow each other are one run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fraudflow.llm.words import rolling, texts_at_once, whole_windows, word_hashes

SHORTEST = 12


class SquareCatcher:
    """Collects the runs of a sequence of words that are appended one at a time."""

    def __init__(self, shortest: int = SHORTEST):
        self.shortest = shortest
        self.words: list[int] = []
        self.runs: list[tuple[int, int, int]] = []
        # Repeats that the last word continued: where each began, by period.
        self.open: dict[int, int] = {}
        # For each block length: the block that the words up to a place equal, and where blocks ended.
        self.named: list[dict[int, int]] = []
        self.blocks: list[dict[tuple[int, int], int]] = []
        self.ends: list[defaultdict[int, list[int]]] = []

    def append(self, word: int) -> None:
        words, at = self.words, len(self.words)
        words.append(word)
        if self.open:
            self._close([period for period in self.open if words[at - period] != word])
        for period in (1, 2):
            if at >= period and words[at - period] == word and period not in self.open:
                self._follow(period, 1)
        # Blocks of two words and more; their halves are blocks that are named already.
        name, level, size = word, 0, 2
        while size <= at + 1:
            before = words[at - 1] if level == 0 else self.named[level - 1].get(at - size // 2)
            if before is None:
                break
            if level == len(self.named):
                self.named.append({})
                self.blocks.append({})
                self.ends.append(defaultdict(list))
            complete = (at + 1) % size == 0
            block = self.blocks[level].get((before, name))
            if block is None:
                if not complete:
                    break
                block = self.blocks[level][before, name] = len(self.blocks[level])
            self.named[level][at] = name = block
            ends = self.ends[level][block]
            if ends:
                self._catch(ends, at, size)
            if complete:
                ends.append(at)
            level, size = level + 1, 2 * size

    def _catch(self, ends: list[int], at: int, size: int) -> None:
        """Follows the repeats that a block's return at ``at`` shows."""
        # In a run much longer than the block, it comes again at multiples of the run's period only.
        if any(period <= size and begin <= at + 1 - 5 * size for period, begin in self.open.items()):
            return
        for end in reversed(ends):
            period = at - end
            if period > 4 * size - 2:
                break
            if period >= 2 * size - 1 and period not in self.open:
                self._follow(period, size)

    def _follow(self, period: int, known: int) -> None:
        """Begins to follow a period whose last ``known`` words are repeated, unless a run explains it."""
        words, i = self.words, len(self.words) - known
        for shorter, begin in self.open.items():
            if period % shorter == 0 and begin <= i - period:
                return
        while i > period and words[i - 1] == words[i - 1 - period]:
            i -= 1
        self.open[period] = i - period

    def _close(self, periods: list[int]) -> None:
        """Ends repeats before the last word; those with a square are runs."""
        end = len(self.words) - 1
        smallest: dict[int, int] = {}
        for period in periods:
            begin = self.open.pop(period)
            if end - begin >= max(self.shortest, 2 * period):
                smallest[begin] = min(period, smallest.get(begin, period))
        self.runs.extend((begin, end - begin, period) for begin, period in smallest.items())

    def finish(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of every run, by start and then period."""
        self.words.append(-1)
        self._close(list(self.open))
        self.words.pop()
        return sorted(self.runs)


def repeating_stretches(words: np.ndarray, counts: np.ndarray, shortest: int) -> Iterator[tuple[int, int, int]]:
    """(text number, start, end) of stretches that can hold runs, from the words of many texts.

    A run of ``shortest`` words or more repeats its first half of them, or
    more, within the text; so do all word groups of that size inside it.
    Elsewhere there is nothing to catch.
    """
    size = (shortest + 1) // 2
    at = np.flatnonzero(whole_windows(counts, size))
    if not len(at):
        return
    text = np.repeat(np.arange(len(counts)), counts)
    begins = np.cumsum(counts) - counts
    own = rolling(words, size)[at] + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, which, many = np.unique(own, return_inverse=True, return_counts=True)
    at = at[many[which] > 1]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > size) | (text[at[1:]] != text[at[:-1]])
    first = np.flatnonzero(new)
    for start, last in zip(at[first].tolist(), at[np.append(first[1:], len(at)) - 1].tolist() if len(at) else []):
        if last + size - start >= shortest:
            yield int(text[start]), start - int(begins[text[start]]), last + size - int(begins[text[start]])


def runs_of(texts: list[bytes], shortest: int = SHORTEST) -> tuple[list[list[tuple[int, int, int]]], np.ndarray]:
    """(start, length, period) of every run of each text, and the texts' numbers of words."""
    words, counts = word_hashes(texts)
    begins = np.cumsum(counts) - counts
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for text, start, end in repeating_stretches(words, counts, shortest):
        catcher = SquareCatcher(shortest)
        for word in words[begins[text] + start : begins[text] + end].tolist():
            catcher.append(word)
        found[text].extend((start + begin, length, period) for begin, length, period in catcher.finish())
    return found, counts


def collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text joined by one space, each run cut to its first period."""
    words = text.split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _with_runs(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    for rows, texts in texts_at_once(batches):
        found, counts = runs_of(texts, shortest)
        ends = np.cumsum([0, *map(len, found)])
        flat = np.array([run for runs in found for run in runs], np.int64).reshape(-1, 3)
        runs = pa.StructArray.from_arrays([pa.array(column) for column in flat.T], fields=list(RUN))
        left = [collapsed(text, own).decode() for text, own in zip(texts, found)]
        yield pa.record_batch(
            [rows.column(0), pa.array(counts), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(left, pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"],
        )


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``docs``.

    ``runs`` lists the periodic runs of ``shortest`` words or more, by start
    and then period: the number of the first word, the length in words and the
    smallest period.  ``collapsed`` is the text's words joined by one space
    without those that lie behind the first period of a run.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each
    row is judged by itself, so ids may be null or repeat.  A null or empty
    text has no words, no runs and an empty result.
    """
    source = docs.select("doc_id", docs["text"].cast("binary").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        lambda batches: _with_runs(batches, shortest),
        f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string",
    )
