"""Document fingerprints as Merkle trees over sections, paragraphs and phrases.

Blank lines part a text into sections, line ends a section into paragraphs,
and a paragraph into phrases of up to four words.  Every node's digest is
made from its children's, so equal roots mean equal texts, and where two trees
differ, the differing branches show which phrases were edited.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHRASE = 4
# Documents that are worked on together, and how many groups there are at most.
GROUP = 4_000
MOST_GROUPS = 100_000
DIGITS = 6  # of a phrase's digest


def phrases(paragraph: bytes) -> list[bytes]:
    """Pieces of a paragraph that only depend on what stands before their end.

    The first pieces have 1, 1 and 2 words and the others 4, so a short
    paragraph has several, and a change leaves all earlier pieces as they are.
    """
    words = paragraph.split(b" ")
    cuts = [0, 1, 2, *range(PHRASE, len(words), PHRASE)]
    return [b" ".join(words[a:b]) for a, b in zip(cuts, [*cuts[1:], len(words)]) if a < len(words)]


def fingerprint(text: str) -> str:
    """The tree as text: the root's 16 hex digits, then ``/`` before a section, ``.`` between
    paragraphs, and each paragraph's phrase digests of 6 digits."""
    digest = xxhash.xxh3_64_hexdigest
    tree, sections = [], []
    for section in text.encode().split(b"\n\n"):
        leaves = [[digest(p) for p in phrases(paragraph)] for paragraph in section.split(b"\n")]
        sections.append(digest("".join(digest("".join(own)) for own in leaves)))
        tree.append(".".join("".join(leaf[:DIGITS] for leaf in own) for own in leaves))
    return "/".join([digest("".join(sections)), *tree])


def _phrase_words(paragraph: str) -> Counter:
    """Words under each different phrase digest of a paragraph; a last, shorter phrase counts as a whole one."""
    found: Counter = Counter()
    for i, at in enumerate(range(0, len(paragraph), DIGITS)):
        found[paragraph[at : at + DIGITS]] += (1, 1, 2)[i] if i < 3 else PHRASE
    return found


def _words(branch: str) -> int:
    """Words below a branch, from its number of phrases."""
    sizes = [len(own) // DIGITS for own in branch.replace("/", ".").split(".")]
    return sum(PHRASE * (n - 2) if n > 2 else n for n in sizes)


def _agreeing(one: str, other: str, marks: str = "/.") -> int:
    """Words in the branches that two subtrees share.

    Branches with equal digests agree as a whole.  The others are paired in
    order and compared one level further down, until only phrases are left.
    """
    if one == other:
        return _words(one)
    if not marks:
        return (_phrase_words(one) & _phrase_words(other)).total()
    branches = [tree.split(marks[0]) for tree in (one, other)]
    shared = Counter(branches[0]) & Counter(branches[1])
    words = sum(_words(branch) * n for branch, n in shared.items())
    rest = []
    for own in branches:
        taken = shared.copy()
        rest.append([])
        for branch in own:
            if taken[branch]:
                taken[branch] -= 1
            else:
                rest[-1].append(branch)
    return words + sum(_agreeing(a, b, marks[1:]) for a, b in zip(*rest))


def likeness(one: str, other: str) -> float:
    """Share of two texts' words that lie in agreeing branches of their trees; 1 for equal texts."""
    if one[:16] == other[:16]:
        return 1.0
    trees = one[17:], other[17:]
    return min(2 * _agreeing(*trees) / max(sum(map(_words, trees)), 1), 1.0)


def differing_paragraphs(one: str, other: str) -> list[tuple[int, int]]:
    """(section, paragraph) numbers in ``one`` where the tree of ``other`` has another branch."""
    if one[:16] == other[:16]:
        return []
    trees = [[section.split(".") for section in tree.split("/")[1:]] for tree in (one, other)]
    found = []
    for s, section in enumerate(trees[0]):
        twin = trees[1][s] if s < len(trees[1]) else []
        if section != twin:
            found += [(s, p) for p, own in enumerate(section) if p >= len(twin) or own != twin[p]]
    return found


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every whole text; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [fingerprint(text or "") for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(trees, pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint string")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document against its edited text and its successor, from rows in order."""
    names = (
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )
    kinds = (pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2)
    before = None
    for batch in batches:
        rows = []
        for group, last, doc, text in zip(*(column.to_pylist() for column in batch.columns)):
            text = text or ""
            tree = fingerprint(text)
            if before and before[0] == group:
                _, own_id, own, own_tree = before
                half = len(own) // 2
                edited = own[: len(own) - half] + text[:half]
                edited_tree = fingerprint(edited)
                rows.append((
                    own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(), own_tree, edited_tree,
                    likeness(own_tree, edited_tree), likeness(own_tree, tree),
                ))
            before = None if last else (group, doc, text, tree)
        yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], list(names))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell a half-rewritten text from an unrelated one.

    For every document the second half is replaced by the start of the next
    document's text, in order of ``doc_id``; the last one is followed by the
    first.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited and
    to the next text).  ``docs`` needs a long ``doc_id`` and ``text``; other
    columns are ignored and a null text counts as empty.  Documents without an
    id come first, and those that share one follow each other by text.

    Documents are dealt into groups of neighbours that begin at ids picked by
    hash.  The document that begins a group also ends the one before, so no
    task needs more than the rows it reads in order.
    """
    ids = docs.select(F.col("doc_id").cast("long"))
    total, named, lowest = ids.agg(F.count(F.lit(1)), F.count("doc_id"), F.min("doc_id")).first()
    before_all = np.iinfo(np.int64).min  # where documents without an id are placed
    every = max(GROUP, -(-total // MOST_GROUPS))
    picked = ids.where((F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0) & (F.col("doc_id") != lowest)).distinct()
    begins = np.sort(np.array([(lowest or 0) if named == total else before_all, *(row[0] for row in picked.collect())], np.int64))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).fill_null(before_all).to_numpy()
            group = np.searchsorted(begins, own, side="right") - 1
            guests = np.flatnonzero(begins[group] == own)
            rows = np.append(np.arange(len(own)), guests)
            group = np.append(group, (group[guests] - 1) % len(begins))
            last = np.arange(len(rows)) >= len(own)
            taken = batch.take(pa.array(rows))
            yield pa.record_batch(
                [pa.array(group), pa.array(last), taken.column(0), taken.column(1)], ["part", "last", "doc_id", "text"]
            )

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(dealt, "part long, last boolean, doc_id long, text string")
        .repartition("part")
        .sortWithinPartitions("part", "last", "doc_id", "text")
        .mapInArrow(
            _compared,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
            " near_edited double, near_next double",
        )
    )
