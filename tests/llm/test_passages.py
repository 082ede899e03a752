"""Removal of earlier passages against a plain search through all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fraudflow.llm import passages, words

SCHEMA = "doc_id long, text string, start string"


def brute(texts: dict[int, str | None], window: int) -> dict[int, tuple[str, int, int]]:
    seen, result = set(), {}
    for doc, text in sorted(texts.items()):
        found = (text or "").encode().split()
        gone = [False] * len(found)
        for i in range(len(found) - window + 1):
            words_here = tuple(found[i : i + window])
            if words_here in seen:
                gone[i : i + window] = [True] * window
            seen.add(words_here)
        kept = b" ".join(word for word, out in zip(found, gone) if not out).decode()
        result[doc] = (kept, len(found), sum(gone))
    return result


def made_up_texts() -> dict[int, str | None]:
    """Invented texts that share parts of one long text, cut at any word."""
    rnd = random.Random(3)
    base = [rnd.choice("abcdefghij") + rnd.choice("xyé") for _ in range(400)]
    texts = {}
    for k in range(120):
        at = rnd.randrange(380)
        own = [rnd.choice("abcdefghij") * rnd.randrange(1, 6) for _ in range(rnd.randrange(40))]
        i = rnd.randrange(len(own) + 1)
        part = base[at : at + rnd.randrange(5, 80)]
        texts[k * 3 - 20] = rnd.choice([" ", "\n", "\t "]).join(own[:i] + part + own[i:])
    odd = ["a " * 100, None, "", " \n", " ".join(base) * 3, "w" * 3_000_000 + " " + " ".join(base)]
    return texts | {1000 + i: text for i, text in enumerate(odd)}


@pytest.mark.parametrize("at_once", [passages.WORDS_AT_ONCE, 300])
def test_removes_exactly_the_later_copies(spark, at_once):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], SCHEMA).repartition(3)
    rows = passages.remove_earlier_passages(docs, at_once=at_once).collect()
    assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in rows} == brute(texts, passages.WINDOW)


def test_names_the_earliest_place_of_a_maximal_repeat(spark):
    shared = [f"s{i}" for i in range(30)]
    texts = {5: ["a", *shared, "b"], 2: ["c", "d", *shared], 9: [*shared[:25], "e"]}
    docs = spark.createDataFrame([(k, " ".join(t), "") for k, t in texts.items()], SCHEMA)
    found = {tuple(r) for r in passages.earlier_repeats(docs).collect()}
    assert found == {(5, 1, 12, 2, 2), (9, 0, 6, 2, 2)}


def test_rows_without_an_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(None, text, ""), (None, text, ""), (1, text, ""), (1, text, ""), (2, text, "")], SCHEMA)
    rows = passages.remove_earlier_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 25)]


def test_empty_table(spark):
    assert passages.remove_earlier_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_packed_columns_come_back():
    values = np.array([5, 3, 2**40, -1])
    assert (passages.unpack(passages.pack(values)) == values).all()


def test_words_are_those_of_split():
    texts = [b" a b  a\x0b\n", "é x a".encode(), b"", b"b\x00"]
    hashes, counts = words.word_hashes(texts)
    found = [w for t in texts for w in t.split()]
    assert counts.tolist() == [len(t.split()) for t in texts]
    assert len(set(hashes.tolist())) == len(set(found)) and len(hashes) == len(found)
