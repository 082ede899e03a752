"""Periodic runs against a plain comparison of every word with every later one."""

from __future__ import annotations

import random

from fraudflow.llm import periods

SCHEMA = "doc_id long, text string, runs string"


def brute(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """Runs by (start, length, smallest period), found for each period in turn."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(shortest, 2 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(rnd: random.Random) -> list[str]:
    """Invented words from a small vocabulary, most with a part that repeats."""
    few = "abcde"[: rnd.choice([1, 2, 3, 5])]
    words = rnd.choices(few, k=rnd.randrange(80))
    if rnd.random() < 0.6:
        loop = rnd.choices(few + "x", k=rnd.randrange(1, 25))
        words = words[:10] + (loop * 9)[: rnd.randrange(2, 6) * len(loop) + 1] + words[:20]
    return words * 2 if rnd.random() < 0.3 else words


def test_finds_every_run():
    rnd = random.Random(1)
    for shortest in [2, 5, 12] * 500:
        words = made_up_words(rnd)
        catcher = periods.SquareCatcher(shortest)
        for word in words:
            catcher.append(ord(word))
        assert catcher.finish() == brute(words, shortest), words


def test_many_texts_at_once():
    rnd = random.Random(2)
    texts = [made_up_words(rnd) for _ in range(400)] + [["y"] * 5000]
    found, counts = periods.runs_of([" ".join(t).encode() for t in texts])
    assert counts.tolist() == [len(t) for t in texts]
    assert found == [brute(t[:5000], 12) if len(t) < 5000 else [(0, 5000, 1)] for t in texts]


def test_collapsed_texts(spark):
    rows = [(1, "so " + "very good " * 8 + "indeed", ""), (2, None, ""), (None, "a\n b", ""), (None, "", ""), (1, "x " * 12, "")]
    result = periods.collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in result) == [
        (0, 0, [], ""),
        (0, 2, [], "a b"),
        (1, 12, [(0, 12, 1)], "x"),
        (1, 18, [(1, 16, 2)], "so very good indeed"),
        (2, 0, [], ""),
    ]
