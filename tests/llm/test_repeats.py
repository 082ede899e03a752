"""Repeat removal against a brute-force search over all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from fraudflow.llm import repeats

SCHEMA = "doc_id long, text string, source string"


def brute(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(t[i : i + length] for t in data.values() for i in range(len(t) - length + 1))
    result = {}
    for k, t in data.items():
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        result[k] = (kept, len(t), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if t else 0)
    return result


def made_up_texts(seed: int) -> dict[int, str | None]:
    """Invented texts: exact copies, edited copies, shared passages, periodic and empty ones."""
    rnd = random.Random(seed)

    def prose(n):
        return " ".join("".join(rnd.choices("abcdeéñ", k=rnd.randint(1, 8))) for _ in range(n))

    base, passage = prose(300), prose(60)
    texts = [prose(rnd.randint(1, 200)) for _ in range(20)] + [base] * 4
    for _ in range(25):
        at = rnd.randrange(len(base) - 5)
        texts.append(base[:at] + rnd.choice(["", "x", "yy"]) + base[at + 1 :])
    for _ in range(8):
        own = prose(50)
        at, cut = rnd.randrange(len(own)), rnd.randrange(40)
        texts.append(own[:at] + passage[cut:] + own[at:])
    texts += ["ab" * 400, "a" * 500, "z" * 199, "z" * 200, "", None, prose(100) * 3, passage[:250], "short"]
    rnd.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("at_once", [repeats.SORTED_AT_ONCE, 3000])
def test_removes_exactly_the_repeated_bytes(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (200, repeats.ANCHOR, at_once))
    texts = made_up_texts(at_once)
    docs = spark.createDataFrame([(k, t, "s") for k, t in texts.items()], SCHEMA).repartition(3)
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs).collect()}
    assert got == brute(texts, 200)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_maximal_repeats_lists_all_occurrences():
    which, start, length = repeats.repeats_among([b"xabcdey", b"zabcdew", b"abcdq"], 4)
    assert sorted(zip(which.tolist(), start.tolist(), length.tolist())) == [(0, 1, 5), (1, 1, 5), (2, 0, 4)]
