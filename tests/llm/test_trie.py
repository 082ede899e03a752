"""The prefix trie against one built from all prefixes in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from fraudflow.llm import trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def brute(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    result = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        result.add((convs[0], len(node), parent, len(convs), len(children), len(leaves), saved, digest))
    return result


def made_up_talks() -> dict[int, list[tuple[str, str]]]:
    """Invented short chats, many with the same first turns, one long, some empty."""
    rnd = random.Random(5)
    talks = {c: [(rnd.choice("ua"), rnd.choice(["hé", "ok", ""])) for _ in range(rnd.randrange(6))] for c in range(90)}
    long = [("u", f"t{i}") for i in range(60)]
    return talks | {2000: long, 3001: long[:40] + [("a", "x")] * 9, 3002: long, 4000: []}


@pytest.mark.parametrize("whole", [trie.WHOLE, 8])
def test_trie(spark, monkeypatch, whole):
    monkeypatch.setattr(trie, "PART", 16)
    talks = made_up_talks()
    rows = [(c, i * 2, role, text, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    conversations = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), conversations, whole).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute(talks)


def test_nulls_and_ties(spark):
    rows = [(1, None, None, "a", ""), (1, 0, "u", None, ""), (1, 0, "u", "b", ""), (None, 0, "u", "b", "")]
    found = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == brute({1: [("", "a"), ("u", ""), ("u", "b")]})


def test_empty_table_and_silent_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(empty).count() == 0
    silent = trie.prefix_trie(empty, spark.createDataFrame([(7,), (5,)], "conv_id long")).collect()
    assert {tuple(r) for r in silent} == brute({5: [], 7: []})
