"""Communities of made-up payment networks, judged by the definition of modularity."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from fraudflow.operators import communities


def found(spark, payments):
    silver = spark.createDataFrame(payments, "sender_account string, receiver_account string")
    return communities.account_communities(silver).collect()


def modularity(links: Counter, group: dict) -> float:
    total = sum(links.values())
    inside, ends = Counter(), Counter()
    for (a, b), w in links.items():
        inside[group[a]] += w * (group[a] == group[b])
        ends[group[a]] += w
        ends[group[b]] += w
    return sum(inside[g] / total - (ends[g] / (2 * total)) ** 2 for g in ends)


def test_groups_in_a_ring_are_told_apart(spark):
    names = [[f"A{g}{i}" for i in range(10)] for g in range(10)]
    payments = [pair for group in names for pair in combinations(group, 2)]
    payments += [(names[g][9], names[(g + 1) % 10][0]) for g in range(10)]
    rows = found(spark, payments)
    assert {r.account: r.community_id for r in rows} == {a: group[0] for group in names for a in group}
    assert {r.community_size for r in rows} == {10}


def test_no_merge_raises_modularity_and_communities_are_connected(spark):
    rng = random.Random(8)
    payments = [(f"A{rng.randrange(60)}", f"A{rng.randrange(60)}") for _ in range(150)]
    payments += [("HUB", f"L{i}") for i in range(40)] + [("L1", "HUB"), ("ALONE", "ALONE"), (None, "A1"), ("A1", None)]
    rows = found(spark, payments)
    links = Counter(tuple(sorted(p)) for p in payments if None not in p and p[0] != p[1])
    group = {r.account: r.community_id for r in rows}
    assert len(rows) == len(group) and set(group) == {a for pair in links for a in pair}
    reached = modularity(links, group)
    assert all(abs(r.modularity - reached) < 1e-9 for r in rows) and reached > 0.3
    for first, second in combinations(sorted(set(group.values())), 2):
        merged = {a: first if g == second else g for a, g in group.items()}
        assert modularity(links, merged) <= reached + 1e-6
    for name, size in Counter(group.values()).items():
        assert name == min(a for a, g in group.items() if g == name)
        seen, waiting = {name}, [name]
        while waiting:
            at = waiting.pop()
            near = {b if a == at else a for a, b in links if at in (a, b)}
            new = {n for n in near if group[n] == name} - seen
            seen |= new
            waiting += new
        assert len(seen) == size


def test_without_payments_there_are_no_communities(spark):
    assert found(spark, []) == []
