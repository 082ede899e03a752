"""Graph, window, percentile and sketch operators against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fraudflow.operators import accounts as A, distribution as D
from fraudflow.operators.skew import salted_join


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def _pagerank_numpy(pairs, d=0.85):
    nodes = sorted({x for p in pairs for x in p})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, r in pairs:
        w[idx[s], idx[r]] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = rank[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i]:
                flow += rank[i] * w[i] / out[i]
        new = (1 - d) / n + d * (flow + dangling / n)
        if np.abs(new - rank).sum() < 1e-14:
            rank = new
            break
        rank = new
    return dict(zip(nodes, rank / rank.sum()))


def test_velocity_window_matches_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(400):
        sender = "HOT" if i % 3 else f"S{i % 7}"
        t = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5))
        rows.append((f"T{i:04d}", sender, t, round(rng.uniform(1, 500), 2)))
    rows.append(("T9999", "HOT", rows[1][2], 3.33))
    df = spark.createDataFrame(rows, "transaction_id string, sender_account string, timestamp timestamp_ntz, amount double")
    for bucket in (None, 6):
        got = {r.transaction_id: (r.count_24h, r.amount_24h) for r in A.sender_velocity(df, 24, bucket).collect()}
        for tid, sender, t, _ in rows:
            window = [a for _, s2, t2, a in rows if s2 == sender and t - dt.timedelta(hours=24) <= t2 <= t]
            cents = sum(round(a * 100) for a in window)
            assert got[tid] == (len(window), cents / 100), tid


def _nearest_rank(values, p):
    ordered = sorted(values)
    return ordered[max(1, math.ceil(p * len(ordered) / 100)) - 1]


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(2)
    rows = [("a", round(rng.lognormvariate(4, 1.5), 2)) for _ in range(3000)]
    rows += [("b", 5.0)] * 7 + [(None, 1.0), (None, 2.0), (None, 3.0)] + [("c", 10.0 ** k) for k in range(-3, 12)]
    df = spark.createDataFrame(rows, "payment_channel string, amount double")
    got = {(r.payment_channel, r.p): r.value for r in D.exact_percentiles(df, "payment_channel", "amount", [1, 50, 90, 99, 100]).collect()}
    groups = defaultdict(list)
    for k, v in rows:
        groups[k].append(v)
    for k, values in groups.items():
        for p in (1, 50, 90, 99, 100):
            assert got[(k, p)] == _nearest_rank(values, p), (k, p)


def test_approx_quantiles_within_rank_error(spark, medium):
    from fraudflow.plans import reports

    silver = reports.silver(spark, medium).select("payment_channel", "amount").cache()
    try:
        approx = {r.payment_channel: r for r in D.approx_amount_quantiles(silver).collect()}
        groups = defaultdict(list)
        for r in silver.collect():
            groups[r.payment_channel].append(r.amount)
        for key, values in groups.items():
            ordered = sorted(values)
            n = len(ordered)
            for name, p in (("q25", 25), ("q50", 50), ("q75", 75), ("q90", 90), ("q99", 99)):
                v = getattr(approx[key], name)
                lo = ordered.index(v) + 1
                hi = n - ordered[::-1].index(v)
                target = p * n / 100
                # Ranks are whole, so a target between two ranks allows one rank of slack.
                assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1 or lo <= target <= hi
    finally:
        silver.unpersist()


def test_distinct_sender_estimates(spark):
    rows = [("big", f"S{i}") for i in range(20000)] + [("small", f"S{i % 37}") for i in range(500)] + [("small", None)]
    df = spark.createDataFrame(rows, "location string, sender_account string")
    got = {r.location: r.approx_senders for r in D.approx_distinct_senders_by_location(df).collect()}
    assert got["small"] == 37
    assert abs(got["big"] - 20000) <= 0.05 * 20000


def test_top_receivers_are_exact(spark):
    rows = [("HOT",)] * 500 + [(f"R{i % 40}",) for i in range(2000)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "receiver_account string")
    got = [(r.receiver_account, r.approx_count) for r in D.top_receivers(df).collect()]
    counts = Counter(r[0] for r in rows if r[0] is not None)
    assert got[0] == ("HOT", 500)
    assert [c for _, c in got] == sorted(counts.values(), reverse=True)[:20]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    big = spark.createDataFrame(
        [("HOT", i) for i in range(3000)] + [(f"K{i % 50}", i) for i in range(500)] + [("NOPE", 1)],
        "k string, v long",
    )
    small = spark.createDataFrame([("HOT", "h")] + [(f"K{i}", f"k{i}") for i in range(50)], "k string, s string")
    salted = sorted(map(tuple, salted_join(big, small, ["k"], how=how, share=0.05).select("k", "v", "s").collect()))
    plain = sorted(map(tuple, big.join(small, "k", how).select("k", "v", "s").collect()))
    assert salted == plain


def test_sender_zscore(spark):
    rows = [("T1", "A", 10.0), ("T2", "A", 20.0), ("T3", "A", 30.0), ("T4", "B", 5.0), ("T5", "C", 7.0), ("T6", "C", 7.0)]
    df = spark.createDataFrame(rows, "transaction_id string, sender_account string, amount double")
    got = {r.transaction_id: r for r in A.sender_amount_zscore(df).collect()}
    sd = math.sqrt(200 / 3)
    assert got["T1"].sender_mean == 20.0 and abs(got["T1"].sender_stddev - sd) < 1e-12
    assert abs(got["T3"].zscore - 10 / sd) < 1e-12
    assert got["T4"].zscore is None and got["T5"].zscore is None
