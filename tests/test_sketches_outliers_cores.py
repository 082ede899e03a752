"""Stored sketches, unusual payments and dense groups against exact answers.

All accounts, scores and payments here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from fraudflow import schema
from fraudflow.operators import outliers, sketches


def test_returning_senders(spark):
    """Months of 30 accounts are exact; months of 40,000 are within 5% of both months' accounts."""
    small = spark.range(120).select((F.col("id") % 30).alias("n"), F.lit("2023-01-05 10:00:00").alias("t"))
    small = small.unionByName(spark.range(20, 40).select(F.col("id").alias("n"), F.lit("2023-02-28 23:59:59").alias("t")))
    large = spark.range(100, 40_100).select(F.col("id").alias("n"), F.lit("2023-04-01 00:00:00").alias("t"))
    large = large.unionByName(spark.range(30_100, 70_100).select(F.col("id").alias("n"), F.lit("2023-05-01 00:00:00").alias("t")))
    nobody = spark.range(3).select(F.lit(None).cast("long").alias("n"), F.lit("2023-06-01 00:00:00").alias("t"))
    payments = small.unionByName(large).unionByName(nobody).select(
        F.col("n").cast("string").alias("sender_account"), F.col("t").cast("timestamp_ntz").alias("timestamp")
    )
    rows = sketches.returning_senders(sketches.daily_sender_sketches(payments)).collect()
    found = {(r.month.month, r.later_month.month): (r.senders, r.returning) for r in rows}
    assert found.keys() == set(itertools.combinations([1, 2, 4, 5], 2))
    assert found[1, 2] == (30, 10) and found[1, 4][1] == 0
    assert abs(found[4, 5][0] - 40_000) < 3_500 and abs(found[4, 5][1] - 10_000) < 3_500


def test_score_drift(spark):
    rnd = np.random.default_rng(1)
    values = {1: rnd.integers(1, 21, 3000), 2: rnd.integers(5, 21, 4000), 3: rnd.normal(10, 5, 5000), 4: np.full(10, 99.0)}
    rows = [(dt.datetime(2023, m, 28), float(v), None, float("nan")) for m, own in values.items() for v in own]
    silver = spark.createDataFrame(rows, "timestamp timestamp_ntz, " + ", ".join(f"{c} double" for c in schema.SCORES))
    found = {r.month.month: r for r in sketches.score_drift(sketches.monthly_score_sketches(silver)).collect()}
    assert {r.score for r in found.values()} == {schema.SCORES[0]} and found[1].distance is None
    for month in (2, 3, 4):
        old, new = np.sort(np.concatenate([values[m] for m in range(1, month)])), np.sort(values[month])
        at = np.concatenate([old, new])
        exact = np.abs(np.searchsorted(old, at, "right") / len(old) - np.searchsorted(new, at, "right") / len(new)).max()
        assert abs(found[month].distance - exact) < 0.02 and found[month].scored_rows == len(new)


def test_planted_outliers_score_highest(spark):
    rnd = np.random.default_rng(2)
    usual = rnd.gamma(2.0, 10.0, (10_000, len(outliers.FEATURES)))
    usual[:10] = 5_000 + rnd.random((10, usual.shape[1]))
    rows = [(f"T{i}", *map(float, row)) for i, row in enumerate(usual)]
    odd = [("N", None, None, None, None, None), ("I", float("inf"), float("nan"), 1.0, 1.0, 1.0), ("T1x", *rows[1][1:])]
    payments = spark.createDataFrame(rows + odd, "transaction_id string, " + ", ".join(f"{c} double" for c in outliers.FEATURES))
    found = {r.transaction_id: r.unusual_score for r in outliers.unusual_payments(payments).collect()}
    assert len(found) == 10_003 and all(0 <= s <= 1 for s in found.values())
    assert found["T1x"] == found["T1"]
    highest = sorted(found, key=found.get, reverse=True)[:100]
    assert {f"T{i}" for i in range(10)} <= set(highest)
    assert found == {r.transaction_id: r.unusual_score for r in outliers.unusual_payments(payments.repartition(5)).collect()}
    assert outliers.unusual_payments(payments.limit(0)).count() == 0


def peeled(pairs: set[frozenset]) -> dict[str, int]:
    """Core numbers by taking away the account with the fewest neighbours, one after another."""
    near = {a: {b for p in pairs if a in p for b in p - {a}} for p in pairs for a in p}
    cores, k = {}, 0
    while near:
        account = min(near, key=lambda a: len(near[a]))
        k = cores[account] = max(k, len(near[account]))
        for other in near.pop(account):
            near[other].discard(account)
    return cores
