"""Hand-worked cases of account behaviour, transaction versions and published tables.

All transactions, accounts and notices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

from fraudflow.operators import behaviour, cleaning, distribution, history
from rows import bronze_rows, raw_rows


def silver(spark, rows):
    """Silver from (id, sender, receiver, time, amount) and optional further fields."""
    names = ("transaction_id", "sender_account", "receiver_account", "timestamp", "amount")
    return cleaning.refine(bronze_rows(spark, [{**dict(zip(names, r)), **(r[5] if len(r) > 5 else {})} for r in rows]))


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_repeated_payments_follow_the_one_directly_before(spark):
    rows = [
        ("T1", "A", "B", "2023-01-01T23:00:00", 5.0),
        ("T3", "A", "B", "2023-01-02T00:30:00", 5.0),
        ("T2", "A", "B", "2023-01-02T00:30:00", 5.0),
        ("T4", "A", "B", "2023-01-03T00:30:00", 5.0),  # exactly a day later
        ("T5", "A", "B", "2023-01-04T00:30:00.000001", 5.0),  # a moment over a day
        ("T6", "A", "B", "2023-01-02T01:00:00", 5.01),
        ("T7", None, "B", "2023-01-02T01:00:00", 5.0),
        ("T8", None, "B", "2023-01-02T01:10:00", 5.0),
    ]
    got = found(behaviour.repeated_payments(silver(spark, rows)), "transaction_id", "previous_transaction_id")
    assert got == [("T2", "T1"), ("T3", "T2"), ("T4", "T3")]


def test_bursts_are_measured_against_the_median_day(spark):
    quiet = [(f"Q{d}", "A", "B", f"2023-01-0{d}T12:00:00", 1.0) for d in range(1, 6)]
    burst = [(f"X{h}", "A", "B", f"2023-01-09T0{h}:00:00", 1.0) for h in range(5)]
    nobody = [(f"N{h}", None, "B", f"2023-01-09T0{h}:00:00", 1.0) for h in range(9)]
    got = behaviour.sender_burst_alerts(silver(spark, quiet + burst + nobody))
    assert found(got, "transaction_id", "count_24h", "median_daily_count") == [("X3", 4, 1.0), ("X4", 5, 1.0)]


def test_features_use_only_the_past(spark):
    rows = [
        ("T1", "A", "B", "2023-01-01T10:00:00", 10.0),
        ("T2", "A", "C", "2023-01-01T10:00:00.500000", 30.0, {"device_hash": None}),
        ("T3", "A", "B", "2023-01-03T10:00:00.500000", 40.0, {"location": "Elsewhere"}),
        ("T4", "A", "B", "2023-01-03T10:00:00.500000", 20.0),
        ("T5", None, "B", "2023-01-04T10:00:00", 1.0),
    ]
    got = {r[0]: tuple(r)[2:] for r in behaviour.transaction_features(silver(spark, rows)).collect()}
    assert got == {
        "T1": (0, None, None, True, True, True),
        "T2": (1, 0.5, 3.0, True, None, False),
        "T3": (2, 172800.0, 2.0, False, False, True),
        "T4": (2, 172800.0, 1.0, False, False, False),
        "T5": (None,) * 6,
    }


def test_circles_of_two_and_three(spark):
    rows = [
        ("T1", "A", "B", "2023-01-01T00:00:00", 9.0),
        ("T2", "B", "C", "2023-01-02T00:00:00", 8.0),
        ("T3", "C", "A", "2023-01-04T00:00:00", 7.0),  # closes the circle after exactly 72 hours
        ("T4", "B", "A", "2023-01-01T00:00:00", 6.0),  # same instant as T1: no circle
        ("T5", "B", "A", "2023-01-03T00:00:00", 5.0),
        ("T6", "A", "A", "2023-01-03T00:00:00", 5.0),
        ("T7", "C", "A", "2023-01-04T00:00:00.000001", 7.0),
    ]
    got = behaviour.circular_transfers(silver(spark, rows))
    ids = [f"{n}_transaction_id" for n in ("first", "second", "third")]
    assert {tuple(r) for r in got.select(*ids, "start_account", "min_amount").collect()} == {
        ("T1", "T2", "T3", "A", 7.0),
        ("T1", "T5", None, "A", 5.0),
    }


def test_history_keeps_each_change(spark):
    def line(file, amount, **more):
        return dict(transaction_id="T", timestamp="2023-01-01T00:00:00", amount=amount, feed_file=file, **more)

    lines = raw_rows(spark, [
        line("b", 1.0), line("b", 2.0), line("a", 1.0, fraud_type="not_fraud"), line("c", 3.0),
        line("d", -1.0), line("e", 1.0), line("unannounced", 4.0),
    ])
    day = [dt.datetime(2023, 2, d) for d in range(1, 8)]
    notices = [("b", day[0]), ("b", day[6]), ("a", day[1]), ("c", day[2]), ("d", day[3]), ("e", day[4])]
    manifest = spark.createDataFrame(notices, "feed_file string, landed_at timestamp_ntz")
    columns = ["version", "feed_file", "amount", "valid_from", "valid_to", "is_current"]
    assert [tuple(r) for r in history.silver_history(lines, manifest).select(*columns).orderBy("version").collect()] == [
        (1, "b", 1.0, day[0], day[2], False),
        (2, "c", 3.0, day[2], day[4], False),
        (3, "e", 1.0, day[4], None, False),
        (4, "unannounced", 4.0, None, None, True),
    ]


def test_top_receivers_are_within_the_sketch_error(spark):
    # Account i receives 40 * (30 - i) payments among many accounts that receive one.
    busy = [(f"R{i:02d}", 40 * (30 - i)) for i in range(30)]
    rows = spark.createDataFrame(busy, "receiver_account string, n int").selectExpr(
        "receiver_account", "explode(sequence(1, n)) AS n"
    )
    single = spark.range(50_000).selectExpr("concat('S', id) AS receiver_account", "1 AS n")
    nobody = spark.range(5_000).selectExpr("cast(null AS string) AS receiver_account", "1 AS n")
    paid = rows.unionByName(single).unionByName(nobody)
    got = [tuple(r) for r in distribution.top_receivers(paid, k=20).collect()]
    allowed = 0.001 * (50_000 + sum(n for _, n in busy))
    assert [name for name, _ in got[:10]] == [name for name, _ in busy[:10]]
    assert len(got) == 20 and all(abs(n - dict(busy)[name]) <= allowed for name, n in got)
