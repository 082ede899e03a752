"""Sessions, statements, past knowledge and hourly windows against plain loops.

All payments, accounts and versions here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from fraudflow.operators import accounts, behaviour, history, summaries

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2023, 1, 30)


def made_up_payments(seed: int, n: int) -> list[tuple]:
    """(id, time, sender, receiver, amount, place, fraud label) with gaps around one hour."""
    rnd = random.Random(seed)
    gaps = [0, 0, 60, 3600, 3600.000001, 4000, 90_000]
    rows, now = [], dict.fromkeys(["A", "B", None], START)
    for i in range(n):
        sender = rnd.choice(["A", "A", "B", None])
        now[sender] += dt.timedelta(seconds=rnd.choice(gaps))
        place, label = rnd.choice(["x", "y", None]), rnd.choice([True, False, None])
        rows.append((f"T{i:03d}", now[sender], sender, rnd.choice(["A", "B", "C", None]), rnd.randrange(1, 9999) / 100, place, label))
    rnd.shuffle(rows)
    return rows


PAYMENT = (
    "transaction_id string, timestamp timestamp_ntz, sender_account string, receiver_account string, "
    "amount double, location string, is_fraud boolean"
)


def test_sessions_end_after_a_quiet_hour(spark):
    rows = made_up_payments(4, 300)
    expected = []
    for sender in "AB":
        own = sorted((r for r in rows if r[2] == sender), key=lambda r: r[1])
        sessions = [[own[0]]]
        for row in own[1:]:
            if row[1] - sessions[-1][-1][1] > HOUR:
                sessions.append([])
            sessions[-1].append(row)
        expected += [
            (sender, s[0][1], s[-1][1], len(s), round(sum(r[4] for r in s), 2), len({r[5] for r in s} - {None}), sum(r[6] is True for r in s))
            for s in sessions
        ]
    found = [tuple(r) for r in behaviour.account_sessions(spark.createDataFrame(rows, PAYMENT)).collect()]
    assert sorted(found) == sorted(expected) and len(found) > 20


def test_statements_carry_the_balance_forward(spark):
    rows = made_up_payments(5, 300) + [("big", START, "C", "D", 1e20, None, None)]
    balance, expected = defaultdict(float), {}
    months = sorted({r[1].date().replace(day=1) for r in rows})
    for account in "ABCD":
        for month in months:
            own = [r for r in rows if r[1].date().replace(day=1) == month and account in r[2:4]]
            if own:
                money = [[r[4] for r in own if r[side] == account] for side in (3, 2)]
                opening = balance[account]
                balance[account] += sum(money[0]) - sum(money[1])
                expected[account, month] = (opening, len(money[0]), sum(money[0]), len(money[1]), sum(money[1]), balance[account])
    found = {(r.account, r.month): tuple(r)[2:] for r in accounts.account_statements(spark.createDataFrame(rows, PAYMENT)).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(a - b) <= 1e-6 + 1e-12 * abs(b) for key in expected for a, b in zip(found[key], expected[key]))


VERSION = PAYMENT + ", valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"


def made_up_versions(seed: int) -> list[tuple]:
    """Payments with up to three versions each, some landed before they happened, some never."""
    rnd, versions = random.Random(seed), []
    for row in made_up_payments(seed, 120):
        landed = sorted(row[1] + dt.timedelta(days=rnd.choice([-3, -1, 0, 0, 1, 30])) for _ in range(rnd.randrange(1, 4)))
        times = [*landed[:-1], rnd.choice([landed[-1], landed[-1], None])]
        for i, time in enumerate(times):
            changed = row[:2] + (rnd.choice([row[2], "B"]),) + row[3:6] + (rnd.choice([True, False, None]),)
            versions.append((*changed, time, (times + [None])[i + 1], i == len(times) - 1))
    return versions


def test_payments_know_only_what_had_landed(spark):
    versions = made_up_versions(6)

    def held(account, payment):
        if account is None:
            return [None] * 4
        counts = []
        for side in (2, 3):
            own = [
                v for v in versions
                if v[0] != payment[0] and v[side] == account and v[7] and v[7] <= payment[1] and (v[8] is None or v[8] > payment[1])
            ]
            counts += [len(own), sum(v[6] is True for v in own)]
        return counts

    expected = {(v[0], v[1], v[6], *held(v[2], v)[:2], *held(v[3], v)[2:]) for v in versions if v[9]}
    found = [tuple(r) for r in history.payments_as_of(spark.createDataFrame(versions, VERSION)).collect()]
    assert set(found) == expected and len(found) == 120


def test_fraud_rates_mature_as_files_land(spark):
    day = dt.datetime
    versions = [
        ("1", day(2023, 1, 31, 23), "A", "B", 10.0, "x", False, day(2023, 2, 1), day(2023, 3, 3), False),
        ("1", day(2023, 1, 31, 23), "A", "B", 10.0, "x", True, day(2023, 3, 3), None, True),
        ("2", day(2023, 1, 5), "A", "B", 5.0, "x", False, day(2023, 2, 1, 1), None, True),
        ("3", day(2023, 2, 5), "A", "B", 5.0, "x", None, None, None, True),
    ]
    found = [tuple(r) for r in history.fraud_rate_maturity(spark.createDataFrame(versions, VERSION)).collect()]
    month = dt.date(2023, 1, 1)
    assert sorted(found) == [(month, 0, 1, 10.0, 0, 0.0), (month, 30, 2, 15.0, 1, 50.0)]


def test_very_large_amounts_stay_in_all_totals(spark):
    rows = [
        (f"T{i}", START + i * 20 * HOUR, "A", "B", amount, None, None)
        for i, amount in enumerate([1e39, 1.0, 2.0, 1e18, 1e17, 3.0, 4.0])
    ]
    silver = spark.createDataFrame(rows, PAYMENT)
    velocity = {r.transaction_id: r.amount_24h for r in accounts.sender_velocity(silver).collect()}
    assert velocity == {"T0": 1e39, "T1": 1e39, "T2": 3.0, "T3": 1e18, "T4": 1.1e18, "T5": 1e17, "T6": 7.0}
    monthly = spark.createDataFrame(
        [(2023, 1, 2, 1e18), (2023, 2, 3, 3e39), (2023, 3, 1, 5.0)],
        "transaction_year int, transaction_month int, transactions_count long, total_amount double",
    )
    assert [r.running_amount for r in summaries.monthly_running_totals(monthly).collect()] == [1e18, 3e39, 3e39]
    growth = [r.amount_change_percent for r in summaries.monthly_growth(monthly).collect()]
    assert growth == [None, 3e23, -100.0]
