"""Suggested review rules against a count of every candidate over made-up payments."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, product

from fraudflow import schema
from fraudflow.operators import cleaning, rules as R, suggestions
from rows import DEFAULTS, bronze_rows

RULES = [*R.DEFAULT_RULES, R.Rule(9, "retired", False, False, (("amount", 500.0),))]


def made_up_payments(n: int) -> list[dict]:
    """Payments with more fraud from one place and channel, and with high velocity by night."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        row = {
            "transaction_id": f"T{i:05}",
            "timestamp": "2023-01-05T10:00:00",
            "amount": rng.choice([20.0, 500.0, 1000.0, 1500.0, 4000.0]),
            "location": rng.choice(["Calder", "Østby", "Mire", None]),
            "payment_channel": rng.choice(["card", "ACH", "UPI"]),
            "device_used": rng.choice(["web", "atm"]),
            "velocity_score": rng.choice([1.0, 15.0, 18.0, None, float("nan")]),
            "geo_anomaly_score": rng.choice([0.1, 0.8]),
            "spending_deviation_score": rng.choice([-3.0, 2.0]),
        }
        likely = 0.02
        if row["location"] == "Østby" and row["payment_channel"] == "ACH":
            likely = 0.8
        if row["amount"] >= 4000 and row["geo_anomaly_score"] >= 0.8:
            likely = 0.6
        row["is_fraud"] = None if rng.random() < 0.05 else rng.random() < likely
        rows.append(row)
    # One value too rare to be suggested, though always fraud.
    rows[7] |= {"location": "Rare", "is_fraud": True}
    return rows


def counted_one_by_one(rows: list[dict]) -> dict[tuple, tuple]:
    rows = [DEFAULTS | r for r in rows if r["is_fraud"] is not None]
    held = [r for r in rows if r["transaction_id"][-1] in "01"]
    train = [r for r in rows if r["transaction_id"][-1] not in "01"]
    options = {d: {r[d] for r in rows} - {None} for d in schema.DIMENSIONS}
    for bound, column in R.BOUNDS.items():
        options[bound] = {low for rule in RULES for c, low in rule.bounds if c == column}

    def fits(row, rule):
        for key, value in rule.items():
            have = row[R.BOUNDS.get(key, key)]
            # As in Spark, a score that is not a number exceeds every bound.
            if have is None or (have < value if key in R.BOUNDS else have != value):
                return False
        return True

    def counts(of, rule):
        found = [r for r in of if fits(r, rule)]
        return len(found), sum(r["is_fraud"] for r in found)

    def lift(of, rule):
        n, fraud = counts(of, rule)
        return Fraction(fraud, n) / Fraction(*reversed(counts(of, {}))) if n else None

    listed = {}
    for size in (1, 2, 3):
        for keys in combinations(suggestions.CONDITIONS, size):
            for values in product(*[sorted(options[k]) for k in keys]):
                rule = dict(zip(keys, values))
                n, fraud = counts(train, rule)
                if n * 100 < len(train) or (got := lift(train, rule)) < 3:
                    continue
                shorter = [{k: v for k, v in rule.items() if k != gone} for gone in keys] if size > 1 else []
                if all(got >= Fraction(6, 5) * lift(train, s) for s in shorter):
                    test = lift(held, rule)
                    key = tuple(rule.get(k) for k in suggestions.CONDITIONS)
                    listed[key] = (n, fraud, float(got), *counts(held, rule), None if test is None else float(test))
    return listed


def test_suggestions_equal_a_count_of_every_candidate(spark):
    rows = made_up_payments(900)
    got = suggestions.rule_suggestions(cleaning.refine(bronze_rows(spark, rows)), RULES).collect()
    want = counted_one_by_one(rows)
    assert len(got) == len(want) > 1
    for row in got:
        expected = want[tuple(row)[:9]]
        for have, value in zip(tuple(row)[9:], expected):
            assert have == value or abs(have - value) < 1e-9


def test_no_suggestions_without_fraud_or_payments(spark):
    rows = [r | {"is_fraud": False} for r in made_up_payments(30)]
    silver = cleaning.refine(bronze_rows(spark, rows))
    assert suggestions.rule_suggestions(silver, RULES).collect() == []
    assert suggestions.rule_suggestions(silver.where("false"), []).collect() == []
