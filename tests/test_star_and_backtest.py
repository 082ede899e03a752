"""The reporting tables keep their keys; the backtest learns only from the past."""

from __future__ import annotations

import random

from fraudflow.operators import backtest, cleaning, rules as R
from fraudflow.plans import star
from rows import bronze_rows, edge_bronze


def payment(i: int, **values) -> dict:
    return {"transaction_id": f"T{i:05}", "timestamp": "2023-01-05T10:00:00", "amount": 5.0, "is_fraud": False, **values}


def test_spellings_share_a_key_and_later_runs_keep_it(spark, scratch):
    def publish(channels):
        rows = [payment(i, payment_channel=c) for i, c in enumerate(channels)]
        facts = star.publish_star(spark, cleaning.refine(bronze_rows(spark, rows)), R.DEFAULT_RULES, scratch)
        return [r.payment_channel_key for r in facts.orderBy("transaction_id").collect()]

    card, same, also, none, ach = publish(["card", "Card", " CARD ", None, "ACH"])
    assert card == same == also > 0 and none == 0 and ach > 0 and ach != card
    # ACH is gone for one run and has its old key when it comes back.
    upi, again = publish(["UPI", "card"])
    assert again == card and upi not in (0, card, ach)
    assert publish(["ach", "upi", "card"]) == [ach, upi, card]
    stored = spark.read.parquet(f"{scratch}/payment_channel").collect()
    assert sorted(stored, key=lambda r: r.key) == sorted(
        [(0, None), (card, "card"), (ach, "ach"), (upi, "upi")], key=lambda r: r[0]
    )


def test_facts_hold_every_silver_row_once_with_its_risk(spark, scratch):
    silver = cleaning.refine(edge_bronze(spark))
    facts = star.publish_star(spark, silver, R.DEFAULT_RULES, scratch)
    risky = {r.transaction_id for r in R.high_risk_transactions(silver, R.DEFAULT_RULES).collect()}
    got = {r.transaction_id: r for r in facts.collect()}
    assert facts.count() == len(got) == silver.count()
    for row in silver.collect():
        fact = got[row.transaction_id]
        assert (fact.amount, fact.is_fraud, fact.fraud_type) == (row.amount, row.is_fraud, row.fraud_type)
        assert fact.high_risk == (row.transaction_id in risky)


def made_up_months(months: int, each: int) -> list[dict]:
    """Payments in which a high geo score tells fraud from the rest."""
    rng = random.Random(3)
    rows = []
    for i in range(months * each):
        fraud = i % 2 == 0
        rows.append(payment(
            i, timestamp=f"2023-{i // each + 1:02}-05T10:00:00", is_fraud=fraud, amount=rng.choice([1.0, 1e39, 30.0]),
            geo_anomaly_score=rng.uniform(0.6, 1.0) if fraud else rng.uniform(0.0, 0.5),
            velocity_score=rng.choice([None, float("nan"), 3.0]), location=rng.choice(["Calder", "Mire", None]),
        ))
    return rows


def test_each_month_is_judged_by_the_months_before(spark):
    rows = made_up_months(4, 200)
    rows += [payment(9000, timestamp="2023-05-01T00:00:00", is_fraud=True)]  # too few rows to test on
    rows += [payment(9001, is_fraud=None)]
    got = backtest.fraud_model_backtest(cleaning.refine(bronze_rows(spark, rows))).collect()
    assert [(r.month.month, *r[1:5]) for r in got] == [(m, 200 * (m - 1), 100 * (m - 1), 200, 100) for m in (2, 3, 4)]
    assert all(r.auc > 0.95 for r in got)
    assert all(abs(r.caught_percent - 10) < 1e-9 for r in got)  # 10 of 200 are reviewed, all of them fraud
    # Later months change nothing.
    first = backtest.fraud_model_backtest(cleaning.refine(bronze_rows(spark, rows[:400]))).collect()
    assert len(first) == 1 and first[0][:5] == got[0][:5] and abs(first[0].auc - got[0].auc) < 1e-6


def test_tied_scores_share_the_places(spark):
    scored = spark.createDataFrame(
        [("m", float(i < 10), 0.9 if i < 2 else 0.5) for i in range(100)], "month string, label double, score double"
    )
    # Five places: two go to fraud above, three to the 98 tied payments, 8 of them fraud.
    assert abs(backtest.caught_percent(scored) - 10 * (2 + 8 * 3 / 98)) < 1e-9
