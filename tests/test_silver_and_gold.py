"""Silver refinement and gold tables on hand-written edge rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from fraudflow import schema
from fraudflow.operators import cleaning, rules as R, summaries as S
from fraudflow.plans import reports
from rows import EDGE, bronze_rows, edge_bronze


def test_silver_keeps_valid_unique_rows(spark):
    silver = cleaning.refine(edge_bronze(spark))
    ids = sorted(r.transaction_id for r in silver.collect())
    expected = sorted({r["transaction_id"] for r in EDGE if r["expect"] != "drop"})
    assert ids == expected
    assert silver.columns == schema.SILVER_COLUMNS


def test_high_risk_order_and_membership(spark):
    silver = cleaning.refine(edge_bronze(spark))
    listed = [r.transaction_id for r in R.high_risk_transactions(silver, R.DEFAULT_RULES).collect()]
    assert listed == ["E13", "E10", "E06", "E14", "E03", "E02", "E15"]


def test_fraud_without_type_is_filled(spark):
    silver = cleaning.refine(edge_bronze(spark))
    row = silver.where(F.col("transaction_id") == "E13").first()
    assert row.fraud_type == "not_fraud" and row.is_fraud is True


def test_channel_summary_with_null_group_and_ties(spark):
    silver = cleaning.refine(edge_bronze(spark))
    got = [tuple(r) for r in S.payment_channel_fraud_summary(silver).collect()]
    assert got == [
        ("wire_transfer", 3, 2, 3560.00, 1186.67, 66.67),
        ("card", 5, 1, 150.00, 30.00, 20.00),
        ("ACH", 4, 0, 3999.99, 1000.00, 0.00),
        ("UPI", 2, 0, 2999.99, 1500.00, 0.00),
        (None, 2, None, 2.01, 1.01, None),
    ]


def test_invalid_copy_never_displaces_valid_one(spark):
    rows = [
        dict(transaction_id="D1", timestamp="2023-01-01T00:00:00", amount=-5.0),
        dict(transaction_id="D1", timestamp="2023-01-02T00:00:00", amount=10.0),
    ]
    silver = cleaning.refine(bronze_rows(spark, rows))
    assert [r.amount for r in silver.collect()] == [10.0]


def test_earliest_copy_survives_under_any_partitioning(spark):
    rows = [
        dict(transaction_id="D2", timestamp="2023-01-03T00:00:00", amount=7.0, location=f"L{i}")
        for i in range(20)
    ] + [dict(transaction_id="D2", timestamp="2023-01-01T00:00:00", amount=9.0, location="first")]
    bronze = bronze_rows(spark, rows)
    for n in (1, 3, 8):
        silver = cleaning.refine(bronze.repartition(n))
        assert [r.location for r in silver.collect()] == ["first"]


def test_equal_time_and_amount_tie_broken_by_columns_nulls_last(spark):
    rows = [
        dict(transaction_id="D3", timestamp="2023-01-01T00:00:00", amount=5.0, sender_account=None),
        dict(transaction_id="D3", timestamp="2023-01-01T00:00:00", amount=5.0, sender_account="B"),
        dict(transaction_id="D3", timestamp="2023-01-01T00:00:00", amount=5.0, sender_account="A"),
    ]
    silver = cleaning.refine(bronze_rows(spark, rows))
    assert [r.sender_account for r in silver.collect()] == ["A"]


def test_refining_silver_again_gives_silver(spark):
    silver = cleaning.refine(edge_bronze(spark))
    again = cleaning.refine(silver)
    assert again.columns == silver.columns
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, silver.collect()))


def test_nan_and_infinite_amounts_are_rejected(spark):
    rows = [
        dict(transaction_id="N1", timestamp="2023-01-01T00:00:00", amount=float("nan")),
        dict(transaction_id="N2", timestamp="2023-01-01T00:00:00", amount=float("inf")),
        dict(transaction_id="N3", timestamp="2023-01-01T00:00:00", amount=1.5),
    ]
    silver = cleaning.refine(bronze_rows(spark, rows))
    assert [r.transaction_id for r in silver.collect()] == ["N3"]
    reasons = {r.transaction_id: r.reason for r in cleaning.rejects(bronze_rows(spark, rows)).collect()}
    assert reasons == {"N1": "bad_amount", "N2": "bad_amount"}


def test_rejects_plus_silver_equal_bronze(spark):
    bronze = edge_bronze(spark)
    rejected = cleaning.rejects(bronze)
    assert rejected.count() + cleaning.refine(bronze).count() == bronze.count()
    reasons = sorted(r.reason for r in rejected.collect())
    assert reasons == sorted(
        ["duplicate", "missing_id", "missing_timestamp", "missing_amount", "bad_amount", "bad_amount"]
    )


def test_rate_rounds_half_up_on_exact_ties(spark):
    rows = [
        dict(transaction_id=f"R{i:03d}", timestamp="2023-01-01T00:00:00", amount=1.0,
             is_fraud=i < 23, payment_channel="card")
        for i in range(160)
    ]
    silver = cleaning.refine(bronze_rows(spark, rows))
    row = S.payment_channel_fraud_summary(silver).first()
    assert row.fraud_rate_percent == 14.38


def test_mean_of_exactly_half_a_cent_rounds_up(spark):
    rows = [
        dict(transaction_id="M1", timestamp="2023-01-01T00:00:00", amount=1.00),
        dict(transaction_id="M2", timestamp="2023-01-01T00:00:00", amount=1.01),
    ]
    row = S.transaction_type_summary(cleaning.refine(bronze_rows(spark, rows))).first()
    assert (row.total_amount, row.avg_amount) == (2.01, 1.01)


def test_calendar_columns_ignore_session_time_zone(spark):
    rows = [dict(transaction_id="Z1", timestamp="2023-01-31T23:30:00", amount=1.0)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = cleaning.refine(bronze_rows(spark, rows)).first()
            assert (r.transaction_year, r.transaction_month, r.transaction_day) == (2023, 1, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_dimension_keys_are_used_as_given(spark):
    rows = [
        dict(transaction_id="K1", timestamp="2023-01-01T00:00:00", amount=1.0, payment_channel="card"),
        dict(transaction_id="K2", timestamp="2023-01-01T00:00:00", amount=1.0, payment_channel="Card"),
        dict(transaction_id="K3", timestamp="2023-01-01T00:00:00", amount=1.0, payment_channel="card "),
    ]
    got = S.fraud_rate_summary(cleaning.refine(bronze_rows(spark, rows)), "payment_channel")
    assert sorted(r.payment_channel for r in got.collect()) == ["Card", "card", "card "]


def test_counts_reconcile_across_summaries(spark, medium):
    from fraudflow.plans import reports

    silver = reports.silver(spark, medium).cache()
    try:
        n = silver.count()
        frauds = silver.where(F.col("is_fraud")).count()
        for df in (S.transaction_type_summary(silver), S.fraud_summary(silver), S.monthly_summary(silver),
                   S.payment_channel_fraud_summary(silver), S.device_fraud_summary(silver)):
            assert df.agg(F.sum("transactions_count")).first()[0] == n
        assert S.location_fraud_summary(silver).agg(F.sum("fraud_count")).first()[0] == frauds
        assert silver.select("transaction_id").distinct().count() == n
    finally:
        silver.unpersist()


def test_rejects_with_a_hot_id_match_brute_force(spark):
    rows = [dict(transaction_id="HOT", timestamp="2023-01-01T00:00:00", amount=float(i % 7 + 1),
                 location=f"L{i % 3}") for i in range(300)]
    rows += [dict(transaction_id=f"C{i}", timestamp="2023-01-02T00:00:00", amount=2.0) for i in range(40)]
    rows += [dict(transaction_id="C1", timestamp="2023-01-02T00:00:00", amount=2.0)] * 2
    bronze = bronze_rows(spark, rows)
    got = sorted(map(tuple, cleaning.rejects(bronze, share=0.05).collect()))
    kept = {r.transaction_id: r for r in cleaning.refine(bronze).collect()}
    assert len(got) + len(kept) == bronze.count()
    # The hot id keeps amount 1.0 at L0; every other copy of it is a duplicate.
    assert kept["HOT"].amount == 1.0 and kept["HOT"].location == "L0"
    assert sum(1 for r in got if r[0] == "HOT") == 299
    assert sum(1 for r in got if r[0] == "C1") == 2
    assert {r[4] for r in got} == {"duplicate"}


def test_preview_shows_different_rows_of_silver(spark, small):
    silver = reports.silver(spark, small)
    shown = reports.table_preview(spark, small, 7)
    assert shown.columns == silver.columns
    assert shown.count() == 7 and len({r.transaction_id for r in shown.collect()}) == 7
    assert shown.exceptAll(silver).isEmpty()
    assert reports.table_preview(spark, small, 10**6).count() == silver.count()
