"""Hand-written bronze rows for edge-case tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from fraudflow import schema
from fraudflow.plans import layers

DEFAULTS = {
    "sender_account": "ACC1",
    "receiver_account": "ACC2",
    "transaction_type": "payment",
    "merchant_category": "grocery",
    "location": "Calder",
    "device_used": "web",
    "ip_address": "192.0.2.1",
    "device_hash": "abc",
    "extra_feature": 1.0,
}


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def raw_rows(spark, rows: list[dict], source: str = "feed.csv"):
    """Typed raw lines from dicts; omitted fields take :data:`DEFAULTS`."""
    records = []
    for r in rows:
        full = {**DEFAULTS, **r}
        full["timestamp"] = ts(full.get("timestamp"))
        records.append(tuple(full.get(c) for c in schema.RAW_COLUMNS) + (full.get("feed_file", source),))
    fields = schema.RAW_SCHEMA.fields + [T.StructField("feed_file", T.StringType())]
    return spark.createDataFrame(records, T.StructType(fields))


def bronze_rows(spark, rows: list[dict]):
    return layers.with_lineage(raw_rows(spark, rows), "feed_file", dt.datetime(2024, 5, 1, 12, 0))


# The review-rule boundary rows: expect lists the rules a row matches,
# "low" none, and "drop" means silver rejects it.
EDGE = [
    dict(transaction_id="E01", timestamp="2023-01-05T10:00:00", amount=10.00, is_fraud=False, payment_channel="card", velocity_score=1.0, geo_anomaly_score=0.10, spending_deviation_score=0.0, expect="low"),
    dict(transaction_id="E02", timestamp="2023-01-31T23:59:59.999999", amount=20.00, is_fraud=True, fraud_type="stolen_card", payment_channel="card", velocity_score=1.0, geo_anomaly_score=0.10, spending_deviation_score=0.0, expect="R1"),
    dict(transaction_id="E03", timestamp="2023-02-01T00:00:00", amount=30.00, is_fraud=False, payment_channel="card", velocity_score=18.0, geo_anomaly_score=0.80, spending_deviation_score=0.0, expect="R2"),
    dict(transaction_id="E04", timestamp="2023-02-02T10:00:00", amount=40.00, is_fraud=False, payment_channel="card", velocity_score=17.0, geo_anomaly_score=0.80, spending_deviation_score=0.0, expect="low"),
    dict(transaction_id="E05", timestamp="2023-02-03T10:00:00", amount=50.00, is_fraud=False, payment_channel="card", velocity_score=18.0, geo_anomaly_score=0.79, spending_deviation_score=0.0, expect="low"),
    dict(transaction_id="E06", timestamp="2023-03-01T10:00:00", amount=1000.00, is_fraud=False, payment_channel="ACH", velocity_score=1.0, geo_anomaly_score=0.10, spending_deviation_score=2.0, expect="R3"),
    dict(transaction_id="E07", timestamp="2023-03-02T10:00:00", amount=999.99, is_fraud=False, payment_channel="ACH", velocity_score=1.0, geo_anomaly_score=0.10, spending_deviation_score=2.0, expect="low"),
    dict(transaction_id="E08", timestamp="2023-03-03T10:00:00", amount=1000.00, is_fraud=False, payment_channel="ACH", velocity_score=1.0, geo_anomaly_score=0.10, spending_deviation_score=1.99, expect="low"),
    dict(transaction_id="E09", timestamp="2023-03-04T10:00:00", amount=1000.00, is_fraud=False, payment_channel="ACH", velocity_score=1.0, geo_anomaly_score=0.10, spending_deviation_score=-3.0, expect="low"),
    dict(transaction_id="E10", timestamp="2023-12-31T23:30:00", amount=1500.00, is_fraud=False, payment_channel="UPI", velocity_score=15.0, geo_anomaly_score=0.10, spending_deviation_score=0.0, expect="R4"),
    dict(transaction_id="E11", timestamp="2024-01-01T00:30:00", amount=1499.99, is_fraud=False, payment_channel="UPI", velocity_score=15.0, geo_anomaly_score=0.10, spending_deviation_score=0.0, expect="low"),
    dict(transaction_id="E12", timestamp="2024-02-29T10:00:00", amount=1500.00, is_fraud=False, payment_channel="wire_transfer", velocity_score=14.0, geo_anomaly_score=0.10, spending_deviation_score=0.0, expect="low"),
    dict(transaction_id="E13", timestamp="2024-03-01T10:00:00", amount=2000.00, is_fraud=True, payment_channel="wire_transfer", velocity_score=20.0, geo_anomaly_score=1.00, spending_deviation_score=3.0, expect="R1+R2+R3+R4"),
    dict(transaction_id="E14", timestamp="2024-03-02T10:00:00", amount=60.00, is_fraud=True, fraud_type="account_takeover", payment_channel="wire_transfer", velocity_score=None, geo_anomaly_score=None, spending_deviation_score=None, expect="R1"),
    dict(transaction_id="E15", timestamp="2024-03-03T10:00:00", amount=1.00, is_fraud=None, payment_channel=None, velocity_score=18.0, geo_anomaly_score=0.90, spending_deviation_score=0.0, expect="R2"),
    dict(transaction_id="E16", timestamp="2024-03-04T10:00:00", amount=1.01, is_fraud=None, payment_channel=None, velocity_score=None, geo_anomaly_score=None, spending_deviation_score=None, expect="low"),
    dict(transaction_id="E01", timestamp="2023-01-05T10:00:00", amount=10.00, is_fraud=False, payment_channel="card", velocity_score=1.0, geo_anomaly_score=0.10, spending_deviation_score=0.0, expect="low"),
    dict(transaction_id=None, timestamp="2023-01-06T10:00:00", amount=10.00, is_fraud=True, payment_channel="card", velocity_score=1.0, geo_anomaly_score=0.10, spending_deviation_score=0.0, expect="drop"),
    dict(transaction_id="E17", timestamp=None, amount=10.00, is_fraud=True, payment_channel="card", velocity_score=1.0, geo_anomaly_score=0.10, spending_deviation_score=0.0, expect="drop"),
    dict(transaction_id="E18", timestamp="2023-01-07T10:00:00", amount=None, is_fraud=True, payment_channel="card", velocity_score=1.0, geo_anomaly_score=0.10, spending_deviation_score=0.0, expect="drop"),
    dict(transaction_id="E19", timestamp="2023-01-08T10:00:00", amount=0.00, is_fraud=True, payment_channel="card", velocity_score=1.0, geo_anomaly_score=0.10, spending_deviation_score=0.0, expect="drop"),
    dict(transaction_id="E20", timestamp="2023-01-09T10:00:00", amount=-5.00, is_fraud=True, payment_channel="card", velocity_score=1.0, geo_anomaly_score=0.10, spending_deviation_score=0.0, expect="drop"),
]


def edge_bronze(spark):
    return bronze_rows(spark, [{k: v for k, v in r.items() if k != "expect"} for r in EDGE])
