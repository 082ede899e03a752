"""Typing of text cells and reading CSV feed files by header name."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import Row

from fraudflow import schema
from fraudflow.plans import layers
from fraudflow.sources import feed

LEGACY_ORDER = [
    "transaction_id", "amount", "timestamp", "is_fraud", "fraud_type", "sender_account", "receiver_account",
    "payment_channel", "device_used", "location", "merchant_category", "transaction_type", "velocity_score",
    "geo_anomaly_score", "spending_deviation_score", "ip_address", "device_hash", "extra_feature",
]


def text_frame(spark, rows):
    """Legacy text lines from made-up cells."""
    cells = [{c: r.get(c) for c in LEGACY_ORDER} | {"feed_file": "lgc.csv"} for r in rows]
    return spark.createDataFrame([Row(**c) for c in cells], ", ".join(f"{c} string" for c in LEGACY_ORDER + ["feed_file"]))


def typed(spark, **cells):
    return feed.type_text_lines(text_frame(spark, [cells])).first()


@pytest.mark.parametrize(
    "text, value",
    [
        ("12.5", 12.5), ("  19722.74 ", 19722.74), ("1.5395e+02", 153.95), ("-3", -3.0), (".5", 0.5),
        ("12.", 12.0), ("+7", 7.0), ("1,234.00", None), ("$12.00", None), ("abc", None), ("1.2.3", None),
        ("-", None), ("", None),
    ],
)
def test_numbers(spark, text, value):
    assert typed(spark, amount=text).amount == value


def test_special_numbers(spark):
    import math

    assert math.isnan(typed(spark, amount="NaN").amount)
    assert typed(spark, amount="infinity").amount == float("inf")
    assert typed(spark, amount="-Infinity").amount == float("-inf")


@pytest.mark.parametrize(
    "text, value",
    [
        ("2023-05-01 10:00:00", dt.datetime(2023, 5, 1, 10, 0)),
        ("2023-05-01T10:00:00.123456", dt.datetime(2023, 5, 1, 10, 0, 0, 123456)),
        ("2023-05-01T10:00:00+02:00", dt.datetime(2023, 5, 1, 10, 0)),
        ("2023-05-01T10:00:00Z", dt.datetime(2023, 5, 1, 10, 0)),
        (" 2023-05-01 10:00:00 ", dt.datetime(2023, 5, 1, 10, 0)),
        ("01/05/2023 10:00", None),
        ("2023-02-30 10:00:00", None),
    ],
)
def test_timestamps_keep_wall_clock(spark, text, value):
    assert typed(spark, timestamp=text).timestamp == value


@pytest.mark.parametrize(
    "text, value",
    [("True", True), ("false", False), (" 1 ", True), ("0", False), ("no", False), ("Y", True),
     ("unknown", None), ("N/A", None)],
)
def test_fraud_labels(spark, text, value):
    assert typed(spark, is_fraud=text).is_fraud is value


def test_bad_cells_in_legacy_order_and_ids_trimmed(spark):
    row = typed(spark, transaction_id=" tx01 ", amount="abc", timestamp="01/05/2023 10:00",
                is_fraud="maybe", velocity_score="high", location=" Calder ")
    assert row.transaction_id == "tx01"
    assert row.location == " Calder "
    assert row.bad_cells == ["amount", "timestamp", "is_fraud", "velocity_score"]


def _write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if r.get(c) is None else r[c] for c in header])


def _line(i, **over):
    # Made-up feed line for the test, with a padded, quoted, non-ASCII place name.
    base = {c: None for c in schema.RAW_COLUMNS}
    base.update(transaction_id=f"T{i}", timestamp="2023-01-01T00:00:00.000001", amount="10.5",
                is_fraud="false", payment_channel="card", location=" Säo, \"Brevo\" ")
    base.update(over)
    return base


def test_columns_bind_by_header_name(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    _write_csv(os.path.join(folder, "a.csv"), schema.RAW_COLUMNS, [_line(1)])
    _write_csv(os.path.join(folder, "b.csv"), list(reversed(schema.RAW_COLUMNS)), [_line(2, amount="20")])
    _write_csv(os.path.join(folder, "c.csv"), LEGACY_ORDER, [])
    rows = {r.transaction_id: r for r in feed.read_feed_csv(spark, folder).collect()}
    assert set(rows) == {"T1", "T2"}
    assert rows["T2"].amount == 20.0 and rows["T1"].amount == 10.5
    assert rows["T1"].location == ' Säo, "Brevo" '
    assert rows["T1"].timestamp == dt.datetime(2023, 1, 1, 0, 0, 0, 1)
    assert rows["T2"].source_file.endswith("/b.csv")


def test_missing_column_fails_before_any_write(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    header = [c for c in schema.RAW_COLUMNS if c != "amount"]
    _write_csv(os.path.join(folder, "a.csv"), header, [_line(1)])
    bronze = os.path.join(scratch, "bronze")
    with pytest.raises(feed.MissingColumnError, match="amount"):
        layers.ingest_bronze(spark, folder, bronze)
    assert not os.path.exists(bronze)


def test_rerun_replaces_bronze(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    _write_csv(os.path.join(folder, "a.csv"), schema.RAW_COLUMNS, [_line(1), _line(2), _line(3)])
    bronze = os.path.join(scratch, "bronze")
    assert layers.ingest_bronze(spark, folder, bronze).count() == 3
    _write_csv(os.path.join(folder, "a.csv"), schema.RAW_COLUMNS, [_line(4)])
    again = layers.ingest_bronze(spark, folder, bronze)
    assert [r.transaction_id for r in again.collect()] == ["T4"]
    assert again.columns == schema.BRONZE_COLUMNS
    assert again.select("ingestion_time").distinct().count() == 1


def test_output_inside_input_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        layers.ingest_bronze(spark, scratch, os.path.join(scratch, "bronze"))
