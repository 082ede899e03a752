"""Streaming jobs on small made-up feed files landed one at a time."""

from __future__ import annotations

import csv
import os

import pytest

from fraudflow import schema
from fraudflow.session import settings
from fraudflow.streaming import landing

# Made-up feed lines; omitted fields stay empty.
FILES = [
    ("f1.csv", [
        dict(transaction_id="T1", timestamp="2023-01-10T12:30:00", amount="10.00", is_fraud="false", payment_channel="card"),
        dict(transaction_id="T2", timestamp="2023-01-10T12:40:00", amount="-1", is_fraud="true", payment_channel="card"),
        dict(transaction_id="T3", timestamp="2023-01-09T09:00:00", amount="5.00", is_fraud="true", payment_channel="ACH"),
    ]),
    ("f2.csv", [
        dict(transaction_id="T1", timestamp="2023-03-01T00:00:00", amount="20.00", is_fraud="true", payment_channel="card"),
        dict(transaction_id="T2", timestamp="2023-01-08T11:59:00", amount="7.00", is_fraud="false", payment_channel="UPI"),
        dict(transaction_id="T4", timestamp="2023-01-08T12:00:00", amount="3.00", is_fraud="false", payment_channel="UPI",
             velocity_score="19", geo_anomaly_score="0.9"),
    ]),
    ("f3.csv", []),
]


def _write(path, rows, header=None):
    header = header or schema.RAW_COLUMNS
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow([r.get(c, "") for c in header])


@pytest.fixture()
def lake(scratch):
    folders = {n: os.path.join(scratch, n) for n in ("landing", "bronze", "cand", "silver", "merge", "alerts", "windows", "channel")}
    os.makedirs(folders["landing"])
    folders["ck"] = os.path.join(scratch, "checkpoints")
    return folders


def _land(folder, index):
    name, rows = FILES[index]
    path = os.path.join(folder, name)
    # Legacy column order for the second file: values still bind by name.
    _write(path, rows, list(reversed(schema.RAW_COLUMNS)) if index == 1 else None)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_state_has_only_parts_enough_to_keep_all_cores_busy(spark):
    with settings(spark, {landing.SHUFFLE_PARTITIONS: "1000"}):
        with landing.state_on_disk(spark):
            parts = int(spark.conf.get(landing.SHUFFLE_PARTITIONS))
        assert spark.sparkContext.defaultParallelism <= parts < 1000
        assert spark.conf.get(landing.SHUFFLE_PARTITIONS) == "1000"
