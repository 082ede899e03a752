"""Hand-valued cases: very large and very small amounts, session zones, stopped merges.

All rows and feed files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fraudflow import schema
from fraudflow.functions import measures as M
from fraudflow.operators import accounts, quality
from fraudflow.plans import layers
from fraudflow.streaming import landing


def test_no_amount_vanishes_from_sums(spark):
    rows = [("big", 1e24), ("big", 5.0), ("huge", 1e300), ("odd", float("nan")), ("odd", 2.5), ("none", None)]
    tiny = spark.range(100_000).select(F.lit("tiny").alias("g"), F.lit(0.0000004).alias("amount"))
    df = spark.createDataFrame(rows, "g string, amount double").unionByName(tiny)
    got = {r.g: (r.total, r.mean) for r in df.groupBy("g").agg(
        M.total_amount().alias("total"), M.mean_amount().alias("mean")).collect()}
    assert got == {
        "big": (1e24, 5e23), "huge": (1e300, 1e300), "odd": (2.5, 2.5), "none": (None, None), "tiny": (0.04, 0.0),
    }


@pytest.mark.parametrize(
    "value, text",
    [(1e30, "1" + "0" * 30), (1e-12, "0.000000000001"), (-1.25e-9, "-0.00000000125"), (1234567.875, "1234567.875"),
     (1.5e10, "15000000000"), (0.1, "0.1"), (100.0, "100"), (0.0, "0"), (12345678901.25, "12345678901.25")],
)
def test_exported_numbers_have_no_exponent(spark, value, text):
    got = spark.createDataFrame([(value,)], "x double").select(layers.plain_number(F.col("x"))).first()[0]
    assert got == text and float(got) == value


def test_velocity_and_versions_ignore_the_session_zone(spark):
    times = ["2023-03-11 02:29:59", "2023-03-11 02:30:00.000001", "2023-03-12 02:30:00", "2023-03-12 03:30:00"]
    rows = [(f"T{i}", "A", dt.datetime.fromisoformat(t), 10.0**i) for i, t in enumerate(times)]
    silver = spark.createDataFrame(rows, "transaction_id string, sender_account string, timestamp timestamp_ntz, amount double")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.transaction_id: (r.count_24h, r.amount_24h) for r in accounts.sender_velocity(silver).collect()}
        shown = silver.select(quality._comparable("timestamp", schema.RAW_TYPES["timestamp"]).alias("t"))
        assert shown.distinct().count() == 4
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {"T0": (1, 1.0), "T1": (2, 11.0), "T2": (2, 110.0), "T3": (2, 1100.0)}


def feed_line(key, when, amount):
    values = {"transaction_id": key, "timestamp": when, "amount": str(amount), "is_fraud": "false"}
    return ",".join(values.get(c, "") for c in schema.RAW_COLUMNS)


def land(folder, name, lines, age_days=0.0):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.write("\n".join([",".join(schema.RAW_COLUMNS), *lines]) + "\n")
    when = 1_700_000_000 - age_days * 86_400
    os.utime(path, (when, when))
    return path


class Stopped(Exception):
    pass


def test_old_and_repeated_files_are_read_once(spark, scratch):
    folder, bronze, check = (os.path.join(scratch, n) for n in ("landing", "bronze", "checkpoint"))

    def run():
        landing.start_bronze_stream(spark, folder, bronze, check).awaitTermination()
        return sorted(r.transaction_id for r in landing.read_bronze(spark, bronze).collect())

    land(folder, "new.csv", [feed_line(" N ", "2023-01-05 10:00:00", 1)])
    assert run() == [" N "]
    land(folder, "old.csv", [feed_line("O", "2023-01-05 10:00:00", 1)], age_days=8)
    land(folder, "later.csv", [feed_line("L", "2023-01-05 10:00:00", 1)], age_days=-10)
    assert run() == [" N ", "L", "O"]
    land(folder, "new.csv", [feed_line(" N ", "2023-01-05 10:00:00", 1)], age_days=-10)
    assert run() == [" N ", "L", "O"]
