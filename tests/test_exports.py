"""Gold tables written once per run and exported to CSV exactly."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from fraudflow.operators import cleaning, rules as R
from fraudflow.plans import layers
from rows import edge_bronze


def _read_csv(folder):
    files = glob.glob(os.path.join(folder, "*.csv"))
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as fh:
        return list(csv.reader(fh))


def test_gold_write_and_export_round_trip(spark, scratch):
    silver = cleaning.refine(edge_bronze(spark))
    gold = os.path.join(scratch, "gold")
    manifest = {r.table_name: r.row_count for r in layers.write_gold(
        spark, layers.gold_tables(silver, R.DEFAULT_RULES), gold).collect()}
    assert manifest["high_risk_transactions"] == 7
    exported = os.path.join(scratch, "exports")
    counts = {r.table_name: r.row_count for r in layers.export_gold(spark, gold, exported).collect()}
    assert counts == manifest
    lines = _read_csv(os.path.join(exported, "high_risk_transactions"))
    assert lines[0][0] == "transaction_id"
    assert [r[0] for r in lines[1:]] == ["E13", "E10", "E06", "E14", "E03", "E02", "E15"]
    stamp = {r[0]: r[1] for r in lines[1:]}["E02"]
    assert dt.datetime.fromisoformat(stamp) == dt.datetime(2023, 1, 31, 23, 59, 59, 999999)
    channels = _read_csv(os.path.join(exported, "payment_channel_fraud_summary"))
    assert [r[0] for r in channels[1:]] == ["wire_transfer", "card", "ACH", "UPI", ""]


def test_large_totals_have_no_exponent_and_text_survives(spark, scratch):
    df = spark.createDataFrame(
        [("a,\"b\"", 448700123.45, dt.datetime(2023, 1, 1, 0, 0, 0, 123456))],
        "name string, total double, at timestamp_ntz",
    )
    path = os.path.join(scratch, "out")
    assert layers.export_csv(df, path) == 1
    header, row = _read_csv(path)
    assert row == ['a,"b"', "448700123.45", "2023-01-01T00:00:00.123456"]


def test_partitioned_silver_reads_back_whole(spark, scratch):
    silver = cleaning.refine(edge_bronze(spark))
    path = os.path.join(scratch, "by_month")
    counts = layers.write_partitioned_silver(silver, path)
    assert counts.groupBy().sum("row_count").first()[0] == silver.count()
    back = layers.read_partitioned_silver(spark, path, silver.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, silver.collect()))
    layers.write_partitioned_silver(silver.where("transaction_month = 1"), path)
    assert {r.transaction_month for r in spark.read.parquet(path).collect()} == {1}


def test_numbers_become_text_before_the_rows_meet_in_one_task(spark):
    df = spark.createDataFrame([("a", 9.0), ("b", 10.5)], "transaction_id string, amount double")
    ordered = layers.plain_decimals(df, [F.col("amount").desc()])
    assert [tuple(r) for r in ordered.collect()] == [("b", "10.5"), ("a", "9")]
    plan = ordered._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Sort") < plan.index("regexp_replace")
