"""Physical plans: pruned scans, pushed rule filters, one dedup shuffle, no Python."""

from __future__ import annotations

import re

from fraudflow.operators import cleaning, rules as R, summaries as S
from fraudflow.plans import reports


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    utils = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def test_summary_over_silver_reads_only_its_columns(spark, small):
    silver = reports.silver(spark, small)
    text = plan(S.payment_channel_fraud_summary(silver))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas, text
    assert all(set(f.split(":")[0] for f in s.split(",")) == {"amount", "is_fraud", "payment_channel"} for s in schemas)
    assert "PythonEval" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_rules_push_into_the_parquet_scan(spark, small):
    silver = reports.silver(spark, small)
    text = plan(R.high_risk_transactions(silver, R.DEFAULT_RULES))
    pushed = re.findall(r"PushedFilters: (.*)", text)
    assert any("Or(" in p and "velocity_score" in p for p in pushed), text


def test_validity_filter_reaches_the_standard_feed_scan(spark, small):
    text = plan(reports.refined(spark, small))
    pushed = re.findall(r"PushedFilters: (.*)", text)
    assert any("IsNotNull(transaction_id)" in p and "GreaterThan(amount,0.0)" in p for p in pushed), pushed


def test_dedup_is_one_shuffle_on_the_id(spark, small):
    text = plan(cleaning.refine(reports.bronze(spark, small)))
    exchanges = re.findall(r"Arguments: (hashpartitioning|rangepartitioning|SinglePartition)\(?([^,#]*)", text)
    assert exchanges == [("hashpartitioning", "transaction_id")], exchanges
    assert "WindowGroupLimit" in text
