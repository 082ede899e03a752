"""Jobs over a folder of landed tables, each returning one report DataFrame.

Every job takes a session and the folder holding the landed Parquet tables
(``txn_feed``, ``txn_feed_text``, ``feed_manifest``, ``risk_rules``) and
derives what it needs with Spark: the delivered lines of both layouts,
bronze rows with lineage, silver rows, and from silver the report.  Jobs
that write tables put them under the session's shared checkpoint folder.
"""

from __future__ import annotations

import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudflow import schema
from fraudflow.functions import parsing
from fraudflow.operators import (
    accounts as A,
    audit,
    backtest,
    behaviour,
    cleaning,
    communities,
    distribution as D,
    feeds,
    graph,
    history,
    models,
    money_trail,
    outliers,
    quality,
    rules as R,
    sketches,
    suggestions,
    summaries as S,
)
from fraudflow.plans import layers, published, star
from fraudflow.session import small_scans, work_path
from fraudflow.sources import feed

# Landed table names.
STANDARD_FEED = "txn_feed"
LEGACY_FEED = "txn_feed_text"
MANIFEST = "feed_manifest"
RULES = "risk_rules"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line of both layouts, typed, with ``feed_file``."""
    return feed.landed_lines(read_table(spark, folder, STANDARD_FEED), read_table(spark, folder, LEGACY_FEED))


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of the landed feed: raw fields, load time and source file."""
    return layers.landed_bronze(read_table(spark, folder, STANDARD_FEED), read_table(spark, folder, LEGACY_FEED))


def bronze_table(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze table of the landed feed, materialised once per input.

    Written as Parquet under the shared folder, keyed by a fingerprint of
    the input files, so reports over bronze start from a plain scan instead
    of re-typing both feed layouts.
    """
    fingerprint = input_fingerprint(spark, folder, [STANDARD_FEED, LEGACY_FEED])
    path = _scratch(spark, folder, "bronze", f"landed-{fingerprint}")
    return layers.materialize(spark, bronze(spark, folder), path)


def refined(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows refined from the bronze table (no silver table written)."""
    return cleaning.refine(bronze_table(spark, folder))


def code_version() -> bytes:
    """Source of what bronze and silver are made by, so that changing it retires stored tables."""
    return "".join(inspect.getsource(module) for module in (cleaning, feed, parsing, layers, schema)).encode()


def input_fingerprint(spark: SparkSession, folder: str, tables: list[str]) -> str:
    """Digest of the files behind ``tables``: paths, sizes and modification times.

    Lists file metadata only (as Spark's own file index does); no data is read.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha1(code_version())
    for name in tables:
        root = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        files = root.getFileSystem(conf).listFiles(root, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:16]


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """The silver table of the landed feed, materialised once per input.

    The first call refines the landed tables and writes silver as Parquet
    under the shared folder, keyed by a fingerprint of the input files;
    later calls on unchanged input read that table, so every report over
    silver gets column pruning and filter pushdown instead of repeating
    the deduplication shuffle.  Changed input gets a new table.
    """
    fingerprint = input_fingerprint(spark, folder, [STANDARD_FEED, LEGACY_FEED])
    path = _scratch(spark, folder, "silver", f"landed-{fingerprint}")
    with small_scans(spark):
        return layers.materialize(spark, cleaning.refine(bronze(spark, folder)), path)


def rules(spark: SparkSession, folder: str) -> list[R.Rule]:
    return R.load_rules(read_table(spark, folder, RULES))


def _scratch(spark: SparkSession, folder: str, *parts: str) -> str:
    """A stable path under the shared folder for tables derived from ``folder``."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, tag, *parts)


# Volume and fraud-rate summaries.

def transaction_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.transaction_type_summary(silver(spark, folder))


def fraud_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.fraud_summary(silver(spark, folder))


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.monthly_summary(silver(spark, folder))


def location_fraud_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.location_fraud_summary(silver(spark, folder))


def payment_channel_fraud_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.payment_channel_fraud_summary(silver(spark, folder))


def device_fraud_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.device_fraud_summary(silver(spark, folder))


def merchant_category_fraud_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.merchant_category_fraud_summary(silver(spark, folder))


def fraud_rate_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return S.fraud_rate_by_type(silver(spark, folder))


def fraud_rate_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return S.fraud_rate_by_location(silver(spark, folder))


def fraud_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return S.fraud_rate_by_month(silver(spark, folder))


def channel_device_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return S.channel_device_rollup(silver(spark, folder))


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return S.daily_volume(silver(spark, folder))


def hourly_fraud_profile(spark: SparkSession, folder: str) -> DataFrame:
    return S.hourly_fraud_profile(silver(spark, folder))


def fraud_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return S.fraud_type_breakdown(silver(spark, folder))


def fraud_label_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return S.fraud_label_mismatch(silver(spark, folder))


def score_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return S.score_histograms(silver(spark, folder))


def cumulative_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return S.monthly_running_totals(S.monthly_summary(silver(spark, folder)))


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return S.monthly_growth(S.monthly_summary(silver(spark, folder)))


def first_months(spark: SparkSession, folder: str) -> DataFrame:
    return S.monthly_summary(silver(spark, folder)).limit(12)


def top_fraud_locations(spark: SparkSession, folder: str) -> DataFrame:
    order = [F.col("fraud_count").desc(), F.col("location").asc_nulls_last()]
    return S.top_rows(S.location_fraud_summary(silver(spark, folder)), order, 10)


def table_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return silver(spark, folder).limit(n)


# Rules and the high-risk review list.

def high_risk_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return R.high_risk_transactions(silver(spark, folder), rules(spark, folder))


def top_high_risk(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    listed = R.high_risk_transactions(silver(spark, folder), rules(spark, folder))
    return S.top_rows(listed, [F.col("amount").desc(), F.col("transaction_id").asc()], k)


def rules_table_matches(spark: SparkSession, folder: str) -> DataFrame:
    return R.rule_matches(silver(spark, folder), rules(spark, folder))


def rule_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.rule_match_counts(silver(spark, folder), rules(spark, folder))


def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return R.rule_overlap(silver(spark, folder), rules(spark, folder))


def rule_precision(spark: SparkSession, folder: str) -> DataFrame:
    return R.rule_precision(silver(spark, folder), rules(spark, folder))


def unlabelled_high_risk(spark: SparkSession, folder: str) -> DataFrame:
    return R.unlabelled_high_risk(silver(spark, folder), rules(spark, folder))


def high_risk_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return R.high_risk_by_channel(silver(spark, folder), rules(spark, folder))


def high_risk_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.high_risk_by_month(R.high_risk_transactions(silver(spark, folder), rules(spark, folder)))


def velocity_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return R.velocity_threshold_sweep(silver(spark, folder))


# Accounts.

def sender_activity(spark: SparkSession, folder: str) -> DataFrame:
    return A.sender_activity(silver(spark, folder))


def receiver_fan_in(spark: SparkSession, folder: str) -> DataFrame:
    return A.receiver_fan_in(silver(spark, folder))


def account_pair_volume(spark: SparkSession, folder: str) -> DataFrame:
    return A.account_pair_volume(silver(spark, folder))


def shared_device_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return A.shared_device_accounts(silver(spark, folder))


def shared_ip_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return A.shared_ip_accounts(silver(spark, folder))


def self_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return A.self_transfers(silver(spark, folder))


def sender_velocity_24h(spark: SparkSession, folder: str) -> DataFrame:
    return A.sender_velocity(silver(spark, folder), hours=24)


def sender_amount_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return A.sender_amount_zscore(silver(spark, folder))


def top_senders(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_senders(A.sender_activity(silver(spark, folder)))


def repeated_payments(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.repeated_payments(silver(spark, folder))


def sender_burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.sender_burst_alerts(silver(spark, folder))


def circular_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.circular_transfers(silver(spark, folder))


def account_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.account_sessions(silver(spark, folder))


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every account's monthly statements, replacing earlier ones."""
    path = _scratch(spark, folder, "account_statements")
    A.account_statements(silver(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fraud_money_trail(spark: SparkSession, folder: str) -> DataFrame:
    return money_trail.fraud_money_trail(silver(spark, folder))


def transaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the feature table for fraud models, replacing an earlier one."""
    path = _scratch(spark, folder, "transaction_features")
    behaviour.transaction_features(silver(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Distributions and sketches.

def amount_percentiles_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return D.amount_percentiles_by_channel(silver(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return D.approx_amount_quantiles(silver(spark, folder))


def approx_distinct_senders_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return D.approx_distinct_senders_by_location(silver(spark, folder))


def approx_top_receivers(spark: SparkSession, folder: str) -> DataFrame:
    return D.top_receivers(silver(spark, folder))


def returning_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Stores each day's sketch of senders and compares months by them."""
    path = _scratch(spark, folder, "sketches", "daily_senders")
    sketches.daily_sender_sketches(silver(spark, folder)).write.mode("overwrite").parquet(path)
    return sketches.returning_senders(spark.read.parquet(path))


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stores each month's sketches of the risk scores and compares months by them."""
    path = _scratch(spark, folder, "sketches", "monthly_scores")
    sketches.monthly_score_sketches(silver(spark, folder)).write.mode("overwrite").parquet(path)
    return sketches.score_drift(spark.read.parquet(path))


# Graphs.

def account_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.account_components(silver(spark, folder))


def fraud_ring_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.fraud_ring_components(silver(spark, folder))


def account_rank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.account_rank(silver(spark, folder))


def dense_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    return graph.dense_account_groups(silver(spark, folder))


def device_account_graph(spark: SparkSession, folder: str) -> DataFrame:
    return graph.device_account_graph(silver(spark, folder))


# Models.

def _model_path(spark: SparkSession, folder: str) -> str:
    return _scratch(spark, folder, "models", "fraud_trees")


def fraud_classifier_train(spark: SparkSession, folder: str) -> DataFrame:
    """Trains the classifier, saves it for scoring, returns held-out metrics."""
    model, metrics = models.train_classifier(silver(spark, folder))
    model.write().overwrite().save(_model_path(spark, folder))
    return metrics


def fraud_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every silver row with the saved classifier and writes the scores as a table.

    Trains the classifier first only where none was saved; one that is there
    but cannot be read is an error.
    """
    from pyspark.ml import PipelineModel

    path = _model_path(spark, folder)
    if not layers.exists(spark, f"{path}/metadata/_SUCCESS"):
        fraud_classifier_train(spark, folder)
    model = PipelineModel.load(path)
    scores_path = _scratch(spark, folder, "fraud_scores")
    models.score(model, silver(spark, folder)).write.mode("overwrite").parquet(scores_path)
    return spark.read.parquet(scores_path)


def unusual_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Writes a score for every payment, replacing earlier ones."""
    path = _scratch(spark, folder, "unusual_payments")
    outliers.unusual_payments(silver(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.score_segments(silver(spark, folder))


# Data quality and feed bookkeeping.

def text_feed_typing(spark: SparkSession, folder: str) -> DataFrame:
    return feed.type_text_lines(read_table(spark, folder, LEGACY_FEED), keep=[schema.FEED_FILE])


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(bronze_table(spark, folder))


def dimension_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dimension_value_profile(silver(spark, folder))


def duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_id_report(bronze_table(spark, folder), "source_file")


def conflicting_copies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_copies(bronze_table(spark, folder))


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.feed_reconciliation(delivered_lines(spark, folder), read_table(spark, folder, MANIFEST))


def feed_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.feed_schema_check(read_table(spark, folder, MANIFEST))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.late_arrivals(delivered_lines(spark, folder), read_table(spark, folder, MANIFEST))


def silver_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantine of bronze rows silver leaves out, next to silver."""
    path = _scratch(spark, folder, "silver", "rejects")
    cleaning.rejects(bronze_table(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Audits.

def audit_raw(spark: SparkSession, folder: str) -> DataFrame:
    lines = delivered_lines(spark, folder).select(*schema.RAW_COLUMNS)
    raw_fields = read_table(spark, folder, STANDARD_FEED).select(*schema.RAW_COLUMNS)
    counted = lines.agg(F.count(F.lit(1)).alias("row_count"))
    return audit.audit_table(raw_fields, "raw", row_count=counted)


def audit_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_table(bronze_table(spark, folder), "bronze")


def audit_silver(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_table(silver(spark, folder), "silver")


def audit_gold(spark: SparkSession, folder: str) -> DataFrame:
    refined = silver(spark, folder)
    return audit.audit_tables(layers.gold_tables(refined, rules(spark, folder)))


# Layer writes.

def silver_refine(spark: SparkSession, folder: str) -> DataFrame:
    """Refines the landed bronze rows and replaces the silver table."""
    path = _scratch(spark, folder, "silver", "transactions")
    silver_rows = refined(spark, folder)
    with small_scans(spark):
        silver_rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def gold_volume_tables(spark: SparkSession, folder: str) -> DataFrame:
    refined = silver_refine(spark, folder)
    return layers.write_gold(spark, layers.volume_tables(refined), _scratch(spark, folder, "gold"))


def gold_fraud_analysis(spark: SparkSession, folder: str) -> DataFrame:
    refined = silver_refine(spark, folder)
    return layers.write_gold(
        spark, layers.fraud_tables(refined, rules(spark, folder)), _scratch(spark, folder, "gold")
    )


def silver_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    return layers.write_partitioned_silver(silver(spark, folder), _scratch(spark, folder, "silver", "by_month"))


def export_gold_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the eight gold tables and exports each as one headered CSV file."""
    refined = silver_refine(spark, folder)
    gold_root = _scratch(spark, folder, "gold")
    layers.write_gold(spark, layers.gold_tables(refined, rules(spark, folder)), gold_root)
    return layers.export_gold(spark, gold_root, _scratch(spark, folder, "exports"))


def silver_history(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every version of each transaction, replacing an earlier table."""
    path = _scratch(spark, folder, "silver", "history")
    versions = history.silver_history(delivered_lines(spark, folder), read_table(spark, folder, MANIFEST))
    versions.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def payments_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return history.payments_as_of(silver_history(spark, folder))


def fraud_rate_maturity(spark: SparkSession, folder: str) -> DataFrame:
    return history.fraud_rate_maturity(silver_history(spark, folder))


def published_layers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publishes bronze, silver and gold under ``root``, by default a fixed place in the shared folder."""
    root = root or _scratch(spark, folder, "published")
    return published.publish_layers(spark, bronze(spark, folder), rules(spark, folder), root)


def layer_validation(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Checks the published tables as they are stored; publishes them first only where none are."""
    root = root or _scratch(spark, folder, "published")
    if not layers.exists(spark, root):
        published_layers(spark, folder, root)
    return published.validate_layers(spark, delivered_lines(spark, folder), rules(spark, folder), root)


def reporting_star_schema(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publishes silver as facts and dimensions under ``root``, by default a fixed place in the shared folder."""
    root = root or _scratch(spark, folder, "star")
    return star.publish_star(spark, silver(spark, folder), rules(spark, folder), root)


def rule_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return suggestions.rule_suggestions(silver(spark, folder), rules(spark, folder))


def fraud_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return backtest.fraud_model_backtest(silver(spark, folder))


def account_communities(spark: SparkSession, folder: str) -> DataFrame:
    return communities.account_communities(silver(spark, folder))
