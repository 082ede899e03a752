"""Grouped summaries of silver transactions: the volume and fraud-rate tables.

Every summary is one ``groupBy().agg()`` whose measures come from
:mod:`fraudflow.functions.measures`, so Spark plans each as a partial
aggregation in the scan stage and a final aggregation after one small
shuffle of per-task partial results; a hot group key costs one partial row
per task, never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudflow.functions import measures as M


def summarize(df: DataFrame, keys: list[str], measures) -> DataFrame:
    """Groups ``df`` by ``keys`` (null is a group) and computes ``measures``."""
    return df.groupBy(*keys).agg(*measures)


def volume_summary(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Count, total and mean amount per group."""
    return summarize(silver, keys, M.volume_measures())


def fraud_rate_summary(silver: DataFrame, key: str) -> DataFrame:
    """Volume, fraud count and rounded fraud rate per value of ``key``."""
    return summarize(silver, [key], M.fraud_rate_measures())


def by_rate(df: DataFrame, key: str) -> DataFrame:
    """Highest rounded rate first, nulls last; ties by key ascending, null last."""
    return df.orderBy(F.col("fraud_rate_percent").desc_nulls_last(), F.col(key).asc_nulls_last())


def transaction_type_summary(silver: DataFrame) -> DataFrame:
    """Count, total and mean amount per transaction type."""
    return volume_summary(silver, ["transaction_type"])


def fraud_summary(silver: DataFrame) -> DataFrame:
    """Count, total and mean amount per fraud label (true, false, null)."""
    return volume_summary(silver, ["is_fraud"])


def monthly_summary(silver: DataFrame) -> DataFrame:
    """Count, total and mean amount per calendar month, in calendar order."""
    return volume_summary(silver, ["transaction_year", "transaction_month"]).orderBy(
        "transaction_year", "transaction_month"
    )


def location_fraud_summary(silver: DataFrame) -> DataFrame:
    """Fraud rows and their total amount per location, most fraud first."""
    fraud = silver.where(F.col("is_fraud"))
    return (
        fraud.groupBy("location")
        .agg(F.count(F.lit(1)).alias("fraud_count"), M.total_amount().alias("fraud_amount"))
        .orderBy(F.col("fraud_count").desc(), F.col("location").asc_nulls_last())
    )


def payment_channel_fraud_summary(silver: DataFrame) -> DataFrame:
    """Volume and fraud rate per payment channel, highest rate first."""
    return by_rate(fraud_rate_summary(silver, "payment_channel"), "payment_channel")


def device_fraud_summary(silver: DataFrame) -> DataFrame:
    """Volume and fraud rate per device, highest rate first."""
    return by_rate(fraud_rate_summary(silver, "device_used"), "device_used")


def merchant_category_fraud_summary(silver: DataFrame) -> DataFrame:
    """Volume and fraud rate per merchant category, highest rate first."""
    return by_rate(fraud_rate_summary(silver, "merchant_category"), "merchant_category")


def fraud_rate_by_type(silver: DataFrame) -> DataFrame:
    """Volume and fraud rate per transaction type."""
    return fraud_rate_summary(silver, "transaction_type")


def fraud_rate_by_location(silver: DataFrame) -> DataFrame:
    """Volume and fraud rate per location."""
    return fraud_rate_summary(silver, "location")


def fraud_rate_by_month(silver: DataFrame) -> DataFrame:
    """Volume and fraud rate per calendar month."""
    return summarize(silver, ["transaction_year", "transaction_month"], M.fraud_rate_measures()).orderBy(
        "transaction_year", "transaction_month"
    )


def channel_device_rollup(silver: DataFrame) -> DataFrame:
    """Fraud rate per (channel, device) pair, per channel, per device and overall.

    One ``cube`` aggregation: Spark expands each row into the four grouping
    sets before the partial aggregation, so it is still one shuffle.
    ``level`` tells a grouped-away key from a null key value.
    """
    cubed = silver.cube("payment_channel", "device_used").agg(
        F.grouping_id().alias("_gid"), *M.fraud_rate_measures()
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("pair"))
        .when(F.col("_gid") == 1, F.lit("channel"))
        .when(F.col("_gid") == 2, F.lit("device"))
        .otherwise(F.lit("total"))
    )
    return cubed.select(
        level.alias("level"),
        "payment_channel",
        "device_used",
        "transactions_count",
        "fraud_count",
        "total_amount",
        "avg_amount",
        "fraud_rate_percent",
    )


def daily_volume(silver: DataFrame) -> DataFrame:
    """Transactions, fraud rows and total amount per event date."""
    return silver.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions_count"),
        M.true_count().alias("fraud_count"),
        M.total_amount().alias("total_amount"),
    )


def hourly_fraud_profile(silver: DataFrame) -> DataFrame:
    """Fraud rate by day of week (1 Monday to 7 Sunday) and hour of event time."""
    n = F.count(F.lit(1))
    fraud = M.flag_count()
    return (
        silver.withColumns(
            {
                "day_of_week": (F.weekday("timestamp") + 1).cast("int"),
                "hour": F.hour("timestamp").cast("int"),
            }
        )
        .groupBy("day_of_week", "hour")
        .agg(
            n.alias("transactions_count"),
            fraud.alias("fraud_count"),
            M.percent(fraud, n).alias("fraud_rate_percent"),
        )
    )


def fraud_type_breakdown(silver: DataFrame) -> DataFrame:
    """Fraud rows per fraud type, with amounts and share of all fraud rows.

    The share needs the fraud total: it is taken over the already grouped
    rows (one per fraud type), never over raw rows.
    """
    grouped = (
        silver.where(F.col("is_fraud"))
        .groupBy("fraud_type")
        .agg(F.count(F.lit(1)).alias("fraud_count"), M.total_amount().alias("fraud_amount"))
    )
    total = F.sum("fraud_count").over(Window.partitionBy())
    return grouped.select(
        "fraud_type",
        "fraud_count",
        "fraud_amount",
        M.percent(F.col("fraud_count"), total).alias("share_percent"),
    )


def fraud_label_mismatch(silver: DataFrame, fill: str = "not_fraud") -> DataFrame:
    """Silver rows whose fraud label and fraud type disagree, with the kind."""
    fraud_type = F.col("fraud_type")
    typed = fraud_type.isNotNull() & (fraud_type != F.lit(fill))
    kind = (
        F.when(F.col("is_fraud") & (fraud_type == F.lit(fill)), F.lit("fraud_without_type"))
        .when((F.col("is_fraud") == F.lit(False)) & typed, F.lit("type_without_fraud"))
        .when(F.col("is_fraud").isNull() & typed, F.lit("unlabelled_with_type"))
    )
    return silver.select("transaction_id", "is_fraud", "fraud_type", kind.alias("kind")).where(
        F.col("kind").isNotNull()
    )


def score_histograms(silver: DataFrame) -> DataFrame:
    """Row counts per score bucket and fraud label for the three risk scores.

    The three scores are stacked into one column first, so all histograms
    come from a single scan and a single aggregation.
    """

    def bucket(value, kind: str):
        finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
        if kind == "whole":
            b = F.floor(value).cast("double")
        elif kind == "tenth":
            b = F.floor(value * 10).cast("double") / 10
        else:
            b = F.floor(value).cast("double")
        return F.when(value.isNull(), F.lit(None).cast("double")).when(finite, b).otherwise(value)

    stacked = silver.select(
        "is_fraud",
        F.explode(
            F.array(
                F.struct(F.lit("velocity_score").alias("score"),
                         bucket(F.col("velocity_score"), "whole").alias("bucket")),
                F.struct(F.lit("geo_anomaly_score").alias("score"),
                         bucket(F.col("geo_anomaly_score"), "tenth").alias("bucket")),
                F.struct(F.lit("spending_deviation_score").alias("score"),
                         bucket(F.col("spending_deviation_score"), "floor").alias("bucket")),
            )
        ).alias("s"),
    )
    return stacked.groupBy(F.col("s.score").alias("score"), F.col("s.bucket").alias("bucket"), "is_fraud").agg(
        F.count(F.lit(1)).alias("rows")
    )


def monthly_running_totals(monthly: DataFrame) -> DataFrame:
    """Running count and amount over the monthly summary, month by month.

    The monthly summary has one row per calendar month, so the running
    window over it is small however large silver grows.
    """
    w = Window.orderBy("transaction_year", "transaction_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    parts = [F.sum(part("total_amount")).over(w) for part in (M.exact_amount, M.large_amount)]
    return monthly.select(
        "transaction_year",
        "transaction_month",
        F.sum("transactions_count").over(w).cast("bigint").alias("running_count"),
        M.total_of(*parts).alias("running_amount"),
    )


def monthly_growth(monthly: DataFrame) -> DataFrame:
    """Change against the calendar month just before, per month of the summary."""
    prev = monthly.select(
        F.when(F.col("transaction_month") == 12, F.col("transaction_year") + 1)
        .otherwise(F.col("transaction_year"))
        .alias("transaction_year"),
        F.when(F.col("transaction_month") == 12, F.lit(1))
        .otherwise(F.col("transaction_month") + 1)
        .alias("transaction_month"),
        F.col("transactions_count").alias("prev_count"),
        F.col("total_amount").alias("prev_amount"),
    )
    joined = monthly.join(prev, ["transaction_year", "transaction_month"], "left")

    def cents(c: str):
        return (M.exact_amount(c) * 100).cast(M.WHOLE)

    count_change = M.percent(F.col("transactions_count") - F.col("prev_count"), F.col("prev_count"))
    amount, before = F.col("total_amount"), F.col("prev_amount")
    # Totals too large for exact cents are compared as doubles.
    amount_change = F.when(
        F.greatest(F.abs(amount), F.abs(before)) < M.LARGE, M.percent(cents("total_amount") - cents("prev_amount"), cents("prev_amount"))
    ).when(before != 0, F.round((amount - before) / before * 100, 2))
    return joined.select(
        "transaction_year",
        "transaction_month",
        "transactions_count",
        "total_amount",
        "prev_count",
        "prev_amount",
        count_change.alias("count_change_percent"),
        amount_change.alias("amount_change_percent"),
    ).orderBy("transaction_year", "transaction_month")


def top_rows(df: DataFrame, order, k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, with their rank from 1.

    Planned as a top-k: each task keeps its own best ``k`` rows and only
    those are merged, so no task ever sorts the whole input.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))
