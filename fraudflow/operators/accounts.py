"""Account-level views of silver: senders, receivers, pairs, shared devices.

The feed has hot accounts (one sender holds about a tenth of all rows), so
nothing here sends one account's raw rows to a single task:

* per-account aggregates use partial aggregation, and distinct counts are
  planned by Spark as a two-level aggregation on (account, other value);
* the 24-hour velocity is a difference of running totals, taken in
  (account, hour) groups;
* per-sender statistics are joined back with :func:`salted_join`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fraudflow.functions import measures as M
from fraudflow.operators.skew import salted_join

MICROS_PER_HOUR = 3_600 * 1_000_000
# From here on, running totals of amounts no longer fit a decimal.
HUGE = 1e30


def epoch_micros(ts: str | Column = "timestamp") -> Column:
    """Microseconds from 1970-01-01 00:00 on the wall clock of a ``timestamp_ntz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    # Built from the parts of the wall clock: differences of timestamps go through the session's zone.
    minutes = (F.datediff(c.cast("date"), F.lit("1970-01-01")) * 24 + F.hour(c)).cast("bigint") * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def sender_activity(silver: DataFrame) -> DataFrame:
    """Per sender (null is one group): volume, fraud, active period, receivers."""
    return silver.groupBy("sender_account").agg(
        F.count(F.lit(1)).alias("transactions_count"),
        M.total_amount().alias("total_amount"),
        M.true_count().alias("fraud_count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("receiver_account").alias("distinct_receivers"),
    )


def receiver_fan_in(silver: DataFrame) -> DataFrame:
    """Per receiver: distinct senders paying into it, volume and fraud."""
    return (
        silver.where(F.col("receiver_account").isNotNull())
        .groupBy("receiver_account")
        .agg(
            F.count_distinct("sender_account").alias("distinct_senders"),
            F.count(F.lit(1)).alias("transactions_count"),
            M.total_amount().alias("total_amount"),
            M.true_count().alias("fraud_count"),
        )
    )


def account_pair_volume(silver: DataFrame) -> DataFrame:
    """Money flow per ordered (sender, receiver) pair."""
    return (
        silver.where(F.col("sender_account").isNotNull() & F.col("receiver_account").isNotNull())
        .groupBy("sender_account", "receiver_account")
        .agg(
            F.count(F.lit(1)).alias("transactions_count"),
            M.total_amount().alias("total_amount"),
            M.true_count().alias("fraud_count"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def shared_attribute_accounts(silver: DataFrame, attribute: str) -> DataFrame:
    """Values of ``attribute`` used by two or more distinct sending accounts."""
    return (
        silver.where(F.col(attribute).isNotNull())
        .groupBy(attribute)
        .agg(
            F.count_distinct("sender_account").alias("accounts"),
            F.count(F.lit(1)).alias("transactions_count"),
            M.true_count().alias("fraud_count"),
        )
        .where(F.col("accounts") >= 2)
    )


def shared_device_accounts(silver: DataFrame) -> DataFrame:
    """Device fingerprints used by more than one sending account."""
    return shared_attribute_accounts(silver, "device_hash")


def shared_ip_accounts(silver: DataFrame) -> DataFrame:
    """IP addresses used by more than one sending account."""
    return shared_attribute_accounts(silver, "ip_address")


def self_transfers(silver: DataFrame) -> DataFrame:
    """Transactions whose sender and receiver are the same account."""
    return silver.where(F.col("sender_account") == F.col("receiver_account")).select(
        "transaction_id", "sender_account", "amount", "transaction_type", "is_fraud"
    )


def sender_velocity(silver: DataFrame, hours: int = 24, bucket_hours: int | None = None) -> DataFrame:
    """Per transaction: the sender's count and amount over the look-back window.

    The window is ``[timestamp - hours, timestamp]``, both ends included, so
    the row itself and rows at the same instant count.  It is the difference
    of two running totals: up to the row's time, and before the start of its
    window.  Each row therefore appears once as a payment and once as a mark
    at its window's start.  Running totals are taken inside buckets of ``bucket_hours`` (1) and
    the totals of earlier buckets are added, so the time needed grows in
    proportion to the rows, and a hot sender is spread over its buckets.
    ``transaction_id`` has to be unique.
    """
    width = (bucket_hours or 1) * MICROS_PER_HOUR
    huge = F.col("amount") >= HUGE
    rows = silver.where(F.col("sender_account").isNotNull()).select(
        "transaction_id",
        "sender_account",
        "timestamp",
        # Large amounts too must cancel out exactly, so they are decimals here.
        F.coalesce(M.exact_amount(), F.lit(0)).alias("_exact"),
        F.coalesce(F.when(~huge, M.large_amount().try_cast(M.WHOLE)), F.lit(0)).alias("_large"),
        # Beyond decimals, doubles have to do; their number tells whether the window holds any.
        F.when(huge, F.col("amount")).otherwise(0.0).alias("_huge"),
        huge.cast("int").alias("_huge_n"),
        epoch_micros().alias("_t"),
    )
    nothing = [F.lit(0).cast(rows.schema[c].dataType).alias(c) for c in ("_exact", "_large", "_huge", "_huge_n")]
    keys = ["transaction_id", "sender_account", "timestamp"]
    marks = rows.select(*keys, *nothing, (F.col("_t") - hours * MICROS_PER_HOUR - 1).alias("_t"), F.lit(0).alias("_n"))
    events = rows.withColumn("_n", F.lit(1)).unionByName(marks).withColumn(
        "_bucket", F.floor(F.col("_t") / F.lit(width)).cast("bigint")
    )
    measures = ["_n", "_exact", "_large", "_huge", "_huge_n"]
    inside = Window.partitionBy("sender_account", "_bucket").orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("sender_account").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = events.groupBy("sender_account", "_bucket").agg(*[F.sum(m).alias(m) for m in measures])
    before = buckets.select(
        "sender_account", "_bucket", *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"_before{m}") for m in measures]
    )
    sign = F.when(F.col("_is_row"), 1).otherwise(-1)
    running = (
        events.select(
            *keys, "_bucket", (F.col("_n") == 1).alias("_is_row"), *[F.sum(m).over(inside).alias(m) for m in measures]
        )
        .join(before, ["sender_account", "_bucket"])
        .select(*keys, *[(sign * (F.col(m) + F.col(f"_before{m}"))).alias(m) for m in measures])
    )
    large = F.sum("_large").cast("double") + F.when(F.sum("_huge_n") > 0, F.sum("_huge")).otherwise(0.0)
    return running.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("count_24h"),
        M.total_of(F.sum("_exact"), F.when(large != 0, large)).alias("amount_24h"),
    )


def sender_amount_zscore(silver: DataFrame) -> DataFrame:
    """Each transaction's amount against its sender's mean and spread.

    Sender statistics come from one partial aggregation and are joined
    back to the rows with hot senders spread over salts.
    """
    rows = silver.where(F.col("sender_account").isNotNull()).select(
        "transaction_id", "sender_account", "amount"
    )
    stats = rows.groupBy("sender_account").agg(
        F.avg("amount").alias("sender_mean"),
        F.stddev_pop("amount").alias("sender_stddev"),
        F.count(F.lit(1)).alias("_n"),
    )
    joined = salted_join(rows, stats, ["sender_account"], spread_by=["transaction_id"])
    z = F.when(
        (F.col("_n") > 1) & (F.col("sender_stddev") != 0),
        (F.col("amount") - F.col("sender_mean")) / F.col("sender_stddev"),
    )
    return joined.select(
        "transaction_id", "sender_account", "amount", "sender_mean", "sender_stddev", z.alias("zscore")
    )


def top_senders(activity: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` senders that moved the most money, with their rank."""
    order = [F.col("total_amount").desc(), F.col("sender_account").asc()]
    top = (
        activity.where(F.col("sender_account").isNotNull())
        .select("sender_account", "transactions_count", "total_amount", "fraud_count")
        .orderBy(*order)
        .limit(k)
    )
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def account_statements(silver: DataFrame) -> DataFrame:
    """Monthly statement of every account: opening balance, money in and out, closing balance.

    Balances start at 0 and may be negative.  A self-transfer counts on both
    sides; where one account is null, the other still has its entry.  Sums are
    exact, and an account meets one row per month in a task.
    """
    sides = {"in": "receiver_account", "out": "sender_account"}
    month = F.trunc("timestamp", "month").alias("month")
    entries = [silver.select(F.col(c).alias("account"), month, F.lit(side).alias("side"), "amount") for side, c in sides.items()]
    measures = []
    for side in sides:
        own = F.when(F.col("side") == side, F.col("amount"))
        measures += [
            F.count(own).alias(f"payments_{side}"),
            F.coalesce(F.sum(M.exact_amount(own)), F.lit(0)).alias(f"exact_{side}"),
            F.coalesce(F.sum(M.large_amount(own)), F.lit(0.0)).alias(f"large_{side}"),
        ]
    months = entries[0].unionByName(entries[1]).where("account is not null").groupBy("account", "month").agg(*measures)
    so_far = Window.partitionBy("account").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)

    def money(exact: Column, large: Column) -> Column:
        return M.total_of(F.coalesce(exact, F.lit(0)), F.coalesce(large, F.lit(0.0)))

    def balance(months: WindowSpec) -> Column:
        return money(*[F.sum(F.col(f"{kind}_in") - F.col(f"{kind}_out")).over(months) for kind in ("exact", "large")])

    return months.select(
        "account",
        "month",
        balance(earlier).alias("opening_balance"),
        "payments_in",
        money(F.col("exact_in"), F.col("large_in")).alias("money_in"),
        "payments_out",
        money(F.col("exact_out"), F.col("large_out")).alias("money_out"),
        balance(so_far).alias("closing_balance"),
    )
