"""Views of silver that set each payment against others of the same accounts.

Hot accounts are expected, so no job here ranks or pairs all rows of one
account in a single task.  Time is cut into buckets of fixed width; each task
sees one account's rows of one bucket, and what it needs of earlier buckets
arrives as one summary row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudflow.functions import measures as M
from fraudflow.operators.accounts import MICROS_PER_HOUR, epoch_micros, sender_velocity
from fraudflow.operators.skew import hot_keys, salted_join


def time_bucket(micros: Column, width: int) -> Column:
    return F.floor(micros / F.lit(width)).cast("bigint")


def repeated_payments(silver: DataFrame, hours: int = 24) -> DataFrame:
    """Payments that repeat one between the same accounts, with the same amount, within ``hours``.

    Each is listed with the id of the payment directly before it in its series,
    by time and then id.  Rows with a null account are in no series.  Buckets
    are as wide as the window, so the payment before is in the same bucket or
    is the last of the bucket before, which is carried over.
    """
    width = hours * MICROS_PER_HOUR
    series = ["sender_account", "receiver_account", "amount"]
    rows = silver.where(F.col("sender_account").isNotNull() & F.col("receiver_account").isNotNull()).select(
        *series, "timestamp", "transaction_id", epoch_micros().alias("_t")
    )
    rows = rows.withColumn("_bucket", time_bucket(F.col("_t"), width))
    payment = F.struct("_t", "transaction_id", "timestamp")
    carried = (
        rows.groupBy(*series, "_bucket")
        .agg(F.max(payment).alias("_last"))
        .select(*series, (F.col("_bucket") + 1).alias("_bucket"), "_last.*", F.lit(True).alias("_carried"))
    )
    in_order = Window.partitionBy(*series, "_bucket").orderBy("_t", "transaction_id")
    return (
        rows.withColumn("_carried", F.lit(False))
        .unionByName(carried)
        .withColumns(
            {
                "previous_transaction_id": F.lag("transaction_id").over(in_order),
                "_gap": F.col("_t") - F.lag("_t").over(in_order),
            }
        )
        .where(~F.col("_carried") & (F.col("_gap") <= width))
        .select("transaction_id", "timestamp", *series, "previous_transaction_id")
    )


def sender_burst_alerts(silver: DataFrame, multiple: float = 3.0) -> DataFrame:
    """Payments made while their sender is over ``multiple`` times as busy as on its median day.

    The median is taken over the days on which the sender paid at all; it is
    compared with the sender's payments in the 24 hours up to the row.
    """
    usual = (
        silver.where(F.col("sender_account").isNotNull())
        .groupBy("sender_account", F.to_date("timestamp").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("sender_account")
        .agg(F.median("_n").alias("median_daily_count"))
    )
    busy = sender_velocity(silver, hours=24).select("transaction_id", "sender_account", "timestamp", "count_24h")
    return (
        salted_join(busy, usual, ["sender_account"], spread_by=["transaction_id"])
        .where(F.col("count_24h") > multiple * F.col("median_daily_count"))
        .select("transaction_id", "sender_account", "timestamp", "count_24h", "median_daily_count")
    )


def account_sessions(silver: DataFrame, gap_hours: float = 1.0) -> DataFrame:
    """Bursts of payments of one sender, each at most ``gap_hours`` after the one before.

    Every payment with a sender is in exactly one session; a lone one starts
    and ends its own.  A session is numbered by the starts so far, counted
    within days and joined by those of earlier days, and then aggregated, so
    that even a session of very many payments needs no task of its own.
    """
    rows = silver.where(F.col("sender_account").isNotNull()).select(
        "sender_account", "timestamp", "amount", "location", "is_fraud", epoch_micros().alias("_t")
    )
    rows = rows.withColumn("_day", time_bucket(F.col("_t"), 24 * MICROS_PER_HOUR))
    in_day = Window.partitionBy("sender_account", "_day").orderBy("_t")
    by_day = Window.partitionBy("sender_account").orderBy("_day")
    ends = rows.groupBy("sender_account", "_day").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    gap = int(gap_hours * MICROS_PER_HOUR)
    goes_on = F.coalesce(F.col("_first") - F.lag("_last").over(by_day) <= gap, F.lit(False))
    ends = ends.select("sender_account", "_day", "_first", goes_on.alias("_goes_on"))
    # Of payments at one instant, the first in order opens the session for all.
    starts = (F.col("_t") - F.lag("_t").over(in_day) > gap).cast("int")
    marked = rows.withColumn("_start", F.coalesce(starts, F.lit(0)))
    counts = marked.groupBy("sender_account", "_day").agg(F.sum("_start").alias("_starts")).join(ends, ["sender_account", "_day"])
    opened = F.sum(F.col("_starts") + (~F.col("_goes_on")).cast("int")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    before = counts.select("sender_account", "_day", (opened - F.col("_starts")).alias("_before"))
    return (
        marked.withColumn("_number", F.sum("_start").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .join(before, ["sender_account", "_day"])
        .groupBy("sender_account", (F.col("_number") + F.col("_before")).alias("_session"))
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count(F.lit(1)).alias("payments_count"),
            M.total_amount().alias("total_amount"),
            F.count_distinct("location").alias("locations"),
            M.true_count().alias("fraud_count"),
        )
        .drop("_session")
    )


# Columns whose first use by a sender is a feature, and the feature's name.
FIRST_USES = {"receiver_account": "new_receiver", "device_hash": "new_device", "location": "new_location"}


def transaction_features(silver: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Each payment against its sender's payments at strictly earlier times.

    Gives their number, the seconds since the latest, the amount over their
    mean amount, and whether receiver, device and location are new.  Later
    payments never change a row.  A null sender has no history: all its
    features are null.
    """
    values = list(FIRST_USES)
    rows = silver.select(
        "transaction_id", "is_fraud", "sender_account", "amount", *values, epoch_micros().alias("_t")
    ).withColumn("_bucket", time_bucket(F.col("_t"), bucket_hours * MICROS_PER_HOUR))
    known = rows.where(F.col("sender_account").isNotNull())

    # History inside the row's bucket, then that of all earlier buckets.
    earlier_rows = Window.partitionBy("sender_account", "_bucket").orderBy("_t").rangeBetween(
        Window.unboundedPreceding, -1
    )
    earlier_buckets = Window.partitionBy("sender_account").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = known.groupBy("sender_account", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"), F.max("_t").alias("_last")
    )
    before = buckets.select(
        "sender_account",
        "_bucket",
        F.sum("_n").over(earlier_buckets).alias("_n_before"),
        F.sum("_sum").over(earlier_buckets).alias("_sum_before"),
        F.max("_last").over(earlier_buckets).alias("_last_before"),
    )
    found = known.withColumns(
        {
            "_n": F.count(F.lit(1)).over(earlier_rows),
            "_sum": F.sum("amount").over(earlier_rows),
            "_last": F.max("_t").over(earlier_rows),
        }
    ).join(before, ["sender_account", "_bucket"])

    for value, feature in FIRST_USES.items():
        first = (
            known.where(F.col(value).isNotNull())
            .groupBy("sender_account", value)
            .agg(F.min("_t").alias(f"_first_{value}"))
        )
        keys = ["sender_account", value]
        found = salted_join(found, first, keys, "left", spread_by=["transaction_id"], hot=hot_keys(known, keys))
        found = found.withColumn(feature, F.col("_t") == F.col(f"_first_{value}"))

    count = F.col("_n") + F.coalesce("_n_before", F.lit(0))
    total = F.coalesce("_sum", F.lit(0.0)) + F.coalesce("_sum_before", F.lit(0.0))
    features = found.select(
        "transaction_id",
        "is_fraud",
        count.alias("earlier_count"),
        ((F.col("_t") - F.coalesce("_last", "_last_before")) / F.lit(1e6)).alias("seconds_since_previous"),
        F.when(count > 0, F.col("amount") / (total / count)).alias("amount_ratio"),
        *FIRST_USES.values(),
    )
    unknown = rows.where(F.col("sender_account").isNull()).select("transaction_id", "is_fraud")
    return features.unionByName(unknown, allowMissingColumns=True)


def circular_transfers(silver: DataFrame, hours: int = 72) -> DataFrame:
    """Chains of two or three payments that bring money back to its first sender within ``hours``.

    Times strictly increase along a chain and its senders all differ.  Buckets
    are as wide as the window, so a chain lies in the bucket it starts in and
    the next; every payment is dealt to both buckets it can belong to.

    Chains of three are found around their least busy account: payments into
    and out of it are paired, then matched with the payment between the other
    two.  A hot account is thus never the middle of a pair unless all three
    accounts are as hot.
    """
    width = hours * MICROS_PER_HOUR
    payments = silver.where(F.col("sender_account") != F.col("receiver_account")).select(
        F.col("sender_account").alias("src"),
        F.col("receiver_account").alias("dst"),
        epoch_micros().alias("t"),
        F.struct(epoch_micros().alias("t"), "transaction_id", "timestamp", "amount").alias("p"),
    )
    home = time_bucket(F.col("t"), width)
    dealt = payments.select("*", F.explode(F.array(home - 1, home)).alias("cell"))
    starts_here = time_bucket(F.col("first.t"), width) == F.col("cell")
    in_time = F.col("last.t") - F.col("first.t") <= width

    there = dealt.select("cell", "src", "dst", F.col("p").alias("first"))
    back = dealt.select("cell", F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("p").alias("last"))
    pairs = (
        there.join(back, ["cell", "src", "dst"])
        .where((F.col("first.t") < F.col("last.t")) & in_time & starts_here)
        .select("first", F.col("last").alias("second"), F.lit(None).cast(there.schema["first"].dataType).alias("third"),
                "last", F.col("src").alias("start_account"))
    )

    activity = (
        dealt.select("cell", F.explode(F.array("src", "dst")).alias("account"))
        .groupBy("cell", "account")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def rank(end: str) -> DataFrame:
        return activity.select("cell", F.col("account").alias(end), F.struct("n", "account").alias(f"{end}_rank"))

    ranked = dealt.join(rank("src"), ["cell", "src"]).join(rank("dst"), ["cell", "dst"])
    into = ranked.where("dst_rank < src_rank").select(
        "cell", F.col("dst").alias("middle"), F.col("src").alias("a"), F.col("p").alias("p_in")
    )
    out = ranked.where("src_rank < dst_rank").select(
        "cell", F.col("src").alias("middle"), F.col("dst").alias("b"), F.col("p").alias("p_out")
    )
    closing = dealt.select("cell", F.col("src").alias("b"), F.col("dst").alias("a"), F.col("p").alias("p_close"))
    near = F.abs(F.col("p_in.t") - F.col("p_out.t")) <= width
    # The three payments follow each other in a ring; the earliest starts the chain.
    t_in, t_out, t_close = F.col("p_in.t"), F.col("p_out.t"), F.col("p_close.t")
    chain = (
        F.when((t_in < t_out) & (t_out < t_close), F.struct(*_chain("p_in", "p_out", "p_close", "a")))
        .when((t_out < t_close) & (t_close < t_in), F.struct(*_chain("p_out", "p_close", "p_in", "middle")))
        .when((t_close < t_in) & (t_in < t_out), F.struct(*_chain("p_close", "p_in", "p_out", "b")))
    )
    triples = (
        into.join(out, ["cell", "middle"])
        .where(near & (F.col("a") != F.col("b")))
        .join(closing, ["cell", "a", "b"])
        .select("cell", chain.alias("chain"))
        .where(F.col("chain").isNotNull())
        .select("cell", "chain.*")
        .where(in_time & starts_here)
        .drop("cell")
    )
    return pairs.unionByName(triples).select(
        F.col("first.transaction_id").alias("first_transaction_id"),
        F.col("second.transaction_id").alias("second_transaction_id"),
        F.col("third.transaction_id").alias("third_transaction_id"),
        "start_account",
        F.col("first.timestamp").alias("started_at"),
        F.col("last.timestamp").alias("ended_at"),
        F.least("first.amount", "second.amount", "third.amount").alias("min_amount"),
    )


def _chain(first: str, second: str, third: str, start: str) -> list[Column]:
    return [
        F.col(first).alias("first"),
        F.col(second).alias("second"),
        F.col(third).alias("third"),
        F.col(third).alias("last"),
        F.col(start).alias("start_account"),
    ]
