"""Versions of each transaction over the feed files that brought them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudflow import schema
from fraudflow.functions import measures as M
from fraudflow.operators import cleaning
from fraudflow.operators.accounts import MICROS_PER_HOUR, epoch_micros
from fraudflow.operators.feeds import landing_times


def silver_history(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per version of a transaction, in the order its files landed.

    Of each file, the valid row that silver would keep counts for its id.  It
    starts a new version if any raw column differs from the version before;
    nulls equal each other.  Files land at their earliest notice, ties by name;
    those without a notice come last.  A version is valid until the next one's
    file landed.  An id meets at most one row per file in a task.
    """
    columns = schema.RAW_COLUMNS
    file = schema.FEED_FILE
    in_file = Window.partitionBy("transaction_id", file).orderBy(
        *cleaning.survivor_order(lines.select(*columns))
    )
    taken = (
        lines.where(cleaning.is_valid())
        .select(*columns, file)
        .withColumn("_pick", F.row_number().over(in_file))
        .where("_pick = 1")
        .drop("_pick")
        .transform(cleaning.fill_fraud_type)
        .join(landing_times(manifest).withColumnRenamed("landed_at", "valid_from"), file, "left")
    )
    landed = Window.partitionBy("transaction_id").orderBy(F.col("valid_from").asc_nulls_last(), file)
    content = F.struct(*columns)
    return (
        taken.withColumn("_same", content.eqNullSafe(F.lag(content).over(landed)))
        .where(~F.col("_same"))
        .withColumns(
            {
                "version": F.row_number().over(landed).cast("bigint"),
                "valid_to": F.lead("valid_from").over(landed),
                "is_current": F.lead(F.lit(True)).over(landed).isNull(),
            }
        )
        .select(*columns, file, "version", "valid_from", "valid_to", "is_current")
    )


def held_at(time: Column) -> Column:
    """Whether silver held a version at ``time``; one that never landed was never held."""
    return (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))


# Each side of a payment, and its columns in the result.
SIDES = {"sender_account": ("sender_payments", "sender_fraud"), "receiver_account": ("receiver_payments", "receiver_fraud")}
WEEK = 7 * 24 * MICROS_PER_HOUR


def payments_as_of(history: DataFrame) -> DataFrame:
    """Each payment with what silver held about its sender and its receiver when it was made.

    Counts the other payments of the same account that had landed by then, and
    those labelled as fraud by then.  A payment or label that came later does
    not count.  Counts are null where the payment's own account is.

    A version adds one to its account when it lands and takes one away when it
    is replaced, so the number held at a time is a running total.  Totals are
    taken within weeks and joined by those of earlier weeks, so that a busy
    account is spread over tasks.
    """
    in_payment = Window.partitionBy("transaction_id")
    fraud = F.coalesce(F.col("is_fraud").cast("long"), F.lit(0))
    now = {c: F.max(F.when(F.col("is_current"), F.col(c))).over(in_payment).alias(f"now_{c}") for c in ("timestamp", *SIDES)}
    versions = history.select(
        "transaction_id", "timestamp", "is_fraud", "valid_from", "valid_to", "is_current", *SIDES, fraud.alias("fraud"), *now.values()
    )
    parts = []
    for side in SIDES:
        rows = versions.where(F.col(side).isNotNull())
        key = [F.lit(side).alias("side"), F.col(side).alias("account")]
        none = F.lit(None).cast("string").alias("transaction_id")
        for time, sign in (("valid_from", 1), ("valid_to", -1)):
            parts.append(
                rows.where(F.col("valid_from").isNotNull() & F.col(time).isNotNull())
                .select(*key, epoch_micros(time).alias("t"), F.lit(sign).cast("long").alias("n"), (sign * F.col("fraud")).alias("fraud"), none)
            )
        # A payment's own versions do not count for it: they are taken off where they were held.
        own = (F.col(side) == F.col(f"now_{side}")) & held_at(F.col("now_timestamp"))
        own = [F.coalesce(F.sum(F.when(own, c)).over(in_payment), F.lit(0)) for c in (F.lit(1), F.col("fraud"))]
        asked = versions.select("*", own[0].alias("own_n"), own[1].alias("own_fraud")).where(F.col("is_current") & F.col(side).isNotNull())
        parts.append(
            asked.select(
                *key, epoch_micros("timestamp").alias("t"), *[F.lit(0).cast("long").alias(c) for c in ("n", "fraud")],
                "transaction_id", "own_n", "own_fraud",
            )
        )
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part, allowMissingColumns=True)
    events = events.withColumn("week", F.floor(F.col("t") / WEEK).cast("long"))
    so_far = Window.partitionBy("side", "account", "week").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("side", "account").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = events.groupBy("side", "account", "week").agg(F.sum("n").alias("n"), F.sum("fraud").alias("fraud"))
    before = weeks.select("side", "account", "week", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in ("n", "fraud")])
    held = (
        events.withColumns({"held_n": F.sum("n").over(so_far), "held_fraud": F.sum("fraud").over(so_far)})
        .where("transaction_id is not null")
        .join(before, ["side", "account", "week"])
    )
    counts = held.groupBy("transaction_id").agg(
        *[
            F.max(F.when(F.col("side") == side, F.col(f"held_{c}") + F.col(f"before_{c}") - F.col(f"own_{c}"))).alias(name)
            for side, names in SIDES.items()
            for c, name in zip(("n", "fraud"), names)
        ]
    )
    payments = history.where("is_current").select("transaction_id", "timestamp", "is_fraud")
    return payments.join(counts, "transaction_id", "left")


# Days after a month's end at which its figures are looked at again.
AGES = (0, 30, 60, 90)


def fraud_rate_maturity(history: DataFrame) -> DataFrame:
    """Each month's volume and fraud rate as silver showed them at its end and 30, 60 and 90 days later.

    A version counts in the month of its own timestamp.  Views later than the
    last landed file are left out, since nothing is known of them yet.
    """
    latest = history.agg(F.max("valid_from")).first()[0]
    month = F.trunc("timestamp", "month")
    viewed = history.select(
        month.alias("month"), "is_fraud", "amount", "valid_from", "valid_to", F.explode(F.array(*map(F.lit, AGES))).alias("age_days")
    )
    at = F.date_add(F.add_months("month", 1), F.col("age_days")).cast("timestamp_ntz")
    return (
        viewed.where(held_at(at) & (at <= F.lit(latest).cast("timestamp_ntz")))
        .groupBy("month", "age_days")
        .agg(*M.fraud_rate_measures())
        .select("month", "age_days", "transactions_count", "total_amount", "fraud_count", "fraud_rate_percent")
    )
