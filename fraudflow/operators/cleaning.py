"""Bronze to silver: validation, deduplication, fill and calendar columns.

Silver holds one valid row per transaction id.  Rows are validated *before*
deduplication so an invalid copy can never displace a valid one, and the
survivor among valid copies is chosen by a total order on the row, so the
result never depends on partitioning or arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudflow import schema
from fraudflow.operators.skew import HOT_SHARE, hot_keys, salted_join


def is_valid(amount: str = "amount") -> Column:
    """A row carries an id, an event time and a finite, positive amount."""
    value = F.col(amount)
    present = F.col("transaction_id").isNotNull() & F.col("timestamp").isNotNull() & value.isNotNull()
    return present & (value > 0) & ~F.isnan(value) & (value != F.lit(float("inf")))


def require_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Keeps rows with a value in every required column."""
    cols = cols or schema.REQUIRED_COLUMNS
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows that may enter silver."""
    return df.where(is_valid())


def survivor_order(df: DataFrame, leading: list[Column] | None = None) -> list[Column]:
    """Total order choosing one row among copies of a transaction.

    Earliest timestamp, then smallest amount, then every remaining column in
    table order, ascending with nulls last; strings compare by code point.
    """
    lead = leading or []
    rest = [c for c in df.columns if c not in ("transaction_id", "timestamp", "amount")]
    return lead + [F.col("timestamp").asc(), F.col("amount").asc()] + [
        F.col(c).asc_nulls_last() for c in rest
    ]


def dedup_by_key(df: DataFrame, order: list[Column] | None = None, key: str = "transaction_id") -> DataFrame:
    """One row per key: the first under ``order`` (the survivor order by default).

    Planned as a window ``row_number() == 1``; Spark pushes a per-key limit
    below the shuffle, so each map task sends at most one row per key and a
    key repeated across many tasks costs no more than one row per task.
    """
    order = order or survivor_order(df)
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def fill_fraud_type(df: DataFrame, value: str = schema.FRAUD_TYPE_FILL) -> DataFrame:
    """Replaces a missing fraud type, whatever the fraud label says."""
    return df.withColumn("fraud_type", F.coalesce(F.col("fraud_type"), F.lit(value)))


def calendar_columns(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Adds event date, year, month and day of month from the wall clock.

    The event time is a ``timestamp_ntz``, so these never depend on the
    session time zone.  Existing calendar columns are replaced in place.
    """
    t = F.col(ts)
    return df.withColumns(
        {
            "transaction_date": F.to_date(t),
            "transaction_year": F.year(t),
            "transaction_month": F.month(t),
            "transaction_day": F.dayofmonth(t),
        }
    )


def refine(bronze: DataFrame, leading: list[Column] | None = None) -> DataFrame:
    """Bronze rows to silver rows: validate, deduplicate, fill, add calendar.

    Extra input columns pass through; refining silver again returns silver.
    ``leading`` decides between valid copies before the survivor order does.
    """
    return (
        bronze.transform(valid_rows)
        .transform(dedup_by_key, survivor_order(bronze, leading))
        .transform(fill_fraud_type)
        .transform(calendar_columns)
    )


def reject_reason() -> Column:
    """The first reason a bronze row fails validation; null when it is valid."""
    amount = F.col("amount")
    return (
        F.when(F.col("transaction_id").isNull(), F.lit("missing_id"))
        .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
        .when(amount.isNull(), F.lit("missing_amount"))
        .when(~is_valid(), F.lit("bad_amount"))
    )


def rejects(bronze: DataFrame, share: float | None = None) -> DataFrame:
    """Every bronze row silver leaves out, with the first reason it fails.

    Invalid rows carry their validation failure.  A valid row is a
    ``duplicate`` when it differs from its id's survivor; of k exact copies
    of the survivor, k - 1 are duplicates.  Rows here plus silver rows equal
    bronze rows.  Only rows of ids with several valid copies are compared.  Survivors come from the per-key limited deduplication and
    are joined back with hot ids spread over salts, so no id's copies are
    ever ranked in one task.
    """
    picked = ["transaction_id", "timestamp", "amount", "source_file"]
    invalid = bronze.where(~is_valid()).select(*picked, reject_reason().alias("reason"))
    valid = bronze.where(is_valid())
    cols = valid.columns
    hot = hot_keys(valid.select("transaction_id"), ["transaction_id"], share or HOT_SHARE)
    repeated = valid.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    ids = repeated.select("transaction_id")
    valid = salted_join(valid, ids, ["transaction_id"], "left_semi", spread_by=cols, hot=hot).select(*cols)
    survivors = dedup_by_key(valid).select("transaction_id", F.struct(*cols).alias("_kept"))
    tagged = salted_join(valid, survivors, ["transaction_id"], spread_by=cols, hot=hot)
    same = F.struct(*cols) == F.col("_kept")
    differing = tagged.where(~same).select(*picked, F.lit("duplicate").alias("reason"))
    extra_copies = (
        tagged.where(same)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(*picked, F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_n"))
        .select(*picked, F.lit("duplicate").alias("reason"))
    )
    return invalid.unionByName(differing).unionByName(extra_copies)
