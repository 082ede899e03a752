"""Small summaries of days and months that can be stored and compared later.

A sketch holds a bounded sample of hashes or values, and sketches of separate
periods can be merged.  A table of them therefore answers questions about any
periods without reading the payments again, and a new period only adds rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudflow import schema

# Hashes a theta sketch keeps, as a power of two.  Counts are exact up to that
# many accounts; beyond, they are off by about 1% of the accounts of both periods.
THETA_SIZE = 14
# Size of a quantile sketch: ranks are off by about 0.2%.
KLL_SIZE = 2000
# Points of each distribution at which two of them are compared.
POINTS = 500


def daily_sender_sketches(silver: DataFrame) -> DataFrame:
    """(day, senders): a theta sketch of each day's sending accounts, prefixed so that an empty name counts too."""
    return (
        silver.where("sender_account is not null")
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.theta_sketch_agg(F.concat(F.lit("="), "sender_account"), THETA_SIZE).alias("senders"))
    )


def returning_senders(daily: DataFrame) -> DataFrame:
    """For each pair of months: the first one's senders, and how many of them are active in the later one.

    ``daily`` comes from :func:`daily_sender_sketches`.  Months meet as one
    sketch each, so the pairs are few however many payments there were.
    """
    months = daily.groupBy(F.trunc("day", "month").alias("month")).agg(F.theta_union_agg("senders", THETA_SIZE).alias("sketch"))
    later = months.select(F.col("month").alias("later_month"), F.col("sketch").alias("later"))
    senders = F.theta_sketch_estimate("sketch")
    returning = F.theta_sketch_estimate(F.theta_intersection("sketch", "later"))
    return months.join(later, F.col("month") < F.col("later_month")).select(
        "month", "later_month", senders.alias("senders"), F.least(returning, senders).alias("returning")
    )


def monthly_score_sketches(silver: DataFrame) -> DataFrame:
    """(score, month, scored_rows, sketch): each month's distribution of every risk score, without null and NaN."""
    scores = F.explode(F.array(*[F.struct(F.lit(c).alias("score"), F.col(c).alias("value")) for c in schema.SCORES]))
    return (
        silver.select(F.trunc("timestamp", "month").alias("month"), scores.alias("s"))
        .select("month", "s.*")
        .where("value is not null and not isnan(value)")
        .groupBy("score", "month")
        .agg(F.count(F.lit(1)).alias("scored_rows"), F.kll_sketch_agg_double("value", KLL_SIZE).alias("sketch"))
    )


def score_drift(monthly: DataFrame) -> DataFrame:
    """How far each month's scores lie from those of all earlier months together.

    ``monthly`` comes from :func:`monthly_score_sketches`.  ``distance`` is the
    largest difference between the two shares of values up to any number; it is
    null for a score's first month.
    """
    earlier = monthly.select(F.col("score"), F.col("month").alias("before"), F.col("sketch").alias("old"))
    merged = (
        monthly.join(earlier, "score")
        .where("before < month")
        .groupBy("score", "month")
        .agg(F.kll_merge_agg_double("old", KLL_SIZE).alias("old"))
    )
    # Values at even steps of rank; how many of them are up to v gives the share of values up to v.
    ranks = F.array(*[F.lit(i / POINTS) for i in range(POINTS + 1)])
    steps = [F.kll_sketch_get_quantile_double(s, ranks).alias(name) for s, name in (("sketch", "new"), ("old", "old"))]
    gap = "abs(size(filter(new, x -> x <= v)) - size(filter(old, x -> x <= v)))"
    distance = F.expr(f"array_max(transform(array_union(new, old), v -> {gap})) / {POINTS}")
    compared = monthly.join(merged, ["score", "month"]).select("score", "month", *steps)
    compared = compared.select("score", "month", distance.alias("distance"))
    return monthly.join(compared, ["score", "month"], "left").select("score", "month", "scored_rows", "distance")
