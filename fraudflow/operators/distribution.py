"""Amount distributions: exact percentiles, sketches and heavy hitters.

Exact percentiles avoid gathering a group's amounts in one task: amounts
are counted per (group, amount), those counts are summed into fixed
logarithmic buckets (a bounded number per group whatever the data size),
the bucket holding each target rank is found from the bucket counts, and
only the distinct amounts of that one bucket are ranked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fixed buckets per factor of ten of a value, for the exact percentile search.
BUCKETS_PER_DECADE = 200
# Bucket shared by zero and negative values.
NON_POSITIVE_BUCKET = -(10**9)


def _bucket(value):
    return (
        F.when(value > 0, F.floor(F.log10(value) * BUCKETS_PER_DECADE))
        .otherwise(F.lit(NON_POSITIVE_BUCKET))
        .cast("bigint")
    )


def exact_percentiles(df: DataFrame, key: str, value: str, percents: list[int]) -> DataFrame:
    """Nearest-rank percentiles per group: (key, p, value, rows).

    For each ``p`` the value is the smallest one with at least p% of the
    group's values at or below it; ``p`` = 100 gives the largest value.
    Null values are ignored; a null key is a group of its own.
    """
    base = df.where(F.col(value).isNotNull()).select(F.col(key).alias("_key"), F.col(value).alias("_v"))
    counts = (
        base.groupBy("_key", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_b", _bucket(F.col("_v")))
    )
    buckets = counts.groupBy("_key", "_b").agg(F.sum("_c").alias("_bc"))
    upto = Window.partitionBy("_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = buckets.select(
        "_key",
        "_b",
        (F.sum("_bc").over(upto) - F.col("_bc")).alias("_before"),
        F.sum("_bc").over(upto).alias("_through"),
        F.sum("_bc").over(Window.partitionBy("_key")).alias("_n"),
    )
    targets = cum.select("*", F.explode(F.array(*[F.lit(p) for p in percents])).alias("p")).withColumn(
        "_rank", F.floor((F.col("p") * F.col("_n") + 99) / 100).cast("bigint")
    )
    hit = targets.where((F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_through"))).select(
        F.col("_key").alias("_hk"), F.col("_b").alias("_hb"), "p", "_before", "_rank", "_n"
    )
    inside = counts.join(hit, counts["_key"].eqNullSafe(hit["_hk"]) & (counts["_b"] == hit["_hb"]))
    within = (
        Window.partitionBy("_key", "_b", "p").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = inside.select(
        "_key", "p", "_v", "_rank", "_n", (F.col("_before") + F.sum("_c").over(within)).alias("_cum")
    )
    return (
        ranked.where(F.col("_cum") >= F.col("_rank"))
        .groupBy("_key", "p")
        .agg(F.min("_v").alias("value"), F.max("_n").alias("rows"))
        .withColumnRenamed("_key", key)
    )


def amount_percentiles_by_channel(silver: DataFrame) -> DataFrame:
    """Exact p50, p90, p99 and the largest amount per payment channel."""
    pct = exact_percentiles(silver, "payment_channel", "amount", [50, 90, 99, 100])

    def at(p: int):
        return F.max(F.when(F.col("p") == p, F.col("value")))

    return pct.groupBy("payment_channel").agg(
        at(50).alias("p50"), at(90).alias("p90"), at(99).alias("p99"), at(100).alias("max_amount")
    )


# Rank accuracy of the quantile sketch: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_amount_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate amount quantiles per payment channel from a mergeable sketch."""
    probs = [0.25, 0.5, 0.75, 0.9, 0.99]
    q = F.percentile_approx("amount", probs, accuracy)
    return (
        silver.groupBy("payment_channel")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "payment_channel",
            "rows",
            *[F.col("_q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q90", "q99"])],
        )
    )


# HyperLogLog sketch size (log2 of its buckets): about 0.8% standard error,
# and exact counting while a sketch holds few values.
HLL_LG_K = 14


def approx_distinct_senders_by_location(silver: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Rows and estimated distinct senders per location, from mergeable sketches."""
    return silver.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("sender_account", lg_k)).alias("approx_senders"),
    )


# Accounts that the top-k sketch tracks.  Its counts are off by at most about
# 3.5 / tracked of all rows: under 0.03% here.  With fewer accounts they are exact.
TRACKED_RECEIVERS = 16_384


def top_receivers(silver: DataFrame, k: int = 20, tracked: int = TRACKED_RECEIVERS) -> DataFrame:
    """The ``k`` receiving accounts with the most transactions.

    Counts are estimates of a frequent-items sketch of bounded size per task;
    only the sketches are shuffled.  Ties at the end of the list are cut anyhow.
    """
    return (
        silver.where(F.col("receiver_account").isNotNull())
        .agg(F.expr(f"approx_top_k(receiver_account, {int(k)}, {int(tracked)})").alias("top"))
        .select(F.inline("top").alias("receiver_account", "approx_count"))
        .orderBy(F.col("approx_count").desc(), F.col("receiver_account").asc())
    )
