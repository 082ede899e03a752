"""Silver as one fact table with clean dimension tables, for reporting tools.

Under the root lie ``facts``, one table for each dimension (``key``,
``value``) and ``spellings``, which says what key each value as delivered has
got.  'Card' and 'card ' share the key of 'card'; key 0 stands for a missing
value.  Dimension tables only ever grow, so reports that stored a key can
rely on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudflow import schema
from fraudflow.operators import quality, rules as R
from fraudflow.plans import layers
from fraudflow.session import ensure_checkpoint_dir

FACTS = "facts"
SPELLINGS = "spellings"


def add_new_values(spark: SparkSession, values: DataFrame, path: str) -> DataFrame:
    """Appends those of ``values`` (column ``value``) that the dimension table lacks, with new keys."""
    if not layers.exists(spark, f"{path}/_SUCCESS"):
        missing = spark.createDataFrame([(0, None)], "key bigint, value string")
        missing.write.mode("append").parquet(path)
    stored = spark.read.parquet(path)
    last = stored.agg(F.max("key")).first()[0]
    new = values.where("value is not null").distinct().join(stored, "value", "left_anti")
    numbered = new.select((F.monotonically_increasing_id() + last + 1).alias("key"), "value")
    numbered.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def publish_star(spark: SparkSession, silver: DataFrame, rule_set: list[R.Rule], root: str) -> DataFrame:
    """Writes the facts, replacing earlier ones, and adds new values to the dimensions.

    Returns the facts: one row per silver row, with ``high_risk`` telling
    whether an enabled rule matches it.  One run at a time may write to a root.
    """
    root = root.rstrip("/")
    ensure_checkpoint_dir(spark)
    found = quality.dimension_value_profile(silver).select("dimension", "value", "normalized_value").checkpoint()
    keyed = []
    for d in schema.DIMENSIONS:
        of_dimension = found.where(F.col("dimension") == d)
        known = add_new_values(spark, of_dimension.select(F.col("normalized_value").alias("value")), f"{root}/{d}")
        known = known.withColumnRenamed("value", "normalized_value")
        keyed.append(of_dimension.join(known, "normalized_value").select("dimension", "value", "key"))
    reduce(DataFrame.union, keyed).write.mode("overwrite").parquet(f"{root}/{SPELLINGS}")

    # Read back, the size of the spellings is known, and Spark broadcasts them only if they are small.
    spellings = spark.read.parquet(f"{root}/{SPELLINGS}")
    facts = silver.withColumn("high_risk", R.any_rule(R.enabled(rule_set)))
    for d in schema.DIMENSIONS:
        keys = spellings.where(F.col("dimension") == d).select(F.col("value").alias(d), F.col("key").alias(f"{d}_key"))
        facts = facts.join(keys, d, "left")
    facts.select(
        "transaction_id",
        "transaction_date",
        *[F.coalesce(f"{d}_key", F.lit(0)).alias(f"{d}_key") for d in schema.DIMENSIONS],
        "amount",
        "is_fraud",
        "fraud_type",
        "high_risk",
    ).write.mode("overwrite").parquet(f"{root}/{FACTS}")
    return spark.read.parquet(f"{root}/{FACTS}")
