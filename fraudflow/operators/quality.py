"""Data quality reports over delivered lines, bronze and silver.

These explain what the cleaning steps see: null and NaN counts per column,
spelling variants of dimension values, transaction ids delivered more than
once and the columns in which their copies disagree.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudflow import schema
from fraudflow.operators.skew import HOT_SHARE, salted_join


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, NaN values (double columns) and distinct values.

    Each column is profiled by its own aggregation that reads only that
    column, so a Parquet scan prunes to it; the per-column rows are then
    unioned.  Distinct values are exact and NaN counts as one value.
    """
    parts = []
    for pos, field in enumerate(df.schema.fields, start=1):
        c = field.name
        v = F.col(c)
        is_double = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        nan_count = F.count(F.when(F.isnan(v), 1)) if is_double else F.lit(None)
        parts.append(
            df.select(c).agg(
                F.lit(c).alias("column_name"),
                F.lit(pos).cast("int").alias("position"),
                F.count(F.lit(1)).alias("row_count"),
                F.count(F.when(v.isNull(), 1)).alias("null_count"),
                nan_count.cast("bigint").alias("nan_count"),
                F.count_distinct(v).alias("distinct_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


@F.pandas_udf(T.StringType())
def normalize_value(values: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, lower case."""
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower()
    )


def dimension_value_profile(silver: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Every value of each grouping dimension with its rows and its normal form.

    Values are counted first (one aggregation); only the distinct values,
    few by nature, are normalised in Python and compared.
    """
    dims = dimensions or schema.DIMENSIONS
    stacked = silver.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
        ).alias("d")
    ).select("d.dimension", "d.value")
    counted = stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("row_count"))
    normal = counted.withColumn("normalized_value", normalize_value("value"))
    w = Window.partitionBy("dimension", "normalized_value")
    variants = F.when(F.col("value").isNull(), F.lit(1)).otherwise(F.count(F.lit(1)).over(w))
    return normal.select(
        "dimension", "value", "row_count", "normalized_value", variants.cast("bigint").alias("variants")
    )


def _comparable(c: str, data_type: T.DataType) -> Column:
    """A column value as text that equals exactly when the values are equal.

    Null stays null, NaN is one value and -0.0 equals 0.0.
    """
    col = F.col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    if isinstance(data_type, T.TimestampNTZType):
        return col.cast("string")  # as on the wall clock, in any session zone
    return col.cast("string")


def duplicate_id_report(lines: DataFrame, file_col: str = schema.FEED_FILE) -> DataFrame:
    """Ids delivered more than once: copies, files and distinct versions.

    A version is a distinct row over the raw fields (null equals null, NaN
    equals NaN).  Repeated ids are found from the id column alone, and only
    their rows are then shuffled with all fields.
    """
    full = F.struct(*[_comparable(c, schema.RAW_TYPES[c]).alias(c) for c in schema.RAW_COLUMNS])
    copies = lines.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    repeated = lines.select("transaction_id", F.col(file_col).alias("_file"), full.alias("_v")).join(
        copies.where(F.col("transaction_id").isNotNull()), "transaction_id"
    )
    return repeated.groupBy("transaction_id", "copies").agg(
        F.count_distinct("_file").alias("files"), F.count_distinct("_v").alias("versions")
    )


def conflicting_copies(lines: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """Per repeated id, each raw column whose copies disagree and how many values.

    Copies are counted per id by a partial aggregation; the rows of
    repeated ids are kept by a semi-join in which ids holding at least
    ``share`` of the lines are spread over salts, so even an id repeated
    across a large part of the feed is split over many tasks.  Those rows
    are unpivoted to (id, column, value) and counted per (id, column).
    """
    keyed = lines.where(F.col("transaction_id").isNotNull())
    repeated_ids = (
        keyed.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    )
    total = keyed.count()
    hot = [
        (r.transaction_id,)
        for r in repeated_ids.where(F.col("_copies") >= max(2, int(total * share)))
        .select("transaction_id")
        .limit(int(1 / share) + 1)
        .collect()
    ]
    others = [c for c in schema.RAW_COLUMNS if c != "transaction_id"]
    repeated = salted_join(
        keyed.select("transaction_id", *others),
        repeated_ids.select("transaction_id"),
        ["transaction_id"],
        how="left_semi",
        spread_by=others,
        hot=hot,
    )
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), _comparable(c, schema.RAW_TYPES[c]).alias("v"))
                for c in others
            ]
        )
    )
    unpivoted = repeated.select("transaction_id", cells.alias("cell")).select(
        "transaction_id", "cell.column_name", "cell.v"
    )
    counted = unpivoted.groupBy("transaction_id", "column_name").agg(
        (F.count_distinct("v") + F.max(F.col("v").isNull().cast("int"))).alias("distinct_values")
    )
    return counted.where(F.col("distinct_values") > 1).select(
        "transaction_id", "column_name", F.col("distinct_values").cast("bigint")
    )
