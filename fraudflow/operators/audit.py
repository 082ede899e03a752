"""Table audits: schema, width and row count of a table, as rows.

The schema is table metadata; only the row count needs a job, and all the
audit rows of a table come out of that one aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudflow.schema import type_name


def audit_table(df: DataFrame, table_name: str, row_count: DataFrame | None = None) -> DataFrame:
    """One row per column: table, position, name, type, width and row count.

    ``row_count`` may supply a one-row frame with a ``row_count`` column when
    the rows to count are not ``df``'s own (for example raw lines of several
    layouts audited under one schema).
    """
    fields = df.schema.fields
    described = F.array(
        *[
            F.struct(
                F.lit(pos).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(type_name(f.dataType)).alias("data_type"),
            )
            for pos, f in enumerate(fields, start=1)
        ]
    )
    counted = row_count if row_count is not None else df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.col("row_count"), F.explode(described).alias("c")).select(
        F.lit(table_name).alias("table_name"),
        "c.position",
        "c.column_name",
        "c.data_type",
        F.lit(len(fields)).cast("int").alias("column_count"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def audit_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Audits of several tables, one block of rows per table."""
    return reduce(DataFrame.unionByName, [audit_table(df, name) for name, df in tables.items()])
