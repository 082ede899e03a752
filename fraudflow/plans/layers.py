"""Layer materialisation: bronze, silver, gold tables and CSV exports.

Each step reads its input layer, builds the next one from the operators and
replaces the output table as a whole (``overwrite``), so a rerun never
appends and a failed step leaves the earlier layers as they were.  Plain
Parquet folders give no atomicity across tables; a run that stops midway
leaves earlier tables replaced and later ones from the previous run.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudflow import schema
from fraudflow.operators import cleaning, rules as R, summaries as S
from fraudflow.session import small_scans
from fraudflow.sources import feed

# Parquet files per summary table: summaries are small, one file each.
SUMMARY_FILES = 1


def exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Reads the table at ``path``, writing ``df`` there first if it is absent.

    The table is written to a fresh sibling folder and renamed into place,
    so a reader never sees a half-written table; if another writer finished
    first, its table is kept and this run's copy is removed.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")):
        staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(staging)
        fs.mkdirs(target.getParent())
        moved = not fs.exists(target) and fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target)
        if not moved:
            fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return spark.read.parquet(path)


def with_lineage(
    lines: DataFrame, source: str, ingestion_time: dt.datetime | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Raw fields plus ``ingestion_time`` (one value per load), ``source_file`` and the ``keep`` columns."""
    loaded_at = F.lit(ingestion_time).cast(T.TimestampType()) if ingestion_time else F.current_timestamp()
    return lines.select(
        *schema.RAW_COLUMNS,
        loaded_at.alias("ingestion_time"),
        F.col(source).cast("string").alias("source_file"),
        *(keep or []),
    )


def landed_bronze(standard: DataFrame, legacy_text: DataFrame, ingestion_time: dt.datetime | None = None) -> DataFrame:
    """Bronze rows from landed feed tables: one row per delivered line."""
    return with_lineage(feed.landed_lines(standard, legacy_text), schema.FEED_FILE, ingestion_time)


def _same_or_inside(path: str, root: str) -> bool:
    p = os.path.normpath(path.replace("file:", "")).rstrip("/")
    r = os.path.normpath(root.replace("file:", "")).rstrip("/")
    return p == r or p.startswith(r + "/")


def refuse_overlap(output: str, source: str) -> None:
    """Refuses an output path equal to, inside or containing an input path."""
    if _same_or_inside(output, source) or _same_or_inside(source, output):
        raise ValueError(f"output {output} overlaps input {source}")


def ingest_bronze(
    spark: SparkSession,
    feed_folder: str,
    bronze_path: str,
    ingestion_time: dt.datetime | None = None,
) -> DataFrame:
    """Lands every line of the CSV feed files under ``feed_folder`` in bronze.

    Columns bind by header name; a file lacking a raw column fails the job
    before anything is written.  Replaces the bronze table.
    """
    refuse_overlap(bronze_path, feed_folder)
    lines = feed.read_feed_csv(spark, feed_folder)
    bronze = with_lineage(lines, "source_file", ingestion_time or dt.datetime.now(dt.timezone.utc))
    bronze.write.mode("overwrite").parquet(bronze_path)
    return spark.read.parquet(bronze_path)


def refine_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> DataFrame:
    """Builds silver from the bronze table and replaces the silver table."""
    refuse_overlap(silver_path, bronze_path)
    silver = cleaning.refine(spark.read.parquet(bronze_path))
    with small_scans(spark):
        silver.write.mode("overwrite").parquet(silver_path)
    return spark.read.parquet(silver_path)


def write_rejects(spark: SparkSession, bronze_path: str, rejects_path: str) -> DataFrame:
    """Writes the quarantine of bronze rows silver leaves out."""
    refuse_overlap(rejects_path, bronze_path)
    cleaning.rejects(spark.read.parquet(bronze_path)).write.mode("overwrite").parquet(rejects_path)
    return spark.read.parquet(rejects_path)


def write_table(df: DataFrame, path: str, files: int | None = None) -> int:
    """Replaces the table at ``path``; ``files`` caps its file count.  Returns rows."""
    out = df.coalesce(files) if files else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def volume_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """The four volume gold tables."""
    return {
        "transaction_type_summary": S.transaction_type_summary(silver),
        "fraud_summary": S.fraud_summary(silver),
        "monthly_summary": S.monthly_summary(silver),
        "location_fraud_summary": S.location_fraud_summary(silver),
    }


def fraud_tables(silver: DataFrame, rule_set: list[R.Rule]) -> dict[str, DataFrame]:
    """The three fraud-rate gold tables and the high-risk review table."""
    return {
        "payment_channel_fraud_summary": S.payment_channel_fraud_summary(silver),
        "device_fraud_summary": S.device_fraud_summary(silver),
        "merchant_category_fraud_summary": S.merchant_category_fraud_summary(silver),
        "high_risk_transactions": R.high_risk_transactions(silver, rule_set),
    }


def gold_tables(silver: DataFrame, rule_set: list[R.Rule]) -> dict[str, DataFrame]:
    """All eight gold tables, in publication order."""
    return {**volume_tables(silver), **fraud_tables(silver, rule_set)}


def write_gold(spark: SparkSession, tables: dict[str, DataFrame], gold_root: str) -> DataFrame:
    """Replaces each gold table under ``gold_root``; returns (table_name, row_count).

    Summaries are written as one file each; the high-risk list grows with
    silver and keeps as many files as its sorted partitions.
    """
    manifest = []
    for name, df in tables.items():
        files = None if name == "high_risk_transactions" else SUMMARY_FILES
        manifest.append((name, write_table(df, f"{gold_root.rstrip('/')}/{name}", files)))
    return spark.createDataFrame(manifest, "table_name string, row_count bigint")


def gold_order(name: str) -> list:
    """Row order of a gold table, restored when it is read back for export."""
    asc, desc = F.asc_nulls_last, F.desc_nulls_last
    orders = {
        "monthly_summary": [asc("transaction_year"), asc("transaction_month")],
        "location_fraud_summary": [desc("fraud_count"), asc("location")],
        "payment_channel_fraud_summary": [desc("fraud_rate_percent"), asc("payment_channel")],
        "device_fraud_summary": [desc("fraud_rate_percent"), asc("device_used")],
        "merchant_category_fraud_summary": [desc("fraud_rate_percent"), asc("merchant_category")],
        "high_risk_transactions": [desc("amount"), asc("transaction_id")],
    }
    return orders.get(name, [])


# CSV options under which every value reads back exactly: microsecond
# timestamps, quotes escaped by doubling, no trimming of padded text.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def plain_number(value: Column) -> Column:
    """A double's shortest digits as text without exponent or needless zeros."""
    text = value.cast("string")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)", 1), r"\.", "")
    exponent = F.coalesce(F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    point = F.instr(F.regexp_replace(text, "^-", ""), ".") - 1 + exponent  # digits before the point
    padded = F.concat(F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0))), digits)
    padded = F.rpad(padded, F.greatest(F.length(padded), point), "0")
    whole = F.greatest(point, F.lit(1))
    plain = F.concat(
        F.when(text.startswith("-"), "-").otherwise(""), F.left(padded, whole), F.lit("."), F.substr(padded, whole + 1)
    )
    finite = F.abs(value) < float("inf")
    return F.when(finite, F.regexp_replace(plain, r"\.?0*$", "")).otherwise(text)


def plain_decimals(df: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Doubles rendered as plain decimal text (no exponent), other columns as they are, in ``order``.

    Text is made before the sort, in as many tasks as ``df`` has, so that a
    task which writes all rows only has to write them.
    """
    doubles = {f.name: f"_{f.name}_text" for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
    out = df.withColumns({text: plain_number(F.col(name)) for name, text in doubles.items()})
    return (out.orderBy(*order) if order else out).select(*[F.col(doubles.get(c, c)).alias(c) for c in df.columns])


def export_csv(df: DataFrame, path: str, order=None) -> int:
    """Writes ``df`` as one headered CSV file under ``path``, replacing it."""
    plain_decimals(df, order).coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return df.count()


def export_gold(spark: SparkSession, gold_root: str, export_root: str, tables: list[str] | None = None) -> DataFrame:
    """Exports gold tables as one CSV file each, rows in each table's order."""
    refuse_overlap(export_root, gold_root)
    manifest = []
    for name in tables or schema.GOLD_TABLES:
        df = spark.read.parquet(f"{gold_root.rstrip('/')}/{name}")
        manifest.append((name, export_csv(df, f"{export_root.rstrip('/')}/{name}", gold_order(name))))
    return spark.createDataFrame(manifest, "table_name string, row_count bigint")


def write_partitioned_silver(silver: DataFrame, path: str) -> DataFrame:
    """Writes silver with one folder per year and month; returns rows per partition.

    Rows are first clustered by month so each task writes few partition
    folders; adaptive execution splits months too big for one task.  Reading the table back restores silver's column order.
    """
    keys = ["transaction_year", "transaction_month"]
    silver.hint("rebalance", *keys).write.mode("overwrite").partitionBy(*keys).parquet(path)
    back = silver.sparkSession.read.parquet(path)
    return back.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def read_partitioned_silver(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads a month-partitioned silver table in silver's column order."""
    return spark.read.parquet(path).select(*columns)


def full_refresh(
    spark: SparkSession,
    feed_folder: str,
    rules_table: DataFrame,
    output_root: str,
    ingestion_time: dt.datetime | None = None,
) -> DataFrame:
    """The whole dataflow from feed files to exports; returns a row-count manifest.

    Runs bronze, silver, gold and export in order and stops at the first
    failing step.  Every output is replaced, so running again after a
    success or a stop gives the tables of one clean run.
    """
    root = output_root.rstrip("/")
    refuse_overlap(root, feed_folder)
    rule_set = R.load_rules(rules_table)
    bronze = ingest_bronze(spark, feed_folder, f"{root}/bronze/transactions", ingestion_time)
    silver = refine_silver(spark, f"{root}/bronze/transactions", f"{root}/silver/transactions")
    gold = write_gold(spark, gold_tables(silver, rule_set), f"{root}/gold")
    exported = export_gold(spark, f"{root}/gold", f"{root}/exports")
    head = spark.createDataFrame(
        [("bronze", "transactions", bronze.count()), ("silver", "transactions", silver.count())],
        "layer string, table_name string, row_count bigint",
    )
    return head.unionByName(gold.select(F.lit("gold").alias("layer"), "table_name", "row_count")).unionByName(
        exported.select(F.lit("export").alias("layer"), "table_name", "row_count")
    )
