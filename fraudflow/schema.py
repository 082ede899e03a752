"""Column layouts of the transaction feed and of every table built from it.

The raw feed carries eighteen fields per transaction.  Bronze appends two
lineage columns and silver four calendar columns; the gold tables are
grouped summaries and a review list whose column order is part of their
public interface.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eighteen raw transaction fields, in the standard feed layout order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("transaction_id", T.StringType()),
    ("timestamp", T.TimestampNTZType()),
    ("sender_account", T.StringType()),
    ("receiver_account", T.StringType()),
    ("amount", T.DoubleType()),
    ("transaction_type", T.StringType()),
    ("merchant_category", T.StringType()),
    ("location", T.StringType()),
    ("device_used", T.StringType()),
    ("is_fraud", T.BooleanType()),
    ("fraud_type", T.StringType()),
    ("payment_channel", T.StringType()),
    ("ip_address", T.StringType()),
    ("device_hash", T.StringType()),
    ("velocity_score", T.DoubleType()),
    ("geo_anomaly_score", T.DoubleType()),
    ("spending_deviation_score", T.DoubleType()),
    ("extra_feature", T.DoubleType()),
]

RAW_COLUMNS: list[str] = [name for name, _ in RAW_FIELDS]
RAW_TYPES: dict[str, T.DataType] = dict(RAW_FIELDS)
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

NUMERIC_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, T.DoubleType)]
TEXT_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, T.StringType)]

# Column naming the delivered file of a landed feed line.
FEED_FILE = "feed_file"

# Lineage columns appended by bronze.
LINEAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("ingestion_time", T.TimestampType()),
    ("source_file", T.StringType()),
]
BRONZE_COLUMNS = RAW_COLUMNS + [n for n, _ in LINEAGE_FIELDS]

# Calendar columns appended by silver.
CALENDAR_FIELDS: list[tuple[str, T.DataType]] = [
    ("transaction_date", T.DateType()),
    ("transaction_year", T.IntegerType()),
    ("transaction_month", T.IntegerType()),
    ("transaction_day", T.IntegerType()),
]
CALENDAR_COLUMNS = [n for n, _ in CALENDAR_FIELDS]
SILVER_COLUMNS = BRONZE_COLUMNS + CALENDAR_COLUMNS

# Columns a silver row must hold to be valid.
REQUIRED_COLUMNS = ["transaction_id", "timestamp", "amount"]

# Value given to a missing fraud type in silver.
FRAUD_TYPE_FILL = "not_fraud"

# The grouping dimensions of the summaries.
DIMENSIONS = [
    "transaction_type",
    "merchant_category",
    "location",
    "device_used",
    "payment_channel",
]

# The three source risk scores.
SCORES = ["velocity_score", "geo_anomaly_score", "spending_deviation_score"]

# Columns of the high-risk review list, in published order.
HIGH_RISK_COLUMNS = [
    "transaction_id",
    "timestamp",
    "sender_account",
    "receiver_account",
    "amount",
    "transaction_type",
    "merchant_category",
    "location",
    "device_used",
    "payment_channel",
    "is_fraud",
    "fraud_type",
    "velocity_score",
    "geo_anomaly_score",
    "spending_deviation_score",
]

# Gold tables in publication order.
VOLUME_TABLES = [
    "transaction_type_summary",
    "fraud_summary",
    "monthly_summary",
    "location_fraud_summary",
]
FRAUD_TABLES = [
    "payment_channel_fraud_summary",
    "device_fraud_summary",
    "merchant_category_fraud_summary",
    "high_risk_transactions",
]
GOLD_TABLES = VOLUME_TABLES + FRAUD_TABLES


def type_name(data_type: T.DataType) -> str:
    """Lower-case Spark SQL name of a type, as audits report it."""
    return data_type.simpleString().lower()
