"""Banking-transaction fraud analytics on Spark.

Delivered feed files are landed in a bronze table with lineage, refined into
a silver table of valid, deduplicated transactions, and summarised into gold
tables of volume, fraud rates and a rule-based high-risk review list, with
audits, data quality reports, account analytics and streaming variants.
"""
