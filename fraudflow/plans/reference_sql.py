"""Reference SQL (DuckDB) stating what the report jobs return.

Each constant is a self-contained DuckDB query over the landed tables,
registered as views named ``txn_feed``, ``txn_feed_text``,
``feed_manifest`` and ``risk_rules``.  They re-derive silver independently
of the Spark code (typing text cells with regular expressions, ranking
copies with a window) and round in integer arithmetic, so comparing a job
with its SQL checks both.  ``QUERIES`` maps job names to their SQL.
"""

from __future__ import annotations


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _num(x: str) -> str:
    t = _trim(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN lower({t}) = 'nan' THEN 'NaN'::DOUBLE "
        f"WHEN lower({t}) = 'infinity' THEN 'inf'::DOUBLE "
        f"WHEN lower({t}) = '-infinity' THEN '-inf'::DOUBLE END"
    )


_TS_PATTERN = (
    "([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?)(Z|z|[+-][0-9]{2}:?[0-9]{2})?"
)


def _ts(x: str) -> str:
    t = _trim(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '{_TS_PATTERN}') THEN TRY_CAST("
        f"regexp_extract({t}, '^{_TS_PATTERN}', 1) || ' ' || regexp_extract({t}, '^{_TS_PATTERN}', 2)"
        f" AS TIMESTAMP) END"
    )


def _flag(x: str) -> str:
    t = f"lower({_trim(x)})"
    return (
        f"CASE WHEN {t} IN ('true', 't', 'yes', 'y', '1') THEN true "
        f"WHEN {t} IN ('false', 'f', 'no', 'n', '0') THEN false END"
    )


_RAW = [
    ("transaction_id", "id"), ("timestamp", "ts"), ("sender_account", "text"), ("receiver_account", "text"),
    ("amount", "num"), ("transaction_type", "text"), ("merchant_category", "text"), ("location", "text"),
    ("device_used", "text"), ("is_fraud", "flag"), ("fraud_type", "text"), ("payment_channel", "text"),
    ("ip_address", "text"), ("device_hash", "text"), ("velocity_score", "num"), ("geo_anomaly_score", "num"),
    ("spending_deviation_score", "num"), ("extra_feature", "num"),
]
_RAW_NAMES = [n for n, _ in _RAW]
# Spark type names of the raw fields, in standard order.
_RAW_TYPES = [(n, {"id": "string", "text": "string", "num": "double", "ts": "timestamp_ntz", "flag": "boolean"}[k])
              for n, k in _RAW]
_LEGACY_ORDER = [
    "transaction_id", "amount", "timestamp", "is_fraud", "fraud_type", "sender_account", "receiver_account",
    "payment_channel", "device_used", "location", "merchant_category", "transaction_type", "velocity_score",
    "geo_anomaly_score", "spending_deviation_score", "ip_address", "device_hash", "extra_feature",
]


def _typed(name: str, kind: str) -> str:
    col = f'"{name}"'
    if kind == "id":
        return _trim(col)
    if kind == "num":
        return _num(col)
    if kind == "ts":
        return _ts(col)
    if kind == "flag":
        return _flag(col)
    return col


_KIND = dict(_RAW)
_TYPED_LEGACY = ",\n    ".join(f'{_typed(n, k)} AS "{n}"' for n, k in _RAW)
_BAD_CELLS = ", ".join(
    f"CASE WHEN \"{n}\" IS NOT NULL AND ({_typed(n, _KIND[n])}) IS NULL THEN '{n}' END" for n in _LEGACY_ORDER
)
_COLS = ", ".join(f'"{n}"' for n in _RAW_NAMES)
_REST_ORDER = ", ".join(
    f'"{n}" ASC NULLS LAST' for n in _RAW_NAMES if n not in ("transaction_id", "timestamp", "amount")
)

# Typed legacy lines, with the cells that failed to parse.
TEXT_FEED_TYPING = f"""
SELECT {_TYPED_LEGACY},
    feed_file,
    list_filter([{_BAD_CELLS}], lambda x: x IS NOT NULL) AS bad_cells
FROM txn_feed_text
"""

# Common table expressions: delivered lines, bronze (source_file is the
# feed file name) and silver.
SILVER_CTES = f"""
WITH typed_legacy AS ({TEXT_FEED_TYPING}),
lines AS (
    SELECT {_COLS}, feed_file FROM txn_feed
    UNION ALL
    SELECT {_COLS}, feed_file FROM typed_legacy
),
bronze AS (SELECT {_COLS}, feed_file AS source_file FROM lines),
valid AS (
    SELECT * FROM bronze
    WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL AND amount IS NOT NULL
      AND amount > 0 AND NOT isnan(amount) AND NOT isinf(amount)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY "timestamp" ASC, amount ASC, {_REST_ORDER}, source_file ASC NULLS LAST
    ) AS pick
    FROM valid
),
silver AS (
    SELECT * EXCLUDE (pick, fraud_type),
        coalesce(fraud_type, 'not_fraud') AS fraud_type,
        CAST("timestamp" AS DATE) AS transaction_date,
        CAST(year("timestamp") AS INTEGER) AS transaction_year,
        CAST(month("timestamp") AS INTEGER) AS transaction_month,
        CAST(day("timestamp") AS INTEGER) AS transaction_day,
        CAST(CAST(amount AS DECIMAL(30, 6)) * 1000000 AS HUGEINT) AS micros
    FROM ranked WHERE pick = 1
),
enabled_rules AS (SELECT * FROM risk_rules WHERE enabled),
rule_hits AS (
    SELECT s.transaction_id, r.rule_id, r.rule_name
    FROM silver s JOIN risk_rules r ON
        (NOT r.requires_fraud_label OR s.is_fraud IS TRUE)
        AND (r.velocity_min IS NULL OR s.velocity_score >= r.velocity_min) IS TRUE
        AND (r.geo_min IS NULL OR s.geo_anomaly_score >= r.geo_min) IS TRUE
        AND (r.deviation_min IS NULL OR s.spending_deviation_score >= r.deviation_min) IS TRUE
        AND (r.amount_min IS NULL OR s.amount >= r.amount_min) IS TRUE
),
high_risk AS (
    SELECT * FROM silver
    WHERE transaction_id IN (SELECT h.transaction_id FROM rule_hits h JOIN enabled_rules e USING (rule_id))
)
"""


def _total(micros: str = "sum(micros)") -> str:
    return f"CAST(({micros} + 5000) // 10000 AS DOUBLE) / 100"


def _mean(micros: str = "sum(micros)", n: str = "count(*)") -> str:
    return f"CAST(({micros} + 5000 * {n}) // (10000 * {n}) AS DOUBLE) / 100"


def _pct(part: str, whole: str) -> str:
    return f"CAST((20000 * ({part}) + ({whole})) // (2 * ({whole})) AS DOUBLE) / 100"


_FRAUD = "CAST(sum(CAST(is_fraud AS INTEGER)) AS BIGINT)"
_TRUE = "CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT)"


def _volume(key: str) -> str:
    return f"""{SILVER_CTES}
SELECT {key}, count(*) AS transactions_count, {_total()} AS total_amount, {_mean()} AS avg_amount
FROM silver GROUP BY {key}
"""


def _rate(key: str) -> str:
    return f"""{SILVER_CTES}
SELECT {key}, count(*) AS transactions_count, {_FRAUD} AS fraud_count,
    {_total()} AS total_amount, {_mean()} AS avg_amount,
    {_pct(_FRAUD, 'count(*)')} AS fraud_rate_percent
FROM silver GROUP BY {key}
"""


TRANSACTION_TYPE_SUMMARY = _volume("transaction_type")
FRAUD_SUMMARY = _volume("is_fraud")
MONTHLY_SUMMARY = _volume("transaction_year, transaction_month")
PAYMENT_CHANNEL_FRAUD_SUMMARY = _rate("payment_channel")
DEVICE_FRAUD_SUMMARY = _rate("device_used")
MERCHANT_CATEGORY_FRAUD_SUMMARY = _rate("merchant_category")
FRAUD_RATE_BY_TYPE = _rate("transaction_type")
FRAUD_RATE_BY_LOCATION = _rate("location")
FRAUD_RATE_BY_MONTH = _rate("transaction_year, transaction_month")

LOCATION_FRAUD_SUMMARY = f"""{SILVER_CTES}
SELECT location, count(*) AS fraud_count, {_total()} AS fraud_amount
FROM silver WHERE is_fraud GROUP BY location
"""

TOP_FRAUD_LOCATIONS = f"""{SILVER_CTES}
SELECT *, CAST(row_number() OVER (ORDER BY fraud_count DESC, location ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT location, count(*) AS fraud_count, {_total()} AS fraud_amount
      FROM silver WHERE is_fraud GROUP BY location)
QUALIFY rank <= 10
"""

FIRST_MONTHS = f"""{SILVER_CTES}
SELECT * FROM (
    SELECT transaction_year, transaction_month, count(*) AS transactions_count,
        {_total()} AS total_amount, {_mean()} AS avg_amount
    FROM silver GROUP BY 1, 2)
ORDER BY transaction_year, transaction_month LIMIT 12
"""

CHANNEL_DEVICE_ROLLUP = f"""{SILVER_CTES}
SELECT CASE grouping(payment_channel, device_used) WHEN 0 THEN 'pair' WHEN 1 THEN 'channel'
         WHEN 2 THEN 'device' ELSE 'total' END AS level,
    payment_channel, device_used, count(*) AS transactions_count, {_FRAUD} AS fraud_count,
    {_total()} AS total_amount, {_mean()} AS avg_amount,
    {_pct(_FRAUD, 'count(*)')} AS fraud_rate_percent
FROM silver GROUP BY CUBE (payment_channel, device_used)
"""

DAILY_VOLUME = f"""{SILVER_CTES}
SELECT transaction_date, count(*) AS transactions_count, {_TRUE} AS fraud_count, {_total()} AS total_amount
FROM silver GROUP BY transaction_date
"""

HOURLY_FRAUD_PROFILE = f"""{SILVER_CTES}
SELECT CAST(isodow("timestamp") AS INTEGER) AS day_of_week, CAST(hour("timestamp") AS INTEGER) AS hour,
    count(*) AS transactions_count, {_FRAUD} AS fraud_count, {_pct(_FRAUD, 'count(*)')} AS fraud_rate_percent
FROM silver GROUP BY 1, 2
"""

FRAUD_TYPE_BREAKDOWN = f"""{SILVER_CTES}
SELECT fraud_type, fraud_count, fraud_amount,
    {_pct('fraud_count', 'sum(fraud_count) OVER ()')} AS share_percent
FROM (SELECT fraud_type, count(*) AS fraud_count, {_total()} AS fraud_amount
      FROM silver WHERE is_fraud GROUP BY fraud_type)
"""

FRAUD_LABEL_MISMATCH = f"""{SILVER_CTES}
SELECT transaction_id, is_fraud, fraud_type,
    CASE WHEN is_fraud AND fraud_type = 'not_fraud' THEN 'fraud_without_type'
         WHEN is_fraud = false AND fraud_type <> 'not_fraud' THEN 'type_without_fraud'
         WHEN is_fraud IS NULL AND fraud_type <> 'not_fraud' THEN 'unlabelled_with_type' END AS kind
FROM silver
WHERE (is_fraud AND fraud_type = 'not_fraud') OR (is_fraud = false AND fraud_type <> 'not_fraud')
   OR (is_fraud IS NULL AND fraud_type <> 'not_fraud')
"""


def _bucket(expr: str, col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL WHEN isnan({col}) OR isinf({col}) THEN {col} "
        f"ELSE {expr} END"
    )


SCORE_HISTOGRAMS = f"""{SILVER_CTES}
SELECT score, bucket, is_fraud, count(*) AS rows FROM (
    SELECT 'velocity_score' AS score,
        {_bucket('CAST(floor(velocity_score) AS DOUBLE)', 'velocity_score')} AS bucket, is_fraud FROM silver
    UNION ALL
    SELECT 'geo_anomaly_score',
        {_bucket('CAST(floor(geo_anomaly_score * 10) AS DOUBLE) / 10', 'geo_anomaly_score')}, is_fraud FROM silver
    UNION ALL
    SELECT 'spending_deviation_score',
        {_bucket('CAST(floor(spending_deviation_score) AS DOUBLE)', 'spending_deviation_score')}, is_fraud
    FROM silver)
GROUP BY 1, 2, 3
"""

_MONTHLY = f"""monthly AS (
    SELECT transaction_year, transaction_month, count(*) AS transactions_count,
        sum(micros) AS micros, {_total()} AS total_amount
    FROM silver GROUP BY 1, 2)"""

CUMULATIVE_MONTHLY_VOLUME = f"""{SILVER_CTES}, {_MONTHLY}
SELECT transaction_year, transaction_month,
    CAST(sum(transactions_count) OVER w AS BIGINT) AS running_count,
    CAST(sum(CAST(round(total_amount * 100) AS HUGEINT)) OVER w AS DOUBLE) / 100 AS running_amount
FROM monthly
WINDOW w AS (ORDER BY transaction_year, transaction_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _signed_pct(part: str, whole: str) -> str:
    return (
        f"CAST(sign({part}) * ((20000 * abs({part}) + ({whole})) // (2 * ({whole}))) AS DOUBLE) / 100"
    )


MONTHLY_GROWTH = f"""{SILVER_CTES}, {_MONTHLY},
cents AS (SELECT *, CAST(round(total_amount * 100) AS HUGEINT) AS c FROM monthly)
SELECT m.transaction_year, m.transaction_month, m.transactions_count, m.total_amount,
    p.transactions_count AS prev_count, p.total_amount AS prev_amount,
    {_signed_pct('(m.transactions_count - p.transactions_count)', 'p.transactions_count')} AS count_change_percent,
    {_signed_pct('(m.c - p.c)', 'p.c')} AS amount_change_percent
FROM cents m LEFT JOIN cents p
  ON p.transaction_year * 12 + p.transaction_month + 1 = m.transaction_year * 12 + m.transaction_month
"""

_HIGH_RISK_COLS = (
    "transaction_id, \"timestamp\", sender_account, receiver_account, amount, transaction_type, "
    "merchant_category, location, device_used, payment_channel, is_fraud, fraud_type, velocity_score, "
    "geo_anomaly_score, spending_deviation_score"
)

HIGH_RISK_TRANSACTIONS = f"""{SILVER_CTES}
SELECT {_HIGH_RISK_COLS} FROM high_risk
"""

TOP_HIGH_RISK = f"""{SILVER_CTES}
SELECT {_HIGH_RISK_COLS},
    CAST(row_number() OVER (ORDER BY amount DESC, transaction_id ASC) AS INTEGER) AS rank
FROM high_risk QUALIFY rank <= 20
"""

RULES_TABLE_MATCHES = f"""{SILVER_CTES}
SELECT h.transaction_id, CAST(h.rule_id AS BIGINT) AS rule_id, h.rule_name
FROM rule_hits h JOIN enabled_rules e USING (rule_id)
"""

RULE_MATCH_COUNTS = f"""{SILVER_CTES},
live AS (SELECT h.transaction_id, count(*) AS n FROM rule_hits h JOIN enabled_rules e USING (rule_id)
         GROUP BY 1)
SELECT CAST(r.rule_id AS BIGINT) AS rule_id, r.rule_name, r.enabled,
    count(h.transaction_id) AS matches,
    count(h.transaction_id) FILTER (
        WHERE coalesce(l.n, 0) - CASE WHEN r.enabled THEN 1 ELSE 0 END = 0) AS sole_matches
FROM risk_rules r
LEFT JOIN rule_hits h ON h.rule_id = r.rule_id
LEFT JOIN live l ON l.transaction_id = h.transaction_id
GROUP BY 1, 2, 3
"""

RULE_OVERLAP = f"""{SILVER_CTES},
sets AS (
    SELECT h.transaction_id, list_sort(list(CAST(h.rule_id AS BIGINT))) AS rule_ids
    FROM rule_hits h JOIN enabled_rules e USING (rule_id) GROUP BY 1)
SELECT rule_ids, CAST(len(rule_ids) AS INTEGER) AS rule_count, count(*) AS rows, {_total()} AS amount
FROM sets JOIN silver USING (transaction_id) GROUP BY rule_ids
"""

RULE_PRECISION = f"""{SILVER_CTES},
totals AS (SELECT count(*) FILTER (WHERE is_fraud) AS f FROM silver),
per_rule AS (
    SELECT r.rule_id, r.rule_name, count(s.transaction_id) AS matches,
        count(s.transaction_id) FILTER (WHERE s.is_fraud) AS fraud_matches
    FROM risk_rules r LEFT JOIN rule_hits h ON h.rule_id = r.rule_id
    LEFT JOIN silver s ON s.transaction_id = h.transaction_id
    GROUP BY 1, 2)
SELECT CAST(rule_id AS BIGINT) AS rule_id, rule_name, matches, fraud_matches,
    CASE WHEN matches > 0 THEN {_pct('fraud_matches', 'matches')} END AS precision_percent,
    CASE WHEN f > 0 THEN {_pct('fraud_matches', 'f')} END AS recall_percent
FROM per_rule, totals
"""

UNLABELLED_HIGH_RISK = f"""{SILVER_CTES},
sets AS (
    SELECT h.transaction_id, list_sort(list(CAST(h.rule_id AS BIGINT))) AS matched_rules
    FROM rule_hits h JOIN enabled_rules e USING (rule_id) GROUP BY 1)
SELECT s.transaction_id, s."timestamp", s.sender_account, s.amount, s.is_fraud, sets.matched_rules
FROM silver s JOIN sets USING (transaction_id)
WHERE s.is_fraud IS NOT TRUE
"""

HIGH_RISK_BY_CHANNEL = f"""{SILVER_CTES}
SELECT payment_channel, count(*) AS transactions_count,
    count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM high_risk)) AS high_risk_count,
    {_pct("count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM high_risk))", "count(*)")}
        AS high_risk_percent
FROM silver GROUP BY payment_channel
"""

HIGH_RISK_BY_MONTH = f"""{SILVER_CTES}
SELECT CAST(year("timestamp") AS INTEGER) AS transaction_year, CAST(month("timestamp") AS INTEGER)
        AS transaction_month,
    count(*) AS high_risk_count, {_TRUE} AS fraud_count, {_total()} AS high_risk_amount
FROM high_risk GROUP BY 1, 2
"""

VELOCITY_THRESHOLD_SWEEP = f"""{SILVER_CTES}
SELECT CAST(t AS INTEGER) AS threshold, count(s.transaction_id) AS rows,
    count(s.transaction_id) FILTER (WHERE s.is_fraud) AS fraud_rows,
    CASE WHEN count(s.transaction_id) > 0 THEN
        {_pct('count(s.transaction_id) FILTER (WHERE s.is_fraud)', 'count(s.transaction_id)')} END
        AS fraud_percent
FROM range(1, 21) r(t) LEFT JOIN silver s ON s.velocity_score >= t
GROUP BY t
"""

SENDER_ACTIVITY = f"""{SILVER_CTES}
SELECT sender_account, count(*) AS transactions_count, {_total()} AS total_amount, {_TRUE} AS fraud_count,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen,
    count(DISTINCT receiver_account) AS distinct_receivers
FROM silver GROUP BY sender_account
"""

TOP_SENDERS = f"""{SILVER_CTES}
SELECT *, CAST(row_number() OVER (ORDER BY total_amount DESC, sender_account ASC) AS INTEGER) AS rank
FROM (SELECT sender_account, count(*) AS transactions_count, {_total()} AS total_amount,
          {_TRUE} AS fraud_count
      FROM silver WHERE sender_account IS NOT NULL GROUP BY sender_account)
QUALIFY rank <= 20
"""

RECEIVER_FAN_IN = f"""{SILVER_CTES}
SELECT receiver_account, count(DISTINCT sender_account) AS distinct_senders, count(*) AS transactions_count,
    {_total()} AS total_amount, {_TRUE} AS fraud_count
FROM silver WHERE receiver_account IS NOT NULL GROUP BY receiver_account
"""

ACCOUNT_PAIR_VOLUME = f"""{SILVER_CTES}
SELECT sender_account, receiver_account, count(*) AS transactions_count, {_total()} AS total_amount,
    {_TRUE} AS fraud_count, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM silver WHERE sender_account IS NOT NULL AND receiver_account IS NOT NULL
GROUP BY 1, 2
"""


def _shared(attribute: str) -> str:
    return f"""{SILVER_CTES}
SELECT {attribute}, count(DISTINCT sender_account) AS accounts, count(*) AS transactions_count,
    {_TRUE} AS fraud_count
FROM silver WHERE {attribute} IS NOT NULL GROUP BY {attribute}
HAVING count(DISTINCT sender_account) >= 2
"""


SHARED_DEVICE_ACCOUNTS = _shared("device_hash")
SHARED_IP_ACCOUNTS = _shared("ip_address")

SELF_TRANSFERS = f"""{SILVER_CTES}
SELECT transaction_id, sender_account, amount, transaction_type, is_fraud
FROM silver WHERE sender_account = receiver_account
"""

SENDER_VELOCITY_24H = f"""{SILVER_CTES}
SELECT transaction_id, sender_account, "timestamp", count(*) OVER w AS count_24h,
    {_total('sum(micros) OVER w')} AS amount_24h
FROM silver WHERE sender_account IS NOT NULL
WINDOW w AS (PARTITION BY sender_account ORDER BY "timestamp"
             RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
"""

SENDER_AMOUNT_ZSCORE = f"""{SILVER_CTES}
SELECT transaction_id, sender_account, amount, avg(amount) OVER w AS sender_mean,
    stddev_pop(amount) OVER w AS sender_stddev,
    CASE WHEN count(*) OVER w > 1 AND stddev_pop(amount) OVER w <> 0
         THEN (amount - avg(amount) OVER w) / stddev_pop(amount) OVER w END AS zscore
FROM silver WHERE sender_account IS NOT NULL
WINDOW w AS (PARTITION BY sender_account)
"""

AMOUNT_PERCENTILES_BY_CHANNEL = f"""{SILVER_CTES},
ranked_amounts AS (
    SELECT payment_channel, amount,
        row_number() OVER (PARTITION BY payment_channel ORDER BY amount) AS r,
        count(*) OVER (PARTITION BY payment_channel) AS n
    FROM silver)
SELECT payment_channel,
    max(amount) FILTER (WHERE r = (50 * n + 99) // 100) AS p50,
    max(amount) FILTER (WHERE r = (90 * n + 99) // 100) AS p90,
    max(amount) FILTER (WHERE r = (99 * n + 99) // 100) AS p99,
    max(amount) AS max_amount
FROM ranked_amounts GROUP BY payment_channel
"""

_BRONZE_ONLY = SILVER_CTES

NULL_PROFILE_COLUMNS = [
    *[(n, k == "num") for n, k in _RAW],
    ("source_file", False),
]


def _null_profile() -> str:
    parts = []
    for pos, (name, is_double) in enumerate(NULL_PROFILE_COLUMNS, start=1):
        nan = f'count(*) FILTER (WHERE isnan("{name}"))' if is_double else "NULL"
        parts.append(
            f"SELECT '{name}' AS column_name, {pos if pos <= 18 else 20} AS position, count(*) AS row_count, "
            f'count(*) FILTER (WHERE "{name}" IS NULL) AS null_count, CAST({nan} AS BIGINT) AS nan_count, '
            f'count(DISTINCT "{name}") AS distinct_count FROM bronze'
        )
    parts.append(
        "SELECT 'ingestion_time', 19, count(*), 0, CAST(NULL AS BIGINT), 1 FROM bronze"
    )
    return f"{SILVER_CTES}\n" + "\nUNION ALL\n".join(parts)


NULL_PROFILE = _null_profile()

_DIMENSIONS = ["transaction_type", "merchant_category", "location", "device_used", "payment_channel"]

DIMENSION_VALUE_PROFILE = f"""{SILVER_CTES},
stacked AS ({' UNION ALL '.join(f"SELECT '{d}' AS dimension, {d} AS value FROM silver" for d in _DIMENSIONS)}),
counted AS (
    SELECT dimension, value, count(*) AS row_count,
        lower(regexp_replace(nfc_normalize(value), '^\\s+|\\s+$', '', 'g')) AS normalized_value
    FROM stacked GROUP BY 1, 2)
SELECT dimension, value, row_count, normalized_value,
    CASE WHEN value IS NULL THEN 1
         ELSE count(*) OVER (PARTITION BY dimension, normalized_value) END AS variants
FROM counted
"""

DUPLICATE_ID_REPORT = f"""{SILVER_CTES},
keyed AS (SELECT * FROM lines WHERE transaction_id IS NOT NULL)
SELECT transaction_id, count(*) AS copies, count(DISTINCT feed_file) AS files,
    count(DISTINCT ({_COLS})) AS versions
FROM keyed GROUP BY transaction_id HAVING count(*) > 1
"""


def _conflicts() -> str:
    others = [n for n in _RAW_NAMES if n != "transaction_id"]
    parts = " UNION ALL ".join(
        f"""SELECT transaction_id, '{n}' AS column_name,
            count(DISTINCT "{n}") + max(CASE WHEN "{n}" IS NULL THEN 1 ELSE 0 END) AS distinct_values
        FROM repeated GROUP BY transaction_id"""
        for n in others
    )
    return f"""{SILVER_CTES},
repeated AS (SELECT * FROM lines WHERE transaction_id IN (
    SELECT transaction_id FROM lines WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
SELECT transaction_id, column_name, CAST(distinct_values AS BIGINT) AS distinct_values
FROM ({parts}) WHERE distinct_values > 1
"""


CONFLICTING_COPIES = _conflicts()

_LATEST_NOTICE = """latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY feed_file
            ORDER BY landed_at DESC, declared_rows DESC NULLS LAST, layout ASC NULLS LAST) AS pick,
            count(*) OVER (PARTITION BY feed_file) AS notices
        FROM feed_manifest) WHERE pick = 1)"""

FEED_RECONCILIATION = f"""{SILVER_CTES}, {_LATEST_NOTICE},
delivered AS (SELECT feed_file, count(*) AS delivered_rows FROM lines GROUP BY 1)
SELECT coalesce(l.feed_file, d.feed_file) AS feed_file, l.layout, l.landed_at, l.declared_rows,
    CAST(coalesce(l.notices, 0) AS BIGINT) AS notices, CAST(coalesce(d.delivered_rows, 0) AS BIGINT)
        AS delivered_rows,
    CASE WHEN l.feed_file IS NULL THEN 'no_notice'
         WHEN coalesce(d.delivered_rows, 0) = 0 THEN 'not_delivered'
         WHEN l.declared_rows IS NULL THEN 'undeclared'
         WHEN l.declared_rows <> coalesce(d.delivered_rows, 0) THEN 'count_mismatch'
         ELSE 'ok' END AS status
FROM latest l FULL OUTER JOIN delivered d ON l.feed_file = d.feed_file
"""

_RAW_LIST = "[" + ", ".join(f"'{n}'" for n in _RAW_NAMES) + "]"

FEED_SCHEMA_CHECK = f"""WITH {_LATEST_NOTICE}
SELECT feed_file, layout,
    list_filter({_RAW_LIST}, lambda c: NOT list_contains(header, c)) AS missing_columns,
    list_filter(header, lambda c: NOT list_contains({_RAW_LIST}, c)) AS extra_columns,
    coalesce(header = {_RAW_LIST}, false) AS standard_order
FROM latest
"""

LATE_ARRIVALS = f"""{SILVER_CTES},
landing AS (SELECT feed_file, min(landed_at) AS landed_at FROM feed_manifest GROUP BY 1)
SELECT l.feed_file, max(m.landed_at) AS landed_at, count(*) AS rows,
    CASE WHEN max(m.landed_at) IS NOT NULL THEN
        count(*) FILTER (WHERE epoch_us(m.landed_at) - epoch_us(l."timestamp") > CAST(86400000000 AS BIGINT)) END
        AS late_rows,
    CASE WHEN max(m.landed_at) IS NOT NULL THEN
        max(epoch_us(m.landed_at) - epoch_us(l."timestamp")) / 3600000000.0 END AS max_lag_hours
FROM lines l LEFT JOIN landing m USING (feed_file)
GROUP BY l.feed_file
"""

SILVER_REJECTS = f"""{SILVER_CTES}
SELECT transaction_id, "timestamp", amount, source_file,
    CASE WHEN transaction_id IS NULL THEN 'missing_id'
         WHEN "timestamp" IS NULL THEN 'missing_timestamp'
         WHEN amount IS NULL THEN 'missing_amount'
         ELSE 'bad_amount' END AS reason
FROM bronze
WHERE NOT (transaction_id IS NOT NULL AND "timestamp" IS NOT NULL AND amount IS NOT NULL
      AND amount > 0 AND NOT isnan(amount) AND NOT isinf(amount))
UNION ALL
SELECT transaction_id, "timestamp", amount, source_file, 'duplicate' FROM ranked WHERE pick > 1
"""

# Job name to its reference SQL.
QUERIES: dict[str, str] = {
    "transaction_type_summary": TRANSACTION_TYPE_SUMMARY,
    "fraud_summary": FRAUD_SUMMARY,
    "monthly_summary": MONTHLY_SUMMARY,
    "location_fraud_summary": LOCATION_FRAUD_SUMMARY,
    "payment_channel_fraud_summary": PAYMENT_CHANNEL_FRAUD_SUMMARY,
    "device_fraud_summary": DEVICE_FRAUD_SUMMARY,
    "merchant_category_fraud_summary": MERCHANT_CATEGORY_FRAUD_SUMMARY,
    "high_risk_transactions": HIGH_RISK_TRANSACTIONS,
    "top_high_risk": TOP_HIGH_RISK,
    "top_fraud_locations": TOP_FRAUD_LOCATIONS,
    "first_months": FIRST_MONTHS,
    "fraud_rate_by_type": FRAUD_RATE_BY_TYPE,
    "fraud_rate_by_location": FRAUD_RATE_BY_LOCATION,
    "fraud_rate_by_month": FRAUD_RATE_BY_MONTH,
    "channel_device_rollup": CHANNEL_DEVICE_ROLLUP,
    "daily_volume": DAILY_VOLUME,
    "hourly_fraud_profile": HOURLY_FRAUD_PROFILE,
    "fraud_type_breakdown": FRAUD_TYPE_BREAKDOWN,
    "fraud_label_mismatch": FRAUD_LABEL_MISMATCH,
    "score_histograms": SCORE_HISTOGRAMS,
    "cumulative_monthly_volume": CUMULATIVE_MONTHLY_VOLUME,
    "monthly_growth": MONTHLY_GROWTH,
    "rules_table_matches": RULES_TABLE_MATCHES,
    "rule_match_counts": RULE_MATCH_COUNTS,
    "rule_overlap": RULE_OVERLAP,
    "rule_precision": RULE_PRECISION,
    "unlabelled_high_risk": UNLABELLED_HIGH_RISK,
    "high_risk_by_channel": HIGH_RISK_BY_CHANNEL,
    "high_risk_by_month": HIGH_RISK_BY_MONTH,
    "velocity_threshold_sweep": VELOCITY_THRESHOLD_SWEEP,
    "sender_activity": SENDER_ACTIVITY,
    "top_senders": TOP_SENDERS,
    "receiver_fan_in": RECEIVER_FAN_IN,
    "account_pair_volume": ACCOUNT_PAIR_VOLUME,
    "shared_device_accounts": SHARED_DEVICE_ACCOUNTS,
    "shared_ip_accounts": SHARED_IP_ACCOUNTS,
    "self_transfers": SELF_TRANSFERS,
    "sender_velocity_24h": SENDER_VELOCITY_24H,
    "sender_amount_zscore": SENDER_AMOUNT_ZSCORE,
    "amount_percentiles_by_channel": AMOUNT_PERCENTILES_BY_CHANNEL,
    "text_feed_typing": TEXT_FEED_TYPING,
    "null_profile": NULL_PROFILE,
    "dimension_value_profile": DIMENSION_VALUE_PROFILE,
    "duplicate_id_report": DUPLICATE_ID_REPORT,
    "conflicting_copies": CONFLICTING_COPIES,
    "feed_reconciliation": FEED_RECONCILIATION,
    "feed_schema_check": FEED_SCHEMA_CHECK,
    "late_arrivals": LATE_ARRIVALS,
    "silver_rejects": SILVER_REJECTS,
}


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


_GOLD_SQL = {
    "transaction_type_summary": TRANSACTION_TYPE_SUMMARY,
    "fraud_summary": FRAUD_SUMMARY,
    "monthly_summary": MONTHLY_SUMMARY,
    "location_fraud_summary": LOCATION_FRAUD_SUMMARY,
    "payment_channel_fraud_summary": PAYMENT_CHANNEL_FRAUD_SUMMARY,
    "device_fraud_summary": DEVICE_FRAUD_SUMMARY,
    "merchant_category_fraud_summary": MERCHANT_CATEGORY_FRAUD_SUMMARY,
    "high_risk_transactions": HIGH_RISK_TRANSACTIONS,
}


def _manifest(names: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, CAST({_count(_GOLD_SQL[n])} AS BIGINT) AS row_count" for n in names
    )


GOLD_VOLUME_TABLES = _manifest(list(_GOLD_SQL)[:4])
GOLD_FRAUD_ANALYSIS = _manifest(list(_GOLD_SQL)[4:])
EXPORT_GOLD_CSV = _manifest(list(_GOLD_SQL))

# Columns and Spark type names of each audited table, in table order.
_AUDITED = {
    "raw": [(n, t) for n, t in _RAW_TYPES],
    "bronze": [(n, t) for n, t in _RAW_TYPES] + [("ingestion_time", "timestamp"), ("source_file", "string")],
}
_AUDITED["silver"] = _AUDITED["bronze"] + [
    ("transaction_date", "date"), ("transaction_year", "int"), ("transaction_month", "int"), ("transaction_day", "int"),
]
_GOLD_COLUMNS = {
    "transaction_type_summary": [("transaction_type", "string"), ("transactions_count", "bigint"),
                                 ("total_amount", "double"), ("avg_amount", "double")],
    "fraud_summary": [("is_fraud", "boolean"), ("transactions_count", "bigint"), ("total_amount", "double"),
                      ("avg_amount", "double")],
    "monthly_summary": [("transaction_year", "int"), ("transaction_month", "int"), ("transactions_count", "bigint"),
                        ("total_amount", "double"), ("avg_amount", "double")],
    "location_fraud_summary": [("location", "string"), ("fraud_count", "bigint"), ("fraud_amount", "double")],
}
for _key in ("payment_channel", "device_used", "merchant_category"):
    _GOLD_COLUMNS[f"{_key.replace('_used', '')}_fraud_summary"] = [
        (_key, "string"), ("transactions_count", "bigint"), ("fraud_count", "bigint"), ("total_amount", "double"),
        ("avg_amount", "double"), ("fraud_rate_percent", "double"),
    ]
_GOLD_COLUMNS["high_risk_transactions"] = [
    (n, dict(_RAW_TYPES)[n]) for n in (
        "transaction_id", "timestamp", "sender_account", "receiver_account", "amount", "transaction_type",
        "merchant_category", "location", "device_used", "payment_channel", "is_fraud", "fraud_type",
        "velocity_score", "geo_anomaly_score", "spending_deviation_score")
]


def _audit(table: str, columns: list[tuple[str, str]], rows: str) -> str:
    values = ", ".join(f"({i}, '{n}', '{t}')" for i, (n, t) in enumerate(columns, start=1))
    return (
        f"SELECT '{table}' AS table_name, CAST(pos AS INTEGER) AS position, column_name, data_type, "
        f"CAST({len(columns)} AS INTEGER) AS column_count, CAST({rows} AS BIGINT) AS row_count "
        f"FROM (VALUES {values}) t(pos, column_name, data_type)"
    )


AUDIT_RAW = f"{SILVER_CTES}\n" + _audit("raw", _AUDITED["raw"], "(SELECT count(*) FROM lines)")
AUDIT_BRONZE = f"{SILVER_CTES}\n" + _audit("bronze", _AUDITED["bronze"], "(SELECT count(*) FROM bronze)")
AUDIT_SILVER = f"{SILVER_CTES}\n" + _audit("silver", _AUDITED["silver"], "(SELECT count(*) FROM silver)")
AUDIT_GOLD = "\nUNION ALL\n".join(_audit(n, _GOLD_COLUMNS[n], _count(_GOLD_SQL[n])) for n in _GOLD_SQL)

# Rows per (year, month) partition of silver.
SILVER_PARTITIONED_WRITE = f"""{SILVER_CTES}
SELECT transaction_year, transaction_month, count(*) AS row_count FROM silver GROUP BY 1, 2
"""

QUERIES.update({
    "gold_volume_tables": GOLD_VOLUME_TABLES,
    "gold_fraud_analysis": GOLD_FRAUD_ANALYSIS,
    "export_gold_csv": EXPORT_GOLD_CSV,
    "audit_raw": AUDIT_RAW,
    "audit_bronze": AUDIT_BRONZE,
    "audit_silver": AUDIT_SILVER,
    "audit_gold": AUDIT_GOLD,
    "silver_partitioned_write": SILVER_PARTITIONED_WRITE,
})
