"""Review rules kept as data, compiled to Spark predicates.

A rule holds inclusive lower bounds on the scores and the amount (a null
bound is no bound) and may require the fraud label.  Rules are read from
their table once and compiled into ordinary ``Column`` comparisons, so the
whole rule set stays one generated predicate that Spark can push into the
Parquet scan; no rule is joined against the transactions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudflow import schema
from fraudflow.functions import measures as M

# Bound columns of a rule and the transaction column each one bounds.
BOUNDS = {
    "velocity_min": "velocity_score",
    "geo_min": "geo_anomaly_score",
    "deviation_min": "spending_deviation_score",
    "amount_min": "amount",
}


@dataclass(frozen=True)
class Rule:
    """One review rule."""

    rule_id: int
    rule_name: str
    requires_fraud_label: bool
    enabled: bool
    bounds: tuple[tuple[str, float], ...]

    def condition(self) -> Column:
        """Three-valued match: null where a null value decides.  As a filter
        this keeps exactly the matching rows and pushes into Parquet scans."""
        terms = [F.col("is_fraud")] if self.requires_fraud_label else []
        terms += [F.col(column) >= F.lit(low) for column, low in self.bounds]
        return reduce(lambda a, b: a & b, terms) if terms else F.lit(True)

    def predicate(self) -> Column:
        """True when the rule matches a row, else false (never null)."""
        return F.coalesce(self.condition(), F.lit(False))


# The four review rules in force, as the rules table holds them.
DEFAULT_RULES = [
    Rule(1, "confirmed_fraud", True, True, ()),
    Rule(2, "velocity_geo", False, True, (("velocity_score", 18.0), ("geo_anomaly_score", 0.8))),
    Rule(3, "deviation_amount", False, True, (("spending_deviation_score", 2.0), ("amount", 1000.0))),
    Rule(4, "velocity_amount", False, True, (("velocity_score", 15.0), ("amount", 1500.0))),
]


def load_rules(rules: DataFrame) -> list[Rule]:
    """Reads a rules table into rules, by id.  Reviewers write these by hand, so they are few."""
    rows = rules.collect()
    out = []
    for r in rows:
        bounds = tuple(
            (column, float(r[bound])) for bound, column in BOUNDS.items() if r[bound] is not None
        )
        out.append(
            Rule(int(r["rule_id"]), r["rule_name"], bool(r["requires_fraud_label"]), bool(r["enabled"]), bounds)
        )
    return sorted(out, key=lambda rule: rule.rule_id)


def enabled(rules: list[Rule]) -> list[Rule]:
    return [r for r in rules if r.enabled]


def any_rule(rules: list[Rule]) -> Column:
    """True when any of ``rules`` matches, else false (never null)."""
    return F.coalesce(matches_any(rules), F.lit(False))


def matches_any(rules: list[Rule]) -> Column:
    """Filter keeping rows some rule matches; pushes into Parquet scans."""
    conds = [r.condition() for r in rules]
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def matched_ids(rules: list[Rule]) -> Column:
    """Ascending array of the ids of ``rules`` that match a row."""
    ordered = sorted(rules, key=lambda r: r.rule_id)
    items = [F.when(r.predicate(), F.lit(r.rule_id)) for r in ordered]
    if not items:
        return F.array().cast(T.ArrayType(T.LongType()))
    return F.filter(F.array(*items), lambda x: x.isNotNull()).cast(T.ArrayType(T.LongType()))


def high_risk_transactions(silver: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every silver row some enabled rule matches, largest amount first."""
    return (
        silver.where(matches_any(enabled(rules)))
        .select(*schema.HIGH_RISK_COLUMNS)
        .orderBy(F.col("amount").desc(), F.col("transaction_id").asc())
    )


def rule_matches(silver: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per silver row and enabled rule that matches it."""
    ordered = sorted(enabled(rules), key=lambda r: r.rule_id)
    items = [
        F.when(r.predicate(), F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                                       F.lit(r.rule_name).alias("rule_name")))
        for r in ordered
    ]
    if not items:
        return silver.sparkSession.createDataFrame([], "transaction_id string, rule_id bigint, rule_name string")
    hits = F.filter(F.array(*items), lambda x: x.isNotNull())
    return (
        silver.where(matches_any(ordered))
        .select("transaction_id", F.explode(hits).alias("m"))
        .select("transaction_id", "m.rule_id", "m.rule_name")
    )


def _rules_frame(silver: DataFrame, rules: list[Rule]) -> DataFrame:
    rows = [(r.rule_id, r.rule_name, r.enabled) for r in rules]
    return silver.sparkSession.createDataFrame(rows, "rule_id bigint, rule_name string, enabled boolean")


def _unpivot(one_row: DataFrame, rules: list[Rule], fields: list[str]) -> DataFrame:
    """Turns one aggregated row with a column per rule and field into rows per rule."""
    structs = [
        F.struct(
            F.lit(r.rule_id).cast("bigint").alias("rule_id"),
            *[F.col(f"{f}_{r.rule_id}").alias(f) for f in fields],
        )
        for r in rules
    ]
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def rule_match_counts(silver: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows each rule matches and rows only it flags, in one aggregation.

    A rule's sole matches are rows no other enabled rule matches (for a
    disabled rule: rows no enabled rule matches).
    """
    live = enabled(rules)
    live_hits = reduce(lambda a, b: a + b, [r.predicate().cast("int") for r in live], F.lit(0))
    aggs = []
    for r in rules:
        hit = r.predicate()
        others = live_hits - (hit.cast("int") if r.enabled else F.lit(0))
        aggs.append(F.count(F.when(hit, 1)).alias(f"matches_{r.rule_id}"))
        aggs.append(F.count(F.when(hit & (others == 0), 1)).alias(f"sole_matches_{r.rule_id}"))
    counts = _unpivot(silver.agg(*aggs), rules, ["matches", "sole_matches"])
    return _rules_frame(silver, rules).join(counts, "rule_id").select(
        "rule_id", "rule_name", "enabled", "matches", "sole_matches"
    )


def rule_overlap(silver: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows and amount per exact set of enabled rules matched."""
    ids = matched_ids(enabled(rules))
    return (
        silver.select(ids.alias("rule_ids"), "amount")
        .where(F.size("rule_ids") > 0)
        .groupBy("rule_ids")
        .agg(F.count(F.lit(1)).alias("rows"), M.total_amount().alias("amount"))
        .select("rule_ids", F.size("rule_ids").cast("int").alias("rule_count"), "rows", "amount")
    )


def rule_precision(silver: DataFrame, rules: list[Rule]) -> DataFrame:
    """Precision and recall of each rule against the fraud label."""
    fraud = F.col("is_fraud") == F.lit(True)
    aggs = [F.count(F.when(fraud, 1)).alias("_fraud_rows")]
    for r in rules:
        hit = r.predicate()
        aggs.append(F.count(F.when(hit, 1)).alias(f"matches_{r.rule_id}"))
        aggs.append(F.count(F.when(hit & fraud, 1)).alias(f"fraud_matches_{r.rule_id}"))
    one_row = silver.agg(*aggs)
    structs = [
        F.struct(
            F.lit(r.rule_id).cast("bigint").alias("rule_id"),
            F.col(f"matches_{r.rule_id}").alias("matches"),
            F.col(f"fraud_matches_{r.rule_id}").alias("fraud_matches"),
            F.col("_fraud_rows").alias("fraud_rows"),
        )
        for r in rules
    ]
    per_rule = one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    return _rules_frame(silver, rules).join(per_rule, "rule_id").select(
        "rule_id",
        "rule_name",
        "matches",
        "fraud_matches",
        M.percent(F.col("fraud_matches"), F.col("matches")).alias("precision_percent"),
        M.percent(F.col("fraud_matches"), F.col("fraud_rows")).alias("recall_percent"),
    )


def unlabelled_high_risk(silver: DataFrame, rules: list[Rule]) -> DataFrame:
    """The review queue: rule-flagged rows not labelled fraud, with the rules."""
    live = enabled(rules)
    unlabelled = F.coalesce(F.col("is_fraud"), F.lit(False)) == F.lit(False)
    return (
        silver.where(unlabelled & matches_any(live))
        .select(
            "transaction_id", "timestamp", "sender_account", "amount", "is_fraud",
            matched_ids(live).alias("matched_rules"),
        )
        .orderBy(F.col("amount").desc(), F.col("transaction_id").asc())
    )


def high_risk_by_channel(silver: DataFrame, rules: list[Rule]) -> DataFrame:
    """Share of each payment channel's rows on the high-risk list."""
    risky = any_rule(enabled(rules))
    n = F.count(F.lit(1))
    hits = F.count(F.when(risky, 1))
    return silver.groupBy("payment_channel").agg(
        n.alias("transactions_count"),
        hits.alias("high_risk_count"),
        M.percent(hits, n).alias("high_risk_percent"),
    )


def high_risk_by_month(high_risk: DataFrame) -> DataFrame:
    """Monthly count, fraud count and amount of high-risk rows."""
    return (
        high_risk.groupBy(
            F.year("timestamp").cast("int").alias("transaction_year"),
            F.month("timestamp").cast("int").alias("transaction_month"),
        )
        .agg(
            F.count(F.lit(1)).alias("high_risk_count"),
            M.true_count().alias("fraud_count"),
            M.total_amount().alias("high_risk_amount"),
        )
    )


def velocity_threshold_sweep(silver: DataFrame, low: int = 1, high: int = 20) -> DataFrame:
    """Rows and fraud share flagged by ``velocity_score >= t`` for each whole t.

    All thresholds are counted in one aggregation over one scan.
    """
    v = F.col("velocity_score")
    fraud = F.col("is_fraud") == F.lit(True)
    aggs = []
    for t in range(low, high + 1):
        aggs.append(F.count(F.when(v >= t, 1)).alias(f"rows_{t}"))
        aggs.append(F.count(F.when((v >= t) & fraud, 1)).alias(f"fraud_{t}"))
    one_row = silver.agg(*aggs)
    structs = [
        F.struct(F.lit(t).alias("threshold"), F.col(f"rows_{t}").alias("rows"), F.col(f"fraud_{t}").alias("fraud_rows"))
        for t in range(low, high + 1)
    ]
    return one_row.select(F.explode(F.array(*structs)).alias("s")).select(
        F.col("s.threshold").cast("int").alias("threshold"),
        F.col("s.rows").alias("rows"),
        F.col("s.fraud_rows").alias("fraud_rows"),
        M.percent(F.col("s.fraud_rows"), F.col("s.rows")).alias("fraud_percent"),
    )
