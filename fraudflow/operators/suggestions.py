"""Suggestions for new review rules, mined from payments with a fraud label.

A candidate rule sets up to three conditions: exact values of dimensions, and
lower bounds that reviewers already use.  Its lift says how many times more
fraud its payments hold than all payments do.

Payments are first counted per combination of all conditions, so the many
candidates are counted over those combinations, not over the payments.
Values in under 1% of payments cannot be part of a suggestion and are left
out before, which bounds the number of candidates at any data size.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudflow import schema
from fraudflow.operators import rules as R
from fraudflow.session import ensure_checkpoint_dir

CONDITIONS = [*schema.DIMENSIONS, *R.BOUNDS]
MOST_CONDITIONS = 3
COUNTS = ["train_rows", "train_fraud_rows", "test_rows", "test_fraud_rows"]
# A suggestion matches at least one in LEAST_SHARE training rows, with this lift.
LEAST_SHARE = 100
LEAST_LIFT = 3


def _exact(value: Column | int) -> Column:
    """A count whose products with other counts stay exact."""
    return (value if isinstance(value, Column) else F.lit(value)).cast("decimal(19,0)")


def _summed(grouped) -> DataFrame:
    return grouped.agg(*[F.sum(c).alias(c) for c in COUNTS])


def _counted_profiles(silver: DataFrame, bounds: dict[str, list[float]]) -> DataFrame:
    """Labelled payments counted per dimension values and number of bounds reached (null: none)."""
    held_out = F.substring("transaction_id", -1, 1).isin("0", "1")
    reached = [
        F.nullif(reduce(add, [(F.col(c) >= low).cast("int") for low in bounds[b]], F.lit(0)), F.lit(0)).alias(b)
        for b, c in R.BOUNDS.items()
    ]
    counts = [~held_out, ~held_out & F.col("is_fraud"), held_out, held_out & F.col("is_fraud")]
    labelled = silver.where("is_fraud is not null").select(
        *schema.DIMENSIONS, *reached, *[c.cast("bigint").alias(name) for c, name in zip(counts, COUNTS)]
    )
    return _summed(labelled.groupBy(*CONDITIONS))


def _without_rare_values(profiles: DataFrame, train_rows: int) -> DataFrame:
    """Sets dimension values too rare for any suggestion to null; at most 100 a dimension remain."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in schema.DIMENSIONS])
    frequent = (
        profiles.select(F.explode(pairs).alias("p"), "train_rows")
        .groupBy("p.dimension", "p.value")
        .agg(F.sum("train_rows").alias("n"))
        .where((F.col("n") * LEAST_SHARE >= train_rows) & F.col("value").isNotNull())
        .collect()
    )
    kept = {d: [r.value for r in frequent if r.dimension == d] for d in schema.DIMENSIONS}
    values = [F.when(F.col(d).isin(kept[d]), F.col(d)).alias(d) for d in schema.DIMENSIONS]
    return _summed(profiles.select(*values, *R.BOUNDS, *COUNTS).groupBy(*CONDITIONS))


def _candidates(profiles: DataFrame, bounds: dict[str, list[float]]) -> DataFrame:
    """Every candidate that some payment matches, with its counts."""
    sets = [s for n in range(1, MOST_CONDITIONS + 1) for s in combinations(CONDITIONS, n)]
    chosen = F.lit(len(CONDITIONS)) - F.bit_count("chosen")
    filled = reduce(add, [F.col(c).isNotNull().cast("int") for c in CONDITIONS])
    cells = (
        profiles.groupingSets(sets, *CONDITIONS)
        .agg(F.grouping_id().alias("chosen"), *[F.sum(c).alias(c) for c in COUNTS])
        .where(filled == chosen)
    )
    for b in R.BOUNDS:  # who reaches the third bound also reaches the first two
        steps = F.slice(F.array(*map(F.lit, bounds[b])).cast("array<double>"), 1, F.coalesce(b, F.lit(0)))
        cells = cells.withColumn(b, F.explode_outer(steps))
    return _summed(cells.groupBy(*CONDITIONS))


def rule_suggestions(silver: DataFrame, rule_set: list[R.Rule]) -> DataFrame:
    """Combinations of values and bounds with at least three times the usual share of fraud.

    Bounds are those of ``rule_set``, disabled rules included.  Each condition
    must earn its place: without it, the lift would be lower by a sixth or
    more.  Payments whose id ends in 0 or 1 have no say in what is listed;
    their counts show whether a suggestion holds on payments not seen before.
    """
    ensure_checkpoint_dir(silver.sparkSession)
    bounds = {b: sorted({low for r in rule_set for c, low in r.bounds if c == column}) for b, column in R.BOUNDS.items()}
    profiles = _counted_profiles(silver, bounds).checkpoint()
    n, fraud, test_n, test_fraud = (v or 0 for v in _summed(profiles.groupBy()).first())
    frequent = (
        _candidates(_without_rare_values(profiles, n), bounds)
        .where((F.col("train_rows") * LEAST_SHARE >= n) & (F.col("train_rows") > 0))
        .checkpoint()
    )
    strong = frequent.where(
        (F.col("train_fraud_rows") > 0)
        & (_exact(F.col("train_fraud_rows")) * _exact(n) >= _exact(F.col("train_rows")) * _exact(fraud) * LEAST_LIFT)
    )
    # Each strong candidate against those with one condition less.
    shorter = F.array(*[
        F.when(F.col(c).isNotNull(), F.struct(*[F.when(F.lit(o != c), F.col(o)).alias(o) for o in CONDITIONS]))
        for c in CONDITIONS
    ])
    whole = F.struct(*CONDITIONS)
    parts = strong.select(
        whole.alias("whole"), "train_rows", "train_fraud_rows", F.explode(F.array_compact(shorter)).alias("part")
    )
    known = frequent.select(
        whole.alias("part"), F.col("train_rows").alias("part_rows"), F.col("train_fraud_rows").alias("part_fraud")
    )
    needless = parts.join(known, "part").where(
        _exact(F.col("train_fraud_rows")) * _exact(F.col("part_rows")) * 5
        < _exact(F.col("part_fraud")) * _exact(F.col("train_rows")) * 6
    )
    listed = strong.withColumn("whole", whole).join(needless.select("whole"), "whole", "left_anti")

    def lift(found: str, rows: str, all_found: int, all_rows: int) -> Column:
        usual = F.lit(all_found / all_rows if all_found else None).cast("double")
        return F.when(F.col(rows) > 0, F.col(found) / F.col(rows) / usual)

    return listed.select(
        *CONDITIONS,
        "train_rows",
        "train_fraud_rows",
        lift("train_fraud_rows", "train_rows", fraud, n).alias("train_lift"),
        "test_rows",
        "test_fraud_rows",
        lift("test_fraud_rows", "test_rows", test_fraud, test_n).alias("test_lift"),
    )
