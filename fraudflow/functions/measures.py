"""Aggregate measures over money amounts and fraud labels, computed exactly.

Doubles do not round portably, so amounts are summed as exact decimals and
every reported figure is rounded half up in integer arithmetic before it is
turned back into a double.  All helpers return plain Spark ``Column``
expressions, so they fuse into one partial-and-final hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact decimal an amount is summed in: 18 integer digits, 10 fraction digits.
AMOUNT_DECIMAL = T.DecimalType(28, 10)
# Amounts from here on are summed apart, as doubles: they have no digits after the point.
LARGE = 1e17
# Whole-number decimal for the scaled integers the rounding works on.
WHOLE = T.DecimalType(38, 0)
# Units of the last decimal place in one unit of money.
UNITS = 10**10


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_amount(c: str | Column = "amount") -> Column:
    """The amount as an exact decimal; null if it is not finite or :func:`large_amount` has it."""
    value = _col(c)
    return F.when(F.abs(value) < LARGE, value.try_cast(AMOUNT_DECIMAL))


def large_amount(c: str | Column = "amount") -> Column:
    """A finite amount too large for the exact decimal, as a double; else null."""
    value = _col(c)
    return F.when((F.abs(value) >= LARGE) & (F.abs(value) < float("inf")), value.cast(T.DoubleType()))


def amount_units(c: str | Column = "amount") -> Column:
    """The exact amount as a whole number of its last decimal place."""
    return (exact_amount(c) * F.lit(UNITS)).cast(WHOLE)


def finite_count(c: str | Column = "amount") -> Column:
    """Finite amounts of a group."""
    return F.count(F.coalesce(exact_amount(c).cast(T.DoubleType()), large_amount(c)))


def total_of(exact: Column, large: Column) -> Column:
    """Total of a group from the sums of its exact and its large amounts."""
    total = round_money(exact)
    return F.when(large.isNull(), total).otherwise(F.coalesce(total, F.lit(0.0)) + large)


def mean_of(units: Column, large: Column, n: Column) -> Column:
    """Mean of a group from the same sums, the exact one in units, and the count."""
    mean = hundredths(half_up_div(units, n * F.lit(UNITS // 100)))
    return F.when(large.isNull(), mean).otherwise(
        F.round((F.coalesce(units.cast(T.DoubleType()), F.lit(0.0)) / UNITS + large) / n, 2)
    )


def half_up_div(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to a whole number.

    Both sides are whole numbers and the denominator is positive; the
    result is a decimal with no fraction digits, or null when either is.
    """
    n = numerator.cast(WHOLE)
    d = denominator.cast(WHOLE)
    shifted = F.abs(n) * 2 + d
    # Exact floor division: remove the remainder, then divide evenly.
    magnitude = ((shifted - shifted % (d * 2)) / (d * 2)).cast(WHOLE)
    return F.when(d > 0, F.when(n < 0, -magnitude).otherwise(magnitude))


def hundredths(whole: Column) -> Column:
    """A whole number of hundredths as a double with two places."""
    return whole.cast(T.DoubleType()) / F.lit(100.0)


def total_amount(c: str | Column = "amount") -> Column:
    """Sum of the amounts, rounded half up to two places."""
    return total_of(F.sum(exact_amount(c)), F.sum(large_amount(c)))


def mean_amount(c: str | Column = "amount") -> Column:
    """Mean of the amounts, rounded half up to two places."""
    return mean_of(F.sum(amount_units(c)), F.sum(large_amount(c)), finite_count(c))


def flag_count(flag: str | Column = "is_fraud") -> Column:
    """True flags of a group; null when every flag in the group is null."""
    return F.sum(_col(flag).cast(T.IntegerType())).cast(T.LongType())


def true_count(flag: str | Column = "is_fraud") -> Column:
    """True flags of a group; 0 when there are none."""
    return F.count(F.when(_col(flag), F.lit(1))).cast(T.LongType())


def percent(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` rounded half up to two places; null when whole is 0."""
    return hundredths(half_up_div(part * F.lit(10_000), whole))


def round_money(value: Column) -> Column:
    """An exact decimal amount rounded half up to two places, as a double."""
    return F.round(value.cast(T.DecimalType(38, 10)), 2).cast(T.DoubleType())


def volume_measures() -> list[Column]:
    """Count, total and mean amount of a group."""
    return [
        F.count(F.lit(1)).alias("transactions_count"),
        total_amount().alias("total_amount"),
        mean_amount().alias("avg_amount"),
    ]


def fraud_rate_measures() -> list[Column]:
    """Volume measures with the fraud count and the rounded fraud rate."""
    n = F.count(F.lit(1))
    fraud = flag_count()
    return [
        n.alias("transactions_count"),
        fraud.alias("fraud_count"),
        total_amount().alias("total_amount"),
        mean_amount().alias("avg_amount"),
        percent(fraud, n).alias("fraud_rate_percent"),
    ]
