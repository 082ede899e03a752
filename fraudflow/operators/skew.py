"""Joins that stay balanced when one key holds a large share of the rows.

A hash join sends every row of a key to one task, so a key holding a third
of the rows makes one task do a third of the work.  :func:`salted_join`
finds such hot keys with one aggregation (at most ``1 / share`` keys can
each hold ``share`` of the rows, so the list is small by construction),
spreads the big side's hot rows over ``salts`` sub-keys and repeats the
matching small-side rows once per sub-key.  Cold keys join as usual.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys holding at least this share of the rows are spread over salts.
HOT_SHARE = 0.01
# Number of sub-keys a hot key is spread over.
SALTS = 64


def hot_keys(df: DataFrame, keys: list[str], share: float = HOT_SHARE, total: int | None = None) -> list[tuple]:
    """Key values holding at least ``share`` of ``df``'s rows (at most 1/share).

    ``total`` may pass ``df``'s row count when it is already known.
    """
    total = df.count() if total is None else total
    if total == 0:
        return []
    threshold = math.ceil(total * share)
    rows = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= threshold)
        .select(*keys)
        .collect()
    )
    return [tuple(r) for r in rows]


def _is_hot(keys: list[str], hot: list[tuple]) -> Column:
    if not hot:
        return F.lit(False)
    cond = F.lit(False)
    for values in hot:
        match = F.lit(True)
        for k, v in zip(keys, values):
            match = match & (F.col(k).isNull() if v is None else (F.col(k) == F.lit(v)))
        cond = cond | match
    return cond


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "inner",
    spread_by: list[str] | None = None,
    share: float = HOT_SHARE,
    salts: int = SALTS,
    null_safe: bool = False,
    hot: list[tuple] | None = None,
) -> DataFrame:
    """Joins ``big`` to ``small`` (one or few rows per key) without hot tasks.

    ``spread_by`` names big-side columns hashed to pick a row's salt; it
    defaults to all of them.  ``how`` is ``inner`` or ``left`` (keeping every
    big-side row).  With ``null_safe`` a null key matches a null key.
    ``hot`` may pass hot keys found earlier, saving their aggregation.
    """
    if hot is None:
        hot = hot_keys(big, keys, share)
    spread = spread_by or big.columns
    big_hot = _is_hot(keys, hot)
    salted_big = big.withColumn(
        "_salt", F.when(big_hot, F.pmod(F.xxhash64(*spread), F.lit(salts))).otherwise(F.lit(0))
    )
    small_hot = _is_hot(keys, hot)
    salted_small = small.withColumn(
        "_salts", F.when(small_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    ).select("*", F.explode("_salts").alias("_salt")).drop("_salts")
    if null_safe:
        cond = [salted_big[k].eqNullSafe(salted_small[k]) for k in keys] + [
            salted_big["_salt"] == salted_small["_salt"]
        ]
        joined = salted_big.join(salted_small, cond, how)
        for k in keys:
            joined = joined.drop(salted_small[k])
        return joined.drop(salted_small["_salt"]).drop("_salt")
    return salted_big.join(salted_small, keys + ["_salt"], how).drop("_salt")
