"""Payments that stand apart from all others, found without fraud labels.

An isolation forest cuts the payments at random values of random features.  A
payment unlike the others is alone after few cuts, so a short path through the
trees means a high score.  The trees are grown from a bounded sample, which is
all the method needs; every payment is then scored by them in its own task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudflow import schema

FEATURES = ["amount", *schema.SCORES, "extra_feature"]
TREES = 200
# Payments each tree is grown from, drawn from a sample of ``SAMPLE``.
PER_TREE = 256
SAMPLE = 20_000
SEED = 11


def features(columns: list[np.ndarray]) -> np.ndarray:
    """One row per payment, on a logarithmic scale; NaN where a value is missing or infinite."""
    values = np.stack(columns, axis=1).astype(float)
    values[~np.isfinite(values)] = np.nan
    return np.sign(values) * np.log1p(np.abs(values))


def usual_path(n: int) -> float:
    """Mean number of cuts that isolate one of ``n`` payments at random."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


class Forest:
    """Trees in arrays: each inner node has a feature, a cut and two children, each leaf a path length."""

    def __init__(self, sample: np.ndarray):
        # A missing value counts as the middle one, which is never unusual.
        known = np.where(np.isnan(sample).all(axis=0), 0.0, sample)
        self.middle = np.nanmedian(known, axis=0) if len(sample) else np.zeros(len(FEATURES))
        rows = np.where(np.isnan(sample), self.middle, sample)
        random = np.random.default_rng(SEED)
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self.roots = []
        size = min(PER_TREE, len(rows))
        self.usual = max(usual_path(size), 1.0)
        for _ in range(TREES if size else 0):
            self.roots.append(self._grow(rows[random.choice(len(rows), size, replace=False)], 0, random))
        self.arrays = [np.array(c) for c in zip(*self.nodes)]

    def _grow(self, rows: np.ndarray, depth: int, random: np.random.Generator) -> int:
        node = len(self.nodes)
        self.nodes.append((-1, 0.0, node, node, depth + usual_path(len(rows))))
        lowest, highest = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (self.middle, self.middle)
        varied = np.flatnonzero(lowest < highest)
        if len(varied) and depth < np.log2(PER_TREE):
            feature = int(random.choice(varied))
            cut = random.uniform(lowest[feature], highest[feature])
            left = rows[:, feature] <= cut
            children = self._grow(rows[left], depth + 1, random), self._grow(rows[~left], depth + 1, random)
            self.nodes[node] = (feature, cut, *children, 0.0)
        return node

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Between 0 and 1, higher for payments that fewer cuts isolate."""
        if not self.roots:
            return np.full(len(values), 0.5)
        values = np.where(np.isnan(values), self.middle, values)
        feature, cut, left, right, path = self.arrays
        total, every = np.zeros(len(values)), np.arange(len(values))
        for root in self.roots:
            at = np.full(len(values), root)
            while (feature[at] >= 0).any():
                below = values[every, feature[at]] <= cut[at]
                at = np.where(below, left[at], right[at])
            total += path[at]
        return 2.0 ** (-total / len(self.roots) / self.usual)


def unusual_payments(silver: DataFrame) -> DataFrame:
    """(transaction_id, unusual_score) for every payment, from its amount, scores and extra feature.

    The sample is the ``SAMPLE`` payments with the smallest hashes of their
    ids, so the same input gives the same scores again.
    """
    rows = silver.select("transaction_id", *FEATURES)
    sample = rows.orderBy(F.xxhash64("transaction_id"), "transaction_id").limit(SAMPLE).toPandas()
    forest = silver.sparkSession.sparkContext.broadcast(Forest(features([sample[c].to_numpy(float) for c in FEATURES])))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = features([batch.column(c).to_numpy(zero_copy_only=False) for c in FEATURES])
            yield pa.record_batch([batch.column(0), pa.array(forest.value.scores(values))], ["transaction_id", "unusual_score"])

    return rows.mapInArrow(scored, "transaction_id string, unusual_score double")
