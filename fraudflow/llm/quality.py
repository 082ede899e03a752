"""Text quality by weak supervision.

Simple rules each vote that a text is good, vote that it is bad, or abstain.
Nobody labels anything: expectation-maximisation over the vote patterns of
all documents estimates how often each rule is right, and each document gets
the posterior probability of being good.  One odd reading therefore does not
reject a document, unlike filters that every rule has to pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudflow.llm.batches import blobs, parts
from fraudflow.session import ensure_checkpoint_dir

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\v\f\r"
# Bytes that continue a UTF-8 character, ASCII letters plus all non-ASCII bytes, and capitals.
CONTINUING = bytes(range(0x80, 0xC0))
LETTERS = bytes([*range(65, 91), *range(97, 123), *range(0x80, 0x100)])
CAPITALS = bytes(range(65, 91))

MIN_WORDS = 50
MOST_REPEATED = 50  # per cent of the words
KEEP_FROM = 0.5  # posterior probability of a good text

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_bytes", "n_letters", "n_capitals",
)


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good`` and bad from ``bad`` on; abstains between."""

    name: str
    value: str
    good: float
    bad: float

    def vote(self) -> Column:
        value = F.expr(self.value)
        return F.when(value <= self.good, 1).when(value >= self.bad, -1).otherwise(0)


# Every value is a share or a mean; a text without words gets null and abstains.
RULES = (
    Rule("symbols", "n_symbols / nullif(n_words, 0)", 0.05, 0.1),
    Rule("other_characters", "1 - n_letters / nullif(n_bytes, 0)", 0.08, 0.12),
    Rule("repeated_words", "n_repeat_words / nullif(n_words, 0)", 0.1, 0.3),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", 0.1, 0.3),
    Rule("capitals", "n_capitals / nullif(n_letters, 0)", 0.15, 0.4),
    Rule("word_length", "abs(word_chars / nullif(n_words, 0) - 5.2)", 1.5, 2.5),
)


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside a window of ``window`` words that comes twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = (mixed ^ ids[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i : i + n] |= twice
    return int(covered.sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    in_words = text.translate(None, WHITE)
    return (
        len(words),
        len(in_words.translate(None, CONTINUING)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(in_words),
        len(in_words) - len(in_words.translate(None, LETTERS)),
        len(in_words) - len(in_words.translate(None, CAPITALS)),
    )


def measures(docs: DataFrame) -> DataFrame:
    """(doc_id, the ``MEASURES``) of every document's whole text; null counts as empty."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            table = np.array([measure(t) for t in blobs(batch.column(1))], np.int64).reshape(-1, len(MEASURES))
            yield pa.record_batch(
                [batch.column(0), *(pa.array(column) for column in table.T)], ["doc_id", *MEASURES]
            )

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(measured, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES))


@dataclass(frozen=True)
class Accuracies:
    """Share of good texts, and how often each rule's vote is right on good and on bad ones."""

    share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Log odds of a good text: beforehand, and for each rule voting good and voting bad."""
        return (
            float(np.log(self.share / (1 - self.share))),
            np.log(self.on_good / (1 - self.on_bad)),
            np.log((1 - self.on_good) / self.on_bad),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of a good text for each vote pattern."""
        start, good, bad = self.weights()
        return 1 / (1 + np.exp(-(start + (votes > 0) @ good + (votes < 0) @ bad)))


def rule_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> Accuracies:
    """Estimates rule accuracies without labels, by expectation-maximisation.

    ``votes`` holds one vote pattern a row (1, -1 or 0 per rule) and
    ``counts`` how many documents have it.  Rules are taken as independent
    given the class; an abstention says nothing.  The first guess is that a
    text is bad if any rule says so.
    """
    good = np.where((votes < 0).any(axis=1), 0.1, 0.95)
    found = None
    for _ in range(rounds):
        # Four right votes and one wrong one beforehand keep every rate inside (0, 1).
        rates = []
        for held, right in ((counts * good, votes > 0), (counts * (1 - good), votes < 0)):
            rates.append((held @ right + 4) / (held @ (votes != 0) + 5))
        new = Accuracies(float((counts @ good + 4) / (counts.sum() + 5)), *rates)
        good = new.posterior(votes)
        settled = found and max(
            abs(new.share - found.share), *abs(new.on_good - found.on_good), *abs(new.on_bad - found.on_bad)
        )
        found = new
        if settled is not None and settled < 1e-9:
            break
    return found


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, keep_from: float = KEEP_FROM) -> DataFrame:
    """One row per document: measures, ``base_failed``, ``good_probability`` and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a
    null text counts as empty.  A text under 50 words, or with more than half
    of its words in repeated three-word windows, fails the base check and is
    never kept.  The rest is kept from a posterior of ``keep_from`` on.  The
    driver receives one row per vote pattern, at most 3 to the number of rules.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = [f"vote_{rule.name}" for rule in rules]
    voted = (
        measures(docs).withColumns({name: rule.vote() for name, rule in zip(names, rules)}).checkpoint()
    )
    patterns = voted.groupBy(*names).count().collect()
    votes = np.array([row[:-1] for row in patterns], np.int64).reshape(-1, len(rules))
    start, *weights = rule_accuracies(votes, np.array([row["count"] for row in patterns], float)).weights()
    odds = F.lit(start)
    for name, good, bad in zip(names, *weights):
        odds = odds + F.when(F.col(name) > 0, float(good)).when(F.col(name) < 0, float(bad)).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED
    )
    return (
        voted.withColumn("base_failed", failed)
        .withColumn("good_probability", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= keep_from))
    )
