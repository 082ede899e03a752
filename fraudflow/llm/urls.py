"""URL filter: rules for known places, a learnt classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudflow.llm.ngrams import BUCKET_BITS, ngrams, word_means

# Labelled URLs used for training at most, chosen by hash.
TRAINED_ON = 5_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in small ASCII letters."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls.

    A rule is a host and the start of a path, such as ``example.org/en/``; it
    also holds for subdomains.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for place, says in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = place.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, place).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _as_words(urls: list[str]) -> np.ndarray:
    """All URLs in one byte array, each a single word with a space on either side."""
    parts = [b"_".join(url.encode().split()) or b"_" for url in urls]
    return np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)


def train(urls: list[str], unwanted: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights per n-gram bucket and a bias, by gradient descent with a small penalty.

    Both classes count alike.  With one class (or none) the verdict is that class (or allow).
    """
    weights = np.zeros(1 << BUCKET_BITS)
    if len(set(unwanted.tolist())) < 2:
        return weights, 20.0 if unwanted.any() else -20.0
    text = _as_words(urls)
    word = np.cumsum(text == 32) - 1
    pairs = [(word[at], bucket) for at, bucket in ngrams(text)]
    url, gram = (np.concatenate([p[i] for p in pairs]) for i in (0, 1))
    share = 1 / np.maximum(np.bincount(url, minlength=len(urls)), 1)
    balance = np.where(unwanted, 0.5 / unwanted.sum(), 0.5 / (~unwanted).sum())
    bias = 0.0
    for _ in range(rounds):
        logit = np.bincount(url, weights[gram], len(urls)) * share + bias
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - unwanted) * balance
        weights -= 300 * (np.bincount(gram, (error * share)[url], len(weights)) + 1e-6 * weights)
        bias -= error.sum()
    return weights, float(bias)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict, unwanted_probability) for every page.

    ``pages`` needs ``page_id`` and ``url``; ``labelled`` needs ``url`` and a
    boolean ``unwanted``, of which at most ``TRAINED_ON`` rows are used.  Other
    columns are ignored.  A null URL, or one without ``://``, has an empty
    host and path.  ``verdict`` is ``allow`` or ``block``: the rule's where one
    fits, else the classifier's.
    """

    def placed(urls: DataFrame, *more: str) -> DataFrame:
        return urls.select(*more, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))

    examples = placed(labelled.where("unwanted is not null"), "unwanted")
    rows = examples.orderBy(F.xxhash64("host", "path"), "host", "path", "unwanted").limit(TRAINED_ON).collect()
    weights, bias = train([r.host + r.path for r in rows], np.array([r.unwanted for r in rows], bool))
    model = pages.sparkSession.sparkContext.broadcast(weights.astype(np.float32))  # 1 MB, whatever the input

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = [host + path for host, path in zip(*(batch.column(i).to_pylist() for i in (1, 2)))]
            logit = word_means(_as_words(urls), model.value)[: len(urls)] + bias if urls else np.empty(0)
            yield batch.append_column("unwanted_probability", pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30)))))

    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    learnt = F.when(F.col("unwanted_probability") >= 0.5, "block").otherwise("allow")
    return (
        placed(pages, "page_id")
        .mapInArrow(scored, "page_id long, host string, path string, unwanted_probability double")
        .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learnt).alias("verdict"),
                "unwanted_probability")
    )
