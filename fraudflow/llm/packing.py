"""Batches of documents with little padding.

Every document in a batch is padded to the top length of its bucket.  A
dynamic programme over the histogram of all lengths places the bucket tops so
that the total padding is the least possible, and each bucket is then dealt
into batches that fit a token budget.
"""

from __future__ import annotations

import functools
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudflow.llm import bpe
from fraudflow.llm.batches import parts
from fraudflow.session import fresh_work_path

BUCKETS = 16
TOKEN_BUDGET = 16_384
# Documents of a bucket that are numbered together in one task.
DEALT_TOGETHER = 10_000


def word_count() -> Column:
    """Words of ``text`` separated by ASCII white space; null counts as empty."""
    return F.coalesce(F.expr(r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"), F.lit(0)).cast("long")


def bucket_tops(tops: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """Bucket tops, ascending, that minimise padding over a histogram of lengths.

    ``tops`` are the different lengths, ascending, with ``counts`` documents and
    ``totals`` tokens in each.  Fewer lengths than buckets give one bucket each.

    The last bucket of a division may begin after any length i.  Its padding is
    then a linear function of its top, with the documents up to i as slope, so
    the best i for ascending tops is found on the lower hull of these lines.
    """
    n = len(tops)
    tops, many, held = tops.tolist(), [0, *np.cumsum(counts).tolist()], [0, *np.cumsum(totals).tolist()]
    cost: list[int | None] = [0] + [None] * n
    choices = []
    for used in range(1, min(buckets, n) + 1):
        hull: deque[tuple[int, int, int]] = deque()
        new: list[int | None] = [None] * (n + 1)
        choice = [0] * (n + 1)
        for j in range(used, n + 1):
            i, top = j - 1, tops[j - 1]
            if cost[i] is not None:
                slope, start = -many[i], cost[i] + held[i]
                while len(hull) > 1:
                    (slope1, start1, _), (slope2, start2, _) = hull[-2], hull[-1]
                    if (start - start1) * (slope1 - slope2) > (start2 - start1) * (slope1 - slope):
                        break
                    hull.pop()
                hull.append((slope, start, i))
            while len(hull) > 1 and hull[1][0] * top + hull[1][1] <= hull[0][0] * top + hull[0][1]:
                hull.popleft()
            slope, start, choice[j] = hull[0]
            new[j] = slope * top + start + many[j] * top - held[j]
        cost = new
        choices.append(choice)
    result, j = [], n
    for choice in reversed(choices):
        result.append(tops[j - 1])
        j = choice[j]
    return result[::-1]


def pack(
    docs: DataFrame, length: Column | None = None, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET
) -> DataFrame:
    """(doc_id, n_tokens, bucket_tokens, batch_id, position): every document in one batch.

    ``docs`` needs a non-null ``doc_id``, and ``text`` unless ``length`` gives
    the number of tokens; without it every word between white space counts as
    one token.  ``bucket_tokens`` is the padded length.  A batch
    holds as many documents as fit ``token_budget`` after padding; a document
    longer than the budget is a batch by itself.  The driver receives one row
    for each different length; texts of t tokens in all have fewer than
    sqrt(2 t) of them.
    """
    sized = docs.select("doc_id", (word_count() if length is None else length.cast("long")).alias("n_tokens"))
    lengths = sized.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n"), F.sum("n_tokens").alias("total")).collect()
    lengths.sort(key=lambda row: row["n_tokens"])
    columns = [np.array([row[name] for row in lengths], np.int64) for name in ("n_tokens", "n", "total")]
    tops = bucket_tops(*columns, buckets)
    place = np.searchsorted(tops, columns[0])
    top, shares = F.lit(None).cast("long"), F.lit(1)
    for i in reversed(range(len(tops))):
        inside = F.col("n_tokens") <= tops[i]
        top = F.when(inside, tops[i]).otherwise(top)
        shares = F.when(inside, -(-int(columns[1][place == i].sum()) // DEALT_TOGETHER)).otherwise(shares)
    dealt = sized.withColumn("bucket_tokens", top.cast("long")).withColumn(
        "share", F.pmod(F.xxhash64("doc_id"), shares.cast("long"))
    )
    number = F.row_number().over(Window.partitionBy("bucket_tokens", "share").orderBy("doc_id")) - 1
    fits = F.greatest(F.floor(F.lit(token_budget) / F.greatest("bucket_tokens", F.lit(1))), F.lit(1))
    return dealt.withColumn("number", number).select(
        "doc_id",
        "n_tokens",
        "bucket_tokens",
        F.concat_ws("-", "bucket_tokens", "share", F.floor(F.col("number") / fits)).alias("batch_id"),
        (F.col("number") % fits).cast("int").alias("position"),
    )


@functools.lru_cache(maxsize=1)
def _encoding(tokens: tuple[tuple[bytes, int], ...]) -> tiktoken.Encoding:
    """Kept between the tasks of a worker process."""
    return tiktoken.Encoding("given", pat_str=bpe.SPLIT, mergeable_ranks=dict(tokens), special_tokens={})


def count_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_tokens): tokens of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(ranks.items()))  # one vocabulary file

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(shared.value).encode_ordinary
        for batch in parts(batches):
            counts = [len(encode(text)) if text else 0 for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, "doc_id long, n_tokens long")


def pack_tokens(docs: DataFrame, ranks: dict[bytes, int], token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """As :func:`pack`, with lengths in tokens of the byte-level BPE vocabulary ``ranks``.

    The counts are stored in the shared folder, because packing reads them twice.
    """
    path = fresh_work_path(docs.sparkSession, "token-counts")
    count_tokens(docs, ranks).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), F.col("n_tokens"), token_budget=token_budget)
