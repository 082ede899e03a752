"""Toxic documents by subword embeddings.

A word is the bag of its character n-grams, so a misspelt insult still shares
most of its vectors with the known one.  N-gram vectors are averaged into
word vectors, word vectors into a vector per segment of a text, and a linear
softmax turns that into a probability; embeddings and softmax are trained
jointly.  A document is as toxic as its most toxic segment, so a few insults
are not averaged away in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudflow.llm.batches import blobs, parts, slices
from fraudflow.llm.ngrams import BUCKET_BITS, ngrams, spaced, word_means

DIMENSIONS = 4
SEGMENT_WORDS = 3
THRESHOLD = 0.7
# The training sample: labelled documents of each class, and segments from each document.
SAMPLE_PER_CLASS = 1_500
SAMPLE_SEGMENTS = 96
# N-grams in fewer sampled documents than this have no vector: they would only be learnt by heart.
LEAST_DOCUMENTS = 8
# Weight of a clean document's other segments against its most toxic-looking one.
OTHER_SEGMENTS = 0.003
WORKED_AT_ONCE = 1 << 21  # bytes


def segment_scores(texts: list[bytes], weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of each text's most toxic segment."""
    scores = np.empty(len(texts))
    for start, end in slices(texts, WORKED_AT_ONCE):
        parts = [spaced(t) for t in texts[start:end]]
        words = np.array([p.count(b" ") for p in parts])  # one more than there are words
        means = word_means(np.frombuffer(b"".join(parts), np.uint8), weights)
        first = np.append(0, np.cumsum(words)[:-1])
        real = np.maximum(words - 1, 1)
        per_text = -(-real // SEGMENT_WORDS)
        owner = np.repeat(np.arange(len(parts)), per_text)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        begin = first[owner] + nth * SEGMENT_WORDS
        length = np.minimum(SEGMENT_WORDS, real[owner] - nth * SEGMENT_WORDS)
        sums = np.append(0.0, np.cumsum(means))
        value = (sums[begin + length] - sums[begin]) / length
        highest = np.maximum.reduceat(value, np.cumsum(per_text) - per_text)
        scores[start:end] = 1 / (1 + np.exp(-np.clip(highest + bias, -40, 40)))
    return scores


def train(segments: list[bytes], owner: np.ndarray, toxic: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, float]:
    """Weight per n-gram bucket and a bias, from segments of labelled documents.

    ``owner`` numbers the document of each segment and ``toxic`` has a label
    per document.  At first every segment counts with its document's label;
    later only the segment that looks most toxic stands for a toxic document,
    and it counts most in a clean one, because a document gets its highest score.
    The softmax over two classes needs only the difference of their outputs.
    """
    numbers: dict[bytes, int] = {}
    words = [[numbers.setdefault(w, len(numbers)) for w in s.lower().split()] for s in segments]
    length = np.array([len(w) for w in words])
    flat = np.fromiter((w for s in words for w in s), np.int32, int(length.sum()))
    n_parts = len(words)
    part = np.repeat(np.arange(n_parts, dtype=np.int32), length)
    del words
    text = np.frombuffer(b" " + b" ".join(numbers) + b" ", np.uint8)
    which = np.cumsum(text == 32, dtype=np.int32) - 1
    pairs = [(which[at], bucket.astype(np.int32)) for at, bucket in ngrams(text)]
    gram_word, gram = (np.concatenate([p[i] for p in pairs]) for i in (0, 1))
    share = 1 / np.maximum(np.bincount(gram_word, minlength=len(numbers)), 1)
    documents = np.bincount(np.unique(owner[part].astype(np.int64) * len(numbers) + flat) % len(numbers), minlength=len(numbers))
    common = np.bincount(gram, documents[gram_word]) >= LEAST_DOCUMENTS
    gram_word, gram = gram_word[common[gram]], gram[common[gram]]
    used, gram = np.unique(gram, return_inverse=True)
    gram = gram.astype(np.int32)
    del pairs, text, which, common, documents
    random = np.random.default_rng(7)
    vectors = random.normal(0, 0.1, (len(used), DIMENSIONS))
    softmax, bias = random.normal(0, 1, DIMENSIONS), 0.0

    def summed(index: np.ndarray, values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """Sums of ``values[rows]`` by index, a column at a time to need little memory."""
        return np.stack([np.bincount(index, column[rows], n) for column in values.T], axis=1)

    label = toxic[owner].astype(float)
    firsts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    state = [np.zeros_like(vectors), np.zeros_like(vectors), np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)]
    for step in range(1, rounds + 1):
        by_word = summed(gram_word, vectors, gram, len(numbers)) * share[:, None]
        by_part = summed(part, by_word, flat, n_parts) / np.maximum(length, 1)[:, None]
        logit = np.clip(by_part @ softmax + bias, -30, 30)
        weight = np.ones(n_parts)
        if step > rounds // 4:
            highest = np.repeat(np.maximum.reduceat(logit, firsts), np.diff(np.append(firsts, len(owner))))
            weight[logit < highest] = np.where(label[logit < highest] == 1, 0, OTHER_SEGMENTS)
        for value in (0, 1):
            mine = label == value
            weight[mine] /= max(weight[mine].sum(), 1)
        error = (1 / (1 + np.exp(-logit)) - label) * weight
        down_softmax = np.append(error @ by_part, error.sum()) + 1e-4 * np.append(softmax, 0)
        to_word = np.bincount(flat, (error / np.maximum(length, 1))[part], len(numbers)) * share
        down_vectors = np.bincount(gram, to_word[gram_word], len(used))[:, None] * softmax
        moves = []
        for i, down in ((0, down_vectors), (2, down_softmax)):  # Adam
            state[i] = 0.9 * state[i] + 0.1 * down
            state[i + 1] = 0.99 * state[i + 1] + 0.01 * down**2
            moves.append(state[i] / (1 - 0.9**step) / (np.sqrt(state[i + 1] / (1 - 0.99**step)) + 1e-9))
        vectors = vectors - 0.1 * moves[0]
        softmax, bias = softmax - 0.1 * moves[1][:-1], bias - 0.1 * moves[1][-1]
    weights = np.zeros(1 << BUCKET_BITS)
    weights[used] = vectors @ softmax
    return weights, float(bias)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept away from training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def _sampled_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, labels = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        rows = []
        for doc, text, toxic in zip(ids, blobs(batch.column(1)), labels):
            words = text.split()
            starts = np.arange(0, len(words), SEGMENT_WORDS)
            if len(starts) > SAMPLE_SEGMENTS:
                starts = starts[np.linspace(0, len(starts) - 1, SAMPLE_SEGMENTS).astype(int)]
            rows += [(doc, b" ".join(words[s : s + SEGMENT_WORDS]), toxic) for s in starts]
        yield pa.record_batch(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.int32()))],
            ["doc_id", "segment", "toxic"],
        )


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Trains on a bounded sample of the labelled documents that are not held out.

    At most ``SAMPLE_PER_CLASS`` documents of either label, chosen by a hash
    of their id, and ``SAMPLE_SEGMENTS`` evenly spread segments of each reach
    the driver.  With only one label (or none) every text is judged that way (or clean).
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    known = docs.select("doc_id").join(known, "doc_id")
    picked = [
        known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        for value in (0, 1)
    ]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # at most twice SAMPLE_PER_CLASS ids
    rows = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(sample, "doc_id")
        .select(F.col("doc_id").cast("long"), "text", F.col("toxic").cast("int"))
        .mapInArrow(_sampled_segments, "doc_id long, segment binary, toxic int")
        .toArrow()
        .sort_by("doc_id")
    )
    doc, label = (rows.column(name).to_numpy() for name in ("doc_id", "toxic"))
    if len(np.unique(label)) < 2:
        return np.zeros(1 << BUCKET_BITS), 20.0 if label.any() else -20.0
    ids, owner = np.unique(doc, return_inverse=True)
    toxic = np.zeros(len(ids), int)
    toxic[owner] = label
    return train(rows.column("segment").to_pylist(), owner, toxic)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document's whole text.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``toxic`` (0, 1 or null).  Other columns are ignored, and a null text is
    scored as an empty one.  ``predicted`` is 1 from ``threshold`` on.
    """
    spark = docs.sparkSession
    weights, bias = fit(docs, labels)
    model = spark.sparkContext.broadcast(weights.astype(np.float32))  # 1 MB, whatever the input

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            scores = segment_scores(blobs(batch.column(1)), model.value, bias)
            yield pa.record_batch([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(scored, "doc_id long, score double").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
