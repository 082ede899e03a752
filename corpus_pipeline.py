"""Prepares a corpus for training: filter, deduplicate, remove repeats, pack.

``STAGES`` names the steps in order.  Each takes (spark, docs, folder), where
``docs`` has the columns of the ``documents`` table, and returns what is left
of them; the last returns the batches.  :func:`run` applies them all and keeps
each step's result as a table in the shared folder until the next is written,
so a lost executor costs only work on the current step.

``doc_id`` should never be null: batches name their documents by it, and the
first step leaves out documents without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudflow.llm import jobs, packing, quality, repeats, simhash, toxicity
from fraudflow.session import discard, fresh_work_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject, and those without an id, whatever their text."""
    kept = quality.judge_quality(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents predicted toxic by a model learnt from the folder's ``labels``.

    Documents without an id stay, also toxic ones; :func:`keep_good_quality` leaves them out before.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = toxicity.score_toxicity(docs, labels).where("predicted = 1").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of every near-duplicate group, and none without an id."""
    first = simhash.near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages that occur more than once from the texts.

    A character of which only some bytes were removed goes as a whole.
    """
    others = {name: f"other_{i}" for i, name in enumerate(docs.columns) if name not in ("doc_id", "text", "n_chars")}
    renamed = docs.select("doc_id", "text", *[docs[name].alias(other) for name, other in others.items()])
    cut = repeats.remove_repeats(renamed, carry=tuple(others.values()), as_text=True)
    results = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    results |= {name: F.col(other) for name, other in others.items()}
    return cut.select(*[results[name].alias(name) for name in docs.columns])


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deals the documents into padded batches that fit a budget of tokens."""
    return packing.pack_tokens(docs, jobs.token_ranks())


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every stage to the folder's ``documents`` and returns the batches."""
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        path = fresh_work_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if before is not None:
            discard(spark, before)
        before = path
    return docs
