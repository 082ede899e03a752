"""The corpus pipeline's stages on small made-up tables."""

from __future__ import annotations

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, spans string, predicted int"


def prose(rnd, n):
    return " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(n))


def made_up_documents() -> list[tuple]:
    """Invented texts: plain ones, copies, one with a passage of another, insults to be filtered, odd and empty ones."""
    rnd = random.Random(1)
    texts = [prose(rnd, 120) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", texts[2][:400] + " " + prose(rnd, 90)]
    texts += [prose(rnd, 60) + " horrid vile fool " * 9 + prose(rnd, 60) for _ in range(25)]
    return [(i, text, None, "x", 0, "k", "s", 1) for i, text in enumerate([*texts, None, "", "short", "a " * 4000])] + [
        (None, texts[5], None, None, None, None, None, None)
    ]


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], 0, int("vile" in (r[1] or ""))) for r in rows if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_columns_and_do_their_part(spark, scratch):
    rows = made_up_documents()
    write(spark, scratch, rows)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch)
        assert found.schema.names == docs.schema.names, name
        left[name] = {r.doc_id: r for r in found.collect()}
    assert not {88, 89, 90, 91} & left["quality"].keys()
    assert {0, 1, 2} <= left["near_duplicates"].keys() and 60 not in left["near_duplicates"]
    cut = left["repeated_passages"]
    assert len(cut) == len(rows) and cut[3].text == rows[3][1] and cut[3].kept == "k" and cut[3].n_chars == len(rows[3][1])
    assert rows[2][1][:400] not in cut[62].text and len(cut[62].text) < len(rows[62][1])


def test_run_packs_what_is_left_and_removes_earlier_tables(spark, scratch, monkeypatch):
    paths = []

    def fresh(session, name):
        paths.append(f"{scratch}/work/{name}")
        return paths[-1]

    monkeypatch.setattr(corpus_pipeline, "fresh_work_path", fresh)
    write(spark, scratch, made_up_documents())
    ids = [r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()]
    assert len(ids) == len(set(ids)) and {3, 4, 5} <= set(ids) and not {None, 60, 88, 89} & set(ids)
    assert [os.path.exists(p) for p in paths] == [False] * 4 + [True]


def test_empty_tables(spark, scratch):
    write(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
