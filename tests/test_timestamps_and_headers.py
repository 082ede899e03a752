"""Timestamps with and without an offset, and the headers of many files."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from rows import ts

from fraudflow.functions.parsing import parse_timestamp
from fraudflow.sources import feed


def test_offsets_are_dropped_and_odd_texts_are_null(spark):
    texts = {
        "2023-01-02 03:04:05": ts("2023-01-02T03:04:05"),
        "2023-01-02T03:04:05.25": ts("2023-01-02T03:04:05.250000"),
        "2023-01-02T03:04:05.25z": ts("2023-01-02T03:04:05.250000"),
        "2023-01-02 03:04:05+99:99": ts("2023-01-02T03:04:05"),
        "2023-01-02 03:04:05-0530": ts("2023-01-02T03:04:05"),
        "2023-02-30 03:04:05": None,
        "2023-01-02": None,
        "2023-01-02 03:04": None,
        "2023-01-02 03:04:05 UTC": None,
    }
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {r.text: r.t for r in rows.select("text", parse_timestamp(F.col("text")).alias("t")).collect()} == texts


def test_headers_by_path(spark, scratch):
    paths = [f"{scratch}/{i}.csv" for i in range(40)]
    for i, path in enumerate(paths):
        Path(path).write_text(f'﻿a{i},"b,{i}"\n1,2\n' if i else "", encoding="utf-8")
    expected = {path: [f"a{i}", f"b,{i}"] if i else [] for i, path in enumerate(paths)}
    assert feed.read_headers(spark, paths) == expected
    with pytest.raises(feed.MissingColumnError):
        feed.read_feed_files(spark, paths)
