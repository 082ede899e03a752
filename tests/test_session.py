"""Tables stored between the rounds of a job, and the settings jobs run under."""

from __future__ import annotations

from fraudflow import session
from fraudflow.session import REMOVE_SHUFFLES, stored


def test_storing_keeps_no_shuffle_files(spark):
    before, used = spark.conf.get(REMOVE_SHUFFLES), []
    rows = spark.range(100).repartition(3)
    write = type(rows.write).parquet

    def noted(self, path, *args, **kwargs):
        used.append(spark.conf.get(REMOVE_SHUFFLES))
        return write(self, path, *args, **kwargs)

    type(rows.write).parquet = noted
    try:
        assert stored(rows).count() == 100
    finally:
        type(rows.write).parquet = write
    assert used == ["true"] and spark.conf.get(REMOVE_SHUFFLES) == before


def test_tables_are_read_in_small_pieces_for_jobs_that_sort_their_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "SORTED_SCAN_BYTES", 1000)
    spark.range(10_000).coalesce(1).write.parquet(f"{tmp_path}/numbers")
    usual = spark.conf.get(session.SCAN_BYTES)
    with session.small_scans(spark):
        assert spark.read.parquet(f"{tmp_path}/numbers").rdd.getNumPartitions() > 10
    assert spark.conf.get(session.SCAN_BYTES) == usual
