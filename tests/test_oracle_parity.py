"""Every report job equals its reference SQL on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows, mismatches
from fraudflow.plans import reference_sql, reports

# Jobs whose results are floating point means and spreads, compared with
# a relative tolerance after pairing rows by their other values.
LOOSE = {"sender_amount_zscore"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_job_matches_reference_sql(spark, folder, name):
    df = getattr(reports, name)(spark, folder)
    cols, expected = duckdb_rows(folder, reference_sql.QUERIES[name])
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    if name in LOOSE:
        assert not mismatches(got, expected, 1e-9)[:3]
        return
    extra, missing = diff(got, expected)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
