"""Each job with reference SQL returns exactly what the SQL states, on the
standard tables and on the small tables with nulls, repeats and odd rows."""

from __future__ import annotations

import os

import pytest

from custodylink.plans import jobs
from tests.compare import as_multiset, diff, duckdb_rows

NAMES = sorted(jobs.reference_sql())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, which, name):
    folder = os.path.join(data_dir, which)
    result = getattr(jobs, f"{name}_job")(spark, folder)
    columns, expected = duckdb_rows(folder, jobs.reference_sql()[name])
    rows = result.collect()
    assert result.columns == columns
    assert as_multiset(rows) == as_multiset(expected), diff(rows, expected)
