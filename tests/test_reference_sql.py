"""Every batch and table-stream job against its DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import pytest
from compare import diff, duckdb_rows
from stored_tables import data_dir

from entityflow.plans import jobs, streams
from entityflow.plans.oracles import ORACLES


def _job(name):
    return getattr(jobs, name, None) or getattr(streams, name)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    result = _job(name)(spark, folder)
    rows = result.collect()
    columns, expected = duckdb_rows(folder, ORACLES[name])
    assert [c.lower() for c in result.columns] == [c.lower() for c in columns]
    problem = diff(rows, expected)
    assert not problem, problem
