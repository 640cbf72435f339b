"""Spark jobs against the DuckDB reference statements on the sf0.01 tables."""

import pytest

from casebook.plans import jobs
from casebook.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    cols, missing, extra, want, got = diff(getattr(jobs, f"run_{name}")(spark, folder), folder, REFERENCE_SQL[name])
    assert not missing and not extra, (cols, missing, extra)
    assert want == got


@pytest.mark.parametrize("name", ["people_table", "charge_table", "victim_people_table", "parish_name_map"])
def test_odd_tables_match_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    cols, missing, extra, want, got = diff(getattr(jobs, f"run_{name}")(spark, folder), folder, REFERENCE_SQL[name])
    assert not missing and not extra, (cols, missing, extra)
