"""Contract tests that apply to every job in the catalog."""

import pytest

from highstreet.catalog import get_reference_sql, find_jobs, requires_output_dir
from tests.support.comparing import assert_same_rows, connect_duckdb
from tests.support.plans import get_physical_plan

JOBS = find_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
EMPTY_INPUT_ROW_COUNTS = {
    "approx_key_profile": 8,
    "business_key_profile": 1,
    "market_rollup": 1,
    "orphan_references": 5,
    "rule_violations": 11,
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)

    assert_same_rows(result_df, connect_duckdb(data_dir), get_reference_sql(JOBS[name]))
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert slow_operator not in get_physical_plan(result_df)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables_and_existing_output(spark, empty_dir, tmp_path, name):
    runs = (
        [{"output_dir": str(tmp_path)}] * 2 if requires_output_dir(JOBS[name]) else [{}]
    )
    for job_kwargs in runs:
        rows = JOBS[name](spark, empty_dir, **job_kwargs).collect()
        assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_every_job_has_a_docstring():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
