"""Every job with reference SQL gives the same rows as that SQL run by DuckDB."""

import pytest

from streamkeel.plans import jobs, reference_sql
from streamkeel.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows, duck_result
from tests.conftest import folder

BATCH = [n for n in reference_sql.names() if hasattr(jobs, n)]
STREAM = [n for n in reference_sql.names() if not hasattr(jobs, n)]


@pytest.mark.parametrize("name", BATCH)
def test_batch_job_matches_sql(spark, name):
    where = folder("sf0.01")
    assert_same_rows(getattr(jobs, name)(spark, where), duck_result(where, reference_sql.load(name)))


@pytest.mark.parametrize("name", STREAM)
def test_stream_job_matches_sql(spark, name):
    where = folder("sf0.001")
    assert_same_rows(getattr(stream_jobs, name)(spark, where), duck_result(where, reference_sql.load(name)))
