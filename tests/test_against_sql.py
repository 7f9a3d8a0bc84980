"""Test that every job with a reference SQL query returns the same result as that query."""

from functools import partial

import pytest

from tallyboard import crosscheck
from tallyboard.catalog import JOBS
from tallyboard.operators.concurrency import run_concurrently
from tests.support import assert_same_table, query

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in crosscheck.definitions()]


@pytest.fixture(scope="module", params=JOBS_WITH_REFERENCE_SQL)
def name(request):
    return request.param


@pytest.fixture(scope="module")
def results(spark, name, sample, awkward, empty):
    """Return the job's output per input directory. Small runs mostly idle, so run concurrently."""

    def run_job(input_dir):
        return input_dir, JOBS[name](spark, input_dir).toArrow()

    return dict(
        run_concurrently(
            spark,
            *[partial(run_job, input_dir) for input_dir in (sample, awkward, empty)]
        )
    )


@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(request, name, results, inputs):
    input_dir = request.getfixturevalue(inputs)
    assert_same_table(
        results[input_dir], query(input_dir, crosscheck.build_relation_sql(name))
    )
