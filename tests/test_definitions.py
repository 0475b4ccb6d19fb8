"""Check that every job with an exact result matches its SQL definition."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from jazida.definitions import list_definitions, render_definition_sql
from jazida.jobs import JOBS
from tests.compare import assert_matches_sql, run_sql
from tests.conditions import distant_time_zone, lowered_size_limits

DEFINED_JOBS = sorted(JOBS.keys() & list_definitions())

pytestmark = pytest.mark.parametrize("name", DEFINED_JOBS)


def compare_all(spark, data_dir: str) -> dict[str, Future]:
    """Compare each job's output with its SQL definition and return futures keyed by job name.

    Jobs run concurrently because a single job on tiny tables leaves most cores idle.
    """

    def compare_job(name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, render_definition_sql(name)
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare_job, name) for name in DEFINED_JOBS}


@pytest.fixture(scope="module")
def on_sample_tables(spark, small_dir):
    return compare_all(spark, small_dir)


@pytest.fixture(scope="module")
def on_odd_tables(spark, odd_dir):
    with lowered_size_limits(), distant_time_zone(spark):
        return compare_all(spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir):
    return compare_all(spark, empty_dir)


def test_matches_sql_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


def test_matches_sql_on_edge_case_tables_with_salting_and_slicing(
    on_odd_tables, odd_dir, name
):
    assert run_sql(
        odd_dir, render_definition_sql(name)
    ), "the odd tables give this job nothing to do"
    on_odd_tables[name].result()


def test_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
