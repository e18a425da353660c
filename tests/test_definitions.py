"""Test that every job with an exact result matches its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cashtide.definitions import is_defined
from cashtide.jobs import JOBS
from tests.compare import assert_matches_reference


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently and yield their futures. One job on so few rows leaves most cores idle."""

    def compare(name, data_dir):
        assert_matches_reference(JOBS[name](spark, data_dir), name, data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(3) as pool:
        yield {
            (case["name"], case["books"]): pool.submit(
                compare, case["name"], request.getfixturevalue(case["books"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(is_defined, JOBS)))
@pytest.mark.parametrize("books", ["small_books", "awkward_books", "empty_books"])
def test_job_matches_reference(comparisons, books, name):
    comparisons[name, books].result()
