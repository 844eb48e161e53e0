"""Test every batch job against its SQL definition on the sample data, a dirty copy of it, and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerlens.definitions import list_definitions, build_definition_sql
from ledgerlens.jobs import JOBS
from tests.comparison import assert_matches_sql
from tests.conftest import CLUSTER_SETTINGS

BATCH_JOBS_WITH_DEFINITIONS = [
    name
    for name in list_definitions()
    if name in JOBS and not name.startswith("stream_")
]


@pytest.fixture(scope="module", params=["sample_dir", "rough_dir", "empty_dir"])
def outcomes(request, spark, settings):
    """Run the selected comparisons for one dataset concurrently, as each mostly waits on query planning.

    The dirty dataset uses cluster settings so that it also exercises the code paths for large inputs.
    """
    input_dir = request.getfixturevalue(request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def assert_job_matches_sql(name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, input_dir), build_definition_sql(name), input_dir
        )

    with settings(
        CLUSTER_SETTINGS if request.param == "rough_dir" else {}
    ), ThreadPoolExecutor(6) as pool:
        job_names = (
            case["name"] for case in selected_cases if case["outcomes"] == request.param
        )
        return {name: pool.submit(assert_job_matches_sql, name) for name in job_names}


@pytest.mark.parametrize("name", BATCH_JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(outcomes, name):
    outcomes[name].result()
