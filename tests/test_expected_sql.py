"""Test every job that has an exact result against its reference SQL."""

from __future__ import annotations

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    NO_BROADCAST_CONF,
    diff_rows,
    run_reference_query,
    sample_folder,
    settings,
)
from wardlight.jobs import all_jobs

JOBS = all_jobs()


def expected_sql(job_name: str) -> str | None:
    module = JOBS[job_name].__module__.rsplit(".", 1)[0] + ".expected_sql"
    return (
        getattr(importlib.import_module(module), job_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


EXACT_JOBS = [name for name in JOBS if expected_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward, empty):
    """Yield a future per selected comparison. They run concurrently because Spark planning dominates small jobs."""
    scenarios = {
        # At this threshold, the sample's dimension tables are broadcast but its encounters table is not.
        "sample": (None, {"spark.sql.autoBroadcastJoinThreshold": "100k"}),
        "awkward": (awkward, {"spark.sql.session.timeZone": "Pacific/Auckland"}),
        "awkward_as_if_large": (awkward, NO_BROADCAST_CONF),
        "empty": (empty, {}),
    }

    def run_comparison(name: str, scenario: str) -> None:
        (folder, spark_conf), session = scenarios[scenario], spark.newSession()
        folder = folder or sample_folder("sf0.01")
        with settings(session, spark_conf):
            result_df = JOBS[name](session, folder)
            actual = result_df.collect()
        expected_columns, expected = run_reference_query(folder, expected_sql(name))
        assert result_df.columns == expected_columns
        assert diff_rows(actual, expected) == []

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["scenario"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "scenario", ["sample", "awkward", "awkward_as_if_large", "empty"]
)
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(comparisons, name, scenario):
    comparisons[name, scenario].result()
