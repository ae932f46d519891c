"""Test that every job with a SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql_definition
from verdictflow import catalog, definitions

JOBS = catalog.jobs()
CASES = [
    (name, session, archive)
    for session, archive in [
        ("spark", "sample_archive"),
        ("split_spark", "awkward_archive"),
    ]
    for name in JOBS
    if name in definitions.names()
] + [
    # These jobs either produce output for empty input or iterate until no work remains.
    (name, "spark", "empty_archive")
    for name in (
        "cache_size_by_sweep",
        "enrichment_counters",
        "suspect_rate_by_location",
        "ttl_tuning",
        "build_lookup_requests",
        "enrich_daily_increments",
        "enrich_stream_with_expiry",
        "hops_to_suspect",
        "suspect_campaign_clusters",
    )
]


@pytest.fixture(scope="module")
def results(request):
    """Yield a future per selected case. Jobs run concurrently as planning dominates runtime."""

    def run_job(name, session, archive):
        result_df = JOBS[name](session, archive)
        return result_df.columns, result_df.collect()

    cases = [
        i.callspec.params["case"]
        for i in request.session.items
        if i.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_job, case[0], *map(request.getfixturevalue, case[1:]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql_definition(case, results, request):
    name, _, archive = case
    columns, rows = results[case].result()
    expected_columns, expected_rows = run_sql_definition(
        name, request.getfixturevalue(archive)
    )
    assert columns == expected_columns
    assert rows or archive == "empty_archive"
    assert_same_rows(rows, expected_rows)
