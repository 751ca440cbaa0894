"""Validate each job's output against its SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.faults import losing_executors
from txnrisk.catalog import jobs
from txnrisk.definitions import has_definition, sql_definition

JOBS_WITH_SQL = [name for name, job in jobs().items() if has_definition(job)]
# These columns depend on when a job runs, so SQL definitions may omit them. Job-specific tests cover them.
RUN_TIME_COLUMNS = {"ingest_ts", "message", "queued_at", "run_id", "run_number"}


def check_against_definition(session, data_dir, name):
    job = jobs()[name]
    result_df = job(session, data_dir)
    expected = run_sql(sql_definition(job), data_dir)
    assert expected, "the data does not exercise this job"
    assert [
        c for c in result_df.columns if c in expected[0] or c not in RUN_TIME_COLUMNS
    ] == list(expected[0])
    assert_same_rows(collect_rows(result_df), expected)


def check_empty(session, data_dir, name):
    assert collect_rows(jobs()[name](session, data_dir)) == []


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(side_by_side, spark, sample_dir, name):
    side_by_side(partial(check_against_definition, spark, sample_dir))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_hot_key_splitting(
    side_by_side, strained, awkward_dir, name
):
    side_by_side(partial(check_against_definition, strained, awkward_dir))


@pytest.mark.parametrize("name", jobs())
def test_empty_input_returns_no_rows(side_by_side, spark, empty_dir, name):
    side_by_side(partial(check_empty, spark, empty_dir))


def test_salted_iterative_and_stateful_jobs_recover_from_executor_loss(
    strained, awkward_dir
):
    job_names = [
        "card_velocity",
        "fraud_rings",
        "stream_user_profiles",
        "stream_alert_verdict_join",
        "label_transactions",
    ]
    with losing_executors(strained) as losses, ThreadPoolExecutor(
        len(job_names)
    ) as pool:
        list(
            pool.map(
                partial(check_against_definition, strained, awkward_dir), job_names
            )
        )
    assert losses
