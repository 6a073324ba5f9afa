"""Run jobs under simulated executor loss, repeatedly dropping all shuffle output and cached data."""

from riskloom.operators.skew import HOT_KEY_SETTING
from tests.jobs import run_jobs_concurrently
from tests.support import assert_same_rows, session_settings

# Jobs that are iterative, sort with tie-breakers or partition data based on estimates.
EXECUTOR_LOSS_SENSITIVE_JOBS = (
    "shared_device_groups",
    "export_transactions",
    "velocity_24h",
    "reuse_responses",
)


def test_executor_loss_does_not_change_results(forgetful, data_dir, plain):
    with session_settings(forgetful, {HOT_KEY_SETTING: "100"}):
        futures = run_jobs_concurrently(
            forgetful, data_dir, EXECUTOR_LOSS_SENSITIVE_JOBS
        )
    for job_name, future in futures.items():
        assert_same_rows(future.result(), plain(job_name))
