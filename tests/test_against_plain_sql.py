import pytest

from riskloom.operators.skew import HOT_KEY_SETTING
from tests.jobs import JOBS_WITH_REFERENCE_SQL, run_jobs_concurrently
from tests.support import assert_same_rows, session_settings

JOBS_WITH_SKEW_HANDLING = (
    "amount_stats_by_label",
    "case_backlog_daily",
    "case_transition_audit",
    "customer_history",
    "decide_with_history",
    "detect_account_takeover",
    "detect_card_testing",
    "detect_velocity_burst",
    "match_refunds",
    "ranking_metrics",
    "reuse_responses",
    "velocity_24h",
)

# Maps each report job to (sort column, descending).
JOB_SORT_ORDERS = {
    "daily_volume": ("transaction_date", False),
    "decision_share": ("cnt", True),
    "hourly_fraud": ("hour_of_day", False),
    "model_history": ("evaluated_at", True),
    "replay_summary": ("dataset_source", False),
    "scenario_accuracy": ("accuracy", False),
    "scenario_summary": ("scenario_type", False),
}


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_jobs_concurrently(spark, data_dir, JOBS_WITH_REFERENCE_SQL)


@pytest.fixture(scope="module")
def results_with_heavy_keys(spark, data_dir):
    with session_settings(spark, {HOT_KEY_SETTING: "2"}):
        return run_jobs_concurrently(spark, data_dir, JOBS_WITH_SKEW_HANDLING)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(name, results, plain):
    assert_same_rows(results[name].result(), plain(name))


@pytest.mark.parametrize("name", JOB_SORT_ORDERS)
def test_report_is_sorted(name, results):
    sort_column, descending = JOB_SORT_ORDERS[name]
    values = results[name].result()[sort_column].drop_null().to_pylist()
    assert values == sorted(values, reverse=descending)


@pytest.mark.parametrize("name", JOBS_WITH_SKEW_HANDLING)
def test_skew_handling_does_not_change_result(name, results_with_heavy_keys, plain):
    assert_same_rows(results_with_heavy_keys[name].result(), plain(name))
