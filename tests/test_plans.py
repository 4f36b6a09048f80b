"""Physical plans: built-in expressions only, filters and projections at the scan."""

import pytest

from keyledger.plans import checkpoints, counters, jobs, leaders, sessions, store

BATCH_JOBS = [
    jobs.job_status_current, jobs.job_status_history, jobs.job_graph_change_feed,
    checkpoints.retain_last_checkpoints, checkpoints.expired_checkpoints,
    checkpoints.store_cleanup_plan, counters.assign_checkpoint_numbers,
    sessions.session_leases, sessions.node_lease_coverage, leaders.leadership_tenures,
    leaders.fenced_write_audit, leaders.stale_leader_observations, store.listing_drift,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                   "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker


def test_as_of_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(jobs.job_status_as_of(spark, sf001, as_of_index=10))
    assert "PushedFilters: [IsNotNull(modify_index), LessThanOrEqual(modify_index,10)]" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(checkpoints.latest_checkpoint(spark, sf001))
    assert "payload" not in plan
    plan = plan_text(store.list_job_ids(spark, sf001))
    assert "ReadSchema: struct<path:string>" in plan
    assert "StringStartsWith(path,ha/jobgraphs/)" in plan


def test_top_n_is_trimmed_before_the_shuffle(spark, sf001):
    plan = plan_text(checkpoints.retain_last_checkpoints(spark, sf001))
    assert "WindowGroupLimit" in plan
