"""Laws the jobs must keep whatever the data's partitioning or the parameters."""

import pytest
from pyspark.sql import functions as F

from keyledger.plans import checkpoints, counters, jobs, leaders, sessions

import oracle

SCANNING_JOBS = [jobs.job_status_history, checkpoints.expired_checkpoints,
                 counters.assign_checkpoint_numbers, sessions.session_leases,
                 leaders.leadership_tenures, leaders.fenced_write_audit,
                 leaders.stale_leader_observations]


@pytest.mark.parametrize("job", SCANNING_JOBS, ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    want = oracle.spark_rows(job(spark, sf001))
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        assert oracle.spark_rows(job(spark, sf001)) == want
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_merge_is_the_same_for_every_cut(spark, sf001):
    want = oracle.spark_rows(jobs.job_status_merge(spark, sf001, cut="2000-01-01 00:00:00"))
    for cut in ("2026-03-05 00:00:00", "2026-03-20 12:00:00", "2100-01-01 00:00:00"):
        assert oracle.spark_rows(jobs.job_status_merge(spark, sf001, cut=cut)) == want


def test_as_of_edges(spark, sf001):
    current = oracle.spark_rows(jobs.job_status_current(spark, sf001))
    assert oracle.spark_rows(jobs.job_status_as_of(spark, sf001, as_of_index=2**62)) == current
    assert jobs.job_status_as_of(spark, sf001, as_of_index=0).count() == 0


def test_tenures_never_overlap(spark, sf001):
    rows = leaders.leadership_tenures(spark, sf001).collect()
    by_lock = {}
    for r in rows:
        by_lock.setdefault(r.lock_path, []).append(r)
    for tenures in by_lock.values():
        tenures.sort(key=lambda r: r.term)
        assert [r.term for r in tenures] == list(range(1, len(tenures) + 1))
        for a, b in zip(tenures, tenures[1:]):
            assert a.to_index is not None and a.to_index <= b.from_index
        assert all(r.to_index is None or r.from_index < r.to_index for r in tenures)


def test_raising_n_never_removes_a_retained_checkpoint(spark, sf001):
    small = set(oracle.spark_rows(checkpoints.retain_last_checkpoints(spark, sf001, 2)
                                  .select("job_id", "checkpoint_id")))
    large = set(oracle.spark_rows(checkpoints.retain_last_checkpoints(spark, sf001, 4)
                                  .select("job_id", "checkpoint_id")))
    assert small <= large
    with pytest.raises(ValueError):
        checkpoints.retain_last_checkpoints(spark, sf001, 0)


def test_raising_the_threshold_never_adds_windows(spark, sf001):
    low = set(oracle.spark_rows(leaders.leader_flapping_windows(spark, sf001, threshold=2)))
    high = set(oracle.spark_rows(leaders.leader_flapping_windows(spark, sf001, threshold=4)))
    assert high <= low


def test_retained_and_expired_split_the_clean_checkpoints(spark, sf001):
    kept = checkpoints.retain_last_checkpoints(spark, sf001).select("job_id", "checkpoint_id")
    gone = checkpoints.expired_checkpoints(spark, sf001)
    assert gone.filter(F.col("superseded_by") <= F.col("checkpoint_id")).count() == 0
    both = oracle.spark_rows(kept.unionByName(gone.select("job_id", "checkpoint_id")))
    clean = oracle.spark_rows(checkpoints.clean_checkpoint_rows(spark, sf001)
                              .select("job_id", "checkpoint_id"))
    assert both == clean


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from keyledger.plans import sessions as sess
    time_jobs = [lambda: checkpoints.restore_point_as_of(spark, sf001),
                 lambda: sess.live_sessions_at(spark, sf001, at="2026-03-03 08:00:00"),
                 lambda: jobs.job_status_merge(spark, sf001, cut="2026-03-10 06:30:00"),
                 lambda: jobs.daily_job_activity(spark, sf001),
                 lambda: leaders.leader_flapping_windows(spark, sf001),
                 lambda: sess.node_lease_coverage(spark, sf001)]
    want = [oracle.spark_rows(job()) for job in time_jobs]
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert [oracle.spark_rows(job()) for job in time_jobs] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
