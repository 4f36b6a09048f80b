"""The scheduled audit: whole outputs, a resumable run, and the same rows as each job."""

import os

import pytest

from keyledger.plans import audit, checkpoints, ingest, leaders, sessions, store

import oracle


def test_audit_outputs_equal_jobs_and_resume(spark, sf001, tmp_path):
    out = str(tmp_path / "audit")
    first = {r.output: r.n_rows for r in audit.nightly_store_audit(spark, sf001, out=out).collect()}
    assert set(first) == {"ingest_job_status_log", "ingest_checkpoint_log", "ingest_counter_calls",
                          "ingest_session_beats", "ingest_leader_watch", "recovery_plan",
                          "store_cleanup_plan", "listing_drift", "fenced_write_audit",
                          "session_leases"}
    root = os.path.join(out, "latest")
    expect = {
        "recovery_plan": checkpoints.recovery_plan(spark, sf001),
        "store_cleanup_plan": checkpoints.store_cleanup_plan(spark, sf001),
        "listing_drift": store.listing_drift(spark, sf001),
        "fenced_write_audit": leaders.fenced_write_audit(spark, sf001),
        "session_leases": sessions.session_leases(spark, sf001),
        "ingest_job_status_log": ingest.ingest_job_status_log(spark, sf001),
    }
    for name, df in expect.items():
        got = spark.read.parquet(os.path.join(root, name))
        assert oracle.spark_rows(got.select(*df.columns)) == oracle.spark_rows(df), name
        assert os.path.exists(os.path.join(root, name, "_SUCCESS"))
    assert os.path.exists(os.path.join(root, "ingest_job_status_log_quarantine", "_SUCCESS"))
    before = {n: sorted(os.listdir(os.path.join(root, n))) for n in first}
    again = {r.output: r.n_rows for r in audit.nightly_store_audit(spark, sf001, out=out).collect()}
    assert again == first
    assert {n: sorted(os.listdir(os.path.join(root, n))) for n in first} == before


def test_resume_after_a_partial_run(spark, sf001, tmp_path):
    out = str(tmp_path / "audit")
    root = os.path.join(out, "latest")
    clean, _ = ingest.clean_job_status(ingest.read_table(spark, sf001, "job_status_log"))
    audit.publish(clean, os.path.join(root, "ingest_job_status_log"))
    rows = {r.output: r.n_rows for r in audit.nightly_store_audit(spark, sf001, out=out).collect()}
    assert rows["ingest_job_status_log"] == clean.count()
    assert rows["recovery_plan"] == checkpoints.recovery_plan(spark, sf001).count()


def test_repair_plan_turns_the_listing_into_the_snapshot(spark, sf001):
    plan = store.consistency_repair_plan(spark, sf001).collect()
    listing = {r.path for r in ingest.read_table(spark, sf001, "kv_listing").select("path").collect()}
    snapshot = {r.path: r.value for r in store.rebuild_store_snapshot(spark, sf001).collect()}
    deletes = {r.path for r in plan if r.action == "DELETE"}
    puts = {r.path: r.value for r in plan if r.action == "PUT"}
    assert (listing - deletes) | set(puts) == set(snapshot)
    assert all(snapshot[p] == v for p, v in puts.items())
    assert deletes <= listing and not (set(puts) & listing)


def test_audit_refuses_the_folder_of_another_run(spark, data_dir, tmp_path):
    base, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "audit")
    audit._claim(spark, f"{out}/latest", base, 3)
    audit._claim(spark, f"{out}/latest", base, 3)
    with pytest.raises(ValueError, match="another n"):
        audit.run_audit(spark, base, out, n=2)


def test_only_what_both_outputs_need_is_kept(spark, odd, tmp_path, monkeypatch):
    """Raw logs whose rows are judged one by one are not cached, and of leader observations only the versions."""
    kept, persist = [], type(spark.range(1)).persist
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    audit.run_audit(spark, odd, str(tmp_path))
    assert len(kept) == 2 and "checkpoint_id" in kept[0] and "n_observers" in kept[1]
