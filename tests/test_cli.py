"""The command line: listing, one job into a published folder, and no rewrite of it."""

import os

import pytest

from keyledger.__main__ import available_jobs, main
from keyledger.plans import checkpoints, ingest

import oracle


def test_lists_the_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "recovery_plan:" in out and "session_leases:" in out
    assert {"leader_changes", "store_cleanup_plan", "quarantine_summary"} <= set(available_jobs())


def test_runs_a_job_with_parameters(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "kept")
    assert main(["run", "retain_last_checkpoints", "--base", base, "--out", out, "--param", "n=2"]) == 0
    got = spark.read.parquet(out)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert oracle.spark_rows(got) == oracle.spark_rows(checkpoints.retain_last_checkpoints(spark, base, 2))
    before = sorted(os.listdir(out))
    with pytest.raises(SystemExit):
        main(["run", "retain_last_checkpoints", "--base", base, "--out", out, "--param", "n=3"])
    assert sorted(os.listdir(out)) == before


def test_ingest_writes_both_tables_once(spark, data_dir, tmp_path):
    base, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "status")
    rows = ingest.ingest_job_status_log(spark, base, out)
    assert rows.count() == spark.read.parquet(f"{out}/clean").count() > 0
    assert "reason" in spark.read.parquet(f"{out}/quarantine").columns
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        ingest.ingest_job_status_log(spark, base, out)
