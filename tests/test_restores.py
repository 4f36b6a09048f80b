"""Restores in text order and restart waves, on rows made up for the tests."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from keyledger.plans import restores


@pytest.mark.parametrize("n", [1, 3])
def test_restored_in_text_order(spark, scan_mode, n):
    rng = random.Random(5)
    points = [(j, c, rng.randint(0, 40), rng.choice([0, 0, 0, 0, 0, 5, None])) for j in "ab" for c in rng.sample(range(1, 130), 25)]
    failovers = [(j, t, t * 2) for j in "abc" for t in range(2, 22)]
    want = []
    for job, term, at in failovers:
        kept = sorted((c, ts, late) for j, c, ts, late in points if j == job and ts <= at)[-n:]
        if kept and all(late is not None and ts + late <= at for _, ts, late in kept):
            taken = max(kept, key=lambda k: str(k[0]))
            if taken != kept[-1]:
                want.append((job, term, taken[0], kept[-1][0], float(kept[-1][1] - taken[1])))
    at = F.timestamp_seconds
    got = restores.restored_as_text(
        spark.createDataFrame(failovers, "job_id string, term long, s long").select("job_id", "term", at("s").alias("acquired_at")),
        spark.createDataFrame(points, "job_id string, checkpoint_id long, s long, late long").select(
            "job_id", "checkpoint_id", at("s").alias("ts"), at(F.col("s") + F.col("late")).alias("written_at")), n)
    assert sorted(map(tuple, got.drop("acquired_at").collect())) == want and bool(want) == (n > 1)


def test_waves_read_a_bounded_amount(spark, scan_mode):
    rng = random.Random(2)
    jobs = [(f"j{i:02}", rng.choice([None, 4, 5]), rng.choice([None, 0, 3, 30, 250])) for i in range(60)]
    able = sorted((j for j in jobs if j[1]), key=lambda j: (j[2] or 0, j[0]))
    offsets = [sum(j[2] or 0 for j in able[:i]) for i in range(len(able))]
    waves = {able[i][0]: wave for wave, (_, group) in enumerate(groupby(range(len(able)), lambda i: offsets[i] // 100), 1)
             for i in group}
    got = restores.restart_waves(spark.createDataFrame(jobs, "job_id string, restore_checkpoint_id long, state_bytes long"), 100)
    assert sorted(map(tuple, got.collect())) == [(*j, waves.get(j[0])) for j in jobs]


def test_restart_plan_lists_every_running_job(spark, sf001, tmp_path):
    plan = restores.cluster_restart_plan(spark, sf001, out=str(tmp_path / "plan"))
    ready = {r.job_id: r.restore_checkpoint_id for r in restores.job_restore_readiness(spark, sf001).collect()}
    assert {r.job_id: r.restore_checkpoint_id for r in plan.collect()} == ready and plan.count() == len(ready)
    assert plan.filter("(wave is null) != (restore_checkpoint_id is null)").count() == 0
