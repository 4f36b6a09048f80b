"""Approximate and sampled jobs within their stated error, checked against exact answers."""

import math

from pyspark.sql import functions as F

from keyledger.functions.columns import seconds_between, utc_day
from keyledger.plans import checkpoints, leaders
from keyledger.plans.ingest import clean_checkpoint_rows, distinct_table
from keyledger.sources.tables import read_table


def _rank_ok(values, v, q, tol):
    m = len(values)
    at_or_below = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return v in values and at_or_below >= math.floor((q - tol) * m) and below <= math.ceil((q + tol) * m)


def test_interval_quantiles_within_rank_error(spark, sf001):
    got = {r.job_id: r for r in checkpoints.approx_checkpoint_interval_quantiles(spark, sf001).collect()}
    ck = clean_checkpoint_rows(spark, sf001).select("job_id", "ts", "checkpoint_id").collect()
    by_job = {}
    for r in sorted(ck, key=lambda r: (r.job_id, r.ts, r.checkpoint_id)):
        by_job.setdefault(r.job_id, []).append(r.ts)
    checked = 0
    for job, tss in by_job.items():
        iv = [(b - a).total_seconds() for a, b in zip(tss, tss[1:])]
        if not iv:
            assert job not in got
            continue
        row = got[job]
        assert row.n_intervals == len(iv)
        assert row.p50_s <= row.p90_s <= row.p99_s
        for q, v in ((0.5, row.p50_s), (0.9, row.p90_s), (0.99, row.p99_s)):
            assert _rank_ok(iv, v, q, 0.01), (job, q)
        checked += 1
    assert checked > 100


def test_lag_quantiles_within_rank_error(spark, sf001):
    got = leaders.approx_observation_lag_quantiles(spark, sf001).collect()
    obs = distinct_table(spark, sf001, "leader_watch").select(
        leaders.lock_class().alias("c"), utc_day("observed_at").alias("d"),
        seconds_between("ts", "observed_at").alias("lag")).collect()
    groups = {}
    for r in obs:
        groups.setdefault((r.c, r.d), []).append(r.lag)
    assert len(got) == len(groups)
    for row in got:
        lags = groups[(row.lock_class, row.day)]
        assert row.n_observations == len(lags)
        assert _rank_ok(lags, row.p50_lag_s, 0.5, 0.001)
        assert _rank_ok(lags, row.p99_lag_s, 0.99, 0.001)


def test_watchers_within_five_percent(spark, sf001):
    got = leaders.approx_lock_watchers(spark, sf001)
    exact = (distinct_table(spark, sf001, "leader_watch").groupBy("lock_path", utc_day("observed_at").alias("day"))
             .agg(F.countDistinct("observer").alias("exact"), F.count(F.lit(1)).alias("n")))
    rows = got.join(exact, ["lock_path", "day"]).collect()
    assert len(rows) == got.count() == exact.count()
    for r in rows:
        assert abs(r.n_observers - r.exact) <= 0.05 * r.exact
        assert r.n_observations == r.n


def test_blob_sample_size_and_outcomes(spark, sf001):
    blobs = read_table(spark, sf001, "state_blobs")
    n = blobs.count()
    a = checkpoints.sampled_blob_check(spark, sf001, fraction=0.01, seed=7)
    b = checkpoints.sampled_blob_check(spark, sf001, fraction=0.01, seed=7)
    rows = a.collect()
    assert sorted(rows) == sorted(b.collect())
    assert abs(len(rows) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)
    truth = {r.pointer: ("OK" if r.payload is not None else "UNREADABLE") for r in blobs.collect()}
    assert all(truth[r.pointer] == r.outcome for r in rows)
    other = checkpoints.sampled_blob_check(spark, sf001, fraction=0.01, seed=8).collect()
    assert sorted(other) != sorted(rows)
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert sorted(a.collect()) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", saved)


def test_renewal_jitter_against_brute_force(spark, sf001):
    from keyledger.plans import sessions
    from keyledger.plans.ingest import valid_session_beats

    got = {(r.node_id, r.day): r for r in sessions.session_renewal_jitter(spark, sf001).collect()}
    beats = (valid_session_beats(spark, sf001).filter(F.col("kind").isin("CREATE", "RENEW"))
             .select("session_id", "node_id", "ts", "ingest_ts", "kind", "ttl_s").collect())
    beats.sort(key=lambda r: (r.session_id, r.ts, r.ingest_ts, r.kind, r.ttl_s, r.node_id))
    groups = {}
    for a, b in zip(beats, beats[1:]):
        if a.session_id != b.session_id:
            continue
        ratio = (b.ts - a.ts).total_seconds() / a.ttl_s
        groups.setdefault((b.node_id, b.ts.date()), []).append(ratio)
    assert set(got) == set(groups)
    for k, ratios in groups.items():
        row = got[k]
        assert row.n_gaps == len(ratios)
        assert row.n_near_timeout == sum(1 for x in ratios if 0.9 < x <= 1.0)
        assert row.n_missed == sum(1 for x in ratios if x > 1.0)
        for q, v in ((0.5, row.p50_ratio), (0.99, row.p99_ratio)):
            nearest = min(ratios, key=lambda x: abs(x - v))
            assert abs(nearest - v) < 1e-9
            assert _rank_ok(ratios, nearest, q, 0.001)
