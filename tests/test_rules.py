"""The store's rules on small hand-built logs, including the awkward cases.

Tokens, addresses and job ids here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyledger.operators.keys import list_keys, parse_keys
from keyledger.operators.leases import daily_coverage, lease_sessions, live_leases, overlapping_leases
from keyledger.operators.ownership import (
    current_owner,
    fence_writes,
    owner_changes,
    ownership_intervals,
    ownership_transitions,
    vacancy_intervals,
)
from keyledger.operators.retention import (
    expired_versions,
    latest_version,
    purge_finished,
    recoverable_versions,
    retain_last_n,
    retention_summary,
)
from keyledger.operators.sequences import assign_sequence, sequence_state, stale_writes
from keyledger.operators.state import apply_changes, change_feed, latest_state, lookup_status, resolve_payloads

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def t(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def ops_frame(spark, calls, key="job"):
    rows = [(key, i + 1, op, arg) for i, (op, arg) in enumerate(calls)]
    return spark.createDataFrame(rows, "entity string, seq long, op string, arg long")


@pytest.mark.parametrize("calls, issued", [
    ([("NEXT", None), ("NEXT", None)], [0, 1]),
    ([("SET", 3), ("NEXT", None)], [3]),
    ([("NEXT", None), ("NEXT", None), ("RESET", None), ("NEXT", None)], [0, 1, 0]),
    ([("NEXT", None), ("SET", 7), ("SET", 2), ("NEXT", None)], [0, 2]),
    ([("NEXT", None)] * 22, list(range(22))),
])
def test_sequence_numbers(spark, scan_mode, calls, issued):
    out = assign_sequence(ops_frame(spark, calls), "entity", "seq").orderBy("seq")
    assert [r.issued for r in out.collect()] == issued


def test_next_value_after_calls(spark, scan_mode):
    calls = [("NEXT", None)] * 22
    state = sequence_state(ops_frame(spark, calls), "entity", "seq").collect()
    assert state[0].next_value == 22
    reset = sequence_state(ops_frame(spark, calls + [("RESET", None)]), "entity", "seq").collect()
    assert reset[0].next_value == 0


def test_stale_writes(spark, scan_mode):
    commits = spark.createDataFrame([("c", 1, 0), ("c", 2, 1), ("c", 3, 1)],
                                    "entity string, seq long, read_seq long")
    out = stale_writes(commits, "entity", "seq", "read_seq").collect()
    assert [(r.seq, r.expected_read_index) for r in out] == [(3, 2)]


def versions_frame(spark, ids, key="j"):
    return spark.createDataFrame([(key, v, f"blob/{v}") for v in ids],
                                 "entity string, version long, pointer string")


def test_retention_compares_numbers(spark, scan_mode):
    df = versions_frame(spark, [9, 10, 11])
    kept = retain_last_n(df, "entity", "version", 2).orderBy("version").collect()
    assert [(r.version, r.rank) for r in kept] == [(10, 2), (11, 1)]
    assert latest_version(df, "entity", "version").first().version == 11
    gone = expired_versions(df, "entity", "version", 2).collect()
    assert [(r.version, r.superseded_by) for r in gone] == [(9, 11)]


def test_retention_keeps_fewer_and_rejects_zero(spark):
    df = versions_frame(spark, [1, 2])
    assert retain_last_n(df, "entity", "version", 3).count() == 2
    assert expired_versions(df, "entity", "version", 3).count() == 0
    with pytest.raises(ValueError):
        retain_last_n(df, "entity", "version", 0)


def test_retention_partitions_versions(spark, scan_mode):
    df = versions_frame(spark, list(range(1, 40, 3)))
    kept = {r.version for r in retain_last_n(df, "entity", "version", 4).collect()}
    gone = {r.version for r in expired_versions(df, "entity", "version", 4).collect()}
    assert kept | gone == set(range(1, 40, 3)) and not kept & gone


def test_retention_summary(spark):
    s = retention_summary(versions_frame(spark, [5]), "entity", "version", 1).first()
    assert (s.n_total, s.n_retained, s.n_expired, s.latest_version) == (1, 1, 0, 5)


def test_recoverable_rules_out_only_the_bad_key(spark):
    kept = spark.createDataFrame([("a", 1, "p1"), ("a", 2, "p2"), ("b", 1, "p3"), ("b", 2, "p4")],
                                 "entity string, version long, pointer string")
    blobs = spark.createDataFrame([("p1", b"x"), ("p2", b"y"), ("p3", b"z"), ("p4", None)],
                                  "pointer string, payload binary")
    out = recoverable_versions(kept, blobs, "entity").collect()
    assert sorted((r.entity, r.version) for r in out) == [("a", 1), ("a", 2)]


def test_purge_finished_keeps_keys_without_status(spark):
    df = versions_frame(spark, [1, 2], "done").unionByName(versions_frame(spark, [1], "none"))
    state = spark.createDataFrame([("done", "DONE")], "entity string, status string")
    assert {r.entity for r in purge_finished(df, state, "entity").collect()} == {"none"}


def status_log(spark, rows):
    return spark.createDataFrame(rows, "entity string, seq long, op string, status string")


def test_latest_state_and_lookup(spark):
    log = status_log(spark, [("x", 1, "PUT", "RUNNING"), ("x", 2, "DELETE", None),
                             ("y", 3, "PUT", "DONE")])
    state = latest_state(log, "entity", "seq")
    probes = spark.createDataFrame([("x",), ("y",), ("z",)], "entity string")
    got = {r.entity: r.status for r in lookup_status(probes, state, "entity").collect()}
    assert got == {"x": "PENDING", "y": "DONE", "z": "PENDING"}
    assert latest_state(log, "entity", "seq", as_of=1).first().status == "RUNNING"


def test_merge_is_harmless_for_late_batches(spark):
    snap = latest_state(status_log(spark, [("x", 5, "DELETE", None)]), "entity", "seq",
                        keep_deletes=True)
    late = status_log(spark, [("x", 3, "PUT", "RUNNING")])
    merged = apply_changes(snap, late, "entity", "seq").collect()
    assert [(r.op, r.seq) for r in merged] == [("DELETE", 5)]
    again = apply_changes(apply_changes(snap, late, "entity", "seq"), late, "entity", "seq")
    assert again.collect() == merged


def test_change_feed_tells_overwrites_apart(spark, scan_mode):
    log = status_log(spark, [("g", 1, "DELETE", None), ("g", 2, "PUT", "a"), ("g", 3, "PUT", "b")])
    out = change_feed(log, "entity", "seq").orderBy("seq").collect()
    assert [(r.event, r.existed_before) for r in out] == [
        ("REMOVED", False), ("ADDED", False), ("ADDED", True)]


def test_resolve_payloads_and_strict(spark):
    refs = spark.createDataFrame([("p1",), ("p2",), ("p3",), (None,)], "pointer string")
    blobs = spark.createDataFrame([("p1", b"x"), ("p2", None)], "pointer string, payload binary")
    got = {r.pointer: r.outcome for r in resolve_payloads(refs, blobs).collect()}
    assert got == {"p1": "OK", "p2": "UNREADABLE", "p3": "MISSING", None: "MISSING"}
    with pytest.raises(Exception):
        resolve_payloads(refs, blobs, strict=True).collect()
    with pytest.raises(Exception):
        resolve_payloads(refs, blobs, strict=True).count()


def beats_frame(spark, beats, ttl=10):
    rows = [("s", "node", t(sec), close, ttl) for sec, close in beats]
    return spark.createDataFrame(rows, "session_id string, node_id string, ts timestamp, "
                                       "is_close boolean, ttl_s int")


def _leases(spark, beats, ttl=10):
    df = beats_frame(spark, beats, ttl)
    return lease_sessions(df, "session_id", "ts", "ttl_s", close="is_close", first_of=["node_id"])


def test_lease_closed_and_liveness(spark, scan_mode):
    leases = _leases(spark, [(0, False), (9, False), (18, True)])
    rows = leases.collect()
    assert [(r.lease_start, r.lease_end, r.n_beats, r.end_reason) for r in rows] == [
        (t(0), t(18), 2, "CLOSED")]
    for sec, alive in ((1, True), (12, True), (23, False)):
        assert live_leases(leases, F.lit(t(sec))).count() == int(alive)


def test_lease_exact_ttl_gap_continues(spark, scan_mode):
    rows = _leases(spark, [(0, False), (10, False), (21, False)]).orderBy("lease_start").collect()
    assert [(r.lease_start, r.lease_end, r.end_reason) for r in rows] == [
        (t(0), t(20), "TIMEOUT"), (t(21), t(31), "TIMEOUT")]


def test_late_close_is_ignored(spark, scan_mode):
    rows = _leases(spark, [(0, False), (15, True)]).collect()
    assert [(r.lease_end, r.end_reason) for r in rows] == [(t(10), "TIMEOUT")]


def test_close_without_lease_and_same_time_close(spark, scan_mode):
    rows = _leases(spark, [(0, True), (5, False), (5, True)]).collect()
    assert [(r.lease_start, r.lease_end, r.n_beats, r.end_reason) for r in rows] == [
        (t(5), t(5), 1, "CLOSED")]


def test_overlaps_and_coverage(spark):
    leases = spark.createDataFrame(
        [("n1", "s1", t(0), t(100)), ("n1", "s2", t(50), t(150)), ("n1", "s3", t(150), t(160)),
         ("n2", "s4", t(0), t(10))],
        "node_id string, session_id string, lease_start timestamp, lease_end timestamp")
    pairs = overlapping_leases(leases, bucket_seconds=30).collect()
    assert [(p.session_a, p.session_b, p.overlap_start, p.overlap_end) for p in pairs] == [
        ("s1", "s2", t(50), t(100))]
    cov = {r.node_id: r.covered_s for r in daily_coverage(leases).collect()}
    assert cov == {"n1": 160.0, "n2": 10.0}


def owner_frame(spark, tokens, addresses=None, key="lock"):
    addresses = addresses or [None] * len(tokens)
    rows = [(key, i + 1, t(i), tok, adr) for i, (tok, adr) in enumerate(zip(tokens, addresses))]
    return spark.createDataFrame(rows, "entity string, seq long, ts timestamp, "
                                       "session_token string, address string")


def test_owner_changes(spark, scan_mode):
    def changes(tokens, addresses=None):
        return owner_changes(owner_frame(spark, tokens, addresses), "entity", "seq").count()
    assert changes(["A", "A"]) == 1
    assert changes(["A", None, "A"]) == 1
    assert changes(["A", "B", "A"]) == 3
    assert changes(["A", "A"], [None, "host-1"]) == 2
    first = owner_changes(owner_frame(spark, ["A"]), "entity", "seq").first()
    assert first.address == "unknown"


def test_transitions(spark, scan_mode):
    def events(tokens, addresses=None):
        out = ownership_transitions(owner_frame(spark, tokens, addresses), "entity", "seq")
        return [(r.session_token, r.event) for r in out.orderBy("seq", F.col("event").desc()).collect()]
    assert events(["A", None, "B"]) == [("A", "ACQUIRED"), ("A", "REVOKED"), ("B", "ACQUIRED")]
    assert events(["A", None]) == [("A", "ACQUIRED"), ("A", "REVOKED")]
    assert len(events(["A", None, "A"])) == 3
    assert events(["A", "A"], [None, "host-1"]) == [("A", "ACQUIRED")]


def test_tenures_and_vacancies(spark, scan_mode):
    tenures = ownership_intervals(owner_frame(spark, ["A", None, "A", "B"]), "entity", "seq")
    rows = [(r.session_token, r.term, r.from_index, r.to_index) for r in tenures.orderBy("term").collect()]
    assert rows == [("A", 1, 1, 2), ("A", 2, 3, 4), ("B", 3, 4, None)]
    vac = vacancy_intervals(tenures, "entity").collect()
    assert [(v.previous_token, v.next_token, v.duration_s) for v in vac] == [("A", "A", 1.0)]


def test_current_owner(spark):
    row = current_owner(owner_frame(spark, ["A", None]), "entity", "seq").first()
    assert (row.session_token, row.is_held, row.address) == ("A", False, "unknown")
    assert current_owner(owner_frame(spark, [None]), "entity", "seq").count() == 0


def test_fenced_writes(spark, scan_mode):
    log = owner_frame(spark, ["A", None]).select("entity", "seq", "session_token")
    writes = spark.createDataFrame(
        [("lock", 0, "A", "w0"), ("lock", 1, "A", "w1"), ("lock", 1, "B", "w2"),
         ("lock", 1, None, "w3"), ("lock", 2, "A", "w4")],
        "entity string, seq long, session_token string, writer string")
    got = {r.writer: r.outcome for r in fence_writes(writes, log, "entity", "seq").collect()}
    assert got == {"w0": "NO_OWNER", "w1": "ACCEPTED", "w2": "STALE_TOKEN",
                   "w3": "STALE_TOKEN", "w4": "NO_OWNER"}


def test_parse_keys(spark):
    job = "0123456789abcdef0123456789abcdef"
    paths = [f"app/leader/dispatcher_lock", "app/checkpoints/junk", f"app/checkpoints/{job}42",
             f"app/leader/{job}job_manager_lock", f"app/jobgraphs/{job} ", f"app/jobgraphs/{job}",
             f"app//jobgraphs/{job}", f"app/jobgraphs/{job.upper()}"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.path: (r.family, r.entity, r.version, r.role)
           for r in parse_keys(df, "path", "app/").collect()}
    assert got["app/leader/dispatcher_lock"] == ("leader", None, None, "dispatcher")
    assert got["app/checkpoints/junk"] == (None, None, None, None)
    assert got[f"app/checkpoints/{job}42"] == ("checkpoints", job, 42, None)
    assert got[f"app/leader/{job}job_manager_lock"] == ("leader", job, None, "job_manager")
    assert got[f"app/jobgraphs/{job}"] == ("jobgraphs", job, None, None)
    for bad in (f"app/jobgraphs/{job} ", f"app//jobgraphs/{job}", f"app/jobgraphs/{job.upper()}"):
        assert got[bad] == (None, None, None, None)
    ids = list_keys(df, "app/jobgraphs/").collect()
    assert sorted(r.job_id for r in ids) == sorted([job, f"{job} ", job.upper()])
    assert list_keys(df, "other/").count() == 0


def test_overlaps_match_all_pairs_on_random_leases(spark):
    import random
    rng = random.Random(11)
    rows = []
    for i in range(80):
        node = rng.choice(["n1", "n2", "n3"])
        s = rng.choice([0, 30, 60, 3590, 3600, 7200]) + rng.randint(0, 5000)
        length = rng.choice([0, 10, 60, 3600, 9000])
        rows.append((node, f"s{i:02d}", t(s), t(s + length)))
    rows.append(("n1", "z1", t(100), t(200)))
    rows.append(("n1", "z2", t(200), t(300)))
    rows.append(("n1", "z3", t(100), t(150)))
    df = spark.createDataFrame(rows, "node_id string, session_id string, lease_start timestamp, "
                                     "lease_end timestamp")
    got = sorted(tuple(r) for r in overlapping_leases(df, bucket_seconds=600).collect())
    want = []
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[1] < b[1] and a[2] < b[3] and b[2] < a[3] \
                    and a[3] > a[2] and b[3] > b[2]:
                want.append((a[0], a[1], a[2], b[1], b[2], max(a[2], b[2]), min(a[3], b[3])))
    assert got == sorted(want)


def test_keys_in_directories_with_other_names(spark):
    job = "0a" * 16
    df = spark.createDataFrame([(f"ha/status/{job}",), (f"ha/jobstatus/{job}",), (f"ha/locks/top/{job}job_manager_lock",),
                                (f"ha/jobgraphs/{job}",)], "path string")
    parsed = parse_keys(df, directories={"jobstatus": "status", "leader": "locks/top"})
    assert [r.family for r in parsed.collect()] == ["jobstatus", None, "leader", "jobgraphs"]
    with pytest.raises(ValueError, match="unknown key families"):
        parse_keys(df, directories={"graphs": "g"})
