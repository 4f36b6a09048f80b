"""Jobs over leader key observations and leadership-guarded writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.columns import seconds_between, utc_day
from keyledger.operators.keys import CLUSTER_LOCKS, JOB_ID
from keyledger.operators.ownership import (
    UNKNOWN,
    current_owner,
    fence_writes,
    owner_changes,
    ownership_intervals,
    ownership_transitions,
    tenure_rows,
    tenures_from_rows,
    vacancy_intervals,
)
from keyledger.operators.scan import KeyedScan
from keyledger.plans.ingest import distinct_table, owner_log, raw_keys
from keyledger.plans.jobs import status_or_pending, valid_status_rows
from keyledger.plans.sqlparts import FENCED_AUDIT, OWNER_LOG, STATUS_OR_PENDING, TENURES, secs
from keyledger.sources.tables import read_table

LOCK, IDX = "lock_path", "modify_index"
# Leader keys of single jobs; the group is the job id.
JOB_LOCK = rf"\Aha/leader/({JOB_ID})job_manager_lock\z"
DEFAULT_FLAP_THRESHOLD = 3
# Log2 of the register count of the distinct-count sketch: 2**14 registers give a
# relative standard error near 0.8%, and small sets are counted from exact coupon lists.
DISTINCT_LG_K = 14
# Rank accuracy of approximate percentiles: the error in rank is at most 1/accuracy.
PERCENTILE_ACCURACY = 10_000


def _versions(spark: SparkSession, base: str) -> DataFrame:
    return owner_log(spark, base).select(LOCK, IDX, "ts", "session_token", "address")


def _observed(spark: SparkSession, base: str) -> DataFrame:
    """Raw observations per key: a bound on versions (and tenures) per key."""
    return raw_keys(spark, base, "leader_watch", LOCK, IDX)


def _observed_and_written(spark: SparkSession, base: str) -> DataFrame:
    """Raw observations and guarded writes per key: a bound on versions plus writes."""
    return _observed(spark, base).unionByName(raw_keys(spark, base, "fenced_writes", LOCK, IDX))


def leader_changes(spark: SparkSession, base: str) -> DataFrame:
    """Leader key values reported only when the observed (address, token) changes."""
    return owner_changes(_versions(spark, base), LOCK, IDX, bound=_observed(spark, base)).select(
        LOCK, IDX, "ts", "session_token", "address")


def leadership_transitions(spark: SparkSession, base: str) -> DataFrame:
    """ACQUIRED and REVOKED events for every change of the token holding a leader key."""
    return ownership_transitions(_versions(spark, base), LOCK, IDX,
                                 bound=_observed(spark, base)).select(
        LOCK, IDX, "ts", "session_token", "event")


def leadership_tenures(spark: SparkSession, base: str) -> DataFrame:
    """One row per unbroken holding of a leader key, with its term, start and end."""
    return ownership_intervals(_versions(spark, base), LOCK, IDX, bound=_observed(spark, base)).select(
        LOCK, "session_token", "term", "from_index", "from_ts", "to_index", "to_ts")


def current_leaders(spark: SparkSession, base: str) -> DataFrame:
    """Per leader key ever held, its last leader and whether it is still held."""
    return current_owner(_versions(spark, base), LOCK, IDX).select(
        LOCK, "session_token", "address", IDX, "is_held")


def fenced_write_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every guarded write labelled ACCEPTED, STALE_TOKEN or NO_OWNER by the owner at its index."""
    writes = distinct_table(spark, base, "fenced_writes").drop("ingest_ts")
    return audit_writes(writes, _versions(spark, base), _observed_and_written(spark, base))


def audit_writes(writes: DataFrame, versions: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Label writes against an owner log (one row per version)."""
    return fence_writes(writes, versions.select(LOCK, IDX, "session_token"), LOCK, IDX,
                        bound=bound).select(
        LOCK, IDX, "ts", "writer", "action", "session_token", "owner_token", "outcome")


def leader_vacancy_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Periods when a leader key had no holder, and how long each lasted."""
    tenures = ownership_intervals(_versions(spark, base), LOCK, IDX, bound=_observed(spark, base))
    return vacancy_intervals(tenures, LOCK).select(
        LOCK, "previous_token", "vacant_from", "next_token", "vacant_to", "duration_s")


def leader_confirmation_delay(spark: SparkSession, base: str) -> DataFrame:
    """Per tenure, how long the new holder took to publish its real address."""
    rows = tenure_rows(_versions(spark, base), LOCK, IDX, bound=_observed(spark, base))
    held = rows.filter(F.col("term").isNotNull())
    addr = F.col("address")
    confirms = addr.isNotNull() & (addr != UNKNOWN)
    per_tenure = held.groupBy(LOCK, "term").agg(
        F.min("session_token").alias("session_token"),
        F.min_by(F.col("ts"), F.col(IDX)).alias("from_ts"),
        F.min_by(F.when(confirms, F.col("ts")), F.when(confirms, F.col(IDX))).alias("confirmed_ts"))
    return per_tenure.select(LOCK, F.col("term").cast("long").alias("term"), "session_token",
                             "from_ts", "confirmed_ts",
                             seconds_between("from_ts", "confirmed_ts").alias("delay_s"))


def tenure_write_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per tenure, the guarded writes it received and how many were accepted or stale.

    A write belongs to the tenure of its key that started at or before it and
    had not ended, which is the tenure of the last version at or before the
    write when that version is held.  One carried value over versions (with
    their tenure) and writes gives each write its owner and its tenure at once.
    """
    bound = _observed_and_written(spark, base)
    rows = tenure_rows(_versions(spark, base), LOCK, IDX, bound=_observed(spark, base))
    tenures = tenures_from_rows(rows, LOCK, IDX)
    writes = (distinct_table(spark, base, "fenced_writes")
              .select(LOCK, IDX, "session_token", F.lit(1).alias("_w")))
    owners = rows.select(LOCK, IDX, F.struct(F.col("session_token").alias("t"), "term").alias("_own"),
                         F.lit(0).alias("_w"))
    both = writes.unionByName(owners, allowMissingColumns=True)
    scan = KeyedScan(both, LOCK, [IDX, "_w"], bound=bound).carry(F.col("_own"), "_owner")
    owner = F.col("_owner.t")
    counts = (scan.result().filter((F.col("_w") == 1) & F.col("_owner.term").isNotNull())
              .groupBy(LOCK, F.col("_owner.term").alias("term"))
              .agg(F.count(F.lit(1)).alias("n_writes"),
                   F.count(F.when(F.col("session_token").eqNullSafe(owner), 1)).alias("n_accepted"),
                   F.count(F.when(~F.col("session_token").eqNullSafe(owner), 1)).alias("n_stale")))
    zero = F.lit(0).cast("long")
    return (tenures.select(LOCK, "term", "session_token").join(counts, [LOCK, "term"], "left")
            .select(LOCK, "term", "session_token",
                    *[F.coalesce(c, zero).alias(c) for c in ("n_writes", "n_accepted", "n_stale")]))


def job_failover_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per job with a leader tenure: tenures, distinct holders, leaderless seconds, status."""
    versions = _versions(spark, base)
    job = F.regexp_extract(F.col(LOCK), JOB_LOCK, 1)
    job_versions = versions.filter(F.col(LOCK).rlike(JOB_LOCK))
    tenures = ownership_intervals(job_versions, LOCK, IDX, bound=_observed(spark, base))
    vacancies = (vacancy_intervals(tenures, LOCK).groupBy(LOCK)
                 .agg(F.sum("duration_s").alias("_vac")))
    per_lock = tenures.groupBy(LOCK).agg(F.count(F.lit(1)).alias("n_tenures"),
                                         F.countDistinct("session_token").alias("n_tokens"))
    status = status_or_pending(valid_status_rows(spark, base))
    return (per_lock.join(vacancies, LOCK, "left")
            .withColumn("job_id", job)
            .join(status, "job_id", "left")
            .select("job_id", "n_tenures", "n_tokens",
                    F.coalesce(F.col("_vac"), F.lit(0.0)).alias("total_vacant_s"),
                    F.coalesce(F.col("status"), F.lit("PENDING")).alias("current_status")))


def flapping_windows(transitions: DataFrame, threshold: int = DEFAULT_FLAP_THRESHOLD) -> DataFrame:
    """Per key and UTC hour, keys acquired at least ``threshold`` times."""
    acq = transitions.filter(F.col("event") == "ACQUIRED")
    return (acq.groupBy(LOCK, F.window("ts", "1 hour").alias("_win"))
            .agg(F.count(F.lit(1)).alias("n_acquired"),
                 F.countDistinct("session_token").alias("n_tokens"))
            .filter(F.col("n_acquired") >= threshold)
            .select(LOCK, F.col("_win.start").alias("window_start"),
                    F.col("_win.end").alias("window_end"), "n_acquired", "n_tokens"))


def leader_flapping_windows(spark: SparkSession, base: str,
                            threshold: int = DEFAULT_FLAP_THRESHOLD) -> DataFrame:
    """Leader keys that changed hands at least ``threshold`` times within a UTC hour."""
    return flapping_windows(leadership_transitions(spark, base), threshold)


def stale_leader_observations(spark: SparkSession, base: str) -> DataFrame:
    """Reads that returned an old version after a newer one had been written.

    The next version of an observation is found by scanning each key from its
    newest version down and carrying the last version seen, so observations
    and versions are matched without a range join.
    """
    obs = distinct_table(spark, base, "leader_watch").select(LOCK, IDX, "observer", "observed_at")
    versions = _versions(spark, base).select(LOCK, IDX, "ts")
    o = obs.select(LOCK, IDX, "observer", "observed_at", F.lit(0).alias("_v"))
    v = versions.select(LOCK, IDX, F.struct(F.col(IDX).alias("i"), F.col("ts").alias("t")).alias("_nv"),
                        F.lit(1).alias("_v"))
    both = o.unionByName(v, allowMissingColumns=True).withColumn("_neg", -F.col(IDX))
    seen = _observed(spark, base).select(LOCK, (-F.col(IDX)).alias("_neg"))
    scan = KeyedScan(both, LOCK, ["_neg", "_v", "observer", "observed_at"],
                     bound=seen.unionByName(seen)) \
        .carry(F.col("_nv"), "_next", inclusive=False)
    rows = scan.result().filter((F.col("_v") == 0) & F.col("_next").isNotNull()
                                & (F.col("observed_at") >= F.col("_next.t")))
    return rows.select(LOCK, IDX, "observer", "observed_at", F.col("_next.i").alias("newer_index"),
                       seconds_between(F.col("_next.t"), F.col("observed_at")).alias("staleness_s"))


def stale_writes_by_writer(spark: SparkSession, base: str) -> DataFrame:
    """Per writing node: guarded writes accepted, stale and without owner, with its zone."""
    audit = fenced_write_audit(spark, base)
    per_writer = audit.groupBy("writer").agg(
        F.count(F.lit(1)).alias("n_writes"),
        F.count(F.when(F.col("outcome") == "ACCEPTED", 1)).alias("n_accepted"),
        F.count(F.when(F.col("outcome") == "STALE_TOKEN", 1)).alias("n_stale"),
        F.count(F.when(F.col("outcome") == "NO_OWNER", 1)).alias("n_no_owner"))
    nodes = read_table(spark, base, "ha_nodes").select(F.col("node_id").alias("writer"), "zone")
    return per_writer.join(nodes, "writer", "left").select(
        "writer", "zone", "n_writes", "n_accepted", "n_stale", "n_no_owner")


def approx_lock_watchers(spark: SparkSession, base: str) -> DataFrame:
    """Per leader key and UTC day, an estimate of the distinct nodes reading it."""
    obs = distinct_table(spark, base, "leader_watch")
    return (obs.withColumn("day", utc_day("observed_at")).groupBy(LOCK, "day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("observer", DISTINCT_LG_K)).cast("double")
                 .alias("n_observers"),
                 F.count(F.lit(1)).alias("n_observations")))


def lock_class(path: str = LOCK) -> F.Column:
    """The lock name for the three cluster-wide keys, ``job`` for every other key."""
    last = F.substring_index(F.col(path), "/", -1)
    names = [f"{n}_lock" for n in CLUSTER_LOCKS]
    return F.when(last.isin(*names), last).otherwise(F.lit("job"))


def approx_observation_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per key class and UTC day, approximate median and 99th percentile of read lag."""
    obs = distinct_table(spark, base, "leader_watch")
    lag = seconds_between("ts", "observed_at")
    q = F.percentile_approx("_lag", [0.5, 0.99], PERCENTILE_ACCURACY)
    return (obs.select(lock_class().alias("lock_class"), utc_day("observed_at").alias("day"),
                       lag.alias("_lag"))
            .groupBy("lock_class", "day")
            .agg(F.count(F.lit(1)).alias("n_observations"), q.alias("_q"))
            .select("lock_class", "day", "n_observations", F.col("_q")[0].alias("p50_lag_s"),
                    F.col("_q")[1].alias("p99_lag_s")))


# Reference SQL (DuckDB) for the tests, one statement per job above.
_VERSIONS = f"SELECT lock_path, modify_index, ts, session_token, address FROM ({OWNER_LOG})"
_LOCK_CLASS = ("CASE WHEN regexp_extract(lock_path, '[^/]*$') IN "
               "('resource_manager_lock', 'dispatcher_lock', 'rest_server_lock') "
               "THEN regexp_extract(lock_path, '[^/]*$') ELSE 'job' END")

LEADER_CHANGES_SQL = f"""
SELECT lock_path, modify_index, ts, session_token, address FROM (
  SELECT lock_path, modify_index, ts, session_token, coalesce(address, 'unknown') AS address,
         lag(session_token) OVER w AS pt, lag(coalesce(address, 'unknown')) OVER w AS pa
  FROM ({_VERSIONS}) WHERE session_token IS NOT NULL
  WINDOW w AS (PARTITION BY lock_path ORDER BY modify_index))
WHERE pt IS NULL OR pt <> session_token OR pa <> address
"""

LEADERSHIP_TRANSITIONS_SQL = f"""
WITH c AS (SELECT *, lag(session_token) OVER (PARTITION BY lock_path ORDER BY modify_index) AS pt
           FROM ({_VERSIONS}))
SELECT lock_path, modify_index, ts, pt AS session_token, 'REVOKED' AS event FROM c
WHERE pt IS NOT NULL AND pt IS DISTINCT FROM session_token
UNION ALL
SELECT lock_path, modify_index, ts, session_token, 'ACQUIRED' AS event FROM c
WHERE session_token IS NOT NULL AND pt IS DISTINCT FROM session_token
"""

LEADERSHIP_TENURES_SQL = TENURES

CURRENT_LEADERS_SQL = f"""
SELECT lock_path, arg_max(session_token, modify_index) FILTER (WHERE session_token IS NOT NULL)
         AS session_token,
       arg_max(coalesce(address, 'unknown'), modify_index) FILTER (WHERE session_token IS NOT NULL)
         AS address,
       max(modify_index) FILTER (WHERE session_token IS NOT NULL) AS modify_index,
       arg_max(session_token IS NOT NULL, modify_index) AS is_held
FROM ({_VERSIONS}) GROUP BY lock_path
HAVING count(session_token) > 0
"""

FENCED_WRITE_AUDIT_SQL = FENCED_AUDIT

LEADER_VACANCY_INTERVALS_SQL = f"""
SELECT lock_path, session_token AS previous_token, to_ts AS vacant_from, nt AS next_token,
       nf AS vacant_to, {secs('to_ts', 'nf')} AS duration_s
FROM (SELECT *, lead(session_token) OVER w AS nt, lead(from_ts) OVER w AS nf FROM ({TENURES})
      WINDOW w AS (PARTITION BY lock_path ORDER BY term))
WHERE to_ts IS NOT NULL AND (nf IS NULL OR nf > to_ts)
"""

LEADER_CONFIRMATION_DELAY_SQL = f"""
SELECT t.lock_path, t.term, t.session_token, t.from_ts,
       min(v.ts ORDER BY v.modify_index) AS confirmed_ts,
       {secs('t.from_ts', 'min(v.ts ORDER BY v.modify_index)')} AS delay_s
FROM ({TENURES}) t LEFT JOIN ({_VERSIONS}) v
  ON v.lock_path = t.lock_path AND v.modify_index >= t.from_index
 AND (t.to_index IS NULL OR v.modify_index < t.to_index)
 AND v.address IS NOT NULL AND v.address <> 'unknown'
GROUP BY t.lock_path, t.term, t.session_token, t.from_ts
"""

TENURE_WRITE_COUNTS_SQL = f"""
SELECT t.lock_path, t.term, t.session_token, count(a.modify_index) AS n_writes,
       count(a.modify_index) FILTER (WHERE a.outcome = 'ACCEPTED') AS n_accepted,
       count(a.modify_index) FILTER (WHERE a.outcome = 'STALE_TOKEN') AS n_stale
FROM ({TENURES}) t LEFT JOIN ({FENCED_AUDIT}) a
  ON a.lock_path = t.lock_path AND a.modify_index >= t.from_index
 AND (t.to_index IS NULL OR a.modify_index < t.to_index)
GROUP BY t.lock_path, t.term, t.session_token
"""

JOB_FAILOVER_SUMMARY_SQL = f"""
WITH t AS (SELECT *, regexp_extract(lock_path, '^ha/leader/([0-9a-f]{{32}})job_manager_lock$', 1) AS job_id
           FROM ({TENURES})
           WHERE regexp_full_match(lock_path, '^ha/leader/[0-9a-f]{{32}}job_manager_lock$')),
vac AS (SELECT lock_path, {secs('to_ts', 'nf')} AS d
        FROM (SELECT *, lead(from_ts) OVER (PARTITION BY lock_path ORDER BY term) AS nf FROM t)
        WHERE to_ts IS NOT NULL AND (nf IS NULL OR nf > to_ts)),
per AS (SELECT job_id, lock_path, count(*) AS n_tenures, count(DISTINCT session_token) AS n_tokens
        FROM t GROUP BY job_id, lock_path)
SELECT per.job_id, per.n_tenures, per.n_tokens,
       coalesce((SELECT sum(d) FROM vac WHERE vac.lock_path = per.lock_path), 0.0) AS total_vacant_s,
       coalesce(s.status, 'PENDING') AS current_status
FROM per LEFT JOIN ({STATUS_OR_PENDING}) s ON per.job_id = s.job_id
"""

LEADER_FLAPPING_WINDOWS_SQL = f"""
WITH a AS (SELECT * FROM ({LEADERSHIP_TRANSITIONS_SQL}) WHERE event = 'ACQUIRED')
SELECT lock_path, to_timestamp(h * 3600) AS window_start, to_timestamp((h + 1) * 3600) AS window_end,
       count(*) AS n_acquired, count(DISTINCT session_token) AS n_tokens
FROM (SELECT *, CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) AS h FROM a) GROUP BY lock_path, h
HAVING count(*) >= {DEFAULT_FLAP_THRESHOLD}
"""

STALE_LEADER_OBSERVATIONS_SQL = f"""
WITH o AS (SELECT lock_path, modify_index, observer, observed_at
           FROM (SELECT DISTINCT * FROM leader_watch)),
v AS (SELECT lock_path, modify_index AS newer_index, ts AS newer_ts FROM ({OWNER_LOG}))
SELECT o.lock_path, o.modify_index, o.observer, o.observed_at, v.newer_index,
       {secs('v.newer_ts', 'o.observed_at')} AS staleness_s
FROM o ASOF JOIN v ON o.lock_path = v.lock_path AND v.newer_index > o.modify_index
WHERE o.observed_at >= v.newer_ts
"""

STALE_WRITES_BY_WRITER_SQL = f"""
SELECT a.writer, n.zone, count(*) AS n_writes,
       count(*) FILTER (WHERE outcome = 'ACCEPTED') AS n_accepted,
       count(*) FILTER (WHERE outcome = 'STALE_TOKEN') AS n_stale,
       count(*) FILTER (WHERE outcome = 'NO_OWNER') AS n_no_owner
FROM ({FENCED_AUDIT}) a LEFT JOIN ha_nodes n ON a.writer = n.node_id
GROUP BY a.writer, n.zone
"""


def stale_token_streaks(spark: SparkSession, base: str, min_length: int = 2) -> DataFrame:
    """Runs of consecutive stale-token writes by one writer on one leader key.

    A writer that keeps writing with a token it no longer holds is a deposed
    leader that has not noticed; each row is one run of at least
    ``min_length`` writes with outcome STALE_TOKEN, in modify_index order among
    that writer's writes to that key, with its first and last write.
    """
    audit = fenced_write_audit(spark, base).select(LOCK, "writer", IDX, "ts", "outcome")
    stale = F.col("outcome") == "STALE_TOKEN"
    bound = raw_keys(spark, base, "fenced_writes", LOCK, "writer", IDX)
    scan = KeyedScan(audit, [LOCK, "writer"], IDX, bound=bound).prev("outcome", "_prev")
    starts = (stale & ~F.coalesce(F.col("_prev") == "STALE_TOKEN", F.lit(False))).cast("long")
    scan.running(starts, "_run")
    runs = (scan.result().filter(stale).groupBy(LOCK, "writer", "_run")
            .agg(F.min(IDX).alias("from_index"), F.max(IDX).alias("to_index"),
                 F.min_by("ts", IDX).alias("from_ts"), F.max_by("ts", IDX).alias("to_ts"),
                 F.count(F.lit(1)).alias("n_writes")))
    return (runs.filter(F.col("n_writes") >= min_length)
            .select(LOCK, "writer", "from_index", "to_index", "from_ts", "to_ts", "n_writes",
                    seconds_between("from_ts", "to_ts").alias("duration_s")))


STALE_TOKEN_STREAKS_SQL = f"""
WITH a AS ({FENCED_AUDIT}),
f AS (SELECT *, lag(outcome) OVER (PARTITION BY lock_path, writer ORDER BY modify_index) AS prev FROM a),
g AS (SELECT *, sum(CASE WHEN outcome = 'STALE_TOKEN' AND coalesce(prev, '') <> 'STALE_TOKEN'
                         THEN 1 ELSE 0 END)
                  OVER (PARTITION BY lock_path, writer ORDER BY modify_index ROWS UNBOUNDED PRECEDING) AS run
      FROM f)
SELECT lock_path, writer, min(modify_index) AS from_index, max(modify_index) AS to_index,
       arg_min(ts, modify_index) AS from_ts, arg_max(ts, modify_index) AS to_ts, count(*) AS n_writes,
       {secs('arg_min(ts, modify_index)', 'arg_max(ts, modify_index)')} AS duration_s
FROM g WHERE outcome = 'STALE_TOKEN'
GROUP BY lock_path, writer, run HAVING count(*) >= 2
"""
