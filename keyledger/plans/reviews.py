"""Reports for operating the store: daily health, failovers, restore points over time, node drains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.functions.columns import seconds_between, utc_day
from keyledger.operators.ownership import ownership_intervals
from keyledger.operators.scan import KeyedScan
from keyledger.operators.state import PUT
from keyledger.plans.checkpoints import DEFAULT_N, JOB_RESTORE_READINESS_SQL, job_restore_readiness
from keyledger.plans.counters import LOST_COUNTER_UPDATES_SQL, lost_counter_updates
from keyledger.plans.ingest import clean_checkpoint_rows, distinct_table, owner_log, raw_keys, valid_status_rows
from keyledger.plans.leaders import (
    CURRENT_LEADERS_SQL,
    JOB_LOCK,
    LEADER_VACANCY_INTERVALS_SQL,
    LEADERSHIP_TRANSITIONS_SQL,
    current_leaders,
    fenced_write_audit,
    leader_vacancy_intervals,
    leadership_transitions,
)
from keyledger.plans.sessions import session_leases
from keyledger.plans.sqlparts import (
    CLEAN_CHECKPOINTS,
    FENCED_AUDIT,
    SESSION_LEASES,
    TENURES,
    VALID_STATUS,
    day,
    secs,
)
from keyledger.session import saved, scratch_path
from keyledger.sources.snapshots import SnapshotTable
from keyledger.sources.tables import read_table

HOUR_US = 3_600_000_000
REPORT_COUNTS = ("n_checkpoints", "n_failed_checkpoints", "n_acquired", "n_vacancies", "n_session_timeouts",
                 "n_stale_writes", "n_lost_updates")


def daily_store_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per UTC day, what went wrong in the store, side by side; written as a table.

    A rerun into the same folder ``out`` replaces the report in one atomic change.
    """
    failed = distinct_table(spark, base, "checkpoint_log").filter(F.col("pointer").isNull())
    events = {
        "n_checkpoints": (clean_checkpoint_rows(spark, base), "ts"),
        "n_failed_checkpoints": (failed, "ts"),
        "n_acquired": (leadership_transitions(spark, base).filter(F.col("event") == "ACQUIRED"), "ts"),
        "n_vacancies": (leader_vacancy_intervals(spark, base), "vacant_from"),
        "n_session_timeouts": (session_leases(spark, base).filter(F.col("end_reason") == "TIMEOUT"), "lease_end"),
        "n_stale_writes": (fenced_write_audit(spark, base).filter(F.col("outcome") == "STALE_TOKEN"), "ts"),
        "n_lost_updates": (lost_counter_updates(spark, base), "ts"),
    }
    rows = reduce(DataFrame.unionByName, [df.select(utc_day(ts).alias("day"), F.lit(name).alias("what"))
                                          for name, (df, ts) in events.items()])
    report = rows.groupBy("day").agg(*[F.count(F.when(F.col("what") == c, 1)).alias(c) for c in REPORT_COUNTS])
    out = out or scratch_path(spark, "daily-store-report")
    return store_report(spark, out).replace(report)


def store_report(spark: SparkSession, out: str) -> SnapshotTable:
    """The report table under ``out``."""
    return SnapshotTable(spark, out, ", ".join(["day date", *(f"{c} bigint" for c in REPORT_COUNTS)]))


def _readable_blobs(spark: SparkSession, base: str) -> DataFrame:
    """Pointers of readable blobs and when they were written; payload bytes stay in the scan."""
    return (read_table(spark, base, "state_blobs").filter(F.col("payload").isNotNull())
            .select("pointer", "written_at"))


def job_failovers(spark: SparkSession, base: str) -> DataFrame:
    """Each time a job's leader key was taken again, with the seconds the job had no leader."""
    versions = owner_log(spark, base).select("lock_path", "modify_index", "ts", "session_token")
    tenures = ownership_intervals(versions.filter(F.col("lock_path").rlike(JOB_LOCK)), "lock_path", "modify_index",
                                  bound=raw_keys(spark, base, "leader_watch", "lock_path", "modify_index"))
    return tenures.filter(F.col("next_from_ts").isNotNull()).select(
        F.regexp_extract("lock_path", JOB_LOCK, 1).alias("job_id"), (F.col("term") + 1).alias("term"),
        F.col("next_token").alias("session_token"), F.col("next_from_ts").alias("acquired_at"),
        seconds_between("to_ts", "next_from_ts").alias("leaderless_s"))


def failover_impact_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """For each time a job's leader key was taken again: downtime, restore point and lost work.

    Checkpoints enter a job's timeline when committed and again when their blob
    can be read; running maxima over it give each failover its newest and its
    newest readable checkpoint.  Checkpoints are only matched one by one for the
    failovers where these differ.
    """
    taken = job_failovers(spark, base)
    ckpts = clean_checkpoint_rows(spark, base).select("job_id", "checkpoint_id", "ts", "pointer").join(
        _readable_blobs(spark, base), "pointer", "left").select(
        "job_id", "checkpoint_id", "ts", F.greatest("ts", "written_at").alias("_at"),
        F.col("written_at").isNotNull().alias("_ok"))
    point = F.struct("checkpoint_id", "ts")
    no_failover = F.lit(None).cast(taken.select(F.struct(*taken.columns)).schema[0].dataType)
    line = (ckpts.select("job_id", F.col("ts").alias("_at"), F.lit(0).alias("_kind"), "checkpoint_id",
                         F.lit(None).cast("struct<checkpoint_id:bigint,ts:timestamp>").alias("_point"),
                         no_failover.alias("_f"))
            .unionByName(ckpts.filter("_ok").select("job_id", "_at", F.lit(0).alias("_kind"), "checkpoint_id",
                                                    point.alias("_point"), no_failover.alias("_f")))
            .unionByName(taken.select("job_id", F.col("acquired_at").alias("_at"), F.lit(1).alias("_kind"),
                                      F.struct(*taken.columns).alias("_f")), allowMissingColumns=True))
    scan = KeyedScan(line, "job_id", ["_at", "_kind"])
    scan.running(F.col("checkpoint_id"), "_newest", "max").running(F.col("_point"), "_restore", "max")
    found = scan.result().filter(F.col("_kind") == 1).select(
        "_f.*", F.col("_restore.checkpoint_id").alias("restore_checkpoint_id"),
        seconds_between("_restore.ts", "acquired_at").alias("lost_work_s"), "_newest")
    restored = F.col("restore_checkpoint_id")
    behind = found.filter(restored.isNull() | (restored < F.col("_newest"))).select(
        "job_id", "term", "acquired_at", "restore_checkpoint_id")
    skipped = (behind.join(ckpts.select("job_id", "checkpoint_id", "ts"), "job_id")
               .filter((F.col("ts") <= F.col("acquired_at"))
                       & (restored.isNull() | (F.col("checkpoint_id") > restored)))
               .groupBy("job_id", "term").agg(F.count(F.lit(1)).alias("n_unreadable")))
    report = found.join(skipped, ["job_id", "term"], "left").select(
        "job_id", "term", "session_token", "acquired_at", "leaderless_s", "restore_checkpoint_id",
        F.coalesce("n_unreadable", F.lit(0).cast("long")).alias("n_unreadable"), "lost_work_s")
    return saved(report, "failover-impact", out)


def _first_hour(ts: str | Column) -> Column:
    """The first whole UTC hour at or after a timestamp, as hours since 1970."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return ((micros + F.pmod(-micros, F.lit(HOUR_US))) / F.lit(HOUR_US)).cast("long")


def checkpoint_restore_drill(spark: SparkSession, base: str) -> DataFrame:
    """For every hour, the checkpoint each running job could have restored from, and its age.

    Every log is first reduced to one row per job and hour in which something
    changed, so a job's timeline is never longer than the period has hours.
    """
    status = valid_status_rows(spark, base)
    first, last = (F.lit(hour).cast("long") for hour in status.agg(
        _first_hour(F.min("ts")), F.floor(F.unix_micros(F.max("ts")) / F.lit(HOUR_US))).first())
    blobs = _readable_blobs(spark, base)
    graphs = (distinct_table(spark, base, "jobgraph_log").select("job_id", "modify_index", "ts", "op", "pointer")
              .join(blobs, "pointer", "left"))
    ckpts = clean_checkpoint_rows(spark, base).select("job_id", "checkpoint_id", "ts", "pointer").join(blobs, "pointer")
    parts = {
        "_status": (status, "ts", F.struct("modify_index", (F.coalesce(F.col("status"), F.lit("")) == "RUNNING").alias("up"))),
        "_graph": (graphs, "ts", F.struct("modify_index", F.when(F.col("op") == PUT, _first_hour("written_at")).alias("since"))),
        "_point": (ckpts, F.greatest("ts", "written_at"), F.struct("checkpoint_id", "ts")),
    }
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        df.select("job_id", _first_hour(at).alias("_hour"), value.alias(name)) for name, (df, at, value) in parts.items()])
    by_hour = (changes.withColumn("_hour", F.greatest("_hour", first)).filter(F.col("_hour") <= last)
               .groupBy("job_id", "_hour").agg(*[F.max(c).alias(c) for c in parts]))
    order = Window.partitionBy("job_id").orderBy("_hour")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = by_hour.select("job_id", "_hour", *[F.max(c).over(so_far).alias(c) for c in parts],
                          (F.coalesce(F.lead("_hour").over(order), last + 1) - 1).alias("_last"))
    hours = held.filter("_status.up").withColumn("_hour", F.explode(F.sequence("_hour", "_last")))
    readable = F.coalesce(F.col("_graph.since") <= F.col("_hour"), F.lit(False))
    hour = F.timestamp_micros(F.col("_hour") * F.lit(HOUR_US))
    return hours.select("job_id", hour.alias("hour"), readable.alias("graph_readable"),
                        F.when(readable, F.col("_point.checkpoint_id")).alias("checkpoint_id"),
                        F.when(readable, seconds_between("_point.ts", hour)).alias("age_s"))


def node_drain_impact(spark: SparkSession, base: str, n: int = DEFAULT_N) -> DataFrame:
    """Every held leader key with the node that holds it and whether its job could restart elsewhere."""
    host_in = r"\A[^@]*@([^:]*):"
    address = F.col("address")
    held = current_leaders(spark, base).filter("is_held").select(
        "lock_path", F.when(address.rlike(host_in), F.regexp_extract(address, host_in, 1)).alias("host"),
        F.when(F.col("lock_path").rlike(JOB_LOCK), F.regexp_extract("lock_path", JOB_LOCK, 1)).alias("job_id"))
    nodes = (read_table(spark, base, "ha_nodes").groupBy("host")
             .agg(F.min(F.struct("node_id", "zone")).alias("_node")))
    ready = job_restore_readiness(spark, base, n).select("job_id", "recoverable", "restore_checkpoint_id")
    return held.join(nodes, "host", "left").join(ready, "job_id", "left").select(
        "lock_path", "_node.node_id", "_node.zone", "job_id", "recoverable", "restore_checkpoint_id")


# Reference SQL (DuckDB) for the tests, one statement per job above.
_JOB_LOCK_SQL = "'^ha/leader/([0-9a-f]{32})job_manager_lock$'"

DAILY_STORE_REPORT_SQL = f"""
WITH e AS (
  SELECT {day('ts')} AS day, 1 AS k FROM ({CLEAN_CHECKPOINTS})
  UNION ALL SELECT {day('ts')}, 2 FROM (SELECT DISTINCT * FROM checkpoint_log) WHERE pointer IS NULL
  UNION ALL SELECT {day('ts')}, 3 FROM ({LEADERSHIP_TRANSITIONS_SQL}) WHERE event = 'ACQUIRED'
  UNION ALL SELECT {day('vacant_from')}, 4 FROM ({LEADER_VACANCY_INTERVALS_SQL})
  UNION ALL SELECT {day('lease_end')}, 5 FROM ({SESSION_LEASES}) WHERE end_reason = 'TIMEOUT'
  UNION ALL SELECT {day('ts')}, 6 FROM ({FENCED_AUDIT}) WHERE outcome = 'STALE_TOKEN'
  UNION ALL SELECT {day('ts')}, 7 FROM ({LOST_COUNTER_UPDATES_SQL}))
SELECT day, {', '.join(f'count(*) FILTER (WHERE k = {i}) AS {c}' for i, c in enumerate(REPORT_COUNTS, 1))}
FROM e GROUP BY day
"""

FAILOVER_IMPACT_REPORT_SQL = f"""
WITH f AS (
  SELECT regexp_extract(lock_path, {_JOB_LOCK_SQL}, 1) AS job_id, term, session_token, from_ts AS acquired_at,
         {secs('lag(to_ts) OVER (PARTITION BY lock_path ORDER BY term)', 'from_ts')} AS leaderless_s
  FROM ({TENURES}) WHERE regexp_matches(lock_path, {_JOB_LOCK_SQL})),
c AS (SELECT c.job_id, c.checkpoint_id, c.ts, b.written_at
      FROM ({CLEAN_CHECKPOINTS}) c LEFT JOIN state_blobs b ON b.pointer = c.pointer AND b.payload IS NOT NULL),
r AS (SELECT f.job_id, f.term, max(c.checkpoint_id) AS id, arg_max(c.ts, c.checkpoint_id) AS ts
      FROM f JOIN c ON c.job_id = f.job_id AND c.ts <= f.acquired_at AND c.written_at <= f.acquired_at
      GROUP BY f.job_id, f.term)
SELECT f.*, r.id AS restore_checkpoint_id,
       (SELECT count(*) FROM c WHERE c.job_id = f.job_id AND c.ts <= f.acquired_at
                                 AND (r.id IS NULL OR c.checkpoint_id > r.id)) AS n_unreadable,
       {secs('r.ts', 'f.acquired_at')} AS lost_work_s
FROM f LEFT JOIN r ON r.job_id = f.job_id AND r.term = f.term WHERE f.term > 1
"""

CHECKPOINT_RESTORE_DRILL_SQL = f"""
WITH s AS ({VALID_STATUS}),
h AS (SELECT make_timestamptz(k * {HOUR_US}) AS hour FROM (
        SELECT unnest(generate_series(CAST(ceil(min(epoch_us(ts)) / {HOUR_US}) AS BIGINT),
                                      CAST(floor(max(epoch_us(ts)) / {HOUR_US}) AS BIGINT))) AS k FROM s)),
b AS (SELECT pointer, written_at FROM state_blobs WHERE payload IS NOT NULL),
up AS (SELECT job_id, hour FROM s JOIN h ON s.ts <= h.hour GROUP BY job_id, hour
       HAVING arg_max(op = 'PUT' AND status = 'RUNNING', modify_index)),
g AS (SELECT job_id, hour, arg_max(op = 'PUT' AND coalesce(b.written_at <= h.hour, false), modify_index) AS ok
      FROM jobgraph_log g JOIN h ON g.ts <= h.hour LEFT JOIN b ON b.pointer = g.pointer GROUP BY job_id, hour),
c AS (SELECT job_id, hour, max(checkpoint_id) AS id, arg_max(ts, checkpoint_id) AS ts
      FROM ({CLEAN_CHECKPOINTS}) c JOIN b ON b.pointer = c.pointer
      JOIN h ON c.ts <= h.hour AND b.written_at <= h.hour GROUP BY job_id, hour)
SELECT up.job_id, up.hour, coalesce(g.ok, false) AS graph_readable, CASE WHEN g.ok THEN c.id END AS checkpoint_id,
       CASE WHEN g.ok THEN {secs('c.ts', 'up.hour')} END AS age_s
FROM up LEFT JOIN g ON g.job_id = up.job_id AND g.hour = up.hour
LEFT JOIN c ON c.job_id = up.job_id AND c.hour = up.hour
"""

NODE_DRAIN_IMPACT_SQL = f"""
WITH l AS (SELECT lock_path, nullif(regexp_extract(address, '^[^@]*@([^:]*):', 1), '') AS host,
                  nullif(regexp_extract(lock_path, {_JOB_LOCK_SQL}, 1), '') AS job_id
           FROM ({CURRENT_LEADERS_SQL}) WHERE is_held)
SELECT l.lock_path, n.node_id, n.zone, l.job_id, r.recoverable, r.restore_checkpoint_id
FROM l LEFT JOIN (SELECT host, min(node_id) AS node_id, arg_min(zone, node_id) AS zone FROM ha_nodes GROUP BY host) n
  ON n.host = l.host LEFT JOIN ({JOB_RESTORE_READINESS_SQL}) r ON r.job_id = l.job_id
"""
