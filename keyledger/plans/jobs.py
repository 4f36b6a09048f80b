"""Jobs over job status and job graph logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.columns import utc_day, utc_param
from keyledger.operators.scan import KeyedScan
from keyledger.operators.state import (
    DELETE,
    PUT,
    apply_changes,
    change_feed,
    latest_state,
    lookup_status,
    resolve_payloads,
)
from keyledger.plans.ingest import (
    clean_checkpoint_rows,
    distinct_table,
    raw_keys,
    valid_counter_calls,
    valid_status_rows,
)
from keyledger.plans.sqlparts import (
    CLEAN_CHECKPOINTS,
    CURRENT_GRAPHS,
    CURRENT_STATUS,
    STATUS_OR_PENDING,
    VALID_STATUS,
    day,
)
from keyledger.session import saved
from keyledger.sources.tables import read_table

PENDING = "PENDING"
# Default store index for point-in-time status reads.
DEFAULT_AS_OF_INDEX = 1_000_000_000_000_000
# Default ingest time that separates a snapshot from a late change batch.
DEFAULT_CUT = "2026-03-16 00:00:00"


def current_status(valid: DataFrame) -> DataFrame:
    """Per job, its last valid status row if that row is a put."""
    last = latest_state(valid.select("job_id", "modify_index", "ts", "op", "status"),
                        "job_id", "modify_index")
    return last.select("job_id", "status", "modify_index", "ts")


def status_or_pending(valid: DataFrame) -> DataFrame:
    """Per job with status rows: ``RUNNING``, ``DONE``, or ``PENDING`` after a delete."""
    last = latest_state(valid.select("job_id", "modify_index", "op", "status"),
                        "job_id", "modify_index", keep_deletes=True)
    return last.select("job_id", F.when(F.col("op") == PUT, F.col("status"))
                       .otherwise(F.lit(PENDING)).alias("status"))


def job_status_current(spark: SparkSession, base: str) -> DataFrame:
    """Each job's current status; jobs whose last change is a delete are absent."""
    return current_status(valid_status_rows(spark, base))


def job_status_as_of(spark: SparkSession, base: str,
                     as_of_index: int = DEFAULT_AS_OF_INDEX) -> DataFrame:
    """Each job's status as it stood at store index ``as_of_index`` (inclusive)."""
    valid = valid_status_rows(spark, base).filter(F.col("modify_index") <= F.lit(as_of_index))
    return current_status(valid)


def job_status_history(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 history of each job's status key: one row per period with one status.

    A put sets the key's state to its status and a delete to absent; repeated
    writes of one state extend its period.  A period ends at the first later
    row with another state.
    """
    valid = valid_status_rows(spark, base).select("job_id", "modify_index", "ts", "op", "status")
    state = F.when(F.col("op") == PUT, F.col("status"))
    rows = valid.withColumn("_state", state)
    bound = raw_keys(spark, base, "job_status_log", "job_id", "modify_index")
    scan = (KeyedScan(rows, "job_id", "modify_index", bound=bound)
            .prev("_state", "_prev_state")
            .next(["modify_index", "ts"], ["_next_index", "_next_ts"]))
    starts = (~F.col("_state").eqNullSafe(F.col("_prev_state"))).cast("long")
    scan.running(starts, "_period")
    periods = (scan.result().filter(F.col("_state").isNotNull())
               .groupBy("job_id", "_period")
               .agg(F.min("_state").alias("status"),
                    F.min_by(F.col("ts"), F.col("modify_index")).alias("valid_from"),
                    F.min("modify_index").alias("from_index"),
                    F.max_by(F.struct(F.col("_next_ts").alias("t"), F.col("_next_index").alias("i")),
                             F.col("modify_index")).alias("_end")))
    return periods.select("job_id", "status", "valid_from", "from_index",
                          F.col("_end.t").alias("valid_to"), F.col("_end.i").alias("to_index"))


def known_job_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct job ids named by the status, job graph, checkpoint and counter logs."""
    ids = None
    for name in ("job_status_log", "jobgraph_log", "checkpoint_log", "counter_calls"):
        part = read_table(spark, base, name).select("job_id").distinct()
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def job_status_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Every known job with its scheduling status, ``PENDING`` when it has none."""
    state = current_status(valid_status_rows(spark, base))
    return lookup_status(known_job_ids(spark, base), state, "job_id", default=PENDING,
                         allowed=("RUNNING", "DONE"))


def job_status_merge(spark: SparkSession, base: str, cut: str = DEFAULT_CUT, out: str | None = None) -> DataFrame:
    """Merge the status rows ingested at or after ``cut`` into the snapshot from before it.

    The snapshot keeps deletes as tombstones and the higher modify_index wins,
    so the result is the per-job last row of the whole log for every cut.
    It is written as a new version of the snapshot table, to the new folder ``out``.
    """
    valid = valid_status_rows(spark, base).select("job_id", "op", "status", "modify_index",
                                                  "ingest_ts")
    cut_col = utc_param(cut)
    snapshot = latest_state(valid.filter(F.col("ingest_ts") < cut_col).drop("ingest_ts"),
                            "job_id", "modify_index", keep_deletes=True)
    batch = valid.filter(F.col("ingest_ts") >= cut_col).drop("ingest_ts")
    return saved(apply_changes(snapshot, batch, "job_id", "modify_index").select(
        "job_id", "op", "status", "modify_index"), "job-status", out)


def job_graph_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Added and removed job graph events, telling overwrites and deletes of absent graphs apart."""
    log = distinct_table(spark, base, "jobgraph_log")
    feed = change_feed(log, "job_id", "modify_index",
                       bound=raw_keys(spark, base, "jobgraph_log", "job_id", "modify_index"))
    return feed.select("job_id", "modify_index", "ts", "event", "existed_before", "pointer")


def current_graphs(spark: SparkSession, base: str) -> DataFrame:
    """Per job, its last job graph row (repeats once), puts and deletes alike."""
    return last_graphs(read_table(spark, base, "jobgraph_log"))


def last_graphs(log: DataFrame) -> DataFrame:
    """The rows of :func:`current_graphs` for the job graph rows ``log``."""
    return latest_state(log.dropDuplicates().select("job_id", "modify_index", "op", "pointer"),
                        "job_id", "modify_index", keep_deletes=True)


def job_graph_resolve(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Each job's current graph pointer resolved to its blob: OK, UNREADABLE or MISSING."""
    graphs = current_graphs(spark, base).filter(F.col("op") == PUT)
    blobs = read_table(spark, base, "state_blobs")
    resolved = resolve_payloads(graphs, blobs, carry=["size_bytes"], strict=strict)
    return resolved.select("job_id", "pointer", "outcome", "size_bytes")


def job_lifecycle_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per job with status rows: first and last write, counts, and its current status."""
    valid = valid_status_rows(spark, base)
    op, st = F.col("op"), F.col("status")
    per_job = valid.groupBy("job_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.when((op == PUT) & (st == "RUNNING"), 1)).alias("n_running_puts"),
        F.count(F.when((op == PUT) & (st == "DONE"), 1)).alias("n_done_puts"),
        F.count(F.when(op == DELETE, 1)).alias("n_deletes"),
        F.min(F.when((op == PUT) & (st == "DONE"), F.col("ts"))).alias("first_done_ts"),
        F.max_by(F.when(op == PUT, st).otherwise(F.lit(PENDING)), F.col("modify_index"))
        .alias("current_status"))
    graphs = (distinct_table(spark, base, "jobgraph_log").filter(F.col("op") == PUT)
              .groupBy("job_id").agg(F.count(F.lit(1)).alias("n_graph_puts")))
    ckpts = clean_checkpoint_rows(spark, base).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_checkpoints"))
    zero = F.lit(0).cast("long")
    return (per_job.join(graphs, "job_id", "left").join(ckpts, "job_id", "left")
            .select("job_id", "first_ts", "last_ts", "n_running_puts", "n_done_puts", "n_deletes",
                    "first_done_ts", F.coalesce("n_graph_puts", zero).alias("n_graph_puts"),
                    F.coalesce("n_checkpoints", zero).alias("n_checkpoints"), "current_status"))


def daily_job_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: jobs submitted, finished and removed, checkpoints completed, active jobs.

    All counts are reduced to one row per ``(day, job)`` first, so the final
    per-day aggregate sums small partials instead of counting distinct ids.
    """
    valid = valid_status_rows(spark, base).withColumn("day", utc_day("ts"))
    ckpts = clean_checkpoint_rows(spark, base).withColumn("day", utc_day("ts"))
    submitted = (valid.groupBy("job_id").agg(F.min_by("day", "modify_index").alias("day"))
                 .select("day", "job_id", F.lit(1).alias("sub"), F.lit(0).alias("fin"),
                         F.lit(0).alias("rem"), F.lit(0).cast("long").alias("ck")))
    status_days = valid.select(
        "day", "job_id", F.lit(0).alias("sub"),
        ((F.col("op") == PUT) & (F.col("status") == "DONE")).cast("int").alias("fin"),
        (F.col("op") == DELETE).cast("int").alias("rem"), F.lit(0).cast("long").alias("ck"))
    ckpt_days = ckpts.select("day", "job_id", F.lit(0).alias("sub"), F.lit(0).alias("fin"),
                             F.lit(0).alias("rem"), F.lit(1).cast("long").alias("ck"))
    per_job_day = (submitted.unionByName(status_days).unionByName(ckpt_days)
                   .groupBy("day", "job_id")
                   .agg(F.max("sub").alias("sub"), F.max("fin").alias("fin"),
                        F.max("rem").alias("rem"), F.sum("ck").alias("ck")))
    return (per_job_day.groupBy("day")
            .agg(F.sum("sub").cast("long").alias("n_submitted"),
                 F.sum("fin").cast("long").alias("n_finished"),
                 F.sum("rem").cast("long").alias("n_removed"),
                 F.sum("ck").cast("long").alias("n_checkpoints"),
                 F.count(F.lit(1)).alias("n_active_jobs")))


__all__ = [
    "current_status", "daily_job_activity", "job_graph_change_feed", "job_graph_resolve",
    "job_lifecycle_summary", "job_status_as_of", "job_status_current", "job_status_history",
    "job_status_lookup", "job_status_merge", "known_job_ids", "status_or_pending",
    "valid_counter_calls",
]


# Reference SQL (DuckDB) for the tests, one statement per job above.
JOB_STATUS_CURRENT_SQL = CURRENT_STATUS

JOB_STATUS_AS_OF_SQL = f"""
SELECT job_id, status, modify_index, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY modify_index DESC) AS rn
  FROM ({VALID_STATUS}) WHERE modify_index <= {DEFAULT_AS_OF_INDEX}) WHERE rn = 1 AND op = 'PUT'
"""

JOB_STATUS_HISTORY_SQL = f"""
WITH s AS (SELECT job_id, modify_index, ts, CASE WHEN op = 'PUT' THEN status END AS st
           FROM ({VALID_STATUS})),
b AS (SELECT *, lag(st) OVER w AS prev_st, lag(modify_index) OVER w AS prev_idx FROM s
      WINDOW w AS (PARTITION BY job_id ORDER BY modify_index)),
p AS (SELECT *, lead(ts) OVER w AS valid_to, lead(modify_index) OVER w AS to_index FROM b
      WHERE prev_idx IS NULL OR st IS DISTINCT FROM prev_st
      WINDOW w AS (PARTITION BY job_id ORDER BY modify_index))
SELECT job_id, st AS status, ts AS valid_from, modify_index AS from_index, valid_to, to_index
FROM p WHERE st IS NOT NULL
"""

JOB_STATUS_LOOKUP_SQL = f"""
WITH ids AS (SELECT job_id FROM job_status_log UNION SELECT job_id FROM jobgraph_log
             UNION SELECT job_id FROM checkpoint_log UNION SELECT job_id FROM counter_calls)
SELECT ids.job_id, coalesce(c.status, 'PENDING') AS status
FROM ids LEFT JOIN ({CURRENT_STATUS}) c ON ids.job_id = c.job_id
"""

# The merge of any cut equals the last valid row of the whole log.
JOB_STATUS_MERGE_SQL = f"""
SELECT job_id, op, status, modify_index FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY modify_index DESC) AS rn
  FROM ({VALID_STATUS})) WHERE rn = 1
"""

JOB_GRAPH_CHANGE_FEED_SQL = """
SELECT job_id, modify_index, ts, CASE WHEN op = 'PUT' THEN 'ADDED' ELSE 'REMOVED' END AS event,
       coalesce(lag(op) OVER (PARTITION BY job_id ORDER BY modify_index) = 'PUT', false)
         AS existed_before,
       pointer
FROM (SELECT DISTINCT * FROM jobgraph_log WHERE op IN ('PUT', 'DELETE'))
"""

JOB_GRAPH_RESOLVE_SQL = f"""
SELECT g.job_id, g.pointer,
       CASE WHEN b.pointer IS NULL THEN 'MISSING' WHEN b.payload IS NULL THEN 'UNREADABLE'
            ELSE 'OK' END AS outcome,
       b.size_bytes
FROM ({CURRENT_GRAPHS}) g LEFT JOIN state_blobs b ON g.pointer = b.pointer
WHERE g.op = 'PUT'
"""

JOB_LIFECYCLE_SUMMARY_SQL = f"""
WITH j AS (
  SELECT job_id, min(ts) AS first_ts, max(ts) AS last_ts,
         count(*) FILTER (WHERE op = 'PUT' AND status = 'RUNNING') AS n_running_puts,
         count(*) FILTER (WHERE op = 'PUT' AND status = 'DONE') AS n_done_puts,
         count(*) FILTER (WHERE op = 'DELETE') AS n_deletes,
         min(ts) FILTER (WHERE op = 'PUT' AND status = 'DONE') AS first_done_ts
  FROM ({VALID_STATUS}) GROUP BY job_id),
g AS (SELECT job_id, count(*) AS n FROM (SELECT DISTINCT * FROM jobgraph_log)
      WHERE op = 'PUT' GROUP BY job_id),
c AS (SELECT job_id, count(*) AS n FROM ({CLEAN_CHECKPOINTS}) GROUP BY job_id)
SELECT j.job_id, first_ts, last_ts, n_running_puts, n_done_puts, n_deletes, first_done_ts,
       coalesce(g.n, 0) AS n_graph_puts, coalesce(c.n, 0) AS n_checkpoints, s.status AS current_status
FROM j LEFT JOIN g ON j.job_id = g.job_id LEFT JOIN c ON j.job_id = c.job_id
LEFT JOIN ({STATUS_OR_PENDING}) s ON j.job_id = s.job_id
"""

DAILY_JOB_ACTIVITY_SQL = f"""
WITH v AS (SELECT *, {day('ts')} AS d FROM ({VALID_STATUS})),
c AS (SELECT *, {day('ts')} AS d FROM ({CLEAN_CHECKPOINTS})),
sub AS (SELECT d, count(*) AS n FROM (SELECT job_id, arg_min(d, modify_index) AS d FROM v GROUP BY job_id)
        GROUP BY d),
fin AS (SELECT d, count(DISTINCT job_id) AS n FROM v WHERE op = 'PUT' AND status = 'DONE' GROUP BY d),
rem AS (SELECT d, count(DISTINCT job_id) AS n FROM v WHERE op = 'DELETE' GROUP BY d),
ck AS (SELECT d, count(*) AS n FROM c GROUP BY d),
act AS (SELECT d, count(DISTINCT job_id) AS n FROM (SELECT d, job_id FROM v UNION ALL SELECT d, job_id FROM c)
        GROUP BY d)
SELECT act.d AS day, coalesce(sub.n, 0) AS n_submitted, coalesce(fin.n, 0) AS n_finished,
       coalesce(rem.n, 0) AS n_removed, coalesce(ck.n, 0) AS n_checkpoints, act.n AS n_active_jobs
FROM act LEFT JOIN sub ON act.d = sub.d LEFT JOIN fin ON act.d = fin.d
LEFT JOIN rem ON act.d = rem.d LEFT JOIN ck ON act.d = ck.d
"""
