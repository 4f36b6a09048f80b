"""Jobs over the checkpoint log and the blobs its pointers name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.functions.columns import seconds_between, utc_day, utc_param
from keyledger.operators.retention import (
    _check_n,
    expired_versions,
    latest_version,
    mark_retained,
    purge_finished,
    recoverable_versions,
    retain_last_n,
    retention_summary,
)
from keyledger.operators.scan import KeyedScan
from keyledger.operators.sequences import assign_sequence
from keyledger.operators.state import PUT, orphan_payloads, resolve_payloads
from keyledger.plans.ingest import clean_checkpoint_rows, distinct_table, raw_keys, valid_counter_calls
from keyledger.plans.jobs import current_graphs, current_status, status_or_pending, valid_status_rows
from keyledger.plans.sqlparts import (
    CLEAN_CHECKPOINTS,
    COUNTER_SEGMENTS,
    CURRENT_GRAPHS,
    CURRENT_STATUS,
    STATUS_OR_PENDING,
    day,
    retained_sql,
    secs,
)
from keyledger.session import saved
from keyledger.sources.tables import read_table

DEFAULT_N = 3
DEFAULT_TOP_K = 10
# Default moment for point-in-time restore questions.
DEFAULT_AT = "2026-03-15 00:00:00"
# Rank accuracy of approximate percentiles: the error in rank is at most 1/accuracy.
PERCENTILE_ACCURACY = 10_000


def retained(spark: SparkSession, base: str, n: int) -> DataFrame:
    return retain_last_n(clean_checkpoint_rows(spark, base), "job_id", "checkpoint_id", n)


def retain_last_checkpoints(spark: SparkSession, base: str, n: int = DEFAULT_N) -> DataFrame:
    """The newest ``n`` checkpoints of every job, ranked from the newest."""
    return retained(spark, base, n).select("job_id", "checkpoint_id", "pointer", "ts", "rank")


def expired_checkpoints(spark: SparkSession, base: str, n: int = DEFAULT_N) -> DataFrame:
    """Checkpoints that retention of the newest ``n`` drops, with the one that pushed each out."""
    ckpts = clean_checkpoint_rows(spark, base).select("job_id", "checkpoint_id", "pointer")
    bound = raw_keys(spark, base, "checkpoint_log", "job_id", "checkpoint_id")
    return expired_versions(ckpts, "job_id", "checkpoint_id", n, bound=bound).select(
        "job_id", "checkpoint_id", "pointer", "superseded_by")


def latest_checkpoint(spark: SparkSession, base: str) -> DataFrame:
    """The newest checkpoint of every job: the point a restart would restore from."""
    ckpts = clean_checkpoint_rows(spark, base).select("job_id", "checkpoint_id", "pointer", "ts")
    return latest_version(ckpts, "job_id", "checkpoint_id")


def checkpoint_retention_summary(spark: SparkSession, base: str, n: int = DEFAULT_N) -> DataFrame:
    """Per job: checkpoints in total, retained and expired under a retention of ``n``."""
    ckpts = clean_checkpoint_rows(spark, base).select("job_id", "checkpoint_id")
    s = retention_summary(ckpts, "job_id", "checkpoint_id", n)
    return s.select("job_id", "n_total", "n_retained", "n_expired", "max_retained",
                    F.col("latest_version").alias("latest_checkpoint_id"),
                    F.col("oldest_retained").alias("oldest_retained_id"))


def recoverable_checkpoints(spark: SparkSession, base: str, n: int = DEFAULT_N) -> DataFrame:
    """Retained checkpoints and payloads of the jobs whose retained checkpoints all read."""
    kept = retained(spark, base, n).select("job_id", "checkpoint_id", "pointer", "rank")
    blobs = read_table(spark, base, "state_blobs").select("pointer", "payload")
    return recoverable_versions(kept, blobs, "job_id").select(
        "job_id", "checkpoint_id", "pointer", "rank", "payload")


def purge_finished_checkpoints(spark: SparkSession, base: str) -> DataFrame:
    """Clean checkpoints of every job whose current status is not ``DONE``."""
    ckpts = clean_checkpoint_rows(spark, base).select("job_id", "checkpoint_id", "pointer", "ts")
    state = current_status(valid_status_rows(spark, base))
    return purge_finished(ckpts, state, "job_id")


def checkpoint_blob_resolve(spark: SparkSession, base: str) -> DataFrame:
    """Every clean checkpoint's pointer resolved to its blob: OK, UNREADABLE or MISSING."""
    ckpts = clean_checkpoint_rows(spark, base).select("job_id", "checkpoint_id", "pointer")
    blobs = read_table(spark, base, "state_blobs").select("pointer", "payload")
    return resolve_payloads(ckpts, blobs).select("job_id", "checkpoint_id", "pointer", "outcome")


def orphan_blobs(spark: SparkSession, base: str) -> DataFrame:
    """Stored blobs that no checkpoint or job graph row names: a clean-up list."""
    refs = (read_table(spark, base, "checkpoint_log").select("pointer")
            .unionByName(read_table(spark, base, "jobgraph_log").select("pointer")))
    blobs = read_table(spark, base, "state_blobs").select("pointer", "kind", "size_bytes",
                                                          "written_at")
    return orphan_payloads(blobs, refs)


def checkpoint_id_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of checkpoint ids skipped within each job."""
    ckpts = clean_checkpoint_rows(spark, base).select("job_id", "checkpoint_id")
    bound = raw_keys(spark, base, "checkpoint_log", "job_id", "checkpoint_id")
    scan = KeyedScan(ckpts, "job_id", "checkpoint_id", bound=bound).prev("checkpoint_id", "_prev")
    return (scan.result().filter(F.col("checkpoint_id") - F.col("_prev") > 1)
            .select("job_id", F.col("_prev").alias("from_checkpoint_id"),
                    F.col("checkpoint_id").alias("to_checkpoint_id"),
                    (F.col("checkpoint_id") - F.col("_prev") - 1).alias("n_missing")))


def top_checkpointing_jobs(spark: SparkSession, base: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` jobs with the most clean checkpoints; ties go to the lower job id."""
    counts = clean_checkpoint_rows(spark, base).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_checkpoints"))
    top = counts.orderBy(F.col("n_checkpoints").desc(), F.col("job_id")).limit(k)
    w = Window.orderBy(F.col("n_checkpoints").desc(), F.col("job_id"))
    return top.select(F.row_number().over(w).alias("rank"), "job_id", "n_checkpoints")


def _intervals(spark: SparkSession, base: str) -> DataFrame:
    ckpts = clean_checkpoint_rows(spark, base).select("job_id", "checkpoint_id", "ts")
    bound = raw_keys(spark, base, "checkpoint_log", "job_id", "ts")
    scan = KeyedScan(ckpts, "job_id", ["ts", "checkpoint_id"], bound=bound).prev("ts", "_prev_ts")
    return scan.result().withColumn("interval_s", seconds_between("_prev_ts", "ts"))


def approx_checkpoint_interval_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per job, approximate 50th, 90th and 99th percentile of the time between checkpoints.

    Each value is one of the job's intervals, with rank error at most
    ``1/PERCENTILE_ACCURACY``; the sketches merge partially in the map tasks.
    """
    iv = _intervals(spark, base).filter(F.col("interval_s").isNotNull())
    q = F.percentile_approx("interval_s", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (iv.groupBy("job_id").agg(F.count(F.lit(1)).alias("n_intervals"), q.alias("_q"))
            .select("job_id", "n_intervals", F.col("_q")[0].alias("p50_s"),
                    F.col("_q")[1].alias("p90_s"), F.col("_q")[2].alias("p99_s")))


def checkpoint_cadence(spark: SparkSession, base: str) -> DataFrame:
    """Per job with two or more checkpoints: count, first and last time, and interval spread."""
    iv = _intervals(spark, base)
    return (iv.groupBy("job_id")
            .agg(F.count(F.lit(1)).alias("n_checkpoints"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"), F.min("interval_s").alias("min_interval_s"),
                 F.max("interval_s").alias("max_interval_s"))
            .filter(F.col("n_checkpoints") >= 2)
            .select("job_id", "n_checkpoints", "first_ts", "last_ts", "min_interval_s",
                    (seconds_between("first_ts", "last_ts") / (F.col("n_checkpoints") - 1))
                    .alias("mean_interval_s"), "max_interval_s"))


def retained_storage_by_job(spark: SparkSession, base: str, n: int = DEFAULT_N) -> DataFrame:
    """Per job, stored bytes of retained and of expired checkpoints, and retained ones missing."""
    ckpts = clean_checkpoint_rows(spark, base).select("job_id", "checkpoint_id", "pointer")
    marked = mark_retained(ckpts, "job_id", "checkpoint_id", n)
    blobs = read_table(spark, base, "state_blobs").select(F.col("pointer").alias("_p"), "size_bytes")
    joined = marked.join(blobs, marked["pointer"] == blobs["_p"], "left")
    kept = F.col("retained")
    zero = F.lit(0).cast("long")
    return joined.groupBy("job_id").agg(
        F.coalesce(F.sum(F.when(kept, F.col("size_bytes"))), zero).alias("retained_bytes"),
        F.coalesce(F.sum(F.when(~kept, F.col("size_bytes"))), zero).alias("expired_bytes"),
        F.count(F.when(kept & F.col("_p").isNull(), 1)).alias("n_retained_missing"))


def restore_point_as_of(spark: SparkSession, base: str, at: str = DEFAULT_AT,
                        n: int = DEFAULT_N) -> DataFrame:
    """The checkpoint each job could have restored from at moment ``at``.

    Only checkpoints committed by ``at`` count, and a blob is readable only if
    it was written by then.
    """
    _check_n(n)
    at_col = utc_param(at)
    ckpts = clean_checkpoint_rows(spark, base).filter(F.col("ts") <= at_col)
    kept = retain_last_n(ckpts, "job_id", "checkpoint_id", n)
    blobs = (read_table(spark, base, "state_blobs")
             .filter(F.col("written_at") <= at_col).select("pointer", "payload"))
    res = resolve_payloads(kept, blobs)
    per_job = res.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_retained"),
        F.bool_and(F.col("outcome") == "OK").alias("recoverable"),
        F.max_by(F.struct(F.col("checkpoint_id").alias("i"), F.col("pointer").alias("p")),
                 F.col("checkpoint_id")).alias("_top"))
    ok = F.col("recoverable")
    return per_job.select("job_id", "n_retained", "recoverable",
                          F.when(ok, F.col("_top.i")).alias("restore_checkpoint_id"),
                          F.when(ok, F.col("_top.p")).alias("restore_pointer"))


def blob_commit_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per record kind and UTC day, the time from blob write to pointer commit."""
    ckpts = clean_checkpoint_rows(spark, base).select("pointer", "ts", F.lit("checkpoint").alias("kind"))
    graphs = (distinct_table(spark, base, "jobgraph_log").filter(F.col("op") == PUT)
              .select("pointer", "ts", F.lit("jobgraph").alias("kind")))
    blobs = read_table(spark, base, "state_blobs").select("pointer", "written_at")
    rec = ckpts.unionByName(graphs).join(blobs, "pointer", "inner")
    lat = seconds_between("written_at", "ts")
    return (rec.withColumn("day", utc_day("ts")).withColumn("_lat", lat)
            .groupBy("kind", "day")
            .agg(F.count(F.lit(1)).alias("n_records"), F.avg("_lat").alias("mean_latency_s"),
                 F.max("_lat").alias("max_latency_s"),
                 F.count(F.when(F.col("_lat") < 0, 1)).alias("n_pointer_first")))


def sampled_blob_check(spark: SparkSession, base: str, fraction: float = 0.01,
                       seed: int = 42) -> DataFrame:
    """Readability of a Bernoulli sample of stored blobs; the same seed gives the same sample.

    Each blob is kept when a hash of its pointer and the seed falls below
    ``fraction``: an independent draw per blob that does not depend on how the
    table is split into partitions, so retries and other cluster sizes pick
    the same blobs.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction!r}")
    scale = 1 << 40
    blobs = read_table(spark, base, "state_blobs").select("pointer", "kind", "payload")
    draw = F.pmod(F.xxhash64(F.col("pointer"), F.lit(seed)), F.lit(scale))
    sample = blobs.filter(draw < F.lit(int(round(fraction * scale))))
    return sample.select("pointer", "kind", F.when(F.col("payload").isNotNull(), "OK")
                         .otherwise("UNREADABLE").alias("outcome"))


def unissued_checkpoint_ids(spark: SparkSession, base: str) -> DataFrame:
    """Clean checkpoints whose id the job's counter never issued."""
    bound = raw_keys(spark, base, "counter_calls", "job_id", "modify_index")
    issued = (assign_sequence(valid_counter_calls(spark, base), "job_id", "modify_index", bound=bound)
              .select("job_id", F.col("issued").alias("checkpoint_id")).distinct())
    ckpts = clean_checkpoint_rows(spark, base).select("job_id", "checkpoint_id", "ts")
    return ckpts.join(issued, ["job_id", "checkpoint_id"], "left_anti")


def recovery_plan(spark: SparkSession, base: str, n: int = DEFAULT_N, out: str | None = None) -> DataFrame:
    """For every unfinished job with checkpoints: its status and the newest ``n`` to keep, written as a table."""
    return saved(recovery_rows(spark, base, n), "recovery-plan", out)


def recovery_rows(spark: SparkSession, base: str, n: int = DEFAULT_N) -> DataFrame:
    """The rows of :func:`recovery_plan`."""
    _check_n(n)
    status = status_or_pending(valid_status_rows(spark, base))
    ckpts = clean_checkpoint_rows(spark, base).select("job_id", "checkpoint_id", "pointer")
    live = purge_finished(ckpts, status, "job_id")
    kept = retain_last_n(live, "job_id", "checkpoint_id", n)
    return (kept.join(status, "job_id", "left")
            .select("job_id", F.coalesce(F.col("status"), F.lit("PENDING")).alias("status"),
                    "checkpoint_id", "pointer", "rank"))


def job_restore_readiness(spark: SparkSession, base: str, n: int = DEFAULT_N) -> DataFrame:
    """For each running job: whether its graph and retained checkpoints all read."""
    _check_n(n)
    running = (current_status(valid_status_rows(spark, base))
               .filter(F.col("status") == "RUNNING").select("job_id"))
    blobs = read_table(spark, base, "state_blobs").select("pointer", "payload")
    graphs = (current_graphs(spark, base).filter(F.col("op") == PUT)
              .select("job_id", "pointer", F.lit(None).cast("long").alias("checkpoint_id"), F.lit(True).alias("_graph")))
    kept = retained(spark, base, n).select("job_id", "pointer", "checkpoint_id", F.lit(False).alias("_graph"))
    outcome, graph = F.col("outcome"), F.col("_graph")
    per_job = resolve_payloads(graphs.union(kept), blobs).groupBy("job_id").agg(
        F.max(F.when(graph, outcome)).alias("graph_outcome"),
        F.count(F.when(~graph, 1)).alias("n_retained"),
        F.bool_and(F.when(~graph, outcome == "OK")).alias("_all_ok"),
        F.max("checkpoint_id").alias("_top"))
    out = running.join(per_job, "job_id", "left")
    graph_outcome = F.coalesce(F.col("graph_outcome"), F.lit("NO_GRAPH"))
    n_kept = F.coalesce(F.col("n_retained"), F.lit(0).cast("long"))
    ok = (n_kept > 0) & F.coalesce(F.col("_all_ok"), F.lit(False)) & (graph_outcome == "OK")
    return out.select("job_id", graph_outcome.alias("graph_outcome"), n_kept.alias("n_retained"),
                      ok.alias("recoverable"), F.when(ok, F.col("_top")).alias("restore_checkpoint_id"))


def store_cleanup_plan(spark: SparkSession, base: str, n: int = DEFAULT_N) -> DataFrame:
    """Stored blobs that can be deleted, with the first reason that applies; deletes nothing.

    Reasons in order: ``FINISHED`` (named by a checkpoint row of a job now
    done), ``EXPIRED`` (a clean checkpoint outside its job's newest ``n``),
    ``REPLACED_GRAPH`` (a graph put that is not the job's current graph row)
    and ``ORPHAN`` (named by no log row).
    """
    _check_n(n)
    raw_ckpts = read_table(spark, base, "checkpoint_log").select("job_id", "pointer")
    raw_graphs = read_table(spark, base, "jobgraph_log")
    done = (current_status(valid_status_rows(spark, base))
            .filter(F.col("status") == "DONE").select("job_id"))
    finished = (raw_ckpts.filter(F.col("pointer").isNotNull()).join(done, "job_id", "left_semi")
                .select("pointer", F.lit(1).alias("_prio")))
    expired = (expired_checkpoints(spark, base, n).select("pointer", F.lit(2).alias("_prio")))
    current = current_graphs(spark, base).filter(F.col("op") == PUT).select(
        "job_id", F.col("pointer").alias("_cur"))
    replaced = (raw_graphs.filter((F.col("op") == PUT) & F.col("pointer").isNotNull())
                .select("job_id", "pointer").join(current, "job_id", "left")
                .filter(~F.col("pointer").eqNullSafe(F.col("_cur")))
                .select("pointer", F.lit(3).alias("_prio")))
    named = raw_ckpts.select("pointer").unionByName(raw_graphs.select("pointer"))
    blobs = read_table(spark, base, "state_blobs").select("pointer", "size_bytes")
    orphans = orphan_payloads(blobs.select("pointer"), named).select(
        "pointer", F.lit(4).alias("_prio"))
    reasons = (finished.unionByName(expired).unionByName(replaced).unionByName(orphans)
               .groupBy("pointer").agg(F.min("_prio").alias("_prio")))
    label = (F.when(F.col("_prio") == 1, "FINISHED").when(F.col("_prio") == 2, "EXPIRED")
             .when(F.col("_prio") == 3, "REPLACED_GRAPH").otherwise("ORPHAN"))
    return blobs.join(reasons, "pointer", "inner").select("pointer", label.alias("reason"),
                                                          "size_bytes")


# Reference SQL (DuckDB) for the tests, one statement per job above, at the default parameters.
_N = DEFAULT_N
_AT = f"TIMESTAMPTZ '{DEFAULT_AT}+00'"
_RANKED = f"""
SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY checkpoint_id DESC) AS rk
FROM ({CLEAN_CHECKPOINTS})
"""

RETAIN_LAST_CHECKPOINTS_SQL = retained_sql(_N)

EXPIRED_CHECKPOINTS_SQL = f"""
SELECT job_id, checkpoint_id, pointer, superseded_by FROM (
  SELECT *, lead(checkpoint_id, {_N}) OVER (PARTITION BY job_id ORDER BY checkpoint_id) AS superseded_by
  FROM ({CLEAN_CHECKPOINTS})) WHERE superseded_by IS NOT NULL
"""

LATEST_CHECKPOINT_SQL = f"SELECT job_id, checkpoint_id, pointer, ts FROM ({_RANKED}) WHERE rk = 1"

RETENTION_SUMMARY_SQL = f"""
SELECT job_id, count(*) AS n_total, least({_N}, count(*)) AS n_retained,
       count(*) - least({_N}, count(*)) AS n_expired, {_N} AS max_retained,
       max(checkpoint_id) AS latest_checkpoint_id,
       min(checkpoint_id) FILTER (WHERE rk <= {_N}) AS oldest_retained_id
FROM ({_RANKED}) GROUP BY job_id
"""

RECOVERABLE_CHECKPOINTS_SQL = f"""
WITH j AS (
  SELECT r.job_id, r.checkpoint_id, r.pointer, r.rank, b.payload,
         b.pointer IS NOT NULL AND b.payload IS NOT NULL AS ok
  FROM ({retained_sql(_N)}) r LEFT JOIN state_blobs b ON r.pointer = b.pointer)
SELECT job_id, checkpoint_id, pointer, rank, payload FROM j
WHERE job_id NOT IN (SELECT job_id FROM j WHERE NOT ok)
"""

PURGE_FINISHED_CHECKPOINTS_SQL = f"""
SELECT job_id, checkpoint_id, pointer, ts FROM ({CLEAN_CHECKPOINTS})
WHERE job_id NOT IN (SELECT job_id FROM ({CURRENT_STATUS}) WHERE status = 'DONE')
"""

CHECKPOINT_BLOB_RESOLVE_SQL = f"""
SELECT c.job_id, c.checkpoint_id, c.pointer,
       CASE WHEN b.pointer IS NULL THEN 'MISSING' WHEN b.payload IS NULL THEN 'UNREADABLE'
            ELSE 'OK' END AS outcome
FROM ({CLEAN_CHECKPOINTS}) c LEFT JOIN state_blobs b ON c.pointer = b.pointer
"""

ORPHAN_BLOBS_SQL = """
SELECT pointer, kind, size_bytes, written_at FROM state_blobs
WHERE pointer NOT IN (SELECT pointer FROM checkpoint_log WHERE pointer IS NOT NULL
                      UNION SELECT pointer FROM jobgraph_log WHERE pointer IS NOT NULL)
"""

CHECKPOINT_ID_GAPS_SQL = f"""
SELECT job_id, prev AS from_checkpoint_id, checkpoint_id AS to_checkpoint_id,
       checkpoint_id - prev - 1 AS n_missing
FROM (SELECT *, lag(checkpoint_id) OVER (PARTITION BY job_id ORDER BY checkpoint_id) AS prev
      FROM ({CLEAN_CHECKPOINTS}))
WHERE checkpoint_id - prev > 1
"""

TOP_CHECKPOINTING_JOBS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, job_id) AS INTEGER) AS rank, job_id, n AS n_checkpoints
  FROM (SELECT job_id, count(*) AS n FROM ({CLEAN_CHECKPOINTS}) GROUP BY job_id))
WHERE rank <= {DEFAULT_TOP_K}
"""

CHECKPOINT_CADENCE_SQL = f"""
SELECT job_id, count(*) AS n_checkpoints, min(ts) AS first_ts, max(ts) AS last_ts,
       min(iv) AS min_interval_s, {secs('min(ts)', 'max(ts)')} / (count(*) - 1) AS mean_interval_s,
       max(iv) AS max_interval_s
FROM (SELECT *, {secs('lag(ts) OVER (PARTITION BY job_id ORDER BY ts, checkpoint_id)', 'ts')} AS iv
      FROM ({CLEAN_CHECKPOINTS}))
GROUP BY job_id HAVING count(*) >= 2
"""

RETAINED_STORAGE_BY_JOB_SQL = f"""
SELECT r.job_id,
       CAST(coalesce(sum(b.size_bytes) FILTER (WHERE rk <= {_N}), 0) AS BIGINT) AS retained_bytes,
       CAST(coalesce(sum(b.size_bytes) FILTER (WHERE rk > {_N}), 0) AS BIGINT) AS expired_bytes,
       count(*) FILTER (WHERE rk <= {_N} AND b.pointer IS NULL) AS n_retained_missing
FROM ({_RANKED}) r LEFT JOIN state_blobs b ON r.pointer = b.pointer
GROUP BY r.job_id
"""

RESTORE_POINT_AS_OF_SQL = f"""
WITH k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY checkpoint_id DESC) AS rk
    FROM ({CLEAN_CHECKPOINTS}) WHERE ts <= {_AT}) WHERE rk <= {_N}),
j AS (SELECT k.*, coalesce(b.payload IS NOT NULL AND b.written_at <= {_AT}, false) AS ok
      FROM k LEFT JOIN state_blobs b ON k.pointer = b.pointer)
SELECT job_id, count(*) AS n_retained, bool_and(ok) AS recoverable,
       CASE WHEN bool_and(ok) THEN max(checkpoint_id) END AS restore_checkpoint_id,
       CASE WHEN bool_and(ok) THEN arg_max(pointer, checkpoint_id) END AS restore_pointer
FROM j GROUP BY job_id
"""

BLOB_COMMIT_LATENCY_SQL = f"""
WITH rec AS (
  SELECT pointer, ts, 'checkpoint' AS kind FROM ({CLEAN_CHECKPOINTS})
  UNION ALL
  SELECT pointer, ts, 'jobgraph' AS kind FROM (SELECT DISTINCT * FROM jobgraph_log) WHERE op = 'PUT'),
j AS (SELECT rec.kind, {day('rec.ts')} AS day, {secs('b.written_at', 'rec.ts')} AS lat
      FROM rec JOIN state_blobs b ON rec.pointer = b.pointer)
SELECT kind, day, count(*) AS n_records, avg(lat) AS mean_latency_s, max(lat) AS max_latency_s,
       count(*) FILTER (WHERE lat < 0) AS n_pointer_first
FROM j GROUP BY kind, day
"""

UNISSUED_CHECKPOINT_IDS_SQL = f"""
SELECT job_id, checkpoint_id, ts FROM ({CLEAN_CHECKPOINTS}) c
WHERE NOT EXISTS (SELECT 1 FROM ({COUNTER_SEGMENTS}) s
                  WHERE s.op = 'NEXT' AND s.job_id = c.job_id AND s.issued = c.checkpoint_id)
"""

RECOVERY_PLAN_SQL = f"""
SELECT r.job_id, coalesce(s.status, 'PENDING') AS status, r.checkpoint_id, r.pointer, r.rank
FROM ({retained_sql(_N)}) r LEFT JOIN ({STATUS_OR_PENDING}) s ON r.job_id = s.job_id
WHERE coalesce(s.status, 'PENDING') <> 'DONE'
"""

JOB_RESTORE_READINESS_SQL = f"""
WITH run AS (SELECT job_id FROM ({CURRENT_STATUS}) WHERE status = 'RUNNING'),
g AS (SELECT g.job_id,
             CASE WHEN g.op <> 'PUT' THEN 'NO_GRAPH' WHEN b.pointer IS NULL THEN 'MISSING'
                  WHEN b.payload IS NULL THEN 'UNREADABLE' ELSE 'OK' END AS graph_outcome
      FROM ({CURRENT_GRAPHS}) g LEFT JOIN state_blobs b ON g.pointer = b.pointer),
k AS (SELECT r.job_id, count(*) AS n_retained,
             bool_and(b.pointer IS NOT NULL AND b.payload IS NOT NULL) AS all_ok,
             max(r.checkpoint_id) AS top
      FROM ({retained_sql(_N)}) r LEFT JOIN state_blobs b ON r.pointer = b.pointer GROUP BY r.job_id)
SELECT run.job_id, coalesce(g.graph_outcome, 'NO_GRAPH') AS graph_outcome,
       coalesce(k.n_retained, 0) AS n_retained,
       coalesce(k.n_retained, 0) > 0 AND coalesce(k.all_ok, false)
         AND coalesce(g.graph_outcome, 'NO_GRAPH') = 'OK' AS recoverable,
       CASE WHEN coalesce(k.n_retained, 0) > 0 AND coalesce(k.all_ok, false)
                 AND coalesce(g.graph_outcome, 'NO_GRAPH') = 'OK' THEN k.top END AS restore_checkpoint_id
FROM run LEFT JOIN g ON run.job_id = g.job_id LEFT JOIN k ON run.job_id = k.job_id
"""

STORE_CLEANUP_PLAN_SQL = f"""
WITH done AS (SELECT job_id FROM ({CURRENT_STATUS}) WHERE status = 'DONE'),
cur AS (SELECT job_id, pointer FROM ({CURRENT_GRAPHS}) WHERE op = 'PUT'),
r AS (
  SELECT pointer, 1 AS prio FROM checkpoint_log
  WHERE pointer IS NOT NULL AND job_id IN (SELECT job_id FROM done)
  UNION ALL
  SELECT pointer, 2 FROM ({_RANKED}) WHERE rk > {_N}
  UNION ALL
  SELECT g.pointer, 3 FROM jobgraph_log g LEFT JOIN cur ON g.job_id = cur.job_id
  WHERE g.op = 'PUT' AND g.pointer IS NOT NULL AND g.pointer IS DISTINCT FROM cur.pointer
  UNION ALL
  SELECT pointer, 4 FROM state_blobs
  WHERE pointer NOT IN (SELECT pointer FROM checkpoint_log WHERE pointer IS NOT NULL
                        UNION SELECT pointer FROM jobgraph_log WHERE pointer IS NOT NULL)),
m AS (SELECT pointer, min(prio) AS prio FROM r GROUP BY pointer)
SELECT b.pointer,
       CASE m.prio WHEN 1 THEN 'FINISHED' WHEN 2 THEN 'EXPIRED' WHEN 3 THEN 'REPLACED_GRAPH'
                   ELSE 'ORPHAN' END AS reason,
       b.size_bytes
FROM state_blobs b JOIN m ON b.pointer = m.pointer
"""
