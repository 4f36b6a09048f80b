"""Planning restores: restarts from the wrong checkpoint, how many to keep, and restarting a whole cluster."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.columns import seconds_between
from keyledger.operators.retention import _check_n
from keyledger.operators.scan import KeyedScan
from keyledger.plans.checkpoints import DEFAULT_N, job_restore_readiness, retained
from keyledger.plans.ingest import clean_checkpoint_rows
from keyledger.plans.metadata import decode_checkpoint_metadata
from keyledger.plans.reviews import (FAILOVER_IMPACT_REPORT_SQL, _readable_blobs, failover_impact_report,
                                     job_failovers)
from keyledger.plans.sqlparts import CLEAN_CHECKPOINTS, secs
from keyledger.session import saved
from keyledger.sources.tables import read_table

DEFAULT_MAX_N = 10
DEFAULT_WAVE_BYTES = 1_000_000


def misordered_restores(spark: SparkSession, base: str, n: int = DEFAULT_N) -> DataFrame:
    """Restarts that went back to an older checkpoint than the newest kept one.

    The store lists checkpoint keys as text, where 9 follows 10, and restores
    the last one if all ``n`` kept checkpoints can be read.
    """
    _check_n(n)
    points = clean_checkpoint_rows(spark, base).select("job_id", "checkpoint_id", "ts", "pointer").join(
        _readable_blobs(spark, base), "pointer", "left")
    failovers = job_failovers(spark, base).select("job_id", "term", "acquired_at")
    return restored_as_text(failovers, points, n)


def restored_as_text(failovers: DataFrame, points: DataFrame, n: int) -> DataFrame:
    """The rows of :func:`misordered_restores`; ``points`` have a null ``written_at`` if they can't be read.

    Checkpoints and failovers of a job form one line in time.  The newest
    checkpoint so far is a running maximum; what it displaces competes for the
    second place, and so on, so no failover is joined with its job's history.
    """
    point = F.struct("checkpoint_id", "ts", "written_at")
    line = points.select("job_id", F.col("ts").alias("_at"), F.lit(0).alias("_kind"), "checkpoint_id",
                         point.alias("_in")).unionByName(
        failovers.select("job_id", F.col("acquired_at").alias("_at"), F.lit(1).alias("_kind"), "term"),
        allowMissingColumns=True)
    scan = KeyedScan(line, "job_id", ["_at", "_kind", "checkpoint_id"])
    for place in range(n):
        scan.running(F.col("_in"), "_held", "max", inclusive=False)
        both = F.col("_held").isNotNull() & F.col("_in").isNotNull()
        scan.df = (scan.df.withColumn(f"_place{place}", F.greatest("_held", "_in"))
                   .withColumn("_in", F.when(both, F.least("_held", "_in"))).drop("_held"))
    kept = F.filter(F.array(*[f"_place{place}" for place in range(n)]), lambda p: p.isNotNull())
    readable = lambda p: F.coalesce(p["written_at"] <= F.col("_at"), F.lit(False))
    as_text = F.array_max(F.transform("_kept", lambda p: F.struct(p["checkpoint_id"].cast("string"), p.alias("point"))))
    return (scan.result().filter(F.col("_kind") == 1).withColumn("_kept", kept)
            .filter((F.size("_kept") > 0) & F.forall("_kept", readable))
            .withColumn("_restored", as_text["point"])
            .filter(F.col("_restored.checkpoint_id") != F.col("_place0.checkpoint_id"))
            .select("job_id", "term", F.col("_at").alias("acquired_at"),
                    F.col("_restored.checkpoint_id").alias("restored_checkpoint_id"),
                    F.col("_place0.checkpoint_id").alias("newest_checkpoint_id"),
                    seconds_between("_restored.ts", "_place0.ts").alias("repeated_work_s")))


def retention_planner(spark: SparkSession, base: str, max_n: int = DEFAULT_MAX_N) -> DataFrame:
    """For each number of checkpoints to keep per job: the storage they take and the failovers they would have served.

    Everything is first counted by the place of a checkpoint from the newest;
    what is at one place then counts for every number that keeps it.
    """
    _check_n(max_n)
    sizes = read_table(spark, base, "state_blobs").select("pointer", "size_bytes")
    report = failover_impact_report(spark, base)
    one = F.count(F.lit(1))
    parts = [
        spark.range(1).select(F.lit(1).alias("place")),
        retained(spark, base, max_n).select("pointer", F.col("rank").alias("place")).join(sizes, "pointer", "left")
        .groupBy("place").agg(one.alias("n_checkpoints"), F.sum("size_bytes").alias("stored_bytes")),
        report.select(F.lit(1).alias("place")).groupBy("place").agg(one.alias("n_failovers")),
        report.filter(F.col("restore_checkpoint_id").isNotNull() & (F.col("n_unreadable") < max_n))
        .groupBy((F.col("n_unreadable") + 1).cast("int").alias("place")).agg(one.alias("n_restorable")),
    ]
    counts = ("n_checkpoints", "stored_bytes", "n_failovers", "n_restorable")
    return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
            .withColumn("n", F.explode(F.sequence("place", F.lit(max_n))))
            .groupBy("n").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts]))


def cluster_restart_plan(spark: SparkSession, base: str, n: int = DEFAULT_N, wave_bytes: int = DEFAULT_WAVE_BYTES,
                         out: str | None = None) -> DataFrame:
    """In which order to restart all running jobs so that each wave reads a bounded amount of state; written as a table.

    Jobs that can't be restored are listed without a wave.
    """
    sizes = decode_checkpoint_metadata(spark, base).groupBy("pointer").agg(F.sum("state_bytes").alias("state_bytes"))
    restores = clean_checkpoint_rows(spark, base).select(
        "job_id", F.col("checkpoint_id").alias("restore_checkpoint_id"), "pointer")
    jobs = (job_restore_readiness(spark, base, n).select("job_id", "restore_checkpoint_id")
            .join(restores, ["job_id", "restore_checkpoint_id"], "left").join(sizes, "pointer", "left"))
    return saved(restart_waves(saved(jobs.drop("pointer"), "restart-sizes"), wave_bytes), "restart-plan", out)


def restart_waves(jobs: DataFrame, wave_bytes: int) -> DataFrame:
    """Number the waves of ``jobs``, smallest ``state_bytes`` first; null for jobs without ``restore_checkpoint_id``.

    A wave ends where the bytes read so far pass a multiple of ``wave_bytes``.
    """
    if wave_bytes <= 0:
        raise ValueError(f"wave_bytes must be above 0, got {wave_bytes!r}")
    able = F.col("restore_checkpoint_id").isNotNull()
    starting = jobs.filter(able).select("*", F.coalesce("state_bytes", F.lit(0)).alias("_size"), F.lit(0).alias("_all"))
    scan = KeyedScan(starting, "_all", ["_size", "job_id"]).running(F.col("_size"), "_offset", inclusive=False)
    scan.df = scan.df.withColumn("_step", F.floor(F.col("_offset") / wave_bytes))
    scan.prev("_step", "_last")
    scan.running((~F.col("_step").eqNullSafe(F.col("_last"))).cast("long"), "wave")
    columns = ["job_id", "restore_checkpoint_id", "state_bytes", "wave"]
    return scan.result().select(*columns).unionByName(
        jobs.filter(~able).withColumn("wave", F.lit(None).cast("long")).select(*columns))


# Reference SQL (DuckDB) for the tests.
MISORDERED_RESTORES_SQL = f"""
WITH k AS (
  SELECT f.job_id, f.term, f.acquired_at, c.checkpoint_id, c.ts, coalesce(b.written_at <= f.acquired_at, false) AS ok
  FROM ({FAILOVER_IMPACT_REPORT_SQL}) f JOIN ({CLEAN_CHECKPOINTS}) c ON c.job_id = f.job_id AND c.ts <= f.acquired_at
  LEFT JOIN state_blobs b ON b.pointer = c.pointer AND b.payload IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY f.job_id, f.term ORDER BY c.checkpoint_id DESC) <= {DEFAULT_N}),
r AS (SELECT job_id, term, acquired_at, arg_max(checkpoint_id, CAST(checkpoint_id AS VARCHAR)) AS restored_checkpoint_id,
             max(checkpoint_id) AS newest_checkpoint_id,
             arg_max(ts, CAST(checkpoint_id AS VARCHAR)) AS restored_ts, arg_max(ts, checkpoint_id) AS newest_ts
      FROM k GROUP BY job_id, term, acquired_at HAVING bool_and(ok))
SELECT *, {secs('restored_ts', 'newest_ts')} AS repeated_work_s FROM r WHERE restored_checkpoint_id <> newest_checkpoint_id
"""

RETENTION_PLANNER_SQL = f"""
WITH c AS (SELECT c.pointer, row_number() OVER (PARTITION BY job_id ORDER BY checkpoint_id DESC) AS place
           FROM ({CLEAN_CHECKPOINTS}) c),
f AS ({FAILOVER_IMPACT_REPORT_SQL})
SELECT CAST(n AS INT) AS n, (SELECT count(*) FROM c WHERE place <= n) AS n_checkpoints,
       (SELECT coalesce(sum(size_bytes), 0) FROM c JOIN state_blobs b ON b.pointer = c.pointer WHERE place <= n) AS stored_bytes,
       (SELECT count(*) FROM f) AS n_failovers,
       (SELECT count(*) FROM f WHERE restore_checkpoint_id IS NOT NULL AND n_unreadable < n) AS n_restorable
FROM generate_series(1, {DEFAULT_MAX_N}) s(n)
"""
