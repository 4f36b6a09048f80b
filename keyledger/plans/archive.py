"""Archive of finished jobs: all that the logs hold about them, in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.columns import utc_day
from keyledger.operators.state import PUT
from keyledger.plans.audit import publish
from keyledger.plans.ingest import (
    clean_checkpoint_rows,
    distinct_table,
    owner_log,
    valid_counter_calls,
    valid_status_rows,
)
from keyledger.plans.leaders import JOB_LOCK
from keyledger.plans.sqlparts import CLEAN_CHECKPOINTS, OWNER_LOG, VALID_COUNTER_CALLS, VALID_STATUS, day
from keyledger.session import scratch_path

COLUMNS = ("job_id", "finished_on", "source", "modify_index", "ts", "op", "number", "value", "address")


def finished_jobs(statuses: DataFrame) -> DataFrame:
    """Jobs whose last put status is ``DONE``, with its UTC date; later deletes do not matter."""
    last = statuses.filter(F.col("op") == PUT).groupBy("job_id").agg(
        F.max(F.struct("modify_index", "status", "ts")).alias("_l"))
    return last.filter(F.col("_l.status") == "DONE").select("job_id", utc_day("_l.ts").alias("finished_on"))


def _job_rows(spark: SparkSession, base: str) -> DataFrame:
    """The rows of all logs that belong to a job, in the archive's columns."""
    text, number = F.lit(None).cast("string"), F.lit(None).cast("long")
    leaders = owner_log(spark, base).filter(F.col("lock_path").rlike(JOB_LOCK)).withColumn(
        "job_id", F.regexp_extract("lock_path", JOB_LOCK, 1))
    logs = {  # rows, op, number, value, address
        "job_status_log": (valid_status_rows(spark, base), F.col("op"), number, F.col("status"), text),
        "jobgraph_log": (distinct_table(spark, base, "jobgraph_log"), F.col("op"), number, F.col("pointer"), text),
        "checkpoint_log": (clean_checkpoint_rows(spark, base), text, F.col("checkpoint_id"), F.col("pointer"), text),
        "counter_calls": (valid_counter_calls(spark, base), F.col("op"), F.col("arg"), text, text),
        "leader_watch": (leaders, text, number, F.col("session_token"), F.col("address")),
    }
    return reduce(DataFrame.unionByName, [
        df.select("job_id", F.lit(name).alias("source"), "modify_index", "ts", op.alias("op"), num.alias("number"),
                  value.alias("value"), address.alias("address"))
        for name, (df, op, num, value, address) in logs.items()])


def archive_finished_jobs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Copy all rows of finished jobs into a table partitioned by the day they finished.

    The copy becomes visible under ``out`` only once its row counts per log
    equal those of the inputs.  An archive that is already there is checked
    the same way and left as it is, so a rerun adds nothing; one that no longer
    fits the logs is an error.  The logs stay as they are.
    """
    out = out or scratch_path(spark, "finished-jobs")
    done, rows = finished_jobs(valid_status_rows(spark, base)), _job_rows(spark, base)
    archive = rows.join(done, "job_id").select(*COLUMNS)
    expected = {r.source: r.n for r in rows.groupBy("job_id", "source").agg(F.count(F.lit(1)).alias("n"))
                .join(done, "job_id", "left_semi").groupBy("source").agg(F.sum("n").alias("n")).collect()}

    def complete(path: str) -> None:
        found = spark.read.schema(archive.schema).parquet(path).groupBy("source").count().collect()
        if {r.source: r["count"] for r in found} != expected:
            raise RuntimeError(f"{path} does not hold the rows of all finished jobs: {found}, expected {expected}")

    if not publish(archive, out, partition_by=["finished_on"], check=complete):
        complete(out)
    return spark.read.schema(archive.schema).parquet(out).select(*COLUMNS)


# Reference SQL (DuckDB) for the tests.
ARCHIVE_FINISHED_JOBS_SQL = f"""
WITH s AS ({VALID_STATUS}),
done AS (SELECT job_id, {day('arg_max(ts, modify_index)')} AS finished_on FROM s WHERE op = 'PUT'
         GROUP BY job_id HAVING arg_max(status, modify_index) = 'DONE'),
r AS (
  SELECT job_id, 'job_status_log' AS source, modify_index, ts, op, NULL AS number, status AS value, NULL AS address FROM s
  UNION ALL SELECT job_id, 'jobgraph_log', modify_index, ts, op, NULL, pointer, NULL
  FROM (SELECT DISTINCT * FROM jobgraph_log)
  UNION ALL SELECT job_id, 'checkpoint_log', modify_index, ts, NULL, checkpoint_id, pointer, NULL
  FROM ({CLEAN_CHECKPOINTS})
  UNION ALL SELECT job_id, 'counter_calls', modify_index, ts, op, arg, NULL, NULL FROM ({VALID_COUNTER_CALLS})
  UNION ALL SELECT regexp_extract(lock_path, '^ha/leader/([0-9a-f]{{32}})job_manager_lock$', 1), 'leader_watch',
                   modify_index, ts, NULL, NULL, session_token, address FROM ({OWNER_LOG}))
SELECT r.*, done.finished_on FROM r JOIN done ON r.job_id = done.job_id
"""
