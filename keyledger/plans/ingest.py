"""Cleaning of the raw logs: exact repeats once, invalid rows to a quarantine.

Each ``clean_*`` function returns ``(clean, quarantine)``; the quarantine
holds the rejected rows as read, with a ``reason``.  Exact repeats are removed
with a grouping over all columns, which Spark pre-aggregates in each map task,
so a row redelivered many times costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.columns import normalize_status, utc_day
from keyledger.operators.sequences import NEXT, RESET, SET
from keyledger.operators.state import DELETE, PUT
from keyledger.plans.sqlparts import (
    CLEAN_CHECKPOINTS,
    NORM,
    OWNER_LOG,
    VALID_COUNTER_CALLS,
    VALID_SESSION_BEATS,
    VALID_STATUS,
    day,
)
from keyledger.session import saved, scratch_path
from keyledger.sources.tables import read_table

STATUSES = ("RUNNING", "DONE")
BEAT_KINDS = ("CREATE", "RENEW")
CLOSE_KIND = "DESTROY"


def _once(raw: DataFrame, deduplicated: bool) -> DataFrame:
    """Rows with exact repeats counted once (as given when already de-duplicated)."""
    return raw if deduplicated else raw.dropDuplicates()


def _split(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reason", reason)
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return clean, quarantine


def status_checked(rows: DataFrame) -> DataFrame:
    """Status rows with ``reason`` (null when valid) and the status normalized.

    Valid: a ``PUT`` of ``RUNNING`` or ``DONE`` after normalizing, or any
    ``DELETE`` (its status becomes null).  No rows are removed here.
    """
    norm = normalize_status(F.col("status"))
    reason = (F.when(~F.col("op").isin(PUT, DELETE) | F.col("op").isNull(), F.lit("UNKNOWN_OP"))
              .when((F.col("op") == PUT) & F.col("status").isNull(), F.lit("NULL_STATUS"))
              .when((F.col("op") == PUT) & ~norm.isin(*STATUSES), F.lit("UNKNOWN_STATUS")))
    return rows.withColumn("reason", reason).withColumn(
        "_norm", F.when(F.col("op") == PUT, norm))


def clean_job_status(raw: DataFrame, deduplicated: bool = False) -> tuple[DataFrame, DataFrame]:
    """Valid status writes with status trimmed of spaces and tabs and upper-cased."""
    tagged = status_checked(_once(raw, deduplicated))
    quarantine = tagged.filter(F.col("reason").isNotNull()).drop("_norm")
    clean = tagged.filter(F.col("reason").isNull()).select(
        "job_id", "modify_index", "ts", "op", F.col("_norm").alias("status"), "ingest_ts")
    return clean, quarantine


def clean_checkpoints(raw: DataFrame, deduplicated: bool = False) -> tuple[DataFrame, DataFrame]:
    """One row per ``(job_id, checkpoint_id)`` with a pointer; the highest modify_index wins.

    Rows with a null pointer are failed pointer writes.  Other rows of a
    checkpoint registered more than once are quarantined as conflicts.
    """
    rows = _once(raw, deduplicated)
    failed = rows.filter(F.col("pointer").isNull()).withColumn("reason", F.lit("FAILED_WRITE"))
    ok = rows.filter(F.col("pointer").isNotNull())
    cols = ["job_id", "checkpoint_id", "modify_index", "ts", "pointer", "ingest_ts"]
    winners = (ok.groupBy("job_id", "checkpoint_id")
               .agg(F.max_by(F.struct(*[F.col(c) for c in cols[2:]]), F.col("modify_index")).alias("_w"))
               .select("job_id", "checkpoint_id", *[F.col(f"_w.{c}").alias(c) for c in cols[2:]]))
    conflicts = (ok.join(winners.select("modify_index"), "modify_index", "left_anti")
                 .select(*cols).withColumn("reason", F.lit("CONFLICT")))
    return winners.select(*cols), failed.select(*cols, "reason").unionByName(conflicts)


def counter_call_reason(op: Column | None = None, arg: Column | None = None) -> Column:
    """Why a counter call is invalid, or null: ops other than NEXT, RESET and SET with arg >= 0."""
    op = F.col("op") if op is None else op
    arg = F.col("arg") if arg is None else arg
    return (F.when(~op.isin(NEXT, RESET, SET) | op.isNull(), F.lit("UNKNOWN_OP"))
            .when((op == SET) & arg.isNull(), F.lit("SET_WITHOUT_ARG"))
            .when((op == SET) & (arg < 0), F.lit("NEGATIVE_ARG")))


def clean_counter_calls(raw: DataFrame, deduplicated: bool = False) -> tuple[DataFrame, DataFrame]:
    """Valid counter calls: ``NEXT`` and ``RESET`` (arg null), ``SET`` with an arg of 0 or more."""
    clean, quarantine = _split(_once(raw, deduplicated), counter_call_reason())
    clean = clean.select("job_id", "modify_index", "ts", "op",
                         F.when(F.col("op") == SET, F.col("arg")).alias("arg"), "client", "ingest_ts")
    return clean, quarantine


def session_call_reason() -> Column:
    """Why a session call is invalid, or null: kind must be CREATE, RENEW or DESTROY, ttl above 0."""
    return (F.when(~F.col("kind").isin(*BEAT_KINDS, CLOSE_KIND) | F.col("kind").isNull(),
                   F.lit("UNKNOWN_KIND"))
            .when(~(F.col("ttl_s") > 0) | F.col("ttl_s").isNull(), F.lit("BAD_TTL")))


def clean_session_beats(raw: DataFrame, deduplicated: bool = False) -> tuple[DataFrame, DataFrame]:
    """Valid session calls: kind exactly ``CREATE``, ``RENEW`` or ``DESTROY`` and ttl above 0."""
    return _split(_once(raw, deduplicated), session_call_reason())


def leader_versions(raw: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per key version ``(lock_path, modify_index)``; ``_agree`` tells if its observations do.

    Observations agree when they share ``ts``, ``session_token`` and
    ``address`` (nulls equal each other).  Agreement is decided from counts,
    minimums and maximums, so every aggregate is computed partially in the map
    tasks and a version read by thousands of nodes shuffles a few rows.
    """
    rows = _once(raw, deduplicated)

    def agrees(c: str) -> Column:
        n_set = F.count(c)
        return (n_set == 0) | ((n_set == F.count(F.lit(1))) & (F.min(c) == F.max(c)))

    return (rows.groupBy("lock_path", "modify_index")
            .agg(F.min("ts").alias("ts"), F.min("session_token").alias("session_token"),
                 F.min("address").alias("address"),
                 F.min("observed_at").alias("first_observed_at"),
                 F.max("observed_at").alias("last_observed_at"),
                 F.count(F.lit(1)).alias("n_observations"),
                 F.countDistinct("observer").alias("n_observers"),
                 (agrees("ts") & agrees("session_token") & agrees("address")).alias("_agree")))


def split_versions(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The agreed versions of :func:`leader_versions` and the others."""
    clean = versions.filter(F.col("_agree")).drop("_agree")
    quarantine = versions.filter(~F.col("_agree")).drop("_agree") \
        .withColumn("reason", F.lit("DISAGREEING_OBSERVATIONS"))
    return clean, quarantine


def clean_leader_watch(raw: DataFrame, deduplicated: bool = False) -> tuple[DataFrame, DataFrame]:
    """One row per key version ``(lock_path, modify_index)`` whose observations agree."""
    return split_versions(leader_versions(raw, deduplicated))


# ----------------------------------------------------------------- table readers
CLEAN_TABLE_CONF = "keyledger.clean.{name}"


def _cleaned(spark: SparkSession, base: str, name: str, cleaner, schema: str | None = None):
    """The clean rows of log ``name``: from a published clean table if the session names one.

    A scheduled run that has already written the clean tables sets
    ``keyledger.clean.<table>`` to their folders, so later steps read them
    instead of cleaning the raw logs again.
    """
    path = spark.conf.get(CLEAN_TABLE_CONF.format(name=name), None)
    if path:
        return spark.read.parquet(path)
    return cleaner(read_table(spark, base, name))[0]


def valid_status_rows(spark: SparkSession, base: str) -> DataFrame:
    return _cleaned(spark, base, "job_status_log", clean_job_status)


def clean_checkpoint_rows(spark: SparkSession, base: str) -> DataFrame:
    return _cleaned(spark, base, "checkpoint_log", clean_checkpoints)


def valid_counter_calls(spark: SparkSession, base: str) -> DataFrame:
    return _cleaned(spark, base, "counter_calls", clean_counter_calls)


def valid_session_beats(spark: SparkSession, base: str) -> DataFrame:
    return _cleaned(spark, base, "session_beats", clean_session_beats)


def owner_log(spark: SparkSession, base: str) -> DataFrame:
    """The agreed key versions: the owner log that the ownership jobs read."""
    return _cleaned(spark, base, "leader_watch", clean_leader_watch)


def raw_keys(spark: SparkSession, base: str, name: str, *cols: str) -> DataFrame:
    """A projection of a raw log table: per-key row counts that bound any cleaned version.

    Keyed scans count hot keys from it instead of from the cleaned frame,
    which reads only these columns and spares computing the cleaning twice.
    """
    return read_table(spark, base, name).select(*cols)


def distinct_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A log table with exact repeats counted once."""
    return read_table(spark, base, name).dropDuplicates()


# ------------------------------------------------------------------ the jobs
def _written(clean: DataFrame, base: str, name: str, out: str | None) -> DataFrame:
    """Write the tables ``clean`` and ``quarantine`` under ``out`` (default: scratch space); return the clean rows."""
    spark = clean.sparkSession
    out = out or scratch_path(spark, name)
    table, cleaner = CLEANERS[name]
    _, quarantine = cleaner(distinct_table(spark, base, table), deduplicated=True)
    saved(quarantine, name, f"{out}/quarantine")
    return saved(clean, name, f"{out}/clean")


def ingest_job_status_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean job status log: repeats once, status normalized, invalid rows left out."""
    return _written(valid_status_rows(spark, base), base, "ingest_job_status_log", out)


def ingest_checkpoint_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean checkpoint log: one row per job checkpoint with a pointer."""
    return _written(clean_checkpoint_rows(spark, base), base, "ingest_checkpoint_log", out)


def ingest_counter_calls(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean counter operation log for sequence numbering."""
    return _written(valid_counter_calls(spark, base), base, "ingest_counter_calls", out)


def ingest_session_beats(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean heartbeat table."""
    return _written(valid_session_beats(spark, base), base, "ingest_session_beats", out)


def ingest_leader_watch(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Owner log: one row per agreed leader key version with observation counts."""
    return _written(owner_log(spark, base), base, "ingest_leader_watch", out)


CLEANERS = {
    "ingest_job_status_log": ("job_status_log", clean_job_status),
    "ingest_checkpoint_log": ("checkpoint_log", clean_checkpoints),
    "ingest_counter_calls": ("counter_calls", clean_counter_calls),
    "ingest_session_beats": ("session_beats", clean_session_beats),
    "ingest_leader_watch": ("leader_watch", clean_leader_watch),
}


# Reference SQL (DuckDB) for the tests: what each cleaned table holds.

INGEST_JOB_STATUS_LOG_SQL = VALID_STATUS
INGEST_CHECKPOINT_LOG_SQL = CLEAN_CHECKPOINTS
INGEST_COUNTER_CALLS_SQL = VALID_COUNTER_CALLS
INGEST_SESSION_BEATS_SQL = VALID_SESSION_BEATS
INGEST_LEADER_WATCH_SQL = OWNER_LOG


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per log table, reason and UTC day of ``ts``: how many rows the cleaning quarantined.

    Watches the health of the exporters: a reason that suddenly grows points
    at a broken writer.  Leader observations are quarantined per key version.
    """
    parts = []
    for table, cleaner in CLEANERS.values():
        q = cleaner(read_table(spark, base, table))[1]
        parts.append(q.select(F.lit(table).alias("table_name"), F.col("reason"),
                              utc_day("ts").alias("day")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table_name", "reason", "day").agg(F.count(F.lit(1)).alias("n_rows"))


QUARANTINE_SUMMARY_SQL = f"""
WITH q AS (
  SELECT 'job_status_log' AS table_name,
         CASE WHEN op IS NULL OR op NOT IN ('PUT', 'DELETE') THEN 'UNKNOWN_OP'
              WHEN status IS NULL THEN 'NULL_STATUS' ELSE 'UNKNOWN_STATUS' END AS reason, ts
  FROM (SELECT DISTINCT * FROM job_status_log)
  WHERE NOT coalesce(op = 'DELETE' OR (op = 'PUT' AND {NORM} IN ('RUNNING', 'DONE')), false)
  UNION ALL
  SELECT 'checkpoint_log', 'FAILED_WRITE', ts FROM (SELECT DISTINCT * FROM checkpoint_log)
  WHERE pointer IS NULL
  UNION ALL
  SELECT 'checkpoint_log', 'CONFLICT', ts FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, checkpoint_id ORDER BY modify_index DESC) AS rn
    FROM (SELECT DISTINCT * FROM checkpoint_log) WHERE pointer IS NOT NULL) WHERE rn > 1
  UNION ALL
  SELECT 'counter_calls',
         CASE WHEN op IS NULL OR op NOT IN ('NEXT', 'RESET', 'SET') THEN 'UNKNOWN_OP'
              WHEN arg IS NULL THEN 'SET_WITHOUT_ARG' ELSE 'NEGATIVE_ARG' END, ts
  FROM (SELECT DISTINCT * FROM counter_calls)
  WHERE NOT coalesce(op IN ('NEXT', 'RESET') OR (op = 'SET' AND arg >= 0), false)
  UNION ALL
  SELECT 'session_beats',
         CASE WHEN kind IS NULL OR kind NOT IN ('CREATE', 'RENEW', 'DESTROY') THEN 'UNKNOWN_KIND'
              ELSE 'BAD_TTL' END, ts
  FROM (SELECT DISTINCT * FROM session_beats)
  WHERE NOT coalesce(kind IN ('CREATE', 'RENEW', 'DESTROY') AND ttl_s > 0, false)
  UNION ALL
  SELECT 'leader_watch', 'DISAGREEING_OBSERVATIONS', min(ts) FROM (SELECT DISTINCT * FROM leader_watch)
  GROUP BY lock_path, modify_index
  HAVING NOT (count(DISTINCT ts) = 1 AND count(DISTINCT coalesce(session_token, '<vacant>')) = 1
              AND count(DISTINCT coalesce(address, '<no address>')) = 1))
SELECT table_name, reason, {day('ts')} AS day, count(*) AS n_rows FROM q GROUP BY ALL
"""
