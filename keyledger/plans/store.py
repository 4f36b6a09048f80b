"""Jobs over the store's key listing and the snapshot the logs imply."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.columns import utc_param
from keyledger.operators.keys import CHECKPOINT_FAMILY, JOB_FAMILIES, LEADER_FAMILY, list_keys, parse_keys
from keyledger.operators.ownership import current_owner
from keyledger.operators.retention import retain_last_n
from keyledger.operators.sequences import RESET
from keyledger.operators.state import PUT
from keyledger.plans.checkpoints import DEFAULT_N
from keyledger.plans.counters import counter_state, counter_state_of
from keyledger.plans.ingest import (
    clean_checkpoint_rows,
    clean_checkpoints,
    clean_counter_calls,
    clean_job_status,
    clean_leader_watch,
    owner_log,
    valid_status_rows,
)
from keyledger.plans.jobs import current_graphs, current_status, last_graphs
from keyledger.plans.sqlparts import (
    COUNTER_SEGMENTS,
    CURRENT_GRAPHS,
    CURRENT_STATUS,
    OWNER_LOG,
    retained_sql,
)
from keyledger.session import saved
from keyledger.sources.tables import read_table

ROOT = "ha/"
JOBGRAPH_PREFIX = "ha/jobgraphs/"
# Default moments between which store changes are listed.
DEFAULT_FROM, DEFAULT_TO = "2026-03-16 00:00:00", "2026-03-23 00:00:00"
# Default target of a key migration.
NEW_ROOT = "ha2/"
NEW_DIRECTORIES = {"jobstatus": "status", "jobgraphs": "graphs", "checkpoints": "completed",
                   "checkpoint-counter": "counters", "leader": "locks"}


def key_path_parse(spark: SparkSession, base: str, root: str = ROOT) -> DataFrame:
    """Every listed key path split into family, job, checkpoint id and lock role."""
    listing = read_table(spark, base, "kv_listing").select("path")
    return parse_keys(listing, "path", root).select("path", "family", "entity", "version", "role")


def list_job_ids(spark: SparkSession, base: str, prefix: str = JOBGRAPH_PREFIX) -> DataFrame:
    """Distinct job ids with a stored job graph key: the last segment under ``prefix``."""
    return list_keys(read_table(spark, base, "kv_listing"), prefix)


def listing_family_summary(spark: SparkSession, base: str, root: str = ROOT) -> DataFrame:
    """Per key family of the listing (null for malformed paths): keys, bytes, keys with a session."""
    listing = read_table(spark, base, "kv_listing").select("path", "value_bytes", "session")
    parsed = parse_keys(listing, "path", root)
    return parsed.groupBy("family").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum(F.col("value_bytes").cast("long")).alias("value_bytes"),
        F.count("session").alias("n_with_session"))


def rebuild_store_snapshot(spark: SparkSession, base: str, n: int = DEFAULT_N, root: str = ROOT,
                           out: str | None = None) -> DataFrame:
    """The store's content at the end of the logs, every present key with its value, written as a table."""
    return saved(store_snapshot(spark, base, n, root), "store-snapshot", out)


def store_snapshot(spark: SparkSession, base: str, n: int = DEFAULT_N, root: str = ROOT) -> DataFrame:
    """The rows of :func:`rebuild_store_snapshot`."""
    return _snapshot(valid_status_rows(spark, base), current_graphs(spark, base), clean_checkpoint_rows(spark, base),
                     counter_state(spark, base), owner_log(spark, base), n, root)


def _snapshot(statuses: DataFrame, last_graph: DataFrame, clean_ckpts: DataFrame, last_count: DataFrame,
              owners: DataFrame, n: int, root: str) -> DataFrame:
    status = current_status(statuses).select(
        F.concat(F.lit(f"{root}jobstatus/"), "job_id").alias("path"),
        F.lit("jobstatus").alias("family"), F.col("status").alias("value"))
    graphs = last_graph.filter(F.col("op") == PUT).select(
        F.concat(F.lit(f"{root}jobgraphs/"), "job_id").alias("path"),
        F.lit("jobgraphs").alias("family"), F.col("pointer").alias("value"))
    ckpts = retain_last_n(clean_ckpts, "job_id", "checkpoint_id", n).select(
        F.concat(F.lit(f"{root}checkpoints/"), "job_id", F.col("checkpoint_id").cast("string"))
        .alias("path"), F.lit("checkpoints").alias("family"), F.col("pointer").alias("value"))
    counters = last_count.filter(F.col("last_op") != RESET).select(
        F.concat(F.lit(f"{root}checkpoint-counter/"), "job_id").alias("path"),
        F.lit("checkpoint-counter").alias("family"), F.col("next_value").cast("string").alias("value"))
    leaders = (current_owner(owners, "lock_path", "modify_index")
               .filter(F.col("is_held"))
               .select(F.col("lock_path").alias("path"), F.lit("leader").alias("family"),
                       F.col("session_token").alias("value")))
    return status.unionByName(graphs).unionByName(ckpts).unionByName(counters).unionByName(leaders)


def snapshot_at(spark: SparkSession, base: str, moment: str, n: int = DEFAULT_N, root: str = ROOT) -> DataFrame:
    """The store as the log rows written up to ``moment`` imply it, cleaned without the later ones."""
    def log(name: str) -> DataFrame:
        return read_table(spark, base, name).filter(F.col("ts") <= utc_param(moment))

    calls = log("counter_calls")
    return _snapshot(clean_job_status(log("job_status_log"))[0], last_graphs(log("jobgraph_log")),
                     clean_checkpoints(log("checkpoint_log"))[0],
                     counter_state_of(clean_counter_calls(calls)[0], calls.select("job_id", "modify_index")),
                     clean_leader_watch(log("leader_watch"))[0], n, root)


def store_changes_between(spark: SparkSession, base: str, from_time: str = DEFAULT_FROM, to_time: str = DEFAULT_TO,
                          n: int = DEFAULT_N) -> DataFrame:
    """Every key added, removed or changed between two moments, with its old and new value."""
    if spark.range(1).select(utc_param(from_time) > utc_param(to_time)).first()[0]:
        raise ValueError(f"from_time {from_time} is after to_time {to_time}")
    old, new = (snapshot_at(spark, base, moment, n).select("path", "family", F.lit(late).alias("_new"), "value")
                for late, moment in ((False, from_time), (True, to_time)))
    late = F.col("_new")
    both = old.unionByName(new).groupBy("path").agg(
        F.max("family").alias("family"), F.bool_or(~late).alias("_was"), F.bool_or(late).alias("_is"),
        F.max(F.when(~late, F.col("value"))).alias("old_value"), F.max(F.when(late, F.col("value"))).alias("new_value"))
    change = (F.when(~F.col("_was"), "ADDED").when(~F.col("_is"), "REMOVED")
              .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "CHANGED"))
    return both.withColumn("change", change).filter("change IS NOT NULL").select(
        "path", "family", "change", "old_value", "new_value")


def store_key_migration(spark: SparkSession, base: str, root: str = ROOT, directories: Mapping[str, str] | None = None,
                        new_root: str = NEW_ROOT, new_directories: Mapping[str, str] = NEW_DIRECTORIES,
                        out: str | None = None) -> DataFrame:
    """Plan the move of all keys to another root and other directories, written as a table.

    ``directories`` and ``new_directories`` give the directory of each key family
    before and after; a family left out has its own name.  Keys that fit no
    layout have no new path.  Two keys with the same new path are an error, and
    then no plan is written.
    """
    keys = parse_keys(read_table(spark, base, "kv_listing").select("path"), "path", root, directories)
    families = (*JOB_FAMILIES, CHECKPOINT_FAMILY, LEADER_FAMILY)
    if unknown := set(new_directories) - set(families):
        raise ValueError(f"unknown key families: {', '.join(sorted(unknown))}")
    moved = F.coalesce(*[F.when(F.col("family") == f, F.lit(f"{new_root}{new_directories.get(f, f)}/"))
                         for f in families])
    plan = keys.select("path", "family", F.concat(moved, F.substring_index("path", "/", -1)).alias("new_path"))
    clash = (plan.filter("new_path IS NOT NULL").groupBy("new_path")
             .agg(F.min("path").alias("a"), F.max("path").alias("b")).filter("a <> b").first())
    if clash:
        raise ValueError(f"{clash.a} and {clash.b} would both become {clash.new_path}")
    return saved(plan, "key-migration", out)


def listing_drift(spark: SparkSession, base: str, n: int = DEFAULT_N) -> DataFrame:
    """Keys present in only one of the listing and the log snapshot, compared byte for byte."""
    listing = read_table(spark, base, "kv_listing").select("path", F.lit(1).alias("_l"),
                                                           F.lit(0).alias("_s"))
    snap = store_snapshot(spark, base, n).select("path", F.lit(0).alias("_l"),
                                                         F.lit(1).alias("_s"))
    sides = (listing.unionByName(snap).groupBy("path")
             .agg(F.max("_l").alias("_l"), F.max("_s").alias("_s")))
    return (sides.filter(F.col("_l") != F.col("_s"))
            .select("path", F.when(F.col("_l") == 1, "LISTING_ONLY").otherwise("LOGS_ONLY")
                    .alias("side")))


def consistency_repair_plan(spark: SparkSession, base: str, n: int = DEFAULT_N) -> DataFrame:
    """Store writes that would make the key listing agree with the logs.

    A key only the listing has gets a ``DELETE``; a key only the logs imply
    gets a ``PUT`` of the value the logs leave.  Columns: path, family (null
    for paths fitting no layout), action, value, reason.  Nothing is written.
    """
    listing = read_table(spark, base, "kv_listing").select(
        "path", F.lit(1).alias("_l"), F.lit(0).alias("_s"), F.lit(None).cast("string").alias("family"),
        F.lit(None).cast("string").alias("value"))
    snap = store_snapshot(spark, base, n).select(
        "path", F.lit(0).alias("_l"), F.lit(1).alias("_s"), "family", "value")
    sides = (listing.unionByName(snap).groupBy("path")
             .agg(F.max("_l").alias("_l"), F.max("_s").alias("_s"),
                  F.max("family").alias("_snap_family"), F.max("value").alias("value"))
             .filter(F.col("_l") != F.col("_s")))
    parsed = parse_keys(sides, "path", ROOT).select(
        "path", "_l", "_snap_family", "value", F.col("family").alias("_pf"))
    return parsed.select(
        "path", F.coalesce(F.col("_snap_family"), F.col("_pf")).alias("family"),
        F.when(F.col("_l") == 1, "DELETE").otherwise("PUT").alias("action"),
        F.when(F.col("_l") == 1, F.lit(None).cast("string")).otherwise(F.col("value")).alias("value"),
        F.when((F.col("_l") == 1) & F.col("_pf").isNull(), "MALFORMED_KEY")
        .when(F.col("_l") == 1, "NOT_IN_LOGS").otherwise("MISSING_FROM_STORE").alias("reason"))


# Reference SQL (DuckDB) for the tests, one statement per job above.
_H = "[0-9a-f]{32}"
KEY_PATH_PARSE_SQL = f"""
SELECT path,
  CASE WHEN regexp_full_match(path, 'ha/(jobstatus|jobgraphs|checkpoint-counter)/{_H}')
         THEN regexp_extract(path, '^ha/([a-z-]+)/', 1)
       WHEN regexp_full_match(path, 'ha/checkpoints/{_H}[0-9]{{1,18}}') THEN 'checkpoints'
       WHEN regexp_full_match(path, 'ha/leader/(resource_manager|dispatcher|rest_server)_lock')
         OR regexp_full_match(path, 'ha/leader/{_H}job_manager_lock') THEN 'leader' END AS family,
  CASE WHEN regexp_full_match(path, 'ha/(jobstatus|jobgraphs|checkpoint-counter)/{_H}')
         OR regexp_full_match(path, 'ha/checkpoints/{_H}[0-9]{{1,18}}')
         THEN substr(regexp_extract(path, '/[^/]*$'), 2, 32)
       WHEN regexp_full_match(path, 'ha/leader/{_H}job_manager_lock') THEN substr(path, 11, 32)
       END AS entity,
  CASE WHEN regexp_full_match(path, 'ha/checkpoints/{_H}[0-9]{{1,18}}')
         THEN CAST(substr(path, 48) AS BIGINT) END AS version,
  CASE WHEN regexp_full_match(path, 'ha/leader/(resource_manager|dispatcher|rest_server)_lock')
         THEN regexp_extract(path, '^ha/leader/(.*)_lock$', 1)
       WHEN regexp_full_match(path, 'ha/leader/{_H}job_manager_lock') THEN 'job_manager' END AS role
FROM kv_listing
"""

LIST_JOB_IDS_SQL = f"""
SELECT DISTINCT regexp_extract(path, '[^/]*$') AS job_id FROM kv_listing
WHERE starts_with(path, '{JOBGRAPH_PREFIX}') AND regexp_extract(path, '[^/]*$') <> ''
"""

LISTING_FAMILY_SUMMARY_SQL = f"""
SELECT p.family, count(*) AS n_keys, sum(CAST(k.value_bytes AS BIGINT)) AS value_bytes,
       count(k.session) AS n_with_session
FROM kv_listing k JOIN ({KEY_PATH_PARSE_SQL}) p ON k.path = p.path
GROUP BY p.family
"""

REBUILD_STORE_SNAPSHOT_SQL = f"""
SELECT 'ha/jobstatus/' || job_id AS path, 'jobstatus' AS family, status AS value FROM ({CURRENT_STATUS})
UNION ALL
SELECT 'ha/jobgraphs/' || job_id, 'jobgraphs', pointer FROM ({CURRENT_GRAPHS}) WHERE op = 'PUT'
UNION ALL
SELECT 'ha/checkpoints/' || job_id || CAST(checkpoint_id AS VARCHAR), 'checkpoints', pointer
FROM ({retained_sql(DEFAULT_N)})
UNION ALL
SELECT 'ha/checkpoint-counter/' || job_id, 'checkpoint-counter', CAST(next_value AS VARCHAR) FROM (
  SELECT job_id, arg_max(value_after, modify_index) AS next_value, arg_max(op, modify_index) AS last_op
  FROM ({COUNTER_SEGMENTS}) GROUP BY job_id) WHERE last_op <> 'RESET'
UNION ALL
SELECT lock_path, 'leader', arg_max(session_token, modify_index) FROM ({OWNER_LOG})
GROUP BY lock_path HAVING arg_max(session_token IS NOT NULL, modify_index)
"""

LISTING_DRIFT_SQL = f"""
SELECT coalesce(k.path, s.path) AS path, CASE WHEN s.path IS NULL THEN 'LISTING_ONLY' ELSE 'LOGS_ONLY' END AS side
FROM (SELECT DISTINCT path FROM kv_listing) k FULL OUTER JOIN ({REBUILD_STORE_SNAPSHOT_SQL}) s
  ON k.path = s.path
WHERE k.path IS NULL OR s.path IS NULL
"""


def _until(moment: str) -> str:
    logs = ("job_status_log", "jobgraph_log", "checkpoint_log", "counter_calls", "leader_watch")
    upto = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE ts <= TIMESTAMPTZ '{moment}+00')" for t in logs)
    return f"WITH {upto} {REBUILD_STORE_SNAPSHOT_SQL}"


STORE_CHANGES_BETWEEN_SQL = f"""
SELECT coalesce(o.path, n.path) AS path, coalesce(o.family, n.family) AS family,
       CASE WHEN o.path IS NULL THEN 'ADDED' WHEN n.path IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
       o.value AS old_value, n.value AS new_value
FROM ({_until(DEFAULT_FROM)}) o FULL OUTER JOIN ({_until(DEFAULT_TO)}) n ON o.path = n.path
WHERE o.path IS NULL OR n.path IS NULL OR o.value IS DISTINCT FROM n.value
"""

STORE_KEY_MIGRATION_SQL = f"""
SELECT path, family, '{NEW_ROOT}' || CASE family {' '.join(f"WHEN '{f}' THEN '{d}'" for f, d in NEW_DIRECTORIES.items())}
                     END || regexp_extract(path, '/[^/]*$') AS new_path
FROM ({KEY_PATH_PARSE_SQL})
"""
