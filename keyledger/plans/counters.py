"""Jobs over checkpoint counter calls and committed counter writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators.scan import KeyedScan
from keyledger.operators.sequences import assign_sequence, sequence_state, stale_writes
from keyledger.plans.ingest import distinct_table, raw_keys, valid_counter_calls
from keyledger.plans.sqlparts import COUNTER_SEGMENTS


def assign_checkpoint_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Every NEXT call with its gap-free number per job, honouring SET and RESET."""
    calls = valid_counter_calls(spark, base)
    bound = raw_keys(spark, base, "counter_calls", "job_id", "modify_index")
    return assign_sequence(calls, "job_id", "modify_index", bound=bound).select(
        "job_id", "modify_index", "ts", "client", "issued")


def counter_next_value(spark: SparkSession, base: str) -> DataFrame:
    """Per job, the number its counter would issue next after all calls."""
    calls = valid_counter_calls(spark, base).select("job_id", "modify_index", "op", "arg")
    bound = raw_keys(spark, base, "counter_calls", "job_id", "modify_index")
    return sequence_state(calls, "job_id", "modify_index", bound=bound).select(
        "job_id", "next_value", F.col("last_order").alias("last_modify_index"))


def counter_state(spark: SparkSession, base: str) -> DataFrame:
    """Per job, next value, last op and last index of its counter."""
    return counter_state_of(valid_counter_calls(spark, base),
                            raw_keys(spark, base, "counter_calls", "job_id", "modify_index"))


def counter_state_of(calls: DataFrame, bound: DataFrame) -> DataFrame:
    """The rows of :func:`counter_state` for the valid calls ``calls``."""
    return sequence_state(calls.select("job_id", "modify_index", "op", "arg"), "job_id", "modify_index", bound=bound)


def lost_counter_updates(spark: SparkSession, base: str) -> DataFrame:
    """Commits that overwrote another writer's update, which compare-and-set would refuse."""
    commits = distinct_table(spark, base, "counter_commits")
    bound = raw_keys(spark, base, "counter_commits", "job_id", "modify_index")
    return stale_writes(commits, "job_id", "modify_index", "read_index", bound=bound).select(
        "job_id", "modify_index", "read_index", "expected_read_index", "value", "client", "ts")


# Reference SQL (DuckDB) for the tests, one statement per job above.
ASSIGN_CHECKPOINT_NUMBERS_SQL = f"""
SELECT job_id, modify_index, ts, client, CAST(issued AS BIGINT) AS issued
FROM ({COUNTER_SEGMENTS}) WHERE op = 'NEXT'
"""

COUNTER_NEXT_VALUE_SQL = f"""
SELECT job_id, CAST(arg_max(value_after, modify_index) AS BIGINT) AS next_value,
       max(modify_index) AS last_modify_index
FROM ({COUNTER_SEGMENTS}) GROUP BY job_id
"""

LOST_COUNTER_UPDATES_SQL = """
SELECT job_id, modify_index, read_index, expected_read_index, value, client, ts FROM (
  SELECT *, coalesce(lag(modify_index) OVER (PARTITION BY job_id ORDER BY modify_index), 0)
              AS expected_read_index
  FROM (SELECT DISTINCT * FROM counter_commits))
WHERE read_index <> expected_read_index
"""


def counter_commit_value_jumps(spark: SparkSession, base: str) -> DataFrame:
    """Commits whose value is not the previous commit's value plus one (1 for a job's first).

    A second sign, beside the read index, of counter updates that were lost,
    replayed or overwritten; SET and RESET calls also show up here.
    """
    commits = distinct_table(spark, base, "counter_commits")
    bound = raw_keys(spark, base, "counter_commits", "job_id", "modify_index")
    scan = KeyedScan(commits, "job_id", "modify_index", bound=bound).prev("value", "previous_value")
    expected = F.coalesce(F.col("previous_value") + 1, F.lit(1).cast("long"))
    return (scan.result().filter(F.col("value") != expected)
            .select("job_id", "modify_index", "value", "previous_value",
                    expected.alias("expected_value"), "client", "ts"))


COUNTER_COMMIT_VALUE_JUMPS_SQL = """
SELECT job_id, modify_index, value, previous_value, coalesce(previous_value + 1, 1) AS expected_value,
       client, ts
FROM (SELECT *, lag(value) OVER (PARTITION BY job_id ORDER BY modify_index) AS previous_value
      FROM (SELECT DISTINCT * FROM counter_commits))
WHERE value <> coalesce(previous_value + 1, 1)
"""
