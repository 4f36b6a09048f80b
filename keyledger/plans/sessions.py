"""Jobs over session calls: leases, liveness, overlaps, coverage and near timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.columns import MICROS_PER_SECOND, seconds_between, utc_day
from keyledger.operators.leases import daily_coverage, lease_sessions, live_leases, overlapping_leases
from keyledger.operators.scan import KeyedScan
from keyledger.plans.ingest import BEAT_KINDS, CLOSE_KIND, raw_keys, valid_session_beats
from keyledger.plans.sqlparts import SESSION_LEASES, VALID_SESSION_BEATS, day, secs
from keyledger.sources.tables import read_table

# Default moment for liveness questions.
DEFAULT_AT = "2026-03-15 00:00:00"
DEFAULT_MARGIN_S = 0.5


def leases_from_beats(beats: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Leases of clean session calls: beats are CREATE and RENEW, DESTROY closes."""
    rows = beats.withColumn("_is_close", F.col("kind") == CLOSE_KIND)
    return lease_sessions(rows, "session_id", "ts", "ttl_s", close="_is_close",
                          first_of=["node_id"], tiebreak=["ingest_ts", "kind", "ttl_s", "node_id"],
                          bound=bound)


def session_leases(spark: SparkSession, base: str) -> DataFrame:
    """Lease intervals of every session, ended by a destroy or by the time to live."""
    bound = raw_keys(spark, base, "session_beats", "session_id", "ts")
    return leases_from_beats(valid_session_beats(spark, base), bound).select(
        "session_id", "node_id", "lease_start", "lease_end", "n_beats", "end_reason")


def live_sessions_at(spark: SparkSession, base: str, at: str = DEFAULT_AT) -> DataFrame:
    """The leases alive at ``at``, with the seconds each has left."""
    return live_leases(session_leases(spark, base), at).select(
        "session_id", "node_id", "lease_start", "lease_end", "remaining_s")


def overlapping_node_leases(spark: SparkSession, base: str, bucket_seconds: int = 3600) -> DataFrame:
    """Pairs of leases of one node and two sessions that were alive at the same time."""
    return overlapping_leases(session_leases(spark, base), bucket_seconds=bucket_seconds)


def node_lease_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per node and UTC day, the share of time it held at least one live lease."""
    return daily_coverage(session_leases(spark, base))


def session_timeouts_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Per zone and UTC day of lease end: leases ended, timed out, and nodes that timed out."""
    leases = session_leases(spark, base)
    nodes = read_table(spark, base, "ha_nodes").select("node_id", "zone")
    timed_out = F.col("end_reason") == "TIMEOUT"
    return (leases.join(nodes, "node_id", "left")
            .withColumn("day", utc_day("lease_end"))
            .groupBy("zone", "day")
            .agg(F.count(F.lit(1)).alias("n_leases"),
                 F.count(F.when(timed_out, 1)).alias("n_timeouts"),
                 F.countDistinct(F.when(timed_out, F.col("node_id"))).alias("n_nodes_timed_out")))


def late_renewals(spark: SparkSession, base: str, margin_s: float = DEFAULT_MARGIN_S) -> DataFrame:
    """Beats that came within ``margin_s`` of the previous beat's time to live running out."""
    beats = valid_session_beats(spark, base).filter(F.col("kind").isin(*BEAT_KINDS))
    bound = raw_keys(spark, base, "session_beats", "session_id", "ts")
    scan = KeyedScan(beats, "session_id", ["ts", "ingest_ts", "kind", "ttl_s", "node_id"], bound=bound) \
        .prev(["ts", "ttl_s"], ["prev_ts", "_pttl"])
    gap_us = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev_ts"))
    ttl_us = F.col("_pttl").cast("long") * MICROS_PER_SECOND
    near = (gap_us > ttl_us - F.lit(int(round(margin_s * MICROS_PER_SECOND)))) & (gap_us <= ttl_us)
    return (scan.result().filter(F.col("prev_ts").isNotNull() & near)
            .select("session_id", "node_id", "prev_ts", "ts",
                    seconds_between("prev_ts", "ts").alias("gap_s"), F.col("_pttl").alias("ttl_s")))


# Reference SQL (DuckDB) for the tests, one statement per job above.
_AT = f"TIMESTAMPTZ '{DEFAULT_AT}+00'"

SESSION_LEASES_SQL = SESSION_LEASES

LIVE_SESSIONS_AT_SQL = f"""
SELECT session_id, node_id, lease_start, lease_end, {secs(_AT, 'lease_end')} AS remaining_s
FROM ({SESSION_LEASES}) WHERE lease_start <= {_AT} AND {_AT} < lease_end
"""

OVERLAPPING_NODE_LEASES_SQL = f"""
WITH l AS ({SESSION_LEASES})
SELECT a.node_id, a.session_id AS session_a, a.lease_start AS lease_start_a,
       b.session_id AS session_b, b.lease_start AS lease_start_b,
       greatest(a.lease_start, b.lease_start) AS overlap_start,
       least(a.lease_end, b.lease_end) AS overlap_end
FROM l a JOIN l b ON a.node_id = b.node_id AND a.session_id < b.session_id
 AND a.lease_start < b.lease_end AND b.lease_start < a.lease_end
"""

SESSION_TIMEOUTS_BY_ZONE_SQL = f"""
SELECT n.zone, {day('l.lease_end')} AS day, count(*) AS n_leases,
       count(*) FILTER (WHERE l.end_reason = 'TIMEOUT') AS n_timeouts,
       count(DISTINCT l.node_id) FILTER (WHERE l.end_reason = 'TIMEOUT') AS n_nodes_timed_out
FROM ({SESSION_LEASES}) l LEFT JOIN ha_nodes n ON l.node_id = n.node_id
GROUP BY n.zone, {day('l.lease_end')}
"""

LATE_RENEWALS_SQL = f"""
SELECT session_id, node_id, prev_ts, ts, {secs('prev_ts', 'ts')} AS gap_s, pttl AS ttl_s FROM (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(ttl_s) OVER w AS pttl
  FROM ({VALID_SESSION_BEATS}) WHERE kind IN ('CREATE', 'RENEW')
  WINDOW w AS (PARTITION BY session_id ORDER BY ts, ingest_ts, kind, ttl_s, node_id))
WHERE prev_ts IS NOT NULL
  AND epoch_us(ts) - epoch_us(prev_ts) > CAST(pttl AS BIGINT) * 1000000 - {int(DEFAULT_MARGIN_S * 1e6)}
  AND epoch_us(ts) - epoch_us(prev_ts) <= CAST(pttl AS BIGINT) * 1000000
"""

# Coverage stated by day grids: each lease piece within a day, unioned through
# the running maximum of earlier ends.
NODE_LEASE_COVERAGE_SQL = f"""
WITH l AS (SELECT * FROM ({SESSION_LEASES}) WHERE lease_end > lease_start),
p AS (
  SELECT l.node_id, l.session_id, d,
         greatest(epoch_us(lease_start), d * 86400000000) AS cs,
         least(epoch_us(lease_end), (d + 1) * 86400000000) AS ce
  FROM l, range(CAST(floor(epoch_us(lease_start) / 86400000000) AS BIGINT),
                CAST(floor((epoch_us(lease_end) - 1) / 86400000000) AS BIGINT) + 1) t(d)),
q AS (
  SELECT *, max(ce) OVER (PARTITION BY node_id, d ORDER BY cs, ce, session_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM p WHERE ce > cs)
SELECT node_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
       sum(greatest(0, ce - greatest(cs, coalesce(reach, cs)))) / 1e6 AS covered_s,
       sum(greatest(0, ce - greatest(cs, coalesce(reach, cs)))) / 1e6 / 86400 AS coverage,
       count(*) AS n_leases
FROM q GROUP BY node_id, d
"""


def lease_handover_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per node, the time from the end of each lease to the start of the node's next lease.

    Leases of a node are taken in start order; a negative gap means the next
    lease began before the previous one ended.  The node's last lease has no
    row.  A node with very many leases is split by the keyed scan.
    """
    leases = session_leases(spark, base).select("node_id", "session_id", "lease_start", "lease_end",
                                                "end_reason")
    scan = KeyedScan(leases, "node_id", ["lease_start", "session_id"]).next(
        ["session_id", "lease_start"], ["next_session_id", "next_lease_start"])
    return (scan.result().filter(F.col("next_session_id").isNotNull())
            .select("node_id", "session_id", "lease_end", "end_reason", "next_session_id",
                    "next_lease_start", seconds_between("lease_end", "next_lease_start").alias("gap_s")))


LEASE_HANDOVER_GAPS_SQL = f"""
SELECT node_id, session_id, lease_end, end_reason, next_session_id, next_lease_start,
       {secs('lease_end', 'next_lease_start')} AS gap_s
FROM (SELECT *, lead(session_id) OVER w AS next_session_id, lead(lease_start) OVER w AS next_lease_start
      FROM ({SESSION_LEASES}) WINDOW w AS (PARTITION BY node_id ORDER BY lease_start, session_id))
WHERE next_session_id IS NOT NULL
"""


def session_renewal_jitter(spark: SparkSession, base: str) -> DataFrame:
    """Per node and UTC day: how close its renewals came to the time to live.

    For every beat after a session's first, the gap since the previous beat
    divided by that beat's time to live; 1 means the renewal came exactly as
    the lease would have run out.  Columns: node_id, day, n_gaps, p50_ratio
    and p99_ratio (approximate, one of the day's ratios, rank error at most
    1/10,000), n_near_timeout (ratio above 0.9 and at most 1) and n_missed
    (ratio above 1, a lease that had already timed out).
    """
    beats = valid_session_beats(spark, base).filter(F.col("kind").isin(*BEAT_KINDS))
    bound = raw_keys(spark, base, "session_beats", "session_id", "ts")
    scan = KeyedScan(beats, "session_id", ["ts", "ingest_ts", "kind", "ttl_s", "node_id"], bound=bound) \
        .prev(["ts", "ttl_s"], ["_pts", "_pttl"])
    ratio = seconds_between("_pts", "ts") / F.col("_pttl")
    gaps = (scan.result().filter(F.col("_pts").isNotNull())
            .select("node_id", utc_day("ts").alias("day"), ratio.alias("_r")))
    q = F.percentile_approx("_r", [0.5, 0.99], 10_000)
    return (gaps.groupBy("node_id", "day")
            .agg(F.count(F.lit(1)).alias("n_gaps"), q.alias("_q"),
                 F.count(F.when((F.col("_r") > 0.9) & (F.col("_r") <= 1.0), 1)).alias("n_near_timeout"),
                 F.count(F.when(F.col("_r") > 1.0, 1)).alias("n_missed"))
            .select("node_id", "day", "n_gaps", F.col("_q")[0].alias("p50_ratio"),
                    F.col("_q")[1].alias("p99_ratio"), "n_near_timeout", "n_missed"))
