"""Shared pieces of the reference SQL (DuckDB dialect) that tests compare the jobs with.

Each piece is a SELECT over the raw log tables, registered as views under
their own names, and is used as a CTE by the per-query SQL constants that sit
beside the jobs.
"""

from __future__ import annotations


def day(col: str) -> str:
    """SQL for the UTC date of a timestamp column."""
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({col}) / 86400000000) AS INTEGER))"


def secs(start: str, end: str) -> str:
    """SQL for the seconds from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


NORM = r"upper(regexp_replace(status, '^[ \t]+|[ \t]+$', '', 'g'))"

VALID_STATUS = f"""
SELECT job_id, modify_index, ts, op, CASE WHEN op = 'PUT' THEN {NORM} END AS status, ingest_ts
FROM (SELECT DISTINCT * FROM job_status_log)
WHERE op = 'DELETE' OR (op = 'PUT' AND {NORM} IN ('RUNNING', 'DONE'))
"""

CLEAN_CHECKPOINTS = """
SELECT job_id, checkpoint_id, modify_index, ts, pointer, ingest_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id, checkpoint_id ORDER BY modify_index DESC) AS rn
  FROM (SELECT DISTINCT * FROM checkpoint_log) WHERE pointer IS NOT NULL)
WHERE rn = 1
"""

VALID_COUNTER_CALLS = """
SELECT job_id, modify_index, ts, op, CASE WHEN op = 'SET' THEN arg END AS arg, client, ingest_ts
FROM (SELECT DISTINCT * FROM counter_calls)
WHERE op IN ('NEXT', 'RESET') OR (op = 'SET' AND arg >= 0)
"""

VALID_SESSION_BEATS = """
SELECT DISTINCT * FROM session_beats WHERE kind IN ('CREATE', 'RENEW', 'DESTROY') AND ttl_s > 0
"""

OWNER_LOG = """
SELECT lock_path, modify_index, min(ts) AS ts, min(session_token) AS session_token,
       min(address) AS address, min(observed_at) AS first_observed_at,
       max(observed_at) AS last_observed_at, count(*) AS n_observations,
       count(DISTINCT observer) AS n_observers
FROM (SELECT DISTINCT * FROM leader_watch)
GROUP BY lock_path, modify_index
HAVING count(DISTINCT ts) = 1
   AND count(DISTINCT coalesce(session_token, '<vacant>')) = 1
   AND count(DISTINCT coalesce(address, '<no address>')) = 1
"""

CURRENT_STATUS = f"""
SELECT job_id, status, modify_index, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY modify_index DESC) AS rn
  FROM ({VALID_STATUS})) WHERE rn = 1 AND op = 'PUT'
"""

STATUS_OR_PENDING = f"""
SELECT job_id, CASE WHEN op = 'PUT' THEN status ELSE 'PENDING' END AS status FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY modify_index DESC) AS rn
  FROM ({VALID_STATUS})) WHERE rn = 1
"""

CURRENT_GRAPHS = """
SELECT job_id, modify_index, op, pointer FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY modify_index DESC) AS rn
  FROM (SELECT DISTINCT * FROM jobgraph_log)) WHERE rn = 1
"""


def retained_sql(n: int) -> str:
    return f"""
SELECT job_id, checkpoint_id, pointer, ts, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY job_id ORDER BY checkpoint_id DESC) AS INTEGER) AS rank
  FROM ({CLEAN_CHECKPOINTS})) WHERE rank <= {n}
"""


# Counter numbering stated by segments: every SET or RESET opens a segment whose
# first row carries the base value; the k-th NEXT after it is issued base + k - 1.
COUNTER_SEGMENTS = f"""
SELECT *, CASE WHEN seg = 0 THEN rn - 1 ELSE base + rn - 2 END AS issued,
          CASE WHEN seg = 0 THEN rn ELSE base + rn - 1 END AS value_after
FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id, seg ORDER BY modify_index) AS rn,
            first_value(CASE WHEN op = 'SET' THEN arg WHEN op = 'RESET' THEN 0 END)
              OVER (PARTITION BY job_id, seg ORDER BY modify_index) AS base
  FROM (
    SELECT *, sum(CASE WHEN op <> 'NEXT' THEN 1 ELSE 0 END)
                OVER (PARTITION BY job_id ORDER BY modify_index ROWS UNBOUNDED PRECEDING) AS seg
    FROM ({VALID_COUNTER_CALLS})))
"""

SESSION_LEASES = f"""
WITH o AS (
  SELECT *, kind = 'DESTROY' AS is_close,
         lag(ts) OVER w AS pts, lag(kind = 'DESTROY') OVER w AS pclose, lag(ttl_s) OVER w AS pttl
  FROM ({VALID_SESSION_BEATS})
  WINDOW w AS (PARTITION BY session_id ORDER BY ts, kind = 'DESTROY', ingest_ts, kind, ttl_s, node_id)),
f AS (
  SELECT *, coalesce(pts IS NOT NULL AND NOT pclose
                     AND epoch_us(ts) - epoch_us(pts) <= CAST(pttl AS BIGINT) * 1000000, false) AS cont
  FROM o),
g AS (
  SELECT *, sum(CASE WHEN NOT is_close AND NOT cont THEN 1 ELSE 0 END)
              OVER (PARTITION BY session_id ORDER BY ts, is_close, ingest_ts, kind, ttl_s, node_id
                    ROWS UNBOUNDED PRECEDING) AS lease
  FROM f),
l AS (
  SELECT session_id, lease,
         first(node_id ORDER BY ts, ingest_ts, kind, ttl_s, node_id) FILTER (WHERE NOT is_close) AS node_id,
         min(ts) FILTER (WHERE NOT is_close) AS lease_start,
         count(*) FILTER (WHERE NOT is_close) AS n_beats,
         max(ts) FILTER (WHERE is_close) AS close_ts,
         last(ts ORDER BY ts, ingest_ts, kind, ttl_s, node_id) FILTER (WHERE NOT is_close) AS last_ts,
         last(ttl_s ORDER BY ts, ingest_ts, kind, ttl_s, node_id) FILTER (WHERE NOT is_close) AS last_ttl
  FROM g WHERE NOT is_close OR cont
  GROUP BY session_id, lease)
SELECT session_id, node_id, lease_start,
       coalesce(close_ts, last_ts + to_seconds(last_ttl)) AS lease_end,
       n_beats, CASE WHEN close_ts IS NOT NULL THEN 'CLOSED' ELSE 'TIMEOUT' END AS end_reason
FROM l
"""

# Tenures stated by run starts: a version starts a run when its token differs
# from the previous version's; held runs are tenures, ended by the next run start.
TENURES = f"""
WITH v AS ({OWNER_LOG}),
s AS (
  SELECT *, lag(session_token) OVER w AS pt, lag(modify_index) OVER w AS pidx FROM v
  WINDOW w AS (PARTITION BY lock_path ORDER BY modify_index)),
r AS (
  SELECT *, lead(modify_index) OVER w AS to_index, lead(ts) OVER w AS to_ts FROM s
  WHERE session_token IS DISTINCT FROM pt AND NOT (pidx IS NULL AND session_token IS NULL)
  WINDOW w AS (PARTITION BY lock_path ORDER BY modify_index))
SELECT lock_path, session_token,
       row_number() OVER (PARTITION BY lock_path ORDER BY modify_index) AS term,
       modify_index AS from_index, ts AS from_ts, to_index, to_ts
FROM r WHERE session_token IS NOT NULL
"""

# The owner of each write: the latest version at or below its index (as-of join).
FENCED_AUDIT = f"""
WITH w AS (SELECT lock_path, modify_index, ts, session_token, writer, action
           FROM (SELECT DISTINCT * FROM fenced_writes)),
v AS (SELECT lock_path, modify_index, session_token AS owner_token FROM ({OWNER_LOG}))
SELECT w.lock_path, w.modify_index, w.ts, w.writer, w.action, w.session_token,
       v.owner_token,
       CASE WHEN v.modify_index IS NULL OR v.owner_token IS NULL THEN 'NO_OWNER'
            WHEN w.session_token = v.owner_token THEN 'ACCEPTED' ELSE 'STALE_TOKEN' END AS outcome
FROM w ASOF LEFT JOIN v ON w.lock_path = v.lock_path AND w.modify_index >= v.modify_index
"""
