"""Declared schemas of the store's log tables and readers that apply them.

Every table is read with its declared schema rather than an inferred one, so
a file with a drifting type fails at read time instead of giving wrong rows.
Timestamps are instants (microseconds, UTC).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column names and types of each log table, as written by the store's exporter.
SCHEMAS: dict[str, str] = {
    "ha_nodes": "node_id string, host string, zone string, role string, rpc_port int, "
                "retired_at timestamp",
    "job_status_log": "job_id string, modify_index bigint, ts timestamp, op string, "
                      "status string, ingest_ts timestamp",
    "jobgraph_log": "job_id string, modify_index bigint, ts timestamp, op string, "
                    "pointer string, ingest_ts timestamp",
    "checkpoint_log": "job_id string, checkpoint_id bigint, modify_index bigint, ts timestamp, "
                      "pointer string, ingest_ts timestamp",
    "state_blobs": "pointer string, kind string, size_bytes bigint, written_at timestamp, "
                   "payload binary",
    "counter_calls": "job_id string, modify_index bigint, ts timestamp, op string, arg bigint, "
                     "client string, ingest_ts timestamp",
    "counter_commits": "job_id string, modify_index bigint, read_index bigint, value bigint, "
                       "client string, ts timestamp",
    "session_beats": "session_id string, node_id string, ts timestamp, kind string, ttl_s int, "
                     "ingest_ts timestamp",
    "leader_watch": "lock_path string, modify_index bigint, ts timestamp, observed_at timestamp, "
                    "observer string, session_token string, address string",
    "fenced_writes": "lock_path string, modify_index bigint, ts timestamp, session_token string, "
                     "writer string, action string, ingest_ts timestamp",
    "kv_listing": "path string, modify_index bigint, flags bigint, session string, "
                  "value_bytes int",
    "checkpoint_metadata": "pointer string, metadata binary",
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one log table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a log table as a stream of parquet files with its declared schema.

    ``path`` is a folder that receives new files, or a single file.  A single
    file is given to the file source as a one-file pattern, because the source
    watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path) and not any(ch in path for ch in "*?[{"):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
