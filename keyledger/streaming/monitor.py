"""Continuous watch over the store: alerts from several logs in one table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyledger.plans.ingest import owner_log
from keyledger.session import scratch_path
from keyledger.sources.snapshots import SnapshotTable
from keyledger.sources.tables import table_path
from keyledger.streaming.jobs import DEFAULT_VACANCY_LIMIT_S, start_fenced_writes
from keyledger.streaming.ordered import LOST_COUNTER_UPDATES, start_ordered
from keyledger.streaming.runner import stream_paths, wait
from keyledger.streaming.watch import start_vacancy_alerts

ALERT_SCHEMA = "kind string, subject string, modify_index bigint, ts timestamp, node string"
LOST_COMMITS = replace(LOST_COUNTER_UPDATES, schema=f"{LOST_COUNTER_UPDATES.schema}, ts timestamp, client string")


@dataclass(frozen=True)
class StoreMonitor:
    """A running monitor: one stream query for each log, and the table of their alerts."""

    queries: list[StreamingQuery]
    alerts: SnapshotTable

    def stop(self) -> None:
        """Stop watching; a monitor started with the same folders goes on from here."""
        for query in self.queries:
            query.stop()

    def wait(self) -> None:
        """Return once all queries have ended, and raise what made one fail."""
        for query in self.queries:
            wait(query)


def start_store_monitor(spark: SparkSession, writes: str, commits: str, observations: str, owners: str, out: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = False) -> StoreMonitor:
    """Add an alert to one table for every stale leader write, lost counter update and overdue vacancy.

    Takes the folders where guarded writes, counter commits and leader
    observations land, and the owner log.  The three watches share the table:
    each adds its alerts in changes of its own, and an alert's key keeps it from
    coming twice when a micro-batch is repeated after a failure.
    """
    alerts = SnapshotTable(spark, f"{out}/alerts", ALERT_SCHEMA, ["kind", "subject", "modify_index"], "ts")

    def tell(rows: DataFrame, kind: str, subject: str, node: Column) -> None:
        if not rows.isEmpty():
            alerts.add(rows.select(F.lit(kind).alias("kind"), F.col(subject).alias("subject"), "modify_index", "ts",
                                   node.alias("node")))

    def stale(rows: DataFrame) -> None:
        tell(rows.filter(F.col("outcome") == "STALE_TOKEN"), "STALE_WRITE", "lock_path", F.col("writer"))

    def lost(rows: DataFrame) -> None:
        tell(rows.filter(~F.col("late")), "LOST_UPDATE", "job_id", F.col("client"))

    def vacant(rows: DataFrame) -> None:
        tell(rows, "LEADER_VACANT", "lock_path", F.lit(None).cast("string"))

    return StoreMonitor([
        start_fenced_writes(spark, writes, owners, f"{out}/writes", f"{checkpoint}/writes", max_files_per_trigger,
                            available_now, stale),
        start_ordered(spark, LOST_COMMITS, commits, f"{out}/commits", f"{checkpoint}/commits", max_files_per_trigger,
                      available_now, lost),
        start_vacancy_alerts(spark, observations, f"{out}/leaders", f"{checkpoint}/leaders", DEFAULT_VACANCY_LIMIT_S,
                             max_files_per_trigger, available_now, vacant)], alerts)


def stream_store_monitor(spark: SparkSession, base: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """The alerts of :func:`start_store_monitor` for the logs that are there now."""
    out, checkpoint = stream_paths(spark, "stream_store_monitor", out, checkpoint)
    owners = scratch_path(spark, "owners")
    owner_log(spark, base).select("lock_path", "modify_index", "session_token").write.parquet(owners)
    monitor = start_store_monitor(spark, *(table_path(base, name) for name in (
        "fenced_writes", "counter_commits", "leader_watch")), owners, out, checkpoint, available_now=True)
    monitor.wait()
    return monitor.alerts.read()
