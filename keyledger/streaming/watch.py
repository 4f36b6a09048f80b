"""Streams that watch leader keys: keys that change hands too often, and keys that stay vacant.

Each micro-batch is a batch job over its observations and what the job remembers
of earlier ones, so all keys are judged together and a key with very many
versions is split over tasks.  What is remembered lies in snapshot tables under
the output folder, read as they were before the micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyledger.operators.scan import KeyedScan
from keyledger.plans.leaders import flapping_windows
from keyledger.sources.snapshots import SnapshotTable
from keyledger.sources.tables import stream_table
from keyledger.streaming.runner import for_each_batch

VACANCY_SCHEMA = ("lock_path string, modify_index bigint, ts timestamp, session_token string, "
                  "alert_at timestamp")
FLAP_SCHEMA = ("lock_path string, window_start timestamp, window_end timestamp, n_acquired bigint, "
               "n_tokens bigint")
START = "struct<modify_index: bigint, ts: timestamp, seen: timestamp, lost: string>"
HOUR_US = 3_600_000_000


def _clock(spark: SparkSession, out: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{out}/clock", "at bigint", order="at")


def _advance(clock: SnapshotTable, batch: DataFrame, time: Column, number: int) -> tuple[int | None, int | None]:
    """The highest ``time`` in microseconds before this micro-batch and with it."""
    before = clock.read(before=number).agg(F.max("at")).first()[0]
    own = clock.add(batch.agg(F.max(F.unix_micros(time)).alias("at")), number).first()[0]
    return before, max((at for at in (before, own) if at is not None), default=None)


def _first_copies(rows: DataFrame, *more: str) -> DataFrame:
    """Of each key version, the row that was observed first."""
    first = F.min(F.struct("observed_at", "observer", "session_token", "ts", *more))
    return rows.groupBy("lock_path", "modify_index").agg(first.alias("_row")).select("lock_path", "modify_index", "_row.*")


def flapping_table(spark: SparkSession, out: str) -> SnapshotTable:
    """The windows found by :func:`start_leader_flapping`."""
    return SnapshotTable(spark, f"{out}/windows", FLAP_SCHEMA)


def start_leader_flapping(spark: SparkSession, source: str, out: str, checkpoint: str, delay: str, threshold: int,
                          max_files_per_trigger: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Tell, until stopped, in which hours a leader key was acquired at least ``threshold`` times.

    An hour is judged once the newest version is ``delay`` past its end; versions
    that come later than that are dropped.  A version is judged by the one before
    it in index order, so of the judged ones those that a version to come may
    follow are remembered, next to all that wait for their hour.
    """
    clock, windows = _clock(spark, out), flapping_table(spark, out)
    waiting = SnapshotTable(spark, f"{out}/waiting", "lock_path string, modify_index bigint, ts timestamp, "
                            "session_token string, judged boolean")

    def run(batch: DataFrame, number: int) -> None:
        before, watermark = _advance(clock, batch, F.col("ts") - F.expr(f"interval {delay}"), number)
        if watermark is None:
            return
        new = batch.drop("address").withColumn("judged", F.lit(False))
        if before is not None:
            new = new.filter(F.unix_micros("ts") >= before)
        # a remembered version has no time of arrival, which puts it before its other copies
        known = waiting.read(before=number)
        versions = _first_copies(new.unionByName(known, allowMissingColumns=True), "judged").persist(
            StorageLevel.MEMORY_AND_DISK)
        over = F.timestamp_micros(F.lit(watermark // HOUR_US * HOUR_US))
        try:
            rows = (KeyedScan(versions, "lock_path", "modify_index").prev("session_token", "_before")
                    .next("ts", "_after").result())
            token = F.col("session_token")
            acquired = ~F.col("judged") & (F.col("ts") < over) & token.isNotNull() & ~token.eqNullSafe(F.col("_before"))
            windows.add(flapping_windows(rows.filter(acquired).withColumn("event", F.lit("ACQUIRED")), threshold), number)
            needed = (F.col("ts") >= over) | F.col("_after").isNull() | (F.col("_after") >= over)
            waiting.replace(rows.filter(needed).withColumn("judged", F.col("ts") < over), number)
        finally:
            versions.unpersist()

    return for_each_batch(stream_table(spark, source, "leader_watch", max_files_per_trigger), run, checkpoint,
                          available_now=available_now)


def vacancy_table(spark: SparkSession, out: str) -> SnapshotTable:
    """The alerts of :func:`start_vacancy_alerts`."""
    return SnapshotTable(spark, f"{out}/alerts", VACANCY_SCHEMA, order="modify_index")


def start_vacancy_alerts(spark: SparkSession, source: str, out: str, checkpoint: str, limit_s: float,
                         max_files_per_trigger: int | None = None, available_now: bool = False,
                         told: Callable[[DataFrame], object] | None = None) -> StreamingQuery:
    """Add an alert to a table whenever a leader key has been vacant for ``limit_s`` seconds.

    Runs until the returned query is stopped and goes on from there when started
    again with the same folders.  Observations are taken in the order they were
    made; the newest one is the clock, so an alert comes while its key is still
    vacant.  ``told`` gets the alerts of each micro-batch, once more if it has to
    be repeated.
    """
    limit_us = round(limit_s * 1_000_000)
    clock, alerts = _clock(spark, out), vacancy_table(spark, out)
    held = SnapshotTable(spark, f"{out}/held", f"lock_path string, modify_index bigint, session_token string, start {START}",
                         ["lock_path"], "modify_index")

    def run(batch: DataFrame, number: int) -> None:
        before, now = _advance(clock, batch, F.col("observed_at"), number)
        if now is None:
            return
        new = _first_copies(batch).persist(StorageLevel.MEMORY_AND_DISK)
        known = held.read(before=number).withColumn("_known", F.lit(True))
        both = new.withColumn("_known", F.lit(False)).unionByName(known, allowMissingColumns=True)
        index, token, start = F.col("modify_index"), F.col("session_token"), F.col("start")
        try:
            # a remembered row has no time of arrival, which puts it before all others
            scan = KeyedScan(both, "lock_path", ["observed_at", "modify_index", "observer"], bound=new)
            scan.running(index, "_highest", "max", inclusive=False)
            scan = scan.derive(scan.df.filter(F.col("_highest").isNull() | (index > F.col("_highest")))).prev(
                "session_token", "_lost")
            lost = F.struct(index, "ts", F.col("observed_at").alias("seen"), F.col("_lost").alias("lost")).cast(START)
            scan = scan.derive(scan.df.withColumn("start", F.when(token.isNull() & F.col("_lost").isNotNull(), lost)
                                                  .otherwise(start)))
            rows = scan.carry(F.when(token.isNotNull(), F.col("observed_at")), "_end", inclusive=False, reverse=True).result()
            due = F.unix_micros("start.seen") + limit_us
            told_before = F.col("_known") & (due < F.lit(before)) if before is not None else F.lit(False)
            overdue = start.isNotNull() & (F.coalesce(F.unix_micros("_end"), F.lit(now)) > due) & ~told_before
            written = alerts.add(rows.filter(overdue).select(
                "lock_path", "start.modify_index", "start.ts", F.col("start.lost").alias("session_token"),
                F.timestamp_micros(due).alias("alert_at")), number)
            if told:
                told(written)
            last = rows.groupBy("lock_path").agg(
                F.max_by(F.struct(index, token), index).alias("_row"),
                F.max_by(start, F.when(start.isNotNull() & F.col("_end").isNull(), index)).alias("start"),
                F.bool_and("_known").alias("_same"))
            held.add(last.filter(~F.col("_same")).select("lock_path", "_row.*", "start"), number)
        finally:
            new.unpersist()

    return for_each_batch(stream_table(spark, source, "leader_watch", max_files_per_trigger), run, checkpoint,
                          available_now=available_now)
