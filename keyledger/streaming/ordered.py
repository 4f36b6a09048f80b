"""Stream jobs that take rows in order of arrival and judge them by the row before.

Each micro-batch is a batch job of its own.  First copies of versions that no
earlier batch had are added to a table; a key's rows among them are then scanned
together with one row carried over from before: its highest version so far and
what the rule needs to know of it.  Rows below the highest version are late.  The
others are in version order, so the rules of the batch jobs apply to them as
they are, and a key with very many rows is split over tasks like there.

What a job remembers lies in snapshot tables under its output folder.  They are
read as they were before the micro-batch, so repeating one after a failure gives
the same rows again, once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyledger.operators.ownership import owner_changes, ownership_transitions
from keyledger.operators.retention import retain_last_n
from keyledger.operators.scan import KeyedScan
from keyledger.operators.sequences import NEXT, SET, assign_sequence, sequence_state, stale_writes
from keyledger.operators.state import DELETE, PUT, change_feed
from keyledger.plans.ingest import counter_call_reason
from keyledger.sources.snapshots import SnapshotTable
from keyledger.sources.tables import SCHEMAS, stream_table
from keyledger.streaming.runner import for_each_batch

INDEX = "modify_index"
CARRIED = "_carried"


@dataclass(frozen=True)
class OrderedJob:
    """A rule over the versions of each key.

    ``events`` and ``last`` get a key's carried row and its new versions that are
    not late, and as a second frame all new versions, to find out how large keys
    are.  ``last`` returns the row to carry on, in the columns of the table.
    """

    table: str
    key: str
    arrival: tuple[str, ...]
    schema: str
    events: Callable[[DataFrame, DataFrame], DataFrame]
    last: Callable[[DataFrame, DataFrame], DataFrame]
    late: Callable[[DataFrame], DataFrame] = field(default=lambda rows: rows)
    valid: Callable[[DataFrame], DataFrame] = field(default=lambda rows: rows)

    @property
    def rows_schema(self) -> str:
        """The log's columns, those of the arrival order first."""
        columns = dict(c.split() for c in SCHEMAS[self.table].split(", "))
        return ", ".join(f"{c} {columns[c]}" for c in dict.fromkeys([self.key, INDEX, *self.arrival, *columns]))


def _last_by_index(*columns: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Carry the highest version with the given columns."""
    def last(rows: DataFrame, new: DataFrame) -> DataFrame:
        key = rows.columns[0]
        newest = rows.groupBy(key).agg(F.max_by(F.struct(INDEX, *columns), INDEX).alias("_row"))
        return newest.select(key, "_row.*")
    return last


def _last_leader(rows: DataFrame, new: DataFrame) -> DataFrame:
    """Carry the highest version, but with the holder that was reported last."""
    held = F.max_by(F.struct("session_token", "address"), F.when(F.col("session_token").isNotNull(), F.col(INDEX)))
    return (rows.groupBy("lock_path").agg(F.max(INDEX).alias(INDEX), held.alias("_held"))
            .select("lock_path", INDEX, "_held.session_token", "_held.address"))


def _counter_value(rows: DataFrame, new: DataFrame) -> DataFrame:
    """Carry the counter as a call that sets it to its next number."""
    return sequence_state(rows, "job_id", INDEX, bound=new).select(
        "job_id", F.col("last_order").alias(INDEX), F.lit(SET).alias("op"), F.col("next_value").alias("arg"))


OBSERVED = ("observed_at", INDEX, "observer")
INGESTED = ("ingest_ts", INDEX)

LEADER_CHANGES = OrderedJob(
    "leader_watch", "lock_path", OBSERVED,
    "lock_path string, modify_index bigint, ts timestamp, session_token string, address string, late boolean",
    events=lambda rows, new: owner_changes(rows, "lock_path", INDEX, bound=new), last=_last_leader)
LEADERSHIP_TRANSITIONS = OrderedJob(
    "leader_watch", "lock_path", OBSERVED,
    "lock_path string, modify_index bigint, ts timestamp, session_token string, event string, late boolean",
    events=lambda rows, new: ownership_transitions(rows, "lock_path", INDEX, bound=new), last=_last_by_index("session_token"))
CHECKPOINT_NUMBERING = OrderedJob(
    "counter_calls", "job_id", INGESTED,
    "job_id string, modify_index bigint, ts timestamp, issued bigint, late boolean",
    events=lambda rows, new: assign_sequence(rows, "job_id", INDEX, bound=new), last=_counter_value,
    late=lambda rows: rows.filter(F.col("op") == NEXT), valid=lambda rows: rows.filter(counter_call_reason().isNull()))
LOST_COUNTER_UPDATES = OrderedJob(
    "counter_commits", "job_id", ("ts", INDEX),
    "job_id string, modify_index bigint, read_index bigint, expected_read_index bigint, late boolean",
    events=lambda rows, new: stale_writes(rows, "job_id", INDEX, "read_index", bound=new), last=_last_by_index())
JOB_GRAPH_FEED = OrderedJob(
    "jobgraph_log", "job_id", INGESTED,
    "job_id string, modify_index bigint, ts timestamp, event string, existed_before boolean, late boolean",
    events=lambda rows, new: change_feed(rows, "job_id", INDEX, bound=new), last=_last_by_index("op"),
    late=lambda rows: rows.withColumn("event", F.when(F.col("op") == PUT, "ADDED").otherwise("REMOVED")),
    valid=lambda rows: rows.filter(F.col("op").isin(PUT, DELETE)))


def events_table(spark: SparkSession, job: OrderedJob, out: str) -> SnapshotTable:
    """The table of a job's events."""
    return SnapshotTable(spark, f"{out}/events", job.schema, order=INDEX)


def _new_versions(rows: DataFrame, versions: SnapshotTable, key: str, index: str, number: int) -> DataFrame | None:
    """The first row of each version that no earlier micro-batch had, added to ``versions``."""
    low, high = rows.agg(F.min(index), F.max(index)).first()
    if low is None:
        return None
    others = [c for c in versions.columns if c not in (key, index)]
    first = rows.groupBy(key, index).agg(F.min(F.struct(*others)).alias("_row")).select(key, index, "_row.*")
    known = versions.read(before=number).filter(F.col(index).between(low, high)).select(key, index)
    return versions.add(first.join(known, [key, index], "left_anti"), number)


def _carried_rows(table: SnapshotTable, new: DataFrame, key: str, number: int) -> DataFrame:
    """``new`` with the rows carried over for its keys, which are marked."""
    before = table.read(before=number).join(new.select(key).distinct(), key, "left_semi").withColumn(CARRIED, F.lit(True))
    return new.withColumn(CARRIED, F.lit(False)).unionByName(before, allowMissingColumns=True)


def start_ordered(spark: SparkSession, job: OrderedJob, source: str, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = False,
                  told: Callable[[DataFrame], object] | None = None) -> StreamingQuery:
    """Run ``job`` over the files that land in ``source`` until the returned query is stopped.

    Started again with the same folders it goes on where it stopped.  With
    ``available_now`` it ends once it has read what is there.  ``told`` gets the
    events of each micro-batch, once more if it has to be repeated.
    """
    versions = SnapshotTable(spark, f"{out}/versions", job.rows_schema, order=INDEX)
    carried = SnapshotTable(spark, f"{out}/carried", job.rows_schema, [job.key], INDEX)
    events = events_table(spark, job, out)
    names = versions.columns

    def run(batch: DataFrame, number: int) -> None:
        new = _new_versions(job.valid(batch).select(*names), versions, job.key, INDEX, number)
        if new is None:
            return
        both = _carried_rows(carried, new, job.key, number)
        # a carried row has no time of arrival, which puts it before all others
        scan = KeyedScan(both, job.key, job.arrival, bound=new).running(F.col(INDEX), "_highest", "max", inclusive=False)
        judged = scan.result().withColumn("late", F.coalesce(F.col(INDEX) < F.col("_highest"), F.lit(False))).drop("_highest")
        on_time = judged.filter(~F.col("late"))
        found = job.events(on_time, new).filter(~F.col(CARRIED)).unionByName(
            job.late(judged.filter("late")), allowMissingColumns=True)
        state = job.last(on_time.select(*names), new)
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in new.schema if f.name not in state.columns]
        written = events.add(found.select(*[c if c in found.columns else F.lit(None).alias(c) for c in events.columns]),
                             number)
        if told:
            told(written)
        carried.add(state.select("*", *missing), number)

    rows = stream_table(spark, source, job.table, max_files_per_trigger)
    return for_each_batch(rows, run, checkpoint, available_now=available_now)


RETENTION_SCHEMA = "job_id string, checkpoint_id bigint, event string, cause_index bigint"


def retention_table(spark: SparkSession, out: str) -> SnapshotTable:
    """The events of :func:`start_retention`."""
    return SnapshotTable(spark, f"{out}/events", RETENTION_SCHEMA, order="checkpoint_id")


def start_retention(spark: SparkSession, n: int, source: str, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Tell, until stopped, which checkpoints are retained and expire when the newest ``n`` of each job are kept.

    The places of a job are filled like steps: a checkpoint that arrives takes
    the first place if it is newer than all before it, and the older of the two
    goes on to the second place, and so on.  What the last place turns away has
    expired.  So each place is a running maximum, and a job's checkpoints need not
    be handled one after the other.
    """
    if n < 1:
        raise ValueError(f"retention count n must be at least 1, got {n!r}")
    versions = SnapshotTable(spark, f"{out}/versions", "job_id string, checkpoint_id bigint, ingest_ts timestamp, "
                             "modify_index bigint", order="checkpoint_id")
    held = SnapshotTable(spark, f"{out}/held", "job_id string, rank int, checkpoint_id bigint", ["job_id", "rank"],
                         "checkpoint_id")  # the checkpoint in a place only ever gets newer
    events = retention_table(spark, out)

    def run(batch: DataFrame, number: int) -> None:
        rows = batch.filter(F.col("pointer").isNotNull()).select(*versions.columns)
        new = _new_versions(rows, versions, "job_id", "checkpoint_id", number)
        if new is None:
            return
        both = _carried_rows(held, new, "job_id", number).drop("rank")
        scan = KeyedScan(both.withColumn("_moved", F.col("checkpoint_id")), "job_id",
                         ["ingest_ts", INDEX, "checkpoint_id"], bound=new)
        for _ in range(n):
            scan.running(F.col("_moved"), "_held", "max", inclusive=False)
            moved = F.when(F.col("_held").isNotNull() & F.col("_moved").isNotNull(), F.least("_moved", "_held"))
            scan = scan.derive(scan.df.withColumn("_moved", moved).drop("_held"))
        kept = F.col("_moved").isNull() | (F.col("_moved") != F.col("checkpoint_id"))
        found = F.array_compact(F.array(
            F.when(kept, F.struct(F.col("checkpoint_id").alias("id"), F.lit("RETAINED").alias("event"))),
            F.when(F.col("_moved").isNotNull(), F.struct(F.col("_moved").alias("id"), F.lit("EXPIRED").alias("event")))))
        told = scan.result().filter(~F.col(CARRIED)).select("job_id", F.explode(found).alias("_e"), INDEX)
        events.add(told.select("job_id", F.col("_e.id").alias("checkpoint_id"), "_e.event",
                               F.col(INDEX).alias("cause_index")), number)
        held.add(retain_last_n(both, "job_id", "checkpoint_id", n), number)

    rows = stream_table(spark, source, "checkpoint_log", max_files_per_trigger)
    return for_each_batch(rows, run, checkpoint, available_now=available_now)
