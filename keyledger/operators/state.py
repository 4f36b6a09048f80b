"""Keyed state from put/delete change logs: compaction, merge, feeds and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.operators.scan import KeyedScan, _names

PUT = "PUT"
DELETE = "DELETE"


def latest_state(log: DataFrame, key: str | Sequence[str], order: str, op: str = "op",
                 as_of: int | Column | None = None, keep_deletes: bool = False) -> DataFrame:
    """The last row of every key of a put/delete log.

    ``as_of`` keeps only rows with ``order`` at or below it.  Keys whose last
    row is a delete are dropped unless ``keep_deletes``, which keeps them as
    tombstones.  The last row is picked with one partial aggregate per key, so
    a key with many rows costs no more than its share of the scan.
    """
    key = _names(key)
    if as_of is not None:
        log = log.filter(F.col(order) <= as_of)
    rest = [c for c in log.columns if c not in key]
    last = (log.groupBy(*key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_last"))
            .select(*key, *[F.col(f"_last.{c}").alias(c) for c in rest]))
    if not keep_deletes:
        last = last.filter(F.col(op) != F.lit(DELETE))
    return last


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str | Sequence[str],
                  order: str, op: str = "op") -> DataFrame:
    """Merge a batch of changes into a snapshot that keeps deletes as tombstones.

    Per key the row with the higher ``order`` wins, so replaying a batch or
    merging a late one changes nothing, and deleting an absent key is no error.
    """
    merged = snapshot.unionByName(changes, allowMissingColumns=True)
    return latest_state(merged, key, order, op=op, keep_deletes=True)


def change_feed(log: DataFrame, key: str | Sequence[str], order: str, op: str = "op",
                event: str = "event", existed: str = "existed_before",
                bound: DataFrame | None = None) -> DataFrame:
    """One ``ADDED`` row per put and one ``REMOVED`` row per delete.

    ``existed_before`` tells overwrites from first writes and deletes of
    present keys from deletes of absent ones: it is true when the key's
    previous row is a put.  Rows with another op are not part of the feed.
    """
    log = log.filter(F.col(op).isin(PUT, DELETE))
    scan = KeyedScan(log, key, order, bound=bound).prev(op, "_prev_op")
    return (scan.result()
            .withColumn(event, F.when(F.col(op) == PUT, "ADDED").otherwise("REMOVED"))
            .withColumn(existed, F.coalesce(F.col("_prev_op") == PUT, F.lit(False)))
            .drop("_prev_op"))


def lookup_status(probes: DataFrame, state: DataFrame, key: str | Sequence[str],
                  status: str = "status", default: str = "PENDING",
                  allowed: Sequence[str] | None = None) -> DataFrame:
    """Every distinct probe key with its status, or ``default`` when it has none.

    With ``allowed``, a stored status outside that list fails the job.
    """
    key = _names(key)
    keys = probes.select(*key).distinct()
    found = state.select(*key, F.col(status).alias("_st"))
    value = F.coalesce(F.col("_st"), F.lit(default))
    if allowed is not None:
        bad = F.col("_st").isNotNull() & ~F.col("_st").isin(*allowed)
        value = F.when(bad, F.raise_error(F.concat(F.lit("unexpected status: "), F.col("_st")))) \
                 .otherwise(value)
    return keys.join(found, key, "left").select(*key, value.alias(status))


def resolve_payloads(refs: DataFrame, payloads: DataFrame, pointer: str = "pointer",
                     payload: str = "payload", carry: Sequence[str] = (),
                     outcome: str = "outcome", strict: bool = False) -> DataFrame:
    """Join references to stored payloads and label each one.

    ``outcome`` is ``OK`` for a stored, readable payload, ``UNREADABLE`` when
    the payload is null and ``MISSING`` when nothing is stored under the
    pointer (or the pointer is null).  ``carry`` names payload-table columns
    to bring along.  With ``strict`` the job fails on any other outcome than
    ``OK``.  Pointers must be unique in ``payloads``.
    """
    side = payloads.select(F.col(pointer).alias("_ptr"),
                           F.col(payload).isNotNull().alias("_readable"),
                           *[F.col(c).alias(f"_c_{c}") for c in carry])
    joined = refs.join(side, refs[pointer] == side["_ptr"], "left")
    label = (F.when(F.col("_ptr").isNull(), F.lit("MISSING"))
             .when(~F.col("_readable"), F.lit("UNREADABLE"))
             .otherwise(F.lit("OK")))
    if strict:  # a filter, since Spark leaves out columns that nobody reads
        joined = joined.filter(F.when(label != "OK", F.raise_error(
            F.concat(F.lit("unresolved pointer "), F.coalesce(F.col(pointer), F.lit("<null>")),
                     F.lit(": "), label)).cast("boolean")).otherwise(True))
    out = joined.withColumn(outcome, label)
    for c in carry:
        out = out.withColumn(c, F.col(f"_c_{c}")).drop(f"_c_{c}")
    return out.drop("_ptr", "_readable")


def orphan_payloads(payloads: DataFrame, refs: DataFrame, pointer: str = "pointer") -> DataFrame:
    """Stored payloads that no reference names: a clean-up list, deleting nothing.

    References are reduced to distinct non-null pointers before the anti join,
    so a pointer named many times costs one row.
    """
    named = refs.select(pointer).filter(F.col(pointer).isNotNull()).distinct()
    return payloads.join(named, pointer, "left_anti")
