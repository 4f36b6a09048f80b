"""Ownership history of leader keys from a log of observed owners.

The input has one row per version of a key, in ``order``; a null token means
the key was vacant.  These operators analyse who held what; they elect no one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.functions.columns import seconds_between
from keyledger.operators.scan import KeyedScan, _names

UNKNOWN = "unknown"


def owner_changes(log: DataFrame, key: str | Sequence[str], order: str,
                  token: str = "session_token", address: str = "address",
                  bound: DataFrame | None = None) -> DataFrame:
    """Keep a version only when its ``(address, token)`` differs from the last one kept.

    Vacant versions are skipped first, so A, vacant, A gives one row.  A null
    address counts as ``unknown``.
    """
    held = log.filter(F.col(token).isNotNull()).withColumn(
        address, F.coalesce(F.col(address), F.lit(UNKNOWN)))
    scan = KeyedScan(held, key, order, bound=bound).prev([address, token], ["_pa", "_pt"])
    same = F.col("_pa").eqNullSafe(F.col(address)) & F.col("_pt").eqNullSafe(F.col(token))
    return (scan.result().filter(F.col("_pt").isNull() | ~same).drop("_pa", "_pt"))


def ownership_transitions(log: DataFrame, key: str | Sequence[str], order: str,
                          token: str = "session_token", event: str = "event",
                          bound: DataFrame | None = None) -> DataFrame:
    """``REVOKED`` for the old token and ``ACQUIRED`` for the new one at every token change.

    The vacant side of a change gives no row, and the key is vacant before its
    first version.  An address change alone gives nothing.
    """
    scan = KeyedScan(log, key, order, bound=bound).prev(token, "_pt")
    changed = ~F.col("_pt").eqNullSafe(F.col(token))
    events = F.array_compact(F.array(
        F.when(F.col("_pt").isNotNull(), F.struct(F.col("_pt").alias("t"), F.lit("REVOKED").alias("e"))),
        F.when(F.col(token).isNotNull(), F.struct(F.col(token).alias("t"), F.lit("ACQUIRED").alias("e")))))
    rows = scan.result().filter(changed).withColumn("_ev", F.explode(events))
    return (rows.withColumn(token, F.col("_ev.t")).withColumn(event, F.col("_ev.e"))
            .drop("_ev", "_pt"))


def tenure_rows(log: DataFrame, key: str | Sequence[str], order: str, ts: str = "ts",
                token: str = "session_token", bound: DataFrame | None = None) -> DataFrame:
    """Every version with ``term``, the tenure it belongs to (null for vacant versions).

    A tenure is a maximal run of consecutive versions with one non-null token;
    terms count from 1 per key.  ``_next_order`` and ``_next_ts`` are the next
    version's, which end a tenure when taken from its last version, and
    ``_next_held`` is the next held version's ``(t, token)``, which starts the
    following tenure.
    """
    scan = (KeyedScan(log, key, order, bound=bound)
            .prev(token, "_pt")
            .next([order, ts], ["_next_order", "_next_ts"]))
    held_here = F.when(F.col(token).isNotNull(),
                       F.struct(F.col(ts).alias("t"), F.col(token).alias("token")))
    scan.carry(held_here, "_next_held", inclusive=False, reverse=True)
    starts = (~F.col("_pt").eqNullSafe(F.col(token)) & F.col(token).isNotNull()).cast("long")
    scan.running(starts, "_term")
    return (scan.result()
            .withColumn("term", F.when(F.col(token).isNotNull(), F.col("_term")))
            .drop("_pt", "_term"))


def ownership_intervals(log: DataFrame, key: str | Sequence[str], order: str, ts: str = "ts",
                        token: str = "session_token", bound: DataFrame | None = None) -> DataFrame:
    """One row per tenure: ``(token, term, from_index, from_ts, to_index, to_ts)``.

    A tenure ends at the first later version whose token differs, vacant
    included; ``to_index`` and ``to_ts`` are null while the key is still held.
    ``next_from_ts`` and ``next_token`` are the start and token of the key's
    next tenure, null for the last one.
    """
    return tenures_from_rows(tenure_rows(log, key, order, ts, token, bound), key, order, ts, token)


def tenures_from_rows(rows: DataFrame, key: str | Sequence[str], order: str, ts: str = "ts",
                      token: str = "session_token") -> DataFrame:
    """Tenures from the output of :func:`tenure_rows` (one aggregate, no further scan)."""
    key = _names(key)
    rows = rows.filter(F.col("term").isNotNull())
    o = F.col(order)
    return (rows.groupBy(*key, "term")
            .agg(F.min(token).alias(token),
                 F.min(o).alias("from_index"),
                 F.min_by(F.col(ts), o).alias("from_ts"),
                 F.max_by(F.struct(F.col("_next_order").alias("i"), F.col("_next_ts").alias("t"),
                                   F.col("_next_held").alias("h")), o).alias("_end"))
            .select(*key, token, F.col("term").cast("long").alias("term"), "from_index", "from_ts",
                    F.col("_end.i").alias("to_index"), F.col("_end.t").alias("to_ts"),
                    F.col("_end.h.t").alias("next_from_ts"), F.col("_end.h.token").alias("next_token")))


def current_owner(log: DataFrame, key: str | Sequence[str], order: str,
                  token: str = "session_token", address: str = "address") -> DataFrame:
    """Per key, the last held version and ``is_held``, false when the last version is vacant.

    Keys never held are omitted.  One aggregate pass picks both the last held
    version and the last version overall.
    """
    key = _names(key)
    held = F.col(token).isNotNull()
    last_held = F.max_by(
        F.struct(F.col(token).alias("t"), F.coalesce(F.col(address), F.lit(UNKNOWN)).alias("a"),
                 F.col(order).alias("i")),
        F.when(held, F.col(order)))
    return (log.groupBy(*key)
            .agg(last_held.alias("_h"), F.max_by(held, F.col(order)).alias("is_held"))
            .filter(F.col("_h").isNotNull())
            .select(*key, F.col("_h.t").alias(token), F.col("_h.a").alias(address),
                    F.col("_h.i").alias(order), "is_held"))


def fence_writes(writes: DataFrame, log: DataFrame, key: str | Sequence[str], order: str,
                 token: str = "session_token", owner_token: str = "owner_token",
                 outcome: str = "outcome", bound: DataFrame | None = None) -> DataFrame:
    """Label each write by the owner at its position in ``order``.

    The owner is the log version with the highest ``order`` at or below the
    write's (on a tie the version comes first).  ``ACCEPTED`` means the write
    carries the owner's token, ``STALE_TOKEN`` another or a null token, and
    ``NO_OWNER`` that no version precedes it or the key is vacant.  This is an
    as-of join done as a union and a carried last value, so a key with many
    versions and writes stays spread over chunks.
    """
    key = _names(key)
    versions = log.select(*key, order, F.struct(F.col(token).alias("t")).alias("_own"),
                          F.lit(0).alias("_w"))
    marked = writes.withColumn("_w", F.lit(1))
    both = marked.unionByName(versions, allowMissingColumns=True)
    scan = KeyedScan(both, key, [order, "_w"], bound=bound).carry(F.col("_own"), "_owner")
    owner = F.col("_owner.t")
    label = (F.when(owner.isNull(), F.lit("NO_OWNER"))
             .when(F.col(token).eqNullSafe(owner), F.lit("ACCEPTED"))
             .otherwise(F.lit("STALE_TOKEN")))
    return (scan.result().filter(F.col("_w") == 1)
            .withColumn(owner_token, owner).withColumn(outcome, label)
            .drop("_w", "_own", "_owner"))


def vacancy_intervals(tenures: DataFrame, key: str | Sequence[str],
                      token: str = "session_token") -> DataFrame:
    """Periods without a holder: from a tenure's end to the next tenure's start.

    A handover where the next tenure starts at the end of the last gives no
    row; a final vacancy has null ``next_token``, ``vacant_to`` and duration.
    Takes the output of :func:`ownership_intervals`, which carries each
    tenure's successor, so no further scan is needed.
    """
    nf = F.col("next_from_ts")
    rows = tenures.filter(F.col("to_ts").isNotNull() & (nf.isNull() | (nf > F.col("to_ts"))))
    return rows.select(*_names(key), F.col(token).alias("previous_token"),
                       F.col("to_ts").alias("vacant_from"), F.col("next_token"),
                       nf.alias("vacant_to"), seconds_between(F.col("to_ts"), nf).alias("duration_s"))
