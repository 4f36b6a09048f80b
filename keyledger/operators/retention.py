"""Version retention: keep the newest n versions per key, and what that drops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyledger.operators.filters import maybe_among
from keyledger.operators.scan import KeyedScan, _names
from keyledger.operators.state import resolve_payloads


def _check_n(n: int) -> None:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"retention count n must be an integer of at least 1, got {n!r}")


def retain_last_n(df: DataFrame, key: str | Sequence[str], order: str, n: int,
                  rank: str = "rank") -> DataFrame:
    """The newest ``n`` versions of each key, with ``rank`` 1 for the newest.

    Versions compare as numbers.  The filter on a row number lets Spark trim
    each map task to ``n`` rows per key before the shuffle, so a key with
    many versions sends only ``n`` of them per task.
    """
    _check_n(n)
    key = _names(key)
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def mark_retained(df: DataFrame, key: str | Sequence[str], order: str, n: int,
                  flag: str = "retained") -> DataFrame:
    """Every version with a boolean ``flag`` telling whether it is among its key's newest ``n``."""
    key = _names(key)
    kept = retain_last_n(df.select(*key, order), key, order, n).select(
        *key, order, F.lit(True).alias(flag))
    return df.join(kept, [*key, order], "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def expired_versions(df: DataFrame, key: str | Sequence[str], order: str, n: int,
                     superseded: str = "superseded_by", bound: DataFrame | None = None) -> DataFrame:
    """Every version outside its key's newest ``n``, with the version ``n`` places later.

    The later version is the one whose arrival pushed it out of the retained
    list.  It is found by position: a self-join on ``(key, position)`` spreads
    a huge key evenly.
    """
    _check_n(n)
    key = _names(key)
    pos = KeyedScan(df, key, order, bound=bound).position("_pos").result()
    later = pos.select(*key, (F.col("_pos") - n).alias("_pos"), F.col(order).alias(superseded))
    return pos.join(later, [*key, "_pos"], "inner").drop("_pos")


def latest_version(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """The newest version of each key: the point a restart would restore from."""
    key = _names(key)
    rest = [c for c in df.columns if c not in key]
    return (df.groupBy(*key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_v"))
            .select(*key, *[F.col(f"_v.{c}").alias(c) for c in rest]))


def retention_summary(df: DataFrame, key: str | Sequence[str], order: str, n: int) -> DataFrame:
    """Per key: versions in total, retained and expired under a retention of ``n``."""
    _check_n(n)
    key = _names(key)
    totals = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_total"),
                                  F.max(order).alias("latest_version"))
    oldest = (retain_last_n(df.select(*key, order), key, order, n)
              .groupBy(*key).agg(F.min(order).alias("oldest_retained")))
    n_kept = F.least(F.lit(n).cast("long"), F.col("n_total"))
    return (totals.join(oldest, key, "left")
            .select(*key, "n_total", n_kept.alias("n_retained"),
                    (F.col("n_total") - n_kept).alias("n_expired"),
                    F.lit(n).alias("max_retained"), "latest_version", "oldest_retained"))


def recoverable_versions(retained: DataFrame, payloads: DataFrame, key: str | Sequence[str],
                         pointer: str = "pointer", payload: str = "payload") -> DataFrame:
    """Retained versions with their payloads, for the keys whose retained versions all resolve.

    One unreadable or missing payload rules out its own key only.  That is
    decided on pointers alone, in a window over at most ``n`` retained rows per
    key.  Payloads are fetched afterwards, and a filter on the retained pointers
    keeps all others out of the shuffle.
    """
    key = _names(key)
    pointers = retained.select(pointer)
    readable = maybe_among(payloads.select(pointer, F.col(payload).isNotNull().alias("_readable")), pointer, pointers)
    resolved = resolve_payloads(retained, readable.withColumn("_readable", F.when(F.col("_readable"), True)),
                                pointer, "_readable")
    chosen = (resolved.withColumn("_all_ok", F.bool_and(F.col("outcome") == "OK").over(Window.partitionBy(*key)))
              .filter(F.col("_all_ok")).drop("_all_ok", "outcome"))
    fetched = maybe_among(payloads.select(F.col(pointer), F.col(payload)), pointer, pointers)
    return chosen.join(fetched, pointer).select(*retained.columns, payload)


def purge_finished(df: DataFrame, state: DataFrame, key: str | Sequence[str],
                   status: str = "status", terminal: Sequence[str] = ("DONE",)) -> DataFrame:
    """Drop every row of the keys whose current status is terminal; keys with no status stay."""
    key = _names(key)
    finished = state.filter(F.col(status).isin(*terminal)).select(*key)
    return df.join(finished, key, "left_anti")
