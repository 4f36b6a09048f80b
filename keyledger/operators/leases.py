"""Leases from heartbeats: intervals, liveness, overlaps and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.functions.columns import MICROS_PER_DAY, MICROS_PER_SECOND, seconds_between, utc_param
from keyledger.operators.scan import KeyedScan, _names


def lease_sessions(beats: DataFrame, key: str | Sequence[str] = "session_id", ts: str = "ts",
                   ttl_s: str = "ttl_s", close: str | None = None,
                   first_of: Sequence[str] = (), tiebreak: Sequence[str] = (),
                   bound: DataFrame | None = None) -> DataFrame:
    """Group heartbeats into leases ``(lease_start, lease_end, n_beats, end_reason)``.

    Rows of a key go in ``ts`` order, a close after beats of the same ``ts``.
    ``ttl_s`` is each beat's time to live in seconds and applies to the gap
    after it.  A beat opens a lease when none is open; the lease continues
    while each beat comes at most the previous beat's ttl after it.  A close
    (rows where the boolean column ``close`` is true) within that ttl ends the
    lease at the close (``CLOSED``); otherwise the lease ends at its last beat
    plus ttl (``TIMEOUT``).  A close with no open lease is ignored.
    ``first_of`` columns are taken from each lease's first beat, and
    ``tiebreak`` columns order rows that are equal in ``ts``.
    """
    key = _names(key)
    is_close = F.col(close) if close else F.lit(False)
    rows = beats.withColumn("_close", is_close.cast("boolean"))
    order = [ts, "_close", *tiebreak]
    scan = KeyedScan(rows, key, order, bound=bound).prev([ts, "_close", ttl_s], ["_pts", "_pclose", "_pttl"])
    gap_ok = (F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_pts"))) <= \
        F.col("_pttl").cast("long") * MICROS_PER_SECOND
    cont = F.col("_pts").isNotNull() & ~F.col("_pclose") & gap_ok
    scan.df = scan.df.withColumn("_cont", F.coalesce(cont, F.lit(False)))
    starts = (~F.col("_close") & ~F.col("_cont")).cast("long")
    scan.running(starts, "_lease")
    rows = scan.result().filter(~F.col("_close") | F.col("_cont"))
    beat = ~F.col("_close")
    ordk = F.struct(*[F.col(c) for c in order])
    aggs = [
        F.min(F.when(beat, F.col(ts))).alias("lease_start"),
        F.count(F.when(beat, F.lit(1))).alias("n_beats"),
        F.max(F.when(F.col("_close"), F.col(ts))).alias("_close_ts"),
        F.max_by(F.when(beat, F.struct(F.col(ts).alias("t"), F.col(ttl_s).alias("ttl"))),
                 F.when(beat, ordk)).alias("_last"),
    ] + [F.min_by(F.when(beat, F.col(c)), F.when(beat, ordk)).alias(c) for c in first_of]
    leases = rows.groupBy(*key, "_lease").agg(*aggs)
    timeout_end = F.timestamp_micros(F.unix_micros(F.col("_last.t"))
                                     + F.col("_last.ttl").cast("long") * MICROS_PER_SECOND)
    return leases.select(
        *key, *first_of, "lease_start",
        F.coalesce(F.col("_close_ts"), timeout_end).alias("lease_end"),
        F.col("n_beats").cast("long").alias("n_beats"),
        F.when(F.col("_close_ts").isNotNull(), "CLOSED").otherwise("TIMEOUT").alias("end_reason"))


def live_leases(leases: DataFrame, at: str | Column, start: str = "lease_start",
                end: str = "lease_end", remaining: str = "remaining_s") -> DataFrame:
    """The leases alive at ``at`` (``start <= at < end``) with the seconds left."""
    at_col = utc_param(at)
    return (leases.filter((F.col(start) <= at_col) & (at_col < F.col(end)))
            .withColumn(remaining, seconds_between(at_col, F.col(end))))


def _bucket(col: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(col) / F.lit(width_us)).cast("long")


def overlapping_leases(leases: DataFrame, group: str = "node_id", ident: str = "session_id",
                       start: str = "lease_start", end: str = "lease_end",
                       bucket_seconds: int = 3600) -> DataFrame:
    """Pairs of leases of one ``group`` value with different ``ident`` whose intervals overlap.

    Intervals are half-open.  Of two overlapping leases, the one starting
    second starts inside the other, so each lease is listed under every time
    bucket its interval touches and joined, on ``(group, bucket)``, only to the
    leases whose start falls in that bucket; then ``a.start <= b.start < a.end``
    picks the overlaps.  The candidates are the real overlaps plus the leases
    starting near a bucket edge, not all pairs of a group.  Pairs are reported
    once, with ``session_a`` below ``session_b`` as text.
    """
    width = bucket_seconds * MICROS_PER_SECOND
    live = leases.filter(F.col(end) > F.col(start)).select(group, ident, start, end)
    covering = live.select(
        *[F.col(c).alias(f"{c}_a") for c in (group, ident, start, end)],
        F.explode(F.sequence(_bucket(F.col(start), width),
                             _bucket(F.timestamp_micros(F.unix_micros(F.col(end)) - 1), width))
                  ).alias("_b"))
    starting = live.select(*[F.col(c).alias(f"{c}_b") for c in (group, ident, start, end)],
                           _bucket(F.col(start), width).alias("_bb"))
    cond = [covering[f"{group}_a"] == starting[f"{group}_b"], covering["_b"] == starting["_bb"],
            covering[f"{ident}_a"] != starting[f"{ident}_b"],
            covering[f"{start}_a"] <= starting[f"{start}_b"],
            starting[f"{start}_b"] < covering[f"{end}_a"]]
    pairs = covering.join(starting, cond, "inner")
    same_start = F.col(f"{start}_a") == F.col(f"{start}_b")
    pairs = pairs.filter(~same_start | (F.col(f"{ident}_a") < F.col(f"{ident}_b")))
    a_first = F.col(f"{ident}_a") < F.col(f"{ident}_b")

    def pick(col_a: str, col_b: str) -> tuple:
        return (F.when(a_first, F.col(col_a)).otherwise(F.col(col_b)),
                F.when(a_first, F.col(col_b)).otherwise(F.col(col_a)))

    sa, sb = pick(f"{ident}_a", f"{ident}_b")
    la, lb = pick(f"{start}_a", f"{start}_b")
    return pairs.select(
        F.col(f"{group}_a").alias(group), sa.alias("session_a"), la.alias("lease_start_a"),
        sb.alias("session_b"), lb.alias("lease_start_b"),
        F.col(f"{start}_b").alias("overlap_start"),
        F.least(F.col(f"{end}_a"), F.col(f"{end}_b")).alias("overlap_end"))


def daily_coverage(leases: DataFrame, group: str = "node_id", start: str = "lease_start",
                   end: str = "lease_end", tiebreak: Sequence[str] = ("session_id",)) -> DataFrame:
    """Per ``group`` and UTC day, the seconds covered by the union of its lease intervals.

    Each lease is cut into its days.  Within a day, rows sorted by start add
    the part of their interval beyond the furthest end seen so far, which sums
    to the length of the union without building it.
    """
    day_us = F.lit(MICROS_PER_DAY)
    s_us, e_us = F.unix_micros(F.col(start)), F.unix_micros(F.col(end))
    pieces = (leases.filter(F.col(end) > F.col(start))
              .withColumn("_d", F.explode(F.sequence(F.floor(s_us / day_us).cast("long"),
                                                     F.floor((e_us - 1) / day_us).cast("long"))))
              .withColumn("_cs", F.greatest(s_us, F.col("_d") * day_us))
              .withColumn("_ce", F.least(e_us, (F.col("_d") + 1) * day_us))
              .filter(F.col("_ce") > F.col("_cs")))
    scan = KeyedScan(pieces, [group, "_d"], ["_cs", "_ce", *tiebreak]) \
        .running(F.col("_ce"), "_reach", how="max", inclusive=False)
    add = F.greatest(F.lit(0).cast("long"),
                     F.col("_ce") - F.greatest(F.col("_cs"), F.coalesce(F.col("_reach"), F.col("_cs"))))
    per_day = (scan.result().groupBy(group, "_d")
               .agg((F.sum(add) / F.lit(float(MICROS_PER_SECOND))).alias("covered_s"),
                    F.count(F.lit(1)).alias("n_leases")))
    return per_day.select(
        group, F.date_from_unix_date(F.col("_d").cast("int")).alias("day"), "covered_s",
        (F.col("covered_s") / F.lit(86_400.0)).alias("coverage"), "n_leases")

