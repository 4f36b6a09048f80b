"""Sequence numbers: a per-key counter driven by NEXT, SET and RESET calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.operators.scan import KeyedScan, _names

NEXT = "NEXT"
SET = "SET"
RESET = "RESET"


def counter_values(ops: DataFrame, key: str | Sequence[str], order: str, op: str = "op",
                   arg: str = "arg", bound: DataFrame | None = None) -> DataFrame:
    """Every call with ``issued`` (NEXT calls only) and ``value_after`` the call.

    The counter starts at 0 per key.  NEXT issues the value and adds 1, SET v
    makes it v and RESET makes it 0.  Two running scans do the work: a count
    of NEXT calls so far, and the last SET or RESET at or before each row with
    the count at that point; a NEXT gets the base of that call plus the NEXT
    calls since.
    """
    key = _names(key)
    is_next = F.col(op) == NEXT
    scan = KeyedScan(ops, key, order, bound=bound).running(is_next.cast("long"), "_nexts")
    opener = (F.when(F.col(op) == SET, F.struct(F.col(arg).cast("long").alias("base"),
                                               F.col("_nexts").alias("seen")))
              .when(F.col(op) == RESET, F.struct(F.lit(0).cast("long").alias("base"),
                                                F.col("_nexts").alias("seen"))))
    scan.carry(opener, "_open")
    base = F.coalesce(F.col("_open.base"), F.lit(0).cast("long"))
    seen = F.coalesce(F.col("_open.seen"), F.lit(0).cast("long"))
    issued = F.when(is_next, base + F.col("_nexts") - seen - 1)
    return (scan.result()
            .withColumn("issued", issued)
            .withColumn("value_after", F.when(is_next, F.col("issued") + 1).otherwise(base))
            .drop("_nexts", "_open"))


def assign_sequence(ops: DataFrame, key: str | Sequence[str], order: str, op: str = "op",
                    arg: str = "arg", bound: DataFrame | None = None) -> DataFrame:
    """The NEXT calls with their gap-free ``issued`` number."""
    return counter_values(ops, key, order, op, arg, bound).filter(F.col(op) == NEXT).drop("value_after")


def sequence_state(ops: DataFrame, key: str | Sequence[str], order: str, op: str = "op",
                   arg: str = "arg", bound: DataFrame | None = None) -> DataFrame:
    """Per key, ``next_value`` (the number the counter would issue next) and the last ``order``."""
    key = _names(key)
    values = counter_values(ops, key, order, op, arg, bound)
    return (values.groupBy(*key)
            .agg(F.max_by(F.col("value_after"), F.col(order)).alias("next_value"),
                 F.max_by(F.col(op), F.col(order)).alias("last_op"),
                 F.max(order).alias("last_order")))


def stale_writes(commits: DataFrame, key: str | Sequence[str], order: str, read_order: str,
                 expected: str = "expected_read_index", bound: DataFrame | None = None) -> DataFrame:
    """Commits whose read position is not the previous commit's position (0 for the first).

    These are lost updates: a compare-and-set on the read position would have
    refused them.
    """
    scan = KeyedScan(commits, key, order, bound=bound).prev(order, "_prev")
    return (scan.result()
            .withColumn(expected, F.coalesce(F.col("_prev"), F.lit(0).cast("long")))
            .filter(F.col(read_order) != F.col(expected))
            .drop("_prev"))
