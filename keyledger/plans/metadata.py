"""Checkpoint metadata: the state entries inside it, and how operators' state grows."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.plans.ingest import clean_checkpoint_rows
from keyledger.session import ship_package
from keyledger.sources.tables import read_table

ROWS_PER_FRAME = 50_000
VERSION = 1
HEADER = struct.Struct(">iqi")        # version, checkpoint id, number of operators
OPERATOR = struct.Struct(">16siii")   # id, parallelism, maximum parallelism, number of state entries
ENTRY = struct.Struct(">iq")          # subtask index, state size in bytes
ENTRY_SCHEMA = ("pointer string, checkpoint_id bigint, operator_id string, parallelism int, max_parallelism int, "
                "subtask int, state_bytes bigint")


def state_entries(metadata: bytes) -> list[tuple]:
    """The state entries of one record; ``ValueError`` if it is cut short, too long or of another version."""
    try:
        version, checkpoint_id, n_operators = HEADER.unpack_from(metadata)
        if version != VERSION or n_operators < 0:
            raise ValueError(f"version {version} with {n_operators} operators")
        at, entries = HEADER.size, []
        for _ in range(n_operators):
            operator, parallelism, most, n_entries = OPERATOR.unpack_from(metadata, at)
            at += OPERATOR.size
            end = at + n_entries * ENTRY.size
            if not at <= end <= len(metadata):
                raise ValueError(f"{n_entries} entries do not fit")
            entries += [(checkpoint_id, operator.hex(), parallelism, most, *entry)
                        for entry in ENTRY.iter_unpack(metadata[at:end])]
            at = end
    except struct.error as short:
        raise ValueError("cut short") from short
    if at != len(metadata):
        raise ValueError(f"{len(metadata) - at} bytes left over")
    return entries


def _decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in ENTRY_SCHEMA.split(", ")]
    rows: list[tuple] = []
    for frame in frames:
        for pointer, metadata in zip(frame["pointer"], frame["metadata"]):
            try:
                rows += [(pointer, *entry) for entry in state_entries(bytes(metadata))]
            except ValueError:
                continue
            if len(rows) >= ROWS_PER_FRAME:
                yield pd.DataFrame(rows, columns=names)
                rows = []
    yield pd.DataFrame(rows, columns=names)


def decode_checkpoint_metadata(spark: SparkSession, base: str) -> DataFrame:
    """One row per state entry of every checkpoint: its operator, subtask and size.

    Records that are null, cut short, too long or of another version cannot be
    trusted and give no rows.
    """
    ship_package(spark)
    records = read_table(spark, base, "checkpoint_metadata").filter(F.col("metadata").isNotNull())
    return records.mapInPandas(_decode, ENTRY_SCHEMA)


def operator_state_growth(spark: SparkSession, base: str) -> DataFrame:
    """Per operator of each job: its state in the first and the newest checkpoint, and its largest subtask's share."""
    return state_growth(decode_checkpoint_metadata(spark, base), clean_checkpoint_rows(spark, base))


def state_growth(entries: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """The rows of :func:`operator_state_growth`; ``checkpoints`` say whose an entry is, by its pointer."""
    sizes = (entries.groupBy("pointer", "operator_id")
             .agg(F.sum("state_bytes").alias("size"), F.max("state_bytes").alias("largest"))
             .join(checkpoints.select("pointer", "job_id", "checkpoint_id"), "pointer"))
    ends = sizes.groupBy("job_id", "operator_id").agg(
        F.count(F.lit(1)).alias("n_checkpoints"),
        F.min(F.struct("checkpoint_id", "size")).alias("_a"),
        F.max(F.struct("checkpoint_id", "size", "largest")).alias("_z"))
    first, last = F.col("_a.size"), F.col("_z.size")
    return ends.select(
        "job_id", "operator_id", "n_checkpoints", F.col("_a.checkpoint_id").alias("first_checkpoint_id"),
        F.col("_z.checkpoint_id").alias("last_checkpoint_id"), first.alias("first_bytes"), last.alias("last_bytes"),
        F.when(first != 0, last / first).alias("growth"), F.when(last != 0, F.col("_z.largest") / last).alias("max_share"))
