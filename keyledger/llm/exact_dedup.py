"""Exact duplicates with two passes over text hashes and a Bloom filter between them.

The first pass enters every text's hash into a filter with two bits per
position, *seen* and *seen again*.  Filters of different tasks merge: a
position that two tasks saw has been seen again.  A text that occurs twice has
all of its positions seen again, so in the second pass only texts for which
that holds can have a copy.  Those rows alone are shuffled to be grouped; all
others are known to be unique and pass straight through.

The filter grows with the number of rows up to ``max_filter_bytes``.  Beyond
that more unique rows take the shuffle as well; the result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.numbering import numbered
from keyledger.session import saved, ship_package

SEGMENT_BYTES = 4096
PROBES = 3
BITS_PER_ROW = 16


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_filter_bytes: int = 1 << 25) -> DataFrame:
    """For every row, the row that stays of those with an equal text.

    Texts are equal when they are identical after every run of white space
    (space, characters 9 to 13) is replaced by one space; a null text is
    empty.  The smallest id stays.  Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.  Rows that repeat an id with
    the same text are kept or dropped together; a null id stays only where its
    text has no other row with an id.
    """
    ship_package(docs.sparkSession)
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    hashes = saved(docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256")),
                   "text-hashes")
    marked = _mark_repeats(hashes, max_filter_bytes)
    maybe = marked.filter("repeats").drop("repeats")
    groups = maybe.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"),
                                              F.count(F.lit(1)).alias("group_size"))
    columns = ["doc_id", "keep_id", "group_size",
               F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    alone = marked.filter("not repeats").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return alone.select(*columns).union(maybe.join(groups, "text_sha256").select(*columns))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text: that with the smallest id, a null id being the greatest."""
    rows, row = numbered(docs)
    place = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    dropped = (exact_duplicates(rows.select(place.alias("place"), text_col), "place", text_col).filter("not kept")
               .select(F.col("doc_id.row").alias(row)))
    return rows.join(dropped, row, "left_anti").select(*docs.columns)


def _positions(column: pa.Array, bits: int) -> np.ndarray:
    """The filter positions of every hash: ``PROBES`` 64-bit parts of it, cut to the filter's size."""
    digits = b"".join(h[:16 * PROBES].encode() for h in column.to_pylist())
    parts = np.frombuffer(bytes.fromhex(digits.decode()), np.uint64).reshape(-1, PROBES)
    return parts & np.uint64(bits - 1)


def _mark_repeats(hashes: DataFrame, max_filter_bytes: int) -> DataFrame:
    """Add ``repeats``: false only for hashes that occur in one row."""
    bits = SEGMENT_BYTES * 8
    while bits < BITS_PER_ROW * hashes.count() and bits < max_filter_bytes * 8:
        bits *= 2

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, again = np.zeros(bits, bool), np.zeros(bits, bool)
        for batch in batches:
            at, count = np.unique(_positions(batch.column(0), bits), return_counts=True)
            again[at[seen[at] | (count > 1)]] = True
            seen[at] = True
        rows = [np.packbits(x).reshape(-1, SEGMENT_BYTES) for x in (seen, again)]
        used = np.flatnonzero(rows[0].any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int64())] + [pa.array([r[i].tobytes() for i in used], pa.binary()) for r in rows],
            ["segment", "seen", "again"])

    def merge(parts: pa.Table) -> pa.Table:
        seen, again = np.zeros(SEGMENT_BYTES, np.uint8), np.zeros(SEGMENT_BYTES, np.uint8)
        for s, a in zip(parts["seen"], parts["again"]):
            s, a = (np.frombuffer(x.as_buffer(), np.uint8) for x in (s, a))
            again |= a | (seen & s)
            seen |= s
        return pa.table({"segment": parts["segment"][:1], "again": pa.array([again.tobytes()], pa.binary())})

    merged = (hashes.select("text_sha256").mapInArrow(enter, "segment long, seen binary, again binary")
              .groupBy("segment").applyInArrow(merge, "segment long, again binary"))
    filled = np.zeros((bits // 8 // SEGMENT_BYTES, SEGMENT_BYTES), np.uint8)
    for segment, again in merged.collect():  # at most max_filter_bytes
        filled[segment] = np.frombuffer(again, np.uint8)
    again = hashes.sparkSession.sparkContext.broadcast(filled.reshape(-1))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _positions(batch.column("text_sha256"), bits)
            hit = (again.value[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8)) & 128
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hit.all(axis=1))],
                                             [*batch.schema.names, "repeats"])

    id_type = hashes.schema["doc_id"].dataType.simpleString()
    return hashes.mapInArrow(look_up, f"doc_id {id_type}, text_sha256 string, repeats boolean")


def documents_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicates among all texts of the table ``documents``."""
    return exact_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
