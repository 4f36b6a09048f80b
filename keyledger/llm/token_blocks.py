"""Token ids on disk as patched frame-of-reference blocks.

A file set is a Parquet folder.  Each of its rows is a chunk of whole
documents in ascending id order: their ids and lengths, the packed blocks of
their token ids, and the byte at which each block starts.  A block holds up to
``BLOCK_IDS`` ids: their least value, a bit width that fits most of them after
that value is taken off, the packed low bits, and a list of exceptions for the
high bits that did not fit.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.llm.tokens import tokenizer_file, word_ids
from keyledger.llm.words import rows
from keyledger.session import scratch_path, ship_package

BLOCK_IDS = 1024
CHUNK_IDS = 1 << 18
FITTING = 0.95
_HEAD = struct.Struct("<IHBH")
_SCHEMA = ("shard long, chunk long, n_ids long, doc_ids array<long>, lengths array<long>, "
           "block_starts array<int>, blocks binary")


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most ``BLOCK_IDS`` ids (unsigned 32-bit)."""
    least = ids.min()
    rest = ids - least
    width = int(np.partition(rest, k := int(FITTING * (len(rest) - 1)))[k]).bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, int)
    bits = np.unpackbits(rest.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width:]
    return b"".join([_HEAD.pack(least, len(ids), width, len(over)), np.packbits(bits).tobytes(),
                     over.astype("<u2").tobytes(), (rest[over] >> np.uint32(width)).astype("<u4").tobytes()])


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``start`` of ``data``."""
    least, n, width, n_over = _HEAD.unpack_from(data, start)
    at = start + _HEAD.size
    size = -(-n * width // 8)
    bits = np.zeros((n, 32), np.uint8)
    bits[:, 32 - width:] = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width).reshape(n, width)
    ids = np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32)
    over = np.frombuffer(data, "<u2", n_over, at + size)
    ids[over] |= np.frombuffer(data, "<u4", n_over, at + size + 2 * n_over) << np.uint32(width)
    return ids + np.uint32(least)


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                    text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write all ids to the new folder ``path``.

    Documents are in ascending id order over all shards, null ids first; rows
    that repeat an id are documents of their own.  A null text is empty.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = word_ids(shared.value).encode, TaskContext.get().partitionId()
        docs_in: list = []
        texts: list[bytes] = []
        size = chunk = 0

        def done() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            blocks = [pack_block(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
            starts = np.cumsum([0, *map(len, blocks)])[:-1]
            row = (shard, chunk, len(ids), docs_in, [len(t) // 4 for t in texts], starts, b"".join(blocks))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.list_(pa.int32()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                              [c.split()[0] for c in _SCHEMA.split(", ")])

        for batch in batches:
            for doc, text in rows(batch):
                docs_in.append(doc)
                texts.append(encode(text, end_id))
                size += len(texts[-1]) // 4
                if size >= CHUNK_IDS:
                    yield done()
                    docs_in, texts, size, chunk = [], [], 0, chunk + 1
        if texts:
            yield done()

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, _SCHEMA).write.parquet(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a file set: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` is the number of ids of all documents before it.
    """
    ship_package(spark)
    files = spark.read.parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, chunk, doc_ids, lengths, starts, blocks in rows(batch):
                ids = np.concatenate([unpack_block(blocks, s) for s in starts]).astype("<u4")
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends, lengths)]
                columns = [[shard] * len(ends), [chunk] * len(ends), doc_ids, ends - lengths, lengths, crcs]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["shard", "chunk", "doc_id", "start", "n_tokens", "ids_crc32"])

    documents = files.select("shard", "chunk", "doc_ids", "lengths", "block_starts", "blocks").mapInArrow(
        unpack, "shard long, chunk long, doc_id long, start long, n_tokens long, ids_crc32 long")
    before = lambda *by: F.coalesce(F.sum("n_ids").over(
        Window.partitionBy(*by).orderBy("chunk" if by else "shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).select("shard", before().alias("_shard"))
    chunks = files.select("shard", "chunk", before("shard").alias("_chunk"))
    return (documents.join(chunks, ["shard", "chunk"]).join(shards, "shard")
            .select("doc_id", (F.col("start") + F.col("_chunk") + F.col("_shard")).alias("start"), "n_tokens", "ids_crc32"))


def documents_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of the table ``documents`` to a new file set and read it back."""
    path = scratch_path(spark, "token-ids")
    write_token_ids(spark.read.parquet(f"{base}/documents.parquet"), path, tokenizer_file("word_bpe_49k.json"), 1)
    return read_token_ids(spark, path)
