"""Packing of tokenized documents into training windows of several lengths.

Documents go to the tier of the shortest window that holds them; what is
longer than the longest window first fills whole ones.  Each document opens a
window of its tier, and the gap behind it is filled with documents of shorter
tiers, the longest that fit first.  A last document is cut to close the gap,
and its rest returns to the tier of its new length.  Windows are then dealt to
training steps, so that every step has the same number of tokens and its share
of each window length.

Every task packs the documents it reads, in rounds of bounded size, so nothing
is shuffled.  Only the last window of a task can stay partly empty.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.tokens import tokenizer_file, word_ids
from keyledger.llm.words import rows
from keyledger.session import ship_package

TIERS = (256, 512, 1024, 2048, 4096)
ROUND_TOKENS = 1 << 20
STEP_TOKENS = 1 << 16
_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
           "window long, step long")


class Piece(NamedTuple):
    """``length`` tokens of document ``doc``, from ``start`` on."""

    doc: int
    start: int
    length: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return Piece(self.doc, self.start, n), Piece(self.doc, self.start + n, self.length - n)


class Shelves:
    """Pieces that wait for a window, by tier."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers, self.waiting = tiers, {t: [] for t in tiers}

    def put(self, piece: Piece) -> None:
        if piece.length:
            self.waiting[next(t for t in self.tiers if piece.length <= t)].append(piece)

    def take(self, room: int) -> Piece | None:
        """A piece of the longest tier that surely fits ``room``, else of the shortest that has any."""
        fit = [t for t in reversed(self.tiers) if t <= room and self.waiting[t]]
        tier = next(iter(fit or [t for t in self.tiers if self.waiting[t]]), None)
        return self.waiting[tier].pop() if tier else None


def fill_windows(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows, each with a tier's length, and the pieces of the one that could not be filled."""
    shelves, windows = Shelves(tiers), []
    for piece in pieces:
        while piece.length > tiers[-1]:
            whole, piece = piece.cut(tiers[-1])
            windows.append([whole])
        shelves.put(piece)
    for tier in reversed(tiers):
        while shelves.waiting[tier]:
            window, room = [], tier
            while room:
                piece = shelves.waiting[tier].pop() if not window else shelves.take(room)
                if piece is None:
                    return windows, window
                piece, rest = piece.cut(min(room, piece.length))
                shelves.put(rest)
                window.append(piece)
                room -= piece.length
            windows.append(window)
    return windows, []


def last_windows(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Windows for what is left at the end: full ones from the longest down, then one with padding."""
    windows, left = [], sum(p.length for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = next((t for t in reversed(tiers) if t <= left), left)
        left -= room
        windows.append([])
        while room:
            piece, rest = (p := pieces.pop()).cut(min(room, p.length))
            if rest.length:
                pieces.append(rest)
            windows[-1].append(piece)
            room -= piece.length
    return windows


def deal_steps(lengths: list[int], step_tokens: int) -> list[int]:
    """A step for every window: the longest windows first, always to the step with the fewest tokens."""
    steps = [(0, i) for i in range(max(1, -(-sum(lengths) // step_tokens)))]
    out = [0] * len(lengths)
    for at in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        tokens, step = steps[0]
        out[at] = step
        heapq.heapreplace(steps, (tokens + lengths[at], step))
    return out


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Pieces of all documents with their place in a window.

    ``tokenizer`` is the JSON content of a tokenizer that drops white space;
    ``end_id`` follows every document, also an empty or null one.  Returns
    ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset``, ``window`` (the length to pad to) and
    ``step``.  Rows that repeat an id are packed as documents of their own.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(shared.value).encode
        first = TaskContext.get().partitionId() << 32
        sequence = step = first
        open_docs: dict[int, tuple[int, bytes]] = {}
        pieces: list[Piece] = []

        def placed(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence, step
            out: list[tuple] = []
            steps = deal_steps([sum(p.length for p in w) for w in windows], STEP_TOKENS)
            for window, own in zip(windows, steps):
                offset, used = 0, sum(p.length for p in window)
                size = used if used in tiers else tiers[-1]
                for p in window:
                    doc, ids = open_docs[p.doc]
                    crc = zlib.crc32(memoryview(ids)[4 * p.start:4 * (p.start + p.length)])
                    out.append((doc, p.start, p.length, crc, len(ids) // 4, sequence, offset, size, step + own))
                    offset += p.length
                sequence += 1
            step += max(steps, default=-1) + 1
            names = [c.split()[0] for c in _SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] or
                                              [pa.array([], pa.int64())] * len(names), names)

        tokens = number = 0
        for batch in batches:
            for doc, text in rows(batch):
                ids = encode(text, end_id)
                open_docs[number] = doc, ids
                pieces.append(Piece(number, 0, len(ids) // 4))
                number += 1
                tokens += len(ids) // 4
                if tokens >= ROUND_TOKENS:
                    windows, pieces = fill_windows(pieces, tiers)
                    yield placed(windows)
                    open_docs = {p.doc: open_docs[p.doc] for p in pieces}
                    tokens = sum(p.length for p in pieces)
        windows, pieces = fill_windows(pieces, tiers)
        yield placed(windows + last_windows(pieces, tiers))
        word_ids.cache_clear()  # workers live on and need the memory for other stages

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
            .mapInArrow(pack, _SCHEMA))


def documents_packed(spark: SparkSession, base: str) -> DataFrame:
    """All texts of the table ``documents`` packed into windows of up to 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_file("word_bpe_49k.json"), 2)
