"""Packing of tokenized documents into few windows, planned on the histogram of their lengths.

Lengths are grouped into classes, and all patterns of a few classes that fill a
window are listed.  Non-negative least squares says how often to repeat each
pattern so that together they use up the histogram; the counts are rounded.
A class holds several lengths, so the last and shortest place of each pattern
stays open for the document that fits it exactly or nearly so.  These and all
documents left over go where they fit best, longest first, and open new windows
where none has room.

The plan works on counts of lengths, so its size depends on the window and not
on the corpus: it is made on Spark's driver and broadcast.  Which document takes
which place follows from its rank among the documents of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.llm.tokens import tokenizer_file, word_ids
from keyledger.llm.words import rows
from keyledger.session import saved, ship_package

WINDOW = 4096
CLASSES = 64
PARTS = 3
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"
_PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
_RANK_BITS = 48


def patterns(total: int, parts: int, most: int | None = None) -> Iterator[tuple[int, ...]]:
    """All ways to write ``total`` as a falling sum of at most ``parts`` numbers."""
    if total == 0:
        yield ()
    elif parts:
        for first in range(min(total, most or total), 0, -1):
            for rest in patterns(total - first, parts - 1, first):
                yield first, *rest


def fit_counts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x`` without negative entries for which ``a @ x`` is nearest to ``b`` (active-set method)."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * len(b)):
        gain = np.where(used, 0, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * (1 + np.abs(a.T @ b).max()):
            break
        used[gain.argmax()] = True
        while used.any():
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (best <= 0)
            if not below.any():
                x = best
                break
            step = (x[below] / (x[below] - best[below] + 1e-300)).min()
            x = np.where(used, x + step * (best - x), 0)
            used &= (x > 1e-12 * (1 + x.max())) & ~(below & (x <= 1e-12 * (1 + x.max())))
            x = np.where(used, x, 0)
    return x


def plan_windows(lengths: dict[int, int], window: int = WINDOW, classes: int = CLASSES,
                 parts: int = PARTS) -> list[tuple[Counter, int]]:
    """Windows as the lengths they hold and how often each is repeated, from the number of pieces per length."""
    width = -(-window // classes)
    left = defaultdict(list)  # by class: lengths with their numbers, the longest last
    for length in sorted(lengths):
        left[-(-length // width)].append([length, lengths[length]])
    open_windows: dict[int, list[tuple[Counter, int]]] = defaultdict(list)  # by free room

    def put(held: Counter, times: int) -> None:
        open_windows[window - sum(k * n for k, n in held.items())].append((held, times))

    listed = list(patterns(window // width, parts))
    a = np.zeros((window // width + 1, len(listed)))
    for column, pattern in enumerate(listed):
        for part in pattern:
            a[part, column] += part  # what stays over counts by its tokens
    have = np.array([i * sum(n for _, n in left[i]) for i in range(len(a))], float)
    scale = have.max() or 1.0
    repeats = fit_counts(a, have / scale) * scale
    for column in np.argsort(-repeats, kind="stable"):
        pattern = listed[column]
        times = min([round(repeats[column]), *(sum(n for _, n in left[c]) // k for c, k in Counter(pattern).items())])
        pattern = pattern[:-1] or pattern  # the last document is the one that fits best, below
        copies = Counter(pattern)
        while times:
            held: Counter = Counter()
            tops = {c: left[c][-1] for c in copies}
            run = min([times, *(top[1] // copies[c] for c, top in tops.items())])
            if run:
                for c, top in tops.items():
                    held[top[0]] += copies[c]
                    top[1] -= run * copies[c]
            else:  # a length runs out within a window
                run = 1
                for c in pattern:
                    held[left[c][-1][0]] += 1
                    left[c][-1][1] -= 1
                    if not left[c][-1][1]:
                        left[c].pop()
            for c in tops:
                while left[c] and not left[c][-1][1]:
                    left[c].pop()
            put(held, run)
            times -= run

    rooms = sorted(open_windows)
    for length, count in sorted(((k, n) for own in left.values() for k, n in own), reverse=True):
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                held, times, copies = Counter(), max(1, count // (window // length)), min(count, window // length)
            else:
                held, times = open_windows[rooms[at]].pop()
                copies = min(count, rooms[at] // length)
                if not open_windows[rooms[at]]:
                    del rooms[at]
            filled = min(times, count // copies)
            if filled < times and held:
                if not open_windows[room := window - sum(k * n for k, n in held.items())]:
                    insort(rooms, room)
                open_windows[room].append((held, times - filled))
            held = held + Counter({length: copies})
            room = window - sum(k * n for k, n in held.items())
            if not open_windows[room]:
                insort(rooms, room)
            open_windows[room].append((held, filled))
            count -= filled * copies
    return [w for own in open_windows.values() for w in own]


def _places(plan: list[tuple[Counter, int]]) -> np.ndarray:
    """For every length of every pattern: first rank (with the length on top), copies, length, first window, offset."""
    taken: Counter = Counter()
    out, sequence = [], 0
    for held, times in plan:
        offset = 0
        for length in sorted(held, reverse=True):
            out.append(((length << _RANK_BITS) + taken[length], held[length], length, sequence, offset))
            taken[length] += held[length] * times
            offset += length * held[length]
        sequence += times
    return np.array(sorted(out), np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str, window: int) -> DataFrame:
    """All documents as pieces of at most ``window`` tokens, ranked within their length and task."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = word_ids(shared.value).encode, TaskContext.get().partitionId(), Counter()
        kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
        for batch in batches:
            out = []
            for doc, text in rows(batch):
                ids = memoryview(encode(text, end_id))
                for piece, start in enumerate(range(0, len(ids) // 4, window)):
                    own = ids[4 * start:4 * (start + window)]
                    length = len(own) // 4
                    out.append((doc, piece, start, length, zlib.crc32(own), task, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 7, kinds)],
                                             [c.split()[0] for c in _PIECES.split(", ")])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
            .mapInArrow(cut, _PIECES))


def pack_by_patterns(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                     window: int = WINDOW) -> DataFrame:
    """Pieces of all documents with their window (``sequence_id``) and place in it (``offset``).

    ``tokenizer`` is the JSON content of a tokenizer that drops white space;
    ``end_id`` follows every document, also an empty or null one.  Only documents
    longer than ``window`` are cut.  Rows that repeat an id, or have none, are
    packed as documents of their own; an empty table gives no pieces.
    """
    ship_package(docs.sparkSession)
    pieces = saved(cut_documents(docs, tokenizer, end_id, id_col, text_col, window), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    lengths = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most window rows
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_windows(lengths, window)))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    before = per_task.select("length", "task", F.coalesce(earlier, F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        for batch in batches:
            *kept, ranks = batch.columns
            lengths, ranks = (np.asarray(c, np.int64) for c in (batch.column(3), ranks))
            key = (lengths << _RANK_BITS) + ranks
            first, copies, length, sequence, offset = table[np.searchsorted(table[:, 0], key, "right") - 1].T
            turn, copy = np.divmod(key - first, np.maximum(copies, 1))
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence + turn), pa.array(offset + copy * length)],
                                             [c.split()[0] for c in _PACKED.split(", ")])

    return (pieces.join(before, ["length", "task"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", F.col("rank") + F.col("before"))
            .mapInArrow(place, _PACKED))


def documents_packed_by_patterns(spark: SparkSession, base: str) -> DataFrame:
    """All texts of the table ``documents`` in as few windows of 4096 tokens as the plan finds."""
    return pack_by_patterns(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_file("word_bpe_49k.json"), 1)
