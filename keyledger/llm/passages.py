"""Removal of repeated passages with prefix-partitioned suffix trees.

A passage is ``WINDOW`` consecutive words.  Suffixes of texts start at anchors:
in every passage the five-word prefix with the least hash is one, so equal
passages share an anchor at the same place.  Prefixes that occur once in the
corpus cannot start a repeat and drop out first.

The remaining suffixes are split by prefix into groups that fit into memory.
A group's suffixes are sorted, and the common length of neighbours gives the
internal nodes of its suffix tree.  Suffixes under a node that is deep enough,
and preceded by the same words, hold the same passage; all but the earliest are
repeats.  A prefix that is too frequent for a group is lengthened to the whole
passage; such groups only need their earliest member, which an aggregate finds.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.tokens import parts
from keyledger.llm.words import WordHashes, mix, rows, runs
from keyledger.session import saved, ship_package

WINDOW = 20
PREFIX = 5
BEFORE = WINDOW - PREFIX
GROUP_SUFFIXES = 40_000
FREQUENT = 10_000


def split_words(text: bytes) -> list[bytes]:
    return [w for p in parts(text) for w in p.split()]


def _slide(values: np.ndarray, step: np.ufunc) -> np.ndarray:
    """``step`` (least or greatest) over every ``BEFORE + 1`` = 16 neighbours, by doubling."""
    for width in (1, 2, 4, 8):
        values = step(values[:-width], values[width:])
    return values


def anchors(h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For word hashes: the prefix hash at every word, the least one of every passage, and all anchors."""
    prefix = runs(h, PREFIX)
    if len(h) < WINDOW:
        return prefix, prefix[:0], np.zeros(0, np.int64)
    least = _slide(prefix, np.minimum)
    edge = np.zeros(BEFORE, np.uint64)
    # a word is an anchor if the greatest of the least hashes around it is its own
    return prefix, least, np.flatnonzero(_slide(np.concatenate([edge, least, edge]), np.maximum) == prefix)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the passages that started earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same
    one.  A word goes if any passage that covers it is a repeat; passages are
    judged on the texts as they came.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the remaining words joined by one space.  A
    null text is empty.  Texts without a repeat, or with a null id, keep all
    words.  Rows that repeat an id are one document and all come out alike; ids
    must not name different texts.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    named = docs.filter("doc_id is not null")
    starts = saved(named.mapInArrow(_anchors, "doc_id long, n_words long, a long, b long, at array<int>, "
                                              "prefix array<long>"), "anchors")
    whole = ["n_words", "a", "b"]
    firsts = starts.groupBy(*whole).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    copies = saved(starts.join(firsts, whole).filter("doc_id > first").select("doc_id"), "copies")
    starts = (starts.join(copies, "doc_id", "left_anti")
              .select("doc_id", F.explode(F.arrays_zip("at", "prefix")).alias("start")).select("doc_id", "start.*"))
    counts = starts.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeated = (starts.join(counts, "prefix").groupBy("doc_id")
                .agg(F.collect_list(F.struct("at", "prefix", (F.col("n") > FREQUENT).alias("frequent"))).alias("hits")))
    suffixes = saved(named.join(repeated, "doc_id")
                     .select("doc_id", "text", "hits.at", "hits.prefix", "hits.frequent").mapInArrow(
        _suffixes, "doc_id long, at int, before string, after string, prefix long, passage string"), "suffixes")
    trees = suffixes.filter("passage is null")
    groups = max(1, -(-trees.count() // GROUP_SUFFIXES))
    marks = (trees.groupBy(F.pmod("prefix", F.lit(groups)).alias("part"))
             .applyInArrow(_repeats_in_trees, "doc_id long, at int, lengths int")
             .union(copies.select("doc_id", F.lit(-1), F.lit(0)))
             .groupBy("doc_id").agg(F.collect_list("at").alias("at"), F.collect_list("lengths").alias("lengths")))
    frequent = _frequent_repeats(suffixes.filter("passage is not null"))
    return (docs.join(marks, "doc_id", "left").join(frequent, "doc_id", "left")
            .select("doc_id", "text", "at", "lengths", "starts")
            .mapInArrow(_without_repeats, "doc_id long, n_words long, n_removed long, kept string"))


def _table(kinds: dict[str, pa.DataType], out: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*out)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with at least one passage: two hashes of all their words, and their anchors."""
    hashes = WordHashes()
    kinds = dict.fromkeys(("doc_id", "n_words", "a", "b"), pa.int64()) | {
        "at": pa.list_(pa.int32()), "prefix": pa.list_(pa.int64())}
    for batch in batches:
        out = []
        for doc, text in rows(batch):
            h = hashes.of(split_words(text))
            if len(h) >= WINDOW:
                prefix, _, at = anchors(h)
                a, b = np.frombuffer(hashlib.blake2b(h.tobytes(), digest_size=16).digest(), np.int64)
                out.append((doc, len(h), a, b, at, prefix[at].view(np.int64)))
        yield _table(kinds, out)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around each repeated anchor, or the whole passages of frequent ones."""
    hashes = WordHashes()
    kinds = {"doc_id": pa.int64(), "at": pa.int32(), "before": pa.binary(), "after": pa.binary(), "prefix": pa.int64(),
             "passage": pa.string()}
    for batch in batches:
        out = []
        for doc, text, starts, prefixes, frequent in rows(batch):
            words = split_words(text)
            out += [(doc, at, b" ".join(words[max(0, at - BEFORE):at]), b" ".join(words[at:at + WINDOW]), prefix, None)
                    for at, prefix, often in zip(starts, prefixes, frequent) if not often]
            if any(frequent):
                often = np.array(prefixes, np.int64).view(np.uint64)[np.array(frequent)]
                for at in np.flatnonzero(np.isin(anchors(hashes.of(words))[1], often)).tolist():
                    passage = hashlib.blake2b(b" ".join(words[at:at + WINDOW]), digest_size=16).hexdigest()
                    out.append((doc, at, None, None, None, passage))
            if len(out) >= GROUP_SUFFIXES:
                yield _strings(_table(kinds, out))
                out = []
        yield _strings(_table(kinds, out))


def _strings(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Texts built as bytes, as strings."""
    return pa.RecordBatch.from_arrays([c.cast(pa.string()) if c.type == pa.binary() else c for c in batch.columns],
                                      batch.schema.names)


def _repeats_in_trees(group: pa.Table) -> pa.Table:
    """Repeats among the suffixes of one group of prefixes.

    Bit ``k`` of ``lengths`` says that the passage with ``k`` words before the
    anchor is a repeat.
    """
    hashes = WordHashes()
    places = np.lexsort((group["at"].to_numpy(), group["doc_id"].to_numpy()))
    doc, at = (group[c].to_numpy()[places] for c in ("doc_id", "at"))
    again = (doc[1:] == doc[:-1]) & (at[1:] == at[:-1])  # the rows of a document may repeat; its passages then don't
    group = group.take(pa.array(places[np.append(True, ~again)[:len(places)]]))
    n = group.num_rows
    after, before = np.zeros((n, WINDOW), np.uint64), np.zeros((n, BEFORE), np.uint64)
    n_after, n_before = np.zeros(n, int), np.zeros(n, int)
    for i, (b, a) in enumerate(zip(group["before"], group["after"])):
        a, b = hashes.of(a.as_buffer().to_pybytes().split()), hashes.of(b.as_buffer().to_pybytes().split())[::-1]
        after[i, :len(a)], before[i, :len(b)], n_after[i], n_before[i] = a, b, len(a), len(b)
    doc, at = group["doc_id"].to_numpy(), group["at"].to_numpy()
    order = np.lexsort(after.T[::-1])
    after, before, n_after, n_before, doc, at = (x[order] for x in (after, before, n_after, n_before, doc, at))
    common = np.concatenate([[0], np.cumprod(after[1:] == after[:-1], axis=1).sum(axis=1)])
    age = np.empty(n, np.int64)
    age[np.lexsort((at, doc))] = np.arange(n)
    lengths, left = np.zeros(n, np.int32), np.zeros(n, np.uint64)
    for k in range(BEFORE + 1):
        if k:
            left = mix(left * np.uint64(3) + before[:, k - 1])
        node = np.cumsum(common < WINDOW - k)
        own = np.flatnonzero((n_before >= k) & (n_after >= WINDOW - k))
        own = own[np.lexsort((age[own], left[own], node[own]))]
        same = (node[own][1:] == node[own][:-1]) & (left[own][1:] == left[own][:-1])
        lengths[own[1:][same]] |= 1 << k
    hit = lengths > 0
    return pa.table({"doc_id": doc[hit], "at": at[hit], "lengths": lengths[hit]})


def _frequent_repeats(passages: DataFrame) -> DataFrame:
    """Per text the ``starts`` of its passages with a frequent prefix, but for those that are the earliest."""
    firsts = (passages.groupBy("passage").agg(F.min(F.struct("doc_id", "at")).alias("first"))
              .groupBy("first.doc_id").agg(F.collect_list("first.at").alias("firsts")))
    own = passages.groupBy("doc_id").agg(F.collect_list("at").alias("starts"))
    return own.join(firsts, "doc_id", "left").select("doc_id", F.when(
        F.col("firsts").isNull(), F.col("starts")).otherwise(F.array_except("starts", "firsts")).alias("starts"))


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.binary()}
    for batch in batches:
        out = []
        for doc, text, at, lengths, starts in rows(batch):
            words = split_words(text)
            if not at and not starts:
                out.append((doc, len(words), 0, b" ".join(words)))
                continue
            if at and -1 in at:
                out.append((doc, len(words), len(words), b""))
                continue
            at, lengths = np.array(at or [], np.int64), np.array(lengths or [], np.int64)
            begins = [np.array(starts or [], np.int64), *(at[lengths >> k & 1 == 1] - k for k in range(BEFORE + 1))]
            begin = np.bincount(np.concatenate(begins), minlength=len(words) + 1)
            open_now = np.cumsum(begin)
            open_now[WINDOW:] -= open_now[:-WINDOW].copy()
            keep = open_now[:-1] == 0
            out.append((doc, len(words), int((~keep).sum()), b" ".join(itertools.compress(words, keep.tolist()))))
        yield _strings(_table(kinds, out))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What repeated passages leave of the texts of the table ``documents``, the kept text as a hash."""
    done = remove_repeats(spark.read.parquet(f"{base}/documents.parquet"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
