"""Near duplicates by a signature-coordinate inverted join.

A text is the set of its five-word shingles.  Its signature has ``COORDINATES``
minimum hashes, and two texts agree on each with a probability equal to their
similarity.  Texts are posted under coordinate-value pairs; partners are texts
that agree on at least ``MATCHES`` coordinates, which a pair at the limit of 0.75
misses with a probability of about 3 in a million.

Posting lists are merged with a prefix and skips: a text's values are ordered
from rare to frequent over the corpus, and the ``MATCHES - 1`` most frequent are
skipped.  Two texts that agree often enough still meet in a list of the rest.
So values from passages that many texts share form no long lists.

Lists that stay long belong to large families of similar texts.  Their pairs
are never listed: families are cut into tiles, and for any two tiles one task
compares the full sets and returns only links that connect its texts.  Every
link is confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.graph import connected_components
from keyledger.llm.numbering import numbered
from keyledger.llm.tokens import parts
from keyledger.llm.words import WordHashes, mix, rows, runs
from keyledger.session import saved, ship_package

SHINGLE_WORDS = 5
COORDINATES = 48
MATCHES = 22
LONG_LIST = 64
TILE = 256
FILTER_BITS = 1 << 24
_SEEDS = (mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1))[:, None]
_SET = ["n_shingles", "set_a", "set_b"]


def shingles(text: bytes, words: WordHashes) -> np.ndarray:
    """The distinct five-word shingles of a text, A-Z as a-z, as sorted hashes.

    A text with fewer words is one shingle, a text without words none.
    """
    h = np.concatenate([words.of(p.lower().split()) for p in parts(text)] or [np.zeros(0, np.uint64)])
    return np.unique(runs(h, min(SHINGLE_WORDS, len(h)))) if len(h) else h


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts whose shingle sets have a Jaccard similarity of 0.75 or more are
    linked; ``component_id`` is the smallest id reachable by links, and that
    row is kept.  A null text is empty; texts without words are linked with
    nothing.  Rows that repeat an id with the same text are kept or dropped
    together.  A null id is no id: such a row gets the component of texts with
    an equal set, if any.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = saved(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_a long, set_b long, "
                                              "signature array<long>"), "sketches")
    classes = saved(sketches.filter("n_shingles > 0 and doc_id is not null").groupBy(*_SET)
                    .agg(F.min(F.struct("doc_id", "signature")).alias("first"))
                    .select(*_SET, "first.*"), "classes")
    posts = saved(_posts(classes), "posts")
    pairs = saved(_pairs(posts.filter(F.col("n") <= LONG_LIST), classes), "pairs")
    long = posts.filter(F.col("n") > LONG_LIST)
    heads = long.groupBy("value").agg(F.min("doc_id").alias("head"))
    families = saved(connected_components(long.join(heads, "value").select("doc_id", "head")), "families")
    wanted = pairs.select("a").union(pairs.select("b")).union(families.select("node")).distinct()
    wanted = saved(wanted.withColumnRenamed("a", "doc_id"), "wanted")
    texts = _likely(docs, wanted).join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = saved(texts.mapInArrow(_sets, "doc_id long, shingles array<long>"), "shingle-sets")
    components = connected_components(_confirmed(pairs, sets).union(_family_links(families, sets)))
    found = (classes.select(*_SET, F.col("doc_id").alias("node")).join(components, "node", "left")
             .select(*_SET, F.coalesce("component", "node").alias("component")))
    return (sketches.drop("signature").join(found, _SET, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the smallest id, a null id being the greatest."""
    rows, row = numbered(docs)
    found = saved(near_duplicates(rows, row, text_col).select(F.col("doc_id").alias("row"), "component_id", "kept"),
                  "components")
    groups = found.filter("not kept").select("component_id").distinct()
    ids = rows.select(F.col(row).alias("row"), F.col(id_col).alias("id"))
    members = (found.join(groups, "component_id", "left_semi").join(ids, "row")
               .select("component_id", F.struct(F.col("id").isNull().alias("unnamed"), "id", "row").alias("place")))
    stays = members.groupBy("component_id").agg(F.min("place").alias("place")).select("place.row")
    dropped = members.select("place.row").join(stays, "row", "left_anti").withColumnRenamed("row", row)
    return rows.join(dropped, row, "left_anti").select(*docs.columns)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, two sums that identify the set, and the signature with the coordinate in the low bits."""
    words = WordHashes()
    coordinate = np.arange(COORDINATES, dtype=np.int64)
    for batch in batches:
        out = []
        for doc, text in rows(batch):
            s = shingles(text, words)
            if len(s):
                least = np.min([(_SEEDS * s[i:i + 4096]).min(axis=1) for i in range(0, len(s), 4096)], axis=0)
                signature = (least >> np.uint64(32)).astype(np.int64) * 64 + coordinate
            else:
                signature = []
            sums = np.array([s.sum(), mix(s).sum()], np.uint64).astype(np.int64)
            out.append((doc, len(s), sums[0], sums[1], signature))
        kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 5, kinds)],
                                         ["doc_id", *_SET, "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = WordHashes()
    for batch in batches:
        for doc, text in rows(batch):
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc], pa.int64()), pa.array([shingles(text, words).view(np.int64)], pa.list_(pa.int64()))],
                ["doc_id", "shingles"])


def _likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of the rows that are not ``wanted``, so that their texts need no shuffle.

    The bit map of ``FILTER_BITS`` has a bit for every wanted id; the more ids there are, the more rows pass.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    filled = (wanted.select(place.alias("place")).groupBy(F.expr("place div 32").alias("at"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 32 as int))"))))
    for at, value in filled.collect():
        bits[at] = value
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            yield batch.filter(pa.array(shared.value[at // 32] >> (at % 32).astype(np.uint32) & 1 == 1)).select([0, 1])

    return docs.select("doc_id", "text", place).mapInArrow(keep, "doc_id long, text string")


def _counted(posts: DataFrame) -> DataFrame:
    """Posts whose value has other posts, with their number ``n``."""
    counts = posts.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return posts.join(counts, "value")


def _posts(classes: DataFrame) -> DataFrame:
    """Each text under the values of its prefix that it shares with others.

    Values that no other text has come first in the order, so they use up the
    prefix without making a list.
    """
    shared = (_counted(classes.select("doc_id", F.explode("signature").alias("value")))
              .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("shared")))
    length = F.size("shared") - (MATCHES - 1)
    prefix = shared.filter(length > 0).select("doc_id", F.explode(F.slice("shared", 1, length)).alias("post"))
    return _counted(prefix.select("doc_id", "post.value"))


def _pairs(posts: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs that meet in a short list and agree on enough coordinates of the whole signature."""
    posts = posts.select("value", "doc_id")
    met = (posts.withColumnRenamed("doc_id", "a").join(posts.withColumnRenamed("doc_id", "b"), "value")
           .filter("a < b").select("a", "b").distinct())
    signature = lambda side: classes.select(F.col("doc_id").alias(side), F.col("signature").alias(f"signature_{side}"))
    return (met.join(signature("a"), "a").join(signature("b"), "b")
            .filter(F.size(F.array_intersect("signature_a", "signature_b")) >= MATCHES).select("a", "b"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose full sets have a Jaccard similarity of 0.75 or more."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(100 * common >= 75 * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"))


def _family_links(families: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that connect what is linked inside each family, found tile by tile."""
    tiles = (families.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
             .select("component", F.greatest(F.lit(2), F.ceil(F.col("n") / TILE)).cast("int").alias("tiles")))
    tiled = families.join(tiles, "component").withColumn("tile", F.pmod(F.hash("node"), F.col("tiles")))
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t != F.col("tile")))
    placed = (tiled.select("component", "node", "tile", other.alias("other"))
              .select("component", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "node"))
    return (placed.join(sets.withColumnRenamed("doc_id", "node"), "node")
            .groupBy("component", "i", "j").applyInArrow(_tile_links, "a long, b long"))


def _tile_links(tile: pa.Table) -> pa.Table:
    """Of all links among a few hundred sets, one chain of links to the smallest id of each linked group."""
    nodes = tile["node"].to_numpy()
    sets = [s.values.to_numpy() for s in tile["shingles"]]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, (at, at + width))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[lo:hi], column[lo:hi] - at] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    linked = 100 * common >= 75 * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    label = nodes
    while True:
        least = np.where(linked, label, np.iinfo(np.int64).max).min(axis=1)
        if (least == label).all():
            break
        label = least
    moved = label != nodes
    return pa.table({"a": nodes[moved], "b": label[moved]})


def documents_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near duplicates among all texts of the table ``documents``."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
