"""Quality rules over text lines labelled by a linear-chain conditional random field.

Each line is described by a few yes-or-no features.  The field scores them for
the labels *content* and *boilerplate* and scores each change of label between
neighbouring lines; Viterbi decoding finds the best labelling of a text.  A
text is kept if enough of its words are in content lines and no plain rule
rejects it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.words import WordHashes, rows, runs
from keyledger.session import ship_package

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
DIGITS = b"0123456789"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = ("any", "short", "no sentence end", "some symbols", "many symbols", "words repeat", "words repeat a lot",
            "line repeats", "digits", "capitals", "long words")
TRAINING_DOCUMENTS = 4000
LEAST_CONTENT = 0.6
_CHAIN = 16


class Field(NamedTuple):
    """Weights of a field: per feature and label, and per pair of neighbouring labels (0: boilerplate)."""

    features: np.ndarray
    changes: np.ndarray


#: Used while no labelled text says otherwise: everything is content.
ALL_CONTENT = Field(np.outer(np.eye(len(FEATURES))[0], [0.0, 1.0]), np.zeros((2, 2)))


def describe(text: bytes) -> tuple[list[int], list[list[bytes]], int]:
    """Features of every line as bits, the words of every line, and how many lines with a word repeat one."""
    seen: set[bytes] = set()
    bits, lines, repeats = [], [], 0
    for line in text.split(b"\n"):
        words = line.split()
        n, size = len(words), len(line)
        again = n > 0 and line in seen
        seen.add(line)
        repeats += again
        share = lambda chars: (size - len(line.translate(None, chars))) / max(size, 1)
        symbols, distinct = share(SYMBOLS), len(set(words)) / max(n, 1)
        found = (True, n < 4, not line.rstrip().endswith((b".", b"!", b"?", b'"')), symbols > 0.01, symbols > 0.08,
                 n > 7 and distinct < 0.5, n > 7 and distinct < 0.25, again, share(DIGITS) > 0.2, share(CAPITALS) > 0.4,
                 size > 25 * max(n, 1))
        bits.append(sum(1 << i for i, f in enumerate(found) if f))
        lines.append(words)
    return bits, lines, repeats


def label_lines(field: Field, bits: list[int]) -> list[int]:
    """The best labelling of the lines, by Viterbi decoding: 1 for content."""
    scores = (np.array(bits)[:, None] >> np.arange(len(FEATURES)) & 1) @ field.features
    (junk_junk, junk_text), (text_junk, text_text) = field.changes.tolist()
    junk, good = scores[0].tolist()
    back = []
    for own_junk, own_good in scores[1:].tolist():
        from_good = good + text_junk > junk + junk_junk, good + text_text >= junk + junk_text
        back.append(from_good)
        junk, good = (own_junk + (good + text_junk if from_good[0] else junk + junk_junk),
                      own_good + (good + text_text if from_good[1] else junk + junk_text))
    labels = [int(good >= junk)]
    for from_good in reversed(back):
        labels.append(int(from_good[labels[-1]]))
    return labels[::-1]


def fit_field(texts: list[tuple[list[int], bool]], steps: int = 120, rate: float = 1.0, decay: float = 1e-3) -> Field:
    """Fit a field by gradient ascent on the likelihood of labelled lines.

    A text's label stands for all of its lines; lines that good and bad texts
    share come out as content, since good texts have more of them.
    """
    chains = [(bits[i:i + _CHAIN], good) for bits, good in texts for i in range(0, len(bits), _CHAIN)]
    if len({good for _, good in chains}) < 2:
        return ALL_CONTENT
    length = np.array([len(b) for b, _ in chains])
    label = np.array([int(good) for _, good in chains])
    bits = np.zeros((len(chains), length.max()), np.int64)
    for i, (b, _) in enumerate(chains):
        bits[i, :len(b)] = b
    inside = np.arange(length.max()) < length[:, None]
    x = (bits[:, :, None] >> np.arange(len(FEATURES)) & 1) * inside[:, :, None].astype(float)
    truth = np.eye(2)[label]
    features, changes = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
    true_features = np.einsum("ntf,ns->fs", x, truth)
    true_changes = np.diag(truth.T @ (length - 1))
    total = length.sum()
    for _ in range(steps):
        own = np.exp(np.clip(x @ features, -30, 30))
        step = np.exp(changes)
        ahead, after = own.copy(), np.ones_like(own)
        for t in range(1, own.shape[1]):
            ahead[:, t] = own[:, t] * (ahead[:, t - 1] @ step)
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(own.shape[1] - 2, -1, -1):
            before = (own[:, t + 1] * after[:, t + 1]) @ step.T
            after[:, t] = np.where(inside[:, t + 1, None], before / before.sum(axis=1, keepdims=True), 1)
        here = ahead * after
        here *= inside[:, :, None] / here.sum(axis=2, keepdims=True)
        pair = ahead[:, :-1, :, None] * step * (own * after)[:, 1:, None, :]
        pair *= inside[:, 1:, None, None] / pair.sum(axis=(2, 3), keepdims=True)
        features += rate * ((true_features - np.einsum("ntf,nts->fs", x, here)) / total - decay * features)
        changes += rate * ((true_changes - pair.sum(axis=(0, 1))) / total - decay * changes)
    return Field(features, changes)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Field:
    """Fit a field on ``TRAINING_DOCUMENTS`` labelled texts, picked by a hash of their id."""
    ship_package(docs.sparkSession)
    picked = (labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [(good, describe(text)[0]) for good, text in rows(batch)]
            yield pa.RecordBatch.from_arrays([pa.array([g for g, _ in got], pa.int64()),
                                              pa.array([b for _, b in got], pa.list_(pa.int64()))], ["good", "bits"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sample = texts.join(F.broadcast(picked), "doc_id").select(F.col("good").cast("long"), "text")
    got = sample.mapInArrow(lines, "good long, bits array<long>").collect()
    return fit_field(sorted((list(r.bits), r.good == 1) for r in got))


class Verdict(NamedTuple):
    """Counts of one text and whether it is kept."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    content_share: float


def judge(text: bytes, field: Field, hashes: WordHashes) -> Verdict:
    """A text fails with under 50 words or with most words in three-word runs that it repeats.

    Of the others those are kept whose words are mostly in content lines.
    """
    bits, lines, repeats = describe(text)
    h = hashes.of([w for line in lines for w in line])
    content = sum(len(w) for w, good in zip(lines, label_lines(field, bits)) if good) / max(len(h), 1)
    repeated = _repeated_words(h)
    failed = len(h) < 50 or 100 * repeated > 50 * len(h)
    return Verdict(len(h), len(text.decode()) - len(text) + len(text.translate(None, SPACES)),
                   len(text) - len(text.translate(None, SYMBOLS)), repeats, repeated, failed,
                   not failed and content >= LEAST_CONTENT, content)


def judge_quality(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The :class:`Verdict` on every row, next to its ``doc_id``; a null text has no words and fails."""
    ship_package(docs.sparkSession)
    kinds = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.float64()]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            out = [(doc, *judge(text, field, hashes)) for doc, text in rows(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * len(kinds), kinds)],
                                             ["doc_id", *Verdict._fields])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(
        judged, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "base_failed boolean, kept boolean, content_share double")


def drop_low_quality(docs: DataFrame, field: Field, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column(at)], ["text"])
            yield batch.filter(pa.array([judge(text, field, hashes).kept for (text,) in rows(texts)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def _repeated_words(h: np.ndarray) -> int:
    """Words inside three-word runs that the text has twice or more."""
    _, which, count = np.unique(runs(h, 3), return_inverse=True, return_counts=True)
    covered = np.zeros(len(h), bool)
    again = np.flatnonzero(count[which] > 1)
    for i in range(3):
        covered[again + i] = True
    return int(covered.sum())


def documents_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of all texts of the table ``documents``, with a field fitted to the table ``labels``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return judge_quality(docs, train(docs, spark.read.parquet(f"{base}/labels.parquet")))
