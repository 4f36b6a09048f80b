"""Token counts of texts by looking up how many tokens each pre-token has.

Texts are cut before every run of white space.  No token crosses such a cut,
so a text's count is the sum over its pieces.  The pieces most frequent in the
corpus have their lengths in a table that is broadcast; its number of entries
is a parameter.  All others are encoded where they occur and remembered by the
Python worker.  Pieces are never shuffled, but for each task's most frequent ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.tokens import PLAIN, load, model_tokens, parts, tokenizer_file
from keyledger.llm.words import rows
from keyledger.session import ship_package

CACHED_PIECES = 1 << 19
_PIECE = re.compile(rb"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")
#: White space of Unicode beyond the six ASCII characters, as UTF-8 and as a character class.
_WIDE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WIDE_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def pieces(text: bytes) -> list[bytes]:
    """``text`` cut before every run of white space."""
    if _WIDE.search(text):
        return [p.encode() for p in _WIDE_PIECE.findall(text.decode())]
    return _PIECE.findall(text)


class PieceLengths(dict):
    """Tokens per piece: the frequent ones for good, others as long as there is room."""

    def __init__(self, content: str, frequent: dict[bytes, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = load(content), frequent

    def __missing__(self, piece: bytes) -> int:
        if len(self) >= CACHED_PIECES + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        text = piece.decode()
        plain = PLAIN.fullmatch(text)
        if plain and plain[2]:
            n = self[plain[1].encode()] + self[plain[2].encode()]
        elif plain:  # letters after at most one space are one pre-token
            n = len(model_tokens(self.tokenizer, text))
        else:
            n = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(piece) <= 64:
            self[piece] = n
        return n


def frequent_pieces(docs: DataFrame, text_col: str, entries: int) -> list[bytes]:
    """The ``entries`` pieces with the highest counts, each task reporting as many of its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for (text,) in rows(batch):
                for part in parts(text):
                    seen.update(pieces(part))
                if len(seen) > 16 * entries:
                    seen = Counter(dict(seen.most_common(4 * entries)))
        top = [(p, n) for p, n in seen.most_common(entries) if n > 1 and len(p) <= 64]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.binary()),
                                          pa.array([n for _, n in top], pa.int64())], ["piece", "n"])

    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "piece binary, n long")
    top = counts.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(entries)
    return [bytes(r.piece) for r in top.collect()]


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512, entries: int = 1 << 15) -> DataFrame:
    """Per row ``doc_id``, ``n_bytes``, ``n_tokens`` and whether it is over ``limit`` tokens.

    ``tokenizer`` is the JSON content of a byte-level BPE tokenizer.  Special
    tokens written in a text count as the library counts them, none is added.
    A null text is empty and has no tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = load(tokenizer)
    table = {p: len(model.encode(p.decode(), add_special_tokens=False).ids)
             for p in frequent_pieces(docs, text_col, entries)}
    shared = spark.sparkContext.broadcast((tokenizer, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = PieceLengths(*shared.value)
        for batch in batches:
            texts = [text for _, text in rows(batch)]
            tokens = [sum(sum(map(lengths.__getitem__, pieces(part))) for part in parts(text)) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def documents_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all texts of the table ``documents`` and which are over 512."""
    return count_tokens(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
