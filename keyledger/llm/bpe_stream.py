"""Streaming byte-pair encoding and decoding with bounded look-ahead.

The merges of a tokenizer decide, for every prefix of a run of symbols, which
token ends there: the only one that stays whole next to the token before it.
So the tokens of all prefixes form a tree that grows by one symbol at a time.
No token is longer than the longest one that the merges build.  That length is
the look-ahead: of the last so many prefixes one must lie on the final path,
and where the paths of all of them have met, the tokens before are stable and
leave.  What is kept are the links since that point.
"""

from __future__ import annotations

import codecs
import hashlib
import itertools
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.tokens import LETTER_BYTES, PLAIN, byte_letters, load, parts, tokenizer_file
from keyledger.llm.words import rows
from keyledger.session import ship_package

CACHED_WORDS = 1 << 20
#: Beginnings of runs up to this many symbols are remembered with the token that ends there.
SHORT = 6


class Merges(dict):
    """Whether two tokens stay as they are side by side, by the merge list.

    They do if no merge ever joins the piece at the right edge of the first
    with the piece at the left edge of the second while both exist.
    """

    def __init__(self, model: dict):
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ids: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.edges: dict[str, tuple | None] = {}
        self.starts: dict[str, str] = {}
        self.lookahead = max((len(self.symbols(a + b)) for a, b in self.rank), default=1)

    def symbols(self, token: str) -> list[str]:
        """The symbols that a token is built from; the last of a word carries the suffix."""
        if self.suffix and token.endswith(self.suffix) and token != self.suffix:
            word = token[:-len(self.suffix)]
            return [*word[:-1], word[-1] + self.suffix]
        return list(token)

    def edge_pieces(self, token: str) -> tuple | None:
        """The pieces at the left and at the right edge while the token is merged, with their time.

        None if the merges do not build the token from its symbols.
        """
        if token not in self.edges:
            pieces, sides, since = self.symbols(token), ([], []), [-1, -1]
            while len(pieces) > 1:
                best = min(zip(pieces, pieces[1:]), key=lambda p: self.rank.get(p, len(self.rank)))
                if best not in self.rank:
                    break
                out, i = [], 0
                while i < len(pieces):
                    pair = tuple(pieces[i:i + 2]) == best
                    out.append("".join(best) if pair else pieces[i])
                    i += 1 + pair
                for side, end in enumerate((0, -1)):
                    if out[end] != pieces[end]:
                        sides[side].append((pieces[end], since[side], self.rank[best]))
                        since[side] = self.rank[best]
                pieces = out
            for side in (0, 1):
                sides[side].append((token, since[side], len(self.rank)))
            self.edges[token] = sides if pieces == [token] else None
        return self.edges[token]

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= 2 * CACHED_WORDS:
            self.clear()
        left, right = pair
        pieces = self.edge_pieces(right)
        stays = pieces is not None
        if stays and left:
            rank = self.rank.get
            for a, a_born, a_gone in self.edge_pieces(left)[1]:
                for b, b_born, b_gone in pieces[0]:
                    # of equal merges the one further left comes first
                    if a_born < (time := rank((a, b), -1)) < a_gone and b_born < time <= b_gone:
                        stays = False
        self[pair] = stays
        return stays


def stable_tokens(merges: Merges, symbols: Iterable[str]) -> Iterator[list[str]]:
    """The tokens of a run of symbols, in lists that leave as soon as no later symbol can change them."""
    ids, lookahead, starts = merges.ids, merges.lookahead, merges.starts
    if len(starts) >= CACHED_WORDS:
        starts.clear()
    text, end = "", 0           # symbols since the last stable point, and their number
    last: list[str] = [""]      # the token that ends at each point since then
    size: list[int] = [0]       # its number of symbols
    short = SHORT               # 0 once the run's beginning has left
    for symbol in symbols:
        text += symbol
        end += 1
        known = end <= short and len(text) == end  # not with a suffix: letters could spell it
        token = starts.get(text) if known else None
        if token:
            n = len(token)
        else:
            for n in range(1, min(end, lookahead) + 1):  # only one of them fits
                token = text[end - n:]
                if token in ids and merges[last[end - n], token]:
                    break
            if known:
                starts[text] = token
        last.append(token)
        size.append(n)
        if end % (4 * lookahead) == 0:
            live = set(range(end - lookahead + 1, end + 1))
            while len(live) > 1:
                live.remove(top := max(live))
                live.add(top - size[top])
            stable = live.pop()
            yield _path(last, size, stable)
            text, end, last, size, short = text[stable:], end - stable, last[stable:], [0, *size[stable + 1:]], 0
    yield _path(last, size, end)


def _path(last: list[str], size: list[int], end: int) -> list[str]:
    tokens = []
    while end:
        tokens.append(last[end])
        end -= size[end]
    return tokens[::-1]


class Decoder:
    """Token ids to text, one id at a time.

    With a byte-level decoder each token stands for bytes, and characters leave
    when their last byte has come.  A tokenizer without decoder gives its
    tokens as they are, with a space between them.
    """

    def __init__(self, tokens: dict[int, str], byte_level: bool):
        self.tokens, self.byte_level, self.first = tokens, byte_level, True
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, token_id: int) -> str:
        token = self.tokens[token_id]
        if self.byte_level:
            known = all(c in LETTER_BYTES for c in token)
            return self.state.decode(bytes(map(LETTER_BYTES.get, token)) if known else token.encode())
        space, self.first = "" if self.first else " ", False
        return space + token

    def end(self) -> str:
        return self.state.decode(b"", True)


class Transducer:
    """Encoder and decoder of one tokenizer file.

    Normalizing and splitting into pre-tokens is the tokenizer's own; its
    merges are applied by :func:`stable_tokens`.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        self.tokenizer, self.merges = load(content), Merges(spec["model"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "(?!)()")
        self.tokens = {i: t for t, i in [*self.merges.ids.items(), *self.special.items()]}
        self.byte_level = (spec["decoder"] or {}).get("type") == "ByteLevel"

    def encode(self, text: str) -> Iterator[int]:
        for part in self.cut.split(text):
            if part in self.special:
                yield self.special[part]
            elif part:
                normalizer = self.tokenizer.normalizer
                part = normalizer.normalize_str(part) if normalizer else part
                for run, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                    yield from self.encode_run(run)

    def encode_run(self, run: str) -> Iterator[int]:
        """The ids of one pre-token, given in the letters that stand for its bytes."""
        symbols = itertools.chain(run[:-1], [run[-1] + self.merges.suffix])
        tokens = itertools.chain.from_iterable(stable_tokens(self.merges, symbols))
        return map(self.merges.ids.__getitem__, tokens)

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        decoder = Decoder(self.tokens, self.byte_level)
        yield from map(decoder.feed, ids)
        yield decoder.end()


@lru_cache(maxsize=1)
def transducer(content: str) -> Transducer:
    return Transducer(content)


class Words(dict):
    """Per word its number of tokens, their ids in decimal and their decoded text."""

    def __init__(self, machine: Transducer):
        self.machine = machine

    def __missing__(self, word: bytes) -> tuple[int, bytes, bytes]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text = word.decode()
        plain = PLAIN.fullmatch(text)
        if plain and plain[2]:
            a, b = self[plain[1].encode()], self[plain[2].encode()]
            found = a[0] + b[0], a[1] + b" " + b[1], a[2] + b" " + b[2]
        elif plain and text != text.lower():
            found = self[text.lower().encode()]
        else:
            ids = list(self.machine.encode_run(byte_letters(text)) if plain else self.machine.encode(text))
            found = len(ids), " ".join(map(str, ids)).encode(), "".join(self.machine.decode(ids)).encode()
        if len(word) <= 64:
            self[word] = found
        return found


@lru_cache(maxsize=1)
def _words(content: str) -> Words:
    return Words(transducer(content))


def round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text; return token counts and hashes of ids and decoded text.

    ``tokenizer`` is the JSON content of a tokenizer that lower-cases, drops white
    space and has no decoder, so words are encoded, decoded and remembered one by one.
    Both hashes run along with the text.  A null text is empty.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(shared.value)
        for batch in batches:
            out = []
            for doc, text in rows(batch):
                n, ids, decoded, space = 0, hashlib.sha256(), hashlib.sha256(), b""
                for part in parts(text):
                    found = [w for w in map(words.__getitem__, part.split()) if w[0]]
                    if found:
                        counts, id_texts, texts = zip(*found)
                        n += sum(counts)
                        ids.update(space + b" ".join(id_texts))
                        decoded.update(space + b" ".join(texts))
                        space = b" "
                out.append((doc, n, ids.hexdigest(), decoded.hexdigest()))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
            .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def documents_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode all texts of the table ``documents``."""
    return round_trip(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
