"""A hierarchical Pitman-Yor language model over a corpus of any size.

Every word of the corpus is a context: a restaurant whose dishes are the words
that follow it.  All contexts share one parent, whose customers are their
tables.  Texts are read as blocks of word numbers.  Each block sends its
different pairs of words to the parts of the pair table, which count them and
later answer in the order asked, so a pair is never sent with its text.

Tables are seated by Gibbs sweeps over the pairs: in each, a dish seats its
customers anew, given how many tables its context and its word had before.  So
no task needs a whole context, and a sweep only exchanges sums per word.  The
tables are averaged over the sweeps after ``BURN_IN``, which all start from the
same sums.  In the parent, words with the same number of customers have the
same probability, so the driver seats one word for each such number.

The ``LOOKUP`` most frequent words are numbered by rank, and what is known of
them is at hand in every task; all other words keep their hash as number and
are looked up by joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.tokens import parts
from keyledger.llm.words import WordHashes, mix, rows
from keyledger.session import saved, ship_package

LOOKUP = 1 << 20
BLOCK_WORDS = 1 << 20
PART_WORDS = 3 << 19
SPREAD_CONTEXTS = 1 << 10
SUMMED_WORDS = 1 << 14
SWEEPS, BURN_IN = 20, 8
STRENGTH = 1.0
_END = WordHashes().of([b" "])


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in ascending order, a place of each, and for every key its number among them.

    Keys are sorted together with their places, as far as both fit into 64
    bits; should this mix up two keys, they are sorted the slow way.
    """
    keys, bits = keys.astype(np.uint64), np.uint64(len(keys).bit_length())
    whole = int(keys.max(initial=0)) >> (64 - int(bits)) == 0
    both = (keys if whole else keys >> bits) << bits
    both |= np.arange(len(keys), dtype=np.uint64)
    both.sort()
    place = (both & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    both >>= bits
    first = np.append(True, both[1:] != both[:-1])[:len(keys)]
    number = np.empty(len(keys), np.int64)
    number[place] = np.cumsum(first) - 1
    places = place[first]
    if not whole and (keys[places][number] != keys).any():
        return np.unique(keys, return_index=True, return_inverse=True)
    return keys[places], places, number


def _byte_values() -> np.ndarray:
    """A random number for every byte, the same for A-Z as for a-z, and 0 for white space."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values[[32, *range(9, 14)]] = 0
    return values


_BYTES = _byte_values()
_PLACES = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


class Words:
    """The words of a block of texts, A-Z as a-z, each text with an end; hashes are made of different words only."""

    def __init__(self):
        self.text, self.n_tokens, self.size = bytearray(), [], 0
        self.keys, self.starts, self.ends = [], [], []

    def add(self, text: bytes) -> None:
        size = self.size
        for part in parts(text):
            self._add(part.lower())
        self.keys.append(_END)
        self.starts.append(np.zeros(1, np.int64))
        self.ends.append(np.zeros(1, np.int64))
        self.size += 1
        self.n_tokens.append(self.size - size)

    def _add(self, part: bytes) -> None:
        values = _BYTES[np.frombuffer(part, np.uint8)]
        edges = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return
        place = np.arange(starts[0], len(part)) - np.repeat(starts, np.diff(starts, append=len(part)))
        keys = np.add.reduceat(values[starts[0]:] * _PLACES[place & 63], starts - starts[0])
        for i in np.flatnonzero(ends - starts > 64):
            keys[i] = xxhash.xxh3_64_intdigest(part[starts[i]:ends[i]])
        self.keys.append(keys)
        self.starts.append(starts + len(self.text))
        self.ends.append(ends + len(self.text))
        self.text += part
        self.size += len(keys)

    def different(self) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of the different words, and the place there of every token."""
        keys, first, tokens = distinct(np.concatenate(self.keys))
        starts, ends = (np.concatenate(v)[first].tolist() for v in (self.starts, self.ends))
        text = bytes(self.text)
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(text[i:j]) for i, j in zip(starts, ends)), np.uint64, len(keys))
        hashes[keys == _END] = _END
        return hashes, tokens


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for each pair of word hashes."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def seat(keys: np.ndarray, customers: np.ndarray, fresh: np.ndarray, discount: float) -> np.ndarray:
    """Tables of each dish after its customers have come in.

    The first customer opens a table; each later one opens another with the
    probability of the Chinese restaurant process, or joins one.  Past the
    first few, customers come in parties that see the same tables.  Chance is
    drawn from ``keys``, so a task that runs again seats the same way.
    """
    tables = (customers > 0).astype(np.float64)
    seated = 1
    while (more := np.flatnonzero(customers > seated)).size:
        party = max(1, seated // 4)
        chance = fresh[more] / (seated - discount * tables[more] + fresh[more])
        draw = (mix(keys[more] + np.uint64(seated)) >> np.uint64(11)) * 2.0**-53
        tables[more] += np.floor(np.minimum(party, customers[more] - seated) * chance + draw)
        seated += party
    return tables


def discount_of(counts: np.ndarray, types: np.ndarray) -> float:
    """The discount that the numbers of dishes with one and with two customers suggest."""
    one, two = (float(np.sum((counts == n) * types)) for n in (1, 2))
    return float(np.clip(one / max(one + 2 * two, 1), 0.1, 0.95))


def sample_words(counts: np.ndarray, types: np.ndarray) -> np.ndarray:
    """Averaged probabilities of a word with each of ``counts``, and last of an unknown word.

    ``types`` is the number of words with that count; they share their seating.
    """
    discount = discount_of(counts, types)
    prior = 1 / (types.sum() + 1)
    tables = np.ones(len(counts))
    mean = np.zeros(len(counts) + 1)
    for sweep in range(SWEEPS):
        fresh = (STRENGTH + discount * (tables * types).sum()) * prior
        keys = pair_keys(counts.astype(np.uint64), np.uint64(sweep))
        tables = seat(keys, counts, np.full(len(counts), fresh), discount)
        if sweep >= BURN_IN:
            fresh = (STRENGTH + discount * (tables * types).sum()) * prior
            mean += np.append(counts - discount * tables + fresh, fresh) / ((counts * types).sum() + STRENGTH)
    return mean / (SWEEPS - BURN_IN)


def _find(keys: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The place of each hash in the sorted ``keys``, or their number."""
    if not len(keys):
        return np.zeros(len(h), np.int64)
    at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
    return np.where(keys[at] == h, at, len(keys))


def _hashes(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in little space: their lowest bytes first, then the next ones, compressed."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T)
    return bytes([width]) + len(numbers).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    """The numbers given to ``pack``."""
    width, size = data[0], int.from_bytes(data[1:9], "little")
    out = np.zeros((size, 8), np.uint8)
    if size:
        out[:, :width] = np.frombuffer(pa.decompress(data[9:], width * size, codec="zstd"), np.uint8).reshape(width, size).T
    return out.view("<u8").ravel()


def _rising(numbers: np.ndarray) -> bytes:
    """``pack`` for numbers in ascending order; ``np.cumsum`` of what ``unpack`` gives restores them."""
    return pack(np.diff(numbers.astype(np.uint64), prepend=np.uint64(0)))


def _batch(schema: str, *columns: list) -> pa.RecordBatch:
    """Lists of values as the columns of a Spark schema."""
    kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}
    kinds |= {f"array<{name}>": pa.list_(kind) for name, kind in kinds.items()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def count_words(texts: DataFrame) -> DataFrame:
    """Every ``word`` of the column ``text``, as a hash, and its count ``n``; the end of a text is a word too."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()

        def counted() -> pa.RecordBatch:
            hashes, tokens = words.different()
            return _batch("word long, n long", hashes.view(np.int64), np.bincount(tokens))

        for batch in batches:
            for (text,) in rows(batch):
                words.add(text)
                if words.size >= BLOCK_WORDS:
                    yield counted()
                    words = Words()
        if words.size:
            yield counted()

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _sizes(table: DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The different values of a column of counts, ascending, and how many rows have each."""
    return _add_up(table.groupBy(column).agg(F.count(F.lit(1))))


def _add_up(sizes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    seen, types = np.array(sorted(tuple(r) for r in sizes.collect()), np.int64).reshape(-1, 2).T
    return seen, types


class Vocabulary(NamedTuple):
    """The frequent words; its size is bounded by ``LOOKUP``."""

    hashes: np.ndarray       # by rank
    n_parts: int             # of the pair table

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The rank of each frequent word; others keep their hash, which is higher than all ranks."""
        order = np.argsort(self.hashes)
        at = _find(self.hashes[order], hashes)
        return np.where(at < len(order), np.append(order, 0)[at].astype(np.uint64), np.maximum(hashes, np.uint64(LOOKUP)))

    def named(self, numbers: np.ndarray) -> np.ndarray:
        """The hash of each numbered word."""
        near = numbers < len(self.hashes)
        return np.where(near, np.append(self.hashes, np.uint64(0))[np.where(near, numbers, 0).astype(np.int64)], numbers)


_BLOCKS = ("block long, doc_ids array<long>, held_out array<boolean>, n_tokens array<long>, words binary, "
           "rare array<long>, tokens binary")
_ASKED = "part long, block long, before binary, word binary, n binary"
_PAIRS = "part long, before binary, word binary, n binary, blocks array<long>, places array<binary>"


def number_words(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Blocks of texts, each with its different words in ascending order and the place there of every token."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, known = TaskContext.get().partitionId() << 32, vocabulary.value
        docs, texts = [], Words()

        def numbered() -> pa.RecordBatch:
            hashes, tokens = texts.different()
            words = known.numbers(hashes)
            order = np.argsort(words)
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            words = words[order]
            near = np.searchsorted(words, np.uint64(len(known.hashes)))
            ids, held = zip(*docs)
            return _batch(_BLOCKS, [block], [ids], [held], [texts.n_tokens], [_rising(words[:near])],
                          [words[near:].view(np.int64)], [pack(place[tokens])])

        for batch in batches:
            for doc_id, held, text in rows(batch):
                docs.append((doc_id, held))
                texts.add(text)
                if texts.size >= BLOCK_WORDS:
                    yield numbered()
                    docs, texts, block = [], Words(), block + 1
        if docs:
            yield numbered()

    return docs.select("doc_id", "held_out", "text").mapInArrow(number, _BLOCKS)


def _block_words(words: bytes, rare: list[int]) -> np.ndarray:
    return np.concatenate([np.cumsum(unpack(words)), np.array(rare, np.int64).view(np.uint64)])


def block_pairs(words: np.ndarray, tokens: np.ndarray, n_parts: int) -> tuple[np.ndarray, ...]:
    """The different pairs of a block by their part of the pair table, and then by their words.

    Returns the places in ``words`` of ``before`` and ``word``, the part of each
    pair, and for every token the pair that it ends.  The first word of a text
    follows an end.  Pairs of the most frequent contexts are spread over all parts.
    """
    tokens = tokens.astype(np.int64)
    pair, _, at = distinct(np.append(tokens[-1:], tokens[:-1]) * len(words) + tokens)
    before, word = np.divmod(pair.astype(np.int64), len(words))
    spread = np.where(words[before] < SPREAD_CONTEXTS, words[word], np.uint64(0))
    part = (pair_keys(words[before], spread) % np.uint64(n_parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return before[order], word[order], part[order], place[at]


def count_pairs(blocks: DataFrame, n_parts: int) -> DataFrame:
    """The pair table: a row for each part, with its pairs, their counts in training texts and who asks for them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, held, n_tokens, words, rare, tokens in rows(batch):
                words = _block_words(words, rare)
                before, word, part, at = block_pairs(words, unpack(tokens), n_parts)
                n = np.bincount(at, np.repeat(~np.array(held, bool), n_tokens), len(part))
                asked, starts = np.unique(part, return_index=True)
                for own, i, j in zip(asked, starts, [*starts[1:], len(part)]):
                    yield _batch(_ASKED, [own], [block], [_rising(words[before[i:j]])], [pack(words[word[i:j]])], [pack(n[i:j])])

    def merge(asked: pa.Table) -> pa.Table:
        before, word, n = ([unpack(v.as_py()) for v in asked[c]] for c in ("before", "word", "n"))
        words, _, places = distinct(np.concatenate([*map(np.cumsum, before), *word]))
        first, second = places.reshape(2, -1)
        pair, _, at = distinct(first * len(words) + second)
        first, second = np.divmod(pair.astype(np.int64), len(words))
        ends = np.cumsum([len(v) for v in n])[:-1]
        return pa.Table.from_batches([_batch(
            _PAIRS, [asked["part"][0].as_py()], [_rising(words[first])], [pack(words[second])],
            [pack(np.bincount(at, np.concatenate(n), len(pair)))], [asked["block"].to_pylist()],
            [[_rising(own) for own in np.split(at, ends)]])])

    return (blocks.select("block", "held_out", "n_tokens", "words", "rare", "tokens").mapInArrow(ask, _ASKED)
            .groupBy("part").applyInArrow(merge, _PAIRS))


class Model(NamedTuple):
    """What a task needs to seat pairs and score texts; its size is bounded by ``LOOKUP``."""

    words: Vocabulary
    counts: np.ndarray       # of the frequent words, by rank
    own: np.ndarray          # weight of the parent in the context of each
    chances: np.ndarray      # probability of each in the parent
    unknown: float           # probability of an unknown word in the parent
    discount: float
    n_tokens: int
    n_words: int

    def seat(self, before: np.ndarray, word: np.ndarray, n: np.ndarray, fresh: np.ndarray, sweeps: range) -> np.ndarray:
        """The tables of each pair, added up over ``sweeps``."""
        keys = pair_keys(self.words.named(before), self.words.named(word))
        return sum(seat(mix(keys + np.uint64(s << 32)), n, fresh, self.discount) for s in sweeps).astype(np.int64)

    def seat_frequent(self, before: np.ndarray, word: np.ndarray, n: np.ndarray, sweeps: range) -> np.ndarray:
        """``seat`` for pairs of frequent words seen more than once, and 0 for all others."""
        tables, end = np.zeros(len(n), np.int64), len(self.counts)
        often = np.flatnonzero((n > 1) & (before < end) & (word < end))
        before, word = before[often], word[often]
        fresh = self.own[before.astype(np.int64)] * self.chances[word.astype(np.int64)]
        tables[often] = self.seat(before, word, n[often], fresh, sweeps)
        return tables


def _pairs_in(before: bytes, word: bytes, n: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.cumsum(unpack(before)), unpack(word), unpack(n).astype(np.int64)


def _each_part(pairs: DataFrame, columns: Callable[..., list], schema: str) -> DataFrame:
    """Rows made of the words and counts of each part of the pair table."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, *row in rows(batch):
                yield _batch(schema, *columns(part, *_pairs_in(*row)))

    return pairs.select("part", "before", "word", "n").mapInArrow(read, schema)


def _sum_frequent(pairs: DataFrame, end: int, tables_of: Callable[..., np.ndarray]) -> np.ndarray:
    """For each frequent word the tables of the pairs that end with it, and of those that begin with it."""
    schema = "first long, guests binary, tables binary"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, end), np.int64)
        for batch in batches:
            for row in rows(batch):
                before, word, n = _pairs_in(*row)
                tables = tables_of(before, word, n)
                for total, words in zip(sums, (word, before)):
                    near = (words < end) & (tables > 0)
                    total += np.bincount(words[near].astype(np.int64), tables[near], end).astype(np.int64)
        for first in range(0, end, SUMMED_WORDS):
            yield _batch(schema, [first], *([pack(total[first:first + SUMMED_WORDS])] for total in sums))

    def merge(same: pa.Table) -> pa.Table:
        sums = ([pack(sum(unpack(v.as_py()) for v in same[c]))] for c in ("guests", "tables"))
        return pa.Table.from_batches([_batch(schema, [same["first"][0].as_py()], *sums)])

    found = (pairs.select("before", "word", "n").mapInArrow(add, schema).groupBy("first").applyInArrow(merge, schema)
             .toArrow().sort_by("first"))
    return np.array([np.concatenate([np.zeros(0, np.uint64), *(unpack(v.as_py()) for v in found[c])])
                     for c in ("guests", "tables")]).astype(np.int64)


def _by_word(pairs: DataFrame) -> DataFrame:
    """Sums per word: its ``guests`` in the parent, and the ``tables`` of its own restaurant."""
    row = lambda word, guests, tables: F.struct(F.col(word).alias("word"), guests.alias("guests"), tables.alias("tables"))
    none = F.lit(0).cast("long")
    return (pairs.select(F.inline(F.array(row("word", F.col("tables"), none), row("before", none, F.col("tables")))))
            .groupBy("word").agg(F.sum("guests").alias("guests"), F.sum("tables").alias("tables")))


def _seat_rare(pairs: DataFrame, rare: DataFrame, shared: Broadcast, sweeps: range) -> DataFrame:
    """``pairs`` with a word that is not frequent, and their ``tables`` added up over ``sweeps``."""
    schema = "part long, place long, before long, word long, n long, tables long"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            before, word = map(_hashes, batch.columns[2:4])
            fresh = 1.0
            for words, known, found in ((before, model.own, batch["own"]), (word, model.chances, batch["chance"])):
                near = words < len(known)
                value = found.fill_null(0.0).to_numpy(zero_copy_only=False).copy()
                value[near] = known[words[near].astype(np.int64)]
                fresh = fresh * value
            tables = model.seat(before, word, batch["n"].to_numpy(), fresh, sweeps)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(tables)], [c.split()[0] for c in schema.split(", ")])

    return (pairs.join(rare.select(F.col("word").alias("before"), "own"), "before", "left")
            .join(rare.select("word", "chance"), "word", "left")
            .select("part", "place", "before", "word", "n", "own", "chance").mapInArrow(place, schema))


def learn(docs: DataFrame) -> tuple[Model, Broadcast, DataFrame, DataFrame, DataFrame]:
    """Fit the model to the rows of ``doc_id``, ``held_out`` and ``text`` that are not held out.

    Returns it, the model that seats the averaged sweeps, the blocks of all
    texts, the words that are not frequent, and the pair table with the tables
    of pairs that have such a word.
    """
    spark = docs.sparkSession
    counts = saved(count_words(docs.filter("not held_out")), "words")
    seen, types = _sizes(counts, "n")
    fits = np.cumsum(types[::-1])[::-1] <= LOOKUP
    least = int(seen[fits][0]) if fits.any() else int(seen[-1]) + 1 if len(seen) else 1
    common = counts.filter(F.col("n") >= least).toArrow()
    hashes, n = _hashes(common["word"]), common["n"].to_numpy()
    by_rank = np.lexsort((hashes, -n))
    n_tokens, end = int(seen @ types), len(n)
    words = Vocabulary(hashes[by_rank], 1 + n_tokens // PART_WORDS)
    vocabulary = spark.sparkContext.broadcast(words)
    blocks = saved(number_words(docs, vocabulary), "blocks")
    vocabulary.destroy()
    pairs = saved(count_pairs(blocks, words.n_parts), "pairs")

    def sizes(part: int, before: np.ndarray, word: np.ndarray, n: np.ndarray) -> list:
        return list(np.unique(n[n > 0], return_counts=True))

    def once(part: int, before: np.ndarray, word: np.ndarray, n: np.ndarray) -> list:
        found = (n == 1) & ((before >= end) | (word >= end))
        return [before[found].view(np.int64), word[found].view(np.int64), np.ones(found.sum(), np.int64)]

    def often(part: int, before: np.ndarray, word: np.ndarray, n: np.ndarray) -> list:
        at = np.flatnonzero((n > 1) & ((before >= end) | (word >= end)))
        return [np.full(len(at), part), at, before[at].view(np.int64), word[at].view(np.int64), n[at]]

    discount = discount_of(*_add_up(_each_part(pairs, sizes, "n long, types long").groupBy("n").agg(F.sum("types"))))
    rare_pairs = saved(_each_part(pairs, often, "part long, place long, before long, word long, n long"), "rare-pairs")
    any_rare = bool(rare_pairs.head(1))
    is_near = F.col("word").between(0, end - 1)
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    alone = _by_word(_each_part(pairs, once, "before long, word long, tables long")).filter(~is_near)
    # the number of a word that is not frequent is its hash
    fixed = saved(counts.filter(F.col("n") < least).join(alone, "word", "left").select("word", "n", zero("guests"), zero("tables")),
                  "rare-words")
    first = _sum_frequent(pairs, end, lambda before, word, n: n == 1)

    def judged(sums: np.ndarray, seated: DataFrame, times: int) -> tuple[Model, DataFrame]:
        """The model and its rare words after sweeps whose tables add up to ``sums`` and ``seated``."""
        rare = fixed
        if any_rare:
            more = saved(_by_word(seated), "rare-sums")
            near = more.filter(is_near).toArrow()
            sums = sums.copy()
            sums[:, near["word"].to_numpy()] += np.array([near["guests"].to_numpy(), near["tables"].to_numpy()])
            add = lambda c: (F.col(f"a.{c}") + F.coalesce(f"b.{c}", F.lit(0)) / times).alias(c)
            rare = fixed.alias("a").join(more.alias("b"), "word", "left").select("word", "a.n", add("guests"), add("tables"))
        rare = rare.withColumn("guests", F.round("guests").cast("long"))
        guests, tables = first + sums / times
        guests = np.floor(guests + 0.5).astype(np.int64)
        far = _sizes(rare, "guests")
        seen, at = np.unique(np.append(guests, far[0]), return_inverse=True)
        chances = sample_words(seen, np.bincount(at, np.append(np.ones(end), far[1]), len(seen)).astype(np.int64))
        levels = spark.createDataFrame(list(zip(seen.tolist(), chances.tolist())), "guests long, chance double")
        model = Model(words, n[by_rank], STRENGTH + discount * tables, chances[at[:end]], float(chances[-1]), discount,
                      n_tokens, int(types.sum()))
        return model, (rare.join(F.broadcast(levels), "guests")
                       .select("word", "n", (STRENGTH + discount * F.col("tables")).alias("own"), "chance"))

    model, rare = judged(_sum_frequent(pairs, end, lambda before, word, n: (n > 1) & (before < end) & (word < end)),
                         rare_pairs.withColumn("tables", F.lit(1).cast("long")), 1)
    for sweeps in [*(range(s, s + 1) for s in range(BURN_IN)), range(BURN_IN, SWEEPS)]:
        shared = spark.sparkContext.broadcast(model)
        sums = _sum_frequent(pairs, end, lambda *pair: shared.value.seat_frequent(*pair, sweeps))
        seated = _seat_rare(rare_pairs, rare, shared, sweeps)
        if any_rare:
            seated = saved(seated, "rare-seated")
        model, rare = judged(sums, seated, len(sweeps))
        if sweeps.start < BURN_IN:
            shared.destroy()
    if any_rare:
        found = seated.groupBy("part").agg(F.collect_list("place").alias("at"), F.collect_list("tables").alias("tables"))
        pairs = pairs.join(found, "part", "left")
    else:
        none = F.lit(None).cast("array<long>")
        pairs = pairs.select("*", none.alias("at"), none.alias("tables"))
    return model, shared, blocks, saved(rare, "rare-chances"), pairs


def _final_tables(model: Model, before: np.ndarray, word: np.ndarray, n: np.ndarray, at: list | None,
                  tables: list | None) -> np.ndarray:
    """The tables of the pairs of a part, added up over the averaged sweeps; ``at`` are those seated before."""
    sweeps = range(BURN_IN, SWEEPS)
    out = model.seat_frequent(before, word, n, sweeps) + (n == 1) * len(sweeps)
    out[np.array(at or [], np.int64)] = tables or []
    return out


def fit(texts: DataFrame) -> tuple[Model, DataFrame, DataFrame]:
    """Fit the model to the column ``text``; also return all words and all pairs."""
    spark = texts.sparkSession
    model, shared, _, rare, pairs = learn(texts.select(F.lit(None).cast("long").alias("doc_id"), F.lit(False).alias("held_out"), "text"))
    schema = "before long, word long, n long, mass double"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *row, at, tables in rows(batch):
                before, word, n = _pairs_in(*row)
                tables = _final_tables(shared.value, before, word, n, at, tables) / (SWEEPS - BURN_IN)
                yield _batch(schema, before.view(np.int64), word.view(np.int64), n, n - shared.value.discount * tables)

    frequent = pa.table({"word": np.arange(len(model.counts)), "n": model.counts, "own": model.own, "chance": model.chances})
    return (model, spark.createDataFrame(frequent).union(rare),
            pairs.select("before", "word", "n", "at", "tables").mapInArrow(read, schema))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the rows that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (single words with one added to each
    count), ``score`` and ``perplexity`` per token.  A null text is empty; a
    row for which ``held_out`` is null trains.  Without training rows every
    word is unknown.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).cast("string").alias("text"))
    model, seats, blocks, rare, pairs = learn(docs)
    # scores need no hashes of frequent words
    shared = spark.sparkContext.broadcast(model._replace(words=model.words._replace(hashes=model.words.hashes[:0])))
    answers = "block long, part long, n binary, tables binary"
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, *row, asking, places, at, tables in rows(batch):
                before, word, n = _pairs_in(*row)
                tables = _final_tables(seats.value, before, word, n, at, tables)
                for block, place in zip(asking, places):
                    place = np.cumsum(unpack(place)).astype(np.int64)
                    yield _batch(answers, [block], [part], [pack(n[place])], [pack(tables[place])])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for ids, held, n_tokens, words, rare, tokens, counts, tables, *known in rows(batch):
                words, tokens = _block_words(words, rare), unpack(tokens).astype(np.int64)
                near = words[:len(words) - len(rare)].astype(np.int64)
                n, own, chance = (np.append(a[near], np.full(len(rare), other)) for a, other in (
                    (m.counts, 0), (m.own, STRENGTH), (m.chances, m.unknown)))
                if known[0]:
                    at = len(near) + np.array(known[0])
                    n[at], own[at], chance[at] = known[1:]
                before, word, _, pair = block_pairs(words, tokens, m.words.n_parts)
                seen, seated = (np.concatenate([unpack(v) for v in column]).astype(np.int64) for column in (counts, tables))
                mass = seen - m.discount * (seated / (SWEEPS - BURN_IN))
                score = np.log10((mass + own[before] * chance[word]) / (n[before] + STRENGTH))
                base = np.log10((n + 1) / (m.n_tokens + m.n_words + 1))
                starts = np.cumsum([0, *n_tokens[:-1]])
                of_texts = lambda values: np.add.reduceat(values, starts)
                yield _batch(schema, ids, held, n_tokens, of_texts((n > 0)[tokens].astype(np.int64)),
                             np.full(len(ids), m.n_tokens), of_texts(base[tokens]), of_texts(score[pair]))

    answered = (pairs.select("part", "before", "word", "n", "blocks", "places", "at", "tables").mapInArrow(answer, answers)
                .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "n", "tables"))).alias("pairs")))
    known = (blocks.select("block", F.posexplode("rare").alias("at", "word")).join(rare, "word")
             .groupBy("block").agg(F.collect_list(F.struct("at", "n", "own", "chance")).alias("known")))
    return (blocks.join(answered, "block").join(known, "block", "left")
            .select("doc_ids", "held_out", "n_tokens", "words", "rare", "tokens", F.col("pairs.n").alias("counts"), "pairs.tables",
                    "known.at", F.col("known.n").alias("n"), "known.own", "known.chance")
            .mapInArrow(score, schema)
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))


def documents_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all texts of the table ``documents``; a seventh of them, by a hash of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spark.read.parquet(f"{base}/documents.parquet"), held_out)
