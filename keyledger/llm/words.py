"""Words of a text as 64-bit hashes, for operators that compare word sequences.

A word is a run of characters other than space and the control characters 9 to
13, the white space at which ``bytes.split`` cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

CACHED_WORDS = 1 << 19


class WordHashes(dict):
    """Hashes of the words seen lately by a Python worker; its size is bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        h = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = h
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        """The hash of every word, in order."""
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive words, by its first word."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count]
    return mix(out)


def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch, one at a time, with strings as UTF-8 bytes (null: empty)."""
    for i in range(batch.num_rows):
        yield tuple(_value(column[i]) for column in batch.columns)


def _value(cell: pa.Scalar) -> object:
    if not isinstance(cell, (pa.StringScalar, pa.LargeStringScalar)):
        return cell.as_py()
    return cell.as_buffer().to_pybytes() if cell.is_valid else b""
