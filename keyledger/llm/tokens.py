"""Token ids of texts, cached by word in each Python worker.

For tokenizers that drop white space, a text's ids are those of its words in
order, so the tokenizer library only sees words that a worker has not met
lately.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 1 << 20
PART_BYTES = 1 << 20
#: White space after another character; white space of Unicode beyond ASCII does not count as one.
_SPACE = re.compile(rb"(?<![\t-\r ])(?<!\xc2[\x85\xa0])(?<!\xe1\x9a\x80)(?<!\xe2\x80[\x80-\x8a\xa8\xa9\xaf])"
                    rb"(?<!\xe2\x81\x9f)(?<!\xe3\x80\x80)[\t-\r ]")
#: Letters whose upper and lower case map one to one and that normalizing leaves alone, then punctuation.
PLAIN = re.compile("( ?[A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\xff]+)([.,;:!?]*)")


def _byte_letters() -> dict[str, int]:
    """The visible character that byte-level tokenizers write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


LETTER_BYTES = _byte_letters()
_BYTE_LETTERS = {b: c for c, b in LETTER_BYTES.items()}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def load(content: str) -> Tokenizer:
    """The tokenizer, once per Python worker; tasks run side by side, so it gets one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(content)


def byte_letters(text: str) -> str:
    """The UTF-8 bytes of ``text``, each as the character that stands for it."""
    return text.encode().decode("latin-1").translate(_BYTE_LETTERS)


def model_tokens(tokenizer: Tokenizer, pre_token: str) -> list:
    """The tokens of one pre-token, straight from the tokenizer's model."""
    return tokenizer.model.tokenize(byte_letters(pre_token))


def parts(text: bytes, size: int = PART_BYTES) -> Iterator[bytes]:
    """``text`` in parts of about ``size`` bytes that begin at a run of white space."""
    at = 0
    while at < len(text):
        cut = _SPACE.search(text, at + size)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


class WordIds(dict):
    """The ids of each word as little-endian unsigned 32-bit integers."""

    def __init__(self, content: str):
        self.tokenizer = load(content)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text = word.decode()
        plain = PLAIN.fullmatch(text)
        if plain and plain[2]:
            ids = self[plain[1].encode()] + self[plain[2].encode()]
        elif plain and text != text.lower():
            ids = self[text.lower().encode()]
        else:  # one run of letters is one pre-token
            found = ([t.id for t in model_tokens(self.tokenizer, text)] if plain
                     else self.tokenizer.encode(text, add_special_tokens=False).ids)
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: bytes, end_id: int) -> bytes:
        """The ids of ``text`` and then ``end_id``."""
        ids = [b"".join(map(self.__getitem__, part.split())) for part in parts(text)]
        return b"".join([*ids, np.array([end_id], "<u4").tobytes()])


@lru_cache(maxsize=1)
def word_ids(content: str) -> WordIds:
    """The word cache of this Python worker, for tokenizers that lower-case and drop white space."""
    return WordIds(content)
