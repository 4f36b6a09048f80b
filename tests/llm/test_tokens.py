"""Cutting long texts into parts."""

import pytest

from keyledger.llm.token_counts import pieces
from keyledger.llm.tokens import parts


@pytest.mark.parametrize("text", ["x\n\n\ny", "one \t two   three\n\n\n\nfour ", "a\u3000\n\u3000\n b\xa0 \xa0 c", "  \n  x"])
def test_parts_never_cut_a_run_of_white_space(text):
    whole = text.encode()
    for size in range(1, len(whole) + 1):
        cut = list(parts(whole, size))
        assert b"".join(cut) == whole
        assert [p for part in cut for p in pieces(part)] == pieces(whole)
