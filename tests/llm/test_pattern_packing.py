"""Pattern packing: whole and gapless windows, and few of them. Texts are made up for the tests."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyledger.llm.pattern_packing import fit_counts, pack_by_patterns, patterns, plan_windows
from keyledger.llm.tokens import tokenizer_file

WORD = "word_bpe_49k.json"


@settings(max_examples=150, deadline=None)
@given(st.sampled_from([8, 64, 100]), st.dictionaries(st.integers(1, 100), st.integers(1, 50), max_size=20))
def test_plans_hold_every_piece_once(window, lengths):
    lengths = {k: n for k, n in lengths.items() if k <= window}
    held = Counter()
    for pattern, times in plan_windows(lengths, window, classes=8):
        assert times > 0 and sum(k * n for k, n in pattern.items()) <= window
        held.update({k: n * times for k, n in pattern.items()})
    assert held == Counter(lengths)


def test_plans_need_few_windows():
    lengths = np.clip(np.random.default_rng(1).lognormal(6.5, 1, 50_000).astype(int), 1, 4096)
    plan = plan_windows(dict(Counter(lengths.tolist())))
    assert sum(times for _, times in plan) <= 1.002 * -(-lengths.sum() // 4096)


def test_fit_is_the_nearest_without_negative_entries():
    rng = np.random.default_rng(2)
    for _ in range(30):
        a, b = rng.integers(0, 4, (6, 9)).astype(float), rng.integers(0, 50, 6).astype(float)
        x = fit_counts(a, b)
        slope = a.T @ (a @ x - b)  # at the least error no entry can gain by growing, and used ones are level
        assert (x >= 0).all() and (slope > -1e-6).all() and abs(slope @ x) < 1e-5
    assert list(patterns(4, 2)) == [(4,), (3, 1), (2, 2)]


def test_documents_are_packed_whole(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abdeinorst", k=rng.randint(1, 8))) for _ in range(300)]
    texts = {i: " ".join(rng.choices(words, k=rng.choice([3, 40, 300, 1500]))) for i in range(150)}
    texts |= {150: None, 151: "", 152: " ".join(rng.choices(words, k=12_000)), 153: "a"}
    rows = [(i, t, 1) for i, t in texts.items()] + [(153, "a", 2), (None, "b", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5)
    windows, documents = defaultdict(list), defaultdict(list)
    for p in pack_by_patterns(docs, tokenizer_file(WORD), 1).collect():
        windows[p.sequence_id].append(p)
        documents[p.doc_id].append(p)
    library = Tokenizer.from_str(tokenizer_file(WORD))
    for i, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want = [(k, 4096 * k, len(own := ids[4096 * k:4096 * (k + 1)]), zlib.crc32(np.array(own, "<u4").tobytes()))
                for k in range(-(-len(ids) // 4096))] * (2 if i == 153 else 1)
        assert sorted((p.piece, p.start, p.length, p.ids_crc32) for p in documents[i]) == want
    assert len(documents[None]) == 1
    for own in windows.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 4096
    assert len(windows) <= 1.05 * sum(p.length for own in windows.values() for p in own) / 4096 + 1
    assert pack_by_patterns(docs.limit(0), tokenizer_file(WORD), 1).count() == 0
