import random
import tracemalloc

import numpy as np
import pyarrow as pa

from radiolog.llm import words as W


def hashes(texts):
    data, offsets = W.text_bytes(pa.array(texts))
    found, first = W.hashed_words(data, offsets, W.NOT_SPACE)
    return [found[a:b].tolist() for a, b in zip(first, first[1:])]


def test_equal_words_have_equal_hashes_wherever_they_stand():
    rng = random.Random(2)
    known = ["a", "b", "ab", "ba", "aa", "aaa", "Zürich", "漢字", "x" * 200_000, "y" + "x" * 199_999]
    texts = [" ".join(rng.choices(known[:8], k=rng.randint(0, 50))) for _ in range(50)] + [None, "", "  "]
    texts += [" ".join(known), "pad " * 70_000 + " ".join(known), "AB aB"]
    got = hashes(texts)
    names = {}
    for text, found in zip(texts, got):
        own = (text or "").split()
        assert len(own) == len(found)
        for word, h in zip(own, found):
            lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
            assert names.setdefault(h, lowered) == lowered
    assert len(names) == len(set(names.values())) == len(known) + 1


def test_memory_for_a_text_of_40_mb():
    data = np.frombuffer(b"seven letters or so " * 2_000_000, dtype=np.uint8)
    tracemalloc.start()
    found, _ = W.hashed_words(data, np.array([0, len(data)]), W.NOT_SPACE)
    peak, left = tracemalloc.get_traced_memory()[1], tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(found) == 8_000_000
    assert peak < 12 * len(data) and left < 2.5 * len(data)
