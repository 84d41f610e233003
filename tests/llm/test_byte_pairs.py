import hashlib
import os
import random

import pytest
import tiktoken

from radiolog.llm import byte_pairs
from radiolog.llm.byte_pairs import DEFAULT_RANKS, SPLIT, Vocabulary, decode_ids, encode_texts, tokenized_documents


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})


def odd_texts():
    """Made-up texts: all kinds of characters, long words and runs of one character."""
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    pieces = [" ", "  ", "\n", "　", " ", "don't", "WE'LL", "42", "½", "Zürich", "é", "漢字", "\U0001f642", "<|endoftext|>", "\0", "..."]
    texts = [None, "", " ", "a" * 3000, "=" * 201, " " * 500 + "x", "".join(rng.choices(letters, k=5000)), "".join(rng.choices("ab", k=2000))]
    texts += ["".join(rng.choices(pieces + list(letters), k=rng.randint(1, 60))) for _ in range(300)]
    return texts + ["".join(chr(c) for c in range(1, 0x3000)), "".join(rng.choices(pieces, k=30_000))]


def test_ids_equal_those_of_the_reference_library(spark, vocabulary, reference):
    rows = [(i, t, 1) for i, t in enumerate(odd_texts())] + [(None, "no id", 2), (9, "again", 3), (9, "again", 3)]
    encoded = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids int"), vocabulary)
    got = decode_ids(encoded, vocabulary).collect()
    assert [(r.doc_id, r.ids) for r in got] == [(i, reference.encode_ordinary(t or "")) for i, t, _ in rows]
    assert [bytes(r.decoded).decode() for r in got] == [t or "" for _, t, _ in rows]


def test_both_ways_to_contract_a_word_agree(vocabulary, reference):
    encoder = byte_pairs._Encoder(vocabulary)
    rng = random.Random(8)
    words = [" " + "".join(rng.choices("aeinrsté漢", k=rng.randint(2, 60))) for _ in range(500)]
    assert encoder.ids(words) == [encoder._long_word(w.encode()) for w in words]


def test_long_texts_are_cut_between_words(reference, monkeypatch):
    monkeypatch.setattr(byte_pairs, "TEXT_STEP", 50)
    for text in filter(None, odd_texts()):
        pieces = list(byte_pairs._pieces(text))
        assert "".join(pieces) == text
        assert [i for piece in pieces for i in reference.encode_ordinary(piece)] == reference.encode_ordinary(text)


def test_unknown_and_missing_ids_decode_to_nothing(spark, vocabulary):
    rows = [([vocabulary.ranks[b"a"], None, 10**9, vocabulary.ranks[b"b"]], "x"), ([], "x"), (None, "x")]
    got = decode_ids(spark.createDataFrame(rows, "ids array<int>, decoded string"), vocabulary).collect()
    assert [bytes(r.decoded) for r in got] == [b"ab", b"", b""]


def test_documents_table(spark, sf001, reference):
    want = set()
    for d in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        ids = reference.encode_ordinary(d.text or "")
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), d.text or "")]
        want.add((d.doc_id, len(ids), *sha))
    assert {tuple(r) for r in tokenized_documents(spark, sf001).collect()} == want


def test_empty_table(spark, vocabulary):
    assert decode_ids(encode_texts(spark.createDataFrame([], "doc_id long, text string"), vocabulary), vocabulary).collect() == []
