"""Packed sequences hold every token once, and token ids are those of whole texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lodestar.llm import packing


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as file:
        return file.read()


def whole_text_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check_pieces(rows, texts: list[tuple[int, str | None]], vocabulary: str, capacity: int) -> float:
    """Compare with the tokenizer's ids of whole texts; returns the share of padding."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    want = sorted((doc_id, whole_text_ids(tokenizer, text)) for doc_id, text in texts)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0 and zlib.crc32(r["ids"]) == r["ids_crc32"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"], r["doc_tokens"]].append((r["start"], ids))
    got = [(doc_id, [i for _, ids in sorted(own) for i in ids]) for (doc_id, _), own in pieces.items()]
    assert sorted(got) == want
    for own in sequences.values():
        ends = 0
        for offset, length in sorted(own):
            assert offset == ends
            ends += length
        assert ends <= capacity
    tokens = sum(len(ids) for _, ids in want)
    return 1 - tokens / (capacity * len(sequences))


@pytest.mark.parametrize("capacity", [2048, 100])
def test_every_token_once_with_little_padding(documents, vocabulary, capacity):
    rng = random.Random(3)
    texts = [(k, " ".join(rng.choices(["Some", "words,", "and", "numéros", "42"], k=int(rng.paretovariate(0.7)) % 9000)))
             for k in range(600)]
    rows = packing.pack_documents(documents(texts).repartition(5), vocabulary, capacity).collect()
    assert check_pieces(rows, texts, vocabulary, capacity) < 0.03


def test_odd_texts(documents, vocabulary):
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, "x" * 300_000), (5, "<|endoftext|> is text"), (6, "İSTANBUL ΣΑΣ ẞ J̌ a b"),
             (7, "one\x1cword\x85two"), (8, "it's 'they'll' don't!?.. 日本語")]
    rows = packing.pack_documents(documents(texts).selectExpr("*", "text as ids"), vocabulary).collect()
    check_pieces(rows, texts, vocabulary, packing.CAPACITY)
    assert packing.pack_documents(documents(texts).limit(0), vocabulary).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aZé's.,! \t\n ́İΣ0½日\x1c"), max_size=40))
def test_words_give_the_ids_of_whole_texts(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as file:
        codec = packing.word_tokens(file.read())
    assert np.frombuffer(codec.encode(text), "<u4").tolist() == codec.tokenizer.encode(text, add_special_tokens=False).ids
