"""Byte-level BPE against the tokenizer library, character by character and text by text."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from riskgrain.llm import byte_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def bpe():
    return byte_tokens.codec(byte_tokens.ranks_file(os.environ["TOKENIZER_DIR"]))


@pytest.fixture(scope="module")
def library(bpe):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})


def odd_texts() -> list[str]:
    rng = random.Random(5)
    parts = ["'", "s", "t", "re", "ve", "ll", "d", "m", " ", "  ", "\n", "\t", " ", "　", "\x1c", "ab", "É", "日本", "7", "²", "Ⅷ", "!", "..", "'S", "🙂", "é", "\x00", "Ꟛ", "<|endoftext|>"]
    made = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(6000)]
    return ["", "'", "'s", "'r", "a'", " 's", "\n's", "it's''s 's'll'lla", *made, "", "x" * 3000, "ab" * 2000 + " " * 500]


def test_encoding_equals_the_librarys(bpe, library):
    texts = odd_texts()
    ids, ends, counts = bpe.encode(texts)
    for text, a, b in zip(texts, counts, counts[1:], strict=False):
        assert ids[a:b].tolist() == library.encode_ordinary(text), repr(text)
        assert bpe.decode(ids[a:b]) == text.encode()
        if b > a:
            assert ends[b - 1] == len(text.encode()) and bpe.decode(ids[a : a + 1]) == text.encode()[: ends[a]]


def test_report_round_trip(table, bpe, library):
    texts = [*odd_texts()[:300], None, "same", "same", "long text, " * 40_000]
    rows = [*enumerate(texts), (None, "no id"), (7, "an id again")]
    got = byte_tokens.token_report(table(rows, "doc_id long, text string"), byte_tokens.ranks_file(), chars=500).collect()

    def want(doc, text):
        ids = library.encode_ordinary(text or "")
        return doc, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()

    assert sorted(map(repr, map(tuple, got))) == sorted(repr(want(*r)) for r in rows)
    assert byte_tokens.token_report(table([], "doc_id long, text string"), byte_tokens.ranks_file()).count() == 0
