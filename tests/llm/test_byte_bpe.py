"""Byte-level BPE against the tiktoken library."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import tiktoken

from strata.llm import byte_bpe
from strata.llm.byte_bpe import PrefixEncoding, Vocabulary, decode, encode_documents, encoder
from strata.llm.queries import tokenizer_file
from tests.llm.conftest import documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["", " ", "\n", "It's I'll  's\t\tx'd 12345 ½ ²³", "  a  b\n\n c \x85 \xa0 d\x1c\x1fe ", "日本語 のテキスト🙂👩‍👧", "a" * 500,
         "ab" * 200 + "!" * 300, "\r\n\r\n  x", " the end"]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary.from_tiktoken(ranks)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def random_text(rng, n=200):
    return "".join(rng.choice(" \n\taeiouthslrn'.,12ñéß\xa0中") for _ in range(n))


def test_encodes_like_the_library(vocabulary, library, rng):
    encode = encoder(vocabulary)
    for text in TEXTS + [random_text(rng) for _ in range(300)]:
        ids = encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert decode(vocabulary, ids) == text.encode()


def test_appends_and_edits_are_exact(vocabulary, rng):
    for _ in range(60):
        data = random_text(rng, 120).replace(" ", "e").encode()
        grown = PrefixEncoding(vocabulary, data[:50])
        grown.append(data[50:])
        assert grown.last == PrefixEncoding(vocabulary, data).last
        begin = rng.randrange(len(data))
        end = rng.randrange(begin, len(data) + 1)
        again = grown.replace(begin, end, b"edit")
        assert grown.last == PrefixEncoding(vocabulary, data[:begin] + b"edit" + data[end:]).last
        assert again <= len(grown.data) - begin


def test_an_edit_costs_little(vocabulary):
    text = PrefixEncoding(vocabulary, b"something" * 300)
    assert text.replace(20, 21, b"x") < 200


def test_documents(spark, ranks, library):
    docs = documents(spark, [(1, "a text"), (1, "a text"), (None, None), (2, "x" * 5000)], extra="ids n_tokens")
    rows = sorted(encode_documents(docs, ranks).collect(), key=str)
    want = sorted([(i, library.encode_ordinary(t)) for i, t in ((1, "a text"), (1, "a text"), (None, ""), (2, "x" * 5000))],
                  key=lambda x: str(x[0]))
    assert sorted(((r.doc_id, r.ids) for r in rows), key=lambda x: str(x[0])) == want
    assert all(r.n_tokens == len(r.ids) for r in rows)
    digest = encode_documents(docs.where("doc_id = 2"), ranks, digests=True).first()
    assert digest.decoded_sha256 == hashlib.sha256(b"x" * 5000).hexdigest()
    assert encode_documents(docs.limit(0), ranks).count() == 0


def test_a_full_store_of_words_changes_nothing(vocabulary, library, rng, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_WORDS", 3)
    encode = encoder(vocabulary)
    for text in [*TEXTS, *(random_text(rng) for _ in range(20))]:
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode_ordinary(text)
