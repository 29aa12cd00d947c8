"""The BPE encoder against the tiktoken library."""

from __future__ import annotations

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from jamlens.llm import bpe

RANKS = bpe.load_ranks(bpe.vocabulary_path())
LIBRARY = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=RANKS, special_tokens={})
ENCODER = bpe.BytePairEncoder(RANKS)
ODD = ["", " ", "  a", "a  b", "a \n b", "a  b", "it's we'll' ll", "\x1c a\x1cb \x85c", "x" * 5000, "ab " * 3000, "日本 語　x", "<|endoftext|>", "a  b", "é" * 99, "\r\n\t x ", "12 345,6 7", "👩‍👩‍👧 zz"]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(text):
    assert ENCODER.encode(text) == LIBRARY.encode_ordinary(text)
    assert ENCODER.decode(ENCODER.encode(text)) == text.encode()


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sltheING19., \x1c\x85é"), st.characters(blacklist_categories=["Cs"]))))
def test_any_text(text):
    ids = ENCODER.encode(text)
    assert ids == LIBRARY.encode_ordinary(text)
    assert ENCODER.decode(ids) == text.encode()


def test_perfect_hash_is_minimal():
    assert sorted(ENCODER.hash.slots) == list(range(len(RANKS)))
    assert all(ENCODER.rank(t) == r for t, r in RANKS.items())
    assert ENCODER.rank(b"no such token here") is None


def test_documents(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "Is the the", 6), (2, "Is the the", 6)], "doc_id bigint, text string, n_tokens int")
    empty = hashlib.sha256(b"").hexdigest()
    got = sorted(map(tuple, bpe.round_trips(docs).collect()))
    ids = LIBRARY.encode_ordinary("Is the the")
    row = (2, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(b"Is the the").hexdigest())
    assert got == [(1, 0, empty, empty), row, row]
    assert [r.token_ids for r in bpe.encode_documents(docs).orderBy("doc_id").collect()] == [[], ids, ids]
    assert bpe.round_trips(docs.limit(0)).collect() == []
