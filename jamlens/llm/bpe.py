"""Byte-level BPE encoding and decoding with a two-tier lookup.

Pre-tokens that are in the vocabulary resolve at once through a minimal
perfect hash: one displacement and one slot per token, without collisions or
free slots. Other pre-tokens start as single bytes in a linked list; a heap
yields the adjacent pair of lowest rank to merge until none is left.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from jamlens.llm.columns import map_texts, read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The pre-token pattern that the vocabulary was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
MEMO_WORDS = 250_000


class PerfectHash:
    """Minimal perfect hash of distinct byte strings to their positions.

    Keys fall into buckets; the fullest buckets first look for a displacement
    that moves all their keys to free slots (Belazzougui et al., ESA 2009).
    """

    def __init__(self, keys: list[bytes]):
        self.n, self.n_buckets = len(keys), len(keys) // 4 + 1
        buckets: list[list[tuple[int, int]]] = [[] for _ in range(self.n_buckets)]
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            buckets[h % self.n_buckets].append((h, i))
        self.moves, self.slots = [0] * self.n_buckets, [-1] * self.n
        free = self.n - 1
        for b in sorted(range(self.n_buckets), key=lambda b: -len(buckets[b])):
            own = buckets[b]
            if len(own) == 1:  # any free slot serves: name it directly
                while self.slots[free] >= 0:
                    free -= 1
                self.moves[b], self.slots[free] = -free - 1, own[0][1]
            elif own:
                move = 0
                while True:
                    places = {self._place(h, move) for h, _ in own}
                    if len(places) == len(own) and all(self.slots[p] < 0 for p in places):
                        break
                    move += 1
                self.moves[b] = move
                for h, i in own:
                    self.slots[self._place(h, move)] = i

    def _place(self, h: int, move: int) -> int:
        return (((h ^ (move * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 >> 40) & 0xFFFFFFFFFF) % self.n

    def position(self, key: bytes) -> int:
        """The key's position; for any other string, that of some key."""
        h = xxhash.xxh3_64_intdigest(key)
        move = self.moves[h % self.n_buckets]
        return self.slots[-move - 1 if move < 0 else self._place(h, move)]


class BytePairEncoder:
    """Encodes and decodes with the ranks of a vocabulary, without special tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = list(ranks)
        self.ids = list(ranks.values())
        self.hash = PerfectHash(self.tokens)
        self.by_id = dict(zip(self.ids, self.tokens))
        self.names = {i: str(i) for i in self.ids}
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        self._start()

    def _start(self) -> None:
        self.pattern = regex.compile(PATTERN)
        self.merges = _Merges(self)
        self.pretokens = _Pretokens(self)
        self.first, self.later = _Parts(self, ""), _Parts(self, " ")

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k in ("tokens", "ids", "hash", "by_id", "names", "bytes")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def rank(self, token: bytes) -> int | None:
        at = self.hash.position(token)
        return self.ids[at] if self.tokens[at] == token else None

    def encode_pretoken(self, piece: bytes) -> list[int]:
        whole = self.rank(piece)
        if whole is not None:
            return [whole]
        ids = [self.bytes[b] for b in piece]
        n, merges = len(ids), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # Heap entries are the merged token, which is also its rank, and the
        # place of its left half, in one number.
        heap = [m << 32 | i for i in range(n - 1) if (m := merges[ids[i] << 32 | ids[i + 1]]) >= 0]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            token, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if ids[i] < 0 or j >= n or merges[ids[i] << 32 | ids[j]] != token:
                continue  # one side has been merged meanwhile
            ids[i], ids[j] = token, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (m := merges[token << 32 | ids[k]]) >= 0:
                    heappush(heap, m << 32 | i)
            if (h := before[i]) >= 0 and (m := merges[ids[h] << 32 | token]) >= 0:
                heappush(heap, m << 32 | h)
        return [t for t in ids if t >= 0]

    def encode_part(self, text: str) -> tuple[int, ...]:
        pieces = self.pattern.findall(text)
        if len(pieces) == 1:
            return self.pretokens[pieces[0]]
        return tuple(chain.from_iterable(map(self.pretokens.__getitem__, pieces)))

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text.

        No pre-token crosses from a visible character to a single blank, so
        the parts between such blanks are encoded separately, each once.
        """
        parts = text.split(" ")
        try:
            return [*self.first[parts[0]], *chain.from_iterable(map(self.later.__getitem__, parts[1:]))]
        except _NotSeparate:
            parts = _SINGLE_BLANK.split(text)
            return [*self.encode_part(parts[0]), *chain.from_iterable(self.encode_part(" " + p) for p in parts[1:])]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.by_id.__getitem__, ids))


class _NotSeparate(Exception):
    """A part that is empty or has white space at an end."""


class _Merges(dict):
    """By two adjacent tokens, in one number: the token they merge into, or -1."""

    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, pair: int) -> int:
        if len(self) > 1_000_000:
            self.clear()
        found = self.encoder.rank(self.encoder.by_id[pair >> 32] + self.encoder.by_id[pair & 0xFFFFFFFF])
        self[pair] = found = -1 if found is None else found
        return found


class _Memo(dict):
    """Remembers recent results: what was not asked for since the memo last
    filled up is forgotten when it fills up again."""

    def __init__(self):
        super().__init__()
        self.older: dict = {}

    def __missing__(self, part: str) -> tuple[int, ...]:
        ids = self.older.get(part)
        if ids is None:
            ids = self.compute(part)
        if len(part) < 60:
            if len(self) >= MEMO_WORDS:
                self.older = dict(self)
                self.clear()
            self[part] = ids
        return ids


class _Pretokens(_Memo):
    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self.encoder = encoder

    def compute(self, piece: str) -> tuple[int, ...]:
        return tuple(self.encoder.encode_pretoken(piece.encode("utf-8", "replace")))


class _Parts(_Memo):
    def __init__(self, encoder: BytePairEncoder, lead: str):
        super().__init__()
        self.encoder, self.lead = encoder, lead

    def compute(self, part: str) -> tuple[int, ...]:
        if not part or part[0].isspace() or part[-1].isspace():
            raise _NotSeparate
        return self.encoder.encode_part(self.lead + part)


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    rows = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in rows}


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, token_ids)`` of every row's whole text.

    Null texts encode like empty ones, to no ids. ``path`` names a
    ``.tiktoken`` file; by default that of ``TOKENIZER_DIR``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(BytePairEncoder(load_ranks(vocabulary_path(path))))

    def encode(ids: list, texts: list) -> dict:
        return {"doc_id": ids, "token_ids": [shared.value.encode(t or "") for t in texts]}

    return map_texts(docs, encode, "doc_id bigint, token_ids array<int>")


def round_trips(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode every text and decode its ids again, in one pass: the number of
    ids and checksums of the ids and of the decoded bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(BytePairEncoder(load_ranks(vocabulary_path(path))))

    def run(keys: list, texts: list) -> dict:
        encoder, out = shared.value, {"doc_id": keys, "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for text in texts:
            ids = encoder.encode(text or "")
            out["n_tokens"].append(len(ids))
            out["ids_sha256"].append(hashlib.sha256(",".join(map(encoder.names.__getitem__, ids)).encode()).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(encoder.decode(ids)).hexdigest())
        return out

    return map_texts(docs, run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and checksums of all documents, encoded and decoded."""
    return round_trips(read_table(spark, base_dir, "documents"))
