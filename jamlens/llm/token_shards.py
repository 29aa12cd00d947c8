"""Token ids in succinct, searchable shards.

A shard holds the ids of consecutive documents as a wavelet matrix: one bit
plane per bit of the largest id, the ids stably sorted by each bit in turn.
With the count of ones before each position (rank) and its inverse (select)
the same planes give the id at a place, count an id and find its occurrences.
Shards are the rows of a Parquet table, so Spark's writer commits them.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamlens.llm.columns import read_table, slices
from jamlens.session import scratch_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SHARD_TOKENS = 1 << 19
MEMO_PARTS = 500_000
_EDGE = re.compile(r" (?!\S)|[^\S ] ")  # a blank beside other white space, or at the end
_SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")


class WaveletMatrix:
    """Ids as bit planes, highest bit first; ``zeros`` counts each plane's zeros."""

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n, self.planes = n, planes
        self.zeros = [n - int(np.bitwise_count(p).sum()) for p in planes]
        self._ones: dict[int, np.ndarray] = {}

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        top = int(ids.max()) if len(ids) else 0
        ids, planes = ids.astype(np.uint16 if top < 1 << 16 else np.uint32), []
        for shift in reversed(range(max(1, top.bit_length()))):
            ones = (ids >> shift) & 1 != 0
            planes.append(np.packbits(ones))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.n)

    def rank(self, level: int, i: int) -> int:
        """Ones before position ``i`` of a plane."""
        if level not in self._ones:  # running counts at every byte
            self._ones[level] = np.concatenate([[0], np.cumsum(np.bitwise_count(self.planes[level]), dtype=np.int64)])
        rest = int(self.planes[level][i >> 3]) >> (8 - (i & 7)) if i & 7 else 0
        return int(self._ones[level][i >> 3]) + rest.bit_count()

    def select(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) one or zero of a plane."""
        low, high = 0, self.n
        while low < high:
            mid = (low + high) // 2
            ones = self.rank(level, mid + 1)
            if (ones if bit else mid + 1 - ones) > k:
                high = mid
            else:
                low = mid + 1
        return low

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for level in range(len(self.planes)):
            ones = self.rank(level, i)
            bit = self.rank(level, i + 1) - ones
            value = value << 1 | bit
            i = self.zeros[level] + ones if bit else i - ones
        return value

    def _range(self, token: int) -> tuple[int, int]:
        """Where the id's occurrences stand below the last plane."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        a, b = 0, self.n
        for level in range(len(self.planes)):
            x, y = self.rank(level, a), self.rank(level, b)
            a, b = (self.zeros[level] + x, self.zeros[level] + y) if token >> (len(self.planes) - 1 - level) & 1 else (a - x, b - y)
        return a, b

    def count(self, token: int) -> int:
        a, b = self._range(token)
        return b - a

    def occurrence(self, token: int, k: int) -> int:
        """Position of the id's ``k``-th occurrence, from 0."""
        a, b = self._range(token)
        if not 0 <= k < b - a:
            raise IndexError(k)
        i = a + k
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            i = self.select(level, bit, i - self.zeros[level] if bit else i)
        return i

    def all(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones, above = self._bits(level).view(bool), np.empty_like(values)
            above[~ones] = values[: self.zeros[level]]
            above[ones] = values[self.zeros[level] :] | values.dtype.type(1 << (len(self.planes) - 1 - level))
            values = above
        return values


def write_shard(doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    """The file form: a header, then the document table and the planes, each
    part compressed and preceded by its length."""
    matrix = WaveletMatrix.build(ids)
    parts = [np.asarray(doc_ids, "<i8").tobytes(), np.asarray(lengths, "<u4").tobytes(), *(p.tobytes() for p in matrix.planes)]
    packed = [zstandard.compress(p, 1) for p in parts]
    return struct.pack("<4sIQ", b"WMX1", len(packed), matrix.n) + b"".join(struct.pack("<I", len(p)) + p for p in packed)


def read_shard(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, their numbers of ids, and the searchable ids."""
    magic, n_parts, n = struct.unpack_from("<4sIQ", data)
    if magic != b"WMX1":
        raise ValueError("not a token shard")
    at, parts = 16, []
    for _ in range(n_parts):
        (size,) = struct.unpack_from("<I", data, at)
        parts.append(zstandard.decompress(data[at + 4 : at + 4 + size]))
        at += 4 + size
    return np.frombuffer(parts[0], "<i8"), np.frombuffer(parts[1], "<u4"), WaveletMatrix(n, [np.frombuffer(p, np.uint8) for p in parts[2:]])


class LibraryEncoder:
    """Encodes with the tokenizers library, each distinct part once.

    A byte-level vocabulary never joins a visible character with a single
    blank after it, so texts are cut there. New parts without blanks
    are encoded as one text; each starts where an id's string starts with a blank.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary = self.library.get_vocab()
        self.after_blank = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.after_blank[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # Ġ is the blank
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        firsts, rest = [], []
        for text in texts:
            first, *later = self._parts(text or "")
            firsts.append(first)
            rest.append(later)
        if len(self.known) > MEMO_PARTS:  # forget what was not asked for since the last time
            self.known, self.older = {}, self.known
        new = []
        for part in set(chain.from_iterable(rest)).difference(self.known):
            if part in self.older:
                self.known[part] = self.older[part]
            else:
                new.append(part)
        several = [part for part in new if " " in part]
        new = [part for part in new if " " not in part]
        *ids, joined = self._encoded([*firsts, *(" " + part for part in several), " " + " ".join(new) if new else ""])
        self.known.update(zip(several, ids[len(firsts) :]))
        begins = (np.flatnonzero(self.after_blank[np.frombuffer(joined, np.uint32)]) * 4).tolist()
        self.known.update((part, joined[a:b]) for part, a, b in zip(new, begins, [*begins[1:], len(joined)]))
        return [np.frombuffer(b"".join([first, *map(self.known.__getitem__, parts)]), np.uint32) for first, parts in zip(ids, rest)]

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [array("I", one.ids).tobytes() for one in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    @staticmethod
    def _parts(text: str) -> list[str]:
        """The text, cut at each blank between two visible characters."""
        if text[:1] == " " or _EDGE.search(text):
            return _SINGLE_BLANK.split(text)
        return text.split(" ")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> LibraryEncoder:
    """One encoder for all tasks of a worker process."""
    return LibraryEncoder(definition)


def write_token_shards(docs: DataFrame, folder: str, definition: str, end_id: int = END_ID) -> None:
    """Encode every text and write the shards to ``folder`` by ascending id.

    Each document ends with ``end_id``; null texts hold nothing else. A row
    has the shard (``data``), its ids (``n``), those before it in its part of
    the id range (``before``) and that part's first document (``part``).
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, before = _encoder(shared.value), None, 0
        doc_ids, lengths, ids, n = [], [], [], 0

        def shard() -> pa.RecordBatch:
            row = [[part], [before], [n], [write_shard(doc_ids, lengths, np.concatenate(ids))]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["part", "before", "n", "data"])

        for batch in batches:
            for piece in slices(batch, 1):
                keys = piece.column(0).to_pylist()
                for doc_id, own in zip(keys, encoder.encode(piece.column(1).to_pylist())):
                    part = doc_id if part is None else part
                    doc_ids.append(doc_id)
                    lengths.append(len(own) + 1)
                    ids += [own, np.asarray([end_id], np.uint32)]
                    n += len(own) + 1
                    if n >= SHARD_TOKENS:
                        yield shard()
                        before, doc_ids, lengths, ids, n = before + n, [], [], [], 0
        if n:
            yield shard()

    ordered = docs.filter("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, "part bigint, before bigint, n bigint, data binary").write.option("compression", "none").parquet(folder)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the
    shards: its place among all ids and a checksum of its own."""
    shards = spark.read.parquet(folder)
    # One row for each part of the id range, however many shards it has.
    parts = shards.groupBy("part").agg(F.sum("n").alias("total"))
    starts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("offset"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids, lengths, matrix = read_shard(data.as_py())
                ids, ends = matrix.all().astype("<u4"), np.cumsum(lengths, dtype=np.int64)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(start + ends - lengths), pa.array(lengths.astype(np.int64)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return (
        shards.join(F.broadcast(starts), "part").select((F.col("offset") + F.col("before")).alias("start"), "data")
        .mapInArrow(unpack, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    )


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default that of ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return json.dumps(json.load(file))


def document_token_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token shards and read every document back."""
    folder = scratch_dir(spark, "token-shards")
    write_token_shards(read_table(spark, base_dir, "documents"), folder, tokenizer_definition())
    return read_token_shards(spark, folder)
