"""Token shards: the library's ids, exact round trips and searches."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from jamlens.llm import token_shards as T


@pytest.mark.parametrize("top,n", [(1, 1), (2, 9), (50_000, 3000), (100_000, 500), (3, 4000)])
def test_wavelet_matrix(top, n):
    ids = np.random.default_rng(top).integers(0, top, n).astype(np.uint32)
    _, _, matrix = T.read_shard(T.write_shard([1], [n], ids))
    assert matrix.all().tolist() == ids.tolist()
    assert [matrix.access(i) for i in range(0, n, 7)] == ids[::7].tolist()
    for token in {0, int(ids[0]), int(ids[-1]), top, top * 9}:
        places = np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == len(places)
        assert [matrix.occurrence(token, k) for k in range(len(places))][:50] == places[:50]
        with pytest.raises(IndexError):
            matrix.occurrence(token, len(places))


def test_documents_come_back_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(T, "SHARD_TOKENS", 40)
    definition = T.tokenizer_definition()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    texts = ["the cat  sat", None, "", " é\n x ", "<|endoftext|> it's", "a b " * 99, "　日本 語", "x\x1c y \x85 z"] * 5
    rows = [(i * 3 % 41, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int").repartition(4)
    T.write_token_shards(docs, str(tmp_path / "shards"), definition)
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.asarray([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, T.read_token_shards(spark, str(tmp_path / "shards")).collect())) == expected


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    T.write_token_shards(docs, str(tmp_path / "shards"), T.tokenizer_definition())
    assert T.read_token_shards(spark, str(tmp_path / "shards")).collect() == []
