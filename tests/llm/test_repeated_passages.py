"""Removal of repeated passages against a dictionary of all byte strings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from jamlens.llm import repeated_passages
from jamlens.llm.repeated_passages import LENGTH, drop_repeated_passages, sort_suffixes


def brute_force(docs):
    first = {}
    for d, t in docs:
        b = (t or "").encode()
        for i in range(len(b) - LENGTH + 1):
            s = b[i : i + LENGTH]
            first[s] = min(first.get(s, d), d)
    out = []
    for d, t in docs:
        b = (t or "").encode()
        gone = [False] * len(b)
        for i in range(len(b) - LENGTH + 1):
            if first[b[i : i + LENGTH]] < d:
                gone[i : i + LENGTH] = [True] * LENGTH
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((d, bytes(x for x, g in zip(b, gone) if not g), sum(gone), spans))
    return sorted(out)


def made_up_documents():
    """Words made up for the test, with passages, copies and long runs shared."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [prose(n) for n in (8, 9, 10, 12, 40)] + ["=" * 49, "=" * 50, "=" * 300, "ab" * 60]
    docs = [(i, prose(rng.randrange(30)) + rng.choice(shared) + prose(rng.randrange(30)) + rng.choice(shared)) for i in range(0, 240, 2)]
    docs += [(i + 1, t) for i, t in docs[::4]] + [(900, None), (901, ""), (902, "x" * 49), (903, "x" * 50), (904, "x" * 50), (905, docs[3][1] * 40)]
    return docs


@pytest.mark.parametrize("wide", [2_000, 3])
def test_equals_brute_force(spark, monkeypatch, wide):
    monkeypatch.setattr(repeated_passages, "WIDE", wide)
    docs = made_up_documents()
    table = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id bigint, text string, copy string, key int").repartition(5)
    got = sorted((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in drop_repeated_passages(table).collect())
    assert got == brute_force(docs)


def test_repeated_ids_and_rows_without_one(spark):
    a, b, c = ("".join(random.Random(k).choices("abcdefgh ", k=120)) for k in range(3))
    table = spark.createDataFrame([(1, a), (1, a), (1, b), (2, b + c), (2, a), (None, a)], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in drop_repeated_passages(table).collect())
    assert got == sorted([(1, a), (1, a), (1, b), (2, c), (2, ""), (0, a)])


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_suffixes_come_in_order():
    rng = np.random.default_rng(2)
    unit = rng.integers(97, 99, 400).astype(np.uint8)
    text = np.concatenate([unit, unit[:300], rng.integers(0, 256, 500).astype(np.uint8), unit, np.zeros(200, np.uint8)])
    suffixes = np.arange(len(text) - LENGTH + 1)
    order, first = sort_suffixes(text, suffixes, np.zeros(len(suffixes), np.int64))
    found = [text[i : i + LENGTH].tobytes() for i in order]
    assert found == sorted(found) and sorted(order.tolist()) == suffixes.tolist()
    assert first.tolist() == [i == 0 or found[i] != found[i - 1] for i in range(len(found))]
