"""Top-k search against all inner products."""

from __future__ import annotations

import math

import numpy as np

from jamlens.llm import nearest


def brute_force(rows, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in usable:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_results_equal_those_of_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATES", 64)
    monkeypatch.setattr(nearest, "QUERIES", 3)
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.2, (8, 40))
    rows = [(i, (centres[i % 8] * rng.choice([0, 1, 1, 3]) + rng.normal(0, 0.05, 40)).astype(np.float32).tolist()) for i in range(400)]
    rows[7] = (7, rows[8][1])
    rows[50], rows[51], rows[52], rows[53] = (50, None), (51, [None] * 40), (52, [float("nan")] * 40), (53, [float("inf")] * 40)
    rows += [(450, [0.5] * 30), (451, []), (500, [1e7] * 40), (501, [-1e7] * 40)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id bigint, embedding array<float>, rank int").repartition(3)
    got = sorted(map(tuple, nearest.top_k(table.filter("vec_id % 50 = 0"), table).collect()))
    assert got == brute_force(rows, 5)


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in nearest.top_k(table.filter("vec_id = 0"), table).collect()] == [(0, 1, 1, 256 * 512)]
    assert nearest.top_k(table.limit(0), table).collect() == nearest.top_k(table, table.limit(0)).collect() == []
