"""Toxicity: accuracy on held-out rows and unseen misspellings. The insult is
a made-up word."""

from __future__ import annotations

import random

import numpy as np

from jamlens.llm import toxicity as T


def made_up_rows(seed, n):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "ne", "ti", "lo", "ru", "se"]) for _ in range(rng.randrange(1, 4)))
    rows = []
    for i in range(n):
        words, toxic = [word() for _ in range(rng.randrange(5, 80))], i % 4 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["grawlix", "grawlixes", "Grawlixy"]))
        rows.append((" ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy_and_misspellings():
    model = T.train(*map(list, zip(*made_up_rows(1, 600))))
    texts, labels = zip(*made_up_rows(2, 300))
    assert ((T.score_texts(model, list(texts)) >= 0.7) == np.asarray(labels)).mean() > 0.97
    assert T.score_texts(model, ["ba neti grawlixx lo", "tine baba"]).tolist()[0] > 0.5


def test_documents(spark):
    rows = [(i, t, y) for i, (t, y) in enumerate(made_up_rows(3, 400))]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows] + [(900, None, 0.0), (901, "", 0.0), (902, " .", 0.0)], "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(901, None), (5000, 1)], "doc_id bigint, toxic int")
    model = T.fit_toxicity(docs, labels)
    got = {r.doc_id: (r.score, r.predicted) for r in T.score_toxicity(docs, model).collect()}
    assert got[900] == got[901] == got[902] == (0.0, 0)
    assert sum(got[i][1] == y for i, _, y in rows) > 390
    kept = {r.doc_id for r in T.drop_toxic(docs, model).collect()}
    assert kept == {i for i, (_, predicted) in got.items() if not predicted}


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    model = T.fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert [tuple(r) for r in T.score_toxicity(docs, model).collect()] == [(1, 0.0, 0)]
    assert T.drop_toxic(docs.limit(0), model).collect() == []
