"""The Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from jamlens.llm import jaccard
from jamlens.llm.components import components


def shingles(text):
    words = (text or "").encode().lower().split()
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j]:
                both = len(sets[i] & sets[j])
                if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                    a, b = sorted((root(i), root(j)))
                    parent[b] = a
    return sorted((i, len(sets[i]), root(i)) for i in ids)


def edited(rng, words, n):
    out = list(words)
    for _ in range(n):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return out


def made_up_corpus(seed):
    """Made-up texts: random ones, chains of edits, many copies of one text,
    tiny ones, and one passage that a third of the texts contain."""
    rng = random.Random(seed)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage, group, texts = text(40), text(120), []
    for n in [1, 3, 5, 7, 8, 9, 10, 11, 12, 14, 20, 40, 90, 200, 700]:
        base = text(n)
        texts += [base, base, [w.upper() for w in base], edited(rng, base, 1), base[:-1], base + text(1)]
    texts += [edited(rng, group, rng.randrange(8)) for _ in range(60)]
    texts += [text(rng.randrange(1, 60)) + passage for _ in range(90)]
    chain = text(150)
    for _ in range(10):
        chain = edited(rng, chain, 2)
        texts.append(chain)
    rows = [" ".join(t) for t in texts] + [None, "", " \n", "one", "ONE", "Éa éa", "a b c"]
    rng.shuffle(rows)
    return list(enumerate(rows, 10))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_those_of_all_pairs(spark, seed):
    rows = made_up_corpus(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, component_id string").repartition(3)
    got = sorted(map(tuple, jaccard.similar_components(docs).collect()))
    assert got == brute_force(rows)


def test_large_group_with_members_out_of_reach(spark):
    """Made-up edits of one text: some members link with no other, some only
    through an edit that they share."""
    rng = random.Random(5)
    base, texts = [f"w{i}" for i in range(150)], []
    for _ in range(150):
        own = edited(rng, base, rng.randrange(9))
        texts.append(own)
        if rng.random() < 0.3:
            texts.append(edited(rng, own, rng.randrange(1, 4)))
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    expected = brute_force(rows)
    assert 10 < len({c for _, _, c in expected}) < 150
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, jaccard.similar_components(docs).collect())) == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert jaccard.similar_components(docs).collect() == []
    assert jaccard.keep_one_of_each(docs).collect() == []


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d e f", None), (1, "A b c d e f", "x"), (2, None, "y"), (4, None, "y")], "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in jaccard.keep_one_of_each(docs).collect()) == [1, 2, 4]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 99)], "a bigint, b bigint")
    got = dict(map(tuple, components(links).collect()))
    assert got == {**{i: 0 for i in range(51)}, 99: 99, 100: 99}
