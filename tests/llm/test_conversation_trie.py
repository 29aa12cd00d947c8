"""The conversation trie against prefixes listed one by one."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from jamlens.llm import conversation_trie
from jamlens.llm.conversation_trie import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string"


def brute_force(rows, ids=()):
    talks = {c: [] for c in ids}
    for c, turn, role, text in rows:
        talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in talks.items()}
    members = {}
    for c, ts in talks.items():
        for d in range(len(ts) + 1):
            members.setdefault(ts[:d], []).append(c)
    out = []
    for node, own in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = lambda n: [m for m in members if len(m) == len(n) + 1 and m[:-1] == n]
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        ends = ",".join(map(str, sorted(c for c in own if len(talks[c]) == len(node))))
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children(node)),
            sum(not children(m) for m in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


def made_up_turns():
    """Short chat turns made up for the test."""
    rng = random.Random(4)
    rows = []
    for c in range(120):
        for turn in range(rng.randrange(1, 7)):
            text = rng.choice(["hello", "hello  there", "x y\tz", "", None]) if turn < 3 else f"{rng.randrange(4)} more words"
            rows.append((c * 7, rng.choice([turn, turn, turn, None]), rng.choice(["user", "user", None]), text))
    return rows + rows[:9]


@pytest.mark.parametrize("long_turns", [0, 200, 50_000])
def test_equals_listed_prefixes(spark, monkeypatch, long_turns):
    monkeypatch.setattr(conversation_trie, "LONG_TURNS", long_turns)
    monkeypatch.setattr(conversation_trie, "BLOCK", 50)  # so that nodes have several blocks of ids
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS + ", path string").repartition(5)
    ids = spark.createDataFrame([(0,), (3,), (5,), (5,), (None,)], "conv_id bigint")
    assert sorted(map(tuple, prefix_trie(turns, ids).collect()), key=repr) == brute_force(rows, [0, 3, 5])


def test_without_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
    assert prefix_trie(spark.createDataFrame([(None, 1, "user", "hi")], TURNS)).collect() == []


def test_a_very_long_conversation(spark):
    rows = [(c, turn, "user", f"turn {turn}") for c, n in ((5, 3), (2, 300), (9, 290)) for turn in range(n)]
    got = {(r.conv_id, r.depth): r for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert len(got) == 301
    assert (got[2, 290].n_convs, got[2, 291].n_convs, got[2, 3].n_convs, got[2, 0].saved_tokens) == (2, 1, 3, 2 * 290 + 2 * 3)


def test_very_long_text_and_a_single_turn(spark):
    rows = [(1, 0, "user", "word " * 200_000), (2, 0, "user", "word " * 200_000)]
    got = prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows)
