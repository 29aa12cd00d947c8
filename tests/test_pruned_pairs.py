"""Pairs of tracks and artists: the same as over all pairs, without shuffling those."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from jamlens.plans import cleaning
from tests.conftest import line_table


def _posts() -> list[tuple[str, str]]:
    rng = random.Random(4)
    return sorted({(f"u{rng.randrange(40):02}", f"t{min(rng.randrange(30), rng.randrange(30)):02}") for _ in range(400)})


def _shared(posts: list[tuple[str, str]]) -> Counter:
    by_user: dict = {}
    for user, item in posts:
        by_user.setdefault(user, []).append(item)
    return Counter(pair for items in by_user.values() for pair in combinations(sorted(items), 2))


def test_facts_shuffle_no_line_addresses_of_likes(spark, tmp_path):
    ids = [f"{i:032x}" for i in range(3)]
    tables = {"likes": [f"{ids[0]}\t{ids[1]}"] * 2, "jams": [f"{ids[1]}\t{ids[2]}\tA\tT\t2012-01-01\t\t"], "follows": [f"{ids[2]}\t{ids[0]}"] * 2}
    for name, lines in tables.items():
        line_table(spark, lines).repartition(1).write.parquet(str(tmp_path / name))
    jams, likes, follows = (spark.read.parquet(str(tmp_path / name)) for name in ("jams", "likes", "follows"))
    facts = cleaning.like_facts_of(jams, likes, follows)
    assert [(r.liker_id, r.poster_id, r.liker_follows_poster) for r in facts.collect()] == [(ids[0], ids[2], True)]
    scans = [line for line in facts._jdf.queryExecution().simpleString().splitlines() if "FileScan" in line]
    assert any("ReadSchema: struct<value:string>" in line for line in scans)
