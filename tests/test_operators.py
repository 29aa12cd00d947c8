"""Operators against brute-force versions, on rows built by the tests."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F
from jamlens.operators.merge import current_jams, distinct_likes
from jamlens.operators.rank import top_n_per_group
from jamlens.operators.sketches import hash_sample, heavy_hitters

from .conftest import rows


def _entries(seed: int, groups: int, members: int, rows_: int):
    rnd = random.Random(seed)
    # A hot group holds about a third of all rows.
    out = set()
    for _ in range(rows_):
        g = "hot" if rnd.random() < 0.33 else f"g{rnd.randrange(groups)}"
        out.add((g, f"m{rnd.randrange(members)}", rnd.randint(1, 3)))
    return sorted(out)


def _brute_pairs(entries):
    by_group = {}
    for g, m, w in entries:
        by_group.setdefault(g, []).append((m, w))
    out = []
    for g, ms in by_group.items():
        for (a, wa), (b, wb) in itertools.product(ms, ms):
            if a < b:
                out.append((g, a, b, wa, wb))
    return sorted(out)


def test_current_jams_keeps_latest_delivery_in_any_batch_split(spark):
    data = [
        ("f1", 1, "j1", "u1", "a", "old", None, None, None),
        ("f2", 5, "j1", "u1", "a", "new", None, None, None),
        ("f1", 9, "j1", "u1", "a", "mid", None, None, None),
        ("f1", 2, "j2", "u2", "b", "x", None, None, None),
    ]
    schema = "file string, line_no long, jam_id string, user_id string, artist string, title string, creation_date date, link string, track_uri string"
    df = spark.createDataFrame(data, schema)
    got = {r.jam_id: (r.title, r.file, r.line_no) for r in current_jams(df).collect()}
    assert got == {"j1": ("new", "f2", 5), "j2": ("x", "f1", 2)}
    from jamlens.operators.merge import merge_jams

    once = merge_jams(None, df)
    twice = merge_jams(merge_jams(once, df.limit(2)), df)
    assert sorted(rows(once)) == sorted(rows(twice))


def test_distinct_likes_first_delivery(spark):
    df = spark.createDataFrame(
        [("f2", 1, "u", "j"), ("f1", 7, "u", "j"), ("f1", 3, "u", "j"), ("f1", 4, "v", "j")],
        "file string, line_no long, user_id string, jam_id string",
    )
    assert sorted(rows(distinct_likes(df))) == [("u", "j", 3, "f1", 3), ("v", "j", 1, "f1", 4)]


def test_top_n_per_group_with_ties(spark):
    df = spark.createDataFrame([("g", "a", 5), ("g", "b", 5), ("g", "c", 4), ("g", "d", 3), ("h", "e", 1)], "g string, k string, v long")
    got = sorted(rows(top_n_per_group(df, ["g"], [F.desc("v")], 2, ties=True).select("g", "k", "rank")))
    assert got == [("g", "a", 1), ("g", "b", 1), ("h", "e", 1)]


def test_heavy_hitters_error_bound(spark):
    rnd = random.Random(3)
    # Skewed item stream: a few heavy items over a long tail.
    items = [f"h{i}" for i in range(5) for _ in range(400 * (i + 1))] + [f"t{rnd.randrange(3000)}" for _ in range(20000)]
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "k string").repartition(6)
    summary = heavy_hitters(df, ["k"], capacity=50).collect()
    total = [r["count"] for r in summary if r.is_total][0]
    est = {r.k: r["count"] for r in summary if not r.is_total}
    assert total == len(items)
    true = {}
    for x in items:
        true[x] = true.get(x, 0) + 1
    bound = total / 51
    for k, c in true.items():
        assert est.get(k, 0) <= c and c - est.get(k, 0) <= bound


def test_hash_sample_is_reproducible(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    a = {r.k for r in hash_sample(df, "k", 0.1, 5).collect()}
    b = {r.k for r in hash_sample(df.repartition(11), "k", 0.1, 5).collect()}
    c = {r.k for r in hash_sample(df, "k", 0.1, 6).collect()}
    assert a == b and a != c and abs(len(a) - 2000) < 4 * (20000 * 0.1 * 0.9) ** 0.5


def test_lookup_join_equals_plain_join_with_hot_keys(spark):
    from jamlens.operators.skew import lookup_join

    rnd = random.Random(9)
    # One key carries a third of the fact rows; some facts have no dimension row.
    facts = [("hot" if rnd.random() < 0.33 else f"k{rnd.randrange(300)}", i) for i in range(3000)]
    dim = [(f"k{i}", i * 2) for i in range(0, 250)] + [("hot", -1)]
    f = spark.createDataFrame(facts, "key string, v long")
    d = spark.createDataFrame(dim, "key string, w long")
    expected = sorted(rows(f.join(d, "key")))
    assert sorted(rows(lookup_join(f, d, "key", hot_keys=5))) == expected
    assert sorted(rows(lookup_join(f, d, "key", hot_keys=1000))) == expected


def test_format_report_lines(spark):
    from jamlens.sources.reports import TOP_TRACKS_LAYOUT, format_report_lines

    ranking = spark.createDataFrame([("b", "x ", 2), ("a", "", 3)], "artist string, title string, n_jams long")
    got = rows(format_report_lines(ranking, [F.desc("n_jams")], TOP_TRACKS_LAYOUT).orderBy("line_no"))
    assert got == [(1, "Artist, Title, Count"), (2, "a,, 3"), (3, "b,x , 2")]


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_salted_join_equals_plain_join(spark, block_rows):
    from jamlens.operators.skew import salted_join

    rnd = random.Random(11)
    # A key that holds a third of the rows on both sides.
    left = [("hot" if rnd.random() < 0.33 else f"k{rnd.randrange(40)}", i) for i in range(600)]
    right = [("hot" if rnd.random() < 0.33 else f"k{rnd.randrange(40)}", -i) for i in range(90)]
    lf = spark.createDataFrame(left, "key string, a long")
    rf = spark.createDataFrame(right, "key string, b long")
    assert sorted(rows(salted_join(lf, rf, "key", block_rows))) == sorted(rows(lf.join(rf, "key")))
