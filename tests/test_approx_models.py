"""Approximate, sampled and learned jobs: bounds, laws and shapes."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from jamlens.plans import approximate

from .conftest import rows, write_line_tables

# Made-up ids for the test: 32 hex characters each.
U = [f"{i:032x}" for i in range(1, 200)]
J = [f"{i:032x}" for i in range(1000, 9000)]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Jams where a few user pairs share almost all of their tracks."""
    rnd = random.Random(5)
    jams = ["jam_id\tuser_id\tartist\ttitle\tcreation_date\tlink\ttrack_uri"]
    sets = {}
    k = 0
    for u in range(40):
        base = sets.get(u - 1) if u % 2 and rnd.random() < 0.8 else None
        if base is not None:
            tracks = set(base)
            if rnd.random() < 0.5:
                tracks.pop()
            tracks.add(rnd.randrange(400))
        else:
            tracks = {rnd.randrange(400) for _ in range(rnd.randint(4, 12))}
        sets[u] = tracks
        for t in sorted(tracks):
            jams.append(f"{J[k]}\t{U[u]}\tArtist {t % 37}\tSong {t}\t2013-0{1 + k % 9}-1{k % 9}\t\t")
            k += 1
    likes = ["user_id\tjam_id"] + [f"{U[rnd.randrange(60)]}\t{J[rnd.randrange(k)]}" for _ in range(900)]
    folder = write_line_tables(spark, str(tmp_path_factory.mktemp("built")), jams, likes, [])
    return folder, sets


def test_sample_is_seeded_and_stratified(spark, sf001):
    a = approximate.sample_jams_by_year(spark, sf001, seed=1)
    b = approximate.sample_jams_by_year(spark, sf001, seed=1)
    assert sorted(rows(a)) == sorted(rows(b))
    assert a.select("jam_id").distinct().count() == a.count()
    assert set(a.columns) >= {"jam_id", "file", "line_no", "year"}


def test_quantiles_are_monotone_observed_values(spark, sf001):
    got = rows(approximate.approx_likes_quantiles(spark, sf001).orderBy("q"))
    assert [q for q, _ in got] == [0.5, 0.9, 0.99, 0.999]
    values = [v for _, v in got]
    assert values == sorted(values)
