"""The kept tables: any split and order of deliveries, and runs that stop half-way."""

from __future__ import annotations

import itertools

import pytest

from jamlens.plans import cleaning, store
from jamlens.sources.store import Store

from .conftest import line_table, rows

U = [f"{i:032x}" for i in range(1, 9)]
J = [f"{i:032x}" for i in range(101, 140)]


def same(a, b):
    return sorted(map(repr, rows(a))) == sorted(map(repr, rows(b)))


def jam(j, title, user=0, day="2012-01-01"):
    return f"{J[j]}\t{U[user]}\tArtist\t{title}\t{day}\t\t"


@pytest.fixture
def deliveries(spark):
    """Three small deliveries of each input, made up for the test, with bad and repeated lines."""
    jams = [[jam(0, "a"), jam(1, "a"), "bad"], [jam(0, "b"), jam(1, "a"), ""], [jam(0, "a"), jam(2, "x", 3, "yesterday")]]
    likes = [[f"{U[0]}\t{J[0]}", f"{U[1]}\t{J[0]}"], [f"{U[0]}\t{J[0]}", "x\ty"], [f"{U[2]}\t{J[9]}"]]
    log = [[f"{U[0]}\t{J[0]}\t2012-03-0{k} 10:00:00", f"{U[k]}\t{J[1]}"] for k in (3, 1, 2)]
    follows = [[f"{U[0]}\t{U[1]}"], [f"{U[0]}\t{U[1]}", f"{U[2]}\t{U[2]}"], [f"{U[3]}\t{U[1]}", "short"]]
    named = {"jam_lines": jams, "like_lines": likes, "like_log_lines": log, "follower_lines": follows}
    return [{n: line_table(spark, files[k], f"{n}-{k}.tsv") for n, files in named.items()} for k in range(3)]


def together(parts):
    out = dict(parts[0])
    for part in parts[1:]:
        out = {n: df.unionByName(part[n]) for n, df in out.items()}
    return out


def test_of_two_runs_at_once_one_fails(spark, tmp_path, deliveries):
    root = str(tmp_path / "store")
    first, second = Store(spark, root).begin(), Store(spark, root).begin()
    for run in (first, second):
        run.replace("t", spark.range(3))
    first.commit()
    with pytest.raises(RuntimeError):
        second.commit()


def test_history_is_the_same_for_every_order_of_deliveries(spark, tmp_path, deliveries):
    whole = store.merge_jam_history(spark, together(deliveries)["jam_lines"], str(tmp_path / "whole"))
    assert sorted((r.jam_id, r.version, r.title, r.from_file[-5], (r.to_file or "--")[-5:-4]) for r in whole.collect()) == [
        (J[0], 1, "a", "0", "1"), (J[0], 2, "b", "1", "2"), (J[0], 3, "a", "2", ""), (J[1], 1, "a", "0", ""), (J[2], 1, "x", "2", ""),
    ]
    for order in ([0, 1, 2], [2, 1, 0], [2, 0, 1, 0]):
        root = str(tmp_path / "-".join(map(str, order)))
        for k in order:
            got = store.merge_jam_history(spark, deliveries[k]["jam_lines"], root)
        assert same(got, whole), order


def test_merging_jams_again_changes_nothing(spark, tmp_path, deliveries):
    root = str(tmp_path / "jams")
    for k in (1, 0, 2, 1):
        got = store.merge_jam_delivery(spark, deliveries[k]["jam_lines"], root)
    assert same(got, cleaning.current_jams_of(together(deliveries)["jam_lines"]).select(got.columns))
