"""Like notifications: likes before their jam, long after it, and restarts."""

from __future__ import annotations

from jamlens.streaming.notifications import stream_like_notifications

from .conftest import line_table

U = [f"{i:032x}" for i in range(1, 9)]
J = [f"{i:032x}" for i in range(101, 109)]


def jam(j, user, title):
    return f"{J[j]}\t{U[user]}\tArtist\t{title}\t2012-01-01\t\t"


def test_matches_across_restarts(spark, tmp_path):
    jams, likes, out = (str(tmp_path / n) for n in ("jams", "likes", "out"))

    def deliver(number, jam_lines, like_lines):
        """Add one made-up file to each folder and run the job."""
        line_table(spark, jam_lines, f"jams-{number}.tsv").coalesce(1).write.mode("append").parquet(jams)
        line_table(spark, like_lines, f"likes-{number}.tsv").coalesce(1).write.mode("append").parquet(likes)
        rows = [tuple(r) for r in stream_like_notifications(spark, jams, likes, out).collect()]
        assert len(rows) == len(set(rows))
        return {(J.index(j), U.index(l), U.index(p), t) for j, l, p, _, t in rows}

    like = lambda user, j: f"{U[user].upper()}\t{J[j]}"
    # A like of a jam that comes later, a poster's own like, a repeated like and bad lines.
    first = deliver(0, [jam(0, 0, "one"), jam(0, 0, "edited"), "bad"], [like(1, 0), like(1, 0), like(0, 0), like(2, 1), "x"])
    assert first == {(0, 1, 0, "one")}
    second = deliver(1, [jam(1, 3, "two")], [like(1, 0)])
    assert second == first | {(1, 2, 3, "two")}
    third = deliver(2, [jam(0, 0, "edited again"), jam(2, 4, "three")], [like(4, 0), like(2, 1), like(5, 7)])
    assert third == second | {(0, 4, 0, "one")}


def test_backlog_is_matched_in_one_batch(spark, tmp_path):
    jams, likes, out = (str(tmp_path / n) for n in ("jams", "likes", "out"))
    for number in range(3):  # made-up deliveries that wait together
        line_table(spark, [jam(number, 0, f"title {number}")], f"jams-{number}.tsv").coalesce(1).write.mode("append").parquet(jams)
        line_table(spark, [f"{U[1 + number]}\t{J[2 - number]}"] * 2, f"likes-{number}.tsv").coalesce(1).write.mode("append").parquet(likes)
    got = {(J.index(r.jam_id), U.index(r.liker_id), r.title) for r in stream_like_notifications(spark, jams, likes, out).collect()}
    assert got == {(2, 1, "title 2"), (1, 2, "title 1"), (0, 3, "title 0")}
    assert len(list((tmp_path / "out" / "_checkpoint" / "commits").glob("[0-9]*"))) == 1
