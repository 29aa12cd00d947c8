"""Search suggestions and the spread of tracks, on small tables made up for the test."""

from __future__ import annotations

from jamlens.plans import discovery

from .conftest import rows

TRACKS = "artist_key string, title_key string, n_jams bigint, track_artist_key string, track_title_key string, n_track_jams bigint"
JAMS = "user_id string, artist string, title string, creation_date string"


def test_suggestions_by_the_rules(spark):
    """Long names that part late, one name within another, and a track with two spellings."""
    long = "la " * 30
    names = [("abba", "waterloo", 3), ("abba", "water", 5), ("the abba", "waterloo", 1), (long + "x", long, 2), (long + "y", "é😀", 2), ("é", "é😀a", 9)]
    tracks = [(a, t, n, *(("abba", "waterloo", 4) if t == "waterloo" else (a, t, n))) for a, t, n in names]
    matches: dict[str, set] = {}
    for a, t, _, *track in tracks:
        for name in (a, t):
            for i in range(1, len(name) + 1):
                matches.setdefault(name[:i], set()).add(tuple(track))
    expected = {
        (typed, rank, *track, len(own))
        for typed, own in matches.items() if len(typed) == 1 or len(own) < len(matches[typed[:-1]])
        for rank, track in enumerate(sorted(own, key=lambda t: (-t[2], t[0].encode(), t[1].encode()))[:2], 1)
    }
    got = rows(discovery.search_suggestions_of(spark.createDataFrame(tracks, TRACKS), n=2))
    assert len(got) == len(set(got)) and set(got) == expected
    assert rows(discovery.search_suggestions_of(spark.createDataFrame([], TRACKS))) == []


def test_long_chain_and_ties(spark):
    chain = [(f"u{i:02}", "A", "T", f"2012-01-{i + 1:02}") for i in range(30)]
    others = [("x", "a", "t!", "2012-01-05"), ("y", "A", "T", "2012-02-01"), ("z", "A", "other", "2012-02-01"), ("x", "A", "T", "2012-03-01"), ("w", "A", "T", None)]
    jams = spark.createDataFrame(chain + others, JAMS).withColumn("creation_date", discovery.F.to_date("creation_date"))
    follows = [(f"u{i:02}", f"u{i + 1:02}") for i in range(29)] + [("u04", "y"), ("x", "y"), ("w", "y"), ("u00", "z"), ("y", "u00"), ("u04", "x")]
    spread = discovery.track_spread_of(jams, spark.createDataFrame(follows, "followed_user_id string, follower_user_id string"))
    got = {(r.title_key, r.user_id): (r.from_user_id, r.origin_user_id, r.steps) for r in spread.collect()}
    expected = {("t", f"u{i:02}"): (f"u{i - 1:02}" if i else None, "u00", i) for i in range(30)}
    # x took it up on the day of u04, so not from them; y follows both, and u04 is smaller.
    assert got == expected | {("t", "x"): (None, "x", 0), ("t", "y"): ("u04", "u00", 5), ("other", "z"): (None, "z", 0)}
