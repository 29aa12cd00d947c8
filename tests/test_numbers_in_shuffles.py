"""Steps that multiply rows carry numbers, not the 32-character ids or the texts they stand for."""

from __future__ import annotations

import pytest
from jamlens.plans import discovery

FOLLOWS = "followed_user_id string, follower_user_id string"


@pytest.fixture
def joined(monkeypatch):
    """Types of the columns that a module's join was given."""

    def watch(module, name: str) -> set[str]:
        types, join = set(), getattr(module, name)

        def watched(left, right, *args, **options):
            types.update(kind for side in (left, right) for _, kind in side.dtypes)
            return join(left, right, *args, **options)

        monkeypatch.setattr(module, name, watched)
        return types

    return watch


def test_tracks_are_traced_by_number(spark, joined):
    types = joined(discovery, "salted_join")
    jams = spark.sql("SELECT user_id, 'A' AS artist, 'T' AS title, to_date(day) AS creation_date FROM VALUES ('a', '2012-01-01'), ('b', '2012-01-02') AS t (user_id, day)")
    got = discovery.track_spread_of(jams, spark.createDataFrame([("a", "b")], FOLLOWS)).select("user_id", "from_user_id", "origin_user_id", "steps").collect()
    assert sorted(map(tuple, got)) == [("a", None, "a", 0), ("b", "a", "a", 1)]
    assert types and "string" not in types
