"""How listeners come across tracks.

* ``search_suggestions`` - what the search box shows while a visitor types
* ``track_spread``       - who picked a track up from whom, along follows
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.operators.overlaps import sorted_ids
from jamlens.operators.rank import top_n_per_group
from jamlens.operators.skew import lookup_join, salted_join
from jamlens.plans.catalog import RESOLVE_TRACKS_SQL, resolved_tracks_of, sql_name_key, tracked_jams
from jamlens.plans.cleaning import DEDUP_FOLLOWS_SQL, UPSERT_JAMS_SQL, current_jams_of, distinct_follows_of
from jamlens.session import checkpoint_dir
from jamlens.sources.lines import load_jam_lines, load_line_tables

TRACK = ["artist_key", "title_key"]


def search_suggestions_of(tracks: DataFrame, n: int = 10, first_chars: int = 8) -> DataFrame:
    """The ``n`` most posted tracks for every beginning of an artist or title.

    ``tracks`` are resolved tracks, one row per spelling. A beginning is left
    out if it matches as many tracks as without its last character, for it
    would repeat a shorter one's suggestions. So a name matters only up to where
    it differs from every other track's. Beginnings are made in steps that double
    in length, and only names that still share theirs take part in the next.
    """
    checkpoint_dir(tracks.sparkSession)
    track = F.struct(F.col("track_artist_key").alias("artist_key"), F.col("track_title_key").alias("title_key"), F.col("n_track_jams").alias("n_jams"))
    names = tracks.select(track.alias("track"), F.explode(F.array("artist_key", "title_key")).alias("name")).distinct().checkpoint()
    done, upto, found = 0, first_chars, None
    while True:
        # The longest beginnings of the last step come again: longer ones are compared with them.
        chars = F.explode(F.sequence(F.lit(max(done, 1)), F.least(F.length("name"), F.lit(upto)))).alias("chars")
        typed = names.select("track", "name", chars).select(F.substring("name", F.lit(1), F.col("chars")).alias("typed"), "track").distinct()
        counts = typed.groupBy("typed").agg(F.count(F.lit(1)).alias("n_tracks")).checkpoint()
        shorter = counts.select(F.col("typed").alias("shorter"), F.col("n_tracks").alias("n_shorter"))
        narrower = (
            counts.filter(F.length("typed") > done).withColumn("shorter", F.substring("typed", F.lit(1), F.length("typed") - 1))
            .join(shorter, "shorter", "left").filter("n_shorter is null or n_tracks < n_shorter").select("typed", "n_tracks")
        )
        best = top_n_per_group(typed.select("typed", "track.*"), ["typed"], [F.desc("n_jams"), *map(F.asc, TRACK)], n)
        rows = best.join(narrower, "typed").select("typed", F.col("rank").cast("int").alias("rank"), *TRACK, "n_jams", "n_tracks")
        found = rows if found is None else found.unionByName(rows)
        shared = counts.filter((F.length("typed") == upto) & (F.col("n_tracks") > 1)).select("typed")
        if shared.isEmpty():
            return found
        names = lookup_join(names.withColumn("typed", F.substring("name", 1, upto)), shared, "typed").select("track", "name").checkpoint()
        done, upto = upto, upto * 2


def search_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten suggestions for every text that a visitor may have typed so far."""
    return search_suggestions_of(resolved_tracks_of(current_jams_of(load_jam_lines(spark, base_dir))))


def track_spread_of(jams: DataFrame, follows: DataFrame) -> DataFrame:
    """Per user and track, whom they have it from, where it started, and the steps between.

    A user has a track from the followed user who took it up last before them
    (by date; ties to the smallest id), or else from nobody. Each user asks
    those they follow, so a popular track never pairs its posters with each other.

    Chains may have any length: every user points to someone before them, and
    in each round takes over where that one points, which doubles the distance.
    """
    checkpoint_dir(jams.sparkSession)
    taken = tracked_jams(jams).filter("creation_date is not null").groupBy(F.struct(*TRACK).alias("_track"), "user_id").agg(F.min("creation_date").alias("first_date")).checkpoint()
    # Numbers stand for tracks and users until the end: rows of both are compared once per follow.
    tracks, users = sorted_ids(taken, "_track", "track"), sorted_ids(taken, "user_id", "user")
    taken = taken.join(tracks, "_track").join(users, "user_id").select("track", "user", "first_date").checkpoint()
    follows = follows.join(users.select(F.col("user_id").alias("follower_user_id"), "user"), "follower_user_id")
    follows = follows.join(users.select(F.col("user_id").alias("followed_user_id"), F.col("user").alias("source")), "followed_user_id").select("user", "source").checkpoint()
    theirs = taken.select("track", F.col("user").alias("source"), F.col("first_date").alias("earlier"))
    asked = salted_join(taken, follows, "user").join(theirs, ["track", "source"]).filter("earlier < first_date")
    latest = F.min(F.struct(-F.unix_date("earlier"), "source"))["source"]
    sources = asked.groupBy("track", "user").agg(latest.alias("giver"))

    placed = taken.join(sources, ["track", "user"], "left").withColumns(
        {"up": F.coalesce("giver", "user"), "steps": F.col("giver").isNotNull().cast("int")}
    ).checkpoint()
    origins = placed.filter("giver is null")
    while True:
        above = placed.select("track", F.col("user").alias("up"), F.col("up").alias("higher"), F.col("steps").alias("more"))
        moved = lookup_join(placed.filter("giver is not null"), above, ["track", "up"]).checkpoint()
        placed = origins.unionByName(moved.withColumns({"up": F.col("higher"), "steps": F.col("steps") + F.col("more")}).select(*origins.columns))
        if moved.filter("more > 0").isEmpty():
            break
    named = placed.join(tracks, "track").join(users, "user")
    for number, name in (("up", "origin_user_id"), ("giver", "from_user_id")):
        named = named.join(users.select(F.col("user").alias(number), F.col("user_id").alias(name)), number, "left")
    return named.select("_track.*", "user_id", "first_date", "from_user_id", "origin_user_id", "steps")


def track_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each track travelled along follows."""
    t = load_line_tables(spark, base_dir)
    return track_spread_of(current_jams_of(t.jams), distinct_follows_of(t.followers))


# ------------------------------------------------ specification in DuckDB SQL

SEARCH_SUGGESTIONS_SQL = f"""
WITH k AS (SELECT DISTINCT track_artist_key AS a, track_title_key AS t, n_track_jams AS n, unnest([artist_key, title_key]) AS name FROM ({RESOLVE_TRACKS_SQL})),
p AS (SELECT DISTINCT a, t, n, left(name, i) AS typed FROM (SELECT *, unnest(range(1, length(name) + 1)) AS i FROM k)),
c AS (SELECT typed, count(*) AS n_tracks FROM p GROUP BY typed),
w AS (SELECT c.* FROM c LEFT JOIN c s ON s.typed = left(c.typed, length(c.typed) - 1) WHERE length(c.typed) = 1 OR c.n_tracks < s.n_tracks)
SELECT typed, CAST(row_number() OVER (PARTITION BY typed ORDER BY n DESC, a, t) AS INTEGER) AS rank, a AS artist_key, t AS title_key, n AS n_jams, n_tracks
FROM p JOIN w USING (typed) QUALIFY rank <= 10
"""

TRACK_SPREAD_SQL = f"""
WITH RECURSIVE j AS (SELECT *, {sql_name_key('artist')} AS a, {sql_name_key('title')} AS t FROM ({UPSERT_JAMS_SQL})),
k AS (SELECT a, t, user_id AS u, min(creation_date) AS d FROM j WHERE a <> '' AND t <> '' AND creation_date IS NOT NULL GROUP BY ALL),
s AS (SELECT k.a, k.t, k.u, v.u AS source FROM k JOIN ({DEDUP_FOLLOWS_SQL}) f ON f.follower_user_id = k.u
      JOIN k v ON v.u = f.followed_user_id AND v.a = k.a AND v.t = k.t AND v.d < k.d
      QUALIFY row_number() OVER (PARTITION BY k.a, k.t, k.u ORDER BY v.d DESC, v.u) = 1),
l AS (SELECT k.*, source FROM k LEFT JOIN s USING (a, t, u)),
r AS (SELECT *, u AS origin, 0 AS steps FROM l WHERE source IS NULL
      UNION ALL SELECT l.*, r.origin, r.steps + 1 FROM l JOIN r ON r.a = l.a AND r.t = l.t AND r.u = l.source)
SELECT a AS artist_key, t AS title_key, u AS user_id, d AS first_date, source AS from_user_id, origin AS origin_user_id, steps FROM r
"""
