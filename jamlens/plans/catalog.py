"""Track and artist analytics over the current jams.

Names are compared through ``name_key`` (NFKC, lower case, non-alphanumerics
to spaces, collapsed and trimmed), so spelling variants of a track or artist
merge. Jams are the current jams (one per jam id, latest delivery) and likes
the distinct likes.

Where likes meet jams, likes are first aggregated per jam id whenever the
answer allows it; the hot jam that gets a tenth of all likes then enters the
join as one row. Where liker identity is needed after the join, adaptive
execution's skew-join handling splits the hot jam's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamlens.functions.text import name_key
from jamlens.functions.values import link_host
from jamlens.operators.graph import connected_components
from jamlens.operators.rank import top_n, top_n_per_group
from jamlens.operators.skew import lookup_join
from jamlens.plans.cleaning import (
    DEDUP_LIKES_SQL,
    UPSERT_JAMS_SQL,
    current_jams_of,
    distinct_likes_of,
)
from jamlens.sources.lines import load_jam_lines, load_like_lines, load_line_tables


def keyed_jams(jams: DataFrame) -> DataFrame:
    """Current jams with ``artist_key`` and ``title_key``."""
    return jams.withColumn("artist_key", name_key("artist")).withColumn("title_key", name_key("title"))


def _nonempty(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def tracked_jams(jams: DataFrame) -> DataFrame:
    """Keyed jams whose artist and title keys are both non-empty."""
    return keyed_jams(jams).filter(_nonempty("artist_key") & _nonempty("title_key"))


def artist_jams(jams: DataFrame) -> DataFrame:
    """Keyed jams with a non-empty artist key."""
    return keyed_jams(jams).filter(_nonempty("artist_key"))


def month_of(c: str):
    return F.trunc(F.col(c), "month")


def week_start_of(c: str):
    """The Monday on or before a date (``dayofweek``: Sunday 1 .. Saturday 7)."""
    return F.date_sub(F.col(c), F.pmod(F.dayofweek(c) + 5, F.lit(7)).cast("int"))


def likes_per_jam_id(likes: DataFrame) -> DataFrame:
    """Distinct likers per liked jam id, from distinct likes."""
    return likes.groupBy("jam_id").agg(F.count(F.lit(1)).alias("n_likers"))


# ------------------------------------------------------------------ tracks


def track_catalog_of(jam_lines: DataFrame) -> DataFrame:
    jams = tracked_jams(current_jams_of(jam_lines))
    track = ["artist_key", "title_key"]
    stats = jams.groupBy(*track).agg(
        F.count(F.lit(1)).alias("n_jams"),
        F.count_distinct("user_id").alias("n_posters"),
        F.min("creation_date").alias("first_date"),
        F.max("creation_date").alias("last_date"),
    )
    # Most frequent raw spelling, ties to the smallest (artist, title).
    spellings = jams.groupBy(*track, "artist", "title").agg(F.count(F.lit(1)).alias("_n"))
    shown = spellings.groupBy(*track).agg(
        F.min_by(F.struct("artist", "title"), F.struct(-F.col("_n"), "artist", "title")).alias("_s")
    ).select(*track, F.col("_s.artist").alias("artist_shown"), F.col("_s.title").alias("title_shown"))
    uris = jams.filter(F.col("track_uri").isNotNull()).groupBy(*track, "track_uri").agg(
        F.count(F.lit(1)).alias("_n")
    )
    uri = uris.groupBy(*track).agg(
        F.min_by("track_uri", F.struct(-F.col("_n"), "track_uri")).alias("track_uri")
    )
    return stats.join(shown, track).join(uri, track, "left").select(
        *track, "n_jams", "n_posters", "first_date", "last_date", "artist_shown", "title_shown", "track_uri"
    )


def track_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per merged track: posts, posters, dates, usual spelling and URI."""
    return track_catalog_of(load_jam_lines(spark, base_dir))


def resolved_tracks_of(jams: DataFrame) -> DataFrame:
    """One identity per track: spellings that share a streaming URI are joined.

    Every spelling is linked to the smallest spelling with the same URI, so a
    URI gives a star of links however many spellings it has. Components of the
    links are the tracks; chains of shared URIs may have any length.
    """
    spelling = F.concat_ws("\t", "artist_key", "title_key")  # keys hold letters, digits and spaces
    jams = tracked_jams(jams).select("artist_key", "title_key", "track_uri", spelling.alias("spelling"))
    spellings = jams.groupBy("spelling", "artist_key", "title_key").agg(F.count(F.lit(1)).alias("n_jams"))
    carried = jams.filter(F.col("track_uri").isNotNull()).select("track_uri", "spelling").distinct()
    first = carried.groupBy("track_uri").agg(F.min("spelling").alias("src"))
    links = carried.join(first, "track_uri").select("src", F.col("spelling").alias("dst")).filter(F.col("src") != F.col("dst")).distinct()
    members = connected_components(links).select(F.col("user_id").alias("spelling"), F.col("component_id").alias("track"))
    named = spellings.join(members, "spelling", "left").withColumn("track", F.coalesce("track", "spelling"))
    tracks = named.groupBy("track").agg(
        F.min(F.struct(-F.col("n_jams"), "artist_key", "title_key")).alias("best"), F.sum("n_jams").cast("bigint").alias("n_track_jams")
    )
    return named.join(tracks, "track").select(
        "artist_key", "title_key", "n_jams", F.col("best.artist_key").alias("track_artist_key"), F.col("best.title_key").alias("track_title_key"), "n_track_jams"
    )


def resolve_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per spelling of a track, the track's usual spelling and its jams under any spelling."""
    return resolved_tracks_of(current_jams_of(load_jam_lines(spark, base_dir)))


def track_first_poster(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest jam of each track (ties to the smallest jam id)."""
    jams = tracked_jams(current_jams_of(load_jam_lines(spark, base_dir))).filter(
        F.col("creation_date").isNotNull()
    )
    first = F.min_by(F.struct("jam_id", "user_id", "creation_date"), F.struct("creation_date", "jam_id"))
    return jams.groupBy("artist_key", "title_key").agg(first.alias("_f")).select(
        "artist_key", "title_key", "_f.jam_id", "_f.user_id", "_f.creation_date"
    )


def weekly_top_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar week (Monday start), the tracks ranked 1-3 by posts, ties kept."""
    jams = tracked_jams(current_jams_of(load_jam_lines(spark, base_dir))).filter(
        F.col("creation_date").isNotNull()
    )
    weekly = jams.groupBy(week_start_of("creation_date").alias("week_start"), "artist_key", "title_key").agg(
        F.count(F.lit(1)).alias("n_jams")
    )
    ranked = top_n_per_group(weekly, ["week_start"], [F.desc("n_jams")], 3, ties=True)
    return ranked.select("week_start", "artist_key", "title_key", F.col("rank").cast("int"), "n_jams")


# ------------------------------------------------------------------ artists


def artist_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw artist spellings of keys that have two or more of them."""
    jams = artist_jams(current_jams_of(load_jam_lines(spark, base_dir)))
    spellings = jams.groupBy("artist_key", "artist").agg(F.count(F.lit(1)).alias("n_jams"))
    per_key = Window.partitionBy("artist_key")
    return (
        spellings.withColumn("_variants", F.count(F.lit(1)).over(per_key))
        .filter(F.col("_variants") >= 2)
        .select("artist_key", "artist", "n_jams")
    )


def artist_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per artist key: jams, posters, distinct likes received and distinct likers."""
    t = load_line_tables(spark, base_dir)
    jams = artist_jams(current_jams_of(t.jams))
    posted = jams.groupBy("artist_key").agg(
        F.count(F.lit(1)).alias("n_jams"), F.count_distinct("user_id").alias("n_posters")
    )
    likes = distinct_likes_of(t.likes).select("user_id", "jam_id")
    liked = lookup_join(likes, jams.select("jam_id", "artist_key"), "jam_id").groupBy("artist_key").agg(
        F.count(F.lit(1)).alias("n_likes"), F.count_distinct("user_id").alias("n_likers")
    )
    return posted.join(liked, "artist_key", "left").select(
        "artist_key",
        "n_jams",
        "n_posters",
        F.coalesce("n_likes", F.lit(0)).cast("bigint").alias("n_likes"),
        F.coalesce("n_likers", F.lit(0)).cast("bigint").alias("n_likers"),
    )


def artist_likes_by_year_of(jam_lines: DataFrame, like_lines: DataFrame) -> DataFrame:
    jams = artist_jams(current_jams_of(jam_lines)).filter(F.col("creation_date").isNotNull())
    per_jam = likes_per_jam_id(distinct_likes_of(like_lines))
    return (
        jams.select("jam_id", "artist_key", F.year("creation_date").alias("year"))
        .join(per_jam, "jam_id")
        .groupBy("artist_key", "year")
        .agg(F.sum("n_likers").cast("bigint").alias("n_likes"))
    )


def artist_likes_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct likes received by each artist's jams, by the jam's posting year."""
    return artist_likes_by_year_of(load_jam_lines(spark, base_dir), load_like_lines(spark, base_dir))


def yearly_top_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, artists ranked 1-3 by likes of that year's jams, ties kept."""
    by_year = artist_likes_by_year_of(load_jam_lines(spark, base_dir), load_like_lines(spark, base_dir))
    ranked = top_n_per_group(by_year, ["year"], [F.desc("n_likes")], 3, ties=True)
    return ranked.select("year", F.col("rank").cast("int"), "artist_key", "n_likes")


def new_artists_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: artists posted for the first time, and artists posted at all."""
    jams = artist_jams(current_jams_of(load_jam_lines(spark, base_dir))).filter(
        F.col("creation_date").isNotNull()
    )
    active = jams.select("artist_key", month_of("creation_date").alias("month")).distinct()
    n_active = active.groupBy("month").agg(F.count(F.lit(1)).alias("n_active_artists"))
    n_new = (
        active.groupBy("artist_key")
        .agg(F.min("month").alias("month"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_new_artists"))
    )
    return n_active.join(n_new, "month", "left").select(
        "month", F.coalesce("n_new_artists", F.lit(0)).cast("bigint").alias("n_new_artists"), "n_active_artists"
    )


def artist_monthly_jams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly jams per artist, share of the month, and the previous month's jams."""
    jams = artist_jams(current_jams_of(load_jam_lines(spark, base_dir))).filter(
        F.col("creation_date").isNotNull()
    )
    monthly = jams.groupBy(month_of("creation_date").alias("month"), "artist_key").agg(
        F.count(F.lit(1)).alias("n_jams")
    )
    month_total = F.sum("n_jams").over(Window.partitionBy("month"))
    previous = monthly.select(
        F.add_months("month", 1).alias("month"), "artist_key", F.col("n_jams").alias("n_jams_prev")
    )
    return (
        monthly.withColumn("share", F.col("n_jams") / month_total)
        .join(previous, ["month", "artist_key"], "left")
        .select(
            "month",
            "artist_key",
            "n_jams",
            "share",
            F.coalesce("n_jams_prev", F.lit(0)).cast("bigint").alias("n_jams_prev"),
        )
    )


# ------------------------------------------------------------------ jams


def top_liked_jams(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` current jams with the most distinct likers, ties to the smaller id."""
    t = load_line_tables(spark, base_dir)
    jams = current_jams_of(t.jams).select("jam_id", "user_id", "artist", "title")
    per_jam = likes_per_jam_id(distinct_likes_of(t.likes))
    return top_n(jams.join(per_jam, "jam_id"), [F.desc("n_likers"), F.asc("jam_id")], n)


def link_host_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jams and posters per video host of the jam's link."""
    jams = current_jams_of(load_jam_lines(spark, base_dir)).filter(F.col("link").isNotNull())
    return jams.groupBy(link_host("link").alias("host")).agg(
        F.count(F.lit(1)).alias("n_jams"), F.count_distinct("user_id").alias("n_posters")
    )


def uri_coverage_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per posting year, the share of jams that carry a streaming track URI."""
    jams = current_jams_of(load_jam_lines(spark, base_dir)).filter(F.col("creation_date").isNotNull())
    return jams.groupBy(F.year("creation_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_jams"),
        F.count("track_uri").alias("n_with_uri"),
    ).withColumn("share", F.col("n_with_uri") / F.col("n_jams"))


# ------------------------------------------------ specification in DuckDB SQL
# DuckDB offers NFC but not NFKC normalisation; the two agree on text
# without compatibility characters (full-width forms, ligatures), which is
# what these statements assume.


def sql_name_key(column: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({column})), '[^\\p{{L}}\\p{{N}}]+', ' ', 'g'))"


_KEYED_JAMS = f"""
SELECT *, {sql_name_key('artist')} AS artist_key, {sql_name_key('title')} AS title_key
FROM ({UPSERT_JAMS_SQL})
"""
_TRACKED = f"SELECT * FROM ({_KEYED_JAMS}) WHERE artist_key <> '' AND title_key <> ''"
_ARTIST_JAMS = f"SELECT * FROM ({_KEYED_JAMS}) WHERE artist_key <> ''"
_PER_JAM = f"SELECT jam_id, count(*) AS n_likers FROM ({DEDUP_LIKES_SQL}) GROUP BY jam_id"

TRACK_CATALOG_SQL = f"""
WITH j AS ({_TRACKED}),
s AS (SELECT artist_key, title_key, artist, title, count(*) AS n FROM j GROUP BY ALL),
u AS (SELECT artist_key, title_key, track_uri, count(*) AS n FROM j WHERE track_uri IS NOT NULL GROUP BY ALL)
SELECT artist_key, title_key, count(*) AS n_jams, count(DISTINCT user_id) AS n_posters,
       min(creation_date) AS first_date, max(creation_date) AS last_date,
       (SELECT artist FROM s WHERE s.artist_key = j.artist_key AND s.title_key = j.title_key
        ORDER BY n DESC, artist, title LIMIT 1) AS artist_shown,
       (SELECT title FROM s WHERE s.artist_key = j.artist_key AND s.title_key = j.title_key
        ORDER BY n DESC, artist, title LIMIT 1) AS title_shown,
       (SELECT track_uri FROM u WHERE u.artist_key = j.artist_key AND u.title_key = j.title_key
        ORDER BY n DESC, track_uri LIMIT 1) AS track_uri
FROM j GROUP BY artist_key, title_key
"""

RESOLVE_TRACKS_SQL = f"""
WITH RECURSIVE j AS (SELECT {sql_name_key('artist')} AS a, {sql_name_key('title')} AS t, track_uri FROM ({UPSERT_JAMS_SQL})),
s AS (SELECT a, t, count(*) AS n FROM j WHERE a <> '' AND t <> '' GROUP BY ALL),
e AS (SELECT DISTINCT x.a, x.t, y.a AS a2, y.t AS t2 FROM j x JOIN j y USING (track_uri) WHERE x.a <> '' AND x.t <> '' AND y.a <> '' AND y.t <> ''),
r AS (SELECT a, t, a AS a2, t AS t2 FROM s UNION SELECT r.a, r.t, e.a2, e.t2 FROM r JOIN e ON e.a = r.a2 AND e.t = r.t2)
SELECT r.a AS artist_key, r.t AS title_key, any_value(own.n) AS n_jams, arg_min(r.a2, (-s.n, r.a2, r.t2)) AS track_artist_key,
       arg_min(r.t2, (-s.n, r.a2, r.t2)) AS track_title_key, CAST(sum(s.n) AS BIGINT) AS n_track_jams
FROM r JOIN s ON s.a = r.a2 AND s.t = r.t2 JOIN s own ON own.a = r.a AND own.t = r.t GROUP BY r.a, r.t
"""

TRACK_FIRST_POSTER_SQL = f"""
SELECT artist_key, title_key, jam_id, user_id, creation_date FROM ({_TRACKED})
WHERE creation_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_key, title_key ORDER BY creation_date, jam_id) = 1
"""

WEEKLY_TOP_TRACKS_SQL = f"""
SELECT week_start, artist_key, title_key, rank, n_jams FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY week_start ORDER BY n_jams DESC) AS INTEGER) AS rank FROM (
    SELECT CAST(date_trunc('week', creation_date) AS DATE) AS week_start, artist_key, title_key,
           count(*) AS n_jams
    FROM ({_TRACKED}) WHERE creation_date IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""

ARTIST_SPELLING_VARIANTS_SQL = f"""
SELECT artist_key, artist, count(*) AS n_jams FROM ({_ARTIST_JAMS})
WHERE artist_key IN (SELECT artist_key FROM ({_ARTIST_JAMS}) GROUP BY artist_key
                     HAVING count(DISTINCT artist) >= 2)
GROUP BY ALL
"""

ARTIST_REACH_SQL = f"""
WITH j AS ({_ARTIST_JAMS}), l AS ({DEDUP_LIKES_SQL}),
p AS (SELECT artist_key, count(*) AS n_jams, count(DISTINCT user_id) AS n_posters FROM j GROUP BY artist_key),
k AS (SELECT j.artist_key, count(*) AS n_likes, count(DISTINCT l.user_id) AS n_likers
      FROM l JOIN j USING (jam_id) GROUP BY j.artist_key)
SELECT artist_key, n_jams, n_posters, coalesce(n_likes, 0) AS n_likes, coalesce(n_likers, 0) AS n_likers
FROM p LEFT JOIN k USING (artist_key)
"""

ARTIST_LIKES_BY_YEAR_SQL = f"""
SELECT artist_key, CAST(year(creation_date) AS INTEGER) AS year, CAST(sum(n_likers) AS BIGINT) AS n_likes
FROM ({_ARTIST_JAMS}) j JOIN ({_PER_JAM}) USING (jam_id)
WHERE creation_date IS NOT NULL GROUP BY ALL
"""

YEARLY_TOP_ARTISTS_SQL = f"""
SELECT year, rank, artist_key, n_likes FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY n_likes DESC) AS INTEGER) AS rank
  FROM ({ARTIST_LIKES_BY_YEAR_SQL}))
WHERE rank <= 3
"""

NEW_ARTISTS_PER_MONTH_SQL = f"""
WITH a AS (SELECT DISTINCT artist_key, CAST(date_trunc('month', creation_date) AS DATE) AS month
           FROM ({_ARTIST_JAMS}) WHERE creation_date IS NOT NULL),
f AS (SELECT artist_key, min(month) AS month FROM a GROUP BY artist_key)
SELECT month, (SELECT count(*) FROM f WHERE f.month = m.month) AS n_new_artists, count(*) AS n_active_artists
FROM a m GROUP BY month
"""

ARTIST_MONTHLY_JAMS_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', creation_date) AS DATE) AS month, artist_key, count(*) AS n_jams
           FROM ({_ARTIST_JAMS}) WHERE creation_date IS NOT NULL GROUP BY ALL)
SELECT a.month, a.artist_key, a.n_jams, a.n_jams / sum(a.n_jams) OVER (PARTITION BY a.month) AS share,
       coalesce(b.n_jams, 0) AS n_jams_prev
FROM m a LEFT JOIN m b ON b.artist_key = a.artist_key AND b.month = a.month - INTERVAL 1 MONTH
"""

TOP_LIKED_JAMS_SQL = f"""
SELECT jam_id, user_id, artist, title, n_likers
FROM ({UPSERT_JAMS_SQL}) JOIN ({_PER_JAM}) USING (jam_id)
ORDER BY n_likers DESC, jam_id LIMIT 10
"""

LINK_HOST_COUNTS_SQL = f"""
SELECT lower(coalesce(regexp_extract(link, '(?i)^https?://([^/:?#]*)', 1), '')) AS host,
       count(*) AS n_jams, count(DISTINCT user_id) AS n_posters
FROM ({UPSERT_JAMS_SQL}) WHERE link IS NOT NULL GROUP BY 1
"""

URI_COVERAGE_BY_YEAR_SQL = f"""
SELECT CAST(year(creation_date) AS INTEGER) AS year, count(*) AS n_jams, count(track_uri) AS n_with_uri,
       count(track_uri) / count(*) AS share
FROM ({UPSERT_JAMS_SQL}) WHERE creation_date IS NOT NULL GROUP BY 1
"""
