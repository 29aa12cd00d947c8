"""User and calendar activity over the current jams and distinct likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamlens.operators.rank import top_n
from jamlens.operators.skew import lookup_join
from jamlens.plans.catalog import keyed_jams, likes_per_jam_id, month_of, sql_name_key
from jamlens.plans.cleaning import (
    DEDUP_FOLLOWS_SQL,
    DEDUP_LIKES_SQL,
    UPSERT_JAMS_SQL,
    current_jams_of,
    distinct_likes_of,
    like_facts_of,
)
from jamlens.sources.lines import load_jam_lines, load_line_tables

PERCENTILES = (50, 90, 99)


def dated_jams(jam_lines: DataFrame) -> DataFrame:
    return current_jams_of(jam_lines).filter(F.col("creation_date").isNotNull())


# ------------------------------------------------------------------ users


def jams_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per poster: jams, distinct tracks and artists, first and last posting day."""
    jams = keyed_jams(current_jams_of(load_jam_lines(spark, base_dir)))
    has_artist = F.col("artist_key").isNotNull() & (F.col("artist_key") != "")
    has_track = has_artist & F.col("title_key").isNotNull() & (F.col("title_key") != "")
    return jams.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_jams"),
        F.count_distinct(F.when(has_track, F.struct("artist_key", "title_key"))).alias("n_tracks"),
        F.count_distinct(F.when(has_artist, F.col("artist_key"))).alias("n_artists"),
        F.min("creation_date").alias("first_date"),
        F.max("creation_date").alias("last_date"),
    )


def top_posters(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` users with the most current jams, ties to the smaller id."""
    jams = current_jams_of(load_jam_lines(spark, base_dir))
    per_user = jams.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_jams"))
    return top_n(per_user, [F.desc("n_jams"), F.asc("user_id")], n)


def likes_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: distinct likes given, and distinct likes their jams received."""
    t = load_line_tables(spark, base_dir)
    likes = distinct_likes_of(t.likes)
    given = likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_given"))
    # Likes are counted per jam before meeting the jams, so the hot jam is one row.
    received = (
        current_jams_of(t.jams)
        .select("jam_id", "user_id")
        .join(likes_per_jam_id(likes), "jam_id")
        .groupBy("user_id")
        .agg(F.sum("n_likers").cast("bigint").alias("n_received"))
    )
    return given.join(received, "user_id", "full").select(
        "user_id",
        F.coalesce("n_given", F.lit(0)).cast("bigint").alias("n_given"),
        F.coalesce("n_received", F.lit(0)).cast("bigint").alias("n_received"),
    )


def self_likes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who liked their own jams, with how many of them."""
    t = load_line_tables(spark, base_dir)
    jams = current_jams_of(t.jams).select("jam_id", "user_id")
    likes = distinct_likes_of(t.likes).select("jam_id", "user_id")
    # Joining on (jam, user) spreads the hot jam's likes over all likers.
    return jams.join(likes, ["jam_id", "user_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_self_likes")
    )


def user_top_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each poster's most posted artist key (ties to the smallest) and its share."""
    jams = keyed_jams(current_jams_of(load_jam_lines(spark, base_dir))).filter(
        F.col("artist_key").isNotNull() & (F.col("artist_key") != "")
    )
    counts = jams.groupBy("user_id", "artist_key").agg(F.count(F.lit(1)).alias("n"))
    best = F.min_by(F.struct("artist_key", "n"), F.struct(-F.col("n"), "artist_key"))
    return counts.groupBy("user_id").agg(best.alias("_b"), F.sum("n").alias("_total")).select(
        "user_id",
        F.col("_b.artist_key").alias("artist_key"),
        F.col("_b.n").alias("n_jams"),
        (F.col("_b.n") / F.col("_total")).alias("share"),
    )


def top_liker_poster_pairs(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` (liker, poster) pairs with the most distinct likes, self-likes left out.

    Shows who keeps liking whose jams. Ties go to the smaller liker id, then
    the smaller poster id. The pair is the grouping key, so a hot jam's
    likes spread over all of its likers.
    """
    t = load_line_tables(spark, base_dir)
    jams = current_jams_of(t.jams).select("jam_id", F.col("user_id").alias("poster_id"))
    likes = distinct_likes_of(t.likes).select(F.col("user_id").alias("liker_id"), "jam_id")
    pairs = (
        lookup_join(likes, jams, "jam_id")
        .filter(F.col("liker_id") != F.col("poster_id"))
        .groupBy("liker_id", "poster_id")
        .agg(F.count(F.lit(1)).alias("n_likes"))
    )
    return top_n(pairs, [F.desc("n_likes"), F.asc("liker_id"), F.asc("poster_id")], n)


def likes_from_followers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per poster with likes: likes received, and how many came from followers."""
    t = load_line_tables(spark, base_dir)
    facts = like_facts_of(t.jams, t.likes, t.followers)
    from_follower = F.col("liker_follows_poster") & ~F.col("is_self")
    return facts.groupBy(F.col("poster_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_received"),
        F.count_if(from_follower).cast("bigint").alias("n_from_followers"),
    ).withColumn("share", F.col("n_from_followers") / F.col("n_received"))


# ------------------------------------------------------------------ calendar


def daily_jam_counts_of(jam_lines: DataFrame) -> DataFrame:
    return dated_jams(jam_lines).groupBy(F.col("creation_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_jams"), F.count_distinct("user_id").alias("n_posters")
    )


def daily_jam_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jams and distinct posters per posting day."""
    return daily_jam_counts_of(load_jam_lines(spark, base_dir))


def rolling_weekly_jams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day of the posting range with its jams and trailing 7-day total.

    The trailing total is computed by letting each day's count contribute to
    itself and the six following days, then summing per day: a distributed
    aggregation instead of a window over one global ordering.
    """
    daily = daily_jam_counts_of(load_jam_lines(spark, base_dir)).select("day", "n_jams")
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    trailing = (
        daily.select(F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_k"), "day", "n_jams")
        .select(F.date_add("day", F.col("_k")).alias("day"), "n_jams")
        .groupBy("day")
        .agg(F.sum("n_jams").alias("n_jams_7d"))
    )
    return (
        calendar.join(daily, "day", "left")
        .join(trailing, "day", "left")
        .select(
            "day",
            F.coalesce("n_jams", F.lit(0)).cast("bigint").alias("n_jams"),
            F.coalesce("n_jams_7d", F.lit(0)).cast("bigint").alias("n_jams_7d"),
        )
    )


def monthly_active_posters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct posters and jams per month."""
    jams = dated_jams(load_jam_lines(spark, base_dir))
    return jams.groupBy(month_of("creation_date").alias("month")).agg(
        F.count_distinct("user_id").alias("n_posters"), F.count(F.lit(1)).alias("n_jams")
    )


def retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of users who first posted in a month, how many posted k months later."""
    jams = dated_jams(load_jam_lines(spark, base_dir))
    active = jams.select("user_id", month_of("creation_date").alias("month")).distinct()
    # One row per (user, month): a user's window spans at most the months of the range.
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    tagged = active.withColumn("cohort_month", cohort).withColumn(
        "months_after", F.months_between("month", "cohort_month").cast("int")
    )
    per_k = tagged.groupBy("cohort_month", "months_after").agg(F.count(F.lit(1)).alias("n_active"))
    size = per_k.filter(F.col("months_after") == 0).select("cohort_month", F.col("n_active").alias("n_users"))
    return per_k.join(size, "cohort_month").select(
        "cohort_month",
        "months_after",
        "n_users",
        "n_active",
        (F.col("n_active") / F.col("n_users")).alias("share"),
    )


# ------------------------------------------------------------------ likes


def likers_per_current_jam(jam_lines: DataFrame, like_lines: DataFrame) -> DataFrame:
    """Distinct likers of every current jam, 0 for unliked jams."""
    jams = current_jams_of(jam_lines).select("jam_id")
    per_jam = likes_per_jam_id(distinct_likes_of(like_lines))
    return jams.join(per_jam, "jam_id", "left").select(
        "jam_id", F.coalesce("n_likers", F.lit(0)).cast("bigint").alias("n")
    )


def likes_per_jam_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact p50/p90/p99, mean and maximum of distinct likers per current jam.

    Percentiles come from the histogram of like counts: one row per distinct
    count, far fewer than jams. The p-th percentile is the smallest count
    whose cumulative share of jams reaches p percent (integer arithmetic).
    """
    t = load_line_tables(spark, base_dir)
    values = likers_per_current_jam(t.jams, t.likes)
    hist = values.groupBy("n").agg(F.count(F.lit(1)).alias("c"))
    cum = hist.withColumn("cum", F.sum("c").over(Window.orderBy("n")))
    total = F.sum("c").over(Window.partitionBy())
    cum = cum.withColumn("total", total)
    pct = [
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * p, F.col("n"))).alias(f"p{p}")
        for p in PERCENTILES
    ]
    return cum.agg(
        F.sum("c").cast("bigint").alias("n_jams"),
        *pct,
        F.max("n").alias("max_likers"),
        (F.sum(F.col("n") * F.col("c")) / F.sum("c")).alias("mean_likers"),
    )


# ------------------------------------------------ specification in DuckDB SQL

_KEYED = f"""
SELECT *, {sql_name_key('artist')} AS artist_key, {sql_name_key('title')} AS title_key
FROM ({UPSERT_JAMS_SQL})
"""
_DATED = f"SELECT * FROM ({UPSERT_JAMS_SQL}) WHERE creation_date IS NOT NULL"
_PER_JAM = f"SELECT jam_id, count(*) AS n_likers FROM ({DEDUP_LIKES_SQL}) GROUP BY jam_id"

JAMS_PER_USER_SQL = f"""
SELECT user_id, count(*) AS n_jams,
       count(DISTINCT CASE WHEN artist_key <> '' AND title_key <> '' THEN (artist_key, title_key) END) AS n_tracks,
       count(DISTINCT CASE WHEN artist_key <> '' THEN artist_key END) AS n_artists,
       min(creation_date) AS first_date, max(creation_date) AS last_date
FROM ({_KEYED}) GROUP BY user_id
"""

TOP_POSTERS_SQL = f"""
SELECT user_id, count(*) AS n_jams FROM ({UPSERT_JAMS_SQL}) GROUP BY user_id
ORDER BY n_jams DESC, user_id LIMIT 10
"""

LIKES_PER_USER_SQL = f"""
WITH g AS (SELECT user_id, count(*) AS n_given FROM ({DEDUP_LIKES_SQL}) GROUP BY user_id),
r AS (SELECT j.user_id, CAST(sum(p.n_likers) AS BIGINT) AS n_received
      FROM ({UPSERT_JAMS_SQL}) j JOIN ({_PER_JAM}) p USING (jam_id) GROUP BY j.user_id)
SELECT coalesce(g.user_id, r.user_id) AS user_id, coalesce(n_given, 0) AS n_given,
       coalesce(n_received, 0) AS n_received
FROM g FULL JOIN r ON g.user_id = r.user_id
"""

SELF_LIKES_SQL = f"""
SELECT j.user_id, count(*) AS n_self_likes
FROM ({UPSERT_JAMS_SQL}) j JOIN ({DEDUP_LIKES_SQL}) l ON l.jam_id = j.jam_id AND l.user_id = j.user_id
GROUP BY j.user_id
"""

USER_TOP_ARTIST_SQL = f"""
WITH c AS (SELECT user_id, artist_key, count(*) AS n FROM ({_KEYED}) WHERE artist_key <> '' GROUP BY ALL)
SELECT user_id, artist_key, n AS n_jams, n / sum(n) OVER (PARTITION BY user_id) AS share FROM c
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, artist_key) = 1
"""

DAILY_JAM_COUNTS_SQL = f"""
SELECT creation_date AS day, count(*) AS n_jams, count(DISTINCT user_id) AS n_posters
FROM ({_DATED}) GROUP BY 1
"""

ROLLING_WEEKLY_JAMS_SQL = f"""
WITH d AS (SELECT creation_date AS day, count(*) AS n FROM ({_DATED}) GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT c.day, coalesce((SELECT n FROM d WHERE d.day = c.day), 0) AS n_jams,
       coalesce((SELECT CAST(sum(n) AS BIGINT) FROM d WHERE d.day BETWEEN c.day - 6 AND c.day), 0) AS n_jams_7d
FROM c
"""

MONTHLY_ACTIVE_POSTERS_SQL = f"""
SELECT CAST(date_trunc('month', creation_date) AS DATE) AS month, count(DISTINCT user_id) AS n_posters,
       count(*) AS n_jams
FROM ({_DATED}) GROUP BY 1
"""

RETENTION_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', creation_date) AS DATE) AS month FROM ({_DATED})),
c AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY user_id),
k AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after,
             count(*) AS n_active
      FROM a JOIN c USING (user_id) GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS n_users FROM c GROUP BY 1)
SELECT cohort_month, months_after, n_users, n_active, n_active / n_users AS share FROM k JOIN s USING (cohort_month)
"""

LIKES_FROM_FOLLOWERS_SQL = f"""
WITH f AS ({DEDUP_FOLLOWS_SQL})
SELECT j.user_id, count(*) AS n_received,
       count(*) FILTER (WHERE l.user_id <> j.user_id AND EXISTS (
         SELECT 1 FROM f WHERE f.followed_user_id = j.user_id AND f.follower_user_id = l.user_id))
         AS n_from_followers,
       n_from_followers / n_received AS share
FROM ({UPSERT_JAMS_SQL}) j JOIN ({DEDUP_LIKES_SQL}) l USING (jam_id) GROUP BY j.user_id
"""

LIKES_PER_JAM_PERCENTILES_SQL = f"""
WITH v AS (SELECT j.jam_id, coalesce(p.n_likers, 0) AS n
           FROM ({UPSERT_JAMS_SQL}) j LEFT JOIN ({_PER_JAM}) p USING (jam_id))
SELECT count(*) AS n_jams, quantile_disc(n, 0.5) AS p50, quantile_disc(n, 0.9) AS p90,
       quantile_disc(n, 0.99) AS p99, max(n) AS max_likers, avg(n) AS mean_likers
FROM v
"""

TOP_LIKER_POSTER_PAIRS_SQL = f"""
SELECT l.user_id AS liker_id, j.user_id AS poster_id, count(*) AS n_likes
FROM ({DEDUP_LIKES_SQL}) l JOIN ({UPSERT_JAMS_SQL}) j USING (jam_id)
WHERE l.user_id <> j.user_id
GROUP BY ALL ORDER BY n_likes DESC, liker_id, poster_id LIMIT 20
"""
