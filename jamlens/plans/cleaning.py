"""Cleaned tables built from the raw line tables.

* ``ingest_jams`` / ``ingest_likes`` / ``ingest_followers`` - typed tables,
  headers dropped, malformed lines quarantined with a reason
* ``dedup_likes``   - distinct likes with their count and first delivery
* ``dedup_follows`` - distinct follow edges, self-follows dropped
* data-quality reports: ``line_quality_report``, ``repeated_jam_ids``,
  ``dangling_likes``, ``unliked_jams``, ``clean_dataset_summary``
* ``like_facts``    - distinct likes joined to jam, poster, artist and follow flag

Ids compare trimmed and lower-cased everywhere. Every job takes
``(spark, base_dir)``. The ingest jobs and ``like_facts`` write their tables;
the others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.functions.text import name_key
from jamlens.operators import ingest, merge
from jamlens.operators.skew import lookup_join
from jamlens.session import scratch_dir
from jamlens.sources.lines import (
    FOLLOWER_LINES,
    JAM_LINES,
    LIKE_LINES,
    load_follower_lines,
    load_jam_lines,
    load_like_lines,
    load_line_tables,
    spread_input,
)

# ------------------------------------------------------------ shared steps


def valid_jams_of(jam_lines: DataFrame) -> DataFrame:
    return ingest.ingest_jam_lines(jam_lines).valid


def valid_likes_of(like_lines: DataFrame) -> DataFrame:
    return ingest.ingest_like_lines(like_lines).valid


def valid_follows_of(follower_lines: DataFrame) -> DataFrame:
    return ingest.ingest_follower_lines(follower_lines).valid


def current_jams_of(jam_lines: DataFrame) -> DataFrame:
    return merge.current_jams(valid_jams_of(jam_lines)).select(*merge.CURRENT_JAM_COLUMNS)


def distinct_likes_of(like_lines: DataFrame) -> DataFrame:
    return merge.distinct_likes(valid_likes_of(like_lines))


def liked_pairs_of(like_lines: DataFrame) -> DataFrame:
    """Distinct ``(user_id, jam_id)``. Copies of a line add no pair, so they need no removal of their own."""
    return ingest.ingest_like_lines(spread_input(like_lines), deduplicate=False).valid.select("user_id", "jam_id").distinct()


def distinct_follows_of(follower_lines: DataFrame) -> DataFrame:
    return merge.distinct_follows(ingest.ingest_follower_lines(spread_input(follower_lines), deduplicate=False).valid)


# ------------------------------------------------------------ ingestion


def ingest_to(ingested_of, lines: DataFrame, out_dir: str | None, table: str, merged=lambda valid: valid) -> DataFrame:
    """Write a table of ``merged`` valid rows and its quarantine from one pass; return the table.

    Existing tables are never replaced: the targets must not exist yet.
    Without ``out_dir`` they go to a fresh folder under the shared checkpoint folder.
    """
    spark = lines.sparkSession
    root = (out_dir or scratch_dir(spark, "clean")).rstrip("/")
    staged = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = ingested_of(staged)
        merged(result.valid).write.mode("errorifexists").parquet(f"{root}/{table}")
        result.quarantine.write.mode("errorifexists").parquet(f"{root}/{table}_quarantine")
    finally:
        staged.unpersist()
    return spark.read.parquet(f"{root}/{table}")


def ingest_jams(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed jams; writes ``jams`` and ``jams_quarantine`` into ``out_dir``."""
    return ingest_to(ingest.ingest_jam_lines, load_jam_lines(spark, base_dir), out_dir, "jams")


def ingest_likes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed likes; writes ``likes`` and ``likes_quarantine`` into ``out_dir``."""
    return ingest_to(ingest.ingest_like_lines, load_like_lines(spark, base_dir), out_dir, "likes")


def ingest_followers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed follow edges; writes ``follows`` and ``follows_quarantine`` into ``out_dir``."""
    return ingest_to(ingest.ingest_follower_lines, load_follower_lines(spark, base_dir), out_dir, "follows")


def dedup_likes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct likes with ``n_lines`` and the first delivery's address."""
    return distinct_likes_of(load_like_lines(spark, base_dir))


def dedup_follows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct follow edges without self-follows."""
    return distinct_follows_of(load_follower_lines(spark, base_dir))


# ------------------------------------------------------------ quality


def _file_quality(lines: DataFrame, rule: ingest.LineRule, table_name: str) -> DataFrame:
    per_line = (
        spread_input(lines, "file", "line_no")
        .groupBy("file", "line_no", "value")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    classified = ingest.classify_lines(per_line, rule)
    kind = F.col("kind")
    return classified.groupBy("file").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kind == ingest.HEADER).cast("bigint").alias("n_header"),
        F.count_if(F.col("value") == "").cast("bigint").alias("n_blank"),
        F.count_if(kind == ingest.VALID).cast("bigint").alias("n_valid"),
        F.count_if(kind == ingest.QUARANTINED).cast("bigint").alias("n_quarantined"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "file",
        "n_rows",
        "n_lines",
        (F.col("n_rows") - F.col("n_lines")).alias("n_redelivered"),
        "n_header",
        "n_blank",
        "n_valid",
        "n_quarantined",
    )


def line_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: rows, lines, copies, headers, blanks, valid and quarantined lines."""
    t = load_line_tables(spark, base_dir)
    return (
        _file_quality(t.jams, ingest.JAM_RULE, JAM_LINES)
        .unionByName(_file_quality(t.likes, ingest.LIKE_RULE, LIKE_LINES))
        .unionByName(_file_quality(t.followers, ingest.FOLLOWER_RULE, FOLLOWER_LINES))
    )


def repeated_jam_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jam ids on two or more valid lines, with their number of distinct versions."""
    jams = valid_jams_of(load_jam_lines(spark, base_dir))
    version = F.struct(*merge.JAM_VALUE_COLUMNS)
    return (
        jams.groupBy("jam_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct(version).alias("n_versions"))
        .filter(F.col("n_lines") >= 2)
    )


def dangling_likes_of(jam_lines: DataFrame, like_lines: DataFrame) -> DataFrame:
    likers = distinct_likes_of(like_lines).groupBy("jam_id").agg(F.count(F.lit(1)).alias("n_likers"))
    known = valid_jams_of(jam_lines).select("jam_id").distinct()
    return likers.join(known, "jam_id", "left_anti")


def dangling_likes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Liked jam ids no valid jam line carries, with their distinct likers."""
    return dangling_likes_of(load_jam_lines(spark, base_dir), load_like_lines(spark, base_dir))


def unliked_jams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current jams that no distinct like names."""
    jams = current_jams_of(load_jam_lines(spark, base_dir))
    # distinct() aggregates map-side first, so the hot jam's many likes
    # reach the anti-join as one row.
    liked = distinct_likes_of(load_like_lines(spark, base_dir)).select("jam_id").distinct()
    return jams.join(liked, "jam_id", "left_anti").select("jam_id", "user_id", "creation_date")


def clean_dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of the cleaned data, users by role, and quarantined lines.

    Built as one aggregate over a tagged union of the cleaned tables, so the
    single output row needs no joins.
    """
    t = load_line_tables(spark, base_dir)
    jams = current_jams_of(t.jams)
    likes = distinct_likes_of(t.likes)
    follows = distinct_follows_of(t.followers)
    quarantined = (
        ingest.ingest_jam_lines(t.jams).quarantine.select("line_no")
        .unionByName(ingest.ingest_like_lines(t.likes).quarantine.select("line_no"))
        .unionByName(ingest.ingest_follower_lines(t.followers).quarantine.select("line_no"))
    )

    def tagged(df: DataFrame, tag: str, user: str | None) -> DataFrame:
        u = F.col(user) if user else F.lit(None).cast("string")
        return df.select(F.lit(tag).alias("_t"), u.alias("_u"))

    rows = (
        tagged(jams, "jam", "user_id")
        .unionByName(tagged(likes, "like", "user_id"))
        .unionByName(tagged(follows, "follow", "followed_user_id"))
        .unionByName(tagged(follows.select("follower_user_id"), "follower", "follower_user_id"))
        .unionByName(tagged(quarantined, "bad", None))
    )
    t_ = F.col("_t")
    return rows.agg(
        F.count_if(t_ == "jam").cast("bigint").alias("n_jams"),
        F.count_if(t_ == "like").cast("bigint").alias("n_likes"),
        F.count_if(t_ == "follow").cast("bigint").alias("n_follows"),
        F.count_distinct(F.when(t_ == "jam", F.col("_u"))).alias("n_posters"),
        F.count_distinct(F.when(t_ == "like", F.col("_u"))).alias("n_likers"),
        F.count_distinct("_u").alias("n_users"),
        F.count_if(t_ == "bad").cast("bigint").alias("n_quarantined"),
    )


def like_facts_of(jam_lines: DataFrame, like_lines: DataFrame, follower_lines: DataFrame) -> DataFrame:
    likes = liked_pairs_of(like_lines).withColumnRenamed("user_id", "liker_id")
    jams = current_jams_of(jam_lines).select(
        "jam_id",
        F.col("user_id").alias("poster_id"),
        name_key("artist").alias("artist_key"),
        "creation_date",
    )
    follows = distinct_follows_of(follower_lines).select(
        F.col("followed_user_id").alias("poster_id"),
        F.col("follower_user_id").alias("liker_id"),
        F.lit(True).alias("_follows"),
    )
    # The hot jam's likes share one join key; the most liked jams are joined
    # through a broadcast of their own rows instead of one shuffled task.
    facts = lookup_join(likes, jams, "jam_id")
    return facts.join(follows, ["poster_id", "liker_id"], "left").select(
        "liker_id",
        "jam_id",
        "poster_id",
        "artist_key",
        "creation_date",
        (F.col("liker_id") == F.col("poster_id")).alias("is_self"),
        F.coalesce(F.col("_follows"), F.lit(False)).alias("liker_follows_poster"),
    )


def like_facts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct likes of known jams with poster, artist key, date and follow flag.

    The fact table is written to ``out_dir`` (which must not exist yet), or to
    a fresh folder under the shared checkpoint folder, and read back.
    """
    t = load_line_tables(spark, base_dir)
    facts = like_facts_of(t.jams, t.likes, t.followers)
    out_dir = out_dir or scratch_dir(spark, "like-facts")
    facts.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


# ------------------------------------------------ specification in DuckDB SQL

_CLASSIFY = """
SELECT file, line_no, value, f,
       CASE WHEN f[1] = '{header}' THEN 'header'
            WHEN NOT ({count_ok}) THEN 'field_count'
            WHEN NOT (coalesce(regexp_full_match(lower(trim(f[1])), '[0-9a-f]{{32}}'), false)
                      AND coalesce(regexp_full_match(lower(trim(f[2])), '[0-9a-f]{{32}}'), false))
                 THEN 'bad_id'
            ELSE 'valid' END AS kind
FROM (SELECT DISTINCT file, line_no, value, string_split(value, chr(9)) AS f FROM {table})
"""


def classify_sql(header: str, count_ok: str, table: str) -> str:
    return _CLASSIFY.format(header=header, count_ok=count_ok, table=table)


_JAMS_CLASSIFIED = classify_sql("jam_id", "len(f) = 7 OR (len(f) = 8 AND f[8] = '')", "jam_lines")
_LIKES_CLASSIFIED = classify_sql("user_id", "len(f) IN (2, 3)", "like_lines")
_FOLLOWS_CLASSIFIED = classify_sql("followed_user_id", "len(f) = 2 OR (len(f) = 3 AND f[3] = '')", "follower_lines")

INGEST_JAMS_SQL = f"""
SELECT file, line_no, lower(trim(f[1])) AS jam_id, lower(trim(f[2])) AS user_id,
       f[3] AS artist, f[4] AS title,
       CASE WHEN regexp_full_match(f[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
            THEN TRY_CAST(substr(f[5], 1, 10) AS DATE) END AS creation_date,
       nullif(f[6], '') AS link, nullif(f[7], '') AS track_uri
FROM ({_JAMS_CLASSIFIED}) WHERE kind = 'valid'
"""

INGEST_LIKES_SQL = f"""
SELECT file, line_no, lower(trim(f[1])) AS user_id, lower(trim(f[2])) AS jam_id
FROM ({_LIKES_CLASSIFIED}) WHERE kind = 'valid'
"""

INGEST_FOLLOWERS_SQL = f"""
SELECT file, line_no, lower(trim(f[1])) AS followed_user_id, lower(trim(f[2])) AS follower_user_id
FROM ({_FOLLOWS_CLASSIFIED}) WHERE kind = 'valid'
"""

UPSERT_JAMS_SQL = f"""
SELECT jam_id, user_id, artist, title, creation_date, link, track_uri, file, line_no
FROM ({INGEST_JAMS_SQL})
QUALIFY row_number() OVER (PARTITION BY jam_id ORDER BY file DESC, line_no DESC) = 1
"""

DEDUP_LIKES_SQL = f"""
SELECT user_id, jam_id, count(*) AS n_lines,
       arg_min(file, (file, line_no)) AS first_file, arg_min(line_no, (file, line_no)) AS first_line_no
FROM ({INGEST_LIKES_SQL}) GROUP BY user_id, jam_id
"""

DEDUP_FOLLOWS_SQL = f"""
SELECT DISTINCT followed_user_id, follower_user_id
FROM ({INGEST_FOLLOWERS_SQL}) WHERE followed_user_id <> follower_user_id
"""


def _quality_sql(classified: str, table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, r.file, r.n_rows, c.n_lines, r.n_rows - c.n_lines AS n_redelivered,
       c.n_header, c.n_blank, c.n_valid, c.n_quarantined
FROM (SELECT file, count(*) AS n_rows FROM {table} GROUP BY file) r
JOIN (SELECT file, count(*) AS n_lines,
             count(*) FILTER (WHERE kind = 'header') AS n_header,
             count(*) FILTER (WHERE value = '') AS n_blank,
             count(*) FILTER (WHERE kind = 'valid') AS n_valid,
             count(*) FILTER (WHERE kind NOT IN ('valid', 'header')) AS n_quarantined
      FROM ({classified}) GROUP BY file) c USING (file)
"""


LINE_QUALITY_REPORT_SQL = (
    _quality_sql(_JAMS_CLASSIFIED, "jam_lines")
    + " UNION ALL "
    + _quality_sql(_LIKES_CLASSIFIED, "like_lines")
    + " UNION ALL "
    + _quality_sql(_FOLLOWS_CLASSIFIED, "follower_lines")
)

REPEATED_JAM_IDS_SQL = f"""
SELECT jam_id, count(*) AS n_lines,
       count(DISTINCT (user_id, artist, title, creation_date, link, track_uri)) AS n_versions
FROM ({INGEST_JAMS_SQL}) GROUP BY jam_id HAVING count(*) >= 2
"""

DANGLING_LIKES_SQL = f"""
SELECT jam_id, count(DISTINCT user_id) AS n_likers FROM ({DEDUP_LIKES_SQL})
WHERE jam_id NOT IN (SELECT jam_id FROM ({INGEST_JAMS_SQL}))
GROUP BY jam_id
"""

UNLIKED_JAMS_SQL = f"""
SELECT jam_id, user_id, creation_date FROM ({UPSERT_JAMS_SQL})
WHERE jam_id NOT IN (SELECT jam_id FROM ({DEDUP_LIKES_SQL}))
"""

CLEAN_DATASET_SUMMARY_SQL = f"""
WITH j AS ({UPSERT_JAMS_SQL}), l AS ({DEDUP_LIKES_SQL}), f AS ({DEDUP_FOLLOWS_SQL})
SELECT (SELECT count(*) FROM j) AS n_jams,
       (SELECT count(*) FROM l) AS n_likes,
       (SELECT count(*) FROM f) AS n_follows,
       (SELECT count(DISTINCT user_id) FROM j) AS n_posters,
       (SELECT count(DISTINCT user_id) FROM l) AS n_likers,
       (SELECT count(DISTINCT u) FROM (SELECT user_id AS u FROM j UNION SELECT user_id FROM l
          UNION SELECT followed_user_id FROM f UNION SELECT follower_user_id FROM f)) AS n_users,
       (SELECT count(*) FROM ({_JAMS_CLASSIFIED}) WHERE kind NOT IN ('valid', 'header'))
       + (SELECT count(*) FROM ({_LIKES_CLASSIFIED}) WHERE kind NOT IN ('valid', 'header'))
       + (SELECT count(*) FROM ({_FOLLOWS_CLASSIFIED}) WHERE kind NOT IN ('valid', 'header'))
         AS n_quarantined
"""
