"""Keyed merges: current jams, distinct likes and distinct follows.

All of them are single hash aggregates keyed on the business key, with
map-side partial aggregation; "latest" and "first" are picked with
``max_by``/``min_by`` on the delivery position ``(file, line_no)`` instead
of sorting, so no group is ever sorted or collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JAM_VALUE_COLUMNS = ("user_id", "artist", "title", "creation_date", "link", "track_uri")
CURRENT_JAM_COLUMNS = ("jam_id", *JAM_VALUE_COLUMNS, "file", "line_no")


def delivery_position():
    """Order of delivery: file name, then line number."""
    return F.struct("file", "line_no")


def current_jams(jams: DataFrame) -> DataFrame:
    """One row per ``jam_id``: its last valid row in delivery order.

    ``jams`` holds typed rows with ``file`` and ``line_no``. Because the
    winner is the maximum delivery position, merging a batch twice, or
    batches in any split, gives the same table.
    """
    latest = F.max_by(F.struct(*JAM_VALUE_COLUMNS, "file", "line_no"), delivery_position())
    return jams.groupBy("jam_id").agg(latest.alias("_row")).select("jam_id", "_row.*")


def merge_jams(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of typed jam rows into a current-jams table.

    New ids are inserted, known ids take the later row; re-merging a batch
    changes nothing.
    """
    rows = batch.select(*CURRENT_JAM_COLUMNS)
    if existing is not None:
        rows = existing.select(*CURRENT_JAM_COLUMNS).unionByName(rows)
    return current_jams(rows).select(*CURRENT_JAM_COLUMNS)


def distinct_likes(likes: DataFrame) -> DataFrame:
    """One row per ``(user_id, jam_id)`` with ``n_lines`` and its first delivery.

    Keyed on the pair, so the hot jam's likes spread over all likers.
    """
    first = F.min(delivery_position())
    return likes.groupBy("user_id", "jam_id").agg(
        F.count(F.lit(1)).alias("n_lines"), first.alias("_first")
    ).select(
        "user_id",
        "jam_id",
        "n_lines",
        F.col("_first.file").alias("first_file"),
        F.col("_first.line_no").alias("first_line_no"),
    )


def combine_distinct_likes(parts: DataFrame) -> DataFrame:
    """Combine partial distinct-like tables built from disjoint line sets."""
    first = F.min(F.struct(F.col("first_file").alias("file"), F.col("first_line_no").alias("line_no")))
    return parts.groupBy("user_id", "jam_id").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"), first.alias("_first")
    ).select(
        "user_id",
        "jam_id",
        "n_lines",
        F.col("_first.file").alias("first_file"),
        F.col("_first.line_no").alias("first_line_no"),
    )


def timed_likes(likes: DataFrame) -> DataFrame:
    """One row per ``(user_id, jam_id)`` with its earliest ``liked_at`` and ``n_lines``."""
    return likes.groupBy("user_id", "jam_id").agg(F.min("liked_at").alias("liked_at"), F.count(F.lit(1)).alias("n_lines"))


def combine_timed_likes(parts: DataFrame) -> DataFrame:
    """Combine timed-like tables built from disjoint line sets."""
    return parts.groupBy("user_id", "jam_id").agg(F.min("liked_at").alias("liked_at"), F.sum("n_lines").cast("bigint").alias("n_lines"))


def distinct_follows(follows: DataFrame) -> DataFrame:
    """Distinct ``(followed_user_id, follower_user_id)`` edges, self-follows dropped."""
    return (
        follows.filter(F.col("followed_user_id") != F.col("follower_user_id"))
        .select("followed_user_id", "follower_user_id")
        .distinct()
    )
