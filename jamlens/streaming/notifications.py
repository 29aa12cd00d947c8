"""Like notifications: tell posters who liked which of their jams.

Likes and jams are two streams that may be any time apart, so both sides are
kept in tables until they meet: each batch joins its new likes with all jams so
far, and its new jams with all earlier likes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.operators import ingest
from jamlens.operators.merge import delivery_position
from jamlens.operators.skew import lookup_join
from jamlens.streaming.files import read_batches, read_deliveries, run_available, write_batch

NOTIFICATIONS = "jam_id string, liker_id string, poster_id string, artist string, title string"
POSTED = "jam_id string, poster_id string, artist string, title string"
LIKED = "jam_id string, liker_id string"


def stream_like_notifications(
    spark: SparkSession, jams_dir: str, likes_dir: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """One row per jam and liker, appended once both have arrived, in either order.

    ``jams_dir`` and ``likes_dir`` receive delivered files in delivery order.
    Poster, artist and title are those of the jam's first valid line; posters
    aren't told of their own likes. ``out_dir`` holds the notifications, what was
    posted and liked so far, and the stream's progress: running again handles new
    files only, and repeated likes or lines never notify twice.
    """
    root = out_dir.rstrip("/")
    posted_dir, liked_dir, told_dir = (f"{root}/{name}" for name in ("posted", "liked", "notifications"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        jams = ingest.ingest_jam_lines(batch.filter("is_jam"), deduplicate=False).valid
        first = F.min_by(F.struct(F.col("user_id").alias("poster_id"), "artist", "title"), delivery_position())
        jams = jams.groupBy("jam_id").agg(first.alias("_first")).select("jam_id", "_first.*")
        known = read_batches(spark, posted_dir, POSTED, before=batch_id)
        write_batch(jams.join(known, "jam_id", "left_anti"), posted_dir, batch_id)

        likes = ingest.ingest_like_lines(batch.filter("NOT is_jam"), deduplicate=False).valid
        likes = likes.select("jam_id", F.col("user_id").alias("liker_id")).distinct()
        earlier = read_batches(spark, liked_dir, LIKED, before=batch_id)
        write_batch(likes.join(earlier, ["jam_id", "liker_id"], "left_anti"), liked_dir, batch_id)

        # What was just written is read back, so nothing is worked out twice.
        new_jams = spark.read.schema(POSTED).parquet(f"{posted_dir}/batch_id={batch_id}")
        new_likes = spark.read.schema(LIKED).parquet(f"{liked_dir}/batch_id={batch_id}")
        told = lookup_join(new_likes, known.unionByName(new_jams), "jam_id").unionByName(lookup_join(earlier, new_jams, "jam_id"))
        told = told.filter("liker_id <> poster_id").select("jam_id", "liker_id", "poster_id", "artist", "title")
        write_batch(told, told_dir, batch_id)

    jams = read_deliveries(spark, jams_dir, files_per_batch).withColumn("is_jam", F.lit(True))
    likes = read_deliveries(spark, likes_dir, files_per_batch).withColumn("is_jam", F.lit(False))
    run_available(jams.unionByName(likes), handle, f"{root}/_checkpoint")
    return read_batches(spark, told_dir, NOTIFICATIONS)
