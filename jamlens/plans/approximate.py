"""Approximate and sampled answers with stated error bounds.

* distinct counts use mergeable HLL sketches (``hll_sketch_agg``), which a
  dashboard can also keep per month and union later;
* heavy hitters come from one pass of per-partition Misra-Gries summaries;
* quantiles use Spark's ``percentile_approx`` (Greenwald-Khanna style
  summaries merged across tasks);
* samples are seeded hash decisions per row, reproducible across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.operators.rank import top_n
from jamlens.operators.skew import lookup_join
from jamlens.operators.sketches import distinct_estimate, hash_sample, heavy_hitters
from jamlens.plans.activity import likers_per_current_jam
from jamlens.plans.catalog import artist_jams, month_of
from jamlens.plans.cleaning import current_jams_of, distinct_likes_of, valid_jams_of
from jamlens.functions.text import name_key
from jamlens.sources.lines import load_jam_lines, load_line_tables

QUANTILES = (0.5, 0.9, 0.99, 0.999)
# percentile_approx accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000
# Misra-Gries counters per partition: count error at most 1/2001 of the items.
HEAVY_HITTER_CAPACITY = 2000
# Tracks above 1% of posts must be found and those found must exceed 0.5%;
# with count error under 0.05%, the cut at 0.75% separates the two.
HEAVY_HITTER_CUT = 0.0075


def approx_monthly_posters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: exact jams and an HLL estimate of distinct posters."""
    jams = current_jams_of(load_jam_lines(spark, base_dir)).filter(F.col("creation_date").isNotNull())
    return jams.groupBy(month_of("creation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_jams"), distinct_estimate("user_id").alias("n_posters_est")
    )


def approx_distinct_likers_by_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per artist key with likes: HLL estimate of distinct likers."""
    t = load_line_tables(spark, base_dir)
    jams = artist_jams(current_jams_of(t.jams)).select("jam_id", "artist_key")
    likes = distinct_likes_of(t.likes).select("user_id", "jam_id")
    return lookup_join(likes, jams, "jam_id").groupBy("artist_key").agg(
        distinct_estimate("user_id").alias("n_likers_est")
    )


def approx_likes_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of distinct likers per current jam (0 if unliked)."""
    t = load_line_tables(spark, base_dir)
    values = likers_per_current_jam(t.jams, t.likes)
    quantiles = values.agg(
        F.percentile_approx("n", list(QUANTILES), QUANTILE_ACCURACY).alias("v")
    )
    return quantiles.select(
        F.posexplode(F.col("v")).alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"),
    )


def approx_top_tracks(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Heavy-hitter tracks over valid jam lines, with bounded count error.

    Items are valid lines (each delivered line once) with both track keys
    non-empty. Estimates undercount by at most 1/2001 of the items; tracks
    above 1% of the items are always returned and returned tracks exceed
    0.5%, at most ``n`` of them.
    """
    lines = valid_jams_of(load_jam_lines(spark, base_dir))
    keyed = lines.select(name_key("artist").alias("artist_key"), name_key("title").alias("title_key")).filter(
        (F.col("artist_key") != "") & (F.col("title_key") != "")
    )
    summary = heavy_hitters(keyed, ["artist_key", "title_key"], HEAVY_HITTER_CAPACITY)
    items = summary.filter(~F.col("is_total"))
    total = summary.filter(F.col("is_total")).select(F.lit(1).alias("_k"), F.col("count").alias("_m"))
    best = top_n(items, [F.desc("count"), F.asc("artist_key"), F.asc("title_key")], n)
    # ``total`` is a single row, so the constant-key join only attaches M.
    return (
        best.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .filter(F.col("count") >= F.col("_m") * F.lit(HEAVY_HITTER_CUT))
        .select("artist_key", "title_key", F.col("count").alias("n_jams_est"))
    )


def sample_jams_by_year(
    spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A seeded Bernoulli sample of dated current jams, with their year.

    Each jam is kept independently with probability ``fraction``, so every
    posting year is sampled at the same rate.
    """
    jams = current_jams_of(load_jam_lines(spark, base_dir)).filter(F.col("creation_date").isNotNull())
    return hash_sample(jams, "jam_id", fraction, seed).withColumn("year", F.year("creation_date"))
