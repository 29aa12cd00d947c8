"""Readers for the raw line tables.

The site delivers tab-separated text files. jamlens keeps them as *line
tables* with one row per delivered line: ``(file STRING, line_no BIGINT,
value STRING)``. Nothing is parsed, trimmed or cleaned at this stage, so
every later rule (headers, blanks, short lines, copies) can be applied as a
DataFrame transformation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ("file", "line_no", "value")

JAM_LINES = "jam_lines"
LIKE_LINES = "like_lines"
FOLLOWER_LINES = "follower_lines"
LIKE_LOG_LINES = "like_log_lines"


def spread_input(df: DataFrame, *keys: str) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    A single large row group or a compressed text file is read by one task,
    and every per-line step after it (splitting, regular expressions,
    normalisation) would run in that task too. Such an input is spread once,
    by ``keys`` when given (so a later step clustered on them reuses the
    exchange), round-robin otherwise (so the scan still reads only the
    columns used). An input with enough splits is returned unchanged, so
    large tables never pay for the extra exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys) if keys else df.repartition(cores)
    return df


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table, keeping only ``file, line_no, value``."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class LineTables:
    """The three raw inputs of the site dump."""

    jams: DataFrame
    likes: DataFrame
    followers: DataFrame


def load_line_tables(spark: SparkSession, base_dir: str) -> LineTables:
    """Load ``jam_lines``, ``like_lines`` and ``follower_lines`` from a folder."""
    return LineTables(
        jams=read_line_table(spark, table_path(base_dir, JAM_LINES)),
        likes=read_line_table(spark, table_path(base_dir, LIKE_LINES)),
        followers=read_line_table(spark, table_path(base_dir, FOLLOWER_LINES)),
    )


def load_text_tables(
    spark: SparkSession, jams: str | list[str], likes: str | list[str], followers: str | list[str]
) -> LineTables:
    """The three inputs from delivered tab-separated text files (paths or globs)."""
    return LineTables(
        jams=read_text_lines(spark, jams),
        likes=read_text_lines(spark, likes),
        followers=read_text_lines(spark, followers),
    )


def write_line_tables(tables: LineTables, out_dir: str) -> str:
    """Store the three inputs as Parquet line tables under ``out_dir``.

    Every job that takes a base folder can then run on them. Existing
    tables are never replaced: the targets must not exist yet.
    """
    root = out_dir.rstrip("/")
    for name, df in ((JAM_LINES, tables.jams), (LIKE_LINES, tables.likes), (FOLLOWER_LINES, tables.followers)):
        df.write.mode("errorifexists").parquet(table_path(root, name))
    return root


def load_jam_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(base_dir, JAM_LINES))


def load_like_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(base_dir, LIKE_LINES))


def load_like_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(base_dir, LIKE_LOG_LINES))


def load_follower_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(base_dir, FOLLOWER_LINES))


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read delivered text files as a line table ``(file, line_no, value)``.

    ``file`` is the file's name and ``line_no`` the 1-based line number in
    it. Large files are split across tasks, so line numbers are derived
    without funnelling a file through one task: each split (a file block)
    counts its lines, a window over the handful of blocks of each file turns
    the counts into offsets, and every line adds its position inside its
    block. Within a block, lines keep their order in the scan, which
    ``monotonically_increasing_id`` records. CR, CRLF and LF line ends are
    accepted; invalid UTF-8 bytes become U+FFFD.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
        F.make_valid_utf8("value").alias("value"),
    )
    blocks = raw.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first_rid")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return raw.join(blocks, ["_path", "_block"]).select(
        "file",
        (F.col("_offset") + F.col("_rid") - F.col("_first_rid") + 1).alias("line_no"),
        "value",
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per delivered ``(file, line_no)``.

    A re-delivered line is an exact copy (same address, same text), so a
    hash ``distinct`` over the three columns keeps one of each. Its shuffle
    is keyed on the line, which has no hot keys, and it combines copies
    map-side.
    """
    return spread_input(lines.select(*LINE_COLUMNS), "file", "line_no").distinct()
