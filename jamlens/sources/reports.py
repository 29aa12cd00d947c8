"""Report sink: the three ranking reports as small CSV-like text files.

A report is a header plus one line per ranked row, values unquoted and
untrimmed, with no line break after the last row, written under a fixed
file name and replacing any earlier file. A report holds a top-N ranking,
so its rows are bounded by N; they are brought to the driver in rank order
and written through the cluster's Hadoop file system, so the output folder
may be local, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ReportLayout:
    file_name: str
    header: str
    row_format: str
    columns: tuple[str, ...]


# The original report layouts: header line, then one formatted line per row.
TOP_TRACKS_LAYOUT = ReportLayout("topJams.csv", "Artist, Title, Count", "%s,%s, %d", ("artist", "title", "n_jams"))
TOP_ARTISTS_LAYOUT = ReportLayout("topArtists.csv", "Artist, #Likes", "%s, %d", ("artist", "n_likes"))
TOP_SIMILAR_USERS_LAYOUT = ReportLayout(
    "topSimUsers.csv", "user_id1, user_id2, Cosine similarity", "%s,%s,%d", ("user_id1", "user_id2", "score")
)


def format_report_lines(ranking: DataFrame, order: Sequence[Column], layout: ReportLayout) -> DataFrame:
    """A ranking rendered as report lines ``(line_no, line)``, header first.

    Formatting uses Spark's ``format_string``. The numbering window has no
    partition key, which is only right for a ranking already cut to N rows.
    """
    body = ranking.select(
        F.row_number().over(Window.orderBy(*order)).alias("_r"),
        F.format_string(layout.row_format, *[F.col(c) for c in layout.columns]).alias("line"),
    )
    header = ranking.sparkSession.createDataFrame([(0, layout.header)], "_r int, line string")
    return header.unionByName(body).select((F.col("_r") + 1).cast("bigint").alias("line_no"), "line")


def hadoop_fs(spark: SparkSession, path: str):
    """The cluster file system holding ``path`` and the path itself, as Hadoop objects."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace one small text file (UTF-8), creating parent folders."""
    fs, hpath = hadoop_fs(spark, path)
    fs.mkdirs(hpath.getParent())
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def write_report(
    spark: SparkSession,
    ranking: DataFrame,
    order: Sequence[Column],
    layout: ReportLayout,
    out_dir: str,
) -> str:
    """Write a bounded ranking as ``out_dir/<layout.file_name>``; return its path."""
    lines = format_report_lines(ranking, order, layout).orderBy("line_no").collect()
    path = f"{out_dir.rstrip('/')}/{layout.file_name}"
    write_text_file(spark, path, "\n".join(r.line for r in lines))
    return path
