"""Streams of delivered line files and exactly-once batch tables.

Deliveries land in a folder as Parquet files of the line-table schema, one
per delivered file, in delivery (file name) order. A file-source stream
picks each new file up once, as many at a time as are waiting; the stream's checkpoint records which files
each micro-batch covered, so after a stop or crash the same batch is
replayed with the same files.

Batch outputs are written into ``<table>/batch_id=<N>`` with overwrite: a
replayed batch replaces its own partial output instead of adding to it,
which makes every sink below exactly-once. Tables are read back with the
``batch_id`` partition column, so a handler can look at strictly earlier
batches only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.sources.reports import hadoop_fs

LINE_SCHEMA = "file string, line_no bigint, value string"
# Every batch looks up what earlier ones stored, so a backlog is taken in few
# large batches. Batches are processed in parallel and spill: their size is no
# matter of memory.
BATCH_BYTES = 1 << 30


def read_deliveries(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of delivered lines ``(file, line_no, value)`` from a landing folder.

    A micro-batch takes whole files, oldest first: ``files_per_batch`` of them, or
    about ``BATCH_BYTES``.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option(*limit)
        # A late delivery may carry an old file time: never skip it for its age.
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )


def run_available(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_location: str
) -> None:
    """Process every delivery available now through ``handler``, then stop.

    Restarting with the same ``checkpoint_location`` continues after the
    last committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ensure_dir(spark: SparkSession, path: str) -> None:
    fs, hpath = hadoop_fs(spark, path)
    fs.mkdirs(hpath)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write (or rewrite) one batch's partition of a batch table.

    Only this job's own ``batch_id=<N>`` folder is replaced: a batch that is
    replayed after a failure overwrites the partial output of its earlier
    attempt, which is what keeps the sink exactly-once.
    """
    df.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows of a batch table (DDL ``schema``), or those of batches before ``before``."""
    ensure_dir(spark, table_dir)
    df = spark.read.schema(f"{schema}, batch_id int").parquet(table_dir)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df.drop("batch_id")
