"""Shared fixtures: one local Spark session and the sample data folder."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

REPO_ROOT = Path(__file__).resolve().parents[1]


@pytest.fixture(scope="session")
def spark():
    # Python workers import jamlens for pandas functions and UDFs.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        p for p in [str(REPO_ROOT), os.environ.get("PYTHONPATH", "")] if p
    )
    session = (
        SparkSession.builder.master("local[*]")
        .appName("jamlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.001"


def line_table(spark: SparkSession, rows: list[str], file: str = "f.tsv") -> DataFrame:
    """A line table from literal lines, numbered from 1."""
    data = [(file, i + 1, v) for i, v in enumerate(rows)]
    return spark.createDataFrame(data, "file string, line_no bigint, value string")


def write_line_tables(spark: SparkSession, folder: str, jams: list[str], likes: list[str], followers: list[str]) -> str:
    """Write the line tables as Parquet under ``folder``; return it. The like log holds the likes."""
    for name, rows in (("jam_lines", jams), ("like_lines", likes), ("like_log_lines", likes), ("follower_lines", followers)):
        line_table(spark, rows, f"{name}-0.tsv").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
