"""Clean a crawl of documents and turn it into token ids.

Each stage works on what the one before kept, written as Parquet in the
session's shared checkpoint folder. Every stage but the last returns the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.llm.bpe import encode_documents
from jamlens.llm.columns import read_table
from jamlens.llm.decontamination import decontaminate, load_benchmark
from jamlens.llm.jaccard import keep_one_of_each
from jamlens.llm.lines import drop_repeated_lines
from jamlens.llm.toxicity import drop_toxic, fit_toxicity
from jamlens.session import scratch_dir

# A character that shows: no white space, separator, control or format character.
VISIBLE = r"[^\s\p{Z}\p{Cc}\p{Cf}]"


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and its characters recounted."""
    return changed.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that the corpus has earlier. Documents of which
    nothing is left go; those that had no text stay as they are."""
    kept = drop_repeated_lines(docs).filter((F.col("n_removed") == 0) | F.col("text").rlike(VISIBLE))
    return _with_text(docs, kept)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without benchmark passages."""
    return _with_text(docs, decontaminate(docs, load_benchmark(read_table(spark, sf_dir, "benchmark"))))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document: ``(doc_id, token_ids)``."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is read back from disk."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
