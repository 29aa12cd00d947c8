"""What each quality filter removes, in every order the filters may run.

Documents become a bit mask of the filters that they fail, and documents with
the same mask are counted once per part of the corpus. A recursive query then
builds all orders: it extends each sequence of filters by every unused one,
carries the filters applied so far as bits, and says for each mask what the new
step does to it. It works on masks, so its size follows the number of filters,
not that of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.llm.columns import cut, read_table, small

# One row for each sequence of filters and each mask: whether a document with
# that mask is still there before the last filter, and whether it fails it.
STEPS_SQL = """
WITH RECURSIVE filters AS (SELECT 1 << place AS bit, letter FROM (SELECT posexplode(split('{letters}', '')) AS (place, letter))),
steps (prefix, step, applied, bit, fails) AS (
    SELECT '', 0, 0, 0, fails FROM (SELECT explode(sequence(0, (1 << {n}) - 1)) AS fails)
    UNION ALL
    SELECT concat(s.prefix, f.letter), s.step + 1, s.applied | s.bit, f.bit, s.fails
    FROM steps s JOIN filters f ON (s.applied | s.bit) & f.bit = 0
)
SELECT prefix, step, fails, fails & applied = 0 AS here, fails & bit <> 0 AS failing, fails = bit AS only FROM steps WHERE step > 0
"""

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def audit(documents: DataFrame, letters: Sequence[str]) -> DataFrame:
    """Counts per part, order of the filters and step.

    ``documents`` has a ``part``, ``fails`` (bit i is set if it fails the filter
    ``letters[i]``, a single letter), and whether it is ``good`` and ``toxic``.
    Each part gets all orders with all steps, zeros included; a null part counts
    as ''. Nulls in the other columns count as 0 or false. Without documents
    there are no rows. All orders are listed, so seven filters are a practical limit.
    """
    cells = documents.groupBy(F.coalesce("part", F.lit("")).alias("part"), F.coalesce("fails", F.lit(0)).alias("fails")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    steps = documents.sparkSession.sql(STEPS_SQL.format(letters="".join(letters), n=len(letters)))
    removed = F.col("here") & F.col("failing")

    def total(condition, what="n"):
        return F.sum(F.when(condition, F.col(what)).otherwise(0))

    counts = [
        total(F.col("here") & ~F.col("failing")), total(removed), total(~F.col("here") & F.col("failing")),
        total(F.col("only")), total(removed, "good"), total(removed, "toxic"),
    ]
    # The steps depend on the number of filters only.
    metrics = cells.join(F.broadcast(steps), "fails").groupBy("part", "prefix", "step").agg(*[c.alias(name) for c, name in zip(counts, COUNTS)])
    metrics = cut(metrics)
    last = F.substring("prefix", -1, 1).alias("letter")
    # A sequence of filters begins several orders: (filters left)! of them.
    shares = metrics.groupBy("part", last).agg(F.sum(F.col("removed") * F.factorial(F.lit(len(letters)) - F.col("step"))).alias("shapley"))
    orders = steps.filter(F.col("step") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
    orders = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters))))).withColumn("prefix", F.expr("left(filter_order, step)"))
    return (
        metrics.join(F.broadcast(orders), ["prefix", "step"]).withColumn("letter", last).join(shares, ["part", "letter"])
        .select("part", "filter_order", "step", *COUNTS, "shapley")
    )


def failures(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, fails)`` under five filters, in the order of ``LETTERS``.

    A: under 200 words. B: under half of the words are distinct. C: over 3% of
    the characters are capitals A-Z. D: holds one of ``#$%&*|``. E: a smaller
    ``doc_id`` has the same text. Null texts count as empty. Rows without an id
    neither are copies nor have any.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    rows = docs.select("doc_id", F.col("lang").alias("part"), text.alias("text")).withColumn("words", words)
    checks = [
        F.size("words") < 200,
        100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
        100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("bigint") > 3 * F.length("text").cast("bigint"),
        F.col("text").rlike(r"[#$%&*|]"),
    ]
    fails = sum((F.when(check, 1 << i).otherwise(0) for i, check in enumerate(checks)), F.lit(0))
    same = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")]
    rows = cut(rows.select("doc_id", "part", fails.alias("fails"), *same))
    first = rows.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).filter("n > 1").drop("n")
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return rows.join(small(cut(first)), ["h1", "h2"], "left").select("doc_id", "part", (F.col("fails") + F.when(copy, 16).otherwise(0)).alias("fails"))


LETTERS = "ABCDE"


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit`` of the five filters per language.

    ``labels (doc_id, quality, toxic)`` tells good documents (quality 1) and
    toxic ones (toxic 1); a document without labels is neither, and one with
    several rows is what any of them says.
    """
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit(failures(docs).join(marks, "doc_id", "left"), LETTERS)


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in all 120 orders."""
    return audit_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
