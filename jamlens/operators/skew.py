"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys isolated from the shuffle: all that hold over a thousandth of the rows
# are among them, and at most this many dimension rows are ever broadcast.
HOT_KEYS = 1000


def hot_keys_of(facts: DataFrame, keys: str | Sequence[str], hot_keys: int = HOT_KEYS) -> DataFrame:
    """The ``hot_keys`` most frequent key values of ``facts`` (at most that many rows).

    Counting combines map-side and the cut is a bounded top-k, so finding
    them never gathers a key's rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    counts = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), *[F.asc(k) for k in keys]).limit(hot_keys).select(*keys)


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    keys: str | Sequence[str],
    hot_keys: int = HOT_KEYS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner join of ``facts`` with ``dim``, which has at most one row per key.

    The most frequent keys of ``facts`` (``hot``, or the top ``hot_keys``
    found with ``hot_keys_of``) are joined through a broadcast of their few
    dimension rows, so their fact rows are never shuffled to one task; all
    other keys use the ordinary shuffled join. Iterative jobs pass ``hot``
    computed once. The result equals ``facts.join(dim, keys)``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if hot is None:
        hot = hot_keys_of(facts, keys, hot_keys)
    flagged = hot.select(*keys, F.lit(True).alias("_hot"))
    tagged = facts.join(F.broadcast(flagged), keys, "left")
    hot_facts = tagged.filter(F.col("_hot")).drop("_hot")
    cold_facts = tagged.filter(F.col("_hot").isNull()).drop("_hot")
    hot_dim = dim.join(F.broadcast(hot.select(*keys)), keys)
    return cold_facts.join(dim, keys).unionByName(hot_facts.join(F.broadcast(hot_dim), keys))


def salted_join(
    left: DataFrame, right: DataFrame, key: str, block_rows: int = 100_000
) -> DataFrame:
    """Inner join on ``key`` where one key may hold many rows on both sides.

    A key with ``c > block_rows`` left rows is split into
    ``B = ceil(c / block_rows)`` blocks by a hash of the whole left row, and
    that key's right rows are copied once per block, so each task pairs at
    most ``block_rows`` left rows of a key with its right rows. All other keys
    join unsalted. The result equals ``left.join(right, key)``.
    """
    counts = left.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    salted = (
        counts.filter(F.col("_c") > block_rows)
        .select(key, F.ceil(F.col("_c") / F.lit(block_rows)).cast("int").alias("_b"))
    )
    blocks = F.coalesce(F.col("_b"), F.lit(1))
    salted_left = left.join(salted, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), blocks).cast("int")
    ).drop("_b")
    salted_right = right.join(salted, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), blocks - 1))
    ).drop("_b")
    return salted_left.join(salted_right, [key, "_salt"]).drop("_salt")
