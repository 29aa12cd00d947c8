"""Top-k operators.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps only its k best rows, so no full
sort and no single task ever sees the whole input. A per-group top-k uses a
ranking window with a constant bound, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so a hot group sends at most k rows
per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_n(n: int) -> int:
    """Validate a top-k size: a non-negative integer."""
    if isinstance(n, bool) or not isinstance(n, int):
        raise ValueError(f"N must be an integer, got {n!r}")
    if n < 0:
        raise ValueError(f"N must not be negative, got {n}")
    return n


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The ``n`` first rows of ``df`` in ``order``; 0 gives no rows."""
    return df.orderBy(*order).limit(check_n(n))


def top_n_desc(df: DataFrame, measure: str, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The ``n`` largest rows by ``measure``, ties broken by ``keys`` descending."""
    return top_n(df, [F.desc(measure), *[F.desc(k) for k in keys]], n)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    ties: bool = False,
) -> DataFrame:
    """Rows ranked 1..n within each group.

    With ``ties`` the rank is ``1 + number of rows strictly before`` (SQL
    ``rank``), and all rows tied at the cut are kept; otherwise
    ``row_number`` gives exactly ``min(n, group size)`` rows per group.
    """
    check_n(n)
    w = Window.partitionBy(*group).orderBy(*order)
    ranking = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, ranking.over(w)).filter(F.col(rank_col) <= n)
