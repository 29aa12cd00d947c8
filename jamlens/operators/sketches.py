"""Bounded-memory summaries: heavy hitters, distinct counts, hash sampling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# DataSketches HLL with 2**14 registers: about 0.8% standard error, exact
# for small sets (the sketch keeps a plain list of hashed items at first).
HLL_LG_K = 14


def distinct_estimate(c: str | Column) -> Column:
    """Aggregate: estimated number of distinct values of a column."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K)).cast("double")


def _misra_gries(batches: Iterator[pd.DataFrame], keys: list[str], capacity: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition, built batch by batch.

    Each Arrow batch is counted exactly, merged into the running summary,
    and the summary is cut back to ``capacity`` counters by subtracting the
    ``capacity + 1``-th largest count. Every stored count underestimates the
    true count by at most (items seen) / (capacity + 1) (Agarwal et al.,
    "Mergeable Summaries", PODS 2012).
    """
    summary: pd.Series | None = None
    seen = 0
    for batch in batches:
        seen += len(batch)
        counts = batch.groupby(keys, sort=False, dropna=False).size()
        summary = counts if summary is None else summary.add(counts, fill_value=0)
        if len(summary) > capacity:
            cut = summary.nlargest(capacity + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    if summary is None:
        out = pd.DataFrame({**{k: pd.Series([], dtype=object) for k in keys}, "count": []})
    else:
        out = summary.rename("count").reset_index()
    out["count"] = out["count"].astype("int64")
    out["is_total"] = False
    total = pd.DataFrame({**{k: [None] for k in keys}, "count": [seen], "is_total": [True]})
    yield pd.concat([out, total], ignore_index=True)


def heavy_hitters(df: DataFrame, keys: Sequence[str], capacity: int = 2000) -> DataFrame:
    """Candidate heavy hitters with lower-bound counts, in one pass.

    Every partition keeps at most ``capacity`` counters and reports them with
    one extra row (``is_total`` true, keys NULL) holding its item count; the
    partition summaries merge by summing counts per key. With ``M`` items in
    total, each key's ``count`` is at most ``M / (capacity + 1)`` below its
    true count, and every key whose true count exceeds that bound is present.
    The single ``is_total`` row of the result holds ``M``.
    """
    keys = list(keys)
    schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    partial = df.select(*keys).mapInPandas(
        lambda it: _misra_gries(it, keys, capacity), f"{schema}, count long, is_total boolean"
    )
    return partial.groupBy("is_total", *keys).agg(F.sum("count").cast("bigint").alias("count"))


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample: each row kept with probability ``fraction``.

    The decision is a seeded hash of the row's key, so the same seed gives
    the same sample whatever the partitioning, and a recomputed task after a
    lost executor keeps exactly the same rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    unit = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 32)) / F.lit(float(1 << 32))
    return df.filter(unit < F.lit(fraction))
