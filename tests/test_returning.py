"""Chances to post again: quality on held-out days, and nothing learned from them."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from jamlens.plans.cleaning import current_jams_of
from jamlens.plans.returning import returning_posters_of
from jamlens.sources.lines import load_jam_lines


def test_ranking_sum_and_no_look_ahead(spark, data_root):
    jams = current_jams_of(load_jam_lines(spark, f"{data_root}/sf0.1")).checkpoint()
    got = returning_posters_of(jams).toPandas()
    ranks = got["p_return"].rank()
    yes = got["returned"]
    n = yes.sum()
    auc = (ranks[yes].sum() - n * (n + 1) / 2) / (n * (len(got) - n))
    print("users", len(got), "returned", n, "expected", got["p_return"].sum(), "auc", auc)
    assert auc >= 0.7 and abs(got["p_return"].sum() - n) <= 0.2 * n

    cutoff = jams.agg(F.max("creation_date")).first()[0] - datetime.timedelta(days=30)
    past = returning_posters_of(jams.filter(F.col("creation_date") <= F.lit(cutoff)), cutoff).toPandas()
    assert not past["returned"].any()
    one, other = (t.set_index("user_id")["p_return"].sort_index() for t in (got, past))
    assert one.index.equals(other.index) and (one - other).abs().max() < 1e-6


@pytest.mark.parametrize("dates", [[], [None], ["2012-01-01"], ["2012-01-01", "2012-01-20"], ["2012-01-01", "2012-06-01"]])
def test_few_jams(spark, dates):
    jams = spark.createDataFrame([("u", d) for d in dates], "user_id string, creation_date string").withColumn("creation_date", F.to_date("creation_date"))
    got = returning_posters_of(jams).collect()
    assert len(got) == (len([d for d in dates if d]) > 1 and dates[-1] == "2012-06-01") and all(0 <= r.p_return <= 1 for r in got)
