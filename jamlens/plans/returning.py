"""Which posters are likely to post again within a month.

A logistic regression on how recently and how often a user posted. It learns
from earlier months: on each of several past days, users are described by their
jams up to that day and labelled by whether they posted in the 30 days after.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.plans.cleaning import current_jams_of
from jamlens.session import checkpoint_dir
from jamlens.sources.lines import load_jam_lines

HORIZON = 30
PAST_DAYS = 6
FEATURES = ["recency", "tenure", "total", "month", "quarter", "year", "pace"]


def posters_on(jams: DataFrame, days: list[datetime.date]) -> DataFrame:
    """``(day, user_id, *FEATURES, returned)`` per day and user with a jam up to that day.

    Features see only jams up to the day; ``returned`` only those of the ``HORIZON`` days after.
    """
    age = F.date_diff("day", "creation_date")
    per_date = jams.groupBy("user_id", "creation_date").agg(F.count(F.lit(1)).alias("n"))
    seen = per_date.withColumn("day", F.explode(F.array(*map(F.lit, days)))).withColumn("age", age).filter(F.col("age") >= -HORIZON)
    before = F.col("age") >= 0
    within = lambda length: F.log1p(F.coalesce(F.sum(F.when(before & (F.col("age") < length), F.col("n"))), F.lit(0)).cast("double"))
    sums = seen.groupBy("day", "user_id").agg(
        F.min(F.when(before, F.col("age"))).alias("last"), F.max("age").alias("first"), F.count_if(before).alias("dates"),
        F.log1p(F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).cast("double")).alias("total"),
        within(30).alias("month"), within(90).alias("quarter"), within(365).alias("year"), F.max(~before).alias("returned"),
    ).filter("last is not null")
    # How long the present silence is beside the user's usual gap between posting days.
    pace = F.log1p(F.col("last").cast("double")) - F.log1p((F.col("first") - F.col("last")) / F.col("dates"))
    return sums.select("day", "user_id", F.log1p(F.col("last").cast("double")).alias("recency"), F.log1p(F.col("first").cast("double")).alias("tenure"), "total", "month", "quarter", "year", pace.alias("pace"), "returned")


def returning_posters_of(jams: DataFrame, cutoff: datetime.date | None = None) -> DataFrame:
    """``(user_id, p_return, returned)`` for every user with a jam up to ``cutoff``.

    ``cutoff`` is ``HORIZON`` days before the latest jam by default. Without an
    earlier month to learn from, everybody gets 0.5. Jams without a date are left out.
    """
    checkpoint_dir(jams.sparkSession)
    jams = jams.filter("creation_date is not null").select("user_id", "creation_date").checkpoint()
    step = datetime.timedelta(days=HORIZON)
    if cutoff is None:
        latest = jams.agg(F.max("creation_date")).first()[0]
        cutoff = (latest or datetime.date(2000, 1, 1)) - step
    known = posters_on(jams.filter(F.col("creation_date") <= F.lit(cutoff)), [cutoff - step * i for i in range(1, PAST_DAYS + 1)])
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    training = vectors.transform(known).select("features", F.col("returned").cast("double").alias("label")).checkpoint()
    users = vectors.transform(posters_on(jams, [cutoff]))
    if training.isEmpty():
        return users.select("user_id", F.lit(0.5).alias("p_return"), "returned")
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(training)
    if model.numClasses < 2:  # nobody has returned yet
        return users.select("user_id", F.lit(0.0).alias("p_return"), "returned")
    return model.transform(users).select("user_id", vector_to_array("probability")[1].alias("p_return"), "returned")


def returning_posters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each poster's chance to post again within 30 days, beside whether they did."""
    return returning_posters_of(current_jams_of(load_jam_lines(spark, base_dir)))
