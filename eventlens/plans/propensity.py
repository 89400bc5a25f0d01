"""How likely each user is to buy on the next day, learned from what users did before.

A logistic regression is fitted on earlier days: for each of the last
``label_days`` days before the tested one, on what users had done until then and
whether they bought on that day. Counts are taken per day of history, so that
days with a longer history behind them compare with others. The fitted model is
saved and can score later days.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import SECONDS_PER_DAY, floor_div
from eventlens.operators.handoff import HandOffs
from eventlens.session import scratch_path
from eventlens.sources.tables import read_behavior

COUNTS = {"actions": "true", "views": "behavior = 'pv'", "carts": "behavior = 'cart'", "favs": "behavior = 'fav'", "buys": "behavior = 'buy'"}
FEATURES = [*COUNTS, *(f"last_{c}" for c in COUNTS), "active_days", "idle_days"]


class Propensity(NamedTuple):
    scores: DataFrame        # user_id, score, bought
    model_path: str | None   # None where no earlier day could be learned from
    auc: float | None        # on the tested day; None if all or none of its users bought


def daily_activity(behavior: DataFrame) -> DataFrame:
    """Counts per user and UTC day (days since 1970); redelivered actions count once."""
    once = behavior.select("seq", "user_id", "behavior", "event_time").dropDuplicates(["seq"])
    return (once.groupBy("user_id", floor_div(F.col("event_time"), SECONDS_PER_DAY).alias("day"))
            .agg(*(F.count_if(F.expr(hit)).alias(name) for name, hit in COUNTS.items())))


def history(daily: DataFrame, day: int, first: int) -> DataFrame:
    """What each user did before ``day``, in tables that begin on day ``first``, and ``bought`` on it."""
    before = F.col("day") < day
    per_day = [F.log1p(F.sum(F.when(before, F.col(c))) / (day - first)).alias(c) for c in COUNTS]
    last = [F.log1p(F.sum(F.when(F.col("day") == day - 1, F.col(c)).otherwise(0))).alias(f"last_{c}") for c in COUNTS]
    return (daily.where(F.col("day") <= day).groupBy("user_id")
            .agg(*per_day, *last, (F.count_if(before) / (day - first)).alias("active_days"),
                 F.log1p(F.lit(day) - F.max(F.when(before, F.col("day")))).alias("idle_days"),
                 F.coalesce(F.max(F.when(F.col("day") == day, F.col("buys") > 0)), F.lit(False)).alias("bought"))
            .where("idle_days is not null"))


def fit(training: DataFrame) -> PipelineModel:
    """A model of ``bought`` from :data:`FEATURES`."""
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(labelCol="label", regParam=1e-3)]
    return Pipeline(stages=steps).fit(training.withColumn("label", F.col("bought").cast("double")))


def scored(model: PipelineModel, users: DataFrame) -> DataFrame:
    """``user_id, score, bought`` by a fitted or loaded model."""
    return model.transform(users).select("user_id", vector_to_array("probability")[1].alias("score"), "bought")


def purchase_propensity(behavior: DataFrame, model_path: str | None = None, label_days: int = 3) -> Propensity:
    """Score every user seen before the last day of ``behavior``, by a model of the days before it.

    The model is saved to ``model_path``, by default a folder of its own below the
    checkpoint folder. Where no day before the last has another one before it, there
    is nothing to learn from and every score is 0.5.
    """
    spark = behavior.sparkSession
    daily = HandOffs().keep(daily_activity(behavior))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None or first == last:
        return Propensity(spark.createDataFrame([], "user_id bigint, score double, bought boolean"), None, None)
    users = history(daily, last, first)
    earlier = [history(daily, day, first) for day in range(max(first + 1, last - label_days), last)]
    training = reduce(DataFrame.union, earlier) if earlier else None
    if training is None or training.isEmpty():
        return Propensity(users.select("user_id", F.lit(0.5).alias("score"), "bought"), None, None)
    model_path = model_path or scratch_path(spark, f"propensity-{uuid.uuid4().hex}")
    fit(training).write().overwrite().save(model_path)
    scores = scored(PipelineModel.load(model_path), users)
    auc = None
    if scores.select("bought").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(
            scores.withColumn("label", F.col("bought").cast("double")))
    return Propensity(scores, model_path, auc)


def purchase_propensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_propensity(read_behavior(spark, data_dir)).scores
