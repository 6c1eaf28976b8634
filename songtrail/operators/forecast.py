"""Forecast of each post's score for the next day, learnt from past snapshots."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEST_DAYS = 90
OLDEST = 7  # days after which a post's age makes no more difference


def _level(score: str) -> F.Column:
    return F.log1p(F.greatest(F.col(score), F.lit(0)).cast("double"))


def score_features(history: DataFrame) -> DataFrame:
    """History rows with what is known of the post's score up to that day, and the next day's score.

    ``age`` is the number of days since the post's first snapshot and ``change``
    the last daily change of the score's logarithm, 0 where there is none.
    """
    past = Window.partitionBy("post_id").orderBy("_meta_dt")
    days = F.datediff("_meta_dt", F.min("_meta_dt").over(past))
    follows = F.datediff(F.lead("_meta_dt").over(past), "_meta_dt") == 1
    since = F.datediff("_meta_dt", F.lag("_meta_dt").over(past))
    return history.select(
        "post_id",
        "_meta_dt",
        "score",
        F.when(follows, F.lead("score").over(past)).alias("next_score"),
        _level("score").alias("level"),
        F.least(days, F.lit(OLDEST)).cast("double").alias("age"),
        F.coalesce((_level("score") - F.lag(_level("score")).over(past)) / since, F.lit(0.0)).alias("change"),
    )


def fit_forecast(features: DataFrame, before) -> PipelineModel | None:
    """A regression of the score's next daily change on snapshots before ``before``; None without any pair of days.

    The next day's score is what is learnt, so it has to lie before that day too.
    The loss is the Huber one: a few posts jump a thousandfold.
    """
    known = features.where(F.col("next_score").isNotNull() & (F.date_add("_meta_dt", 1) < F.lit(before)))
    known = known.withColumn("growth", _level("next_score") - F.col("level"))
    if known.isEmpty():
        return None
    steps = [
        OneHotEncoder(inputCols=["age"], outputCols=["ages"], dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=["ages", "level", "change"], outputCol="inputs"),
        LinearRegression(featuresCol="inputs", labelCol="growth", predictionCol="growth_predicted", loss="huber", regParam=1e-4, maxIter=50),
    ]
    return Pipeline(stages=steps).fit(known)


def predict_scores(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Adds ``predicted``, the next day's score; the same score as today without a model."""
    if model is None:
        return features.withColumn("predicted", F.col("score").cast("double"))
    grown = F.expm1(F.greatest(F.col("level") + F.col("growth_predicted"), F.lit(0.0)))
    return model.transform(features).withColumn("predicted", grown)


def forecast_scores(history: DataFrame, model_path: str, days: int = TEST_DAYS) -> DataFrame:
    """Next-day forecasts for the last ``days`` days of the history, by a model of all days before them.

    The model is saved at ``model_path``; ``PipelineModel.load`` and
    ``predict_scores`` apply it to later snapshots.
    """
    features = score_features(history)
    last = history.agg(F.max("_meta_dt")).first()[0]
    start = F.date_sub(F.lit(last), days - 1)
    first = history.sparkSession.range(1).select(start).first()[0]
    model = fit_forecast(features, first)
    if model is not None:
        model.write().overwrite().save(model_path)
        model = PipelineModel.load(model_path)
    return predict_scores(features.where(F.col("_meta_dt") >= F.lit(first)), model).select("post_id", "_meta_dt", "score", "next_score", "predicted")
