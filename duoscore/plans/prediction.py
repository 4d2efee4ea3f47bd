"""Predicting the user score of listings that have none yet ('tbd').

A Spark ML pipeline is trained on every listing with a numeric user score and
applied to every listing whose user score is NULL. Features are the critic
side (score and review counts, with flags where absent), the user review
counts, release year, platform, age rating and genre tokens. The model is a
ridge-regularized linear regression solved from the normal equations: one
distributed aggregation of the feature cross-products over all training rows,
whatever their number.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duoscore.functions.tokens import split_tokens

COUNT_FEATURES = [
    "critic_reviews_count",
    "positive_critic_reviews_count",
    "mixed_critic_reviews_count",
    "negative_critic_reviews_count",
    "user_reviews_count",
    "positive_user_reviews_count",
    "mixed_user_reviews_count",
    "negative_user_reviews_count",
]
USER_SCORE_RANGE = (0.0, 10.0)
# Platform, age rating and genre tokens are hashed into this many features, so the
# model has one size whatever values occur, and every token counts.
HASHED_FEATURES = 1024


def score_features(listings: DataFrame) -> DataFrame:
    """Numeric feature columns with absence flags; the raw categorical columns are kept for encoding."""
    cols = [
        F.coalesce(F.col("metascore").cast("double"), F.lit(0.0)).alias("f_metascore"),
        F.col("metascore").isNull().cast("double").alias("f_no_metascore"),
        F.coalesce(F.year("release_date").cast("double"), F.lit(0.0)).alias("f_year"),
        F.col("release_date").isNull().cast("double").alias("f_no_year"),
    ]
    for c in COUNT_FEATURES:
        cols.append(F.log1p(F.coalesce(F.greatest(F.col(c), F.lit(0)), F.lit(0)).cast("double")).alias(f"f_{c}"))
        cols.append(F.col(c).isNull().cast("double").alias(f"f_no_{c}"))
    share = F.try_divide(
        F.col("positive_user_reviews_count").cast("double"),
        F.col("positive_user_reviews_count").cast("bigint")
        + F.col("mixed_user_reviews_count")
        + F.col("negative_user_reviews_count"),
    )
    cols.append(F.coalesce(share, F.lit(0.5)).alias("f_user_positive_share"))
    return listings.select(
        "link",
        "name",
        "platform",
        "user_score",
        # Prefixed, so that equal texts of different kinds stay apart.
        F.concat(
            F.array(
                F.coalesce(F.concat(F.lit("platform:"), "platform"), F.lit("no platform")),
                F.coalesce(F.concat(F.lit("rating:"), "rating"), F.lit("no rating")),
            ),
            F.coalesce(F.transform(split_tokens("genres"), lambda t: F.concat(F.lit("genre:"), t)), F.array()),
        ).alias("categories"),
        *cols,
    )


def _estimator(numeric: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="categories", outputCol="hashed", numFeatures=HASHED_FEATURES, binary=True),
            VectorAssembler(inputCols=[*numeric, "hashed"], outputCol="features"),
            LinearRegression(
                featuresCol="features", labelCol="user_score", regParam=0.01, elasticNetParam=0.0, solver="normal"
            ),
        ]
    )


def training_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col("user_score").isNotNull() & ~F.isnan("user_score"))


def fit_user_score_model(listings: DataFrame) -> PipelineModel:
    """Fit the model stages on every listing with a numeric user score."""
    feats = score_features(listings)
    numeric = [c for c in feats.columns if c.startswith("f_")]
    return _estimator(numeric).fit(training_rows(feats))


def missing_user_score_prediction(listings: DataFrame) -> DataFrame:
    """Predicted user score (clipped to 0-10) for every listing whose user score is NULL.

    Columns: link, name, platform, predicted_user_score.
    """
    model = fit_user_score_model(listings)
    targets = score_features(listings).where(F.col("user_score").isNull())
    lo, hi = USER_SCORE_RANGE
    return model.transform(targets).select(
        "link",
        "name",
        "platform",
        F.least(F.greatest(F.col("prediction"), F.lit(lo)), F.lit(hi)).alias("predicted_user_score"),
    )


def held_out_rmse(listings: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> tuple[float, float]:
    """(model RMSE, RMSE of predicting the training mean) on a held-out split of scored listings."""
    feats = training_rows(score_features(listings))
    train, test = feats.randomSplit([1 - test_fraction, test_fraction], seed)
    numeric = [c for c in feats.columns if c.startswith("f_")]
    model = _estimator(numeric).fit(train)
    evaluator = RegressionEvaluator(labelCol="user_score", predictionCol="prediction", metricName="rmse")
    model_rmse = evaluator.evaluate(model.transform(test))
    mean = train.agg(F.avg("user_score")).first()[0]
    baseline = evaluator.evaluate(test.withColumn("prediction", F.lit(mean)))
    return model_rmse, baseline
