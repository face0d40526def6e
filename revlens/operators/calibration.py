"""Turning sentiment scores into the chance that their label agrees with the stars."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELS = ("POSITIVE", "NEGATIVE")
_STEPS = "sentiment_label string, steps array<struct<score: double, chance: double>>"


def scored_reviews(stage: DataFrame) -> DataFrame:
    """Reviews with a label and a score that can be calibrated."""
    usable = F.col("sentiment_score").isNotNull() & ~F.isnan(F.col("sentiment_score").cast("double"))
    return stage.where(F.col("sentiment_label").isin(*LABELS) & usable)


def fit_calibration(spark: SparkSession, stage: DataFrame) -> DataFrame:
    """The calibration of each label: scores and the chance of being right from there on.

    Reviews of four and five, or one and two, stars teach. Equal scores are summed up before
    the rising step function is fitted. A label without such reviews has no row.
    """
    happy = F.when(F.col("rating") >= 4, True).when(F.col("rating") <= 2, False)
    right = (happy == (F.col("sentiment_label") == "POSITIVE")).cast("double").alias("right")
    score = F.col("sentiment_score").cast("double").alias("score")
    taught = scored_reviews(stage).select("sentiment_label", score, right).where("right is not null")
    taught = taught.groupBy("sentiment_label", "score").agg(F.avg("right").alias("right"), F.count("*").cast("double").alias("n"))
    rows = []
    for label in LABELS:
        points = taught.where(F.col("sentiment_label") == label)
        if not points.isEmpty():
            fit = IsotonicRegression(featuresCol="score", labelCol="right", weightCol="n").fit(points)
            steps = zip(fit.boundaries.toArray().tolist(), fit.predictions.toArray().tolist(), strict=True)
            rows.append((label, sorted(steps)))
    return spark.createDataFrame(rows, _STEPS)


def calibrated_scores(stage: DataFrame, calibration: DataFrame) -> DataFrame:
    """Each scored review with the chance at the highest known score not above its own."""
    rows = scored_reviews(stage).join(F.broadcast(calibration), "sentiment_label", "left")
    score = F.col("sentiment_score").cast("double")
    below = F.filter("steps", lambda s: s["score"] <= score)
    step = F.when(F.size(below) > 0, F.element_at(below, -1)).otherwise(F.get("steps", F.lit(0)))
    return rows.select("review_id", "sentiment_label", "sentiment_score", step["chance"].alias("calibrated"))
