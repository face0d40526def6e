"""A sentiment classifier learned from the reviews' own star ratings."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.text import is_blank

#: Texts are dealt into two halves by a hash; each half is labelled by the other half's model.
HALVES = (0, 1)


def _features(df: DataFrame, text_col: str) -> DataFrame:
    words = F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    half = F.pmod(F.xxhash64(text_col), F.lit(len(HALVES))).cast("int")
    return HashingTF(inputCol="_words", outputCol="_features", numFeatures=1 << 14, binary=True).transform(
        df.withColumns({"_words": words, "_half": half})
    ).drop("_words")


def fit_sentiment_models(
    df: DataFrame, folder: str, text_col: str = "review", rating_col: str = "rating"
) -> dict[int, LogisticRegressionModel]:
    """A model for each half of the texts, learned from the other half and saved in `folder`.

    Four and five stars teach POSITIVE, one and two NEGATIVE; both weigh the same in total.
    Blank texts teach nothing. A half that nothing is taught about finds both labels equally
    likely.
    """
    taught = df.where(~F.col(rating_col).eqNullSafe(3) & F.col(rating_col).between(1, 5) & ~is_blank(F.col(text_col)))
    positive = (F.col(rating_col) >= 4).cast("double")
    rows = _features(taught.select(text_col, positive.alias("_positive")), text_col)
    share = taught.agg(F.avg(positive)).first()[0] or 0.5
    weight = F.when(F.col("_positive") == 1, 0.5 / max(share, 1e-6)).otherwise(0.5 / max(1 - share, 1e-6))
    learner = LogisticRegression(
        featuresCol="_features", labelCol="_positive", weightCol="_weight", regParam=0.01, maxIter=30, standardization=False
    )
    rows = rows.withColumn("_weight", weight)
    # A trace of both labels, so that a model can be fitted whatever the reviews teach.
    traces = [("", label, half) for label in (0.0, 1.0) for half in HALVES]
    traces = df.sparkSession.createDataFrame(traces, f"`{text_col}` string, _positive double, half int")
    traces = _features(traces, text_col).withColumns({"_half": F.col("half"), "_weight": F.lit(1e-6)})
    rows = rows.unionByName(traces.select(rows.columns))
    for half in HALVES:
        learner.fit(rows.where(F.col("_half") != half)).save(f"{folder}/{half}")
    return load_sentiment_models(folder)


def load_sentiment_models(folder: str) -> dict[int, LogisticRegressionModel]:
    """Models saved by `fit_sentiment_models`, to label any reviews.

    A fitted model also holds its training summary, and with it the session, which cannot
    be sent to tasks; a model read back does not.
    """
    return {half: LogisticRegressionModel.load(f"{folder}/{half}") for half in HALVES}


def learned_sentiment(df: DataFrame, models: dict[int, LogisticRegressionModel], text_col: str = "review") -> DataFrame:
    """Add sentiment_label and sentiment_score from the text alone, by the model that has
    never seen this text. Blank text is NEUTRAL with 0.5."""
    held = df.drop("sentiment_label", "sentiment_score")
    rows = _features(held, text_col)
    for half, model in models.items():
        own = model.copy().setProbabilityCol(f"_p{half}").setRawPredictionCol(f"_raw{half}").setPredictionCol(f"_label{half}")
        rows = own.transform(rows)
    p = F.when(F.col("_half") == 0, vector_to_array("_p0")[1]).otherwise(vector_to_array("_p1")[1])
    blank = is_blank(F.col(text_col))
    label = F.when(blank, config.NEUTRAL).when(p >= 0.5, config.POSITIVE).otherwise(config.NEGATIVE)
    return rows.select(
        *held.columns, label.alias("sentiment_label"), F.when(blank, 0.5).otherwise(F.greatest(p, 1 - p)).alias("sentiment_score")
    )
