"""A quality classifier that learns from few labels by co-training two views.

One classifier sees a document's text, the other only its page metadata. In each round
both label all unlabelled documents and hand some of their confident labels to each other.
A small third model, fitted on labelled documents that neither has seen, weighs the two
views against each other and calibrates the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import scratch, written

_VIEWS = ("text", "page")


def _content_words(text: Column) -> Column:
    """Lower-case words without the signs around them, and the distinct shapes of words:
    runs of small letters, capitals and digits each as one sign."""
    filled = F.coalesce(text, F.lit(""))
    words = F.split(F.lower(filled), r"[^\p{L}]+")
    shapes = F.regexp_replace(F.regexp_replace(filled, r"\p{Ll}+", "a"), r"\p{Lu}{2,}", "AA")
    return F.concat(words, F.array_distinct(F.split(F.regexp_replace(shapes, r"\d+", "9"), r"\s+")))


def _with_inputs(docs: DataFrame, text_col: str, metadata: tuple[str, ...]) -> DataFrame:
    """Inputs of both views under names of their own; missing metadata is a value too."""
    names = {f"_m_{c}": F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in metadata}
    length = F.floor(F.log2(F.coalesce(F.length(text_col), F.lit(0)) + 1)).cast("string")
    return docs.withColumns(names | {"_m_length": length, "_words": _content_words(F.col(text_col))})


@dataclass
class QualityModel:
    """Fitted views and the model that combines them."""

    inputs: PipelineModel
    views: dict[str, LogisticRegressionModel]
    combined: LogisticRegressionModel | None
    metadata: tuple[str, ...]
    text_col: str

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `quality_score`, the probability that a document is good (in place of a
        column of this name). It is null if the model was fitted on no documents."""
        held = docs.drop("quality_score")
        if self.combined is None:
            return held.withColumn("quality_score", F.lit(None).cast("double"))
        rows = self.inputs.transform(_with_inputs(held, self.text_col, self.metadata))
        rows = self.combined.transform(_margins(rows, self.views))
        return rows.select(*held.columns, vector_to_array("probability")[1].alias("quality_score"))


def _learner(features: str, label: str, prefix: str, strength: float) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=features,
        labelCol=label,
        regParam=strength,
        elasticNetParam=0.0,
        standardization=False,
        maxIter=30,
        tol=1e-4,
        rawPredictionCol=f"{prefix}_raw",
        probabilityCol=f"{prefix}_probability" if prefix else "probability",
        predictionCol=f"{prefix}_prediction",
    )


def _fitted(learner: LogisticRegression, rows: DataFrame, path: str) -> LogisticRegressionModel:
    """Fit, save and read back: the training summary of a fitted model holds the session,
    which cannot be sent to tasks; a model read back has none."""
    learner.fit(rows).save(path)
    return LogisticRegressionModel.load(path)


def _margins(rows: DataFrame, views: dict[str, LogisticRegressionModel]) -> DataFrame:
    for model in views.values():
        rows = model.transform(rows)
    return VectorAssembler(inputCols=[f"{v}_raw" for v in views], outputCol="margins").transform(rows)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: tuple[str, ...] = ("source", "lang"),
    id_col: str = "doc_id",
    text_col: str = "text",
    good_col: str = "good",
    max_labelled: int = 16_000,
    max_handed: int = 4_000,
    rounds: int = 2,
    confident: float = 0.98,
) -> QualityModel:
    """Co-train on `labels`, which has `id_col` and the 0/1 column `good_col`.

    About `max_labelled` labelled documents, chosen by a hash of their ids, are learned from.
    In each round both views judge all other documents, and each is taught about `max_handed`
    of those that the other is sure of. Labels that are null, or differ between rows of an
    id, are ignored. A fifth of the labelled documents calibrates the result, or all of them
    if that fifth lacks good or poor ones. Without documents there is nothing to fit, and
    the model gives no scores; documents without labels of both kinds are an error.
    """
    clean = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(
        F.min(good_col).alias("good"), F.max(good_col).alias("other")
    )
    clean = clean.where("good = other").select("_id", F.col("good").cast("double").alias("good"))
    folder = scratch(docs, "quality-model")
    chance = lambda key, use: F.pmod(F.xxhash64(key, F.lit(use)), F.lit(1_000_000)) / 1_000_000
    share = max_labelled / max(1, clean.count())
    known = written(clean.where(chance("_id", "labelled") < share), f"{folder}/labels")
    # At most about `max_labelled` ids are sent to every task.
    rows = docs.join(F.broadcast(known), F.col(id_col) == F.col("_id"), "left")
    fold = F.when(F.col("good").isNull(), "others").when(chance(id_col, "fold") < 0.2, "combine").otherwise("fit")
    rows = _with_inputs(rows, text_col, metadata).withColumns({"_key": F.col(id_col), "_fold": fold})
    stages = [
        HashingTF(inputCol="_words", outputCol="text_features", numFeatures=1 << 15, binary=True),
        FeatureHasher(inputCols=["_m_length", *[f"_m_{c}" for c in metadata]], outputCol="page_features", numFeatures=1 << 12),
    ]
    inputs = Pipeline(stages=stages).fit(rows)
    # The features take a fraction of the texts' space, and every round reads them again.
    rows = written(inputs.transform(rows).select("_key", "good", "_fold", "text_features", "page_features"), f"{folder}/features")
    kinds = {(r["_fold"], r["good"]) for r in rows.select("_fold", "good").distinct().collect()}
    if not kinds:
        return QualityModel(inputs, {}, None, metadata, text_col)
    if not {("fit", 0.0), ("fit", 1.0)} <= kinds:
        raise ValueError("no quality can be learned: the labels must name both good and poor documents of the table")

    fit, others = rows.where("_fold = 'fit'"), rows.where("_fold = 'others'")
    calibrating = rows.where("_fold = 'combine'" if {("combine", 0.0), ("combine", 1.0)} <= kinds else "_fold <> 'others'")
    strength = {"text": 0.002, "page": 0.01}
    handed = {v: None for v in _VIEWS}
    for turn in range(rounds + 1):
        views = {}
        for view in _VIEWS:
            taught = fit.select(f"{view}_features", "good")
            if handed[view] is not None:
                taught = taught.unionByName(handed[view])
            views[view] = _fitted(
                _learner(f"{view}_features", "good", view, strength[view]), taught, f"{folder}/{view}-{turn}"
            )
        if turn < rounds:
            good = [vector_to_array(f"{v}_probability")[1].alias(v) for v in _VIEWS]
            judged = written(_margins(others, views).select("_key", *good), f"{folder}/judged-{turn}")
            sure = {v: (F.col(v) >= confident) | (F.col(v) <= 1 - confident) for v in _VIEWS}
            found = judged.agg(*(F.count_if(sure[v]).alias(v) for v in _VIEWS)).first()
            for view, teacher in zip(_VIEWS, reversed(_VIEWS), strict=True):
                chosen = judged.where(sure[teacher] & (chance("_key", f"handed {turn}") < max_handed / max(1, found[teacher])))
                chosen = chosen.select("_key", F.round(teacher).alias("good"))
                taught = others.drop("good").join(F.broadcast(chosen), "_key").select(f"{view}_features", "good")
                handed[view] = written(taught, f"{folder}/handed-{view}-{turn}")
    combined = _fitted(
        _learner("margins", "good", "", 0.0001), _margins(calibrating, views), f"{folder}/combined"
    )
    return QualityModel(inputs, views, combined, metadata, text_col)
