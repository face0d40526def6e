"""Sentiment scoring through the batched model path and the native lexicon path."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from revlens.operators.enrichment import BatchModelScorer, LexiconScorer, score_sentiment


def _length_model():
    # A stand-in classifier for the test: the logit of POSITIVE grows with text length.
    def predict(texts: np.ndarray) -> np.ndarray:
        lengths = np.array([len(t) for t in texts], dtype=float)
        return np.stack([np.full_like(lengths, 5.0), lengths], axis=1)

    return predict


def test_batch_model_scorer_matches_softmax(spark):
    # Made-up review texts for the test.
    texts = ["ok", "a much longer review text", "", None, "   "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "review_id long, review string").repartition(3)
    scorer = BatchModelScorer(_length_model, labels=("NEGATIVE", "POSITIVE"), batch_size=2)
    got = {r.review_id: (r.sentiment_label, r.sentiment_score) for r in score_sentiment(df, scorer).collect()}
    for i, t in enumerate(texts):
        if t is None or not t.strip():
            assert got[i] == ("NEUTRAL", 0.5)
            continue
        neg, pos = 5.0, float(len(t))
        label = "POSITIVE" if pos > neg else "NEGATIVE"
        assert got[i][0] == label
        assert math.isclose(got[i][1], 1.0 / (1.0 + math.exp(-abs(pos - neg))), rel_tol=1e-12)


def test_lexicon_scorer_is_native(spark):
    df = spark.createDataFrame([(1, "great and fast"), (2, "slow")], "review_id long, review string")
    scored = score_sentiment(df, LexiconScorer())
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    got = {r.review_id: r.sentiment_label for r in scored.collect()}
    assert got == {1: "POSITIVE", 2: "NEGATIVE"}
    assert scored.where(F.col("sentiment_score") < 0.5).count() == 0
