"""Properties on generated feeds: cleaning equals a brute-force version of its rules, and
results do not depend on how the input is partitioned. All rows are made up by the test."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens import config, schemas
from revlens.operators import cleaning

# Date strings with their expected parse (day first where ambiguous).
DATES = {
    "2024-03-05": dt.date(2024, 3, 5),
    "2024/3/5": dt.date(2024, 3, 5),
    "05-03-2024": dt.date(2024, 3, 5),
    "05/03/2024": dt.date(2024, 3, 5),
    "12/25/2024": dt.date(2024, 12, 25),
    "Mar 5, 2024": dt.date(2024, 3, 5),
    "2024-03-05 10:30:00": dt.date(2024, 3, 5),
    "2023-02-30": None,
    "Unknown": None,
    "": None,
    None: None,
}
TEXTS = ["good app", "Good app", " good  app ", "good\tapp", "slow", "   ", "", None, "ሰላም", "good app　"]
BANKS = ["A", "B", " A", None]
RATINGS = [1.0, 2.0, 3.0, 4.0, 4.5, 5.0, 0.0, 6.0, None, float("nan")]


def _median(values):
    v = sorted(values)
    n = len(v)
    if n == 0:
        return None
    return v[n // 2] if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2


def brute_force_clean(rows):
    seen, kept = set(), []
    for row in sorted(rows, key=lambda r: r[0]):
        key = (row[1], row[4])
        if key in seen:
            continue
        seen.add(key)
        kept.append(row)
    kept = [r for r in kept if r[1] is not None]
    rating = [None if r[2] is None or math.isnan(r[2]) else r[2] for r in kept]
    by_bank = {}
    for r, x in zip(kept, rating):
        if r[4] is not None and x is not None:
            by_bank.setdefault(r[4], []).append(x)
    medians = {b: _median(v) for b, v in by_bank.items()}
    filled = [x if x is not None else (medians.get(r[4]) if r[4] is not None else None) for r, x in zip(kept, rating)]
    overall = _median([x for x in filled if x is not None])
    out = []
    for r, x in zip(kept, filled):
        value = x if x is not None else overall
        stars = None if value is None else int(value)
        text = re.sub(r"\s+", " ", r[1]).strip()
        if not text or stars is None or not 1 <= stars <= 5:
            continue
        out.append((r[0], text, stars, DATES[r[3]], r[4] if r[4] is not None else config.UNKNOWN_BANK,
                    r[5] if r[5] is not None else config.DEFAULT_SOURCE))
    return [(i + 1, *rest) for i, (_, *rest) in enumerate(out)]


row_strategy = st.tuples(
    st.sampled_from(TEXTS), st.sampled_from(RATINGS), st.sampled_from(list(DATES)), st.sampled_from(BANKS),
    st.sampled_from(["store", None]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row_strategy, min_size=1, max_size=25), seq_step=st.integers(1, 10**9), parts=st.integers(1, 5))
def test_cleaning_equals_brute_force(spark, rows, seq_step, parts):
    numbered = [(1 + i * seq_step, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(numbered, schemas.RAW_REVIEWS).repartition(parts)
    got = [tuple(r) for r in cleaning.clean_reviews(df).orderBy("review_id").collect()]
    want = brute_force_clean(numbered)
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, root_odd):
    from revlens.operators import enrichment, insights, keywords, metrics
    from tests.compare import assert_same_rows, spark_rows

    stage = spark.read.schema(schemas.THEMED_STAGE).parquet(f"{root_odd}/themed_reviews.parquet")
    operators = {
        "compare_banks": metrics.compare_banks,
        "rating_box_stats": metrics.rating_box_stats,
        "top_themes": insights.top_themes,
        "satisfaction_drivers": insights.satisfaction_drivers,
        "pain_points": insights.pain_points,
        "example_reviews": insights.example_reviews,
        "insight_report": insights.insight_report,
        "lexicon_counts": enrichment.lexicon_counts,
        "tfidf_keywords": keywords.tfidf_keywords,
        "word_frequencies": keywords.word_frequencies,
    }
    for name, op in operators.items():
        base = op(stage.coalesce(1))
        cols = base.columns
        want = spark_rows(base, cols)
        for parts in (3, 7):
            assert_same_rows(spark_rows(op(stage.repartition(parts)), cols), want)
