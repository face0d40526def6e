"""Hand-worked cases on small rows built here, including odd ones (nulls, blanks, repeats).

All review texts, banks and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from revlens import config, schemas
from revlens.operators import cleaning, enrichment, insights, keywords, metrics, warehouse, warehouse_queries


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_REVIEWS)


CLEANING_ROWS = [
    (1, "Good app", 5.0, "2024-01-05", "A", "store"),
    (2, "Good app", 1.0, "2024-01-06", "A", "store"),
    (3, "Good app", 4.0, "2024/01/07", "B", "store"),
    (4, " Good   app ", 2.0, "03/04/2024", "A", "store"),
    (5, None, 1.0, "2024-01-08", "A", "store"),
    (6, "Slow transfer", None, "05-01-2024", "A", None),
    (7, "Too many stars", 9.0, "2024-01-09", "A", "store"),
    (8, "   ", 4.0, "2024-01-10", "A", "store"),
    (9, "No owner", None, None, None, "store"),
    (10, "It crashes", 1.0, "12/25/2024", "B", "store"),
    (11, "Cannot login", 1.0, "2024-02-30", "B", "store"),
    (12, "!!!", 3.0, "2024-1-5", "B", "store"),
]


def test_cleaning_golden_case(spark):
    out = cleaning.clean_reviews(_raw(spark, CLEANING_ROWS)).orderBy("review_id").collect()
    got = [(r.review_id, r.review, r.rating, r.date, r.bank, r.source) for r in out]
    d = dt.date
    assert got == [
        (1, "Good app", 5, d(2024, 1, 5), "A", "store"),
        (2, "Good app", 4, d(2024, 1, 7), "B", "store"),
        (3, "Good app", 2, d(2024, 4, 3), "A", "store"),
        (4, "Slow transfer", 4, d(2024, 1, 5), "A", config.DEFAULT_SOURCE),
        (5, "No owner", 4, None, config.UNKNOWN_BANK, "store"),
        (6, "It crashes", 1, d(2024, 12, 25), "B", "store"),
        (7, "Cannot login", 1, None, "B", "store"),
        (8, "!!!", 3, d(2024, 1, 5), "B", "store"),
    ]


def test_cleaning_audit_and_quality(spark):
    raw = _raw(spark, CLEANING_ROWS)
    audit = cleaning.cleaning_audit(raw).first().asDict()
    assert audit == {"rows_in": 12, "duplicates_removed": 1, "rows_out": 8, "rows_removed": 4}
    q = cleaning.quality_metrics(cleaning.clean_reviews(raw)).first()
    assert q.duplicate_rows == 1 and q.rows_with_date == 6 and q.total_rows == 8


def test_all_null_ratings_stay_null(spark):
    rows = [(1, "a", None, None, "A", None), (2, "b", float("nan"), None, None, None)]
    out = cleaning.impute_ratings(_raw(spark, rows)).orderBy("ingest_seq").collect()
    assert [r.rating for r in out] == [None, None]
    assert cleaning.clean_reviews(_raw(spark, rows)).count() == 0


def test_dates_day_first_then_fallbacks(spark):
    values = ["03/04/2024", "12/25/2024", "Mar 5, 2024", "March 5, 2024", "20240305",
              "2024-03-05 10:30:00", "2023-02-30", "0000-00-00", "Unknown", "", " 2024-03-05", None,
              "2024-3-5", "5-3-2024"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, date string")
    got = [r.date for r in cleaning.normalize_dates(df).orderBy("i").collect()]
    d = dt.date
    assert got == [d(2024, 4, 3), d(2024, 12, 25), d(2024, 3, 5), d(2024, 3, 5), d(2024, 3, 5),
                   d(2024, 3, 5), None, None, None, None, None, None, d(2024, 3, 5), d(2024, 3, 5)]


def test_theme_tagging_cases(spark):
    texts = ["quick", "shopping", "an issue", "M-Pesa", "user-friendly", "nice", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "review_id int, review string")
    got = [r.themes for r in enrichment.tag_themes(df).orderBy("review_id").collect()]
    assert got == [
        ["Transaction Performance", "User Interface & Experience"],
        ["Account Access Issues"],
        ["Customer Support", "App Reliability"],
        ["Payment & Banking Features"],
        [],
        [],
        [],
    ]
    nb = enrichment.tag_themes(df, config.NOTEBOOK_TAXONOMY, normalized=True).orderBy("review_id").collect()
    assert nb[4].themes == ["User Interface & Experience"]


def test_tfidf_keywords_golden(spark):
    rows = [(1, "fast transfer", "A"), (2, "fast the transfer", "A"), (3, "slow transfer", "A"), (4, "!!!", "A")]
    df = spark.createDataFrame(rows, "review_id long, review string, bank string")
    got = {r.term: (r.df, r.score) for r in keywords.tfidf_keywords(df, stop_words=["the"]).collect()}
    assert set(got) == {"transfer", "fast", "fast transfer"}
    assert got["transfer"][0] == 3 and math.isclose(got["transfer"][1], 0.498408, abs_tol=1e-6)
    assert got["fast"][0] == 2 and math.isclose(got["fast"][1], 0.306833, abs_tol=1e-6)
    assert math.isclose(got["fast transfer"][1], 0.306833, abs_tol=1e-6)


def test_tfidf_rows_have_unit_norm(spark):
    rows = [(i, t) for i, t in enumerate(["fast fast transfer", "slow app crash", "", None, "crash crash crash now"])]
    df = spark.createDataFrame(rows, "review_id long, review string")
    w = keywords.tfidf_matrix(df, max_features=5)
    norms = w.groupBy("review_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("n")).collect()
    assert norms and all(math.isclose(r.n, 1.0, rel_tol=1e-9) for r in norms)


def test_lexicon_counts_within_reviews(spark):
    rows = [(1, "bad badly", "A"), (2, "Unreliable", "A"), (3, "new user", "A"), (4, "friendly staff", "A"), (5, None, "A")]
    df = spark.createDataFrame(rows, "review_id long, review string, bank string")
    got = {(r.polarity, r.term): r["count"] for r in enrichment.lexicon_counts(df).collect()}
    assert got[("negative", "bad")] == 2
    assert got[("positive", "reliable")] == 1 and got[("negative", "unreliable")] == 1
    assert got[("positive", "user friendly")] == 0
    assert len(got) == 40


def test_label_from_logits(spark):
    df = spark.createDataFrame([([0.0, 2.0], "x"), ([2.0, 0.0], "x"), ([1.0, 1.0], "x"), ([5.0, 1.0], "  ")], "l array<double>, t string")
    label, score = enrichment.label_from_logits(F.col("l"), ["NEGATIVE", "POSITIVE"], F.col("t"))
    got = [(r.a, round(r.b, 6)) for r in df.select(label.alias("a"), score.alias("b")).collect()]
    assert got == [("POSITIVE", 0.880797), ("NEGATIVE", 0.880797), ("NEGATIVE", 0.5), ("NEUTRAL", 0.5)]


def test_cohorts_overlap(spark):
    df = spark.createDataFrame(
        [(1, "A", 5, "NEGATIVE"), (2, "A", 3, "POSITIVE"), (3, "A", 3, None)],
        "review_id long, bank string, rating int, sentiment_label string",
    )
    got = sorted((r.review_id, r.cohort) for r in enrichment.polarity_cohorts(df).collect())
    assert got == [(1, "negative"), (1, "positive"), (2, "positive")]


def test_parse_theme_lists(spark):
    texts = ["['A & b', 'C']", "[]", "Solo", "[oops", None, '["x", "it\'s"]', "[1, 2]", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "review_id int, themes string")
    got = [r.themes for r in enrichment.parse_theme_lists(df).orderBy("review_id").collect()]
    assert got == [["A & b", "C"], [], ["Solo"], None, None, ["x", "it's"], None, [""]]


def _facts(spark, rows):
    return spark.createDataFrame(rows, schemas.REVIEW_FACTS)


def test_upsert_keeps_bank_and_source(spark):
    ts = dt.datetime(2025, 1, 1)
    target = _facts(spark, [(1, 1, "old", 4, None, "POSITIVE", None, "x", ["A"], ts)])
    updates = spark.createDataFrame(
        [(1, 2, "new", 3, None, None, None, "y", None), (2, 2, "fresh", 5, None, None, None, "y", [])],
        "review_id long, bank_id int, review_text string, rating int, review_date date, sentiment_label string, "
        "sentiment_score decimal(5,4), source string, themes array<string>",
    )
    out = {r.review_id: r for r in warehouse.upsert_reviews(target, updates).collect()}
    assert out[1].bank_id == 1 and out[1].source == "x" and out[1].sentiment_label is None
    assert out[1].review_text == "new" and out[1].created_at == ts and out[1].themes is None
    assert out[2].bank_id == 2 and out[2].created_at == warehouse.DEFAULT_LOAD_TS


def test_constraint_violations_each_kind(spark):
    banks = spark.createDataFrame([(1, "A", "A app", dt.datetime(2025, 1, 1))], schemas.BANKS)
    rows = spark.createDataFrame(
        [
            (1, 10, 1, "t", 3, None, "POSITIVE", 0.9, "s", None),
            (1, 10, 1, "t", 3, None, "POSITIVE", 0.9, "s", None),
            (1, 11, 1, "t", 6, None, "POSITIVE", 0.9, "s", None),
            (1, 12, 1, None, 3, None, "POSITIVE", 0.9, "s", None),
            (1, 13, 9, "t", 3, None, "POSITIVE", 0.9, "s", None),
            (1, 14, 1, "t", 3, None, "X" * 21, 0.9, "s", None),
            (2, 20, 1, "t", 3, None, "POSITIVE", 0.9, "s", None),
        ],
        schemas.REVIEW_UPDATES,
    )
    got = sorted((r.batch_id, r.rule, r.review_id, r.n_rows) for r in warehouse.constraint_violations(rows, banks).collect())
    assert got == [
        (1, "duplicate_review_id", 10, 2),
        (1, "label_length", 14, 1),
        (1, "null_review_text", 12, 1),
        (1, "rating_range", 11, 1),
        (1, "unknown_bank_id", 13, 1),
    ]


def test_batches_apply_in_order_and_reject_whole(spark):
    ts = dt.datetime(2025, 1, 1)
    banks = spark.createDataFrame([(1, "A", "a", ts), (2, "B", "b", ts)], schemas.BANKS)
    facts = _facts(spark, [(1, 1, "old", 4, None, None, None, "x", None, ts)])
    updates = spark.createDataFrame(
        [
            (1, 1, 2, "first", 2, None, None, 0.91234, "y", None),
            (1, 5, 2, "new five", 5, None, None, None, "y", None),
            (2, 1, 1, "second", 3, None, None, 0.5, "z", ["T"]),
            (3, 1, 1, "rejected", 9, None, None, None, "z", None),
            (4, 5, 1, "five again", 4, None, None, None, "w", None),
        ],
        schemas.REVIEW_UPDATES,
    )
    out = {r.review_id: r for r in warehouse.apply_review_batches(facts, updates, banks).collect()}
    assert out[1].review_text == "second" and out[1].bank_id == 1 and out[1].source == "x" and out[1].themes == ["T"]
    assert out[5].review_text == "five again" and out[5].bank_id == 2 and out[5].source == "y"
    assert float(out[1].sentiment_score) == 0.5


def test_reports_include_empty_banks(spark):
    ts = dt.datetime(2025, 1, 1)
    banks = spark.createDataFrame([(1, "A", "a", ts), (2, "Empty", "e", ts)], schemas.BANKS)
    facts = _facts(spark, [(i, 1, "t", 5 - i % 2, dt.date(2024, 3, 1), None, None, "s", None, ts) for i in range(3)])
    share = {r.bank_name: (r.review_count, r.percentage) for r in warehouse_queries.review_share_by_bank(banks, facts).collect()}
    assert share == {"A": (3, 100.0), "Empty": (0, 0.0)}
    summary = warehouse_queries.rating_summary_by_bank(banks, facts).collect()
    assert summary[0].bank_name == "Empty" and summary[0].avg_rating is None and summary[0].total_reviews == 0
    star = warehouse.reviews_with_banks(banks, facts)
    assert star.where(F.col("bank_name") == "Empty").first().review_id is None and star.count() == 4


def test_recent_reviews_has_no_upper_bound(spark):
    ts = dt.datetime(2025, 1, 1)
    banks = spark.createDataFrame([(1, "A", "a", ts)], schemas.BANKS)
    dates = [dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 4, 2), None]
    facts = _facts(spark, [(i, 1, "t", 4, d, None, None, "s", None, ts) for i, d in enumerate(dates)])
    got = warehouse_queries.recent_reviews(banks, facts, as_of=dt.date(2024, 3, 31), days=30).first()
    assert got.recent_reviews == 2


def test_negative_listing_is_global(spark):
    ts = dt.datetime(2025, 1, 1)
    banks = spark.createDataFrame([(1, "A", "a", ts), (2, "B", "b", ts)], schemas.BANKS)
    rows = [(i, 1, "t", 1, None, None, None, "s", None, ts) for i in range(11)] + [(99, 2, "t", 1, None, None, None, "s", None, ts)]
    facts = _facts(spark, rows)
    got = warehouse_queries.top_negative_reviews(banks, facts).collect()
    assert len(got) == 10 and {r.bank_name for r in got} == {"A"}
    per_bank = warehouse_queries.top_negative_reviews(banks, facts, n=10, per_bank=True).collect()
    assert len(per_bank) == 11


def _stage(spark, rows):
    return spark.createDataFrame(
        [(i, text, rating, "2024-01-01", bank, "s", label, 0.9, themes, None) for i, (bank, text, rating, label, themes) in enumerate(rows)],
        schemas.THEMED_STAGE,
    )


def test_recommendation_presets(spark):
    rows = [("Low", "ok", 3, None, "[]")] * 100 + [("Low", "ok", 4, None, "[]")] * 49
    rows += [("Mid", "ok", 3, None, "[]"), ("Mid", "ok", 4, None, "[]")]
    rows += [("High", "ok", 4, None, "[]")] * 2
    df = _stage(spark, rows)
    script = {(r.bank, r.rule_no) for r in insights.recommendations(df, preset="script").collect()}
    notebook = {(r.bank, r.rule_no) for r in insights.recommendations(df, preset="notebook").collect()}
    assert script == {("Low", 5), ("Mid", 0), ("High", 0)}
    assert notebook == {("Low", 5), ("Mid", 6), ("High", 0)}


def test_insight_report_with_empty_cohort(spark):
    rows = [("Happy", "great and fast", 5, "POSITIVE", "['Transaction Performance']")] * 3
    rows += [("Sad", "slow crash", 1, "NEGATIVE", "['App Reliability']")]
    report = {r.bank: r for r in insights.insight_report(_stage(spark, rows)).collect()}
    happy = report["Happy"]
    assert happy.pain_points == [] and happy.negative_example is None
    assert happy.drivers == ["Transaction Performance", "fast", "great"]
    assert happy.recommendations == ["keep_speed"]
    sad = report["Sad"]
    assert sad.pain_points == ["App Reliability", "slow", "crash"]
    assert sad.recommendations == ["speed_up_transactions", "fix_stability", "audit_ux"]


def test_rank_marks_ties(spark):
    rows = [("A", "x", 5, None, None), ("B", "x", 5, None, None), ("C", "x", 1, None, None), ("D", "x", 3, None, None)]
    got = {r.bank: (r.rank, r.mark) for r in metrics.rank_banks(_stage(spark, rows)).collect()}
    assert got == {"A": (1, "best"), "B": (1, "best"), "D": (3, "middle"), "C": (4, "worst")}


def test_box_stats_whiskers(spark):
    rows = [("A", "x", r, None, None) for r in [1, 4, 4, 4, 5, 5, 5, 5]]
    got = metrics.rating_box_stats(_stage(spark, rows)).first()
    assert (got.q1, got.median, got.q3) == (4.0, 4.5, 5.0)
    assert (got.whisker_low, got.whisker_high, got.n_outliers) == (4.0, 5.0, 1)


def test_seed_banks_is_idempotent(spark):
    ts = dt.datetime(2025, 1, 1)
    banks = spark.createDataFrame([(3, "A", "a", ts), (7, "B", "b", ts)], schemas.BANKS)
    apps = spark.createDataFrame(
        [("z.app", "D", "D two", 400), ("c.app", "C", "C app", 400), ("d.app", "D", "D one", 400), ("a.app", "A", "A app", 400)],
        schemas.APPS,
    )
    once = warehouse.seed_banks(banks, apps)
    got = sorted((r.bank_id, r.bank_name, r.app_name) for r in once.collect())
    assert got == [(3, "A", "a"), (7, "B", "b"), (8, "C", "C app"), (9, "D", "D one")]
    twice = warehouse.seed_banks(once, apps)
    assert twice.count() == 4


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_ids_do_not_depend_on_partitioning(spark, parts):
    seqs = [5, 17, 18, 1000, 1001, 10**12, 3, 42, 99, 7]
    df = spark.createDataFrame([(s,) for s in seqs], "ingest_seq long").repartition(parts)
    got = {r.ingest_seq: r.review_id for r in cleaning.assign_review_ids(df).collect()}
    assert got == {s: i + 1 for i, s in enumerate(sorted(seqs))}


def test_dense_ids_balance_clustered_keys(spark):
    # Two far-apart clusters of keys: equal-width ranges would put each cluster in one range.
    seqs = list(range(1, 501)) + list(range(10**15, 10**15 + 500))
    df = spark.createDataFrame([(s,) for s in seqs], "ingest_seq long").repartition(4)
    out = cleaning.assign_review_ids(df)
    got = {r.ingest_seq: r.review_id for r in out.collect()}
    assert got == {s: i + 1 for i, s in enumerate(sorted(seqs))}


def test_sample_and_examples_options(spark):
    rows = [("A", "x" * 300, 5, "POSITIVE", "['T']"), ("A", "short", 1, "NEGATIVE", "[]"), ("A", "mid", 3, None, None)]
    df = _stage(spark, rows)
    ex = insights.example_reviews(df, n=1, chars=150).collect()
    assert {len(r.review) for r in ex} <= {150, 5}
    tagged = insights.sample_reviews(df, n=10, seed=None, where=F.col("theme_count").isNotNull() | F.col("themes").isNotNull())
    assert {r.review_id for r in tagged.collect()} == {0, 1}


def test_richest_stage_pads_poorer_stages(spark):
    import tempfile

    from revlens.sources.tables import load_richest_stage

    work = tempfile.mkdtemp(prefix="revlens-stages-")
    cleaned = spark.createDataFrame([(1, "text", 4, "2024-01-01", "A", "s")], "review_id long, review string, rating int, date string, bank string, source string")
    cleaned.write.parquet(f"{work}/cleaned.parquet")
    got = load_richest_stage(spark, [f"{work}/themed.parquet", f"{work}/scored.parquet", f"{work}/cleaned.parquet"])
    assert got.columns == schemas.THEMED_STAGE.fieldNames()
    row = got.first()
    assert row.review == "text" and row.sentiment_label is None and row.themes is None
    with pytest.raises(Exception):
        load_richest_stage(spark, [f"{work}/missing.parquet"])
