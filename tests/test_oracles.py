"""Every job with reference SQL must return exactly what its SQL returns over the same tables.

Runs on the sf0.01 tables and on the small table copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from revlens.plans import cleaning as pc
from revlens.plans import enrichment as pe
from revlens.plans import findings as pf
from revlens.plans import keywords as pk
from revlens.plans import records as pl
from revlens.plans import reports as pr
from revlens.plans import warehouse as pw
from revlens.streaming import jobs as ps
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for

# (job, reference SQL, number of leading key columns or None)
CASES = {
    "dedup_reviews": (pc.dedup_reviews, pc.DEDUP_REVIEWS_SQL, 1),
    "impute_ratings": (pc.impute_ratings, pc.IMPUTE_RATINGS_SQL, 1),
    "normalize_dates": (pc.normalize_dates, pc.NORMALIZE_DATES_SQL, 1),
    "assign_review_ids": (pc.assign_review_ids, pc.ASSIGN_REVIEW_IDS_SQL, 1),
    "missing_profile": (pc.missing_profile, pc.MISSING_PROFILE_SQL, 1),
    "clean_reviews": (pc.clean_reviews, pc.CLEAN_REVIEWS_SQL, 1),
    "cleaning_audit": (pc.cleaning_audit, pc.CLEANING_AUDIT_SQL, None),
    "quality_metrics": (pc.quality_metrics, pc.QUALITY_METRICS_SQL, None),
    "newest_per_app": (pc.newest_per_app, pc.NEWEST_PER_APP_SQL, None),
    "collect_reviews": (pc.collect_reviews, pc.COLLECT_REVIEWS_SQL, 1),
    "collect_and_clean": (pc.collect_and_clean, pc.COLLECT_AND_CLEAN_SQL, 1),
    "union_feeds": (pc.union_feeds, pc.UNION_FEEDS_SQL, 2),
    "write_reviews_by_bank": (pc.write_reviews_by_bank, pc.WRITE_REVIEWS_BY_BANK_SQL, 1),
    "normalize_text": (pe.normalize_text, pe.NORMALIZE_TEXT_SQL, 1),
    "parse_theme_lists": (pe.parse_theme_lists, pe.PARSE_THEME_LISTS_SQL, 1),
    "filter_reviews": (pe.filter_reviews, pe.FILTER_REVIEWS_SQL, 1),
    "polarity_cohorts": (pe.polarity_cohorts, pe.POLARITY_COHORTS_SQL, None),
    "tag_themes": (pe.tag_themes, pe.TAG_THEMES_SQL, 1),
    "tag_themes_notebook": (pe.tag_themes_notebook, pe.TAG_THEMES_NOTEBOOK_SQL, 1),
    "lexicon_counts": (pe.lexicon_counts, pe.LEXICON_COUNTS_SQL, None),
    "lexicon_sentiment": (pe.lexicon_sentiment, pe.LEXICON_SENTIMENT_SQL, 1),
    "csv_stage_roundtrip": (pe.csv_stage_roundtrip, pe.CSV_STAGE_ROUNDTRIP_SQL, 1),
    "to_fact_rows": (pw.to_fact_rows, pw.TO_FACT_ROWS_SQL, 1),
    "seed_banks": (pw.seed_banks, pw.SEED_BANKS_SQL, 1),
    "unmatched_reviews": (pw.unmatched_reviews, pw.UNMATCHED_REVIEWS_SQL, 1),
    "reviews_with_banks": (pw.reviews_with_banks, pw.REVIEWS_WITH_BANKS_SQL, None),
    "constraint_violations": (pw.constraint_violations, pw.CONSTRAINT_VIOLATIONS_SQL, None),
    "delete_banks_cascade": (pw.delete_banks_cascade, pw.DELETE_BANKS_CASCADE_SQL, 1),
    "load_warehouse": (pw.load_warehouse, pw.LOAD_WAREHOUSE_SQL, 1),
    "apply_review_batches": (pw.apply_review_batches, pw.APPLY_REVIEW_BATCHES_SQL, 1),
    "review_share_by_bank": (pw.review_share_by_bank, pw.REVIEW_SHARE_BY_BANK_SQL, 1),
    "rating_summary_by_bank": (pw.rating_summary_by_bank, pw.RATING_SUMMARY_BY_BANK_SQL, 1),
    "rating_distribution": (pw.rating_distribution, pw.RATING_DISTRIBUTION_SQL, 2),
    "sentiment_distribution": (pw.sentiment_distribution, pw.SENTIMENT_DISTRIBUTION_SQL, 2),
    "theme_counts_by_bank": (pw.theme_counts_by_bank, pw.THEME_COUNTS_BY_BANK_SQL, 2),
    "completeness_counts": (pw.completeness_counts, pw.COMPLETENESS_COUNTS_SQL, 1),
    "recent_reviews": (pw.recent_reviews, pw.RECENT_REVIEWS_SQL, 1),
    "top_negative_reviews": (pw.top_negative_reviews, pw.TOP_NEGATIVE_REVIEWS_SQL, 1),
    "top_positive_reviews": (pw.top_positive_reviews, pw.TOP_POSITIVE_REVIEWS_SQL, 1),
    "overall_statistics": (pw.overall_statistics, pw.OVERALL_STATISTICS_SQL, None),
    "value_counts": (pr.value_counts, pr.VALUE_COUNTS_SQL, 2),
    "dataset_overview": (pr.dataset_overview, pr.DATASET_OVERVIEW_SQL, None),
    "rating_stats": (pr.rating_stats, pr.RATING_STATS_SQL, 1),
    "rating_box_stats": (pr.rating_box_stats, pr.RATING_BOX_STATS_SQL, 1),
    "compare_banks": (pr.compare_banks, pr.COMPARE_BANKS_SQL, 1),
    "sentiment_by_bank": (pr.sentiment_by_bank, pr.SENTIMENT_BY_BANK_SQL, 1),
    "sentiment_by_bank_rating": (pr.sentiment_by_bank_rating, pr.SENTIMENT_BY_BANK_RATING_SQL, 2),
    "sentiment_overall": (pr.sentiment_overall, pr.SENTIMENT_OVERALL_SQL, None),
    "theme_distribution": (pr.theme_distribution, pr.THEME_DISTRIBUTION_SQL, 1),
    "theme_coverage": (pr.theme_coverage, pr.THEME_COVERAGE_SQL, None),
    "bank_rating_crosstab": (pr.bank_rating_crosstab, pr.BANK_RATING_CROSSTAB_SQL, 1),
    "bank_sentiment_crosstab": (pr.bank_sentiment_crosstab, pr.BANK_SENTIMENT_CROSSTAB_SQL, 1),
    "rating_sentiment_crosstab": (pr.rating_sentiment_crosstab, pr.RATING_SENTIMENT_CROSSTAB_SQL, 1),
    "theme_matrix": (pr.theme_matrix, pr.THEME_MATRIX_SQL, 1),
    "rank_banks": (pr.rank_banks, pr.RANK_BANKS_SQL, 1),
    "kpi_checks": (pr.kpi_checks, pr.KPI_CHECKS_SQL, 1),
    "top_themes": (pr.top_themes, pr.TOP_THEMES_SQL, 2),
    "example_reviews": (pr.example_reviews, pr.EXAMPLE_REVIEWS_SQL, 3),
    "sample_reviews": (pr.sample_reviews, pr.SAMPLE_REVIEWS_SQL, 1),
    "satisfaction_drivers": (pr.satisfaction_drivers, pr.SATISFACTION_DRIVERS_SQL, 2),
    "pain_points": (pr.pain_points, pr.PAIN_POINTS_SQL, 2),
    "recommendations": (pr.recommendations, pr.RECOMMENDATIONS_SQL, 2),
    "insight_report": (pr.insight_report, pr.INSIGHT_REPORT_SQL, 1),
    "review_length_profile": (pr.review_length_profile, pr.REVIEW_LENGTH_PROFILE_SQL, 1),
    "theme_sentiment_by_bank": (pr.theme_sentiment_by_bank, pr.THEME_SENTIMENT_BY_BANK_SQL, 2),
    "monthly_rating_trend": (pw.monthly_rating_trend, pw.MONTHLY_RATING_TREND_SQL, 2),
    "review_versions": (pl.review_versions, pl.REVIEW_VERSIONS_SQL, 2),
    "preview_load": (pw.preview_load, pw.PREVIEW_LOAD_SQL, 1),
    "emerging_complaints": (pw.emerging_complaints, pw.EMERGING_COMPLAINTS_SQL, 2),
    "bias_report": (pr.bias_report, pr.BIAS_REPORT_SQL, 1),
    "theme_opinions": (pe.theme_opinions, pe.THEME_OPINIONS_SQL, 2),
    "backfill_analysis": (pw.backfill_analysis, pw.BACKFILL_ANALYSIS_SQL, 1),
    "unread_keywords": (pk.unread_keywords, pk.UNREAD_KEYWORDS_SQL, 2),
    "tfidf_matrix": (pk.tfidf_matrix, pk.TFIDF_MATRIX_SQL, 2),
    "tfidf_keywords": (pk.tfidf_keywords, pk.TFIDF_KEYWORDS_SQL, 2),
    "lemma_keywords": (pk.lemma_keywords, pk.LEMMA_KEYWORDS_SQL, 2),
    "approx_term_frequencies": (pk.approx_term_frequencies, pk.APPROX_TERM_FREQUENCIES_SQL, 1),
    "stream_ingest_payloads": (ps.stream_ingest_payloads, ps.STREAM_INGEST_PAYLOADS_SQL, 1),
    "stream_latest_reviews": (ps.stream_latest_reviews, ps.STREAM_LATEST_REVIEWS_SQL, 1),
    "stream_rating_counts": (ps.stream_rating_counts, ps.STREAM_RATING_COUNTS_SQL, 2),
    "review_bursts": (ps.review_bursts, ps.REVIEW_BURSTS_SQL, 2),
    "review_cube": (pf.review_cube, pf.REVIEW_CUBE_SQL, 5),
    "match_bank_names": (pf.match_bank_names, pf.MATCH_BANK_NAMES_SQL, 1),
}


def _check(spark, root, name):
    job, sql, key_len = CASES[name]
    got_df = job(spark, root)
    cols = got_df.columns
    got = spark_rows(got_df, cols)
    want = duck_rows(duck_for(root), sql, cols)
    assert got, f"{name} returned no rows"
    assert_same_rows(got, want, key_len)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root_mid, name):
    _check(spark, root_mid, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, root_odd, name):
    _check(spark, root_odd, name)
