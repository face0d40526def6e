"""Jobs that look for causes and changes behind the ratings, and for names and scores to trust."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import calibration, effects, keywords, names, topics, trends
from revlens.plans._common import run_dir, table, write_report


def discover_themes(
    spark: SparkSession, root: str, max_features: int = 30, min_df: int = 2, out_dir: str | None = None
) -> DataFrame:
    """Each bank's keywords in three to seven themes found in its reviews."""
    out = run_dir(spark, "discover_themes", out_dir)
    stage = table(spark, root, "themed_reviews")
    terms = write_report(spark, keywords.term_frequencies(stage, ["bank"]), f"{out}/term_frequencies")
    weights, vocab = keywords.fit_tfidf(
        terms, keywords.document_counts(stage, ["bank"]), ["bank"], max_features=max_features, min_df=min_df
    )
    weights = write_report(spark, weights, f"{out}/weights")
    return topics.discover_themes(weights, keywords.keyword_scores(weights, vocab, "bank"))


def rating_shifts(spark: SparkSession, root: str, penalty: float = 3.0) -> DataFrame:
    """The periods in which each bank's rating level was steady."""
    return trends.rating_shifts(table(spark, root, "review_facts"), table(spark, root, "banks"), penalty)


def review_cube(spark: SparkSession, root: str) -> DataFrame:
    """Counts and means of stored reviews at every level of bank, rating, label and month."""
    return trends.review_cube(table(spark, root, "review_facts"), table(spark, root, "banks"))


def theme_effects(spark: SparkSession, root: str) -> DataFrame:
    """The stars that each theme adds or costs a bank, other themes held equal."""
    return effects.theme_effects(table(spark, root, "review_facts"), table(spark, root, "banks"))


def rank_confidence(spark: SparkSession, root: str) -> DataFrame:
    """How sure the order of the banks by mean rating is."""
    return effects.rank_confidence(table(spark, root, "themed_reviews"))


def calibrated_scores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The chance that each review's label agrees with its stars; saves the calibration in
    `<out>/calibration`, for scoring new reviews."""
    out = run_dir(spark, "calibrated_scores", out_dir)
    stage = table(spark, root, "themed_reviews")
    known = write_report(spark, calibration.fit_calibration(spark, stage), f"{out}/calibration")
    return calibration.calibrated_scores(stage, known)


def match_bank_names(spark: SparkSession, root: str, max_distance: int = 2, out_dir: str | None = None) -> DataFrame:
    """The likely bank of each unknown name in the raw feed.

    Writes the feed with suggested names put in place to `<out>/raw_reviews`, and the names
    without a suggestion to `<out>/reports/unresolved_names`.
    """
    out = run_dir(spark, "match_bank_names", out_dir)
    raw = table(spark, root, "raw_reviews")
    found = write_report(spark, names.match_bank_names(raw, table(spark, root, "banks"), max_distance), f"{out}/matches")
    found.where("suggested_bank is null").write.parquet(f"{out}/reports/unresolved_names")
    better = found.where("suggested_bank is not null").select("bank", "suggested_bank")
    corrected = raw.join(better, "bank", "left").withColumn("bank", F.coalesce("suggested_bank", "bank"))
    corrected.select(*raw.columns).write.parquet(f"{out}/raw_reviews")
    return found


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements of the same results.

REVIEW_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(bank_name) = 0 THEN 'bank_name' END, CASE WHEN grouping(rating) = 0 THEN 'rating' END,
                 CASE WHEN grouping(sentiment_label) = 0 THEN 'sentiment_label' END, CASE WHEN grouping(month) = 0 THEN 'month' END) AS level,
       bank_name, rating, sentiment_label, month, count(*) AS n_reviews, avg(stars) AS avg_rating, avg(CAST(sentiment_score AS DOUBLE)) AS avg_score
FROM (SELECT bank_name, rating, rating AS stars, sentiment_label, sentiment_score, CAST(date_trunc('month', review_date) AS DATE) AS month
      FROM review_facts JOIN banks USING (bank_id))
GROUP BY CUBE (bank_name, rating, sentiment_label, month) HAVING count(*) > 0
"""

MATCH_BANK_NAMES_SQL = """
WITH feed AS (
  SELECT bank, count(*) AS n_reviews, trim(regexp_replace(lower(bank), '\\s+', ' ', 'g')) AS name
  FROM raw_reviews WHERE bank IS NOT NULL AND bank NOT IN (SELECT bank_name FROM banks) GROUP BY bank
), near AS (
  SELECT bank, bank_name, levenshtein(name, trim(regexp_replace(lower(bank_name), '\\s+', ' ', 'g'))) AS d FROM feed, banks
), best AS (
  SELECT bank, min(d) AS distance, min(bank_name) AS low, max(bank_name) AS high
  FROM near WHERE d <= 2 AND d = (SELECT min(d) FROM near n WHERE n.bank = near.bank) GROUP BY bank
)
SELECT bank, n_reviews, CASE WHEN low = high THEN low END AS suggested_bank, distance FROM feed LEFT JOIN best USING (bank)
"""
