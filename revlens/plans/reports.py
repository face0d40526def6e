"""Report jobs over the enriched stage: summaries, crosstabs, cohort insights and the
per-bank insight report."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import config
from revlens.operators import insights, keywords, metrics
from revlens.plans._common import run_dir, table, write_report


def _stage(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "themed_reviews")


def action_plan(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Recommendations per bank with their reasons, expected impact and evidence (written)."""
    out = run_dir(spark, "action_plan", out_dir)
    return write_report(spark, insights.action_plan(_stage(spark, root)), f"{out}/action_plan")


def bias_report(spark: SparkSession, root: str, as_of: _dt.date = _dt.date(2026, 6, 30), days: int = 30) -> DataFrame:
    """Unreadable against readable reviews, and recent against older ones, per bank."""
    return metrics.bias_report(_stage(spark, root), as_of, days)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per bank, rating and sentiment label of the enriched stage."""
    return metrics.value_counts(_stage(spark, root))


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows, banks (count and sorted list) and rating range of the enriched stage."""
    return metrics.dataset_overview(_stage(spark, root))


def rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation (2 dp), min and max rating per bank."""
    return metrics.rating_stats(_stage(spark, root))


def rating_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of ratings per bank."""
    return metrics.rating_box_stats(_stage(spark, root))


def compare_banks(spark: SparkSession, root: str) -> DataFrame:
    """Volume, mean rating and rating and label shares per bank, best mean first."""
    return metrics.compare_banks(_stage(spark, root))


def sentiment_by_bank(spark: SparkSession, root: str) -> DataFrame:
    """Label counts and shares, mean confidence and the mean-above-half flag per bank."""
    return metrics.sentiment_by_bank(_stage(spark, root))


def sentiment_by_bank_rating(spark: SparkSession, root: str) -> DataFrame:
    """Share of POSITIVE labels and mean confidence per bank and rating."""
    return metrics.sentiment_by_bank_rating(_stage(spark, root))


def sentiment_overall(spark: SparkSession, root: str) -> DataFrame:
    """Label counts, mean confidence and label coverage of the whole stage."""
    return metrics.sentiment_overall(_stage(spark, root))


def theme_distribution(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    """Reviews per theme and their percent of all stage rows."""
    return metrics.theme_distribution(_stage(spark, root), k=k)


def theme_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Stage rows with no theme, with themes, and never tagged."""
    return metrics.theme_coverage(_stage(spark, root))


def bank_rating_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled counts per bank and star rating (r1..r5)."""
    stage = _stage(spark, root).where(F.col("rating").isNotNull())
    return metrics.crosstab(stage, "bank", "rating", [1, 2, 3, 4, 5], ["r1", "r2", "r3", "r4", "r5"])


def bank_sentiment_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled counts per bank and sentiment label."""
    return metrics.crosstab(_stage(spark, root), "bank", "sentiment_label", list(config.LABELS), ["positive", "negative", "neutral"])


def rating_sentiment_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled counts per star rating and sentiment label."""
    return metrics.crosstab(_stage(spark, root), "rating", "sentiment_label", list(config.LABELS), ["positive", "negative", "neutral"])


def theme_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled bank x theme counts for the seven default themes."""
    return metrics.theme_matrix(_stage(spark, root))


def review_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Text length quantiles and word counts per bank of the enriched stage."""
    return metrics.review_length_profile(_stage(spark, root))


def theme_sentiment_by_bank(spark: SparkSession, root: str) -> DataFrame:
    """Label counts and negative share per bank and theme of the enriched stage."""
    return metrics.theme_sentiment_by_bank(_stage(spark, root))


def rank_banks(spark: SparkSession, root: str) -> DataFrame:
    """Banks ranked by mean rating and marked best, worst or middle."""
    return metrics.rank_banks(_stage(spark, root))


def kpi_checks(spark: SparkSession, root: str) -> DataFrame:
    """The stated data targets checked against the raw feed, the stage and the facts."""
    return metrics.kpi_checks(table(spark, root, "raw_reviews"), _stage(spark, root), table(spark, root, "review_facts"))


def top_themes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most frequent themes per bank with count and percent of its reviews."""
    return insights.top_themes(_stage(spark, root), k=k)


def example_reviews(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The most extreme positive and negative review texts per bank."""
    return insights.example_reviews(_stage(spark, root), n=n)


def sample_reviews(spark: SparkSession, root: str, n: int = 10, seed: int | None = 42, chars: int | None = None) -> DataFrame:
    """A repeatable sample of stage reviews (first n by id, or seeded by hash)."""
    return insights.sample_reviews(_stage(spark, root), n=n, seed=seed, chars=chars)


def satisfaction_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Top themes and positive terms of each bank's positive cohort."""
    return insights.satisfaction_drivers(_stage(spark, root))


def pain_points(spark: SparkSession, root: str) -> DataFrame:
    """Top themes and negative terms of each bank's negative cohort."""
    return insights.pain_points(_stage(spark, root))


def recommendations(spark: SparkSession, root: str, preset: str = "script") -> DataFrame:
    """Rule-based recommendations per bank from its findings and mean rating."""
    return insights.recommendations(_stage(spark, root), preset=preset)


def insight_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The per-bank insight report, written as a table and returned from storage."""
    out = run_dir(spark, "insight_report", out_dir)
    return write_report(spark, insights.insight_report(_stage(spark, root)), f"{out}/insight_report")


def visualization_data(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The numbers behind the five dashboard charts, written per chart and returned as one
    long table (chart, row_key, col_key, value).

    Charts: rating distribution per bank and sentiment per bank (crosstabs), rating box
    statistics, the bank dashboard (mean rating, rank mark and label shares), the bank x
    theme matrix, and the word-cloud frequencies.
    """
    out = run_dir(spark, "visualization_data", out_dir)
    # Each chart is written by its own job; the stage is kept in memory across them and
    # rebuilt from its source if an executor holding part of it is lost.
    stage = _stage(spark, root).persist()
    labels = list(config.LABELS)
    parts = {
        "bank_rating": metrics.crosstab(stage.where(F.col("rating").isNotNull()), "bank", "rating", [1, 2, 3, 4, 5], ["r1", "r2", "r3", "r4", "r5"]),
        "bank_sentiment": metrics.crosstab(stage, "bank", "sentiment_label", labels, ["positive", "negative", "neutral"]),
        "rating_sentiment": metrics.crosstab(stage, "rating", "sentiment_label", labels, ["positive", "negative", "neutral"]),
        "rating_box": metrics.rating_box_stats(stage),
        "dashboard": metrics.compare_banks(stage).join(metrics.rank_banks(stage).drop("avg_rating"), "bank"),
        "theme_matrix": metrics.theme_matrix(stage),
        "word_cloud": keywords.word_frequencies(stage),
    }
    longs = []
    for chart, df in parts.items():
        written = write_report(spark, df, f"{out}/{chart}")
        key = written.columns[0]
        values = [
            F.struct(F.lit(c).alias("col_key"), F.col(c).cast("double").alias("value"))
            for c, t in written.dtypes[1:]
            if t in ("int", "bigint", "double", "float", "boolean") or t.startswith("decimal")
        ]
        longs.append(
            written.select(
                F.lit(chart).alias("chart"), F.col(key).cast("string").alias("row_key"), F.inline(F.array(*values))
            )
        )
    stage.unpersist()
    result = longs[0]
    for part in longs[1:]:
        result = result.unionByName(part)
    return result


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements of the same results.

_PARSED = (
    "CASE WHEN themes IS NULL THEN NULL "
    "WHEN starts_with(themes, '[') THEN CASE WHEN regexp_full_match(themes, "
    r"""'\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*\s*,?\s*)?\]'"""
    ") THEN list_transform(regexp_extract_all(themes, "
    r"""'(''[^'']*''|"[^"]*")'"""
    ", 1), lambda x: substr(x, 2, length(x) - 2)) END "
    "ELSE [themes] END"
)
PARSED_STAGE_SQL = f"SELECT *, {_PARSED} AS tl FROM themed_reviews"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TAXONOMY_LIST_SQL = "[" + ", ".join(_q(t) for t in config.THEME_TAXONOMY) + "]"
_TAXPOS_SQL = f"coalesce(nullif(list_position({_TAXONOMY_LIST_SQL}, {{c}}), 0), {len(config.THEME_TAXONOMY) + 1})"

VALUE_COUNTS_SQL = """
SELECT 'bank' AS column_name, bank AS value, count(*) AS count FROM themed_reviews WHERE bank IS NOT NULL GROUP BY bank
UNION ALL SELECT 'rating', CAST(rating AS VARCHAR), count(*) FROM themed_reviews WHERE rating IS NOT NULL GROUP BY rating
UNION ALL SELECT 'sentiment_label', sentiment_label, count(*) FROM themed_reviews
          WHERE sentiment_label IS NOT NULL GROUP BY sentiment_label
"""

DATASET_OVERVIEW_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT bank) AS n_banks,
       list_sort(list(DISTINCT bank) FILTER (WHERE bank IS NOT NULL)) AS banks,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM themed_reviews
"""

RATING_STATS_SQL = """
SELECT bank, count(*) AS count,
       CAST((sum(rating) * 200 + count(*)) // (count(*) * 2) AS DOUBLE) / 100 AS mean,
       CAST(round(CAST(CAST(stddev_samp(rating) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS std,
       min(rating) AS min, max(rating) AS max
FROM themed_reviews GROUP BY bank
"""

RATING_BOX_STATS_SQL = """
WITH q AS (
  SELECT bank, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
         quantile_cont(rating, 0.75) AS q3
  FROM themed_reviews WHERE rating IS NOT NULL GROUP BY bank
), w AS (
  SELECT q.*,
    (SELECT min(rating) FROM themed_reviews t WHERE t.bank = q.bank AND t.rating >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lo,
    (SELECT max(rating) FROM themed_reviews t WHERE t.bank = q.bank AND t.rating <= q.q3 + 1.5 * (q.q3 - q.q1)) AS hi
  FROM q
), w2 AS (
  SELECT bank, q1, median, q3,
         CASE WHEN lo > q1 THEN q1 ELSE lo END AS whisker_low,
         CASE WHEN hi < q3 THEN q3 ELSE hi END AS whisker_high
  FROM w
)
SELECT w2.*, (SELECT count(*) FROM themed_reviews t
              WHERE t.bank = w2.bank AND (t.rating < w2.whisker_low OR t.rating > w2.whisker_high)) AS n_outliers
FROM w2
"""

COMPARE_BANKS_SQL = """
SELECT bank, count(*) AS total_reviews, avg(rating) AS avg_rating,
       100.0 * count(*) FILTER (WHERE rating >= 4) / count(*) AS pct_high,
       100.0 * count(*) FILTER (WHERE rating <= 2) / count(*) AS pct_low,
       100.0 * count(*) FILTER (WHERE sentiment_label = 'POSITIVE') / count(*) AS pct_positive,
       100.0 * count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') / count(*) AS pct_negative
FROM themed_reviews GROUP BY bank
"""

SENTIMENT_BY_BANK_SQL = """
SELECT bank, count(*) AS total_reviews,
  count(*) FILTER (WHERE sentiment_label = 'POSITIVE') AS n_positive,
  count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') AS n_negative,
  count(*) FILTER (WHERE sentiment_label = 'NEUTRAL') AS n_neutral,
  100.0 * count(*) FILTER (WHERE sentiment_label = 'POSITIVE') / count(*) AS pct_positive,
  100.0 * count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') / count(*) AS pct_negative,
  100.0 * count(*) FILTER (WHERE sentiment_label = 'NEUTRAL') / count(*) AS pct_neutral,
  avg(sentiment_score) AS avg_score, avg(sentiment_score) > 0.5 AS mean_above_half
FROM themed_reviews GROUP BY bank
"""

SENTIMENT_BY_BANK_RATING_SQL = """
SELECT bank, rating, count(*) AS n_reviews,
  100.0 * count(*) FILTER (WHERE sentiment_label = 'POSITIVE') / count(*) AS pct_positive,
  avg(sentiment_score) AS avg_score
FROM themed_reviews GROUP BY bank, rating
"""

SENTIMENT_OVERALL_SQL = """
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE sentiment_label = 'POSITIVE') AS n_positive,
  count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') AS n_negative,
  count(*) FILTER (WHERE sentiment_label = 'NEUTRAL') AS n_neutral,
  avg(sentiment_score) AS avg_score,
  100.0 * count(sentiment_label) / count(*) AS coverage_pct
FROM themed_reviews
"""

THEME_DISTRIBUTION_SQL = f"""
WITH p AS ({PARSED_STAGE_SQL})
SELECT theme, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM themed_reviews) AS percentage
FROM (SELECT unnest(tl) AS theme FROM p) GROUP BY theme
"""

THEME_COVERAGE_SQL = f"""
WITH p AS ({PARSED_STAGE_SQL})
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE len(tl) = 0) AS n_no_theme,
  count(*) FILTER (WHERE len(tl) > 0) AS n_with_theme,
  count(*) FILTER (WHERE tl IS NULL) AS n_untagged,
  100.0 * count(*) FILTER (WHERE len(tl) = 0) / count(*) AS pct_no_theme,
  100.0 * count(*) FILTER (WHERE len(tl) > 0) / count(*) AS pct_with_theme
FROM p
"""

BANK_RATING_CROSSTAB_SQL = """
SELECT bank,
  count(*) FILTER (WHERE rating = 1) AS r1, count(*) FILTER (WHERE rating = 2) AS r2,
  count(*) FILTER (WHERE rating = 3) AS r3, count(*) FILTER (WHERE rating = 4) AS r4,
  count(*) FILTER (WHERE rating = 5) AS r5
FROM themed_reviews WHERE bank IS NOT NULL AND rating IN (1, 2, 3, 4, 5) GROUP BY bank
"""

BANK_SENTIMENT_CROSSTAB_SQL = """
SELECT bank,
  count(*) FILTER (WHERE sentiment_label = 'POSITIVE') AS positive,
  count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') AS negative,
  count(*) FILTER (WHERE sentiment_label = 'NEUTRAL') AS neutral
FROM themed_reviews WHERE bank IS NOT NULL AND sentiment_label IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL') GROUP BY bank
"""

RATING_SENTIMENT_CROSSTAB_SQL = """
SELECT rating,
  count(*) FILTER (WHERE sentiment_label = 'POSITIVE') AS positive,
  count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') AS negative,
  count(*) FILTER (WHERE sentiment_label = 'NEUTRAL') AS neutral
FROM themed_reviews WHERE rating IS NOT NULL AND sentiment_label IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL') GROUP BY rating
"""

THEME_MATRIX_SQL = (
    f"WITH p AS ({PARSED_STAGE_SQL}), e AS (SELECT bank, unnest(tl) AS theme FROM p)\nSELECT bank, "
    + ", ".join(f"count(*) FILTER (WHERE theme = {_q(t)}) AS {c}" for t, c in config.THEME_COLUMNS.items())
    + "\nFROM e WHERE theme IN ("
    + ", ".join(_q(t) for t in config.THEME_COLUMNS)
    + ") GROUP BY bank"
)

RANK_BANKS_SQL = """
WITH m AS (SELECT bank, avg(rating) AS avg_rating, round(avg(rating), 6) AS r FROM themed_reviews GROUP BY bank)
SELECT bank, avg_rating, CAST(rank() OVER (ORDER BY r DESC) AS INTEGER) AS rank,
  CASE WHEN r = (SELECT max(r) FROM m) THEN 'best' WHEN r = (SELECT min(r) FROM m) THEN 'worst' ELSE 'middle' END AS mark
FROM m
"""

KPI_CHECKS_SQL = f"""
WITH p AS ({PARSED_STAGE_SQL}),
raw AS (
  SELECT 100.0 * (count(*) FILTER (WHERE ingest_seq IS NULL) + count(*) FILTER (WHERE review IS NULL)
     + count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) + count(*) FILTER (WHERE date IS NULL)
     + count(*) FILTER (WHERE bank IS NULL) + count(*) FILTER (WHERE source IS NULL)) / (count(*) * 6) AS v
  FROM raw_reviews),
per_bank AS (SELECT min(n) AS v FROM (SELECT bank, count(*) AS n FROM themed_reviews WHERE bank <> 'Unknown' GROUP BY bank)),
themes_bank AS (SELECT min(n) AS v FROM (
  SELECT bank, count(DISTINCT t) AS n FROM (SELECT bank, unnest(tl) AS t FROM p WHERE bank <> 'Unknown') GROUP BY bank)),
st AS (SELECT count(*) AS n, 100.0 * count(sentiment_label) / count(*) AS cov,
              100.0 * count(*) FILTER (WHERE len(tl) > 0) / count(*) AS themed FROM p),
vals AS (
  SELECT 'reviews_per_bank_min' AS "check", CAST((SELECT v FROM per_bank) AS DOUBLE) AS value, 400.0 AS threshold, '>=' AS op
  UNION ALL SELECT 'total_reviews', (SELECT n FROM st), 1200.0, '>='
  UNION ALL SELECT 'missing_pct', (SELECT v FROM raw), 5.0, '<'
  UNION ALL SELECT 'sentiment_coverage_pct', (SELECT cov FROM st), 90.0, '>='
  UNION ALL SELECT 'theme_coverage_pct', (SELECT themed FROM st), 90.0, '>='
  UNION ALL SELECT 'themes_per_bank_min', (SELECT v FROM themes_bank), 3.0, '>='
  UNION ALL SELECT 'stored_reviews', (SELECT count(*) FROM review_facts), 1000.0, '>'
)
SELECT "check", value, threshold,
  CASE op WHEN '>=' THEN value >= threshold WHEN '>' THEN value > threshold ELSE value < threshold END AS passed
FROM vals
"""

TOP_THEMES_SQL = f"""
WITH p AS ({PARSED_STAGE_SQL}),
tot AS (SELECT bank, count(*) AS n FROM themed_reviews GROUP BY bank),
c AS (SELECT bank, theme, count(*) AS count FROM (SELECT bank, unnest(list_distinct(tl)) AS theme FROM p) GROUP BY bank, theme),
r AS (SELECT c.*, row_number() OVER (PARTITION BY bank ORDER BY count DESC, {_TAXPOS_SQL.format(c='theme')}, theme) AS rank FROM c)
SELECT r.bank, CAST(r.rank AS INTEGER) AS rank, r.theme, r.count, 100.0 * r.count / tot.n AS percentage
FROM r JOIN tot ON r.bank = tot.bank WHERE r.rank <= 5
"""

_COHORTS_SQL = """
cohorts AS (
  SELECT bank, review_id, review, rating, 'positive' AS cohort FROM themed_reviews
  WHERE rating >= 4 OR sentiment_label = 'POSITIVE'
  UNION ALL
  SELECT bank, review_id, review, rating, 'negative' FROM themed_reviews
  WHERE rating <= 2 OR sentiment_label = 'NEGATIVE'
)"""

EXAMPLE_REVIEWS_SQL = f"""
WITH {_COHORTS_SQL}, r AS (
  SELECT *, row_number() OVER (PARTITION BY bank, cohort
      ORDER BY CASE WHEN cohort = 'positive' THEN -rating ELSE rating END, review_id) AS rank
  FROM cohorts)
SELECT bank, cohort, CAST(rank AS INTEGER) AS rank, review_id, review, rating FROM r WHERE rank <= 2
"""

SAMPLE_REVIEWS_SQL = """
SELECT review_id, bank, rating, review FROM themed_reviews
ORDER BY md5('42:' || CAST(review_id AS VARCHAR)), review_id LIMIT 10
"""


def _findings_sql(cohort_cond: str, terms) -> str:
    values = ", ".join(f"({_q(t)}, {i})" for i, t in enumerate(terms))
    return f"""
WITH p AS ({PARSED_STAGE_SQL}), rows AS (SELECT * FROM p WHERE {cohort_cond}),
tc AS (SELECT bank, theme AS finding, count(*) AS count FROM (SELECT bank, unnest(tl) AS theme FROM rows) GROUP BY bank, theme),
tr AS (SELECT *, row_number() OVER (PARTITION BY bank ORDER BY count DESC, {_TAXPOS_SQL.format(c='finding')}, finding) AS r FROM tc),
mc AS (
  SELECT r.bank, v.term AS finding, v.pos,
    coalesce(sum((strlen(lower(r.review)) - strlen(replace(lower(r.review), v.term, ''))) // strlen(v.term)), 0) AS count
  FROM rows r CROSS JOIN (VALUES {values}) v(term, pos) GROUP BY r.bank, v.term, v.pos),
mr AS (SELECT *, row_number() OVER (PARTITION BY bank ORDER BY count DESC, pos) AS r FROM mc WHERE count > 0),
both_ AS (
  SELECT bank, finding, 'theme' AS kind, count, 0 AS kp, r FROM tr WHERE r <= 3
  UNION ALL SELECT bank, finding, 'term', count, 1, r FROM mr WHERE r <= 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY bank ORDER BY kp, r) AS rank FROM both_)
SELECT bank, CAST(rank AS INTEGER) AS rank, finding, kind, count FROM ranked WHERE rank <= 5
"""


SATISFACTION_DRIVERS_SQL = _findings_sql("rating >= 4 OR sentiment_label = 'POSITIVE'", config.POSITIVE_TERMS)
PAIN_POINTS_SQL = _findings_sql("rating <= 2 OR sentiment_label = 'NEGATIVE'", config.NEGATIVE_TERMS)

THEME_SENTIMENT_BY_BANK_SQL = f"""
WITH p AS ({PARSED_STAGE_SQL}), e AS (SELECT bank, sentiment_label, unnest(list_distinct(tl)) AS theme FROM p)
SELECT bank, theme, count(*) AS n_reviews,
  count(*) FILTER (WHERE sentiment_label = 'POSITIVE') AS n_positive,
  count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') AS n_negative,
  count(*) FILTER (WHERE sentiment_label = 'NEUTRAL') AS n_neutral,
  100.0 * count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') / count(*) AS pct_negative
FROM e GROUP BY bank, theme
"""


def _rules_sql() -> str:
    parts = []
    used = set(config.PRESET_RULES["script"])
    for no, prio, action, source, findings in config.FINDING_RULES:
        if no in used:
            col = "pains" if source == "pain" else "drivers"
            lst = "[" + ", ".join(_q(f) for f in findings) + "]"
            parts.append(f"SELECT bank, {no} AS rule_no, {_q(prio)} AS priority, {_q(action)} AS action FROM f WHERE list_has_any({col}, {lst})")
    for no, prio, action, lo, hi in config.RATING_RULES:
        if no in used:
            conds = [c for c in (f"mean >= {lo}" if lo is not None else None, f"mean < {hi}" if hi is not None else None) if c]
            parts.append(f"SELECT bank, {no}, {_q(prio)}, {_q(action)} FROM f WHERE " + " AND ".join(conds))
    return "\nUNION ALL ".join(parts)


_RECOMMENDATION_CTES = f"""
d AS ({SATISFACTION_DRIVERS_SQL}),
pn AS ({PAIN_POINTS_SQL}),
m AS (SELECT bank, avg(rating) AS mean FROM themed_reviews GROUP BY bank),
f AS (
  SELECT m.bank, m.mean,
    coalesce((SELECT list(finding ORDER BY rank) FROM pn WHERE pn.bank = m.bank), []) AS pains,
    coalesce((SELECT list(finding ORDER BY rank) FROM d WHERE d.bank = m.bank), []) AS drivers
  FROM m
),
fired AS ({_rules_sql()}),
recs AS (
  SELECT bank, CAST(rule_no AS INTEGER) AS rule_no, priority, action FROM fired
  UNION ALL
  SELECT bank, 0, CAST(NULL AS VARCHAR), 'keep_monitoring' FROM f
  WHERE NOT EXISTS (SELECT 1 FROM fired WHERE fired.bank = f.bank)
)"""

RECOMMENDATIONS_SQL = "WITH " + _RECOMMENDATION_CTES + "\nSELECT * FROM recs"

INSIGHT_REPORT_SQL = (
    "WITH "
    + _RECOMMENDATION_CTES
    + f""",
c AS ({COMPARE_BANKS_SQL}),
ex AS ({EXAMPLE_REVIEWS_SQL}),
acts AS (SELECT bank, list(action ORDER BY rule_no) AS recommendations FROM recs GROUP BY bank)
SELECT c.bank, c.total_reviews, c.avg_rating, c.pct_high, c.pct_low, c.pct_positive, c.pct_negative,
       f.drivers, f.pains AS pain_points,
       (SELECT review FROM ex WHERE ex.bank = c.bank AND cohort = 'positive' AND rank = 1) AS positive_example,
       (SELECT review FROM ex WHERE ex.bank = c.bank AND cohort = 'negative' AND rank = 1) AS negative_example,
       acts.recommendations
FROM c JOIN f ON c.bank = f.bank JOIN acts ON c.bank = acts.bank
"""
)

REVIEW_LENGTH_PROFILE_SQL = """
WITH r AS (
  SELECT bank, CAST(length(review) AS DOUBLE) AS c,
         CAST(len(regexp_extract_all(review, '\\S+')) AS DOUBLE) AS w
  FROM themed_reviews WHERE review IS NOT NULL
)
SELECT bank, count(*) AS n_reviews, min(c) AS min_chars, quantile_cont(c, 0.25) AS q1_chars,
       quantile_cont(c, 0.5) AS median_chars, quantile_cont(c, 0.75) AS q3_chars, max(c) AS max_chars,
       avg(c) AS mean_chars, avg(w) AS mean_words
FROM r GROUP BY bank
"""

BIAS_REPORT_SQL = """
WITH r AS (
  SELECT bank, rating, regexp_matches(review, '[A-Za-z]') AS readable,
    CASE WHEN date <> 'Unknown' THEN CAST(date AS DATE) >= DATE '2026-05-31' END AS recent
  FROM themed_reviews)
SELECT bank, count(*) AS total_reviews, 100.0 * count_if(NOT readable) / count(*) AS pct_unread,
  avg(rating) FILTER (readable) AS avg_rating_read, avg(rating) FILTER (NOT readable) AS avg_rating_unread,
  100.0 * count_if(recent) / nullif(count(recent), 0) AS pct_recent,
  avg(rating) FILTER (recent) AS avg_rating_recent, avg(rating) FILTER (NOT recent) AS avg_rating_older
FROM r GROUP BY bank
"""
