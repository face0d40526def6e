"""Jobs of the second stage: sentiment scoring, theme tagging and text preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import config, schemas
from revlens.operators import enrichment, insights, keywords, learned, metrics
from revlens.plans._common import run_dir, table, write_report
from revlens.sources.files import read_stage_csv, write_stage_csv
from revlens.sources.workspace import attempt_id

STAGE_BASE = ("review_id", "review", "rating", "date", "bank", "source")
SCORED_COLUMNS = (*STAGE_BASE, "sentiment_label", "sentiment_score")


def _stage(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "themed_reviews")


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Each stage review normalised for keyword work."""
    return enrichment.normalize_review_text(_stage(spark, root)).select("review_id", "text_norm")


def theme_opinions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Which themes each review praises and which it blames; writes the reviews per bank,
    theme and opinion to `<out>/reports/opinions_per_bank`."""
    out = run_dir(spark, "theme_opinions", out_dir)
    rows = enrichment.theme_opinions(_stage(spark, root), keep=("review_id", "bank"))
    rows = write_report(spark, rows, f"{out}/opinions")
    per_bank = rows.groupBy("bank", "theme", "opinion").agg(F.count("*").alias("reviews"))
    per_bank.write.parquet(f"{out}/reports/opinions_per_bank")
    return rows.drop("bank")


def parse_theme_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each stage row's theme list parsed from its text form."""
    return enrichment.parse_theme_lists(_stage(spark, root)).select("review_id", "themes", "n_themes")


def filter_reviews(spark: SparkSession, root: str, sentiment: str | None = "NEGATIVE", rating=(1, 2)) -> DataFrame:
    """Stage reviews with a given label and rating range (default: negative, 1 to 2 stars)."""
    return insights.filter_reviews(_stage(spark, root), sentiment=sentiment, rating=rating)


def polarity_cohorts(spark: SparkSession, root: str, use_sentiment: bool = True) -> DataFrame:
    """Stage reviews in the positive and negative cohorts."""
    return enrichment.polarity_cohorts(_stage(spark, root), use_sentiment)


def tag_themes_notebook(spark: SparkSession, root: str) -> DataFrame:
    """Themes of the smaller notebook taxonomy, matched in normalised text."""
    tagged = enrichment.tag_themes(_stage(spark, root), config.NOTEBOOK_TAXONOMY, normalized=True)
    return tagged.select("review_id", "themes", "theme_count")


def lexicon_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every lexicon term per bank."""
    return enrichment.lexicon_counts(_stage(spark, root))


def lexicon_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Offline lexicon sentiment of every stage review."""
    return enrichment.lexicon_sentiment(_stage(spark, root)).select(
        "review_id", "sentiment_label", "sentiment_score", "neg_hits", "pos_hits"
    )


def tag_themes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Re-tag every stage review with the default taxonomy and write the themed stage,
    with reports of reviews per theme and of the share without theme."""
    out = run_dir(spark, "tag_themes", out_dir)
    tagged = enrichment.tag_themes(_stage(spark, root))
    path = f"{out}/themed"
    tagged.write.parquet(path)
    themed = spark.read.parquet(path)
    write_report(spark, metrics.theme_distribution(themed, parsed=True), f"{out}/reports/theme_distribution")
    write_report(spark, metrics.theme_coverage(themed, parsed=True), f"{out}/reports/theme_coverage")
    return themed.select("review_id", "themes", "theme_count")


def score_sentiment(spark: SparkSession, root: str, out_dir: str | None = None, scorer=None) -> DataFrame:
    """Score every review with a pluggable classifier (offline lexicon scorer by default)
    and write the scored stage."""
    out = run_dir(spark, "score_sentiment", out_dir)
    cleaned = _stage(spark, root).select(*STAGE_BASE)
    scored = enrichment.score_sentiment(cleaned, scorer).select(*SCORED_COLUMNS)
    path = f"{out}/scored"
    scored.write.parquet(path)
    written = spark.read.parquet(path)
    write_report(spark, metrics.sentiment_overall(written), f"{out}/reports/sentiment_overall")
    return written


def enrich_reviews(spark: SparkSession, root: str, out_dir: str | None = None, scorer=None) -> DataFrame:
    """Score sentiment, then tag themes and extract per-bank keywords, writing the scored
    and themed stages and the keyword table; returns the themed stage."""
    out = run_dir(spark, "enrich_reviews", out_dir)
    scored = score_sentiment(spark, root, out_dir=out, scorer=scorer)
    themed = enrichment.tag_themes(scored)
    path = f"{out}/themed"
    themed.write.parquet(path)
    written = spark.read.parquet(path)
    write_report(spark, keywords.tfidf_keywords(written), f"{out}/reports/keywords_by_bank")
    write_report(spark, metrics.theme_distribution(written, parsed=True), f"{out}/reports/theme_distribution")
    return written


def learned_sentiment(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Learn sentiment from the star ratings and label every stage review from its text.

    Saves the models, one per half of the texts, and the agreement with the stars per bank.
    """
    out = run_dir(spark, "learned_sentiment", out_dir)
    stage = _stage(spark, root)
    models = learned.fit_sentiment_models(stage, f"{out}/models/{attempt_id()}")
    rows = write_report(spark, learned.learned_sentiment(stage.select(*STAGE_BASE), models), f"{out}/labelled")
    stars = F.when(F.col("rating") >= 4, config.POSITIVE).when(F.col("rating") <= 2, config.NEGATIVE)
    agreement = rows.withColumn("stars", stars).where("stars IS NOT NULL").groupBy("bank", "stars").agg(
        F.count("*").alias("reviews"), F.count_if(F.col("sentiment_label") == F.col("stars")).alias("agreeing")
    )
    write_report(spark, agreement, f"{out}/reports/agreement_per_bank")
    return rows.select("review_id", "sentiment_label", "sentiment_score")


def csv_stage_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the stage as headed CSV and read it back.

    Every run writes a folder of its own below `themed_csv`; the last by name is current.
    """
    out = run_dir(spark, "csv_stage_roundtrip", out_dir)
    path = f"{out}/themed_csv/{attempt_id()}"
    write_stage_csv(_stage(spark, root), path)
    return read_stage_csv(spark, path, schemas.THEMED_STAGE)


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements of the same results, built from the same dictionaries.


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _tag_sql(taxonomy, text: str) -> str:
    parts = []
    for name, kws in taxonomy.items():
        cond = " OR ".join(f"contains({text}, {_q(k)})" for k in kws)
        parts.append(f"CASE WHEN {cond} THEN {_q(name)} END")
    return "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)"


def _hits_sql(text: str, term: str) -> str:
    return f"coalesce((strlen({text}) - strlen(replace({text}, {_q(term)}, ''))) // strlen({_q(term)}), 0)"


NORMALIZE_TEXT_EXPR_SQL = "trim(regexp_replace(lower(coalesce({c}, '')), '[^a-z0-9]+', ' ', 'g'))"

PARSE_THEMES_EXPR_SQL = (
    "CASE WHEN {c} IS NULL THEN NULL "
    "WHEN starts_with({c}, '[') THEN CASE WHEN regexp_full_match({c}, "
    + _q(r"""\[\s*(?:(?:'[^']*'|"[^"]*")(?:\s*,\s*(?:'[^']*'|"[^"]*"))*\s*,?\s*)?\]""")
    + ") THEN list_transform(regexp_extract_all({c}, "
    + _q(r"""('[^']*'|"[^"]*")""")
    + ", 1), lambda x: substr(x, 2, length(x) - 2)) END "
    "ELSE [{c}] END"
)

NORMALIZE_TEXT_SQL = "SELECT review_id, " + NORMALIZE_TEXT_EXPR_SQL.format(c="review") + " AS text_norm FROM themed_reviews"

PARSE_THEME_LISTS_SQL = (
    "SELECT review_id, themes, CAST(len(themes) AS INTEGER) AS n_themes FROM (SELECT review_id, "
    + PARSE_THEMES_EXPR_SQL.format(c="themes")
    + " AS themes FROM themed_reviews)"
)

FILTER_REVIEWS_SQL = "SELECT * FROM themed_reviews WHERE sentiment_label = 'NEGATIVE' AND rating BETWEEN 1 AND 2"

POLARITY_COHORTS_SQL = """
SELECT review_id, bank, 'positive' AS cohort FROM themed_reviews
WHERE rating >= 4 OR sentiment_label = 'POSITIVE'
UNION ALL
SELECT review_id, bank, 'negative' FROM themed_reviews
WHERE rating <= 2 OR sentiment_label = 'NEGATIVE'
"""

TAG_THEMES_SQL = (
    "SELECT review_id, themes, CAST(len(themes) AS INTEGER) AS theme_count FROM (SELECT review_id, "
    + _tag_sql(config.THEME_TAXONOMY, "lower(review)")
    + " AS themes FROM themed_reviews)"
)

TAG_THEMES_NOTEBOOK_SQL = (
    "SELECT review_id, themes, CAST(len(themes) AS INTEGER) AS theme_count FROM (SELECT review_id, "
    + _tag_sql(config.NOTEBOOK_TAXONOMY, NORMALIZE_TEXT_EXPR_SQL.format(c="review"))
    + " AS themes FROM themed_reviews)"
)

_TERMS_VALUES_SQL = ", ".join(
    [f"('positive', {_q(t)}, {i})" for i, t in enumerate(config.POSITIVE_TERMS)]
    + [f"('negative', {_q(t)}, {i})" for i, t in enumerate(config.NEGATIVE_TERMS)]
)

LEXICON_COUNTS_SQL = f"""
SELECT r.bank, v.polarity, v.term,
       CAST(coalesce(sum((strlen(lower(r.review)) - strlen(replace(lower(r.review), v.term, ''))) // strlen(v.term)), 0) AS BIGINT) AS count
FROM themed_reviews r CROSS JOIN (VALUES {_TERMS_VALUES_SQL}) v(polarity, term, pos)
GROUP BY r.bank, v.polarity, v.term
"""

_NEG_SUM_SQL = " + ".join(_hits_sql("lower(review)", t) for t in config.NEGATIVE_TERMS)
_POS_SUM_SQL = " + ".join(_hits_sql("lower(review)", t) for t in config.POSITIVE_TERMS)

LEXICON_SENTIMENT_SQL = f"""
WITH h AS (
  SELECT review_id, review,
         CAST({_NEG_SUM_SQL} AS BIGINT) AS neg_hits,
         CAST({_POS_SUM_SQL} AS BIGINT) AS pos_hits
  FROM themed_reviews
), b AS (
  SELECT *, review IS NULL OR trim(regexp_replace(review, '[\\s\\p{{Z}}\\x0b\\x1c-\\x1f\\x85]+', ' ', 'g')) = '' AS blank FROM h
)
SELECT review_id,
       CASE WHEN blank THEN 'NEUTRAL' WHEN pos_hits > neg_hits THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment_label,
       CASE WHEN blank THEN 0.5 ELSE 1.0 / (1.0 + exp(-abs(pos_hits - neg_hits))) END AS sentiment_score,
       neg_hits, pos_hits
FROM b
"""

CSV_STAGE_ROUNDTRIP_SQL = "SELECT * FROM themed_reviews"

# The word "but" becomes a full stop; twice, as two neighbours share the sign between them.
_BUT_SQL = "regexp_replace({c}, '(^|[^\\p{{L}}\\p{{M}}\\p{{N}}_])but([^\\p{{L}}\\p{{M}}\\p{{N}}_]|$)', '\\1.\\2', 'g')"

THEME_OPINIONS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS row, review_id, lower(review) AS review FROM themed_reviews),
c AS (SELECT row, review_id, unnest(string_split_regex({_BUT_SQL.format(c=_BUT_SQL.format(c='review'))}, '[.!?;,]')) AS clause FROM r),
h AS (
  SELECT row, review_id, unnest({_tag_sql(config.THEME_TAXONOMY, 'clause')}) AS theme,
         {' + '.join(_hits_sql('clause', t) for t in config.POSITIVE_TERMS)} AS pos,
         {' + '.join(_hits_sql('clause', t) for t in config.NEGATIVE_TERMS)} AS neg
  FROM c
), s AS (
  SELECT review_id, theme, CAST(sum(pos) AS BIGINT) AS pos_hits, CAST(sum(neg) AS BIGINT) AS neg_hits FROM h GROUP BY row, review_id, theme
)
SELECT *, CASE WHEN pos_hits > neg_hits THEN 'POSITIVE' WHEN neg_hits > pos_hits THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS opinion FROM s
"""
