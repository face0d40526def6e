"""Jobs of the first stage: collecting the raw feed and cleaning it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revlens import schemas
from revlens.errors import EmptyInputError
from revlens.operators import cleaning, ingest
from revlens.plans._common import log_figures, run_dir, table, write_report
from revlens.sources.files import read_by_bank, write_by_bank
from revlens.sources.workspace import attempt_id


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "raw_reviews")


def dedup_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Raw feed rows that survive exact (review, bank) deduplication, earliest copy kept."""
    return cleaning.dedup_reviews(_raw(spark, root))


def impute_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row's rating after median imputation and truncation."""
    return cleaning.impute_ratings(_raw(spark, root)).select("ingest_seq", "rating")


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row's date string parsed into a date."""
    return cleaning.normalize_dates(_raw(spark, root)).select("ingest_seq", "date")


def assign_review_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense ids 1..N over the whole raw feed by ingest order."""
    return cleaning.assign_review_ids(_raw(spark, root).select("ingest_seq")).select("ingest_seq", "review_id")


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the raw feed."""
    return cleaning.missing_profile(_raw(spark, root), list(cleaning.RAW_COLUMNS))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row accounting of cleaning the raw feed."""
    out = run_dir(spark, "cleaning_audit", None)
    run_cleaning(spark, _raw(spark, root), out)
    return spark.read.parquet(f"{out}/reports/cleaning_audit")


def quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality figures of the cleaned raw feed."""
    return cleaning.quality_metrics(run_cleaning(spark, _raw(spark, root), run_dir(spark, "quality_metrics", None)))


def run_cleaning(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Clean `raw`, write the cleaned stage and its reports under `out`, return the stage.

    Row counts for the audit and the missing-value profiles before and after cleaning are
    observed while the data is written, so the reports cost no extra scan.
    """
    seen_in, seen_dedup, seen_out = Observation("rows_in"), Observation("after_dedup"), Observation("rows_out")
    seen_clean = Observation("cleaned_missing")
    raw_cols = raw.select(*cleaning.RAW_COLUMNS)
    # Missing values of the feed are counted while it is read for deduplication.
    raw_in = raw_cols.observe(seen_in, *cleaning.missing_count_exprs(raw_cols))
    deduped = cleaning.dedup_reviews(raw_in).observe(seen_dedup, F.count(F.lit(1)).alias("n"))
    # Imputation reads the deduplicated feed three times (group medians, overall median,
    # rows); writing it once keeps the deduplication shuffle from running three times.
    deduped_path = f"{out}/deduped"
    deduped.write.parquet(deduped_path)
    deduped = spark.read.schema(schemas.RAW_REVIEWS).parquet(deduped_path)
    staged = cleaning.impute_ratings(cleaning.drop_missing_text(deduped))
    staged = cleaning.normalize_dates(cleaning.fill_defaults(staged))
    staged = cleaning.filter_valid_ratings(cleaning.normalize_whitespace(staged))
    # Numbering reads its input three times; write the cleaned rows once so the
    # deduplication and imputation shuffles are not repeated.
    staged_path = f"{out}/staged"
    staged.observe(seen_out, F.count(F.lit(1)).alias("n")).write.parquet(staged_path)
    cleaned = cleaning.assign_review_ids(spark.read.parquet(staged_path)).select(*cleaning.CLEAN_COLUMNS)
    cleaned = cleaned.observe(seen_clean, *cleaning.missing_count_exprs(cleaned))
    stage_path = f"{out}/cleaned"
    cleaned.write.parquet(stage_path)
    audit = cleaning.audit_from_counts(seen_in.get["_rows"], seen_dedup.get["n"], seen_out.get["n"])
    log_figures("clean_reviews.audit", audit)
    spark.createDataFrame([audit], "rows_in long, duplicates_removed long, rows_out long, rows_removed long").write.parquet(
        f"{out}/reports/cleaning_audit"
    )
    profile_schema = "column_name string, null_count long, null_pct double"
    for name, seen, cols in (
        ("missing_before_clean", seen_in, cleaning.RAW_COLUMNS),
        ("missing_after_clean", seen_clean, cleaning.CLEAN_COLUMNS),
    ):
        rows = cleaning.missing_rows(seen.get, cols)
        spark.createDataFrame(rows, profile_schema).write.parquet(f"{out}/reports/{name}")
    return spark.read.schema(schemas.CLEANED).parquet(stage_path)


def clean_reviews(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw feed into the cleaned stage (written, with audit and missing-value
    reports) and return the written stage."""
    out = run_dir(spark, "clean_reviews", out_dir)
    return run_cleaning(spark, _raw(spark, root), out)


def newest_per_app(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Each registered app's newest landed records, at most its target count (or n)."""
    kept = ingest.newest_per_app(table(spark, root, "store_payloads"), table(spark, root, "apps"), n=n)
    return kept.select(
        "app_id", "ingest_seq", "review_key", "at", "score", "content", F.col("rank").cast("int")
    )


def run_collection(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Collect the raw feed, write it whole and per bank, report rows per bank; return it."""
    feed = ingest.collect_reviews(table(spark, root, "store_payloads"), table(spark, root, "apps"))
    feed_path = f"{out}/raw_feed"
    feed.write.parquet(feed_path)
    written = spark.read.schema(schemas.RAW_REVIEWS).parquet(feed_path)
    write_by_bank(written, f"{out}/raw_by_bank")
    write_report(
        spark,
        written.groupBy("bank").agg(F.count(F.lit(1)).alias("rows")),
        f"{out}/reports/rows_per_bank",
    )
    return written


def collect_reviews(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Turn landed store records into the combined raw feed (written whole and per bank)."""
    return run_collection(spark, root, run_dir(spark, "collect_reviews", out_dir))


def collect_and_clean(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Collect the raw feed, then clean it; cleaning runs only after collection succeeded
    with rows, otherwise the job fails and writes no cleaned stage."""
    out = run_dir(spark, "collect_and_clean", out_dir)
    feed = run_collection(spark, root, out)
    if feed.isEmpty():
        raise EmptyInputError("collection produced no rows; the cleaned stage was not written")
    return run_cleaning(spark, feed, out)


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The mapped store records and the raw feed together, duplicates kept."""
    store = ingest.map_payloads(table(spark, root, "store_payloads"), table(spark, root, "apps"))
    return ingest.union_feeds(store, _raw(spark, root))


def write_reviews_by_bank(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw feed as one output per bank (null banks separately) and read it back.

    Every run writes a folder of its own below `raw_by_bank`; the last by name is current.
    """
    out = run_dir(spark, "write_reviews_by_bank", out_dir)
    path = f"{out}/raw_by_bank/{attempt_id()}"
    write_by_bank(_raw(spark, root), path)
    return read_by_bank(spark, path, schemas.RAW_REVIEWS)


# ---------------------------------------------------------------- reference SQL
# The same results written as plain SQL over the tables (DuckDB dialect), used by the
# tests as an independent statement of what each job returns.

WHITESPACE_RUN_SQL = r"[\s\p{Z}\x0b\x1c-\x1f\x85]+"

PARSE_DATE_SQL = r"""coalesce(
  CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match({c}, '\d{{4}}/\d{{1,2}}/\d{{1,2}}') THEN CAST(try_strptime({c}, '%Y/%m/%d') AS DATE) END,
  CASE WHEN regexp_full_match({c}, '\d{{1,2}}-\d{{1,2}}-\d{{4}}') THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END,
  CASE WHEN regexp_full_match({c}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END,
  CASE WHEN regexp_full_match({c}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END,
  CASE WHEN regexp_full_match({c}, '[A-Za-z]{{3}} \d{{1,2}}, \d{{4}}') THEN CAST(try_strptime({c}, '%b %d, %Y') AS DATE) END,
  CASE WHEN regexp_full_match({c}, '[A-Za-z]+ \d{{1,2}}, \d{{4}}') THEN CAST(try_strptime({c}, '%B %d, %Y') AS DATE) END,
  CASE WHEN regexp_full_match({c}, '\d{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END,
  CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d{{1,9}})?)?')
       THEN CAST(try_cast({c} AS TIMESTAMP) AS DATE) END)"""

DEDUP_REVIEWS_SQL = """
SELECT ingest_seq, review, rating, date, bank, source FROM (
  SELECT *, row_number() OVER (PARTITION BY review, bank ORDER BY ingest_seq) AS rn FROM raw_reviews
) WHERE rn = 1
"""

_IMPUTED_CTE = """
n AS (
  SELECT ingest_seq, review, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, date, bank, source
  FROM __SRC__
), bm AS (
  SELECT bank, median(rating) AS m FROM n WHERE bank IS NOT NULL AND rating IS NOT NULL GROUP BY bank
), f1 AS (
  SELECT n.*, coalesce(n.rating, bm.m) AS r1 FROM n LEFT JOIN bm ON n.bank = bm.bank
), imputed AS (
  SELECT ingest_seq, review, CAST(trunc(coalesce(r1, (SELECT median(r1) FROM f1))) AS INTEGER) AS rating,
         date, bank, source
  FROM f1
)"""

IMPUTE_RATINGS_SQL = "WITH " + _IMPUTED_CTE.replace("__SRC__", "raw_reviews") + "\nSELECT ingest_seq, rating FROM imputed"

NORMALIZE_DATES_SQL = "SELECT ingest_seq, " + PARSE_DATE_SQL.format(c="date") + " AS date FROM raw_reviews"

ASSIGN_REVIEW_IDS_SQL = "SELECT ingest_seq, row_number() OVER (ORDER BY ingest_seq) AS review_id FROM raw_reviews"

MISSING_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE ingest_seq IS NULL) AS m0,
    count(*) FILTER (WHERE review IS NULL) AS m1,
    count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS m2,
    count(*) FILTER (WHERE date IS NULL) AS m3,
    count(*) FILTER (WHERE bank IS NULL) AS m4,
    count(*) FILTER (WHERE source IS NULL) AS m5
  FROM raw_reviews
)
SELECT 'ingest_seq' AS column_name, m0 AS null_count, 100.0 * m0 / n AS null_pct FROM c
UNION ALL SELECT 'review', m1, 100.0 * m1 / n FROM c
UNION ALL SELECT 'rating', m2, 100.0 * m2 / n FROM c
UNION ALL SELECT 'date', m3, 100.0 * m3 / n FROM c
UNION ALL SELECT 'bank', m4, 100.0 * m4 / n FROM c
UNION ALL SELECT 'source', m5, 100.0 * m5 / n FROM c
UNION ALL SELECT 'all', m0 + m1 + m2 + m3 + m4 + m5, 100.0 * (m0 + m1 + m2 + m3 + m4 + m5) / (n * 6) FROM c
"""

CLEAN_REVIEWS_CTE = (
    """
dedup AS (
  SELECT ingest_seq, review, rating, date, bank, source FROM (
    SELECT *, row_number() OVER (PARTITION BY review, bank ORDER BY ingest_seq) AS rn FROM __SRC__
  ) WHERE rn = 1
), kept AS (SELECT * FROM dedup WHERE review IS NOT NULL),"""
    + _IMPUTED_CTE.replace("__SRC__", "kept")
    + """, shaped AS (
  SELECT ingest_seq,
         trim(regexp_replace(review, '"""
    + WHITESPACE_RUN_SQL
    + """', ' ', 'g')) AS review,
         rating, """
    + PARSE_DATE_SQL.format(c="date")
    + """ AS date,
         coalesce(bank, 'Unknown') AS bank, coalesce(source, 'Google Play Store') AS source
  FROM imputed
), cleaned AS (
  SELECT row_number() OVER (ORDER BY ingest_seq) AS review_id, review, rating, date, bank, source
  FROM shaped WHERE length(review) > 0 AND rating BETWEEN 1 AND 5
)"""
)

CLEAN_REVIEWS_SQL = "WITH " + CLEAN_REVIEWS_CTE.replace("__SRC__", "raw_reviews") + "\nSELECT * FROM cleaned"

CLEANING_AUDIT_SQL = (
    "WITH "
    + CLEAN_REVIEWS_CTE.replace("__SRC__", "raw_reviews")
    + """
SELECT (SELECT count(*) FROM raw_reviews) AS rows_in,
       (SELECT count(*) FROM raw_reviews) - (SELECT count(*) FROM dedup) AS duplicates_removed,
       (SELECT count(*) FROM cleaned) AS rows_out,
       (SELECT count(*) FROM raw_reviews) - (SELECT count(*) FROM cleaned) AS rows_removed
"""
)

QUALITY_METRICS_SQL = (
    "WITH "
    + CLEAN_REVIEWS_CTE.replace("__SRC__", "raw_reviews")
    + """
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE review_id IS NULL) + count(*) FILTER (WHERE review IS NULL)
    + count(*) FILTER (WHERE rating IS NULL) + count(*) FILTER (WHERE date IS NULL)
    + count(*) FILTER (WHERE bank IS NULL) + count(*) FILTER (WHERE source IS NULL) AS null_cells,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT review, bank FROM cleaned)) AS duplicate_rows,
  count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS valid_ratings,
  count(*) FILTER (WHERE date IS NOT NULL) AS rows_with_date
FROM cleaned
"""
)

_COLLECTED_CTE = """
ranked AS (
  SELECT p.*, a.bank, a.target_count,
         row_number() OVER (PARTITION BY p.app_id ORDER BY p."at" DESC NULLS LAST, p.ingest_seq) AS rank
  FROM store_payloads p JOIN apps a ON p.app_id = a.app_id
), collected AS (
  SELECT ingest_seq, content AS review, CAST(score AS DOUBLE) AS rating,
         strftime(CAST("at" AS DATE), '%Y-%m-%d') AS date, bank, 'Google Play Store' AS source
  FROM ranked WHERE rank <= target_count
)"""

NEWEST_PER_APP_SQL = (
    "WITH "
    + _COLLECTED_CTE
    + """
SELECT app_id, ingest_seq, review_key, "at", score, content, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= target_count
"""
)

COLLECT_REVIEWS_SQL = "WITH " + _COLLECTED_CTE + "\nSELECT * FROM collected"

COLLECT_AND_CLEAN_SQL = "WITH " + _COLLECTED_CTE + "," + CLEAN_REVIEWS_CTE.replace("__SRC__", "collected") + "\nSELECT * FROM cleaned"

UNION_FEEDS_SQL = """
SELECT 'store' AS feed, p.ingest_seq, p.content AS review, CAST(p.score AS DOUBLE) AS rating,
       strftime(CAST(p."at" AS DATE), '%Y-%m-%d') AS date, a.bank, 'Google Play Store' AS source
FROM store_payloads p JOIN apps a ON p.app_id = a.app_id
UNION ALL
SELECT 'raw', ingest_seq, review, rating, date, bank, source FROM raw_reviews
"""

WRITE_REVIEWS_BY_BANK_SQL = "SELECT ingest_seq, review, rating, date, bank, source FROM raw_reviews"
