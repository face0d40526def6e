"""Warehouse jobs: shaping and validating loads, upserts, batch application, and the
reporting queries over `banks` and the review facts."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schemas
from revlens.errors import ConstraintViolationError
from revlens.operators import warehouse as wh
from revlens.operators import warehouse_queries as q
from revlens.plans._common import log_figures, run_dir, table, write_report
from revlens.plans.enrichment import LEXICON_SENTIMENT_SQL, TAG_THEMES_SQL
from revlens.sources.snapshots import VersionedTable
from revlens.sources.tables import load_richest_stage, table_path
from revlens.sources.workspace import attempt_id

DEFAULT_LOAD_TS = wh.DEFAULT_LOAD_TS


def _banks(spark, root):
    return table(spark, root, "banks")


def _facts(spark, root):
    return table(spark, root, "review_facts")


def _stage(spark, root):
    return table(spark, root, "themed_reviews")


# Stage tables a warehouse load can start from, richest first.
STAGE_TABLES = ("themed_reviews", "scored_reviews", "cleaned_reviews")


def _richest_stage(spark, root):
    """The richest review stage under `root`, padded to the full stage schema."""
    return load_richest_stage(spark, [table_path(root, name) for name in STAGE_TABLES], schemas.THEMED_STAGE)


def _current(snapshots: VersionedTable, schema, fallback: DataFrame) -> DataFrame:
    """The latest published snapshot, or `fallback` when none was published yet."""
    published = snapshots.read(schema)
    return fallback if published is None else published


def to_fact_rows(spark: SparkSession, root: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Stage rows shaped as warehouse facts; rows of unknown banks are skipped."""
    return wh.to_fact_rows(_stage(spark, root), _banks(spark, root), load_ts)


def unmatched_reviews(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stage rows whose bank is not in the dimension, with a per-bank count report."""
    out = run_dir(spark, "unmatched_reviews", out_dir)
    rows = wh.unmatched_reviews(_stage(spark, root), _banks(spark, root)).select("review_id", "bank")
    write_report(spark, rows.groupBy("bank").agg(F.count(F.lit(1)).alias("rows")), f"{out}/reports/unmatched_per_bank")
    return rows


def seed_banks(spark: SparkSession, root: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS, out_dir: str | None = None) -> DataFrame:
    """Add registry banks missing from the dimension and publish the new dimension."""
    out = run_dir(spark, "seed_banks", out_dir)
    dims = VersionedTable(spark, f"{out}/warehouse/banks", new=out_dir is None)
    base = _current(dims, schemas.BANKS, _banks(spark, root))
    dims.publish(wh.seed_banks(base, table(spark, root, "apps"), load_ts), note="seeded from the app registry")
    return dims.read(schemas.BANKS)


def reviews_with_banks(spark: SparkSession, root: str) -> DataFrame:
    """Facts with their bank, plus banks without facts."""
    return wh.reviews_with_banks(_banks(spark, root), _facts(spark, root))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rules broken by the incoming load batches."""
    return wh.constraint_violations(table(spark, root, "review_updates"), _banks(spark, root))


def delete_banks_cascade(spark: SparkSession, root: str, names: Sequence[str] = ("Kestrel",), out_dir: str | None = None) -> DataFrame:
    """Delete the named banks and their facts; publish both remaining tables.

    Starts from what earlier runs published under `out_dir`. Facts go first, so a stop in
    between leaves banks without facts, never facts without a bank.
    """
    out = run_dir(spark, "delete_banks_cascade", out_dir)
    dims = VersionedTable(spark, f"{out}/warehouse/banks", new=out_dir is None)
    fact_table = VersionedTable(spark, f"{out}/warehouse/review_facts", new=out_dir is None)
    current_banks = _current(dims, schemas.BANKS, _banks(spark, root))
    current_facts = _current(fact_table, schemas.REVIEW_FACTS, _facts(spark, root))
    banks, facts = wh.delete_banks_cascade(current_banks, current_facts, names)
    fact_table.publish(facts, note=f"deleted facts of {list(names)}")
    dims.publish(banks, note=f"deleted {list(names)}")
    return fact_table.read(schemas.REVIEW_FACTS).select("review_id", "bank_id")


def load_warehouse(
    spark: SparkSession,
    root: str,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
    out_dir: str | None = None,
    fail_on_violation: bool = False,
) -> DataFrame:
    """Load the richest stage into the fact table by validated upsert.

    Seeds missing registry banks, reports stage rows of unknown banks, validates the
    prepared rows, and on success publishes the merged snapshot atomically. On any
    violation nothing is published and the current facts are returned unchanged (or,
    with `fail_on_violation`, ConstraintViolationError is raised with the violations).
    Until a snapshot is published under `out_dir`, the tables under `root` are current.
    """
    out = run_dir(spark, "load_warehouse", out_dir)
    reports = f"{out}/attempts/{attempt_id()}"
    dims = VersionedTable(spark, f"{out}/warehouse/banks", new=out_dir is None)
    facts = VersionedTable(spark, f"{out}/warehouse/review_facts", new=out_dir is None)
    current_banks = _current(dims, schemas.BANKS, _banks(spark, root))
    current_facts = _current(facts, schemas.REVIEW_FACTS, _facts(spark, root))
    banks = write_report(spark, wh.seed_banks(current_banks, table(spark, root, "apps"), load_ts), f"{reports}/banks")
    stage = _richest_stage(spark, root)
    write_report(
        spark,
        wh.unmatched_reviews(stage, banks).groupBy("bank").agg(F.count(F.lit(1)).alias("rows")),
        f"{reports}/unmatched_per_bank",
    )
    prepared = write_report(spark, wh.to_fact_rows(stage, banks, load_ts, cast_scores=False), f"{reports}/prepared")
    violations = write_report(spark, wh.constraint_violations(prepared, banks, batch_col=None), f"{reports}/violations")
    if not violations.isEmpty():
        log_figures("load_warehouse.rejected", {"violations": violations.count()})
        if fail_on_violation:
            raise ConstraintViolationError("the load breaks warehouse rules; nothing was published", violations)
        return current_facts
    prepared = prepared.withColumn("sentiment_score", wh.score_to_decimal(F.col("sentiment_score")))
    # Banks first: a stop in between leaves banks without facts, never facts without a bank.
    dims.publish(banks, note="seeded from the app registry")
    facts.publish(wh.upsert_reviews(current_facts, prepared, load_ts), note="stage load")
    return facts.read(schemas.REVIEW_FACTS)


def apply_review_batches(spark: SparkSession, root: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS, out_dir: str | None = None) -> DataFrame:
    """Apply the incoming load batches in batch order, rejecting whole batches that break
    a rule; rejected rows are quarantined next to their violations, in a folder of this
    attempt under `out_dir/attempts/`.

    Each snapshot's log entry names a table of all batches handled so far. A rerun over the
    same folder handles exactly the others, however late a batch arrives or low its id is.
    """
    out = run_dir(spark, "apply_review_batches", out_dir)
    reports = f"{out}/attempts/{attempt_id()}"
    facts = VersionedTable(spark, f"{out}/warehouse/review_facts", new=out_dir is None)
    head = facts.current()
    current_facts = _current(facts, schemas.REVIEW_FACTS, _facts(spark, root))
    updates = table(spark, root, "review_updates")
    handled = spark.read.parquet(head[2]) if head else spark.createDataFrame([], "batch_id long")
    updates = updates.join(handled, "batch_id", "left_anti")
    banks = _banks(spark, root)
    violations = write_report(spark, wh.constraint_violations(updates, banks), f"{reports}/violations")
    rejected = updates.join(violations.select("batch_id").distinct(), "batch_id", "left_semi")
    rejected.write.parquet(f"{reports}/quarantine")
    if updates.isEmpty():
        return current_facts
    batches = handled.unionByName(updates.select("batch_id").distinct())
    write_report(spark, batches, f"{reports}/handled_batches")
    merged = wh.apply_review_batches(current_facts, updates, banks, load_ts, violations)
    facts.publish(merged, note=f"{reports}/handled_batches")
    return facts.read(schemas.REVIEW_FACTS)


def backfill_analysis(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Score and tag the stored facts that were never analysed, and publish them.

    Writes how many facts of each bank have a label and a theme, before and after.
    """
    out = run_dir(spark, "backfill_analysis", out_dir)
    facts = VersionedTable(spark, f"{out}/warehouse/review_facts", new=out_dir is None)
    before = _current(facts, schemas.REVIEW_FACTS, _facts(spark, root))
    facts.publish(wh.backfill_analysis(before), note="analysed what was not")
    after = facts.read(schemas.REVIEW_FACTS)
    coverage = [wh.analysis_coverage(t).withColumn("state", F.lit(s)) for t, s in ((before, "before"), (after, "after"))]
    coverage[0].unionByName(coverage[1]).write.parquet(f"{out}/attempts/{attempt_id()}/coverage")
    return after


def rekey_warehouse(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Move the facts to ids that depend on bank and text alone, as `build_warehouse` gives them.

    Later loads then recognise stored reviews and never overwrite another bank's. Below
    `out_dir/attempts/`, `unknown_banks` has the facts set aside and `ids` has the new id of
    each old one. Two reviews with one id raise ConstraintViolationError; nothing is published.
    """
    out = run_dir(spark, "rekey_warehouse", out_dir)
    run = f"{out}/attempts/{attempt_id()}"
    facts = VersionedTable(spark, f"{out}/warehouse/review_facts", new=out_dir is None)
    current, banks = _current(facts, schemas.REVIEW_FACTS, _facts(spark, root)), _banks(spark, root)
    current.join(banks, "bank_id", "left_anti").write.parquet(f"{run}/unknown_banks")
    rekeyed = write_report(spark, wh.rekey_facts(current, banks), f"{run}/rekeyed")
    clashes = rekeyed.groupBy("review_id").count().where("count > 1")
    if not clashes.isEmpty():
        raise ConstraintViolationError("two reviews have the same id; nothing was published", clashes)
    rekeyed.select(F.explode("old_ids").alias("old_id"), "review_id").write.parquet(f"{run}/ids")
    facts.publish(rekeyed.drop("old_ids"), note="ids by bank and text")
    return rekeyed


def review_share_by_bank(spark: SparkSession, root: str) -> DataFrame:
    """Review count per bank and its percent of all facts (2 dp), empty banks included."""
    return q.review_share_by_bank(_banks(spark, root), _facts(spark, root))


def rating_summary_by_bank(spark: SparkSession, root: str) -> DataFrame:
    """Mean (2 dp), count, minimum and maximum rating per bank, empty banks included."""
    return q.rating_summary_by_bank(_banks(spark, root), _facts(spark, root))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Facts per bank and rating with the percent of the bank's facts (2 dp)."""
    return q.rating_distribution(_banks(spark, root), _facts(spark, root))


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per bank and label over labelled facts: count, percent (2 dp) and mean score (3 dp)."""
    return q.sentiment_distribution(_banks(spark, root), _facts(spark, root))


def theme_counts_by_bank(spark: SparkSession, root: str) -> DataFrame:
    """How often each theme appears in the facts' theme arrays, per bank."""
    return q.theme_counts_by_bank(_banks(spark, root), _facts(spark, root))


def completeness_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total facts and those with a label, non-empty themes and a date."""
    return q.completeness_counts(_facts(spark, root))


def recent_reviews(spark: SparkSession, root: str, as_of: _dt.date = _dt.date(2026, 6, 30), days: int = 30) -> DataFrame:
    """Facts per bank dated on or after as_of minus days, with their mean rating (2 dp)."""
    return q.recent_reviews(_banks(spark, root), _facts(spark, root), as_of, days)


def top_negative_reviews(spark: SparkSession, root: str, n: int = 10, per_bank: bool = False) -> DataFrame:
    """The first n facts rated 2 or less in bank order (overall, or per bank)."""
    return q.top_negative_reviews(_banks(spark, root), _facts(spark, root), n, per_bank)


def top_positive_reviews(spark: SparkSession, root: str, n: int = 10, per_bank: bool = False) -> DataFrame:
    """The first n five-star facts in bank order (overall, or per bank)."""
    return q.top_positive_reviews(_banks(spark, root), _facts(spark, root), n, per_bank)


def monthly_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Facts and mean rating (2 dp) per bank and review month."""
    return q.monthly_rating_trend(_banks(spark, root), _facts(spark, root))


def emerging_complaints(spark: SparkSession, root: str, as_of: _dt.date = _dt.date(2026, 6, 30), days: int = 30) -> DataFrame:
    """Complaints per bank and theme in the latest days against the days before."""
    return q.emerging_complaints(_banks(spark, root), _facts(spark, root), as_of, days)


def preview_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Dry run of `load_warehouse`: what it would do to each stage row.

    Writes the rows per bank and outcome, and the warehouse rules that the load would break.
    """
    out = run_dir(spark, "preview_load", out_dir)
    stage = _stage(spark, root)
    banks = write_report(spark, wh.seed_banks(_banks(spark, root), table(spark, root, "apps")), f"{out}/banks")
    rows = write_report(spark, wh.preview_load(stage, banks, _facts(spark, root)), f"{out}/preview")
    write_report(spark, rows.groupBy("bank_id", "outcome").agg(F.count("*").alias("rows")), f"{out}/reports/outcomes_per_bank")
    prepared = wh.to_fact_rows(stage, banks, cast_scores=False)
    write_report(spark, wh.constraint_violations(prepared, banks, batch_col=None), f"{out}/reports/violations")
    return rows


def overall_statistics(spark: SparkSession, root: str) -> DataFrame:
    """One-row warehouse summary: banks, facts, mean rating, distinct dates, date range."""
    return q.overall_statistics(_banks(spark, root), _facts(spark, root))


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements of the same results.

LOAD_TS_SQL = "TIMESTAMP '2026-08-01 00:00:00'"
SCORE4_SQL = "CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,18)), 4) AS DECIMAL(5,4))"
PARSE_THEMES_SQL = (
    "CASE WHEN {c} IS NULL THEN NULL "
    "WHEN starts_with({c}, '[') THEN CASE WHEN regexp_full_match({c}, "
    r"""'\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*\s*,?\s*)?\]'"""
    ") THEN list_transform(regexp_extract_all({c}, "
    r"""'(''[^'']*''|"[^"]*")'"""
    ", 1), lambda x: substr(x, 2, length(x) - 2)) END "
    "ELSE [{c}] END"
)

TO_FACT_ROWS_SQL = f"""
SELECT t.review_id, b.bank_id, t.review AS review_text, t.rating,
  CASE WHEN regexp_full_match(t.date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime(t.date, '%Y-%m-%d') AS DATE) END AS review_date,
  t.sentiment_label, {SCORE4_SQL.format(c='t.sentiment_score')} AS sentiment_score, t.source,
  {PARSE_THEMES_SQL.format(c='t.themes')} AS themes, {LOAD_TS_SQL} AS created_at
FROM themed_reviews t JOIN banks b ON t.bank = b.bank_name
"""

SEED_BANKS_SQL = f"""
SELECT bank_id, bank_name, app_name, created_at FROM banks
UNION ALL
SELECT CAST((SELECT coalesce(max(bank_id), 0) FROM banks) + row_number() OVER (ORDER BY bank) AS INTEGER),
       bank, app_name, {LOAD_TS_SQL}
FROM (SELECT bank, arg_min(app_name, app_id) AS app_name FROM apps a
      WHERE NOT EXISTS (SELECT 1 FROM banks b WHERE b.bank_name = a.bank) GROUP BY bank)
"""

UNMATCHED_REVIEWS_SQL = """
SELECT review_id, bank FROM themed_reviews t
WHERE NOT EXISTS (SELECT 1 FROM banks b WHERE b.bank_name = t.bank)
"""

REVIEWS_WITH_BANKS_SQL = """
SELECT b.bank_id, b.bank_name, b.app_name, f.review_id, f.rating, f.review_date,
       f.sentiment_label, f.sentiment_score, f.themes
FROM banks b LEFT JOIN review_facts f ON f.bank_id = b.bank_id
"""


def _violations_sql(src: str) -> str:
    return f"""
u AS (
  SELECT s.*, k.bank_id IS NOT NULL AS known FROM {src} s
  LEFT JOIN (SELECT DISTINCT bank_id FROM banks) k ON s.bank_id = k.bank_id
), r AS (
  SELECT batch_id, review_id, 'null_review_id' AS rule FROM u WHERE review_id IS NULL
  UNION ALL SELECT batch_id, review_id, 'null_bank_id' FROM u WHERE bank_id IS NULL
  UNION ALL SELECT batch_id, review_id, 'null_review_text' FROM u WHERE review_text IS NULL
  UNION ALL SELECT batch_id, review_id, 'null_rating' FROM u WHERE rating IS NULL
  UNION ALL SELECT batch_id, review_id, 'rating_range' FROM u WHERE rating NOT BETWEEN 1 AND 5
  UNION ALL SELECT batch_id, review_id, 'unknown_bank_id' FROM u WHERE bank_id IS NOT NULL AND NOT known
  UNION ALL SELECT batch_id, review_id, 'label_length' FROM u WHERE length(sentiment_label) > 20
  UNION ALL SELECT batch_id, review_id, 'score_range' FROM u
            WHERE isnan(sentiment_score) OR abs(sentiment_score) >= 1e6
               OR abs(round(CAST(CAST(sentiment_score AS VARCHAR) AS DECIMAL(38,18)), 4)) >= 10
), v AS (
  SELECT batch_id, rule, review_id, count(*) AS n_rows FROM r GROUP BY batch_id, rule, review_id
  UNION ALL
  SELECT batch_id, 'duplicate_review_id', review_id, count(*) FROM {src}
  WHERE review_id IS NOT NULL GROUP BY batch_id, review_id HAVING count(*) >= 2
)"""


CONSTRAINT_VIOLATIONS_SQL = "WITH " + _violations_sql("review_updates") + "\nSELECT * FROM v"

_MERGE_SQL = f"""
SELECT coalesce(f.review_id, s.review_id) AS review_id,
  CASE WHEN f.review_id IS NOT NULL THEN f.bank_id ELSE s.bank_id END AS bank_id,
  CASE WHEN s.review_id IS NOT NULL THEN s.review_text ELSE f.review_text END AS review_text,
  CASE WHEN s.review_id IS NOT NULL THEN s.rating ELSE f.rating END AS rating,
  CASE WHEN s.review_id IS NOT NULL THEN s.review_date ELSE f.review_date END AS review_date,
  CASE WHEN s.review_id IS NOT NULL THEN s.sentiment_label ELSE f.sentiment_label END AS sentiment_label,
  CASE WHEN s.review_id IS NOT NULL THEN s.sentiment_score ELSE f.sentiment_score END AS sentiment_score,
  CASE WHEN f.review_id IS NOT NULL THEN f.source ELSE s.source END AS source,
  CASE WHEN s.review_id IS NOT NULL THEN s.themes ELSE f.themes END AS themes,
  CASE WHEN f.review_id IS NOT NULL THEN f.created_at ELSE {LOAD_TS_SQL} END AS created_at
FROM review_facts f FULL OUTER JOIN s ON f.review_id = s.review_id
"""

LOAD_WAREHOUSE_SQL = (
    "WITH s0 AS ("
    + TO_FACT_ROWS_SQL
    + "), s1 AS (SELECT CAST(NULL AS BIGINT) AS batch_id, * FROM s0), "
    + _violations_sql("s1")
    + ", s AS (SELECT * FROM s0), m AS ("
    + _MERGE_SQL
    + ")\nSELECT * FROM m WHERE NOT EXISTS (SELECT 1 FROM v)"
    + "\nUNION ALL SELECT * FROM review_facts WHERE EXISTS (SELECT 1 FROM v)"
)

APPLY_REVIEW_BATCHES_SQL = (
    "WITH "
    + _violations_sql("review_updates")
    + f""", acc AS (
  SELECT * FROM review_updates WHERE batch_id NOT IN (SELECT DISTINCT batch_id FROM v)
), folded AS (
  SELECT review_id,
    arg_max(struct_pack(review_text, rating, review_date, sentiment_label, sentiment_score, themes), batch_id) AS l,
    arg_min(struct_pack(bank_id, source), batch_id) AS fst
  FROM acc GROUP BY review_id
), s AS (
  SELECT review_id, fst.bank_id AS bank_id, l.review_text AS review_text, l.rating AS rating,
    l.review_date AS review_date, l.sentiment_label AS sentiment_label,
    {SCORE4_SQL.format(c='l.sentiment_score')} AS sentiment_score, fst.source AS source, l.themes AS themes
  FROM folded
), m AS ("""
    + _MERGE_SQL
    + ")\nSELECT * FROM m"
)

DELETE_BANKS_CASCADE_SQL = """
SELECT review_id, bank_id FROM review_facts
WHERE bank_id NOT IN (SELECT bank_id FROM banks WHERE bank_name IN ('Kestrel'))
"""

PCT2_SQL = "CAST(({a} * 20000 + {b}) // ({b} * 2) AS DOUBLE) / 100"
AVG2_SQL = "CAST(({s} * 200 + {n}) // ({n} * 2) AS DOUBLE) / 100"

REVIEW_SHARE_BY_BANK_SQL = f"""
WITH c AS (SELECT bank_id, count(*) AS n FROM review_facts GROUP BY bank_id),
t AS (SELECT count(*) AS total FROM review_facts)
SELECT b.bank_name, coalesce(c.n, 0) AS review_count,
       {PCT2_SQL.format(a='coalesce(c.n, 0)', b='t.total')} AS percentage
FROM banks b LEFT JOIN c ON b.bank_id = c.bank_id, t
"""

RATING_SUMMARY_BY_BANK_SQL = f"""
WITH s AS (SELECT bank_id, sum(rating) AS s, count(*) AS n, min(rating) AS lo, max(rating) AS hi
           FROM review_facts GROUP BY bank_id)
SELECT b.bank_name, CASE WHEN s.n > 0 THEN {AVG2_SQL.format(s='s.s', n='s.n')} END AS avg_rating,
       coalesce(s.n, 0) AS total_reviews, s.lo AS min_rating, s.hi AS max_rating
FROM banks b LEFT JOIN s ON b.bank_id = s.bank_id
"""

RATING_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT b.bank_name, f.rating, count(*) AS n FROM review_facts f JOIN banks b ON f.bank_id = b.bank_id
           GROUP BY b.bank_name, f.rating)
SELECT bank_name, rating, n AS count,
       {PCT2_SQL.format(a='n', b='sum(n) OVER (PARTITION BY bank_name)')} AS percentage
FROM c
"""

SENTIMENT_DISTRIBUTION_SQL = f"""
WITH c AS (
  SELECT b.bank_name, f.sentiment_label, count(*) AS n,
         sum(CAST(f.sentiment_score * 10000 AS BIGINT)) AS s, count(f.sentiment_score) AS ns
  FROM review_facts f JOIN banks b ON f.bank_id = b.bank_id
  WHERE f.sentiment_label IS NOT NULL GROUP BY b.bank_name, f.sentiment_label)
SELECT bank_name, sentiment_label, n AS count,
       {PCT2_SQL.format(a='n', b='sum(n) OVER (PARTITION BY bank_name)')} AS percentage,
       CASE WHEN ns > 0 THEN CAST((2 * s + 10 * ns) // (20 * ns) AS DOUBLE) / 1000 END AS avg_score
FROM c
"""

THEME_COUNTS_BY_BANK_SQL = """
SELECT b.bank_name, t.theme, count(*) AS count
FROM (SELECT bank_id, unnest(themes) AS theme FROM review_facts) t JOIN banks b ON t.bank_id = b.bank_id
GROUP BY b.bank_name, t.theme
"""

COMPLETENESS_COUNTS_SQL = """
SELECT 'total_reviews' AS metric, count(*) AS count FROM review_facts
UNION ALL SELECT 'with_sentiment', count(*) FROM review_facts WHERE sentiment_label IS NOT NULL
UNION ALL SELECT 'with_themes', count(*) FROM review_facts WHERE themes IS NOT NULL AND len(themes) > 0
UNION ALL SELECT 'with_date', count(*) FROM review_facts WHERE review_date IS NOT NULL
"""

RECENT_REVIEWS_SQL = f"""
SELECT b.bank_name, count(*) AS recent_reviews, {AVG2_SQL.format(s='sum(f.rating)', n='count(*)')} AS avg_rating
FROM review_facts f JOIN banks b ON f.bank_id = b.bank_id
WHERE f.review_date >= DATE '2026-06-30' - INTERVAL 30 DAY
GROUP BY b.bank_name
"""

TOP_NEGATIVE_REVIEWS_SQL = """
SELECT f.review_id, b.bank_name, f.rating, f.review_text, f.sentiment_label, f.review_date
FROM review_facts f JOIN banks b ON f.bank_id = b.bank_id
WHERE f.rating <= 2
ORDER BY b.bank_name, f.rating, f.review_date DESC NULLS FIRST, f.review_id
LIMIT 10
"""

TOP_POSITIVE_REVIEWS_SQL = """
SELECT f.review_id, b.bank_name, f.rating, f.review_text, f.sentiment_label, f.review_date
FROM review_facts f JOIN banks b ON f.bank_id = b.bank_id
WHERE f.rating = 5
ORDER BY b.bank_name, f.review_date DESC NULLS FIRST, f.review_id
LIMIT 10
"""

OVERALL_STATISTICS_SQL = f"""
SELECT (SELECT count(DISTINCT bank_id) FROM banks) AS total_banks,
       count(f.review_id) AS total_reviews,
       CASE WHEN count(f.review_id) > 0 THEN {AVG2_SQL.format(s='sum(f.rating)', n='count(f.review_id)')} END AS overall_avg_rating,
       count(DISTINCT f.review_date) AS unique_dates,
       min(f.review_date) AS earliest_review, max(f.review_date) AS latest_review
FROM banks b LEFT JOIN review_facts f ON f.bank_id = b.bank_id
"""

MONTHLY_RATING_TREND_SQL = f"""
SELECT b.bank_name, CAST(date_trunc('month', f.review_date) AS DATE) AS month, count(*) AS n_reviews,
       {AVG2_SQL.format(s='sum(f.rating)', n='count(*)')} AS avg_rating
FROM review_facts f JOIN banks b ON f.bank_id = b.bank_id
WHERE f.review_date IS NOT NULL
GROUP BY b.bank_name, CAST(date_trunc('month', f.review_date) AS DATE)
"""

EMERGING_COMPLAINTS_SQL = """
WITH f AS (
  SELECT b.bank_name, f.themes, f.review_date >= DATE '2026-06-01' AS is_now,
    coalesce(f.rating <= 2, false) OR coalesce(f.sentiment_label = 'NEGATIVE', false) AS complaint
  FROM review_facts f JOIN banks b USING (bank_id)
  WHERE f.review_date BETWEEN DATE '2026-05-02' AND DATE '2026-06-30'),
t AS (SELECT bank_name, count_if(is_now) AS a, count_if(NOT is_now) AS b FROM f GROUP BY bank_name),
c AS (
  SELECT bank_name, theme, count_if(is_now) AS n_now, count_if(NOT is_now) AS n_before
  FROM (SELECT bank_name, is_now, unnest(list_distinct(themes)) AS theme FROM f WHERE complaint) GROUP BY ALL)
SELECT bank_name, theme, n_now, n_before, pct_now, pct_before, pct_now - pct_before AS change
FROM (SELECT *, 100.0 * n_now / nullif(a, 0) AS pct_now, 100.0 * n_before / nullif(b, 0) AS pct_before FROM c JOIN t USING (bank_name))
"""

PREVIEW_LOAD_SQL = f"""
WITH seeded AS ({SEED_BANKS_SQL}),
p AS ({TO_FACT_ROWS_SQL.replace("JOIN banks b", "LEFT JOIN seeded b")}),
c AS (SELECT p.review_id, p.bank_id, f.bank_id AS stored_bank_id, list_filter([
  {", ".join(f"CASE WHEN p.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in wh.MERGED_COLUMNS)}
  ], lambda x: x IS NOT NULL) AS changed FROM p LEFT JOIN review_facts f USING (review_id))
SELECT review_id, bank_id, stored_bank_id,
  CASE WHEN bank_id IS NULL THEN 'skipped' WHEN stored_bank_id IS NULL THEN 'insert'
    WHEN bank_id <> stored_bank_id THEN 'other_bank' WHEN len(changed) = 0 THEN 'unchanged' ELSE 'update' END AS outcome,
  CASE WHEN bank_id IS NOT NULL AND stored_bank_id IS NOT NULL THEN changed END AS changed
FROM c
"""

# The statements on reviews read the facts' texts, numbered, under the name of their own table.
BACKFILL_ANALYSIS_SQL = f"""
WITH facts AS MATERIALIZED (SELECT *, row_number() OVER () AS row FROM review_facts),
themed_reviews AS (SELECT row AS review_id, review_text AS review FROM facts),
scored AS ({LEXICON_SENTIMENT_SQL}),
tagged AS ({TAG_THEMES_SQL})
SELECT f.review_id, bank_id, review_text, rating, review_date, coalesce(f.sentiment_label, s.sentiment_label) AS sentiment_label,
  CASE WHEN f.sentiment_label IS NULL THEN {SCORE4_SQL.format(c='s.sentiment_score')} ELSE f.sentiment_score END AS sentiment_score,
  source, coalesce(f.themes, t.themes) AS themes, created_at
FROM facts f JOIN scored s ON s.review_id = f.row JOIN tagged t ON t.review_id = f.row
"""
