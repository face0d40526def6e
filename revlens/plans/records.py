"""Jobs that account for landed store records: their history and their way into the cleaned stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import history, ingest
from revlens.plans._common import run_dir, table, write_report


def review_versions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every store review, when it was valid and how its stars changed."""
    out = run_dir(spark, "review_versions", out_dir)
    return write_report(spark, history.review_versions(table(spark, root, "store_payloads")), f"{out}/review_versions")


def trace_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whether each landed record became a cleaned review, and if not, which step removed it.

    Writes the removed records with their fate, and a report of records per app and fate.
    """
    out = run_dir(spark, "trace_records", out_dir)
    payloads, apps = table(spark, root, "store_payloads"), table(spark, root, "apps")
    feed = write_report(spark, ingest.collect_reviews(payloads, apps), f"{out}/raw_feed")
    fates = write_report(spark, history.cleaning_fates(feed), f"{out}/cleaning_fates")
    traced = write_report(spark, history.trace_records(payloads, apps, fates), f"{out}/traced")
    removed = traced.where("fate <> 'kept'").select("ingest_seq", "fate", "kept_seq")
    payloads.join(removed, "ingest_seq").write.parquet(f"{out}/removed_records")
    write_report(spark, traced.groupBy("app_id", "fate").agg(F.count("*").alias("records")), f"{out}/reports/fates_per_app")
    return traced.drop("app_id")


# ---------------------------------------------------------------- reference SQL

REVIEW_VERSIONS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER k AS n, lag(app_id) OVER k AS p_app, lag(content) OVER k AS p_content,
    lag(score) OVER k AS p_score, lag("at") OVER k AS p_at
  FROM store_payloads WINDOW k AS (PARTITION BY review_key ORDER BY ingest_seq)),
v AS (
  SELECT *, CAST(sum(CASE WHEN n = 1 OR app_id IS DISTINCT FROM p_app OR content IS DISTINCT FROM p_content
    OR score IS DISTINCT FROM p_score OR "at" IS DISTINCT FROM p_at THEN 1 ELSE 0 END)
    OVER (PARTITION BY review_key ORDER BY ingest_seq) AS INTEGER) AS version_no FROM r),
g AS (
  SELECT review_key, version_no, any_value(app_id) AS app_id, any_value(content) AS content,
    any_value(score) AS score, any_value("at") AS "at", arg_min(fetched_at, ingest_seq) AS valid_from, count(*) AS n_records
  FROM v GROUP BY review_key, version_no)
SELECT *, lead(valid_from) OVER k AS valid_to, score - lag(score) OVER k AS score_change
FROM g WINDOW k AS (PARTITION BY review_key ORDER BY version_no)
"""
