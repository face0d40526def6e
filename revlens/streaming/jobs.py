"""Streaming jobs over a table root: the landed `store_payloads` records read as a stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schemas
from revlens.plans._common import run_dir, table
from revlens.sources.deltas import read_batches
from revlens.sources.workspace import attempt_id
from revlens.streaming.landed import (
    bursts,
    ingest_payloads_stream,
    latest_reviews_stream,
    rating_counts_stream,
    read_landed,
    review_bursts_stream,
)


def _landed(spark: SparkSession, root: str) -> DataFrame:
    # A stream reads a folder, or all that a pattern matches: this one is the table itself,
    # whether it is a single file or a folder of them.
    return read_landed(spark, f"{root.rstrip('/')}/store_payloads.parque[t]")


def stream_ingest_payloads(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream landed records into the raw feed; returns the raw feed after the stream."""
    out = run_dir(spark, "stream_ingest_payloads", out_dir)
    feed = ingest_payloads_stream(_landed(spark, root), table(spark, root, "apps"), out, f"{out}/checkpoint")
    rows = read_batches(spark, feed)
    return spark.createDataFrame([], schemas.RAW_REVIEWS) if rows is None else rows.select(*schemas.RAW_REVIEWS.fieldNames())


def stream_latest_reviews(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream landed records into the current-review table; returns it after the stream."""
    out = run_dir(spark, "stream_latest_reviews", out_dir)
    current = latest_reviews_stream(_landed(spark, root), f"{out}/latest_reviews", f"{out}/checkpoint")
    return current.read()


def stream_rating_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream landed records into per-app, per-day counts; returns them after the stream."""
    out = run_dir(spark, "stream_rating_counts", out_dir)
    counts = rating_counts_stream(_landed(spark, root), f"{out}/rating_counts", f"{out}/checkpoint")
    return counts.read()


def review_bursts(
    spark: SparkSession,
    root: str,
    gap: dt.timedelta = dt.timedelta(hours=6),
    min_reviews: int = 3,
    lateness: dt.timedelta = dt.timedelta(days=7),
    out_dir: str | None = None,
) -> DataFrame:
    """Bursts of reviews per app, found from the stream of landed records.

    Late records, which belong to no burst, are kept in `<out>/late_records` and counted per
    app in `<out>/reports/late_per_app`.
    """
    out = run_dir(spark, "review_bursts", out_dir)
    stretches, late = review_bursts_stream(_landed(spark, root), out, gap, lateness)
    records = read_batches(spark, late)
    if records is not None:
        counts = records.groupBy("app_id").agg(F.count("*").alias("late_records"))
        counts.write.parquet(f"{out}/reports/late_per_app/{attempt_id()}")
    return bursts(stretches.read(), gap, min_reviews)


# ---------------------------------------------------------------- reference SQL
# DuckDB-dialect statements of the results after the whole stream.

STREAM_INGEST_PAYLOADS_SQL = """
SELECT p.ingest_seq, p.content AS review, CAST(p.score AS DOUBLE) AS rating,
       strftime(CAST(p."at" AS DATE), '%Y-%m-%d') AS date, a.bank, 'Google Play Store' AS source
FROM store_payloads p JOIN apps a ON p.app_id = a.app_id
"""

STREAM_LATEST_REVIEWS_SQL = """
SELECT review_key, l.app_id AS app_id, l.content AS content, l.score AS score, l."at" AS "at",
       l.fetched_at AS fetched_at, l.ingest_seq AS ingest_seq, n AS times_seen, f AS first_fetched_at
FROM (
  SELECT review_key, arg_max(struct_pack(app_id, content, score, "at", fetched_at, ingest_seq), ingest_seq) AS l,
         count(*) AS n, min(fetched_at) AS f
  FROM store_payloads GROUP BY review_key
)
"""

STREAM_RATING_COUNTS_SQL = """
SELECT app_id, CAST("at" AS DATE) AS review_day, count(*) AS n_records, count(score) AS n_scored,
       avg(score) AS mean_score
FROM store_payloads WHERE "at" IS NOT NULL GROUP BY app_id, CAST("at" AS DATE)
"""

REVIEW_BURSTS_SQL = """
WITH timely AS (
  SELECT *, coalesce("at" - lag("at") OVER w > INTERVAL 6 HOUR, true) AS starts
  FROM store_payloads WHERE "at" IS NOT NULL AND fetched_at - "at" <= INTERVAL 7 DAY
  WINDOW w AS (PARTITION BY app_id ORDER BY "at")
), sessions AS (
  SELECT *, sum(starts::int) OVER (PARTITION BY app_id ORDER BY "at" RANGE UNBOUNDED PRECEDING) AS session FROM timely
)
SELECT app_id, min("at") AS started_at, max("at") AS ended_at, count(DISTINCT review_key) AS n_reviews,
       count(DISTINCT review_key) FILTER (score <= 2) AS n_low
FROM sessions GROUP BY app_id, session HAVING count(DISTINCT review_key) >= 3
"""
