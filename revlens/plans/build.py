"""One job from landed store records to warehouse facts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schemas
from revlens.errors import ConstraintViolationError
from revlens.operators import cleaning, enrichment
from revlens.operators import warehouse as wh
from revlens.operators.ids import stable_review_id
from revlens.plans._common import run_dir, table, write_report
from revlens.plans.cleaning import collect_and_clean
from revlens.sources.snapshots import VersionedTable
from revlens.sources.workspace import attempt_id


def build_warehouse(
    spark: SparkSession, root: str, load_ts: _dt.datetime = wh.DEFAULT_LOAD_TS, out_dir: str | None = None
) -> DataFrame:
    """Collect, clean, score and tag reviews, and merge them into the warehouse facts.

    A review's id is a hash of its bank and text, so it stays the same however records
    arrive, and a repeated run changes nothing. Each run writes its stages below
    `out_dir/attempts/`. The log entry of a fact snapshot names the bank table that goes
    with it, so one commit publishes both. Any broken warehouse rule, two reviews with the
    same hash included, raises ConstraintViolationError and publishes neither.
    """
    out = run_dir(spark, "build_warehouse", out_dir)
    run = f"{out}/attempts/{attempt_id()}"
    facts = VersionedTable(spark, f"{out}/warehouse/review_facts", new=out_dir is None)
    head = facts.current()

    cleaned = collect_and_clean(spark, root, out_dir=run)
    # Texts that differed only in their spaces are equal now.
    reviews = cleaning.dedup_reviews(cleaned, order="review_id").withColumn("review_id", stable_review_id("bank", "review"))
    scored = enrichment.lexicon_sentiment(reviews).drop("neg_hits", "pos_hits")
    scored = write_report(spark, scored, f"{run}/scored")
    themed = write_report(spark, enrichment.tag_themes(scored), f"{run}/themed")

    known = spark.read.schema(schemas.BANKS).parquet(head[2]) if head else table(spark, root, "banks")
    banks = write_report(spark, wh.seed_banks(known, table(spark, root, "apps"), load_ts), f"{run}/banks")
    rows = wh.resolve_bank_ids(themed, banks).select(
        "review_id",
        "bank_id",
        F.col("review").alias("review_text"),
        "rating",
        F.col("date").alias("review_date"),
        "sentiment_label",
        "sentiment_score",
        "source",
        "themes",
    )
    violations = write_report(spark, wh.constraint_violations(rows, banks, batch_col=None), f"{run}/violations")
    if not violations.isEmpty():
        raise ConstraintViolationError("the reviews break warehouse rules; nothing was published", violations)
    current = facts.read(schemas.REVIEW_FACTS) if head else spark.createDataFrame([], schemas.REVIEW_FACTS)
    facts.publish(wh.upsert_reviews(current, wh.prepare_updates(rows), load_ts), note=f"{run}/banks")
    return facts.read(schemas.REVIEW_FACTS)
