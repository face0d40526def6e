"""Jobs that follow records through all stages, and findings that rest on single reviews."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from revlens import config
from revlens.operators.enrichment import cohort_flags
from revlens.plans import build, cleaning, enrichment, records, reports


@pytest.mark.parametrize("tables", ["root_small", "root_odd"])
def test_every_record_has_one_fate(spark, request, tables):
    root = request.getfixturevalue(tables)
    traced = records.trace_records(spark, root)
    landed = spark.read.parquet(f"{root}/store_payloads.parquet")
    assert traced.count() == landed.count() == traced.select("ingest_seq").distinct().count()
    kept = traced.where("fate = 'kept'").join(landed, "ingest_seq")
    cleaned = cleaning.collect_and_clean(spark, root)
    both = kept.select("review_id", "content").join(cleaned, "review_id")
    assert kept.count() == cleaned.count() == both.count()
    assert both.where("replace(review, ' ', '') <> regexp_replace(content, '(?U)\\\\s', '')").count() == 0
    copies = traced.where("fate = 'duplicate'")
    assert copies.where("kept_seq IS NULL OR kept_seq >= ingest_seq").count() == 0
    assert traced.where("fate <> 'duplicate' AND kept_seq IS NOT NULL").count() == 0


def test_building_twice_changes_nothing(spark, root_small):
    out = tempfile.mkdtemp(prefix="revlens-build-")
    first = build.build_warehouse(spark, root_small, out_dir=out)
    again = build.build_warehouse(spark, root_small, load_ts=dt.datetime(2027, 1, 1), out_dir=out)
    assert first.count() > 0 and first.select("review_id").distinct().count() == first.count()
    assert first.select("bank_id", "review_text").distinct().count() == first.count()
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_actions_count_their_evidence(spark, root_small):
    plan = {(r.bank, r.rule_no): r for r in reports.action_plan(spark, root_small).collect()}
    advised = {(r.bank, r.rule_no) for r in reports.recommendations(spark, root_small).collect()}
    assert set(plan) == advised and all(r.rationale and r.impact for r in plan.values())
    pos, neg = cohort_flags(spark.read.parquet(f"{root_small}/themed_reviews.parquet"))
    stage = spark.read.parquet(f"{root_small}/themed_reviews.parquet").select("*", pos.alias("pos"), neg.alias("neg")).collect()
    rules = {no: (source, findings) for no, _, _, source, findings in config.FINDING_RULES}
    for (bank, no), row in plan.items():
        source, (term, theme) = rules.get(no, ("pain", ("", "")))
        found = [
            r for r in stage
            if no and r.bank == bank and (r.neg if source == "pain" else r.pos)
            and (term in r.review.lower() or f"'{theme}'" in (r.themes or "") and r.themes.endswith("]")
                 or f'"{theme}"' in (r.themes or "") or r.themes == theme)
        ]
        best = min(found, key=lambda r: (r.rating if source == "pain" else -r.rating, r.review_id), default=None)
        assert (row.n_evidence, row.example_id) == (len(found), best and best.review_id), (bank, no)


def test_learned_sentiment_agrees_with_the_stars(spark, root_mid):
    labelled = enrichment.learned_sentiment(spark, root_mid)
    stage = spark.read.parquet(f"{root_mid}/themed_reviews.parquet").select("review_id", "rating")
    both = labelled.join(stage, "review_id")
    right = both.agg(
        F.avg(F.when(F.col("rating") >= 4, (F.col("sentiment_label") == "POSITIVE").cast("int"))),
        F.avg(F.when(F.col("rating") <= 2, (F.col("sentiment_label") == "NEGATIVE").cast("int"))),
    ).first()
    assert labelled.count() == stage.count() and sum(right) / 2 >= 0.7, right
    assert labelled.where("sentiment_score NOT BETWEEN 0.5 AND 1").count() == 0
