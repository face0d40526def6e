"""Warehouse jobs: reruns apply nothing twice; a load that breaks a rule publishes nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revlens import schemas
from revlens.errors import ConstraintViolationError
from revlens.operators import warehouse as wh
from revlens.plans import build
from revlens.plans import warehouse as jobs
from revlens.sources.snapshots import VersionedTable
from tests.compare import assert_same_rows, spark_rows


def test_batches_rerun_is_idempotent(spark, root_small):
    out = tempfile.mkdtemp(prefix="revlens-batches-")
    first = jobs.apply_review_batches(spark, root_small, out_dir=out)
    cols = first.columns
    rows_first = spark_rows(first, cols)
    again = jobs.apply_review_batches(spark, root_small, out_dir=out)
    assert_same_rows(spark_rows(again, cols), rows_first, key_len=1)
    assert VersionedTable(spark, f"{out}/warehouse/review_facts").current_version() == 1


def test_rejected_load_publishes_nothing(spark, root_small):
    # A stage copy with one made-up row that breaks the rating rule.
    stage = spark.read.schema(schemas.THEMED_STAGE).parquet(f"{root_small}/themed_reviews.parquet")
    bank = spark.read.schema(schemas.BANKS).parquet(f"{root_small}/banks.parquet").first().bank_name
    bad = spark.createDataFrame([(10**12, "made-up text", 9, "2024-01-01", bank, "s", None, None, "[]", 0)], schemas.THEMED_STAGE)
    work = tempfile.mkdtemp(prefix="revlens-load-")
    root = os.path.join(work, "tables")
    for name in ("banks", "apps", "review_facts"):
        spark.read.parquet(f"{root_small}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    stage.unionByName(bad).write.parquet(f"{root}/themed_reviews.parquet")
    out = os.path.join(work, "run")
    got = jobs.load_warehouse(spark, root, out_dir=out)
    facts = spark.read.schema(schemas.REVIEW_FACTS).parquet(f"{root}/review_facts.parquet")
    assert got.exceptAll(facts).count() == 0 and facts.exceptAll(got).count() == 0
    assert VersionedTable(spark, f"{out}/warehouse/review_facts").current_version() is None
    attempts = os.listdir(f"{out}/attempts")
    assert len(attempts) == 1
    violations = spark.read.parquet(f"{out}/attempts/{attempts[0]}/violations")
    assert violations.where(F.col("rule") == "rating_range").count() == 1
    with pytest.raises(ConstraintViolationError):
        jobs.load_warehouse(spark, root, out_dir=os.path.join(work, "strict"), fail_on_violation=True)


def test_stage_rows_split_between_load_and_unmatched(spark, root_small):
    stage = spark.read.schema(schemas.THEMED_STAGE).parquet(f"{root_small}/themed_reviews.parquet")
    banks = spark.read.schema(schemas.BANKS).parquet(f"{root_small}/banks.parquet")
    loaded = wh.to_fact_rows(stage, banks).select("review_id")
    unmatched = wh.unmatched_reviews(stage, banks).select("review_id")
    assert loaded.count() + unmatched.count() == stage.count()
    assert loaded.join(unmatched, "review_id").count() == 0


@pytest.mark.parametrize("tables", ["root_small", "root_odd"])
def test_new_ids_cover_every_old_one(spark, request, tables):
    root = request.getfixturevalue(tables)
    out = tempfile.mkdtemp(prefix="revlens-rekey-")
    rekeyed = jobs.rekey_warehouse(spark, root, out_dir=out)
    names = {r.bank_id: r.bank_name for r in spark.read.parquet(f"{root}/banks.parquet").collect()}
    copies = {}
    for r in spark.read.parquet(f"{root}/review_facts.parquet").collect():
        if r.bank_id in names:
            copies.setdefault((names[r.bank_id], r.review_text), []).append(r)
    rows = rekeyed.collect()
    assert len(rows) == len(copies) == len({r.review_id for r in rows})
    oldest = dt.datetime.min
    for row in rows:
        found = copies[names[row.bank_id], row.review_text]
        assert row.old_ids == sorted({r.review_id for r in found})
        newest = max((r.created_at or oldest, r.review_id) for r in found)
        stored = [r for r in found if (r.created_at or oldest, r.review_id) == newest]
        assert any(row[2:-1] == r[2:] and row.bank_id == r.bank_id for r in stored)
    again = jobs.rekey_warehouse(spark, root, out_dir=out)
    assert again.drop("old_ids").exceptAll(rekeyed.drop("old_ids")).isEmpty() and again.count() == len(rows)
    assert again.where("old_ids <> array(review_id)").isEmpty()


def test_new_ids_are_those_of_a_build(spark, root_small):
    """A warehouse that was built has the same ids after it is rekeyed."""
    out = tempfile.mkdtemp(prefix="revlens-rekey-")
    built = build.build_warehouse(spark, root_small, out_dir=out)
    banks = spark.read.parquet(VersionedTable(spark, f"{out}/warehouse/review_facts").current()[2])
    assert built.exceptAll(wh.rekey_facts(built, banks).drop("old_ids")).isEmpty()


def test_a_second_backfill_changes_nothing(spark, root_odd):
    out = tempfile.mkdtemp(prefix="revlens-backfill-")
    first = jobs.backfill_analysis(spark, root_odd, out_dir=out)
    assert first.where("sentiment_label IS NULL OR themes IS NULL").isEmpty()
    again = jobs.backfill_analysis(spark, root_odd, out_dir=out)
    assert first.exceptAll(again).isEmpty() and first.count() == again.count()
