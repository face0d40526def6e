"""Stops, reruns, late input and broken inputs: nothing may be lost, repeated or hidden."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from revlens import schemas
from revlens.functions.dates import parse_review_date
from revlens.functions.numeric import percent_round_half_up
from revlens.operators import enrichment, ingest, metrics
from revlens.operators.ids import assign_dense_ids
from revlens.plans import cleaning, warehouse
from revlens.plans import enrichment as enrichment_jobs
from revlens.plans.incremental import clean_increment
from revlens.sources.deltas import read_batches, write_batch_attempt
from revlens.sources.snapshots import VersionedTable
from revlens.sources.tables import load_richest_stage


def test_a_partial_attempt_does_not_hide_its_replay(spark, tmp_path):
    root = f"{tmp_path}/feed"
    assert read_batches(spark, root) is None
    spark.range(5).write.parquet(f"{root}/batch_id=0/attempt=0-stopped")  # no commit row: stopped half-way
    assert read_batches(spark, root) is None
    for _ in range(2):
        write_batch_attempt(spark.range(10), root, 0)
    assert read_batches(spark, root).count() == 10


def _tables(spark, root, stage_score=0.9):
    """A warehouse folder made up for the test: two banks, one fact each, one staged review."""
    when = dt.datetime(2024, 1, 1)
    frames = {
        "banks": ([(1, "A", "a", when), (2, "B", "b", when)], schemas.BANKS),
        "review_facts": (
            [(i, i, "text", 5, None, None, None, "s", None, when) for i in (1, 2)],
            schemas.REVIEW_FACTS,
        ),
        "apps": ([("c.app", "C", "c", 10)], schemas.TABLES["apps"]),
        "themed_reviews": (
            [(9, "new", 4, "2024-01-01", "A", "s", "POSITIVE", stage_score, "[]", 0)],
            schemas.THEMED_STAGE,
        ),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_deletes_add_up(spark, tmp_path):
    root, out = _tables(spark, tmp_path / "in"), f"{tmp_path}/out"
    assert warehouse.delete_banks_cascade(spark, root, ["A"], out).count() == 1
    assert warehouse.delete_banks_cascade(spark, root, ["B"], out).count() == 0
    assert VersionedTable(spark, f"{out}/warehouse/banks").read().count() == 0


@pytest.mark.parametrize("score, published", [(0.9, True), (12.5, False)])
def test_a_load_publishes_both_tables_or_none(spark, tmp_path, score, published):
    root, out = _tables(spark, tmp_path / "in", score), f"{tmp_path}/out"
    assert warehouse.load_warehouse(spark, root, out_dir=out).count() == 2 + published
    for table in ("banks", "review_facts"):
        assert (VersionedTable(spark, f"{out}/warehouse/{table}").read() is not None) == published


def test_late_batches_are_applied_once(spark, tmp_path):
    root, out = _tables(spark, tmp_path / "in"), f"{tmp_path}/out"
    updates = f"{root}/review_updates.parquet"
    schema = schemas.TABLES["review_updates"]

    def land(batch, review_id, text):
        row = {"batch_id": batch, "review_id": review_id, "bank_id": 1, "review_text": text, "rating": 3, "source": "s"}
        spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames())], schema).write.mode("append").parquet(updates)
        return {r.review_id: r.review_text for r in warehouse.apply_review_batches(spark, root, out_dir=out).collect()}

    assert land(5, 50, "first") == {1: "text", 2: "text", 50: "first"}
    assert land(3, 30, "late") == {1: "text", 2: "text", 50: "first", 30: "late"}
    assert land(7, 50, "newer")[50] == "newer"
    version = VersionedTable(spark, f"{out}/warehouse/review_facts").current_version()
    warehouse.apply_review_batches(spark, root, out_dir=out)
    assert VersionedTable(spark, f"{out}/warehouse/review_facts").current_version() == version


def test_late_rows_are_cleaned_once(spark, tmp_path):
    def feed(*rows):
        full = [(seq, text, 4.0, "2024-01-01", "A", "s") for seq, text in rows]
        return spark.createDataFrame(full, schemas.RAW_REVIEWS)

    clean_increment(spark, feed((10, "one"), (11, "two")), str(tmp_path), new=True)
    found = clean_increment(spark, feed((10, "one"), (11, "two"), (4, "late")), str(tmp_path)).collect()
    assert {r.review_id: r.review for r in found} == {1: "one", 2: "two", 3: "late"}


def test_unreadable_is_not_missing(spark, tmp_path):
    poorer = f"{tmp_path}/poorer"
    spark.createDataFrame([(1, "x")], "review_id long, review string").write.parquet(poorer)
    assert load_richest_stage(spark, [f"{tmp_path}/absent", poorer]).count() == 1
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception) as failure:
        load_richest_stage(spark, [f"{tmp_path}/broken", poorer])
    assert not (isinstance(failure.value, AnalysisException) and failure.value.getCondition() == "PATH_NOT_FOUND")


def test_dates_with_a_zone_keep_their_day(spark):
    texts = {
        "2024-03-05T10:30:00Z": "2024-03-05", "2024-03-05T23:30:00-05:00": "2024-03-05", "2024-03-05 01:30+0300": "2024-03-05",
        "2024-03-05T10:30:00.123+03": "2024-03-05", "2024-03-05T25:00:00Z": None, "2024-02-30T10:00Z": None, "2024-03-05Z": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_review_date("t").cast("string").alias("d"))
    assert {r.t: r.d for r in rows.collect()} == texts


def test_percentages_of_large_tables_are_exact(spark):
    rows = [(54_544_993, 99_999_989), (1, 0), (1, 8), (0, 5)]
    found = spark.createDataFrame(rows, "a long, b long").select(percent_round_half_up("a", "b")).collect()
    assert [r[0] for r in found] == [(2 * a * 10_000 + b) // (2 * b) / 100 if b else None for a, b in rows]


def test_a_bank_without_themes_fails_the_theme_target(spark):
    stage = [(i, "t", 5, "Unknown", bank, "s", None, None, themes, None) for i, (bank, themes) in enumerate([("A", "['x', 'y', 'z']"), ("B", None)])]
    stage = spark.createDataFrame(stage, schemas.THEMED_STAGE)
    raw = spark.createDataFrame([], schemas.RAW_REVIEWS)
    checks = metrics.kpi_checks(raw, stage, spark.range(1)).collect()
    found = next(r for r in checks if r[0] == "themes_per_bank_min")
    assert found["value"] == 0 and not found["passed"]


def test_large_limits_rank_within_parts_first(spark):
    payloads = spark.range(6000).select(
        F.lit("a").alias("app_id"), F.col("id").alias("ingest_seq"), F.lit(dt.datetime(2024, 1, 1)).alias("at")
    )
    apps = spark.createDataFrame([("a", "A", 2000)], "app_id string, bank string, target_count int")
    kept = ingest.newest_per_app(payloads, apps)
    assert sorted(r.ingest_seq for r in kept.collect()) == list(range(2000))


def test_dense_ids_over_many_ranges(spark):
    keys = spark.range(0, 30_000, 7).repartition(13)
    found = assign_dense_ids(keys, "id", "n").orderBy("id").collect()
    assert [r.n for r in found] == list(range(1, len(found) + 1))
    assert assign_dense_ids(keys.limit(0), "id", "n").count() == 0


def test_the_end_of_a_long_text_counts(spark):
    def make():
        return lambda texts: np.array([[t.count("bad"), t.count("good")] for t in texts], dtype=float)

    scorer = enrichment.BatchModelScorer(make, ("NEGATIVE", "POSITIVE"), chunk_chars=50)
    texts = ["bad " + "x" * 200, "bad " + "x" * 200 + " good good good", "good"]
    rows = spark.createDataFrame([(t,) for t in texts], "review string")
    found = enrichment.score_sentiment(rows, scorer).collect()
    assert [r.sentiment_label for r in found] == ["NEGATIVE", "POSITIVE", "POSITIVE"]


def test_outputs_can_be_written_again(spark, root_small, tmp_path):
    for job in (enrichment_jobs.csv_stage_roundtrip, cleaning.write_reviews_by_bank):
        assert job(spark, root_small, out_dir=str(tmp_path)).count() == job(spark, root_small, out_dir=str(tmp_path)).count()
