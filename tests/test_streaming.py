"""Streaming jobs survive a stop between batches and a replayed batch without loss or repeats."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators import ingest
from revlens.sources.deltas import read_batches
from revlens.streaming.landed import (
    ingest_payloads_stream,
    latest_reviews_stream,
    rating_counts_stream,
    read_landed,
)
from tests.compare import assert_same_rows, spark_rows


def _land(spark, payloads, folder, lo, hi, name):
    part = payloads.where((F.col("ingest_seq") >= lo) & (F.col("ingest_seq") < hi))
    part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _stage_files(spark, root_small):
    payloads = spark.read.schema(schemas.STORE_PAYLOADS).parquet(f"{root_small}/store_payloads.parquet")
    bounds = payloads.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    lo, hi = bounds[0], bounds[1] + 1
    cut1, cut2 = lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3
    return payloads, [(lo, cut1), (cut1, cut2), (cut2, hi)]


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _stream(spark, landing):
    return read_landed(spark, landing, max_files_per_trigger=1, recursive=True, file_glob="*.parquet")


def test_ingest_resumes_and_replays_exactly_once(spark, root_small):
    payloads, ranges = _stage_files(spark, root_small)
    apps = spark.read.schema(schemas.APPS).parquet(f"{root_small}/apps.parquet")
    work = tempfile.mkdtemp(prefix="revlens-stream-")
    landing, out, cp = f"{work}/landing", f"{work}/out", f"{work}/checkpoint"
    for i, (lo, hi) in enumerate(ranges[:2]):
        _land(spark, payloads, landing, lo, hi, f"part{i}")
    ingest_payloads_stream(_stream(spark, landing), apps, out, cp)
    _drop_last_commit(cp)
    _land(spark, payloads, landing, *ranges[2], "part2")
    feed = ingest_payloads_stream(_stream(spark, landing), apps, out, cp)
    got = read_batches(spark, feed).select(*schemas.RAW_REVIEWS.fieldNames())
    want = ingest.map_payloads(payloads, apps)
    cols = got.columns
    assert_same_rows(spark_rows(got, cols), spark_rows(want, cols), key_len=1)


def test_latest_reviews_and_counts_match_batch(spark, root_small):
    payloads, ranges = _stage_files(spark, root_small)
    work = tempfile.mkdtemp(prefix="revlens-stream-")
    landing = f"{work}/landing"
    _land(spark, payloads, landing, *ranges[0], "part0")
    latest = latest_reviews_stream(_stream(spark, landing), f"{work}/latest", f"{work}/cp_latest")
    counts = rating_counts_stream(_stream(spark, landing), f"{work}/counts", f"{work}/cp_counts")
    for i in (1, 2):
        _land(spark, payloads, landing, *ranges[i], f"part{i}")
    _drop_last_commit(f"{work}/cp_latest")
    latest = latest_reviews_stream(_stream(spark, landing), f"{work}/latest", f"{work}/cp_latest")
    counts = rating_counts_stream(_stream(spark, landing), f"{work}/counts", f"{work}/cp_counts")

    want_latest = payloads.groupBy("review_key").agg(
        F.max(F.struct("ingest_seq", "app_id", "content", "score", "at", "fetched_at")).alias("l"),
        F.count(F.lit(1)).alias("times_seen"),
        F.min("fetched_at").alias("first_fetched_at"),
    ).select("review_key", "l.app_id", "l.content", "l.score", "l.at", "l.fetched_at", "l.ingest_seq", "times_seen", "first_fetched_at")
    got_latest = latest.read()
    cols = want_latest.columns
    assert_same_rows(spark_rows(got_latest, cols), spark_rows(want_latest, cols), key_len=1)

    want_counts = payloads.where(F.col("at").isNotNull()).groupBy("app_id", F.to_date("at").alias("review_day")).agg(
        F.count(F.lit(1)).alias("n_records"), F.count("score").alias("n_scored"), F.avg("score").alias("mean_score")
    )
    cols = want_counts.columns
    assert_same_rows(spark_rows(counts.read(), cols), spark_rows(want_counts, cols), key_len=2)


def test_keyed_delta_table_compaction(spark):
    from revlens.sources.deltas import KeyedDeltaTable

    schema = "k string, v long"
    table = KeyedDeltaTable(spark, tempfile.mkdtemp(prefix="revlens-deltas-"), ["k"], spark.createDataFrame([], schema).schema)
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    table.write_batch(spark.createDataFrame([("a", 2)], schema), 1)
    table.compact(1)
    table.write_batch(spark.createDataFrame([("b", 3), ("c", 3)], schema), 2)
    table.write_batch(spark.createDataFrame([("b", 3), ("c", 3)], schema), 2)  # a replayed batch
    got = sorted((r.k, r.v) for r in table.read().collect())
    assert got == [("a", 2), ("b", 3), ("c", 3)]
    assert sorted((r.k, r.v) for r in table.read_until(1).collect()) == [("a", 2), ("b", 1)]
