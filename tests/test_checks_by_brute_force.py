"""Queries without reference SQL, checked against a brute-force version, an error bound,
or an exact round trip; plus checks of the physical plans."""

from __future__ import annotations

import math
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens import config, schemas
from revlens.operators import cleaning, keywords
from revlens.plans import cleaning as cleaning_jobs
from revlens.plans import incremental, reports
from revlens.plans import keywords as keyword_jobs
from revlens.plans import warehouse as warehouse_jobs

_WORD = re.compile(r"\w[\w']*")


def _dunning(c12, c1, c2, n):
    def ll(k, m, x):
        return math.log(max(x, 1e-10)) * k + math.log(max(1 - x, 1e-10)) * (m - k)

    if n <= c1 or n <= c2:
        return 0.0
    p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / (n - c1)
    return -2 * (ll(c12, c1, p) + ll(c2 - c12, n - c1, p) - ll(c12, c1, p1) - ll(c2 - c12, n - c1, p2))


def _standard(counts):
    return {w: (w[:-1] if w.endswith("s") and not w.endswith("ss") and w[:-1] in counts else w) for w in counts}


def brute_force_word_frequencies(texts, stop, k=100, threshold=30.0):
    uni, pairs = Counter(), Counter()
    for text in texts:
        ws = [w[:-2] if w.endswith("'s") else w for w in _WORD.findall((text or "").lower())]
        ws = [w for w in ws if w and not w.isdigit()]
        uni.update(w for w in ws if w not in stop)
        pairs.update(f"{a} {b}" for a, b in zip(ws, ws[1:]) if a not in stop and b not in stop)
    n_words = sum(uni.values())
    ustd, pstd = _standard(uni), _standard(pairs)
    counts, pcounts = Counter(), Counter()
    for w, c in uni.items():
        counts[ustd[w]] += c
    for p, c in pairs.items():
        pcounts[pstd[p]] += c
    result = dict(counts)
    for p, c12 in pcounts.items():
        a, b = p.split(" ")
        w1, w2 = ustd[a], ustd[b]
        if _dunning(c12, counts[w1], counts[w2], n_words) > threshold:
            result[w1] -= c12
            result[w2] -= c12
            result[p] = c12
    kept = sorted(((t, c) for t, c in result.items() if c > 0), key=lambda x: (-x[1], x[0]))[:k]
    top = kept[0][1] if kept else 1
    return [(t, c, c / top) for t, c in kept]


def test_word_frequencies_match_brute_force_on_built_rows(spark):
    # Made-up review texts with repeats, plurals, possessives, digits and stop words.
    texts = ["Fast transfer, fast transfers!", "the app's transfer is fast", "bank bank 2024 transfers",
             "Fast transfer again", None, "", "customer support customer support customer support"]
    df = spark.createDataFrame([(t,) for t in texts], "review string")
    got = [(r.term, r["count"], r.weight) for r in keywords.word_frequencies(df, threshold=1.0).collect()]
    want = brute_force_word_frequencies(texts, set(config.WORDCLOUD_STOP_WORDS), threshold=1.0)
    assert [(t, c) for t, c, _ in sorted(got)] == [(t, c) for t, c, _ in sorted(want)]
    assert [w for _, _, w in sorted(got)] == pytest.approx([w for _, _, w in sorted(want)])


def test_word_frequencies_match_brute_force_on_stage(spark, root_small):
    stage = spark.read.schema(schemas.THEMED_STAGE).parquet(f"{root_small}/themed_reviews.parquet")
    texts = [r.review for r in stage.select("review").collect()]
    got = {r.term: (r["count"], r.weight) for r in keyword_jobs.word_frequencies(spark, root_small).collect()}
    want = brute_force_word_frequencies(texts, set(config.WORDCLOUD_STOP_WORDS))
    assert len(got) == len(want)
    last = want[-1][1]
    for term, count, weight in want:
        if count > last:  # terms tied at the cut may differ only by order
            assert got[term][0] == count and math.isclose(got[term][1], weight)


def test_approx_duplicate_share_within_bound(spark, root_mid):
    got = {r.bank: r for r in keyword_jobs.approx_duplicate_share(spark, root_mid).collect()}
    raw = spark.read.schema(schemas.RAW_REVIEWS).parquet(f"{root_mid}/raw_reviews.parquet")
    exact = raw.groupBy("bank").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("review").alias("d")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r.bank]
        assert g.n_rows == r.n
        assert abs(g.approx_distinct - r.d) <= 0.05 * max(r.d, 1)


def test_approx_term_frequencies_error_bound(spark, root_mid):
    got = {r.term: r.approx_count for r in keyword_jobs.approx_term_frequencies(spark, root_mid).collect()}
    stage = spark.read.schema(schemas.THEMED_STAGE).parquet(f"{root_mid}/themed_reviews.parquet")
    stop = set(config.WORDCLOUD_STOP_WORDS)
    counts = Counter()
    for r in stage.select("review").collect():
        norm = re.sub(r"[^a-z0-9]+", " ", (r.review or "").lower()).strip()
        counts.update(t for t in norm.split(" ") if len(t) >= 2 and t not in stop)
    total = sum(counts.values())
    for term, c in counts.items():
        if c > total / 100:
            assert term in got
    for term, c in got.items():
        assert abs(c - counts[term]) <= total / 1000


def test_incremental_clean_matches_full_and_keeps_ids_dense(spark, root_small):
    full = cleaning_jobs.clean_reviews(spark, root_small)
    once = incremental.incremental_clean(spark, root_small)
    assert once.exceptAll(full).count() == 0 and full.exceptAll(once).count() == 0
    raw = spark.read.schema(schemas.RAW_REVIEWS).parquet(f"{root_small}/raw_reviews.parquet")
    cut = raw.approxQuantile("ingest_seq", [0.5], 0)[0]
    state = tempfile.mkdtemp(prefix="revlens-incremental-")
    first = incremental.clean_increment(spark, raw.where(F.col("ingest_seq") <= cut), state)
    n_first = first.count()
    both = incremental.clean_increment(spark, raw, state)
    ids = sorted(r.review_id for r in both.select("review_id").collect())
    assert ids == list(range(1, len(ids) + 1)) and len(ids) > n_first
    again = incremental.clean_increment(spark, raw, state)
    assert again.count() == len(ids)


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up texts with quotes, commas, newlines, edge spaces, sentinels and Ethiopic script.
    texts = ['say "hi", ok', "line1\nline2", "  padded  ", "N/A", "None", "null", "", None, "ሰላም ዓለም", "\ttab"]
    rows = [(i, t, 3, "2024-01-01", "B", "s", None, None, "['A']", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.THEMED_STAGE)
    from revlens.sources.files import read_stage_csv, write_stage_csv

    path = tempfile.mkdtemp(prefix="revlens-csv-") + "/stage"
    write_stage_csv(df, path)
    back = {r.review_id: r.review for r in read_stage_csv(spark, path, schemas.THEMED_STAGE).collect()}
    assert back == dict(enumerate(texts))


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.insight_report, reports.compare_banks, keyword_jobs.tfidf_keywords, warehouse_jobs.review_share_by_bank],
)
def test_no_python_in_plans(spark, root_small, job):
    plan = _physical(job(spark, root_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_per_app_is_limited_before_the_shuffle(spark, root_small):
    plan = _physical(cleaning_jobs.newest_per_app(spark, root_small))
    assert "WindowGroupLimit" in plan


def test_dedup_is_an_aggregation(spark, root_small):
    raw = spark.read.schema(schemas.RAW_REVIEWS).parquet(f"{root_small}/raw_reviews.parquet")
    plan = _physical(cleaning.dedup_reviews(raw))
    assert "Aggregate" in plan and "Window" not in plan


def test_write_by_bank_splits_a_dominant_bank(spark):
    import os

    from revlens.sources.files import read_by_bank, write_by_bank

    # Made-up feed where one bank holds most rows, plus a null bank.
    rows = [(i, f"text {i}", 4.0, "2024-01-01", "Big" if i % 10 else ("Small" if i % 20 else None), "s") for i in range(4000)]
    df = spark.createDataFrame(rows, schemas.RAW_REVIEWS)
    path = tempfile.mkdtemp(prefix="revlens-bybank-") + "/out"
    write_by_bank(df, path, parts_hint=8)
    folders = [f for f in os.listdir(path) if f.startswith("bank_key=")]
    assert len(folders) == 3
    big = [f for f in folders if f.startswith("bank_key=Big")][0]
    files = [f for f in os.listdir(os.path.join(path, big)) if f.endswith(".parquet")]
    assert len(files) > 1
    back = read_by_bank(spark, path, schemas.RAW_REVIEWS)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_word_frequencies_read_each_review_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    reviews = spark.createDataFrame([(f"fast transfer {i} apps",) for i in range(20)], "review string")
    keywords.word_frequencies(reviews.select(counted("review").alias("review")), threshold=1.0).collect()
    assert read.value == 20
