"""Mixing, resampling and auditing sources, against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import curriculum, resampling, source_divergence

TEXT = "doc_id long, text string, lang string, source string, rank string, size string"
#: Texts made up for the test: null, empty, blank, mixed scripts, digits, very long.
ODD = [None, "", " \n\t", "Ab ab AB a1b é É Σας", "日本 語 日本", "x" * 5000, "12 34 12", "a\x00b\x7fc\x85d\xa0e"]


def made_texts(seed: int, n: int) -> list[str | None]:
    made = random.Random(seed)
    return ODD + [" ".join(made.choices("abcdefghij", k=made.randint(1, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    made = random.Random(1)
    rows = []
    for i, text in enumerate(made_texts(2, 150)):
        source = made.choice(["hot", "hot", "b", "é", "", None])
        rows.append((i, text, made.choice(["en", "en", "fr", None]), source, "r", "s"))
    rows += [(1000, None, "xx", "only", "r", "s"), (1001, "once here", "yy", "a", "r", "s"), rows[20]]
    return spark.createDataFrame(rows, TEXT).repartition(4)


def plain_audit(rows, min_documents: int, top: int) -> set[tuple]:
    times, having, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for row in rows:
        lang, source = row.lang or "", row.source or ""
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in row.text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        sources[lang].add(source)
        times[lang, source].update(terms)
        having[lang].update(set(terms))
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in having[lang].items() if n >= min_documents]
        whole = sum((times[lang, s] for s in names), Counter())

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        by_source, q = {s: shares(times[lang, s]) for s in names}, shares(whole)
        for s, p in by_source.items():
            pairs = [(o, sum((p[t] - r[t]) ** 2 // r[t] for t in kept)) for o, r in by_source.items() if o != s]
            marks = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in kept if times[lang, s][t] and p[t] > q[t]]
            for part, items, last in (("pair", pairs, len(pairs)), ("term", marks, top)):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                out |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(items[:last], 1)}
    return out


@pytest.mark.parametrize("digest_bits", [64, 3, 1])
def test_audit_equals_a_plain_count_even_if_terms_share_digests(docs, digest_bits):
    found = source_divergence.audit_sources(docs, min_documents=3, top=4, digest_bits=digest_bits).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_audit(docs.collect(), 3, 4)


def test_audit_in_small_blocks_and_of_no_documents(docs, monkeypatch):
    monkeypatch.setattr(source_divergence, "_TOGETHER", 20)
    found = source_divergence.audit_sources(docs, min_documents=2, top=100)
    assert {tuple(r) for r in found.collect()} == plain_audit(docs.collect(), 2, 100)
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0
    assert source_divergence.audit_sources(docs, min_documents=10**6).where("value > 0 or part = 'term'").count() == 0


def test_checksums_of_joined_texts():
    made = random.Random(4)
    texts = [made.randbytes(made.choice([0, 1, 7, 300, 70_000])) for _ in range(60)]
    crcs = np.array([zlib.crc32(t) for t in texts], np.uint64)
    joined = resampling.joined_crc(crcs, crcs[::-1].copy(), np.array([len(t) for t in texts[::-1]]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(texts, texts[::-1], strict=True)]


def plain_features(text: str | None, max_words: int) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("max_words", [1, 3])
def test_resampling_equals_a_plain_version(spark, docs, max_words):
    target = spark.createDataFrame([(1, "a b a c"), (2, None), (3, "é d a b")], "item_id long, text string")
    found = resampling.resample_documents(docs, target, percent=30, buckets=50, max_words=max_words).collect()

    bucket = lambda feature: zlib.crc32(feature.encode()) % 50
    rows = docs.collect()
    corpus = Counter(bucket(f) for r in rows for f in plain_features(r.text, max_words))
    wanted = Counter(bucket(f) for r in target.collect() for f in plain_features(r.text, max_words))
    s_all, t_all = sum(corpus.values()) + 50, sum(wanted.values()) + 50
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    expected = []
    for r in rows:
        features = plain_features(r.text, max_words)
        h = int(hashlib.sha256(f"2024:{r.doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in features)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append([r.doc_id, len(features), weight, score, None, len(plain_features(r.text, 1))])
    taking_part = sorted((e for e in expected if e[5] >= 20), key=lambda e: (-e[3], e[0]))
    for i, e in enumerate(taking_part[: len(taking_part) * 30 // 100], 1):
        e[4] = i
    key = lambda r: (r[0], r[4] or 0)
    assert sorted((tuple(r) for r in found), key=key) == sorted((tuple(e[:5]) for e in expected), key=key)


def test_resampling_scans_blocks_alike_and_takes_empty_tables(spark, docs, monkeypatch):
    texts = [(t or "").encode() for t in made_texts(5, 40)]
    whole = resampling.scan_features(texts, 2)
    alone = [resampling.scan_features([t], 2) for t in texts]
    for i, one in enumerate(alone):
        assert sorted(one.crc.tolist()) == sorted(whole.crc[whole.text == i].tolist())
    none = spark.createDataFrame([], "item_id long, text string")
    assert resampling.resample_documents(docs.limit(0), none).count() == 0
    assert resampling.resample_documents(docs, none, percent=100).where("rank is not null").count() > 50


def mixing_rows(spark):
    made = random.Random(6)
    rows = [(i, made.choice(["hot", "hot", "hot", "b", "c", None]), made.randint(0, 90), "x") for i in range(900)]
    rows += [(1000, "one", 70, "x"), (1001, "none", 0, "x"), (1002, "none", None, "x"), (1003, "b", 20_000, "x"), rows[5]]
    return spark.createDataFrame(rows, "doc_id long, source string, size long, target string").repartition(5)


def schedules(spark, weights: dict) -> object:
    rows = [(s, [(0.0, float(a)), (0.5, float(b)), (1.0, float(c))]) for s, (a, b, c) in weights.items()]
    return spark.createDataFrame(rows, "source string, schedule array<struct<at double, weight double>>")


WEIGHTS = {"hot": (0, 2, 4), "b": (4, 2, 0), "c": (1, 1, 1), None: (0, 0, 6), "one": (5, 5, 5), "none": (1, 1, 1)}


def test_mix_takes_what_the_weights_ask_for(spark):
    rows = mixing_rows(spark)
    found = curriculum.mix_sources(rows, schedules(spark, WEIGHTS), share=1.5, max_repeats=2).collect()
    assert len(found) == rows.count()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken == sum(v.words for v in r.visits) <= 2 * r.size
    # The plain way to deal out the words: fill up sources one after the other.
    weight = {s: (a + 2 * b + c) / 4 for s, (a, b, c) in WEIGHTS.items()}
    left, open_, expected = 1.5 * sum(sizes.values()), set(sizes), {}
    while full := {s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) >= 2 * sizes[s]}:
        expected |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    expected |= {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 0.5 + 1e-6 for s in target)
    assert all(r.source_size == sizes[r.source] for r in found)


def test_sources_follow_their_schedules(spark):
    rows = mixing_rows(spark).where("doc_id < 1000")
    mixed = curriculum.mix_sources(rows, schedules(spark, WEIGHTS), share=1.0)
    visits = curriculum.in_training_order(mixed).select("source", "position", "words").collect()
    assert [v.position for v in visits] == sorted(v.position for v in visits)
    for source, until, part in [("hot", 0.5, 0.25), ("b", 0.5, 0.75), ("c", 0.3, 0.3), (None, 0.5, 0), (None, 0.75, 0.25)]:
        words = [(v.position, v.words) for v in visits if v.source == source]
        early = sum(n for at, n in words if at < until) / sum(n for _, n in words)
        assert early == pytest.approx(part, abs=0.03), source


def test_mix_is_repeatable_and_takes_odd_tables(spark):
    rows, plan = mixing_rows(spark), schedules(spark, WEIGHTS)
    first = curriculum.mix_sources(rows, plan).drop("visits").collect()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    again = curriculum.mix_sources(rows.repartition(2), plan).drop("visits").collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert Counter(first) == Counter(again)
    assert curriculum.mix_sources(rows.limit(0), plan).count() == 0
    unknown = curriculum.mix_sources(rows, plan.where("source = 'b'"), share=0.1)
    assert unknown.where("source is distinct from 'b' and (taken > 0 or target > 0)").count() == 0
    empty = curriculum.mix_sources(rows.withColumn("size", F.lit(None).cast("long")), plan)
    assert empty.where("taken = 0 and target = 0").count() == rows.count()
