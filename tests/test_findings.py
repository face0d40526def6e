"""Causes and changes behind ratings, against direct solutions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import tempfile
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators import calibration, effects, learned, names, topics, trends
from revlens.operators.keywords import term_frequencies
from revlens.plans import findings
from revlens.plans.keywords import tfidf_keywords
from revlens.streaming import jobs as streams

BANKS = "bank_id int, bank_name string"


@pytest.mark.parametrize("tables", ["root_mid", "root_odd"])
def test_themes_hold_terms_of_the_same_reviews(spark, request, tables):
    root = request.getfixturevalue(tables)
    rows = findings.discover_themes(spark, root).collect()
    figures = lambda rows: {(r.bank, r.term, r.df, round(r.score, 9)) for r in rows}
    assert figures(rows) == figures(tfidf_keywords(spark, root).collect())
    held = {}
    for r in term_frequencies(spark.read.parquet(f"{root}/themed_reviews.parquet"), ["bank"]).collect():
        held.setdefault((r.bank, r.term), set()).add(r.review_id)
    for bank in {r.bank for r in rows}:
        own = [r for r in rows if r.bank == bank]
        themes = {r.theme for r in own}
        assert len(themes) <= 7 and len(themes) >= min(3, len(own))
        for theme in themes:
            assert theme == min((r for r in own if r.theme == theme), key=lambda r: (-r.score, r.term)).term
        within, across = [], []
        for a, b in itertools.combinations(own, 2):
            one, two = held[bank, a.term], held[bank, b.term]
            (within if a.theme == b.theme else across).append(len(one & two) / len(one | two))
        assert not within or not across or np.mean(within) >= np.mean(across)


def test_grouped_terms_recover_planted_groups_and_never_turn_them_inside_out():
    planted = np.repeat(np.arange(5), 6)
    similar = np.where(planted[:, None] == planted, 0.6, 0.1)
    found = topics.grouped_terms(similar)
    assert len({(int(p), int(g)) for p, g in zip(planted, found, strict=True)}) == 5 == len(set(found))
    made = np.random.default_rng(1)
    for n in (1, 2, 3, 4, 8, 30):
        noise = made.random((n, n))
        groups = topics.grouped_terms((noise + noise.T) / 2)
        assert min(3, n) <= len(set(groups)) <= 7 and topics._contrast((noise + noise.T) / 2, groups) >= 0


def plain_periods(days: list[list[int]], penalty: float) -> list[int]:
    """The best division by trying all of them."""
    every = np.concatenate(days)
    per_period = penalty * every.var() * np.log(len(every))
    found = []
    for n in range(len(days)):
        for cuts in itertools.combinations(range(1, len(days)), n):
            bounds = [0, *cuts, len(days)]
            parts = [np.concatenate(days[a:b]) for a, b in itertools.pairwise(bounds)]
            found.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + per_period * len(parts), 7), n, cuts))
    return [0, *min(found)[2]]


def test_periods_equal_the_best_of_all_divisions():
    made = random.Random(3)
    for _ in range(60):
        days = [[made.choice([1, 2, 4, 5]) for _ in range(made.randint(1, 4))] for _ in range(made.randint(1, 8))]
        sums = [np.array([sum((r - 3) ** p for r in d) for d in days], float) for p in (0, 1, 2)]
        penalty = made.choice([0, 0.2, 1, 3])
        assert trends.best_periods(*sums, penalty) == plain_periods(days, penalty)


def test_planted_shifts_are_found_and_steady_banks_have_none(spark):
    made, rows, start = random.Random(5), [], dt.date(2024, 1, 1)
    for day in range(300):
        for _ in range(3):
            level = (4, 5, 5) if day < 100 else (1, 2, 2) if day < 200 else (3, 4, 4)
            rows += [(1, start + dt.timedelta(day), made.choice(level)), (2, start + dt.timedelta(day), made.choice((1, 3, 5)))]
    rows += [(3, start, 5), (1, None, 1), (9, start, 1)]
    facts = spark.createDataFrame(rows, "bank_id int, review_date date, rating int")
    banks = spark.createDataFrame([(1, "moving"), (2, "steady"), (3, "one"), (4, "none")], BANKS)
    found = trends.rating_shifts(facts, banks).orderBy("bank_name", "period_no").collect()
    assert [(r.bank_name, r.from_date and (r.from_date - start).days) for r in found] == [
        ("moving", 0), ("moving", 100), ("moving", 200), ("one", 0), ("steady", 0),
    ]
    assert found[0].change is None and found[1].change == pytest.approx(found[1].avg_rating - found[0].avg_rating)
    assert sum(r.n_reviews for r in found) == 1801
    assert trends.rating_shifts(facts.limit(0), banks).count() == 0


def test_theme_effects_equal_a_direct_solution(spark):
    made, rows = random.Random(7), []
    for _ in range(400):
        carried = [t for t in "abc" if made.random() < 0.4]
        rating = 3 + ("a" in carried) - ("b" in carried) + made.choice([-1, 0, 1])
        rows.append((1, rating, carried + (["twin"] if "c" in carried else []) + made.choice([[], [None], carried])))
    rows += [(2, 5, ["x"]), (2, 1, []), (3, 4, []), (1, 1, None), (9, 1, ["a"])]
    facts = spark.createDataFrame(rows, "bank_id int, rating int, themes array<string>")
    banks = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], BANKS)
    found = {(r.bank_name, r.theme): r for r in effects.theme_effects(facts, banks).collect()}
    assert set(found) == {("one", t) for t in ("a", "b", "c", "twin")} | {("two", "x")}
    own = [(r, set(t) - {None}) for b, r, t in rows if b == 1 and t is not None]
    inputs = np.array([[1, *(t in carried for t in "abc")] for _, carried in own], float)
    stars = np.array([r for r, _ in own], float)
    solved, left, *_ = np.linalg.lstsq(inputs, stars, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(inputs.T @ inputs)) * left[0] / (len(own) - 4))
    for i, theme in enumerate("ab", 1):
        row = found["one", theme]
        assert (row.effect, row.std_error) == pytest.approx((solved[i], errors[i]))
        assert row.n_reviews == inputs[:, i].sum()
    # Themes that always occur together cannot be told apart; two reviews leave no spare rows.
    assert found["one", "c"].effect is found["one", "twin"].effect is found["one", "c"].std_error is None
    assert found["two", "x"].effect == pytest.approx(4) and found["two", "x"].std_error is None


def test_ranges_of_means_match_plain_redrawing(spark):
    made = random.Random(9)
    stars = {"a": [made.randint(1, 5) for _ in range(60)], "b": [made.choice([3, 4, 5]) for _ in range(80)], "same": [4] * 30}
    rows = [(bank, r) for bank, all_ in stars.items() for r in all_]
    stage = spark.createDataFrame(rows, "bank string, rating int")
    found = effects.rank_confidence(stage).collect()
    plain = np.random.default_rng(1)
    means = {bank: plain.choice(all_, size=(20_000, len(all_))).mean(axis=1) for bank, all_ in stars.items()}
    top, bottom = (f(list(means.values()), axis=0) for f in (np.max, np.min))
    for r in found:
        drawn, allowed = means[r.bank], 0.2 * np.std(stars[r.bank]) / len(stars[r.bank]) ** 0.5
        assert (r.low, r.high) == pytest.approx(np.percentile(drawn, [2.5, 97.5]), abs=allowed + 1e-12)
        assert (r.p_best, r.p_worst) == pytest.approx(((drawn == top).mean(), (drawn == bottom).mean()), abs=0.03)
    assert sorted(found) == sorted(effects.rank_confidence(stage.repartition(3)).collect())
    (alone,) = effects.rank_confidence(stage.where("bank = 'a'")).collect()
    assert alone.p_best == alone.p_worst == 1


def test_sentiment_is_labelled_though_no_review_teaches_it(spark):
    rows = [(i, f"word{i} here", 3) for i in range(20)] + [(20, " ", 3)]
    stage = spark.createDataFrame(rows, "review_id long, review string, rating int")
    for reviews, expected in ((stage, 21), (stage.limit(0), 0), (stage.withColumn("rating", F.lit(5)), 21)):
        models = learned.fit_sentiment_models(reviews, tempfile.mkdtemp(prefix="revlens-models-"))
        found = learned.learned_sentiment(reviews, models)
        assert found.where("sentiment_score between 0.5 and 1").count() == expected


def plain_steps(points: list[tuple[float, float]]) -> dict[float, float]:
    """The rising function closest to the outcomes, by its minimax formula."""
    scores = sorted({s for s, _ in points})
    mean = lambda low, high: np.mean([y for s, y in points if low <= s <= high])
    return {s: max(min(mean(a, b) for b in scores if b >= s) for a in scores if a <= s) for s in scores}


def test_calibration_is_the_closest_rising_function(spark):
    made, rows = random.Random(11), []
    for i in range(300):
        score, label = made.randint(50, 90) / 100, made.choice(["POSITIVE", "NEGATIVE"])
        right = made.random() < score
        rows.append((i, label, score, 5 if right == (label == "POSITIVE") else 1))
    rows += [(900, "POSITIVE", 0.1, 3), (901, "POSITIVE", 0.999, 3), (902, "NEUTRAL", 0.9, 5), (903, "NEGATIVE", None, 1), (904, "NEGATIVE", float("nan"), 1)]
    stage = spark.createDataFrame(rows, "review_id long, sentiment_label string, sentiment_score double, rating int")
    found = calibration.calibrated_scores(stage, calibration.fit_calibration(spark, stage)).collect()
    assert {r.review_id for r in found} == {*range(300), 900, 901}
    for label in ("POSITIVE", "NEGATIVE"):
        steps = plain_steps([(s, float((r == 5) == (label == "POSITIVE"))) for _, kind, s, r in rows if kind == label and r != 3 and s == s and s])
        for r in found:
            if r.sentiment_label == label:
                known = max((s for s in steps if s <= r.sentiment_score), default=min(steps))
                assert r.calibrated == pytest.approx(steps[known])
    untaught = stage.where("rating = 3")
    assert calibration.calibrated_scores(untaught, calibration.fit_calibration(spark, untaught)).where("calibrated is null").count() == 2


def test_misspelt_names_are_matched_without_comparing_all(spark):
    made = random.Random(13)
    known = ["Kestrel", "Juniper Bank", "Ox", "A", "Larch", "Lark", "Été Banque"]
    spelt = {"kestrel ", "Unknown", "", " ", "Larc", "x"}
    for name in known:
        for _ in range(25):
            text = list(name)
            for _ in range(made.randint(1, 3)):
                at = made.randint(0, len(text))
                text[at : at + made.randint(0, 1)] = made.choice([[], ["z"], ["a"], [" "]])
            spelt.add("".join(text))
    spelt -= set(known)
    raw = spark.createDataFrame([(n,) for n in [*spelt, *spelt, None, "Kestrel"]], "bank string")
    banks = spark.createDataFrame(list(enumerate(known)), BANKS)

    def edits(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    fold = lambda n: " ".join(n.lower().split())
    found = {r.bank: r for r in names.match_bank_names(raw, banks).collect()}
    assert set(found) == spelt
    for name in spelt:
        distances = {k: edits(fold(name), fold(k)) for k in known}
        nearest = [k for k in known if distances[k] == min(distances.values())]
        expected = (None, None) if distances[nearest[0]] > 2 else (nearest[0] if len(nearest) == 1 else None, distances[nearest[0]])
        assert (found[name].suggested_bank, found[name].distance) == expected, name
        assert found[name].n_reviews == 2


@pytest.mark.parametrize("files", [3, 0])
def test_streams_read_a_table_of_several_files(spark, root_small, files):
    root = tempfile.mkdtemp(prefix="revlens-landed-")
    payloads = spark.read.schema(schemas.STORE_PAYLOADS).parquet(f"{root_small}/store_payloads.parquet")
    landed = payloads.repartition(files) if files else payloads.limit(0)
    landed.write.parquet(f"{root}/store_payloads.parquet")
    spark.read.parquet(f"{root_small}/apps.parquet").write.parquet(f"{root}/apps.parquet")
    for job in (streams.stream_ingest_payloads, streams.stream_latest_reviews, streams.stream_rating_counts, partial(streams.review_bursts, min_reviews=1)):
        found = job(spark, root)
        if files:
            # Means of a stream differ in the last digit with the order of the records.
            same = [F.round(c, 6).alias(c) if t == "double" else c for c, t in found.dtypes]
            whole = job(spark, root_small).select(same)
            assert whole.count() > 0 and found.select(same).exceptAll(whole).count() == 0 == whole.exceptAll(found.select(same)).count()
        else:
            assert found.count() == 0


def test_late_records_are_kept_and_counted(spark, root_small):
    out = tempfile.mkdtemp(prefix="revlens-bursts-")
    first = streams.review_bursts(spark, root_small, out_dir=out)
    payloads = spark.read.schema(schemas.STORE_PAYLOADS).parquet(f"{root_small}/store_payloads.parquet")
    late = payloads.where("fetched_at - at > interval 7 days").count()
    kept = streams.read_batches(spark, f"{out}/late_records")
    counted = spark.read.parquet(f"{out}/reports/late_per_app/*").agg(F.sum("late_records")).first()[0]
    assert late == kept.count() == counted > 0
    again = streams.review_bursts(spark, root_small, out_dir=out)
    assert streams.read_batches(spark, f"{out}/late_records").count() == late
    assert first.exceptAll(again).count() == 0 == again.exceptAll(first).count()
