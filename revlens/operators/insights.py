"""Insights per bank: top themes, cohort findings, examples and rule-based recommendations.

All of them work for any number of banks at once. Ranked lists use `row_number` with a
literal limit, which Spark applies inside each task before the shuffle; findings are a
handful of rows per bank, and recommendation rules are one array expression evaluated on
each bank's row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.numeric import percent
from revlens.functions.text import count_occurrences, explode_values
from revlens.functions.themes import parse_theme_list, taxonomy_position
from revlens.operators.enrichment import cohort_flags, polarity_cohorts

TAXONOMY_ORDER: tuple[str, ...] = tuple(config.THEME_TAXONOMY)


def _count() -> F.Column:
    return F.count(F.lit(1))


def _themes(themes_col: str, parsed: bool) -> F.Column:
    return F.col(themes_col) if parsed else parse_theme_list(F.col(themes_col))


def filter_reviews(df: DataFrame, sentiment: str | None = None, rating=None) -> DataFrame:
    """Rows whose label equals `sentiment` exactly and whose rating equals a value or lies
    in an inclusive (lo, hi) range; an absent parameter does not filter."""
    out = df
    if sentiment is not None:
        out = out.where(F.col("sentiment_label") == F.lit(sentiment))
    if rating is not None:
        if isinstance(rating, (tuple, list)):
            lo, hi = rating
            out = out.where(F.col("rating").between(lo, hi))
        else:
            out = out.where(F.col("rating") == F.lit(rating))
    return out


def top_themes(
    df: DataFrame,
    by: str = "bank",
    k: int = 5,
    themes_col: str = "themes",
    parsed: bool = False,
    taxonomy_order: Sequence[str] = TAXONOMY_ORDER,
) -> DataFrame:
    """The k most frequent themes per group: rows whose list contains the theme, and their
    percent of the group's rows; ties by taxonomy position, then theme."""
    totals = df.groupBy(by).agg(_count().alias("_rows"))
    counts = (
        df.select(by, explode_values(F.array_distinct(_themes(themes_col, parsed))).alias("theme"))
        .where(F.col("theme").isNotNull())
        .groupBy(by, "theme")
        .agg(_count().cast("long").alias("count"))
    )
    w = Window.partitionBy(by).orderBy(
        F.col("count").desc(), taxonomy_position(F.col("theme"), taxonomy_order), F.col("theme").asc()
    )
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(int(k)))
    return ranked.join(totals, by).select(
        by, "rank", "theme", "count", percent("count", "_rows").alias("percentage")
    )


def example_reviews(
    df: DataFrame, by: str = "bank", n: int = 2, use_sentiment: bool = True, chars: int | None = None
) -> DataFrame:
    """Per group and cohort, the n most extreme reviews: highest-rated of the positive
    cohort, lowest-rated of the negative, ties by review_id; with `chars`, the text is cut
    to that many characters."""
    pos, neg = cohort_flags(df, use_sentiment)
    cohorts = F.array_compact(F.array(F.when(pos, F.lit("positive")), F.when(neg, F.lit("negative"))))
    rows = df.select(by, "review_id", "review", "rating", F.explode(cohorts).alias("cohort"))
    key = F.when(F.col("cohort") == "positive", -F.col("rating")).otherwise(F.col("rating"))
    w = Window.partitionBy(by, "cohort").orderBy(key.asc(), F.col("review_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(int(n)))
    text = F.col("review") if chars is None else F.substring(F.col("review"), 1, int(chars))
    return ranked.select(by, "cohort", "rank", "review_id", text.alias("review"), "rating")


def sample_reviews(
    df: DataFrame, n: int = 10, seed: int | None = 42, chars: int | None = None, where: F.Column | None = None
) -> DataFrame:
    """A repeatable sample: the n smallest review_ids, or with a seed the n rows with the
    smallest md5('<seed>:<review_id>'); text optionally cut to `chars` characters, rows
    optionally limited by a `where` condition (for example, tagged reviews only).

    The hash makes the sample independent of partitioning and reproducible anywhere.
    """
    if where is not None:
        df = df.where(where)
    if seed is None:
        picked = df.orderBy(F.col("review_id").asc()).limit(int(n))
    else:
        h = F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col("review_id").cast("string")))
        picked = df.orderBy(h.asc(), F.col("review_id").asc()).limit(int(n))
    text = F.col("review") if chars is None else F.substring(F.col("review"), 1, int(chars))
    return picked.select("review_id", "bank", "rating", text.alias("review"))


def _cohort_findings(
    df: DataFrame,
    cohort: str,
    terms: Sequence[str],
    by: str,
    use_sentiment: bool,
    n_themes: int,
    n_terms: int,
    limit: int,
    themes_col: str,
    parsed: bool,
) -> DataFrame:
    pos, neg = cohort_flags(df, use_sentiment)
    rows = df.where(pos if cohort == "positive" else neg)
    theme_counts = (
        rows.select(by, explode_values(_themes(themes_col, parsed)).alias("finding"))
        .where(F.col("finding").isNotNull())
        .groupBy(by, "finding")
        .agg(_count().cast("long").alias("count"))
    )
    tw = Window.partitionBy(by).orderBy(
        F.col("count").desc(), taxonomy_position(F.col("finding"), TAXONOMY_ORDER), F.col("finding").asc()
    )
    themes = (
        theme_counts.withColumn("_r", F.row_number().over(tw))
        .where(F.col("_r") <= F.lit(n_themes))
        .select(by, F.lit("theme").alias("kind"), F.lit(0).alias("_kind_pos"), "finding", "count", "_r")
    )
    lowered = F.col("_lowered")
    sums = rows.select(by, F.lower(F.col("review")).alias("_lowered")).groupBy(by).agg(
        *[F.coalesce(F.sum(count_occurrences(lowered, t)), F.lit(0)).cast("long").alias(f"_t{i}") for i, t in enumerate(terms)]
    )
    term_rows = sums.select(
        by,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(t).alias("finding"), F.col(f"_t{i}").alias("count"), F.lit(i).alias("_pos"))
                    for i, t in enumerate(terms)
                ]
            )
        ),
    ).where(F.col("count") > 0)
    mw = Window.partitionBy(by).orderBy(F.col("count").desc(), F.col("_pos").asc())
    term_top = (
        term_rows.withColumn("_r", F.row_number().over(mw))
        .where(F.col("_r") <= F.lit(n_terms))
        .select(by, F.lit("term").alias("kind"), F.lit(1).alias("_kind_pos"), "finding", "count", "_r")
    )
    both = themes.unionByName(term_top)
    fw = Window.partitionBy(by).orderBy(F.col("_kind_pos").asc(), F.col("_r").asc())
    ranked = both.withColumn("rank", F.row_number().over(fw).cast("int")).where(F.col("rank") <= F.lit(limit))
    return ranked.select(by, "rank", "finding", "kind", "count")


def satisfaction_drivers(
    df: DataFrame,
    by: str = "bank",
    use_sentiment: bool = True,
    terms: Sequence[str] = config.POSITIVE_TERMS,
    n_themes: int = 3,
    n_terms: int = 3,
    limit: int = 5,
    themes_col: str = "themes",
    parsed: bool = False,
) -> DataFrame:
    """What the positive cohort mentions most: up to three themes (by element count,
    then taxonomy position), then up to three positive terms with hits (by count, then
    list position); the first five findings per group."""
    return _cohort_findings(df, "positive", terms, by, use_sentiment, n_themes, n_terms, limit, themes_col, parsed)


def pain_points(
    df: DataFrame,
    by: str = "bank",
    use_sentiment: bool = True,
    terms: Sequence[str] = config.NEGATIVE_TERMS,
    n_themes: int = 3,
    n_terms: int = 3,
    limit: int = 5,
    themes_col: str = "themes",
    parsed: bool = False,
) -> DataFrame:
    """What the negative cohort mentions most, as satisfaction_drivers with negative terms."""
    return _cohort_findings(df, "negative", terms, by, use_sentiment, n_themes, n_terms, limit, themes_col, parsed)


def fired_rules(pains: F.Column, drivers: F.Column, mean: F.Column, preset: str = "script") -> F.Column:
    """The rules that fire for one group, in rule order, as array<struct<rule_no, priority,
    action>>; when none fires, the single fallback rule 0 ('keep_monitoring').

    Finding rules test exact membership of a finding in the group's pain-point or driver
    list; rating rules test the unrounded mean. Evaluated per group row, with no join.
    """
    used = set(config.PRESET_RULES[preset])
    lists = {"pain": F.coalesce(pains, F.array().cast("array<string>")),
             "driver": F.coalesce(drivers, F.array().cast("array<string>"))}

    def rule(no: int, prio: str | None, action: str) -> F.Column:
        return F.struct(
            F.lit(no).cast("int").alias("rule_no"),
            F.lit(prio).cast("string").alias("priority"),
            F.lit(action).alias("action"),
        )

    candidates = []
    for no, prio, action, source, findings in config.FINDING_RULES:
        if no in used:
            hit = F.arrays_overlap(lists[source], F.array(*[F.lit(f) for f in findings]))
            candidates.append((no, F.when(F.coalesce(hit, F.lit(False)), rule(no, prio, action))))
    for no, prio, action, lo, hi in config.RATING_RULES:
        if no in used:
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (mean >= F.lit(lo))
            if hi is not None:
                cond = cond & (mean < F.lit(hi))
            candidates.append((no, F.when(F.coalesce(cond, F.lit(False)), rule(no, prio, action))))
    fired = F.array_compact(F.array(*[c for _, c in sorted(candidates, key=lambda x: x[0])]))
    fallback = F.array(rule(0, None, config.FALLBACK_ACTION))
    return F.when(F.size(fired) > 0, fired).otherwise(fallback)


def _finding_lists(drivers: DataFrame, pains: DataFrame, by: str) -> tuple[DataFrame, DataFrame]:
    d_list = drivers.groupBy(by).agg(_ordered_list("rank", "finding").alias("drivers"))
    p_list = pains.groupBy(by).agg(_ordered_list("rank", "finding").alias("pain_points"))
    return d_list, p_list


def recommendations(
    df: DataFrame,
    by: str = "bank",
    preset: str = "script",
    drivers: DataFrame | None = None,
    pains: DataFrame | None = None,
) -> DataFrame:
    """Rule-based recommendations per group from pain points, drivers and mean rating:
    one row per group and fired rule (rule 0, 'keep_monitoring', when none fires)."""
    drivers = drivers if drivers is not None else satisfaction_drivers(df, by)
    pains = pains if pains is not None else pain_points(df, by)
    d_list, p_list = _finding_lists(drivers, pains, by)
    means = df.groupBy(by).agg(F.avg("rating").alias("_mean"))
    per_group = means.join(d_list, by, "left").join(p_list, by, "left")
    rules = fired_rules(F.col("pain_points"), F.col("drivers"), F.col("_mean"), preset)
    return per_group.select(by, F.inline(rules)).select(by, F.col("rule_no").cast("int"), "priority", "action")


def action_plan(df: DataFrame, by: str = "bank") -> DataFrame:
    """Recommendations with rationale, expected impact and the reviews that support them.

    A rule's evidence are reviews of its cohort that carry its theme or contain its term;
    for the rule on a low mean rating, the whole negative cohort. The example is the most
    extreme of them. All rules are counted in one pass over the reviews.
    """
    pos, neg = cohort_flags(df)
    rows = df.select(by, "review_id", "review", "rating", pos.alias("_driver"), neg.alias("_pain"),
                     parse_theme_list("themes").alias("_themes"), F.lower("review").alias("_text"))
    evidence = {5: (F.col("_pain"), F.col("rating"))}
    for no, _, _, source, findings in config.FINDING_RULES:
        mentions = [F.array_contains("_themes", f) if f in config.THEME_TAXONOMY else F.contains("_text", F.lit(f)) for f in findings]
        found = F.col(f"_{source}") & F.greatest(*[F.coalesce(m, F.lit(False)) for m in mentions])
        evidence[no] = found, F.col("rating") if source == "pain" else -F.col("rating")
    sums = [F.count("*").alias("_all")]
    for no, (found, order) in evidence.items():
        first = F.min(F.when(found, F.struct(order.alias("order"), "review_id", "review")))
        sums.append(F.struct(F.lit(no).alias("rule_no"), F.count_if(found).alias("n"), first.alias("first")).alias(f"_r{no}"))
    counted = rows.groupBy(by).agg(*sums).select(by, "_all", F.inline(F.array(*[f"_r{no}" for no in evidence])))
    notes = F.create_map(*[F.lit(x) for action, note in config.ACTION_NOTES.items() for x in (action, "\n".join(note))])
    note = F.split(notes[F.col("action")], "\n")
    return recommendations(df, by).join(counted, [by, "rule_no"], "left").select(
        by, "rule_no", "priority", "action", note[0].alias("rationale"), note[1].alias("impact"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_evidence"),
        F.coalesce(percent("n", "_all"), F.lit(0.0)).alias("pct_evidence"),
        F.col("first.review_id").alias("example_id"),
        F.col("first.review").alias("example_review"),
    )


def _ordered_list(rank_col: str, value_col: str) -> F.Column:
    return F.transform(
        F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), F.col(value_col).alias("v")))),
        lambda s: s["v"],
    )


def insight_report(df: DataFrame, by: str = "bank") -> DataFrame:
    """One report row per group: comparison metrics, drivers, pain points, the first
    example of each polarity, and the fired recommendations (or 'keep_monitoring').

    Every part is a few rows per group; they are folded into lists and left-joined to the
    comparison table, so a group with an empty cohort gets empty lists and null examples.
    """
    from revlens.operators.metrics import compare_banks

    base = compare_banks(df, by, ordered=False)
    d_list, p_list = _finding_lists(satisfaction_drivers(df, by), pain_points(df, by), by)
    examples = example_reviews(df, by, n=1)
    ex = examples.groupBy(by).agg(
        F.max(F.when(F.col("cohort") == "positive", F.col("review"))).alias("positive_example"),
        F.max(F.when(F.col("cohort") == "negative", F.col("review"))).alias("negative_example"),
    )
    empty = F.array().cast("array<string>")
    report = base.join(d_list, by, "left").join(p_list, by, "left").join(ex, by, "left")
    actions = F.transform(fired_rules(F.col("pain_points"), F.col("drivers"), F.col("avg_rating")), lambda r: r["action"])
    return report.select(
        by,
        "total_reviews",
        "avg_rating",
        "pct_high",
        "pct_low",
        "pct_positive",
        "pct_negative",
        F.coalesce(F.col("drivers"), empty).alias("drivers"),
        F.coalesce(F.col("pain_points"), empty).alias("pain_points"),
        "positive_example",
        "negative_example",
        actions.alias("recommendations"),
    )


__all__ = [
    "action_plan",
    "example_reviews",
    "filter_reviews",
    "insight_report",
    "pain_points",
    "polarity_cohorts",
    "recommendations",
    "sample_reviews",
    "satisfaction_drivers",
    "top_themes",
]
