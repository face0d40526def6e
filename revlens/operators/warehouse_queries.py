"""The warehouse's reporting queries over `banks` and the review facts.

Each query aggregates the fact table first (map-side combined, one small row per bank
or per bank and key), then joins the small result to the dimension. The fact table is
never shuffled by bank, so a bank holding a large share of reviews costs no more than
any other. Rounded figures use exact integer or decimal arithmetic, half-up.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.numeric import percent, percent_round_half_up, ratio_round_half_up
from revlens.functions.text import explode_values


def _count() -> F.Column:
    return F.count(F.lit(1))


def review_share_by_bank(banks: DataFrame, facts: DataFrame) -> DataFrame:
    """Review count per bank and its percent of all facts (2 dp); empty banks show 0."""
    counts = facts.groupBy("bank_id").agg(_count().alias("_n"))
    total = facts.agg(_count()).scalar()
    out = banks.select("bank_id", "bank_name").join(counts, "bank_id", "left").select(
        "bank_name",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("review_count"),
    )
    return out.withColumn("percentage", percent_round_half_up("review_count", total, 2)).orderBy(
        F.col("review_count").desc(), F.col("bank_name").asc()
    )


def rating_summary_by_bank(banks: DataFrame, facts: DataFrame) -> DataFrame:
    """Mean (2 dp), count, min and max rating per bank; empty banks have null figures
    and sort first."""
    stats = facts.groupBy("bank_id").agg(
        F.sum("rating").alias("_sum"),
        _count().alias("_n"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    out = banks.select("bank_id", "bank_name").join(stats, "bank_id", "left").select(
        "bank_name",
        ratio_round_half_up("_sum", "_n", 2).alias("avg_rating"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("total_reviews"),
        F.col("min_rating").cast("int"),
        F.col("max_rating").cast("int"),
    )
    return out.orderBy(F.col("avg_rating").desc_nulls_first(), F.col("bank_name").asc())


def rating_distribution(banks: DataFrame, facts: DataFrame) -> DataFrame:
    """Count per bank and rating, and percent of the bank's facts (2 dp)."""
    counts = facts.groupBy("bank_id", "rating").agg(_count().alias("count"))
    named = counts.join(banks.select("bank_id", "bank_name"), "bank_id", "inner")
    bank_total = F.sum("count").over(Window.partitionBy("bank_name"))
    return named.select(
        "bank_name",
        F.col("rating").cast("int"),
        F.col("count").cast("long"),
        percent_round_half_up(F.col("count"), bank_total, 2).alias("percentage"),
    ).orderBy(F.col("bank_name").asc(), F.col("rating").desc())


def sentiment_distribution(banks: DataFrame, facts: DataFrame) -> DataFrame:
    """Per bank and label, over labelled facts: count, percent of the bank's labelled
    facts (2 dp) and mean score (3 dp)."""
    counts = (
        facts.where(F.col("sentiment_label").isNotNull())
        .groupBy("bank_id", "sentiment_label")
        .agg(
            _count().alias("count"),
            F.sum((F.col("sentiment_score") * 10000).cast("long")).alias("_units"),
            F.count("sentiment_score").alias("_scored"),
        )
    )
    named = counts.join(banks.select("bank_id", "bank_name"), "bank_id", "inner")
    bank_total = F.sum("count").over(Window.partitionBy("bank_name"))
    return named.select(
        "bank_name",
        "sentiment_label",
        F.col("count").cast("long"),
        percent_round_half_up(F.col("count"), bank_total, 2).alias("percentage"),
        ratio_round_half_up("_units", F.col("_scored") * F.lit(10000), 3).alias("avg_score"),
    ).orderBy("bank_name", "sentiment_label")


def theme_counts_by_bank(banks: DataFrame, facts: DataFrame) -> DataFrame:
    """How often each theme appears in the facts' theme arrays, per bank."""
    counts = (
        facts.select("bank_id", F.explode("themes").alias("theme"))
        .groupBy("bank_id", "theme")
        .agg(_count().alias("count"))
    )
    return (
        counts.join(banks.select("bank_id", "bank_name"), "bank_id", "inner")
        .select("bank_name", "theme", F.col("count").cast("long"))
        .orderBy(F.col("bank_name").asc(), F.col("count").desc(), F.col("theme").asc())
    )


def completeness_counts(facts: DataFrame) -> DataFrame:
    """Total facts and those with a label, non-empty themes and a date, in one scan."""
    agg = facts.agg(
        _count().alias("total_reviews"),
        F.count_if(F.col("sentiment_label").isNotNull()).alias("with_sentiment"),
        F.count_if(F.coalesce(F.size("themes") > 0, F.lit(False))).alias("with_themes"),
        F.count_if(F.col("review_date").isNotNull()).alias("with_date"),
    )
    metrics = ["total_reviews", "with_sentiment", "with_themes", "with_date"]
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("count")) for m in metrics])
    return agg.select(F.inline(rows))


def recent_reviews(
    banks: DataFrame,
    facts: DataFrame,
    as_of: _dt.date = _dt.date(2026, 6, 30),
    days: int = 30,
) -> DataFrame:
    """Count and mean rating (2 dp) per bank of facts dated on or after as_of - days.

    There is no upper bound, so later dates count too; null dates never do.
    """
    since = F.date_sub(F.lit(as_of).cast("date"), int(days))
    stats = (
        facts.where(F.col("review_date") >= since)
        .groupBy("bank_id")
        .agg(_count().alias("recent_reviews"), F.sum("rating").alias("_sum"))
    )
    return (
        stats.join(banks.select("bank_id", "bank_name"), "bank_id", "inner")
        .select(
            "bank_name",
            F.col("recent_reviews").cast("long"),
            ratio_round_half_up("_sum", "recent_reviews", 2).alias("avg_rating"),
        )
        .orderBy(F.col("recent_reviews").desc(), F.col("bank_name").asc())
    )


_LISTING_COLUMNS = ("review_id", "bank_name", "rating", "review_text", "sentiment_label", "review_date")


def _listing(banks: DataFrame, rows: DataFrame, order: list, n: int, per_bank: bool) -> DataFrame:
    named = rows.join(banks.select("bank_id", "bank_name"), "bank_id", "inner")
    if per_bank:
        w = Window.partitionBy("bank_name").orderBy(*order[1:])
        ranked = named.withColumn("_r", F.row_number().over(w))
        return ranked.where(F.col("_r") <= F.lit(int(n))).orderBy(*order).select(*_LISTING_COLUMNS)
    # A global top-n: each task keeps its best n rows, then they are merged.
    return named.orderBy(*order).limit(int(n)).select(*_LISTING_COLUMNS)


def top_negative_reviews(banks: DataFrame, facts: DataFrame, n: int = 10, per_bank: bool = False) -> DataFrame:
    """Facts rated 2 or less in bank order, rating ascending, newest first (null dates
    first), then id; the first n overall, or per bank."""
    order = [
        F.col("bank_name").asc(),
        F.col("rating").asc(),
        F.col("review_date").desc_nulls_first(),
        F.col("review_id").asc(),
    ]
    return _listing(banks, facts.where(F.col("rating") <= 2), order, n, per_bank)


def top_positive_reviews(banks: DataFrame, facts: DataFrame, n: int = 10, per_bank: bool = False) -> DataFrame:
    """Five-star facts in bank order, newest first (null dates first), then id; the first
    n overall, or per bank."""
    order = [
        F.col("bank_name").asc(),
        F.col("review_date").desc_nulls_first(),
        F.col("review_id").asc(),
    ]
    return _listing(banks, facts.where(F.col("rating") == 5), order, n, per_bank)


def overall_statistics(banks: DataFrame, facts: DataFrame) -> DataFrame:
    """Banks (empty ones too), facts, mean rating (2 dp), distinct dates and date range."""
    joined = facts.join(banks.select("bank_id"), "bank_id", "left_semi")
    stats = joined.agg(
        _count().alias("total_reviews"),
        F.sum("rating").alias("_sum"),
        F.count_distinct("review_date").alias("unique_dates"),
        F.min("review_date").alias("earliest_review"),
        F.max("review_date").alias("latest_review"),
    )
    n_banks = banks.agg(F.count_distinct("bank_id")).scalar()
    return stats.select(
        n_banks.cast("long").alias("total_banks"),
        F.col("total_reviews").cast("long"),
        ratio_round_half_up("_sum", "total_reviews", 2).alias("overall_avg_rating"),
        F.col("unique_dates").cast("long"),
        "earliest_review",
        "latest_review",
    )


def monthly_rating_trend(banks: DataFrame, facts: DataFrame) -> DataFrame:
    """Per bank and review month: fact count and mean rating (2 dp, half-up), to follow
    satisfaction over time. Facts without a date are left out."""
    stats = (
        facts.where(F.col("review_date").isNotNull())
        .groupBy("bank_id", F.trunc("review_date", "month").alias("month"))
        .agg(_count().alias("n_reviews"), F.sum("rating").alias("_sum"))
    )
    return (
        stats.join(banks.select("bank_id", "bank_name"), "bank_id", "inner")
        .select(
            "bank_name",
            "month",
            F.col("n_reviews").cast("long"),
            ratio_round_half_up("_sum", "n_reviews", 2).alias("avg_rating"),
        )
        .orderBy("bank_name", "month")
    )


def emerging_complaints(banks: DataFrame, facts: DataFrame, as_of: _dt.date, days: int) -> DataFrame:
    """Complaints per bank and theme in the `days` days up to `as_of`, against the days before.

    A complaint has at most two stars or the label NEGATIVE. Shares are of all the bank's
    dated facts of the period, null where it has none. Only the facts of both periods are
    read, and they are counted per bank and theme inside each task first.
    """
    start, turn = as_of - _dt.timedelta(days=2 * days - 1), as_of - _dt.timedelta(days=days - 1)
    complaint = (F.col("rating") <= 2) | (F.col("sentiment_label") == F.lit(config.NEGATIVE))
    rows = facts.where(F.col("review_date").between(F.lit(start), F.lit(as_of))).join(
        banks.select("bank_id", "bank_name"), "bank_id"
    ).select("bank_name", "themes", (F.col("review_date") >= F.lit(turn)).alias("now"), complaint.alias("complaint"))
    totals = rows.groupBy("bank_name").agg(F.count_if("now").alias("all_now"), F.count_if(~F.col("now")).alias("all_before"))
    themes = rows.where("complaint").select("bank_name", "now", explode_values(F.array_distinct("themes")).alias("theme"))
    counts = themes.where(F.col("theme").isNotNull()).groupBy("bank_name", "theme").agg(
        F.count_if("now").alias("n_now"), F.count_if(~F.col("now")).alias("n_before")
    )
    shares = counts.join(totals, "bank_name").withColumns(
        {"pct_now": percent("n_now", "all_now"), "pct_before": percent("n_before", "all_before")}
    )
    return shares.select(
        "bank_name", "theme", "n_now", "n_before", "pct_now", "pct_before", (F.col("pct_now") - F.col("pct_before")).alias("change")
    )
