"""Summary tables of the enriched review stage: counts, shares, crosstabs and statistics.

Every table here is one grouped aggregation with conditional counts (`count_if`), so a
single scan of the stage feeds all its columns and map-side combining keeps shuffles to
one small row per group.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.dates import parse_iso_date_or_unknown
from revlens.functions.numeric import decimal_round_half_up, percent, ratio_round_half_up, round6
from revlens.functions.text import explode_values
from revlens.functions.themes import parse_theme_list


def _count() -> F.Column:
    return F.count(F.lit(1))


def _label(name: str) -> F.Column:
    return F.count_if(F.col("sentiment_label") == F.lit(name))


def value_counts(df: DataFrame, columns: Sequence[str] = ("bank", "rating", "sentiment_label")) -> DataFrame:
    """Rows per distinct non-null value of each column, as (column_name, value, count)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(_count().cast("long").alias("count"))
    )


def dataset_overview(df: DataFrame, by: str = "bank") -> DataFrame:
    """Rows, distinct banks, the sorted bank list and the rating range, in one row."""
    return df.agg(
        _count().cast("long").alias("total_rows"),
        F.count_distinct(by).cast("long").alias("n_banks"),
        F.array_sort(F.collect_set(by)).alias("banks"),
        F.min("rating").cast("int").alias("min_rating"),
        F.max("rating").cast("int").alias("max_rating"),
    )


def rating_stats(df: DataFrame, by: str = "bank") -> DataFrame:
    """Count, mean and sample standard deviation (2 dp, half-up), min and max per group."""
    return df.groupBy(by).agg(
        _count().cast("long").alias("count"),
        ratio_round_half_up(F.sum("rating"), _count(), 2).alias("mean"),
        decimal_round_half_up(F.stddev_samp("rating"), 2).alias("std"),
        F.min("rating").cast("int").alias("min"),
        F.max("rating").cast("int").alias("max"),
    )


def rating_box_stats(df: DataFrame, by: str = "bank") -> DataFrame:
    """Box-plot figures per group: linear quartiles, whiskers and outlier count.

    Ratings take few values, so everything is computed from the (group, rating)
    histogram: quantiles with frequencies, whiskers at the furthest ratings inside
    1.5 IQR (never inside the box), outliers beyond the whiskers.
    """
    hist = df.where(F.col("rating").isNotNull()).groupBy(by, "rating").agg(_count().alias("_n"))
    r = F.col("rating").cast("double")
    quart = hist.groupBy(by).agg(
        F.percentile(r, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_n")).alias("_q")
    ).select(by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    fenced = hist.join(quart, by).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    whiskers = fenced.groupBy(by, "q1", "median", "q3").agg(
        F.min(F.when(r >= lo_fence, r)).alias("_lo"),
        F.max(F.when(r <= hi_fence, r)).alias("_hi"),
    ).select(
        by,
        "q1",
        "median",
        "q3",
        F.when(F.col("_lo") > F.col("q1"), F.col("q1")).otherwise(F.col("_lo")).alias("whisker_low"),
        F.when(F.col("_hi") < F.col("q3"), F.col("q3")).otherwise(F.col("_hi")).alias("whisker_high"),
    )
    outliers = hist.join(whiskers, by).groupBy(by).agg(
        F.sum(F.when((r < F.col("whisker_low")) | (r > F.col("whisker_high")), F.col("_n")).otherwise(0))
        .cast("long")
        .alias("n_outliers")
    )
    return whiskers.join(outliers, by)


def compare_banks(df: DataFrame, by: str = "bank", ordered: bool = True) -> DataFrame:
    """Volume, mean rating, high and low rating shares and label shares per group.

    Shares are percent of all the group's rows (unscored rows stay in the divisor);
    ordered by mean rating descending, then group.
    """
    out = df.groupBy(by).agg(
        _count().cast("long").alias("total_reviews"),
        F.avg("rating").alias("avg_rating"),
        percent(F.count_if(F.col("rating") >= 4), _count()).alias("pct_high"),
        percent(F.count_if(F.col("rating") <= 2), _count()).alias("pct_low"),
        percent(_label(config.POSITIVE), _count()).alias("pct_positive"),
        percent(_label(config.NEGATIVE), _count()).alias("pct_negative"),
    )
    return out.orderBy(F.col("avg_rating").desc(), F.col(by).asc()) if ordered else out


def sentiment_by_bank(df: DataFrame, by: str = "bank") -> DataFrame:
    """Totals, counts and shares of each label, mean confidence and mean-above-half flag."""
    out = df.groupBy(by).agg(
        _count().cast("long").alias("total_reviews"),
        _label(config.POSITIVE).cast("long").alias("n_positive"),
        _label(config.NEGATIVE).cast("long").alias("n_negative"),
        _label(config.NEUTRAL).cast("long").alias("n_neutral"),
        F.avg("sentiment_score").alias("avg_score"),
    )
    return out.select(
        by,
        "total_reviews",
        "n_positive",
        "n_negative",
        "n_neutral",
        percent("n_positive", "total_reviews").alias("pct_positive"),
        percent("n_negative", "total_reviews").alias("pct_negative"),
        percent("n_neutral", "total_reviews").alias("pct_neutral"),
        "avg_score",
        (F.col("avg_score") > F.lit(0.5)).alias("mean_above_half"),
    )


def sentiment_by_bank_rating(df: DataFrame, by: str = "bank") -> DataFrame:
    """Percent POSITIVE and mean confidence per group and rating."""
    return df.groupBy(by, "rating").agg(
        _count().cast("long").alias("n_reviews"),
        percent(_label(config.POSITIVE), _count()).alias("pct_positive"),
        F.avg("sentiment_score").alias("avg_score"),
    )


def sentiment_overall(df: DataFrame) -> DataFrame:
    """Label counts, mean confidence and sentiment coverage of the whole stage."""
    return df.agg(
        _count().cast("long").alias("total_rows"),
        _label(config.POSITIVE).cast("long").alias("n_positive"),
        _label(config.NEGATIVE).cast("long").alias("n_negative"),
        _label(config.NEUTRAL).cast("long").alias("n_neutral"),
        F.avg("sentiment_score").alias("avg_score"),
        percent(F.count(F.col("sentiment_label")), _count()).alias("coverage_pct"),
    )


def _themes(df: DataFrame, themes_col: str, parsed: bool) -> F.Column:
    return F.col(themes_col) if parsed else parse_theme_list(F.col(themes_col))


def theme_distribution(df: DataFrame, k: int | None = None, themes_col: str = "themes", parsed: bool = False) -> DataFrame:
    """Array elements per theme and their percent of all rows (untagged rows included)."""
    total = df.agg(_count()).scalar()
    exploded = df.select(explode_values(_themes(df, themes_col, parsed)).alias("theme"))
    counts = exploded.where(F.col("theme").isNotNull()).groupBy("theme").agg(
        _count().cast("long").alias("count")
    )
    out = counts.withColumn("percentage", percent("count", total)).orderBy(
        F.col("count").desc(), F.col("theme").asc()
    )
    return out.limit(int(k)) if k is not None else out


def theme_coverage(df: DataFrame, themes_col: str = "themes", parsed: bool = False) -> DataFrame:
    """Rows with an empty theme list, a non-empty one, and no list at all."""
    t = _themes(df, themes_col, parsed)
    agg = df.select(t.alias("_t")).agg(
        _count().cast("long").alias("total_rows"),
        F.count_if(F.size("_t") == 0).cast("long").alias("n_no_theme"),
        F.count_if(F.size("_t") > 0).cast("long").alias("n_with_theme"),
        F.count_if(F.col("_t").isNull()).cast("long").alias("n_untagged"),
    )
    return agg.select(
        "total_rows",
        "n_no_theme",
        "n_with_theme",
        "n_untagged",
        percent("n_no_theme", "total_rows").alias("pct_no_theme"),
        percent("n_with_theme", "total_rows").alias("pct_with_theme"),
    )


def crosstab(df: DataFrame, row: str, col: str, values: Sequence, names: Sequence[str] | None = None) -> DataFrame:
    """Zero-filled counts of `row` x `col` for the given column values, one column each.

    Rows with a null key, or whose `col` is not among the values, are left out; a row key
    appears only when it has at least one counted row.
    """
    names = list(names) if names is not None else [str(v) for v in values]
    counted = df.where(F.col(row).isNotNull() & F.col(col).isin(list(values)))
    return counted.groupBy(row).agg(
        *[F.count_if(F.col(col) == F.lit(v)).cast("long").alias(n) for v, n in zip(values, names)]
    )


def theme_matrix(
    df: DataFrame,
    by: str = "bank",
    columns: Mapping[str, str] = config.THEME_COLUMNS,
    themes_col: str = "themes",
    parsed: bool = False,
) -> DataFrame:
    """Zero-filled group x theme element counts for the given themes (one column each).

    Other theme strings are ignored; groups with none of the themes are absent.
    """
    exploded = df.select(by, explode_values(_themes(df, themes_col, parsed)).alias("_theme")).where(
        F.col("_theme").isin(list(columns))
    )
    return exploded.groupBy(by).agg(
        *[F.count_if(F.col("_theme") == F.lit(t)).cast("long").alias(c) for t, c in columns.items()]
    )


def rank_banks(df: DataFrame, by: str = "bank") -> DataFrame:
    """Groups by mean rating: rank (1 + groups with a strictly higher mean) and a mark of
    'best', 'worst' or 'middle'. Means are rounded to 6 places before comparing."""
    means = df.groupBy(by).agg(F.avg("rating").alias("avg_rating")).withColumn("_m", round6("avg_rating"))
    best = means.agg(F.max("_m")).scalar()
    worst = means.agg(F.min("_m")).scalar()
    return means.select(
        by,
        "avg_rating",
        F.rank().over(Window.orderBy(F.col("_m").desc())).cast("int").alias("rank"),
        F.when(F.col("_m") == best, F.lit("best"))
        .when(F.col("_m") == worst, F.lit("worst"))
        .otherwise(F.lit("middle"))
        .alias("mark"),
    )


def kpi_checks(raw: DataFrame, stage: DataFrame, facts: DataFrame, targets: Mapping[str, tuple[str, float]] = config.KPI_TARGETS) -> DataFrame:
    """The stated data targets as rows (check, value, threshold, passed)."""
    raw_cols = ["ingest_seq", "review", "rating", "date", "bank", "source"]
    dtypes = dict(raw.dtypes)

    def missing(c: str) -> F.Column:
        cond = F.col(c).isNull()
        if dtypes.get(c) in ("double", "float"):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond)

    raw_missing = raw.agg(
        percent(sum((missing(c) for c in raw_cols), F.lit(0)), _count() * F.lit(len(raw_cols)))
    ).scalar()
    named = stage.where(F.col("bank") != F.lit(config.UNKNOWN_BANK))
    per_bank_min = named.groupBy("bank").agg(_count().alias("_n")).agg(F.min("_n")).scalar()
    themes_min = (
        named.select("bank", explode_values(parse_theme_list(F.col("themes"))).alias("_t"))
        .groupBy("bank")
        .agg(F.count_distinct("_t").alias("_n"))
        .agg(F.min("_n"))
        .scalar()
    )
    stage_stats = stage.agg(
        _count().alias("_rows"),
        percent(F.count(F.col("sentiment_label")), _count()).alias("_cov"),
        percent(F.count_if(F.size(parse_theme_list(F.col("themes"))) > 0), _count()).alias("_themed"),
    )
    stored = facts.agg(_count()).scalar()
    values = {
        "reviews_per_bank_min": per_bank_min,
        "total_reviews": F.col("_rows"),
        "missing_pct": raw_missing,
        "sentiment_coverage_pct": F.col("_cov"),
        "theme_coverage_pct": F.col("_themed"),
        "themes_per_bank_min": themes_min,
        "stored_reviews": stored,
    }
    ops = {">=": lambda a, b: a >= b, ">": lambda a, b: a > b, "<": lambda a, b: a < b, "<=": lambda a, b: a <= b}
    rows = []
    for check, (op, threshold) in targets.items():
        v = values[check].cast("double")
        rows.append(
            F.struct(
                F.lit(check).alias("check"),
                v.alias("value"),
                F.lit(float(threshold)).alias("threshold"),
                ops[op](v, F.lit(float(threshold))).alias("passed"),
            )
        )
    return stage_stats.select(F.inline(F.array(*rows)))


def theme_sentiment_by_bank(df: DataFrame, by: str = "bank", themes_col: str = "themes", parsed: bool = False) -> DataFrame:
    """Per group and theme: reviews carrying the theme, their label counts, and the share
    of NEGATIVE labels among them, showing which themes drive negative reviews.

    A review counts once per theme however often the theme repeats in its list.
    """
    themes = F.array_distinct(_themes(df, themes_col, parsed))
    rows = df.select(by, "sentiment_label", explode_values(themes).alias("theme")).where(F.col("theme").isNotNull())
    out = rows.groupBy(by, "theme").agg(
        _count().cast("long").alias("n_reviews"),
        _label(config.POSITIVE).cast("long").alias("n_positive"),
        _label(config.NEGATIVE).cast("long").alias("n_negative"),
        _label(config.NEUTRAL).cast("long").alias("n_neutral"),
    )
    return out.withColumn("pct_negative", percent("n_negative", "n_reviews"))


def review_length_profile(df: DataFrame, by: str = "bank", text_col: str = "review") -> DataFrame:
    """Per group: reviews, and the minimum, quartiles, maximum and mean of their length in
    characters, plus the mean number of words (runs of non-space characters).

    Quartiles are exact and linear between order statistics; lengths take a bounded set
    of values, so the histogram behind each group stays small however large it is.
    """
    chars = F.length(F.col(text_col)).cast("double")
    words = F.regexp_count(F.col(text_col), F.lit(r"\S+")).cast("double")
    rows = df.where(F.col(text_col).isNotNull()).select(by, chars.alias("_chars"), words.alias("_words"))
    q = F.percentile("_chars", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = rows.groupBy(by).agg(
        _count().cast("long").alias("n_reviews"),
        F.min("_chars").alias("min_chars"),
        q.alias("_q"),
        F.max("_chars").alias("max_chars"),
        F.avg("_chars").alias("mean_chars"),
        F.avg("_words").alias("mean_words"),
    )
    return agg.select(
        by,
        "n_reviews",
        "min_chars",
        F.col("_q")[0].alias("q1_chars"),
        F.col("_q")[1].alias("median_chars"),
        F.col("_q")[2].alias("q3_chars"),
        "max_chars",
        "mean_chars",
        "mean_words",
    )


def bias_report(df: DataFrame, as_of: _dt.date, days: int, by: str = "bank") -> DataFrame:
    """How far each group's figures rest on reviews that the English analysis cannot read
    (texts without any Latin letter) and on recent ones, and how the ratings of both differ.

    A review is recent from `days` days before `as_of` on; undated reviews are neither
    recent nor older.
    """
    day = parse_iso_date_or_unknown("date")
    rows = df.select(by, "rating", F.coalesce(F.col("review").rlike("[A-Za-z]"), F.lit(False)).alias("read"),
                     (day >= F.lit(as_of - _dt.timedelta(days=days))).alias("recent"))
    mean = lambda group: F.avg(F.when(group, F.col("rating")))
    read, recent = F.col("read"), F.col("recent")
    figures = rows.groupBy(by).agg(
        F.count("*").alias("total_reviews"),
        F.count_if(~read).alias("unread"),
        mean(read).alias("avg_rating_read"),
        mean(~read).alias("avg_rating_unread"),
        F.count_if(recent).alias("recent"),
        F.count("recent").alias("dated"),
        mean(recent).alias("avg_rating_recent"),
        mean(~recent).alias("avg_rating_older"),
    )
    return figures.select(
        by, "total_reviews", percent("unread", "total_reviews").alias("pct_unread"), "avg_rating_read", "avg_rating_unread",
        percent("recent", "dated").alias("pct_recent"), "avg_rating_recent", "avg_rating_older",
    )
