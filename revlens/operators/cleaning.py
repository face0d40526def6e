"""Cleaning of the raw review feed into the cleaned stage, and its data-quality figures.

The steps run in a fixed order because the order changes the result: duplicates are
removed before whitespace is normalised (texts differing only in spacing both survive),
and rating medians are taken after deduplication but before blank texts and out-of-range
ratings are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.dates import parse_review_date
from revlens.functions.numeric import percent
from revlens.functions.text import collapse_whitespace
from revlens.operators.ids import assign_dense_ids

RAW_COLUMNS = ("ingest_seq", "review", "rating", "date", "bank", "source")
CLEAN_COLUMNS = ("review_id", "review", "rating", "date", "bank", "source")


def dedup_reviews(df: DataFrame, keys: Sequence[str] = ("review", "bank"), order: str = "ingest_seq") -> DataFrame:
    """Keep the earliest row (lowest `order`) of each exact key group; nulls compare equal.

    An aggregation, not a window: each map task first reduces its own rows to one per
    key, so a key repeated in a large share of the feed is collapsed before the shuffle
    instead of being sorted in one task.
    """
    keys = list(keys)
    carried = [c for c in df.columns if c not in keys and c != order]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in carried])).alias("_first")
    kept = df.groupBy(*keys).agg(first)
    return kept.select(*keys, "_first.*").select(*df.columns)


def drop_missing_text(df: DataFrame, text_col: str = "review") -> DataFrame:
    """Drop rows whose text is null."""
    return df.where(F.col(text_col).isNotNull())


def nan_to_null(col: str) -> F.Column:
    return F.when(~F.isnan(F.col(col)), F.col(col))


def impute_ratings(df: DataFrame, by: str = "bank", rating: str = "rating") -> DataFrame:
    """Fill null ratings with the exact median of the group, then with the overall median.

    NaN counts as null. Group medians use every non-null rating of the group (out-of-range
    ones too) and apply only to rows with a non-null group key. The overall median is
    taken over all ratings after the group fill, before truncation, and fills what is
    still null. Finally ratings are truncated toward zero to int; an all-null column stays
    null. Only rows with a null rating are joined to the group medians, so the bulk of the
    feed never moves for the fill.
    """
    base = df.withColumn(rating, nan_to_null(rating))
    medians = (
        base.where(F.col(by).isNotNull() & F.col(rating).isNotNull())
        .groupBy(by)
        .agg(F.median(rating).alias("_group_median"))
    )
    known = base.where(F.col(rating).isNotNull()).withColumn("_filled", F.col(rating))
    missing = (
        base.where(F.col(rating).isNull())
        .join(medians, by, "left")
        .withColumn("_filled", F.col("_group_median"))
        .drop("_group_median")
        .select(*base.columns, "_filled")
    )
    filled = known.unionByName(missing)
    overall = filled.agg(F.median("_filled")).scalar()
    return filled.withColumn(
        rating, F.coalesce(F.col("_filled"), overall).try_cast("int")
    ).drop("_filled")


def fill_defaults(df: DataFrame, bank: str = config.UNKNOWN_BANK, source: str = config.DEFAULT_SOURCE) -> DataFrame:
    """Null bank becomes 'Unknown'; null source becomes the store's name."""
    return df.fillna({"bank": bank, "source": source})


def normalize_dates(df: DataFrame, col: str = "date") -> DataFrame:
    """Parse the date strings in their layouts (day first where ambiguous) into dates."""
    return df.withColumn(col, parse_review_date(F.col(col)))


def normalize_whitespace(df: DataFrame, col: str = "review") -> DataFrame:
    """Collapse whitespace runs to one space, trim, and drop rows left empty."""
    return df.withColumn(col, collapse_whitespace(F.col(col))).where(F.length(F.col(col)) > 0)


def filter_valid_ratings(df: DataFrame, lo: int = config.MIN_RATING, hi: int = config.MAX_RATING, col: str = "rating") -> DataFrame:
    """Keep ratings in the inclusive range [lo, hi]; null ratings are dropped."""
    return df.where(F.col(col).between(lo, hi))


def assign_review_ids(df: DataFrame, order: str = "ingest_seq", id_col: str = "review_id") -> DataFrame:
    """Number rows densely 1..N by ascending `order`, independent of partitioning."""
    return assign_dense_ids(df, order, id_col)


def clean_reviews(raw: DataFrame) -> DataFrame:
    """The whole cleaning job over a raw feed, in order: dedup, drop null text, impute,
    fill defaults, parse dates, normalise whitespace, filter ratings, number rows."""
    deduped = dedup_reviews(raw.select(*RAW_COLUMNS))
    staged = impute_ratings(drop_missing_text(deduped))
    staged = normalize_dates(fill_defaults(staged))
    staged = filter_valid_ratings(normalize_whitespace(staged))
    return assign_review_ids(staged).select(*CLEAN_COLUMNS)


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count and percent per column, plus a row 'all' with the share of all cells.

    A NaN in a floating-point column counts as missing; empty strings and sentinels do not.
    One scan computes every count.
    """
    columns = list(columns or df.columns)
    counts = df.agg(*missing_count_exprs(df, columns))
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count")) for c in columns]
    total_missing = sum((F.col(f"`{c}`") for c in columns), F.lit(0))
    pairs.append(F.struct(F.lit("all").alias("column_name"), total_missing.alias("null_count")))
    return counts.select(F.col("_rows"), F.inline(F.array(*pairs))).select(
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        F.when(F.col("column_name") == "all", percent("null_count", F.col("_rows") * F.lit(len(columns))))
        .otherwise(percent("null_count", "_rows"))
        .alias("null_pct"),
    )


def missing_count_exprs(df: DataFrame, columns: Sequence[str] | None = None) -> list[F.Column]:
    """Aggregate expressions `_rows` and one null count per column (NaN counts as null),
    for use in `DataFrame.observe` while a job writes its output."""
    columns = list(columns or df.columns)
    dtypes = dict(df.dtypes)
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        cond = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            cond = cond | F.isnan(F.col(c))
        exprs.append(F.count_if(cond).alias(c))
    return exprs


def missing_rows(observed: dict, columns: Sequence[str]) -> list[tuple[str, int, float | None]]:
    """missing_profile rows from observed counts (see missing_count_exprs)."""
    rows = int(observed["_rows"])
    out = [(c, int(observed[c]), (100.0 * observed[c] / rows) if rows else None) for c in columns]
    total = sum(int(observed[c]) for c in columns)
    out.append(("all", total, (100.0 * total / (rows * len(columns))) if rows else None))
    return out


def quality_metrics(cleaned: DataFrame, keys: Sequence[str] = ("review", "bank")) -> DataFrame:
    """Rows, null cells, surplus duplicates on the keys, valid ratings and dated rows."""
    cols = [c for c in cleaned.columns]
    null_cells = sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0))
    return cleaned.agg(
        F.count(F.lit(1)).alias("total_rows"),
        null_cells.cast("long").alias("null_cells"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in keys]))).alias("duplicate_rows"),
        F.count_if(F.col("rating").between(config.MIN_RATING, config.MAX_RATING)).alias("valid_ratings"),
        F.count_if(F.col("date").isNotNull()).alias("rows_with_date"),
    )


def cleaning_audit(raw: DataFrame, deduped: DataFrame | None = None, cleaned: DataFrame | None = None) -> DataFrame:
    """Rows in, duplicates removed, rows out and rows removed of one cleaning run."""
    deduped = deduped if deduped is not None else dedup_reviews(raw.select(*RAW_COLUMNS))
    cleaned = cleaned if cleaned is not None else clean_reviews(raw)
    rows_in = raw.agg(F.count(F.lit(1)).alias("rows_in"))
    after_dedup = deduped.agg(F.count(F.lit(1))).scalar()
    rows_out = cleaned.agg(F.count(F.lit(1))).scalar()
    return rows_in.select(
        "rows_in",
        (F.col("rows_in") - after_dedup).alias("duplicates_removed"),
        rows_out.alias("rows_out"),
        (F.col("rows_in") - rows_out).alias("rows_removed"),
    )


def audit_from_counts(rows_in: int, after_dedup: int, rows_out: int) -> dict[str, int]:
    """The audit figures from counts observed while the cleaning job ran."""
    return {
        "rows_in": rows_in,
        "duplicates_removed": rows_in - after_dedup,
        "rows_out": rows_out,
        "rows_removed": rows_in - rows_out,
    }
