"""What became of landed store records: versions of each review, and why records were left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.text import collapse_whitespace
from revlens.operators import cleaning


def review_versions(payloads: DataFrame) -> DataFrame:
    """The history of every store review: one row per version, numbered from 1.

    A record starts a version when its app, text, stars or review time differ from the
    record landed before it; going back to an earlier text is a version too. Records are
    shuffled once by review; all later steps keep that partitioning.
    """
    landed = Window.partitionBy("review_key").orderBy("ingest_seq")
    state = F.struct("app_id", "content", "score", "at")
    starts = ~state.eqNullSafe(F.lag(state).over(landed))
    numbered = payloads.withColumn("_starts", starts).withColumn(
        "version_no", F.sum(F.col("_starts").cast("int")).over(landed).cast("int")
    )
    versions = numbered.groupBy("review_key", "version_no").agg(
        F.min_by(F.struct("app_id", "content", "score", "at", F.col("fetched_at").alias("valid_from")), "ingest_seq").alias("v"),
        F.count("*").alias("n_records"),
    )
    in_order = Window.partitionBy("review_key").orderBy("version_no")
    return versions.select(
        "review_key",
        "version_no",
        "v.*",
        F.lead("v.valid_from").over(in_order).alias("valid_to"),
        "n_records",
        (F.col("v.score") - F.lag("v.score").over(in_order)).alias("score_change"),
    )


def cleaning_fates(feed: DataFrame) -> DataFrame:
    """What cleaning does to each row of a raw feed: ingest_seq, fate, kept_seq, review_id.

    fate is 'duplicate' (kept_seq names the copy that stayed), 'missing_text',
    'empty_text', 'invalid_rating' or 'kept' (review_id is the cleaned review's id).
    """
    firsts = feed.groupBy(F.col("review").alias("_review"), F.col("bank").alias("_bank")).agg(
        F.min("ingest_seq").alias("_first")
    )
    same = F.col("review").eqNullSafe(F.col("_review")) & F.col("bank").eqNullSafe(F.col("_bank"))
    copies = feed.join(firsts, same).where("ingest_seq > _first").select(
        "ingest_seq", F.lit("duplicate").alias("fate"), F.col("_first").alias("kept_seq")
    )
    deduped = cleaning.dedup_reviews(feed.select(*cleaning.RAW_COLUMNS))
    missing = deduped.where(F.col("review").isNull()).select("ingest_seq", F.lit("missing_text").alias("fate"))
    rated = cleaning.impute_ratings(cleaning.drop_missing_text(deduped))
    valid = F.coalesce(F.col("rating").between(config.MIN_RATING, config.MAX_RATING), F.lit(False))
    judged = rated.select(
        "ingest_seq",
        F.when(F.length(collapse_whitespace(F.col("review"))) == 0, "empty_text")
        .when(~valid, "invalid_rating")
        .otherwise("kept")
        .alias("fate"),
    )
    kept = cleaning.assign_review_ids(judged.where("fate = 'kept'"))
    parts = [copies, missing, judged.where("fate <> 'kept'"), kept]
    fates = parts[0]
    for part in parts[1:]:
        fates = fates.unionByName(part, allowMissingColumns=True)
    return fates


def trace_records(payloads: DataFrame, apps: DataFrame, fates: DataFrame) -> DataFrame:
    """Every landed record with its fate, given the fates of the collected ones.

    Records of apps outside the registry are 'unlisted_app'; other records that were not
    collected are 'not_newest'.
    """
    listed = apps.select("app_id", F.lit(True).alias("_listed")).distinct()
    records = payloads.select("ingest_seq", "app_id").join(listed, "app_id", "left").join(fates, "ingest_seq", "left")
    fate = F.when(F.col("_listed").isNull(), "unlisted_app").otherwise(F.coalesce("fate", F.lit("not_newest")))
    return records.select("ingest_seq", "app_id", fate.alias("fate"), "kept_seq", "review_id")
