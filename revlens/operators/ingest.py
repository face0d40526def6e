"""Turning landed store records into the raw review feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens import config
from revlens.operators.cleaning import RAW_COLUMNS


def map_payloads(payloads: DataFrame, apps: DataFrame) -> DataFrame:
    """Map store records of registered apps to the raw feed schema.

    Records of apps missing from the registry are dropped (inner join on app_id). The
    review time becomes a 'yyyy-MM-dd' date string (null stays null), the bank comes
    from the registry, and the source is the store's name.
    """
    registry = apps.select("app_id", "bank").dropDuplicates(["app_id"])
    return payloads.join(registry, "app_id", "inner").select(
        F.col("ingest_seq"),
        F.col("content").alias("review"),
        F.col("score").cast("double").alias("rating"),
        F.date_format(F.col("at"), "yyyy-MM-dd").alias("date"),
        F.col("bank"),
        F.lit(config.DEFAULT_SOURCE).alias("source"),
    )


def unlisted_app_records(payloads: DataFrame, apps: DataFrame) -> DataFrame:
    """Store records whose app is not in the registry, counted per app_id."""
    return payloads.join(apps.select("app_id"), "app_id", "left_anti").groupBy("app_id").agg(
        F.count(F.lit(1)).alias("records")
    )


#: Parts in which a large limit's records of one app are ranked first.
PARTS_PER_APP = 64


def newest_per_app(payloads: DataFrame, apps: DataFrame, n: int | None = None, max_n: int | None = None) -> DataFrame:
    """The newest records of each registered app: at most n (or the app's target_count).

    Records are ranked by review time descending (null last), then landing order. The
    rank filter carries a literal upper bound (n, or the largest target_count), so Spark
    keeps only that many rows per app in each task before the shuffle: an app holding a
    large share of all records never sends them all to one task. Beyond Spark's threshold
    for that, records are first ranked within parts of each app.
    """
    registry = apps.select("app_id", "bank", "target_count").dropDuplicates(["app_id"])
    joined = payloads.join(registry, "app_id", "inner")
    order = F.col("at").desc_nulls_last(), F.col("ingest_seq").asc()
    if n is None and max_n is None:
        top = apps.agg(F.max("target_count").alias("m")).first()
        max_n = int(top["m"]) if top is not None and top["m"] is not None else 0
    bound = int(n if n is not None else max_n)
    if bound > int(payloads.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        part = F.pmod(F.xxhash64("ingest_seq"), F.lit(PARTS_PER_APP))
        within = F.row_number().over(Window.partitionBy("app_id", part).orderBy(*order))
        joined = joined.withColumn("_within", within).where(F.col("_within") <= F.lit(bound)).drop("_within")
    w = Window.partitionBy("app_id").orderBy(*order)
    ranked = joined.withColumn("rank", F.row_number().over(w))
    if n is not None:
        return ranked.where(F.col("rank") <= F.lit(int(n)))
    return ranked.where((F.col("rank") <= F.lit(int(max_n))) & (F.col("rank") <= F.col("target_count")))


def collect_reviews(payloads: DataFrame, apps: DataFrame, n: int | None = None, max_n: int | None = None) -> DataFrame:
    """The combined raw feed: each app's newest records, mapped to the raw schema."""
    kept = newest_per_app(payloads, apps, n=n, max_n=max_n)
    return kept.select(
        F.col("ingest_seq"),
        F.col("content").alias("review"),
        F.col("score").cast("double").alias("rating"),
        F.date_format(F.col("at"), "yyyy-MM-dd").alias("date"),
        F.col("bank"),
        F.lit(config.DEFAULT_SOURCE).alias("source"),
    )


def union_feeds(store_feed: DataFrame, raw_feed: DataFrame) -> DataFrame:
    """Concatenate the mapped store feed and the raw feed, keeping all duplicates.

    Each row keeps its ingest_seq and gains `feed`; (feed, ingest_seq) identifies it. The
    result is ordered by feed position (store first), then ingest_seq.
    """
    store = store_feed.select(F.lit("store").alias("feed"), *RAW_COLUMNS)
    raw = raw_feed.select(F.lit("raw").alias("feed"), *RAW_COLUMNS)
    both = store.unionByName(raw)
    feed_pos = F.when(F.col("feed") == "store", F.lit(0)).otherwise(F.lit(1))
    return both.orderBy(feed_pos, F.col("ingest_seq"))
