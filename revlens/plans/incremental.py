"""Incremental cleaning: clean only newly arrived raw rows and append them to the cleaned
stage with ids that continue where the last increment stopped.

Each attempt at an increment writes into its own folder `increments/<n>/<attempt>/`:
  keys       the (review, bank) keys that first survived deduplication in this increment;
  hist       rating histograms: per bank for the group medians, and of all ratings after
             the group fill for the overall median (exact medians from counts);
  cleaned    the increment's cleaned rows.
A versioned one-row `progress` table (last ingest_seq, last review_id and the key and
cleaned folders of the committed increments) is published last and is the commit point;
an increment writes in proportion to its own size, while deduplication reads the keys of
all committed increments. A run that stopped
half-way leaves an attempt folder nobody reads; the next run redoes the increment in a
new folder, so nothing is written twice and nothing is overwritten.

Medians of earlier increments stay frozen: a rating filled in increment 1 is not
refilled when increment 2 moves the bank median. Ids are stable for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from revlens import schemas
from revlens.operators import cleaning
from revlens.plans._common import run_dir, table
from revlens.sources.snapshots import VersionedTable
from revlens.sources.workspace import attempt_id

KEYS_SCHEMA = StructType([StructField("review", StringType()), StructField("bank", StringType())])
HIST_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("bank", StringType()),
        StructField("rating", schemas.RAW_REVIEWS["rating"].dataType),
        StructField("n", LongType()),
    ]
)
PROGRESS_SCHEMA = StructType(
    [
        StructField("last_seq", LongType()),
        StructField("last_id", LongType()),
        StructField("state_dir", StringType()),
        StructField("key_dirs", ArrayType(StringType())),
        StructField("cleaned_dirs", ArrayType(StringType())),
    ]
)


def _null_safe_anti(df: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    cond = [df[c].eqNullSafe(keys[c]) for c in cols]
    return df.join(keys, cond, "left_anti")


def clean_increment(spark: SparkSession, raw: DataFrame, state_dir: str, new: bool = False) -> DataFrame:
    """Clean the reviews of `raw` that no committed increment has seen and append them,
    however late they arrived: a row is known by its review and bank, not by its number.
    `new=True` says `state_dir` was just created and holds no state yet."""
    progress = VersionedTable(spark, f"{state_dir}/progress", new=new)
    committed = progress.current()
    version = committed[0] if committed else 0
    if committed:
        row = spark.read.schema(PROGRESS_SCHEMA).parquet(committed[1]).first()
        last_seq, last_id = row["last_seq"], row["last_id"]
        cleaned_dirs = list(row["cleaned_dirs"])
        key_dirs = list(row["key_dirs"])
        keys_old = spark.read.schema(KEYS_SCHEMA).parquet(*key_dirs)
        hist_old = spark.read.schema(HIST_SCHEMA).parquet(f"{row['state_dir']}/hist")
    else:
        last_seq, last_id, cleaned_dirs, key_dirs = None, 0, [], []
        keys_old = spark.createDataFrame([], KEYS_SCHEMA)
        hist_old = spark.createDataFrame([], HIST_SCHEMA)
    new = raw.select(*cleaning.RAW_COLUMNS)
    nxt = version + 1
    work = f"{state_dir}/increments/{nxt}/{attempt_id()}"

    # 1-2: first copy per key within the increment and never seen before; drop null text.
    firsts = cleaning.dedup_reviews(new)
    survivors = _null_safe_anti(firsts, keys_old, ["review", "bank"])
    survivors_path = f"{work}/survivors"
    survivors.write.parquet(survivors_path)
    survivors = spark.read.schema(schemas.RAW_REVIEWS).parquet(survivors_path)
    kept = cleaning.drop_missing_text(survivors).withColumn("rating", cleaning.nan_to_null("rating"))

    # 3: group medians from the bank histogram of all increments, then the overall median.
    bank_hist = (
        hist_old.where(F.col("kind") == "bank")
        .select("bank", "rating", "n")
        .unionByName(
            kept.where(F.col("bank").isNotNull() & F.col("rating").isNotNull())
            .groupBy("bank", "rating")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        .groupBy("bank", "rating")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    medians = bank_hist.groupBy("bank").agg(F.percentile("rating", 0.5, F.col("n")).alias("_median"))
    # Only rows without a rating meet the medians, so a large bank is not shuffled for them.
    unrated = kept.where(F.col("rating").isNull()).join(medians, "bank", "left").withColumnRenamed("_median", "_filled")
    filled = kept.where(F.col("rating").isNotNull()).withColumn("_filled", F.col("rating")).unionByName(unrated)
    filled_hist = (
        hist_old.where(F.col("kind") == "filled")
        .select("rating", "n")
        .unionByName(
            filled.where(F.col("_filled").isNotNull()).groupBy(F.col("_filled").alias("rating")).agg(F.count(F.lit(1)).alias("n"))
        )
        .groupBy("rating")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    overall = filled_hist.agg(F.percentile("rating", 0.5, F.col("n"))).scalar()
    imputed = filled.withColumn("rating", F.coalesce(F.col("_filled"), overall).try_cast("int")).drop("_filled")

    # 4-7 as in the full job, then ids continuing after the last committed id.
    staged = cleaning.filter_valid_ratings(
        cleaning.normalize_whitespace(cleaning.normalize_dates(cleaning.fill_defaults(imputed)))
    )
    staged_path = f"{work}/staged"
    staged.write.parquet(staged_path)
    numbered = cleaning.assign_review_ids(spark.read.parquet(staged_path), id_col="_local")
    out = numbered.withColumn("review_id", (F.col("_local") + F.lit(int(last_id))).cast("long"))
    out.select(*cleaning.CLEAN_COLUMNS).write.parquet(f"{work}/cleaned")

    # State of the next increment, then the commit point.
    survivors.select("review", "bank").write.parquet(f"{work}/keys")
    hist_new = bank_hist.select(F.lit("bank").alias("kind"), "bank", "rating", "n").unionByName(
        filled_hist.select(F.lit("filled").alias("kind"), F.lit(None).cast("string").alias("bank"), "rating", "n")
    )
    hist_new.write.parquet(f"{work}/hist")
    added = spark.read.parquet(f"{work}/cleaned").count()
    top = new.agg(F.max("ingest_seq")).first()[0]
    new_seq = max((seq for seq in (top, last_seq) if seq is not None), default=None)
    row = (new_seq, int(last_id) + added, work, [*key_dirs, f"{work}/keys"], [*cleaned_dirs, f"{work}/cleaned"])
    progress.publish(spark.createDataFrame([row], PROGRESS_SCHEMA), version=nxt, note=f"increment={nxt}")
    return read_cleaned(spark, state_dir, progress)


def read_cleaned(spark: SparkSession, state_dir: str, progress: VersionedTable | None = None) -> DataFrame:
    """All committed increments of the cleaned stage."""
    committed = (progress or VersionedTable(spark, f"{state_dir}/progress")).current()
    if committed is None:
        return spark.createDataFrame([], schemas.CLEANED)
    dirs = spark.read.schema(PROGRESS_SCHEMA).parquet(committed[1]).first()["cleaned_dirs"]
    return spark.read.schema(schemas.CLEANED).parquet(*dirs)


def incremental_clean(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw feed rows that arrived since the last run into the cleaned stage kept
    under `out_dir` (a fresh folder means every row is new) and return the whole stage."""
    state = run_dir(spark, "incremental_clean", out_dir)
    return clean_increment(spark, table(spark, root, "raw_reviews"), state, new=out_dir is None)
