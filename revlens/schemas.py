"""Declared schemas of every table and stage, so no job infers a schema from data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


APPS = _schema(
    ("app_id", StringType()),
    ("bank", StringType()),
    ("app_name", StringType()),
    ("target_count", IntegerType()),
)

BANKS = _schema(
    ("bank_id", IntegerType()),
    ("bank_name", StringType()),
    ("app_name", StringType()),
    ("created_at", TimestampNTZType()),
)

LEMMAS = _schema(
    ("token", StringType()),
    ("lemma", StringType()),
    ("pos", StringType()),
    ("is_stop", BooleanType()),
)

STORE_PAYLOADS = _schema(
    ("ingest_seq", LongType()),
    ("review_key", StringType()),
    ("app_id", StringType()),
    ("content", StringType()),
    ("score", IntegerType()),
    ("thumbs_up", IntegerType()),
    ("at", TimestampNTZType()),
    ("fetched_at", TimestampNTZType()),
)

RAW_REVIEWS = _schema(
    ("ingest_seq", LongType()),
    ("review", StringType()),
    ("rating", DoubleType()),
    ("date", StringType()),
    ("bank", StringType()),
    ("source", StringType()),
)

CLEANED = _schema(
    ("review_id", LongType()),
    ("review", StringType()),
    ("rating", IntegerType()),
    ("date", DateType()),
    ("bank", StringType()),
    ("source", StringType()),
)

# Enriched stage as stored in files: date as text ('yyyy-MM-dd' or 'Unknown') and the theme
# list as text, as earlier runs wrote it.
THEMED_STAGE = _schema(
    ("review_id", LongType()),
    ("review", StringType()),
    ("rating", IntegerType()),
    ("date", StringType()),
    ("bank", StringType()),
    ("source", StringType()),
    ("sentiment_label", StringType()),
    ("sentiment_score", DoubleType()),
    ("themes", StringType()),
    ("theme_count", IntegerType()),
)

FACT_COLUMNS = (
    "review_id",
    "bank_id",
    "review_text",
    "rating",
    "review_date",
    "sentiment_label",
    "sentiment_score",
    "source",
    "themes",
    "created_at",
)

REVIEW_FACTS = _schema(
    ("review_id", LongType()),
    ("bank_id", IntegerType()),
    ("review_text", StringType()),
    ("rating", IntegerType()),
    ("review_date", DateType()),
    ("sentiment_label", StringType()),
    ("sentiment_score", DecimalType(5, 4)),
    ("source", StringType()),
    ("themes", ArrayType(StringType())),
    ("created_at", TimestampNTZType()),
)

REVIEW_UPDATES = _schema(
    ("batch_id", LongType()),
    ("review_id", LongType()),
    ("bank_id", IntegerType()),
    ("review_text", StringType()),
    ("rating", IntegerType()),
    ("review_date", DateType()),
    ("sentiment_label", StringType()),
    ("sentiment_score", DoubleType()),
    ("source", StringType()),
    ("themes", ArrayType(StringType())),
)

TABLES: dict[str, StructType] = {
    "apps": APPS,
    "banks": BANKS,
    "lemmas": LEMMAS,
    "store_payloads": STORE_PAYLOADS,
    "raw_reviews": RAW_REVIEWS,
    "themed_reviews": THEMED_STAGE,
    "review_facts": REVIEW_FACTS,
    "review_updates": REVIEW_UPDATES,
}
