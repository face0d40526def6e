"""Stage files: headed CSV that keeps free text intact, per-bank outputs, and Parquet stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# CSV options that keep review text byte for byte: RFC 4180 quoting with doubled quotes,
# multi-line fields, no trimming of edge spaces, and only an unquoted empty field as null
# (so 'N/A', 'None' or 'null' stay text and "" stays the empty string).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field parses to nullValue and then to null; a quoted empty field
    # parses to emptyValue. A NUL sentinel keeps "" from being taken for null.
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_stage(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a stage's output (array columns become JSON text in CSV).

    The default refuses to replace an existing output; jobs write each run into a new
    folder instead, so a new copy never removes an older one.
    """
    if fmt == "csv":
        write_stage_csv(df, path, mode)
    else:
        df.write.mode(mode).format(fmt).save(path)


def write_stage_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a stage as headed CSV; arrays are stored as JSON."""
    cols = [
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ]
    df.select(*cols).write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_stage_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV stage with a declared schema (no inference, text kept as written).

    Multi-line CSV files cannot be split, so parallelism comes from the number of files.
    """
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def bank_folder(bank: F.Column) -> F.Column:
    """A safe, collision-resistant folder name for a bank value, readable where possible.

    Folder names cannot carry every string exactly (case-insensitive or escaping file
    systems), so the bank column itself stays inside the files and the folder only routes.
    Null banks go to the folder 'null'.
    """
    readable = F.regexp_replace(bank, r"[^A-Za-z0-9]+", "_")
    digest = F.substring(F.sha2(bank, 256), 1, 12)
    return F.coalesce(F.concat(readable, F.lit("-"), digest), F.lit("null"))


def write_by_bank(
    df: DataFrame, path: str, bank_col: str = "bank", parts_hint: int | None = None, mode: str = "errorifexists"
) -> None:
    """Write one output folder per distinct bank value (null banks in their own folder).

    Rows are range-partitioned on (bank, ingest order) first, so a bank holding a large
    share of rows is split over several tasks instead of landing in one, and each task
    writes few folders. Only banks with rows get a folder.
    """
    spark = df.sparkSession
    n = parts_hint or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [c for c in ("ingest_seq", "review_id") if c in df.columns]
    routed = df.withColumn("bank_key", bank_folder(F.col(bank_col)))
    routed = routed.repartitionByRange(n, F.col("bank_key"), *[F.col(c) for c in order_cols])
    routed.write.mode(mode).partitionBy("bank_key").parquet(path)


def read_by_bank(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read every per-bank output back with the original columns (folder key dropped)."""
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
