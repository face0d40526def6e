"""Reading the review tables and stages with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens import schemas
from revlens.errors import StageNotFoundError


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table `name` under `root` as Parquet with its declared schema.

    Declaring the schema keeps types stable across files and lets Spark prune columns
    and push filters into the Parquet scan.
    """
    declared = schema if schema is not None else schemas.TABLES.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(root, name))


def read_if_present(reader: DataFrameReader, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Load `path`, or None if it does not exist. Any other failure is raised: a table
    that exists but cannot be read must not pass for a missing one."""
    try:
        return reader.format(fmt).load(path)
    except AnalysisException as failure:
        if failure.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def pad_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, adding absent ones as typed nulls."""
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def load_richest_stage(
    spark: SparkSession,
    candidates: Sequence[str],
    schema: StructType = schemas.THEMED_STAGE,
    fmt: str = "parquet",
) -> DataFrame:
    """Load the first stage that exists among `candidates` (richest first).

    A poorer stage lacks the enrichment columns; they are padded with typed nulls so
    every consumer sees the full stage schema. Fails when no candidate exists.
    """
    for path in candidates:
        df = read_if_present(spark.read, path, fmt)
        if df is not None:
            return pad_to_schema(df, schema)
    raise StageNotFoundError("no review stage found among: " + "; ".join(candidates))
