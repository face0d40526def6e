"""Bulk transfer of warehouse tables to and from a relational database over JDBC.

Spark's JDBC writer has no upsert mode, so facts are merged in Spark first (see the
warehouse operators) and then written whole. Array columns are sent as JSON text,
since most databases reachable over JDBC have no portable array type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "errorifexists",
    batchsize: int = 10_000,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Write `df` into `table` in batched inserts, one connection per partition.

    `num_partitions` caps the concurrent connections the database sees.
    """
    cols = [
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ]
    out = df.select(*cols)
    if num_partitions is not None:
        out = out.coalesce(num_partitions)
    (
        out.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batchsize))
        .options(**(properties or {}))
        .save()
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read `table`, split into `num_partitions` range queries on a numeric key when given.

    With a schema, JSON text columns are parsed back into arrays and other columns cast.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    df = reader.options(**(properties or {})).load()
    if schema is None:
        return df
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, ArrayType):
            cols.append(F.from_json(c, f.dataType).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)
