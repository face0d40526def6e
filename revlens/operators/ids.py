"""Dense, partition-independent row numbers without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.workspace import new_run_dir


def assign_dense_ids(df: DataFrame, order_col: str, id_col: str) -> DataFrame:
    """Number rows 1..N by ascending `order_col` (unique, non-null), with no gaps or repeats.

    A global `row_number()` window would move every row to one task. Instead rows are
    sorted once by ranges of the order key and written with their range and their place
    in it. The ranges' row counts, one small row per range, give each range its offset.
    As the places are written, a lost executor cannot change them.
    """
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    dealt = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    path = new_run_dir(df.sparkSession, "dense_ids")
    dealt.withColumns({"_range": F.spark_partition_id(), "_place": place}).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_range").agg(F.count("*").alias("_n"))
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = rows.join(F.broadcast(offsets), "_range")
    number = (F.col("_offset") + F.col("_place") + 1).cast("long")
    return numbered.withColumn(id_col, number).drop("_range", "_place", "_offset")


def stable_review_id(bank: str, text: str) -> Column:
    """An id that depends on the bank's name and the review's text alone (columns' names)."""
    return F.xxhash64(bank, text)
