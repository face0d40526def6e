"""A keyed table kept as per-batch deltas: writes cost the size of a batch, not the table.

Each micro-batch writes the rows whose key changed into its own folder under
`deltas/batch_id=<n>/`; a replay after a crash writes a second attempt with the same
rows, and readers keep one committed attempt per batch, so every batch counts once.
Readers take, per key, the row of the newest batch. `compact` folds the deltas up to a batch into a base snapshot under `base/`;
readers then combine the newest base with the deltas after it. Nothing is deleted: older
deltas and bases stay until their owner removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.sources.tables import read_if_present
from revlens.sources.workspace import attempt_id

_COMMITS = "batch_id long, attempt string"


def write_batch_attempt(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one batch's rows to a new attempt folder `<root>/batch_id=<n>/attempt=<id>`.

    Only when all files are there does a row in `<root>_commits` make the attempt count.
    A replayed batch writes another attempt instead of replacing the first; what a stop
    left behind half-way is never read.
    """
    attempt = attempt_id()
    path = f"{root}/batch_id={int(batch_id)}/attempt={attempt}"
    df.write.parquet(path)
    commit = df.sparkSession.createDataFrame([(int(batch_id), attempt)], _COMMITS)
    commit.coalesce(1).write.mode("append").parquet(f"{root}_commits")
    return path


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """All committed batches under `root`, one attempt each, with batch_id."""
    commits = read_if_present(spark.read.schema(_COMMITS), f"{root}_commits")
    if commits is None:
        return None
    one = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(root).join(one, ["batch_id", "attempt"], "left_semi").drop("attempt")


class KeyedDeltaTable:
    """Rows unique by `keys`, written as batch deltas and read as the latest per key."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Store the changed rows of one batch; a replay of the batch stores nothing new."""
        write_batch_attempt(changed.select(*self.schema.fieldNames()), f"{self.root}/deltas", batch_id)

    def _base(self) -> tuple[int, DataFrame | None]:
        bases = read_batches(self.spark, f"{self.root}/base")
        if bases is None:
            return -1, None
        top = bases.agg(F.max("batch_id")).first()[0]
        newest = bases.where(F.col("batch_id") == F.lit(top)).drop("batch_id")
        return int(top), newest

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = F.max_by(F.struct(*[F.col(c) for c in values]), "batch_id").alias("_latest")
        out = rows.groupBy(*self.keys).agg(latest).select(*self.keys, "_latest.*")
        return out.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def read(self) -> DataFrame:
        """The latest row of every key: the newest base, overridden by later deltas."""
        through, base = self._base()
        deltas = read_batches(self.spark, f"{self.root}/deltas")
        parts = []
        if base is not None:
            parts.append(base.select(*self.schema.fieldNames()).withColumn("batch_id", F.lit(through).cast("long")))
        if deltas is not None:
            parts.append(deltas.where(F.col("batch_id") > F.lit(through)).select(*self.schema.fieldNames(), "batch_id"))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return self._latest(rows)

    def compact(self, through: int) -> None:
        """Fold every delta up to batch `through` into a new base snapshot."""
        write_batch_attempt(self.read_until(through), f"{self.root}/base", through)

    def read_until(self, through: int) -> DataFrame:
        """The table as it stood after batch `through`."""
        base_through, base = self._base()
        deltas = read_batches(self.spark, f"{self.root}/deltas")
        parts = []
        if base is not None and base_through <= through:
            parts.append(base.select(*self.schema.fieldNames()).withColumn("batch_id", F.lit(base_through).cast("long")))
        if deltas is not None:
            lo = base_through if base is not None and base_through <= through else -1
            parts.append(
                deltas.where((F.col("batch_id") > F.lit(lo)) & (F.col("batch_id") <= F.lit(int(through))))
                .select(*self.schema.fieldNames(), "batch_id")
            )
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return self._latest(rows)
