"""Tables between the steps of a job, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens.sources.workspace import new_run_dir


def written(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and return it read back, so that a lost executor costs no
    more than the step it was running."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch(df: DataFrame, job: str) -> str:
    """A folder of its own for one run of `job`, below the session's checkpoint folder."""
    return new_run_dir(df.sparkSession, job)
