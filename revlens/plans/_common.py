"""Shared plumbing of the jobs: reading tables, run folders and run reports."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from revlens.sources.tables import read_table
from revlens.sources.workspace import new_run_dir

log = logging.getLogger("revlens")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table below `root`."""
    return read_table(spark, root, name)


def run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def write_report(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a small report table and return it read back from storage."""
    df.write.parquet(path)
    return spark.read.parquet(path)


def log_figures(job: str, figures: dict) -> None:
    log.info("%s %s", job, json.dumps(figures, default=str, sort_keys=True))
