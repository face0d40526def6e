"""Where jobs write their stages, reports and streaming checkpoints.

Outputs live under the shared folder the cluster names in `spark.checkpoint.dir`, so
every executor and a restarted driver see them. Only a local session without that
setting gets a folder of its own.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one only for a local session without it."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    folder = tempfile.mkdtemp(prefix="revlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def attempt_id() -> str:
    """A unique, time-ordered name for one attempt at writing something."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`; runs never share or overwrite each other."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/revlens/{job}/{stamp}-{uuid.uuid4().hex[:10]}"
