"""Structured Streaming jobs over landed store records.

Each job reads the landing folder as a file stream and writes through `foreachBatch`
into outputs keyed by the micro-batch id: a replayed batch (after a crash between
writing and committing its offsets) rewrites exactly its own output, so no record is
lost or written twice. Aggregating jobs keep their running state in the checkpoint's
state store and write the changed keys of each micro-batch as a delta of a keyed table,
so a micro-batch costs its own size, not the size of the table. With `once=False` a job
returns its running query, to be awaited or stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from revlens import schemas
from revlens.operators import ingest
from revlens.sources.deltas import KeyedDeltaTable, write_batch_attempt


def read_landed(
    spark: SparkSession,
    source_dir: str,
    schema: StructType = schemas.STORE_PAYLOADS,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """The landing folder as a stream of store records (new files are new records).

    With `recursive`, files in subfolders (one per landing drop) are read too.
    """
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _run(query_writer, once: bool) -> StreamingQuery:
    """Start the stream; with `once`, wait until all that has landed is processed."""
    trigger = query_writer.trigger(availableNow=True) if once else query_writer
    q = trigger.start()
    if once:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def ingest_payloads_stream(
    stream: DataFrame,
    apps: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    once: bool = True,
) -> str | StreamingQuery:
    """Append registered-app records, mapped to the raw feed schema, to `<out>/raw_feed`;
    count records of unlisted apps per batch in `<out>/reports/unlisted_apps`.

    Returns the raw feed folder; read it with `revlens.sources.deltas.read_batches`.
    Stopping and restarting with the same checkpoint resumes where the last committed
    batch ended.
    """
    feed_path = f"{out_dir}/raw_feed"
    unlisted_path = f"{out_dir}/reports/unlisted_apps"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_attempt(ingest.map_payloads(batch, apps), feed_path, batch_id)
        write_batch_attempt(ingest.unlisted_app_records(batch, apps), unlisted_path, batch_id)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    query = _run(writer, once)
    return feed_path if once else query


def latest_reviews_stream(stream: DataFrame, table_dir: str, checkpoint_dir: str, once: bool = True) -> KeyedDeltaTable | StreamingQuery:
    """Maintain the current version of every store review from the record stream.

    The current version of a review_key is its record with the greatest ingest_seq
    (landing order decides, however old `at` is); times_seen counts its records and
    first_fetched_at is their earliest fetch time. Running state lives in the state
    store; each micro-batch writes its changed keys as a delta of the current-review
    table.
    """
    latest = F.max(
        F.struct("ingest_seq", "app_id", "content", "score", "at", "fetched_at")
    ).alias("_latest")
    agg = stream.groupBy("review_key").agg(
        latest,
        F.count(F.lit(1)).alias("times_seen"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    shaped = agg.select(
        "review_key",
        "_latest.app_id",
        "_latest.content",
        "_latest.score",
        "_latest.at",
        "_latest.fetched_at",
        "_latest.ingest_seq",
        F.col("times_seen").cast("long"),
        "first_fetched_at",
    )
    table = KeyedDeltaTable(stream.sparkSession, table_dir, ["review_key"], shaped.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)

    writer = shaped.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    query = _run(writer, once)
    return table if once else query


def rating_counts_stream(stream: DataFrame, table_dir: str, checkpoint_dir: str, once: bool = True) -> KeyedDeltaTable | StreamingQuery:
    """Running per-app, per-day record counts and mean stars, late records included.

    No watermark is set on purpose: a record landing years after its review day still
    updates that day, so the result always equals the batch aggregate. The state holds
    one small row per (app, day).
    """
    agg = (
        stream.where(F.col("at").isNotNull())
        .groupBy("app_id", F.to_date("at").alias("review_day"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count("score").alias("n_scored"),
            F.avg("score").alias("mean_score"),
        )
        .select("app_id", "review_day", F.col("n_records").cast("long"), F.col("n_scored").cast("long"), "mean_score")
    )
    table = KeyedDeltaTable(stream.sparkSession, table_dir, ["app_id", "review_day"], agg.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)

    writer = agg.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    query = _run(writer, once)
    return table if once else query


def _whole(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def review_bursts_stream(
    stream: DataFrame,
    out_dir: str,
    gap: dt.timedelta = dt.timedelta(hours=6),
    lateness: dt.timedelta = dt.timedelta(days=7),
) -> tuple[KeyedDeltaTable, str]:
    """Keep what bursts of reviews are found from, and late records apart, up to date.

    A record fetched more than `lateness` after its review time is late; late records go to
    `<out>/late_records`, whose folder is returned (see `read_batches`). Of the others, the
    table has a row for each review in each stretch of `gap`: records within a stretch
    always belong together, so `bursts` needs no more. Lateness is a property of the record
    and there is no watermark: landing order and batch sizes change nothing. The state
    holds one small row per review and stretch.
    """
    time, fetched = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("at", "fetched_at"))
    dated = stream.where(F.col("at").isNotNull())
    late = fetched - time > _whole(lateness)
    on_time = dated.where(~late).groupBy("app_id", F.floor(time / _whole(gap)).alias("stretch"), "review_key").agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.coalesce(F.bool_or(F.col("score") <= 2), F.lit(False)).alias("low"),
    )
    table = KeyedDeltaTable(stream.sparkSession, f"{out_dir}/stretches", ["app_id", "stretch", "review_key"], on_time.schema)
    late_path = f"{out_dir}/late_records"
    writer = on_time.writeStream.outputMode("update").foreachBatch(table.write_batch)
    _run(writer.option("checkpointLocation", f"{out_dir}/checkpoint/stretches"), once=True)
    writer = dated.where(late).writeStream.foreachBatch(lambda batch, i: write_batch_attempt(batch, late_path, i) and None)
    _run(writer.option("checkpointLocation", f"{out_dir}/checkpoint/late"), once=True)
    return table, late_path


def bursts(stretches: DataFrame, gap: dt.timedelta = dt.timedelta(hours=6), min_reviews: int = 3) -> DataFrame:
    """Runs of reviews of an app that are at most `gap` apart, with at least `min_reviews` of them.

    Sessions are found over one row per app and stretch, of which a year has a bounded
    number, so that no task takes all reviews of a large app.
    """
    time = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    spans = stretches.groupBy("app_id", "stretch").agg(F.min("first_at").alias("first"), F.max("last_at").alias("last"))
    of_app = Window.partitionBy("app_id").orderBy("stretch")
    starts = F.coalesce(time("first") - F.lag(time("last")).over(of_app) > _whole(gap), F.lit(True))
    sessions = spans.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(of_app))
    reviews = stretches.join(sessions.select("app_id", "stretch", "session"), ["app_id", "stretch"])
    # A review edited during a burst counts once.
    reviews = reviews.groupBy("app_id", "session", "review_key").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.bool_or("low").alias("low")
    )
    found = reviews.groupBy("app_id", "session").agg(
        F.min("first_at").alias("started_at"), F.max("last_at").alias("ended_at"),
        F.count("*").alias("n_reviews"), F.count_if("low").alias("n_low"),
    )
    return found.where(F.col("n_reviews") >= min_reviews).drop("session")
