"""A token file with direct access to every token.

Ids are stored as directly addressable codes. An id is cut into 8-bit chunks, lowest
first. Level 0 holds the first chunk of every id, level 1 the second chunk of those ids
that need one, and so on. Beside each level lies a bitmap that says which ids go on, and
a directory with the number of set bits before every 512th bit. The position of an id's
next chunk is the number of set bits before it, so any token is read from a handful of
bytes, without decoding its neighbours.

The file is a Parquet table with one row per segment of consecutive documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.tokenizing import shared_encoder

#: Bits between two entries of a rank directory.
RANK_STEP = 512

_SEGMENT = (
    "part int, segment int, start_in_part long, n_tokens long, doc_ids array<long>, doc_starts array<long>, "
    "chunks array<binary>, more array<binary>, ranks array<binary>"
)


def pack_codes(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation bitmaps and rank directories of `ids`, a list entry per level."""
    chunks, more, ranks = [], [], []
    left = ids.astype(np.uint32)
    while True:
        goes_on = left > 0xFF
        chunks.append((left & 0xFF).astype(np.uint8).tobytes())
        more.append(np.packbits(goes_on, bitorder="little").tobytes())
        before = np.concatenate([[0], np.cumsum(goes_on)])[: len(left) + 1 : RANK_STEP]
        ranks.append(before.astype("<u4").tobytes())
        if not goes_on.any():
            return chunks, more, ranks
        left = left[goes_on] >> 8


def tokens_at(chunks: list[bytes], more: list[bytes], ranks: list[bytes], where: np.ndarray) -> np.ndarray:
    """The ids at the positions `where` of a segment; reads only what these ids need."""
    found = np.zeros(len(where), np.uint32)
    at, still = np.asarray(where, np.int64), np.arange(len(where))
    for level in range(len(chunks)):
        found[still] |= np.frombuffer(chunks[level], np.uint8)[at].astype(np.uint32) << (8 * level)
        bitmap = np.frombuffer(more[level], np.uint8)
        goes_on = (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        at, still = at[goes_on], still[goes_on]
        if not len(at):
            break
        block = at // RANK_STEP
        padded = np.zeros((len(bitmap) // 64 + 1) * 64, np.uint8)
        padded[: len(bitmap)] = bitmap
        used, which = np.unique(block, return_inverse=True)
        bits = np.unpackbits(padded.reshape(-1, 64)[used], axis=1, bitorder="little")
        inside = np.cumsum(bits, axis=1, dtype=np.int64) - bits
        at = np.frombuffer(ranks[level], "<u4")[block] + inside[which, at % RANK_STEP]
    return found


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_tokens: int = 1 << 20,
) -> None:
    """Encode every whole text and write its ids, then `end_id`, in ascending id order.

    Documents are dealt to tasks by ranges of their id and each task writes its segments
    as it goes, so memory holds one segment. A null or empty text has only `end_id`. Rows
    with a null id come first; repeated ids are kept, each with its own text. Other
    columns are not read.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = shared_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        part, segment, start, held, ids, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def flush() -> pd.DataFrame:
            lengths = np.array([len(x) // 4 for x in held])
            row = [part, segment, start, size, ids, np.cumsum(lengths) - lengths]
            row += pack_codes(np.frombuffer(b"".join(held), "<u4"))
            return pd.DataFrame([row], columns=[c.split()[0] for c in _SEGMENT.split(", ")])

        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for doc_id, found in zip(batch["id"], encoder.encode(texts), strict=True):
                held.append(found + end)
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                size += len(held[-1]) // 4
                if size >= segment_tokens:
                    yield flush()
                    segment, start, held, ids, size = segment + 1, start + size, [], [], 0
        if held:
            yield flush()

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    dealt = chosen.repartitionByRange("id").sortWithinPartitions("id")
    dealt.mapInPandas(encode, _SEGMENT).write.parquet(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments with `start`, the number of ids in the file before each.

    The running sum is over one row per part, which is one per task that wrote the file.
    """
    segments = spark.read.schema(_SEGMENT).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    offsets = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    joined = segments.join(F.broadcast(offsets), "part")
    return joined.withColumn("start", F.col("part_start") + F.col("start_in_part"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file: doc_id, start (ids in the file before it), ids.

    `ids` are little-endian unsigned 32-bit integers, the end id included.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                ids = tokens_at(s.chunks, s.more, s.ranks, np.arange(s.n_tokens)).astype("<u4")
                starts = np.asarray(s.doc_starts, np.int64)
                ends = [*starts[1:].tolist(), len(ids)]
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(x) else int(x) for x in s.doc_ids], "Int64"),
                        "start": starts + s.start,
                        "ids": [ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends, strict=True)],
                    }
                )

    columns = ("start", "n_tokens", "doc_ids", "doc_starts", "chunks", "more", "ranks")
    return _segments(spark, path).select(*columns).mapInPandas(decode, "doc_id long, start long, ids binary")


def read_tokens(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """The tokens at the file positions in column `position` of `wanted`: position, token.

    Positions outside the file give no row. Each segment is opened once for a block of
    the positions that fall into it; only their chunks are read.
    """
    segments = _segments(spark, path)
    spans = segments.select("part", "segment", "start", (F.col("start") + F.col("n_tokens")).alias("stop"))
    first = segments.agg(F.max("n_tokens")).first()[0] or 1
    # A segment covers few cells as wide as the longest segment, so positions meet it by equality.
    cells = F.explode(F.sequence(F.floor(F.col("start") / first), F.floor((F.col("stop") - 1) / first)))
    spans = spans.withColumn("cell", cells)
    asked = wanted.select(F.col("position").cast("long")).withColumn("cell", F.floor(F.col("position") / first))
    placed = asked.join(spans, "cell").where("position >= start and position < stop")
    blocks = placed.groupBy("part", "segment", F.expr("position % 64").alias("block")).agg(
        F.collect_list(F.expr("position - start")).alias("where")
    )

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                where = np.asarray(s.where, np.int64)
                found = tokens_at(s.chunks, s.more, s.ranks, where)
                yield pd.DataFrame({"position": where + s.start, "token": found.astype(np.int64)})

    joined = blocks.join(segments, ["part", "segment"]).select("start", "where", "chunks", "more", "ranks")
    return joined.mapInPandas(look_up, "position long, token long")
