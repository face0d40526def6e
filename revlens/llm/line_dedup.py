"""Removing lines that many documents repeat.

A first pass sets two Bloom filters: one of the lines seen once, one of those seen again.
Only lines in the second filter can repeat; they alone are shuffled, counted exactly and
given their first occurrence. Most lines of a corpus are never moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.key_filter import likely_among
from revlens.llm.storage import scratch, written

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BLANKS = b" \t\n\x0b\x0c\r"
#: Bytes of a filter that one row carries while the filters of all tasks are merged.
_SLICE = 1 << 16


def line_keys(text: str | None) -> list[bytes]:
    """Per line, its text without blanks at either end and with A-Z as a-z, in UTF-8."""
    lowered = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER)
    return [line.strip(_BLANKS) for line in lowered.split(b"\n")]


def _characters(key: bytes) -> int:
    return len(key) if key.isascii() else len(key.decode("utf-8", "surrogatepass"))


def _probes(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bit positions per hash, in a filter of a power of two of bits."""
    mask = np.uint64(bits - 1)
    return (hashes & mask).astype(np.int64), ((hashes >> np.uint64(32)) * np.uint64(0x9E3779B1) & mask).astype(np.int64)


def _repeat_filter(docs: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """The Bloom filter of line keys that occur in two documents or more.

    Each task sets its own pair of filters. A key is also seen again if two tasks have it
    in their first filters, so the pairs are merged slice by slice, in two rounds.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, again = np.zeros(bits, bool), np.zeros(bits, bool)
        for batch in batches:
            for text in batch["text"]:
                keys = {k for k in line_keys(text) if _characters(k) >= min_chars}
                if keys:
                    one, two = _probes(np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64), bits)
                    seen = once[one] & once[two]
                    again[one[seen]] = again[two[seen]] = True
                    once[one] = once[two] = True
        yield from _slices(np.packbits(once), np.packbits(again))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, once, again = None, None, None
        for batch in batches:
            for slice_, more_once, more_again in zip(batch["slice"], batch["once"], batch["again"], strict=True):
                first, second = np.frombuffer(more_once, np.uint8), np.frombuffer(more_again, np.uint8)
                if slice_ != at:
                    if at is not None:
                        yield pd.DataFrame({"slice": [at], "once": [once.tobytes()], "again": [again.tobytes()]})
                    at, once, again = slice_, first, second
                else:
                    again = again | second | (once & first)
                    once = once | first
        if at is not None:
            yield pd.DataFrame({"slice": [at], "once": [once.tobytes()], "again": [again.tobytes()]})

    kind = "slice int, once binary, again binary"
    slices = docs.select("text").mapInPandas(build, kind)
    # Rows of a slice from very many tasks are merged in 16 parts first.
    parts = slices.withColumn("part", F.expr("cast(rand(7) * 16 as int)")).repartition("slice", "part")
    merged = parts.sortWithinPartitions("slice").drop("part").mapInPandas(merge, kind)
    merged = merged.repartition("slice").sortWithinPartitions("slice").mapInPandas(merge, kind)
    found = np.zeros(bits // 8, np.uint8)
    for row in merged.select("slice", "again").toLocalIterator():
        found[row.slice * _SLICE : (row.slice + 1) * _SLICE] = np.frombuffer(row.again, np.uint8)
    return found


def _slices(once: np.ndarray, again: np.ndarray) -> Iterator[pd.DataFrame]:
    for i in range(0, len(once), _SLICE):
        first = once[i : i + _SLICE]
        if first.any():
            row = {"slice": [i // _SLICE], "once": [first.tobytes()], "again": [again[i : i + _SLICE].tobytes()]}
            yield pd.DataFrame(row)


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    filter_bits: int = 1 << 26,
) -> DataFrame:
    """`docs` without the lines that at least `min_documents` documents have.

    Lines are compared by `line_keys`; keys under `min_chars` characters are left alone.
    With `keep_first`, the document with the smallest id keeps its lines. Adds `n_lines`
    (before dropping) and `n_dropped`, in place of columns of these names. A null or empty
    text is one empty line and stays as it is. Rows with equal id and text are treated
    alike and count as documents of their own.

    `filter_bits` (a power of two) sizes the filters that every task holds; beyond about
    one distinct line per 10 bits more lines are counted in vain, none is missed.
    """
    folder = scratch(docs, "repeated-lines")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    bits = docs.sparkSession.sparkContext.broadcast(_repeat_filter(source, min_chars, filter_bits))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        repeated = bits.value
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(batch["id"], batch["text_hash"], batch["text"], strict=True):
                keys: dict[bytes, list[int]] = {}
                for i, key in enumerate(line_keys(text)):
                    if _characters(key) >= min_chars:
                        keys.setdefault(key, []).append(i)
                if not keys:
                    continue
                one, two = _probes(np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64), filter_bits)
                hit = (repeated[one >> 3] >> (7 - (one & 7))) & (repeated[two >> 3] >> (7 - (two & 7))) & 1
                for (key, lines), found in zip(keys.items(), hit.tolist(), strict=True):
                    if found:
                        rows.append((doc_id, text_hash, xxhash.xxh3_128_digest(key), lines))
            yield pd.DataFrame(rows, columns=["id", "text_hash", "key", "lines"])

    hashed = source.select("id", F.xxhash64("text").alias("text_hash"), "text")
    id_type = source.schema["id"].dataType.simpleString()
    lines = written(
        hashed.where("text is not null").mapInPandas(suspects, f"id {id_type}, text_hash long, key binary, lines array<int>"),
        f"{folder}/suspects",
    )
    counts = lines.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("id", "text_hash")).alias("first"))
    repeated = written(counts.where(F.col("n") >= min_documents).select("key", "first"), f"{folder}/repeated")
    dropped = lines.join(repeated, "key")
    if keep_first:
        dropped = dropped.where(~F.struct("id", "text_hash").eqNullSafe(F.col("first")))
    # Equal rows have the same lines, so one set of them serves all.
    dropped = dropped.groupBy("id", "text_hash").agg(F.array_distinct(F.flatten(F.collect_set("lines"))).alias("_drop"))
    dropped = written(dropped.withColumnsRenamed({"id": "_id", "text_hash": "_hash"}), f"{folder}/dropped")

    text, drop = F.col(text_col), F.coalesce("_drop", F.array().cast("array<int>"))
    kept = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains(drop, i))
    # Only documents that lose lines are shuffled; the others pass in place.
    rows = docs.drop("n_lines", "n_dropped")
    loses_lines = likely_among(dropped.select(F.xxhash64("_id")))(F.xxhash64(id_col))
    joined = rows.where(loses_lines).join(
        dropped, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash")), "left"
    )
    joined = joined.unionByName(rows.where(~loses_lines), allowMissingColumns=True)
    return joined.withColumns(
        {
            "n_lines": F.coalesce(F.size(F.split(text, "\n", -1)), F.lit(1)).cast("long"),
            "n_dropped": F.size(drop).cast("long"),
            text_col: F.when(F.size(drop) == 0, text).otherwise(F.array_join(kept, "\n")),
        }
    ).drop("_id", "_hash", "_drop")
